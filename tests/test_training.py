from collections import Counter

import numpy as np
import pytest
from tweetlab.operators.label_review import review_labels


def majority_share(labels):
    c = Counter(labels)
    return max(c.values()) / sum(c.values())


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.01"


def test_review_of_few_labels(spark):
    rows = spark.createDataFrame([("1", "a", "Positive"), ("2", "a", "Negative")], "id_str string, cleaned_text string, sentiment_label string")
    assert [r.scores for r in review_labels(rows).collect()] == [[0.333333333] * 3] * 2
    assert review_labels(rows.limit(0)).count() == 0
