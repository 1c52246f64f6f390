"""The texts here are made up for the test."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tweetlab.llm.quality_rules import Condition, apply_rules, learn_rules, rule_sql, text_statistics


def statistics(text):
    words = [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    repeated = {i + j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(5)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_distinct_words": len(set(words)),
            "n_repeat_words": len(repeated), "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")), "n_digits": sum(c.isdecimal() for c in text or ""),
            "n_capitals": sum(c.isupper() for c in text or "")}


def test_statistics_equal_plain_count(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "a", "a b c d e", "a b c d e f a b c d e", "a " * 9, "É 12 |x|\n\nÉ 12 |x|\n É 12 |x|", "😀 " * 6]
    for _ in range(150):
        texts.append("".join(rng.choice(["a", "bc", "Dé", "7", "#$"]) + rng.choice([" ", " ", "\n", "\t "])
                             for _ in range(rng.choice([5, 30, 400]))))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([*texts, texts[5]])], "doc_id long, text string, N_words int")
    rows = text_statistics(docs).collect()
    assert len(rows) == len(texts) + 1 and "N_words" not in rows[0].asDict()
    for r in rows:
        want = statistics(r.text)
        assert {k: r[k] for k in want} == want, r.text
    assert text_statistics(docs.limit(0)).count() == 0


def test_very_long_text(spark):
    text = " ".join(f"w{i % 90_000}" for i in range(100_000))
    row = text_statistics(spark.createDataFrame([(text,)], "text string")).first()
    assert row.n_words == 100_000 and row.n_repeat_words == 20_000


def labelled(spark, n=900):
    """Bad texts shout, or are short and full of digits; either alone is harmless."""
    rng = random.Random(3)
    rows = []
    for i in range(n):
        kind = i % 6
        size = 20 if kind in (1, 2) else 60
        word = lambda: "".join(rng.choice("aeiourst") for _ in range(5))
        words = [word().upper() if kind == 0 else f"{rng.randrange(10**5)}" if kind in (1, 3) and rng.random() < 0.7 else word()
                 for _ in range(size)]
        rows.append((i, " ".join(words), kind in (0, 1)))
    return spark.createDataFrame(rows, "doc_id long, text string, bad boolean")


def test_learned_rules_part_the_classes(spark):
    docs = text_statistics(labelled(spark))
    rules = learn_rules(docs, F.when(F.floor(F.col("doc_id") / 6) % 2 == 0, F.col("bad")), "doc_id")
    assert 2 <= len(rules) <= 4
    judged = apply_rules(docs, rules).filter("floor(doc_id / 6) % 2 = 1")
    wrong = judged.filter(F.col("bad") != F.col("rejected_by").isNotNull()).count()
    assert wrong <= 0.02 * judged.count()
    plan = judged._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_rules_apply_in_order(spark):
    rules = [(Condition("words", True, 2.5), Condition("digit_share", False, 0.5)), (Condition("words", True, 0.5),)]
    docs = text_statistics(spark.createDataFrame([("a b c",), ("1 2 3",), ("a",), ("",), (None,)], "text string"))
    assert [r.rejected_by for r in apply_rules(docs, rules).collect()] == [1, 2, 2, None, None]
    assert [str(c) for c in rules[0]] == ["words > 2.5", "digit_share <= 0.5"]
    assert rule_sql([]) == "CAST(NULL AS INT)"


def test_one_class_or_no_rows_give_no_rules(spark):
    docs = text_statistics(labelled(spark, 30))
    assert learn_rules(docs, F.lit(True), "doc_id") == learn_rules(docs.limit(0), F.col("bad"), "doc_id") == []
