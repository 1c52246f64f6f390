"""The corpus preparation job: clean, cap, build the vocabulary, label, save.

Steps, each a Spark job over the previous step's output:

1. clean every tweet's text and keep texts longer than 20 characters;
2. cap to the first 1,500 rows by id (materialised, so both later steps see the
   same rows);
3. build the vocabulary from the capped rows and save it;
4. label the capped rows in batches of 20 through the supplied client, once;
5. report the label and error distributions and save the error-free labels.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tweetlab.functions.labels import is_error_label
from tweetlab.operators import corpus, labelling, labels, vocab
from tweetlab.operators.labelling import ClientFactory
from tweetlab.session import ship_package

log = logging.getLogger(__name__)

LABEL_BATCH = 20


class EmptyInputError(RuntimeError):
    """The preparation input holds no rows."""


def prepare_corpus(tweets: DataFrame, out_dir: str, client_factory: ClientFactory,
                   cap: int | None = corpus.DEFAULT_CAP, pause_s: float = 0.1) -> DataFrame:
    """Run the preparation job on a tweets table; returns the saved error-free labels.

    Writes ``capped``, ``vocabulary``, ``labelled`` (every row, errors kept) and
    ``labels`` (error-free rows; nothing is written when there are none) under
    ``out_dir``.
    """
    spark = tweets.sparkSession
    if tweets.isEmpty():
        raise EmptyInputError("no tweets to prepare")
    cleaned = corpus.clean_tweets(tweets)
    corpus.cap_rows(cleaned, cap).write.mode("errorifexists").parquet(f"{out_dir}/capped")
    capped = spark.read.parquet(f"{out_dir}/capped")
    vocabulary = vocab.build_vocabulary(vocab.token_frequencies(capped))
    vocab.save_vocabulary(vocabulary, f"{out_dir}/vocabulary")
    ship_package(spark)
    batched = corpus.assign_batches(capped, LABEL_BATCH, order=("id_str", "cleaned_text"))
    labelled = labelling.label_texts(batched, client_factory, f"{out_dir}/labelled", pause_s=pause_s)
    for r in labels.label_distribution(labelled).collect():
        log.info("label %s: %d rows", r.sentiment_label, r["count"])
    for r in labels.error_distribution(labelled).collect():
        log.warning("labelling error %s: %d rows", r.sentiment_label, r["count"])
    ok = labelled.filter(~is_error_label("sentiment_label")).select(
        "id_str", "cleaned_text", "sentiment_label")
    if ok.isEmpty():
        log.warning("no error-free labels; nothing saved")
        return spark.createDataFrame([], "id_str string, cleaned_text string, sentiment_label string")
    ok.write.mode("overwrite").parquet(f"{out_dir}/labels")
    return spark.read.parquet(f"{out_dir}/labels")

