"""Text queries: cleaning, tokenising, word counts, the corpus, the vocabulary, batches.

The ``*_SQL`` constants state the same results in DuckDB SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlab.functions.text import LINE_DELIMITERS, WORD, WS, clean_text as clean_column
from tweetlab.functions.text import tokenize as tokenize_column
from tweetlab.operators import corpus, counts, profile, vocab
from tweetlab.operators.near_texts import text_clusters
from tweetlab.operators.parallel import spread
from tweetlab.session import new_work_dir
from tweetlab.sources.tables import read_table

TWEETS = "raw_tweets"
LABEL_BATCH = 20
TRAIN_BATCH = 64


def _tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TWEETS)


def clean_sql(expr: str) -> str:
    """DuckDB restatement of the cleaning chain (RE2 accepts the same class bodies)."""
    return f"""nullif(substr(
    regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
      regexp_replace(lower({expr}), '(?:http|www)[^{WS}]+', '', 'g'),
      '@[{WORD}]+', '', 'g'),
      '[^{WORD}{WS}''!?.,]', '', 'g'),
      '[{WS}]+', ' ', 'g'),
      '^ | $', '', 'g'),
      '^rt ', ''), 1, 1000), '')"""


CLEANED_SQL = f"""
cleaned AS (SELECT id_str, lang, {clean_sql('full_text')} AS cleaned_text FROM raw_tweets),
long_enough AS (SELECT * FROM cleaned WHERE length(cleaned_text) > 20)"""


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tweet's id and its text normalised for sentiment work."""
    tweets = spread(_tweets(spark, data_dir).select("id_str", "full_text"))
    return tweets.select("id_str", clean_column("full_text").alias("cleaned_text"))


CLEAN_TEXT_SQL = f"WITH {CLEANED_SQL} SELECT id_str, cleaned_text FROM cleaned"


def clean_tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned corpus: rows whose cleaned text is longer than 20 characters."""
    return corpus.clean_tweets(_tweets(spark, data_dir))


CLEAN_TWEETS_SQL = f"WITH {CLEANED_SQL} SELECT id_str, cleaned_text FROM long_enough"


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tweet's white-space tokens, case kept."""
    return _tweets(spark, data_dir).select("id_str", tokenize_column("full_text").alias("tokens"))


TOKENIZE_SQL = f"""SELECT id_str,
  coalesce(regexp_extract_all(full_text, '[^{WS}]+'), []::VARCHAR[]) AS tokens FROM raw_tweets"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each white-space token of the message texts."""
    return counts.word_count(_tweets(spark, data_dir), "full_text")


WORD_COUNT_SQL = f"""SELECT term, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(full_text, '[^{WS}]+')) AS term FROM raw_tweets)
GROUP BY term"""

LINE_WORD_COUNT_SQL = f"""SELECT term, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(full_text, '[^{LINE_DELIMITERS}]+')) AS term FROM raw_tweets)
GROUP BY term ORDER BY term"""


def token_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrences over the cleaned corpus, tokens seen at least twice."""
    return vocab.token_frequencies(corpus.clean_tweets(_tweets(spark, data_dir)))


TOKEN_FREQUENCIES_SQL = f"""WITH {CLEANED_SQL},
tokens AS (SELECT unnest(regexp_extract_all(cleaned_text, '[^{WS}]+')) AS token FROM long_enough)
SELECT token, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY token HAVING count(*) >= 2"""


def corpus_vocabulary(tweets: DataFrame) -> DataFrame:
    return vocab.build_vocabulary(vocab.token_frequencies(corpus.clean_tweets(tweets)))


def build_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10,000 most frequent cleaned tokens numbered from 2, plus <PAD> and <UNK>, saved and read back."""
    path = new_work_dir(spark, "vocabulary")
    vocab.save_vocabulary(corpus_vocabulary(_tweets(spark, data_dir)), path)
    return vocab.load_vocabulary(spark, path)[0]


BUILD_VOCABULARY_SQL = f"""WITH {CLEANED_SQL},
tokens AS (SELECT unnest(regexp_extract_all(cleaned_text, '[^{WS}]+')) AS token FROM long_enough),
freqs AS (SELECT token, CAST(count(*) AS BIGINT) AS count FROM tokens GROUP BY token
          HAVING count(*) >= 2),
ranked AS (SELECT token, CAST(row_number() OVER (ORDER BY count DESC, token) + 1 AS INTEGER)
                  AS token_id, count FROM freqs ORDER BY count DESC, token LIMIT 10000)
SELECT '<PAD>' AS token, 0 AS token_id, CAST(NULL AS BIGINT) AS count
UNION ALL SELECT '<UNK>', 1, NULL
UNION ALL SELECT * FROM ranked"""


def cap_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 1,500 cleaned rows by id, taken before vocabulary and labelling."""
    return corpus.cap_rows(corpus.clean_tweets(_tweets(spark, data_dir)))


CAP_ROWS_SQL = f"""WITH {CLEANED_SQL}
SELECT id_str, cleaned_text FROM long_enough ORDER BY id_str, cleaned_text LIMIT 1500"""


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded pseudo-random sample of about 1,500 cleaned rows."""
    return corpus.sample_rows(corpus.clean_tweets(_tweets(spark, data_dir)))


SAMPLE_ROWS_SQL = f"""WITH {CLEANED_SQL},
n AS (SELECT count(*) AS n FROM long_enough)
SELECT id_str, cleaned_text FROM long_enough, n
WHERE n.n <= 1500
   OR CAST(('0x' || substr(md5('42:' || id_str), 1, 8)) AS UBIGINT)::HUGEINT * n.n
      < 1500::HUGEINT * 4294967296"""


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept after each preparation stage, with the share of the rows read."""
    return corpus.stage_counts(_tweets(spark, data_dir))


STAGE_COUNTS_SQL = f"""WITH {CLEANED_SQL},
c AS (SELECT count(*) AS r, count(cleaned_text) AS c,
             count(*) FILTER (WHERE length(cleaned_text) > 20) AS l FROM cleaned),
s AS (SELECT 'read' AS stage, 1 AS step, r AS rows, r FROM c
      UNION ALL SELECT 'cleaned', 2, c, r FROM c
      UNION ALL SELECT 'long_enough', 3, l, r FROM c
      UNION ALL SELECT 'capped', 4, least(l, 1500), r FROM c)
SELECT stage, step, CAST(rows AS BIGINT) AS rows, 100.0 * rows / r AS kept_pct,
       100.0 * rows / r < 50 AS low FROM s"""


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows in id order, cut into batches of 20 with a place in each."""
    batched = corpus.assign_batches(corpus.clean_tweets(_tweets(spark, data_dir)), LABEL_BATCH)
    return batched.select("id_str", "cleaned_text", "batch_no", "pos")


ASSIGN_BATCHES_SQL = f"""WITH {CLEANED_SQL},
r AS (SELECT id_str, cleaned_text,
             row_number() OVER (ORDER BY id_str, cleaned_text) - 1 AS r FROM long_enough)
SELECT id_str, cleaned_text, CAST(r // 20 AS BIGINT) AS batch_no, CAST(r % 20 AS INTEGER) AS pos
FROM r"""


def build_label_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelling prompt per batch of 20 cleaned texts."""
    from tweetlab.operators.labelling import build_label_prompts as prompts
    batched = corpus.assign_batches(corpus.clean_tweets(_tweets(spark, data_dir)), LABEL_BATCH)
    return prompts(batched)


def encoded_corpus(tweets: DataFrame, keep: tuple[str, ...] = ("id_str",)) -> DataFrame:
    cleaned = corpus.clean_tweets(tweets, keep=tuple(k for k in keep if k != "id_str"))
    vocabulary = corpus_vocabulary(tweets)
    return vocab.encode_tokens(cleaned, vocabulary, keep=keep)


def encode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cleaned text as vocabulary ids in token order; unknown tokens are 1."""
    return encoded_corpus(_tweets(spark, data_dir))


ENCODE_TOKENS_SQL = f"""WITH {CLEANED_SQL},
tokens AS (SELECT unnest(regexp_extract_all(cleaned_text, '[^{WS}]+')) AS token FROM long_enough),
freqs AS (SELECT token, count(*) AS count FROM tokens GROUP BY token HAVING count(*) >= 2),
v AS (SELECT token, CAST(row_number() OVER (ORDER BY count DESC, token) + 1 AS INTEGER) AS token_id
      FROM freqs ORDER BY count DESC, token LIMIT 10000),
rows AS (SELECT row_number() OVER () AS rid, id_str,
                regexp_extract_all(lower(cleaned_text), '[^{WS}]+') AS toks FROM long_enough),
ex AS (SELECT rid, id_str, unnest(toks) AS token, generate_subscripts(toks, 1) AS pos FROM rows)
SELECT id_str, list(coalesce(token_id, 1) ORDER BY pos) AS token_ids,
       CAST(count(*) AS INTEGER) AS length
FROM ex LEFT JOIN v USING (token) GROUP BY rid, id_str"""


def pad_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encoded texts right-padded with 0 to the longest in each training batch of 64."""
    encoded = encode_tokens(spark, data_dir)
    batched = corpus.assign_batches(encoded, TRAIN_BATCH, order=("id_str", "token_ids"))
    return vocab.pad_sequences(batched).select("id_str", "batch_no", "length", "padded_ids")


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of cleaned tokens that the vocabulary knows, per tweet language."""
    encoded = encoded_corpus(_tweets(spark, data_dir), keep=("id_str", "lang"))
    per_row = encoded.select("lang", F.col("length").alias("n"),
                             F.size(F.filter("token_ids", lambda i: i >= 2)).alias("k"))
    agg = per_row.groupBy("lang").agg(F.sum("n").cast("long").alias("tokens"),
                                      F.sum("k").cast("long").alias("known"))
    return agg.withColumn("coverage", F.try_divide(F.col("known").cast("double"), F.col("tokens")))


VOCABULARY_COVERAGE_SQL = f"""WITH {CLEANED_SQL},
tokens AS (SELECT unnest(regexp_extract_all(cleaned_text, '[^{WS}]+')) AS token FROM long_enough),
freqs AS (SELECT token, count(*) AS count FROM tokens GROUP BY token HAVING count(*) >= 2),
v AS (SELECT token FROM freqs ORDER BY count DESC, token LIMIT 10000),
t AS (SELECT lang, unnest(regexp_extract_all(lower(cleaned_text), '[^{WS}]+')) AS token
      FROM long_enough)
SELECT lang, CAST(count(*) AS BIGINT) AS tokens, CAST(count(v.token) AS BIGINT) AS known,
       count(v.token) / count(*) AS coverage
FROM t LEFT JOIN v USING (token) GROUP BY lang"""


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of cleaned text length per language."""
    cleaned = corpus.clean_tweets(_tweets(spark, data_dir), keep=("lang",))
    q = F.percentile_approx(F.length("cleaned_text"), [0.5, 0.9, 0.99], 10000)
    agg = cleaned.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"), q.alias("_q"))
    return agg.select("lang", "rows", *[F.col("_q")[i].cast("double").alias(n)
                                         for i, n in enumerate(["p50", "p90", "p99"])])


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of missing values of each top-level column of the tweets table."""
    return profile.null_profile(_tweets(spark, data_dir)).select("column_name", "position", "null_pct")


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The columns that survive dropping those more than half missing."""
    _, kept = profile.drop_sparse_columns(_tweets(spark, data_dir))
    return kept


def line_word_count(tweets: DataFrame) -> DataFrame:
    """Classic word count on the five delimiters of a line tokenizer."""
    return counts.word_count(tweets, "full_text", delimiters=LINE_DELIMITERS)



# The top-level columns of the tweet table, in table order.
TWEET_COLUMNS = ("id_str", "id", "created_at", "collected_at", "full_text", "text", "truncated", "lang",
                 "user", "entities", "in_reply_to_status_id_str", "retweeted_status_id_str", "place",
                 "retweet_count", "favorite_count", "source", "possibly_sensitive")

NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {i + 1} AS position, "
    f"100.0 * count(*) FILTER (WHERE \"{c}\" IS NULL) / count(*) AS null_pct FROM raw_tweets"
    for i, c in enumerate(TWEET_COLUMNS))


def repeated_cleaned_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned texts shared by more than one tweet: how many tweets and rows carry each.

    Repeated texts (an automated account's near-identical posts, copies of a tweet)
    weigh on vocabulary counts and can leak between training and evaluation splits.
    Partial aggregation absorbs a text that a large share of rows repeat.
    """
    cleaned = corpus.clean_tweets(_tweets(spark, data_dir))
    grouped = cleaned.groupBy("cleaned_text").agg(F.countDistinct("id_str").alias("tweets"),
                                                  F.count(F.lit(1)).alias("rows"))
    return grouped.filter(F.col("tweets") >= 2)


REPEATED_CLEANED_TEXTS_SQL = f"""WITH {CLEANED_SQL}
SELECT cleaned_text, CAST(count(DISTINCT id_str) AS BIGINT) AS tweets, CAST(count(*) AS BIGINT) AS rows
FROM long_enough GROUP BY cleaned_text HAVING count(DISTINCT id_str) >= 2"""


def duplicate_text_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical cleaned texts, with the rows of each text and of its whole group."""
    return text_clusters(corpus.clean_tweets(_tweets(spark, data_dir)))
