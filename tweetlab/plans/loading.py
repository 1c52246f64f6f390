"""Loading folders of raw JSON-lines tweet files: new files only, every line traceable to its place."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tweetlab.plans.ingest import INGEST_COLUMNS, NoRowsError, tweet_fields
from tweetlab.session import new_work_dir
from tweetlab.sources import json_lines as jl
from tweetlab.sources import versioned

_LOG = "file_name string, lines bigint, tweets bigint, bad_lines bigint, first_bad_line bigint, entities bigint"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, path`` of every file at any depth that is not empty; the name is the path below ``folder``.

    Fails if the folder is missing.
    """
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(root).getPath().toString()
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.substring("path", len(root.rstrip("/")) + 2, 1 << 20).alias("file_name"), "path")


def read_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """``path, block, place, value`` of the lines of text files, which end at line feeds alone.

    Files are read in blocks by many tasks. ``place`` grows along a block without gaps, so the
    blocks' sizes are all it takes to number the lines of a file. A byte-order mark at the start
    of a file is left out.
    """
    plain = [re.sub(r"([\\{}\[\]*?])", r"\\\1", p) for p in paths]
    lines = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(plain)
    # Spark gives the path as part of a URL, in which a plus sign stands for itself.
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return lines.select(path.alias("path"), F.col("_metadata.file_block_start").alias("block"),
                        F.monotonically_increasing_id().alias("place"), "value")


def number_lines(rows: DataFrame) -> DataFrame:
    """``file_name, block, shift``: what to add to a ``place`` of a block to get its line number, from 1."""
    blocks = rows.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))


def load_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """What was read from each file, over all finished loads."""
    log = versioned.read_versions(spark, f"{table_dir}/log")
    return spark.createDataFrame([], f"{_LOG}, load string") if log is None else log


def _loaded(spark: SparkSession, table_dir: str, section: str, columns: tuple[str, ...]) -> DataFrame:
    loads = [r.load for r in load_log(spark, table_dir).select("load").distinct().collect()]
    rows = spark.read.option("basePath", f"{table_dir}/lines").parquet(*(f"{table_dir}/lines/load={n}" for n in loads))
    return rows.filter(F.col("section") == section).select(*columns)


def loaded_tweets(spark: SparkSession, table_dir: str) -> DataFrame:
    """The parsed tweets of all finished loads, with file name and line number."""
    return _loaded(spark, table_dir, "tweets", INGEST_COLUMNS)


def loaded_bad_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """The lines that hold no tweet, with file name, line number and reason."""
    return _loaded(spark, table_dir, "bad", ("file_name", "line_no", "value", "reason"))


def load_tweet_files(spark: SparkSession, folder: str, table_dir: str) -> DataFrame:
    """Load the files of ``folder`` that ``table_dir`` does not have yet; return the log of all files.

    A good line is one strict JSON object. Good lines become rows of the tweets table, the
    others are kept as they are. The log is written last and names the load, so a load that
    stopped halfway is not seen by readers and is done again. A file that was loaded is never
    read again, whatever happens to it. Fails if the folder is missing or no line in it was good.
    """
    log = load_log(spark, table_dir)
    new = list_files(spark, folder).join(log.select("file_name"), "file_name", "left_anti").collect()
    if not new:
        if not log.agg(F.sum("tweets")).first()[0]:
            raise NoRowsError(f"no good line in {folder}")
        return log.drop("load")
    load, staged = uuid.uuid4().hex, new_work_dir(spark, "tweet-files")
    names = spark.createDataFrame([(r.path, r.file_name) for r in new], "path string, file_name string")
    parsed = jl.parse_lines(read_files(spark, [r.path for r in new]).join(names, "path").drop("path"))
    good = F.col("reason") == jl.GOOD
    parsed.select("file_name", "block", "place", F.when(good, F.lit("tweets")).otherwise(F.lit("bad")).alias("section"),
                  *(F.when(~good, F.col(c)).alias(c) for c in ("value", "reason")),
                  *(F.when(good, c).alias(name) for name, c in tweet_fields())).write.parquet(staged)
    rows = spark.read.parquet(staged)
    numbered = rows.join(number_lines(rows), ["file_name", "block"]) \
                   .withColumn("line_no", F.col("place") + F.col("shift")).drop("block", "place", "shift")
    numbered.write.partitionBy("section").parquet(f"{table_dir}/lines/load={load}")
    rows = spark.read.parquet(f"{table_dir}/lines/load={load}")
    is_bad = F.col("section") == "bad"
    found = rows.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(~is_bad).alias("tweets"), F.count_if(is_bad).alias("bad_lines"),
        F.min(F.when(is_bad, F.col("line_no"))).alias("first_bad_line"),
        F.sum(F.when(~is_bad, F.size("hashtags") + F.size("urls")).otherwise(0)).alias("entities"))
    read = found.agg(F.sum("tweets")).first()[0]
    if not read and not log.agg(F.sum("tweets")).first()[0]:
        raise NoRowsError(f"no good line in {folder}")
    versioned.write_next(found.withColumn("load", F.lit(load)), f"{table_dir}/log")
    return load_log(spark, table_dir).drop("load")
