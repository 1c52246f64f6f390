"""Streaming sources over landed Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tweetlab.sources.tables import is_folder, table_path


def stream_files(spark: SparkSession, folder: str, glob: str = "*.parquet",
                 max_files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """A streaming DataFrame over the Parquet files of ``folder`` matching ``glob``.

    New files landing in the folder are picked up by later micro-batches. The schema
    is taken from the files present now unless one is given, since a streaming scan
    cannot infer it.
    """
    if schema is None:
        schema = spark.read.option("pathGlobFilter", glob).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of a data folder (``<name>.parquet``, one file or a folder of them) read as a stream.

    A folder is streamed by its own path. Spark takes no single file as a streaming path,
    so that one is picked by name from the data folder.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return stream_files(spark, path, schema=schema)
    return stream_files(spark, data_dir, f"{name}.parquet", schema=schema)
