"""Strict parsing of landed JSON-lines tweet files.

A line is good when, after trimming white space (and so any trailing carriage
return), it is exactly one JSON object written with double quotes. Lines are parsed
once into Spark's ``variant`` type, which rejects single quotes, byte-order marks,
``NaN``, leading zeros and trailing commas; a digest parsed behind the text rejects
content after the first value. Fields are then read from the variant with typed paths, so
every field is taken from one parse and no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tweetlab.functions.text import trim_ws
from tweetlab.operators.parallel import compute_once, spread

GOOD, BLANK, NOT_OBJECT, INVALID = "good", "blank", "not_object", "invalid_json"

def _allow_repeated_keys() -> None:
    """JSON objects may repeat a key, and the last value counts; Spark rejects them unless told so."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _wrapped(text: Column) -> Column:
    """The text and its digest parsed together, as the two items of one array.

    Spark stops reading after the first value. With the digest behind it, anything that
    follows the text's own value breaks the array or adds to it.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]')))


def _is_whole(wrapped: Column, text: Column) -> Column:
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    return F.coalesce((F.size(items) == 2) & (F.try_variant_get(wrapped, "$[1]", "string") == F.md5(text)), F.lit(False))


def strict_json(text: Column) -> Column:
    """The variant of a text that is exactly one JSON value, else null."""
    _allow_repeated_keys()
    wrapped = _wrapped(text)
    return F.when(_is_whole(wrapped, text), F.try_variant_get(wrapped, "$[0]", "variant"))


def parse_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``doc`` (the parsed variant, null unless good) and ``reason``."""
    text, parsed = F.col("_text"), F.col("_parsed")
    _allow_repeated_keys()
    valid = F.col("_whole")
    is_object = F.schema_of_variant(parsed).startswith("OBJECT")
    reason = (F.when(text == "", F.lit(BLANK))
              .when(~valid, F.lit(INVALID))
              .when(~is_object, F.lit(NOT_OBJECT))
              .otherwise(F.lit(GOOD)))
    parsed_rows = (spread(lines).withColumn("_text", trim_ws(value_col))
                   .withColumn("_wrapped", _wrapped(text))
                   .withColumn("_whole", _is_whole(F.col("_wrapped"), text))
                   .withColumn("_parsed", F.try_variant_get("_wrapped", "$[0]", "variant"))
                   .withColumn("reason", reason)
                   .withColumn("doc", F.when(F.col("reason") == GOOD, parsed))
                   .drop("_text", "_wrapped", "_whole", "_parsed"))
    return compute_once(parsed_rows)


def field_string(doc: Column | str, path: str) -> Column:
    """A field as a string; null when missing, null, or not a JSON string."""
    d = F.col(doc) if isinstance(doc, str) else doc
    v = F.try_variant_get(d, path, "variant")
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def field_as_string(doc: Column | str, path: str) -> Column:
    """A scalar field rendered as a string (numbers included); null when missing or null."""
    d = F.col(doc) if isinstance(doc, str) else doc
    return F.try_variant_get(d, path, "string")


def string_items(doc: Column | str, list_path: str, item_field: str) -> Column:
    """``list_path[].item_field`` values that are JSON strings, in list order.

    A missing or non-array list, a non-object item and a null or non-string value
    all contribute nothing; the result is never null.
    """
    d = F.col(doc) if isinstance(doc, str) else doc
    items = F.try_variant_get(d, list_path, "array<variant>")
    values = F.transform(items, lambda x: field_string(x, f"$.{item_field}"))
    return F.coalesce(F.filter(values, lambda x: x.isNotNull()), F.array().cast("array<string>"))


def read_lines_table(spark: SparkSession, path: str) -> DataFrame:
    """``file_name, line_no, value`` rows of a landed-lines table (Parquet)."""
    return spark.read.parquet(path).select("file_name", "line_no", "value")
