"""Helpers that the text operators share: Arrow row mapping, written intermediates, byte tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tweetlab.session import new_work_dir, ship_package, work_root

_SLICE_ROWS = 1000

_WORD_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))

#: Lower-cases A-Z and turns every ASCII byte that is no letter or digit into a space.
#: Bytes of non-ASCII characters stay, so UTF-8 text keeps its letters.
WORD_TABLE = bytes(b if b in _WORD_BYTES else 32 for b in (bytes([i]).lower()[0] for i in range(256)))


def words_of(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters; null has none."""
    return text.translate(WORD_TABLE).split() if text else []


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def without(df: DataFrame, names: Sequence[str]) -> list[str]:
    """The columns of ``df`` but for those called like ``names``, in any letter case."""
    taken = {n.lower() for n in names}
    return [c for c in df.columns if c.lower() not in taken]


def map_texts(df: DataFrame, text: str, added: T.StructType,
              start: Callable[[], Callable[[list[bytes | None]], list[Sequence]]]) -> DataFrame:
    """``df`` with columns computed from the UTF-8 bytes of its text column.

    ``start`` runs once per task and returns the function that turns a list of texts
    into one sequence of values for each field of ``added``. A column of ``df`` named
    like an added one is replaced. No shuffle; a task holds one Arrow batch at a time.
    """
    ship_package(df.sparkSession)
    kept = without(df, added.names)
    places = [df.columns.index(c) for c in kept]
    at = df.columns.index(text)
    schema = T.StructType([*(df.schema[i] for i in places), *added.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        apply, arrow = start(), to_arrow_schema(added)
        for whole in batches:
            for first in range(0, whole.num_rows, _SLICE_ROWS):
                batch = whole.slice(first, _SLICE_ROWS)
                values = apply(batch.column(at).cast(pa.binary()).to_pylist())
                new = [v if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(values, arrow, strict=True)]
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in places), *new],
                                                 names=schema.names)

    return df.mapInArrow(run, schema)


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the cluster's shared work folder and read back.

    Later stages then start from files that any executor can read, so a lost executor
    costs only its running tasks, and nothing upstream is computed twice.
    """
    spark = df.sparkSession
    work_root(spark)
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
