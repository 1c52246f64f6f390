"""Column profiling: share of missing values per top-level column."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

log = logging.getLogger(__name__)


def null_profile(df: DataFrame) -> DataFrame:
    """``column_name, position, null_pct`` for every top-level column, in table order.

    One aggregation pass computes every column's null count. A struct is missing only
    when it is null itself; an empty array or string is present; NaN counts as missing
    for floating columns. An empty table gives null percentages.
    """
    fields = df.schema.fields
    missing = []
    for f in fields:
        c = F.col(f"`{f.name}`")
        cond = c.isNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cond = cond | F.isnan(c)
        missing.append(F.count_if(cond).alias(f"_m{len(missing)}"))
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *missing)
    rows = [
        F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("position"),
                 F.try_divide(F.col(f"_m{i}") * F.lit(100.0), F.col("_rows")).alias("null_pct"))
        for i, f in enumerate(fields)
    ]
    return agg.select(F.inline(F.array(*rows)))


def drop_sparse_columns(df: DataFrame, max_null_pct: float = 50.0) -> tuple[DataFrame, DataFrame]:
    """Drop columns strictly more than ``max_null_pct`` percent null.

    Returns the narrowed table and a report ``column_name, position`` of the kept
    columns. The profile is one row per column, so collecting it is bounded by the
    schema, not by the data.
    """
    profile = null_profile(df).collect()
    dropped = [r.column_name for r in profile if r.null_pct is not None and r.null_pct > max_null_pct]
    kept = [(r.column_name, r.position) for r in profile if r.column_name not in dropped]
    if dropped:
        log.info("dropping sparse columns: %s", ", ".join(dropped))
    spark = df.sparkSession
    report = spark.createDataFrame(kept, "column_name string, position int")
    return df.select(*[F.col(f"`{c}`") for c, _ in kept]), report
