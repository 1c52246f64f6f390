"""Joining rows to one fact per key where a single key may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key with more than one in so many rows is hot; there are never more hot keys than that.
HOT_SHARE = 1_000


def join_facts(rows: DataFrame, facts: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` with the columns of ``facts``, which has one row per key and the key's number of rows in ``size``.

    A shuffle would bring all rows of a hot key into one task. Its fact is sent to the rows
    instead, wherever they are; only the rows of other keys are shuffled. ``facts`` is read
    three times, so it should be a written table.
    """
    total = facts.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) > total / HOT_SHARE
    hot = F.broadcast(facts.filter(is_hot))
    rest = rows.join(hot.select(*keys), keys, "left_anti").join(facts.filter(~is_hot), keys)
    return rows.join(hot, keys).unionByName(rest)
