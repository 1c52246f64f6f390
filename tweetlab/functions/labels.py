"""Column expressions for sentiment class names and ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tweetlab.functions.text import trim_ws

# The sentiment classes in id order: Negative is 0, Neutral 1, Positive 2.
CLASSES: tuple[str, ...] = ("Negative", "Neutral", "Positive")
DEFAULT_CLASS = "Neutral"
ERROR_PREFIX = "Error:"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _class_array(classes: Sequence[str]) -> Column:
    return F.array(*[F.lit(c) for c in classes])


def capitalise(col: Column | str) -> Column:
    """Trim white space, upper-case the first character and lower-case the rest."""
    t = trim_ws(_c(col))
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))


def normalize_label(col: Column | str, classes: Sequence[str] = CLASSES,
                    default: str = DEFAULT_CLASS) -> Column:
    """Capitalised answer when it is a class name, else ``default`` (also for null)."""
    cap = capitalise(col)
    return F.when(cap.isin(*classes), cap).otherwise(F.lit(default))


def is_error_label(col: Column | str) -> Column:
    """True when a stored label is an error string (case-sensitive, untrimmed)."""
    return _c(col).startswith(ERROR_PREFIX)


def encode_label(col: Column | str, classes: Sequence[str] = CLASSES) -> Column:
    """Class id of an exact class name, else -1 (also for null)."""
    pos = F.array_position(_class_array(classes), _c(col))
    return (F.coalesce(pos, F.lit(0)) - 1).cast("int")


def decode_label(col: Column | str, classes: Sequence[str] = CLASSES) -> Column:
    """Class name of an id; null when the id is null or out of range."""
    idx = _c(col).cast("int")
    in_range = (idx >= 0) & (idx < len(classes))
    return F.when(in_range, F.element_at(_class_array(classes), idx + 1))


def argmax(col: Column | str) -> Column:
    """0-based index of the greatest array element, the lowest index on ties."""
    arr = _c(col)
    return (F.array_position(arr, F.array_max(arr)) - 1).cast("int")
