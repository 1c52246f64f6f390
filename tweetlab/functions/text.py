"""Column expressions for tweet text: Unicode-aware cleaning, trimming and tokenising.

Spark's regex engine is Java's, whose ``\\w`` and ``\\s`` are ASCII-only by default.
The character classes below spell out the Unicode sets explicitly so that accented
letters, digits in other scripts and exotic spaces are treated like Python's
``str`` methods treat them. Every function returns a Column and stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body of a character class matching Unicode white space: tab to carriage return,
# the four information separators, next line, and every space separator (Z).
WS = r"\t-\r\x1c-\x1f\x85\p{Z}"
# Body of a character class matching word characters: letters, numbers, underscore.
WORD = r"\p{L}\p{N}_"
# The delimiters of the classic line word count: space, tab, LF, CR and FF only.
LINE_DELIMITERS = r" \t\n\r\f"

# Patterns of the cleaning chain, applied in this order.
LINK_PATTERN = rf"(?:http|www)[^{WS}]+"
MENTION_PATTERN = rf"@[{WORD}]+"
SYMBOL_PATTERN = rf"[^{WORD}{WS}'!?.,]"
SPACE_RUN_PATTERN = rf"[{WS}]+"
EDGE_SPACE_PATTERN = r"^ | $"
RETWEET_PREFIX_PATTERN = r"^rt "

DEFAULT_MAX_CHARS = 1000


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_ws(col: Column | str) -> Column:
    """Trim Unicode white space at both ends (Spark's ``trim`` only removes spaces)."""
    return F.regexp_replace(_c(col), rf"^[{WS}]+|[{WS}]+$", "")


def clean_text(col: Column | str, max_chars: int = DEFAULT_MAX_CHARS) -> Column:
    """Normalise tweet text for sentiment work.

    Lower-cases, deletes links (an ``http`` or ``www`` and the rest of its
    non-space run, wherever it starts), mentions, and every character that is not
    a word character, white space, apostrophe or ``! ? . ,``; collapses white space,
    drops one leading ``rt `` and keeps the first ``max_chars`` code points. Null
    stays null and a text that cleans to nothing becomes null.
    """
    c = F.lower(_c(col))
    c = F.regexp_replace(c, LINK_PATTERN, "")
    c = F.regexp_replace(c, MENTION_PATTERN, "")
    c = F.regexp_replace(c, SYMBOL_PATTERN, "")
    c = F.regexp_replace(c, SPACE_RUN_PATTERN, " ")
    c = F.regexp_replace(c, EDGE_SPACE_PATTERN, "")
    c = F.regexp_replace(c, RETWEET_PREFIX_PATTERN, "")
    c = F.substring(c, 1, max_chars)
    return F.nullif(c, F.lit(""))


def tokenize(col: Column | str, lowercase: bool = False, delimiters: str = WS) -> Column:
    """Maximal runs of non-delimiter characters, in order; null text gives ``[]``.

    ``split`` would leave empty tokens at the edges, so the tokens are extracted
    instead. ``delimiters`` is a character-class body; the default is Unicode white
    space, and :data:`LINE_DELIMITERS` gives the classic five-character set.
    """
    c = _c(col)
    if lowercase:
        c = F.lower(c)
    tokens = F.regexp_extract_all(c, F.lit(f"[^{delimiters}]+"), 0)
    return F.coalesce(tokens, F.array().cast("array<string>"))


def code_points(col: Column | str) -> Column:
    """Length in code points (Spark counts characters, not UTF-16 units)."""
    return F.length(_c(col))
