"""Quality filter: an ordered list of readable threshold rules, learned from labelled texts.

Statistics of every text are computed in column expressions. Rules are then learned one at a
time, by sequential covering: conditions on single statistics are added while they shut out
good texts (growing, on two thirds of the labelled texts), the last ones are taken off again
where they do not hold up on the other third (pruning), and the texts that a finished rule
covers are set aside before the next one is learned. The result is one SQL expression that
Spark evaluates like any other.

Learning reads counts only: every step is one aggregation over the labelled texts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetlab.llm.common import without, written
from tweetlab.operators.parallel import compute_once

_SPACE = r"\x20\x09-\x0D"
#: Words in the windows that are looked for twice.
WINDOW = 5


def _share(part: str, whole: str) -> str:
    return f"coalesce(try_divide({part}, {whole}), 0D)"


#: What rules can be made of: a name, and its value in SQL from the statistics of a text.
MEASURES = {
    "words": "n_words",
    "word_length": _share("word_chars", "n_words"),
    "symbols_per_word": _share("n_symbols", "n_words"),
    "marks_per_word": _share("n_marks", "n_words"),
    "capital_share": _share("n_capitals", "word_chars"),
    "digit_share": _share("n_digits", "word_chars"),
    "distinct_word_share": _share("n_distinct_words", "n_words"),
    "repeated_word_share": _share("n_repeat_words", "n_words"),
    "repeated_line_share": _share("n_dup_lines", "n_lines"),
    "words_per_line": _share("n_words", "n_lines"),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found more than once."""
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(WINDOW))))

    def covered(places: Column) -> Column:
        ahead = F.transform(places, lambda at, i: F.least(F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(ahead, F.lit(0), lambda total, n: total + n)

    def twice(sorted_: Column) -> Column:
        same = lambda x, j: F.coalesce(F.get(sorted_, j)["window"] == x["window"], F.lit(False))
        # An index of -1 gives null, like one behind the end.
        found = F.filter(sorted_, lambda x, i: same(x, i - 1) | same(x, i + 1))
        return _let(F.sort_array(F.transform(found, lambda x: x["at"])), covered)

    def count(w: Column) -> Column:
        pairs = F.sort_array(F.transform(w, lambda x, i: F.struct(x.alias("window"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(_let(pairs, twice))

    return F.when(F.size(words) < WINDOW, F.lit(0)).otherwise(_let(windows, count))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with whole-number statistics of every whole text.

    Words are separated by ASCII white space, lines by line feeds. ``word_chars`` counts the
    characters in words, ``n_symbols`` the characters ``#*$%&|<>``, ``n_marks`` other
    punctuation, ``n_lines`` lines with a word and ``n_dup_lines`` those of them that equal an
    earlier one. ``n_repeat_words`` counts the words that lie in windows of five words found
    twice or more.

    A null text has the statistics of an empty one, all 0. Repeated rows get a result each.
    Input columns named like a result column are replaced. No shuffle and no Python workers.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    count = lambda pattern: F.regexp_count(whole, F.lit(pattern))
    words = F.regexp_extract_all(whole, F.lit(f"[^{_SPACE}]+"), F.lit(0))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    of_words = _let(words, lambda w: F.struct(F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct"),
                                              _repeated_words(w).alias("repeated")))
    of_lines = _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    found = {
        "n_words": F.col("_words.n"), "n_distinct_words": F.col("_words.distinct"), "n_repeat_words": F.col("_words.repeated"),
        "n_lines": F.col("_lines.n"), "n_dup_lines": F.col("_lines.n") - F.col("_lines.distinct"),
        "word_chars": F.col("_chars"), "n_symbols": F.col("_symbols"), "n_marks": F.col("_marks"),
        "n_capitals": F.col("_capitals"), "n_digits": F.col("_digits"),
    }
    kept = [F.col(f"`{c}`") for c in without(docs, [*found, "_words", "_lines", "_chars", "_symbols", "_marks",
                                                    "_capitals", "_digits"])]
    read = compute_once(docs.select(
        *kept, of_words.alias("_words"), of_lines.alias("_lines"), (F.length(whole) - count(f"[{_SPACE}]")).alias("_chars"),
        count("[#*$%&|<>]").alias("_symbols"), count(r"[\p{P}&&[^#*%&]]").alias("_marks"),
        count(r"\p{Lu}").alias("_capitals"), count(r"\p{N}").alias("_digits")))
    return read.select(*kept, *(c.cast("long").alias(name) for name, c in found.items()))


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    cut: float

    def sql(self) -> str:
        return f"{MEASURES[self.measure]} {'>' if self.above else '<='} {self.cut!r}D"

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class Learning:
    """Settings of the learner.

    A rule needs ``precision`` among the texts kept for pruning and ``least`` bad texts there.
    For each measure, thresholds lie halfway between neighbours among ``cuts`` quantiles of the
    bad and as many of the good texts.
    """

    rules: int = 12
    conditions: int = 4
    precision: float = 0.95
    least: int = 3
    cuts: int = 16


def rule_sql(rules: Sequence[Rule]) -> str:
    """The number, from 1, of the first rule that a text meets; null for a text that meets none."""
    cases = "".join(f" WHEN {' AND '.join(c.sql() for c in rule)} THEN {i}" for i, rule in enumerate(rules, 1))
    return f"CASE{cases} END" if rules else "CAST(NULL AS INT)"


def _holds(rule: Rule, places: dict[tuple[str, float], int]) -> Column:
    """The rule over binned measures, where bin i holds the values above i cuts."""
    found = F.lit(True)
    for c in rule:
        over = F.col(c.measure) > places[c.measure, c.cut]
        found &= over if c.above else ~over
    return found


def _best_condition(cells: DataFrame, cuts: dict[str, list[float]]) -> tuple[Condition | None, int, int]:
    """The condition with the greatest information gain, and how many bad and good texts there were before it."""
    by_bin = F.inline(F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).alias("bin")) for m in cuts)))
    rows = cells.select("bad", "good", by_bin).groupBy("measure", "bin").agg(F.sum("bad"), F.sum("good")).collect()
    sizes = {(m, b): (bad, good) for m, b, bad, good in rows}
    all_bad, all_good = (sum(s[i] for (m, _), s in sizes.items() if m == "words") for i in (0, 1))
    best, best_gain = None, 0.0
    for measure, values in cuts.items():
        below_bad = below_good = 0
        for i, cut in enumerate(values):
            bad, good = sizes.get((measure, i), (0, 0))
            below_bad, below_good = below_bad + bad, below_good + good
            for above, b, g in ((False, below_bad, below_good), (True, all_bad - below_bad, all_good - below_good)):
                gain = b * (log2(b / (b + g)) - log2(all_bad / (all_bad + all_good))) if b else 0.0
                if gain > best_gain * (1 + 1e-9):
                    best, best_gain = Condition(measure, above, cut), gain
    return best, all_bad, all_good


def learn_rules(labelled: DataFrame, bad: Column, key: str, how: Learning = Learning()) -> list[Rule]:
    """Rules that texts meeting ``bad`` meet and others do not, in the order to try them.

    ``labelled`` has the columns of :func:`text_statistics` and a ``key``, whose hash sets a
    third of the rows aside for pruning. Rows for which ``bad`` is null are ignored. Without
    bad or good rows there are no rules.
    """
    prunes = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(3)) == 0
    values = (F.expr(sql).cast("double").alias(m) for m, sql in MEASURES.items())
    rows = written(labelled.select(bad.alias("is_bad"), prunes.alias("prunes"), *values).filter("is_bad IS NOT NULL"),
                   "labelled")
    steps = [(i + 0.5) / how.cuts for i in range(how.cuts)]
    seen = rows.agg(*(F.percentile_approx(F.when(F.col("is_bad") == side, F.col(m)), steps, 10_000).alias(f"{m}_{side}")
                      for m in MEASURES for side in (True, False))).first()
    if any(seen[f"words_{side}"] is None for side in (True, False)):
        return []
    cuts = {m: [(a + b) / 2 for a, b in pairwise(sorted({*seen[f"{m}_True"], *seen[f"{m}_False"]}))] for m in MEASURES}
    places = {(m, cut): i for m, values in cuts.items() for i, cut in enumerate(values)}
    binned = (sum(((F.col(m) > c).cast("int") for c in values), F.lit(0)).alias(m) for m, values in cuts.items())
    left = written(rows.select("is_bad", "prunes", *binned).groupBy("prunes", *MEASURES)
                   .agg(F.count_if("is_bad").alias("bad"), F.count_if(~F.col("is_bad")).alias("good")), "cells")
    rules: list[Rule] = []
    while len(rules) < how.rules:
        rule: Rule = ()
        while len(rule) < how.conditions:
            one, n_bad, n_good = _best_condition(left.filter(~F.col("prunes") & _holds(rule, places)), cuts)
            if one is None or not n_good:
                break
            rule += (one,)
        if not rule:
            break
        parts = [rule[:n] for n in range(1, len(rule) + 1)]
        sums = left.filter("prunes").agg(*(F.coalesce(F.sum(F.when(_holds(p, places), F.col(side))), F.lit(0))
                                           for p in parts for side in ("bad", "good"))).first()
        tested = [(b, g, p) for b, g, p in zip(sums[::2], sums[1::2], parts, strict=True)
                  if b >= how.least and b >= how.precision * (b + g)]
        if not tested:
            break
        rule = max(tested, key=lambda t: (t[0] - t[1]) / (t[0] + t[1]) + 1e-6 * t[0] / (1 + max(sums[::2])))[2]
        rules.append(rule)
        left = left.filter(~_holds(rule, places))
    return rules


def apply_rules(statistics: DataFrame, rules: Sequence[Rule], result: str = "rejected_by") -> DataFrame:
    """``statistics`` with the number of the first rule that each text meets, null where it meets none."""
    return statistics.select(*(F.col(f"`{c}`") for c in without(statistics, [result])), F.expr(rule_sql(rules)).alias(result))
