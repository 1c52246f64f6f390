"""Licence statements in texts, found with ordered signature rules in column expressions only.

A text without any rule's keyword costs one regular expression. Otherwise the text is brought
to normal form and only the rules whose keyword it holds are tried. Detections are then
ordered by place, and one that lies inside another of the same or a better priority is
suppressed, so "GNU Lesser General Public License" does not also count as plain GPL.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetlab.llm.common import lower_ascii, without
from tweetlab.llm.license_rules import CONFIDENCE, RULES, Rule
from tweetlab.operators.parallel import compute_once

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Items that are merged one after another before blocks of them are.
_BLOCK = 64
_DETECTION = "array<struct<first:int,end:int,priority:int,label:string,base:boolean>>"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _running(items: Column, kind: str, merge: Callable[[Column, Column], Column]) -> Column:
    """Each item merged with all before it.

    An array grows by being copied, so items are merged block by block, and then the blocks:
    the work for n items is that of n * (_BLOCK + n / _BLOCK / _BLOCK) copies, not of n * n.
    """
    def scan(values: Column) -> Column:
        return F.aggregate(values, F.array().cast(f"array<{kind}>"), lambda done, x: F.concat(done, F.array(
            F.when(F.size(done) == 0, x).otherwise(merge(F.get(done, F.size(done) - 1), x)))))

    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / _BLOCK).cast("int")),
                         lambda b: scan(F.slice(items, b * _BLOCK + 1, F.lit(_BLOCK))))
    return _let(blocks, lambda parts: _let(
        scan(F.transform(parts, lambda p: F.get(p, F.size(p) - 1))),
        lambda totals: F.flatten(F.transform(parts, lambda p, i: F.when(i == 0, p).otherwise(
            F.transform(p, lambda x: merge(F.get(totals, i - 1), x)))))))


def _places(normal: Column, rule: Column) -> Column:
    """All detections of one rule, as word positions.

    The text is cut at the rule's matches; words in the pieces before a match give its place.
    """
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    cut = F.struct(F.transform(F.split(normal, pattern, -1), _spaces).alias("gaps"),
                   F.transform(F.regexp_extract_all(normal, pattern, F.lit(0)), _spaces).alias("inside"))

    def walk(c: Column) -> Column:
        steps = F.transform(c["inside"], lambda _, i: F.get(c["gaps"], i) + F.coalesce(F.get(c["inside"], i - 1), F.lit(0)))
        detections = lambda after: F.transform(after, lambda at, i: F.struct(
            (at - 1).alias("first"), (at + F.get(c["inside"], i)).alias("end"), rule["priority"].alias("priority"),
            rule["label"].alias("label"), rule["base"].alias("base")))
        return F.when(F.size(c["inside"]) > 0, _let(_let(steps, lambda s: _running(s, "int", lambda a, b: a + b)), detections))

    return _let(cut, walk)


def _kept(found: Column) -> Column:
    """Detections that lie in no other of the same or a better priority.

    In order of start, the furthest end so far for each priority decides.
    """
    ordered = F.array_sort(F.transform(found, lambda d: F.struct(
        d["first"].alias("first"), (-d["end"]).alias("back"), d["priority"].alias("priority"),
        d["label"].alias("label"))))
    priorities = F.sequence(F.lit(0), F.lit(len(CONFIDENCE) - 1))
    # A detection reaches to its end for its own priority and all worse ones.
    reach = lambda d: F.transform(priorities, lambda p: F.when(p >= d["priority"], -d["back"]).otherwise(F.lit(-1)))

    def judge(rows: Column) -> Column:
        reached = _let(F.transform(rows, reach), lambda r: _running(r, "array<int>", lambda a, b: F.zip_with(a, b, lambda x, y: F.greatest(x, y))))
        return _let(reached, lambda r: F.filter(
            rows, lambda d, i: F.coalesce(F.get(F.get(r, i - 1), d["priority"]) < -d["back"], F.lit(True))))

    return F.when(F.size(found) < 2, ordered).otherwise(_let(ordered, judge))


def scan_licenses(docs: DataFrame, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """``docs`` with the licence statements of every whole text.

    Adds ``n_words``; ``base_places``, the sorted first words (from 0) of all base phrases,
    suppressed or not; ``base_labels``, their distinct labels; ``labels``, those and the
    labels of all detections that were not suppressed, sorted; and ``score``, the confidence
    of the best detection, 0 without any.

    A null or empty text has no words and empty lists. Repeated rows get a result each.
    Input columns named like a result column are replaced. No shuffle and no Python workers.
    """
    results = ("n_words", "base_places", "base_labels", "labels", "score")
    work = ("_license_text", "_license_found", "_license_kept", "_license_base")
    kept = [F.col(f"`{c}`") for c in without(docs, [*results, *work])]
    keywords = "|".join(sorted({r.keyword for r in rules}))
    table = F.from_json(F.lit(json.dumps([r._asdict() for r in rules])),
                        "array<struct<label:string,keyword:string,pattern:string,priority:int,base:boolean>>")
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    normal = F.when(whole.rlike(f"(?i){keywords}"),
                    F.concat(F.lit(" "), F.trim(F.regexp_replace(lower_ascii(whole), _GAP, " ")), F.lit(" ")))
    read = compute_once(docs.select(*kept, F.regexp_count(whole, F.lit(_WORD_ANY_CASE)).cast("long").alias("n_words"),
                                    normal.alias("_license_text")))
    line = F.col("_license_text")
    present = F.array_distinct(F.regexp_extract_all(line, F.lit(f"(?<= )({keywords})(?= )"), F.lit(1)))
    found = _let(present, lambda words: F.flatten(F.filter(F.transform(
        F.filter(table, lambda r: F.array_contains(words, r["keyword"])), lambda r: _places(line, r)),
        lambda f: f.isNotNull())))
    read = compute_once(read.withColumn("_license_found", F.coalesce(F.when(line.isNotNull(), found),
                                                                     F.array().cast(_DETECTION))).drop("_license_text"))
    every = F.col("_license_found")
    read = compute_once(read.withColumn("_license_kept", _kept(every))
                        .withColumn("_license_base", F.filter(every, lambda d: d["base"])))
    base, left = F.col("_license_base"), F.col("_license_kept")
    labels = lambda found: F.transform(found, lambda d: d["label"])
    best = F.array_min(F.transform(left, lambda d: d["priority"]))
    score = F.get(F.lit([CONFIDENCE[p] for p in sorted(CONFIDENCE)]), best)
    return read.select(
        *kept, "n_words",
        F.array_sort(F.transform(base, lambda d: d["first"].cast("long"))).alias("base_places"),
        F.array_sort(F.array_distinct(labels(base))).alias("base_labels"),
        F.array_sort(F.array_distinct(F.concat(labels(base), labels(left)))).alias("labels"),
        F.coalesce(score, F.lit(0.0)).alias("score"))
