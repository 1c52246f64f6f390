import random
import re
import time

from tweetlab.llm.license_rules import BASE_PHRASES, RULES
from tweetlab.llm.license_scan import scan_licenses

CASES = {
    "Licensed under the Apache License, Version 2.0.": ["apache"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl"],
    "GNU Lesser General Public License v2.1": ["gpl", "lgpl"],
    "Licensed under CC BY-NC 4.0.": ["cc-by-nc"],
    "SPDX-License-Identifier: BSD-3-Clause": ["bsd-3-clause"],
    "Released under the MIT licence": ["mit"],
    "the permit license of apache": [],
    "released under Ruby Films": [],
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": ["isc"],
    "you may not use this file except in compliance with the License": ["apache"],
    "xmit license, mit licenses, mit  (license)!": ["mit"],
}


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text):
    w = words(text)
    hits = [(i, label) for label, phrase in BASE_PHRASES.items() for i in range(len(w))
            if w[i:i + len(phrase.split())] == phrase.split()]
    return len(w), sorted(i for i, _ in hits), sorted({x for _, x in hits})


def slow_labels(text):
    """Every rule tried on the whole text, and every detection held against every other."""
    w = words(text)
    line, found = f" {' '.join(w)} ", set()
    for r in RULES:
        for m in re.finditer(f"(?<= )(?:{r.pattern})(?= )", line):
            first = line.count(" ", 0, m.start()) - 1
            found.add((first, first + len(m[0].split()), r.priority, r.label))
    better = lambda a, b: b[2] <= a[2] and b[0] <= a[0] and b[1] >= a[1] and (b[:2] != a[:2] or (b[2], b[3]) < (a[2], a[3]))
    kept = {d[3] for d in found if not any(better(d, other) for other in found)}
    return sorted(kept | set(brute_force(text)[2]))


def test_suppression_equals_all_against_all(spark):
    rng = random.Random(4)
    parts = ["GNU", "Lesser", "General Public", "License", "licence", "licensed under the", "MIT", "CC BY-NC 4.0", "Apache", "version 2",
             "BSD 3-Clause", "SPDX-License-Identifier:", "MPL-2.0", "and", "Creative Commons Attribution", "terms of the"]
    texts = [" ".join(rng.choice(parts) for _ in range(n)) for n in [*range(1, 60)] * 2 + [300]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in scan_licenses(docs).collect():
        assert r["labels"] == slow_labels(texts[r.doc_id]), texts[r.doc_id]


def test_time_does_not_grow_with_the_square(spark):
    docs = spark.createDataFrame([("mit license, gpl " * 40_000,)], "text string")
    start = time.perf_counter()
    row = scan_licenses(docs).first()
    assert len(row.base_places) == 40_000 and row["labels"] == ["mit"]
    assert time.perf_counter() - start < 60


def test_there_are_hundreds_of_rules_and_they_compile():
    assert len(RULES) > 300 and all(re.compile(r.pattern) for r in RULES)


def test_labels_places_and_odd_rows(spark):
    rng = random.Random(1)
    parts = ["MIT", "License", "license", "Apache", "general", "Public", "é", "\n", ", ", " ", "GNU", "licensed under"]
    texts = [*CASES, None, "", "", "mit license " * 3000]
    texts += [" ".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, LABELS string")
    got = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(got) == len(texts)
    for i, t in enumerate(texts):
        assert (got[i].n_words, got[i].base_places, got[i].base_labels) == brute_force(t), t
        assert set(got[i].base_labels) <= set(got[i]["labels"]) and 0 <= got[i].score <= 1
        if t in CASES:
            assert got[i]["labels"] == CASES[t], t
    assert scan_licenses(docs.limit(0)).count() == 0
