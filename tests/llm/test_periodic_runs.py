import random

import numpy as np
import pytest

from tweetlab.llm.periodic_runs import find_runs, mark_runs


def brute_force(words, least=12):
    """Every maximal stretch with a period, tried for each period in turn."""
    words, found = np.unique(np.array(words, str), return_inverse=True)[1], {}
    for p in range(1, len(words) // 2 + 1):
        same = np.r_[False, words[:-p] == words[p:], False]
        starts, ends = np.flatnonzero(np.diff(same.astype(int)) == 1), np.flatnonzero(np.diff(same.astype(int)) == -1)
        for a, b in zip(starts.tolist(), (ends + p).tolist(), strict=True):
            if b - a >= max(least, 2 * p):
                found.setdefault((a, b), p)
    return sorted((a, b - a, p) for (a, b), p in found.items())


def collapsed(words, runs):
    repeats = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in repeats)


def texts():
    rng = random.Random(7)
    for _ in range(400):
        alphabet, n = rng.choice([1, 2, 2, 3, 5, 60]), rng.choice([0, 1, 11, 12, 13, 40, 90, 250])
        words = [f"w{rng.randrange(alphabet)}" for _ in range(n)]
        if n and rng.random() < 0.5:
            a, p = rng.randrange(n), rng.randint(1, 1 + n // 2)
            words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
        yield words


def test_runs_equal_brute_force(spark):
    words = list(texts())
    docs = spark.createDataFrame([(i, "\t ".join(w)) for i, w in enumerate(words)], "doc_id long, text string")
    for row in mark_runs(docs).collect():
        want = brute_force(words[row.doc_id])
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == collapsed(words[row.doc_id], want)


def test_other_least_length():
    for words in texts():
        stream = np.array([int(w[1:]) for w in words] + [-1])
        assert [tuple(r) for r in find_runs(stream, len(words), 5).tolist()] == brute_force(words, 5)


@pytest.mark.parametrize("period", [1, 7, 3_000, 450_000])
def test_long_text_is_one_run(period):
    words = np.r_[np.arange(1_000_000) % period, -1]
    assert find_runs(words, 1_000_000).tolist() == [[0, 1_000_000, period]]


def test_nulls_repeats_white_space_and_clashing_names(spark):
    line = "a b " * 12
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\x0b", "x"), (4, line, "x"), (4, line, "x"), (5, "é " * 11, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string")
    got = mark_runs(docs)
    assert got.columns == ["doc_id", "text", "runs", "collapsed"]
    assert sorted((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in got.collect()) == [
        (1, [], None), (2, [], ""), (3, [], ""), (4, [(0, 12, 1)], "a b"), (4, [(0, 12, 1)], "a b"),
        (5, [], " ".join("é" * 11))]
    assert mark_runs(docs.limit(0)).count() == 0
