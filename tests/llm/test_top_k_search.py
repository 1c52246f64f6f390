import random

from tweetlab.llm.top_k_search import top_k, whole_components


def brute_force(rows, k):
    ok = {i: v for i, v in rows if i is not None and v and None not in v}
    out = []
    for q, x in ok.items():
        if q % 5 == 0:
            best = sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in ok.items() if i != q and len(y) == len(x))
            out += [(q, r, i, -s) for r, (s, i) in enumerate(best[:k], 1)]
    return sorted(out)


def test_equals_brute_force_with_ties_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, [rng.randint(-3, 3) for _ in range(6)]) for i in range(400)]
    rows += [(400, None), (401, []), (402, [1, None, 2, 3, 4, 5]), (None, [1] * 6), (405, [0] * 6), (410, [1, 2])]
    rows += [(420 + i, [2] * 6) for i in range(60)] + [rows[0]]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, vector array<bigint>, score string")
    for sizes in ({}, {"block_vectors": 50, "block_queries": 20}):
        got = top_k(frame, "vec_id % 5 = 0", 10, **sizes)
        assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, 10)
    assert top_k(frame.limit(0), "true").count() == 0


def test_large_components_stay_exact(spark):
    rows = [(0, [2**40, 1]), (1, [2**20, 7]), (2, [2**20, 6])]
    got = top_k(spark.createDataFrame(rows, "vec_id long, vector array<bigint>"), "vec_id = 0", 2)
    assert [tuple(r) for r in got.orderBy("rank").collect()] == [(0, 1, 1, 2**60 + 7), (0, 2, 2, 2**60 + 6)]


def test_components(spark):
    rows = [([0.5, -0.0001],), ([1.0, None],), ([float("nan")],), ([float("inf")],), (None,), ([],)]
    frame = spark.createDataFrame(rows, "x array<float>")
    assert [r[0] for r in frame.select(whole_components("x")).collect()] == [[512, -1], None, None, None, None, []]
