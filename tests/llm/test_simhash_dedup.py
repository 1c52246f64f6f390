import random
import re

import numpy as np
import xxhash

from tweetlab.llm import simhash_dedup
from tweetlab.operators.components import components
from tweetlab.llm.simhash_dedup import (drop_near_duplicates, fingerprint, near_duplicate_groups, near_pairs,
                                        shingle_hashes)


def smallest_reachable(nodes, linked):
    out = {}
    for n in sorted(nodes):
        if n not in out:
            todo = [n]
            out[n] = n
            while todo:
                a = todo.pop()
                for b in nodes:
                    if b not in out and linked(a, b):
                        out[b] = n
                        todo.append(b)
    return out


def slow_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    h = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if sum(x >> b & 1 for x in h) * 2 > len(h))


def test_fingerprints():
    rng = random.Random(4)
    for n in (0, 1, 2, 3, 4, 50, 300):
        text = "".join(rng.choice(["A", "be", "Éa", "x y", "."]) + rng.choice([" ", "\n", "\t\x0b "]) for _ in range(n))
        assert fingerprint(shingle_hashes(text.encode())) == slow_fingerprint(text)
    assert fingerprint(shingle_hashes(None)) == 0


def close(a, b):
    return ((a ^ b) & (1 << 64) - 1).bit_count() <= 3


def test_links_connect_what_is_near(spark):
    rng = random.Random(6)
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    values = {0, -1}
    for _ in range(25):
        centre = rng.getrandbits(64)
        for _ in range(14):
            flips = rng.sample(range(64), rng.randint(0, 6))
            values.add(signed(centre ^ sum(1 << f for f in flips)))
    for _ in range(60):
        values.add(signed((7 << 60) ^ rng.getrandbits(6) ^ 1 << rng.randrange(64)))
    want = smallest_reachable(values, close)
    frame = spark.createDataFrame([(v,) for v in values] + [(0,), (None,)], "simhash long")
    pairs = near_pairs(frame)
    assert all(close(r.a, r.b) for r in pairs.collect())
    got = {r.node: r.component for r in components(pairs).collect()}
    assert {v: got.get(v, v) for v in values} == want


def test_large_meeting_points_give_the_same_groups():
    rng = random.Random(8)
    for block in range(4):
        point = rng.getrandbits(64) & ~(0xFFFF << 16 * block) | (block + 1) << 16 * block
        outside = [i for i in range(64) if i // 16 != block]
        values = set()
        for _ in range(150):
            low = sum(1 << b for b in rng.sample(range(12), rng.randint(0, 5))) << 16 * block
            values.add(point & ~(0xFFFF << 16 * block) ^ low ^ (1 << rng.choice(outside)) * rng.randint(0, 1))
        value = np.array(sorted(values), np.uint64)
        at = np.full(len(value), point, np.uint64)
        pairs = simhash_dedup.links_at_points(at, value).tolist()
        assert len(value) > 64 and all(close(a, b) for a, b in pairs)
        own = {frozenset(p) for p in pairs}
        base = point & ~(0xFFFF << 16 * block)
        agree = lambda v: v & ~(0xFFFF << 16 * block) == base
        got = smallest_reachable(values, lambda a, b: frozenset((a, b)) in own)
        for a in values:
            for b in values:
                if close(a, b) and (agree(a) or agree(b) or (a ^ b) >> 16 * block & 0xFFFF in {0, *(1 << i for i in range(16))}):
                    assert got[a] == got[b]


def test_groups_of_documents(spark):
    rng = random.Random(9)
    base = [" ".join(rng.choice("abcdefghijklmnop") * rng.randint(1, 4) for _ in range(200)) for _ in range(12)]
    texts = [t.replace("aa", "zz", n) for t in base for n in range(4)] + [None, "", " \n", "one", "ONE"]
    rows = [(i * 3 % 101, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [rows[0]], "doc_id long, text string, Simhash string")
    prints = {i: slow_fingerprint(t) for i, t, _ in rows}
    want = smallest_reachable(set(prints), lambda a, b: close(prints[a], prints[b]))
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(rows) + 1 and {r.doc_id: r.component_id for r in got} == want
    kept = drop_near_duplicates(docs.union(spark.createDataFrame([(None, "one", "y")], docs.schema)))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(want.values()))
    assert kept.filter("doc_id is null").count() == 1
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_where_keys_repeat(spark):
    rng = random.Random(12)
    a, b, c, d = (" ".join(str(rng.randrange(10**6)) for _ in range(50)) for _ in range(4))
    rows = [(3, b), (5, a), (5, b), (5, b), (7, c), (7, d), (7, d), (8, c)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == sorted([(3, b), (5, a), (7, c), (7, d)])


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100)] + [(500, i) for i in range(501, 700)] + [(7, 7), (900, 900), (3, 2)]
    rng = random.Random(1)
    rng.shuffle(edges)
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 if i <= 100 else 500 for i in [*range(101), *range(500, 700)]}
