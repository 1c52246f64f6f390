import random
import re

from tweetlab.llm.decontamination import PatternSearch, mark_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, size):
    w, hit, found = words(text), set(), set()
    for item, item_text in items:
        i = words(item_text)
        for s in range(max(1, len(i) - size + 1)) if i and item is not None else ():
            run = i[s:s + size]
            for at in range(len(w) - len(run) + 1):
                if w[at:at + len(run)] == run:
                    hit.update(range(at, at + len(run)))
                    found.add(str(item))
    return len(w), len(hit), sorted(found)


def test_search_finds_every_occurrence():
    rng = random.Random(5)
    for _ in range(200):
        text = bytes(rng.choice(b"ab ") for _ in range(60))
        strings = {bytes(rng.choice(b"ab ") for _ in range(rng.randint(1, 9))) for _ in range(6)}
        want = {(i, s) for s in strings for i in range(len(text)) if text.startswith(s, i)}
        got = list(PatternSearch(strings).find(text))
        assert len(got) == len(set(got)) and set(got) == want


def test_marks_equal_brute_force_in_one_pass_and_in_several(spark):
    rng = random.Random(7)
    vocabulary = ["a", "b", "The", "é", "x1"]
    text = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", ", ", "\n"]) for _ in range(n))
    items = [(i, text(rng.randint(0, 9))) for i in range(12)] + [(None, "a b a b"), (12, None), (3, "x1 é"), (3, "x1 é")]
    docs = [(i, text(rng.randint(0, 80))) for i in range(30)] + [(30, None), (31, ""), (31, ""), (32, items[0][1] * 40)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame([(*d, "old") for d in docs], "doc_id long, text string, N_HIT string")
    want = sorted((d, *brute_force(t, items, 5)) for d, t in docs)
    for pass_chars in (10**6, 60):
        rows = mark_contamination(frame, bench, window_words=5, hit_share=0.5, pass_chars=pass_chars).collect()
        assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in rows) == want
        assert all(r.contaminated == (r.n_hit > 0 and 2 * r.n_hit >= r.n_words) for r in rows)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    bench = spark.createDataFrame([], "item_id long, text string")
    row = mark_contamination(docs, bench).first()
    assert (row.n_words, row.n_hit, row["items"], row.contaminated) == (2, 0, [], False)
    assert mark_contamination(docs.limit(0), bench).count() == 0
