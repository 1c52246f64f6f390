"""All people, addresses and numbers here are made up for the tests."""

import random
import re
from itertools import product

from pyspark.sql import functions as F

from tweetlab.llm import pii_surrogates
from tweetlab.llm.pii_surrogates import GIVEN_NAMES, exchanged_names, replace_pii, surrogate_collisions

KEY = "a key made up for the tests"


def luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10


def replaced(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: r for r in replace_pii(docs, KEY).collect()}


def test_formats_and_kinds(spark):
    texts = ["é und.34@mail7.example.com x", "call +1 (017) 555-7713 now", "4111 1111 1111 1111.", "at 10.0.255.7,",
             "id 123456789", "Mr. Smith and Anna Smith", "Ольга Иванова", "DE44 5001 0517 5407 3249 31", "1.2.3 and 2024"]
    got = replaced(spark, texts)
    kinds = [got[i].pii_kinds for i in range(len(texts))]
    assert kinds == [["email"], ["phone"], ["card"], ["ip"], ["number"], ["name", "name"], ["name"], ["iban"], []]
    shapes = [r"é [a-z]{3}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com\.example x", r"call \+1 \(\d{3}\) \d{3}-\d{4} now",
              r"\d{4} \d{4} \d{4} \d{4}\.", r"at (\d{1,3}\.){3}\d{1,3},", r"id \d{9}",
              r"Mr\. ([A-Z][a-z]{4}) and [A-Z][a-z]+ \1", r"[А-Я][а-яё]+ [А-ЯЁ][а-яё]{6}",
              r"DE\d\d( \d{4}){4} \d\d", r"1\.2\.3 and 2024"]
    for i, shape in enumerate(shapes):
        assert re.fullmatch(shape, got[i].text), got[i].text
        assert i == 8 or got[i].text != texts[i]
    assert luhn(re.sub(r"\D", "", got[2].text)) == 0
    assert got[5].text.split()[3] in GIVEN_NAMES["latin female"].split()
    assert got[6].text.split()[0] in GIVEN_NAMES["cyrillic female"].split()


def test_distinct_and_same_everywhere(spark):
    rng = random.Random(1)
    numbers = [f"{n:09d}" for n in rng.sample(range(1000), 900)]
    ips = [f"10.0.{n // 250}.{n % 250}" for n in range(900)]
    docs = spark.createDataFrame([(" ".join(p),) for p in zip(numbers, ips, strict=False)], "text string")
    words = [w for r in replace_pii(docs, KEY).collect() for w in r.text.split()]
    assert len(set(words)) == 1800 and not set(words) & set(numbers) and surrogate_collisions(docs, KEY).count() == 0
    got = replaced(spark, ["017 555 7713", "(017) 555-7713", "017 555 7713 and 017 555 7713"])
    digits = [re.sub(r"\D", "", got[i].text) for i in range(3)]
    assert digits[0] == digits[1] and digits[2] == digits[0] * 2


def test_respelled_names_never_meet_listed_ones(spark):
    shaped = {"".join(w) for w in product("BCDFGHJKLMNPQRSTVWXYZ", "aeiou", "aeiou", "bcdfghjklmnpqrstvwxyz")}
    names = sorted(shaped | set(" ".join(GIVEN_NAMES.values()).split()))
    docs = spark.createDataFrame([(f"Mr {n}",) for n in names], "text string").repartition(4)
    assert len({r.text for r in replace_pii(docs, KEY).collect()}) == len(names)


def test_parts_of_names_standing_alone(spark):
    texts = ["Anna Smith came. Smith's dog saw Anna, not Smithson or Peter. Mr. Smith-Jones: Jones, 123456789 Smith",
             "Smith and Anna", "Smith met Dr. Smith. Dr. who?"]
    got = replaced(spark, texts)
    shape = (r"(?P<a>[A-Z]\w+) (?P<s>[A-Z][a-z]{4}) came. (?P=s)'s dog saw (?P=a), not Smithson or Peter. "
             r"Mr. (?P=s)-(?P<j>[A-Z][a-z]{4}): (?P=j), \d{9} (?P=s)")
    assert re.fullmatch(shape, got[0].text), got[0].text
    assert not re.search(r"Anna|Smith\b|Jones", got[0].text)
    assert got[0].pii_kinds == ["name"] * 5 + ["number", "name"]
    assert (got[1].text, got[1].pii_kinds) == (texts[1], [])
    assert re.fullmatch(r"([A-Z][a-z]{4}) met Dr. \1. Dr. who\?", got[2].text) and got[2].pii_kinds == ["name"] * 2


def test_one_number_however_written(spark):
    forms = ["017 555 7713", "0175557713", "+1 017 555 7713", "+10175557713", "+1 (017) 555-7713", "+421 017 555 7713",
             "+4210175557713"]
    got = replaced(spark, forms)
    digits = [re.sub(r"[^+0-9]", "", got[i].text) for i in range(len(forms))]
    national = digits[0]
    assert national != "0175557713"
    assert digits == [national] * 2 + [f"+1{national}"] * 3 + [f"+421{national}"] * 2


def test_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "10.0.0.1 " * 2000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, PII_kinds string")
    out = replace_pii(docs, KEY)
    assert out.columns == ["doc_id", "text", "pii_kinds"]
    got = sorted((r.doc_id, r.text is None, len(r.pii_kinds)) for r in out.collect())
    assert got == [(1, True, 0), (2, False, 0), (2, False, 0), (3, False, 2000)]
    assert replace_pii(docs.limit(0), KEY).count() == 0


def test_names_of_many_shapes(spark):
    texts = ["Mary McDonald", "Dr. O'Brien", "John F. Kennedy and F. Kennedy", "Priya Sharma", "my name is Uzoma Okafor.", "Dr. J. R. MacLeod",
             "Macron and O'Hara and United States and U.S. law"]
    got = replaced(spark, texts)
    shapes = [r"[A-Z]\w+ Mc[A-Z][a-z]{5}", r"Dr\. O'[A-Z][a-z]{4}", r"[A-Z]\w+ [A-Z]\. ([A-Z][a-z]{6}) and F\. \1", r"[A-Z]\w+ [A-Z][a-z]{5}",
              r"my name is [A-Z][a-z]{4} [A-Z][a-z]{5}\.", r"Dr\. [A-Z]\. [A-Z]\. Mac[A-Z][a-z]{3}"]
    for i, shape in enumerate(shapes):
        assert re.fullmatch(shape, got[i].text), got[i].text
        assert not re.search(r"Mary|Donald|Brien|John|Kennedy|Priya|Sharma|Uzoma|Okafor|Leod", got[i].text) and set(got[i].pii_kinds) == {"name"}
    assert (got[6].text, got[6].pii_kinds) == (texts[6], [])


def test_given_names_are_permuted_by_the_key():
    given = exchanged_names(KEY)
    for names in map(str.split, GIVEN_NAMES.values()):
        assert {given[n] for n in names} == set(names) and all(given[n] != n for n in names)
        moves = {(names.index(given[n]) - i) % len(names) for i, n in enumerate(names)}
        assert len(moves) > 1
    assert len(given) == sum(len(n.split()) for n in GIVEN_NAMES.values()) and given != exchanged_names("another key")


def test_account_numbers_keep_country_and_checksum(spark):
    def checksum(iban):
        plain = iban.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97

    accounts = [f"{10**17 + 7 * i:018d}" for i in range(300)] + ["NWBK60161331926819"]
    ibans = [f"GB{98 - checksum('GB00' + a):02d}{a}" for a in accounts]
    ibans += ["GB00" + accounts[0], "GB12" + accounts[0], "DE44 5001 0517 5407 3249 31"]
    got = replaced(spark, ibans)
    new = [got[i].text for i in range(len(ibans))]
    assert [checksum(n) for n in new[:301]] == [1] * 301 and checksum(new[-1]) == 1 and new[-1].startswith("DE")
    assert all(n[:2] == i[:2] and n[4:] != i[4:] for n, i in zip(new, ibans, strict=True)) and len(set(new)) == len(ibans)


def test_collisions_are_found(spark, monkeypatch):
    docs = spark.createDataFrame([("10.0.0.1 and 10.0.0.2",), ("10.0.0.1",)], "text string")
    assert surrogate_collisions(docs, KEY).count() == 0
    monkeypatch.setattr(pii_surrogates, "_ip", lambda value, key: F.lit("10.9.9.9"))
    assert [tuple(r) for r in surrogate_collisions(docs, KEY).collect()] == [("ip", "10.9.9.9", 2)]
