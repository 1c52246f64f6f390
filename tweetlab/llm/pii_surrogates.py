"""Personal data in texts replaced by keyed surrogates, in column expressions only.

A surrogate is a keyed rearrangement of the value itself: digits become digits, vowels and
consonants stay such in their own script and case, and separators stay. The mapping can be
undone with the key, so two different values never share a surrogate, and the same value gets
the same one in every document, without a table of all values. Given names are exchanged
within their own list, which keeps gender and script. A phone number gets the same digits with
or without separators and country code, and account numbers keep their country and a valid
checksum. :func:`surrogate_collisions` checks over a corpus that no two values meet.
"""

from __future__ import annotations

import hmac
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tweetlab.llm.common import without
from tweetlab.operators.parallel import compute_once

#: Given names by script and gender; a name is replaced by another of its list.
GIVEN_NAMES = {
    "latin female": "Anna Maria Emma Julia Laura Sarah Sophie Claire Camille Lucía Carmen Elena Marta Ingrid Greta Heidi "
                    "Alice Emily Olivia Charlotte Isabel Nora Jane Mary Linda Susan Karen Nancy Petra Monika "
                    "Priya Anjali Fatima Aisha Yuki Sakura Chiara Giulia Ana Beatriz Zofia Ayşe",
    "latin male": "John James Robert Michael William David Thomas Peter Paul Daniel Pierre Jean Louis Antoine Hans "
                  "Klaus Jürgen Stefan Carlos Juan Miguel Pablo Diego Javier George Henry Oliver Samuel Walter Frank "
                  "Raj Arjun Mohammed Ahmed Hiroshi Kenji Marco Giovanni João Pedro Piotr Mehmet",
    "cyrillic female": "Анна Мария Елена Ольга Наталья Татьяна Ирина Светлана Екатерина Юлия",
    "cyrillic male": "Иван Александр Дмитрий Сергей Андрей Алексей Михаил Николай Владимир Павел",
    "greek female": "Μαρία Ελένη Κατερίνα Σοφία Άννα Γεωργία",
    "greek male": "Γιώργος Δημήτρης Κώστας Νίκος Γιάννης Παύλος",
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora"

#: Characters change places only within one of these.
_ALPHABETS = (
    "0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ",
    "áàâäãåæéèêëíìîïóòôöõøœúùûüýÿ", "çñß", "ÁÀÂÄÃÅÆÉÈÊËÍÌÎÏÓÒÔÖÕØŒÚÙÛÜÝ", "ÇÑ",
    "аеёиоуыэюя", "бвгджзйклмнпрстфхцчшщъь", "АЕЁИОУЫЭЮЯ", "БВГДЖЗЙКЛМНПРСТФХЦЧШЩЪЬ",
    "αεηιουωάέήίόύώ", "βγδζθκλμνξπρσςτφχψ", "ΑΕΗΙΟΥΩΆΈΉΊΌΎΏ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
)

#: What some family names begin with; it stays as it is.
_PREFIX = r"(?:Ma?c(?=\p{Lu})|[OD]['’](?=\p{Lu}))"
_WORD = rf"{_PREFIX}?\p{{Lu}}\p{{Ll}}+(?:-\p{{Lu}}\p{{Ll}}+)?"
_INITIALS = r"(?: \p{Lu}\.)*"
#: One part of a name, as it also stands alone, or an initial.
_PART = rf"(?<!\p{{L}})(?:{_PREFIX}?\p{{Lu}}\p{{Ll}}+(?!\p{{L}})|\p{{Lu}}(?=\.))"
#: Words that a name follows, whichever name it is.
_INTRODUCED = r"(?<=[Nn]ame is |[Nn]ame: |Name ist |m'appelle |[Mm]e llamo )"
#: Calling codes; none begins another, so the digits alone tell where the code ends.
_COUNTRY = r"^\+(?:[17]|2_[07]|3_[0-469]|4_[013-9]|5_[1-8]|6_[0-6]|8_[1246]|9_[0-58]|[0-9]_[0-9]_[0-9])".replace("_", "[ ().-]*")
_GIVEN = "|".join(" ".join(GIVEN_NAMES.values()).split())
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: What counts as personal data, tried in this order at each place.
KINDS = {
    "email": r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]{1,64}+@[\p{L}0-9-]++(?:\.[\p{L}0-9-]++)+",
    "ip": rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?![0-9]|\.[0-9])",
    "iban": r"(?<![\p{L}0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
    "phone": r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])"
             r"|\+[0-9]{8,15}(?![0-9])",
    "number": r"(?<![0-9])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{9,12})(?![0-9])",
    "name": rf"(?<!\p{{L}})(?=\p{{Lu}})(?:(?:{TITLES.replace(' ', '|')})\.?{_INITIALS} {_WORD}(?:{_INITIALS} {_WORD})?"
            rf"|(?:{_GIVEN}){_INITIALS} {_WORD}|{_INTRODUCED}{_WORD}{_INITIALS} {_WORD})(?!\p{{L}})",
}
_ANY = "|".join(f"(?:{p})" for p in KINDS.values())


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _draw(key: str, tag: str, seen: Column) -> Column:
    """A number below 2^52 that depends on the secret key and on what was written so far."""
    return F.conv(F.substring(F.sha2(F.concat(F.lit(f"{key}\0{tag}\0"), seen), 256), 1, 13), 16, 10).cast("long")


def _chain(parts: Column, key: str, tag: str, never_first: bool = False) -> Column:
    """Each character moved within its alphabet by a draw on the characters already written.

    Knowing the key and the result, the draws and so the characters can be found again one
    after the other. Separators are no part of the draws: a number keeps its surrogate however
    it is grouped. With ``never_first`` the first character always changes.
    """
    alphabets = F.lit(list(_ALPHABETS))

    def step(acc: Column, c: Column) -> Column:
        def moved(home: Column) -> Column:
            n, draw = F.length(home), _draw(key, tag, acc["seen"])
            by = F.when((acc["seen"] == "") & F.lit(never_first), 1 + F.pmod(draw, n - 1)).otherwise(F.pmod(draw, n))
            at = F.pmod(F.position(c, home) - 1 + by, n).cast("int")
            return _let(F.substring(home, at + 1, F.lit(1)), lambda new: F.struct(
                F.concat(acc["out"], new).alias("out"), F.concat(acc["seen"], F.lower(new)).alias("seen")))

        home = F.get(F.filter(alphabets, lambda a: F.contains(a, c)), F.lit(0))
        return F.coalesce(_let(home, lambda h: F.when(h.isNotNull(), moved(h))),
                          F.struct(F.concat(acc["out"], c).alias("out"), acc["seen"].alias("seen")))

    return F.aggregate(parts, F.struct(F.lit("").alias("out"), F.lit("").alias("seen")), step)["out"]


def _characters(text: Column) -> Column:
    return F.filter(F.split(text, ""), lambda c: c != "")


def _scrambled(text: Column, key: str, tag: str) -> Column:
    """Two chained passes, from either end, so that every character depends on all others."""
    once = _chain(_characters(text), key, f"{tag} 1")
    return F.reverse(_chain(_characters(F.reverse(once)), key, f"{tag} 2"))


def _luhn(digits: Column) -> Column:
    """The checksum (0 for a valid card number) of a string of digits."""
    values = F.transform(_characters(F.reverse(digits)), lambda d, i: _let(
        d.cast("int") * (1 + i % 2), lambda v: F.when(v > 9, v - 9).otherwise(v)))
    return F.aggregate(values, F.lit(0), lambda a, v: a + v) % 10


def _card(value: Column, key: str) -> Column:
    """All digits but the last moved, and the last one set so that the checksum is as before."""
    digits = lambda c: F.regexp_replace(c, "[^0-9]", "")
    return _let(_scrambled(F.substring(value, F.lit(1), F.length(value) - 1), key, "card"), lambda head: F.concat(
        head, F.pmod(_luhn(digits(value)) - _luhn(F.concat(digits(head), F.lit("0"))), F.lit(10)).cast("string")))


def _mod_97(text: Column) -> Column:
    """The remainder of a string of digits and capitals, read as one number with A as 10 and Z as 35."""
    return F.aggregate(_characters(F.replace(text, F.lit(" "))), F.lit(0), lambda a, c: F.when(
        c <= "9", a * 10 + F.ascii(c) - 48).otherwise(a * 100 + F.ascii(c) - 55) % 97)


def _iban(value: Column, key: str) -> Column:
    """The country stays, the account is moved, and the check digits are set so that the checksum is as before.

    Check digits that no valid number has stay too, so that they never meet those of another value.
    """
    part = lambda at, n: F.substring(value, F.lit(at), n)
    country, check, account = part(1, F.lit(2)), part(3, F.lit(2)), part(5, F.length(value))
    return _let(_scrambled(account, key, "iban"), lambda new: _let(
        F.pmod(_mod_97(F.concat(account, country, check)) - _mod_97(F.concat(new, country, F.lit("00"))), F.lit(97)),
        lambda c: F.concat(country, F.when(check.isin("00", "01", "99"), check).otherwise(
            F.lpad(F.when(c < 2, c + 97).otherwise(c).cast("string"), 2, "0")), new)))


def _ip(value: Column, key: str) -> Column:
    def turn(octets: Column, tag: str) -> Column:
        return F.aggregate(octets, F.array().cast("array<string>"), lambda acc, o: F.concat(acc, F.array(
            F.pmod(o.cast("long") + _draw(key, tag, F.array_join(acc, ".")), F.lit(256)).cast("string"))))
    return F.array_join(F.reverse(turn(F.reverse(turn(F.split(value, r"\."), "ip 1")), "ip 2")), ".")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_PART), F.lit(0))


def _respelled(text: Column, words: Column, new: Callable[[Column], Column]) -> Column:
    """``text`` with each of its capitalised ``words`` exchanged; where ``new`` is null the word stays."""
    return F.array_join(F.transform(F.split(text, F.lit(_PART), -1), lambda gap, i: _let(F.get(words, i), lambda w: F.concat(
        gap, F.coalesce(new(w), w, F.lit(""))))), "")


def exchanged_names(key: str) -> dict[str, str]:
    """Each given name's surrogate: the next one of its list, in an order that only the key tells."""
    out = {}
    for names in GIVEN_NAMES.values():
        order = sorted(names.split(), key=lambda n: hmac.digest(key.encode(), n.encode(), "sha256"))
        out |= zip(order, order[1:] + order[:1], strict=True)
    return out


def _name_part(word: Column, key: str) -> Column:
    """Titles stay, given names are exchanged within their list, other names are respelled.

    A respelling that is itself a title or a listed name is respelled again until it is none,
    so it can never meet the surrogate of one.
    """
    given = exchanged_names(key)
    listed = [*TITLES.split(), *given]
    taken = lambda w: F.array_contains(F.lit(listed), w)

    def respell(w: Column) -> Column:
        return _let(F.regexp_extract(w, f"^{_PREFIX}", 0), lambda p: F.concat(p, _chain(
            _characters(F.substring(w, F.length(p) + 1, F.length(w))), key, "family", never_first=True)))

    other = F.try_element_at(F.map_from_arrays(F.lit(list(given)), F.lit(list(given.values()))), word)
    free = _let(respell(word), lambda new: F.when(taken(new), F.aggregate(
        F.sequence(F.lit(1), F.lit(len(listed))), new, lambda w, _: F.when(taken(w), respell(w)).otherwise(w))).otherwise(new))
    return F.when(F.array_contains(F.lit(TITLES.split()), word), word).otherwise(F.coalesce(other, free))


def _name(value: Column, key: str) -> Column:
    return _let(_words(value), lambda words: _respelled(value, words, lambda w: _name_part(w, key)))


def _known_parts(entities: Column, key: str) -> Column:
    """Surrogates of the single parts of all names among the entities of a text, as a map."""
    names = F.filter(entities, lambda e: e["kind"] == "name")
    parts = F.array_except(F.flatten(F.transform(names, lambda e: _words(e["value"]))), F.lit(TITLES.split()))
    parts = F.filter(parts, lambda p: F.length(p) > 1)
    return _let(parts, lambda p: F.map_from_arrays(p, F.transform(p, lambda w: _name_part(w, key))))


def _without_parts(piece: Column, known: Column) -> Column:
    """A piece of text between entities, with known parts of names replaced, and their number."""
    return _let(_words(piece), lambda words: _let(
        F.size(F.filter(words, lambda w: F.map_contains_key(known, w))), lambda n: F.struct(
            F.when(n > 0, _respelled(piece, words, lambda w: F.try_element_at(known, w))).otherwise(piece).alias("text"),
            n.alias("n_parts"))))


def _email(value: Column, key: str) -> Column:
    """Every part but the top-level domain moved, under a domain that is reserved for examples."""
    top = F.regexp_extract(value, r"\.[^.]*$", 0)
    return F.concat(_scrambled(F.substring(value, F.lit(1), F.length(value) - F.length(top)), key, "email"),
                    top, F.lit(".example"))


def _phone(value: Column, key: str) -> Column:
    """The country code stays; the rest is moved like a plain number of the same digits."""
    country = F.regexp_extract(value, _COUNTRY, 0)
    return _let(country, lambda c: F.concat(c, _scrambled(F.substring(value, F.length(c) + 1, F.length(value)), key, "number")))


def kind_of(value: Column) -> Column:
    """The first kind whose pattern fits a whole detected value; names may be known by the words before them only."""
    return F.coalesce(*(F.when(value.rlike(f"^(?:{p})$"), F.lit(k)) for k, p in KINDS.items()),
                      F.when(value.rlike("[0-9]"), F.lit("number")).otherwise(F.lit("name")))


def surrogate(value: Column, kind: Column, key: str) -> Column:
    """The replacement of a detected value under a secret key."""
    made = {"email": _email, "ip": _ip, "iban": _iban, "card": _card, "phone": _phone, "name": _name}
    out = _scrambled(value, key, "number")
    for name, make in made.items():
        out = F.when(kind == name, make(value, key)).otherwise(out)
    return out


def _entities(docs: DataFrame, text: str, key: str, kept: list[str]) -> DataFrame:
    whole = F.col(f"`{text}`")
    found = compute_once(docs.select(*(F.col(f"`{c}`") for c in kept), whole.alias("_pii_text"),
                                     F.when(whole.rlike(_ANY), F.regexp_extract_all(whole, F.lit(_ANY), F.lit(0)))
                                     .alias("_pii_values")))
    return compute_once(found.withColumn("_pii_entities", F.transform("_pii_values", lambda v: _let(
        kind_of(v), lambda k: F.struct(k.alias("kind"), v.alias("value"), surrogate(v, k, key).alias("surrogate"))))))


def replace_pii(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal data in its text column replaced, and ``pii_kinds``, what was found.

    A part of a name that also stands alone in the same text gets the surrogate it has within
    the name. ``pii_kinds`` lists the kind of every replaced value in text order. Null and empty texts
    and texts without personal data stay as they are, with an empty list. Repeated rows get
    equal results. An input column called ``pii_kinds`` is replaced. No shuffle, no Python
    workers. Keep ``key`` secret: whoever has it can undo the surrogates.
    """
    kept = without(docs, ["pii_kinds", text, "_pii_text", "_pii_values", "_pii_entities", "_pii_pieces"])
    found = _entities(docs, text, key, kept)
    made = F.col("_pii_entities")
    pieces = F.split(F.col("_pii_text"), F.lit(_ANY), -1)
    found = compute_once(found.withColumn("_pii_pieces", F.when(made.isNotNull(), _let(
        _known_parts(made, key), lambda known: F.transform(pieces, lambda p: F.when(
            F.size(known) > 0, _without_parts(p, known)).otherwise(F.struct(p.alias("text"), F.lit(0).alias("n_parts"))))))))
    clean = F.col("_pii_pieces")
    new = F.array_join(F.transform(clean, lambda p, i: F.concat(p["text"], F.coalesce(F.get(made, i)["surrogate"], F.lit("")))), "")
    kinds = F.filter(F.flatten(F.transform(clean, lambda p, i: F.concat(
        F.array_repeat(F.lit("name"), p["n_parts"]), F.array(F.get(made, i)["kind"])))), lambda k: k.isNotNull())
    text_now = F.when(made.isNull(), F.col("_pii_text")).otherwise(new)
    order = [text_now.alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns if c in kept or c == text]
    return found.select(*order, F.coalesce(kinds, F.array().cast("array<string>")).alias("pii_kinds"))


def surrogate_collisions(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``kind, surrogate, n_values`` of surrogates that stand for several values; there should be none.

    Numbers that differ only in separators are the same one. Entities are made distinct before they are shuffled.
    """
    plain = lambda c: F.when(F.col("kind").isin("iban", "card", "phone", "number"), F.regexp_replace(c, "[ ().-]", "")).otherwise(F.col(c))
    found = _entities(docs, text, key, []).select(F.explode("_pii_entities").alias("e")).select("e.*").distinct()
    return (found.select("kind", plain("value").alias("value"), plain("surrogate").alias("surrogate")).distinct()
            .groupBy("kind", "surrogate").agg(F.count(F.lit(1)).alias("n_values")).filter("n_values > 1"))
