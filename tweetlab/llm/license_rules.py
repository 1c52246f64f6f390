"""Signature rules for licence statements, in order of priority.

A rule is a regular expression over a text in normal form: lower-case words with one space
between and around them. Every licence has a few ways to be named, and every way of naming
has its own rule, so one table of names makes several hundred rules.
"""

from __future__ import annotations

from typing import NamedTuple

#: Priorities, best first: a tag made for machines, a grant, a full name, an abbreviation.
TAG, GRANT, NAME, SHORT = 0, 1, 2, 3
CONFIDENCE = {TAG: 1.0, GRANT: 0.95, NAME: 0.8, SHORT: 0.5}


class Rule(NamedTuple):
    label: str
    keyword: str
    pattern: str
    priority: int
    base: bool = False


#: Phrases that always count, wherever their words stand one after the other.
BASE_PHRASES = {"mit": "mit license", "apache": "apache license", "gpl": "general public license"}

#: Label, then the licence's names as patterns over words, then its machine tag.
LICENCES = (
    ("mit", ("mit", "expat", "x11"), "mit"),
    ("mit-0", ("mit no attribution",), "mit 0"),
    ("apache", ("apache(?: software)?",), "apache (?:1 0|1 1|2 0)"),
    ("gpl", ("gnu general public", "gnu gpl", "gpl"), "gpl [123] 0(?: only| or later)?"),
    ("lgpl", ("gnu (?:lesser|library) general public", "gnu lgpl", "lgpl"), "lgpl [23] [01](?: only| or later)?"),
    ("agpl", ("gnu affero general public", "affero general public", "gnu agpl", "agpl"), "agpl [13] 0(?: only| or later)?"),
    ("gfdl", ("gnu free documentation", "gfdl"), "gfdl 1 [123](?: only| or later)?"),
    ("bsd-2-clause", ("bsd 2 clause", "2 clause bsd", "simplified bsd", "freebsd"), "bsd 2 clause"),
    ("bsd-3-clause", ("bsd 3 clause", "3 clause bsd", "new bsd", "modified bsd"), "bsd 3 clause"),
    ("bsd-4-clause", ("bsd 4 clause", "4 clause bsd", "original bsd"), "bsd 4 clause"),
    ("0bsd", ("zero clause bsd", "bsd zero clause"), "0bsd"),
    ("bsd", ("bsd", "berkeley software distribution"), "bsd"),
    ("isc", ("isc", "internet systems consortium"), "isc"),
    ("mpl", ("mozilla public", "mpl"), "mpl [12] [01]"),
    ("epl", ("eclipse public", "epl"), "epl [12] 0"),
    ("edl", ("eclipse distribution",), "edl 1 0"),
    ("cddl", ("common development and distribution", "cddl"), "cddl 1 [01]"),
    ("cpl", ("common public",), "cpl 1 0"),
    ("cpal", ("common public attribution", "cpal"), "cpal 1 0"),
    ("eupl", ("european union public", "eupl"), "eupl 1 [012]"),
    ("cecill", ("cecill", "cecill [abc]"), "cecill (?:[bc]|[12] [01])"),
    ("artistic", ("artistic", "perl artistic"), "artistic [12] 0"),
    ("zlib", ("zlib", "zlib libpng"), "zlib"),
    ("libpng", ("libpng", "png reference library"), "libpng(?: 2 0)?"),
    ("boost", ("boost software", "boost"), "bsl 1 0"),
    ("busl", ("business source",), "busl 1 1"),
    ("sspl", ("server side public", "sspl"), "sspl 1 0"),
    ("elastic", ("elastic",), "elastic 2 0"),
    ("unlicense", ("unlicense",), "unlicense"),
    ("wtfpl", ("do what the fuck you want to public", "wtfpl"), "wtfpl"),
    ("python", ("python software foundation", "psf"), "(?:psf|python) 2 0"),
    ("php", ("php",), "php 3 0[1]?"),
    ("ruby", ("ruby",), "ruby"),
    ("openssl", ("openssl", "openssl ssleay"), "openssl"),
    ("postgresql", ("postgresql",), "postgresql"),
    ("ncsa", ("university of illinois ncsa open source", "ncsa"), "ncsa"),
    ("ms-pl", ("microsoft public", "ms pl"), "ms pl"),
    ("ms-rl", ("microsoft reciprocal", "ms rl"), "ms rl"),
    ("afl", ("academic free",), "afl [123] [0-9]"),
    ("osl", ("open software",), "osl [123] [01]"),
    ("ofl", ("sil open font", "open font"), "ofl 1 [01]"),
    ("odbl", ("open database", "odbl"), "odbl 1 0"),
    ("odc-by", ("open data commons attribution", "odc by"), "odc by 1 0"),
    ("pddl", ("public domain dedication and", "pddl"), "pddl 1 0"),
    ("upl", ("universal permissive",), "upl 1 0"),
    ("vim", ("vim",), "vim"),
    ("w3c", ("w3c software", "w3c software notice and"), "w3c"),
    ("x11", ("x consortium",), "x11"),
    ("ijg", ("independent jpeg group",), "ijg"),
    ("curl", ("curl",), "curl"),
    ("ipl", ("ibm public",), "ipl 1 0"),
    ("apsl", ("apple public source",), "apsl [12] [012]"),
    ("qpl", ("q public",), "qpl 1 0"),
    ("sleepycat", ("sleepycat",), "sleepycat"),
    ("lppl", ("latex project public", "lppl"), "lppl 1 [0123][abc]?"),
    ("beerware", ("beer ware", "beerware"), "beerware"),
    ("openrail", ("openrail", "openrail m", "responsible ai"), "openrail"),
    ("llama", ("llama [0-9 ]*community",), "llama [0-9 ]*community"),
)

#: Creative Commons terms: label, words, abbreviation.
COMMONS = (
    ("cc-by-nc-nd", "attribution non ?commercial no ?deriv(?:ative|ativ)?s?(?: works)?", "by nc nd"),
    ("cc-by-nc-sa", "attribution non ?commercial share ?alike", "by nc sa"),
    ("cc-by-nc", "attribution non ?commercial", "by nc"),
    ("cc-by-nd", "attribution no ?deriv(?:ative|ativ)?s?(?: works)?", "by nd"),
    ("cc-by-sa", "attribution share ?alike", "by sa"),
    ("cc-by", "attribution", "by"),
)

#: Names that mean something else as well; they need the word "licence" behind them.
ORDINARY_WORDS = frozenset(("apache(?: software)?", "artistic", "boost", "curl", "elastic", "php", "postgresql", "python software foundation",
                            "ruby", "sleepycat", "vim", "x consortium", "internet systems consortium", "independent jpeg group"))

#: Sentences that only the licence's own text has: label, keyword, words.
BODIES = (
    ("mit", "granted", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification"),
    ("isc", "granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "granted", "permission is granted to anyone to use this software for any purpose including commercial applications"),
    ("boost", "granted", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("apache", "license", "you may not use this file except in compliance with the license"),
    ("unlicense", "domain", "this is free and unencumbered software released into the public domain"),
)

_VERSION = r"(?:(?: version| v)? v?[0-9](?: [0-9])?)?"
_WORD = r"licen[cs]e"


def _rules() -> list[Rule]:
    out = [Rule(label, "license", phrase, NAME, True) for label, phrase in BASE_PHRASES.items()]
    for label, names, tag in LICENCES:
        out.append(Rule(label, "spdx", f"spdx license identifier {tag}", TAG))
        for name in names:
            suffix = "" if name in ("unlicense", "beerware") else f" {_WORD}"
            ending = suffix if name in ORDINARY_WORDS else f"(?:{suffix})?"
            for keyword in ("licensed", "released", "distributed"):
                out.append(Rule(label, keyword, f"{keyword} under (?:the )?(?:terms of the )?{name}{ending}{_VERSION}", GRANT))
            for keyword in ("license", "licence"):
                out.append(Rule(label, keyword, f"{name} {keyword}{_VERSION}", NAME))
    for label, words, short in COMMONS:
        out += [Rule(label, "spdx", f"spdx license identifier cc {short} [1234] [05]", TAG),
                Rule(label, "cc", f"(?:licensed|released|distributed) under (?:a |the )?cc {short} [1234] [05]", GRANT),
                Rule(label, "cc", f"cc {short} [1234] [05]", SHORT),
                Rule(label, "commons", f"creative commons {words}(?: [1234] [05])?(?: (?:international|unported|generic))?(?: {_WORD})?", NAME)]
    out += [Rule("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?", SHORT),
            Rule("public-domain", "domain", "(?:released|dedicated|placed) (?:in|in to|into|to) the public domain", GRANT),
            Rule("all-rights-reserved", "reserved", "all rights reserved", NAME),
            *(Rule(label, keyword, words, GRANT) for label, keyword, words in BODIES)]
    return sorted(out, key=lambda r: r.priority)


RULES = tuple(_rules())
