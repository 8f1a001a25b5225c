"""License statements in whole texts, found by ordered signature rules.

Texts are reduced to lower-case words, so punctuation, case and line breaks do
not matter. A rule is a pattern over these words with a label, a weight and a
keyword; only rules whose keyword occurs in the text are tried. Rules are
ordered from the licenses' own sentences and SPDX tags over complete statements to bare names. A find that lies inside one of
an earlier rule is dropped, so "GNU Lesser General Public License" is not also
reported as the general one.

Three base phrases are always reported, wherever their words stand in a row.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from itertools import product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.words import ALPHANUMERIC

BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# License families: label, keyword that every name form holds, pattern of the name.
FAMILIES = [
    ("mit", "mit", "(?:the )?mit"),
    ("mit", "expat", "(?:the )?expat"),
    ("bsd-2-clause", "bsd", "(?:the )?(?:simplified bsd|freebsd|(?:2|two) clause bsd|bsd (?:2|two) clause)"),
    ("bsd-3-clause", "bsd", "(?:the )?(?:new bsd|modified bsd|revised bsd|(?:3|three) clause bsd|bsd (?:3|three) clause)"),
    ("bsd-4-clause", "bsd", "(?:the )?(?:original bsd|(?:4|four) clause bsd|bsd (?:4|four) clause)"),
    ("bsd", "bsd", "(?:the )?bsd"),
    ("isc", "isc", "(?:the )?isc"),
    ("zlib", "zlib", "(?:the )?zlib(?: libpng)?"),
    ("artistic", "artistic", "(?:the )?artistic"),
    ("python", "python", "(?:the )?python software foundation"),
    ("php", "php", "(?:the )?php"),
    ("postgresql", "postgresql", "(?:the )?postgresql"),
    ("openssl", "openssl", "(?:the )?openssl"),
    ("ruby", "ruby", "(?:the )?ruby"),
    ("vim", "vim", "(?:the )?vim"),
    ("ofl", "font", "(?:the )?(?:sil )?open font"),
    ("odbl", "database", "(?:the )?open (?:data commons open )?database"),
    ("ms-pl", "microsoft", "(?:the )?microsoft public"),
    ("ms-rl", "microsoft", "(?:the )?microsoft reciprocal"),
    ("upl", "universal", "(?:the )?universal permissive"),
    ("ncsa", "ncsa", "(?:the )?(?:university of illinois )?ncsa(?: open source)?"),
]

# Families with numbered versions: label, keyword, pattern of the name, versions.
VERSIONED = [
    ("apache", "apache", "(?:the )?apache(?: software)?", ("1", "1.1", "2")),
    ("lgpl", "lesser", "(?:the )?gnu lesser general public", ("2.1", "3")),
    ("lgpl", "library", "(?:the )?gnu library general public", ("2",)),
    ("agpl", "affero", "(?:the )?gnu affero general public", ("1", "3")),
    ("gpl", "gnu", "(?:the )?gnu general public", ("1", "2", "3")),
    ("gfdl", "documentation", "(?:the )?gnu free documentation", ("1.1", "1.2", "1.3")),
    ("mpl", "mozilla", "(?:the )?mozilla public", ("1", "1.1", "2")),
    ("epl", "eclipse", "(?:the )?eclipse public", ("1", "2")),
    ("eupl", "european", "(?:the )?european union public", ("1.1", "1.2")),
    ("cddl", "distribution", "(?:the )?common development and distribution", ("1", "1.1")),
    ("boost", "boost", "(?:the )?boost software", ("1",)),
    ("afl", "academic", "(?:the )?academic free", ("2.1", "3")),
    ("osl", "open", "(?:the )?open software", ("1", "2.1", "3")),
]

# Short names as used in file headers and package metadata, with their versions.
SHORT_NAMES = {"gpl": ("1", "2", "3"), "lgpl": ("2", "2.1", "3"), "agpl": ("1", "3"), "apache": ("1.1", "2"),
               "mpl": ("1.1", "2"), "epl": ("1", "2"), "eupl": ("1.1", "1.2"), "cddl": ("1", "1.1"), "gfdl": ("1.2", "1.3")}

# Names that say "license" themselves, and names that mean one only where a text grants something under them.
WHOLE_NAMES = ("unlicense", "wtfpl", "gpl", "lgpl", "agpl", "gfdl")
GRANTED_NAMES = ("mit", "bsd", "isc", "zlib", "apache", "mpl", "epl", "eupl", "cddl", "ofl", "odbl", "upl")

_BSD = "redistribution and use in source and binary forms"
_FREE = "permission is hereby granted free of charge"
# Sentences by which a license's own text is known: label, keyword, pattern. Longer ones come first where texts begin alike.
SENTENCES = [
    ("apache-1.1", _BSD, _BSD + r" (?:\S+ ){0,200}?apache software foundation"),
    ("openssl", _BSD, _BSD + r" (?:\S+ ){0,200}?openssl project"),
    ("php", _BSD, _BSD + r" (?:\S+ ){0,250}?this product includes php software"),
    ("bsd-4-clause", _BSD, _BSD + r" (?:\S+ ){0,200}?all advertising materials mentioning features"),
    ("bsd-3-clause", _BSD, _BSD + r" (?:\S+ ){0,200}?(?:neither the names? of|names? of (?:\S+ ){1,20}?may not be used to endorse)"),
    ("bsd-2-clause", _BSD, _BSD),
    ("boost-1", _FREE, _FREE + " to any person or organization obtaining a copy of the software and accompanying documentation"),
    ("ncsa", _FREE, _FREE + r" to any person obtaining a copy of (?:\S+ ){1,12}?to deal with the software"),
    ("ofl", _FREE, _FREE + " to any person obtaining a copy of the font software"),
    ("mit", _FREE, _FREE),
    ("upl", "permission is hereby granted", r"subject to the condition set forth below permission is hereby granted"),
    ("postgresql", "without a written agreement", r"permission to use copy modify and distribute (?:\S+ ){1,12}?without fee and without a written agreement"),
    ("isc", "with or without fee", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "with or without fee", "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted"),
    ("zlib", "be held liable", "in no event will the authors? be held liable for any damages arising from the use of this software"),
    ("unlicense", "free and unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "what the fuck you want to", "do what the fuck you want to(?: public licen[cs]e)?"),
    ("apache-2", "use reproduction and distribution", "terms and conditions for use reproduction and distribution"),
    ("artistic", "a package may be copied", "the conditions under which a package may be copied"),
    ("artistic", "free software package may be copied", "the terms under which a given free software package may be copied"),
    ("python", "between the python software foundation", "agreement is between the python software foundation"),
    ("ruby", "give away verbatim copies", "make and give away verbatim copies of the source form of the software without restriction"),
    ("vim", "unmodified copies of vim", "no restrictions on distributing unmodified copies of vim"),
    ("ms-rl", "governs use of the accompanying software", r"this license governs use of the accompanying software (?:\S+ ){1,400}?reciprocal grants"),
    ("ms-pl", "governs use of the accompanying software", "this license governs use of the accompanying software"),
    ("cc0", "laws of most jurisdictions", "the laws of most jurisdictions throughout the world automatically confer exclusive copyright"),
    *((f"{label}-{v}", "published by the free software foundation",
       f"gnu {kind}general public license as published by the free software foundation (?:either )?version {v.replace('.', ' ')}(?! [1-9] )")
      for label, kind, versions in (("lgpl", "lesser ", ("2.1", "3")), ("lgpl", "library ", ("2",)), ("agpl", "affero ", ("3",)), ("gpl", "", ("1", "2", "3")))
      for v in versions),
]

# SPDX identifiers in words: label, pattern.
SPDX = [
    ("mit", "mit"), ("bsd-2-clause", "bsd 2 clause"), ("bsd-3-clause", "bsd 3 clause"), ("bsd-4-clause", "bsd 4 clause"), ("0bsd", "0bsd"),
    ("isc", "isc"), ("zlib", "zlib"), ("unlicense", "unlicense"), ("wtfpl", "wtfpl"), ("artistic", "artistic [12] 0"), ("python", "(?:psf|python) 2 0"),
    ("php", "php 3 01?"), ("postgresql", "postgresql"), ("openssl", "openssl"), ("ruby", "ruby"), ("vim", "vim"), ("ofl", "ofl 1 [01]"),
    ("odbl", "odbl 1 0"), ("ms-pl", "ms pl"), ("ms-rl", "ms rl"), ("upl", "upl 1 0"), ("ncsa", "ncsa"), ("boost-1", "bsl 1 0"), ("cc0", "cc0 1 0"),
    *((f"{name}-{v}", f"{name} {v.replace('.', ' ') if '.' in v else v + ' 0'}") for name, versions in (
        ("apache", ("1", "1.1", "2")), ("lgpl", ("2", "2.1", "3")), ("agpl", ("1", "3")), ("gpl", ("1", "2", "3")), ("gfdl", ("1.1", "1.2", "1.3")),
        ("mpl", ("1", "1.1", "2")), ("epl", ("1", "2")), ("eupl", ("1.1", "1.2")), ("cddl", ("1", "1.1")), ("afl", ("2.1", "3")),
        ("osl", ("1", "2.1", "3"))) for v in versions),
    *((f"cc-{kind.replace(' ', '-')}", rf"cc {kind} \d \d") for kind in ("by nc nd", "by nc sa", "by nc", "by nd", "by sa", "by")),
]

# Creative Commons elements: label, short form, long form.
CC_ELEMENTS = [
    ("cc-by-nc-nd", "by nc nd", "attribution non ?commercial no ?deriv(?:ative|ativ)e?s?(?: works)?"),
    ("cc-by-nc-sa", "by nc sa", "attribution non ?commercial share ?alike"),
    ("cc-by-nc", "by nc", "attribution non ?commercial"),
    ("cc-by-nd", "by nd", "attribution no ?deriv(?:ative|ativ)e?s?(?: works)?"),
    ("cc-by-sa", "by sa", "attribution share ?alike"),
    ("cc-by", "by", "attribution"),
]
CC_VERSIONS = ("1 0", "2 0", "2 5", "3 0", "4 0")

# How a text puts a work under a license, with the weight of a find in this form.
GRANTS = [
    (0.95, "licensed under (?:the terms of )?{}"),
    (0.95, "released under (?:the terms of )?{}"),
    (0.95, "distributed under (?:the terms of )?{}"),
    (0.9, "(?:available|published|provided|covered) (?:under|by) (?:the terms of )?{}"),
    (0.85, "subject to (?:the terms of )?{}"),
    (0.6, "{}"),
]

NOTICES = [
    ("all-rights-reserved", "reserved", 0.8, "all rights reserved"),
    ("public-domain", "domain", 0.9, "(?:dedicated to|released into|placed in|in) the public domain"),
    ("cc0", "cc0", 0.9, "cc0(?: 1 0)?(?: universal)?"),
    ("proprietary", "proprietary", 0.8, "proprietary and confidential"),
    ("proprietary", "unauthorized", 0.8, "unauthorized (?:copying|reproduction|distribution)"),
]


class Rule(NamedTuple):
    label: str
    keyword: bytes
    weight: float
    pattern: re.Pattern


def signature_rules() -> list[Rule]:
    """All rules in order of priority: grants before bare names, exact versions before families."""
    names: list[tuple[str, str, str]] = []
    for label, keyword, name, versions in VERSIONED:
        names += [(f"{label}-{v}", keyword, f"{name} licen[cs]e (?:version |v ?)?{_version(v)}") for v in reversed(versions)]
    names += [(label, keyword, f"{name} licen[cs]e") for label, keyword, name, _ in VERSIONED]
    names += [(label, keyword, f"{name} licen[cs]e") for label, keyword, name in FAMILIES]
    names += [(f"{short}-{v}", short, f"(?:the )?(?:gnu )?{short} ?(?:version |v ?)?{_version(v)}")
              for short, versions in SHORT_NAMES.items() for v in reversed(versions)]
    for (label, short, long), version in product(CC_ELEMENTS, (*CC_VERSIONS, "")):
        tail = f" {version}" if version else ""
        names.append((label, "cc", f"(?:the )?(?:a )?cc {short}{tail}"))
        names.append((label, "creative", f"(?:the )?(?:a )?creative commons {long}{tail}"))
    names += [(name, name, f"(?:the )?(?:gnu )?{name}(?: licen[cs]e)?") for name in WHOLE_NAMES]
    before = rf"spdx license identifier (?:(?:{'|'.join(name for _, name in SPDX)}) (?:only |or later )?(?:with \S+ (?:\S+ ){{0,4}}?)?(?:or|and) ){{0,6}}?"
    exact = [Rule(label, keyword.encode(), 1.0, re.compile(f"(?<= ){sentence}(?= )".encode())) for label, keyword, sentence in SENTENCES]
    exact += [Rule(label, b"spdx license identifier", 1.0, re.compile(f"(?<= ){before}({name})(?= )".encode())) for label, name in SPDX]
    granted = [Rule(name, name.encode(), 0.85, re.compile(
        f"(?<= )(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of (?:the )?)?{name}(?= )".encode()))
        for name in GRANTED_NAMES]
    rules = exact + [Rule(label, keyword.encode(), weight, re.compile(f"(?<= ){grant.format(name)}(?= )".encode()))
             for weight, grant in GRANTS for label, keyword, name in names]
    return rules + granted + [Rule(label, keyword.encode(), weight, re.compile(f"(?<= ){pattern}(?= )".encode()))
                    for label, keyword, weight, pattern in NOTICES]


def _version(version: str) -> str:
    """A version in words: 2 also matches 2 0, but not 2 1."""
    return version.replace(".", " ") if "." in version else f"{version}(?: 0)?(?! [1-9] )"


RULES = signature_rules()
_BASE = [(f" {phrase} ".encode(), label) for phrase, label in BASE_PHRASES.items()]
# A text without any of these cannot match a rule.
_GATES = (b"license", b"licence", b" cc", b"creative commons", b"rights reserved", b"public domain", b"proprietary",
          b"unauthorized", b"ed under ", b"available under ", *(f" {name}".encode() for name in (*SHORT_NAMES, *WHOLE_NAMES)),
          *{keyword.encode() for _, keyword, _ in SENTENCES})


class Find(NamedTuple):
    start: int
    end: int
    rule: int


def normalize(text: bytes) -> tuple[bytes, int]:
    """The text's words with one space around each, and their number."""
    words = text.translate(ALPHANUMERIC).split()
    return b" %s " % b" ".join(words), len(words)


def find_statements(words: bytes) -> list[Find]:
    """Finds that no find of an earlier rule contains, in order of priority."""
    if not any(gate in words for gate in _GATES):
        return []
    present = {rule.keyword: rule.keyword in words for rule in RULES}
    kept: list[Find] = []
    # The finds that no other one contains: both their starts and their ends ascend.
    starts: list[int] = []
    ends: list[int] = []
    for number, rule in enumerate(RULES):
        if present[rule.keyword]:
            for match in rule.pattern.finditer(words):
                start, end = match.span(match.lastindex or 0)  # of an SPDX tag only the identifier
                after = bisect_right(starts, start)
                if after and end <= ends[after - 1]:
                    continue
                kept.append(Find(start, end, number))
                inside = slice(bisect_left(starts, start), bisect_right(ends, end))
                starts[inside], ends[inside] = [start], [end]
    return kept


def base_places(words: bytes) -> list[tuple[int, str]]:
    """Word number and label of every place of a base phrase."""
    places = []
    for phrase, label in _BASE:
        number, counted, at = 0, 0, words.find(phrase)
        while at >= 0:
            number += words.count(b" ", counted, at)
            places.append((number, label))
            counted, at = at, words.find(phrase, at + 1)
    return sorted(places)


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License labels of every document; a null text counts as empty.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of base phrases),
    ``first_word`` and ``last_word`` (where the first and last of these start,
    from 0, or null), ``base_labels`` and ``labels`` (distinct, sorted, joined by
    commas; empty if there are none), ``score`` (weight of the surest statement,
    0 without any) and ``statements``, the finds as text with their labels.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    return rows.mapInArrow(_scan(), (
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, statements array<struct<label:string,text:string>>"))


def _scan() -> Callable:
    def row(text: bytes) -> dict:
        words, n = normalize(text)
        places, finds = base_places(words), find_statements(words)
        base = {label for _, label in places}
        return {"n_words": n, "n_base": len(places), "first_word": places[0][0] if places else None,
                "last_word": places[-1][0] if places else None, "base_labels": ",".join(sorted(base)),
                "labels": ",".join(sorted(base | {RULES[f.rule].label for f in finds})),
                "score": max([1.0] * bool(places) + [RULES[f.rule].weight for f in finds], default=0.0),
                "statements": [{"label": RULES[f.rule].label, "text": words[f.start:f.end].decode(errors="replace")}
                               for f in sorted(finds)]}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                rows = pa.RecordBatch.from_pylist([row(t.as_py()) for t in batch.column("text").cast(pa.binary())], _ROW)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *rows.columns], names=["doc_id", *rows.schema.names])

    return run


_ROW = pa.schema([
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("statements", pa.list_(pa.struct([("label", pa.string()), ("text", pa.string())])))])
