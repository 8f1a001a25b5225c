"""Secret scan on texts made up for the test; none of the credentials is real."""

import base64
import gzip
import hashlib
import re
from urllib.parse import quote

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.secret_scan import document_secrets, find_secrets

SECRET = "password=correct-horse-battery"


def b64(data):
    return base64.b64encode(data if isinstance(data, bytes) else data.encode()).decode()


def everything_escaped(text):
    return "".join(f"%{ord(c):02x}" for c in text)


@pytest.mark.parametrize("wrapped", [
    b64(SECRET), b64(b64(SECRET)), b64(gzip.compress(SECRET.encode())), everything_escaped(SECRET), quote(b64(SECRET + "?")),
    "".join(f"\\u{ord(c):04x}" for c in SECRET), b64(everything_escaped(SECRET)), b64(gzip.compress(b64("so " + SECRET).encode())),
])
def test_encoded_secret_is_mapped_to_its_place(wrapped):
    openly, found = find_secrets(f"é see {wrapped} there")
    assert openly == [] and found == [(6, 0, 6 + len(wrapped))]


def test_escape_inside_a_value_maps_single_characters():
    text = "x token=abcdef%41bcdef%2541bcdef y"
    assert find_secrets(text)[1] == [(2, 0, len(text) - 2)]


def test_wrapped_many_times_and_compressed_beyond_a_piece():
    text = SECRET
    for _ in range(12):
        text = b64(text)
    assert find_secrets(text)[1] == [(0, 0, len(text))]
    packed = b64(gzip.compress(b"word " * 1_000_000 + SECRET.encode() + b" " + b"x" * 40_000_000))
    assert find_secrets(packed)[1] == [(0, 0, len(packed))]


def slow_finds(text):
    word = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in w) for w in ("password", "passwd", "secret", "token", "api_?key"))
    patterns = [(rf"""({word})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12), (r"AKIA[A-Z0-9]+", 0, 18), (r"[0-9a-f]+", 0, 16)]
    return sorted((m.start(), k, m.end()) for k, (p, group, least) in enumerate(patterns) for m in re.finditer(p, text) if len(m[group]) >= least)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(["toKen", "secret", "API_KEY", "ſecret", "apikey", "=", ": ", '"', "AKIA", "AKIAB", "ABCDEFGHIJKLMN", "0123456789abcdef",
                                 "ab", "%41", "\\x41", "\\ud83d\\ude00", "%", " ", "é", "-", "cGFzcw=="]), max_size=12).map("".join))
def test_open_secrets_equal_a_plain_search(text):
    openly, found = find_secrets(text)
    assert openly == slow_finds(text) and set(openly) <= set(found)
    assert all(0 <= a < b <= len(text) for a, _, b in found)


def test_rows_keep_their_ids_and_spans(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, f"{SECRET}; {SECRET}", "x"), (3, "f" * 100_000, "x"), (4, "AKIA" + "X7" * 8, "x")]
    got = sorted(map(tuple, document_secrets(spark.createDataFrame(rows, "doc_id long, text string, open string")).collect()))
    none = hashlib.sha256(b"").hexdigest()
    two = "assign:0:30,assign:32:62"
    assert got == sorted([(1, 0, 0, 0, none, ""), (2, 0, 0, 0, none, ""), (3, 2, 0, 0, hashlib.sha256(two.encode()).hexdigest(), two),
                          (3, 0, 0, 1, hashlib.sha256(b"hex:0:100000").hexdigest(), "hex:0:100000"),
                          (4, 0, 1, 0, hashlib.sha256(b"access:0:20").hexdigest(), "access:0:20")])
    assert document_secrets(spark.createDataFrame([], "doc_id long, text string")).count() == 0
