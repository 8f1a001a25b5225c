"""Secrets in texts, also where they are encoded, perhaps several times over.

Three kinds are found: assignments of passwords and keys, cloud access keys and
long hexadecimal strings. Texts wait in a worklist. Each is scanned, then its
encoded parts (URL escapes, Unicode escapes, base64 and compressed data) are
unwrapped, and what they hold joins the list. The list runs dry because every
layer is unwrapped once: a layer that was seen before at the same place is left out.
Finds in a layer are mapped back to the part of the original text they came from.
"""

from __future__ import annotations

import base64
import binascii
import hashlib
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex")
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 12, 18, 16

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{%d,}" % (LEAST_ACCESS - 4))
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{%d,}" % LEAST_HEX)

# A run of URL or Unicode escapes, and what may be base64: whole groups of four, or an unpadded end.
_ESCAPES = re.compile(r"(?:%[0-9A-Fa-f]{2})+|(?:\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
# Compressed data is unpacked in pieces of so many bytes, so a small text cannot fill the memory.
PIECE_BYTES = 1 << 20
_READABLE = re.compile(r"[^\x00-\x08\x0e-\x1f\x7f-\x9f�]*")


class Layer(NamedTuple):
    """A decoded text; its part from ``starts[i]`` on came from the span ``spans[i]`` of the original text.

    A span is copied character by character if the third value is set, else it
    stands for the whole part.
    """

    text: str
    starts: list[int]
    spans: list[tuple[int, int, bool]]

    def original(self, start: int, end: int) -> tuple[int, int]:
        """Where the characters from ``start`` up to ``end`` came from."""
        first, last = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        a, _, copied = self.spans[first]
        b, c, copied_last = self.spans[last]
        return (a + start - self.starts[first] if copied else a), (b + end - self.starts[last] if copied_last else c)


def plain_finds(text: str) -> Iterator[tuple[int, int, int]]:
    """Start, kind and end of every secret that stands openly in a text."""
    for found in _ASSIGN.finditer(text):
        if len(found[1]) >= LEAST_VALUE:
            yield found.start(), 0, found.end()
    if "AKIA" in text:
        yield from ((found.start(), 1, found.end()) for found in _ACCESS.finditer(text))
    yield from ((found.start(), 2, found.end()) for found in _HEX.finditer(text))


def escaped_characters(run: str) -> list[tuple[str, int]]:
    """The characters that a run of escapes stands for, and how much of the run each one takes."""
    if run[0] == "%":
        data = bytes.fromhex(run.replace("%", ""))
        try:
            return [(character, 3 * len(character.encode())) for character in data.decode()]
        except UnicodeDecodeError:
            return [(character, 3) for character in data.decode("latin-1")]
    out: list[tuple[str, int]] = []
    high = 0
    for unit in run.split("\\")[1:]:
        code, width = int(unit[1:], 16), len(unit) + 1
        if high and 0xDC00 <= code < 0xE000:
            code, width = 0x10000 + ((high - 0xD800) << 10) + code - 0xDC00, width + out.pop()[1]
        high = code if 0xD800 <= code < 0xDC00 else 0
        out.append((chr(code) if code < 0x110000 and not 0xD800 <= code < 0xE000 else "\ufffd", width))
    return out


def without_escapes(layer: Layer) -> Layer | None:
    """The text with its URL and Unicode escapes resolved; None if it has none."""
    if "%" not in layer.text and "\\" not in layer.text:
        return None
    parts, starts, spans, at, size = [], [], [], 0, 0

    def add(text: str, start: int, end: int, copied: bool) -> None:
        nonlocal size
        if text:
            starts.append(size)
            spans.append((start, end, copied))
            parts.append(text)
            size += len(text)

    def copy(start: int, end: int) -> None:
        # A copied stretch keeps the pieces of the layer that it came from.
        i = bisect_right(layer.starts, start) - 1
        while start < end:
            stop = min(end, layer.starts[i + 1]) if i + 1 < len(layer.starts) else end
            add(layer.text[start:stop], *layer.original(start, stop), layer.spans[i][2])
            start, i = stop, i + 1

    for run in _ESCAPES.finditer(layer.text):
        copy(at, run.start())
        at = run.start()
        for character, width in escaped_characters(run[0]):
            add(character, *layer.original(at, at + width), False)
            at += width
    if not at:
        return None
    copy(at, len(layer.text))
    return Layer("".join(parts), starts, spans)


def _unpacked(data: bytes) -> Iterator[bytes]:
    """The data itself or, if it is a gzip or zlib stream, its content in pieces that end between words where possible."""
    if data[:2] != b"\x1f\x8b" and not (data[:1] == b"\x78" and len(data) > 1 and int.from_bytes(data[:2], "big") % 31 == 0):
        yield data
        return
    stream, held = zlib.decompressobj(47), b""
    try:
        while not stream.eof:
            piece = stream.decompress(data, PIECE_BYTES)
            data = stream.unconsumed_tail
            if not piece and not data:
                break
            held += piece
            cut = max(held.rfind(b"\n"), held.rfind(b" ")) + 1
            if len(held) >= PIECE_BYTES and cut:
                yield held[:cut]
                held = held[cut:]
            elif len(held) >= 16 * PIECE_BYTES:
                # No blank for megabytes: the end is scanned again with what follows.
                cut = next(i for i in range(len(held) - 1, 0, -1) if held[i] & 0xC0 != 0x80)
                yield held[:cut]
                held = held[cut - cut % 4 - 4096:] if held.isascii() else held[cut:]
    except zlib.error:
        pass
    if held:
        yield held


def base64_layers(layer: Layer) -> Iterator[Layer]:
    """What base64 strings of a text hold, as far as it is readable text."""
    for run in _BASE64.finditer(layer.text):
        body = run[0].rstrip("=").replace("-", "+").replace("_", "/")
        if len(body) % 4 == 1:
            continue
        try:
            data = base64.b64decode(body + "=" * (-len(body) % 4))
        except binascii.Error:
            continue
        for piece in _unpacked(data):
            try:
                text = piece.decode()
            except UnicodeDecodeError:
                continue
            if text and _READABLE.fullmatch(text):
                yield Layer(text, [0], [(*layer.original(run.start(), run.end()), False)])


def unwrapped(layer: Layer) -> Iterator[Layer]:
    """The layers directly below a text."""
    resolved = without_escapes(layer)
    if resolved is not None:
        yield resolved
    yield from base64_layers(layer)


def find_secrets(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Start, kind number and end of the secrets that stand openly in a text, and of all with the encoded ones; sorted."""
    openly = sorted(plain_finds(text))
    found = set(openly)
    # Layers are unwrapped one at a time, so only those on the way to the current one are held.
    waiting: list[Iterator[Layer]] = [unwrapped(Layer(text, [0], [(0, len(text), True)]))] if text else []
    seen: set[tuple[bytes, int, int]] = set()
    while waiting:
        layer = next(waiting[-1], None)
        if layer is None:
            waiting.pop()
            continue
        key = hashlib.blake2b(layer.text.encode(), digest_size=16).digest(), layer.spans[0][0], layer.spans[-1][1]
        if key in seen:
            continue
        seen.add(key)
        for start, kind, end in plain_finds(layer.text):
            first, last = layer.original(start, end)
            found.add((first, kind, last))
        waiting.append(unwrapped(layer))
    # A half-decoded layer may show a part of a secret only; the longer find stands for it.
    longest, whole = {}, set(openly)
    for start, kind, end in sorted(found, key=lambda f: (f[0], -f[2])):
        if end > longest.get(kind, 0):
            longest[kind] = end
            whole.add((start, kind, end))
    return openly, sorted(whole)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(0, whole.num_rows, 1024):
            batch = whole.slice(at, 1024)
            both = [find_secrets(text or "") for text in batch.column("text").to_pylist()]
            columns = [pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in finds[i]] for finds in both], _FINDS) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "open", "all"])


_FINDS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
_FINDS_SQL = "array<struct<kind: string, start: long, end: long>>"


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` of every row, its secrets that stand ``open`` and ``all`` with the encoded ones.

    Each find has its kind and its span in code points, the end exclusive, in order of
    start and kind. A null text has none.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return texts.mapInArrow(_scan, f"doc_id long, open {_FINDS_SQL}, all {_FINDS_SQL}")


def document_secrets(docs: DataFrame) -> DataFrame:
    """Numbers of open secrets by kind, the digest of their spans, and all spans as text."""
    def spans(finds: str) -> Column:
        return F.array_join(F.transform(finds, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("open", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(docs).select("doc_id", *map(number, KINDS), F.sha2(spans("open"), 256).alias("base_sha256"), spans("all").alias("spans"))
