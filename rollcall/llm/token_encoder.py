"""Token ids of whole texts from a word-level BPE tokenizer file.

The tokenizer cuts a text into words by a pattern, drops the blanks and encodes
each word on its own. Each distinct word is therefore encoded once per worker
and texts are put together from the stored ids, which is several times faster
than encoding every text and gives the same ids. Texts with characters whose
normal form depends on their neighbours go through the whole tokenizer.
"""

from __future__ import annotations

import functools
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable

import numpy as np
from tokenizers import Tokenizer

KNOWN_WORDS = 700_000

# Below this, characters are their own composed form. Those with a lower-case form beyond it, or one of
# several characters, are not plain, nor are blanks that the tokenizer's pattern treats differently.
_PLAIN_END = 0x250
_NOT_PLAIN = {*range(0x1C, 0x20), 0x85, 0xA0,
              *(c for c in range(_PLAIN_END) if chr(c).lower() >= chr(_PLAIN_END) or len(chr(c).lower()) > 1)}
_PLAIN = re.compile("[" + "".join(re.escape(chr(c)) for c in range(_PLAIN_END) if c not in _NOT_PLAIN) + "]*")


def default_tokenizer(name: str) -> str:
    """Path of a file in the folder named by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


def _plain_class(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in range(_PLAIN_END) if unicodedata.category(chr(c))[0] == kind)


@functools.lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file, kept with its known words between tasks."""
    return TextEncoder(path)


class TextEncoder:
    """Encodes texts to unsigned 32-bit ids, without adding special tokens."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        kinds = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        if kinds != ["NFC", "Replace", "Lowercase"] or [s["type"] for s in steps] != ["Split", "ByteLevel"]:
            raise ValueError(f"{path} is not a lower-casing tokenizer that drops blanks")
        pattern = steps[0]["pattern"]["Regex"]
        pattern = pattern.replace("[\\p{L}]", "\\p{L}").replace("[\\p{N}]", "\\p{N}")
        pattern = re.sub(r"(?<!\[\^\\s)(?<!\})\\p\{([LN])\}", lambda m: f"[{_plain_class(m[1])}]", pattern)
        # Runs of letters are by far the most frequent match, and no other alternative starts with a letter.
        pattern = "|".join(sorted(pattern.split("|"), key=lambda part: part[:1] != "[" or part[:2] == "[^"))
        self.words = re.compile(re.sub(r"\\p\{([LN])\}", lambda m: _plain_class(m[1]), pattern)).findall
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.letters = str.maketrans({chr(b): c for b, c in _byte_letters().items()})
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Little-endian 32-bit ids of each text."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        return [self._encode(text) for text in texts]

    def _encode(self, text: str) -> bytes:
        if not _PLAIN.fullmatch(text) or any(s in text for s in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
            return np.array(ids, "<u4").tobytes()
        words, known = self.words(text.lower()), self.known
        parts = list(map(known.get, words))
        if None in parts:
            tokenize = self.tokenizer.model.tokenize
            for i, part in enumerate(parts):
                if part is None:
                    word = words[i]
                    if word not in known:
                        shown = word if word.isascii() and word.isprintable() else word.encode().decode("latin-1").translate(self.letters)
                        known[word] = array("I", [t.id for t in tokenize(shown)]).tobytes()
                    parts[i] = known[word]
        return b"".join(parts)
