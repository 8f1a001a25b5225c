"""Words of many texts at once, as arrays of 64-bit hashes.

The word-based operators (similarity join, decontamination) read every word of
every text, so words are cut and hashed for a block of texts in one go with
array operations instead of one Python object per word. A text block holds a
few megabytes, whatever the number of rows, which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BLOCK_BYTES = 2_000_000

SPACE = 32
_UPPER = range(65, 91)

# Words are runs of anything but blanks (space and the controls 9 to 13).
BLANK_SEPARATED = bytes(SPACE if b == 32 or 9 <= b <= 13 else b + 32 if b in _UPPER else b for b in range(256))
# Words are runs of letters, digits and non-ASCII characters.
ALPHANUMERIC = bytes(
    b + 32 if b in _UPPER else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else SPACE for b in range(256))

_rng = np.random.default_rng(20240229)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_POSITIONS = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_GRAM = _rng.integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def position_codes(n: int) -> np.ndarray:
    """One odd multiplier per position; fixed values first, derived ones for longer runs."""
    if n <= len(_POSITIONS):
        return _POSITIONS
    more = mix(np.arange(len(_POSITIONS), n, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)
    return np.concatenate([_POSITIONS, more])


def text_blocks(batch: pa.RecordBatch, column: str, size: int = BLOCK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into blocks of rows with about ``size`` bytes of text; null texts are empty.

    Yields the first row's number in the batch and the UTF-8 texts of the block.
    """
    texts = batch.column(column)
    start, block, held = 0, [], 0
    for i, value in enumerate(texts.cast(pa.binary()) if pa.types.is_string(texts.type) else texts):
        text = value.as_py() or b""
        block.append(text)
        held += len(text)
        if held >= size:
            yield start, block
            start, block, held = i + 1, [], 0
    if block:
        yield start, block


def word_spans(texts: list[bytes], table: bytes = BLANK_SEPARATED) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts into words: all bytes in a row, where words start and end in them, and bounds.

    The words of text i are numbers ``bounds[i]`` to ``bounds[i + 1] - 1``.
    """
    joined = np.frombuffer(b" ".join(texts).translate(table) + b" ", dtype=np.uint8)
    edges = np.flatnonzero(np.diff(joined != SPACE, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    lengths = np.array([len(t) + 1 for t in texts], dtype=np.int64)
    return joined, starts, ends, np.searchsorted(starts, np.concatenate([[0], np.cumsum(lengths)]))


def span_hashes(joined: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word."""
    if not len(starts):
        return np.empty(0, np.uint64)
    sizes = ends - starts
    first = np.cumsum(sizes) - sizes
    place = np.arange(int(sizes.sum())) - np.repeat(first, sizes)
    codes = _BYTE_CODES[joined[joined != SPACE]] * position_codes(int(sizes.max()))[place]
    return mix(np.add.reduceat(codes, first) + sizes.astype(np.uint64))


def word_hashes(texts: list[bytes], table: bytes = BLANK_SEPARATED) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts in order, and the bounds of each text's words."""
    joined, starts, ends, bounds = word_spans(texts, table)
    return span_hashes(joined, starts, ends), bounds


def gram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash every run of ``n`` consecutive words; entry i starts at word i."""
    if len(words) < n:
        return np.empty(0, np.uint64)
    total = np.zeros(len(words) - n + 1, np.uint64)
    for k in range(n):
        total += words[k:len(words) - n + 1 + k] * _GRAM[k]
    return mix(total)


def free_name(df: DataFrame) -> str:
    """A name that no column of ``df`` has, for a column added on the way."""
    name = "_text"
    while name in map(str.lower, df.columns):
        name = "_" + name
    return name
