"""Static range asymmetric numeral system for arrays of token ids.

A shard is a run of ids coded with one frequency table. It is cut into blocks
that decode on their own, each with a checksum. Within a block the ids are
dealt to interleaved lanes that share one stream of 32-bit words, so one array
operation codes an id of every lane. Checkpoints keep the lanes' states and the
place in the stream at regular steps; decoding can start at any of them.

Layout, all numbers little-endian: magic, then a header of 64-bit counts
(ids, distinct ids, table bits, blocks), the distinct ids and their
frequencies, then per block a header (ids, lanes, checkpoints, words, CRC-32 of
what follows), the checkpoints (first step, word offset, lane states) and the words.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

MAGIC = b"RANS0001"
BLOCK_IDS = 1 << 18
LANES = 1024
STEPS_PER_CHECKPOINT = 128
MIN_TABLE_BITS = 20

_LOW = np.uint64(1 << 31)
_WORD = np.uint64(32)


def frequencies(counts: np.ndarray, bits: int) -> np.ndarray:
    """Scale counts to sum to 2^bits, with at least 1 for each symbol."""
    total = 1 << bits
    scaled = np.maximum(1, counts.astype(np.float64) * total / counts.sum()).astype(np.int64)
    excess = int(scaled.sum()) - total
    while excess > 0:
        room = scaled - 1
        cut = np.minimum(room, np.maximum(room * excess // room.sum(), (room == room.max()).astype(np.int64)))
        over = np.cumsum(cut)
        cut = np.where(over <= excess, cut, np.maximum(0, excess - (over - cut)))
        scaled -= cut
        excess -= int(cut.sum())
    scaled[np.argmax(scaled)] -= excess
    return scaled


def encode(ids: np.ndarray) -> bytes:
    """Code an array of unsigned 32-bit ids as one shard."""
    symbols, coded, counts = _alphabet(ids)
    bits = max(MIN_TABLE_BITS, len(symbols).bit_length() + 1)
    freq = frequencies(counts, bits) if len(symbols) else counts
    table = zlib.compress(symbols.astype("<u4").tobytes() + freq.astype("<u4").tobytes(), 6)
    blocks = [_encode_block(coded[i:i + BLOCK_IDS], freq.astype(np.uint64), bits) for i in range(0, len(ids), BLOCK_IDS)]
    head = MAGIC + struct.pack("<5Q", len(ids), len(symbols), bits, len(blocks), len(table))
    return b"".join([head, table, *blocks])


def _alphabet(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct ids in order, each id's number among them, and their counts."""
    if ids.max(initial=0) >= 1 << 22:
        return np.unique(ids, return_inverse=True, return_counts=True)
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    numbers = np.zeros(len(counts), np.int64)
    numbers[symbols] = np.arange(len(symbols))
    return symbols, numbers[ids], counts[symbols]


def _encode_block(coded: np.ndarray, freq: np.ndarray, bits: int) -> bytes:
    lanes = min(LANES, 1 << max(0, (len(coded) // 64).bit_length()))
    below = np.cumsum(freq) - freq
    f_all, b_all = freq[coded], below[coded]
    states = np.full(lanes, _LOW)
    limit, shift = np.uint64(63 - bits), np.uint64(bits)
    steps = -(-len(coded) // lanes)
    words: list[np.ndarray] = [np.empty(0, np.uint32)] * steps
    saved = {}
    for step in range(steps - 1, -1, -1):
        f, b = f_all[step * lanes:(step + 1) * lanes], b_all[step * lanes:(step + 1) * lanes]
        x = states[:len(f)]
        full = x >= (f << limit)
        if full.any():
            words[step] = x[full].astype(np.uint32)
            x = np.where(full, x >> _WORD, x)
        q = x // f
        states[:len(f)] = (q << shift) + (x - q * f) + b
        if step % STEPS_PER_CHECKPOINT == 0:
            saved[step] = states.copy()
    offsets = np.cumsum([0, *map(len, words)])
    points = b"".join(struct.pack("<2Q", step, offsets[step]) + saved[step].astype("<u8").tobytes() for step in sorted(saved))
    body = points + np.concatenate(words).astype("<u4").tobytes()
    return struct.pack("<5Q", len(coded), lanes, len(saved), int(offsets[-1]), zlib.crc32(body)) + body


class Shard:
    """Reads a shard; blocks are checked and decoded on demand."""

    def __init__(self, data: bytes):
        if data[:8] != MAGIC:
            raise ValueError("not a token shard")
        self.data = data
        self.size, n_symbols, self.bits, n_blocks, table = struct.unpack_from("<5Q", data, 8)
        values = np.frombuffer(zlib.decompress(data[48:48 + table]), "<u4")
        self.symbols, freq = values[:n_symbols], values[n_symbols:]
        self.slots = np.repeat(np.arange(n_symbols, dtype=np.uint32), freq)
        self.freq = freq.astype(np.uint64)
        self.below = np.cumsum(self.freq) - self.freq
        self.blocks, at, first = [], 48 + table, 0
        for _ in range(n_blocks):
            n, lanes, points, words, crc = struct.unpack_from("<5Q", data, at)
            end = at + 40 + points * (16 + 8 * lanes) + 4 * words
            self.blocks.append((first, n, lanes, points, at + 40, end, crc))
            first, at = first + n, end

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop``, reading only the blocks and checkpoints they need."""
        stop = self.size if stop is None else min(stop, self.size)
        parts = [self._block(b, max(start - b[0], 0), min(stop - b[0], b[1]))
                 for b in self.blocks if b[0] < stop and b[0] + b[1] > start]
        return self.symbols[np.concatenate(parts)] if parts else np.empty(0, np.uint32)

    def _block(self, block: tuple, start: int, stop: int) -> np.ndarray:
        _, n, lanes, points, at, end, crc = block
        if zlib.crc32(memoryview(self.data)[at:end]) != crc:
            raise ValueError("token block is damaged")
        words = np.frombuffer(self.data, "<u4", offset=at + points * (16 + 8 * lanes), count=(end - at - points * (16 + 8 * lanes)) // 4)
        place = at + min(start // lanes // STEPS_PER_CHECKPOINT, points - 1) * (16 + 8 * lanes)
        step, offset = struct.unpack_from("<2Q", self.data, place)
        states = np.frombuffer(self.data, "<u8", offset=place + 16, count=lanes).astype(np.uint64)
        mask, shift, base = np.uint64((1 << self.bits) - 1), np.uint64(self.bits), step * lanes
        out = np.empty(min(n, -(-stop // lanes) * lanes) - base, np.uint32)
        for at in range(0, len(out), lanes):
            x = states[:len(out) - at]
            slot = x & mask
            symbol = self.slots[slot]
            out[at:at + lanes] = symbol
            x = self.freq[symbol] * (x >> shift) + slot - self.below[symbol]
            low = np.flatnonzero(x < _LOW)
            if len(low):
                x[low] = (x[low] << _WORD) | words[offset:offset + len(low)]
                offset += len(low)
            states[:len(x)] = x
        return out[start - base:stop - base]
