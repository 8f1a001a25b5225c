"""Token counts of whole texts under a subword vocabulary, without building the tokens.

A text's count is the sum over its words, and a word's count is the number of
symbols left when no pair of neighbours is in the vocabulary any more. New words
are merged in batches: the symbols of all words lie in one ragged array, and
each round merges the best-ranked pair of every word at once.
"""

from __future__ import annotations

import functools
import heapq
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.token_encoder import default_tokenizer

KNOWN_WORDS = 1_000_000
TOKEN_LIMIT = 4096
BATCH_WORDS = 50_000
LONG_WORD = 64
LONGEST_IN_BATCH = 1024

_SPACE = "▁"
_RUNS = re.compile(" *[^ ]+| +")
_NONE = np.int32(2**31 - 1)


def count_tokens(docs: DataFrame, model: str | None = None, limit: int = TOKEN_LIMIT,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` of every row; a null text counts as empty.

    ``model`` is the path of a sentencepiece BPE model that every executor can
    read. Counts equal the library's own for the whole text, without begin or
    end tokens.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    counted = rows.mapInArrow(_count(model or default_tokenizer("piece_bpe_32k.model")),
                              "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def _count(model: str) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model)
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                texts = batch.column("text")
                sizes = [len(t.as_buffer()) for t in texts.cast(pa.binary())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                     pa.array(counter.count(texts.to_pylist()), pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return run


@functools.lru_cache(maxsize=2)
def piece_counter(model: str) -> PieceCounter:
    """The worker's counter for a model file, kept with its known words between tasks."""
    return PieceCounter(model)


class PieceCounter:
    def __init__(self, model: str):
        library = sentencepiece.SentencePieceProcessor(model_file=model)
        if library.normalize("ﬁ  a ") != f"{_SPACE}ﬁ{_SPACE}{_SPACE}a{_SPACE}":
            raise ValueError(f"{model} changes texts before it splits them")
        pieces, scores = [], []
        for i in range(library.vocab_size()):
            if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i)):
                pieces.append(library.id_to_piece(i))
                scores.append(library.get_score(i))
        if any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError(f"{model} has pieces that span words")
        ranks = dict(zip(pieces, np.unique(-np.array(scores), return_inverse=True)[1].tolist()))
        # Symbols: the pieces, then characters that only occur inside pieces, then all others by their UTF-8 length.
        inner = sorted({c for p in pieces for c in p} - set(pieces))
        symbol = {p: i for i, p in enumerate([*pieces, *inner])}
        self.n = len(symbol) + 4
        self.cost = np.array([1] * len(pieces) + [len(c.encode()) for c in inner] + [1, 2, 3, 4])
        points = np.arange(0x110000)
        self.symbols = (len(symbol) + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)).astype(np.int32)
        for text, i in symbol.items():
            if len(text) == 1:
                self.symbols[ord(text)] = i
        merges = {}
        for piece in pieces:
            for cut in range(1, len(piece)):
                left, right = symbol.get(piece[:cut]), symbol.get(piece[cut:])
                if left is not None and right is not None:
                    merges[left * self.n + right] = (ranks[piece], symbol[piece])
        self.pairs = np.array(sorted(merges))
        self.ranks, self.merged = np.array([merges[p] for p in self.pairs.tolist()], np.int32).T.copy()
        self.inside = {p[i:i + 2] for p in pieces for i in range(len(p) - 1)}
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        texts = [t.replace(_SPACE, " ") if _SPACE in t else t for t in texts]
        # Every word has one space before it, which the split or the slice takes off.
        words = [([w[1:] for w in _RUNS.findall(" " + t)] if "  " in t or t[0] == " " else t.split(" ")) if t else []
                 for t in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        new = list(set().union(*words).difference(self.known))
        for i in range(0, len(new), BATCH_WORDS):
            batch = new[i:i + BATCH_WORDS]
            self.known.update(zip(batch, self._count_words(batch)))
        return [sum(map(self.known.__getitem__, w)) for w in words]

    def _count_words(self, words: list[str]) -> list[int]:
        parts, owner, counts = [], [], np.zeros(len(words), np.int64)
        for i, word in enumerate(words):
            word = _SPACE + word.replace(" ", _SPACE)
            for part in [word] if len(word) <= LONG_WORD else self._independent(word):
                if len(part) <= LONGEST_IN_BATCH:
                    parts.append(part)
                    owner.append(i)
                else:
                    counts[i] += self._count_long(part)
        if parts:
            counts += np.bincount(owner, self._merge(parts), len(words)).astype(np.int64)
        return counts.tolist()

    def _independent(self, word: str) -> list[str]:
        """Cut a long word where no piece has these two characters side by side, so that no merge can cross."""
        cuts = [0, *(i for i in range(1, len(word)) if word[i - 1:i + 1] not in self.inside), len(word)]
        return [word[a:b] for a, b in zip(cuts, cuts[1:])]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pair = left.astype(np.int64) * self.n + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        hit = self.pairs[at] == pair
        return np.where(hit, self.ranks[at], _NONE), self.merged[at]

    def _merge(self, words: list[str]) -> np.ndarray:
        """Symbols left in each word, by their cost in tokens."""
        flat = self.symbols[np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)]
        size = np.fromiter(map(len, words), np.int64, len(words))
        left = np.zeros(len(words), np.int64)
        word = np.arange(len(words))
        rank, into = self._rank(flat, np.append(flat[1:], 0))
        rank[np.cumsum(size) - 1] = _NONE
        while len(word):
            start = np.cumsum(size) - size
            best = np.minimum.reduceat(rank, start)
            done = best == _NONE
            if done.any():
                left[word[done]] = np.add.reduceat(self.cost[flat], start)[done]
                keep = np.repeat(~done, size)
                flat, rank, into = flat[keep], rank[keep], into[keep]
                word, size, best = word[~done], size[~done], best[~done]
                if not len(word):
                    break
                start = np.cumsum(size) - size
            hits = np.flatnonzero(rank == np.repeat(best, size))
            at = hits[np.searchsorted(hits, start)]  # the leftmost best pair of each word
            flat[at] = into[at]
            keep = np.ones(len(flat), bool)
            keep[at + 1] = False
            rank[at] = rank[at + 1]
            flat, rank, into = flat[keep], rank[keep], into[keep]
            at -= np.arange(len(at))
            size = size - 1
            start = np.cumsum(size) - size
            after = at[at < start + size - 1]
            before = at[at > start] - 1
            rank[at] = _NONE
            for place in (after, before):
                rank[place], into[place] = self._rank(flat[place], flat[place + 1])
        return left

    def _count_long(self, word: str) -> int:
        """The same merges one by one, for a single run too long to take one round per merge."""
        flat = self.symbols[np.frombuffer(word.encode("utf-32-le"), np.uint32)]
        rank, into = self._rank(flat[:-1], flat[1:])
        symbols, after, before = flat.tolist(), [*range(1, len(flat)), -1], list(range(-1, len(flat) - 1))
        heap = [(r, i, symbols[i], symbols[i + 1], m) for i, (r, m) in enumerate(zip(rank.tolist(), into.tolist())) if r != _NONE]
        heapq.heapify(heap)
        merges = functools.lru_cache(None)(lambda a, b: tuple(int(x[0]) for x in self._rank(np.array([a]), np.array([b]))))
        while heap:
            _, i, a, b, m = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j < 0 or symbols[j] != b:
                continue
            symbols[i], symbols[j], after[i] = m, -1, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0:
                    r, merged = merges(symbols[x], symbols[y])
                    if r != _NONE:
                        heapq.heappush(heap, (r, x, symbols[x], symbols[y], merged))
        return int(sum(self.cost[s] for s in symbols if s >= 0))
