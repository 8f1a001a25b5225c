"""Benchmark passages in documents, found in spite of small edits.

Both sides are sequences of words. Where an edit shifts all later words, equal
passages no longer agree place by place, so words are read along random walks: at each
step the word itself decides, by a coin fixed for this step, whether the walk moves on.
Two walks that drift apart at an edit soon meet again, which turns few edits into few
places that differ. A table samples some steps of the walk and hashes the words seen there.

Walks start at every word of the items and of the documents. Where a
document shares a sample with an item, the item-sized window around it is looked at. Tables are
added until made copies with as many edits as allowed are found at the target
rate, for each length of item and each kind of edit. Windows with too few of the item's words are left
out, and the rest is checked by its exact edit distance.

Items of a few words leave no room for edits: their whole word sequence is
looked for. In scripts that put no blanks between words, every character
counts as a word.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.words import ALPHANUMERIC, gram_hashes, mix, text_blocks, word_hashes

EDIT_SHARE = 0.2
# Shorter items are only found without edits.
LEAST_ITEM_WORDS = 8
# A single word says nothing about where a text is from, so such items are not looked for.
SHORTEST_ITEM_WORDS = 2
UNTOUCHED_WORDS = 3

# Share of made copies that the tables must find, and how many items are copied for it per length class.
TARGET_RECALL = 0.995
TRIED_ITEMS = 200
SAMPLED_STEPS = 3
MOST_STEPS = 7
# Samples that more items share are left out of items that have enough rarer ones.
COMMON_ITEMS = 32
# Items are handled in blocks of about so many, which bounds what every task holds.
ITEMS_PER_BLOCK = 20_000

# UTF-8 of Thai, Lao, Tibetan, Myanmar, Khmer, kana, bopomofo and Chinese characters, and of punctuation.
_ALONE = re.compile(
    rb"\xe0[\xb8-\xbf][\x80-\xbf]|\xe1(?:[\x80\x81\x9e\x9f][\x80-\xbf]|\x82[\x80-\x9f])|\xe3\x80[\x85-\x87]|\xe3[\x81-\x84\x87\x90-\xbf][\x80-\xbf]"
    rb"|[\xe4-\xe9][\x80-\xbf]{2}|\xef(?:[\xa4-\xab][\x80-\xbf]|\xbd[\xa6-\xbf]|\xbe[\x80-\x9f])|\xf0[\xa0-\xbf][\x80-\xbf]{2}")
_MARKS = re.compile(rb"\xc2[\xa0\xa1\xab\xb7\xbb\xbf]|\xe2\x80[\x80-\xbf]|\xe3\x80[\x80-\x84\x88-\xbf]|\xef\xbc[\x81-\x8f\x9a-\xa0\xbb-\xbf]|\xef\xbd[\x80\x9b-\xa5]")

_GATE_BITS = 22
_FINDS = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("edits", pa.int64())])


class Items(NamedTuple):
    ids: list[list[int]]    # of the rows that share an item's words
    words: np.ndarray       # of all items
    bounds: np.ndarray      # where each item's words begin, and the end
    tables: int
    keys: np.ndarray        # sorted samples of all tables
    key_item: np.ndarray
    key_place: np.ndarray   # where in its item the walk begins
    gate: np.ndarray        # a flag for the leading bits of the keys
    vocabulary: np.ndarray  # sorted hashes of each item with each of its words


class ShortItems(NamedTuple):
    ids: list[list[int]]
    by_size: list[tuple[int, np.ndarray, np.ndarray]]  # number of words, sorted hashes of the items with so many, their numbers


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of all texts and the bounds of each."""
    return word_hashes([text if text.isascii() else _ALONE.sub(rb" \g<0> ", _MARKS.sub(b" ", text)) for text in texts], ALPHANUMERIC)


def allowed_edits(n: np.ndarray | int) -> np.ndarray:
    """Word edits a copy of n words may have: a fifth, and few enough to leave three words in a row untouched."""
    return np.minimum(np.floor(EDIT_SHARE * np.asarray(n)),
                      np.maximum(0, (np.asarray(n) - UNTOUCHED_WORDS) // (UNTOUCHED_WORDS + 1))).astype(np.int64)


def walk_samples(words: np.ndarray, tables: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each table the hash of what a walk from every word sees, where it ends, and whether it saw different places."""
    words = np.concatenate([words, np.zeros(MOST_STEPS, np.uint64)])
    n = len(words) - MOST_STEPS
    steps = np.random.default_rng(7)
    for table in range(tables):
        if table % 8 == 0:
            coins = mix(words + np.uint64(table + 1)).view(np.uint8).reshape(-1, 8)
        coin = np.ascontiguousarray(coins[:, table % 8])
        at, step = np.arange(n), 0
        key, moved = words[:n] + np.uint64(table), np.ones(n, bool)
        for sample in np.cumsum(steps.integers(1, MOST_STEPS // (SAMPLED_STEPS - 1) + 1, SAMPLED_STEPS - 1)):
            before = at
            while step < sample:
                at = at + ((coin[at] >> step) & 1)
                step += 1
            moved &= at > before
            key = mix(key) + words[at]
        yield mix(key), at, moved


def prepare_items(rows: list[tuple[int, str]]) -> Items | None:
    """Index items for the search with edits; None if none is long enough."""
    hashes, bounds = _words([(text or "").encode() for _, text in rows])
    ids: dict[bytes, list[int]] = {}
    for i, (item_id, _) in enumerate(rows):
        if bounds[i + 1] - bounds[i] >= LEAST_ITEM_WORDS:
            ids.setdefault(hashes[bounds[i]:bounds[i + 1]].tobytes(), []).append(item_id)
    if not ids:
        return None
    words = np.frombuffer(b"".join(ids), np.uint64)
    bounds = np.cumsum([0, *(len(text) // 8 for text in ids)])
    copies = made_copies(words, bounds)
    tables = 4
    while True:
        keys, item, place = _item_samples(words, bounds, tables)
        if _recall(copies, tables, keys, item) >= TARGET_RECALL:
            break
        tables += 1
    order = np.argsort(keys, kind="stable")
    gate = np.zeros(1 << _GATE_BITS, bool)
    gate[keys >> np.uint64(64 - _GATE_BITS)] = True
    vocabulary = np.unique(_item_words(words, np.repeat(np.arange(len(ids)), np.diff(bounds))))
    return Items(list(ids.values()), words, bounds, tables, keys[order], item[order], place[order], gate, vocabulary)


def _item_samples(words: np.ndarray, bounds: np.ndarray, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Samples of all items with their item and place, without those that many items share where others suffice."""
    start = np.arange(len(words))
    owner = np.searchsorted(bounds, start, "right") - 1
    found = []
    for keys, end, moved in walk_samples(words, tables):
        inside = np.flatnonzero(moved & (end < bounds[owner + 1]))
        found.append((keys[inside], owner[inside], (start - bounds[owner])[inside]))
    keys, item, place = (np.concatenate(part) for part in zip(*found))
    _, group, sizes = np.unique(keys, return_inverse=True, return_counts=True)
    rare = sizes[group] <= COMMON_ITEMS
    enough = 2 * np.bincount(item, rare, len(bounds) - 1) >= np.bincount(item, minlength=len(bounds) - 1)
    kept = rare | ~enough[item]
    return keys[kept], item[kept], place[kept]


def made_copies(words: np.ndarray, bounds: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Copies with as many edits as allowed, one group per length class and kind of edit: their words, and the copy and item of each word."""
    chance = np.random.default_rng(11)
    sizes = np.diff(bounds)
    classes = np.log2(sizes).astype(int)
    out = []
    for length in np.unique(classes):
        tried = chance.permutation(np.flatnonzero(classes == length))
        tried = np.resize(tried, TRIED_ITEMS) if len(tried) < TRIED_ITEMS and sizes[tried].max() < 1000 else tried[:TRIED_ITEMS]
        for kind in ("replaced", "dropped", "inserted"):
            copies, owner = [], []
            for number, i in enumerate(tried):
                copy = words[bounds[i]:bounds[i + 1]]
                places = chance.choice(len(copy), int(allowed_edits(len(copy))), replace=False)
                new = chance.integers(1, 2**63, len(places), dtype=np.uint64)
                if kind == "replaced":
                    copy = copy.copy()
                    copy[places] = new
                else:
                    copy = np.delete(copy, places) if kind == "dropped" else np.insert(copy, places, new)
                # A gap keeps walks from one copy to the next from counting.
                copies += [copy, np.zeros(MOST_STEPS, np.uint64)]
                owner.append(np.full((len(copy) + MOST_STEPS, 2), (number, i)))
            out.append((np.concatenate(copies), *np.concatenate(owner).T))
    return out


def _recall(copies: list[tuple[np.ndarray, np.ndarray, np.ndarray]], tables: int, keys: np.ndarray, item: np.ndarray) -> float:
    """The lowest share of copies in any group that share a sample with their own item."""
    own, rates = np.unique(_item_words(keys, item)), []
    for words, copy, items in copies:
        hit = np.zeros(len(words), bool)
        for found, _, _ in walk_samples(words, tables):
            tagged = _item_words(found, items)
            hit |= own[np.minimum(np.searchsorted(own, tagged), len(own) - 1)] == tagged
        rates.append(len(np.unique(copy[hit])) / len(np.unique(copy)))
    return min(rates)


def prepare_short_items(rows: list[tuple[int, str]]) -> ShortItems | None:
    """Index the items that are too short for edits; None if there are none."""
    hashes, bounds = _words([(text or "").encode() for _, text in rows])
    sizes, by_size = np.diff(bounds), []
    for size in range(SHORTEST_ITEM_WORDS, LEAST_ITEM_WORDS):
        items = np.flatnonzero(sizes == size)
        if len(items):
            whole = np.concatenate([gram_hashes(hashes[bounds[i]:bounds[i + 1]], size) for i in items])
            order = np.argsort(whole, kind="stable")
            by_size.append((size, whole[order], items[order]))
    return ShortItems([[item_id] for item_id, _ in rows], by_size) if by_size else None


def find_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_id_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Every benchmark item that a document contains, with at most a fifth of its words edited.

    Returns ``doc_id``, ``item_id``, ``first_word`` (from 0) and ``n_words`` of the
    passage and its ``edits``; the best place for each document and item.
    Documents without passages have no row. Case and punctuation do not
    matter. Null texts contain nothing. Items of fewer than eight words are found
    only without edits, and those of one word or none are not looked for: a single word
    stands in many clean texts. In scripts without blanks between words, such as
    Chinese, Japanese and Thai, each character is a word. Longer items are found at
    ``TARGET_RECALL`` or more even with as many edits as allowed. Rows that share an id
    count as one document or item.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    items = benchmark.select(F.col(item_id_column).cast("long").alias("item_id"), F.col(item_text_column).alias("text"))
    blocks = -(-items.count() // ITEMS_PER_BLOCK)
    found = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        rows = sorted(map(tuple, rows), key=str)
        index = prepare_items(rows), prepare_short_items(rows)
        if index != (None, None):
            part = texts.mapInArrow(_search(spark.sparkContext.broadcast(index)),
                                    "doc_id long, item_id long, first_word long, n_words long, edits long")
            found = part if found is None else found.unionByName(part)
    if found is None:
        return spark.createDataFrame([], "doc_id long, item_id long, first_word long, n_words long, edits long")
    best = F.min(F.struct("edits", "first_word", "n_words")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.first_word", "best.n_words", "best.edits")


def without_passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **columns) -> DataFrame:
    """The documents that contain no benchmark item; see ``find_passages``."""
    found = find_passages(docs, benchmark, id_column=id_column, **columns).select(F.col("doc_id").alias(id_column))
    return docs.join(found.distinct(), id_column, "left_anti").select(*docs.columns)


def _search(shared) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, short = shared.value
        for batch in batches:
            ids = batch.column("doc_id")
            for start, texts in text_blocks(batch, "text"):
                hashes, bounds = _words(texts)
                rows = [{"doc_id": ids[start + d].as_py(), "item_id": item_id, "first_word": a, "n_words": n, "edits": e}
                        for index, search in ((items, _passages), (short, _short_passages)) if index is not None
                        for d, i, a, n, e in search(index, hashes, bounds) for item_id in index.ids[i]]
                yield pa.RecordBatch.from_pylist(rows, _FINDS)

    return run


def _short_passages(items: ShortItems, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Like ``_passages``, the first place of each short item in each text."""
    for size, whole, numbers in items.by_size:
        grams = gram_hashes(hashes, size)
        low, high = (np.searchsorted(whole, grams, side) for side in ("left", "right"))
        hits = np.flatnonzero(high > low)
        doc = np.searchsorted(bounds, hits, "right") - 1
        inside = hits + size <= bounds[doc + 1]
        hits, doc = hits[inside], doc[inside]
        first = np.unique(np.stack([doc, low[hits]], axis=1), axis=0, return_index=True)[1]
        for d, at in zip(doc[first].tolist(), hits[first].tolist()):
            for item in numbers[low[at]:high[at]].tolist():
                yield d, item, int(at - bounds[d]), size, 0


def _passages(items: Items, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Document number, item number, first word, words and edits of each passage in a block of texts."""
    windows = []
    for keys, _, _ in walk_samples(hashes, items.tables):
        hits = np.flatnonzero(items.gate[keys >> np.uint64(64 - _GATE_BITS)])
        low, high = (np.searchsorted(items.keys, keys[hits], side) for side in ("left", "right"))
        times = high - low
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        at = np.repeat(hits, times)
        windows.append(np.stack([np.searchsorted(bounds, at, "right") - 1, items.key_item[entry], at - items.key_place[entry]], axis=1))
    windows = np.unique(np.concatenate(windows), axis=0)
    if not len(windows):
        return
    doc, item, start = windows.T
    # Overlapping windows of one item are looked at together.
    size = np.diff(items.bounds)[item]
    fresh = np.flatnonzero(np.diff(doc, prepend=-1) | np.diff(item, prepend=-1) | (np.diff(start, prepend=0) > size))
    last = np.append(fresh[1:], len(windows)) - 1
    doc, item, size = doc[fresh], item[fresh], size[fresh]
    slack = allowed_edits(size)
    first = np.maximum(bounds[doc], start[fresh] - slack)
    end = np.minimum(bounds[doc + 1], start[last] + size + slack)
    for k in np.flatnonzero(_words_in_common(items, hashes, item, first, end) >= size - slack).tolist():
        edits, a, b = closest_part(items.words[items.bounds[item[k]]:items.bounds[item[k] + 1]], hashes[first[k]:end[k]])
        if edits <= slack[k]:
            yield int(doc[k]), int(item[k]), int(first[k] - bounds[doc[k]]) + a, b - a, edits


def _item_words(words: np.ndarray, item: np.ndarray) -> np.ndarray:
    return mix(words + item.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _words_in_common(items: Items, hashes: np.ndarray, item: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """How many words of each window occur in its item; a copy has at least all those that were not edited."""
    out = np.zeros(len(item), np.int64)
    ends = np.cumsum(end - first)
    at = 0
    while at < len(item):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + 4_000_000, "right")))
        sizes = (end - first)[at:stop]
        row = np.repeat(np.arange(at, stop), sizes)
        place = np.arange(len(row)) + np.repeat(first[at:stop] - np.cumsum(sizes) + sizes, sizes)
        wanted = _item_words(hashes[place], item[row])
        known = items.vocabulary[np.minimum(np.searchsorted(items.vocabulary, wanted), len(items.vocabulary) - 1)] == wanted
        out[at:stop] = np.bincount(row[known] - at, minlength=stop - at)
        at = stop
    return out


def closest_part(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """Fewest edits between the item and any part of the text, and where the first such part starts and ends.

    Of several parts with the fewest edits, the one that ends first is taken, and the shortest of those. A cell holds its
    edits and, below them, minus the start, so both are compared at once; a whole row is one array operation.
    """
    edit = 1 << 32
    across = np.arange(len(text) + 1) * edit
    row = -np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        new = np.empty_like(row)
        new[0] = i * edit
        np.minimum(row[:-1] + (text != word) * edit, row[1:] + edit, out=new[1:])
        row = np.minimum.accumulate(new - across) + across
    edits = -(-row // edit)
    end = int(edits.argmin())
    return int(edits[end]), int(edits[end] * edit - row[end]), end
