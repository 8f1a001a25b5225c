"""Benchmark passages under all kinds of edits; items and documents are made up for the test."""

import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm.decontamination import (TARGET_RECALL, _passages, _words, allowed_edits, closest_part, find_passages, prepare_items,
                                          walk_samples, without_passages)

DOCS = "doc_id long, text string, _text string"


def edited(words, kind, edits, chance):
    copy = list(words)
    for place in sorted(chance.sample(range(len(copy)), edits), reverse=True):
        copy[place:place + (kind != "inserted")] = [] if kind == "dropped" else [f"n{chance.randrange(10**6)}"]
    return copy


@pytest.mark.parametrize("kind", ["replaced", "dropped", "inserted"])
@pytest.mark.parametrize("length", [8, 11, 16, 30, 60, 200])
def test_recall_at_the_most_edits(length, kind):
    chance = random.Random(length)
    items = [[f"w{chance.randrange(500)}" for _ in range(length)] for _ in range(100)]
    index = prepare_items([(i, " ".join(item)) for i, item in enumerate(items)])
    texts = [" ".join(["before"] * 9 + edited(item, kind, int(allowed_edits(length)), chance) + ["after"] * 9).encode() for item in items * 3]
    found = {(d, i) for d, i, _, _, _ in _passages(index, *_words(texts))}
    assert len(found & {(d, d % 100) for d in range(300)}) >= TARGET_RECALL * 300 - 3


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=8), st.lists(st.integers(0, 4), max_size=12))
def test_closest_part_equals_all_parts_tried(item, text):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j - 1] + (x != y), row[j] + 1, new[-1] + 1))
            row = new
        return row[-1]

    edits, start, end = closest_part(np.array(item, np.uint64), np.array(text, np.uint64))
    assert edits == distance(item, text[start:end]) == min(distance(item, text[a:b]) for a in range(len(text) + 1) for b in range(a, len(text) + 1))


def test_walks_meet_again_after_an_edit():
    chance = np.random.default_rng(1)
    words = chance.integers(1, 2**63, 2000, dtype=np.uint64)
    shifted = np.concatenate([words[:1000], words[1001:]])
    for (a, _, _), (b, _, _) in zip(walk_samples(words, 3), walk_samples(shifted, 3)):
        assert (a[:990] == b[:990]).all() and (a[1001:] == b[1000:]).all()


def test_item_of_thousands_of_words(spark):
    chance = random.Random(2)
    item = [f"w{chance.randrange(3000)}" for _ in range(5000)]
    docs = spark.createDataFrame([(1, "a " * 99 + " ".join(edited(item, "dropped", 400, chance)), None), (2, " ".join(item[:2500]), None)], DOCS)
    got = find_passages(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert [(r.doc_id, r.first_word) for r in got] == [(1, 99)] and got[0].edits <= 400


def test_phrase_shared_by_thousands_of_items():
    chance = random.Random(4)
    items = ["which of the following " + " ".join(f"w{chance.randrange(10**5)}" for _ in range(12)) for _ in range(5000)]
    index = prepare_items(list(enumerate(items)))
    page = " ".join("which of the following " + " ".join(f"z{chance.randrange(10**5)}" for _ in range(9)) for _ in range(1000))
    start = time.monotonic()
    found = list(_passages(index, *_words([f"{page} {items[77]} {page}".encode()])))
    assert [(i, edits) for _, i, _, _, edits in found] == [(77, 0)] and time.monotonic() - start < 5


def test_single_words_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "Paris is a city of light and of much rain", None)] * 2 + [(2, "Paris", None), (3, None, None)], DOCS)
    items = spark.createDataFrame([(1, "Paris"), (2, "is a city of light and of much rain"), (2, "is a city of light and of much rain"),
                                   (3, "is a city of light and of much rain"), (4, None)], "item_id long, text string")
    assert sorted(map(tuple, find_passages(docs, items).collect())) == [(1, 2, 1, 9, 0), (1, 3, 1, 9, 0)]
    assert sorted(r.doc_id for r in without_passages(docs, items).collect()) == [2, 3]
    assert find_passages(docs.limit(0), items).count() == 0
