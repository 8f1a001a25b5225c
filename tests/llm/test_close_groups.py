"""Similarity join of large groups of close texts that do not link with each other; texts are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollcall.llm.jaccard_join import FILTER_BITS, _bit_table, _class_shingles, _count_shared, near_duplicate_classes


def shingles(text, size=5):
    words = text.split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def classes(texts, percent=80):
    """Smallest id linked with each text, by comparing all pairs."""
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {i: top(i) for i in range(len(texts))}


def close_groups(members, edits, groups=2):
    """Texts that share 80 words; the other 20 tell the groups apart, and stand in many other texts, too."""
    chance = random.Random(members)
    shared, own = [f"s{i}" for i in range(80)], [[f"g{g}x{i}" for i in range(20)] for g in range(groups)]
    texts = []
    for g in range(groups):
        for m in range(members):
            words = own[g] + shared
            for e in range(edits):
                words[chance.randrange(100)] = f"e{g}y{m}z{e}"
            texts.append(" ".join(words))
    others = [" ".join(own[i % groups] + [f"o{i}w{k}" for k in range(60)]) for i in range(members * 4)]
    return texts + others


@pytest.mark.parametrize("members, edits", [(40, 1), (40, 3)])
def test_close_groups_equal_all_pairs(spark, members, edits):
    texts = close_groups(members, edits)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicate_classes(docs).collect()}
    assert got == classes(texts)


def test_forms_with_few_fillings_equal_all_pairs(spark):
    chance = random.Random(3)
    texts = []
    for _ in range(150):
        words = [f"f{i}" for i in range(100)]
        for place in (10, 30, 50, 70):
            words[place] = f"v{place}n{chance.randrange(5)}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicate_classes(docs).collect()}
    assert got == classes(texts)


def test_groups_of_thousands_stay_apart(spark):
    texts = close_groups(5000, 1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    got = {r.doc_id: r.component_id for r in near_duplicate_classes(docs).collect()}
    assert {got[i] for i in range(5000)} == {0} and {got[i] for i in range(5000, 10_000)} == {5000}
    assert all(got[i] == i for i in range(10_000, 30_000))


def test_shared_shingles_are_counted_per_set(spark):
    hashes = np.array([1 << 40, 5 << 45, 2**63 + (7 << 50), 2**64 - 1], np.uint64)
    marked = spark.createDataFrame([(int(h),) for h in hashes[1:].view(np.int64)], "shingle long")
    table = spark.sparkContext.broadcast(_bit_table(marked, F.shiftrightunsigned("shingle", 64 - FILTER_BITS)))
    sets = spark.createDataFrame([(1, hashes.tobytes()), (2, hashes[:1].tobytes()), (3, b"")], "doc_id long, shingles binary")
    assert {tuple(r) for r in sets.mapInArrow(_count_shared(table), "doc_id long, common long").collect()} == {(1, 3), (2, 0), (3, 0)}


def test_copies_in_a_class_do_not_repeat_their_shingles(spark):
    common = np.arange(100, dtype=np.int64)
    sets = {i: np.append(common, 1000 + i) for i in range(200)} | {200: common[:50]}
    whole = spark.createDataFrame([(i, s.tobytes()) for i, s in sets.items()], "doc_id long, shingles binary").repartition(8)
    docs = spark.createDataFrame([(i, 0 if i < 200 else 200) for i in sets], "doc_id long, class long")
    rows = [tuple(r) for r in _class_shingles(whole, docs).collect()]
    assert sorted(rows) == sorted({(0 if i < 200 else 200, int(x)) for i, s in sets.items() for x in s})
