"""Texts with very many finds and searches with several blocks of queries, compared with plain versions."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from rollcall.llm import exact_search
from rollcall.llm.jaccard_join import LEAST_RARITY_BITS, MOST_RARITY_BITS, rarity_bits
from rollcall.llm.license_scan import RULES, base_places, find_statements, normalize

NAMES = ["licensed under the MIT license", "GPL v2", "the Apache License, version 2.0", "CC BY-NC 4.0", "BSD license", "all rights reserved",
         "under the MIT license", "released under the terms of the GNU GPL version 3", "package", "of"]


def test_contained_finds_are_left_out():
    draw = random.Random(5)
    for _ in range(40):
        words, _ = normalize(" ".join(draw.choices(NAMES, k=30)).encode())
        kept = []
        for rule in RULES:
            for match in rule.pattern.finditer(words) if rule.keyword in words else ():
                start, end = match.span(match.lastindex or 0)
                if not any(s <= start and end <= e for s, e, _ in kept):
                    kept.append((start, end, rule.label))
        assert [(f.start, f.end, RULES[f.rule].label) for f in find_statements(words)] == kept


def test_places_of_base_phrases():
    words, n = normalize(b"cc by nc, under the MIT license; x cc by nc cc by nc")
    assert n == 14
    assert base_places(words) == [(0, "cc-by-nc"), (3, "mit"), (8, "cc-by-nc"), (11, "cc-by-nc")]


def test_a_list_of_100_000_license_names_takes_seconds():
    words, _ = normalize(b"name under the MIT license\n" * 100_000)
    start = time.process_time()
    assert len(find_statements(words)) == len(base_places(words)) == 100_000
    assert time.process_time() - start < 30


def test_blocks_of_queries_give_the_same_partners(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-9, 9, 5).tolist()) for i in range(150)]
    vectors = spark.createDataFrame(rows, "vec_id long, v array<long>")
    whole = sorted(map(tuple, exact_search.top_inner_products(vectors, F.col("vec_id") % 3 == 0).collect()))
    monkeypatch.setattr(exact_search, "QUERIES_PER_BLOCK", 20)
    assert sorted(map(tuple, exact_search.top_inner_products(vectors, F.col("vec_id") % 3 == 0).collect())) == whole
    assert len(whole) == 250


def test_table_of_shingle_counts_grows_with_the_corpus():
    sizes = [rarity_bits(n) for n in (0, 1, 100_000, 300_000, 10**12)]
    assert sizes == [LEAST_RARITY_BITS, LEAST_RARITY_BITS, 22, 24, MOST_RARITY_BITS]
