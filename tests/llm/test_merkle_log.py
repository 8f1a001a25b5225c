"""Manifest and proofs against a tree built in memory."""

import hashlib

import pytest
from pyspark.sql import functions as F

from rollcall.llm.merkle_log import block_log, document_proofs, levels_above, postorder_place, run_sides

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, note string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(values):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes, members, siblings):
    """The root of some nodes; the siblings on the way are noted for the members below each node."""
    while len(nodes) > 1:
        starts = range(0, len(nodes), 8)
        for i, below in enumerate(members):
            run = nodes[i - i % 8:i - i % 8 + 8]
            for member in below:
                siblings.setdefault(member, []).append("".join(run[:i % 8] + run[i % 8 + 1:]))
        nodes = [digest("".join(nodes[s:s + 8])) for s in starts]
        members = [sum(members[s:s + 8], []) for s in starts]
    return nodes[0]


@pytest.mark.parametrize("block_levels", [1, 4])
def test_manifest_equals_a_tree_in_memory(spark, tmp_path, block_levels):
    langs = ["en"] * 150 + ["fr"] * 9 + [None] * 8 + ["é"] + ["a", "b", "c", "d", "e", "f"]
    rows = [(i * 7 % 1009, "web", lang, None if i % 5 else i, None if i % 11 == 0 else f"Text É {i}", "extra") for i, lang in enumerate(langs)]
    docs = spark.createDataFrame(rows, SCHEMA)
    changed = F.when(F.col("doc_id") % 2 == 0, F.lower("text")).otherwise(F.col("text"))
    got = {r.doc_id: r for r in document_proofs(docs, changed, str(tmp_path / "m"), block_levels).collect()}

    trees, siblings = {}, {}
    for row in sorted(rows):
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = [climb([leaf(r[:5]) for r in trees[lang]], [[r[0]] for r in trees[lang]], siblings) for lang in order]
    root = climb(subroots, [[r[0] for r in trees[lang]] for lang in order], siblings)
    assert len(got) == len(rows)
    for row in rows:
        found = got[row[0]]
        assert (found.leaf, found.subroot, found.root) == (leaf(row[:5]), subroots[order.index(row[2])], root)
        assert found.proof_sha256 == digest("".join(siblings[row[0]]))
        assert found.verified == (found.folded_root == root) == (row[0] % 2 == 1 or row[4] is None)


def test_single_row_and_no_rows(spark, tmp_path):
    one = spark.createDataFrame([(1, None, "en", 2, "ab", "x")], SCHEMA)
    row = document_proofs(one, F.col("text"), str(tmp_path / "one")).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest("")
    assert document_proofs(one.limit(0), F.col("text"), str(tmp_path / "none")).count() == 0


def test_repeated_rows_are_leaves_of_their_own(spark, tmp_path):
    docs = spark.createDataFrame([(1, "w", "en", 2, "ab", "x")] * 3, SCHEMA)
    rows = document_proofs(docs, F.col("text"), str(tmp_path / "m")).collect()
    assert len(rows) == 3 and all(r.verified for r in rows)
    assert rows[0].root == digest(rows[0].leaf * 3)


@pytest.mark.parametrize("size", [1, 7, 8, 9, 64, 65, 513])
def test_addresses_find_every_node(size):
    leaves = [digest(str(i)) for i in range(size)]
    levels = levels_above(size, 4)
    log = block_log(iter(leaves), levels)
    assert [log[postorder_place(i, 0)] for i in range(size)] == leaves
    for i, (left, right) in enumerate(run_sides(bytes.fromhex("".join(log)), size, levels)[0] if levels else []):
        assert left + leaves[i] + right == "".join(leaves[i - i % 8:i - i % 8 + 8])
