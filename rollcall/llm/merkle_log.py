"""Merkle manifest of a dataset: an append log of tree nodes in postorder, and inclusion proofs from it.

Every row is a leaf. Leaves of one tree (say, a language) are hashed in runs of
eight, runs of eight results again, and so on up to the tree's root; the roots of
all trees are combined in the same way into one root for the dataset.

* **Builders.** A builder takes an aligned block of up to 8^4 leaves and appends
  every node to its log as soon as it is complete, so it holds a few unfinished
  runs only. The roots of the blocks are the leaves of the next stage's
  builders. A tree of any size needs few stages, and no builder sees more than
  one block.
* **Addresses.** Nodes complete in postorder, so the place of a node follows from
  the sizes of the subtrees before it, and siblings are read without an index.
* **Proofs.** The siblings on the way from a leaf to the root, by stage from
  the top down. ``folded_root`` recomputes the root from a leaf and its proof.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.session import materialize

FAN = 8
BLOCK_LEVELS = 4

_STEP = pa.struct([("left", pa.string()), ("right", pa.string())])
_PROOF = "array<struct<left: string, right: string>>"
_BLOCKS = "tree string, block long, n_entries long, root string, nodes binary"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, a colon and the value; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The dataset's root as it follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, in order."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), ""), 256)


def write_manifest(leaves: DataFrame, path: str, block_levels: int = BLOCK_LEVELS) -> None:
    """Build the logs of all trees in the new folder ``path``.

    ``leaves`` has the columns ``tree`` (string), ``key`` (the order within a tree)
    and ``leaf`` (lowercase hex); other columns are stored beside them. Rows with a
    null ``tree`` form a tree of their own, before all others. Rows that share a
    key are ordered by their digest. A table without rows has no trees. A builder's block is ``block_levels``
    levels high; readers must be given the same number.
    """
    spark = leaves.sparkSession
    # Names that sort like the trees, null first, and are never null themselves.
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")))
    _numbered(named).write.parquet(f"{path}/trees/leaves")
    _write_log(spark, f"{path}/trees", block_levels)
    tops = _roots(_read_log(spark, f"{path}/trees"), block_levels).select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("root").alias("leaf"))
    _numbered(tops).write.parquet(f"{path}/dataset/leaves")
    _write_log(spark, f"{path}/dataset", block_levels)


def read_proofs(spark: SparkSession, path: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The stored leaves of a manifest with ``subroot``, ``root`` and ``proof``.

    A proof has one step per level, from the leaf up through its tree's
    ``subroot`` to the dataset's ``root``: the digests to the left and to the right
    in the node's run, each joined to one string.
    """
    root = _roots(_read_log(spark, f"{path}/dataset"), block_levels).select("tree", "root", F.expr(f"cast(array() as {_PROOF})").alias("above"))
    tops = materialize(_with_proofs(spark, f"{path}/dataset", root.drop("root"), block_levels).select(
        F.col("key").alias("tree"), F.col("leaf").alias("subroot"), F.col("proof").alias("above")))
    proofs = _with_proofs(spark, f"{path}/trees", tops.drop("subroot"), block_levels)
    return (proofs.join(tops.drop("above"), "tree").join(F.broadcast(root.select("root")))
            .withColumn("tree", F.expr("if(tree = '', null, substr(tree, 2))")))


def _numbered(rows: DataFrame) -> DataFrame:
    """Add each row's ``place`` in its tree (from 0) and the tree's ``n_entries``; large trees are spread over many tasks."""
    part = F.shiftright("at", 33).alias("part")
    placed = materialize(materialize(rows).repartitionByRange("tree", "key", "leaf").sortWithinPartitions("tree", "key", "leaf")
                         .withColumn("at", F.monotonically_increasing_id()))
    tree = Window.partitionBy("tree")
    parts = placed.groupBy("tree", part).agg(F.min("at").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", F.sum("n").over(tree).alias("n_entries"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return (placed.withColumn("part", part).join(parts, ["tree", "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift"))


def _write_log(spark: SparkSession, path: str, block_levels: int) -> None:
    """Write the builders' logs stage by stage until every tree has one root."""
    entries = spark.read.parquet(f"{path}/leaves").select("tree", "place", "n_entries", F.col("leaf").alias("digest"))
    size, stage = FAN**block_levels, 0
    while True:
        blocks = entries.withColumn("block", F.expr(f"place div {size}")).repartition("tree", "block")
        (blocks.sortWithinPartitions("tree", "block", "place").select("tree", "block", "n_entries", "digest")
         .mapInArrow(_build(block_levels), _BLOCKS).write.parquet(f"{path}/log/stage={stage}"))
        above = spark.read.schema(_BLOCKS).parquet(f"{path}/log/stage={stage}").where(F.col("n_entries") > size)
        if above.isEmpty():
            return
        entries = above.select("tree", F.col("block").alias("place"), F.ceil(F.col("n_entries") / size).alias("n_entries"),
                               F.col("root").alias("digest"))
        stage += 1


def _read_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(f"{_BLOCKS}, stage int").parquet(f"{path}/log")


def _roots(log: DataFrame, block_levels: int) -> DataFrame:
    return log.where(F.col("n_entries") <= FAN**block_levels).select("tree", "root")


def _with_proofs(spark: SparkSession, path: str, ends: DataFrame, block_levels: int) -> DataFrame:
    """The leaves of some trees with their ``proof``; ``ends`` has what follows ``above`` the root of each tree."""
    log, size = _read_log(spark, path), FAN**block_levels
    paths = None
    for stage in range(log.agg(F.max("stage")).first()[0] or 0, -1, -1):
        blocks = log.where(F.col("stage") == stage).drop("stage", "root")
        known = blocks.where(F.col("n_entries") <= size).join(ends, "tree")
        if paths is not None:
            known = known.unionByName(blocks.where(F.col("n_entries") > size).join(paths, ["tree", "block"]))
        if stage:
            paths = materialize(known.mapInArrow(_entry_paths(block_levels), f"tree string, block long, above {_PROOF}"))
    leaves = spark.read.parquet(f"{path}/leaves").drop("n_entries")
    kept = [name for name in leaves.columns if name != "place"]
    schema = ", ".join(f"`{name}` {leaves.schema[name].dataType.simpleString()}" for name in kept)
    rows = leaves.withColumn("block", F.expr(f"place div {size}")).unionByName(known, allowMissingColumns=True)
    # Each block's log comes before its leaves.
    return (rows.repartition("tree", "block").sortWithinPartitions("tree", "block", F.col("place").asc_nulls_first())
            .mapInArrow(_leaf_proofs(kept, block_levels), f"{schema}, proof {_PROOF}"))


def node_digest(run: list[str]) -> str:
    return hashlib.sha256("".join(run).encode()).hexdigest()


def levels_above(n_entries: int, block_levels: int) -> int:
    """Levels that a block adds: up to the tree's root if it holds the whole tree, else all of the block's."""
    levels = 0
    while levels < block_levels and n_entries > FAN**levels:
        levels += 1
    return levels


def block_log(leaves: Iterator[str], levels: int) -> list[str]:
    """All nodes of a block in the order in which they are complete; the last one is the root."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(levels + 1)]

    def close(level: int) -> None:
        digest = node_digest(runs[level])
        log.append(digest)
        runs[level].clear()
        runs[level + 1].append(digest)

    for leaf in leaves:
        log.append(leaf)
        runs[0].append(leaf)
        for level in range(levels):
            if len(runs[level]) < FAN:
                break
            close(level)
    for level in range(levels):
        if runs[level]:
            close(level)
    return log


def postorder_place(last_leaf: int, level: int) -> int:
    """Place in the log of the node of a level whose last leaf is given: all nodes completed before that leaf, then its ancestors."""
    place = level
    while last_leaf:
        place += last_leaf
        last_leaf //= FAN
    return place


def run_sides(nodes: bytes, size: int, levels: int) -> list[list[tuple[str, str]]]:
    """Per level, the digests to the left and to the right of each node in its run, read from the log by address."""
    out = []
    for level in range(levels):
        width = FAN**level
        places = (postorder_place(min(first + width, size) - 1, level) for first in range(0, size, width))
        digests = [nodes[32 * p:32 * p + 32].hex() for p in places]
        out.append([("".join(digests[i - i % FAN:i]), "".join(digests[i + 1:i - i % FAN + FAN])) for i in range(len(digests))])
    return out


def _build(block_levels: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for (tree, block, n_entries), block_rows in groupby(rows, key=lambda row: row[:3]):
            log = block_log((row[3] for row in block_rows), levels_above(n_entries, block_levels))
            yield pa.RecordBatch.from_pydict({"tree": [tree], "block": [block], "n_entries": [n_entries], "root": [log[-1]],
                                              "nodes": [bytes.fromhex("".join(log))]})

    return run


def _block_sides(row: dict, block_levels: int) -> tuple[int, int, list[list[tuple[str, str]]]]:
    """First entry and size of a block, and the sides of its nodes."""
    first = row["block"] * FAN**block_levels
    size = min(FAN**block_levels, row["n_entries"] - first)
    return first, size, run_sides(row["nodes"], size, levels_above(row["n_entries"], block_levels))


def _steps(sides: list[list[tuple[str, str]]], place: int, above: list[tuple[str, str]]) -> list[tuple[str, str]]:
    return [level[place // FAN**i] for i, level in enumerate(sides)] + above


def _proof_array(proofs: list[list[tuple[str, str]]]) -> pa.Array:
    ends = [0]
    for proof in proofs:
        ends.append(ends[-1] + len(proof))
    sides = [pa.array([step[side] for proof in proofs for step in proof], pa.string()) for side in (0, 1)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, fields=list(_STEP)))


def _pairs(above: list[dict]) -> list[tuple[str, str]]:
    return [(step["left"], step["right"]) for step in above]


def _entry_paths(block_levels: int) -> Callable:
    """The way up from each block of the stage below."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            first, size, sides = _block_sides(row, block_levels)
            above = _pairs(row["above"])
            for start in range(0, size, 512):
                places = range(start, min(start + 512, size))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["tree"]] * len(places)), pa.array([first + p for p in places], pa.int64()),
                     _proof_array([_steps(sides, p, above) for p in places])], names=["tree", "block", "above"])

    return run


def _leaf_proofs(kept: list[str], block_levels: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sides, above = 0, [], []
        for whole in batches:
            for at in range(0, whole.num_rows, 1024):
                batch = whole.slice(at, 1024)
                proofs, is_leaf = [], []
                for i, place in enumerate(batch.column("place").to_pylist()):
                    is_leaf.append(place is not None)
                    if place is None:
                        row = batch.select(["block", "n_entries", "nodes", "above"]).slice(i, 1).to_pylist()[0]
                        first, _, sides = _block_sides(row, block_levels)
                        above = _pairs(row["above"])
                    else:
                        proofs.append(_steps(sides, place - first, above))
                leaves = batch.select(kept).filter(pa.array(is_leaf, pa.bool_()))
                yield pa.RecordBatch.from_arrays([*leaves.columns, _proof_array(proofs)], names=[*kept, "proof"])

    return run


def document_proofs(docs: DataFrame, delivered: Column, path: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check delivered documents against the manifest of the originals.

    The manifest of ``docs`` (one tree per ``lang``, by ``doc_id``) is written to
    ``path``; ``delivered`` is the text as it arrived. Returns ``doc_id``, ``leaf``,
    ``subroot``, ``root``, ``proof_sha256``, the ``folded_root`` that follows from the
    delivered text, and whether it is ``verified``.
    """
    fields = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    write_manifest(docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("key"), row_digest(*fields, F.col("text")).alias("leaf"),
                               row_digest(*fields, delivered).alias("received")), path, block_levels)
    proofs = read_proofs(docs.sparkSession, path, block_levels)
    return proofs.select(F.col("key").alias("doc_id"), "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                         folded_root(F.col("received"), F.col("proof")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
