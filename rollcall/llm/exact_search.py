"""Exact search for the vectors with the largest inner products.

Vectors are packed by length into buckets, longest first. For a query with a
known k-th best score, a bucket needs looking at only if its longest vector
could reach that score; the cosine that its vectors would need decides how:

* over 1: no vector can reach the score, and the bucket is skipped;
* close to 1: the vectors' largest coordinate shares are compared first, and only
  those that can still reach the cosine are multiplied in full;
* otherwise the vectors long enough to reach the score are multiplied in full.

Bounds only exclude vectors that cannot be among the best, so results are exact.
Queries are handled in blocks of bounded size that every task holds, one block
after the other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import Steps, materialize

BUCKET = 2048
QUERIES_PER_BLOCK = 8192
# Long vectors that give every query a first bound.
SEEDS = 2048
COORDINATES = 8
CLOSE_COSINE = 0.9

_PAIRS = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


def integer_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """``vec_id`` and ``v``, each component times ``scale`` rounded down.

    Vectors that are null, empty or have a null or non-finite component are left out.
    """
    v = F.col(vector_column)
    usable = v.isNotNull() & (F.size(v) > 0) & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    return vectors.where(usable).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.transform(v, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"))


def top_inner_products(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query vector, other than itself.

    ``vectors`` has ``vec_id`` and ``v`` (integers) and ``is_query`` is a condition on them. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id.
    Queries with fewer than ``k`` partners return all of them. Only vectors of the
    same number of components are compared.
    """
    spark = vectors.sparkSession
    length = F.aggregate("v", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    rows = materialize(vectors.select("vec_id", "v", length.alias("length")))
    seeds = rows.orderBy(F.desc("length"), "vec_id").limit(SEEDS).select("vec_id", "v").collect()
    packed = rows.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length")).select("vec_id", "v")
    blocks = max(1, -(-rows.where(is_query).count() // QUERIES_PER_BLOCK))
    steps = Steps(spark, "nearest")
    if blocks > 1:
        packed = steps.keep(packed)
    found = None
    for block in range(blocks):
        queries = rows.where(is_query).where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "v").collect()
        shared = spark.sparkContext.broadcast([_with_bounds(q, seeds, k) for q in _by_width(queries)])
        part = packed.mapInArrow(_search(shared, k), "query_id long, vec_id long, score long")
        if blocks > 1:
            part = steps.keep(part)
            shared.destroy()
        found = part if found is None else found.unionByName(part)
    # Each task returns at most k rows per query, so this gathers no more than tasks times k rows for one.
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("low"), "vec_id"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("at", "b"))
    return ranked.select("query_id", (F.col("at") + 1).cast("int").alias("rank"), "b.vec_id", (-F.col("b.low")).alias("score"))


def _by_width(rows: list) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and matrix of the vectors of each number of components."""
    widths: dict[int, list] = {}
    for row in rows:
        widths.setdefault(len(row[1]), []).append(row)
    for group in widths.values():
        yield np.array([r[0] for r in group], np.int64), np.array([r[1] for r in group], np.int64)


def _with_bounds(queries: tuple[np.ndarray, np.ndarray], seeds: list, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Add a score that each query's k-th best reaches at least, from the longest vectors."""
    ids, matrix = queries
    bound = np.full(len(ids), -np.inf)
    for seed_ids, seed in _by_width(seeds):
        if seed.shape[1] == matrix.shape[1] and len(seed) > k:
            for at in range(0, len(ids), 1024):
                scores = products(matrix[at:at + 1024], seed).astype(np.float64)
                scores[ids[at:at + 1024, None] == seed_ids] = -np.inf
                bound[at:at + 1024] = np.partition(scores, -k, axis=1)[:, -k]
    return ids, matrix, bound


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point where that is exact, as it is much faster."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2.0**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _search(shared, k: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = [(ids, matrix, bound.copy(), [np.empty((0, 3), np.int64)]) for ids, matrix, bound in shared.value]
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET):
                bucket = batch.slice(at, BUCKET)
                for ids, matrix in _by_width(list(zip(bucket.column("vec_id").to_pylist(), bucket.column("v").to_pylist()))):
                    for query_ids, queries, bound, best in state:
                        if queries.shape[1] == matrix.shape[1]:
                            found = np.concatenate([best[0], *_search_bucket(query_ids, queries, bound, ids, matrix)])
                            best[0] = _keep_best(found, query_ids, bound, k)
        for _, _, _, best in state:
            yield pa.RecordBatch.from_arrays([pa.array(best[0][:, i]) for i in range(3)], schema=_PAIRS)

    return run


def _search_bucket(query_ids: np.ndarray, queries: np.ndarray, bound: np.ndarray, ids: np.ndarray, bucket: np.ndarray) -> Iterator[np.ndarray]:
    """Query, vector and score of all pairs in a bucket that reach the query's bound."""
    lengths = np.sqrt((bucket.astype(np.float64)**2).sum(axis=1))
    query_lengths = np.sqrt((queries.astype(np.float64)**2).sum(axis=1))
    reach = query_lengths * lengths.max() * (1 + 1e-9)
    cosine = np.where(reach > 0, bound / np.maximum(reach, 1e-300), np.where(bound > 0, np.inf, -np.inf))
    for group in (np.flatnonzero((cosine <= 1) & (cosine < CLOSE_COSINE)), np.flatnonzero((cosine <= 1) & (cosine >= CLOSE_COSINE))):
        for at in range(0, len(group), 512):
            q = group[at:at + 512]
            if cosine[q[0]] >= CLOSE_COSINE:
                # What the first coordinates add, and the most that the others can, by their lengths.
                head = np.argsort(-np.abs(queries[q]).sum(axis=0))[:COORDINATES]
                rest = np.delete(np.arange(queries.shape[1]), head)
                most = products(queries[q][:, head], bucket[:, head]) + np.outer(
                    np.linalg.norm(queries[q][:, rest].astype(np.float64), axis=1), np.linalg.norm(bucket[:, rest].astype(np.float64), axis=1)) * (1 + 1e-9)
                near = np.flatnonzero((most >= bound[q][:, None]).any(axis=0))
            else:
                least = bound[q] / np.maximum(query_lengths[q], 1e-300)
                near = np.flatnonzero(lengths * (1 + 1e-9) >= least.min())
            scores = products(queries[q], bucket[near])
            a, b = np.nonzero((scores >= bound[q][:, None]) & (query_ids[q][:, None] != ids[near]))
            yield np.stack([query_ids[q][a], ids[near][b], scores[a, b]], axis=1)


def _keep_best(found: np.ndarray, query_ids: np.ndarray, bound: np.ndarray, k: int) -> np.ndarray:
    """The k best rows of each query, ties to the smaller id; raises the bounds of queries with k."""
    found = found[np.lexsort((found[:, 1], -found[:, 2], found[:, 0]))]
    first = np.flatnonzero(np.append(True, found[1:, 0] != found[:-1, 0])) if len(found) else np.empty(0, int)
    place = np.arange(len(found)) - np.repeat(first, np.diff(np.append(first, len(found))))
    last = found[place == k - 1]
    order = np.argsort(query_ids)
    at = order[np.searchsorted(query_ids[order], last[:, 0])]
    bound[at] = np.maximum(bound[at], last[:, 2])
    return found[place < k]


def nearest_embeddings(embeddings: DataFrame, query_step: int = 50, k: int = 5) -> DataFrame:
    """The best partners of every vector whose id is divisible by ``query_step``, among all vectors."""
    return top_inner_products(integer_vectors(embeddings), F.col("vec_id") % query_step == 0, k)
