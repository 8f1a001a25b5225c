"""Token-id files of a corpus: written in document order, read back in parallel.

Each row of the table holds one shard (see ``range_coder``) with whole
documents, the ids and lengths of those documents and the number of ids before
it in its part. Parts are ranges of document ids, so a reader finds any
document's place among all ids from the part totals alone. The table is
Parquet: writes are atomic, survive lost executors and work on any store that
Spark can reach.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.llm import range_coder
from rollcall.llm.token_encoder import default_tokenizer, text_encoder
from rollcall.session import scratch_dir

END_ID = 1
SHARD_IDS = 1 << 20
_SHARDS = "part int, part_start long, doc_ids array<long>, lengths array<long>, n_tokens long, payload binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, id_column: str = "doc_id",
                      text_column: str = "text", end_id: int = END_ID, shard_ids: int = SHARD_IDS) -> None:
    """Encode every whole text, append ``end_id`` to each and write the ids in ascending id order.

    A null text counts as empty and so has the end id only. Rows that share an
    id are kept, in any order among themselves. ``tokenizer`` is the path of a
    tokenizer file that every executor can read.
    """
    tokenizer = tokenizer or default_tokenizer("word_bpe_49k.json")
    ordered = (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    ordered.mapInArrow(_shards(tokenizer, end_id, shard_ids), _SHARDS).write.parquet(path)


def _shards(tokenizer: str, end_id: int, shard_ids: int) -> Callable:
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        ids: list[int] = []
        texts: list[bytes] = []
        held = 0

        def shard() -> pa.RecordBatch:
            lengths = [len(t) // 4 for t in texts]
            payload = range_coder.encode(np.frombuffer(b"".join(texts), "<u4"))
            return pa.RecordBatch.from_pydict(
                {"part": pa.array([part], pa.int32()), "part_start": [before], "doc_ids": [ids], "lengths": [lengths],
                 "n_tokens": [sum(lengths)], "payload": [payload]})

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                for doc_id, coded in zip(rows.column("doc_id").to_pylist(),
                                         encoder.encode(t or "" for t in rows.column("text").to_pylist())):
                    ids.append(doc_id)
                    texts.append(coded + end)
                    held += len(coded) // 4 + 1
                    if held >= shard_ids:
                        yield shard()
                        before, ids, texts, held = before + held, [], [], 0
        if ids:
            yield shard()

    return run


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before it) and its ``ids``."""
    shards = _with_offsets(spark.read.schema(_SHARDS).parquet(path))
    return shards.mapInArrow(_documents, "doc_id long, start long, ids array<long>")


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` of every document, from the decoded files.

    The checksum is the unsigned CRC-32 of the ids as little-endian unsigned
    32-bit integers.
    """
    shards = _with_offsets(spark.read.schema(_SHARDS).parquet(path))
    return shards.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _with_offsets(shards: DataFrame) -> DataFrame:
    """Add the number of ids in earlier parts; there are as many parts as write tasks."""
    totals = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).orderBy("part").collect()
    starts = np.cumsum([0, *(r.n for r in totals)]).tolist()
    offsets = shards.sparkSession.createDataFrame(
        [(r.part, s) for r, s in zip(totals, starts)], "part int, before long")
    return shards.join(F.broadcast(offsets), "part").select(
        (F.col("before") + F.col("part_start")).alias("start"), "doc_ids", "lengths", "payload")


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[int], np.ndarray, np.ndarray]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
            bounds = np.cumsum([0, *row["lengths"]])
            yield row["doc_ids"], (bounds[:-1] + row["start"]).tolist(), bounds, range_coder.Shard(row["payload"]).decode()


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc_ids, starts, bounds, ids in _decoded(batches):
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int64()))
        yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), lists],
                                         names=["doc_id", "start", "ids"])


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for doc_ids, starts, bounds, ids in _decoded(batches):
        data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
        sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(np.diff(bounds), pa.int64()),
             pa.array(sums, pa.int64())], names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_checksums(docs: DataFrame) -> DataFrame:
    """Write the token files of ``docs`` to a new shared folder and return their checksums read back from it."""
    path = scratch_dir(docs.sparkSession, "tokens")
    write_token_files(docs, path)
    return token_checksums(docs.sparkSession, path)
