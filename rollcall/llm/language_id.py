"""Language of whole texts by the nearest centroid of their letter patterns.

A text becomes a vector of its three-byte patterns, hashed to a fixed number of
places and weighted by how rare each pattern is among the training texts. Each
language has a few centroids, found by clustering a bounded sample of its
texts. A text gets the language of the centroid with the largest cosine.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.words import free_name

UNDETERMINED = "und"
PLACES = 1 << 13
CENTROIDS = 3
# About so many texts of each language are clustered; all training texts count towards the weights.
SAMPLE_PER_LANGUAGE = 400

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


class LanguageModel(NamedTuple):
    languages: list[str]    # of each centroid
    centroids: np.ndarray   # unit vectors
    weights: np.ndarray     # of each place
    reach: np.ndarray       # largest usual distance of a centroid's own texts


def pattern_counts(text: bytes) -> np.ndarray:
    """How often each hashed three-byte pattern of letters and word ends occurs."""
    letters = np.frombuffer(b" " + text.translate(_LOWER) + b" ", np.uint8).astype(np.uint32)
    code = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
    blank = (letters[1:-1] == 32) & ((letters[:-2] == 32) | (letters[2:] == 32))
    code ^= code >> np.uint32(15)
    return np.bincount((code * np.uint32(0x2C1B3C6D) >> np.uint32(19))[~blank], minlength=PLACES)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit vectors of log-scaled counts times weights; texts without any pattern stay at zero."""
    vectors = np.log1p(counts.astype(np.float32)) * weights
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Learn from all rows that have a language and a text with a letter."""
    rows = docs.select(F.xxhash64(id_column).alias("place"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    rows = rows.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, PLACES), np.float32), np.ones(PLACES, np.float32), np.zeros(0))
    share = {lang: min(1.0, SAMPLE_PER_LANGUAGE / n) for lang, n in sizes.items()}
    seen = rows.mapInArrow(_training_counts(share), "lang string, place int, value long, counts binary").groupBy(
        "lang", "place", "counts").agg(F.sum("value").alias("value")).collect()
    found = np.ones(PLACES)
    samples: dict[str, list[np.ndarray]] = {}
    for lang, place, counts, value in seen:
        if counts is None:
            found[place] += value
        else:
            samples.setdefault(lang, []).extend([np.frombuffer(counts, np.uint16)] * value)
    weights = np.log((1 + sum(sizes.values())) / found).astype(np.float32) + 0.1
    languages, centroids, reach = [], [], []
    for lang in sorted(samples, key=lambda name: (-sizes[name], name)):
        own = _vectors(np.stack(sorted(samples[lang], key=bytes)), weights)
        for centroid, distances in _cluster(own):
            languages.append(lang)
            centroids.append(centroid)
            reach.append(float(np.quantile(distances, 0.999)))
    return LanguageModel(languages, np.stack(centroids), weights, np.array(reach))


def _training_counts(share: dict[str, float]) -> Callable:
    """Per task how many texts have each place; and the counts of the sampled texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(PLACES, np.int64)
        schema = pa.schema([("lang", pa.string()), ("place", pa.int32()), ("value", pa.int64()), ("counts", pa.binary())])
        for batch in batches:
            sampled = []
            for place, lang, text in zip(batch.column("place").to_pylist(), batch.column("lang").to_pylist(),
                                         batch.column("text").cast(pa.binary())):
                counts = pattern_counts(text.as_py())
                found += counts > 0
                if (place & 0xFFFFFFFF) < share[lang] * 2**32:
                    sampled.append({"lang": lang, "place": None, "value": 1,
                                    "counts": np.minimum(counts, 65535).astype(np.uint16).tobytes()})
            yield pa.RecordBatch.from_pylist(sampled, schema)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.nulls(PLACES, pa.string()), "place": np.arange(PLACES, dtype=np.int32), "value": found,
             "counts": pa.nulls(PLACES, pa.binary())}, schema)

    return run


def _cluster(vectors: np.ndarray, rounds: int = 12) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Spherical k-means from far-apart starts; yields each centroid with its texts' distances.

    Clusters of under a twentieth of the texts are left out, as they are mostly mislabelled.
    """
    starts = [int(np.argmax(vectors @ vectors.mean(axis=0)))]
    for _ in range(min(CENTROIDS, len(vectors)) - 1):
        starts.append(int(np.argmin((vectors @ vectors[starts].T).max(axis=1))))
    centroids = vectors[starts]
    for _ in range(rounds):
        nearest = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[nearest == k].sum(axis=0) if (nearest == k).any() else centroids[k] for k in range(len(centroids))])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    nearest = np.argmax(vectors @ centroids.T, axis=1)
    for k, centroid in enumerate(centroids):
        own = vectors[nearest == k]
        if len(own) * 20 >= len(vectors):
            yield centroid, 1 - own @ centroid


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine to the nearest centroid, 0 to 1) and ``rejected`` to every row.

    ``rejected`` marks texts farther from their centroid than the texts it was
    learned from. A null text, a text without a letter and any text under a
    model without languages are ``und`` with score 0, and rejected. All other
    columns are kept; of columns with these three names the new ones stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    text = F.when(F.col(text_column).rlike(r"\p{L}"), F.col(text_column))
    read = free_name(docs)
    kept = docs.withColumn(read, text).drop("lang_pred", "score", "rejected")
    fields = [f for f in kept.schema.fields if f.name != read]
    schema = docs.select().schema
    for field in fields:
        schema = schema.add(field)
    schema = schema.add("lang_pred", "string").add("score", "double").add("rejected", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 512):
                batch = whole.slice(at, 512)
                predicted = _predict(shared.value, batch.column(read).cast(pa.binary()))
                yield pa.RecordBatch.from_arrays([*[batch.column(f.name) for f in fields], *predicted],
                                                 names=[*[f.name for f in fields], "lang_pred", "score", "rejected"])

    return kept.mapInArrow(run, schema)


def _predict(model: LanguageModel, texts: pa.Array) -> list[pa.Array]:
    lang, score, rejected = [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
    rows = [i for i, text in enumerate(texts) if text.is_valid]
    if rows and model.languages:
        cosines = _vectors(np.stack([pattern_counts(texts[i].as_py()) for i in rows]), model.weights) @ model.centroids.T
        best = np.argmax(cosines, axis=1)
        score[rows] = np.clip(cosines[np.arange(len(rows)), best], 0, 1)
        rejected[rows] = 1 - score[rows] > model.reach[best]
        for i, k in zip(rows, best):
            lang[i] = model.languages[k]
    return [pa.array(lang, pa.string()), pa.array(score), pa.array(rejected)]


def held_out(id_column: str = "doc_id") -> Column:
    """The quarter of the documents that the model does not learn from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def document_languages(docs: DataFrame) -> DataFrame:
    """Learn from three quarters of the documents and predict the language of all."""
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", held_out().alias("held_out"), "text"), model).drop("text")
