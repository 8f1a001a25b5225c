"""Quality of whole texts, learned without hand-made labels.

Several simple labellers vote on every document or abstain. How often each
combination of votes occurs over the whole corpus is enough to estimate, by
expectation-maximisation, how accurate each labeller is and how likely a
document with given votes is good. These probabilities are the labels from
which a linear scorer over hashed word features is trained; it also tells
documents apart on which all labellers abstain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.words import free_name, gram_hashes, mix, span_hashes, text_blocks, word_spans

ABSTAIN, GOOD, BAD = 0, 1, 2
PLACES = 1 << 10
# Texts are described in blocks of about so many bytes, with several numbers for each byte.
SMALL_BLOCK = 400_000
# About so many documents train the scorer; all documents count towards the labellers' accuracies.
TRAINING_DOCUMENTS = 8000

# Labellers: what they measure, good up to this value, bad from this value; in between they abstain.
LABELLERS = [
    ("share of letters in upper case", 0.2, 0.5),
    ("symbols per word, without commas and full stops", 0.1, 0.3),
    ("share of words equal to the word before", 0.02, 0.1),
    ("share of words that repeat, see _repeats, in texts of 50 words and more", 0.7, 0.8),
    ("share of words without a letter or digit", 0.05, 0.3),
]

# A word repeats if it is among so many words before it, whatever the length of the text, ...
NEAR_WORDS = 200
# ... or lies in a run of so many words that occurred anywhere before.
PASSAGE_WORDS = 8

# Texts of fewer words say too little: all labellers abstain.
LEAST_WORDS = 20
# A labeller finds fault with at most this share of good documents. Each looks for another fault, so most
# bad documents have only one vote against them; without this bound, that vote would be taken for an error.
MOST_WRONG = 0.001

# Byte classes for word shapes: 0 lower case and non-ASCII, 1 upper case, 2 digit, 3 comma and full stop, then other symbols.
_CLASS = np.array([0 if 97 <= b <= 122 or b >= 128 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57
                   else 3 if b in b",." else 4 + b % 12 for b in range(256)], np.int64)
_CASED = bytes(32 if b == 32 or 9 <= b <= 13 else b for b in range(256))


class QualityModel(NamedTuple):
    accuracies: np.ndarray  # of each labeller, where it votes
    posterior: np.ndarray   # chance of being good for each combination of votes
    center: np.ndarray      # usual share of each word feature
    weights: np.ndarray     # of the linear scorer; the last is the constant


def _since_last(keys: np.ndarray) -> np.ndarray:
    """How far back each key occurred last; 0 if it is new."""
    order = np.argsort(keys, kind="stable")
    out = np.zeros(len(keys), np.int64)
    out[order[1:]] = np.where(keys[order[1:]] == keys[order[:-1]], np.diff(order), 0)
    return out


def _repeats(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Which words repeat in their text. In natural texts their share does not grow with the length."""
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    words = mix(hashes + text * np.uint64(0x9E3779B97F4A7C15))
    since = _since_last(words)
    again = np.flatnonzero(_since_last(gram_hashes(words, PASSAGE_WORDS)))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[again] += 1
    edges[again + PASSAGE_WORDS] -= 1
    return ((since > 0) & (since <= NEAR_WORDS)) | (np.cumsum(edges)[:-1] > 0)


def describe(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """Combination of votes and hashed word features of each text."""
    joined, starts, ends, bounds = word_spans(texts, _CASED)
    hashes = span_hashes(joined, starts, ends)
    kinds = _CLASS[joined]
    upper, letters, symbols = (np.cumsum(np.append(0, x)) for x in (
        kinds == 1, kinds <= 1, (kinds >= 4) & (joined != 32)))
    plain = np.add.reduceat(kinds <= 2, starts) if len(starts) else starts
    again = np.append(False, hashes[1:] == hashes[:-1]) if len(hashes) else np.zeros(0, bool)
    repeats = _repeats(hashes, bounds)
    shape = (kinds[starts] * 16 + kinds[ends - 1]) * 8 + np.minimum((ends - starts) // 3, 7) if len(starts) else starts
    for a, b in zip(bounds[:-1], bounds[1:]):
        n = b - a
        if not n:
            yield 0, np.zeros(PLACES, np.int64)
            continue
        repeat = again[a:b].copy()
        repeat[0] = False
        old = repeats[a:b]
        s, e = starts[a], ends[b - 1]
        measures = ((upper[e] - upper[s]) / max(1, letters[e] - letters[s]), (symbols[e] - symbols[s]) / n,
                    repeat.mean(), old.mean() if n >= 50 else 0.75, (plain[a:b] == 0).mean())
        votes = 0
        for value, (_, good, bad) in zip(measures, LABELLERS):
            vote = GOOD if value <= good else BAD if value >= bad else ABSTAIN
            votes = votes * 3 + (vote if n >= LEAST_WORDS else ABSTAIN)
        code = shape[a:b] * 4 + repeat * 2 + old
        yield votes, np.bincount(code * 40503 % 65521 % PLACES, minlength=PLACES)


def _shares(counts: np.ndarray) -> np.ndarray:
    """Square roots of the features' shares of a text's words."""
    return np.sqrt(counts / np.maximum(1, counts.sum(axis=1, keepdims=True)))


def _inputs(counts: np.ndarray, center: np.ndarray) -> np.ndarray:
    """How the shares differ from the usual ones, less so for short texts, and a constant."""
    words = counts.sum(axis=1, keepdims=True)
    return np.hstack([(_shares(counts) - center) * (words / (words + LEAST_WORDS)), np.ones((len(counts), 1))])


def train(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> QualityModel:
    """Estimate the labellers on all documents and train the scorer on a bounded sample of them."""
    rows = docs.select(F.xxhash64(id_column).alias("place"), F.col(text_column).alias("text"))
    share = min(1.0, TRAINING_DOCUMENTS / max(1, docs.count()))
    seen = rows.mapInArrow(_votes(share), "votes int, n long, counts binary").groupBy("votes", "counts").agg(
        F.sum("n").alias("n")).collect()
    sizes = np.zeros(3 ** len(LABELLERS))
    samples: list[tuple[int, bytes]] = []
    for votes, counts, n in seen:
        if counts is None:
            sizes[votes] += n
        else:
            samples += [(votes, counts)] * n
    sizes[0] = 0  # where all abstain, there is nothing to learn from
    accuracies, posterior = estimate_labellers(sizes)
    samples = sorted(s for s in samples if s[0])
    if not samples:
        return QualityModel(accuracies, posterior, np.zeros(PLACES), np.zeros(PLACES + 1))
    counts = np.stack([np.frombuffer(c, np.uint16) for _, c in samples])
    center = _shares(counts).mean(axis=0)
    labels = posterior[[votes for votes, _ in samples]]
    return QualityModel(accuracies, posterior, center, fit_scorer(_inputs(counts, center), labels))


def _votes(share: float) -> Callable:
    schema = pa.schema([("votes", pa.int32()), ("n", pa.int64()), ("counts", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = np.zeros(3 ** len(LABELLERS), np.int64)
        for batch in batches:
            places = batch.column("place").to_pylist()
            for start, texts in text_blocks(batch, "text", SMALL_BLOCK):
                sampled = []
                for i, (votes, counts) in enumerate(describe(texts), start):
                    sizes[votes] += 1
                    if (places[i] & 0xFFFFFFFF) < share * 2**32:
                        sampled.append({"votes": votes, "n": 1, "counts": np.minimum(counts, 65535).astype(np.uint16).tobytes()})
                yield pa.RecordBatch.from_pylist(sampled, schema)
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({"votes": used.astype(np.int32), "n": sizes[used], "counts": pa.nulls(len(used), pa.binary())}, schema)

    return run


def estimate_labellers(sizes: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over the number of documents with each combination of votes.

    Votes are independent given whether a document is good. Starts from
    labellers that find every other fault. Returns each labeller's accuracy and
    the chance of being good for each combination.
    """
    n = len(LABELLERS)
    votes = np.stack([np.arange(3 ** n) // 3 ** (n - 1 - k) % 3 for k in range(n)])
    chance = np.tile(np.array([[0.2, 0.8, MOST_WRONG], [0.2, 0.4, 0.4]]), (n, 1, 1))  # labeller, good or bad, vote
    prior = np.array([0.5, 0.5])
    for _ in range(rounds):
        weight = prior[:, None] * np.prod([chance[k][:, votes[k]] for k in range(n)], axis=0)
        posterior = weight / weight.sum(axis=0)
        if not sizes.sum():
            break
        held = posterior * sizes + 1e-9
        prior = held.sum(axis=1) / held.sum()
        for k in range(n):
            counts = np.stack([held[:, votes[k] == v].sum(axis=1) for v in range(3)], axis=1) + 0.01
            chance[k] = counts / counts.sum(axis=1, keepdims=True)
            chance[k, 0, BAD] = min(chance[k, 0, BAD], MOST_WRONG)
    right = prior[0] * chance[:, 0, GOOD] + prior[1] * chance[:, 1, BAD]
    voted = (prior[:, None] * chance[:, :, 1:].sum(axis=2).T).sum(axis=0)
    return right / voted, posterior[0]


def fit_scorer(inputs: np.ndarray, labels: np.ndarray, ridge: float = 1.0, rounds: int = 8) -> np.ndarray:
    """Logistic regression on probabilities as labels, by Newton steps."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - chance) - ridge * weights
        curve = (inputs * (chance * (1 - chance) + 1e-6)[:, None]).T @ inputs + ridge * np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def score(docs: DataFrame, model: QualityModel, text_column: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1) and ``accepted`` (a score of a half or more) to every row.

    A null or blank text has score 0. All other columns are kept; of columns
    with these two names the new ones stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.center, model.weights))
    read = free_name(docs)
    kept = docs.withColumn(read, F.col(text_column)).drop("quality_score", "accepted")
    fields = [f for f in kept.schema.fields if f.name != read]
    schema = docs.select().schema
    for field in fields:
        schema = schema.add(field)
    schema = schema.add("quality_score", "double").add("accepted", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        center, weights = shared.value
        for batch in batches:
            for start, texts in text_blocks(batch, read, SMALL_BLOCK):
                counts = np.stack([counts for _, counts in describe(texts)])
                scores = 1 / (1 + np.exp(-np.clip(_inputs(counts, center) @ weights, -30, 30)))
                scores[counts.sum(axis=1) == 0] = 0
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(f.name).slice(start, len(texts)) for f in fields], pa.array(scores), pa.array(scores >= 0.5)],
                    names=[*[f.name for f in fields], "quality_score", "accepted"])

    return kept.mapInArrow(run, schema)


def document_quality(docs: DataFrame) -> DataFrame:
    """Learn from the documents themselves and score all of them: ``doc_id``, ``quality_score``, ``accepted``."""
    return score(docs, train(docs)).select("doc_id", "quality_score", "accepted")


def accepted_documents(docs: DataFrame) -> DataFrame:
    """The documents that the scorer accepts, with their own columns, whatever the names of these."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    scored = score(docs.toDF(*names), train(docs), names[docs.columns.index("text")])
    return scored.where("accepted").select(*names).toDF(*docs.columns)
