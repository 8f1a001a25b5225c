"""Exact similarity join of documents under the Jaccard distance of their word shingles.

Near-duplicate texts are found as classes: two documents link when their
shingle sets overlap by at least ``percent`` percent, and a class is what links
connect. The join works on regions of the metric space:

* **Regions.** A region belongs to a pivot shingle and covers the sets that
  hold it; all other sets are at distance 1 from the pivot. Each set's home is
  the region of its rarest shingle.
* **Windows.** By the triangle inequality a set within the join distance of x
  misses at most ``(100 - percent)`` percent of x, so x is replicated to the
  regions of as many of its next rarest shingles and no further. Every linked
  pair then meets in at least one region.
* **Recursion.** In a region, pivot documents are compared with all members,
  then taken out, and what is left of the region is joined again. A region is
  finished once its members are known to be connected, so groups of thousands
  of copies take one round and never produce all their pairs.
* **Groups that stay apart.** Members of a large region leave it if what they
  share with all other classes together is too little for a link. What is left
  of the region is divided into the Voronoi regions of its pivot documents. A
  member is replicated to another pivot's region only if, by the triangle
  inequality, somebody there may be within the join distance.
* **Exactness.** Pairs are first bounded by size and by the distance of each
  part of the shingle space (again the triangle inequality), then compared by
  their whole sets. Rarity only orders the shingles: any order gives the same
  classes.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.components import connected_components
from rollcall.llm.words import gram_hashes, text_blocks, word_hashes
from rollcall.session import Steps, materialize

# Rarity is counted in a table of hashed shingles. It has this many slots per document, so that slots do not fill up as
# the corpus grows; the bounds keep it at 1 to 16 MB in each task.
SLOTS_PER_DOCUMENT = 32
LEAST_RARITY_BITS, MOST_RARITY_BITS = 20, 24
_CHUNKS = 256
# Steps in which counts are told apart, per doubling.
_LEVELS = 8
_PARTS = 128
FILTER_BITS = 24

# A region has one pivot document in the first round, which connects groups of copies. Then regions with up to so many
# members have all as pivots, and larger ones have so many times more each round.
PIVOT_GROWTH = 16

# Members of a class whose shingle sets are united in one task, and shingles that are united in one go.
MEMBERS_UNITED, SHINGLES_UNITED = 256, 1 << 20


def near_duplicate_classes(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Class of every document under links of at least ``percent`` percent Jaccard similarity.

    Words are separated by blanks, with A-Z in lower case. A text with fewer
    than ``shingle_words`` words is one shingle; a null or blank text has none
    and links with nothing. Returns one row per input row: ``doc_id``,
    ``n_shingles`` and ``component_id``, the smallest id in the class. An id
    that occurs on several rows is one document whose texts share a class.
    """
    steps = Steps(docs.sparkSession, "similar")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    bits = rarity_bits(docs.count())
    read = steps.keep(texts.mapInArrow(_profile(shingle_words, bits), _PROFILE))
    profiles = read.where("chunk is null").select("doc_id", "n_shingles", "fingerprint", "parts")
    rarity = docs.sparkSession.sparkContext.broadcast(_rarity(read, bits))

    copies = steps.keep(profiles.where("n_shingles > 0").groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("parts").alias("parts")))
    distinct = copies.select(F.col("first_id").alias("doc_id"), "n_shingles", "parts")
    windows = texts.mapInArrow(_windows(shingle_words, percent, rarity), "doc_id long, n int, regions array<long>")
    windows = steps.keep(windows.join(distinct.select("doc_id").distinct(), "doc_id", "left_semi"), "state0")
    members = windows.select("doc_id", "n", F.posexplode("regions").alias("at", "region")).select(
        "doc_id", "region", "n", (F.col("n") - F.col("at")).alias("rest"), F.col("doc_id").alias("class"))

    sets = _WholeSets(texts, shingle_words)
    links = classes = None
    pivots, turn = 1, 0
    while True:
        turn += 1
        state, group = f"state{turn}", f"round{turn}"

        def keep(df: DataFrame) -> DataFrame:
            return steps.keep(df, group)

        if turn > 1:
            members = keep(_with_partners(members, sets, percent, keep))
        pairs, members, chosen = _meet(members, pivots, percent, keep)
        found = _linked_pairs(pairs, distinct, sets, percent, keep)
        if found is not None:
            links = steps.keep(found if links is None else links.unionByName(found), state)
            classes = steps.keep(connected_components(links, keep), state)
        elif links is not None:
            links, classes = steps.keep(links, state), steps.keep(classes, state)
        members = _mixed(keep(_classed(members, classes)), percent)
        if not members.isEmpty() and turn > 1:
            centres = _classed(chosen.withColumnRenamed("pivot", "doc_id"), classes)
            members = _mixed(keep(_voronoi_regions(keep(members), centres, sets, percent, keep)), percent)
        members = steps.keep(members, state)
        steps.drop(group)
        steps.drop(f"state{turn - 1}")
        if members.isEmpty():
            break
        pivots = min(pivots * PIVOT_GROWTH, 1 << 40)

    named = copies.select("fingerprint", F.col("first_id"))
    out = profiles.join(named, "fingerprint", "left")
    if classes is None:
        return out.select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))
    classes = classes.withColumnRenamed("doc_id", "first_id")
    return out.join(classes, "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "first_id", "doc_id").alias("component_id"))


def keep_one_per_class(docs: DataFrame, **options) -> DataFrame:
    """One row of each class, with the smallest id in it; see ``near_duplicate_classes``.

    Of several rows with that id one stays. A row without an id gets one made
    from its text, so that it is a document like any other here and in later
    steps. Made ids are above 7 * 2^60: copies that have an id of their own are
    usually preferred.
    """
    id_column, text_column = options.get("id_column", "doc_id"), options.get("text_column", "text")
    made = F.lit(2**63 - 1) - F.pmod(F.xxhash64(text_column), F.lit(1 << 60))
    docs = docs.withColumn(id_column, F.coalesce(F.col(id_column).cast("long"), made))
    classes = near_duplicate_classes(docs, **options)
    kept = materialize(classes.groupBy(F.col("doc_id").alias(id_column)).agg(F.count("*").alias("rows"), F.min("component_id").alias("class"))
                       .where(F.col("class") == F.col(id_column)).drop("class"))
    once = docs.join(kept.where("rows = 1"), id_column, "left_semi")
    if kept.where("rows > 1").isEmpty():
        return once
    # Only the rows of repeated ids are grouped; the one whose text has the smallest hash stays.
    repeated = docs.join(kept.where("rows > 1"), id_column, "left_semi")
    chosen = repeated.groupBy(id_column).agg(F.min_by(F.struct(*docs.columns), F.xxhash64(text_column)).alias("row")).select("row.*")
    return once.unionByName(chosen)


_MEMBER = ("doc_id", "region", "n", "rest", "class")
_PROFILE = "doc_id long, n_shingles long, fingerprint binary, parts binary, chunk int, counts binary"


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, bounds = word_hashes(texts)
    for i in range(len(texts)):
        words = hashes[bounds[i]:bounds[i + 1]]
        yield np.unique(gram_hashes(words, min(size, len(words)))) if len(words) else words


def rarity_bits(documents: int) -> int:
    """Size of the table of shingle counts, as a power of two."""
    return min(max((documents * SLOTS_PER_DOCUMENT - 1).bit_length(), LEAST_RARITY_BITS), MOST_RARITY_BITS)


def _slots(shingles: np.ndarray, bits: int) -> np.ndarray:
    return (shingles >> np.uint64(64 - bits)).astype(np.int64)


def _profile(size: int, bits: int) -> Callable:
    """Per document its set's size, fingerprint and size per part of the shingle space; per task the shingle counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            for start, texts in text_blocks(batch, "text"):
                sizes, prints, parts, slots = [], [], [], []
                for shingles in shingle_sets(texts, size):
                    sizes.append(len(shingles))
                    prints.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if len(shingles) else None)
                    per_part = np.bincount((shingles & np.uint64(_PARTS - 1)).astype(np.int64), minlength=_PARTS)
                    parts.append(per_part.astype(np.uint16 if per_part.max(initial=0) < 65536 else np.uint32).tobytes())
                    slots.append(_slots(shingles, bits))
                used, times = np.unique(np.concatenate(slots), return_counts=True)
                counts[used] += times.astype(np.uint32)
                n = len(texts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, n), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
                     pa.array(parts, pa.binary()), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())],
                    names=["doc_id", "n_shingles", "fingerprint", "parts", "chunk", "counts"])
        yield _count_rows(counts.reshape(_CHUNKS, -1))

    return run


def _count_rows(chunks: np.ndarray) -> pa.RecordBatch:
    n = len(chunks)
    return pa.RecordBatch.from_arrays(
        [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary()),
         pa.array(range(n), pa.int32()), pa.array([zlib.compress(c.tobytes(), 1) for c in chunks], pa.binary())],
        names=["doc_id", "n_shingles", "fingerprint", "parts", "chunk", "counts"])


def _rarity(read: DataFrame, bits: int) -> np.ndarray:
    """How common each slot of the hashed shingle space is over all documents, as a level of one byte."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column("chunk").to_pylist(), batch.column("counts").to_pylist()):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(zlib.decompress(counts), np.uint32).astype(np.int64)
        levels = [np.minimum(np.log2(s + 1) * _LEVELS, 255).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(levels, pa.binary())], names=["chunk", "levels"])

    sums = (read.where("chunk is not null").select("chunk", "counts").repartition("chunk")
            .mapInArrow(add, "chunk int, levels binary"))
    total = np.zeros((_CHUNKS, (1 << bits) // _CHUNKS), np.uint8)
    for chunk, levels in sums.collect():
        total[chunk] = np.frombuffer(levels, np.uint8)
    return total.ravel()


def window_size(n: int, percent: int) -> int:
    """Pivots a set of n shingles needs so that it meets every set within the join distance."""
    return n - -(-percent * n // 100) + 1 if n else 0


def _windows(size: int, percent: int, rarity) -> Callable:
    """Per document the regions it is placed in: its rarest shingles, as many as the join distance asks for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = len(rarity.value).bit_length() - 1
        for batch in batches:
            for start, texts in text_blocks(batch, "text"):
                sizes, regions = [], []
                for shingles in shingle_sets(texts, size):
                    sizes.append(len(shingles))
                    order = np.argsort(rarity.value[_slots(shingles, bits)], kind="stable")
                    regions.append(shingles[order[:window_size(len(shingles), percent)]])
                ends = np.cumsum([0, *map(len, regions)])
                flat = np.concatenate(regions).view(np.int64) if len(regions) else np.empty(0, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)), pa.array(sizes, pa.int32()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))],
                    names=["doc_id", "n", "regions"])

    return run


def _classed(rows: DataFrame, classes: DataFrame | None) -> DataFrame:
    """Set the ``class`` of each ``doc_id`` as it is known now."""
    rows = rows.drop("class")
    if classes is None:
        return rows.withColumn("class", F.col("doc_id"))
    return rows.join(classes, "doc_id", "left").withColumn("class", F.coalesce("component_id", "doc_id")).drop("component_id")


def _enough(rest: Column, sizes: Column, percent: int) -> Column:
    """Whether ``rest`` common shingles could link two sets of these sizes together."""
    return rest * (100 + percent) >= sizes * percent


def _mixed(members: DataFrame, percent: int) -> DataFrame:
    """The members that may have a partner in their region, with the region's ``size`` and smallest set (``least_n``).

    Regions whose members all belong to one class are finished.
    """
    members = members.select(*_MEMBER)
    regions = members.groupBy("region").agg(
        F.min("n").alias("least_n"), F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("size"))
    return (members.join(regions.where("low <> high").drop("low", "high"), "region")
            .where(_enough(F.col("rest"), F.col("n") + F.col("least_n"), percent)))


def _meet(members: DataFrame, pivots: int, percent: int, keep: Callable) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Pairs of a pivot document and a member of its region, the members that go on, and the pivots.

    The pivots of a region come from different classes where there are any.
    They are the members that have the fewest rarer shingles than the
    region's, so an original comes before its edited copies. Regions whose members
    all belong to one class are finished.

    A linked pair also meets in the region of the rarest shingle it shares. There
    the sets have nothing in common before that shingle, so what follows it
    (``rest``) must be enough for the overlap; pairs for which it is not are left to
    other regions, and members without any possible partner leave the region.
    """
    rank = (F.col("n") - F.col("rest")) * (1 << 40) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    place = F.pmod(F.xxhash64("class" if pivots <= PIVOT_GROWTH else "doc_id"), F.lit(pivots))
    if pivots > 1:
        place = F.when(F.col("size") <= PIVOT_GROWTH, F.xxhash64("doc_id")).otherwise(place)
    open_ = keep(_mixed(members, percent).withColumn("rank", rank).withColumn("place", place).drop("least_n", "size"))
    first = open_.groupBy("region", "place").agg(F.min("rank").alias("rank"))
    chosen = keep(open_.join(first, ["region", "place", "rank"]).select(
        "region", F.col("doc_id").alias("pivot"), F.col("class").alias("pivot_class"), F.col("n").alias("pivot_n"),
        F.col("rest").alias("pivot_rest")))
    pairs = (open_.join(chosen, "region")
             .where("doc_id <> pivot and class <> pivot_class")
             .where(_enough(F.least("rest", "pivot_rest"), F.col("n") + F.col("pivot_n"), percent))
             .select(F.least("doc_id", "pivot").alias("a"), F.greatest("doc_id", "pivot").alias("b")).distinct())
    rest = open_.drop("rank", "place").join(chosen.select("region", F.col("pivot").alias("doc_id")), ["region", "doc_id"], "left_anti")
    return pairs, rest, chosen.select("region", "pivot")


class _WholeSets:
    """Reads the whole shingle sets of some documents again, instead of keeping them for all."""

    def __init__(self, texts: DataFrame, size: int):
        self.texts, self.size = texts, size

    def of(self, ids: DataFrame) -> DataFrame:
        """``doc_id`` and ``shingles`` of the documents in ``ids``, and perhaps of a few others."""
        wanted = self.texts.sparkSession.sparkContext.broadcast(id_filter(ids))
        bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))
        return self.texts.withColumn("bit", bit).mapInArrow(_whole_sets(self.size, wanted), "doc_id long, shingles binary")

    def overlaps(self, pairs: DataFrame, keep: Callable) -> DataFrame:
        """``a``, ``b`` and the Jaccard overlap of each pair, as ``common`` and ``total`` shingles."""
        sets = keep(self.of(pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))))
        return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a")
                .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
                .mapInArrow(_overlaps, "a long, b long, common long, total long"))


def _linked_pairs(pairs: DataFrame, distinct: DataFrame, sets: _WholeSets, percent: int, keep: Callable) -> DataFrame | None:
    """The pairs that link, from their whole sets; None if no pair can."""
    side = lambda name: distinct.select(F.col("doc_id").alias(name), F.col("n_shingles").alias(f"n_{name}"),
                                        F.col("parts").alias(f"parts_{name}"))
    near = (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
            .mapInArrow(_within_reach(percent), "a long, b long"))
    near = keep(near.distinct())
    if near.isEmpty():
        return None
    return sets.overlaps(near, keep).where(100 * F.col("common") >= percent * F.col("total")).select("a", "b")


def _with_partners(members: DataFrame, sets: _WholeSets, percent: int, keep: Callable) -> DataFrame:
    """Members of small regions, and those of large ones that have enough in common with other classes.

    No document is nearer than all documents of other classes taken as one set,
    so two groups that differ throughout part at once, whatever their sizes.
    Shingles found in several classes are marked in a table of bits, and each
    set is counted against it as a whole. Shingles that share a bit make the
    count too high, so members may stay for longer but none leaves too early.
    """
    large = keep(_mixed(members.where(F.col("size") > PIVOT_GROWTH), percent))
    if large.isEmpty():
        return members.where(F.col("size") <= PIVOT_GROWTH)
    docs = keep(large.select("doc_id", "class").distinct())
    whole = keep(sets.of(docs))
    shared = (_class_shingles(whole, docs).groupBy("shingle")
              .agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low <> high"))
    table = members.sparkSession.sparkContext.broadcast(_bit_table(shared, F.shiftrightunsigned("shingle", 64 - FILTER_BITS)))
    common = whole.mapInArrow(_count_shared(table), "doc_id long, common long").groupBy("doc_id").agg(F.sum("common").alias("common"))
    total = F.col("n") + F.greatest("least_n", "common") - F.col("common")
    return members.where(F.col("size") <= PIVOT_GROWTH).unionByName(
        large.join(common, "doc_id").where(100 * F.col("common") >= percent * total).select(*members.columns))


def _voronoi_regions(members: DataFrame, pivots: DataFrame, sets: _WholeSets, percent: int, keep: Callable) -> DataFrame:
    """Divide regions among their pivot documents, one of each class.

    A member belongs to its nearest pivot. It is replicated to others whose
    members may be within the join distance r: their pivot is at most 2 r
    farther than the nearest one, and at most r farther than its own members are.
    """
    reach = 1 - percent / 100 + 1e-9
    centres = pivots.groupBy("region", "class").agg(F.min("doc_id").alias("pivot")).drop("class")
    met = keep(members.join(centres, "region"))
    away = sets.overlaps(met.select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct(), keep).select(
        F.col("a").alias("doc_id"), F.col("b").alias("pivot"), (1 - F.col("common") / F.col("total")).alias("away"))
    met = keep(met.join(away, ["doc_id", "pivot"]))
    homes = met.groupBy("region", "doc_id").agg(F.min(F.struct("away", "pivot")).alias("home"))
    radius = homes.groupBy("region", F.col("home.pivot").alias("pivot")).agg(F.max("home.away").alias("radius"))
    return (met.join(homes, ["region", "doc_id"]).join(radius, ["region", "pivot"])
            .where((F.col("away") <= F.col("home.away") + 2 * reach) & (F.col("away") <= F.col("radius") + reach))
            .withColumn("region", F.xxhash64("region", "pivot")).select(*members.columns))


def _within_reach(percent: int) -> Callable:
    """Keep pairs whose part sizes differ by no more than the sets may."""

    def sizes(column: pa.Array, n: int) -> np.ndarray:
        rows = column.to_pylist()
        return np.stack([np.frombuffer(r, np.uint16 if len(r) == 2 * _PARTS else np.uint32) for r in rows]).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 10_000):
                batch = whole.slice(at, 10_000)
                apart = np.abs(sizes(batch.column("parts_a"), 0) - sizes(batch.column("parts_b"), 0)).sum(axis=1)
                total = batch.column("n_a").to_numpy() + batch.column("n_b").to_numpy()
                near = pa.array(apart * (100 + percent) <= total * (100 - percent))
                yield batch.select(["a", "b"]).filter(near)

    return run


def id_filter(ids: DataFrame) -> np.ndarray:
    """A bit per hashed id, 2 MB whatever their number; ids that share a bit only cost time."""
    return _bit_table(ids, F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS)))


def _bit_table(rows: DataFrame, place: Column) -> np.ndarray:
    """``2 ** FILTER_BITS`` bits, of which those at the ``place`` of a row are set."""
    bit = place + 1
    rows = rows.groupBy(F.expr("1").alias("one"), F.bitmap_bucket_number(bit).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).select("bucket", "bits").collect()
    out = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for bucket, bits in rows:
        out[(bucket - 1) * 4096:bucket * 4096] = np.frombuffer(bits, np.uint8)
    return out


def _whole_sets(size: int, wanted) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bit").to_numpy()
            batch = batch.filter(pa.array((wanted.value[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 == 1))
            for start, texts in text_blocks(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, len(texts)),
                     pa.array([s.tobytes() for s in shingle_sets(texts, size)], pa.binary())],
                    names=["doc_id", "shingles"])

    return run


def _overlaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        common, total = [], []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
            common.append(len(np.intersect1d(a, b, assume_unique=True)))
            total.append(len(a) + len(b) - common[-1])
        yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(common, pa.int64()), pa.array(total, pa.int64())],
                                         names=["a", "b", "common", "total"])


def _class_shingles(whole: DataFrame, docs: DataFrame) -> DataFrame:
    """``class`` and ``shingle`` for all shingles of each class of ``docs``.

    Members of a class are mostly copies of each other, so their sets are
    united before they become rows. About ``MEMBERS_UNITED`` members meet in
    one task, so a class of any size is spread over as many tasks as it needs.
    """
    tasks = docs.groupBy("class").agg(F.ceil(F.count("*") / MEMBERS_UNITED).alias("tasks"))
    placed = docs.join(tasks, "class").select("doc_id", "class", F.pmod(F.xxhash64("doc_id"), "tasks").alias("task"))
    return (whole.join(placed, "doc_id").repartition("class", "task").sortWithinPartitions("class", "task")
            .select("class", "shingles").mapInArrow(_united, "class long, shingle long"))


def _united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of neighbouring sets of one class, from about ``SHINGLES_UNITED`` at a time."""

    def union(group: int, held: list[np.ndarray]) -> pa.RecordBatch:
        shingles = np.unique(np.concatenate(held))
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), group)), pa.array(shingles)], names=["class", "shingle"])

    last, held = None, []
    for batch in batches:
        for group, shingles in zip(batch.column("class").to_pylist(), batch.column("shingles")):
            if held and (group != last or sum(map(len, held)) >= SHINGLES_UNITED):
                yield union(last, held)
                held = []
            last = group
            held.append(np.frombuffer(shingles.as_py(), np.int64))
    if held:
        yield union(last, held)


def _count_shared(table) -> Callable:
    """How many shingles of each set are marked in a table of bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common = []
            for shingles in batch.column("shingles"):
                bits = _slots(np.frombuffer(shingles.as_py(), np.uint64), FILTER_BITS)
                common.append(int(np.count_nonzero((table.value[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(common, pa.int64())], names=["doc_id", "common"])

    return run
