"""Connected components of a link table, as joins and aggregations only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.session import materialize


def connected_components(links: DataFrame, keep: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """Smallest reachable id of every id that has a link.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and self
    links do not matter. Returns ``doc_id`` and ``component_id``; ids without
    links to others are left out. ``keep`` computes a table once, for several
    readers.

    Each pass first hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones, so long chains shrink to stars in a
    number of passes that grows with the logarithm of their length. No
    node's neighbours are ever gathered in one place.
    """
    edges = keep(links.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
                        .where("hi <> lo").distinct())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.groupBy(F.col("hi").alias("doc_id")).agg(F.min("lo").alias("component_id")).unionByName(
                edges.select(F.col("lo").alias("doc_id"), F.col("lo").alias("component_id")).distinct())
        before = state
        edges = keep(_hang_smaller(_hang_larger(edges)))


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("other")))
    smallest = both.groupBy("node").agg(F.min("other").alias("least")).select(
        "node", F.least("least", "node").alias("root"))
    return (both.where("other > node").join(smallest, "node")
            .select(F.col("other").alias("hi"), F.col("root").alias("lo")).distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("root"))
    moved = edges.join(smallest, "hi").where("lo <> root").select(F.col("lo").alias("hi"), F.col("root").alias("lo"))
    return moved.unionByName(smallest.select("hi", F.col("root").alias("lo"))).distinct()
