"""Removal of exact copies: rows identical in every column count once."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows that one task de-duplicates. Packed rows say little about the memory that they need once unpacked.
ROWS_PER_TASK = 200_000


def drop_exact_copies(df: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Keep one row of each group of rows identical in every column.

    The rows are hash-partitioned on all their columns first, so copies meet
    in one task wherever they came from, and a key that holds a large share
    of the rows is still spread evenly (its rows differ in other columns).
    Both halves of the de-duplication then run after that single shuffle:
    when copies are rare, a map-side pass would build a hash table of nearly
    every row for nothing.

    These tables, and those of an aggregation that follows, hold nearly every
    row of a task. The rows are therefore counted first (one small action),
    and more rows make more tasks, not larger ones. There are at least two: a
    single task's rows would count as partitioned by any key and stay in it.
    """
    return df.repartition(df.count() // rows_per_task + 2, *df.columns).distinct()
