"""Scans of the census tables.

The census arrives as one Parquet table per subject, every academic year in
the same table and told apart by ``ac_year``. A table lives at
``<root>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.sources import schemas

BASE_YEAR = "2023-24"
NEXT_YEAR = "2024-25"


class MissingInputError(RuntimeError):
    """An input table or a column the jobs use is missing."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               required: tuple[str, ...] | None = None) -> DataFrame:
    """Read one census table with its declared schema.

    Only the Parquet footers are read here. Columns of the declared schema
    that the files lack are left out (never filled with NULL), and a missing
    required column raises :class:`MissingInputError`.
    """
    declared = schemas.TABLE_SCHEMAS[name]
    path = table_path(root, name)
    try:
        present = set(spark.read.parquet(path).columns)
    except Exception as err:  # the path does not exist or is not Parquet
        raise MissingInputError(f"cannot read table {name!r} at {path}: {err}") from err
    needed = schemas.REQUIRED_COLUMNS[name] if required is None else required
    missing = [c for c in needed if c not in present]
    if name == "teacher" and not present & {"female", "male"}:
        missing.append("female or male")
    if missing:
        raise MissingInputError(f"table {name!r} lacks columns {missing}")
    schema = T.StructType([f for f in declared.fields if f.name in present])
    return spark.read.schema(schema).parquet(path)


def lookup_from_rows(spark: SparkSession, rows: list[tuple[str, float]]) -> DataFrame:
    """A state lookup (``state``, ``child_anemia_rate_pct``) from caller-supplied values."""
    return spark.createDataFrame(rows, schemas.STATE_ANEMIA)


@dataclass(frozen=True)
class Census:
    """The census tables of one load, with the two periods being compared.

    The frames are raw: every year, repeated rows included. The recipes in
    :mod:`rollcall.plans.census` select periods and remove exact copies.
    """

    profile: DataFrame
    facility: DataFrame
    teacher: DataFrame
    enroll: DataFrame
    state_anemia: DataFrame | None = None
    base_year: str = BASE_YEAR
    next_year: str = NEXT_YEAR

    @classmethod
    def read(cls, spark: SparkSession, root: str, base_year: str = BASE_YEAR,
             next_year: str = NEXT_YEAR, with_lookup: bool = True) -> "Census":
        """Scan the four school tables (and the state lookup) under ``root``."""
        stored = StoredCensus(spark, root)
        return cls(profile=stored.profile, facility=stored.facility, teacher=stored.teacher, enroll=stored.enroll,
                   state_anemia=stored.state_anemia if with_lookup else None, base_year=base_year, next_year=next_year)

    @classmethod
    def read_periods(cls, spark: SparkSession, base_dir: str, next_dir: str,
                     base_year: str = BASE_YEAR, next_year: str = NEXT_YEAR,
                     table_pattern: str = "{name}_parquet", lookup_root: str | None = None) -> "Census":
        """Scan a census delivered as one folder per academic year.

        Each period folder holds the four school tables under
        ``table_pattern`` (by default ``<table>_parquet``). Rows get the
        folder's year as ``ac_year`` when the files carry none, and the two
        periods are stacked by column name, so every recipe sees the same
        shape as a single multi-year export.
        """
        frames = {}
        for name in ("profile1", "facility", "teacher", "enroll1"):
            parts = []
            for folder, year in ((base_dir, base_year), (next_dir, next_year)):
                path = f"{folder.rstrip('/')}/{table_pattern.format(name=name)}"
                try:
                    present = spark.read.parquet(path).columns
                except Exception as err:  # the path does not exist or is not Parquet
                    raise MissingInputError(f"cannot read table {name!r} at {path}: {err}") from err
                optional = {"teacher": ("female", "male")}.get(name, ())
                needed = [c for c in schemas.REQUIRED_COLUMNS[name] if c != "ac_year" and c not in optional]
                missing = [c for c in needed if c not in present]
                if name == "teacher" and "female" not in present and "male" not in present:
                    missing.append("female or male")
                if missing:
                    raise MissingInputError(f"table {name!r} at {path} lacks columns {missing}")
                schema = T.StructType([f for f in schemas.TABLE_SCHEMAS[name].fields
                                       if f.name in present])
                df = spark.read.schema(schema).parquet(path)
                if "ac_year" not in present:
                    df = df.withColumn("ac_year", F.lit(year))
                if name == "teacher" and "female" not in present:
                    # Before stacking: the other year may have the column, which would be NULL here.
                    df = df.withColumn("female", F.coalesce("total_tch", F.lit(0)) - F.coalesce("male", F.lit(0)))
                parts.append(df)
            frames[name] = parts[0].unionByName(parts[1], allowMissingColumns=True)
        lookup = read_table(spark, lookup_root, "state_anemia") if lookup_root else None
        return cls(profile=frames["profile1"], facility=frames["facility"], teacher=frames["teacher"],
                   enroll=frames["enroll1"], state_anemia=lookup, base_year=base_year,
                   next_year=next_year)

    def with_tables(self, **frames: DataFrame) -> "Census":
        """A copy with some tables replaced, e.g. a teacher table without ``female``."""
        return replace(self, **frames)

    @property
    def years(self) -> tuple[str, str]:
        return (self.base_year, self.next_year)

    def lookup(self) -> DataFrame:
        if self.state_anemia is None:
            raise MissingInputError("this census load has no state lookup")
        return self.state_anemia


class StoredCensus:
    """The census tables under one folder, each opened when it is first asked for.

    Stands in for :class:`Census` in jobs that use some of the tables: the
    others are not read and may be missing.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark, self._root = spark, root
        self.base_year, self.next_year = BASE_YEAR, NEXT_YEAR
        self.years = (BASE_YEAR, NEXT_YEAR)

    def _table(self, name: str) -> DataFrame:
        return read_table(self._spark, self._root, name)

    @cached_property
    def profile(self) -> DataFrame:
        return self._table("profile1")

    @cached_property
    def facility(self) -> DataFrame:
        return self._table("facility")

    @cached_property
    def teacher(self) -> DataFrame:
        return self._table("teacher")

    @cached_property
    def enroll(self) -> DataFrame:
        return self._table("enroll1")

    @cached_property
    def state_anemia(self) -> DataFrame:
        return self._table("state_anemia")

    def lookup(self) -> DataFrame:
        return self.state_anemia
