"""Headed CSV exports and their typed read-back.

Exports are folders of CSV part files with a header line, written by the
executors in parallel. Text is quoted RFC-style (a double quote is escaped
by doubling it) and never trimmed; NULL is an empty field and an empty
string is written as ``""``, so the two stay apart on read-back. Reading
always uses a declared schema: inference would turn codes like ``007`` into
numbers and lose types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}

# On read, an unquoted empty field is NULL; a sentinel that never occurs as
# a whole field keeps a quoted empty string ("") as empty text.
_NULL_SENTINEL = "\u0000"


def write_csv_export(df: DataFrame, path: str, single_file: bool = False) -> int:
    """Write ``df`` as a headed CSV folder at ``path``, replacing an earlier export.

    Returns the number of data rows written, observed while writing (no
    second pass over the data). ``single_file`` funnels the rows through one
    task; use it only for small exports that a desktop tool must open.
    """
    obs = Observation("export_rows")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if single_file:
        counted = counted.coalesce(1)
    counted.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)
    return int(obs.get["rows"])


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV export with a declared schema; fails on malformed rows."""
    return (spark.read.schema(schema)
            .options(**_WRITE_OPTIONS)
            .option("nullValue", _NULL_SENTINEL)
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .option("enforceSchema", "false")
            .csv(path))


def read_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """An export as text columns named by its header, whatever columns it has.

    For checking exports that may not match their declared schema.
    """
    return (spark.read.options(**_WRITE_OPTIONS)
            .option("nullValue", _NULL_SENTINEL)
            .option("multiLine", "true")
            .csv(path))
