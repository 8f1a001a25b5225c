"""Session helpers: shared output folders.

Exports, stream checkpoints and lineage cuts go under the shared folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a private temporary folder; a cluster session without it is
refused, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for local sessions if unset."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if base:
        return base.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    base = tempfile.mkdtemp(prefix="rollcall-")
    spark.sparkContext.setCheckpointDir(base)
    return base


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of ``name``."""
    return f"{shared_dir(spark)}/rollcall/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage, for a result read by several branches.

    Uses a reliable checkpoint in the shared checkpoint folder, so the data
    survives the loss of the executors that computed it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_partitioned(df: DataFrame) -> DataFrame:
    """Like ``materialize``, and later joins on the grouping key of ``df`` need no new shuffle.

    A checkpoint knows how its rows are partitioned only if its plan was fixed
    before it ran, so adaptive execution is off for this one computation.
    """
    conf = df.sparkSession.conf
    adaptive = conf.get("spark.sql.adaptive.enabled")
    conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return materialize(df)
    finally:
        conf.set("spark.sql.adaptive.enabled", adaptive)


class Steps:
    """Tables that a long computation writes on its way and drops once they are not needed.

    They lie in a new folder under the shared one, so they survive lost
    executors. Only what this object wrote is ever deleted.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path, self.written = spark, scratch_dir(spark, name), 0

    def keep(self, df: DataFrame, group: str = "kept") -> DataFrame:
        """Compute ``df`` once, as a table of ``group``."""
        self.written += 1
        path = f"{self.path}/{group}/{self.written}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, group: str) -> None:
        """Delete the tables of a group; nothing may read them afterwards."""
        jvm, context = self.spark._jvm, self.spark.sparkContext
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{group}")
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
