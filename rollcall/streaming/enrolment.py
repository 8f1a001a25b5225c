"""Per-school enrolment totals kept current while enrolment files arrive.

The stream reads enrolment files as they land in a folder (declared schema,
never inferred), keeps the social-category rows of the two periods, drops
exact copies -- also when the copies arrive in different files or after a
restart -- and maintains running totals per school and year. Progress (the
files already read, the copies already seen and the running totals) lives
in the checkpoint folder, so a restart after a stop neither loses nor
double-counts rows.

Copies are recognised by a SHA-256 digest of the whole row rather than the
row itself, which keeps the de-duplication state at 32 bytes per distinct
row; the state lives in RocksDB, on disk beside the executors' memory. Each
micro-batch merges the schools whose totals changed into the table and writes
it as a new version, a plain Parquet table with one row per school and year.
Versions are small, as they hold no enrolment rows. Readers use the last complete
one, so a version that is being written, or was cut off and will be written again, is not seen.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rollcall.plans.census import boys_total, girls_total, is_social_row
from rollcall.session import shared_dir
from rollcall.sources.schemas import ENROLMENT
from rollcall.sources.tables import BASE_YEAR, NEXT_YEAR, table_path


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
TOTALS = "pseudocode long, ac_year string, total_enr long, total_boys long, total_girls long"


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one totals stream: the totals table and the checkpoint."""

    table: str
    checkpoint: str

    @classmethod
    def under(cls, folder: str) -> "StreamPaths":
        return cls(table=f"{folder}/school_enrolment_totals", checkpoint=f"{folder}/checkpoint")

    def version(self, batch: int) -> str:
        """Folder of the totals table as of a batch."""
        return f"{self.table}/version={batch}"


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a canonical JSON rendering of the whole row, as 32 bytes."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns])), 256))


def enrolment_totals(rows: DataFrame, years: tuple[str, str]) -> DataFrame:
    """Streaming totals per school and year from arriving enrolment rows."""
    social = rows.where(F.col("ac_year").isin(*years) & is_social_row())
    unique = (social.withColumn("_row", row_digest(rows.columns))
              .dropDuplicates(["_row"]))
    return unique.groupBy("pseudocode", "ac_year").agg(
        F.sum(boys_total() + girls_total()).alias("total_enr"),
        F.sum(boys_total()).alias("total_boys"),
        F.sum(girls_total()).alias("total_girls"))


def start_enrolment_stream(spark: SparkSession, source: str, paths: StreamPaths,
                           file_pattern: str | None = None, base_year: str = BASE_YEAR,
                           next_year: str = NEXT_YEAR, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the totals stream over the Parquet files arriving in ``source``.

    The session's streaming state store is set to RocksDB. ``file_pattern`` restricts the files read (a glob on file names, e.g.
    ``enroll1*.parquet``). With ``available_now`` the stream processes every
    file present and stops; otherwise it keeps running.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    reader = spark.readStream.schema(ENROLMENT)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = enrolment_totals(reader.parquet(source), (base_year, next_year))

    written: list[int] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        session, table = batch.sparkSession, batch
        if batch_id:
            before = session.read.schema(TOTALS).parquet(paths.version(batch_id - 1))
            changed = batch.persist()
            table = changed.unionByName(before.join(changed, ["pseudocode", "ac_year"], "left_anti"))
        table.write.mode("overwrite").parquet(paths.version(batch_id))
        batch.unpersist()
        written.append(batch_id)
        # A reader may still use the version before; older ones of this run can go.
        if len(written) > 2:
            old = session._jvm.org.apache.hadoop.fs.Path(paths.version(written.pop(0)))
            old.getFileSystem(session.sparkContext._jsc.hadoopConfiguration()).delete(old, True)

    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", paths.checkpoint)
              .foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_version(spark: SparkSession, paths: StreamPaths) -> str | None:
    """Folder of the last complete version of the totals table; None before the first."""
    commits = spark.read.format("binaryFile").option("pathGlobFilter", "[0-9]*").load(f"{paths.checkpoint}/commits")
    last = commits.agg(F.max(F.regexp_extract("path", r"(\d+)$", 1).cast("long"))).first()[0]
    return None if last is None else paths.version(last)


def read_totals(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The current totals, one row per school and year."""
    path = current_version(spark, paths)
    return spark.createDataFrame([], TOTALS) if path is None else spark.read.schema(TOTALS).parquet(path)


def _stream_folder(spark: SparkSession, folder: str, files: DataFrame) -> str:
    """Where to go on from earlier calls, or a new folder if a file that was read has since been changed or removed.

    Notes the input ``files`` as read by the folder's stream.
    """
    noted = "path string, modificationTime timestamp, length long, generation int"
    # An empty first row set lets the table be read before anything was noted.
    spark.createDataFrame([], noted).write.mode("append").parquet(f"{folder}/inputs")
    inputs = spark.read.schema(noted).parquet(f"{folder}/inputs")
    generation = inputs.agg(F.max("generation")).first()[0] or 0
    last = inputs.where(F.col("generation") == generation).drop("generation")
    if not last.exceptAll(files).isEmpty():
        generation += 1
        last = last.limit(0)
    files.exceptAll(last).withColumn("generation", F.lit(generation)).write.mode("append").parquet(f"{folder}/inputs")
    return f"{folder}/{generation}"


def school_enrolment_stream(spark: SparkSession, root: str) -> DataFrame:
    """Run the totals stream over the enrolment table under ``root`` until caught up.

    A table stored as a folder is that folder's stream of files; a table
    stored as one file is read from ``root`` with a file-name filter, so
    later files named ``enroll1*.parquet`` landing beside it are picked up.
    A later call for the same folder goes on from where the last one stopped,
    unless files that were read have been replaced: then it starts anew.
    """
    path = table_path(root, "enroll1")
    names = spark.read.parquet(path).inputFiles()
    single_file = all(f.rstrip("/").endswith(path.rstrip("/").split("/")[-1]) for f in names)
    source, pattern = (root, "enroll1*.parquet") if single_file else (path, "*.parquet")
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(source)
             .select("path", "modificationTime", "length"))
    digest = hashlib.sha256(path.encode()).hexdigest()[:12]
    paths = StreamPaths.under(_stream_folder(spark, f"{shared_dir(spark)}/rollcall/school_enrolment_stream-{digest}", files))
    query = start_enrolment_stream(spark, source, paths, file_pattern=pattern)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_totals(spark, paths)
