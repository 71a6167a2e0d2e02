"""Stream sources and sinks shared by the streaming jobs.

Sources are Parquet files landing in a folder, read with the table's declared
schema. Two sinks keep output tables. ``PartitionUpsert`` serves small day-keyed
tables: every micro-batch rewrites only the month folders it touched, the
changed rows replacing the stored rows with the same key. ``ChangelogAppend``
serves tables keyed by user: every micro-batch appends its changed rows in a
folder of its own, and readers take the latest row per key. Aggregates arrive
in update mode as absolute values, so replaying a micro-batch after a failure
writes the same rows again and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from siftwork.sources.storage import if_written, shared_root
from siftwork.sources.tables import SCHEMAS

EPOCH = "1970-01-01 00:00:00"
STORE = "spark.sql.streaming.stateStore.providerClass"


def landing_stream(spark: SparkSession, folder: str, table: str, glob: str = "*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``table`` that land in ``folder``, oldest first."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("pathGlobFilter", glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def micros(c: str | Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ wall-clock time (exact)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_diff("MICROSECOND", F.lit(EPOCH).cast("timestamp_ntz"), c)


def from_micros(c: str | Column) -> Column:
    """The TIMESTAMP_NTZ wall-clock time ``c`` microseconds after the epoch."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_add("MICROSECOND", c, F.lit(EPOCH).cast("timestamp_ntz"))


def as_instant(c: str | Column) -> Column:
    """A TIMESTAMP_NTZ read as a UTC instant (TIMESTAMP), for event-time watermarks.

    Built from the microsecond count, so it does not depend on the session
    time zone and hour windows line up with wall-clock hours.
    """
    return F.timestamp_micros(micros(c))


def _null_safe(keys: Sequence[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        e = F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
        cond = e if cond is None else cond & e
    return cond


class PartitionUpsert:
    """``foreachBatch`` sink that upserts changed rows into a partitioned Parquet table.

    ``keys`` identify a row; ``partition`` is the folder column (a month of a
    day-keyed table), so the set of partitions one batch touches is small and
    bounded by the calendar.
    """

    def __init__(self, path: str, keys: Sequence[str], partition: str,
                 finalize: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path
        self.keys = list(keys)
        self.partition = partition
        self.finalize = finalize

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_root(spark)
        changed = self.finalize(batch) if self.finalize else batch
        changed = changed.checkpoint(eager=True)
        if changed.isEmpty():
            return
        existing = if_written(lambda: spark.read.schema(changed.schema).parquet(self.path))
        if existing is not None:
            touched = changed.select(self.partition).distinct()
            # the months one batch touched: bounded by the calendar, not the data
            stored = existing.join(F.broadcast(touched), self.partition, "left_semi")
            probe = changed.select(*[F.col(c).alias(f"__n_{c}") for c in self.keys])
            kept = stored.join(probe, _null_safe(self.keys, "__n_"), "left_anti")
            changed = kept.unionByName(changed).checkpoint(eager=True)
        # adaptive execution splits a large month over several writers
        (changed.hint("rebalance", F.col(self.partition)).write.partitionBy(self.partition)
         .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(self.path))


def run_until_caught_up(df: DataFrame, sink, checkpoint: str, output_mode: str = "update",
                        path: str | None = None, state_partitions: int | None = None) -> None:
    """Process everything that has landed, then stop; state and progress stay in
    ``checkpoint``, so the next run resumes where this one ended.

    ``state_partitions`` sets the number of partitions of the query's state
    (and of its shuffles) when the checkpoint is first created; Spark keeps it
    in the checkpoint from then on. State grows with the rows and keys seen, so it is kept
    in RocksDB rather than in Spark's default store, which holds all of it in memory; another store
    that the session names is left alone. The query takes its own copy of the session
    settings when it starts, so the settings are put back right after the start.
    """
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if sink is not None:
        writer = writer.foreachBatch(sink)
    else:
        writer = writer.format("parquet").option("path", path)
    spark = df.sparkSession
    settings = {"spark.sql.shuffle.partitions": str(state_partitions)} if state_partitions else {}
    if spark.conf.get(STORE).endswith(".HDFSBackedStateStoreProvider"):
        settings[STORE] = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        # counting the rows of the state would read each key once more before it is written
        settings["spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"] = "false"
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        query: StreamingQuery = writer.trigger(availableNow=True).start()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    query.awaitTermination()


def _compaction_pending(spark: SparkSession, path: str) -> bool:
    mark = if_written(lambda: spark.read.text(f"{path}_compaction"))
    return mark is not None and [r.value for r in mark.collect()] == ["pending"]


def _mark_compaction(spark: SparkSession, path: str, state: str) -> None:
    spark.range(1).select(F.lit(state).alias("value")).write.mode("overwrite").text(f"{path}_compaction")


def _finish_compaction(spark: SparkSession, path: str, schema: str) -> None:
    """Replace a changelog by its snapshot, if a compaction got as far as that."""
    if _compaction_pending(spark, path):
        (spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{path}_snapshot").write
         .partitionBy("batch_id").mode("overwrite").option("partitionOverwriteMode", "static")
         .parquet(path))
        _mark_compaction(spark, path, "done")


def compact_changelog(spark: SparkSession, path: str, schema: str, keys: Sequence[str],
                      current: Column | None = None) -> int:
    """Rewrite a changelog to hold only its current rows, and return their number.

    ``current`` tells rows that stand for something from mere removal markers. The rows are
    first written beside the table and marked complete; only then is the table replaced.
    If that is interrupted, the next reader or writer completes it from there. Compacted
    rows count as older than any batch, so a stream goes on as before, even by repeating
    its last batch. Compact while no stream is writing to the table.
    """
    rows = latest_per_key(spark, path, schema, keys)
    if current is not None:
        rows = rows.where(current)
    (rows.withColumn("batch_id", F.lit(-1).cast("bigint")).write.mode("overwrite")
     .parquet(f"{path}_snapshot"))
    _mark_compaction(spark, path, "pending")
    _finish_compaction(spark, path, schema)
    return spark.read.schema(f"{schema}, batch_id bigint").parquet(path).count()


class ChangelogAppend:
    """``foreachBatch`` sink that appends each batch's changed rows as a changelog.

    Update-mode aggregates emit one row per changed key with its new absolute
    value. The rows go to their own folder ``batch_id=<n>``, replaced if the
    same batch is replayed after a failure, so nothing stored is ever
    rewritten and a batch costs only its own changes however large the table
    grows. :func:`latest_per_key` reads the current table back.
    """

    def __init__(self, path: str, schema: str,
                 finalize: Callable[[DataFrame], DataFrame] | None = None):
        self.path = path
        self.schema = schema
        self.finalize = finalize

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _finish_compaction(batch.sparkSession, self.path, self.schema)
        changed = self.finalize(batch) if self.finalize else batch
        (changed.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write
         .partitionBy("batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .parquet(self.path))


def latest_per_key(spark: SparkSession, path: str, schema: str, keys: Sequence[str]
                   ) -> DataFrame:
    """The current table of a changelog: per key, the row of the latest batch.

    ``schema`` lists the stored columns (without ``batch_id``). One aggregation
    with partial aggregation per partition, so a key changed in many batches
    is reduced before the shuffle.
    """
    _finish_compaction(spark, path, schema)
    log = spark.read.schema(f"{schema}, batch_id bigint").parquet(path)
    values = [c for c in log.columns if c not in (*keys, "batch_id")]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("__row"))
    return latest.select(*keys, *[F.col(f"__row.{c}").alias(c) for c in values])
