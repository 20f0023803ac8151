"""Per-rep daily activity counts maintained from the task extract read as a stream.

Task rows are versions: a later row of the same id replaces the earlier one, and rows
arrive roughly by creation time, so late-logged activities and updates come after newer
ones. Each micro-batch is merged into a current-version table (one row per task, with the
counts that version contributes), partitioned by activity month:

1. the batch is reduced to its newest version per task;
2. older versions of the same tasks are looked up in the current table (reading only the
   id range of the batch, which parquet statistics prune when ids grow over time);
3. only the months holding either version are written anew, newest version winning;
4. the per-rep daily counts of exactly those months are recomputed from them.

Every batch writes its months of both tables into folders of its own, then commits them with
one manifest: a small table that names, for each month, the batch whose folder holds it. A job
that stops before the manifest leaves the last committed state as it was, and the replayed
batch starts from that state; a batch that has a manifest is not applied again. An update
therefore moves a task between reps or days without counting it twice, and rows arriving late
(weeks after their activity day) still count. Folders of replaced months stay until whoever
runs the job deletes them. Everything runs as JVM DataFrame operations.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.relational import latest_per_key
from salescope.session import checkpoint_dir
from salescope.sources.tables import read_table_stream
from salescope.streaming.keyed_sink import committed_versions, read_latest, write_version

MONTH = "activity_month"
COUNT_COLUMNS = ["tasks", "activities", "calls", "rpc_calls"]
COUNT_SCHEMA = "ownerid string, activitydate date, " + ", ".join(f"{c} bigint" for c in COUNT_COLUMNS)
CURRENT_SCHEMA = f"id string, version timestamp_ntz, {COUNT_SCHEMA}"
#: Stands for the month of tasks without an activity date.
NO_MONTH = "undated"


def task_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """The task extract as a file stream with its declared schema, oldest files first."""
    return read_table_stream(spark, path, "task", files_per_trigger)


def contributions(versions: DataFrame) -> DataFrame:
    """What one task version adds to its rep and day: 1 task if closed and not deleted
    (NULL flags fail), and its activity, call and right-party-call counts."""
    counted = F.coalesce(F.col("isclosed") & ~F.col("isdeleted"), F.lit(False))
    s = F.col("subject_type__c")
    has = counted & s.isNotNull()
    return versions.select(
        "id", F.col("lastmodifieddate").alias("version"), "ownerid", "activitydate",
        counted.cast("long").alias("tasks"), has.cast("long").alias("activities"),
        (has & (s != "Email")).cast("long").alias("calls"),
        (has & s.contains("RPC")).cast("long").alias("rpc_calls"),
        F.coalesce(F.date_format("activitydate", "yyyy-MM"), F.lit(NO_MONTH)).alias(MONTH))


def held_months(spark: SparkSession, root: str) -> dict[str, int]:
    """The batch whose folders hold each month, by the newest manifest."""
    manifest = read_latest(spark, os.path.join(root, "manifest"))
    return {} if manifest is None else {r[MONTH]: r["batch"] for r in manifest.collect()}


def _read_months(spark: SparkSession, table: str, schema: str, held: dict[str, int]) -> DataFrame:
    """The committed months of ``current`` or ``counts``."""
    schema = f"{schema}, batch bigint, {MONTH} string"
    if not held:
        return spark.createDataFrame([], schema).drop("batch")
    folders = [os.path.join(table, f"batch={b}") for b in sorted(set(held.values()))]
    place = F.concat_ws("/", F.col("batch").cast("string"), MONTH)
    return (spark.read.schema(schema).option("basePath", table).parquet(*folders)
            .filter(place.isin([f"{b}/{m}" for m, b in held.items()])).drop("batch"))


class ActivityCountsSink:
    """``foreachBatch`` target keeping ``current`` (per task) and ``counts`` (per rep and day)."""

    def __init__(self, root: str):
        self.root = root
        self.current_path = os.path.join(root, "current")
        self.counts_path = os.path.join(root, "counts")
        self.manifest_path = os.path.join(root, "manifest")

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        if epoch_id in committed_versions(spark, self.manifest_path):
            return
        new = contributions(latest_per_key(batch, ["id"], [F.col("lastmodifieddate").desc()])).persist()
        bounds = new.agg(F.min("id").alias("lo"), F.max("id").alias("hi"),
                         F.collect_set(MONTH).alias("months")).first()
        if bounds["lo"] is None:
            new.unpersist()
            return
        held = held_months(spark, self.root)
        current = _read_months(spark, self.current_path, CURRENT_SCHEMA, held)
        older = current.filter(F.col("id").between(bounds["lo"], bounds["hi"])).join(new.select("id"), "id", "left_semi")
        months = sorted({*bounds["months"], *(r[0] for r in older.select(MONTH).distinct().collect())})
        merged = latest_per_key(current.filter(F.col(MONTH).isin(months)).unionByName(new), ["id"],
                                [F.col("version").desc()])
        target = os.path.join(self.current_path, f"batch={epoch_id}")
        (merged.repartitionByRange(MONTH, "id").sortWithinPartitions(MONTH, "id")
         .write.mode("overwrite").partitionBy(MONTH).parquet(target))
        held |= dict.fromkeys(months, epoch_id)
        written = _read_months(spark, self.current_path, CURRENT_SCHEMA, dict.fromkeys(months, epoch_id))
        counts = written.groupBy("ownerid", "activitydate", MONTH).agg(
            *[F.sum(c).alias(c) for c in COUNT_COLUMNS]).filter(F.col("tasks") > 0)
        (counts.repartition(MONTH).write.mode("overwrite").partitionBy(MONTH)
         .parquet(os.path.join(self.counts_path, f"batch={epoch_id}")))
        write_version(spark.createDataFrame(list(held.items()), f"{MONTH} string, batch bigint").coalesce(1),
                      self.manifest_path, epoch_id)
        new.unpersist()


def start_activity_counts(spark: SparkSession, path: str, state_root: str,
                          files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the streaming job; returns the running query."""
    writer = (task_stream(spark, path, files_per_trigger).writeStream
              .foreachBatch(ActivityCountsSink(state_root))
              .option("checkpointLocation", os.path.join(state_root, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_activity_counts(spark: SparkSession, state_root: str) -> DataFrame:
    """The keyed table: one row per rep and activity day with at least one counted task."""
    counts = _read_months(spark, os.path.join(state_root, "counts"), COUNT_SCHEMA, held_months(spark, state_root))
    return counts.select("ownerid", "activitydate", *COUNT_COLUMNS[1:])


def task_activity_stream_counts_job(spark: SparkSession, path: str) -> DataFrame:
    """Run the stream over everything available in the extract folder, then read the table.

    State goes under the session's checkpoint folder, one fresh folder per run."""
    state_root = os.path.join(checkpoint_dir(spark), f"activity-counts-{uuid.uuid4().hex}")
    start_activity_counts(spark, path, state_root).awaitTermination()
    return read_activity_counts(spark, state_root)


TASK_ACTIVITY_STREAM_COUNTS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC) AS rn FROM task) x
  WHERE rn = 1 AND isclosed = TRUE AND isdeleted = FALSE)
SELECT ownerid, activitydate, count(subject_type__c) AS activities,
       count(CASE WHEN subject_type__c <> 'Email' THEN 1 END) AS calls,
       count(CASE WHEN subject_type__c LIKE '%RPC%' THEN 1 END) AS rpc_calls
FROM cur GROUP BY 1, 2
"""
