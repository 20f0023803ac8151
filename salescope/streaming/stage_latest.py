"""Each deal's current stage, kept up to date from the field-history table read as a stream.

History rows arrive in no particular order and some repeat exactly. The stream drops
repeated history ids (streaming deduplication, state in the JVM state store), then keeps
per deal a running aggregate: the number of distinct history ids and the stage of the
latest change (by change time, ties to the greater history id, via ``max_by``), so a row
arriving after a later one never replaces it. Every micro-batch upserts the deals whose
aggregate changed into a keyed table written exactly once per batch.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.session import checkpoint_dir
from salescope.sources.tables import read_table_stream
from salescope.streaming.keyed_sink import VersionedKeyedSink, read_latest


def history_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, path, "opportunity_field_history", files_per_trigger)


def stage_updates(history: DataFrame) -> DataFrame:
    """Streaming aggregate per deal of its unique stage changes (update output mode)."""
    stage_rows = history.filter(F.col("field") == "StageName").dropDuplicates(["id"])
    latest = F.max_by(F.struct(F.col("newvalue").alias("stage"), F.col("createddate").alias("changed_at")),
                      F.struct("createddate", "id"))
    return stage_rows.groupBy("opportunityid").agg(
        latest.alias("s"), F.count(F.lit(1)).alias("changes")
    ).select("opportunityid", "s.stage", "s.changed_at", "changes")


def merge_stages(previous: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Replace the rows of deals present in the batch (their newest emitted row wins)."""
    newest = updates.select("opportunityid", "stage", "changed_at", "changes")
    if previous is None:
        return newest
    return previous.join(newest.select("opportunityid"), "opportunityid", "left_anti").unionByName(newest)


def start_stage_latest(spark: SparkSession, path: str, state_root: str,
                       files_per_trigger: int | None = None, available_now: bool = True):
    sink = VersionedKeyedSink(os.path.join(state_root, "stages"), merge_stages)
    writer = (stage_updates(history_stream(spark, path, files_per_trigger)).writeStream
              .outputMode("update").foreachBatch(sink)
              .option("checkpointLocation", os.path.join(state_root, "checkpoint")))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_stage_latest(spark: SparkSession, state_root: str) -> DataFrame:
    latest = read_latest(spark, os.path.join(state_root, "stages"))
    if latest is None:
        return spark.createDataFrame([], "opportunityid string, stage string, "
                                         "changed_at timestamp_ntz, changes bigint")
    return latest.select("opportunityid", "stage", "changed_at", "changes")


def opportunity_stage_stream_latest_job(spark: SparkSession, path: str) -> DataFrame:
    """Run the stream over everything available, then read the keyed table."""
    state_root = os.path.join(checkpoint_dir(spark), f"stage-latest-{uuid.uuid4().hex}")
    start_stage_latest(spark, path, state_root).awaitTermination()
    return read_stage_latest(spark, state_root)


OPPORTUNITY_STAGE_STREAM_LATEST_SQL = """
WITH h AS (SELECT DISTINCT * FROM opportunity_field_history WHERE field = 'StageName'),
r AS (SELECT *, row_number() OVER (PARTITION BY opportunityid ORDER BY createddate DESC, id DESC) AS rn,
             count(DISTINCT id) OVER (PARTITION BY opportunityid) AS changes FROM h)
SELECT opportunityid, newvalue AS stage, createddate AS changed_at, changes FROM r WHERE rn = 1
"""
