"""Streaming jobs: final tables equal the batch definition, and a stop and restart neither
loses nor repeats rows. The dated publish replaces only its own partition."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from salescope.plans import publish as pb
from salescope.sources import publish_partition
from salescope.streaming import activity_counts as ac
from salescope.streaming import stage_latest as sl
from tests.compare import assert_same_rows


def test_activity_counts_stream(spark, sf001):
    assert_same_rows(ac.task_activity_stream_counts_job(spark, sf001),
                     ac.TASK_ACTIVITY_STREAM_COUNTS_SQL, sf001)


def test_stage_latest_stream(spark, sf001):
    assert_same_rows(sl.opportunity_stage_stream_latest_job(spark, sf001),
                     sl.OPPORTUNITY_STAGE_STREAM_LATEST_SQL, sf001)


def test_stage_latest_stream_odd(spark, odd):
    assert_same_rows(sl.opportunity_stage_stream_latest_job(spark, odd),
                     sl.OPPORTUNITY_STAGE_STREAM_LATEST_SQL, odd)


def _split_extract(src_folder, name, dst_folder, parts):
    """Copy one extract as ``parts`` files in arrival order (row order of the extract)."""
    table = pq.read_table(os.path.join(src_folder, f"{name}.parquet"))
    os.makedirs(os.path.join(dst_folder, f"{name}.parquet"), exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = os.path.join(dst_folder, f"{name}.parquet", f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_activity_counts_restart(spark, sf001, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    live = os.path.join(scratch_dir, "live")
    paths = _split_extract(sf001, "task", staged, 4)
    os.makedirs(os.path.join(live, "task.parquet"))
    state = os.path.join(scratch_dir, "state")
    for batch in (paths[:2], paths[2:]):
        for p in batch:
            os.link(p, os.path.join(live, "task.parquet", os.path.basename(p)))
        ac.start_activity_counts(spark, live, state).awaitTermination()
    assert_same_rows(ac.read_activity_counts(spark, state), ac.TASK_ACTIVITY_STREAM_COUNTS_SQL, sf001)


def test_activity_counts_stopped_before_commit(spark, scratch_dir, monkeypatch):
    """A batch that moves a task to another month is stopped before its commit, then replayed."""
    def version(day, stamp):
        return spark.createDataFrame(
            [("t1", "rep", day, stamp, True, False, "Call")],
            "id string, ownerid string, activitydate date, lastmodifieddate timestamp_ntz, isclosed boolean, isdeleted boolean, subject_type__c string")

    def days():
        return [(r.activitydate, r.calls) for r in ac.read_activity_counts(spark, scratch_dir).collect()]

    january, february = dt.date(2025, 1, 31), dt.date(2025, 2, 1)
    sink = ac.ActivityCountsSink(scratch_dir)
    assert days() == []
    sink(version(january, dt.datetime(2025, 2, 1)), 0)
    moved = version(february, dt.datetime(2025, 2, 2))

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(ac, "write_version", stop)
        with pytest.raises(InterruptedError):
            sink(moved, 1)
    assert days() == [(january, 1)]
    sink(moved, 1)
    assert days() == [(february, 1)]
    sink(moved, 1)
    assert days() == [(february, 1)]
    sink(version(None, dt.datetime(2025, 2, 3)), 2)
    assert days() == [(None, 1)]


def test_stage_latest_restart_any_order(spark, sf001, scratch_dir):
    staged = os.path.join(scratch_dir, "staged")
    live = os.path.join(scratch_dir, "live")
    paths = _split_extract(sf001, "opportunity_field_history", staged, 3)
    os.makedirs(os.path.join(live, "opportunity_field_history.parquet"))
    state = os.path.join(scratch_dir, "state")
    for p in reversed(paths):
        os.link(p, os.path.join(live, "opportunity_field_history.parquet", os.path.basename(p)))
        sl.start_stage_latest(spark, live, state).awaitTermination()
    assert_same_rows(sl.read_stage_latest(spark, state), sl.OPPORTUNITY_STAGE_STREAM_LATEST_SQL, sf001)


def test_snapshot_matches_sql(spark, sf001):
    assert_same_rows(pb.daily_activity_snapshot_job(spark, sf001), pb.DAILY_ACTIVITY_SNAPSHOT_SQL, sf001)


def test_snapshot_publish_replaces_only_its_date(spark, sf001, scratch_dir):
    out = os.path.join(scratch_dir, "snapshots")
    pb.publish_activity_snapshot(spark, sf001, out, dt.date(2025, 7, 1))
    pb.publish_activity_snapshot(spark, sf001, out, dt.date(2025, 6, 1))
    first = spark.read.parquet(out).filter(F.col("snapshot_date") == "2025-06-01").count()
    pb.publish_activity_snapshot(spark, sf001, out, dt.date(2025, 7, 1))
    again = spark.read.parquet(out)
    assert again.filter(F.col("snapshot_date") == "2025-06-01").count() == first
    want = pb.daily_activity_snapshot_job(spark, sf001)
    assert again.filter(F.col("snapshot_date") == "2025-07-01").count() == want.count()
    publish_partition(want.limit(0), out, "snapshot_date", dt.date(2025, 7, 1))
    assert spark.read.parquet(out).select("snapshot_date").distinct().count() == 1
