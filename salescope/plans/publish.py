"""The morning activity snapshot: per-rep counts of the previous seven days, published as
a dated partition that a rerun for the same date replaces (and nothing else)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import date_lit
from salescope.plans import crm
from salescope.sources import Tables, publish_partition

DEFAULT_AS_OF = dt.date(2025, 7, 1)
WINDOW_DAYS = 7


def activity_snapshot(task: DataFrame, as_of=DEFAULT_AS_OF, days: int = WINDOW_DAYS) -> DataFrame:
    """Closed current tasks per rep and day over [as_of - days, as_of - 1]."""
    d = date_lit(as_of)
    t = crm.closed_current_tasks(task).filter(
        F.col("activitydate").between(F.date_sub(d, days), F.date_sub(d, 1)))
    return t.groupBy("ownerid", "activitydate").agg(
        F.count("subject_type__c").alias("activities")
    ).select(d.alias("snapshot_date"), "ownerid", "activitydate", "activities")


def publish_activity_snapshot(spark: SparkSession, path: str, out: str, as_of=DEFAULT_AS_OF) -> None:
    """Replace the snapshot of one date in ``out``, which is partitioned by snapshot_date."""
    publish_partition(activity_snapshot(Tables(spark, path).task, as_of), out, "snapshot_date", as_of)


def daily_activity_snapshot_job(spark: SparkSession, path: str) -> DataFrame:
    return activity_snapshot(Tables(spark, path).task)


DAILY_ACTIVITY_SNAPSHOT_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC) AS rn FROM task) x
  WHERE rn = 1 AND isclosed = TRUE AND isdeleted = FALSE)
SELECT DATE '2025-07-01' AS snapshot_date, ownerid, activitydate, count(subject_type__c) AS activities
FROM cur WHERE activitydate BETWEEN DATE '2025-06-24' AND DATE '2025-06-30'
GROUP BY 2, 3
"""
