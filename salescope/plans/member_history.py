"""When each campaign member held which status and rep, kept up to date extract by extract.

The history is a table of changes below one folder, in a partition for each extract. An extract
adds one row for each member whose status or rep differs from the member's last change, or who was
deleted or restored; rows that change nothing leave no trace. ``member_history`` turns changes into
periods.

An extract's partition depends only on the extract and on earlier partitions. Applying an extract
again, at once or after later ones, therefore writes the same partition, and a run that failed is
simply repeated. Extracts must come in date order the first time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.operators.relational import latest_per_key
from salescope.session import checkpoint_dir
from salescope.sources import Tables, path_exists

CHANGE_SCHEMA = "id string, campaignid string, status string, assigned_to__c string, open boolean, extractdate date"


def read_changes(spark: SparkSession, table: str) -> DataFrame:
    """All changes recorded so far; none if the table doesn't exist yet."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], CHANGE_SCHEMA)
    return spark.read.schema(CHANGE_SCHEMA).parquet(table)


def _states(extract: DataFrame) -> DataFrame:
    """Distinct extract rows; a deleted member has no status and no rep."""
    is_open = ~F.coalesce("isdeleted", F.lit(False))
    return extract.select("id", "campaignid", F.when(is_open, F.col("status")).alias("status"),
                          F.when(is_open, F.col("assigned_to__c")).alias("assigned_to__c"), is_open.alias("open"), "extractdate").distinct()


def changes(extract: DataFrame, before: DataFrame) -> DataFrame:
    """The rows of one or more extracts that change a member's state, given all earlier changes."""
    new = _states(extract)
    last = latest_per_key(before.join(new.select("id").distinct(), "id", "left_semi"), ["id"], [F.col("extractdate").desc()])
    rows = new.withColumn("_new", F.lit(True)).unionByName(last.withColumn("_new", F.lit(False)))
    by_date = Window.partitionBy("id").orderBy("extractdate")
    # before its first row a member is as good as deleted
    same = F.col("open") == F.lag("open", 1, False).over(by_date)
    for column in ("status", "assigned_to__c"):
        same &= F.col(column).eqNullSafe(F.lag(column).over(by_date))
    return rows.withColumn("_same", same).where("_new AND NOT _same").drop("_new", "_same")


def apply_extract(spark: SparkSession, table: str, extract: DataFrame) -> None:
    """Record what ``extract`` changes; it may hold the extracts of several dates."""
    first = extract.agg(F.min("extractdate")).first()[0]
    if first is None:
        return
    before = read_changes(spark, table).where(F.col("extractdate") < F.lit(first))
    (changes(extract, before).hint("rebalance", "extractdate").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("extractdate").parquet(table))


def member_history(changed: DataFrame) -> DataFrame:
    """One row for each period in which a member held one status and rep; the last day is inclusive."""
    following = F.lead("extractdate").over(Window.partitionBy("id").orderBy("extractdate"))
    periods = changed.withColumn("valid_to", F.date_sub(following, 1)).where("open")
    return periods.select("id", "campaignid", "status", "assigned_to__c", F.col("extractdate").alias("valid_from"), "valid_to",
                          F.col("valid_to").isNull().alias("is_current"))


def members_as_of(changed: DataFrame, day) -> DataFrame:
    """Each member's campaign, status and rep on one day."""
    on = F.lit(day).cast("date")
    return member_history(changed).where((F.col("valid_from") <= on) & (F.col("is_current") | (F.col("valid_to") >= on))).drop("is_current")


def campaign_member_history_job(spark: SparkSession, path: str) -> DataFrame:
    """Load all extracts of a folder into a new history table and return its periods."""
    table = os.path.join(checkpoint_dir(spark), f"campaign-member-history-{uuid.uuid4().hex}")
    apply_extract(spark, table, Tables(spark, path).campaign_member_extract)
    return member_history(read_changes(spark, table))
