"""Loading and keeping the CRM extracts clean: validation, deduplication, current-state
tables and referential checks."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import is_valid_postal, normalize_postal
from salescope.operators.relational import dedupe_exact, latest_per_key, union_padded
from salescope.session import checkpoint_dir
from salescope.sources import Tables, read_table
from salescope.streaming.keyed_sink import committed_versions, read_latest, write_version

CRM_ID = r"\A[A-Za-z0-9]{18}\z"


def _bad_id(c: str, required: bool) -> F.Column:
    ok = F.col(c).rlike(CRM_ID)
    if required:
        return F.col(c).isNull() | ~ok
    return F.col(c).isNotNull() & ~ok


def task_problems() -> F.Column:
    """Reason a task row is invalid (first failing rule), NULL when valid."""
    rules = [
        (_bad_id("id", True), "bad id"),
        (_bad_id("ownerid", True), "bad ownerid"),
        (_bad_id("whoid", False), "bad whoid"),
        (_bad_id("accountid", False), "bad accountid"),
        (_bad_id("whatid", False), "bad whatid"),
        (F.col("activitydate").isNull(), "missing activitydate"),
        (F.col("createddate").isNull(), "missing createddate"),
        (F.coalesce(F.col("lastmodifieddate") < F.col("createddate"), F.lit(False)),
         "modified before created"),
    ]
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def validate_tasks(task: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a raw task extract into distinct valid rows and a quarantine with a reason."""
    checked = task.withColumn("_reason", task_problems())
    good = dedupe_exact(checked.filter(F.col("_reason").isNull()).drop("_reason"))
    bad = checked.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def write_validated_tasks(spark: SparkSession, path: str, out: str) -> None:
    """Read the task extract with its declared schema, write valid rows and quarantine."""
    good, bad = validate_tasks(read_table(spark, path, "task"))
    good.write.mode("overwrite").parquet(os.path.join(out, "task"))
    bad.write.mode("overwrite").parquet(os.path.join(out, "task_quarantine"))


def latest_version(df: DataFrame, key: str = "id", version_col: str = "lastmodifieddate") -> DataFrame:
    """One row per key: the newest version (versions with equal stamps are identical)."""
    return latest_per_key(df, [key], [F.col(version_col).desc()])


def upsert_latest(spark: SparkSession, table_path: str, batch: DataFrame, key: str = "id",
                  version_col: str = "lastmodifieddate") -> DataFrame:
    """Merge a batch into a keyed current-state table: newest version per key wins.

    Each merge writes a new numbered version folder and is committed by Spark's
    ``_SUCCESS`` marker; readers take the newest committed version, so a stopped job
    leaves the previous state intact and a rerun (same batch, any batch order) produces
    the same table. Returns the merged state as written."""
    current = read_latest(spark, table_path)
    merged = batch if current is None else current.unionByName(batch.select(*current.columns))
    versions = committed_versions(spark, table_path)
    return write_version(latest_version(merged, key, version_col), table_path, versions[-1] + 1 if versions else 1)


def member_current(member: DataFrame) -> DataFrame:
    """One row per member id: the newest of its rows; exact repeats go the same way."""
    return latest_version(member)


def member_dedupe_report(member: DataFrame) -> DataFrame:
    """Rows read, rows kept and repeated rows removed by ``member_current``."""
    read = member.count()
    kept = member_current(member).count()
    return member.sparkSession.createDataFrame(
        [(read, kept, read - kept)], "rows_read bigint, rows_kept bigint, rows_removed bigint")


def postal_code_report(account: DataFrame, contact: DataFrame, lead: DataFrame) -> DataFrame:
    """Every account, contact and lead postal code with its normalised form and validity."""
    def part(df: DataFrame, source: str, col: str) -> DataFrame:
        return df.select(F.lit(source).alias("source"), F.col("id").alias("record_id"),
                         F.col(col).alias("raw_code"))
    rows = union_padded(part(account, "account", "billingpostalcode"),
                        part(contact, "contact", "mailingpostalcode"),
                        part(lead, "lead", "postalcode"))
    norm = normalize_postal("raw_code")
    return rows.select("source", "record_id", "raw_code", norm.alias("normalized"),
                       is_valid_postal(norm).alias("is_valid"))


# (table, column, target table) checked for dangling references.
REFERENCE_CHECKS = (
    ("task", "ownerid", "crm_user"),
    ("task", "accountid", "account"),
    ("task", "whoid", "contact|crm_lead"),
    ("campaign_member", "campaignid", "campaign"),
    ("campaign_member", "contactid", "contact"),
    ("campaign_member", "leadid", "crm_lead"),
    ("campaign_member", "assigned_to__c", "crm_user"),
    ("opportunity", "accountid", "account"),
    ("opportunity", "campaignid", "campaign"),
    ("opportunity", "ownerid", "crm_user"),
    ("opportunity_field_history", "opportunityid", "opportunity"),
    ("territory_assignment", "assigned_to__c", "crm_user"),
    ("contact", "accountid", "account"),
)


def reference_check(tables: Tables) -> DataFrame:
    """Per referring column: non-null values checked and how many match no record id.

    All referring columns become one tagged list of (check, target table, value), counted
    per distinct value first (map-side combine, so a hot key such as one rep owning a
    tenth of all tasks is one row by the time it moves), then resolved with a single join
    against the tagged ids of every target table."""
    refs = None
    for table, column, target in REFERENCE_CHECKS:
        v = F.col(column)
        if target == "contact|crm_lead":
            tgt = F.when(v.startswith("003"), F.lit("contact")).otherwise(F.lit("crm_lead"))
        else:
            tgt = F.lit(target)
        part = tables[table].filter(v.isNotNull()).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            tgt.alias("target"), v.alias("v"))
        refs = part if refs is None else refs.unionByName(part)
    counted = refs.groupBy("table_name", "column_name", "target", "v").agg(F.count(F.lit(1)).alias("n"))
    targets = sorted({t for _, _, tgt in REFERENCE_CHECKS for t in tgt.split("|")})
    ids = None
    for t in targets:
        part = tables[t].select(F.lit(t).alias("target"), F.col("id").alias("v"))
        ids = part if ids is None else ids.unionByName(part)
    ids = ids.distinct().withColumn("_hit", F.lit(True))
    resolved = counted.join(ids, ["target", "v"], "left")
    totals = resolved.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("checked"),
        F.sum(F.when(F.col("_hit").isNull(), F.col("n")).otherwise(F.lit(0))).alias("missing"))
    checks = tables.spark.createDataFrame([(t, c) for t, c, _ in REFERENCE_CHECKS],
                                          "table_name string, column_name string")
    return checks.join(totals, ["table_name", "column_name"], "left").select(
        "table_name", "column_name", F.coalesce("checked", F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce("missing", F.lit(0)).cast("bigint").alias("missing"))


# Jobs over an extract folder -------------------------------------------------------------

def task_ingest_validate_job(spark: SparkSession, path: str) -> DataFrame:
    return validate_tasks(read_table(spark, path, "task"))[0]


def _current_table(spark: SparkSession, extract: DataFrame, name: str) -> DataFrame:
    """Load an extract into a new current-state table below the checkpoint folder; returns the
    table as written. To keep one table up to date over many extracts, call ``upsert_latest``
    with its location."""
    return upsert_latest(spark, os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}"), extract)


def task_current_job(spark: SparkSession, path: str) -> DataFrame:
    return _current_table(spark, Tables(spark, path).task, "task-current")


def campaign_member_current_job(spark: SparkSession, path: str) -> DataFrame:
    return _current_table(spark, Tables(spark, path).campaign_member, "campaign-member-current")


def opportunity_current_job(spark: SparkSession, path: str) -> DataFrame:
    return _current_table(spark, Tables(spark, path).opportunity, "opportunity-current")


def opportunity_history_dedupe_job(spark: SparkSession, path: str) -> DataFrame:
    return dedupe_exact(Tables(spark, path).opportunity_field_history)


def postal_code_normalize_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return postal_code_report(t.account, t.contact, t.crm_lead)


def crm_reference_check_job(spark: SparkSession, path: str) -> DataFrame:
    return reference_check(Tables(spark, path))


# Reference SQL (DuckDB) -------------------------------------------------------------------

TASK_INGEST_VALIDATE_SQL = """
SELECT DISTINCT * FROM task
WHERE id IS NOT NULL AND regexp_full_match(id, '[A-Za-z0-9]{18}')
  AND ownerid IS NOT NULL AND regexp_full_match(ownerid, '[A-Za-z0-9]{18}')
  AND (whoid IS NULL OR regexp_full_match(whoid, '[A-Za-z0-9]{18}'))
  AND (accountid IS NULL OR regexp_full_match(accountid, '[A-Za-z0-9]{18}'))
  AND (whatid IS NULL OR regexp_full_match(whatid, '[A-Za-z0-9]{18}'))
  AND activitydate IS NOT NULL AND createddate IS NOT NULL
  AND NOT coalesce(lastmodifieddate < createddate, FALSE)
"""

TASK_CURRENT_UPSERT_SQL = """
SELECT id, ownerid, whoid, accountid, whatid, status, subject_type__c, calldisposition, activitydate,
       createddate, lastmodifieddate, isclosed, isdeleted, description
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC) AS rn
      FROM (SELECT DISTINCT * FROM task)) x WHERE rn = 1
"""

CAMPAIGN_MEMBER_CURRENT_SQL = """
SELECT id, campaignid, contactid, leadid, status, call_touches__c, assigned_to__c, assigned_to_full_name__c,
       assigned_to_manager__c, assigned_to_director__c, assigned_to_channel__c,
       member_first_associated_date__c, isdeleted, lastmodifieddate
FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC) AS rn
      FROM (SELECT DISTINCT * FROM campaign_member)) x WHERE rn = 1
"""

OPPORTUNITY_CURRENT_UPSERT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC) AS rn FROM opportunity) x
WHERE rn = 1
"""

OPPORTUNITY_HISTORY_DEDUPE_SQL = "SELECT DISTINCT * FROM opportunity_field_history"

POSTAL_CODE_NORMALIZE_SQL = """
WITH r AS (
  SELECT 'account' AS source, id AS record_id, billingpostalcode AS raw_code FROM account
  UNION ALL SELECT 'contact', id, mailingpostalcode FROM contact
  UNION ALL SELECT 'lead', id, postalcode FROM crm_lead),
n AS (SELECT *, upper(left(raw_code, 3) || right(raw_code, 3)) AS normalized FROM r)
SELECT source, record_id, raw_code, normalized,
       coalesce(regexp_full_match(normalized, '[A-Za-z][0-9][A-Za-z][0-9][A-Za-z][0-9]'), FALSE) AS is_valid
FROM n
"""


def _ref_sql(table: str, column: str, target: str) -> str:
    if target == "contact|crm_lead":
        hit = (f"CASE WHEN starts_with(s.{column}, '003') THEN s.{column} IN (SELECT id FROM contact) "
               f"ELSE s.{column} IN (SELECT id FROM crm_lead) END")
    else:
        hit = f"s.{column} IN (SELECT id FROM {target})"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS checked, "
            f"CAST(coalesce(sum(CASE WHEN {hit} THEN 0 ELSE 1 END), 0) AS BIGINT) AS missing "
            f"FROM {table} s WHERE s.{column} IS NOT NULL")


CRM_REFERENCE_CHECK_SQL = "\nUNION ALL\n".join(_ref_sql(*c) for c in REFERENCE_CHECKS)
