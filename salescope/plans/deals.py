"""Deal pipeline analytics and rep performance.

Stage history rows are deduplicated (exact repeats count once) and only ``StageName``
changes are used. All per-deal work is keyed by opportunity id, which is spread evenly;
per-stage and per-month outputs are aggregates of a handful of rows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions import date_lit, midnight, opportunity_mrr, year_month, year_quarter, zero_money
from salescope.operators.relational import count_where
from salescope.plans import crm
from salescope.sources import Tables

# The sales stage ladder, in order; other stage values are off the ladder.
STAGE_LADDER = ("Suspect", "Identify", "Qualify", "Propose", "Negotiate", "Commit", "Closed Won")
VELOCITY_AS_OF = dt.date(2025, 12, 31)
SCORECARD_START = dt.date(2025, 1, 1)
SCORECARD_END = dt.date(2025, 6, 30)
LEADERBOARD_YEAR = 2025
LEADERBOARD_SIZE = 10


def stage_changes(history: DataFrame) -> DataFrame:
    """Unique ``StageName`` history rows."""
    return history.dropDuplicates().filter(F.col("field") == "StageName")


def ladder_index(c) -> F.Column:
    """1-based position of a stage on the ladder; 0 when off the ladder or NULL."""
    c = F.col(c) if isinstance(c, str) else c
    expr = F.lit(0)
    for i, stage in reversed(list(enumerate(STAGE_LADDER, start=1))):
        expr = F.when(c == stage, F.lit(i)).otherwise(expr)
    return expr


def stage_funnel_conversion(opportunity: DataFrame, history: DataFrame) -> DataFrame:
    """Deals reaching each ladder stage (by their furthest stage ever seen), conversion from
    the previous stage and drop-off."""
    h = stage_changes(history).groupBy("opportunityid").agg(
        F.max(F.greatest(ladder_index("oldvalue"), ladder_index("newvalue"))).alias("_h"))
    deals = opportunity.select(F.col("id").alias("opportunityid"), "stagename").join(
        h, "opportunityid", "left").select(
        F.greatest(ladder_index("stagename"), F.coalesce("_h", F.lit(0))).alias("furthest"))
    per_level = deals.groupBy("furthest").agg(F.count(F.lit(1)).alias("n"))
    spark = opportunity.sparkSession
    ladder = spark.createDataFrame([(s, i) for i, s in enumerate(STAGE_LADDER, start=1)],
                                   "stage string, stage_index int")
    at_level = ladder.join(per_level, ladder["stage_index"] == per_level["furthest"], "left")
    # Deals reaching a stage = deals whose furthest index is that stage's or higher: a
    # running sum from the top of the (seven-row) ladder.
    down = Window.orderBy(F.col("stage_index").desc()).rowsBetween(Window.unboundedPreceding, 0)
    reached = at_level.select("stage", "stage_index",
                              F.sum(F.coalesce("n", F.lit(0))).over(down).cast("bigint").alias("reached"))
    w = Window.orderBy("stage_index")
    prev = F.lag("reached").over(w)
    return reached.select(
        "stage", "stage_index", "reached",
        F.when(prev > 0, F.col("reached") / prev).alias("conversion"),
        (prev - F.col("reached")).alias("drop_off"))


def stage_velocity(history: DataFrame, as_of=VELOCITY_AS_OF) -> DataFrame:
    """Per stage: completed stays (with their mean length in days) and open stays aged by
    whole days to as-of midnight."""
    cutoff = midnight(as_of)
    h = stage_changes(history).filter(F.col("createddate") < cutoff)
    w = Window.partitionBy("opportunityid").orderBy("createddate", "id")
    stays = h.select(F.col("newvalue").alias("stage"), F.col("createddate").alias("t1"),
                     F.lead("createddate").over(w).alias("t2"))
    days = F.timestamp_diff("MICROSECOND", F.col("t1"), F.col("t2")) / F.lit(86400e6)
    age = F.timestamp_diff("DAY", F.col("t1"), cutoff)
    is_open = F.col("t2").isNull()
    return stays.groupBy("stage").agg(
        count_where(~is_open, "completed"),
        F.avg(F.when(~is_open, days)).alias("avg_days"),
        count_where(is_open, "open"),
        count_where(is_open & (age <= 30), "open_0_30"),
        count_where(is_open & (age > 30) & (age <= 90), "open_31_90"),
        count_where(is_open & (age > 90), "open_over_90"))


def quarterly_deal_summary(opportunity: DataFrame) -> DataFrame:
    """Opportunities, total and won MRR per close quarter and stage."""
    o = opportunity.select(year_quarter("closedate").alias("quarter"), "stagename",
                           opportunity_mrr().alias("mrr"))
    return o.groupBy("quarter", "stagename").agg(
        F.count(F.lit(1)).alias("opportunities"),
        F.coalesce(F.sum("mrr"), zero_money()).cast("decimal(28,2)").alias("total_mrr"),
        F.coalesce(F.sum(F.when(F.col("stagename") == "Closed Won", F.col("mrr"))), zero_money())
        .cast("decimal(28,2)").alias("won_mrr"))


def _calls() -> F.Column:
    s = F.col("subject_type__c")
    return s.isNotNull() & (s != "Email")


def _rpc() -> F.Column:
    return _calls() & (F.coalesce(F.col("subject_type__c").contains("RPC"), F.lit(False))
                         | F.coalesce(F.col("calldisposition") == "Correct Contact", F.lit(False)))


def rep_scorecard(task: DataFrame, opportunity: DataFrame, start=SCORECARD_START,
                  end=SCORECARD_END) -> DataFrame:
    """Calls, right-party contacts, contact rate, new opportunities and opportunities per
    call for every rep with tasks or created opportunities in the period."""
    t = crm.closed_current_tasks(task).filter(
        F.col("activitydate").between(date_lit(start), date_lit(end)))
    calls = t.groupBy("ownerid").agg(count_where(_calls(), "calls"), count_where(_rpc(), "rpc_calls"))
    opps = opportunity.filter(F.to_date("createddate").between(date_lit(start), date_lit(end))) \
        .groupBy(F.col("createdbyid").alias("ownerid")).agg(F.count(F.lit(1)).alias("new_opps"))
    j = calls.join(opps, "ownerid", "full_outer")
    c = F.coalesce("calls", F.lit(0)).cast("bigint")
    return j.select(
        "ownerid", c.alias("calls"), F.coalesce("rpc_calls", F.lit(0)).cast("bigint").alias("rpc_calls"),
        F.when(c > 0, F.coalesce("rpc_calls", F.lit(0)) / c).alias("contact_rate"),
        F.coalesce("new_opps", F.lit(0)).cast("bigint").alias("new_opps"),
        F.when(c > 0, F.coalesce("new_opps", F.lit(0)) / c).alias("opps_per_call"))


def rep_activity_leaderboard(task: DataFrame, year: int = LEADERBOARD_YEAR,
                             size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Top reps by calls in each month of the year (ties to the lower owner id)."""
    t = crm.closed_current_tasks(task).filter(_calls() & (F.year("activitydate") == year))
    per_rep = t.groupBy(year_month("activitydate").alias("month"), "ownerid").agg(
        F.count(F.lit(1)).alias("calls"))
    w = Window.partitionBy("month").orderBy(F.col("calls").desc(), F.col("ownerid").asc())
    return per_rep.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= size) \
        .select("month", "rank", "ownerid", "calls")


def people_sketch(relative_sd: float = 0.01) -> Column:
    """Mergeable sketch of the distinct people (whoid) in a group. It grows with their number up
    to a fixed size, so the many reps who met few people in a month need few bytes each."""
    return F.hll_sketch_agg("whoid", min(21, max(4, math.ceil(2 * math.log2(1.04 / relative_sd)))))


def distinct_people_approx(task: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct people per rep and month. Sketches are merged across tasks, so a
    rep owning a tenth of all rows is still combined map-side."""
    t = crm.closed_current_tasks(task)
    return t.groupBy("ownerid", year_month("activitydate").alias("month")).agg(
        F.hll_sketch_estimate(people_sketch(relative_sd)).alias("people"))


def rep_scorecard_rollup(user: DataFrame, detail: DataFrame, task: DataFrame, opportunity: DataFrame,
                         start=SCORECARD_START, end=SCORECARD_END,
                         channels=crm.DEFAULT_CHANNELS) -> DataFrame:
    """The rep scorecard for the current roster, rolled up per manager, per channel and
    overall. ``level`` says which: rep, manager, channel or all. A login counts once in each
    group, however many open staff periods it has there, and rep rows name it in ``user_id``.
    Reps with no activity and no opportunities are left out."""
    roster = crm.active_roster(user, detail, channels)
    card = rep_scorecard(task, opportunity, start, end).filter(
        (F.col("calls") > 0) | (F.col("new_opps") > 0) | (F.col("rpc_calls") > 0))
    rows = card.join(roster, card["ownerid"] == roster["user_id"])
    keys = ["channel__c", "manager_level_1__c", "employee_name__c", "user_id"]
    # how many of the keys tell the groups of a level apart
    depths = {"rep": 4, "manager": 2, "channel": 1, "all": 0}
    groups = F.explode(F.array(*(
        F.struct(F.lit(level).alias("level"), *((F.col(k) if i < depth else F.lit(None).cast("string")).alias(k) for i, k in enumerate(keys)))
        for level, depth in depths.items())))
    measures = ["calls", "rpc_calls", "new_opps"]
    once = rows.select("ownerid", *measures, groups.alias("g")).distinct()
    agg = once.groupBy("g").agg(*(F.sum(m).alias(m) for m in measures)).select("g.*", *measures)
    return agg.select(
        *keys, "level", F.col("calls").cast("bigint"), F.col("rpc_calls").cast("bigint"),
        F.when(F.col("calls") > 0, F.col("rpc_calls") / F.col("calls")).alias("contact_rate"),
        F.col("new_opps").cast("bigint"),
        F.when(F.col("calls") > 0, F.col("new_opps") / F.col("calls")).alias("opps_per_call"))


OPEN_EXCLUDED = ("Closed Won", "Closed Lost")


def stage_age_buckets(opportunity: DataFrame, history: DataFrame, as_of=VELOCITY_AS_OF) -> DataFrame:
    """Open deals (not closed won or lost) per current stage, aged by whole days from their
    latest stage change before as-of midnight (or from creation when the history has none)."""
    cutoff = midnight(as_of)
    last_change = stage_changes(history).filter(F.col("createddate") < cutoff) \
        .groupBy("opportunityid").agg(F.max("createddate").alias("_changed"))
    deals = opportunity.filter(~F.col("stagename").isin(list(OPEN_EXCLUDED))
                               & (F.col("createddate") < cutoff)).select(
        F.col("id").alias("opportunityid"), "stagename", "createddate")
    aged = deals.join(last_change, "opportunityid", "left").select(
        "stagename", F.timestamp_diff("DAY", F.coalesce("_changed", "createddate"), cutoff).alias("age"))
    return aged.groupBy("stagename").agg(
        F.count(F.lit(1)).alias("deals"),
        count_where(F.col("age") <= 30, "age_0_30"),
        count_where((F.col("age") > 30) & (F.col("age") <= 90), "age_31_90"),
        count_where(F.col("age") > 90, "age_over_90"),
        F.avg("age").alias("avg_age_days"))


# Jobs over an extract folder -------------------------------------------------------------

def stage_funnel_conversion_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return stage_funnel_conversion(t.opportunity, t.opportunity_field_history)


def stage_velocity_job(spark: SparkSession, path: str) -> DataFrame:
    return stage_velocity(Tables(spark, path).opportunity_field_history)


def quarterly_deal_summary_job(spark: SparkSession, path: str) -> DataFrame:
    return quarterly_deal_summary(Tables(spark, path).opportunity)


def rep_scorecard_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return rep_scorecard(t.task, t.opportunity)


def rep_activity_leaderboard_job(spark: SparkSession, path: str) -> DataFrame:
    return rep_activity_leaderboard(Tables(spark, path).task)


def distinct_people_approx_job(spark: SparkSession, path: str) -> DataFrame:
    return distinct_people_approx(Tables(spark, path).task)


def rep_scorecard_rollup_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return rep_scorecard_rollup(t.crm_user, t.employee_detail, t.task, t.opportunity)


def stage_age_buckets_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return stage_age_buckets(t.opportunity, t.opportunity_field_history)


# Reference SQL (DuckDB) -------------------------------------------------------------------

_LADDER = """ladder(stage, stage_index) AS (VALUES ('Suspect', 1), ('Identify', 2), ('Qualify', 3),
  ('Propose', 4), ('Negotiate', 5), ('Commit', 6), ('Closed Won', 7))"""
_H = "h AS (SELECT DISTINCT * FROM opportunity_field_history WHERE field = 'StageName')"
_CUR = """cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC) AS rn FROM task) x
  WHERE rn = 1 AND isclosed = TRUE AND isdeleted = FALSE)"""

STAGE_FUNNEL_CONVERSION_SQL = "WITH " + _LADDER + ", " + _H + """,
idx AS (
  SELECT o.id, greatest(coalesce(max(l0.stage_index), 0),
                        coalesce(max(l1.stage_index), 0), coalesce(max(l2.stage_index), 0)) AS furthest
  FROM opportunity o LEFT JOIN ladder l0 ON l0.stage = o.stagename
  LEFT JOIN h ON h.opportunityid = o.id
  LEFT JOIN ladder l1 ON l1.stage = h.oldvalue LEFT JOIN ladder l2 ON l2.stage = h.newvalue
  GROUP BY o.id),
r AS (SELECT l.stage, CAST(l.stage_index AS INTEGER) AS stage_index,
             (SELECT count(*) FROM idx WHERE furthest >= l.stage_index) AS reached FROM ladder l)
SELECT stage, stage_index, reached,
       CASE WHEN lag(reached) OVER (ORDER BY stage_index) > 0
            THEN reached / lag(reached) OVER (ORDER BY stage_index) END AS conversion,
       lag(reached) OVER (ORDER BY stage_index) - reached AS drop_off
FROM r
"""

STAGE_VELOCITY_SQL = "WITH " + _H + """,
s AS (
  SELECT newvalue AS stage, createddate AS t1,
         lead(createddate) OVER (PARTITION BY opportunityid ORDER BY createddate, id) AS t2
  FROM h WHERE createddate < TIMESTAMP '2025-12-31 00:00:00'),
a AS (SELECT *, floor((epoch(TIMESTAMP '2025-12-31 00:00:00') - epoch(t1)) / 86400) AS age FROM s)
SELECT stage, count(t2) AS completed, avg((epoch(t2) - epoch(t1)) / 86400.0) AS avg_days,
       count(*) - count(t2) AS open,
       count(CASE WHEN t2 IS NULL AND age <= 30 THEN 1 END) AS open_0_30,
       count(CASE WHEN t2 IS NULL AND age > 30 AND age <= 90 THEN 1 END) AS open_31_90,
       count(CASE WHEN t2 IS NULL AND age > 90 THEN 1 END) AS open_over_90
FROM a GROUP BY stage
"""

QUARTERLY_DEAL_SUMMARY_SQL = """
WITH o AS (
  SELECT CASE WHEN closedate IS NOT NULL THEN CAST(year(closedate) AS VARCHAR) || '-Q' || CAST(quarter(closedate) AS VARCHAR) END AS quarter,
         stagename,
         coalesce(ebu_revenue__c, 0) + coalesce(mrr_iot_applications_expected__c, 0)
         + coalesce(mrr_data_centre_cloud_expected__c, 0) + coalesce(mrr_wireless_expected__c, 0)
         + coalesce(mrr_wireline_fixed_access_expected__c, 0) + coalesce(mrr_security_expected__c, 0) AS mrr
  FROM opportunity)
SELECT quarter, stagename, count(*) AS opportunities, CAST(sum(mrr) AS DECIMAL(28,2)) AS total_mrr,
       CAST(coalesce(sum(CASE WHEN stagename = 'Closed Won' THEN mrr END), 0) AS DECIMAL(28,2)) AS won_mrr
FROM o GROUP BY 1, 2
"""

REP_SCORECARD_SQL = "WITH " + _CUR + """,
c AS (SELECT ownerid,
             count(CASE WHEN subject_type__c IS NOT NULL AND subject_type__c <> 'Email' THEN 1 END) AS calls,
             count(CASE WHEN subject_type__c IS NOT NULL AND subject_type__c <> 'Email'
                         AND (subject_type__c LIKE '%RPC%' OR calldisposition = 'Correct Contact') THEN 1 END) AS rpc_calls
      FROM cur WHERE activitydate BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' GROUP BY 1),
o AS (SELECT createdbyid AS ownerid, count(*) AS new_opps FROM opportunity
      WHERE CAST(createddate AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-06-30' GROUP BY 1)
SELECT coalesce(c.ownerid, o.ownerid) AS ownerid, coalesce(c.calls, 0) AS calls,
       coalesce(c.rpc_calls, 0) AS rpc_calls,
       CASE WHEN coalesce(c.calls, 0) > 0 THEN coalesce(c.rpc_calls, 0) / c.calls END AS contact_rate,
       coalesce(o.new_opps, 0) AS new_opps,
       CASE WHEN coalesce(c.calls, 0) > 0 THEN coalesce(o.new_opps, 0) / c.calls END AS opps_per_call
FROM c FULL OUTER JOIN o ON o.ownerid = c.ownerid
"""

REP_ACTIVITY_LEADERBOARD_SQL = "WITH " + _CUR + """,
m AS (SELECT strftime(activitydate, '%Y-%m') AS month, ownerid, count(*) AS calls
      FROM cur WHERE subject_type__c IS NOT NULL AND subject_type__c <> 'Email' AND year(activitydate) = 2025
      GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY calls DESC, ownerid ASC) AS INTEGER) AS rank FROM m)
SELECT month, rank, ownerid, calls FROM r WHERE rank <= 10
"""

REP_SCORECARD_ROLLUP_SQL = "WITH " + _CUR + """,
roster AS (
  SELECT u.id AS user_id, d.employee_name__c, d.channel__c, d.manager_level_1__c
  FROM crm_user u JOIN employee_detail d ON d.employee_number__c = u.employee_id__c
  WHERE u.isactive AND d.effective_end_date__c IS NULL AND d.channel__c IN ('Inside Sales', 'Field Sales')),
card AS (WITH """ + REP_SCORECARD_SQL.split("WITH " + _CUR + ",", 1)[1] + """),
rows AS (SELECT r.*, c.calls, c.rpc_calls, c.new_opps
         FROM card c JOIN roster r ON r.user_id = c.ownerid
         WHERE c.calls > 0 OR c.new_opps > 0 OR c.rpc_calls > 0),
once AS (
  SELECT DISTINCT 'rep' AS level, channel__c, manager_level_1__c, employee_name__c, user_id, user_id AS login, calls, rpc_calls, new_opps FROM rows
  UNION ALL SELECT DISTINCT 'manager', channel__c, manager_level_1__c, NULL, NULL, user_id, calls, rpc_calls, new_opps FROM rows
  UNION ALL SELECT DISTINCT 'channel', channel__c, NULL, NULL, NULL, user_id, calls, rpc_calls, new_opps FROM rows
  UNION ALL SELECT DISTINCT 'all', NULL, NULL, NULL, NULL, user_id, calls, rpc_calls, new_opps FROM rows),
g AS (SELECT level, channel__c, manager_level_1__c, employee_name__c, user_id,
             sum(calls) AS calls, sum(rpc_calls) AS rpc_calls, sum(new_opps) AS new_opps
      FROM once GROUP BY 1, 2, 3, 4, 5)
SELECT channel__c, manager_level_1__c, employee_name__c, user_id, level,
       CAST(calls AS BIGINT) AS calls, CAST(rpc_calls AS BIGINT) AS rpc_calls,
       CASE WHEN calls > 0 THEN rpc_calls / calls END AS contact_rate,
       CAST(new_opps AS BIGINT) AS new_opps,
       CASE WHEN calls > 0 THEN new_opps / calls END AS opps_per_call
FROM g
"""

STAGE_AGE_BUCKETS_SQL = "WITH " + _H + """,
last AS (SELECT opportunityid, max(createddate) AS changed FROM h
         WHERE createddate < TIMESTAMP '2025-12-31 00:00:00' GROUP BY 1),
aged AS (
  SELECT o.stagename,
         floor((epoch(TIMESTAMP '2025-12-31 00:00:00') - epoch(coalesce(l.changed, o.createddate))) / 86400) AS age
  FROM opportunity o LEFT JOIN last l ON l.opportunityid = o.id
  WHERE o.stagename NOT IN ('Closed Won', 'Closed Lost') AND o.createddate < TIMESTAMP '2025-12-31 00:00:00')
SELECT stagename, count(*) AS deals, count(CASE WHEN age <= 30 THEN 1 END) AS age_0_30,
       count(CASE WHEN age > 30 AND age <= 90 THEN 1 END) AS age_31_90,
       count(CASE WHEN age > 90 THEN 1 END) AS age_over_90, avg(age) AS avg_age_days
FROM aged GROUP BY 1
"""
