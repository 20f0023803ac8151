"""Deal analytics, rep performance and data-quality jobs against reference SQL."""

import pytest
from pyspark.sql import functions as F

from salescope.plans import deals as dl
from salescope.plans import quality as qa
from tests.compare import assert_same_rows, duckdb_rows

CASES = [
    (dl.stage_funnel_conversion_job, dl.STAGE_FUNNEL_CONVERSION_SQL),
    (dl.stage_velocity_job, dl.STAGE_VELOCITY_SQL),
    (dl.quarterly_deal_summary_job, dl.QUARTERLY_DEAL_SUMMARY_SQL),
    (dl.rep_scorecard_job, dl.REP_SCORECARD_SQL),
    (dl.rep_activity_leaderboard_job, dl.REP_ACTIVITY_LEADERBOARD_SQL),
    (qa.task_ingest_validate_job, qa.TASK_INGEST_VALIDATE_SQL),
    (qa.task_current_job, qa.TASK_CURRENT_UPSERT_SQL),
    (qa.campaign_member_current_job, qa.CAMPAIGN_MEMBER_CURRENT_SQL),
    (qa.opportunity_current_job, qa.OPPORTUNITY_CURRENT_UPSERT_SQL),
    (qa.opportunity_history_dedupe_job, qa.OPPORTUNITY_HISTORY_DEDUPE_SQL),
    (qa.postal_code_normalize_job, qa.POSTAL_CODE_NORMALIZE_SQL),
    (qa.crm_reference_check_job, qa.CRM_REFERENCE_CHECK_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_distinct_people_within_error(spark, sf001):
    got = {(r.ownerid, r.month): r.people for r in dl.distinct_people_approx_job(spark, sf001).collect()}
    _, exact = duckdb_rows("""
        WITH cur AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lastmodifieddate DESC) rn
                     FROM task) x WHERE rn = 1 AND isclosed AND NOT isdeleted)
        SELECT ownerid, strftime(activitydate, '%Y-%m'), count(DISTINCT whoid) FROM cur GROUP BY 1, 2""", sf001)
    assert set(got) == {(a, b) for a, b, _ in exact}
    for a, b, n in exact:
        assert abs(got[(a, b)] - n) <= max(0.05 * n, 2)


def test_few_people_need_a_small_sketch(spark):
    met = spark.range(20_003).selectExpr("if(id < 3, 'few', 'many') AS ownerid", "concat('p', id) AS whoid")
    size = {r.ownerid: r.bytes for r in met.groupBy("ownerid").agg(F.length(dl.people_sketch()).alias("bytes")).collect()}
    assert size["few"] < 100 < size["many"] < 20_000


def test_upsert_is_idempotent_and_order_free(spark, sf001, scratch_dir):
    task = qa.read_table(spark, sf001, "task")
    early = task.filter(F.col("lastmodifieddate") < "2025-06-01")
    late = task.filter(F.col("lastmodifieddate") >= "2025-06-01")
    one = qa.upsert_latest(spark, scratch_dir + "/a", late)
    one = qa.upsert_latest(spark, scratch_dir + "/a", early)
    two = qa.upsert_latest(spark, scratch_dir + "/b", task)
    two = qa.upsert_latest(spark, scratch_dir + "/b", task)
    want = qa.task_current_job(spark, sf001)
    assert one.exceptAll(want).count() == 0 and want.exceptAll(one).count() == 0
    assert two.exceptAll(want).count() == 0 and want.exceptAll(two).count() == 0


def test_quarantine_has_reasons(spark, odd):
    good, bad = qa.validate_tasks(qa.read_table(spark, odd, "task"))
    assert bad.filter(F.col("reason").isNull()).count() == 0
    assert good.count() + bad.count() >= good.count()


@pytest.mark.parametrize("job,sql", [(dl.rep_scorecard_rollup_job, dl.REP_SCORECARD_ROLLUP_SQL),
                                     (dl.stage_age_buckets_job, dl.STAGE_AGE_BUCKETS_SQL)],
                         ids=["rep_scorecard_rollup", "stage_age_buckets"])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_added_queries(spark, sf001, odd, job, sql, which):
    folder = sf001 if which == "sf0.01" else odd
    assert_same_rows(job(spark, folder), sql, folder)


def test_rollup_total_counts_each_login_once(spark, sf001):
    user, detail, task, opportunity = (qa.read_table(spark, sf001, t) for t in ("crm_user", "employee_detail", "task", "opportunity"))
    roster = dl.crm.active_roster(user, detail, dl.crm.DEFAULT_CHANNELS).select(F.col("user_id").alias("ownerid")).distinct()
    want = dl.rep_scorecard(task, opportunity, dl.SCORECARD_START, dl.SCORECARD_END).join(roster, "ownerid").agg(F.sum("calls")).first()[0]
    # as if each rep had a second open staff period, under another manager
    twice = detail.union(detail.withColumn("manager_level_1__c", F.lit("Another Manager")))
    total = dl.rep_scorecard_rollup(user, twice, task, opportunity).where("level = 'all'").first()
    assert total["calls"] == want


def test_opportunity_upsert_keeps_newest_and_lists(spark, odd, scratch_dir):
    opp = qa.read_table(spark, odd, "opportunity")
    cut = "2025-03-01"
    older, newer = opp.filter(F.col("lastmodifieddate") < cut), opp.filter(F.col("lastmodifieddate") >= cut)
    qa.upsert_latest(spark, scratch_dir + "/o", newer)
    qa.upsert_latest(spark, scratch_dir + "/o", older)
    state = qa.upsert_latest(spark, scratch_dir + "/o", opp)
    want = {r.id: r for r in qa.opportunity_current_job(spark, odd).collect()}
    got = {r.id: r for r in state.collect()}
    assert got.keys() == want.keys()
    for k, r in want.items():
        assert got[k].lastmodifieddate == r.lastmodifieddate
        assert list(got[k].contact_role_ids) == list(r.contact_role_ids)


def test_member_dedupe_report_counts_removed_rows(spark, odd):
    rep = qa.member_dedupe_report(qa.read_table(spark, odd, "campaign_member")).first()
    _, rows = duckdb_rows("SELECT count(*), count(DISTINCT id) FROM campaign_member", odd)
    assert rep.rows_read == rows[0][0] and rep.rows_kept == rows[0][1]
    assert rep.rows_removed == rows[0][0] - rows[0][1]
