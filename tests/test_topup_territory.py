"""Lead top-up and territory design against reference SQL, plus allocation properties."""

import pytest
from pyspark.sql import functions as F

from salescope.plans import territory as tr
from salescope.plans import topup as tu
from tests.compare import assert_same_rows

CASES = [
    (tu.topup_campaigns_job, tu.TOPUP_CAMPAIGNS_SQL),
    (tu.reserve_pool_job, tu.RESERVE_POOL_SQL),
    (tu.rep_campaign_workload_job, tu.REP_CAMPAIGN_WORKLOAD_SQL),
    (tu.rep_topup_capacity_job, tu.REP_TOPUP_CAPACITY_SQL),
    (tu.capacity_slots_job, tu.CAPACITY_SLOTS_SQL),
    (tu.lead_topup_job, tu.LEAD_TOPUP_PROPOSAL_SQL),
    (tr.territory_current_owner_job, tr.TERRITORY_CURRENT_OWNER_SQL),
    (tr.fsa_account_rollup_job, tr.FSA_ACCOUNT_ROLLUP_SQL),
    (tr.account_revenue_bands_job, tr.ACCOUNT_REVENUE_BANDS_SQL),
    (tr.account_industry_vertical_job, tr.ACCOUNT_INDUSTRY_VERTICAL_SQL),
    (tr.account_lifecycle_stage_job, tr.ACCOUNT_LIFECYCLE_STAGE_SQL),
    (tr.account_territory_assignment_job, tr.ACCOUNT_TERRITORY_ASSIGNMENT_SQL),
    (tr.territory_overlap_job, tr.TERRITORY_OVERLAP_SQL),
    (tr.territory_balance_job, tr.TERRITORY_BALANCE_SQL),
    (tr.territory_whitespace_job, tr.TERRITORY_WHITESPACE_SQL),
    (tr.market_penetration_job, tr.TERRITORY_MARKET_PENETRATION_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sql, sf001)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), sql, odd)


def test_no_member_dealt_twice_and_min_supply_demand(spark, sf001):
    proposal = tu.lead_topup_job(spark, sf001)
    assert proposal.count() > 0
    assert proposal.groupBy("id").count().filter("count > 1").count() == 0
    dealt = {r.campaign_id: r.n for r in proposal.groupBy("campaign_id").agg(F.count("*").alias("n")).collect()}
    supply = {r.campaignid: r.n for r in tu.reserve_pool_job(spark, sf001).groupBy("campaignid")
              .agg(F.count("*").alias("n")).collect()}
    demand = {r.campaignid: r.n for r in tu.capacity_slots_job(spark, sf001).groupBy("campaignid")
              .agg(F.count("*").alias("n")).collect()}
    for c in set(supply) | set(demand):
        assert dealt.get(c, 0) == min(supply.get(c, 0), demand.get(c, 0))


def test_approx_bands_within_one(spark, sf001):
    exact = {r.id: r.band for r in tr.account_revenue_bands_job(spark, sf001).collect()}
    approx = {r.id: r.band for r in tr.account_revenue_bands_approx_job(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    for k, b in exact.items():
        assert (b is None) == (approx[k] is None)
        if b is not None:
            assert abs(b - approx[k]) <= 1


def test_routing_respects_territory_and_capacity(spark, sf001):
    routed = tu.territory_lead_routing_job(spark, sf001)
    assert routed.groupBy("id").count().filter("count > 1").count() == 0
    assert routed.filter(F.col("row_number") > F.col("num_add")).count() == 0
    owners = tr.territory_current_owner_job(spark, sf001).select(
        "postal_code", F.col("assigned_to__c").alias("owner"))
    joined = routed.join(owners, "postal_code")
    assert joined.filter(F.col("owner") != F.col("assigned_to__c")).count() == 0


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_scenario_balance(spark, sf001, odd, which):
    folder = sf001 if which == "sf0.01" else odd
    assert_same_rows(tr.territory_scenario_balance_job(spark, folder), tr.TERRITORY_SCENARIO_BALANCE_SQL,
                     folder)
