"""Lead top-up: deal reserve-pool campaign members to reps with spare capacity.

The job proposes and changes nothing: it lists which pool member each eligible rep would
receive in each qualifying campaign.

1. Qualifying campaigns are active and hold a ``Reserve`` member under the pool name.
2. The pool is their undeleted members assigned to any login carrying the pool name,
   numbered by member id.
3. Each rep's workload per campaign counts new, in-progress and all members (deleted
   included) assigned under the listed directors.
4. A rep is eligible below 250 members, below 30 new, and with in-progress strictly below
   55% of the non-new members; it asks for ``40 - new`` leads.
5. Requests become slots numbered per campaign, lower login ids first (greedy), and slot
   k takes pool member k.

Numbering is done with ``position_in_group`` and ``running_slots`` so that one campaign
holding most members is still numbered by many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import normalize_postal
from salescope.operators.relational import count_where, position_in_group, running_slots
from salescope.plans import crm
from salescope.plans.territory import current_owners
from salescope.session import ensure_checkpoint_dir
from salescope.sources import Tables, publish_partition

DEFAULT_AS_OF = dt.date(2025, 6, 30)
TARGET_NEW = 40
MAX_TOTAL = 250
MAX_NEW = 30
IN_PROGRESS_PERCENT = 55  # in-progress must stay strictly below 55% of non-new members


def topup_campaigns(campaign: DataFrame, member: DataFrame, as_of=DEFAULT_AS_OF,
                    pool_name: str = crm.POOL_NAME) -> DataFrame:
    """Active campaigns holding ``Reserve`` members under the pool name, with how many."""
    m = crm.unique_members(member).filter(
        (F.col("status") == "Reserve") & (F.col("assigned_to_full_name__c") == pool_name))
    reserve = m.groupBy("campaignid").agg(F.count(F.lit(1)).alias("reserve_members"))
    c = campaign.filter(crm.active_between("startdate", "enddate", as_of)).select("id", "name")
    return c.join(reserve, c["id"] == reserve["campaignid"]).select("id", "name", "reserve_members")


def _pool_members(campaigns: DataFrame, user: DataFrame, member: DataFrame, pool_name: str) -> DataFrame:
    """Undeleted members of qualifying campaigns held by any pool login, with lead and contact."""
    pool_logins = user.filter(F.col("name") == pool_name).select(F.col("id").alias("_pool_id"))
    m = crm.unique_members(member).filter(F.col("isdeleted") == F.lit(False))
    m = m.join(pool_logins, m["assigned_to__c"] == pool_logins["_pool_id"], "left_semi")
    c = campaigns.select(F.col("id").alias("campaignid"), F.col("name").alias("campaign_name"))
    return m.join(c, "campaignid").select(
        "campaignid", "campaign_name", F.col("id").alias("campaign_member_id"),
        F.col("leadid").alias("_leadid"), F.col("contactid").alias("_contactid"))


def reserve_pool(campaigns: DataFrame, user: DataFrame, member: DataFrame,
                 pool_name: str = crm.POOL_NAME) -> DataFrame:
    """Undeleted members of qualifying campaigns held by any pool login, numbered 1.. per
    campaign by member id."""
    pool = _pool_members(campaigns, user, member, pool_name).drop("_leadid", "_contactid")
    return position_in_group(pool, ["campaignid"], "campaign_member_id", "pool_position")


def rep_workload(campaigns: DataFrame, user: DataFrame, member: DataFrame,
                 directors: Sequence[str] = crm.TOPUP_DIRECTORS,
                 target: int = TARGET_NEW) -> DataFrame:
    """Per login and qualifying campaign: new, in-progress and total members under the
    listed directors (deleted members and inactive logins count), and the request."""
    m = crm.unique_members(member).filter(F.col("assigned_to_director__c").isin(list(directors)))
    m = m.join(campaigns.select(F.col("id").alias("campaignid")), "campaignid", "left_semi")
    u = user.select(F.col("id").alias("owner_id"), F.col("name").alias("user_name"))
    counts = m.groupBy(F.col("assigned_to__c").alias("owner_id"), "campaignid").agg(
        count_where(F.col("status") == "New", "num_new"),
        count_where(F.col("status") == "In Progress", "num_in_progress"),
        F.count(F.lit(1)).alias("num_total"))
    return counts.join(u, "owner_id").select(
        "user_name", "owner_id", "campaignid", "num_new", "num_in_progress", "num_total",
        (F.lit(target) - F.col("num_new")).alias("num_add"))


def eligible_reps(workload: DataFrame, max_total: int = MAX_TOTAL, max_new: int = MAX_NEW,
                  in_progress_percent: int = IN_PROGRESS_PERCENT) -> DataFrame:
    """Workloads passing the three limits. The ratio test is done in integers
    (100 * in_progress < percent * (total - new)), which is exact: a rep with only new
    members fails, since 0 < 0 is false."""
    return workload.filter(
        (F.col("num_total") < max_total) & (F.col("num_new") < max_new)
        & (F.col("num_in_progress") * 100 < (F.col("num_total") - F.col("num_new")) * in_progress_percent))


def capacity_slots(eligible: DataFrame) -> DataFrame:
    """One row per requested slot, numbered 1.. per campaign, all slots of a lower login id
    (compared as text) first."""
    return running_slots(eligible, ["campaignid"], "owner_id", "num_add", "slot_number").select(
        "campaignid", "slot_number", "owner_id", "num_add")


def _qualifying(campaign: DataFrame, member: DataFrame, as_of, pool_name: str) -> DataFrame:
    """Qualifying campaigns, worked out once: the pool and the workloads both need them."""
    ensure_checkpoint_dir(campaign.sparkSession)
    return topup_campaigns(campaign, member, as_of, pool_name).select("id", "name").checkpoint()


def lead_topup(campaign: DataFrame, member: DataFrame, user: DataFrame, lead: DataFrame,
               contact: DataFrame, as_of=DEFAULT_AS_OF, pool_name: str = crm.POOL_NAME,
               directors: Sequence[str] = crm.TOPUP_DIRECTORS,
               target: int = TARGET_NEW) -> DataFrame:
    """The proposal: slot k of each campaign paired with pool member k; leftovers on either
    side give no row. Lead and contact state come from existing records only."""
    qualifying = _qualifying(campaign, member, as_of, pool_name)
    pool = position_in_group(_pool_members(qualifying, user, member, pool_name), ["campaignid"],
                             "campaign_member_id", "pool_position")
    workload = rep_workload(qualifying, user, member, directors, target)
    elig = eligible_reps(workload)
    slots = running_slots(elig, ["campaignid"], "owner_id", "num_add", "slot_number")
    paired = slots.join(pool, (slots["campaignid"] == pool["campaignid"])
                        & (slots["slot_number"] == pool["pool_position"])).drop(pool["campaignid"])
    ld = lead.select(F.col("id").alias("lead_id"), "state")
    ct = contact.select(F.col("id").alias("contact_id"), "mailingstate")
    out = (paired.join(ld, F.col("_leadid") == ld["lead_id"], "left")
           .join(ct, F.col("_contactid") == ct["contact_id"], "left"))
    return out.select(
        F.col("campaignid").alias("campaign_id"), "campaign_name",
        F.col("owner_id").alias("assigned_to__c"), F.col("user_name").alias("name"),
        F.col("slot_number").alias("row_number"), "num_add",
        F.col("campaign_member_id").alias("id"), "lead_id", "contact_id",
        F.lit("New").alias("status"), "state", "mailingstate")


def write_proposal(proposal: DataFrame, path: str, as_of) -> None:
    """Write the proposal as a dated table (one folder per as-of date), leaving the member
    extract untouched."""
    publish_partition(proposal, path, "as_of", as_of)


def territory_lead_routing(campaign: DataFrame, member: DataFrame, user: DataFrame,
                           lead: DataFrame, contact: DataFrame, assignment: DataFrame,
                           as_of=DEFAULT_AS_OF, pool_name: str = crm.POOL_NAME,
                           directors: Sequence[str] = crm.TOPUP_DIRECTORS,
                           target: int = TARGET_NEW) -> DataFrame:
    """Territory-aware top-up: a pool member goes only to an eligible rep who currently owns
    the member's postal code (the contact's mailing code, else the lead's code), and each
    rep receives at most its request, lowest member ids first. Members whose territory has
    no eligible owner stay in the pool."""
    qualifying = _qualifying(campaign, member, as_of, pool_name)
    pool = _pool_members(qualifying, user, member, pool_name)
    elig = eligible_reps(rep_workload(qualifying, user, member, directors, target))
    ld = lead.select(F.col("id").alias("lead_id"), "state", F.col("postalcode").alias("_lead_code"))
    ct = contact.select(F.col("id").alias("contact_id"), "mailingstate",
                        F.col("mailingpostalcode").alias("_contact_code"))
    located = (pool.join(ld, F.col("_leadid") == ld["lead_id"], "left")
               .join(ct, F.col("_contactid") == ct["contact_id"], "left")
               .withColumn("postal_code", normalize_postal(
                   F.coalesce("_contact_code", "_lead_code"))))
    owners = current_owners(assignment).select(
        "postal_code", F.col("assigned_to__c").alias("owner_id"))
    routed = located.join(owners, "postal_code").join(elig, ["owner_id", "campaignid"])
    ranked = position_in_group(routed, ["campaignid", "owner_id"], "campaign_member_id",
                               "row_number")
    return ranked.filter(F.col("row_number") <= F.col("num_add")).select(
        F.col("campaignid").alias("campaign_id"), "campaign_name",
        F.col("owner_id").alias("assigned_to__c"), F.col("user_name").alias("name"),
        "row_number", "num_add", F.col("campaign_member_id").alias("id"), "postal_code",
        "lead_id", "contact_id", F.lit("New").alias("status"), "state", "mailingstate")


# Jobs over an extract folder -------------------------------------------------------------

def topup_campaigns_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return topup_campaigns(t.campaign, t.campaign_member)


def reserve_pool_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    q = _qualifying(t.campaign, t.campaign_member, DEFAULT_AS_OF, crm.POOL_NAME)
    return reserve_pool(q, t.crm_user, t.campaign_member)


def rep_campaign_workload_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    q = _qualifying(t.campaign, t.campaign_member, DEFAULT_AS_OF, crm.POOL_NAME)
    return rep_workload(q, t.crm_user, t.campaign_member)


def rep_topup_capacity_job(spark: SparkSession, path: str) -> DataFrame:
    return eligible_reps(rep_campaign_workload_job(spark, path)).drop("user_name")


def capacity_slots_job(spark: SparkSession, path: str) -> DataFrame:
    return capacity_slots(eligible_reps(rep_campaign_workload_job(spark, path)))


def lead_topup_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return lead_topup(t.campaign, t.campaign_member, t.crm_user, t.crm_lead, t.contact)


def territory_lead_routing_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return territory_lead_routing(t.campaign, t.campaign_member, t.crm_user, t.crm_lead,
                                  t.contact, t.territory_assignment)


# Reference SQL (DuckDB), standard run as of 2025-06-30 -----------------------------------

_MEMBERS = "members AS (SELECT DISTINCT * FROM campaign_member)"
_QUALIFYING = """qualifying AS (
  SELECT c.id, c.name, count(*) AS reserve_members
  FROM campaign c JOIN members m ON m.campaignid = c.id
  WHERE m.status = 'Reserve' AND m.assigned_to_full_name__c = 'Lead Reserve'
    AND c.startdate <= DATE '2025-06-30' AND c.enddate >= DATE '2025-06-30'
  GROUP BY 1, 2)"""
_POOL = """pool AS (
  SELECT m.campaignid, q.name AS campaign_name, m.id AS campaign_member_id,
         CAST(row_number() OVER (PARTITION BY m.campaignid ORDER BY m.id) AS INTEGER) AS pool_position
  FROM members m JOIN qualifying q ON q.id = m.campaignid
  WHERE m.isdeleted = FALSE
    AND m.assigned_to__c IN (SELECT id FROM crm_user WHERE name = 'Lead Reserve'))"""
_WORKLOAD = """workload AS (
  SELECT u.name AS user_name, u.id AS owner_id, m.campaignid,
         count(CASE WHEN m.status = 'New' THEN 1 END) AS num_new,
         count(CASE WHEN m.status = 'In Progress' THEN 1 END) AS num_in_progress,
         count(*) AS num_total,
         40 - count(CASE WHEN m.status = 'New' THEN 1 END) AS num_add
  FROM members m JOIN crm_user u ON u.id = m.assigned_to__c
  WHERE m.assigned_to_director__c IN ('Imogen Thale', 'Roderic Vance')
    AND m.campaignid IN (SELECT id FROM qualifying)
  GROUP BY 1, 2, 3)"""
_ELIGIBLE = """eligible AS (
  SELECT * FROM workload
  WHERE num_total < 250 AND num_new < 30
    AND CAST(num_in_progress AS DECIMAL(38,4)) < CAST(num_total - num_new AS DECIMAL(38,4)) * 0.55)"""
_SLOTS = """slots AS (
  SELECT e.campaignid, CAST(e.start + k.k AS INTEGER) AS slot_number, e.owner_id, e.num_add, e.user_name
  FROM (SELECT *, coalesce(sum(num_add) OVER (PARTITION BY campaignid ORDER BY owner_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start FROM eligible) e,
       LATERAL (SELECT unnest(range(1, e.num_add + 1)) AS k) k)"""

TOPUP_CAMPAIGNS_SQL = "WITH " + ",\n".join([_MEMBERS, _QUALIFYING]) + \
    " SELECT id, name, reserve_members FROM qualifying"

RESERVE_POOL_SQL = "WITH " + ",\n".join([_MEMBERS, _QUALIFYING, _POOL]) + " SELECT * FROM pool"

REP_CAMPAIGN_WORKLOAD_SQL = "WITH " + ",\n".join([_MEMBERS, _QUALIFYING, _WORKLOAD]) + \
    " SELECT * FROM workload"

REP_TOPUP_CAPACITY_SQL = "WITH " + ",\n".join([_MEMBERS, _QUALIFYING, _WORKLOAD, _ELIGIBLE]) + \
    " SELECT owner_id, campaignid, num_new, num_in_progress, num_total, num_add FROM eligible"

CAPACITY_SLOTS_SQL = "WITH " + ",\n".join(
    [_MEMBERS, _QUALIFYING, _WORKLOAD, _ELIGIBLE, _SLOTS]) + \
    " SELECT campaignid, slot_number, owner_id, num_add FROM slots"

LEAD_TOPUP_PROPOSAL_SQL = "WITH " + ",\n".join(
    [_MEMBERS, _QUALIFYING, _POOL, _WORKLOAD, _ELIGIBLE, _SLOTS]) + """
SELECT s.campaignid AS campaign_id, p.campaign_name, s.owner_id AS assigned_to__c, s.user_name AS name,
       s.slot_number AS row_number, s.num_add, p.campaign_member_id AS id, l.id AS lead_id,
       c.id AS contact_id, 'New' AS status, l.state, c.mailingstate
FROM slots s JOIN pool p ON p.campaignid = s.campaignid AND p.pool_position = s.slot_number
JOIN members m ON m.id = p.campaign_member_id
LEFT JOIN crm_lead l ON l.id = m.leadid
LEFT JOIN contact c ON c.id = m.contactid
"""
