"""Shared preparation of the CRM extracts used by several reports.

* Task extracts carry one row per task *version*; the current state of a task is its
  row with the greatest ``lastmodifieddate`` (versions sharing that value are copies).
* Member and history extracts carry exact repeats; they count once.
* A roster pairs an active login with an open staff period in the listed channels.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions import date_lit
from salescope.operators.relational import dedupe_exact, latest_per_key

# Standard report parameters of the sales organisation's current setup.
DEFAULT_CHANNELS = ("Inside Sales", "Field Sales")
FIELD_CHANNELS = ("Field Sales",)
DEFAULT_EXCLUDED_NAMES = ("Gisele Kelcroft",)
SCOPE_OWNERS = ("Gwenna Lunbrook", "Dömé Wynstone")
CONDITIONAL_OWNER = "Gisele Kelcroft"
CONDITIONAL_TACTIC_PREFIX = "Promo Q"
CONDITIONAL_TYPE = "Phone Call"
CHANNEL_RULES = (("Imogen Thale", "Inside"), ("Roderic Vance", "Field"))
UNASSIGNED_LOGIN = "005000000000000vEA"
POOL_NAME = "Lead Reserve"
TOPUP_DIRECTORS = ("Imogen Thale", "Roderic Vance")


def current_tasks(task: DataFrame) -> DataFrame:
    """Latest version of each task id."""
    return latest_per_key(task, ["id"], [F.col("lastmodifieddate").desc()])


def closed_open_flag(df: DataFrame) -> Column:
    """Closed and not deleted; a NULL flag fails."""
    return F.coalesce(F.col("isclosed") & ~F.col("isdeleted"), F.lit(False))


def closed_current_tasks(task: DataFrame) -> DataFrame:
    """Current versions of tasks that are closed and not deleted."""
    cur = current_tasks(task)
    return cur.filter(closed_open_flag(cur))


def unique_members(member: DataFrame) -> DataFrame:
    """Campaign members with exact repeats removed."""
    return dedupe_exact(member)


def active_roster(user: DataFrame, detail: DataFrame,
                  channels: Sequence[str] = DEFAULT_CHANNELS) -> DataFrame:
    """Active logins paired with every open staff period in the listed channels.

    Staff numbers match exactly (no trimming). A login with two open periods gives two
    rows; reports built on the roster repeat their rows accordingly.
    """
    u = user.filter(F.col("isactive")).select(
        F.col("id").alias("user_id"), "employee_id__c")
    d = detail.filter(F.col("effective_end_date__c").isNull()
                      & F.col("channel__c").isin(list(channels))).select(
        "employee_number__c", "employee_name__c", "channel__c", "manager_level_1__c")
    return u.join(d, u["employee_id__c"] == d["employee_number__c"]).select(
        "user_id", "employee_id__c", "employee_name__c", "channel__c", "manager_level_1__c")


def current_roster(user: DataFrame, detail: DataFrame, channels: Sequence[str] = DEFAULT_CHANNELS) -> DataFrame:
    """As ``active_roster``, with one row for each login: of several open staff periods the one that
    started last, ties by the greatest staff record."""
    order = [F.col("effective_start_date__c").desc_nulls_last(), F.col("employee__c").desc_nulls_last()]
    periods = detail.filter(F.col("effective_end_date__c").isNull() & F.col("channel__c").isin(list(channels)))
    return active_roster(user, latest_per_key(periods, ["employee_number__c"], order), channels)


def active_between(start_col: str, end_col: str, as_of: dt.date | str) -> Column:
    """startdate <= as_of <= enddate; a NULL end is not active."""
    d = date_lit(as_of)
    return (F.col(start_col) <= d) & (F.col(end_col) >= d)


def target_campaigns(campaign: DataFrame, as_of: dt.date | str,
                     owners: Sequence[str] = SCOPE_OWNERS,
                     conditional_owner: str = CONDITIONAL_OWNER,
                     tactic_prefix: str = CONDITIONAL_TACTIC_PREFIX,
                     campaign_type: str = CONDITIONAL_TYPE) -> DataFrame:
    """Active campaigns in reporting scope: listed owners always, one more owner only for a
    tactic family of one campaign type. Namesake campaigns stay separate rows."""
    in_scope = F.col("owner_name").isin(list(owners)) | (
        (F.col("owner_name") == conditional_owner)
        & F.col("campaign_tactic__c").startswith(tactic_prefix)
        & (F.col("type") == campaign_type))
    return campaign.filter(active_between("startdate", "enddate", as_of) & in_scope).select(
        F.col("id").alias("campaignid"), "campaign_tactic__c", F.col("name").alias("campaign_name"),
        F.col("owner_name").alias("campaign_owner"), "startdate", "enddate", "channel__c",
        "online_submission_flow__c", "ownerid", "campaign_originator__c")


TARGET_CAMPAIGNS_SQL = """
SELECT id AS campaignid, campaign_tactic__c, name AS campaign_name, owner_name AS campaign_owner,
       startdate, enddate, channel__c, online_submission_flow__c, ownerid, campaign_originator__c
FROM campaign
WHERE startdate <= DATE '2025-06-30' AND enddate >= DATE '2025-06-30'
  AND (owner_name IN ('Gwenna Lunbrook', 'Dömé Wynstone')
       OR (owner_name = 'Gisele Kelcroft' AND campaign_tactic__c LIKE 'Promo Q%' AND type = 'Phone Call'))
"""
