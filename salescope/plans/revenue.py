"""Where recurring revenue comes from, where it stood and where it is heading.

* Credit for won deals, split over the campaigns that had reached the deal's contacts.
* Deals and revenue per stage at every month end, rebuilt from the change history.
* A forecast that weighs open deals by how often deals from their stage were won.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions import midnight, opportunity_mrr, year_quarter, zero_money
from salescope.operators.relational import count_where
from salescope.plans.deals import stage_changes
from salescope.sources import Tables

WON, LOST = "Closed Won", "Closed Lost"
FIRST_MONTH_END, LAST_MONTH_END = dt.date(2025, 1, 31), dt.date(2025, 12, 31)


def _total(value, name: str) -> F.Column:
    return F.coalesce(F.sum(value), zero_money()).cast("decimal(28,2)").alias(name)


# Campaign influence ------------------------------------------------------------------------

def deal_influences(opportunity: DataFrame, member: DataFrame) -> DataFrame:
    """Every won deal with ``campaigns``, the ids of those that had enrolled one of its contacts by
    the day the deal was created; null if there were none.

    Memberships are reduced to the first day of each contact and campaign before they meet the
    deals, so repeated rows and several members of one person cost and count nothing."""
    joined = (member.where("NOT isdeleted AND contactid IS NOT NULL AND campaignid IS NOT NULL").groupBy("contactid", "campaignid")
              .agg(F.min("member_first_associated_date__c").alias("joined")))
    won = opportunity.where(F.col("stagename") == WON).select(
        F.col("id").alias("opportunityid"), F.to_date("createddate").alias("created"), opportunity_mrr().alias("opp_mrr"), "contact_role_ids")
    contacts = won.select("opportunityid", "created", F.explode("contact_role_ids").alias("contactid"))
    influences = (contacts.join(joined, "contactid").where("joined <= created")
                  .groupBy("opportunityid").agg(F.collect_set("campaignid").alias("campaigns")))
    return won.drop("contact_role_ids", "created").join(influences, "opportunityid", "left")


def campaign_influence_revenue(opportunity: DataFrame, member: DataFrame) -> DataFrame:
    """Deals influenced by each campaign, their full revenue and the campaign's even share of it.

    Revenue of deals that no campaign influenced stands in one row without a campaign, so the
    shares add up to the revenue of all won deals."""
    deals = deal_influences(opportunity, member)
    parts = F.greatest(F.coalesce(F.size("campaigns"), F.lit(1)), F.lit(1))
    credited = deals.select(F.explode_outer("campaigns").alias("campaignid"), "opp_mrr",
                            (F.col("opp_mrr").cast("double") / parts).alias("share"))
    return credited.groupBy("campaignid").agg(F.count("*").alias("deals"), _total("opp_mrr", "deal_mrr"), F.sum("share").alias("credited_mrr"))


# Month-end history -------------------------------------------------------------------------

def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last days of all months from that of ``first`` to that of ``last``."""
    out, year, month = [], first.year, first.month
    while (year, month) <= (last.year, last.month):
        year, month = year + month // 12, month % 12 + 1
        out.append(dt.date(year, month, 1) - dt.timedelta(days=1))
    return out


def stage_spans(opportunity: DataFrame, history: DataFrame) -> DataFrame:
    """When each deal stood in which stage: after ``since`` up to and with ``until``, null if unbounded.

    Before its first change a deal was in the stage that the change left; a deal that never changed
    has always been in its current one."""
    by_time = Window.partitionBy("opportunityid").orderBy("createddate", "id")
    changed = stage_changes(history).select(
        "opportunityid", "oldvalue", "newvalue", F.col("createddate").alias("since"),
        F.lead("createddate").over(by_time).alias("until"), (F.row_number().over(by_time) == 1).alias("first"))
    none = F.lit(None).cast("timestamp_ntz")
    span = lambda stage, since, until: F.struct(stage.alias("stage"), since.alias("since"), until.alias("until"))
    after = span(F.col("newvalue"), F.col("since"), F.col("until"))
    before = span(F.col("oldvalue"), none, F.col("since"))
    spans = changed.select("opportunityid", F.explode(F.when(F.col("first"), F.array(before, after)).otherwise(F.array(after))).alias("span"))
    deals = opportunity.select(F.col("id").alias("opportunityid"), "stagename", "createddate", opportunity_mrr().alias("opp_mrr"))
    always = span(F.col("stagename"), none, none)
    return (deals.join(spans, "opportunityid", "left").withColumn("span", F.coalesce("span", always))
            .select("opportunityid", "createddate", "opp_mrr", "span.*"))


def stage_month_end_history(opportunity: DataFrame, history: DataFrame, first: dt.date = FIRST_MONTH_END,
                            last: dt.date = LAST_MONTH_END) -> DataFrame:
    """Deals, their revenue as it is today, and newly arrived deals per stage at each month end.

    A deal counts from the month end after its creation. The month end before the first one is
    worked out as well, since it tells which deals were new to their stage."""
    days = month_ends(first.replace(day=1) - dt.timedelta(days=1), last)
    calendar = F.array(*(F.struct(F.lit(d).alias("month_end"), midnight(d + dt.timedelta(days=1)).alias("moment")) for d in days))
    here = lambda m: ((F.col("createddate") < m["moment"]) & F.coalesce(F.col("since") < m["moment"], F.lit(True))
                      & F.coalesce(F.col("until") >= m["moment"], F.lit(True)))
    placed = stage_spans(opportunity, history).select(
        "opportunityid", "opp_mrr", "stage", F.explode(F.filter(calendar, here)).alias("at")).select("*", "at.month_end")
    by_month = Window.partitionBy("opportunityid").orderBy("month_end")
    known = F.lag("month_end").over(by_month).isNotNull()
    entered = ~known | ~F.lag("stage").over(by_month).eqNullSafe(F.col("stage"))
    return (placed.withColumn("entered", entered).where(F.col("month_end") > F.lit(days[0])).groupBy("month_end", "stage")
            .agg(F.count("*").alias("deals"), _total("opp_mrr", "total_mrr"), count_where(F.col("entered"), "entered")))


# Forecast ----------------------------------------------------------------------------------

def stage_win_rates(opportunity: DataFrame, history: DataFrame) -> DataFrame:
    """Of the closed deals that have been in a stage, the share that was won."""
    been = (stage_changes(history).select("opportunityid", F.explode(F.array("oldvalue", "newvalue")).alias("stage"))
            .where("stage IS NOT NULL").distinct())
    closed = opportunity.where(F.col("stagename").isin(WON, LOST)).select(F.col("id").alias("opportunityid"), (F.col("stagename") == WON).alias("won"))
    return been.join(closed, "opportunityid").groupBy("stage").agg((F.count_if("won") / F.count("*")).alias("win_rate"))


def won_revenue_forecast(opportunity: DataFrame, history: DataFrame, won: Sequence[str] = (WON,), lost: Sequence[str] = (LOST,)) -> DataFrame:
    """Won revenue, open deals and what they are expected to bring, per close quarter and director.

    An open deal counts by the win rate of its current stage, 0 for a stage that no closed deal has
    been in."""
    deals = opportunity.select(
        year_quarter("closedate").alias("quarter"), "owner_director__c", "stagename", opportunity_mrr().alias("mrr"),
        F.coalesce(F.col("stagename").isin(*won), F.lit(False)).alias("won"), F.coalesce(F.col("stagename").isin(*lost), F.lit(False)).alias("lost"))
    rated = deals.where("NOT lost").join(stage_win_rates(opportunity, history), F.col("stagename") == F.col("stage"), "left")
    expected = F.col("mrr").cast("double") * F.coalesce("win_rate", F.lit(0.0))
    sums = rated.groupBy("quarter", "owner_director__c").agg(
        _total(F.when(F.col("won"), F.col("mrr")), "won_mrr"), count_where(~F.col("won"), "open_deals"),
        _total(F.when(~F.col("won"), F.col("mrr")), "open_mrr"),
        F.coalesce(F.sum(F.when(~F.col("won"), expected)), F.lit(0.0)).alias("expected_mrr"))
    return sums.withColumn("forecast_mrr", F.col("won_mrr").cast("double") + F.col("expected_mrr"))


# Jobs over an extract folder -----------------------------------------------------------------

def campaign_influence_revenue_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return campaign_influence_revenue(t.opportunity, t.campaign_member)


def stage_month_end_history_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return stage_month_end_history(t.opportunity, t.opportunity_field_history)


def won_revenue_forecast_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return won_revenue_forecast(t.opportunity, t.opportunity_field_history)
