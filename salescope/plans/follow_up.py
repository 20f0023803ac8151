"""Whom to look after: customers whom nobody has contacted for long, reps whose calls drop off, and
people who hear from several campaigns at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions import date_lit, normalize_postal
from salescope.operators.relational import key_or_spread, latest_per_key
from salescope.plans import crm
from salescope.sources import Tables

GAP_AS_OF = dt.date(2025, 12, 31)
GAP_DAYS = 90
FIRST_WEEK, LAST_WEEK = dt.date(2025, 1, 6), dt.date(2025, 12, 22)
COMPARED_WEEKS = 4
OVERLAP_AS_OF = dt.date(2025, 6, 30)


def account_touches(task: DataFrame, contact: DataFrame, as_of=GAP_AS_OF) -> DataFrame:
    """``activities`` and ``last_activity`` of each account up to a day.

    A closed task touches the account that it names and that of its contact, once if they are the same.
    Tasks are counted by both references before contacts are looked up."""
    done = crm.closed_current_tasks(task).where(F.col("activitydate") <= date_lit(as_of))
    counted = done.groupBy(F.coalesce("accountid", "whatid").alias("named"), "whoid").agg(F.count("*").alias("n"), F.max("activitydate").alias("last"))
    employer = contact.where("accountid IS NOT NULL").select(F.col("id").alias("_who"), F.col("accountid").alias("employer"))
    both = counted.withColumn("_who", key_or_spread("whoid", "named")).join(employer, "_who", "left")
    touched = both.select("n", "last", F.explode(F.array_distinct(F.array_compact(F.array("named", "employer")))).alias("account_id"))
    return touched.groupBy("account_id").agg(F.max("last").alias("last_activity"), F.sum("n").alias("activities"))


def customer_contact_gaps(account: DataFrame, contact: DataFrame, task: DataFrame, assignment: DataFrame, as_of=GAP_AS_OF,
                          days: int = GAP_DAYS) -> DataFrame:
    """Customers without any activity in the last ``days`` days, with the latest owner of their postal code."""
    since = F.datediff(date_lit(as_of), "last_activity")
    quiet = (account.where("is_customer").select(F.col("id").alias("account_id"), normalize_postal("billingpostalcode").alias("_code"))
             .join(account_touches(task, contact, as_of), "account_id", "left").withColumn("days_since", since)
             .where(F.col("days_since").isNull() | (F.col("days_since") > days)))
    codes = assignment.select(normalize_postal("postal_code__c").alias("_code"), "id", "assigned_date__c", F.col("assigned_to__c").alias("owner_id"))
    owners = latest_per_key(codes, ["_code"], [F.col("assigned_date__c").desc_nulls_last(), F.col("id").desc()]).select("_code", "owner_id")
    return quiet.join(owners, "_code", "left").select("account_id", "last_activity", "days_since", F.coalesce("activities", F.lit(0)).alias("activities"), "owner_id")


def weekly_call_trend(user: DataFrame, detail: DataFrame, task: DataFrame, first: dt.date = FIRST_WEEK, last: dt.date = LAST_WEEK,
                      compared: int = COMPARED_WEEKS) -> DataFrame:
    """Calls of each rep in each week from Monday ``first`` to Monday ``last``, next to the rep's mean
    over the weeks before; ``dropped`` where they are below half of it. Weeks without calls count."""
    reps = crm.current_roster(user, detail).select(F.col("user_id").alias("ownerid"), F.col("manager_level_1__c").alias("manager"))
    weeks = F.explode(F.sequence(date_lit(first), date_lit(last), F.expr("INTERVAL 7 DAYS"))).alias("week_start")
    calls = (crm.closed_current_tasks(task)
             .where((F.col("subject_type__c") != "Email") & F.col("activitydate").between(date_lit(first), F.date_add(date_lit(last), 6)))
             .groupBy("ownerid", F.to_date(F.date_trunc("week", "activitydate")).alias("week_start")).agg(F.count("*").alias("calls")))
    by_week = Window.partitionBy("ownerid").orderBy("week_start")
    before = by_week.rowsBetween(-compared, -1)
    full = reps.select("ownerid", "manager", weeks).join(calls, ["ownerid", "week_start"], "left").fillna(0, ["calls"])
    trend = full.withColumn("recent_avg", F.when(F.count("calls").over(before) == compared, F.avg("calls").over(before)))
    return trend.select("ownerid", "week_start", "manager", "calls", "recent_avg",
                        F.coalesce(F.col("calls") < F.col("recent_avg") / 2, F.lit(False)).alias("dropped"))


def campaign_audience_overlap(campaign: DataFrame, member: DataFrame, as_of=OVERLAP_AS_OF) -> DataFrame:
    """Pairs of running campaigns that enrol the same people, and how many of these have several reps.

    Members are first reduced to one row for each person and campaign. Pairs are formed within the
    few campaigns of one person, so a large campaign's members never meet each other."""
    running = campaign.where(crm.active_between("startdate", "enddate", as_of)).select(F.col("id").alias("campaignid")).distinct()
    person = F.coalesce("contactid", "leadid")
    enrolled = (member.where(~F.col("isdeleted") & person.isNotNull()).join(running, "campaignid")
                .groupBy(person.alias("person"), "campaignid").agg(F.collect_set("assigned_to__c").alias("reps")))
    people = enrolled.groupBy("campaignid").agg(F.count("*").alias("people"))
    of_person = enrolled.groupBy("person").agg(F.sort_array(F.collect_list(F.struct("campaignid", "reps"))).alias("all")).where(F.size("all") > 1)
    pairs = of_person.select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b")).where("a.campaignid < b.campaignid")
    shared = pairs.groupBy(F.col("a.campaignid").alias("campaign_a"), F.col("b.campaignid").alias("campaign_b")).agg(
        F.count("*").alias("shared_people"), F.count_if(F.size(F.array_union("a.reps", "b.reps")) > 1).alias("split_people"))
    size = lambda side: people.select(F.col("campaignid").alias(f"campaign_{side}"), F.col("people").alias(f"people_{side}"))
    return shared.join(size("a"), "campaign_a").join(size("b"), "campaign_b").select(
        "campaign_a", "campaign_b", "people_a", "people_b", "shared_people",
        (F.col("shared_people") / F.least("people_a", "people_b")).alias("overlap"), "split_people")


def campaign_audience_overlap_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return campaign_audience_overlap(t.campaign, t.campaign_member)


def customer_contact_gaps_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return customer_contact_gaps(t.account, t.contact, t.task, t.territory_assignment)


def weekly_call_trend_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return weekly_call_trend(t.crm_user, t.employee_detail, t.task)
