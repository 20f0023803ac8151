"""Contact attempts, the opportunity funnel, the joined report and the writers, on rows worked out by hand."""

import datetime as dt
import glob
import os
from decimal import Decimal as D

import pytest
from salescope.plans import quality, topup
from salescope.sources import read_table
from tests.crm_rows import crm_table

DAY = dt.date(2025, 6, 30)


def campaign(key, **other):
    return dict(dict(id=key, name=key.upper(), startdate=dt.date(2025, 1, 1), enddate=DAY, type="Phone Call", owner_name="Gwenna Lunbrook",
                     channel__c="Small", campaign_originator__c="Marketing"), **other)


def member(name, place, who, status="New", **other):
    return dict(dict(id=name, campaignid=place, contactid=who, status=status, assigned_to__c="rep", assigned_to_channel__c="Small", assigned_to_manager__c="Roderic Vance",
                     member_first_associated_date__c=dt.date(2025, 3, 10), isdeleted=False), **other)


def task(name, who, when, subject="Email", disposition=None, owner="rep", changed=1):
    return dict(id=name, whoid=who, ownerid=owner, createddate=dt.datetime.fromisoformat(when), subject_type__c=subject, calldisposition=disposition,
                lastmodifieddate=dt.datetime(2025, 7, changed))


@pytest.fixture(scope="module")
def calls(spark):
    return crm_table(
        spark, "task", task("t1", "p1", "2025-03-09 23:59:59", "Base Call - RPC"), task("t2", "p1", "2025-03-10 00:00"), task("t3", "p1", "2025-03-11 09:00"),
        task("t4", "p1", "2025-03-12 09:00", None, "Correct Contact"), task("t5", "p1", "2025-03-12 09:00"), task("t6", "p1", "2025-03-13", "Door Knock RPC"),
        task("t7", "p1", "2025-03-11", "Door Knock RPC", owner="other"), task("t8", "p2", "2025-04-01"),
        # the latest version of a task decides whether it was a contact
        task("t9", "q3", "2025-04-02", "Door Knock RPC"), task("t9", "q3", "2025-04-02", "Email", changed=2))


def deal(name, place, stage, value, contacts=("p",), **other):
    return dict(dict(id=name, campaignid=place, stagename=stage, ebu_revenue__c=D(value), contact_role_ids=list(contacts), owner_director__c="Imogen Thale"), **other)


DEALS = [deal("d1", "c1", "Suspect", 1), deal("d2", "c1", "Commit", 2, ("p", "q")), deal("d3", "c1", "Closed Lost", 4, ()),
         deal("d4", "c1", "Closed Won", 8, product_category__c="Wireless Data", mrr_wireline_fixed_access_expected__c=D(16)), deal("d5", "c1", "On Hold", 32),
         deal("d6", "c1", "Closed Won", 64, owner_director__c="Zoe", opportunity_owner_manager__c="Roderic Vance"), deal("d7", "gone", "Suspect", 128)]


def test_validated_tasks_and_quarantine_are_written(spark, odd, scratch_dir):
    for _ in range(2):  # a rerun replaces both tables
        quality.write_validated_tasks(spark, odd, scratch_dir)
    good, bad = (spark.read.parquet(os.path.join(scratch_dir, name)) for name in ("task", "task_quarantine"))
    task = read_table(spark, odd, "task")
    assert good.count() + bad.drop("reason").distinct().count() == task.distinct().count()
    assert good.count() == quality.task_ingest_validate_job(spark, odd).count() and bad.where("reason IS NULL").count() == 0


def test_bad_tasks_name_their_first_fault(spark):
    whole = dict(task("a" * 18, None, "2025-01-02"), ownerid="b" * 18, activitydate=dt.date(2025, 1, 1))
    faults = [{}, dict(id="short"), dict(id=None), dict(ownerid="b" * 17 + "-"), dict(whoid="x"), dict(whatid="c" * 19), dict(activitydate=None, createddate=None),
              dict(createddate=None), dict(lastmodifieddate=dt.datetime(2025, 1, 1))]
    good, bad = quality.validate_tasks(crm_table(spark, "task", *(whole | fault for fault in faults), whole))
    assert good.count() == 1
    assert sorted(r.reason for r in bad.collect()) == ["bad id", "bad id", "bad ownerid", "bad whatid", "bad whoid", "missing activitydate", "missing createddate",
                                                       "modified before created"]


def test_a_proposal_replaces_that_of_its_day(spark, scratch_dir):
    rows = lambda *ids: spark.createDataFrame([(i,) for i in ids], "id string")
    topup.write_proposal(rows("a", "b"), scratch_dir, DAY)
    topup.write_proposal(rows("c"), scratch_dir, dt.date(2025, 7, 1))
    topup.write_proposal(rows("b"), scratch_dir, DAY)
    assert sorted((r.id, r.as_of) for r in spark.read.parquet(scratch_dir).collect()) == [("b", DAY), ("c", dt.date(2025, 7, 1))]
