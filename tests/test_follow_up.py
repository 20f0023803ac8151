"""Quiet customers and weekly calls, on rows worked out by hand."""

import datetime as dt

from salescope.plans.follow_up import (
    campaign_audience_overlap,
    campaign_audience_overlap_job,
    customer_contact_gaps,
    customer_contact_gaps_job,
    weekly_call_trend,
    weekly_call_trend_job,
)
from salescope.sources import read_table
from tests.crm_rows import crm_table


def task(name, day, **other):
    return dict(dict(id=name, activitydate=dt.date.fromisoformat(day), isclosed=True, isdeleted=False, subject_type__c="Base call",
                     lastmodifieddate=dt.datetime(2026, 1, 1)), **other)


def test_customers_without_recent_contact(spark):
    customer = lambda name, code=None, own=True: dict(id=name, billingpostalcode=code, is_customer=own)
    accounts = crm_table(spark, "account", customer("a1", "a1a 1a1"), customer("a2"), customer("a3", "B2B2B2"), customer("a4"), customer("a5", None, False), customer("a6"))
    contacts = crm_table(spark, "contact", dict(id="p1", accountid="a1"), dict(id="p2", accountid="a2"), dict(id="p3"))
    tasks = crm_table(
        spark, "task", task("t1", "2025-10-01", accountid="a1", whoid="p1"), task("t2", "2025-09-01", whoid="p1"),  # 91 days; the first touches a1 once
        task("t3", "2025-10-02", whatid="a2"), task("t4", "2025-01-01", accountid="a3", whoid="p2"), task("t5", "2026-01-01", accountid="a3"),
        task("t6", "2025-12-01", accountid="a4", isclosed=None), task("t7", "2025-12-01", accountid="a4"),
        task("t7", "2025-12-01", accountid="a4", isdeleted=True, lastmodifieddate=dt.datetime(2026, 1, 2)), task("t8", "2025-12-01", whoid="p3"), task("t9", "2025-12-31"),
        task("t10", "2025-12-30", accountid="a6", whoid="p1", isdeleted=True))
    owned = crm_table(spark, "territory_assignment", *(dict(id=i, postal_code__c=c, assigned_to__c=u, assigned_date__c=dt.date(2025, 1, d)) for i, c, u, d in [
        ("1", "A1A 1A1", "u1", 5), ("2", "A1A1A1", "u2", 5), ("3", "A1A1A1", "u3", 4)]))
    found = customer_contact_gaps(accounts, contacts, tasks, owned)
    assert sorted(map(tuple, found.collect())) == [
        ("a1", dt.date(2025, 10, 1), 91, 2, "u2"), ("a3", dt.date(2025, 1, 1), 364, 1, None), ("a4", None, None, 0, None), ("a6", None, None, 0, None)]


def test_weeks_are_compared_with_those_before(spark):
    users = crm_table(spark, "crm_user", dict(id="u1", employee_id__c="e1", isactive=True), dict(id="u2", employee_id__c="e2", isactive=True))
    staff = crm_table(spark, "employee_detail", *(dict(employee__c=m, employee_number__c="e1", channel__c="Inside Sales", manager_level_1__c=m,
                                                       effective_start_date__c=dt.date(2025, 1, 1)) for m in ("Ash", "Moss")))
    # weeks of 4, 0, 2, 2, 0 and 1 calls; the first call is on a Monday, the last on a Sunday
    days = ["2025-01-06"] * 4 + ["2025-01-26"] * 2 + ["2025-01-27"] * 2 + ["2025-02-16"]
    tasks = crm_table(spark, "task", *(task(f"t{k}", day, ownerid="u1") for k, day in enumerate(days)), task("x", "2025-02-04", ownerid="u1", subject_type__c="Email"),
                      task("y", "2025-02-04", ownerid="u1", subject_type__c=None), task("z", "2025-02-17", ownerid="u1"), task("o", "2025-02-04", ownerid="u2"))
    found = weekly_call_trend(users, staff, tasks, dt.date(2025, 1, 6), dt.date(2025, 2, 10)).orderBy("week_start").collect()
    assert {(r.ownerid, r.manager) for r in found} == {("u1", "Moss")} and found[1].week_start == dt.date(2025, 1, 13)
    assert [(r.calls, r.recent_avg, r.dropped) for r in found] == [(4, None, False), (0, None, False), (2, None, False), (2, None, False), (0, 2.0, True), (1, 1.0, False)]


def test_people_in_two_running_campaigns(spark):
    day = dt.date(2025, 6, 30)
    campaigns = crm_table(spark, "campaign", *(dict(id=c, name="same", startdate=day, enddate=end) for c, end in [("c1", day), ("c2", day), ("c3", day), ("c4", None)]))
    member = lambda place, who, rep, deleted=False, lead=None: dict(campaignid=place, contactid=who, leadid=lead, assigned_to__c=rep, isdeleted=deleted)
    members = crm_table(spark, "campaign_member", member("c1", "p1", "u1"), member("c1", "p1", "u1"), member("c2", "p1", "u2"), member("c1", "p2", "u1"),
                        member("c2", "p2", "u1"), member("c2", "p2", None), member("c1", "p3", "u1"), member("c1", None, "u1", lead="q1"), member("c3", None, "u1", lead="q1"),
                        member("c3", "p3", "u1", True), member("c4", "p3", "u1"), member("c3", None, "u1"), member("c2", None, "u1"))
    found = campaign_audience_overlap(campaigns, members)
    assert sorted(map(tuple, found.collect())) == [("c1", "c2", 4, 2, 2, 1.0, 1), ("c1", "c3", 4, 1, 1, 1.0, 0)]


def test_whole_extracts(spark, odd):
    for r in campaign_audience_overlap_job(spark, odd).collect():
        assert r.campaign_a < r.campaign_b and 0 <= r.split_people <= r.shared_people <= min(r.people_a, r.people_b)
    gaps = customer_contact_gaps_job(spark, odd).collect()
    assert gaps and len({r.account_id for r in gaps}) == len(gaps) <= read_table(spark, odd, "account").where("is_customer").count()
    assert all(r.last_activity is None or r.days_since > 90 for r in gaps)
    trend = weekly_call_trend_job(spark, odd).collect()
    assert len({(r.ownerid, r.week_start) for r in trend}) == len(trend) == 51 * len({r.ownerid for r in trend})
