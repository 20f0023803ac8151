"""Credit, history and forecast of recurring revenue on deals worked out by hand, and their laws on whole extracts."""

import collections
import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salescope.functions import opportunity_mrr
from salescope.plans import revenue
from salescope.sources import Tables
from tests.crm_rows import crm_table


def at(text):
    return dt.datetime.fromisoformat(text)


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_credit_is_split_over_the_campaigns_of_a_deals_contacts(spark):
    deal = dict(stagename="Closed Won", createddate=at("2025-03-10 15:00"), campaignid="own")
    opps = crm_table(spark, "opportunity",
                     dict(deal, id="d1", ebu_revenue__c=D(90), mrr_wireless_expected__c=D(9), contact_role_ids=["p1", "p2", "p1", None]),
                     dict(deal, id="d2", ebu_revenue__c=D(10), contact_role_ids=["p1"]),
                     dict(deal, id="d3", ebu_revenue__c=D(5), contact_role_ids=["p4"]),
                     dict(deal, id="d4", contact_role_ids=[]), dict(deal, id="d5", ebu_revenue__c=D(1)),
                     dict(deal, id="d6", stagename="Commit", ebu_revenue__c=D(1000), contact_role_ids=["p1"]))
    member = lambda who, campaign, day, deleted=False: dict(contactid=who, campaignid=campaign, isdeleted=deleted, member_first_associated_date__c=dt.date.fromisoformat(day))
    members = crm_table(spark, "campaign_member",
                        member("p1", "c1", "2025-03-10"), member("p1", "c1", "2025-03-10"), member("p2", "c1", "2025-01-01"),  # one link
                        member("p2", "c2", "2025-02-01"), member("p2", "c3", "2025-02-01"),
                        member("p1", "c4", "2025-03-11"), member("p1", "c5", "2025-01-01", True), member("p1", "c6", "2025-01-01", None),
                        member(None, "c7", "2025-01-01"))
    # d1 belongs to c1, c2 and c3; d2 to c1 alone; d3, d4 and d5 to none
    assert rows(revenue.campaign_influence_revenue(opps, members)) == sorted([
        ("c1", 2, D("109.00"), 43.0), ("c2", 1, D("99.00"), 33.0), ("c3", 1, D("99.00"), 33.0), (None, 3, D("6.00"), 6.0)], key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_laws_on_whole_extracts(spark, folder, request):
    t = Tables(spark, request.getfixturevalue(folder))
    won = t.opportunity.where("stagename = 'Closed Won'").agg(F.sum(opportunity_mrr())).first()[0]
    credited = revenue.campaign_influence_revenue(t.opportunity, t.campaign_member).agg(F.sum("credited_mrr"), F.count("campaignid")).first()
    assert credited[0] == pytest.approx(float(won)) and credited[1] > 3
    history = revenue.stage_month_end_history(t.opportunity, t.opportunity_field_history).collect()
    created = [r.createddate for r in t.opportunity.select("createddate").collect()]
    deals = collections.Counter()
    for r in history:
        deals[r.month_end] += r.deals
        assert 0 <= r.entered <= r.deals
    assert len(deals) == 12
    for day, n in deals.items():
        assert n == sum(c < dt.datetime.combine(day + dt.timedelta(days=1), dt.time()) for c in created)
    forecast = revenue.won_revenue_forecast(t.opportunity, t.opportunity_field_history).agg(F.sum("won_mrr"), F.sum("open_deals")).first()
    assert tuple(forecast) == (won, t.opportunity.where("stagename IS NULL OR stagename NOT LIKE 'Closed%'").count())


def change(deal, k, when, old, new, field="StageName"):
    return dict(id=f"h{k}", opportunityid=deal, field=field, oldvalue=old, newvalue=new, createddate=at(when))


def test_stages_at_month_ends(spark):
    deal = lambda name, created, now, value: dict(id=name, createddate=at(created), stagename=now, ebu_revenue__c=D(value))
    opps = crm_table(spark, "opportunity", deal("a", "2024-12-05 10:00", "Commit", 1), deal("b", "2025-01-31 23:59:59", "Suspect", 2),
                     deal("c", "2025-02-01 00:00", None, 4), deal("d", "2024-11-01 08:00", "On Hold", 8))
    history = crm_table(spark, "opportunity_field_history",
                        change("a", 2, "2025-01-31 23:59:59", "Identify", "Qualify"), change("a", 1, "2025-01-10 00:00", "Suspect", "Identify"),
                        change("a", 1, "2025-01-10 00:00", "Suspect", "Identify"), change("a", 3, "2025-02-10 00:00", "1", "2", "Amount"),
                        # midnight belongs to the next month; of two changes at once the greater id is the later
                        change("d", 5, "2025-02-01 00:00", "Commit", "Propose"), change("d", 6, "2025-02-01 00:00", "Propose", "On Hold"))
    found = revenue.stage_month_end_history(opps, history, dt.date(2025, 1, 31), dt.date(2025, 2, 28))
    january, february = dt.date(2025, 1, 31), dt.date(2025, 2, 28)
    assert rows(found) == sorted([
        (january, "Qualify", 1, D("1.00"), 1), (january, "Suspect", 1, D("2.00"), 1), (january, "Commit", 1, D("8.00"), 0),
        (february, "Qualify", 1, D("1.00"), 0), (february, "Suspect", 1, D("2.00"), 0), (february, None, 1, D("4.00"), 1),
        (february, "On Hold", 1, D("8.00"), 1)], key=str)


def test_forecast_weighs_open_deals(spark):
    deal = lambda name, stage, value, close="2025-05-01", boss="Ada": dict(
        id=name, stagename=stage, ebu_revenue__c=None if value is None else D(value), closedate=close and dt.date.fromisoformat(close), owner_director__c=boss)
    opps = crm_table(spark, "opportunity", deal("w1", "Closed Won", 100), deal("w2", "Closed Won", None, "2025-08-01"), deal("l1", "Closed Lost", 70),
                     deal("l2", "Closed Lost", 70), deal("o1", "Commit", 30), deal("o2", "Qualify", 10), deal("o3", None, 5, None, None))
    history = crm_table(spark, "opportunity_field_history",
                        change("w1", 1, "2025-01-01", "Qualify", "Commit"), change("w1", 1, "2025-01-01", "Qualify", "Commit"),
                        change("w1", 2, "2025-01-02", "Commit", "Closed Won"), change("w2", 3, "2025-01-01", "Suspect", "Commit"),
                        change("l1", 4, "2025-01-01", "Commit", "Closed Lost"), change("o1", 5, "2025-01-01", "Qualify", "Commit"),
                        change("l2", 6, "2025-01-01", "Commit", "Qualify", "Amount"))
    # Commit: two of three closed deals were won; Qualify: the only one was
    assert rows(revenue.won_revenue_forecast(opps, history)) == sorted([
        ("2025-Q2", "Ada", D("100.00"), 2, D("40.00"), pytest.approx(30.0), pytest.approx(130.0)),
        ("2025-Q3", "Ada", D("0.00"), 0, D("0.00"), 0.0, 0.0), (None, None, D("0.00"), 1, D("5.00"), 0.0, 0.0)], key=lambda r: str(r[:2]))
