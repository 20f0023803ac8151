"""Territory proposals and lead matching on rows worked out by hand, and the proposal's laws on whole extracts."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescope.plans.lead_matching import company_key, existing_account_matches, postal_key
from salescope.plans.territory_design import territory_design, territory_sizes
from salescope.sources import Tables
from tests.crm_rows import crm_table


def test_codes_are_cut_into_even_neighbouring_territories(spark):
    place = lambda code, region, n: [dict(billingpostalcode=code, region=region)] * n
    accounts = crm_table(spark, "account", *place("b1b 1b1", "East", 2), *place("A1A1A1", "East", 3), *place("A1a-2A2", None, 1), *place("A1A 3A3", "West", 2),
                         *place("C1C 1C1", None, 1), *place("m5v", "East", 9), *place(None, "East", 9), *place("D1D 1D1", "West", 2), *place("D1D 1D1", "East", 2))
    found = sorted(map(tuple, territory_design(accounts, target=4).collect()), key=str)
    # East: ten... A1A (3 + 1 + 2), B1B (2) and, by a tie, D1D (4): 12 accounts in 3 territories; C1C has no region
    assert found == sorted([("East", "A1A", "A1A1A1", 3, 1), ("East", "A1A", "A1A2A2", 1, 1), ("East", "A1A", "A1A3A3", 2, 2), ("East", "B1B", "B1B1B1", 2, 2),
                            ("East", "D1D", "D1D1D1", 4, 3), (None, "C1C", "C1C1C1", 1, 1)], key=str)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_territories_are_gapless_and_even(spark, folder, request):
    design = territory_design(Tables(spark, request.getfixturevalue(folder)).account)
    rows = design.collect()
    assert len({r.postal_code for r in rows}) == len(rows)
    regions = collections.defaultdict(list)
    for r in rows:
        regions[r.region].append(r)
    for own in regions.values():
        own.sort(key=lambda r: r.postal_code)
        total, before = sum(r.accounts for r in own), 0
        for r in own:
            assert r.territory == 1 + before * -(-total // 100) // total
            before += r.accounts
    for r in territory_sizes(design).collect():
        assert r.accounts <= 100 + max(x.accounts for x in rows if (x.region, x.territory) == (r.region, r.territory))


def test_company_and_postal_keys(spark):
    names = {" ACME  Tools\tInc. ": "acme tools", "Acme Tools Co Ltd": "acme tools co", "Group": "group", "Société LTÉE": "société", "Incline": "incline",
             " ": None, "": None, None: None, "A inc..": "a inc.."}
    codes = {"k1a-0b1": "K1A0B1", " K1A 0B1 ": "K1A0B1", "K1A": None, "K1A 0B12": None, None: None}
    found = spark.createDataFrame([(n,) for n in names], "x string").select("x", company_key("x").alias("key")).collect()
    assert {r.x: r.key for r in found} == names
    found = spark.createDataFrame([(c,) for c in codes], "x string").select("x", postal_key("x").alias("key")).collect()
    assert {r.x: r.key for r in found} == codes


def test_leads_find_the_best_account(spark):
    account = lambda name, customer, day, company="Acme Inc", code="K1A 0B1": dict(
        id=name, is_customer=customer, createddate=day and dt.datetime(2025, 1, day), name=company, billingpostalcode=code)
    accounts = crm_table(spark, "account", account("a4", None, 9), account("a1", False, 9), account("a3", True, 2), account("a2", True, 2), account("a5", True, 1),
                         account("b1", True, 1, code="K1A"), account("c1", None, None, "Zed"))
    lead = lambda name, company, code="k1a0b1", converted=False: dict(id=name, company=company, postalcode=code, isconverted=converted)
    leads = crm_table(spark, "crm_lead", lead("l1", "ACME"), lead("l1", "ACME"), lead("l2", "acme  ltd."), lead("l3", "Acme", converted=True),
                      lead("l4", "Acme", "K1A"), lead("l5", "Acmé"), lead("l6", "zed co"), lead("l7", None))
    assert sorted(map(tuple, existing_account_matches(leads, accounts).collect())) == [("l1", 5, "a2", True), ("l2", 5, "a2", True), ("l6", 1, "c1", None)]
    shouted = leads.withColumn("company", F.upper(F.concat(F.lit("  "), "company")))
    assert existing_account_matches(shouted, accounts).count() == 3
