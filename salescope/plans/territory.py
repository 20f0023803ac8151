"""Territory design: who owns which postal code, and how accounts spread over territories.

Territory codes are matched in their normalised form (first three || last three
characters, upper-cased). When a code was assigned several times, its current owner is
the assignment with the latest date (ties: greatest assignment id).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.functions import fsa, normalize_postal, zero_money
from salescope.operators.relational import count_where, latest_per_key
from salescope.operators.stats import approx_quantiles, exact_column_quantiles
from salescope.plans import crm
from salescope.sources import Tables

# Sales verticals by NAICS prefix; the longest matching prefix wins.
NAICS_VERTICALS = {
    "23": "Construction",
    "31": "Manufacturing",
    "44": "Retail",
    "48": "Transportation",
    "52": "Finance",
    "54": "Professional Services",
    "5415": "IT Services",
    "62": "Health Care",
    "72": "Hospitality",
    "722": "Restaurants",
}
QUARTILES = (0.25, 0.5, 0.75)
CLOSED_STAGES = ("Closed Won", "Closed Lost", "On Hold")


def _sum_money(c: str, cond=None) -> F.Column:
    v = F.col(c) if cond is None else F.when(cond, F.col(c))
    return F.coalesce(F.sum(v), zero_money()).cast("decimal(28,2)")


def current_owners(assignment: DataFrame) -> DataFrame:
    """Per normalised code: the current assignment, how many assignments and distinct owners."""
    a = assignment.withColumn("postal_code", normalize_postal("postal_code__c"))
    stats = a.groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("assignments"),
        F.count_distinct("assigned_to__c").alias("owners"))
    latest = latest_per_key(a, ["postal_code"], [F.col("assigned_date__c").desc(), F.col("id").desc()])
    return latest.select("postal_code", "assigned_to__c", "assigned_date__c").join(
        stats, "postal_code")


def fsa_account_rollup(account: DataFrame) -> DataFrame:
    """Accounts, customers and revenue per three-character postal prefix."""
    return account.groupBy(fsa("billingpostalcode").alias("fsa")).agg(
        F.count(F.lit(1)).alias("accounts"),
        count_where(F.col("is_customer"), "customers"),
        _sum_money("annualrevenue").alias("total_revenue"),
        F.count("annualrevenue").alias("revenue_accounts"))


def _band(cuts: Sequence[float | None]) -> F.Column:
    r = F.col("annualrevenue").cast("double")
    if any(c is None for c in cuts):
        return F.lit(None).cast("int")
    c1, c2, c3 = (F.lit(float(c)) for c in cuts)
    return (F.when(r.isNull(), F.lit(None).cast("int"))
            .when(r <= c1, 1).when(r <= c2, 2).when(r <= c3, 3).otherwise(4))


def revenue_bands(account: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Revenue quartile band (1..4) of each account; NULL revenue gives NULL.

    The three cut points are computed without gathering revenues in one place (exact:
    running totals of value counts; approximate: one sketch) and applied as constants, so
    the account side is never shuffled or joined."""
    values = account.select(F.col("annualrevenue").cast("double").alias("v"))
    if exact:
        q = exact_column_quantiles(values, ["v"], QUARTILES)["v"]
    else:
        q = approx_quantiles(values, "v", QUARTILES, accuracy).first()["q"] or [None, None, None]
    return account.select("id", "annualrevenue", _band(q).alias("band"))


def industry_vertical(account: DataFrame, mapping: Mapping[str, str] = NAICS_VERTICALS) -> DataFrame:
    """Vertical of each account's NAICS code by longest matching prefix; 'Other' otherwise.

    The mapping is a small fixed table, so each account tests every prefix in one
    expression (longest first) instead of exploding and joining."""
    ordered = sorted(mapping.items(), key=lambda kv: (-len(kv[0]), kv[0]))
    naics = F.col("naics")
    prefix = None
    for p, _ in ordered:
        prefix = F.when(naics.startswith(p), F.lit(p)) if prefix is None else prefix.when(
            naics.startswith(p), F.lit(p))
    vertical = None
    for p, v in ordered:
        vertical = F.when(F.col("matched_prefix") == p, F.lit(v)) if vertical is None else \
            vertical.when(F.col("matched_prefix") == p, F.lit(v))
    return account.select("id", "naics", prefix.alias("matched_prefix")).select(
        "id", "naics", vertical.otherwise(F.lit("Other")).alias("vertical"), "matched_prefix")


def lifecycle_stage(account: DataFrame, opportunity: DataFrame) -> DataFrame:
    """Lifecycle stage by ordered rules: Customer; Engaged Prospect (an open deal); Lapsed
    Prospect (a lost deal); Prospect."""
    per_account = opportunity.groupBy("accountid").agg(
        count_where(~F.col("stagename").isin(list(CLOSED_STAGES)), "open_opps"),
        count_where(F.col("stagename") == "Closed Lost", "_lost"))
    a = account.select("id", "is_customer").join(
        per_account, account["id"] == per_account["accountid"], "left")
    open_opps = F.coalesce("open_opps", F.lit(0)).cast("bigint")
    stage = (F.when(F.col("is_customer") == F.lit(True), "Customer")
             .when(open_opps > 0, "Engaged Prospect")
             .when(F.coalesce("_lost", F.lit(0)) > 0, "Lapsed Prospect")
             .otherwise("Prospect"))
    return a.select("id", stage.alias("stage"), open_opps.alias("open_opps"))


def territory_assignment_by_account(account: DataFrame, assignment: DataFrame) -> DataFrame:
    """One territory per account: the current owner of its code, else its region default."""
    owners = current_owners(assignment).select(
        F.col("postal_code").alias("_code"), F.col("assigned_to__c").alias("_owner"))
    a = account.select("id", "region", normalize_postal("billingpostalcode").alias("postal_code"))
    j = a.join(owners, a["postal_code"] == owners["_code"], "left")
    rule = (F.when(F.col("_owner").isNotNull(), "postal")
            .when(F.col("region").isNotNull(), "region").otherwise("none"))
    territory = (F.when(F.col("_owner").isNotNull(), F.col("_owner"))
                 .when(F.col("region").isNotNull(), F.concat(F.lit("region:"), F.col("region"))))
    return j.select("id", "postal_code", rule.alias("rule"), territory.alias("territory"))


def territory_overlap(assignment: DataFrame,
                      placeholder: str = crm.UNASSIGNED_LOGIN) -> DataFrame:
    """Codes assigned to two or more distinct logins."""
    a = assignment.withColumn("postal_code", normalize_postal("postal_code__c"))
    return a.groupBy("postal_code").agg(
        F.count_distinct("assigned_to__c").alias("owners"),
        F.count(F.lit(1)).alias("assignments"),
        F.max((F.col("assigned_to__c") == placeholder).cast("int")).cast("boolean")
        .alias("placeholder_involved"),
    ).filter(F.col("owners") >= 2)


def territory_balance(assignment: DataFrame, account: DataFrame) -> DataFrame:
    """Codes, accounts, customers and revenue per current owner, with each owner's share of
    the revenue (accounts in unowned codes are left out)."""
    owners = current_owners(assignment).select("postal_code", F.col("assigned_to__c").alias("owner_id"))
    codes = owners.groupBy("owner_id").agg(F.count(F.lit(1)).alias("codes"))
    a = account.select(normalize_postal("billingpostalcode").alias("postal_code"), "is_customer",
                       "annualrevenue")
    acc = a.join(owners, "postal_code").groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("accounts"), count_where(F.col("is_customer"), "customers"),
        _sum_money("annualrevenue").alias("total_revenue"))
    j = codes.join(acc, "owner_id", "left").select(
        "owner_id", "codes", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("total_revenue", zero_money()).cast("decimal(28,2)").alias("total_revenue"))
    total = F.sum("total_revenue").over(Window.partitionBy())  # one row per owner by now
    return j.select("owner_id", "codes", "accounts", "customers", "total_revenue",
                    F.when(total != 0, F.col("total_revenue").cast("double") / total.cast("double")).alias("revenue_share"))


def ownership_scenarios(assignment: DataFrame) -> dict[str, DataFrame]:
    """Two assignment tables from the assignment history: each code's original owner
    (earliest assignment, ties to the smallest id) and its current owner (latest, ties to
    the greatest id). Columns: postal_code, owner_id."""
    a = assignment.withColumn("postal_code", normalize_postal("postal_code__c"))
    first = latest_per_key(a, ["postal_code"], [F.col("assigned_date__c").asc(), F.col("id").asc()])
    last = latest_per_key(a, ["postal_code"], [F.col("assigned_date__c").desc(), F.col("id").desc()])
    pick = [F.col("postal_code"), F.col("assigned_to__c").alias("owner_id")]
    return {"original": first.select(*pick), "current": last.select(*pick)}


def scenario_balance(account: DataFrame, scenarios: Mapping[str, DataFrame]) -> DataFrame:
    """Territory size per owner under each candidate assignment table (postal_code,
    owner_id): codes, accounts, customers, revenue, the owner's revenue share within the
    scenario, and the spread (population deviation) of accounts per owner in the scenario.

    All scenarios are stacked with a scenario tag and joined to the accounts once, so
    comparing many redesigns costs one pass over the accounts."""
    tagged = None
    for name, owners in scenarios.items():
        part = owners.select(F.lit(name).alias("scenario"), "postal_code", "owner_id")
        tagged = part if tagged is None else tagged.unionByName(part)
    codes = tagged.groupBy("scenario", "owner_id").agg(F.count(F.lit(1)).alias("codes"))
    a = account.select(normalize_postal("billingpostalcode").alias("postal_code"), "is_customer",
                       "annualrevenue")
    acc = a.join(tagged, "postal_code").groupBy("scenario", "owner_id").agg(
        F.count(F.lit(1)).alias("accounts"), count_where(F.col("is_customer"), "customers"),
        _sum_money("annualrevenue").alias("total_revenue"))
    j = codes.join(acc, ["scenario", "owner_id"], "left").select(
        "scenario", "owner_id", "codes",
        F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("total_revenue", zero_money()).cast("decimal(28,2)").alias("total_revenue"))
    per_scenario = Window.partitionBy("scenario")
    total = F.sum("total_revenue").over(per_scenario)
    return j.select(
        "scenario", "owner_id", "codes", "accounts", "customers", "total_revenue",
        F.when(total != 0, F.col("total_revenue").cast("double") / total.cast("double")).alias("revenue_share"),
        F.stddev_pop("accounts").over(per_scenario).alias("accounts_spread"))


def territory_whitespace(assignment: DataFrame, account: DataFrame) -> DataFrame:
    """Normalised account codes that match no territory assignment, with their accounts."""
    assigned = assignment.select(normalize_postal("postal_code__c").alias("postal_code"))
    a = account.select(normalize_postal("billingpostalcode").alias("postal_code"), "is_customer",
                       "annualrevenue").filter(F.col("postal_code").isNotNull())
    free = a.join(assigned, "postal_code", "left_anti")
    return free.groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("accounts"), count_where(F.col("is_customer"), "customers"),
        _sum_money("annualrevenue").alias("total_revenue"),
    ).select("postal_code", F.left("postal_code", F.lit(3)).alias("fsa"), "accounts", "customers",
             "total_revenue")


def market_penetration(account: DataFrame) -> DataFrame:
    """Accounts, customers, customer share and revenue per sales region."""
    return account.groupBy("region").agg(
        F.count(F.lit(1)).alias("accounts"), count_where(F.col("is_customer"), "customers"),
        _sum_money("annualrevenue").alias("market_revenue"),
        _sum_money("annualrevenue", F.col("is_customer") == F.lit(True)).alias("customer_revenue"),
    ).select("region", "accounts", "customers",
             (F.col("customers") / F.col("accounts")).alias("penetration"),
             "market_revenue", "customer_revenue")


# Jobs over an extract folder -------------------------------------------------------------

def territory_current_owner_job(spark: SparkSession, path: str) -> DataFrame:
    return current_owners(Tables(spark, path).territory_assignment).select(
        "postal_code", "assigned_to__c", "assigned_date__c", "assignments", "owners")


def fsa_account_rollup_job(spark: SparkSession, path: str) -> DataFrame:
    return fsa_account_rollup(Tables(spark, path).account)


def account_revenue_bands_job(spark: SparkSession, path: str) -> DataFrame:
    return revenue_bands(Tables(spark, path).account, exact=True)


def account_revenue_bands_approx_job(spark: SparkSession, path: str) -> DataFrame:
    return revenue_bands(Tables(spark, path).account, exact=False)


def account_industry_vertical_job(spark: SparkSession, path: str) -> DataFrame:
    return industry_vertical(Tables(spark, path).account)


def account_lifecycle_stage_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return lifecycle_stage(t.account, t.opportunity)


def account_territory_assignment_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return territory_assignment_by_account(t.account, t.territory_assignment)


def territory_overlap_job(spark: SparkSession, path: str) -> DataFrame:
    return territory_overlap(Tables(spark, path).territory_assignment)


def territory_balance_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return territory_balance(t.territory_assignment, t.account)


def territory_scenario_balance_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return scenario_balance(t.account, ownership_scenarios(t.territory_assignment))


def territory_whitespace_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return territory_whitespace(t.territory_assignment, t.account)


def market_penetration_job(spark: SparkSession, path: str) -> DataFrame:
    return market_penetration(Tables(spark, path).account)


# Reference SQL (DuckDB) -------------------------------------------------------------------

_NORM_ASSIGN = """a AS (SELECT *, upper(left(postal_code__c, 3) || right(postal_code__c, 3)) AS postal_code
  FROM territory_assignment)"""
_CURRENT = """cur AS (
  SELECT postal_code, assigned_to__c, assigned_date__c FROM (
    SELECT *, row_number() OVER (PARTITION BY postal_code ORDER BY assigned_date__c DESC, id DESC) AS rn
    FROM a) x WHERE rn = 1)"""

TERRITORY_CURRENT_OWNER_SQL = "WITH " + _NORM_ASSIGN + ", " + _CURRENT + """
SELECT c.postal_code, c.assigned_to__c, c.assigned_date__c, s.assignments, s.owners
FROM cur c JOIN (SELECT postal_code, count(*) AS assignments, count(DISTINCT assigned_to__c) AS owners
                 FROM a GROUP BY 1) s ON s.postal_code IS NOT DISTINCT FROM c.postal_code
"""

FSA_ACCOUNT_ROLLUP_SQL = """
SELECT CASE WHEN trim(billingpostalcode) = '' THEN NULL ELSE upper(left(trim(billingpostalcode), 3)) END AS fsa,
       count(*) AS accounts, count(CASE WHEN is_customer THEN 1 END) AS customers,
       CAST(coalesce(sum(annualrevenue), 0) AS DECIMAL(28,2)) AS total_revenue,
       count(annualrevenue) AS revenue_accounts
FROM account GROUP BY 1
"""

ACCOUNT_REVENUE_BANDS_SQL = """
WITH c AS (SELECT quantile_cont(CAST(annualrevenue AS DOUBLE), 0.25) AS c1,
                  quantile_cont(CAST(annualrevenue AS DOUBLE), 0.5) AS c2,
                  quantile_cont(CAST(annualrevenue AS DOUBLE), 0.75) AS c3 FROM account)
SELECT id, annualrevenue,
       CAST(CASE WHEN annualrevenue IS NULL THEN NULL
                 WHEN CAST(annualrevenue AS DOUBLE) <= c1 THEN 1
                 WHEN CAST(annualrevenue AS DOUBLE) <= c2 THEN 2
                 WHEN CAST(annualrevenue AS DOUBLE) <= c3 THEN 3 ELSE 4 END AS INTEGER) AS band
FROM account, c
"""

ACCOUNT_INDUSTRY_VERTICAL_SQL = """
WITH m(prefix, vertical) AS (VALUES ('23', 'Construction'), ('31', 'Manufacturing'), ('44', 'Retail'),
  ('48', 'Transportation'), ('52', 'Finance'), ('54', 'Professional Services'), ('5415', 'IT Services'),
  ('62', 'Health Care'), ('72', 'Hospitality'), ('722', 'Restaurants')),
best AS (
  SELECT a.id, m.prefix, m.vertical,
         row_number() OVER (PARTITION BY a.id ORDER BY length(m.prefix) DESC) AS rn
  FROM account a JOIN m ON starts_with(a.naics, m.prefix))
SELECT a.id, a.naics, coalesce(b.vertical, 'Other') AS vertical, b.prefix AS matched_prefix
FROM account a LEFT JOIN best b ON b.id = a.id AND b.rn = 1
"""

ACCOUNT_LIFECYCLE_STAGE_SQL = """
WITH o AS (SELECT accountid,
                  count(CASE WHEN stagename NOT IN ('Closed Won', 'Closed Lost', 'On Hold') THEN 1 END) AS open_opps,
                  count(CASE WHEN stagename = 'Closed Lost' THEN 1 END) AS lost
           FROM opportunity GROUP BY 1)
SELECT a.id,
       CASE WHEN a.is_customer THEN 'Customer'
            WHEN coalesce(o.open_opps, 0) > 0 THEN 'Engaged Prospect'
            WHEN coalesce(o.lost, 0) > 0 THEN 'Lapsed Prospect' ELSE 'Prospect' END AS stage,
       CAST(coalesce(o.open_opps, 0) AS BIGINT) AS open_opps
FROM account a LEFT JOIN o ON o.accountid = a.id
"""

ACCOUNT_TERRITORY_ASSIGNMENT_SQL = "WITH " + _NORM_ASSIGN + ", " + _CURRENT + """
SELECT x.id, x.postal_code,
       CASE WHEN c.assigned_to__c IS NOT NULL THEN 'postal' WHEN x.region IS NOT NULL THEN 'region'
            ELSE 'none' END AS rule,
       CASE WHEN c.assigned_to__c IS NOT NULL THEN c.assigned_to__c
            WHEN x.region IS NOT NULL THEN 'region:' || x.region END AS territory
FROM (SELECT id, region, upper(left(billingpostalcode, 3) || right(billingpostalcode, 3)) AS postal_code
      FROM account) x
LEFT JOIN cur c ON c.postal_code = x.postal_code
"""

TERRITORY_OVERLAP_SQL = "WITH " + _NORM_ASSIGN + """
SELECT postal_code, count(DISTINCT assigned_to__c) AS owners, count(*) AS assignments,
       bool_or(assigned_to__c = '005000000000000vEA') AS placeholder_involved
FROM a GROUP BY 1 HAVING count(DISTINCT assigned_to__c) >= 2
"""

TERRITORY_BALANCE_SQL = "WITH " + _NORM_ASSIGN + ", " + _CURRENT + """,
codes AS (SELECT assigned_to__c AS owner_id, count(*) AS codes FROM cur GROUP BY 1),
acc AS (
  SELECT c.assigned_to__c AS owner_id, count(*) AS accounts, count(CASE WHEN x.is_customer THEN 1 END) AS customers,
         coalesce(sum(x.annualrevenue), 0) AS total_revenue
  FROM (SELECT *, upper(left(billingpostalcode, 3) || right(billingpostalcode, 3)) AS postal_code FROM account) x
  JOIN cur c ON c.postal_code = x.postal_code GROUP BY 1),
j AS (SELECT k.owner_id, k.codes, CAST(coalesce(a.accounts, 0) AS BIGINT) AS accounts,
             CAST(coalesce(a.customers, 0) AS BIGINT) AS customers,
             CAST(coalesce(a.total_revenue, 0) AS DECIMAL(28,2)) AS total_revenue
      FROM codes k LEFT JOIN acc a ON a.owner_id = k.owner_id)
SELECT *, CASE WHEN sum(total_revenue) OVER () <> 0
               THEN CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER () AS DOUBLE) END AS revenue_share
FROM j
"""

TERRITORY_WHITESPACE_SQL = """
WITH x AS (SELECT *, upper(left(billingpostalcode, 3) || right(billingpostalcode, 3)) AS postal_code FROM account),
t AS (SELECT DISTINCT upper(left(postal_code__c, 3) || right(postal_code__c, 3)) AS postal_code
      FROM territory_assignment WHERE postal_code__c IS NOT NULL)
SELECT postal_code, left(postal_code, 3) AS fsa, count(*) AS accounts,
       count(CASE WHEN is_customer THEN 1 END) AS customers,
       CAST(coalesce(sum(annualrevenue), 0) AS DECIMAL(28,2)) AS total_revenue
FROM x WHERE postal_code IS NOT NULL AND postal_code NOT IN (SELECT postal_code FROM t)
GROUP BY 1
"""

TERRITORY_MARKET_PENETRATION_SQL = """
SELECT region, count(*) AS accounts, count(CASE WHEN is_customer THEN 1 END) AS customers,
       count(CASE WHEN is_customer THEN 1 END) / count(*) AS penetration,
       CAST(coalesce(sum(annualrevenue), 0) AS DECIMAL(28,2)) AS market_revenue,
       CAST(coalesce(sum(CASE WHEN is_customer THEN annualrevenue END), 0) AS DECIMAL(28,2)) AS customer_revenue
FROM account GROUP BY 1
"""

TERRITORY_SCENARIO_BALANCE_SQL = "WITH " + _NORM_ASSIGN + """,
ranked AS (SELECT *, row_number() OVER (PARTITION BY postal_code ORDER BY assigned_date__c, id) AS r_first,
                  row_number() OVER (PARTITION BY postal_code ORDER BY assigned_date__c DESC, id DESC) AS r_last
           FROM a),
tagged AS (SELECT 'original' AS scenario, postal_code, assigned_to__c AS owner_id FROM ranked WHERE r_first = 1
           UNION ALL
           SELECT 'current', postal_code, assigned_to__c FROM ranked WHERE r_last = 1),
codes AS (SELECT scenario, owner_id, count(*) AS codes FROM tagged GROUP BY 1, 2),
acc AS (SELECT t.scenario, t.owner_id, count(*) AS accounts, count(CASE WHEN x.is_customer THEN 1 END) AS customers,
               coalesce(sum(x.annualrevenue), 0) AS total_revenue
        FROM (SELECT *, upper(left(billingpostalcode, 3) || right(billingpostalcode, 3)) AS postal_code FROM account) x
        JOIN tagged t ON t.postal_code = x.postal_code GROUP BY 1, 2),
j AS (SELECT k.scenario, k.owner_id, k.codes, CAST(coalesce(c.accounts, 0) AS BIGINT) AS accounts,
             CAST(coalesce(c.customers, 0) AS BIGINT) AS customers,
             CAST(coalesce(c.total_revenue, 0) AS DECIMAL(28,2)) AS total_revenue
      FROM codes k LEFT JOIN acc c ON c.scenario = k.scenario AND c.owner_id = k.owner_id)
SELECT *, CASE WHEN sum(total_revenue) OVER (PARTITION BY scenario) <> 0
               THEN CAST(total_revenue AS DOUBLE) / CAST(sum(total_revenue) OVER (PARTITION BY scenario) AS DOUBLE)
          END AS revenue_share,
       stddev_pop(accounts) OVER (PARTITION BY scenario) AS accounts_spread
FROM j
"""
