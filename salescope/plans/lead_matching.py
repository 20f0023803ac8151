"""Find open leads that are already known companies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import col_
from salescope.sources import Tables

#: Words at the end of a company's name that tell only its legal form.
LEGAL_FORMS = ("inc", "ltd", "ltée", "corp", "llp", "co", "group")


def company_key(name) -> Column:
    """A company's name without case, extra white space and one closing legal form; null if nothing is left.

    White space is that of Unicode, as names pasted from web pages hold no-break spaces. Accents
    count, and a name that is a legal form and nothing else stays."""
    words = F.trim(F.regexp_replace(F.lower(col_(name)), r"(?U)\s+", " "))
    return F.nullif(F.regexp_replace(words, rf" ({'|'.join(LEGAL_FORMS)})\.?\z", ""), F.lit(""))


def postal_key(code) -> Column:
    """The six letters and digits of a postal code in upper case; null unless there are six."""
    key = F.regexp_replace(F.upper(col_(code)), "[^A-Z0-9]", "")
    return F.when(F.length(key) == 6, key)


def existing_account_matches(lead: DataFrame, account: DataFrame) -> DataFrame:
    """Open leads whose company and postal code are those of an account.

    Per lead: how many accounts match, and the best one: a customer first, then the newest, then the
    smallest id. Accounts are reduced to one row for each company and code before leads meet them, so
    a name that thousands of accounts share multiplies nothing."""
    keys = ["company", "code"]
    newest_first = F.timestamp_diff("MICROSECOND", F.col("createddate"), F.lit("1970-01-01").cast("timestamp_ntz"))
    best = F.min(F.struct(~F.coalesce("is_customer", F.lit(False)), F.coalesce(newest_first, F.lit(2**63 - 1)), "id", "is_customer"))
    known = (account.select(company_key("name").alias("company"), postal_key("billingpostalcode").alias("code"), "id", "createddate", "is_customer")
             .where("company IS NOT NULL AND code IS NOT NULL").groupBy(*keys)
             .agg(F.count_distinct("id").alias("accounts"), best.alias("best")))
    leads = (lead.where("NOT isconverted").select(F.col("id").alias("lead_id"), company_key("company").alias("company"), postal_key("postalcode").alias("code"))
             .where("company IS NOT NULL AND code IS NOT NULL").distinct())
    return leads.join(known, keys).select("lead_id", "accounts", F.col("best.id").alias("account_id"), F.col("best.is_customer").alias("is_customer"))


def lead_existing_account_match_job(spark: SparkSession, path: str) -> DataFrame:
    t = Tables(spark, path)
    return existing_account_matches(t.crm_lead, t.account)
