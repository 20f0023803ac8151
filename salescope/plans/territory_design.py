"""Propose new sales territories: neighbouring postal codes with about equal numbers of accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions import is_valid_postal, normalize_postal
from salescope.operators.relational import latest_per_key, running_total
from salescope.sources import Tables

TARGET_ACCOUNTS = 100


def region_of_area(accounts: DataFrame) -> DataFrame:
    """The commonest known region of each ``fsa``, the first by name among equals; null without any."""
    counted = accounts.groupBy("fsa", "region").count()
    return latest_per_key(counted, ["fsa"], [F.col("region").isNull(), F.desc("count"), F.col("region")]).select("fsa", "region")


def territory_design(account: DataFrame, target: int = TARGET_ACCOUNTS) -> DataFrame:
    """Every postal code with accounts, and the number of its territory within the region.

    A region with N accounts gets N / ``target`` territories, rounded up. Its codes stand in a row by
    name, which keeps neighbours together, and the row is cut where the accounts so far pass the next
    even share. Codes stay whole, so a territory exceeds the target by less than its largest code.

    Accounts without a valid Canadian postal code are left out. Codes are counted before they are
    ordered, and the running count is summed in pieces, so a region may hold most of the accounts.
    """
    code = normalize_postal("billingpostalcode")
    valid = account.select("region", code.alias("postal_code")).where(is_valid_postal("postal_code")).withColumn("fsa", F.left("postal_code", F.lit(3)))
    codes = (valid.groupBy("fsa", "postal_code").agg(F.count("*").alias("accounts")).join(region_of_area(valid), "fsa")
             .withColumn("_group", F.coalesce(F.concat(F.lit("="), "region"), F.lit(""))))
    placed = running_total(codes, ["_group"], "postal_code", F.col("accounts"), "_upto")
    sizes = codes.groupBy("_group").agg(F.sum("accounts").alias("_size"))
    return placed.join(sizes, "_group").select(
        "region", "fsa", "postal_code", "accounts",
        F.expr(f"1 + (_upto - accounts) * ((_size + {target - 1}) DIV {target}) DIV _size").alias("territory"))


def territory_sizes(design: DataFrame) -> DataFrame:
    """Accounts, codes and first and last code of each proposed territory, to review a design."""
    return design.groupBy("region", "territory").agg(
        F.sum("accounts").alias("accounts"), F.count("*").alias("codes"), F.min("postal_code").alias("first_code"), F.max("postal_code").alias("last_code"))


def territory_design_job(spark: SparkSession, path: str) -> DataFrame:
    return territory_design(Tables(spark, path).account)
