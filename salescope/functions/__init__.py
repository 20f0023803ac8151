"""Column expressions shared by the reports. All are built-in Spark expressions (JVM-side, codegen)."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MRR_COLUMNS = (
    "mrr_iot_applications_expected__c",
    "mrr_data_centre_cloud_expected__c",
    "mrr_wireless_expected__c",
    "mrr_wireline_fixed_access_expected__c",
    "mrr_security_expected__c",
)



def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_postal(c) -> Column:
    """Territory-matching form of a postal code: upper(first three || last three characters).

    No trimming or validation: 'm5v 2t6' -> 'M5V2T6', 'm5v' -> 'M5VM5V', NULL stays NULL.
    """
    c = col_(c)
    return F.upper(F.concat(F.left(c, F.lit(3)), F.right(c, F.lit(3))))


def is_valid_postal(normalized) -> Column:
    """True when a normalised code is letter, digit, letter, digit, letter, digit (ASCII)."""
    return F.coalesce(col_(normalized).rlike("^[A-Za-z][0-9][A-Za-z][0-9][A-Za-z][0-9]$"), F.lit(False))


def fsa(c) -> Column:
    """Forward sortation area: upper of the first three characters after trimming; empty gives NULL."""
    t = F.trim(col_(c))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(F.upper(F.left(t, F.lit(3))))


def zero_money() -> Column:
    return F.lit(Decimal("0.00"))


def money0(c) -> Column:
    """A money column with NULL read as 0.00."""
    return F.coalesce(col_(c), zero_money())


def opportunity_mrr() -> Column:
    """Total monthly recurring revenue: base revenue plus the five product MRRs, NULL as 0."""
    total = money0("ebu_revenue__c")
    for c in MRR_COLUMNS:
        total = total + money0(c)
    return total.cast("decimal(22,2)")


def product_mrr(mrr_col: str, category_prefix: str) -> Column:
    """A product line's MRR plus base revenue when the product category starts with the prefix."""
    base = F.when(F.col("product_category__c").startswith(category_prefix), money0("ebu_revenue__c")) \
        .otherwise(zero_money())
    return (money0(mrr_col) + base).cast("decimal(22,2)")


def wireless_mrr() -> Column:
    return product_mrr("mrr_wireless_expected__c", "Wireless")


def wireline_mrr() -> Column:
    return product_mrr("mrr_wireline_fixed_access_expected__c", "Wireline")


def midnight(day: dt.date | str) -> Column:
    """Midnight at the start of ``day`` as a zone-less timestamp literal."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    # A Python datetime would be shifted by the time zone of the machine that runs the job.
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def date_lit(day: dt.date | str) -> Column:
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return F.lit(day)


def whole_days_between(start_ts, end_ts) -> Column:
    """Whole 24-hour periods from ``start_ts`` to ``end_ts``, rounded toward zero.

    Not ``datediff``, which counts calendar-day boundaries (1 Jan 15:00 to 10 Mar gives
    69 there and 68 here).
    """
    return F.timestamp_diff("DAY", col_(start_ts), col_(end_ts))


def clamp_non_negative(c) -> Column:
    """Negatives become 0; NULL stays NULL (``greatest`` would turn NULL into 0)."""
    c = col_(c)
    return F.when(c < 0, F.lit(0)).otherwise(c)


def first_match_label(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """CASE WHEN chain: the first true condition's value wins; ``default`` otherwise."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is None:
        return expr
    return expr.otherwise(default if isinstance(default, Column) else F.lit(default))


def channel_from_hierarchy(director, manager, rules: Sequence[tuple[str, str]]) -> Column:
    """Sales channel from a rep's leadership: first rule whose leader is the director or the
    manager gives its channel; otherwise the director's name itself."""
    director, manager = col_(director), col_(manager)
    return first_match_label(
        [((director == leader) | (manager == leader), channel) for leader, channel in rules],
        default=director,
    )


def year_quarter(d) -> Column:
    """'YYYY-Qn' of a date; NULL stays NULL."""
    d = col_(d)
    return F.when(d.isNotNull(), F.format_string("%04d-Q%d", F.year(d), F.quarter(d)))


def year_month(d) -> Column:
    """'YYYY-MM' of a date."""
    return F.date_format(col_(d), "yyyy-MM")
