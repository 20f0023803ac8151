"""Periods of status and rep from successive extracts, by hand and against every way to apply them."""

import datetime as dt
import os

import pytest

from salescope.plans.member_history import apply_extract, member_history, members_as_of, read_changes
from salescope.sources import read_table

SCHEMA = "id string, extractdate date, campaignid string, status string, assigned_to__c string, isdeleted boolean"


def week(k):
    return dt.date(2025, 1, 6) + dt.timedelta(weeks=k)


def periods(changed):
    return sorted((tuple(r) for r in member_history(changed).collect()), key=str)


def by_hand(rows):
    """Walk through each member's rows in date order, as a person would."""
    out, members = [], {}
    for r in sorted(set(rows), key=lambda r: (r[0], r[1])):
        members.setdefault(r[0], []).append(r)
    for member, own in members.items():
        current = None
        for _, day, campaign, status, rep, deleted in own:
            if current and (deleted or current[2:4] != (status, rep)):
                out.append((*current, day - dt.timedelta(days=1), False))
                current = None
            if not deleted and current is None:
                current = (member, campaign, status, rep, day)
        if current:
            out.append((*current, None, True))
    return sorted(out, key=str)


def test_periods_worked_out_by_hand(spark, scratch_dir):
    rows = [("a", week(0), "c1", "New", "u1", False), ("a", week(1), "c1", "New", "u1", False), ("a", week(2), "c1", "Closed", "u1", False),
            ("a", week(5), "c2", "New", "u1", False), ("b", week(0), "c1", None, None, False), ("b", week(1), "c1", None, None, True),
            ("b", week(4), "c1", None, None, False), ("c", week(1), "c1", "New", "u1", True), ("a", week(2), "c1", "Closed", "u1", False)]
    table = os.path.join(scratch_dir, "history")
    apply_extract(spark, table, spark.createDataFrame(rows, SCHEMA))
    day = dt.timedelta(days=1)
    want = [("a", "c1", "New", "u1", week(0), week(2) - day, False), ("a", "c1", "Closed", "u1", week(2), week(5) - day, False),
            ("a", "c2", "New", "u1", week(5), None, True), ("b", "c1", None, None, week(0), week(1) - day, False), ("b", "c1", None, None, week(4), None, True)]
    assert periods(read_changes(spark, table)) == sorted(want, key=str) == by_hand(rows)
    at = {r.id: r.status for r in members_as_of(read_changes(spark, table), week(3)).collect()}
    assert at == {"a": "Closed"}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_extracts_one_by_one_or_again_give_the_same_history(spark, folder, request, scratch_dir):
    extract = read_table(spark, request.getfixturevalue(folder), "campaign_member_extract").select(*(c.split()[0] for c in SCHEMA.split(", ")))
    rows = [tuple(r) for r in extract.collect()]
    days = sorted({r[1] for r in rows})
    # a few steps of several weeks, then two of them again
    steps = [days[k:k + 20] for k in range(0, len(days), 20)]
    one, all_at_once = (os.path.join(scratch_dir, name) for name in ("one", "all"))
    for step in [*steps, steps[1], steps[-1]]:
        apply_extract(spark, one, extract.where(extract.extractdate.isin(step)))
    apply_extract(spark, all_at_once, extract)
    assert periods(read_changes(spark, one)) == periods(read_changes(spark, all_at_once)) == by_hand(rows)


def test_no_extract_gives_no_history(spark, scratch_dir):
    table = os.path.join(scratch_dir, "none")
    apply_extract(spark, table, spark.createDataFrame([], SCHEMA))
    assert periods(read_changes(spark, table)) == []
