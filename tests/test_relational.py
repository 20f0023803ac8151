"""Relational building blocks on small hand-built rows, including NULLs and repeated keys."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salescope.functions import normalize_postal, whole_days_between
from salescope.operators.relational import (
    effective_dated_join,
    expand_rows,
    latest_per_key,
    position_in_group,
    rows_near_keys,
    running_slots,
)


@pytest.mark.parametrize("tasks", [1, 3, 8, 40])
def test_position_in_group_matches_plain_row_number(spark, monkeypatch, tasks):
    # a given number of partitions splits the large group into that many pieces
    frame = type(spark.range(0))
    by_range = frame.repartitionByRange
    monkeypatch.setattr(frame, "repartitionByRange", lambda df, *cols: by_range(df, tasks, *cols))
    ids = [f"00v{n:07d}{c}" for n in range(0, 400, 3) for c in "aZ"]
    rows = [("hot", i) for i in ids] + [("cold", i) for i in ids[:7]] + [("one", "x")]
    df = spark.createDataFrame(rows, "g string, id string")
    got = {(r.g, r.id): r.pos for r in position_in_group(df, ["g"], "id", "pos").collect()}
    want = {}
    for g in {"hot", "cold", "one"}:
        for k, i in enumerate(sorted(i for gg, i in rows if gg == g), start=1):
            want[(g, i)] = k
    assert got == want


def test_running_slots_greedy_by_owner(spark):
    df = spark.createDataFrame([("c", "b", 2), ("c", "a", 3), ("c", "z", 0), ("d", "a", 1)],
                               "c string, owner string, n int")
    got = sorted((r.c, r.slot, r.owner) for r in running_slots(df, ["c"], "owner", "n", "slot").collect())
    assert got == [("c", 1, "a"), ("c", 2, "a"), ("c", 3, "a"), ("c", 4, "b"), ("c", 5, "b"), ("d", 1, "a")]


def test_expand_rows_at_least_once(spark):
    df = spark.createDataFrame([("a", 3), ("b", 0), ("c", None)], "k string, n int")
    got = sorted((r.k, r.i) for r in expand_rows(df, "n", "i").collect())
    assert got == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("c", 1)]


def test_latest_per_key_ties_and_nulls(spark):
    df = spark.createDataFrame(
        [("1", 1, "old"), ("1", 2, "new"), ("2", None, "only"), ("3", 5, "x"), ("3", 5, "x")],
        "id string, v int, payload string")
    got = sorted((r.id, r.payload) for r in latest_per_key(df, ["id"], [F.col("v").desc_nulls_last()]).collect())
    assert got == [("1", "new"), ("2", "only"), ("3", "x")]


def test_effective_dated_join_overlaps_and_open_end(spark):
    fact = spark.createDataFrame([("t1", "N1", dt.date(2025, 3, 1)), ("t2", "N2", dt.date(2025, 3, 1))],
                                 "task string, emp string, at date")
    dim = spark.createDataFrame([
        ("N1", "M1", dt.date(2025, 1, 1), dt.date(2025, 3, 1)),
        ("N1", "M2", dt.date(2025, 3, 1), None),
        ("N1", "M3", dt.date(2025, 4, 1), None),
    ], "num string, mgr string, s date, e date")
    got = sorted((r.task, r.mgr) for r in effective_dated_join(fact, dim, "emp", "num", "at", "s", "e").collect())
    assert got == [("t1", "M1"), ("t1", "M2"), ("t2", None)]


def test_postal_normalisation_and_whole_days(spark):
    df = spark.createDataFrame([("m5v 2t6",), ("m5v",), ("12345",), (None,), ("",)], "c string")
    got = [r.n for r in df.select(normalize_postal("c").alias("n")).collect()]
    assert got == ["M5V2T6", "M5VM5V", "123345", None, ""]
    ts = spark.createDataFrame([(dt.datetime(2020, 1, 1, 15, 0),)], "t timestamp_ntz")
    d = ts.select(whole_days_between("t", F.lit(dt.datetime(2020, 3, 10))).alias("d")).first().d
    assert d == 68


def test_rows_near_keys_drop_no_wanted_row(spark):
    rows = spark.range(5000).selectExpr("cast(id AS string) AS a", "if(id % 7 = 0, NULL, id % 100) AS b", "id")
    wanted = rows.where("id % 50 = 3").select("a", "b")
    near = {r.id for r in rows_near_keys(rows, wanted, ["a", "b"]).collect()}
    assert near >= set(range(3, 5000, 50)) and len(near) < 200
    # too few slots only let more rows pass
    assert {r.id for r in rows_near_keys(rows, wanted, ["a", "b"], slots=64).collect()} >= near
    assert rows_near_keys(rows, wanted.limit(0), ["a", "b"]).count() == 0
