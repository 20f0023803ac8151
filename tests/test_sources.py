"""CSV source and sink: missing-value tokens, declared schemas and an exact round trip."""

import os

from pyspark.sql import functions as F

from salescope.sources import csv_scan, csv_sink, read_table


def test_csv_scan_missing_tokens(spark, scratch_dir):
    path = os.path.join(scratch_dir, "houses.csv")
    # Made-up rows for the test: a numeric column with NA, text columns with several tokens.
    with open(path, "w") as f:
        f.write("Id,LotFrontage,Alley,Street\n1,65,NA,Pave\n2,NA,Grvl,None\n3,80.5,,NULL\n")
    df = csv_scan(spark, path)
    types = dict(df.dtypes)
    assert types["LotFrontage"] == "double" and types["Id"] == "int"
    rows = {r.Id: r for r in df.collect()}
    assert rows[2].LotFrontage is None and rows[1].LotFrontage == 65.0
    assert rows[1].Alley is None and rows[2].Alley == "Grvl" and rows[3].Alley is None
    assert rows[2].Street is None and rows[3].Street is None and rows[1].Street == "Pave"


def test_csv_scan_keeps_text_that_is_no_missing_value(spark, scratch_dir):
    path = os.path.join(scratch_dir, "regions.csv")
    with open(path, "w") as f:
        f.write("id,region\n1,NA\n2,none\n")
    assert [r.region for r in csv_scan(spark, path, na_values=("none",)).orderBy("id").collect()] == ["NA", None]


def test_csv_round_trip(spark, sf0001, scratch_dir):
    acc = read_table(spark, sf0001, "account").select("id", "name", "annualrevenue", "is_customer")
    out = os.path.join(scratch_dir, "accounts")
    csv_sink(acc, out)
    back = csv_scan(spark, out, schema=acc.schema, na_values=())
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, acc.collect()))


def test_declared_schema_prunes_columns(spark, sf0001):
    plan = read_table(spark, sf0001, "task").filter(F.col("isdeleted")).select("id") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:string,isdeleted:boolean>" in plan
    assert "EqualTo(isdeleted,true)" in plan
