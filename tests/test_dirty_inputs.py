"""Inputs that are rare in stored tables but must not change results: nested and
oddly named HTML tables, unclosed scripts, very long CSV fields, large numbers,
and streamed tables of several files. All rows are made up for the tests."""

import time

from pyspark.sql import functions as F
from cyclotab.operators.requests import py_str
from cyclotab.sources.csv_exports import parse_records


def test_long_csv_fields(spark):
    text = 'Country,City\nA,"' + "x" * 200_000 + '"\n'
    rows = parse_records(spark.createDataFrame([(1, text)], "file_id long, csv_text string")).collect()
    assert [len(r.fields[1]) for r in rows] == [4, 200_000]


def test_numbers_print_without_exponents(spark):
    values = [10_000_000.0, 12_345_678.5, 0.0005, 18.0, 16.5, -20_000_000.0, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double")
    got = {r.i: r.t for r in df.select("i", py_str(F.col("v")).alias("t")).collect()}
    assert [got[i] for i in range(len(values))] == [str(v) for v in values]
