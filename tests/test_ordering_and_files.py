"""Row numbering against a plain sort, CSV round trips, and text casts."""

from __future__ import annotations

import datetime
import decimal
import tempfile

import pytest
from pyspark.sql import functions as F

from cardflow.functions.casts import event_time, text_to_cents_decimal, text_to_long
from cardflow.functions.zips import zip_of
from cardflow.operators.ordering import number_rows
from cardflow.schemas import CUSTOMERS
from cardflow.sources.csv_files import read_typed_csv, write_csv

D = decimal.Decimal


@pytest.mark.parametrize("chunks", [1, 4, 13])
def test_number_rows_per_key_matches_sorting(spark, chunks):
    rows = [(k, (i * 7919) % 101, i) for i, k in enumerate([1] * 40 + [2] * 3 + [3] * 25 + [1] * 5 + [9])]
    df = spark.createDataFrame(rows, "k long, t long, id long")
    got = {(r["k"], r["t"], r["id"]): r["seq"]
           for r in number_rows(df, ["k", "t", "id"], out="seq", key="k", num_chunks=chunks).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        for n, r in enumerate(sorted(r for r in rows if r[0] == k), start=1):
            want[r] = n
    assert got == want


def test_number_rows_globally(spark):
    rows = [((i * 37) % 50, i) for i in range(200)]
    df = spark.createDataFrame(rows, "t long, id long")
    got = [(r["t"], r["id"]) for r in number_rows(df, ["t", "id"], num_chunks=7).orderBy("position").collect()]
    assert got == sorted(rows)


def test_csv_round_trip_keeps_nulls_empty_text_and_odd_characters(spark):
    # Invented holders with commas, quotes, tabs, line breaks, edge blanks and accents.
    rows = [(1, ' Ann, "Q" ', "", "1 Main St,\n Town, QB 12345\t ", None, 700, D("10.50")),
            (2, None, "555", "", "xé@example.com", None, None)]
    df = spark.createDataFrame(rows, CUSTOMERS)
    path = tempfile.mkdtemp(prefix="cardflow-csv-") + "/out"
    write_csv(df, path)
    write_csv(df, path)
    back = sorted(tuple(r) for r in read_typed_csv(spark, path, CUSTOMERS).collect())
    assert back == sorted(rows)


def test_text_casts(spark):
    df = spark.createDataFrame([(" 007 ",), ("+5",), ("1.5",), ("",), ("12,5",), ("NaN",), ("1e3",), ("\t-40.255 ",),
                                (None,)], "s string")
    got = df.select(text_to_long(F.col("s")), text_to_cents_decimal(F.col("s"))).collect()
    assert [r[0] for r in got] == [7, 5, None, None, None, None, None, None, None]
    assert [r[1] for r in got] == [D("7.00"), D("5.00"), D("1.50"), None, None, None, None, D("-40.26"), None]


def test_event_time_and_zip(spark):
    df = spark.createDataFrame([("2026-02-30 11:00:00", "a 12345-6789\t "), ("2026-01-01 10:00:00", ""),
                                (" 2026-01-01 10:00:00", "   "), ("2026-1-01 10:00:00", None)], "t string, a string")
    got = df.select(event_time(F.col("t")), zip_of(F.col("a"))).collect()
    assert [r[0] for r in got] == [None, datetime.datetime(2026, 1, 1, 10), None, None]
    assert [r[1] for r in got] == ["12345-6789", None, None, None]
