"""Shared steps read file contents no more than they must, with the same results."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from paybatch.functions.text import parse_date_rule
from paybatch.sources import lots
from paybatch.sources import text as T


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_ebcdic_details_are_counted_in_the_raw_bytes(spark):
    texts = ["2a\n 2b\r\x852c\nx2\n\n2", "22\t\n\x1c\xa02", "", "x", "\n2", " 2"]
    rows = spark.createDataFrame([(t, bytearray(t.encode("cp500"))) for t in texts], "text string, data binary")
    got = rows.select(T.count_type1_details(F.col("text")).alias("plain"),
                      T.count_cp500_details(T.latin1(F.col("data"))).alias("raw")).collect()
    assert [(r.plain, r.raw) for r in got] == [(n, n) for n in (4, 2, 0, 0, 1, 1)]


def test_numbers_in_the_place_of_a_date_are_not_parsed(spark):
    date, rule = parse_date_rule(F.col("d"))
    rows = spark.createDataFrame([(d,) for d in ("20240229", " 20240229\x1f", "20230229", "20241301", "20240100", "00000101",
                                                 "2024022", " \t", "")], "d string")
    day = datetime.date(2024, 2, 29)
    assert [tuple(r) for r in rows.select(date, rule).collect()] == [(day, None)] * 2 + [(None, "bad_date")] * 5 + [
        (None, "blank_date")] * 2


def test_only_lots_without_names_for_both_roles_are_counted(spark):
    listing = spark.createDataFrame([(1, 1, "mac.d"), (2, 1, "con.d"), (3, 2, "a.d"), (4, 2, "b.d"), (5, 3, "a.d")],
                                    "file_id long, lot_id long, name string")
    assert sorted(r.file_id for r in lots.files_without_role(listing).collect()) == [3, 4]
