"""Numbers wider than their fields, batches past 999, and lots inside lots."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from paybatch.functions.fixed import whole_digits
from paybatch.session import checkpoint_dir
from paybatch.sources.lots import discover_lots


def test_wide_numbers_fail_instead_of_being_cut(spark):
    numbers = spark.createDataFrame([(7,), (9999999,), (None,)], "n long")
    assert [r[0] for r in numbers.select(whole_digits(F.col("n"), 7, "count")).collect()] == [
        "0000007", "9999999", None]
    with pytest.raises(Exception, match="count does not fit 7 digits: 10000000"):
        spark.range(10_000_000, 10_000_001).select(whole_digits(F.col("id"), 7, "count")).collect()


def test_lot_inside_a_lot_is_no_root(spark):
    lots = spark.createDataFrame([(1, "/srv/inbound"), (2, "/srv/inbound/a"), (3, "/srv/inbound/a/b")],
                                 "lot_id long, lot_path string")
    files = spark.createDataFrame([(3, "MAC.d")], "lot_id long, name string")
    assert {tuple(r) for r in discover_lots(lots, files).collect()} == {
        (2, "/srv/inbound/a", 0, False), (3, "/srv/inbound/a/b", 1, False)}
    assert {r.lot_id for r in discover_lots(lots, files, root="/srv/inbound/a").collect()} == {1, 3}


def test_checkpoint_folder_is_set_once(spark):
    first = checkpoint_dir(spark)
    assert {checkpoint_dir(spark) for _ in range(200)} == {first} and not os.path.exists("file:")
