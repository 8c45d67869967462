"""A file read in many splits gives what the same file gives when it is read whole."""

from __future__ import annotations

import pytest

from paybatch.plans.inbound import Inbound
from paybatch.operators import structure
from paybatch.sources import large_file
from tests.fixtures import write_tables
from tests.helpers import spark_rows

# record types in file order, made up for the test: batches without trailer, trailers without header
TYPES = ["200", "300", "100", "200", "200", "300", "200", "300", "100", "200", "100", "300", "300", "999", "100"]


def content() -> bytes:
    lines = [(kind + f"{i:07d}").ljust(20 + i % 230, "x") for i, kind in enumerate(TYPES * 40 + ["200"] * 500)]
    text = "\n".join(lines).replace("x\n200", "x\r\n\n200", 30)
    return b"\xef\xbb\xbf" + text.encode().replace(b"xx", "é".encode("latin-1") + b"x", 50) + b"\n"


@pytest.fixture(params=["9001b", "64m"])
def split_size(spark, request):
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, request.param)
    yield request.param
    spark.conf.set(key, before)


def test_splits_do_not_show(spark, split_size, tmp_path):
    folder = write_tables(str(tmp_path / "tables"), [(1, 7, "HMLPAG12.txt", content())])
    (tmp_path / "large.txt").write_bytes(content())
    whole = Inbound(spark, folder).records
    records = large_file.read_records(spark, str(tmp_path / "large.txt"))
    assert (records.select("split_start").distinct().count() > 5) == (split_size != "64m")
    assert spark_rows(records.select("line_no", "line", "rec_type")) == spark_rows(whole.select("line_no", "line", "rec_type"))
    assert spark_rows(large_file.check_record_order(records)) == spark_rows(
        structure.check_record_order(whole).select("line_no", "rule", "severity"))
    columns = ["line_no", "batch_no", "line"]
    batches = spark_rows(large_file.split_sub_batches(records).select(columns))
    assert batches and batches == spark_rows(structure.split_sub_batches(whole).select(columns))


def test_parts_follow_each_other(spark, tmp_path):
    for name, text in [("part-0", "200a\n100b\n200c\n"), ("part-1", "200d\n300e\n200f\n"), ("part-2", "100g\n")]:
        (tmp_path / name).write_text(text)
    got = large_file.check_large_file(spark, str(tmp_path)).orderBy("batch_no").collect()
    assert [tuple(r) for r in got] == [(1, 2, 5, 2, 1), (2, 7, 7, 0, 2)]


def test_empty_file(spark, tmp_path):
    (tmp_path / "empty.txt").write_text("\n\n")
    assert large_file.check_large_file(spark, str(tmp_path / "empty.txt")).collect() == []
