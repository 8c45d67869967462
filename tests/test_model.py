"""Jobs compared row for row with the plain-Python model on whole tables."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import pytest

from paybatch.plans import jobs
from tests.helpers import norm, spark_rows
from tests.model import Model, charset, sanitize

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, Model(tables_dir)


def rows(items) -> Counter:
    return Counter(tuple(norm(v) for v in item) for item in items)


def test_expand_zip(spark, case):
    tables_dir, model = case
    got = spark_rows(jobs.expand_zip_payloads(spark, tables_dir))
    want = rows((fid, *v) for fid, v in model.expanded.items())
    assert got == want


def test_sanitize(spark, case):
    tables_dir, model = case
    got = spark_rows(jobs.sanitize_payloads(spark, tables_dir))
    want = rows((fid, *sanitize(v[2])) for fid, v in model.expanded.items() if v[3] is None)
    assert got == want


def test_frame_records(spark, case):
    tables_dir, model = case
    got = spark_rows(jobs.frame_records(spark, tables_dir))
    want = rows((fid, i, r, r[:3]) for fid, recs in model.records.items()
                for i, r in enumerate(recs, start=1))
    assert got == want


def test_decode_charset(spark, case):
    tables_dir, model = case
    got = spark_rows(jobs.decode_charset(spark, tables_dir))
    want = rows((fid, *charset(model.names[fid], v[2])) for fid, v in model.expanded.items()
                if v[3] is None)
    assert got == want


def test_pair_files(spark, case):
    tables_dir, model = case
    got = spark_rows(jobs.pair_files(spark, tables_dir).select("lot_id", "mac_file_id", "con_file_id"))
    assert got == rows((lot, m, c) for lot, (m, c) in model.pairs().items())


def test_dedupe_last_wins(spark, case):
    tables_dir, model = case
    got = spark_rows(jobs.dedupe_last_wins(spark, tables_dir))
    files = {f for pair in model.pairs().values() for f in pair}
    want = rows((fid, d["lote"], d["nb"], d["ord"], d["cpf"], d["valor"], d["conta"], d["line"],
                 d["n_seen"]) for fid in files for d in model.dedupe(fid).values())
    assert got == want


def test_reconcile_by_lot(spark, case):
    tables_dir, model = case
    got = spark_rows(jobs.reconcile_by_lot(spark, tables_dir))
    assert got == rows(model.reconcile_by_lot())


def test_reconcile_by_benefit(spark, case):
    tables_dir, model = case
    got = spark_rows(jobs.reconcile_by_benefit(spark, tables_dir))
    assert got == rows(model.reconcile_by_benefit())


def test_check_envelope(spark, case):
    tables_dir, model = case
    got = spark_rows(jobs.check_envelope(spark, tables_dir))
    want = rows((fid, *model.envelope(fid)[0], model.envelope(fid)[1]) for fid in model.records)
    assert got == want


def test_check_control_totals(spark, case):
    tables_dir, model = case
    got = spark_rows(jobs.check_control_totals(spark, tables_dir))
    want = []
    for fid, recs in model.records.items():
        if not recs:
            continue
        n, total, tc, ts = model.control_totals(fid)
        want.append((fid, n, total, tc, ts, tc is not None and tc != n,
                     ts is not None and Decimal(ts) != total))
    assert got == rows(want)


def test_check_record_order(spark, case):
    tables_dir, model = case
    got = spark_rows(jobs.check_record_order(spark, tables_dir).select("file_id", "line_no", "rule"))
    want = rows((fid, i, rule) for fid in model.records for i, rule in model.order_issues(fid))
    assert got == want
