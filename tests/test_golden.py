"""The ten-detail reconciliation scenario: codes, CSV, summary and return file."""

from __future__ import annotations

import glob
import hashlib
import os
import tempfile

import pytest

from paybatch.plans import deliver, jobs
from tests.fixtures import LOT, golden_pair, write_tables


@pytest.fixture(scope="module")
def golden_dir():
    mac, con = golden_pair()
    folder = tempfile.mkdtemp(prefix="golden-")
    return write_tables(folder, [(1, LOT, "HMLMAC12.TESTE_MAC.txt", mac.encode("latin-1")),
                                 (2, LOT, "HMLCON12.TESTE_CON.txt", con.encode("latin-1"))])


def test_lot_key_codes(spark, golden_dir):
    rows = sorted(jobs.reconcile_by_lot(spark, golden_dir).collect(), key=lambda r: r.ord)
    assert [(r.lote, r.nb, r.occurrence) for r in rows] == [
        ("21", "7000000001", "17"), ("20", "7000000002", "16"), ("21", "7000000003", "17")]


def test_exceptions_csv(spark, golden_dir):
    rows = jobs.exceptions_csv(spark, golden_dir).collect()
    assert sorted((r.lote, r.nb, r.cs_ocorrencia, r.valor) for r in rows) == [
        ("20", "7000000002", "16", "000000001234"),
        ("21", "7000000001", "17", "000000001234"),
        ("21", "7000000003", "17", "000000001234")]


def test_run_summary(spark, golden_dir):
    (row,) = jobs.run_summary(spark, golden_dir).collect()
    assert (row.records_mac, row.records_con, row.details_written, int(row.total_valor),
            row.count_16, row.count_17) == (10, 10, 3, 3702, 1, 2)


def test_exception_return_bytes(spark, golden_dir):
    lines = sorted(jobs.exception_return(spark, golden_dir, run_date="20251111").collect(),
                   key=lambda r: r.line_no)
    body = "".join(r.line + "\n" for r in lines).encode("ascii")
    assert [r.line_no for r in lines] == [1, 2, 3, 4, 5]
    assert len(body) == 1205
    assert hashlib.md5(body).hexdigest().startswith("36278156")


def test_delivered_return_file(spark, golden_dir):
    out = tempfile.mkdtemp(prefix="golden-out-")
    deliver.deliver_pair_returns(spark, golden_dir, out, run_date="20251111")
    parts = sorted(glob.glob(os.path.join(out, "returns", "file=*", "part-*")))
    body = b"".join(open(p, "rb").read() for p in parts)
    assert hashlib.md5(body).hexdigest().startswith("36278156")
    csv_lines = b"".join(open(p, "rb").read()
                         for p in sorted(glob.glob(os.path.join(out, "csv", "*", "part-*"))))
    assert csv_lines.decode().splitlines()[0] == "lote,nb,cs_ocorrencia,valor"
