"""Delivered files of lots, read back from storage."""

from __future__ import annotations

import datetime
import json
import os
import re
from collections import Counter

import pytest

from paybatch.plans import jobs
from tests.fixtures import golden_pair, write_tables
from tests.helpers import norm, spark_rows
from tests.model import Model
from tests.test_lot_batch import repair

RUN_DATE = "20260105"


@pytest.fixture(scope="module", params=["odd"])
def case(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, Model(tables_dir)


def rows(items) -> Counter:
    return Counter(tuple(norm(v) for v in item) for item in items)


def coded(model):
    return [r for r in model.reconcile_by_lot() if r[3] in ("16", "17")]


def test_deliver_lots(spark, case):
    tables_dir, model = case
    n_coded = Counter(r[0] for r in coded(model))
    mirror = {}
    for r in jobs.mirror_return(spark, tables_dir).collect():
        mirror.setdefault(r.lot_id, []).append((r.line_no, r.line))
    want = []
    for lot, (mac, _) in model.pairs().items():
        want += [(lot, "exception_return", None, n_coded[lot] + 2), (lot, "exceptions_csv", None, n_coded[lot] + 1)]
        if model.expanded[mac][3] is None:
            want.append((lot, "report", None, None))
        if lot in mirror:
            lines = [line for _, line in sorted(mirror[lot])]
            want.append((lot, "mirror_return", None, len(lines)))
            for number, batch in enumerate(repair(lines), 1):
                want += [(lot, "repaired", number, len(batch)), (lot, "report", number, None)]
    assert spark_rows(jobs.deliver_lots(spark, tables_dir, RUN_DATE).select("lot_id", "kind", "batch_no", "n_lines")) == rows(want)


def test_return_file_roundtrip(spark, case):
    tables_dir, model = case
    source = Counter((lot, nb, int(re.sub("[^0-9]", "", valor) or 0), code) for lot, _, nb, code, valor, _ in coded(model))
    assert spark_rows(jobs.return_file_roundtrip(spark, tables_dir)) == rows([(*key, n, n) for key, n in source.items()])


def test_lot_outcomes(spark, case):
    tables_dir, _ = case
    before = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    got = jobs.lot_outcomes(spark, tables_dir, RUN_DATE).collect()
    batch = jobs.run_lot_batch(spark, tables_dir, RUN_DATE).collect()
    assert sorted((r.lot_id, r.status, r.reason) for r in got) == sorted((r.lot_id, r.status, r.reason) for r in batch)
    assert len({r.run_ts for r in got}) == 1 and got[0].run_ts >= before


@pytest.fixture
def two_lots(tmp_path):
    """Two lots whose files have the same names; the second has no discrepancies."""
    mac, con = (text.encode() for text in golden_pair())
    return write_tables(str(tmp_path / "tables"), [
        (1, 7, "HMLMAC12.txt", mac), (2, 7, "HMLCON12.txt", con),
        (3, 8, "HMLMAC12.txt", con), (4, 8, "HMLCON12.txt", con), (5, 9, "HMLMAC12.txt", mac)])
