"""The lot batch run against a plain repair and re-validation of each lot's mirror return."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from paybatch.plans import jobs
from tests.helpers import norm, spark_rows
from tests.model import DATA_SUFFIXES, Model, date_rule, number_rule, suffix
from tests.test_content_validation import sections, status

SCALES = ["sf0.001", "sf0.01", "odd"]
RUN_DATE = "20260105"
ROOT = "/srv/inbound"


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, Model(tables_dir)


def rows(items) -> Counter:
    return Counter(tuple(norm(v) for v in item) for item in items)


def fit(line: str) -> str:
    return line[:240].ljust(240)


def repair(records: list[str]) -> list[list[str]]:
    """Repaired batches of one file (overflowing batches left out)."""
    types = [r[:3] for r in records]
    if records and "100" not in types:
        batches = [records]
    else:
        batches, current = [], None
        for r, t in zip(records, types):
            if t == "100":
                current = [r]
                batches.append(current)
            elif current is not None:
                current.append(r)
                if t == "300":
                    current = None
    out = []
    for batch in batches:
        header = fit(next((r for r in batch if r[:3] == "100"), "100"))
        if date_rule(header[9:17])[1]:
            header = header[:9] + RUN_DATE + header[17:]
        details = [fit(r) for r in batch if r[:3] == "200"]
        total = sum(number_rule(d[17:32])[0] or 0 for d in batch if d[:3] == "200")
        if len(str(len(details))) > 8 or len(str(total)) > 15:
            continue
        trailer = fit(next((r for r in reversed(batch) if r[:3] == "300"), "300"))
        trailer = trailer[:9] + f"{len(details):08d}" + f"{total:015d}" + trailer[32:]
        out.append([header, *details, trailer])
    return out


def revalidated_status(lines: list[str], name: str) -> int:
    """Status code of a repaired batch read back as an LF-terminated file."""
    probe = Model.__new__(Model)
    data = ("\n".join(lines) + "\n").encode("latin-1")
    probe.records = {0: lines}
    probe.names = {0: name}
    probe.expanded = {0: (False, None, data, None)}
    parts = [status(s) for s in sections(probe, 0)]
    return 2 if "ERROR" in parts else 1 if "WARN" in parts else 0


def test_run_lot_batch(spark, case):
    tables_dir, model = case
    lots = pd.read_parquet(os.path.join(tables_dir, "lots.parquet"))
    by_lot: dict[int, int] = {}
    for fid, name in model.names.items():
        by_lot[model.lots[fid]] = by_lot.get(model.lots[fid], 0) + (suffix(name) in DATA_SUFFIXES)
    mirror: dict[int, list] = {}
    for r in jobs.mirror_return(spark, tables_dir).collect():
        mirror.setdefault(r.lot_id, []).append((r.line_no, r.line))
    pairs = model.pairs()
    want = []
    for lot in lots.itertuples():
        if lot.lot_path == ROOT and not by_lot.get(lot.lot_id):
            continue
        if lot.lot_id not in pairs:
            want.append((lot.lot_id, None, None, "ERROR", "no_pair"))
            continue
        mac, con = pairs[lot.lot_id]
        names = (model.names[mac], model.names[con])
        if model.expanded[mac][3] is not None:
            want.append((lot.lot_id, *names, "ERROR", "validation_failed"))
            continue
        lines = [line for _, line in sorted(mirror.get(lot.lot_id, []))]
        batches = repair(lines)
        if not batches:
            want.append((lot.lot_id, *names, "WARN", "nothing_repaired"))
            continue
        stem = names[0][:len(names[0]) - len(suffix(names[0]))] if suffix(names[0]) else names[0]
        worst = max(revalidated_status(b, f"{stem}_fixed_{i:03d}.d")
                    for i, b in enumerate(batches, start=1))
        want.append((lot.lot_id, *names, ("OK", "WARN", "ERROR")[worst], None))
    got = spark_rows(jobs.run_lot_batch(spark, tables_dir, run_date=RUN_DATE))
    assert got == rows(want)
