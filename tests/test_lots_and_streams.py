"""Lot-level jobs and the streaming results that must equal their batch forms."""

from __future__ import annotations

import os
from collections import Counter
from decimal import Decimal

import pandas as pd
import pytest

from paybatch.plans import jobs
from tests.helpers import norm, spark_rows
from tests.model import DATA_SUFFIXES, Model, charset, suffix

SCALES = ["sf0.001", "sf0.01", "odd"]
ROOT = "/srv/inbound"


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, Model(tables_dir)


def rows(items) -> Counter:
    return Counter(tuple(norm(v) for v in item) for item in items)


def files_by_lot(model):
    out: dict[int, list] = {}
    for fid, name in model.names.items():
        out.setdefault(model.lots[fid], []).append((name, fid))
    return out


def test_assign_roles(spark, case):
    tables_dir, model = case

    def n_details(fid):
        v = model.expanded[fid]
        if v[3] is not None:
            return 0
        n_l, n_c, cs = charset(model.names[fid], v[2])
        return n_l if cs == "latin-1" else n_c

    want = []
    for lot, files in files_by_lot(model).items():
        visible = [(n, f) for n, f in files if not n.startswith(".")]
        if len(visible) != 2:
            want.append((lot, None, None, None, "need_two_files"))
            continue
        ordered = sorted(visible, key=lambda x: (x[0].lower(), x[0]))
        macs = [f for n, f in ordered if "mac" in n.lower()]
        cons = [f for n, f in ordered if "con" in n.lower()]
        if macs and cons and macs[-1] != cons[-1]:
            want.append((lot, macs[-1], cons[-1], True, None))
            continue
        ranked = sorted(visible, key=lambda x: (-n_details(x[1]), x[0]))
        want.append((lot, ranked[0][1], ranked[1][1], False, None))
    assert spark_rows(jobs.assign_roles(spark, tables_dir)) == rows(want)


def discovered(tables_dir, model):
    lots = pd.read_parquet(os.path.join(tables_dir, "lots.parquet"))
    files = files_by_lot(model)
    out = {}
    for r in lots.itertuples():
        n_data = sum(suffix(n) in DATA_SUFFIXES for n, _ in files.get(r.lot_id, []))
        if r.lot_path != ROOT or n_data > 0:
            out[r.lot_id] = n_data
    return out


def test_unpaired_lots(spark, case):
    tables_dir, model = case
    files = files_by_lot(model)
    pairs = model.pairs()
    want = []
    for lot, n_data in discovered(tables_dir, model).items():
        if lot in pairs:
            continue
        data = [n.upper() for n, _ in files.get(lot, []) if suffix(n) in DATA_SUFFIXES]
        want.append((lot, n_data, any("MAC" in n for n in data), any("CON" in n for n in data)))
    assert spark_rows(jobs.unpaired_lots(spark, tables_dir)) == rows(want)


def test_encoding_profile_by_lot(spark, case):
    tables_dir, model = case
    content = dict(zip(model.payloads.file_id, model.payloads.content))
    per_lot: dict[int, list] = {}
    for fid in model.names:
        c = per_lot.setdefault(model.lots[fid], [0] * 9)
        data = content[fid]
        c[0] += 1
        c[1] += data is None
        c[2] += data is not None and bytes(data[:4]) == b"PK\x03\x04"
        v = model.expanded[fid]
        if v[3] is None:
            d = v[2]
            c[3] += b"\r\n" in d
            c[4] += b"\n" in d and b"\r\n" not in d
            c[5] += b"\n" not in d
            c[6] += d.startswith(b"\xef\xbb\xbf")
            c[7] += b"\x00" in d
            c[8] += charset(model.names[fid], d)[2] == "cp500"
    want = [(lot, *c) for lot, c in per_lot.items()]
    assert spark_rows(jobs.encoding_profile_by_lot(spark, tables_dir)) == rows(want)


def test_control_total_failures_by_company(spark, case):
    tables_dir, model = case
    groups: dict[object, list] = {}
    for fid, recs in model.records.items():
        if not recs:
            continue
        header = next((r for r in recs if r[:3] == "100"), None)
        company = header[17:27] if header is not None else None
        n, total, tc, ts = model.control_totals(fid)
        g = groups.setdefault(company, [0, 0, 0, Decimal(0)])
        g[0] += 1
        g[1] += tc is not None and tc != n
        g[2] += ts is not None and ts != total
        if ts is not None:
            g[3] += abs(Decimal(ts) - total)
    want = [(k, *g) for k, g in groups.items()]
    assert spark_rows(jobs.control_total_failures_by_company(spark, tables_dir)) == rows(want)


def test_stream_file_validation_equals_batch(spark, case):
    tables_dir, _ = case
    events = pd.read_parquet(os.path.join(tables_dir, "file_events.parquet"))
    first = events.groupby("file_id").seen_ts.min()
    batch = {r.file_id: (r.status_code, r.n_errors, r.n_warnings)
             for r in jobs.validate_inbound_files(spark, tables_dir).collect()}
    want = [(fid, ts.to_pydatetime(), *batch[fid]) for fid, ts in first.items()]
    got = spark_rows(jobs.stream_file_validation(spark, tables_dir).select(
        "file_id", "first_seen_ts", "status_code", "n_errors", "n_warnings"))
    assert got == rows(want)


def test_stream_pair_reconciliation_equals_batch(spark, case):
    tables_dir, model = case
    done = {r.lot_id: (r.mac_file_id, r.con_file_id)
            for r in jobs.watch_inbound_lots(spark, tables_dir).collect()}
    want = []
    for lot, (mac, con) in done.items():
        m, c = model.dedupe(mac), model.dedupe(con)
        for key, d in m.items():
            if key not in c:
                code = "99"
            elif key[0] == "20" and d["conta"] != c[key]["conta"]:
                code = "16"
            elif key[0] == "21" and d["cpf"] != c[key]["cpf"]:
                code = "17"
            else:
                continue
            want.append((lot, key[0], key[1], code, d["valor"], d["ord"]))
    assert spark_rows(jobs.stream_pair_reconciliation(spark, tables_dir)) == rows(want)
