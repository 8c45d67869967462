"""Dashboards, the intake gate and return-file statistics against the model."""

from __future__ import annotations

import datetime
import math
import os
import re
from collections import Counter
from decimal import Decimal

import pytest

from paybatch.plans import jobs
from tests.helpers import norm, spark_rows
from tests.model import Model, number_rule

SCALES = ["sf0.001", "sf0.01", "odd"]


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, Model(tables_dir)


def rows(items) -> Counter:
    return Counter(tuple(norm(v) for v in item) for item in items)


def cents(valor: str) -> Decimal:
    digits = re.sub(r"[^0-9]", "", valor)
    return Decimal(digits) if digits else Decimal(0)


def test_repeat_discrepancy_benefits(spark, case):
    tables_dir, model = case
    groups: dict[str, list] = {}
    for lot, _, nb, code, valor, _ in model.reconcile_by_lot():
        if code in ("16", "17"):
            groups.setdefault(nb, []).append((lot, code, valor))
    want = [(nb, len({g[0] for g in gs}), sum(g[1] == "16" for g in gs),
             sum(g[1] == "17" for g in gs), sum(cents(g[2]) for g in gs))
            for nb, gs in groups.items() if len({g[0] for g in gs}) >= 2]
    assert spark_rows(jobs.repeat_discrepancy_benefits(spark, tables_dir)) == rows(want)


def test_discrepancies_by_month(spark, case):
    tables_dir, model = case
    mtime = dict(zip(model.payloads.file_id, model.payloads.mtime))
    pairs = model.pairs()
    totals: dict[tuple, list] = {}
    for lot, _, _, code, valor, _ in model.reconcile_by_lot():
        t = mtime[pairs[lot][0]]
        key = (datetime.date(t.year, t.month, 1), code)
        totals.setdefault(key, [0, Decimal(0)])
        totals[key][0] += 1
        totals[key][1] += cents(valor)
    want = [(*k, n, s) for k, (n, s) in totals.items()]
    assert spark_rows(jobs.discrepancies_by_month(spark, tables_dir)) == rows(want)


def test_lot_discrepancy_rates(spark, case):
    tables_dir, model = case
    codes = Counter((r[0], r[3]) for r in model.reconcile_by_lot())
    want = []
    for lot, (mac, _) in model.pairs().items():
        n = len(model.dedupe(mac))
        n16, n17, n99 = (codes[(lot, c)] for c in ("16", "17", "99"))
        want.append((lot, n, n16, n17, n99, (n16 + n17) / n if n else None))
    assert spark_rows(jobs.lot_discrepancy_rates(spark, tables_dir)) == rows(want)


def test_reconciler_disagreement(spark, case):
    tables_dir, model = case
    lot_codes = {(r[0], r[1], r[2]): r[3] for r in model.reconcile_by_lot()}
    pairs = model.pairs()
    want = []
    for lot, line_no, nb, _, code in model.reconcile_by_benefit():
        lote = model.records[pairs[lot][0]][line_no - 1][8:10]
        other = lot_codes.get((lot, lote, nb))
        if code != other:
            want.append((lot, line_no, lote, nb, code, other))
    assert spark_rows(jobs.reconciler_disagreement(spark, tables_dir)) == rows(want)


def test_benefit_account_conflicts(spark, case):
    tables_dir, model = case
    seen: dict[str, tuple[set, set]] = {}
    for mac, _ in model.pairs().values():
        for (_, nb), d in model.dedupe(mac).items():
            files, accounts = seen.setdefault(nb, (set(), set()))
            files.add(mac)
            accounts.add(d["conta"])
    want = [(nb, len(f), len(a), sorted(a)) for nb, (f, a) in seen.items() if len(a) >= 2]
    assert spark_rows(jobs.benefit_account_conflicts(spark, tables_dir)) == rows(want)


def test_gate_intake(spark, case):
    tables_dir, model = case
    audit = {r.file_id: r.status for r in jobs.audit_encoding(spark, tables_dir).collect()}
    want = []
    for lot, (mac, con) in model.pairs().items():
        if not model.names[mac].lower().endswith("_final.d"):
            reason = "not_final"
        elif audit.get(mac, "ERROR") == "ERROR" or audit.get(con, "ERROR") == "ERROR":
            reason = "encoding_error"
        else:
            reason = None
        want.append((lot, mac, con, reason is None, reason))
    assert spark_rows(jobs.gate_intake(spark, tables_dir)) == rows(want)


def test_return_stats(spark, case):
    tables_dir, model = case
    want = []
    for fid, recs in model.records.items():
        if "RET11" in model.names[fid].upper() and recs:
            want.append((fid, sum(r[111:113] == "16" for r in recs),
                         sum(r[111:113] == "17" for r in recs), sum(r[:1] == "2" for r in recs)))
    assert spark_rows(jobs.return_stats(spark, tables_dir)) == rows(want)


def test_amount_quantiles_by_kind(spark, case):
    tables_dir, model = case
    values: dict[str, list] = {}
    for fid, recs in model.records.items():
        kind = model.names[fid].upper()[:8]
        for r in recs:
            if r[:3] == "200":
                v, _ = number_rule(r[17:32])
                if v is not None:
                    values.setdefault(kind, []).append(v)
    got = {r.kind: r for r in jobs.amount_quantiles_by_kind(spark, tables_dir).collect()}
    assert set(got) == set(values)
    for kind, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[kind]
        assert row.n_values == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            exact_rank = max(1, math.ceil(q * n))
            ranks = [i for i, v in enumerate(vs, start=1) if v == int(value)]
            assert ranks, (kind, q, value)
            assert min(abs(r - exact_rank) for r in ranks) <= max(1, 0.01 * n)


def test_approx_distinct_benefits_by_month(spark, case):
    tables_dir, model = case
    mtime = dict(zip(model.payloads.file_id, model.payloads.mtime))
    exact: dict[datetime.date, list] = {}
    for mac, _ in model.pairs().values():
        t = mtime[mac]
        month = datetime.date(t.year, t.month, 1)
        entry = exact.setdefault(month, [set(), 0])
        for d in model.file_details(mac):
            entry[0].add(d["nb"])
            entry[1] += 1
    got = {r.month: r for r in jobs.approx_distinct_benefits_by_month(spark, tables_dir).collect()}
    assert set(got) == {m for m, e in exact.items() if e[1] > 0}
    for month, row in got.items():
        assert row.n_rows == exact[month][1]
        assert abs(row.est_distinct - len(exact[month][0])) <= 0.05 * len(exact[month][0])


def file_rules(model, fid) -> set:
    """Every rule name that fires in a file's structure, encoding or content section."""
    from tests.test_content_validation import generic_issues, mac_issues
    recs = model.records[fid]
    rules = {"bad_length" for r in recs if len(r) != 240}
    rules |= {"unknown_type" for r in recs if r[:3] not in ("100", "200", "300")}
    rules |= {rule for _, rule in model.order_issues(fid)}
    rules |= set(model.envelope(fid)[1])
    data = model.expanded[fid][2]
    bom = data.startswith(b"\xef\xbb\xbf")
    body = data[3:] if bom else data
    if b"\x00" in data:
        rules.add("nul_byte")
    if bom:
        rules.add("bom")
    if any(b > 127 for b in body):
        rules.add("non_ascii")
    if b"\n" not in data and len(body) % 240:
        rules.add("length_not_multiple")
    if not recs:
        rules.add("no_records")
    if "MAC" in model.names[fid].upper():
        rules |= {rule for rule, _ in mac_issues(model, fid)[0]}
    elif recs:
        rules |= {rule for rule, _ in generic_issues(model, fid)}
    return rules


def test_sender_rule_trend(spark, case):
    tables_dir, model = case
    mtime = dict(zip(model.payloads.file_id, model.payloads.mtime))
    senders: Counter = Counter()
    broken: Counter = Counter()
    for fid, recs in model.records.items():
        header = next((r for r in recs if r[:3] == "100"), None)
        company = header[17:27] if header is not None else None
        t = mtime[fid]
        key = (company, datetime.date(t.year, t.month, 1))
        senders[key] += 1
        for rule in file_rules(model, fid):
            broken[(*key, rule)] += 1
    want = [(c, m, rule, n, senders[(c, m)], n / senders[(c, m)]) for (c, m, rule), n in broken.items()]
    assert spark_rows(jobs.sender_rule_trend(spark, tables_dir)) == rows(want)
