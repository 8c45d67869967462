"""Record-level checks compared row for row with plain-Python rules on whole tables."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from paybatch.plans import jobs
from tests.helpers import norm, spark_rows
from tests.model import STRIP, Model, date_rule, number_rule

SCALES = ["sf0.001", "sf0.01", "odd"]
TYPES = ("100", "200", "300")


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, Model(tables_dir)


def rows(items) -> Counter:
    return Counter(tuple(norm(v) for v in item) for item in items)


def numbered(model, fid):
    return enumerate(model.records[fid], start=1)


def test_check_record_shape(spark, case):
    tables_dir, model = case
    want = []
    for fid in model.records:
        for i, rec in numbered(model, fid):
            if len(rec) != 240:
                want.append((fid, i, "bad_length", "C"))
            if rec[:3] not in TYPES:
                want.append((fid, i, "unknown_type", "C"))
    assert spark_rows(jobs.check_record_shape(spark, tables_dir)) == rows(want)


def test_check_fields(spark, case):
    tables_dir, model = case
    want = []
    for fid in model.records:
        for i, rec in numbered(model, fid):
            kind = rec[:3]
            if kind not in TYPES:
                continue
            the_date = n = cents = None
            rules = []
            if kind in ("100", "200"):
                the_date, rule = date_rule(rec[9:17])
                rules.append(rule)
            if kind == "100":
                rules.append("blank_service" if rec[27:35].strip(STRIP) == "" else None)
            if kind == "300":
                n, rule = number_rule(rec[9:17])
                rules.append(rule)
            if kind in ("200", "300"):
                cents, rule = number_rule(rec[17:32])
                rules.append(rule)
            want.append((fid, i, kind, the_date, n, cents, [r for r in rules if r]))
    got = spark_rows(jobs.check_fields(spark, tables_dir))
    assert got == rows(want)


def test_split_sub_batches(spark, case):
    tables_dir, model = case
    want = []
    for fid in model.records:
        batch_no, open_batch = 0, False
        for i, rec in numbered(model, fid):
            kind = rec[:3]
            if kind == "100":
                batch_no, open_batch = batch_no + 1, True
            elif not open_batch:
                continue
            want.append((fid, i, batch_no, rec))
            if kind == "300":
                open_batch = False
    assert spark_rows(jobs.split_sub_batches(spark, tables_dir)) == rows(want)


BLOCK_RESPONSES = {"02": "OK2", "09": "OK9", "14": "OK14"}


def details(model, fid):
    return [(i, rec) for i, rec in numbered(model, fid) if rec[:3] == "200"]


def test_check_blocks(spark, case):
    tables_dir, model = case
    want = []
    for fid in model.records:
        if "BLQ" not in model.names[fid].upper():
            continue
        found = False
        for i, rec in details(model, fid):
            code, response = rec[35:37], rec[37:40].strip(STRIP)
            if code in BLOCK_RESPONSES:
                found = True
                ok = response == BLOCK_RESPONSES[code]
                want.append((fid, i, code, response, "block_ok" if ok else "block_mismatch",
                             "W" if ok else "C"))
        if not found:
            want.append((fid, None, None, None, "no_blocks", "W"))
    assert spark_rows(jobs.check_blocks(spark, tables_dir)) == rows(want)


def irregular(model, fid):
    out = []
    for i, rec in details(model, fid):
        code = rec[37:39].strip(STRIP)
        if code:
            out.append((i, code, rec[39:59].strip(STRIP)))
    return out


def test_check_irregularities(spark, case):
    tables_dir, model = case
    want = []
    for fid in model.records:
        if "IRR" not in model.names[fid].upper():
            continue
        found = irregular(model, fid)
        for i, code, text in found:
            want.append((fid, i, code, text, "C" if code in ("IR", "E1", "E2") else "W"))
        if not found:
            want.append((fid, None, None, None, "W"))
    assert spark_rows(jobs.check_irregularities(spark, tables_dir)) == rows(want)


def test_check_regularization(spark, case):
    tables_dir, model = case
    listed: dict[int, set] = {}
    for fid in model.records:
        if "IRR" in model.names[fid].upper():
            listed.setdefault(model.lots[fid], set()).update(i for i, _, _ in irregular(model, fid))
    want = []
    for fid in model.records:
        if "REG" not in model.names[fid].upper():
            continue
        lines = listed.get(model.lots[fid], set())
        if not lines:
            want.append((fid, None, "no_irregular_list", "W"))
            continue
        for i, rec in details(model, fid):
            if i in lines:
                fixed = rec[39:42] == "COR"
                want.append((fid, i, "corrected" if fixed else "not_corrected", "W" if fixed else "C"))
    assert spark_rows(jobs.check_regularization(spark, tables_dir)) == rows(want)


def test_check_cancellations(spark, case):
    tables_dir, model = case
    refs: dict[int, set] = {}
    for r in pd.read_parquet(os.path.join(tables_dir, "cancel_refs.parquet")).itertuples():
        refs.setdefault(r.file_id, set()).add(r.original_id.strip(STRIP))
    want = []
    for fid in model.records:
        if not model.names[fid].upper().startswith("HMLR12"):
            continue
        known = refs.get(fid, set())
        found = False
        for i, rec in details(model, fid):
            if rec[35:37] == "CX":
                found = True
                original = rec[49:59].strip(STRIP)
                unknown = bool(known) and original not in known
                want.append((fid, i, original, "unknown_original" if unknown else "cancellation",
                             "C" if unknown else "W"))
        if not found:
            want.append((fid, None, None, "no_cancellations", "W"))
    assert spark_rows(jobs.check_cancellations(spark, tables_dir)) == rows(want)


def test_audit_encoding(spark, case):
    tables_dir, model = case
    want = []
    for fid, (_, _, data, error) in model.expanded.items():
        if error is not None:
            continue
        newline = "CRLF" if b"\r\n" in data else "LF" if b"\n" in data else "NONE"
        bom = data.startswith(b"\xef\xbb\xbf")
        body = data[3:] if bom else data
        nul = b"\x00" in data
        non_ascii = sum(1 for b in body if b > 127)
        rules = []
        if nul:
            rules.append("nul_byte")
        if bom:
            rules.append("bom")
        if non_ascii:
            rules.append("non_ascii")
        if newline == "NONE" and len(body) % 240:
            rules.append("length_not_multiple")
        if not model.records[fid]:
            rules.append("no_records")
        status = ("ERROR" if {"nul_byte", "no_records"} & set(rules)
                  else "WARN" if rules else "OK")
        want.append((fid, newline, bom, nul, non_ascii, sorted(rules), status))
    assert spark_rows(jobs.audit_encoding(spark, tables_dir)) == rows(want)


def test_sub_batch_control_totals(spark, case):
    tables_dir, model = case
    batches: dict[tuple, list] = {}
    for fid in model.records:
        batch_no, open_batch = 0, False
        for rec in model.records[fid]:
            kind = rec[:3]
            if kind == "100":
                batch_no, open_batch = batch_no + 1, True
            elif not open_batch:
                continue
            batches.setdefault((fid, batch_no), []).append(rec)
            if kind == "300":
                open_batch = False
    want = []
    for (fid, batch_no), recs in batches.items():
        details = [r for r in recs if r[:3] == "200"]
        total = sum(number_rule(r[17:32])[0] or 0 for r in details)
        trailer = next((r for r in recs if r[:3] == "300"), None)
        tc = number_rule(trailer[9:17])[0] if trailer is not None else None
        ts = number_rule(trailer[17:32])[0] if trailer is not None else None
        want.append((fid, batch_no, len(details), total, trailer is not None, tc, ts,
                     tc is not None and tc != len(details), ts is not None and ts != total))
    assert spark_rows(jobs.sub_batch_control_totals(spark, tables_dir)) == rows(want)
