"""Content validation, section statuses and issue counts against plain-Python rules."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from paybatch.plans import jobs
from tests.helpers import norm, spark_rows
from tests.model import STRIP, Model, date_rule, number_rule

SCALES = ["sf0.001", "sf0.01", "odd"]
TYPES = ("100", "200", "300")
EXPECTED_DETAILS = 10
FLAG_ORDINALS = (2, 5)


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, Model(tables_dir)


def rows(items) -> Counter:
    return Counter(tuple(norm(v) for v in item) for item in items)


def first_index(types, kind):
    return next((i for i, t in enumerate(types, start=1) if t == kind), None)


def generic_issues(model, fid):
    """(rule, severity) of the generic content rules for one file with records."""
    recs = model.records[fid]
    types = [r[:3] for r in recs]
    fh, ft = first_index(types, "100"), first_index(types, "300")
    out = []
    for i, (r, t) in enumerate(zip(recs, types), start=1):
        if t == "100" and i == fh:
            rule = date_rule(r[9:17])[1]
            if rule:
                out.append((rule, "C"))
            if r[27:35].strip(STRIP) == "":
                out.append(("blank_service", "W"))
        elif t == "100":
            out.append(("extra_header", "W"))
        elif t == "200":
            out += [(rule, "C") for rule in (date_rule(r[9:17])[1], number_rule(r[17:32])[1]) if rule]
        elif t == "300" and i == ft:
            out += [(rule, "C") for rule in (number_rule(r[9:17])[1], number_rule(r[17:32])[1]) if rule]
        elif t == "300":
            out.append(("extra_trailer", "C"))
    if fh is None:
        out.append(("no_header", "C"))
    if ft is None:
        out.append(("no_trailer", "C"))
    out += totals_issues(model, fid)
    return out


def totals_issues(model, fid):
    n, total, tc, ts = model.control_totals(fid)
    out = []
    if tc is not None and tc != n:
        out.append(("count_mismatch", "C"))
    if ts is not None and ts != total:
        out.append(("sum_mismatch", "C"))
    return out


def mac_issues(model, fid):
    """(rule, severity) of the MAC rules, with the flagged and blocked line numbers."""
    recs = model.records[fid]
    types = [r[:3] for r in recs]
    fh, ft = first_index(types, "100"), first_index(types, "300")
    out, flagged, blocked, ordinal = [], [], [], 0
    for i, (r, t) in enumerate(zip(recs, types), start=1):
        if t == "100" and i != fh:
            out.append(("extra_header", "W"))
        elif t == "300" and i != ft:
            out.append(("extra_trailer", "C"))
        elif t not in TYPES:
            out.append(("unknown_type", "C"))
        if t == "100" and i == fh and date_rule(r[9:17])[1]:
            out.append(("bad_header_date", "C"))
        if t == "300" and i == ft:
            out += [("bad_trailer_field", "C") for raw in (r[9:17], r[17:32]) if number_rule(raw)[1]]
        if t == "200":
            ordinal += 1
            if number_rule(r[17:32])[1]:
                out.append(("bad_amount", "C"))
            if ordinal in FLAG_ORDINALS:
                flagged.append(i)
                out.append(("flagged_detail", "W"))
            if r[35:38] == "BLQ":
                blocked.append(i)
    if fh is None:
        out.append(("no_header", "C"))
    if ordinal != EXPECTED_DETAILS:
        out.append(("detail_count", "C"))
    out += totals_issues(model, fid)
    if not blocked:
        out.append(("no_block_marker", "W"))
    return out, flagged, blocked


def summarize(issues):
    return (sum(1 for _, s in issues if s == "C"), sum(1 for _, s in issues if s == "W"),
            sorted({r for r, _ in issues}))


def is_mac(model, fid):
    return "MAC" in model.names[fid].upper()


def test_validate_generic(spark, case):
    tables_dir, model = case
    want = []
    for fid, recs in model.records.items():
        if is_mac(model, fid) or not recs:
            continue
        _, total, _, ts = model.control_totals(fid)
        want.append((fid, *summarize(generic_issues(model, fid)), total, ts))
    assert spark_rows(jobs.validate_generic(spark, tables_dir)) == rows(want)


def test_validate_mac(spark, case):
    tables_dir, model = case
    want = []
    for fid in model.records:
        if is_mac(model, fid):
            issues, flagged, blocked = mac_issues(model, fid)
            want.append((fid, *summarize(issues), flagged, blocked))
    assert spark_rows(jobs.validate_mac(spark, tables_dir)) == rows(want)


def structure_issues(model, fid):
    recs = model.records[fid]
    out = [("C", i) for i, r in enumerate(recs, start=1) if len(r) != 240]
    out += [("C", i) for i, r in enumerate(recs, start=1) if r[:3] not in TYPES]
    out += [("C", i) for i, _ in model.order_issues(fid)]
    out += [("C", None) for _ in model.envelope(fid)[1]]
    return out


def encoding_severities(model, fid):
    data = model.expanded[fid][2]
    bom = data.startswith(b"\xef\xbb\xbf")
    body = data[3:] if bom else data
    newline_none = b"\n" not in data and b"\r\n" not in data
    out = []
    if b"\x00" in data:
        out.append("C")
    if bom:
        out.append("W")
    if any(b > 127 for b in body):
        out.append("W")
    if newline_none and len(body) % 240:
        out.append("W")
    if not model.records[fid]:
        out.append("C")
    return out


def status(severities):
    return "ERROR" if "C" in severities else "WARN" if severities else "OK"


def sections(model, fid):
    structure = [s for s, _ in structure_issues(model, fid)]
    encoding = encoding_severities(model, fid)
    if is_mac(model, fid):
        content = [s for _, s in mac_issues(model, fid)[0]]
    elif model.records[fid]:
        content = [s for _, s in generic_issues(model, fid)]
    else:
        content = []
    return structure, encoding, content


def test_rollup_status(spark, case):
    tables_dir, model = case
    want = []
    for fid in model.records:
        parts = [status(s) for s in sections(model, fid)]
        code = 2 if "ERROR" in parts else 1 if "WARN" in parts else 0
        want.append((fid, *parts, code))
    assert spark_rows(jobs.rollup_status(spark, tables_dir)) == rows(want)


def test_collect_issues_counts(spark, case):
    tables_dir, model = case
    want = []
    for fid in model.records:
        every = [s for part in sections(model, fid) for s in part]
        want.append((fid, every.count("C"), every.count("W")))
    got = jobs.collect_issues(spark, tables_dir)
    assert spark_rows(got.select("file_id", "n_errors", "n_warnings")) == rows(want)
    for r in got.collect():
        assert len(r.errors) == r.n_errors and len(r.warnings) == r.n_warnings
