"""Reconciliation outputs and return files compared with the plain-Python model."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest

from paybatch.plans import jobs
from tests.helpers import norm, spark_rows
from tests.model import STRIP, Model

SCALES = ["sf0.001", "sf0.01", "odd"]
RUN_DATE = "20260105"


@pytest.fixture(scope="module", params=SCALES)
def case(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, Model(tables_dir)


def rows(items) -> Counter:
    return Counter(tuple(norm(v) for v in item) for item in items)


def put(line: list, start: int, text: str) -> None:
    """Write ``text`` at 1-based column ``start`` of a 240-character line."""
    line[start - 1:start - 1 + len(text)] = list(text)


def blank() -> list:
    return [" "] * 240


def type3_details(model, fid):
    return [r for r in model.records.get(fid, []) if r[:3] == "200"]


def test_missing_counterparts(spark, case):
    tables_dir, model = case
    want = []
    for lot, (mac, con) in model.pairs().items():
        m, c = model.dedupe(mac), model.dedupe(con)
        want += [(lot, "lot", lote, nb) for (lote, nb) in m if (lote, nb) not in c]
        con_nbs = {r[10:20] for r in type3_details(model, con)}
        want += [(lot, "benefit", None, nb)
                 for nb in {r[10:20] for r in type3_details(model, mac)} - con_nbs]
    assert spark_rows(jobs.missing_counterparts(spark, tables_dir)) == rows(want)


def test_diff_fields(spark, case):
    tables_dir, model = case
    want = []
    for lot, (mac, con) in model.pairs().items():
        m, c = model.dedupe(mac), model.dedupe(con)
        for key, d in m.items():
            if key in c:
                for field in ("conta", "cpf", "valor"):
                    if d[field] != c[key][field]:
                        want.append((lot, *key, field, d[field], c[key][field]))
    assert spark_rows(jobs.diff_fields(spark, tables_dir)) == rows(want)


def test_preview_records(spark, case):
    tables_dir, model = case
    want = []
    for fid in {f for pair in model.pairs().values() for f in pair}:
        first = sorted(model.dedupe(fid).values(), key=lambda d: d["ord"])[:5]
        want += [(fid, rank, d["lote"], d["nb"], d["cpf"], d["valor"], d["conta"])
                 for rank, d in enumerate(first, start=1)]
    assert spark_rows(jobs.preview_records(spark, tables_dir)) == rows(want)


def test_mirror_return(spark, case):
    tables_dir, model = case
    codes = {(lot, i): code for lot, i, _, _, code in model.reconcile_by_benefit()}
    want = []
    for lot, (mac, _) in model.pairs().items():
        recs = model.records.get(mac, [])
        header = blank()
        put(header, 1, "100")
        put(header, 9, "03")
        first = next((r for r in recs if r[:3] == "100"), None)
        put(header, 16, (first + " " * 240)[15:23] if first is not None else " " * 8)
        put(header, 32, "CONPAG")
        want.append((lot, 1, "".join(header)))
        n, total = 0, 0
        for i, r in enumerate(recs, start=1):
            if r[:3] != "200":
                continue
            n += 1
            line = list(r.ljust(240))
            if codes.get((lot, i)) is not None:
                put(line, 112, codes[(lot, i)])
            want.append((lot, n + 1, "".join(line)))
            amount = r[50:62].strip(STRIP)
            total += int(amount) if re.fullmatch(r"[0-9]+", amount) else 0
        trailer = blank()
        put(trailer, 1, "300")
        put(trailer, 14, f"{n:08d}")
        put(trailer, 22, f"{total:017d}")
        put(trailer, 39, "03")
        want.append((lot, n + 2, "".join(trailer)))
    assert spark_rows(jobs.mirror_return(spark, tables_dir)) == rows(want)


def test_exception_return(spark, case):
    tables_dir, model = case
    coded = sorted((r for r in model.reconcile_by_lot() if r[3] in ("16", "17")), key=lambda r: r[5])
    want = []
    for lot in model.pairs():
        header = blank()
        for start, text in ((1, "1"), (2, "0000001"), (9, "03"), (11, "254"), (14, "01"),
                            (16, RUN_DATE), (24, "03"), (26, RUN_DATE[:6]), (32, "CONPAG"),
                            (95, "000001")):
            put(header, start, text)
        want.append((lot, 1, "".join(header)))
        n, total = 0, 0
        for _, _, nb, code, valor, _ in (r for r in coded if r[0] == lot):
            n += 1
            digits = re.sub(r"[^0-9]", "", valor)
            cents = int(digits) if digits else 0
            total += cents
            line = blank()
            for start, text in ((1, "2"), (2, f"{n + 1:07d}"), (9, nb), (19, "20250228"),
                                (27, "20250201"), (35, "01"), (37, RUN_DATE), (45, "000001"),
                                (51, f"{cents:012d}"), (63, "8"), (64, "20250331"), (112, code),
                                (114, "01")):
                put(line, start, text)
            want.append((lot, n + 1, "".join(line)))
        trailer = blank()
        for start, text in ((1, "3"), (2, f"{n + 2:07d}"), (9, "03"), (11, "254"), (14, f"{n:08d}"),
                            (22, f"{total:017d}"), (39, "03"), (41, f"{n:08d}"),
                            (49, f"{total:017d}"), (66, "0" * 75)):
            put(trailer, start, text)
        want.append((lot, n + 2, "".join(trailer)))
    got = spark_rows(jobs.exception_return(spark, tables_dir, run_date=RUN_DATE))
    assert got == rows(want)
