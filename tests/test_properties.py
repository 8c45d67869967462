"""Properties that hold whatever the data: repair fixed points, well-formed
repaired batches, results that do not depend on partition counts, and return
files that parse back to the rows they were written from."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from paybatch.plans import jobs
from tests.helpers import spark_rows

RUN_DATE = "20260101"


@pytest.mark.parametrize("which", ["small_dir", "mid_dir"])
def test_repaired_batches_are_fixed_points(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    rows = jobs.repair_until_stable(spark, tables_dir, run_date=RUN_DATE).collect()
    assert rows
    assert all(r.stable and r.rounds == 0 for r in rows)


def test_repaired_batches_are_well_formed(spark, small_dir):
    rows = jobs.repair_batches(spark, small_dir, run_date=RUN_DATE).collect()
    batches = defaultdict(list)
    for r in rows:
        if not r.overflow:
            batches[(r.file_id, r.batch_no)].append((r.line_no, r.line))
    assert batches
    for lines in batches.values():
        lines.sort()
        numbers = [n for n, _ in lines]
        assert numbers == list(range(1, len(lines) + 1))
        texts = [t for _, t in lines]
        assert all(len(t) == 240 for t in texts)
        assert texts[0].startswith("100")
        details = texts[1:-1]
        trailer = texts[-1]
        assert all(t[:3] == "200" for t in details)
        assert int(trailer[9:17]) == len(details)
        amounts = [d[17:32].strip() for d in details]
        assert int(trailer[17:32]) == sum(int(a) for a in amounts if a.isdigit())
        header_date = texts[0][9:17]
        assert header_date.isdigit() and len(header_date) == 8


@pytest.mark.parametrize("name", ["reconcile_by_lot", "dedupe_last_wins", "split_sub_batches",
                                  "check_envelope", "run_summary"])
def test_results_do_not_depend_on_partitions(spark, small_dir, name):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(spark_rows(getattr(jobs, name)(spark, small_dir)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_exception_return_parses_back_to_its_rows(spark, mid_dir):
    coded = Counter()
    for r in jobs.exceptions_csv(spark, mid_dir).collect():
        coded[(r.lot_id, r.nb, int(r.valor or 0), r.cs_ocorrencia)] += 1
    parsed = Counter()
    trailers = {}
    lines = defaultdict(list)
    for r in jobs.exception_return(spark, mid_dir, run_date=RUN_DATE).collect():
        lines[r.lot_id].append((r.line_no, r.line))
    for lot, items in lines.items():
        items.sort()
        body = [line for _, line in items]
        assert body[0][0] == "1" and body[-1][0] == "3"
        for line in body[1:-1]:
            parsed[(lot, line[8:18], int(line[50:62]), line[111:113])] += 1
        trailers[lot] = (int(body[-1][13:21]), int(body[-1][21:38]), len(body) - 2,
                         sum(int(line[50:62]) for line in body[1:-1]))
    assert parsed == coded
    for count, total, n, cents in trailers.values():
        assert (count, total) == (n, cents)
