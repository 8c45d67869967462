"""The payments table and the reconciliation of unpaired payment files, against the plain model."""

from __future__ import annotations

import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paybatch.plans import jobs, payments
from paybatch.plans.inbound import Inbound
from tests.fixtures import detail, write_tables
from tests.helpers import norm, spark_rows
from tests.model import DATA_SUFFIXES, STRIP, Model, suffix


@pytest.fixture(scope="module", params=["sf0.001", "sf0.01", "odd"])
def case(request, data_root):
    tables_dir = os.path.join(data_root, request.param)
    return tables_dir, Model(tables_dir)


def rows(items) -> Counter:
    return Counter(tuple(norm(v) for v in item) for item in items)


def named(model, word, *without):
    return [f for f, n in model.names.items() if suffix(n) in DATA_SUFFIXES and word in n.upper()
            and not any(w in n.upper() for w in (*without, "RET11"))]


def test_load_payments(spark, case):
    tables_dir, model = case
    months = {r.file_id: r.mtime.date().replace(day=1) for r in model.payloads.itertuples()}
    want = [(f, d["ord"], model.lots[f], months[f], d["lote"], d["nb"], d["conta"], int(d["valor"].strip(STRIP)))
            for f in named(model, "MAC") for d in model.file_details(f)
            if re.fullmatch("[0-9]+", d["valor"].strip(STRIP))]
    assert want
    assert spark_rows(jobs.load_payments(spark, tables_dir)) == rows(want)


def test_reconcile_unpaired_payments(spark, case):
    tables_dir, model = case
    paired = {f for pair in model.pairs().values() for f in pair}
    mtime = dict(zip(model.payloads.file_id, model.payloads.mtime))
    grants = {}
    for f in sorted(named(model, "CON", "MAC"), key=lambda f: (mtime[f], f)):
        grants |= {key: (f, d) for key, d in model.dedupe(f).items()}
    want = []
    for f in set(named(model, "MAC")) - paired:
        for key, d in model.dedupe(f).items():
            grant, g = grants.get(key, (None, None))
            code = ("99" if g is None else "16" if key[0] == "20" and d["conta"] != g["conta"]
                    else "17" if key[0] == "21" and d["cpf"] != g["cpf"] else None)
            if code:
                want.append((f, *key, model.lots[f], code, d["valor"], d["ord"], grant))
    assert spark_rows(jobs.reconcile_unpaired_payments(spark, tables_dir)) == rows(want)


def made_up_file(*amounts):
    lines = [detail("20", f"70000000{i:02d}", "12", "0001234567", amount) for i, amount in enumerate(amounts)]
    return "\n".join(["1".ljust(240), *lines, "3".ljust(240)]).encode()


def test_loading_again_replaces_a_file(spark, tmp_path):
    folder = str(tmp_path / "payments")
    first = write_tables(str(tmp_path / "a"), [
        (1, 5, "HMLMAC12.A.txt", made_up_file("000000000100", "            ", "00000000-200")),
        (2, 5, "HMLMAC12.B.txt", made_up_file("000000000300")), (3, 5, "HMLMAC12.C.txt", None),
        (4, 5, "HMLCON12.A.txt", made_up_file("000000000900"))])
    amounts = lambda: sorted((r.file_id, r.cents) for r in payments.payments(spark, folder).collect())
    rejected = lambda: sorted((r.file_id, r.ord or 0, r.reason) for r in payments.quarantine(spark, folder).collect())
    assert payments.payments(spark, folder).count() == 0
    for version in (1, 2):  # a second load of the same files changes nothing
        payments.load_payments(Inbound(spark, first), folder, version)
        assert amounts() == [(1, 100), (2, 300)]
        assert rejected() == [(1, 2, "blank_amount"), (1, 3, "amount_not_numeric"), (3, 0, "unreadable")]
    # file 1 comes anew with other rows, file 2 without any; file 3 is not loaded again
    second = write_tables(str(tmp_path / "b"), [
        (1, 5, "HMLMAC12.A.txt", made_up_file("000000000500", "000000000600")), (2, 5, "HMLMAC12.B.txt", b"")])
    payments.load_payments(Inbound(spark, second), folder, 3)
    assert amounts() == [(1, 500), (1, 600)] and rejected() == [(3, 0, "unreadable")]
    # one file only, although the area holds two
    only = spark.range(2, 3).select(F.col("id").alias("file_id"))
    payments.load_payments(Inbound(spark, first, only_files=only), folder, 4)
    assert amounts() == [(1, 500), (1, 600), (2, 300)]


def test_a_load_that_stopped_is_not_seen(spark, tmp_path):
    folder = str(tmp_path / "payments")
    area = write_tables(str(tmp_path / "a"), [(1, 5, "HMLMAC12.A.txt", made_up_file("000000000100"))])
    payments.load_payments(Inbound(spark, area), folder, 1)
    # the rows of a second load were written, but not the keys that make them count
    payments.payment_details(Inbound(spark, area)).write.partitionBy("accepted", "month").parquet(f"{folder}/rows/version=2")
    assert [r.cents for r in payments.payments(spark, folder).collect()] == [100]
    payments.load_payments(Inbound(spark, area), folder, 2)
    assert [r.cents for r in payments.payments(spark, folder).collect()] == [100]


def test_double_payments(spark, case):
    tables_dir, _ = case
    groups = {}
    for r in jobs.load_payments(spark, tables_dir).collect():
        groups.setdefault((r.month, r.lote, r.nb), []).append(r)
    want = [(*key, len(g), len({r.file_id for r in g}), sum(r.cents for r in g), sorted({r.file_id for r in g}))
            for key, g in groups.items() if len(g) > 1]
    assert want
    assert spark_rows(jobs.double_payments(spark, tables_dir)) == rows(want)
