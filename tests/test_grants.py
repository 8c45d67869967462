"""The history of grants against the plain model, and files that are loaded late or twice."""

from __future__ import annotations

import os

import pytest

from paybatch.plans import grants, jobs
from paybatch.plans.inbound import Inbound
from tests.helpers import norm, spark_rows
from tests.model import Model
from tests.test_payments import named, rows


def history(model):
    mtime = dict(zip(model.payloads.file_id, model.payloads.mtime))
    versions = {}
    for f in sorted(named(model, "CON", "MAC"), key=lambda f: (mtime[f], f)):
        for key, d in model.dedupe(f).items():
            values = (d["cpf"], d["valor"], d["conta"])
            kept = versions.setdefault(key, [])
            if not kept or kept[-1][1] != values:
                kept.append((f, values))
    return rows((*key, f, *values, mtime[f].to_pydatetime(), mtime[after[0]].to_pydatetime() if after else None)
                for key, kept in versions.items() for (f, values), after in zip(kept, [*kept[1:], None]))


@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_grant_history(spark, data_root, which):
    tables_dir = os.path.join(data_root, which)
    want = history(Model(tables_dir))
    assert want and spark_rows(jobs.grant_history(spark, tables_dir)) == want


def test_order_of_loading_does_not_matter(spark, data_root, tmp_path):
    tables_dir = os.path.join(data_root, "sf0.01")
    listing = Inbound(spark, tables_dir).listing.select("file_id")
    for version, some in enumerate(["file_id % 2 = 1", "file_id % 2 = 0", "file_id % 3 = 0"]):
        grants.load_grants(Inbound(spark, tables_dir, only_files=listing.filter(some)), str(tmp_path), version)
    found = grants.grant_history(spark, str(tmp_path))
    assert spark_rows(found) == history(Model(tables_dir))
    day = found.agg({"valid_from": "max"}).first()[0].date()
    assert grants.valid_on(found, str(day)).count() == found.select("lote", "nb").distinct().count()
