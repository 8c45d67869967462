"""The intake stream over several micro-batches, stopped in one of them and started again."""

from __future__ import annotations

import datetime

import pandas as pd
import pytest
from paybatch.streaming import intake
from tests.fixtures import _to_parquet, golden_pair, write_tables

DAY = datetime.datetime(2026, 3, 1)
#: Three micro-batches of (file_id, lot_id, hour seen).
BATCHES = [
    [(1, 7, 10), (3, 8, 1), (4, 8, 3), (5, 9, 1)],  # lot 8 is done at 3
    [(1, 7, 2), (3, 8, 1), (6, 9, 2)],  # an earlier sighting of file 1, a repeated one, and lot 9 done at 2
    [(2, 7, 5), (4, 8, 3), (5, 9, 0)],  # lot 7 is done at 5, not at 10
]


@pytest.fixture
def area(tmp_path):
    mac, con = (text.encode() for text in golden_pair())
    folder = write_tables(str(tmp_path / "tables"), [
        (file_id, lot, f"HML{role}12.L{lot}_final.d", mac if role == "MAC" else con)
        for file_id, lot, role in [(1, 7, "MAC"), (2, 7, "CON"), (3, 8, "MAC"), (4, 8, "CON"), (5, 9, "MAC"), (6, 9, "CON")]],
        lot_ledger=pd.DataFrame({"lot_id": [99], "ts": [DAY], "mac": [""], "con": [""], "status": ["OK"]}))
    events = tmp_path / "tables" / "file_events.parquet"
    events.mkdir()
    for number, batch in enumerate(BATCHES):
        seen = [DAY + datetime.timedelta(hours=h) for *_, h in batch]
        _to_parquet(pd.DataFrame({
            "file_id": [f for f, *_ in batch], "lot_id": [lot for _, lot, _ in batch], "path": "", "event": "created",
            "event_ts": seen, "seen_ts": seen}), str(events / f"part-{number}.parquet"))
    return folder


def done_hours(spark, out):
    return sorted((r.lot_id, r.mac_file_id, r.con_file_id, r.done_ts.hour) for r in intake.watch_inbound_lots(spark, out).collect())


def test_files_are_validated_once_over_several_batches(spark, area, tmp_path):
    out = str(tmp_path / "out")
    intake.file_validation_stream(spark, area, out, max_files_per_trigger=1)
    found = {r.file_id: r.first_seen_ts.hour for r in intake.stream_file_validation(spark, out).collect()}
    assert found == {1: 2, 2: 5, 3: 1, 4: 3, 5: 0, 6: 2}
    assert sorted(r.file_id for r in spark.read.parquet(f"{out}/reports").collect()) == [1, 2, 3, 4, 5, 6]
