"""Small inbound tables built by tests.

Every value here is made up for the tests: names, benefit numbers, tax-id
prefixes and accounts are synthetic.
"""

from __future__ import annotations

import datetime
import io
import os
import zipfile

import pandas as pd

LOT = 900


def detail(lote: str, nb: str, cpf2: str, conta: str, valor: str = "000000001234") -> str:
    """A type1 detail: '2' in column 1, lote 9-10, nb 11-20, cpf 49-50, valor 51-62, conta 83-92."""
    line = [" "] * 240
    line[0] = "2"

    def put(start: int, text: str) -> None:
        line[start - 1:start - 1 + len(text)] = list(text)

    put(9, lote)
    put(11, nb)
    put(49, cpf2)
    put(51, valor)
    put(83, conta)
    return "".join(line)


def golden_pair() -> tuple[str, str]:
    """The ten-detail MAC and CON pair: CPF differs, account differs, both, seven alike."""
    rows = [("21", "7000000001", "22", "0001234567"),
            ("20", "7000000002", "12", "0011234567"),
            ("21", "7000000003", "22", "0011234567")]
    for k in range(4, 11):
        rows.append(("20" if k % 2 == 0 else "21", f"70000000{k:02d}", "12", "0001234567"))
    header, trailer = "1".ljust(240), "3".ljust(240)
    mac = [header] + [detail(*r) for r in rows] + [trailer]
    con = [header] + [detail(r[0], r[1], "12", "0001234567") for r in rows] + [trailer]
    return "\n".join(mac), "\n".join(con)


def zip_bytes(members: list[tuple[str, bytes]]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members:
            zf.writestr(name, data)
    return buf.getvalue()


def _to_parquet(frame: pd.DataFrame, path: str) -> None:
    """Write with microsecond timestamps, the unit Spark reads."""
    frame.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)


def write_tables(folder: str, files: list[tuple[int, int, str, bytes | None]],
                 lots: list[tuple[int, str]] | None = None, **tables: pd.DataFrame) -> str:
    """Write a payloads table (file_id, lot_id, name, content) and friends under ``folder``."""
    os.makedirs(folder, exist_ok=True)
    ts = datetime.datetime(2026, 3, 1, 12, 0, 0)
    lots = lots or sorted({(lot, f"/in/lot_{lot}") for _, lot, _, _ in files})
    lot_paths = dict(lots)
    payloads = pd.DataFrame({
        "file_id": [f[0] for f in files],
        "lot_id": [f[1] for f in files],
        "path": [f"{lot_paths.get(f[1], '/in')}/{f[2]}" for f in files],
        "name": [f[2] for f in files],
        "size_bytes": [None if f[3] is None else len(f[3]) for f in files],
        "mtime": [ts] * len(files),
        "content": [f[3] for f in files],
        "read_error": [("unreadable" if f[3] is None else None) for f in files],
    })
    payloads["size_bytes"] = payloads["size_bytes"].astype("Int64")
    _to_parquet(payloads, os.path.join(folder, "payloads.parquet"))
    _to_parquet(pd.DataFrame({"lot_id": [lot for lot, _ in lots], "lot_path": [p for _, p in lots],
                              "created_ts": [ts] * len(lots)}), os.path.join(folder, "lots.parquet"))
    for name, frame in tables.items():
        _to_parquet(frame, os.path.join(folder, f"{name}.parquet"))
    return folder
