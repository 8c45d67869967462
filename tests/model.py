"""A plain-Python model of the file rules, written independently for tests.

It reads whole tables with pandas and applies the rules file by file, the
slow and obvious way, so the Spark jobs can be compared with it row for row.
"""

from __future__ import annotations

import datetime
import io
import os
import re
import zipfile
from decimal import Decimal

import pandas as pd

SEPARATORS = re.compile(r"[\n\r\x0b\x0c\x1c\x1d\x1e]")
STRIP = " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f"
DATA_SUFFIXES = (".zip", ".txt", ".d")


def load(tables_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(tables_dir, f"{name}.parquet"))


def suffix(name: str) -> str:
    m = re.match(r"^.+(\.[^.]+)$", name, re.S)
    return m.group(1).lower() if m else ""


def expand(content):
    """(from_zip, member, data, error) of one payload."""
    if content is None:
        return False, None, None, "unreadable"
    content = bytes(content)
    if content[:4] != b"PK\x03\x04":
        return False, None, content, None
    try:
        zf = zipfile.ZipFile(io.BytesIO(content))
        members = {}
        for info in zf.infolist():
            if info.filename.endswith("/"):
                continue
            members[info.filename.split("/")[-1]] = zf.read(info)
    except Exception:
        return True, None, None, "zip_corrupt"
    if not members:
        return True, None, None, "zip_empty"
    names = list(members)
    chosen = next((n for n in names if n.lower().endswith(".d")), names[0])
    return True, chosen, members[chosen], None


def sanitize(data: bytes):
    if data[:3] == b"\xef\xbb\xbf":
        data = data[3:]
    text = "".join(chr(b) if b < 128 else "?" for b in data)
    return text, [b for b in data if b > 127]


def frame(text: str) -> list[str]:
    if SEPARATORS.search(text):
        return [p for p in SEPARATORS.split(text) if p != ""]
    if text and len(text) % 240 == 0:
        return [text[i:i + 240] for i in range(0, len(text), 240)]
    return [text] if text else []


def type1_count(text: str) -> int:
    return sum(1 for p in re.split(r"[\n\r]", text) if p.strip().startswith("2"))


def charset(name: str, data: bytes):
    if data[:3] == b"\xef\xbb\xbf":
        data = data[3:]
    n_l = type1_count(data.decode("latin-1"))
    n_c = type1_count(data.decode("cp500"))
    low = name.lower()
    if "mac" in low or "con" in low:
        cs = "latin-1" if n_l > 0 else ("cp500" if n_c > 0 else "latin-1")
    else:
        cs = "cp500" if n_c > n_l else "latin-1"
    return n_l, n_c, cs


def details(data: bytes, cs: str):
    text = data.decode("latin-1" if cs == "latin-1" else "cp500")
    out = []
    for piece in re.split(r"[\n\r]", text):
        if piece == "" or not piece.strip().startswith("2"):
            continue
        line = piece.ljust(240)
        out.append(dict(ord=len(out) + 1, lote=line[8:10], nb=line[10:20], cpf=line[48:59],
                        valor=line[50:62], conta=line[82:92], line=line))
    return out


def date_rule(raw: str):
    v = raw.strip(STRIP)
    if v == "":
        return None, "blank_date"
    if re.fullmatch(r"[0-9]{8}", v):
        try:
            d = datetime.date(int(v[:4]), int(v[4:6]), int(v[6:8]))
            return d, None
        except ValueError:
            pass
    return None, "bad_date"


def number_rule(raw: str):
    v = raw.strip(STRIP)
    if v == "":
        return None, "blank_number"
    if not re.fullmatch(r"[0-9]+", v):
        return None, "not_numeric"
    return int(v), None


class Model:
    """Derived tables of one inbound folder, computed file by file."""

    def __init__(self, tables_dir: str):
        self.payloads = load(tables_dir, "payloads")
        self.expanded = {}
        self.records = {}
        self.names = dict(zip(self.payloads.file_id, self.payloads.name))
        self.lots = dict(zip(self.payloads.file_id, self.payloads.lot_id))
        for row in self.payloads.itertuples():
            fz, member, data, err = expand(row.content)
            self.expanded[row.file_id] = (fz, member, data, err)
            if err is None:
                text, _ = sanitize(data)
                self.records[row.file_id] = frame(text)

    def pairs(self):
        by_lot = {}
        for fid, name in self.names.items():
            if suffix(name) in DATA_SUFFIXES:
                by_lot.setdefault(self.lots[fid], []).append((name, fid))
        out = {}
        for lot, files in by_lot.items():
            macs = sorted(f for f in files if "MAC" in f[0].upper())
            cons = sorted(f for f in files if "CON" in f[0].upper())
            if not macs or not cons:
                continue
            exact = None
            for m in macs:
                twins = sorted(c for c in cons if c[0].upper() == m[0].upper().replace("MAC", "CON"))
                if twins:
                    exact = (m[1], twins[0][1])
                    break
            out[lot] = exact if exact else (macs[0][1], cons[0][1])
        return out

    def file_details(self, fid):
        data = self.expanded[fid][2]
        if data is None:
            return []
        return details(data, charset(self.names[fid], data)[2])

    def dedupe(self, fid):
        groups = {}
        for d in self.file_details(fid):
            key = (d["lote"], d["nb"])
            if key not in groups:
                groups[key] = dict(d, n_seen=1)
            else:
                g = groups[key]
                g.update(cpf=d["cpf"], valor=d["valor"], conta=d["conta"], line=d["line"])
                g["n_seen"] += 1
        return groups

    def reconcile_by_lot(self):
        out = []
        for lot, (mac, con) in self.pairs().items():
            m, c = self.dedupe(mac), self.dedupe(con)
            for key, d in m.items():
                if key not in c:
                    code = "99"
                elif key[0] == "20" and d["conta"] != c[key]["conta"]:
                    code = "16"
                elif key[0] == "21" and d["cpf"] != c[key]["cpf"]:
                    code = "17"
                else:
                    continue
                out.append((lot, key[0], key[1], code, d["valor"], d["ord"]))
        return out

    def reconcile_by_benefit(self):
        out = []
        for lot, (mac, con) in self.pairs().items():
            last = {}
            for i, r in enumerate(self.records.get(con, []), start=1):
                if r[:3] == "200":
                    last[r[10:20]] = (r[48:59], r[82:92])
            for i, r in enumerate(self.records.get(mac, []), start=1):
                if r[:3] != "200":
                    continue
                nb, cpf, conta = r[10:20], r[48:59], r[82:92]
                c = last.get(nb)
                code = None
                if c is not None and not (cpf == "0" * 11 and c[0] == "0" * 11):
                    if cpf != c[0] and conta != c[1]:
                        code = "16"
                    elif cpf != c[0] and (conta != "0" * 10 or c[1] != "0" * 10):
                        code = "17"
                out.append((lot, i, nb, c is not None, code))
        return out

    def envelope(self, fid):
        recs = self.records[fid]
        types = [r[:3] for r in recs]
        counts = (len(recs), types.count("100"), types.count("200"), types.count("300"))
        if not recs:
            return counts, ["empty_file"]
        rules = []
        if counts[1] == 0:
            rules.append("no_header")
        if counts[2] == 0:
            rules.append("no_detail")
        if counts[3] == 0:
            rules.append("no_trailer")
        if types[-1] != "300":
            rules.append("last_not_trailer")
        return counts, rules

    def control_totals(self, fid):
        recs = self.records[fid]
        n = 0
        total = Decimal(0)
        trailer = None
        for r in recs:
            if r[:3] == "200":
                n += 1
                v, _ = number_rule(r[17:32])
                total += v or 0
            elif r[:3] == "300" and trailer is None:
                trailer = r
        tc = ts = None
        if trailer is not None:
            tc, _ = number_rule(trailer[9:17])
            ts, _ = number_rule(trailer[17:32])
        return n, total, tc, ts

    def order_issues(self, fid):
        out = []
        seen_t = seen_h = False
        for i, r in enumerate(self.records[fid], start=1):
            t = r[:3]
            if t == "100":
                if i != 1:
                    out.append((i, "header_not_first"))
                if seen_t:
                    out.append((i, "header_after_trailer"))
            elif t == "200":
                if seen_t:
                    out.append((i, "detail_after_trailer"))
            elif t == "300":
                if seen_t:
                    out.append((i, "extra_trailer"))
                if not seen_h:
                    out.append((i, "trailer_before_header"))
            seen_h |= t == "100"
            seen_t |= t == "300"
        return out
