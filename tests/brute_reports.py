"""Brute-force, row-at-a-time statement of the report rules, used only to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict

import pyarrow.parquet as pq

UA = ["січень", "лютий", "березень", "квітень", "травень", "червень", "липень", "серпень", "вересень", "жовтень", "листопад", "грудень"]
EN = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]
EN_ANY = {**{n: i + 1 for i, n in enumerate(EN)}, **{n[:3]: i + 1 for i, n in enumerate(EN)}}


def load(source_dir, name):
    return pq.read_table(f"{source_dir}/{name}.parquet").to_pylist()


def compacted(source_dir, files=None):
    rows = {}
    for r in load(source_dir, "report_cells"):
        if files is not None and r["file_path"] not in files:
            continue
        rows[(r["file_path"], r["sheet_idx"], r["row_idx"])] = r["cells"]
    sheets = defaultdict(list)
    for key, cells in rows.items():
        if any(c is not None for c in cells):
            sheets[key[:2]].append((key[2], cells))
    out = {}
    for sheet, srows in sheets.items():
        used = sorted({i for _, cells in srows for i, c in enumerate(cells) if c is not None})
        for idx, cells in srows:
            out[(*sheet, idx)] = [cells[i] if i < len(cells) else None for i in used]
    return out


def line_of(cells):
    return " ".join(c.strip().lower() for c in cells if c is not None)


def headers(comp):
    by_sheet = defaultdict(list)
    for (f, s, r), cells in comp.items():
        by_sheet[(f, s)].append((r, cells))
    out = {}
    for sheet, rows in by_sheet.items():
        for r, cells in sorted(rows)[:10]:
            line = line_of(cells)
            if (("рік" in line) or ("year" in line)) and (("місяц" in line) or ("month" in line)) and any(t in line for t in ("кількість", "відвідувач", "visitors")):
                out[sheet] = (r, cells)
                break
    return out


def _leftmost(h, pred):
    for i, x in enumerate(h):
        if x is not None and pred(x):
            return i + 1
    return None


def roles(hdrs):
    out = {}
    fem = ("жін", "жiн", "female", "women")
    mal = ("чолов", "male", "men")
    cnt = ("кількість", "відвідувач", "visitors")
    for sheet, (r, header) in hdrs.items():
        h = [None if c is None else c.strip().lower() for c in header]
        is_f = lambda x: any(t in x for t in fem)
        is_m = lambda x: any(t in x for t in mal)
        is_c = lambda x: any(t in x for t in cnt)
        year = _leftmost(h, lambda x: "рік" in x or x == "year")
        month = _leftmost(h, lambda x: "місяц" in x or x == "month")
        total = _leftmost(h, lambda x: is_c(x) and not is_f(x) and not is_m(x)) or _leftmost(h, is_c)
        female = _leftmost(h, is_f)
        male = _leftmost(h, lambda x: is_m(x) and not is_f(x))
        if month is not None and total is not None:
            out[sheet] = (r, year, month, total, female, male)
    return out


def extracted(comp, rls):
    out = {}
    for (f, s, r), cells in comp.items():
        role = rls.get((f, s))
        if role is None or r <= role[0]:
            continue
        texts = []
        for pos in role[1:]:
            texts.append(cells[pos - 1] if pos is not None and pos <= len(cells) else None)
        out[(f, s, r)] = (texts, cells)
    return out


def parse_count(text):
    if text is None:
        return None
    s = text
    for ch in (" ", "\u00a0", ",", "'", "\u2019"):
        s = s.replace(ch, "")
    s = s.strip()
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    v = float(s)
    if v != v or v in (float("inf"), float("-inf")):
        return None
    n = int(v)
    return n if -(2**31) <= n < 2**31 else None


def _date_month(y, m, d):
    try:
        dt.date(y, m, d)
        return m
    except ValueError:
        return None


def parse_month(text):
    if text is None:
        return None
    s = text.strip()
    low = s.lower()
    if re.fullmatch(r"[0-9]{1,2}", s):
        m = int(s)
        return m if 1 <= m <= 12 else None
    if low in UA:
        return UA.index(low) + 1
    m = re.fullmatch(r"([0-9]{1,2})([./-])([0-9]{1,2})\2([0-9]{4})", s)
    if m:
        return _date_month(int(m.group(4)), int(m.group(3)), int(m.group(1)))
    m = re.fullmatch(r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{2})", s)
    if m:
        return _date_month(2000 + int(m.group(3)), int(m.group(2)), int(m.group(1)))
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", s)
    if m:
        return _date_month(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})", s)
    if m:
        try:
            dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
            return int(m.group(2))
        except ValueError:
            return None
    m = re.fullmatch(r"([0-9]{4})-([0-9]{2})", s)
    if m:
        v = int(m.group(2))
        return v if 1 <= v <= 12 else None
    m = re.fullmatch(r"([0-9]{1,2})[./]([0-9]{4})", s)
    if m:
        v = int(m.group(1))
        return v if 1 <= v <= 12 else None
    m = re.fullmatch(r"([0-9]{1,2}) ([a-z]+) ([0-9]{4})", low)
    if m:
        if m.group(2) in EN:
            return _date_month(int(m.group(3)), EN.index(m.group(2)) + 1, int(m.group(1)))
        return None
    m = re.fullmatch(r"([a-z]+) ([0-9]{4})", low)
    if m:
        return EN_ANY.get(m.group(1))
    return EN_ANY.get(low)


def year_from_name(path):
    m = re.search(r"(19|20)[0-9]{2}", path.rsplit("/", 1)[-1])
    return int(m.group(0)) if m else None


def year_from_cell(text):
    if text is None:
        return None
    head = text[:4].strip()
    if re.fullmatch(r"[+-]?[0-9]+", head):
        return int(head)
    return None


def valued(source_dir, files=None):
    comp = compacted(source_dir, files)
    ext = extracted(comp, roles(headers(comp)))
    fyears = {r["file_path"]: year_from_name(r["file_path"]) for r in load(source_dir, "report_files")}
    out = {}
    for key, (texts, cells) in ext.items():
        y = year_from_cell(texts[0])
        if y is None:
            y = fyears.get(key[0])
        out[key] = dict(
            texts=texts,
            cells=cells,
            month=parse_month(texts[1]),
            year=y,
            total=parse_count(texts[2]),
            female=parse_count(texts[3]),
            male=parse_count(texts[4]),
        )
    return out


def reason(v):
    if v["month"] is None:
        return "no_month"
    if v["year"] is None or not 1 <= v["year"] <= 9999:
        return "no_year"
    if v["total"] is None:
        return "no_total"
    return None


def listed_files(source_dir):
    out = []
    for r in load(source_dir, "report_files"):
        base = r["file_path"].rsplit("/", 1)[-1]
        ext = base.rsplit(".", 1)[-1].lower() if "." in base else ""
        if ext in ("xlsx", "xls", "csv"):
            out.append((r["file_path"], ext, r["size_bytes"], r["modified_at"]))
    out.sort(key=lambda x: x[0])
    return [(*x, i + 1) for i, x in enumerate(out)]


def regions_by_file(source_dir):
    known = {}
    for r in load(source_dir, "locations"):
        known.setdefault(r["region"].strip().lower(), r["region"])
    out = {}
    for r in load(source_dir, "report_files"):
        tag = r["region_tag"]
        out[r["file_path"]] = None if tag is None else known.get(tag.strip().lower())
    return out


def batch(source_dir):
    files = {x[0] for x in listed_files(source_dir)}
    regions = regions_by_file(source_dir)
    recs = []
    for key, v in valued(source_dir, files).items():
        if reason(v) is None:
            recs.append((key, regions[key[0]], dt.date(v["year"], v["month"], 1), v["total"], v["female"], v["male"]))
    recs.sort(key=lambda x: x[0])
    return recs
