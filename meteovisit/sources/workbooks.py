"""Decoding landed visitor reports (xlsx, xls, csv) into the cell table.

Files are read with Spark's ``binaryFile`` source and decoded by a table
function, one file at a time, so the work spreads over the cluster by file and
a worker holds a few files, not a whole partition of them.
The result is the cell table ``file_path, sheet_idx, row_idx, cells``:
every sheet as a headerless grid, keeping physical row numbers and ragged
rows, which is what header detection needs.
"""

from __future__ import annotations

import sys
import csv
import datetime as dt
import io
import re
import zipfile
from collections import Counter
import xml.etree.ElementTree as ET

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meteovisit.operators.reports import REPORT_EXTENSIONS
from meteovisit.sources import legacy_xls

CELL_TABLE_SCHEMA = "file_path string, sheet_idx int, row_idx long, cells array<string>"

_MAIN_NS = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL_NS = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL_NS = "{http://schemas.openxmlformats.org/package/2006/relationships}"
_ZIP_MAGIC = b"PK\x03\x04"
_OLE2_MAGIC = b"\xd0\xcf\x11\xe0"
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")


def _any_case(extension: str) -> str:
    return "".join(f"[{c}{c.upper()}]" for c in extension)


def list_landing_files(spark: SparkSession, folder: str, recursive: bool = True) -> DataFrame:
    """Report files under ``folder`` (xlsx, xls, csv in any case); their bytes are read only if ``content`` is used.

    The names are matched while the folder is listed, so other files are never opened.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    return reader.option("pathGlobFilter", f"*.{{{','.join(map(_any_case, REPORT_EXTENSIONS))}}}").load(folder)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN_NS}t"))


def _render_number(text: str) -> str:
    """Whole numbers lose a trailing ``.0`` so a year reads 2021, not 2021.0."""
    try:
        value = float(text)
    except ValueError:
        return text
    if value.is_integer() and abs(value) < 1e15:
        return str(int(value))
    return text


# Built-in number formats that show dates or times (ECMA-376 numFmtId 14-22 and 45-47).
_BUILTIN_DATE_FORMATS = set(range(14, 23)) | {45, 46, 47}
_EXCEL_EPOCH = dt.date(1899, 12, 30)
# Workbooks that count days from 1904 show serials this much smaller.
_DAYS_TO_1904 = 1462


def _is_date_format(code: str) -> bool:
    """A custom format shows a date when, outside quotes and brackets, it uses day, month or year codes."""
    plain = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[dy]|m{3,}", plain)) or ("m" in plain and ("d" in plain or "y" in plain))


def _date_styles(z: zipfile.ZipFile, names: set) -> set[int]:
    """Indexes of cell styles (the ``s`` attribute) whose number format shows a date."""
    if "xl/styles.xml" not in names:
        return set()
    root = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(n.get("numFmtId")): n.get("formatCode", "") for n in root.iter(f"{_MAIN_NS}numFmt")}
    dated = set()
    xfs = root.find(f"{_MAIN_NS}cellXfs")
    for idx, xf in enumerate(xfs.findall(f"{_MAIN_NS}xf") if xfs is not None else []):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in _BUILTIN_DATE_FORMATS or (fmt in custom and _is_date_format(custom[fmt])):
            dated.add(idx)
    return dated


def _render_date(serial_text: str, from_1904: bool = False) -> str:
    """An Excel date serial as ``yyyy-MM-dd``, or ``yyyy-MM-dd HH:mm:ss`` with a time part."""
    serial = float(serial_text) + (_DAYS_TO_1904 if from_1904 else 0)
    day = _EXCEL_EPOCH + dt.timedelta(days=int(serial))
    seconds = round((serial - int(serial)) * 86400)
    if seconds:
        return (dt.datetime.combine(day, dt.time()) + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%d %H:%M:%S")
    return day.isoformat()


def xlsx_sheets(data: bytes):
    """Yield ``(sheet_idx, row_idx, cells)`` for every row of every sheet of an OOXML workbook.

    Numbers in date-formatted cells become ISO dates, so a month typed as a
    date reads like one.
    """
    z = zipfile.ZipFile(io.BytesIO(data))
    names = set(z.namelist())
    dated = _date_styles(z, names)
    shared = []
    if "xl/sharedStrings.xml" in names:
        root = ET.fromstring(z.read("xl/sharedStrings.xml"))
        shared = [_text_of(si) for si in root.iter(f"{_MAIN_NS}si")]
    rels = {}
    if "xl/_rels/workbook.xml.rels" in names:
        for rel in ET.fromstring(z.read("xl/_rels/workbook.xml.rels")).iter(f"{_PKG_REL_NS}Relationship"):
            target = rel.get("Target", "")
            rels[rel.get("Id")] = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
    workbook = ET.fromstring(z.read("xl/workbook.xml"))
    from_1904 = any(p.get("date1904") in ("1", "true") for p in workbook.iter(f"{_MAIN_NS}workbookPr"))
    for sheet_idx, sheet in enumerate(workbook.iter(f"{_MAIN_NS}sheet")):
        part = rels.get(sheet.get(f"{_REL_NS}id"), f"xl/worksheets/sheet{sheet_idx + 1}.xml")
        root = ET.fromstring(z.read(part))
        row_number = 0
        for row in root.iter(f"{_MAIN_NS}row"):
            row_number = int(row.get("r", row_number + 1))  # the reference is optional
            values = {}
            for c in row.iter(f"{_MAIN_NS}c"):
                m = _CELL_REF.match(c.get("r", ""))
                col = _column_index(m.group(1)) if m else max(values, default=-1) + 1
                kind = c.get("t", "n")
                v = c.find(f"{_MAIN_NS}v")
                if kind == "inlineStr":
                    node = c.find(f"{_MAIN_NS}is")
                    value = None if node is None else _text_of(node)
                elif v is None or v.text is None:
                    value = None
                elif kind == "s":
                    value = shared[int(v.text)]
                elif kind == "b":
                    value = "TRUE" if v.text == "1" else "FALSE"
                elif kind in ("str", "e"):
                    value = v.text
                elif int(c.get("s", "0")) in dated:
                    value = _render_date(v.text, from_1904)
                else:
                    value = _render_number(v.text)
                values[col] = value
            if not values:
                continue
            width = max(values) + 1
            cells = [values.get(i) for i in range(width)]
            yield sheet_idx, row_number - 1, cells


def xls_sheets(data: bytes):
    """Rows of every sheet of a legacy binary workbook, rendered as those of :func:`xlsx_sheets`."""
    def render(value):
        if not isinstance(value, tuple):
            return value
        number, shown_as = value
        dated = _is_date_format(shown_as) if isinstance(shown_as, str) else shown_as in _BUILTIN_DATE_FORMATS
        return _render_date(number) if dated else _render_number(repr(number))

    for sheet_idx, row_idx, values in legacy_xls.read_rows(data):
        yield sheet_idx, row_idx, [render(values.get(i)) for i in range(max(values) + 1)]


def csv_sheet(data: bytes, delimiter: str | None = None):
    """A CSV report as one sheet; empty fields are empty cells.  UTF-8 (with or without BOM), else cp1251.

    Without a ``delimiter`` it is guessed from the whole file.  Fields may be of any length.
    """
    try:
        text = data.decode("utf-8-sig")
    except UnicodeDecodeError:
        text = data.decode("cp1251")
    csv.field_size_limit(max(len(text), csv.field_size_limit()))
    for row_idx, row in enumerate(csv.reader(io.StringIO(text, newline=""), delimiter=delimiter or _guess_delimiter(text))):
        cells = [v if v != "" else None for v in row]
        while cells and cells[-1] is None:
            cells.pop()
        yield 0, row_idx, cells


def _guess_delimiter(text: str, candidates: str = ",;\t") -> str:
    """The candidate that makes the largest table: equally many fields in as many lines as possible.

    All lines count, so notes above a table don't decide; comma wins ties.
    """
    def table_size(delimiter: str) -> int:
        widths = Counter(len(row) for row in csv.reader(io.StringIO(text, newline=""), delimiter=delimiter))
        return max(((width - 1) * rows for width, rows in widths.items()), default=0)

    return max(candidates, key=table_size)


def decode_file(data: bytes, delimiter: str | None = None):
    """Rows of one report file, chosen by its content: zip or OLE2 signature, else CSV."""
    if data[:4] == _ZIP_MAGIC:
        return xlsx_sheets(data)
    if data[:4] == _OLE2_MAGIC:
        return xls_sheets(data)
    return csv_sheet(data, delimiter)


def decode_workbooks(files: DataFrame, strip_prefix: str | None = None, delimiter: str | None = ",") -> DataFrame:
    """Decode ``binaryFile`` rows (``path``, ``content``) into the cell table.

    ``file_path`` is the file's path with ``strip_prefix`` removed, so it
    matches the file listing the reports were catalogued under.  CSV files
    use ``delimiter``; with None it is guessed file by file.  Files that
    can't be decoded give no rows; :func:`undecodable_files` lists them.
    """
    return decode_with_reasons(files, strip_prefix, delimiter).where("reason IS NULL").drop("reason")


def undecodable_files(files: DataFrame, strip_prefix: str | None = None, delimiter: str | None = ",") -> DataFrame:
    """``file_path`` and ``reason`` of the files that :func:`decode_workbooks` leaves out."""
    return decode_with_reasons(files, strip_prefix, delimiter).where("reason IS NOT NULL").select("file_path", "reason")


class _DecodeReport:
    """Table function: the rows of one file, or a single row with the reason why it can't be decoded."""

    def eval(self, path: str, content: bytes, delimiter: str | None):
        try:
            rows = list(decode_file(bytes(content), delimiter))
        except Exception as error:  # whatever a damaged upload does to a parser, the other files go on
            yield path, -1, -1, [], f"{type(error).__name__}: {error}"
        else:
            for row in rows:
                yield path, *row, None


def decode_with_reasons(files: DataFrame, strip_prefix: str | None = None, delimiter: str | None = ",") -> DataFrame:
    """The cell table with ``reason``: NULL, or why a file, then a single row without cells, can't be decoded."""
    name = F.col("path")
    if strip_prefix:
        name = F.when(name.startswith(strip_prefix), F.substring(name, len(strip_prefix) + 1, 1 << 30)).otherwise(name)
    decode = F.udtf(_DecodeReport, returnType=f"{CELL_TABLE_SCHEMA}, reason string")
    named = files.select(name.alias("name"), "content")
    rows = decode(F.col("name").outer(), F.col("content").outer(), F.lit(delimiter).cast("string"))
    return named.lateralJoin(rows).drop("name", "content")


def decode_report_folder(spark: SparkSession, folder: str, recursive: bool = True, delimiter: str | None = ",") -> DataFrame:
    """Every sheet of every report under ``folder``; ``file_path`` is relative to the folder."""
    files = list_landing_files(spark, folder, recursive)
    return decode_workbooks(files, _folder_uri(spark, folder), delimiter)


def _folder_uri(spark: SparkSession, folder: str) -> str:
    """The folder as ``binaryFile`` spells paths (a qualified URI ending in a slash)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p).toString()).rstrip("/") + "/"


# Tasks run this module's functions in Python workers; shipping them by value
# means a worker does not need the package on its own import path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
