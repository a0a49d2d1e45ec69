"""Workbook decoding: shared strings, numbers, sparse cells, csv dialects and encodings."""

import io
import os
import zipfile

from meteovisit.sources.workbooks import (
    csv_sheet, decode_report_folder, decode_workbooks, list_landing_files, undecodable_files, xlsx_sheets,
)

_WB = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
       'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
       '<sheet name="A" sheetId="1" r:id="rId1"/><sheet name="B" sheetId="2" r:id="rId2"/></sheets></workbook>')
_RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
         '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/>'
         '<Relationship Id="rId2" Type="worksheet" Target="/xl/worksheets/other.xml"/></Relationships>')
_SST = ('<sst xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
        '<si><t>Рік</t></si><si><r><t>Місяць</t></r><r><t xml:space="preserve"> звіту</t></r></si><si><t>Кількість</t></si></sst>')
_S1 = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
       '<row r="1"><c r="A1" t="inlineStr"><is><t>Звіт</t></is></c></row>'
       '<row r="3"><c r="A3" t="s"><v>0</v></c><c r="B3" t="s"><v>1</v></c><c r="C3" t="s"><v>2</v></c></row>'
       '<row r="4"><c r="A4"><v>2021</v></c><c r="B4"><v>3.0</v></c><c r="D4"><v>1234.5</v></c></row>'
       '</sheetData></worksheet>')
_S2 = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
       '<row r="2"><c r="B2" t="b"><v>1</v></c><c r="C2" t="str"><v>x</v></c></row></sheetData></worksheet>')


def _workbook() -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", _WB)
        z.writestr("xl/_rels/workbook.xml.rels", _RELS)
        z.writestr("xl/sharedStrings.xml", _SST)
        z.writestr("xl/worksheets/sheet1.xml", _S1)
        z.writestr("xl/worksheets/other.xml", _S2)
    return buf.getvalue()


def test_xlsx_rows_keep_positions_and_render_whole_numbers():
    rows = list(xlsx_sheets(_workbook()))
    assert rows == [
        (0, 0, ["Звіт"]),
        (0, 2, ["Рік", "Місяць звіту", "Кількість"]),
        (0, 3, ["2021", "3", None, "1234.5"]),
        (1, 1, [None, "TRUE", "x"]),
    ]


def test_csv_dialect_encoding_and_blank_lines():
    text = "Рік;Місяць;Кількість\r\n\r\n2021;Січень;\"1 234\"\r\n;;\r\n"
    rows = list(csv_sheet(text.encode("cp1251")))
    assert rows == [(0, 0, ["Рік", "Місяць", "Кількість"]), (0, 1, []), (0, 2, ["2021", "Січень", "1 234"]), (0, 3, [])]


def test_folder_decoding_uses_relative_paths_and_skips_other_files(spark, scratch_dir):
    os.makedirs(os.path.join(scratch_dir, "zavilmi"))
    with open(os.path.join(scratch_dir, "zavilmi", "visitors_2021.XLSX"), "wb") as fh:
        fh.write(_workbook())
    with open(os.path.join(scratch_dir, "report_2022.csv"), "wb") as fh:
        fh.write("Year,Month,Visitors\n2022,1,5\n".encode("utf-8"))
    with open(os.path.join(scratch_dir, "readme.txt"), "wb") as fh:
        fh.write(b"not a report")
    got = {(r["file_path"], r["sheet_idx"], r["row_idx"]): r["cells"] for r in decode_report_folder(spark, scratch_dir).collect()}
    assert got[("report_2022.csv", 0, 1)] == ["2022", "1", "5"]
    assert got[("zavilmi/visitors_2021.XLSX", 1, 1)] == [None, "TRUE", "x"]
    assert {k[0] for k in got} == {"report_2022.csv", "zavilmi/visitors_2021.XLSX"}


def test_date_formatted_cells_read_as_iso_dates():
    styles = ('<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<numFmts count="1"><numFmt numFmtId="164" formatCode="dd.mm.yyyy"/></numFmts>'
              '<cellXfs count="3"><xf numFmtId="0"/><xf numFmtId="164"/><xf numFmtId="14"/></cellXfs></styleSheet>')
    sheet = ('<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
             '<row r="1"><c r="A1" s="1"><v>44270</v></c><c r="B1" s="2"><v>44197</v></c><c r="C1" s="0"><v>44270</v></c></row>'
             '</sheetData></worksheet>')
    wb = ('<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
          'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"><sheets>'
          '<sheet name="A" sheetId="1" r:id="rId1"/></sheets></workbook>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", wb)
        z.writestr("xl/styles.xml", styles)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
    assert list(xlsx_sheets(buf.getvalue())) == [(0, 0, ["2021-03-15", "2021-01-01", "44270"])]


def test_notes_above_a_table_do_not_choose_its_delimiter():
    # made-up report: more lines of notes with commas than the table has rows
    text = "\n".join(["Counted by hand, checked twice, see notes"[: 20 + i % 20] for i in range(21)] + ["year;month;total;female;male"] + [f"2021;{m};{m * 100};1;2" for m in range(1, 13)])
    assert [cells for _, _, cells in csv_sheet(text.encode())][-1] == ["2021", "12", "1200", "1", "2"]


def test_one_damaged_file_stops_nothing(spark):
    files = spark.createDataFrame(
        [("a.csv", bytearray(b"year,month\n2021,3")), ("b.xlsx", bytearray(b"PK\x03\x04 upload broke off"))], "path string, content binary")
    assert [r.cells for r in decode_workbooks(files).orderBy("row_idx").collect()] == [["year", "month"], ["2021", "3"]]
    (bad,) = undecodable_files(files).collect()
    assert bad.file_path == "b.xlsx" and "BadZipFile" in bad.reason


def test_comma_files_keep_semicolons_in_their_notes_and_long_fields():
    # made-up report: every row's note holds more semicolons than the table has commas
    note = "rain; wind; two buses; a fair; no boats"
    long_note = "x" * 1_000_000
    text = "Year,Month,Visitors,Notes\r\n" + "".join(f'2021,{m},{m * 100},"{note}"\r\n' for m in range(1, 13)) + f'2022,1,5,"{long_note}"'
    rows = [cells for _, _, cells in csv_sheet(text.encode(), ",")]
    assert rows[1] == ["2021", "1", "100", note] and rows[-1] == ["2022", "1", "5", long_note] and len(rows) == 14


def test_workbooks_may_count_days_from_1904():
    workbook = _WB.replace("<sheets>", '<workbookPr date1904="1"/><sheets>')
    styles = ('<styleSheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main">'
              '<cellXfs count="1"><xf numFmtId="14"/></cellXfs></styleSheet>')
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, part in (("xl/workbook.xml", workbook), ("xl/styles.xml", styles), ("xl/worksheets/sheet1.xml", _S2.replace(
                '<c r="B2" t="b"><v>1</v></c>', '<c r="B2"><v>42795</v></c>')), ("xl/worksheets/sheet2.xml", _S2)):
            z.writestr(name, part)
    assert next(xlsx_sheets(buf.getvalue())) == (0, 1, [None, "2021-03-02", "x"])


def test_files_with_other_extensions_are_not_listed(spark, scratch_dir):
    for name in ("a.CSV", "b.xls", "c.XlSx", "d.txt", "xcsv", "e.csv.bak"):
        with open(os.path.join(scratch_dir, name), "w") as fh:
            fh.write("1")
    files = list_landing_files(spark, scratch_dir)
    assert {os.path.basename(r.path) for r in files.select("path").collect()} == {"a.CSV", "b.xls", "c.XlSx"}
