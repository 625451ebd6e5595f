"""Workbook cells, header repair and sheet choice on a small made-up XLSX."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from tidepool.sources.workbooks import repaired_headers, scan_workbooks, workbook_cells_value

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _sheet(rows):
    out = []
    for i, row in enumerate(rows, start=1):
        cells = "".join(f'<c r="{chr(64 + j)}{i}" t="inlineStr"><is><t>{v}</t></is></c>'
                        for j, v in enumerate(row, start=1) if v)
        out.append(f'<row r="{i}">{cells}</row>')
    return f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(out)}</sheetData></worksheet>'


def _workbook(path, sheets):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>' + "".join(
            f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, n in enumerate(sheets, 1)) + "</sheets></workbook>")
        zf.writestr("xl/_rels/workbook.xml.rels",
                    '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">' + "".join(
                        f'<Relationship Id="rId{i}" Target="worksheets/sheet{i}.xml"/>'
                        for i in range(1, len(sheets) + 1)) + "</Relationships>")
        for i, rows in enumerate(sheets.values(), 1):
            zf.writestr(f"xl/worksheets/sheet{i}.xml", _sheet(rows))
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def test_header_repair_and_sheet_choice(spark):
    folder = tempfile.mkdtemp(prefix="wb-")
    # Made-up workbook: a notes sheet, then samples with markers g1 and g2 from column C.
    _workbook(os.path.join(folder, "a.xlsx"), {
        "Notes": [["note"]],
        "Data": [["id", "pop", "g1", "", "", "g2", ""],
                 ["S1", "P", "A", "G", "junk", "T", ""],
                 ["S1", "P", "C", "C", "", "", "A"]]})
    with open(os.path.join(folder, "broken.xlsx"), "wb") as fh:  # deliberately corrupted
        fh.write(b"not a workbook")
    wide, rejects = scan_workbooks(spark, f"{folder}/*.xlsx", sheet="Data", first_pair_col=3)
    assert [(os.path.basename(r.file), r.error.split(":")[0]) for r in rejects.collect()] == [("broken.xlsx", "BadZipFile")]
    assert wide.columns == ["file", "row_no", "id", "pop", "g1_Allele1", "g1_Allele2", "skip_1",
                            "g2_Allele1", "g2_Allele2"]
    rows = [tuple(r)[1:] for r in wide.orderBy("row_no").collect()]
    assert rows == [(2, "S1", "P", "A", "G", "junk", "T", None), (3, "S1", "P", "C", "C", None, None, "A")]


def test_repair_rule_matches_worked_example(spark):
    cells = spark.createDataFrame([("f", 1, 6, "g1"), ("f", 1, 9, "g2"), ("f", 2, 10, "x")],
                                  "file string, row int, col int, value string")
    names = {r.col: r.name for r in repaired_headers(cells, first_pair_col=6).where(F.col("col") >= 6).collect()}
    assert [names[c] for c in range(6, 11)] == ["g1_Allele1", "g1_Allele2", "skip_1", "g2_Allele1", "g2_Allele2"]


def test_a_workbook_that_breaks_off_gives_no_rows(spark):
    folder = tempfile.mkdtemp(prefix="wb-")
    _workbook(os.path.join(folder, "good.xlsx"), {"Data": [["id", "g1", ""], ["S1", "A", "G"]]})
    with zipfile.ZipFile(os.path.join(folder, "good.xlsx")) as good, zipfile.ZipFile(os.path.join(folder, "short.xlsx"), "w") as short:
        for name in good.namelist():  # deliberately corrupted: the sheet ends after its rows
            short.writestr(name, good.read(name).replace(b"</sheetData></worksheet>", b""))
    wide, rejects = scan_workbooks(spark, f"{folder}/*.xlsx", sheet="Data", first_pair_col=2)
    assert [os.path.basename(r.file) for r in rejects.collect()] == ["short.xlsx"]
    assert [(os.path.basename(r.file), r.id) for r in wide.collect()] == [("good.xlsx", "S1")]


def test_cells_are_read_one_after_the_other():
    folder = tempfile.mkdtemp(prefix="wb-")
    _workbook(os.path.join(folder, "a.xlsx"), {"Data": [["id"], ["S1"]]})
    with open(os.path.join(folder, "a.xlsx"), "rb") as fh:
        cells = workbook_cells_value("a", fh.read(), "Data")
    assert next(cells) == ("a", 1, 1, "id") and list(cells) == [("a", 2, 1, "S1")]
