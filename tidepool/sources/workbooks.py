"""Spreadsheet workbooks (XLSX) read as text cells.

A workbook is a zip of XML parts; one task reads one workbook (they do
not split) and emits its cells of the chosen sheet as (file, row, col,
value) rows.  Header repair, numbering and reshaping are Spark jobs over
those cells, so many workbooks are read in parallel.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from itertools import chain, islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tidepool.session import materialize, ship_code

CELL_SCHEMA = "file string, row int, col int, value string, error string"
_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
_REF = re.compile(r"([A-Z]+)(\d+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _sheet_part(zf: zipfile.ZipFile, sheet: str | int) -> str:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    sheets = book.findall("m:sheets/m:sheet", _NS)
    if isinstance(sheet, int):
        chosen = sheets[sheet]
    else:
        chosen = next(s for s in sheets if s.get("name") == sheet)
    rel_id = chosen.get(f"{{{_NS['r']}}}id")
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rel_id)
    return target.lstrip("/") if target.startswith("/") else f"xl/{target}"


def workbook_cells_value(path: str, content: bytes, sheet: str | int) -> Iterator[tuple]:
    """Text of every non-empty cell of one sheet: (file, row, col, value), 1-based."""
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            for si in ElementTree.fromstring(zf.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        with zf.open(_sheet_part(zf, sheet)) as part:
            above = []
            for event, element in ElementTree.iterparse(part, events=("start", "end")):
                if event == "start":
                    above.append(element)
                    continue
                above.pop()
                if element.tag == f"{{{_NS['m']}}}c":
                    found = _cell(element, shared)
                    if found is not None:
                        yield (path, *found)
                elif element.tag == f"{{{_NS['m']}}}row":
                    above[-1].clear()  # rows that were read


def _cell(c: ElementTree.Element, shared: list[str]) -> tuple[int, int, str] | None:
    """(row, col, value) of a cell element; None without a place or a value."""
    m = _REF.fullmatch(c.get("r", ""))
    if not m:
        return None
    kind = c.get("t")
    if kind == "inlineStr":
        value = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
    else:
        v = c.find("m:v", _NS)
        if v is None or v.text is None:
            return None
        value = shared[int(v.text)] if kind == "s" else v.text
    return int(m.group(2)), _col_index(m.group(1)), value


def workbook_cells(spark: SparkSession, path_glob: str, sheet: str | int = 0) -> DataFrame:
    """Cells of one sheet of every matching workbook; a workbook that cannot
    be read gives a row with its ``error``, possibly after some of its cells."""
    ship_code(spark)
    files = spark.read.format("binaryFile").load(path_glob).select("path", "content")

    def read(path: str, content: bytes) -> Iterator[tuple]:
        try:
            for cell in workbook_cells_value(path, content, sheet):
                yield (*cell, None)
        except (zipfile.BadZipFile, KeyError, StopIteration, RuntimeError, IndexError, ElementTree.ParseError) as exc:
            yield path, None, None, None, f"{type(exc).__name__}: {exc}"

    def cells(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = chain.from_iterable(read(path, content) for path, content in zip(pdf["path"], pdf["content"]))
            while held := list(islice(found, 20_000)):
                yield pd.DataFrame(held, columns=["file", "row", "col", "value", "error"]).astype(
                    {"row": "Int32", "col": "Int32"})

    return files.mapInPandas(cells, CELL_SCHEMA)


def repaired_headers(cells: DataFrame, header_row: int = 1, first_pair_col: int = 6,
                     suffixes: tuple[str, str] = ("_Allele1", "_Allele2")) -> DataFrame:
    """Column names per (file, col) from the header row.

    Before ``first_pair_col`` names are kept.  From it on, a named header X
    becomes X + first suffix; a blank right after a named header becomes
    that name + second suffix; any other blank becomes ``skip_<n>``
    (numbered per file).  The header table has one row per column per file.
    """
    header = cells.where(F.col("row") == header_row).select("file", "col", F.trim("value").alias("h"))
    width = cells.groupBy("file").agg(F.max("col").alias("width"))
    grid = width.select("file", F.explode(F.sequence(F.lit(1), F.col("width"))).alias("col"))
    h = grid.join(header, ["file", "col"], "left").withColumn(
        "h", F.when(F.col("h") == "", F.lit(None)).otherwise(F.col("h")))
    w = Window.partitionBy("file").orderBy("col")
    prev = F.lag("h").over(w)
    pair = F.col("col") >= first_pair_col
    is_skip = pair & F.col("h").isNull() & (prev.isNull() | (F.col("col") == first_pair_col))
    h = h.withColumn("prev", prev).withColumn("is_skip", is_skip)
    skip_n = F.sum(F.col("is_skip").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    name = (F.when(~pair, F.col("h"))
            .when(F.col("h").isNotNull(), F.concat(F.col("h"), F.lit(suffixes[0])))
            .when(~F.col("is_skip"), F.concat(F.col("prev"), F.lit(suffixes[1])))
            .otherwise(F.concat(F.lit("skip_"), skip_n.cast("string"))))
    return h.select("file", "col", name.alias("name")).where(F.col("name").isNotNull())


def scan_workbooks(spark: SparkSession, path_glob: str, sheet: str | int = 0, header_row: int = 1,
                   first_pair_col: int = 6) -> tuple[DataFrame, DataFrame]:
    """Data rows of the chosen sheet (the same sheet for header and data) as
    text columns named by the repaired header, with the file and the 1-based
    source row number ``row_no`` (which keeps duplicate samples apart); and the workbooks that could not be
    read, as (file, error)."""
    read = materialize(workbook_cells(spark, path_glob, sheet), "workbook_cells")
    rejects = read.where("error IS NOT NULL").select("file", "error")
    cells = read.where("error IS NULL").drop("error").join(rejects.select("file"), "file", "left_anti")
    names = repaired_headers(cells, header_row, first_pair_col)
    columns = [r.name for r in names.select("name", "col").groupBy("name").agg(F.min("col").alias("c"))
               .orderBy("c").collect()]
    data = cells.where(F.col("row") > header_row).join(names, ["file", "col"])
    wide = data.groupBy("file", F.col("row").alias("row_no")).pivot("name", columns).agg(F.first("value"))
    return wide.select("file", "row_no", *[F.col(f"`{c}`") for c in columns]), rejects
