"""Spreadsheet workbooks (.xlsx and .xls) as cell tables.

Workbooks come from a table with their contents or from Spark's binaryFile
source; each file is unpacked in a Python worker with the standard library (an
.xlsx file is a zip of XML parts, for .xls see ``xls``) and turned into one row
per non-empty cell. Files are spread over tasks, one
workbook is held in memory at a time, and everything after the unpacking
(skipping title rows, pivoting columns, cleaning) is ordinary DataFrame work.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.sources import xls

CELL_SCHEMA = "path string, sheet string, row_no long, col_no int, value string"
_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"


def _column_number(ref: str) -> int:
    """0-based column of a cell reference such as "C12"."""
    n = 0
    for ch in re.match(r"[A-Z]+", ref).group(0):
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def workbook_cells(path: str, content: bytes) -> list[tuple]:
    """(path, sheet, row_no, col_no, value) for every non-empty cell of one workbook, rows 0-based."""
    if content.startswith(xls.SIGNATURE):
        return [(path, *cell) for cell in xls.cells(content) if cell[3] != ""]
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.iter(f"{_MAIN}si")]
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        for sheet in book.iter(f"{_MAIN}sheet"):
            target = targets[sheet.get(f"{_REL}id")].lstrip("/")
            part = target if target.startswith("xl/") else "xl/" + target
            root = ElementTree.fromstring(z.read(part))
            for row in root.iter(f"{_MAIN}row"):
                row_no = int(row.get("r")) - 1
                for c in row.iter(f"{_MAIN}c"):
                    kind = c.get("t")
                    v = c.find(f"{_MAIN}v")
                    if kind == "s" and v is not None:
                        value = shared[int(v.text)]
                    elif kind == "inlineStr":
                        node = c.find(f"{_MAIN}is")
                        value = _text(node) if node is not None else None
                    else:
                        value = v.text if v is not None else None
                    if value is not None and value != "":
                        out.append((path, sheet.get("name"), row_no, _column_number(c.get("r")), value))
    return out


def _unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [cell for path, content in zip(batch["path"], batch["content"])
                for cell in workbook_cells(path, bytes(content))]
        yield pd.DataFrame(rows, columns=["path", "sheet", "row_no", "col_no", "value"])


def cells_of(files: DataFrame) -> DataFrame:
    """One row per non-empty cell of the workbooks in ``files`` (path, content): (path, sheet, row_no, col_no, value)."""
    return files.select("path", "content").mapInPandas(_unpack, CELL_SCHEMA)


def read_sheets(spark: SparkSession, path: str, glob: str = "*.{xlsx,xls}") -> DataFrame:
    """One row per non-empty cell of every workbook under ``path``: (path, sheet, row_no, col_no, value)."""
    return cells_of(spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path))


def sheet_rows(cells: DataFrame, columns: dict[int, str], skip: int = 0) -> DataFrame:
    """Cells pivoted to one row per (path, sheet, row_no) with the named columns, first ``skip`` rows dropped.

    ``columns`` maps 0-based column numbers to output names; other columns
    are ignored. Missing cells are null.
    """
    picked = cells.filter((F.col("row_no") >= skip) & F.col("col_no").isin(list(columns)))
    aggs = [F.max(F.when(F.col("col_no") == k, F.col("value"))).alias(name) for k, name in columns.items()]
    return picked.groupBy("path", "sheet", "row_no").agg(*aggs)
