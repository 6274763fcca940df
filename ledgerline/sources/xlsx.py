"""Workbook (.xlsx) sheets as DataFrames, decoded on the executors.

Spark has no workbook reader, so the files are read as binary rows and each
workbook is decoded in a pandas-batched Python task with the standard
library (a workbook is a zip of XML parts). The decoder emits every sheet row
as text cells plus each cell's kind; typing happens afterwards in Spark
expressions. One workbook is one task, so scale comes from many files.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import ts_literal
from ledgerline.schemas import WORKBOOK_EPOCH

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
_PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that show a date or time (ECMA-376 part 1, 18.8.30).
DATE_FORMAT_IDS = frozenset({14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47})

# Cell kinds the decoder reports.
TEXT, NUMBER, DATE, BOOL, ERROR = "text", "number", "date", "bool", "error"

DECODED_SCHEMA = "file_name string, row_num int, cells array<string>, kinds array<string>"


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n - 1


def _text_of(node) -> str:
    """Concatenated text of a string item, rich-text runs included."""
    return "".join(t.text or "" for t in node.iter(f"{_MAIN}t"))


def _is_date_format(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code)
    return bool(re.search(r"[dmyhs]", stripped, re.IGNORECASE))


def _sheet_path(zf: zipfile.ZipFile, sheet: str) -> str | None:
    book = ElementTree.fromstring(zf.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.iter(f"{_PKG_REL}Relationship")}
    for s in book.iter(f"{_MAIN}sheet"):
        if s.get("name") == sheet:
            target = targets[s.get(f"{_REL}id")].lstrip("/")
            return target if target.startswith("xl/") else f"xl/{target}"
    return None


def _date_styles(zf: zipfile.ZipFile) -> set[int]:
    if "xl/styles.xml" not in zf.namelist():
        return set()
    styles = ElementTree.fromstring(zf.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "") for f in styles.iter(f"{_MAIN}numFmt")}
    xfs = styles.find(f"{_MAIN}cellXfs")
    dates = set()
    for i, xf in enumerate([] if xfs is None else xfs.findall(f"{_MAIN}xf")):
        fmt = int(xf.get("numFmtId", "0"))
        if fmt in DATE_FORMAT_IDS or (fmt in custom and _is_date_format(custom[fmt])):
            dates.add(i)
    return dates


def decode_sheet(data: bytes, sheet: str) -> Iterator[tuple[int, list[str | None], list[str | None]]]:
    """(row number, cell texts, cell kinds) of every row of one sheet, in order."""
    with zipfile.ZipFile(io.BytesIO(data)) as zf:
        path = _sheet_path(zf, sheet)
        if path is None:
            return
        shared = []
        if "xl/sharedStrings.xml" in zf.namelist():
            sst = ElementTree.fromstring(zf.read("xl/sharedStrings.xml"))
            shared = [_text_of(si) for si in sst.iter(f"{_MAIN}si")]
        date_styles = _date_styles(zf)
        with zf.open(path) as fh:
            for _, row in ElementTree.iterparse(fh):
                if row.tag != f"{_MAIN}row":
                    continue
                cells: dict[int, tuple[str | None, str | None]] = {}
                for pos, c in enumerate(row.iter(f"{_MAIN}c")):
                    idx = _column_index(c.get("r")) if c.get("r") else pos
                    t = c.get("t", "n")
                    v = c.find(f"{_MAIN}v")
                    raw = None if v is None else v.text
                    if t == "s":
                        cells[idx] = (None if raw is None else shared[int(raw)], TEXT)
                    elif t == "inlineStr":
                        node = c.find(f"{_MAIN}is")
                        cells[idx] = (None if node is None else _text_of(node), TEXT)
                    elif t == "str":
                        cells[idx] = (raw, TEXT)
                    elif t == "b":
                        cells[idx] = (raw, BOOL)
                    elif t == "e":
                        cells[idx] = (raw, ERROR)
                    elif raw is not None:
                        kind = DATE if int(c.get("s", "0")) in date_styles else NUMBER
                        cells[idx] = (raw, kind)
                width = max(cells) + 1 if cells else 0
                texts = [cells.get(i, (None, None))[0] for i in range(width)]
                kinds = [cells.get(i, (None, None))[1] for i in range(width)]
                yield int(row.get("r", "0")), texts, kinds
                row.clear()


# Decoded rows are handed back to Spark in chunks of this many, so a large
# sheet is never held whole in the task's memory.
CHUNK_ROWS = 50_000


def _decoder(sheet: str):
    columns = ["file_name", "row_num", "cells", "kinds"]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                name = path.rsplit("/", 1)[-1]
                for num, texts, kinds in islice(decode_sheet(bytes(content), sheet), 1, None):
                    out.append((name, num, texts, kinds))
                    if len(out) >= CHUNK_ROWS:
                        yield pd.DataFrame(out, columns=columns)
                        out = []
        if out:
            yield pd.DataFrame(out, columns=columns)
    return decode


def read_data_rows(spark: SparkSession, path: str | list[str], sheet: str, glob: str = "*.xlsx") -> DataFrame:
    """The rows after the header row of ``sheet`` in every workbook at ``path``: file_name, row_num, cells, kinds.

    The files are spread over as many tasks before decoding (their count is a
    listing, not data).
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(path).select("path", "content")
    return files.repartition(max(files.select("path").count(), 1)).mapInPandas(_decoder(sheet), DECODED_SCHEMA)


def cell(i: int) -> Column:
    """The i-th cell's text (0-based); NULL past the end of a short row."""
    return F.get(F.col("cells"), i)


def cell_kind(i: int) -> Column:
    return F.get(F.col("kinds"), i)


def serial_to_timestamp(text: Column, whole_day: bool) -> Column:
    """A workbook day serial (days after 1899-12-30) as TIMESTAMP_NTZ at second grain."""
    days = text.try_cast("double")
    epoch = ts_literal(WORKBOOK_EPOCH)
    if whole_day:
        return F.timestamp_add("DAY", F.floor(days).cast("int"), epoch)
    return F.timestamp_add("SECOND", F.round(days * 86400).cast("long"), epoch)
