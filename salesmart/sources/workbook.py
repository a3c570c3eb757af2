"""Exported ``.xlsx`` workbooks to sheet rows.

Spark lists and reads the workbook files (``binaryFile``), and each task
decodes the files it was given with ``zipfile`` and ``xml.etree``. Parallelism
is per file, and rows are emitted in bounded batches. The output has the layout
of ``sheet_rows``: (workbook, sheet, row_index, cells), with an empty cell as
NULL. The sheet ingest in ``sources.sheets`` reads that layout.

Cell text: shared and inline strings as stored, booleans as ``TRUE``/``FALSE``,
numbers as their stored text with a whole number printed without ``.0``, and
numbers in a date or time format as ``YYYY-MM-DD HH:MM:SS``.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

SHEET_ROWS_SCHEMA = "workbook string, sheet string, row_index int, cells array<string>"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "p": "http://schemas.openxmlformats.org/package/2006/relationships"}
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_EPOCH = dt.datetime(1899, 12, 30)
_BATCH_ROWS = 10_000


def read_workbooks(spark: SparkSession, path: str, sheets: list[str] | None = None,
                   pattern: str = "*.xlsx") -> DataFrame:
    """Rows of the named sheets (all sheets if None) of the workbooks under
    ``path``. A path that matches no workbook is an error."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    wanted = set(sheets) if sheets is not None else None

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"]):
                yield from _decode_workbook(file_path, bytes(content), wanted)

    return files.mapInPandas(decode, SHEET_ROWS_SCHEMA)


def _decode_workbook(path: str, content: bytes, wanted: set[str] | None
                     ) -> Iterator[pd.DataFrame]:
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = _shared_strings(z) if "xl/sharedStrings.xml" in names else []
        date_styles = _date_styles(z) if "xl/styles.xml" in names else set()
        for sheet, member in _sheets(z):
            if wanted is not None and sheet not in wanted:
                continue
            rows: list[tuple] = []
            for row_index, cells in _rows(z.read(member), shared, date_styles):
                rows.append((path, sheet, row_index, cells))
                if len(rows) >= _BATCH_ROWS:
                    yield _frame(rows)
                    rows = []
            if rows:
                yield _frame(rows)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=["workbook", "sheet", "row_index", "cells"])


def _sheets(z: zipfile.ZipFile) -> list[tuple[str, str]]:
    book = ElementTree.fromstring(z.read("xl/workbook.xml"))
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    targets = {r.get("Id"): r.get("Target") for r in rels.findall("p:Relationship", _NS)}
    out = []
    for s in book.findall("m:sheets/m:sheet", _NS):
        target = targets[s.get(f"{{{_NS['r']}}}id")].lstrip("/")
        out.append((s.get("name"), target if target.startswith("xl/") else f"xl/{target}"))
    return out


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _shared_strings(z: zipfile.ZipFile) -> list[str]:
    root = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
    return [_text(si) for si in root.findall("m:si", _NS)]


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    root = ElementTree.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in root.findall("m:numFmts/m:numFmt", _NS)}
    dated = set()
    for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)):
        fmt = int(xf.get("numFmtId", "0"))
        code = re.sub(r'"[^"]*"|\[[^\]]*\]', "", custom.get(fmt, "")).lower()
        if fmt in _DATE_FORMAT_IDS or (fmt in custom and re.search(r"[ymdhs]", code)):
            dated.add(i)
    return dated


def _column(ref: str) -> int:
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + ord(ch.upper()) - 64
    return n


def _number(text: str, dated: bool) -> str:
    if dated:
        moment = _EPOCH + dt.timedelta(days=float(text))
        return (moment + dt.timedelta(microseconds=500_000)).replace(microsecond=0).strftime(
            "%Y-%m-%d %H:%M:%S")
    if re.fullmatch(r"-?\d+\.0+", text):
        return text.split(".")[0]
    return text


def _rows(xml: bytes, shared: list[str], date_styles: set[int]
          ) -> Iterator[tuple[int, list[str | None]]]:
    root = ElementTree.fromstring(xml)
    for row in root.iterfind("m:sheetData/m:row", _NS):
        values: dict[int, str] = {}
        pos = 0
        for c in row.findall("m:c", _NS):
            pos = _column(c.get("r")) if c.get("r") else pos + 1
            kind, v = c.get("t", "n"), c.find("m:v", _NS)
            if kind == "inlineStr":
                value = _text(c.find("m:is", _NS))
            elif v is None or v.text is None:
                continue
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "TRUE" if v.text == "1" else "FALSE"
            elif kind in ("str", "e"):
                value = v.text
            else:
                value = _number(v.text, int(c.get("s", "0")) in date_styles)
            values[pos] = value
        if values:
            width = max(values)
            yield int(row.get("r")), [values.get(i) for i in range(1, width + 1)]
