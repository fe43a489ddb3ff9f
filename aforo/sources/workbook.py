"""Spreadsheet workbooks (.xlsx): the first sheet of each file as rows.

Spark has no Excel source, so workbooks are listed and read as whole files
with the ``binaryFile`` source and decoded on the executors by
``mapInPandas``: a workbook does not split, so the parallelism is one task
per group of files, and no file passes through the driver. An .xlsx file is
a zip of XML parts; the decoder reads the workbook part for the first
sheet, the shared strings and that sheet's cells, using only the standard
library.

Each data row becomes ``values``: a map from header text (row one, trimmed)
to the cell's text, so workbooks with different headers share one schema;
callers project and type the columns they expect. A header that stands twice
gets a number (``lluvia``, ``lluvia.1``), and cells without one are named by
their column (``column_5``).

A workbook keeps a date as a number of days; only the cell's format tells it
from other numbers. Dates are given as ``2024-01-31``, with a time of day as
``2024-01-31 06:30:00``, times alone as ``06:30:00``.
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

SCHEMA = "path string, sheet string, sheets array<string>, row int, values map<string,string>"

_NS = {
    "m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
    "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
    "rel": "http://schemas.openxmlformats.org/package/2006/relationships",
}
_CELL = re.compile(r"([A-Z]+)(\d+)")
# Numbers of the built-in formats that show a date or a time.
_DATE_FORMATS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Parts of a format that are not its letters: quoted and escaped text, colours and conditions.
_NOT_LETTERS = re.compile(r'"[^"]*"|\\.|_.|\*.|\[(?!h+\]|m+\]|s+\])[^\]]*\]')


def _column_number(ref: str) -> int:
    letters = _CELL.match(ref).group(1)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def date_styles(styles: bytes) -> set[str]:
    """The cell styles (by number) of a workbook that show dates or times."""
    root = ElementTree.fromstring(styles)
    own = {f.get("numFmtId"): f.get("formatCode", "") for f in root.findall("m:numFmts/m:numFmt", _NS)}

    def shows_date(number: str) -> bool:
        if number in own:
            first = _NOT_LETTERS.sub("", own[number]).split(";")[0]
            return "general" not in first.lower() and bool(re.search("[ymdhs]", first, re.IGNORECASE))
        return int(number) in _DATE_FORMATS

    return {str(i) for i, xf in enumerate(root.findall("m:cellXfs/m:xf", _NS)) if shows_date(xf.get("numFmtId", "0"))}


def date_text(number: str, from_1904: bool = False) -> str:
    """A workbook's day number as the date, date and time, or time that it shows; the
    number itself where it is none.

    Days count from 1900 (or 1904). The first count has a 29 February 1900, which there
    never was, so earlier days are one further on.
    """
    try:
        days = float(number)
        first = dt.datetime(1904, 1, 1) if from_1904 else dt.datetime(1899, 12, 30 if days >= 60 else 31)
        moment = first + dt.timedelta(seconds=round(days * 86400))
    except (ValueError, OverflowError):
        return number
    if days < 0:
        return number
    if days < 1:
        return moment.strftime("%H:%M:%S")
    midnight = moment.time() == dt.time()
    return moment.date().isoformat() if midnight else moment.isoformat(" ", "seconds")


def header_names(first_row: list[str | None], width: int) -> list[str]:
    """A name for each of ``width`` columns: its trimmed header, numbered where it stands
    again, or ``column_`` and its number where it has none."""
    names: list[str] = []
    for i in range(width):
        header = ((first_row[i] if i < len(first_row) else None) or "").strip() or f"column_{i + 1}"
        name, n = header, 0
        while name in names:
            n += 1
            name = f"{header}.{n}"
        names.append(name)
    return names


def read_first_sheet(content: bytes) -> tuple[str, list[str], list[list[str | None]]]:
    """Decode one workbook: the first sheet's name, all sheet names, and its
    rows as lists of cell text (None for empty cells)."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheets = book.findall("m:sheets/m:sheet", _NS)
        names = [s.get("name") for s in sheets]
        rid = sheets[0].get(f"{{{_NS['r']}}}id")
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        target = next(r.get("Target") for r in rels.findall("rel:Relationship", _NS) if r.get("Id") == rid)
        target = target.lstrip("/")
        part = target if target.startswith("xl/") else f"xl/{target}"
        shared = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = [_text(si) for si in sst.findall("m:si", _NS)]
        sheet = ElementTree.fromstring(z.read(part))
        dates = date_styles(z.read("xl/styles.xml")) if "xl/styles.xml" in z.namelist() else set()
    settings = book.find("m:workbookPr", _NS)
    from_1904 = settings is not None and settings.get("date1904") in ("1", "true")
    rows = []
    for row in sheet.iter(f"{{{_NS['m']}}}row"):
        cells: dict[int, str | None] = {}
        for i, c in enumerate(row.findall("m:c", _NS)):
            ref = c.get("r")
            col = _column_number(ref) if ref else i
            kind = c.get("t")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                value = _text(c.find("m:is", _NS))
            elif v is None:
                value = None
            elif kind == "s":
                value = shared[int(v.text)]
            elif kind == "b":
                value = "TRUE" if v.text == "1" else "FALSE"
            elif kind in (None, "n") and c.get("s") in dates:
                value = date_text(v.text, from_1904)
            else:
                value = v.text
            cells[col] = value
        width = max(cells) + 1 if cells else 0
        rows.append([cells.get(i) for i in range(width)])
    return names[0], names, rows


# Rows handed back to Spark per Arrow batch, so a sheet near the row limit of
# the format does not become one large frame on the executor.
CHUNK_ROWS = 20000
_COLUMNS = ["path", "sheet", "sheets", "row", "values"]


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            sheet, names, rows = read_first_sheet(bytes(content))
            if not rows:
                continue
            header = header_names(rows[0], max(map(len, rows)))
            records = []
            for n, cells in enumerate(rows[1:], start=1):
                values = {h: (cells[i] if i < len(cells) else None) for i, h in enumerate(header)}
                records.append((path, sheet, names, n, values))
                if len(records) == CHUNK_ROWS:
                    yield pd.DataFrame.from_records(records, columns=_COLUMNS)
                    records = []
            if records:
                yield pd.DataFrame.from_records(records, columns=_COLUMNS)


def read_workbooks(spark: SparkSession, folder: str, pattern: str = "*.xlsx") -> DataFrame:
    """The first sheet of every workbook under ``folder`` matching
    ``pattern``: one row per data row, with file path, sheet name, all sheet
    names, the 1-based data row number and the header -> text map."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    return decode_workbooks(files)


def decode_workbooks(files: DataFrame) -> DataFrame:
    """The same from a table with each workbook's ``path`` and bytes (``content``)."""
    return files.select("path", "content").mapInPandas(_decode, SCHEMA)
