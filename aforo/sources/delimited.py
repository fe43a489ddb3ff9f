"""Headed CSV files and JSON record pages, read by column name.

Landed CSV exports and feed pages change column order, add and drop fields
between deliveries, so both readers select columns by name, file by file, and
type them with ``try_cast``: a column that is absent reads as null, a value that
does not fit its type reads as null, and nothing depends on position. Neither
reader samples the data to infer a schema.

A page that was cut off or damaged keeps its whole records; what is left of it
can be read with its path.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Column types of the daily reservoir storage export.
RESERVOIR_TYPES = {
    "obs_date": "string",
    "reservoir_code": "string",
    "reservoir_name": "string",
    "region": "string",
    "useful_volume": "double",
    "capacity": "double",
}

# Column types of a page of the river-level feed.
RIVER_FEED_TYPES = {
    "reading_id": "bigint",
    "station_code": "string",
    "latitude": "string",
    "longitude": "string",
    "value": "string",
    "observed_at": "string",
    "unit": "string",
    "sensor": "string",
    "received_at": "timestamp_ntz",
}


def _typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    present = set(df.columns)
    cols = []
    for name, kind in types.items():
        c = F.col(f"`{name}`").try_cast(kind) if name in present else F.lit(None).cast(kind)
        cols.append(c.alias(name))
    return df.select(*cols)


def _first_lines(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The different first lines of the text files under ``path``, each with its files.

    Spark's text source gives each task one stretch of a file, in order; the least row
    number of the first stretch is the first line. One row a file reaches the driver,
    which lists the files anyway.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(path)
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    firsts = lines.select("value", F.col("_metadata.file_path").alias("file"), place.alias("place"))
    files: dict[str, list[str]] = {}
    for row in firsts.groupBy("file").agg(F.min_by("value", "place").alias("line")).collect():
        files.setdefault(row["line"].removeprefix("\ufeff"), []).append(unquote(row["file"]))
    return files


def read_headed_csv(
    spark: SparkSession, path: str, types: dict[str, str], sep: str = ",", multi_line: bool = True
) -> DataFrame:
    """CSV files under ``path`` with a header row, as the named columns of ``types``.

    Every file's own header says where its columns are; of repeated names the first
    counts. A doubled quote in a quoted field is a quote. With ``multi_line`` such
    fields may span lines, but a file is then read by one task; without, large files
    are split. Empty files have no rows.
    """
    reader = spark.read.options(header=True, sep=sep, multiLine=multi_line, escape='"', encoding="UTF-8")
    parts = [spark.createDataFrame([], ", ".join(f"`{name}` {kind}" for name, kind in types.items()))]
    for line, files in _first_lines(spark, path).items():
        header = next(csv.reader([line], delimiter=sep), [])
        columns = [name if name in types and name not in header[:i] else f"_unread_{i}" for i, name in enumerate(header)]
        if columns:
            schema = ", ".join(f"`{name}` string" for name in columns)
            parts.append(_typed(reader.schema(schema).csv(files), types))
    return reduce(DataFrame.unionByName, parts)


# A whole record: braces around texts and anything but braces and quotes.
RECORD = r'\{[^{}"]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^{}"]*+)*+\}'


def _pages(spark: SparkSession, path: str, types: dict[str, str], by_line: bool) -> DataFrame:
    """Each page's path and text, with its records as text fields: null where the page
    is no JSON array."""
    pages = spark.read.option("recursiveFileLookup", True).text(path, wholetext=not by_line)
    records = F.from_json("value", f"array<{_record(types)}>")
    return pages.select(F.col("_metadata.file_path").alias("path"), "value", records.alias("records"))


def _record(types: dict[str, str]) -> str:
    return "struct<" + ", ".join(f"`{name}`: string" for name in types) + ">"


def read_record_pages(spark: SparkSession, path: str, types: dict[str, str], by_line: bool = False) -> DataFrame:
    """JSON files under ``path``, each one array of flat records (a page of a
    feed), as the named columns of ``types``; a field absent from a record
    is null. Values are read as text first, so a record whose field has an
    unexpected type does not blank the whole record. Of a damaged page every
    whole record is read; ``read_damaged_pages`` has the rest.

    With ``by_line`` every line of a file is a page of its own. A long feed is best
    landed so: a file for each page costs more to open than to read, and large files
    are split among tasks."""
    saved = F.transform(F.regexp_extract_all("value", F.lit(RECORD), F.lit(0)), lambda r: F.from_json(r, _record(types)))
    raw = _pages(spark, path, types, by_line).select(F.inline(F.coalesce("records", saved)))
    return _typed(raw, types)


def read_damaged_pages(spark: SparkSession, path: str, types: dict[str, str], by_line: bool = False) -> DataFrame:
    """The pages under ``path`` that are no JSON array: ``path``, the number of whole
    ``records`` read from it, and the text that is ``left``. Empty files and, with
    ``by_line``, empty lines are no damage."""
    damaged = _pages(spark, path, types, by_line).where(F.col("records").isNull() & F.col("value").rlike(r"\S"))
    return damaged.select(
        "path",
        F.regexp_count("value", F.lit(RECORD)).alias("records"),
        F.regexp_replace("value", RECORD, "").alias("left"),
    )
