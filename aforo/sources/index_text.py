"""Climate index series, landed as text lines or as year-by-month tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aforo.functions.parsing import DECIMAL_TEXT, month_end_of
from aforo.operators.reshape import positional_unpivot

MONTH_COLUMNS = [f"m{m:02d}" for m in range(1, 13)]


def parse_index_lines(lines: DataFrame, line_col: str = "line", value_token: int = 3, keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """Rows of ``year month value`` from whitespace-separated text lines.

    A line counts when it has at least ``value_token`` tokens, the first is
    all ASCII digits, the second an integer 1..12 and the value token decimal
    text; headers, comments, short lines and ``n/a`` are skipped. Fill values
    are kept as written.
    """
    tokens = F.split(F.trim(F.regexp_replace(F.col(line_col), r"\s+", " ")), " ")
    t = lines.select(*keep, tokens.alias("_t"))
    first = F.get(F.col("_t"), 0)
    second = F.get(F.col("_t"), 1)
    value = F.get(F.col("_t"), value_token - 1)
    ok = (
        (F.size("_t") >= value_token)
        & first.rlike(r"^[0-9]+$")
        & second.rlike(r"^[0-9]+$")
        & value.rlike(DECIMAL_TEXT)
    )
    t = t.where(ok).select(
        *keep,
        first.try_cast("int").alias("year"),
        second.try_cast("int").alias("month"),
        value.cast("double").alias("value"),
    )
    return t.where(F.col("month").between(1, 12))


def index_series(parsed: DataFrame, start: str, end: str, keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """Month-end labelled series restricted to an inclusive date range."""
    out = parsed.select(*keep, month_end_of("year", "month").alias("month_end"), "value")
    return out.where(F.col("month_end").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def unpivot_index_table(wide: DataFrame, year_col: str = "yr", keep: tuple[str, ...] = ("source",)) -> DataFrame:
    """Year-by-month table -> one row per source and month start; the month
    is the column's position, null cells and fill values kept."""
    long = positional_unpivot(wide, [*keep, year_col], MONTH_COLUMNS, "month_no", "value")
    month = F.when(F.col(year_col).between(1, 9999), F.make_date(F.col(year_col), F.col("month_no"), F.lit(1)))
    return long.select(*keep, year_col, "month_no", month.alias("month"), "value")


def read_index_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """Raw index text files as (source, line) rows, one scan for all files.

    The source is the ``source=`` folder of a partitioned layout when
    present, else the file name without its extension."""
    reader = spark.read.option("pathGlobFilter", pattern)
    lines = reader.text(path)
    if "source" in lines.columns:
        # Declared as text, a source such as 007 keeps its zeros.
        lines = reader.schema("value string, source string").text(path)
    stem = F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)
    source = F.col("source") if "source" in lines.columns else stem
    return lines.select(source.alias("source"), F.col("value").alias("line"))
