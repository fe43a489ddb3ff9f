"""Listings of a raw-file server: which entries can be downloaded, and how
to name and address them safely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aforo.functions.text import percent_decode, percent_encode_url


def file_manifest(listing: DataFrame) -> DataFrame:
    """Downloadable files: entries of type ``file`` with a non-empty URL,
    with the percent-decoded file name and a safely percent-encoded URL."""
    files = listing.where((F.col("type") == "file") & (F.col("download_url") != ""))
    return files.select(
        "entry_id",
        percent_decode("name").alias("file_name"),
        percent_encode_url("download_url").alias("safe_url"),
        "size",
    )
