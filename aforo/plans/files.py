"""Raw-file server listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from aforo.sources.manifest import file_manifest
from aforo.sources.tables import read_table


def raw_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Downloadable files of the listing with decoded names and safe URLs."""
    return file_manifest(read_table(spark, root, "file_listing"))
