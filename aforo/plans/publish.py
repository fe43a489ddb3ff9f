"""Publishing the four result tables of a run with one audit row each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aforo.operators import audits
from aforo.plans import climate, hydrology, macro, water_quality
from aforo.sources.sinks import publish
from aforo.sources.tables import output_dir, read_table


def _groupable(df: DataFrame) -> DataFrame:
    """Maps cannot be grouped; compare them as sorted entry arrays."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.MapType):
            cols.append(F.array_sort(F.map_entries(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def table_audit(df: DataFrame, artifact: str, location: str) -> DataFrame:
    """One audit row: rows, columns, null cells (null map values count as
    cells), duplicate rows and, for map-valued features, values outside
    [0, 1] (null for tables without them)."""
    maps = [f.name for f in df.schema.fields if isinstance(f.dataType, T.MapType)]
    scalars = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.MapType)]
    null_cells = audits.null_cells(scalars)
    for m in maps:
        null_cells = null_cells + F.coalesce(F.sum(F.size(F.filter(F.map_values(m), lambda v: v.isNull()))), F.lit(0))
    if maps:
        outside = F.lit(0).cast("bigint")
        for m in maps:
            outside = outside + F.coalesce(F.sum(F.size(F.filter(F.map_values(m), lambda v: (v < 0) | (v > 1)))), F.lit(0))
    else:
        outside = F.lit(None).cast("bigint")
    counts = df.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        null_cells.cast("bigint").alias("null_values"),
        outside.cast("bigint").alias("outside_0_1_range"),
    )
    dups = audits.duplicate_rows(_groupable(df))
    out = counts.unionByName(dups, allowMissingColumns=True)
    return out.agg(
        F.lit(artifact).alias("artifact"),
        F.max("rows").alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
        F.max("null_values").alias("null_values"),
        F.max("duplicate_rows").alias("duplicate_rows"),
        F.max("outside_0_1_range").alias("outside_0_1_range"),
        F.lit(location).alias("location"),
    )


def publish_with_audits(spark: SparkSession, root: str) -> DataFrame:
    """Compute and publish the climate matrix, river level series, water
    quality matrix and climate index series; publish one audit row per table
    (with its location) and return the audit rows."""
    out = output_dir(spark)
    stations = read_table(spark, root, "stations")
    clean = climate.clean_climate(read_table(spark, root, "climate_monthly"))
    tables = {
        "climate_master": (climate.build_climate_master(clean, stations), ["basin_code"]),
        "river_level_series": (hydrology.build_river_level_series(spark, root), []),
        "water_quality_matrix": (water_quality.river_matrix(read_table(spark, root, "lab_results")), []),
        "climate_index_series": (macro.index_series_from_lines(read_table(spark, root, "index_lines")), []),
    }
    rows = None
    for name, (df, parts) in tables.items():
        path = publish(df, out, name, partition_by=parts)
        written = spark.read.parquet(path).select(*df.columns)
        if name == "climate_master":
            publish(climate.audit_master(written, stations), out, "climate_master_audit")
        row = table_audit(written, name, path)
        rows = row if rows is None else rows.unionByName(row)
    audit_path = publish(rows, out, "publish_audit")
    return spark.read.parquet(audit_path).select("artifact", "rows", "columns", "null_values", "duplicate_rows", "outside_0_1_range")
