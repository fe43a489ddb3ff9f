"""The catalogue of jobs by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aforo.plans import basins, climate, drinking_water, files, forecasts, hydrology, macro, masters, publish, reservoirs, water_quality
from aforo.streaming import river_levels

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "valid_year_month": climate.valid_year_month_query,
    "year_month_to_date": climate.year_month_to_date_query,
    "clean_climate": climate.clean_climate_query,
    "stack_stations": climate.stack_stations,
    "series_diff": climate.series_diff,
    "series_lag": climate.series_lag,
    "positional_calendar": climate.positional_calendar,
    "minmax_scale": climate.minmax_scale,
    "climate_features": climate.climate_features,
    "pivot_station_matrix": climate.pivot_station_matrix,
    "climate_master": climate.climate_master,
    "audit_feature_range": climate.audit_feature_range,
    "align_stations_inner": climate.align_stations_inner,
    "identical_series_pairs": climate.identical_series_pairs,
    "describe_by_group": climate.describe_by_group,
    "correlation_matrix": climate.correlation_matrix,
    "climate_payload_flatten": climate.climate_payload_flatten,
    "payload_latest_fetch": climate.payload_latest_fetch,
    "station_climate_record": climate.station_climate_record,
    "river_readings_ingest": hydrology.river_readings_ingest,
    "coerce_numeric": hydrology.coerce_numeric,
    "coerce_timestamp": hydrology.coerce_timestamp,
    "bounding_box_filter": hydrology.bounding_box_filter,
    "outlier_ceiling_filter": hydrology.outlier_ceiling_filter,
    "monthly_resample": hydrology.monthly_resample,
    "river_level_series": hydrology.river_level_series,
    "column_extent": hydrology.column_extent,
    "audit_dataset": hydrology.audit_dataset,
    "row_count_reconciliation": hydrology.row_count_reconciliation,
    "quality_gate": hydrology.quality_gate,
    "ordered_head": hydrology.ordered_head,
    "approx_quartiles": hydrology.approx_quartiles,
    "outlier_cap_p99": hydrology.outlier_cap_p99,
    "high_water_events": hydrology.high_water_events,
    "zscore_scale": hydrology.zscore_scale,
    "lookback_windows": hydrology.lookback_windows,
    "train_validation_split": hydrology.train_validation_split,
    "river_levels_streaming": river_levels.river_levels_streaming,
    "clean_numeric_text": water_quality.clean_numeric_text_query,
    "calendar_keys": water_quality.calendar_keys,
    "conform_columns": water_quality.conform_columns,
    "keyword_filter": water_quality.keyword_filter,
    "date_range_filter": water_quality.date_range_filter,
    "keep_top_k_categories": water_quality.keep_top_k_categories,
    "top_k_frequent": water_quality.top_k_frequent,
    "distinct_values": water_quality.distinct_values,
    "records_per_year": water_quality.records_per_year,
    "null_profile": water_quality.null_profile,
    "pivot_mean": water_quality.pivot_mean,
    "target_correlation_rank": water_quality.target_correlation_rank,
    "water_quality_matrix": water_quality.water_quality_matrix,
    "water_quality_panel": water_quality.water_quality_panel,
    "lab_results_ingest": water_quality.lab_results_ingest,
    "detection_limit_effect": water_quality.detection_limit_effect,
    "river_quality_profile": water_quality.river_quality_profile,
    "climate_index_series": macro.climate_index_series,
    "climate_index_from_table": macro.climate_index_from_table,
    "unpivot_months": macro.unpivot_months,
    "month_end_date": macro.month_end_date,
    "reservoir_ingest": reservoirs.reservoir_ingest,
    "membership_filter": reservoirs.membership_filter,
    "linear_interpolate": reservoirs.linear_interpolate,
    "forward_backward_fill": reservoirs.forward_backward_fill,
    "seasonal_mean_impute": reservoirs.seasonal_mean_impute,
    "mean_impute": reservoirs.mean_impute,
    "reservoir_region_check": reservoirs.reservoir_region_check,
    "imputation_backtest": reservoirs.imputation_backtest,
    "monthly_mean": drinking_water.monthly_mean,
    "annual_mean": drinking_water.annual_mean,
    "describe_columns": drinking_water.describe_columns,
    "group_counts": drinking_water.group_counts,
    "fold_names": drinking_water.fold_names_query,
    "completeness_crosstab": drinking_water.completeness_crosstab,
    "missing_periods": drinking_water.missing_periods,
    "filtered_extract": drinking_water.filtered_extract,
    "enrich_by_year": drinking_water.enrich_by_year,
    "drinking_water_matrix": drinking_water.drinking_water_matrix,
    "minmax_scale_numeric": drinking_water.minmax_scale_numeric,
    "risk_index_validation": drinking_water.risk_index_validation,
    "raw_file_manifest": files.raw_file_manifest,
    "fuse_layers_outer": masters.fuse_layers_outer,
    "enrich_by_month": masters.enrich_by_month,
    "basin_station_inventory": masters.basin_station_inventory,
    "fused_master": masters.fused_master,
    "enriched_master": masters.enriched_master,
    "final_training_table": masters.final_training_table,
    "basin_context_panel": basins.basin_context_panel,
    "basin_monthly_report": basins.basin_monthly_report,
    "climate_phase_episodes": basins.climate_phase_episodes,
    "basin_phase_response": basins.basin_phase_response,
    "level_driver_lags": basins.level_driver_lags,
    "knn_impute": basins.knn_impute,
    "mice_impute": basins.mice_impute,
    "basin_training_windows": basins.basin_training_windows,
    "forecast_baselines": forecasts.forecast_baselines,
    "publish_with_audits": publish.publish_with_audits,
}
