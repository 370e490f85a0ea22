"""Each checkable job equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import os

import pytest

from dockcast.plans import baseline, dataset, quality, service, weather
from tests.compare import assert_same

CASES = [
    (quality.reading_local_features, quality.READING_LOCAL_FEATURES_SQL),
    (quality.station_distinct_days, quality.STATION_DISTINCT_DAYS_SQL),
    (quality.well_covered_stations, quality.WELL_COVERED_STATIONS_SQL),
    (quality.coverage_profile, quality.COVERAGE_PROFILE_SQL),
    (quality.missing_collection_days, quality.MISSING_COLLECTION_DAYS_SQL),
    (quality.reading_cadence, quality.READING_CADENCE_SQL),
    (quality.station_day_reading_counts, quality.STATION_DAY_READING_COUNTS_SQL),
    (quality.out_of_service_docks, quality.OUT_OF_SERVICE_DOCKS_SQL),
    (quality.capacity_history, quality.CAPACITY_HISTORY_SQL),
    (quality.cross_file_duplicates, quality.CROSS_FILE_DUPLICATES_SQL),
    (quality.daily_file_summary, quality.DAILY_FILE_SUMMARY_SQL),
    (quality.station_snapshot_history, quality.STATION_SNAPSHOT_HISTORY_SQL),
    (quality.latest_station_snapshot, quality.LATEST_STATION_SNAPSHOT_SQL),
    (quality.duplicate_station_names, quality.DUPLICATE_STATION_NAMES_SQL),
    (quality.closed_stations_reporting, quality.CLOSED_STATIONS_REPORTING_SQL),
    (quality.weather_gaps, quality.WEATHER_GAPS_SQL),
    (quality.station_validity_periods, quality.STATION_VALIDITY_PERIODS_SQL),
    (service.station_service_levels, service.STATION_SERVICE_LEVELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)


MORE = [
    (dataset.build_training_dataset, dataset.BUILD_TRAINING_DATASET_SQL),
    (dataset.station_codes, dataset.STATION_CODES_SQL),
    (dataset.build_geographic_reference, dataset.BUILD_GEOGRAPHIC_REFERENCE_SQL),
    (dataset.build_station_catalogue, dataset.BUILD_STATION_CATALOGUE_SQL),
    (dataset.labelled_training_rows, dataset.LABELLED_TRAINING_ROWS_SQL),
    (dataset.unnamed_stations, dataset.UNNAMED_STATIONS_SQL),
    (dataset.capacity_source_mismatch, dataset.CAPACITY_SOURCE_MISMATCH_SQL),
    (dataset.dataset_summary, dataset.DATASET_SUMMARY_SQL),
    (dataset.dataset_rows_per_date, dataset.DATASET_ROWS_PER_DATE_SQL),
    (dataset.temporal_split_summary, dataset.TEMPORAL_SPLIT_SUMMARY_SQL),
    (dataset.shortage_base_rates, dataset.SHORTAGE_BASE_RATES_SQL),
    (weather.readings_with_weather, weather.READINGS_WITH_WEATHER_SQL),
    (weather.rain_vs_dry_availability, weather.RAIN_VS_DRY_AVAILABILITY_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_dataset_jobs_match_reference_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)


BASELINE = [
    (baseline.seasonal_profile, baseline.SEASONAL_PROFILE_SQL),
    (baseline.baseline_test_predictions, baseline.BASELINE_TEST_PREDICTIONS_SQL),
    (baseline.backtest_seasonal_baseline, baseline.BACKTEST_SEASONAL_BASELINE_SQL),
    (baseline.baseline_risk_thresholds, baseline.BASELINE_RISK_THRESHOLDS_SQL),
    (baseline.baseline_risk_calibration, baseline.BASELINE_RISK_CALIBRATION_SQL),
    (baseline.fixed_vs_percentile_cuts, baseline.FIXED_VS_PERCENTILE_CUTS_SQL),
    (baseline.hindsight_baseline_mae, baseline.HINDSIGHT_BASELINE_MAE_SQL),
    (baseline.forecast_grid, baseline.FORECAST_GRID_SQL),
    (baseline.seasonal_day_forecast, baseline.SEASONAL_DAY_FORECAST_SQL),
    (baseline.station_search, baseline.STATION_SEARCH_SQL),
]


@pytest.mark.parametrize("job,sql", BASELINE, ids=[c[0].__name__ for c in BASELINE])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_baseline_jobs_match_reference_sql(spark, data_root, job, sql, folder):
    data_dir = os.path.join(data_root, folder)
    assert_same(job(spark, data_dir), data_dir, sql)
