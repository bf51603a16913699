"""Compare every query expressible in SQL with its DuckDB reference on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flightlens.queries import (
    evaluation,
    evaluation_sql,
    exploration,
    exploration_sql,
    features,
    features_sql,
    sampling,
    sampling_sql,
    streams,
    streams_sql,
    weather,
    weather_sql,
)
from flightlens.session import BROADCAST_BYTES_KEY, GROUP_ROWS_KEY, overridden
from flightlens.sources.tables import SCHEMAS
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import assert_tables_equal, run_sql

REFERENCE_SQL_BY_QUERY = {
    exploration.eda_report: exploration_sql.EDA_REPORT,
    exploration.delay_rate_top_origins: exploration_sql.DELAY_RATE_TOP_ORIGINS,
    exploration.distinct_origins: exploration_sql.DISTINCT_ORIGINS,
    exploration.top_airports: exploration_sql.TOP_AIRPORTS,
    exploration.busiest_origin_flights: exploration_sql.BUSIEST_ORIGIN_FLIGHTS,
    exploration.label_rule_comparison: exploration_sql.LABEL_RULE_COMPARISON,
    exploration.dep_arr_correlation: exploration_sql.DEP_ARR_CORRELATION,
    exploration.delay_rate_by_schedule: exploration_sql.DELAY_RATE_BY_SCHEDULE,
    exploration.delay_rate_by_congestion: exploration_sql.DELAY_RATE_BY_CONGESTION,
    exploration.route_delay_profile: exploration_sql.ROUTE_DELAY_PROFILE,
    exploration.airline_delay_causes: exploration_sql.AIRLINE_DELAY_CAUSES,
    exploration.previous_leg_delay: exploration_sql.PREVIOUS_LEG_DELAY,
    exploration.delay_chains: exploration_sql.DELAY_CHAINS,
    exploration.delay_carryover: exploration_sql.DELAY_CARRYOVER,
    exploration.route_history_features: exploration_sql.ROUTE_HISTORY_FEATURES,
    sampling.time_split_summary: sampling_sql.TIME_SPLIT_SUMMARY,
    weather.nearest_station: weather_sql.NEAREST_STATION,
    weather.latest_station_days: weather_sql.LATEST_STATION_DAYS,
    weather.build_airport_weather: weather_sql.BUILD_AIRPORT_WEATHER,
    weather.normalize_weather: weather_sql.NORMALIZE_WEATHER,
    weather.join_flight_weather: weather_sql.JOIN_FLIGHT_WEATHER,
    weather.enrich_with_weather: weather_sql.ENRICH_WITH_WEATHER,
    weather.enrich_partitioned: weather_sql.ENRICH_PARTITIONED,
    weather.enrich_from_station_archive: weather_sql.ENRICH_FROM_STATION_ARCHIVE,
    weather.refresh_revised_weather: weather_sql.REFRESH_REVISED_WEATHER,
    weather.weather_column_coverage: weather_sql.WEATHER_COLUMN_COVERAGE,
    weather.origin_weather_coverage: weather_sql.ORIGIN_WEATHER_COVERAGE,
    weather.imputation_mode_comparison: weather_sql.IMPUTATION_MODE_COMPARISON,
    weather.delay_rate_by_weather: weather_sql.DELAY_RATE_BY_WEATHER,
    features.category_dictionaries: features_sql.CATEGORY_DICTIONARIES,
    features.baseline_features: features_sql.TIMETABLE_FEATURES,
    features.planned_flight_features: features_sql.PLANNED_FLIGHT_FEATURES,
    features.origin_day_volume: features_sql.ORIGIN_DAY_VOLUME,
    features.te_origin_month: features_sql.TE_ORIGIN_MONTH,
    features.te_route: features_sql.TE_ROUTE,
    features.impute_train_median: features_sql.IMPUTE_TRAIN_MEDIAN,
    features.weather_features: features_sql.WEATHER_FEATURES,
    features.standardize_features: features_sql.STANDARDIZE_FEATURES,
    features.feature_label_correlation: features_sql.FEATURE_LABEL_CORRELATION,
    features.incremental_encoding_update: features_sql.INCREMENTAL_ENCODING_UPDATE,
    evaluation.label_scores: evaluation_sql.LABEL_SCORES,
    evaluation.classification_metrics: evaluation_sql.CLASSIFICATION_METRICS,
    evaluation.score_calibration: evaluation_sql.SCORE_CALIBRATION,
    evaluation.roc_curve: evaluation_sql.ROC_CURVE,
    evaluation.pr_curve: evaluation_sql.PR_CURVE,
    evaluation.compare_models: evaluation_sql.COMPARE_MODELS,
    evaluation.best_f1_threshold: evaluation_sql.BEST_F1_THRESHOLD,
    evaluation.recall_target_threshold: evaluation_sql.RECALL_TARGET_THRESHOLD,
    evaluation.metrics_at_thresholds: evaluation_sql.METRICS_AT_THRESHOLDS,
    evaluation.per_origin_metrics: evaluation_sql.PER_ORIGIN_METRICS,
    evaluation.per_airline_metrics: evaluation_sql.PER_AIRLINE_METRICS,
    evaluation.per_group_thresholds: evaluation_sql.PER_GROUP_THRESHOLDS,
    evaluation.monthly_model_metrics: evaluation_sql.MONTHLY_MODEL_METRICS,
    streams.stream_clean_flights: streams_sql.STREAM_CLEAN_FLIGHTS,
    streams.stream_enrich_weather: streams_sql.STREAM_ENRICH_WEATHER,
    streams.stream_origin_day_stats: streams_sql.STREAM_ORIGIN_DAY_STATS,
    streams.stream_station_upsert: streams_sql.STREAM_STATION_UPSERT,
    streams.stream_model_monitor: streams_sql.STREAM_MODEL_MONITOR,
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def results(request, spark, data_root, tmp_path_factory):
    """Return the data directory and a completed future per query. Small queries mostly wait, so they run concurrently.

    The edge-case tables use the large-data plan: lookups are never broadcast and groups are split.
    """
    data_dir, conf_overrides = data_root / "sf0.01", {}
    if request.param == "awkward":
        data_dir = write_tables(
            generate_edge_case_tables(), tmp_path_factory.mktemp("awkward")
        )
        conf_overrides = {BROADCAST_BYTES_KEY: "0", GROUP_ROWS_KEY: "40"}
    elif request.param == "empty":
        data_dir = write_tables(
            {name: [] for name in SCHEMAS}, tmp_path_factory.mktemp("empty")
        )

    def run_query(query):
        return query(spark, str(data_dir)).toArrow()

    with overridden(spark, conf_overrides), ThreadPoolExecutor(6) as pool:
        return data_dir, {
            query: pool.submit(run_query, query) for query in REFERENCE_SQL_BY_QUERY
        }


@pytest.mark.parametrize(
    "query", REFERENCE_SQL_BY_QUERY, ids=lambda query: query.__name__
)
def test_query_matches_reference_sql(results, query):
    data_dir, futures = results
    assert_tables_equal(
        futures[query].result(), run_sql(data_dir, REFERENCE_SQL_BY_QUERY[query])
    )
