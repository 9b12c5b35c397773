"""Each job against its reference SQL on the small and the odd test tables."""

from __future__ import annotations

import os

import pytest

from gridlens.plans import jobs
from gridlens.plans import reference_sql as R
from tests.conftest import assert_same_rows, duck_views

CASES = {
    "load_demand": (jobs.load_demand, R.LOAD_DEMAND_SQL),
    "load_generation": (jobs.load_generation, R.LOAD_GENERATION_SQL),
    "generation_wide": (jobs.generation_wide, R.GENERATION_WIDE_SQL),
    "load_weather_daily": (jobs.load_weather_daily, R.LOAD_WEATHER_DAILY_SQL),
    "state_profile": (jobs.state_profile, R.STATE_PROFILE_SQL),
    "region_demographics": (jobs.region_demographics, R.REGION_DEMOGRAPHICS_SQL),
    "hourly_ratios": (jobs.hourly_ratios, R.HOURLY_RATIOS_SQL),
    "demand_lag_features": (jobs.demand_lag_features, R.DEMAND_LAG_FEATURES_SQL),
    "renewable_growth": (jobs.renewable_growth, R.RENEWABLE_GROWTH_SQL),
    "calendar_features": (jobs.calendar_features, R.CALENDAR_FEATURES_SQL),
    "weather_demographics_join": (jobs.weather_demographics_join, R.WEATHER_DEMOGRAPHICS_JOIN_SQL),
    "build_features": (jobs.build_features, R.BUILD_FEATURES_SQL),
    "coverage_report": (jobs.coverage_report, R.COVERAGE_REPORT_SQL),
    "daily_peak_demand": (jobs.daily_peak_demand, R.DAILY_PEAK_DEMAND_SQL),
    "table_counts": (jobs.table_counts, R.TABLE_COUNTS_SQL),
    "quarantine_bad_readings": (jobs.quarantine_bad_readings, R.QUARANTINE_BAD_READINGS_SQL),
    "duplicate_report": (jobs.duplicate_report, R.DUPLICATE_REPORT_SQL),
    "demand_restatements": (jobs.demand_restatements, R.DEMAND_RESTATEMENTS_SQL),
    "grid_kpis": (jobs.grid_kpis, R.GRID_KPIS_SQL),
    "region_stress": (jobs.region_stress, R.REGION_STRESS_SQL),
    "region_stress_by_month": (jobs.region_stress_by_month, R.REGION_STRESS_BY_MONTH_SQL),
    "stress_episodes": (jobs.stress_episodes, R.STRESS_EPISODES_SQL),
    "feed_gaps": (jobs.feed_gaps, R.FEED_GAPS_SQL),
    "heat_response": (jobs.heat_response, R.HEAT_RESPONSE_SQL),
    "emission_drivers": (jobs.emission_drivers, R.EMISSION_DRIVERS_SQL),
    "scenario_adequacy": (jobs.scenario_adequacy, R.SCENARIO_ADEQUACY_SQL),
    "state_stress_map": (jobs.state_stress_map, R.STATE_STRESS_MAP_SQL),
    "generation_mix": (jobs.generation_mix, R.GENERATION_MIX_SQL),
    "stress_heatmap": (jobs.stress_heatmap, R.STRESS_HEATMAP_SQL),
    "busiest_region": (jobs.busiest_region, R.BUSIEST_REGION_SQL),
    "latest_rows": (jobs.latest_rows, R.LATEST_ROWS_SQL),
    "quality_report": (jobs.quality_report, R.QUALITY_REPORT_SQL),
    "report_labels": (jobs.report_labels, R.REPORT_LABELS_SQL),
    "read_demand_pages": (jobs.read_demand_pages, R.READ_DEMAND_PAGES_SQL),
    "read_generation_pages": (jobs.read_generation_pages, R.READ_GENERATION_PAGES_SQL),
    "read_weather_pages": (jobs.read_weather_pages, R.READ_WEATHER_PAGES_SQL),
    "read_population_page": (jobs.read_population_page, R.READ_POPULATION_PAGE_SQL),
    "request_completeness": (jobs.request_completeness, R.REQUEST_COMPLETENESS_SQL),
    "zero_fill_inputs": (jobs.zero_fill_inputs, R.ZERO_FILL_INPUTS_SQL),
    "fill_gaps": (jobs.fill_gaps, R.FILL_GAPS_SQL),
    "median_impute": (jobs.median_impute, R.MEDIAN_IMPUTE_SQL),
    "regression_training_set": (jobs.regression_training_set, R.REGRESSION_TRAINING_SET_SQL),
    "regression_metrics": (jobs.regression_metrics, R.REGRESSION_METRICS_SQL),
    "prediction_trace": (jobs.prediction_trace, R.PREDICTION_TRACE_SQL),
    "top_features": (jobs.top_features, R.TOP_FEATURES_SQL),
    "anomaly_flags": (jobs.anomaly_flags, R.ANOMALY_FLAGS_SQL),
    "anomaly_types": (jobs.anomaly_types, R.ANOMALY_TYPES_SQL),
    "anomaly_rates": (jobs.anomaly_rates, R.ANOMALY_RATES_SQL),
    "anomaly_type_counts": (jobs.anomaly_type_counts, R.ANOMALY_TYPE_COUNTS_SQL),
    "top_alerts": (jobs.top_alerts, R.TOP_ALERTS_SQL),
    "alert_feed": (jobs.alert_feed, R.ALERT_FEED_SQL),
    "anomaly_timeline": (jobs.anomaly_timeline, R.ANOMALY_TIMELINE_SQL),
    "region_profiles": (jobs.region_profiles, R.REGION_PROFILES_SQL),
    "standard_scale": (jobs.standard_scale, R.STANDARD_SCALE_SQL),
    "silhouette": (jobs.silhouette, R.SILHOUETTE_SQL),
    "archetype_labels": (jobs.archetype_labels, R.ARCHETYPE_LABELS_SQL),
    "archetype_view": (jobs.archetype_view, R.ARCHETYPE_VIEW_SQL),
    "scenario_features": (jobs.scenario_features, R.SCENARIO_FEATURES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    root = os.path.join(data_root, folder)
    job, sql = CASES[name]
    con = duck_views(root)
    assert_same_rows(job(spark, root), con, sql)
