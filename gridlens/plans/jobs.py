"""Jobs over a folder of landed tables. Each takes (spark, root) and returns a
DataFrame. Jobs that store a table or fit a model do so before they return."""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridlens.models import anomaly, backtest, boost, cluster, day_ahead, explain, forest, horizon, prepare, regress
from gridlens.functions.grid import calendar_columns
from gridlens.operators import calendar, clean, episodes, features, generation, ingest, reports, scenarios
from gridlens.operators.series import add_position, latest_per_key
from gridlens.plans.inputs import GridInputs
from gridlens.session import materialize, scratch_path, stored_path
from gridlens.sources import pages, sinks
from gridlens.sources.stored import StoredTable
from gridlens.streaming import alerts, landing
from gridlens.sources.tables import files_of, table_exists

RATIO_REPORT_COLUMNS = [
    "demand_mwh", "total_gen_mwh", "grid_stress_score", "renewable_pct", "fossil_pct", "fossil_co2_intensity",
]


def load_demand(spark: SparkSession, root: str) -> DataFrame:
    """Keyed hourly demand per area, latest load winning, with calendar parts.

    What has landed since the last call is merged into the stored table first
    (malformed periods are quarantined); only the months it touches are rewritten."""
    return GridInputs(spark, root).demand.withColumns(calendar_columns("datetime"))


def load_generation(spark: SparkSession, root: str) -> DataFrame:
    """Keyed hourly generation per area and normalised fuel code, stored like ``load_demand``."""
    return GridInputs(spark, root).generation


def generation_wide(spark: SparkSession, root: str) -> DataFrame:
    """Generation pivoted to seven fuel columns and their total per area-hour."""
    return GridInputs(spark, root).generation_wide


def load_weather_daily(spark: SparkSession, root: str) -> DataFrame:
    """One cleaned daily weather row per area, from its stored keyed table."""
    return GridInputs(spark, root).weather


def state_profile(spark: SparkSession, root: str) -> DataFrame:
    """State population with region, output and output per head, from the stored profile."""
    return GridInputs(spark, root).state_profile


def region_demographics(spark: SparkSession, root: str) -> DataFrame:
    """Population and output per region."""
    return GridInputs(spark, root).demographics


def hourly_ratios(spark: SparkSession, root: str) -> DataFrame:
    """Stress, renewable and fossil shares and carbon intensity per area-hour."""
    return GridInputs(spark, root).ratios


def demand_lag_features(spark: SparkSession, root: str) -> DataFrame:
    """Demand 24 and 168 rows earlier and the trailing 168-row mean per area-hour."""
    return GridInputs(spark, root).features.select(
        "region", "datetime", "demand_mwh", "demand_lag_24h", "demand_lag_168h", "rolling_7d_avg"
    )


def renewable_growth(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean renewable share and its month-on-month change on every hour."""
    return features.renewable_growth(GridInputs(spark, root).ratios)


def calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts, peak flag and cyclical encodings per area-hour."""
    return features.calendar_features(GridInputs(spark, root).demand)


def weather_demographics_join(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather and area demographics on every hour, with demand per million people."""
    g = GridInputs(spark, root)
    return features.weather_demographics_join(g.demand, g.weather, g.demographics)


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct regions, first and last hour and rows of the cleaned demand panel."""
    return reports.coverage_report(GridInputs(spark, root).demand)


def daily_peak_demand(spark: SparkSession, root: str) -> DataFrame:
    """Each area's daily peak demand, its hour, the daily mean and their ratio."""
    return reports.daily_peak_demand(GridInputs(spark, root).demand)


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the landed raw tables; missing tables are reported."""
    return reports.table_counts(spark, root)


def quarantine_bad_readings(spark: SparkSession, root: str) -> DataFrame:
    """Landed demand and generation rows that cannot be used, with the reason."""
    g = GridInputs(spark, root)
    bad = clean.quarantine_readings(g.raw("demand_readings"), g.raw("generation_readings"))
    table = g.store.table("quarantine")
    table.replace(bad)
    return table.read()


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Repeats and multiply-landed keys per source and region."""
    g = GridInputs(spark, root)
    return clean.duplicate_report(g.raw("demand_readings"), g.raw("generation_readings"))


def demand_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Demand hours whose value a later load changed."""
    return clean.demand_restatements(GridInputs(spark, root).raw("demand_readings"))


def grid_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline renewable share, stress, carbon intensity and total demand."""
    return reports.grid_kpis(GridInputs(spark, root).ratios)


def region_stress(spark: SparkSession, root: str) -> DataFrame:
    """Mean stress and renewable share per area."""
    return reports.region_stress(GridInputs(spark, root).ratios)


def region_stress_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean stress and renewable share per area, with month-on-month changes."""
    return reports.region_stress_by_month(GridInputs(spark, root).ratios)


def state_stress_map(spark: SparkSession, root: str) -> DataFrame:
    """Area stress and renewable share spread onto the states each serves."""
    g = GridInputs(spark, root)
    return reports.state_stress_map(reports.region_stress(g.ratios), g.raw("state_regions"))


def stress_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken stretches of hours with exceptionally high demand against the area's own generation."""
    return episodes.stress_episodes(GridInputs(spark, root).ratios)


def feed_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of hours missing from each area's demand and generation series."""
    g = GridInputs(spark, root)
    hours = g.demand.select(F.lit("demand").alias("source"), "region", "datetime").union(
        g.generation.select(F.lit("generation"), "region", "datetime"))
    return episodes.feed_gaps(hours)


def heat_response(spark: SparkSession, root: str) -> DataFrame:
    """Change of each area's daily demand per degree, on warm and on cold days."""
    g = GridInputs(spark, root)
    return reports.heat_response(g.demand, g.weather)


def emission_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Carbon of each area's generation per month, and whether output or the fuel mix changed it."""
    return generation.emission_drivers(GridInputs(spark, root).generation_wide)


def scenario_adequacy(spark: SparkSession, root: str) -> DataFrame:
    """For every solar and wind expansion, how far each area's generation falls
    short of demand over all history, and the storage that would cover it."""
    g = GridInputs(spark, root)
    return scenarios.scenario_adequacy(g.features, g.raw("scenario_grid"))


def complete_demand(spark: SparkSession, root: str) -> DataFrame:
    """Each area's hourly demand without holes, missing hours estimated."""
    return calendar.complete_demand(GridInputs(spark, root).demand)


def generation_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mean output and share of each fuel with a positive mean, per area."""
    return reports.generation_mix(GridInputs(spark, root).features)


def stress_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Mean stress by weekday and hour, per area."""
    return reports.stress_heatmap(GridInputs(spark, root).ratios)


def busiest_region(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the area with the most cleaned hours."""
    return reports.busiest_region(GridInputs(spark, root).demand.select("region", "datetime", "demand_mwh"))


def latest_rows(spark: SparkSession, root: str, n: int = 168) -> DataFrame:
    """Each area's last ``n`` cleaned hourly rows, pos 1 the latest."""
    demand = GridInputs(spark, root).demand.select("region", "datetime", "demand_mwh")
    return latest_per_key(demand, n).withColumn("pos", F.col("pos").cast("int"))


def sample_rows(spark: SparkSession, root: str, k: int = 2000, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly min(k, n) distinct area-hours."""
    demand = GridInputs(spark, root).demand.select("region", "datetime", "demand_mwh")
    return reports.sample_rows(demand, k, seed, ["region", "datetime"])


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """NULL percentage, minimum and maximum of each hourly ratio column."""
    return reports.quality_report(GridInputs(spark, root).ratios, RATIO_REPORT_COLUMNS)


def report_labels(spark: SparkSession, root: str) -> DataFrame:
    """Readable time, demand and stress labels per area-hour."""
    return reports.report_labels(GridInputs(spark, root).ratios)


def build_features(spark: SparkSession, root: str) -> DataFrame:
    """Build the 36-column hourly feature table and replace the stored one."""
    return GridInputs(spark, root).store.build_features().read().select(*features.FEATURE_COLUMNS)


def refresh_features(spark: SparkSession, root: str) -> DataFrame:
    """The stored feature table after the hours that new landings touch were computed anew."""
    return GridInputs(spark, root).features.drop("pos")


def region_slice(spark: SparkSession, root: str, region: str = "CAL") -> DataFrame:
    """All hourly features of one area in time order, from the stored feature
    table. Each month's rows are in order of area, so Spark skips the other
    areas' blocks."""
    return refresh_features(spark, root).where(F.col("region") == region).orderBy("datetime")


# ---- feed pages -------------------------------------------------------------

def read_demand_pages(spark: SparkSession, root: str) -> DataFrame:
    """Hourly demand readings flattened from paged responses."""
    return pages.read_demand_pages(GridInputs(spark, root).raw("feed_pages"))


def read_generation_pages(spark: SparkSession, root: str) -> DataFrame:
    """Hourly generation readings per fuel flattened from paged responses."""
    return pages.read_generation_pages(GridInputs(spark, root).raw("feed_pages"))


def read_weather_pages(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather per area from paged station responses."""
    g = GridInputs(spark, root)
    return pages.read_weather_pages(g.raw("feed_pages"), g.raw("grid_regions"))


def read_population_page(spark: SparkSession, root: str) -> DataFrame:
    """State population rows from the population response."""
    g = GridInputs(spark, root)
    return pages.read_population_page(g.raw("feed_pages"), g.raw("state_regions"))


def request_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Whether each feed request was paged to the end with every declared element."""
    return pages.request_completeness(GridInputs(spark, root).raw("feed_pages"))


def ingest_pull(spark: SparkSession, root: str) -> DataFrame:
    """Merge the pulled feed responses into stored tables by key; per feed, what
    that added and changed. Requests that failed land nothing and are listed in
    a table of their own. A second run adds and changes nothing."""
    g = GridInputs(spark, root)
    judged = ingest.judged_pages(g.raw("feed_pages"))
    asked = materialize(ingest.requests(judged))
    g.store.table("ingested/failed-requests").replace(asked.where("failed").drop("failed"))
    rows = []
    for feed in ingest.KEYS:
        table = g.store.table(f"ingested/{feed}", (ingest.MONTH,))
        before = table.manifest()
        if feed == "weather":
            about = {"landed": files_of(spark, root, "weather_readings")}
            landed = ingest.weather_landings(g.raw("weather_readings"))
            if before and before.about == about:
                landed = landed.limit(0)
        else:
            keyed, value = getattr(g.store, feed), f"{feed}_mwh"
            about = {"landed": keyed.manifest().version}
            landed = keyed.read().where(F.col("merged") > (before.about["landed"] if before else 0)).withColumnRenamed(value, "value")
        pulled = ingest.pulled_readings(judged, asked.where("not failed"), feed)
        counts = asked.where(F.col("feed") == feed).agg(F.count("*"), F.count_if("failed")).first()
        did = ingest.merge_pull(table, feed, landed, pulled, about)
        rows.append((feed, *counts, did.pulled, did.added, did.changed, did.stored))
    return spark.createDataFrame(rows, "feed string, requests long, failed long, pulled long, added long, changed long, stored long")


# ---- model inputs -----------------------------------------------------------

def zero_fill_inputs(spark: SparkSession, root: str) -> DataFrame:
    """The 13 regression inputs with missing values set to 0."""
    return prepare.zero_fill_inputs(GridInputs(spark, root).features)


def fill_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Demand lags and trailing mean filled from later, then earlier rows."""
    lags = GridInputs(spark, root).features.select("region", "datetime", "pos", *prepare.GAP_COLUMNS)
    return prepare.fill_gaps(lags).select("region", "datetime", *prepare.GAP_COLUMNS)


def median_impute(spark: SparkSession, root: str) -> DataFrame:
    """Heat index and carbon intensity filled with the area's exact median."""
    f = GridInputs(spark, root).features.select("region", "datetime", *prepare.MEDIAN_COLUMNS)
    return prepare.median_impute(f)


def regression_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Model-ready regression rows with the ordered 80/20 split."""
    frame = prepare.regression_frame(GridInputs(spark, root).features)
    return frame.select("region", "datetime", "demand_mwh", "grid_stress_score", "is_train")


def _lag_pairs(spark: SparkSession, root: str) -> DataFrame:
    lags = GridInputs(spark, root).features.where(F.col("demand_lag_24h").isNotNull())
    return lags.select(
        "region", "datetime", F.col("demand_mwh").alias("actual"), F.col("demand_lag_24h").alias("predicted")
    )


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy figures and grade of the same-hour-yesterday forecast."""
    return prepare.regression_metrics(_lag_pairs(spark, root))


def prediction_trace(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    """The first held-out (actual, predicted) pairs of the yesterday forecast and the actual range."""
    pairs = add_position(_lag_pairs(spark, root))
    split = prepare.ordered_split(pairs, 0.8)
    held = split.where(~F.col("is_train"))
    rng = held.agg(F.min("actual").alias("actual_min"), F.max("actual").alias("actual_max"))
    first = held.orderBy("region", "datetime").limit(n)
    w = Window.orderBy("region", "datetime")
    return first.withColumn("seq", F.row_number().over(w).cast("int")).crossJoin(F.broadcast(rng)).select(
        "seq", "region", "datetime", "actual", "predicted", "actual_min", "actual_max"
    )


def top_features(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Inputs with the largest mean absolute deviation from their mean (a
    detector-free attribution), ranked."""
    zf = prepare.zero_fill_inputs(GridInputs(spark, root).features)
    return explain.top_attributions(explain.centred_attributions(zf, prepare.REGRESSION_INPUTS), k)


# ---- anomalies (residual scores) -------------------------------------------

def _residual_flags(spark: SparkSession, root: str) -> DataFrame:
    g = GridInputs(spark, root)
    f = g.features.drop("pos")
    zf = prepare.zero_fill(f, prepare.REGRESSION_INPUTS).where(F.col("demand_mwh").isNotNull())
    return anomaly.flag_scores(g.materialize(anomaly.residual_scores(zf)))


def anomaly_flags(spark: SparkSession, root: str) -> DataFrame:
    """Residual scores shifted by their exact 2nd percentile, with flags."""
    return _residual_flags(spark, root).select("region", "datetime", "anomaly_score", "flagged")


def anomaly_threshold_approx(spark: SparkSession, root: str) -> DataFrame:
    """The 2nd-percentile residual threshold from a sketch, and rows below it."""
    f = GridInputs(spark, root).features
    zf = prepare.zero_fill(f, prepare.REGRESSION_INPUTS).where(F.col("demand_mwh").isNotNull())
    return anomaly.approx_threshold(anomaly.residual_scores(zf))


def anomaly_types(spark: SparkSession, root: str) -> DataFrame:
    """z-scores and type of each flagged row."""
    return anomaly.with_types(_residual_flags(spark, root)).select(
        "region", "datetime", *anomaly.Z_NAMES, "anomaly_type"
    )


def anomaly_rates(spark: SparkSession, root: str) -> DataFrame:
    """Flagged counts and rates overall and per area."""
    return anomaly.anomaly_rates(_residual_flags(spark, root))


def anomaly_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Flagged rows per anomaly type."""
    return anomaly.type_counts(anomaly.with_types(_residual_flags(spark, root)))


def top_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The 500 lowest-scoring flagged rows as the alert table, exported as CSV and read back."""
    strongest = anomaly.top_alerts(anomaly.with_types(_residual_flags(spark, root)))
    path = scratch_path(spark, "alerts-csv")
    sinks.write_csv(strongest, path)
    return sinks.read_alerts_csv(spark, path)


def alert_feed(spark: SparkSession, root: str, region: str = "TEX") -> DataFrame:
    """An area's first ten alerts, or the first ten overall."""
    return anomaly.alert_feed(top_alerts(spark, root), region)


def anomaly_timeline(spark: SparkSession, root: str) -> DataFrame:
    """The busiest area's first 2,000 rows with all its flagged rows."""
    return anomaly.anomaly_timeline(_residual_flags(spark, root))


# ---- area profiles and clusters ---------------------------------------------

def region_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Per area, the means of the six clustering inputs."""
    g = GridInputs(spark, root)
    return g.materialize(cluster.region_profiles(g.features))


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Area profiles standardised with population statistics."""
    return cluster.standard_scale(region_profiles(spark, root))


def silhouette(spark: SparkSession, root: str) -> DataFrame:
    """Mean Euclidean silhouette of the median split of profiles by renewable share."""
    prof = region_profiles(spark, root)
    return cluster.silhouette(cluster.standard_scale(prof), cluster.median_split_labels(prof))


def archetype_labels(spark: SparkSession, root: str) -> DataFrame:
    """Archetype names of the median split of profiles by renewable share."""
    prof = region_profiles(spark, root)
    return cluster.archetype_labels(prof, cluster.median_split_labels(prof))


def archetype_view(spark: SparkSession, root: str, selected: str = "CAL") -> DataFrame:
    """Per area: archetype, renewable share, demand per head and the selection flag."""
    prof = region_profiles(spark, root)
    return cluster.archetype_view(prof, cluster.archetype_labels(prof, cluster.median_split_labels(prof)), selected)


def profile_pca(spark: SparkSession, root: str) -> DataFrame:
    """First two principal components of the standardised profiles."""
    return cluster.profile_pca(standard_scale(spark, root))


def region_clusters(spark: SparkSession, root: str) -> DataFrame:
    """K-means archetypes of the area profiles, k chosen by silhouette; the
    profiles are exported as CSV and the model and scaler statistics stored."""
    out, _, model, stats = cluster.region_clusters(region_profiles(spark, root))
    base = regress.model_dir(spark, root, "region_clusters")
    if model is not None:
        model.write().overwrite().save(os.path.join(base, "kmeans"))
    stats.write.mode("overwrite").parquet(os.path.join(base, "scaler"))
    sinks.write_csv(out, os.path.join(base, "profiles-csv"))
    return spark.read.schema(out.schema).option("header", True).csv(os.path.join(base, "profiles-csv"))


# ---- multi-step forecasting -------------------------------------------------

def _sequence_inputs(spark: SparkSession, root: str) -> DataFrame:
    f = GridInputs(spark, root).features.select("region", "datetime", *prepare.SEQUENCE_INPUTS)
    return prepare.zero_fill(f, prepare.SEQUENCE_INPUTS)


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """The nine sequence inputs scaled to [0, 1] per area, with the demand range."""
    return horizon.minmax_scale(_sequence_inputs(spark, root))


def lookback_split(spark: SparkSession, root: str) -> DataFrame:
    """Per-area 85% split; the test part starts 168 rows before the split point."""
    split = horizon.with_split(minmax_scale(spark, root))
    return split.select("region", "datetime", F.col("pos").cast("bigint").alias("pos"), "in_train", "in_test")


def sliding_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Stride-1 windows: 168 rows of nine scaled inputs and the next 48 scaled demands."""
    windows = horizon.sliding_windows(horizon.with_split(materialize(minmax_scale(spark, root))))
    return windows.select("region", "origin", "x", "y")


def _forecaster(spark: SparkSession, root: str, fit: bool = False) -> tuple[np.ndarray, DataFrame]:
    """Weights of the saved forecaster, and the series scaled as it was fitted,
    with their split. Fitted and saved on first use, or again with ``fit``."""
    inputs, path = _sequence_inputs(spark, root), stored_path(spark, root, "horizon-model")
    if fit or horizon.load_weights(spark, path) is None:
        ranges = materialize(horizon.scaling_ranges(inputs))
        split = materialize(horizon.with_split(horizon.minmax_scale(inputs, ranges=ranges)))
        horizon.save_fit(spark, horizon.fit_ridge(spark, split), ranges, path)
    else:
        split = horizon.with_split(horizon.minmax_scale(inputs, ranges=horizon.load_scaler(spark, path)))
    return horizon.load_weights(spark, path), split


def _test_forecasts(spark: SparkSession, root: str) -> DataFrame:
    weights, split = _forecaster(spark, root)
    return horizon.predict_windows(spark, split, weights)


def horizon_forecast_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit the pooled 48-step ridge forecaster and save it; per-step train and test MSE (scaled)."""
    weights, split = _forecaster(spark, root, fit=True)
    scored = horizon.predict_windows(spark, split, weights, ("fit", "val", "test"))
    return horizon.step_errors(scored).select("step", "train_mse", "test_mse")


def forecast_ahead(spark: SparkSession, root: str) -> DataFrame:
    """Demand of each area in the 48 hours after its latest reading, by the saved forecaster."""
    weights, split = _forecaster(spark, root)
    return horizon.forecast_ahead(spark, split, weights)


def horizon_grade(spark: SparkSession, root: str) -> DataFrame:
    """Overall accuracy and grade of the saved forecaster on all its held-out windows."""
    return horizon.overall_accuracy(_test_forecasts(spark, root))


def horizon_forecast(spark: SparkSession, root: str) -> DataFrame:
    """48-step forecasts of every test window in MWh by the saved fit, one row per (origin, step)."""
    return horizon.forecast_pairs(_test_forecasts(spark, root))


def horizon_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per area, MAPE of the saved 48-step forecaster on test windows against
    repeating the demand at each window's origin."""
    return horizon.accuracy_by_area(_test_forecasts(spark, root))


# ---- demand regression -------------------------------------------------------

def _regression_rows(spark: SparkSession, root: str) -> DataFrame:
    g = GridInputs(spark, root)
    frame = prepare.regression_frame(g.features)
    train = prepare.ordered_split(frame.where(F.col("is_train")), 1.0 - regress.VALIDATION_FRACTION, flag="is_fit")
    rows = frame.where(~F.col("is_train")).withColumn("is_fit", F.lit(False)).unionByName(train)
    return g.materialize(rows.select("region", "datetime", "demand_mwh", *prepare.REGRESSION_INPUTS,
                                     "is_train", "is_fit"))


def _fit_and_store(spark: SparkSession, root: str) -> tuple[boost.TreeModel, DataFrame]:
    """The fitted model and its scored rows. The model is stored last, so a stored model has its curve and scores."""
    rows = _regression_rows(spark, root)
    model, curve = regress.fit_demand_model(rows.where("is_fit or is_train").withColumn("held_out", ~F.col("is_fit")), "held_out")
    path = regress.model_dir(spark, root, "demand-trees")
    scored = materialize(model.transform(rows))
    scored.select(*prepare.REGRESSION_INPUTS, F.col("prediction").alias("scored")).write.mode("overwrite").parquet(path + "-scores")
    spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(curve)], "trees int, heldout_mse double") \
        .write.mode("overwrite").parquet(path + "-curve")
    model.save(spark, path)
    return model, scored


def demand_model(spark: SparkSession, root: str) -> boost.TreeModel:
    """The stored demand model for these tables; fitted and stored on first use."""
    path = regress.model_dir(spark, root, "demand-trees")
    if not table_exists(spark, f"{path}/_SUCCESS"):
        _fit_and_store(spark, root)
    return boost.TreeModel.load(spark, path, prepare.REGRESSION_INPUTS)


def demand_model_fit(spark: SparkSession, root: str) -> DataFrame:
    """Fit boosted trees on the training rows (stopping on held-out loss), store
    the model and its loss curve, and report train and test accuracy."""
    scored = _fit_and_store(spark, root)[1].withColumn(
        "split", F.when(F.col("is_train"), F.lit("train")).otherwise(F.lit("test"))
    )
    return regress.split_metrics(scored)


def validation_curve(spark: SparkSession, root: str) -> DataFrame:
    """Held-out loss after each boosting round, with the chosen length marked."""
    length = len(demand_model(spark, root).trees)
    curve = spark.read.parquet(regress.model_dir(spark, root, "demand-trees") + "-curve")
    return curve.select("trees", "heldout_mse", (F.col("trees") == length).alias("chosen"))


def _zero_filled_with_demand(spark: SparkSession, root: str) -> DataFrame:
    f = GridInputs(spark, root).features
    return prepare.zero_fill(f.select("region", "datetime", "demand_mwh", *prepare.REGRESSION_INPUTS),
                             prepare.REGRESSION_INPUTS)


def demand_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Month by month, how a demand model fitted only on earlier months predicts the next one."""
    rows = GridInputs(spark, root).features.where("demand_lag_168h is not null and demand_mwh is not null")
    return backtest.backtest(prepare.zero_fill(rows.select("region", "datetime", "demand_mwh", *backtest.INPUTS), backtest.INPUTS))


def demand_forecast(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    """Each area's latest ``n`` hours scored by the stored demand model."""
    model = demand_model(spark, root)
    latest = latest_per_key(_zero_filled_with_demand(spark, root), n, rank="__rank").drop("__rank")
    return model.transform(latest).select(
        "region", "datetime", F.col("demand_mwh").alias("actual"), F.col("prediction").alias("predicted")
    )


def scenario_features(spark: SparkSession, root: str, n: int = 168) -> DataFrame:
    """Each area's latest hours with renewable, fossil and carbon inputs under every scenario."""
    latest = latest_per_key(_zero_filled_with_demand(spark, root), n, rank="__rank").drop("__rank")
    sc = regress.scenario_features(latest, GridInputs(spark, root).raw("scenario_grid"))
    return sc.select("region", "datetime", "scenario_id", "renewable_new", "fossil_new", "co2_new")


def what_if_scoring(spark: SparkSession, root: str, n: int = 168) -> DataFrame:
    """Predicted demand of each area's latest hours as they are and under every scenario."""
    model = demand_model(spark, root)
    latest = latest_per_key(_zero_filled_with_demand(spark, root), n, rank="__rank").drop("__rank")
    return regress.what_if(model, latest, GridInputs(spark, root).raw("scenario_grid"))


def model_store(spark: SparkSession, root: str) -> DataFrame:
    """Load the stored demand model and check that it scores as it did when fitted.

    One row per stored artifact: its path, rows scored and the largest
    difference from the scores that the fitted model gave before it was saved."""
    path, model = regress.model_dir(spark, root, "demand-trees"), demand_model(spark, root)
    again = model.transform(spark.read.parquet(path + "-scores"))
    diff = again.agg(F.count(F.lit(1)).alias("rows"), F.max(F.abs(F.col("scored") - F.col("prediction"))).alias("max_abs_diff"))
    return diff.select(F.lit("demand_gbt").alias("artifact"), F.lit(path).alias("path"), "rows", "max_abs_diff")


def model_top_features(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` inputs that move the stored demand model's predictions most over all held-out rows."""
    trees = demand_model(spark, root).trees
    rows = prepare.regression_frame(GridInputs(spark, root).features).where(~F.col("is_train"))
    found = explain.attribution_table(spark, rows, trees, prepare.REGRESSION_INPUTS, ["region", "datetime"])
    return explain.top_attributions(found, k, "attribution")


def stress_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Grid stress of each area for every hour of the coming day, and of past days as forecast at their midnight."""
    g = GridInputs(spark, root)
    return day_ahead.stress_forecast(g.features, g.store.table("models/day-ahead-stress"))


# ---- isolation forest --------------------------------------------------------

def _detector_inputs(rows: DataFrame) -> DataFrame:
    return prepare.zero_fill(rows.select("region", "datetime", *prepare.ANOMALY_INPUTS), prepare.ANOMALY_INPUTS)


def anomaly_detector(spark: SparkSession, root: str, fit: bool = False) -> forest.Detector:
    """The stored detector; fitted on all area-hours on first use, or again with ``fit``."""
    g = GridInputs(spark, root)
    table = g.store.table("models/anomaly-detector")
    if fit or table.manifest() is None:
        forest.fit_detector(spark, _detector_inputs(g.features), prepare.ANOMALY_INPUTS, ["region", "datetime"], table)
    return forest.load_detector(table)


def _detected(spark: SparkSession, root: str, fit: bool = False) -> tuple[DataFrame, dict[str, float]]:
    """All area-hours with their scores and flags, and the moments that type them."""
    detector = anomaly_detector(spark, root, fit)
    return materialize(detector.score(_detector_inputs(GridInputs(spark, root).features))), detector.moments


def isolation_forest_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score of every area-hour by the stored isolation forest, measured from its threshold, with flags."""
    return _detected(spark, root)[0].select("region", "datetime", "raw_score", "anomaly_score", "flagged")


def anomaly_detection(spark: SparkSession, root: str, fit: bool = True) -> DataFrame:
    """Whole detection job: standardise, fit and store the forest, score, flag 2%, type,
    rank the 500 strongest alerts and export them as CSV (read back as the result)."""
    strongest = anomaly.top_alerts(anomaly.with_types(*_detected(spark, root, fit)))
    path = scratch_path(spark, "alerts-csv")
    sinks.write_csv(strongest, path)
    return sinks.read_alerts_csv(spark, path)


def forest_alert_feed(spark: SparkSession, root: str, region: str = "TEX") -> DataFrame:
    """The alert feed (an area's first ten alerts, or the first ten overall)
    over the isolation-forest alerts of the detection job."""
    return anomaly.alert_feed(anomaly_detection(spark, root, fit=False), region)


def forest_anomaly_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per anomaly type among the rows the isolation forest flags."""
    return anomaly.type_counts(anomaly.with_types(*_detected(spark, root)))


# ---- keyed landings ----------------------------------------------------------

def _stream_landing(spark: SparkSession, root: str, kind: landing.Landing, name: str = "stream",
                    then: Callable[[StoredTable], None] | None = None) -> DataFrame:
    """Land what has arrived since the last call, from that call's checkpoint.

    After a load that rewrote a file in place, all files are read again from a
    new checkpoint, with a quarantine table of its own beside it; the keyed
    table keeps what landed before. ``then`` gets the keyed table after each batch."""
    base, source = stored_path(spark, root, f"{kind.table}-{name}"), f"{root}/{kind.table}.parquet*"
    table, quarantine, ckpt = (os.path.join(base, p) for p in ("table", "quarantine", "checkpoint"))
    n = 0
    while table_exists(spark, f"{ckpt}-{n + 1}"):
        n += 1
    if landing.rewritten_since(spark, source, f"{ckpt}-{n}" if n else ckpt):
        n += 1
    if n:
        quarantine, ckpt = f"{quarantine}-{n}", f"{ckpt}-{n}"
    after = then and (lambda: then(landing.keyed_table(spark, table)))
    q = landing.start_landing_stream(spark, kind, source, table, quarantine, ckpt, then=after)
    q.awaitTermination()
    return landing.read_keyed(spark, kind, table)


def streaming_demand_landing(spark: SparkSession, root: str) -> DataFrame:
    """Demand landings read as a stream into a keyed hourly table, later loads winning."""
    return _stream_landing(spark, root, landing.DEMAND)


def streaming_generation_landing(spark: SparkSession, root: str) -> DataFrame:
    """Generation landings read as a stream into a keyed (area, hour, fuel) table."""
    return _stream_landing(spark, root, landing.GENERATION)


def live_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alert table, kept current while demand lands: one row per area-hour
    that the stored detector flags. It goes on from the last call's checkpoint."""
    g, detector = GridInputs(spark, root), anomaly_detector(spark, root)
    table = g.store.table("live-alerts", (alerts.MONTH,))
    update = alerts.updater(detector, g.generation_wide, g.weather, g.demographics, table)
    _stream_landing(spark, root, landing.DEMAND, "live", update)
    return table.read().select(*alerts.COLUMNS)


def feature_attributions(spark: SparkSession, root: str) -> DataFrame:
    """Per area-hour and input, the tree-path attribution of the stored demand
    model's prediction on the zero-filled inputs; attributions plus the
    expected value add up to the prediction."""
    trees = demand_model(spark, root).trees
    rows = _zero_filled_with_demand(spark, root)
    return explain.attribution_table(spark, rows, trees, prepare.REGRESSION_INPUTS, ["region", "datetime"])
