"""Alerts that follow the readings: each batch of demand is scored as it lands.

A changed hour matters to itself and, through lags and the trailing mean, to
the 168 rows after it. After each batch exactly these rows are scored again by
the stored detector, and their alerts take the place of the former ones, so an
alert changes or is withdrawn when its hour is restated. The alert table notes
the version of the keyed readings it follows. A run that stopped between the
two catches up with its next batch, and no split of the readings into batches
makes a difference in the end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions import grid
from gridlens.models import anomaly, prepare
from gridlens.models.forest import Detector
from gridlens.operators.features import LAG_LONG, ROLLING_ROWS, hourly_panel, with_demand_lags, with_weather_demographics
from gridlens.operators.series import latest_per_key
from gridlens.session import join_per_group, materialize
from gridlens.sources.stored import StoredTable

MONTH = "alert_month"
COLUMNS = ["region", "datetime", "demand_mwh", "grid_stress_score", "renewable_pct", "anomaly_score", "anomaly_type"]
REACH = max(LAG_LONG, ROLLING_ROWS)


def affected_rows(keyed: DataFrame, since: int) -> DataFrame:
    """Demand rows that changed after version ``since`` or depend on such a row
    (``score`` is true), with the earlier rows that their inputs need."""
    spans = materialize(keyed.where(F.col("merged") > since).groupBy("region").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last")))
    rows = join_per_group(keyed.select("region", "datetime", "demand_mwh"), spans, ["region"])
    time = F.unix_seconds(F.col("datetime").cast("timestamp"))
    before = latest_per_key(rows.where("datetime < first"), REACH, rank="__rank")
    after = latest_per_key(rows.where("datetime > last").withColumn("__back", -time), REACH, order="__back", rank="__rank")
    changed = rows.where("datetime between first and last")
    parts = [(before, False), (changed, True), (after, True)]
    found = [p.select("region", "datetime", "demand_mwh", F.lit(scored).alias("score")) for p, scored in parts]
    return found[0].union(found[1]).union(found[2])


def updater(detector: Detector, gen_wide: DataFrame, weather: DataFrame, demographics: DataFrame,
            alerts: StoredTable) -> Callable[[StoredTable], None]:
    """A function that brings ``alerts`` up to date with the keyed demand readings."""
    def update(readings: StoredTable) -> None:
        version, before = readings.manifest().version, alerts.manifest()
        rows = affected_rows(readings.read(), before.about["follows"] if before else 0)
        lagged = with_demand_lags(hourly_panel(rows, gen_wide)).where("score")
        full = with_weather_demographics(lagged, weather, demographics).withColumn("hour", F.hour("datetime"))
        inputs = full.withColumn("peak_hour_flag", grid.peak_hour_flag("hour")).select("region", "datetime", *prepare.ANOMALY_INPUTS)
        scored = materialize(detector.score(prepare.zero_fill(inputs, prepare.ANOMALY_INPUTS)).withColumn(MONTH, F.date_format("datetime", "yyyy-MM")))
        months = [r[0] for r in scored.select(MONTH).distinct().collect()]
        new = anomaly.with_types(scored, detector.moments).select(*COLUMNS, MONTH)
        if before:
            kept = alerts.read().where(F.col(MONTH).isin(months)).join(scored.select("region", "datetime"), ["region", "datetime"], "left_anti")
            new = new.union(kept.select(*new.columns))
        alerts.rewrite(new, {"follows": version}, ("region", "datetime"), tuple(f"{MONTH}={m}" for m in months))

    return update
