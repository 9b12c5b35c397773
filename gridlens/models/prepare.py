"""Model inputs: zero-filled serving inputs, gap filling, area medians, the
ordered train/test split and accuracy figures."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.quantile import exact_percentile
from gridlens.operators.series import add_position, fill_nearest, ordered_offsets, series_counts
from gridlens.session import join_per_group

# inputs of the demand regression, in order (target demand_mwh)
REGRESSION_INPUTS = [
    "renewable_pct", "fossil_pct", "fossil_co2_intensity", "heat_index", "demand_lag_24h", "demand_lag_168h",
    "rolling_7d_avg", "per_capita_demand", "peak_hour_flag", "hour_sin", "hour_cos", "month_sin", "month_cos",
]
# inputs of the horizon forecaster, the target first
SEQUENCE_INPUTS = [
    "demand_mwh", "renewable_pct", "fossil_pct", "heat_index", "peak_hour_flag",
    "hour_sin", "hour_cos", "month_sin", "month_cos",
]
# area profile inputs for clustering
PROFILE_INPUTS = [
    "renewable_pct", "fossil_pct", "fossil_co2_intensity", "per_capita_demand", "grid_stress_score",
    "rolling_7d_avg",
]
# inputs of the anomaly detector
ANOMALY_INPUTS = [
    "demand_mwh", "grid_stress_score", "renewable_pct", "fossil_co2_intensity", "demand_lag_24h",
    "rolling_7d_avg", "heat_index", "peak_hour_flag",
]
GAP_COLUMNS = ["demand_lag_24h", "demand_lag_168h", "rolling_7d_avg"]
MEDIAN_COLUMNS = ["heat_index", "fossil_co2_intensity"]


def zero_fill(df: DataFrame, columns: list[str]) -> DataFrame:
    """Missing model inputs set to 0 (types kept)."""
    return df.fillna(0, subset=columns).fillna(0.0, subset=columns)


def zero_fill_inputs(features: DataFrame) -> DataFrame:
    return zero_fill(features.select("region", "datetime", *REGRESSION_INPUTS), REGRESSION_INPUTS)


def fill_gaps(df_with_pos: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per area, a NULL takes the nearest later value, else the nearest earlier one."""
    return fill_nearest(df_with_pos, columns or GAP_COLUMNS)


def median_impute(df: DataFrame, columns: list[str] | None = None, key: str = "region") -> DataFrame:
    """NULLs take their area's exact (interpolated) median of the column.

    All columns are stacked into one long (key, column, value) view so a
    single exact-percentile pass serves them; the medians (one row per area
    and column) are pivoted back and joined to the rows."""
    cols = columns or MEDIAN_COLUMNS
    long = df.select(key, F.inline(F.array(*[
        F.struct(F.lit(c).alias("__col"), F.col(c).cast("double").alias("__v")) for c in cols
    ])))
    med = exact_percentile(long, "__v", 0.5, by=[key, "__col"], out="__med")
    wide = med.groupBy(key).pivot("__col", cols).agg(F.first("__med"))
    wide = wide.select(key, *[F.col(c).alias(f"__med_{c}") for c in cols])
    out = join_per_group(df, wide, [key], "left")
    for c in cols:
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"__med_{c}")))
    return out.drop(*[f"__med_{c}" for c in cols])


def ordered_split(df: DataFrame, fraction: float, key: str = "region", pos: str = "pos",
                  flag: str = "is_train") -> DataFrame:
    """The first floor(fraction * n) rows in (key, position) order are training rows.

    Global order = the key's offset (running count over keys, a per-key table)
    plus the row's position inside its key; no window over the facts."""
    offsets = ordered_offsets(series_counts(df, key), key)
    joined = join_per_group(df, offsets.select(key, "offset", "total"), [key])
    cut = F.floor(F.col("total") * F.lit(fraction))
    return joined.withColumn(flag, (F.col("offset") + F.col(pos)) <= cut).drop("offset", "total")


def regression_frame(features_with_pos: DataFrame) -> DataFrame:
    """Filled, imputed, zero-filled, complete rows with the ordered 80/20 split."""
    filled = fill_gaps(features_with_pos)
    imputed = median_impute(filled)
    ready = zero_fill(imputed, REGRESSION_INPUTS).where(
        F.col("demand_mwh").isNotNull() & F.col("grid_stress_score").isNotNull()
    )
    # positions are renumbered over kept rows so the split counts kept rows only
    renumbered = add_position(ready.drop("pos"))
    return ordered_split(renumbered, 0.8)


def regression_metrics(pairs: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, MAE, RMSE, R², MAPE and the tree-model grade, in one aggregate. R² is
    NULL when all actual values are equal."""
    y, p = F.col(actual), F.col(predicted)
    m = pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(y - p)).alias("mae"),
        F.sqrt(F.avg((y - p) * (y - p))).alias("rmse"),
        F.sum((y - p) * (y - p)).alias("__sse"),
        (F.var_pop(y) * F.count(y)).alias("__sst"),
        (F.lit(100.0) * F.avg(F.abs((y - p) / (y + F.lit(1e-6))))).alias("mape"),
    )
    r2 = F.lit(1.0) - F.try_divide("__sse", "__sst")
    m = m.withColumn("r2", r2)
    grade = (
        F.when(F.col("r2") >= 0.90, "excellent").when(F.col("r2") >= 0.80, "good")
        .when(F.col("r2") >= 0.60, "acceptable").otherwise("low")
    )
    return m.select("n", "mae", "rmse", "r2", "mape", grade.alias("grade"))
