"""What moves between tasks while the hourly features are built."""

from pyspark.sql import functions as F

from gridlens.functions.grid import FUEL_COLUMNS
from gridlens.operators import features, generation


def _hours(spark, n):
    return spark.range(n).select(F.lit("A").alias("region"), F.expr("timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, cast(id as int))").alias("datetime"))


def test_only_columns_that_cannot_be_added_later_are_dealt_out(spark):
    hours, moved = _hours(spark, 60), []
    keyed = hours.select("*", F.lit("sun").alias("fuel_type"), F.lit(5.0).alias("generation_mwh"))
    weather = spark.createDataFrame([], "region string, date date, tavg_c double, tmax_c double, tmin_c double, precip_mm double, wind_ms double")
    people = spark.createDataFrame([("A", 2_000_000, 3.0)], "region string, population long, gdp_per_capita double")

    def deal(panel):
        moved.extend(panel.columns)
        return panel

    built = features.build_feature_table(hours.withColumn("demand_mwh", F.lit(10.0)), generation.generation_wide(keyed), weather, people, deal=deal)
    last = built.orderBy(F.desc("datetime")).first()
    assert (last["pos"], last["demand_lag_24h"], last["gen_solar"], last["per_capita_demand"]) == (60, 10.0, 5.0, 5.0)
    assert "demand_lag_24h" in moved and not {"hour_sin", "month_cos", "population", "heat_index", "renewable_growth_mom"} & set(moved)


def test_fuels_are_told_from_the_readings_as_from_their_sums(spark):
    keyed = _hours(spark, 3).select("*", F.expr("element_at(array('sun', 'wat', 'odd'), cast(hour(datetime) + 1 as int))").alias("fuel_type"), F.lit(0.0).alias("generation_mwh"))
    found = generation.fuels_read(keyed).first().asDict()
    assert found == generation.fuel_presence(generation.fuel_sums(keyed)).first().asDict()
    assert [c for c in FUEL_COLUMNS.values() if found[f"has_{c}"]] == ["gen_hydro", "gen_solar"]
    assert not any(generation.fuels_read(keyed.limit(0)).first())
