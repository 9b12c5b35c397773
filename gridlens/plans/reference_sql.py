"""Reference SQL (DuckDB dialect) stating what the jobs return, used by the
test-suite to check each job against an independent formulation.

Landed tables are visible as views under their own names. Shared steps are
written once as CTE fragments and composed into one statement per job."""

from __future__ import annotations

# a finite decimal number after trimming edge white space
_NUM = r"'^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$'"
_PERIOD = r"'^\d{4}-\d{2}-\d{2}T\d{2}$'"


def _trimmed(c: str) -> str:
    return rf"regexp_replace({c}, '^\s+|\s+$', '', 'g')"


def _number(c: str) -> str:
    t = _trimmed(c)
    return (
        f"CASE WHEN regexp_matches({t}, {_NUM}) AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


def _hour(c: str) -> str:
    return f"CASE WHEN regexp_matches({c}, {_PERIOD}) THEN try_strptime({c}, '%Y-%m-%dT%H') END"


DEMAND_KEYED_CTE = f"""
demand_parsed AS (
  SELECT region, {_hour('period')} AS datetime, {_number('value')} AS v, load_batch, loaded_at
  FROM demand_readings),
demand_keyed AS (
  SELECT region, datetime, arg_max(v, loaded_at) AS demand_mwh
  FROM demand_parsed WHERE datetime IS NOT NULL AND v IS NOT NULL GROUP BY region, datetime)"""

GENERATION_KEYED_CTE = f"""
gen_parsed AS (
  SELECT region, {_hour('period')} AS datetime, lower({_trimmed('fueltype')}) AS fuel_type,
         {_number('value')} AS v, loaded_at
  FROM generation_readings),
gen_keyed AS (
  SELECT region, datetime, fuel_type, arg_max(v, loaded_at) AS generation_mwh
  FROM gen_parsed WHERE datetime IS NOT NULL AND v IS NOT NULL GROUP BY region, datetime, fuel_type)"""

_FUELS = [("col", "gen_coal"), ("ng", "gen_gas"), ("nuc", "gen_nuclear"), ("wat", "gen_hydro"),
          ("sun", "gen_solar"), ("wnd", "gen_wind"), ("oth", "gen_other")]

GENERATION_WIDE_CTE = GENERATION_KEYED_CTE + ",\ngen_sums AS (\n  SELECT region, datetime, " + ", ".join(
    f"sum(CASE WHEN fuel_type = '{code}' THEN generation_mwh END) AS {col}" for code, col in _FUELS
) + "\n  FROM gen_keyed GROUP BY region, datetime),\ngen_presence AS (\n  SELECT " + ", ".join(
    f"bool_or({col} IS NOT NULL) AS has_{col}" for _, col in _FUELS
) + " FROM gen_sums),\ngen_wide AS (\n  SELECT region, datetime, " + ", ".join(
    f"CASE WHEN has_{col} THEN {col} ELSE 0.0 END AS {col}" for _, col in _FUELS
) + ",\n    " + " + ".join(
    f"coalesce(CASE WHEN has_{col} THEN {col} ELSE 0.0 END, 0.0)" for _, col in _FUELS
) + " AS total_gen_mwh\n  FROM gen_sums CROSS JOIN gen_presence)"

_T = "g.total_gen_mwh"
RATIOS_CTE = DEMAND_KEYED_CTE + "," + GENERATION_WIDE_CTE + f""",
panel AS (
  SELECT d.region, d.datetime, d.demand_mwh, g.gen_coal, g.gen_gas, g.gen_nuclear, g.gen_hydro,
         g.gen_solar, g.gen_wind, {_T},
    CASE WHEN {_T} > 0 THEN least(greatest(d.demand_mwh / {_T}, 0.0), 2.0) END AS grid_stress_score,
    CASE WHEN {_T} > 0 THEN (coalesce(g.gen_wind, 0) + coalesce(g.gen_solar, 0) + coalesce(g.gen_hydro, 0))
         / {_T} END AS renewable_pct,
    CASE WHEN {_T} > 0 THEN (coalesce(g.gen_coal, 0) + coalesce(g.gen_gas, 0)) / {_T} END AS fossil_pct,
    CASE WHEN {_T} <> 0 THEN (1001.0 * coalesce(g.gen_coal, 0) + 469.0 * coalesce(g.gen_gas, 0))
         / {_T} END AS fossil_co2_intensity
  FROM demand_keyed d LEFT JOIN gen_wide g ON d.region = g.region AND d.datetime = g.datetime)"""

WEATHER_DAILY_CTE = """
w_rows AS (SELECT DISTINCT * FROM weather_readings WHERE datatype IN ('TMAX', 'TMIN', 'PRCP', 'AWND')),
w_load AS (
  SELECT station_id, CAST(try_strptime(substr(date, 1, 10), '%Y-%m-%d') AS DATE) AS date, datatype, load_batch,
         sum(value) AS s, count(value) AS n
  FROM w_rows GROUP BY ALL),
w_latest AS (
  SELECT * FROM w_load QUALIFY load_batch = max(load_batch) OVER (PARTITION BY station_id, date, datatype)),
w_area AS (
  SELECT r.region, w.date, w.datatype, w.s, w.n
  FROM w_latest w JOIN (SELECT DISTINCT station_id, region FROM grid_regions WHERE station_id IS NOT NULL) r
  USING (station_id)),
w_daily AS (
  SELECT region, date,
    CASE WHEN sum(n) FILTER (WHERE datatype = 'TMAX') > 0 THEN sum(s) FILTER (WHERE datatype = 'TMAX')
         / sum(n) FILTER (WHERE datatype = 'TMAX') END AS tmax_c,
    CASE WHEN sum(n) FILTER (WHERE datatype = 'TMIN') > 0 THEN sum(s) FILTER (WHERE datatype = 'TMIN')
         / sum(n) FILTER (WHERE datatype = 'TMIN') END AS tmin_c,
    CASE WHEN sum(n) FILTER (WHERE datatype = 'PRCP') > 0 THEN sum(s) FILTER (WHERE datatype = 'PRCP')
         / sum(n) FILTER (WHERE datatype = 'PRCP') END AS precip_mm,
    CASE WHEN sum(n) FILTER (WHERE datatype = 'AWND') > 0 THEN sum(s) FILTER (WHERE datatype = 'AWND')
         / sum(n) FILTER (WHERE datatype = 'AWND') END AS wind_ms
  FROM w_area GROUP BY region, date),
weather_daily AS (
  SELECT region, date, tmax_c, tmin_c, (tmax_c + tmin_c) / 2 AS tavg_c, precip_mm, wind_ms
  FROM w_daily WHERE (tmax_c + tmin_c) / 2 IS NOT NULL)"""

STATE_PROFILE_CTE = r"""
state_prof AS (
  SELECT c.state_fips, c.state_name,
    CASE WHEN regexp_matches(regexp_replace(c.population, '^\s+|\s+$', '', 'g'), '^[+-]?\d+$')
         THEN TRY_CAST(regexp_replace(c.population, '^\s+|\s+$', '', 'g') AS BIGINT) END AS population,
    r.region, c.data_year, g.gdp_billions_usd
  FROM state_census c LEFT JOIN state_regions r USING (state_fips) LEFT JOIN state_gdp g USING (state_name)),
demographics AS (
  SELECT region, CAST(coalesce(sum(population), 0) AS BIGINT) AS population,
         coalesce(sum(gdp_billions_usd), 0.0) AS gdp_billions,
         CASE WHEN coalesce(sum(population), 0) > 0
              THEN coalesce(sum(gdp_billions_usd), 0.0) * 1e9 / sum(population) END AS gdp_per_capita
  FROM state_prof WHERE region IS NOT NULL GROUP BY region)"""

LAGS_CTE = """
lags AS (
  SELECT region, datetime, demand_mwh,
    lag(demand_mwh, 24) OVER (PARTITION BY region ORDER BY datetime) AS demand_lag_24h,
    lag(demand_mwh, 168) OVER (PARTITION BY region ORDER BY datetime) AS demand_lag_168h,
    CASE WHEN count(demand_mwh) OVER w >= 24 THEN avg(demand_mwh) OVER w END AS rolling_7d_avg
  FROM demand_keyed
  WINDOW w AS (PARTITION BY region ORDER BY datetime ROWS BETWEEN 167 PRECEDING AND CURRENT ROW))"""

MONTHLY_CTE = """
months AS (
  SELECT region, year(datetime) AS year, month(datetime) AS month, avg(renewable_pct) AS m
  FROM panel GROUP BY ALL),
months_filled AS (
  SELECT *, last_value(m IGNORE NULLS) OVER (PARTITION BY region ORDER BY year, month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mf
  FROM months),
monthly AS (
  SELECT region, year, month, m AS monthly_renewable_pct, mf,
         lag(mf) OVER (PARTITION BY region ORDER BY year, month) AS pf
  FROM months_filled),
growth AS (
  SELECT region, year, month, monthly_renewable_pct,
    CASE WHEN mf IS NULL OR pf IS NULL THEN 0.0
         WHEN pf = 0 AND mf = 0 THEN 0.0
         WHEN pf = 0 AND mf > 0 THEN 'inf'::DOUBLE
         WHEN pf = 0 THEN '-inf'::DOUBLE
         ELSE mf / pf - 1 END AS renewable_growth_mom
  FROM monthly)"""

LOAD_DEMAND_SQL = f"""WITH {DEMAND_KEYED_CTE}
SELECT region, datetime, demand_mwh, CAST(hour(datetime) AS INT) AS hour,
       CAST(isodow(datetime) - 1 AS INT) AS day_of_week, CAST(month(datetime) AS INT) AS month,
       CAST(year(datetime) AS INT) AS year
FROM demand_keyed"""

LOAD_GENERATION_SQL = f"""WITH {GENERATION_KEYED_CTE}
SELECT region, datetime, fuel_type, generation_mwh FROM gen_keyed"""

GENERATION_WIDE_SQL = f"""WITH {GENERATION_WIDE_CTE}
SELECT * FROM gen_wide"""

LOAD_WEATHER_DAILY_SQL = f"""WITH {WEATHER_DAILY_CTE}
SELECT * FROM weather_daily"""

STATE_PROFILE_SQL = f"""WITH {STATE_PROFILE_CTE}
SELECT state_fips, state_name, population, region, data_year, gdp_billions_usd,
       CASE WHEN population > 0 THEN gdp_billions_usd * 1e9 / population END AS gdp_per_capita_usd
FROM state_prof"""

REGION_DEMOGRAPHICS_SQL = f"""WITH {STATE_PROFILE_CTE}
SELECT * FROM demographics"""

HOURLY_RATIOS_SQL = f"""WITH {RATIOS_CTE}
SELECT region, datetime, demand_mwh, total_gen_mwh, grid_stress_score, renewable_pct, fossil_pct,
       fossil_co2_intensity
FROM panel"""

DEMAND_LAG_FEATURES_SQL = f"""WITH {DEMAND_KEYED_CTE}, {LAGS_CTE}
SELECT * FROM lags"""

RENEWABLE_GROWTH_SQL = f"""WITH {RATIOS_CTE}, {MONTHLY_CTE}
SELECT p.region, p.datetime, g.monthly_renewable_pct, g.renewable_growth_mom
FROM panel p LEFT JOIN growth g
  ON p.region = g.region AND year(p.datetime) = g.year AND month(p.datetime) = g.month"""

CALENDAR_FEATURES_SQL = f"""WITH {DEMAND_KEYED_CTE}
SELECT region, datetime, CAST(datetime AS DATE) AS date, CAST(hour(datetime) AS INT) AS hour,
       CAST(isodow(datetime) - 1 AS INT) AS day_of_week, CAST(month(datetime) AS INT) AS month,
       CAST(year(datetime) AS INT) AS year,
       CASE WHEN hour(datetime) BETWEEN 7 AND 9 OR hour(datetime) BETWEEN 17 AND 21 THEN 1 ELSE 0 END
         AS peak_hour_flag,
       sin(2 * pi() * hour(datetime) / 24) AS hour_sin, cos(2 * pi() * hour(datetime) / 24) AS hour_cos,
       sin(2 * pi() * month(datetime) / 12) AS month_sin, cos(2 * pi() * month(datetime) / 12) AS month_cos
FROM demand_keyed"""

WEATHER_DEMOGRAPHICS_JOIN_SQL = f"""WITH {DEMAND_KEYED_CTE}, {WEATHER_DAILY_CTE}, {STATE_PROFILE_CTE}
SELECT d.region, d.datetime, w.tmax_c, w.tmin_c, w.tavg_c, w.precip_mm, w.wind_ms, w.tmax_c AS heat_index,
       p.population, p.gdp_per_capita,
       CASE WHEN p.population > 0 THEN d.demand_mwh / (p.population / 1e6) END AS per_capita_demand
FROM demand_keyed d
LEFT JOIN weather_daily w ON d.region = w.region AND CAST(d.datetime AS DATE) = w.date
LEFT JOIN demographics p ON d.region = p.region"""

FEATURES_CTE = f"""{RATIOS_CTE}, {WEATHER_DAILY_CTE}, {STATE_PROFILE_CTE}, {MONTHLY_CTE},
{LAGS_CTE.replace('FROM demand_keyed', 'FROM panel')},
features AS (
SELECT p.datetime, p.region, CAST(hour(p.datetime) AS INT) AS hour,
       CAST(isodow(p.datetime) - 1 AS INT) AS day_of_week, CAST(month(p.datetime) AS INT) AS month,
       CAST(year(p.datetime) AS INT) AS year, p.demand_mwh, p.total_gen_mwh,
       p.gen_coal, p.gen_gas, p.gen_nuclear, p.gen_hydro, p.gen_solar, p.gen_wind,
       w.tavg_c, w.tmax_c, w.tmin_c, w.precip_mm, w.wind_ms, dm.population, dm.gdp_per_capita,
       p.grid_stress_score, p.renewable_pct, p.fossil_pct, p.fossil_co2_intensity, w.tmax_c AS heat_index,
       l.demand_lag_24h, l.demand_lag_168h, l.rolling_7d_avg,
       CASE WHEN dm.population > 0 THEN p.demand_mwh / (dm.population / 1e6) END AS per_capita_demand,
       g.renewable_growth_mom,
       CASE WHEN hour(p.datetime) BETWEEN 7 AND 9 OR hour(p.datetime) BETWEEN 17 AND 21 THEN 1 ELSE 0 END
         AS peak_hour_flag,
       sin(2 * pi() * hour(p.datetime) / 24) AS hour_sin, cos(2 * pi() * hour(p.datetime) / 24) AS hour_cos,
       sin(2 * pi() * month(p.datetime) / 12) AS month_sin, cos(2 * pi() * month(p.datetime) / 12) AS month_cos
FROM panel p
JOIN lags l ON p.region = l.region AND p.datetime = l.datetime
LEFT JOIN growth g ON p.region = g.region AND year(p.datetime) = g.year AND month(p.datetime) = g.month
LEFT JOIN weather_daily w ON p.region = w.region AND CAST(p.datetime AS DATE) = w.date
LEFT JOIN demographics dm ON p.region = dm.region)"""

BUILD_FEATURES_SQL = f"""WITH {FEATURES_CTE}
SELECT * FROM features"""

COVERAGE_REPORT_SQL = f"""WITH {DEMAND_KEYED_CTE}
SELECT list_sort(list(DISTINCT region)) AS regions, min(datetime) AS first_hour, max(datetime) AS last_hour,
       CAST(count(*) AS BIGINT) AS rows
FROM demand_keyed"""

TABLE_COUNTS_SQL = """
SELECT 'demand_readings' AS table_name, CAST(count(*) AS BIGINT) AS rows, true AS present FROM demand_readings
UNION ALL SELECT 'generation_readings', CAST(count(*) AS BIGINT), true FROM generation_readings
UNION ALL SELECT 'weather_readings', CAST(count(*) AS BIGINT), true FROM weather_readings
UNION ALL SELECT 'state_census', CAST(count(*) AS BIGINT), true FROM state_census"""

QUARANTINE_BAD_READINGS_SQL = f"""
SELECT 'demand' AS source, period, region, CAST(NULL AS VARCHAR) AS fueltype, value, load_batch, loaded_at,
       CASE WHEN {_hour('period')} IS NULL THEN 'bad_period' ELSE 'bad_value' END AS reason
FROM demand_readings WHERE {_hour('period')} IS NULL OR {_number('value')} IS NULL
UNION ALL
SELECT 'generation', period, region, fueltype, value, load_batch, loaded_at,
       CASE WHEN {_hour('period')} IS NULL THEN 'bad_period' ELSE 'bad_value' END
FROM generation_readings WHERE {_hour('period')} IS NULL OR {_number('value')} IS NULL"""

DUPLICATE_REPORT_SQL = """
WITH d_keys AS (
  SELECT period, region, count(*) AS landed, count(DISTINCT load_batch) AS batches,
         count(DISTINCT value) AS vals
  FROM demand_readings GROUP BY period, region),
d_rows AS (SELECT region, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM demand_readings) GROUP BY region),
g_keys AS (
  SELECT period, region, fueltype, count(*) AS landed, count(DISTINCT load_batch) AS batches,
         count(DISTINCT value) AS vals
  FROM generation_readings GROUP BY period, region, fueltype),
g_rows AS (
  SELECT region, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM generation_readings) GROUP BY region)
SELECT 'demand' AS source, k.region, CAST(sum(landed) AS BIGINT) AS landed,
       CAST(sum(landed) - any_value(r.distinct_rows) AS BIGINT) AS exact_repeats, count(*) AS keys,
       count(*) FILTER (WHERE batches > 1) AS multi_loaded_keys, count(*) FILTER (WHERE vals > 1) AS changed_keys
FROM d_keys k JOIN d_rows r USING (region) GROUP BY k.region
UNION ALL
SELECT 'generation', k.region, CAST(sum(landed) AS BIGINT), CAST(sum(landed) - any_value(r.distinct_rows) AS BIGINT),
       count(*), count(*) FILTER (WHERE batches > 1), count(*) FILTER (WHERE vals > 1)
FROM g_keys k JOIN g_rows r USING (region) GROUP BY k.region"""

DEMAND_RESTATEMENTS_SQL = f"""WITH {DEMAND_KEYED_CTE}
SELECT region, datetime, arg_min(v, loaded_at) AS first_value, min(loaded_at) AS first_loaded_at,
       arg_max(v, loaded_at) AS last_value, max(loaded_at) AS last_loaded_at,
       count(DISTINCT v) AS versions
FROM demand_parsed WHERE datetime IS NOT NULL AND v IS NOT NULL
GROUP BY region, datetime HAVING arg_min(v, loaded_at) <> arg_max(v, loaded_at)"""

GRID_KPIS_SQL = f"""WITH {RATIOS_CTE}
SELECT round(avg(renewable_pct) * 100, 1) AS renewable_pct, round(avg(grid_stress_score), 3) AS avg_stress,
       round(avg(fossil_co2_intensity), 0) AS avg_co2, round(sum(demand_mwh) / 1e9, 2) AS total_demand
FROM panel"""

REGION_STRESS_SQL = f"""WITH {RATIOS_CTE}
SELECT region, avg(grid_stress_score) AS avg_stress, avg(renewable_pct) AS avg_renewable
FROM panel GROUP BY region"""

DAILY_PEAK_DEMAND_SQL = f"""WITH {DEMAND_KEYED_CTE}
SELECT region, CAST(datetime AS DATE) AS date, count(*) AS hours, max(demand_mwh) AS peak_mwh,
       arg_min(datetime, (-demand_mwh, datetime)) AS peak_hour, avg(demand_mwh) AS mean_mwh,
       CASE WHEN avg(demand_mwh) <> 0 THEN max(demand_mwh) / avg(demand_mwh) END AS peak_ratio
FROM demand_keyed GROUP BY ALL"""

REGION_STRESS_BY_MONTH_SQL = f"""WITH {RATIOS_CTE},
m AS (
  SELECT region, year(datetime) AS year, month(datetime) AS month, count(*) AS hours,
         sum(demand_mwh) AS total_demand_mwh, avg(grid_stress_score) AS avg_stress,
         avg(renewable_pct) AS avg_renewable
  FROM panel GROUP BY ALL
)
SELECT *, avg_stress - lag(avg_stress) OVER w AS stress_change,
       avg_renewable - lag(avg_renewable) OVER w AS renewable_change
FROM m WINDOW w AS (PARTITION BY region ORDER BY year, month)"""

STATE_STRESS_MAP_SQL = f"""WITH {RATIOS_CTE},
rs AS (SELECT region, avg(grid_stress_score) AS s, avg(renewable_pct) AS r FROM panel GROUP BY region)
SELECT sr.state_fips, rs.region, round(rs.s, 4) AS stress, round(rs.r * 100, 1) AS renewable_pct
FROM rs JOIN state_regions sr ON rs.region = sr.region"""

GENERATION_MIX_SQL = f"""WITH {RATIOS_CTE},
means AS (
  SELECT region, avg(gen_coal) AS coal, avg(gen_gas) AS gas, avg(gen_nuclear) AS nuclear,
         avg(gen_hydro) AS hydro, avg(gen_solar) AS solar, avg(gen_wind) AS wind
  FROM panel GROUP BY region),
long AS (
  SELECT region, fuel, mean_mwh FROM means
  UNPIVOT (mean_mwh FOR fuel IN (coal, gas, nuclear, hydro, solar, wind))
  WHERE mean_mwh > 0)
SELECT region, fuel, mean_mwh, mean_mwh / sum(mean_mwh) OVER (PARTITION BY region) AS share FROM long"""

STRESS_HEATMAP_SQL = f"""WITH {RATIOS_CTE}
SELECT region, CAST(isodow(datetime) - 1 AS INT) AS day_of_week, CAST(hour(datetime) AS INT) AS hour,
       dayname(datetime) AS day_name, lpad(CAST(hour(datetime) AS VARCHAR), 2, '0') || ':00' AS hour_label,
       avg(grid_stress_score) AS avg_stress
FROM panel GROUP BY ALL"""

BUSIEST_REGION_SQL = f"""WITH {DEMAND_KEYED_CTE},
top AS (SELECT region FROM demand_keyed GROUP BY region ORDER BY count(*) DESC, region LIMIT 1)
SELECT region, datetime, demand_mwh FROM demand_keyed WHERE region IN (SELECT region FROM top)"""

LATEST_ROWS_SQL = f"""WITH {DEMAND_KEYED_CTE}
SELECT region, datetime, demand_mwh,
       CAST(row_number() OVER (PARTITION BY region ORDER BY datetime DESC) AS INT) AS pos
FROM demand_keyed QUALIFY pos <= 168"""

QUALITY_REPORT_SQL = f"""WITH {RATIOS_CTE},
cols AS (
  SELECT name AS column_name, x FROM panel
  UNPIVOT INCLUDE NULLS (x FOR name IN (demand_mwh, total_gen_mwh, grid_stress_score, renewable_pct,
                                        fossil_pct, fossil_co2_intensity)))
SELECT column_name, 100.0 * count(*) FILTER (WHERE x IS NULL) / count(*) AS null_pct,
       min(x) AS min_value, max(x) AS max_value, count(x) = 0 AS all_null
FROM cols GROUP BY column_name"""

REPORT_LABELS_SQL = f"""WITH {RATIOS_CTE}
SELECT region, datetime, strftime(datetime, '%Y-%m-%d %H:%M') AS time_label,
       format('{{:,.0f}}', round(demand_mwh, 0)) AS demand_label,
       CASE WHEN grid_stress_score IS NOT NULL THEN format('{{:.3f}}', round(grid_stress_score, 3)) END
         AS stress_label
FROM panel"""

_ELEC_JSON = ('\'{"response": {"total": "VARCHAR", "data": [{"period": "VARCHAR", "respondent": "VARCHAR", '
              '"type": "VARCHAR", "fueltype": "VARCHAR", "value": "VARCHAR"}]}}\'')
_WX_JSON = ('\'{"metadata": {"resultset": {"count": "VARCHAR"}}, "results": [{"date": "VARCHAR", '
            '"datatype": "VARCHAR", "value": "VARCHAR"}]}\'')

READ_DEMAND_PAGES_SQL = f"""
WITH pg AS (
  SELECT request_key, json_transform(body, {_ELEC_JSON}) AS p FROM feed_pages
  WHERE feed = 'demand' AND http_status = 200 AND length(trim(body)) > 0),
e AS (SELECT request_key, unnest(p.response.data) AS e FROM pg),
t AS (SELECT {_hour('e.period')} AS datetime, request_key AS region, {_number('e.value')} AS demand_mwh
      FROM e WHERE e.type = 'D')
SELECT * FROM t WHERE datetime IS NOT NULL AND demand_mwh IS NOT NULL"""

READ_GENERATION_PAGES_SQL = f"""
WITH pg AS (
  SELECT request_key, json_transform(body, {_ELEC_JSON}) AS p FROM feed_pages
  WHERE feed = 'generation' AND http_status = 200 AND length(trim(body)) > 0),
e AS (SELECT request_key, unnest(p.response.data) AS e FROM pg),
t AS (SELECT {_hour('e.period')} AS datetime, request_key AS region, e.fueltype AS fuel_type,
             {_number('e.value')} AS generation_mwh FROM e)
SELECT * FROM t WHERE datetime IS NOT NULL AND generation_mwh IS NOT NULL"""

READ_WEATHER_PAGES_SQL = f"""
WITH pg AS (
  SELECT request_key, json_transform(body, {_WX_JSON}) AS p FROM feed_pages
  WHERE feed = 'weather' AND http_status = 200 AND length(trim(body)) > 0),
e AS (SELECT request_key AS station_id, unnest(p.results) AS e FROM pg),
obs AS (
  SELECT station_id, CAST(try_strptime(substr(e.date, 1, 10), '%Y-%m-%d') AS DATE) AS date, e.datatype,
         {_number('e.value')} AS value FROM e),
area AS (
  SELECT r.region, o.date, o.datatype, o.value FROM obs o
  JOIN (SELECT DISTINCT station_id, region FROM grid_regions WHERE station_id IS NOT NULL) r USING (station_id)
  WHERE o.date IS NOT NULL),
d AS (
  SELECT region, date,
    avg(value) FILTER (WHERE datatype = 'TMAX') AS tmax_c, avg(value) FILTER (WHERE datatype = 'TMIN') AS tmin_c,
    avg(value) FILTER (WHERE datatype = 'PRCP') AS precip_mm, avg(value) FILTER (WHERE datatype = 'AWND') AS wind_ms,
    avg(value) FILTER (WHERE datatype = 'SNOW') AS snow_mm
  FROM area WHERE datatype IN ('TMAX', 'TMIN', 'PRCP', 'AWND', 'SNOW') GROUP BY region, date)
SELECT region, date, tmax_c, tmin_c, (tmax_c + tmin_c) / 2 AS tavg_c, precip_mm, wind_ms, snow_mm FROM d"""

READ_POPULATION_PAGE_SQL = r"""
WITH pg AS (
  SELECT json_transform(body, '[["VARCHAR"]]') AS t FROM feed_pages WHERE feed = 'population' AND http_status = 200),
r AS (SELECT t[1] AS h, unnest(t[2:]) AS row FROM pg),
f AS (
  SELECT row[list_position(h, 'state')] AS state_fips, row[list_position(h, 'NAME')] AS state_name,
         row[list_position(h, 'B01003_001E')] AS pop_text FROM r)
SELECT f.state_fips, f.state_name,
  CASE WHEN regexp_matches(regexp_replace(pop_text, '^\s+|\s+$', '', 'g'), '^[+-]?\d+$')
       THEN TRY_CAST(regexp_replace(pop_text, '^\s+|\s+$', '', 'g') AS BIGINT) END AS population,
  2022 AS data_year, sr.region
FROM f LEFT JOIN state_regions sr USING (state_fips)"""

REQUEST_COMPLETENESS_SQL = f"""
WITH pg AS (
  SELECT feed, request_key, request_start, request_end, http_status,
    CASE WHEN body IS NOT NULL AND length(trim(body)) > 0 AND json_valid(body) THEN body END AS b
  FROM feed_pages WHERE feed IN ('demand', 'generation', 'weather')),
per AS (
  SELECT *,
    CASE WHEN b IS NULL THEN NULL WHEN feed = 'weather' THEN json_transform(b, {_WX_JSON}).metadata.resultset.count
         ELSE json_transform(b, {_ELEC_JSON}).response.total END AS declared_text,
    CASE WHEN http_status <> 200 OR b IS NULL THEN 0
         WHEN feed = 'weather' THEN coalesce(len(json_transform(b, {_WX_JSON}).results), 0)
         ELSE coalesce(len(json_transform(b, {_ELEC_JSON}).response.data), 0) END AS n
  FROM pg),
agg AS (
  SELECT feed, request_key, request_start, request_end, count(*) AS pages, CAST(sum(n) AS BIGINT) AS rows,
    max(CASE WHEN regexp_matches(trim(declared_text), '^[+-]?\\d+$') THEN CAST(trim(declared_text) AS BIGINT) END)
      AS declared,
    CAST(max(CASE WHEN http_status NOT IN (200, 204) THEN http_status END) AS INT) AS error_status
  FROM per GROUP BY ALL)
SELECT *, coalesce(error_status IS NULL AND declared IS NOT NULL AND rows = declared, false) AS complete FROM agg"""

_REG13 = ["renewable_pct", "fossil_pct", "fossil_co2_intensity", "heat_index", "demand_lag_24h", "demand_lag_168h",
          "rolling_7d_avg", "per_capita_demand", "peak_hour_flag", "hour_sin", "hour_cos", "month_sin", "month_cos"]

ZERO_FILL_CTE = FEATURES_CTE + ",\nzero_filled AS (\n  SELECT region, datetime, demand_mwh, grid_stress_score, " + ", ".join(
    f"coalesce({c}, 0) AS {c}" for c in _REG13) + " FROM features)"

ZERO_FILL_INPUTS_SQL = f"""WITH {ZERO_FILL_CTE}
SELECT region, datetime, {', '.join(_REG13)} FROM zero_filled"""


def _fill(c: str, src: str = "") -> str:
    w = "PARTITION BY region ORDER BY datetime"
    return (f"coalesce({c}, first_value({c} IGNORE NULLS) OVER ({w} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING), "
            f"last_value({c} IGNORE NULLS) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS {c}")


FILL_GAPS_SQL = f"""WITH {DEMAND_KEYED_CTE}, {LAGS_CTE}
SELECT region, datetime, {_fill('demand_lag_24h')}, {_fill('demand_lag_168h')}, {_fill('rolling_7d_avg')}
FROM lags"""

MEDIAN_IMPUTE_SQL = f"""WITH {FEATURES_CTE}
SELECT region, datetime,
  coalesce(heat_index, median(heat_index) OVER (PARTITION BY region)) AS heat_index,
  coalesce(fossil_co2_intensity, median(fossil_co2_intensity) OVER (PARTITION BY region)) AS fossil_co2_intensity
FROM features"""

REGRESSION_TRAINING_SET_SQL = f"""WITH {FEATURES_CTE},
kept AS (SELECT region, datetime, demand_mwh, grid_stress_score FROM features
         WHERE demand_mwh IS NOT NULL AND grid_stress_score IS NOT NULL),
numbered AS (SELECT *, row_number() OVER (ORDER BY region, datetime) AS rn, count(*) OVER () AS n FROM kept)
SELECT region, datetime, demand_mwh, grid_stress_score, rn <= floor(0.8 * n) AS is_train FROM numbered"""

LAG_PAIRS_CTE = f"""{DEMAND_KEYED_CTE}, {LAGS_CTE},
pairs AS (SELECT region, datetime, demand_mwh AS y, demand_lag_24h AS p FROM lags WHERE demand_lag_24h IS NOT NULL)"""

REGRESSION_METRICS_SQL = f"""WITH {LAG_PAIRS_CTE},
m AS (
  SELECT count(*) AS n, avg(abs(y - p)) AS mae, sqrt(avg((y - p) * (y - p))) AS rmse,
         1 - sum((y - p) * (y - p)) / (var_pop(y) * count(y)) AS r2,
         100 * avg(abs((y - p) / (y + 1e-6))) AS mape
  FROM pairs)
SELECT n, mae, rmse, r2, mape,
  CASE WHEN r2 >= 0.90 THEN 'excellent' WHEN r2 >= 0.80 THEN 'good' WHEN r2 >= 0.60 THEN 'acceptable' ELSE 'low' END
    AS grade
FROM m"""

PREDICTION_TRACE_SQL = f"""WITH {LAG_PAIRS_CTE},
numbered AS (SELECT *, row_number() OVER (ORDER BY region, datetime) AS rn, count(*) OVER () AS n FROM pairs),
held AS (SELECT * FROM numbered WHERE rn > floor(0.8 * n)),
rng AS (SELECT min(y) AS actual_min, max(y) AS actual_max FROM held)
SELECT CAST(row_number() OVER (ORDER BY region, datetime) AS INT) AS seq, region, datetime, y AS actual,
       p AS predicted, actual_min, actual_max
FROM held, rng QUALIFY seq <= 500"""

TOP_FEATURES_SQL = f"""WITH {ZERO_FILL_CTE},
long AS (SELECT feature, CAST(x AS DOUBLE) AS x FROM zero_filled UNPIVOT (x FOR feature IN ({', '.join(_REG13)}))),
centred AS (SELECT feature, x - avg(x) OVER (PARTITION BY feature) AS a FROM long),
per AS (SELECT feature, avg(abs(a)) AS mean_abs FROM centred GROUP BY feature)
SELECT CAST(row_number() OVER (ORDER BY mean_abs DESC, feature) AS INT) AS rank, feature, mean_abs
FROM per QUALIFY rank <= 5"""

FLAGS_CTE = ZERO_FILL_CTE + """,
scored AS (SELECT *, -abs(demand_mwh - rolling_7d_avg) AS raw FROM zero_filled WHERE demand_mwh IS NOT NULL),
thr AS (SELECT quantile_cont(raw, 0.02) AS p FROM scored),
flags AS (SELECT scored.*, raw - p AS anomaly_score, raw - p < 0 AS flagged FROM scored, thr),
moments AS (
  SELECT avg(demand_mwh) AS m0, stddev_samp(demand_mwh) AS s0,
         avg(coalesce(grid_stress_score, 0)) AS m1, stddev_samp(coalesce(grid_stress_score, 0)) AS s1,
         avg(renewable_pct) AS m2, stddev_samp(renewable_pct) AS s2,
         avg(fossil_co2_intensity) AS m3, stddev_samp(fossil_co2_intensity) AS s3
  FROM flags),
z AS (
  SELECT flags.*, (demand_mwh - m0) / (s0 + 1e-6) AS z_demand,
         (coalesce(grid_stress_score, 0) - m1) / (s1 + 1e-6) AS z_stress,
         (renewable_pct - m2) / (s2 + 1e-6) AS z_renewable, (fossil_co2_intensity - m3) / (s3 + 1e-6) AS z_co2
  FROM flags, moments WHERE flagged),
typed AS (
  SELECT *, CASE
    WHEN abs(z_demand) = greatest(abs(z_demand), abs(z_stress), abs(z_renewable), abs(z_co2))
      THEN CASE WHEN z_demand > 0 THEN 'Demand Spike' ELSE 'Demand Drop' END
    WHEN abs(z_stress) = greatest(abs(z_demand), abs(z_stress), abs(z_renewable), abs(z_co2)) THEN 'Grid Stress Event'
    WHEN abs(z_renewable) = greatest(abs(z_demand), abs(z_stress), abs(z_renewable), abs(z_co2))
      THEN CASE WHEN z_renewable < 0 THEN 'Renewable Crash' ELSE 'Renewable Surge' END
    ELSE 'CO2 Spike' END AS anomaly_type
  FROM z),
alerts AS (
  SELECT CAST(row_number() OVER (ORDER BY anomaly_score, region, datetime) AS INT) AS rank, datetime, region,
         demand_mwh, grid_stress_score, renewable_pct, anomaly_score, anomaly_type
  FROM typed QUALIFY rank <= 500)"""

ANOMALY_FLAGS_SQL = f"""WITH {FLAGS_CTE}
SELECT region, datetime, anomaly_score, flagged FROM flags"""

ANOMALY_TYPES_SQL = f"""WITH {FLAGS_CTE}
SELECT region, datetime, z_demand, z_stress, z_renewable, z_co2, anomaly_type FROM typed"""

ANOMALY_RATES_SQL = f"""WITH {FLAGS_CTE}
SELECT NULL::VARCHAR AS region, count(*) FILTER (WHERE flagged) AS flagged, count(*) AS rows,
       100.0 * count(*) FILTER (WHERE flagged) / count(*) AS pct FROM flags
UNION ALL
SELECT region, count(*) FILTER (WHERE flagged), count(*), 100.0 * count(*) FILTER (WHERE flagged) / count(*)
FROM flags GROUP BY region HAVING count(*) FILTER (WHERE flagged) > 0"""

ANOMALY_TYPE_COUNTS_SQL = f"""WITH {FLAGS_CTE}
SELECT anomaly_type, count(*) AS rows FROM typed GROUP BY anomaly_type"""

TOP_ALERTS_SQL = f"""WITH {FLAGS_CTE}
SELECT * FROM alerts"""

ALERT_FEED_SQL = f"""WITH {FLAGS_CTE},
pick AS (SELECT * FROM alerts WHERE region = 'TEX' OR NOT EXISTS (SELECT 1 FROM alerts WHERE region = 'TEX'))
SELECT rank, datetime, region, anomaly_type, anomaly_score, contains(anomaly_type, 'Spike') AS severe
FROM pick ORDER BY rank LIMIT 10"""

ANOMALY_TIMELINE_SQL = f"""WITH {FLAGS_CTE},
top AS (SELECT region FROM flags GROUP BY region ORDER BY count(*) DESC, region LIMIT 1),
mine AS (SELECT region, datetime, demand_mwh, flagged,
                row_number() OVER (ORDER BY datetime) AS rn FROM flags WHERE region IN (SELECT region FROM top))
SELECT region, datetime, demand_mwh, flagged FROM mine WHERE rn <= 2000 OR flagged"""

_CLU6 = ["renewable_pct", "fossil_pct", "fossil_co2_intensity", "per_capita_demand", "grid_stress_score",
         "rolling_7d_avg"]

PROFILES_CTE = FEATURES_CTE + ",\nprofiles AS (\n  SELECT region, " + ", ".join(f"avg({c}) AS {c}" for c in _CLU6) + (
    " FROM features GROUP BY region HAVING " + " AND ".join(f"avg({c}) IS NOT NULL" for c in _CLU6) + "),\n"
) + "scaled AS (\n  SELECT region, " + ", ".join(
    f"CASE WHEN stddev_pop({c}) OVER () > 0 THEN ({c} - avg({c}) OVER ()) / stddev_pop({c}) OVER () ELSE 0.0 END AS {c}"
    for c in _CLU6) + " FROM profiles),\n" + """labels AS (
  SELECT region, CAST(CASE WHEN renewable_pct >= (SELECT quantile_cont(renewable_pct, 0.5) FROM profiles)
                           THEN 0 ELSE 1 END AS INT) AS cluster FROM profiles),
names AS (
  SELECT cluster, CASE row_number() OVER (ORDER BY avg(p.renewable_pct) DESC, cluster)
    WHEN 1 THEN 'Renewable Leader' WHEN 2 THEN 'Transitioning' WHEN 3 THEN 'Balanced Grid'
    WHEN 4 THEN 'Fossil Dependent' WHEN 5 THEN 'High Demand' ELSE 'Cluster ' || cluster END AS archetype
  FROM profiles p JOIN labels USING (region) GROUP BY cluster)"""

REGION_PROFILES_SQL = f"""WITH {PROFILES_CTE}
SELECT * FROM profiles"""

STANDARD_SCALE_SQL = f"""WITH {PROFILES_CTE}
SELECT * FROM scaled"""

SILHOUETTE_SQL = f"""WITH {PROFILES_CTE},
pts AS (SELECT s.*, l.cluster FROM scaled s JOIN labels l USING (region)),
pairs AS (
  SELECT a.region, a.cluster AS own, b.cluster AS other,
         sqrt({' + '.join(f'(a.{c} - b.{c}) * (a.{c} - b.{c})' for c in _CLU6)}) AS d
  FROM pts a JOIN pts b ON a.region <> b.region),
per AS (SELECT region, own, other, avg(d) AS md FROM pairs GROUP BY ALL),
ab AS (
  SELECT p.region, max(md) FILTER (WHERE other = own) AS a, min(md) FILTER (WHERE other <> own) AS b
  FROM pts p LEFT JOIN per USING (region) GROUP BY p.region),
k AS (SELECT count(DISTINCT cluster) AS k FROM labels)
SELECT CASE WHEN (SELECT k FROM k) >= 2 THEN avg(CASE WHEN a IS NULL THEN 0.0 ELSE (b - a) / greatest(a, b) END) END
  AS silhouette
FROM ab"""

ARCHETYPE_LABELS_SQL = f"""WITH {PROFILES_CTE}
SELECT region, cluster, archetype FROM labels JOIN names USING (cluster)"""

ARCHETYPE_VIEW_SQL = f"""WITH {PROFILES_CTE}
SELECT p.region, n.archetype, p.renewable_pct, p.per_capita_demand, p.region = 'CAL' AS selected
FROM profiles p JOIN labels l USING (region) JOIN names n USING (cluster)"""

SCENARIO_FEATURES_SQL = f"""WITH {ZERO_FILL_CTE},
latest AS (SELECT * FROM zero_filled QUALIFY row_number() OVER (PARTITION BY region ORDER BY datetime DESC) <= 168),
crossed AS (
  SELECT l.region, l.datetime, s.scenario_id, (s.solar_scale + s.wind_scale) / 200.0 AS f,
         least(greatest(l.renewable_pct * (s.solar_scale + s.wind_scale) / 200.0, 0.0), 1.0) AS renewable_new,
         l.fossil_co2_intensity
  FROM latest l CROSS JOIN scenario_grid s)
SELECT region, datetime, scenario_id, renewable_new, least(greatest(1 - renewable_new, 0.0), 1.0) AS fossil_new,
       CASE WHEN f > 0 THEN fossil_co2_intensity / f ELSE fossil_co2_intensity END AS co2_new
FROM crossed"""

STRESS_EPISODES_SQL = f"""
WITH r AS (SELECT *, demand_mwh / total_gen_mwh AS ratio FROM ({HOURLY_RATIOS_SQL}) WHERE total_gen_mwh > 0),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY region) AS n,
    count(*) OVER (PARTITION BY region ORDER BY ratio DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS as_high
  FROM r),
stressed AS (
  SELECT *, datetime - to_hours(row_number() OVER (PARTITION BY region ORDER BY datetime)) AS run
  FROM ranked WHERE 20 * as_high <= n)
SELECT region, min(datetime) AS start_hour, max(datetime) AS end_hour, count(*) AS hours, max(ratio) AS peak_ratio,
  min(datetime) FILTER (ratio = top) AS peak_hour, sum(demand_mwh) AS demand_mwh, sum(total_gen_mwh) AS total_gen_mwh
FROM (SELECT *, max(ratio) OVER (PARTITION BY region, run) AS top FROM stressed)
GROUP BY region, run
"""

FEED_GAPS_SQL = f"""
WITH present AS (
  SELECT 'demand' AS source, region, datetime FROM ({LOAD_DEMAND_SQL})
  UNION ALL SELECT 'generation', region, datetime FROM ({GENERATION_WIDE_SQL})),
ends AS (SELECT source, max(datetime) AS last FROM present GROUP BY source),
stretches AS (SELECT source, region, min(datetime) AS first FROM present GROUP BY source, region),
missing AS (
  SELECT source, region, last, unnest(generate_series(first, last, INTERVAL 1 HOUR)) AS datetime
  FROM stretches JOIN ends USING (source)),
runs AS (
  SELECT *, datetime - to_hours(row_number() OVER (PARTITION BY source, region ORDER BY datetime)) AS run
  FROM missing ANTI JOIN present USING (source, region, datetime))
SELECT source, region, min(datetime) AS gap_start, max(datetime) AS gap_end, count(*) AS hours, max(datetime) = any_value(last) AS ongoing
FROM runs GROUP BY source, region, run
"""

HEAT_RESPONSE_SQL = f"""
WITH days AS (
  SELECT region, CAST(datetime AS DATE) AS date, avg(demand_mwh) AS y FROM ({LOAD_DEMAND_SQL}) GROUP BY ALL HAVING count(*) = 24),
rows AS (SELECT region, y, tmax_c AS x, CASE WHEN tmax_c >= 18 THEN 'warm' ELSE 'cold' END AS side
  FROM days JOIN ({LOAD_WEATHER_DAILY_SQL}) USING (region, date))
SELECT region, side, count(*) AS days, CASE WHEN min(x) < max(x) THEN covar_pop(x, y) / var_pop(x) END AS mwh_per_degree,
  CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ** 2 END AS r2
FROM rows GROUP BY region, side
"""

EMISSION_DRIVERS_SQL = f"""
WITH m AS (
  SELECT region, year(datetime) AS year, month(datetime) AS month, count(*) AS hours,
    sum(1001 * coalesce(gen_coal, 0) + 469 * coalesce(gen_gas, 0)) / 1000 AS co2_tonnes, avg(total_gen_mwh) AS g
  FROM ({GENERATION_WIDE_SQL}) GROUP BY ALL),
pairs AS (
  SELECT m.*, m.co2_tonnes / m.hours AS c, p.co2_tonnes / p.hours AS c0, p.g AS g0
  FROM m LEFT JOIN m p ON m.region = p.region AND 12 * m.year + m.month = 12 * p.year + p.month + 1)
SELECT region, CAST(year AS INT) AS year, CAST(month AS INT) AS month, hours, co2_tonnes, c - c0 AS change,
  CASE WHEN g > 0 AND g0 > 0 THEN (g - g0) * (c / g + c0 / g0) / 2 END AS volume_effect,
  CASE WHEN g > 0 AND g0 > 0 THEN (c / g - c0 / g0) * (g + g0) / 2 END AS mix_effect
FROM pairs
"""

SCENARIO_ADEQUACY_SQL = f"""
WITH hours AS (
  SELECT region, datetime, demand_mwh, total_gen_mwh, coalesce(gen_solar, 0) AS solar, coalesce(gen_wind, 0) AS wind, coalesce(gen_hydro, 0) AS hydro
  FROM ({LOAD_DEMAND_SQL}) JOIN ({GENERATION_WIDE_SQL}) USING (region, datetime)),
crossed AS (
  SELECT *, solar * solar_scale / 100 + wind * wind_scale / 100 AS expanded FROM hours CROSS JOIN scenario_grid),
gaps AS (
  SELECT *, total_gen_mwh - solar - wind + expanded AS supply, round(demand_mwh - (total_gen_mwh - solar - wind + expanded), 3) AS gap FROM crossed),
run AS (
  SELECT *, sum(gap) OVER (PARTITION BY region, scenario_id ORDER BY datetime) AS so_far FROM gaps),
worst AS (
  SELECT *, so_far - least(0, min(so_far) OVER (PARTITION BY region, scenario_id ORDER BY datetime)) AS stored FROM run)
SELECT region, scenario_id, solar_scale, wind_scale, count(*) AS hours, count(*) FILTER (gap > 0) AS short_hours,
  coalesce(sum(gap) FILTER (gap > 0), 0) AS short_mwh,
  CASE WHEN sum(supply) > 0 THEN sum(expanded + hydro) / sum(supply) END AS renewable_share, greatest(max(stored), 0) AS storage_mwh
FROM worst GROUP BY region, scenario_id, solar_scale, wind_scale
"""
