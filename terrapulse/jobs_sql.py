"""Reference SQL for the jobs in terrapulse.jobs, for DuckDB.

Each constant is one DuckDB statement over the raw tables registered as views
named farms, sensor_readings and landing_files, stating what the job of the
same name returns. The tests run both and compare. The statements share the
cleaning and daily steps below as common table expressions.
"""

from __future__ import annotations

from terrapulse.config import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _nt(col: str) -> str:
    return f"CASE WHEN list_contains([{_TOKENS}], {col}) THEN NULL ELSE {col} END"


# Unicode white space as Java's (?U)\s sees it.
_WS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_NUM = r"^[\t\n\x0B\f\r ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\t\n\x0B\f\r ]*$"
_TS = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$"


def _value(col: str) -> str:
    num = f"TRY_CAST(regexp_extract({col}, '{_NUM}', 1) AS DOUBLE)"
    return f"CASE WHEN regexp_matches({col}, '{_NUM}') AND abs({num}) < 1e22 THEN {num} END"


def _ts(col: str) -> str:
    fixed = (
        f"regexp_replace(regexp_replace(replace({col}, '20023', '2023'), "
        f"'^{_WS}+|{_WS}+$', '', 'g'), '{_WS}+', ' ', 'g')"
    )

    def g(i):
        return f"CAST(regexp_extract({fixed}, '{_TS}', {i}) AS INTEGER)"

    day = f"TRY_CAST(printf('%04d-%02d-%02d', {g(3)}, {g(2)}, {g(1)}) AS DATE)"
    return (
        f"CASE WHEN regexp_matches({fixed}, '{_TS}') AND {g(4)} < 24 AND {g(5)} < 60 "
        f"AND {day} IS NOT NULL THEN CAST({day} AS TIMESTAMP) + to_hours({g(4)}) + to_minutes({g(5)}) END"
    )


def _iso_date(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}$') THEN TRY_CAST({col} AS DATE) END"


def _round2(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100"


def _mean(col: str) -> str:
    return f"CAST(SUM(CAST({col} AS DECIMAL(28,6))) AS DOUBLE) / COUNT({col})"


def _scan_ctes(readings_from: str) -> str:
    return f"""
scan_farms AS (
  SELECT {_nt('farm_id')} AS farm_id, {_nt('region')} AS region, {_nt('crop_type')} AS crop_type,
         CAST(area_hectares AS BIGINT) AS area_hectares, {_nt('owner_name')} AS owner_name,
         {_nt('start_date')} AS start_date, src_file, CAST(src_line AS BIGINT) AS src_line
  FROM farms),
scan_readings AS (
  SELECT {_nt('reading_id')} AS reading_id, {_nt('farm_id')} AS farm_id,
         {_nt('sensor_type')} AS sensor_type, {_nt('reading_value')} AS reading_value,
         {_nt('reading_ts')} AS reading_ts, src_file, CAST(src_line AS BIGINT) AS src_line,
         ingested_at, landed_at
  FROM {readings_from})"""


def _clean_ctes(order: str, readings_from: str) -> str:
    return _scan_ctes(readings_from) + f""",
dedup_farms AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY farm_id ORDER BY src_file, src_line) AS rn
    FROM scan_farms) WHERE rn = 1),
clean_farms AS (
  SELECT farm_id, region, crop_type, area_hectares, owner_name,
         {_iso_date('start_date')} AS start_date
  FROM dedup_farms),
dedup_readings AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY reading_id ORDER BY {order}) AS rn
    FROM scan_readings) WHERE rn = 1),
typed_readings AS (
  SELECT reading_id, farm_id,
         CASE WHEN sensor_type = 'SoilM' THEN 'SoilMoisture' ELSE sensor_type END AS sensor_type,
         {_value('reading_value')} AS reading_value,
         {_ts('reading_ts')} AS reading_ts,
         reading_value AS raw_value, reading_ts AS raw_ts, src_file, src_line, ingested_at
  FROM dedup_readings),
clean_readings AS (
  SELECT reading_id, farm_id, sensor_type, reading_value, reading_ts
  FROM typed_readings WHERE reading_value IS NOT NULL AND reading_ts IS NOT NULL),
enriched AS (
  SELECT c.reading_id, c.farm_id, c.sensor_type, c.reading_value, c.reading_ts,
         f.region, f.crop_type, f.area_hectares, f.owner_name, f.start_date,
         CAST(c.reading_ts AS DATE) AS date
  FROM clean_readings c LEFT JOIN clean_farms f ON c.farm_id IS NOT DISTINCT FROM f.farm_id),
daily AS (
  SELECT farm_id, date, sensor_type, region, crop_type,
         {_round2(_mean('reading_value'))} AS reading_value_mean,
         {_round2('MIN(reading_value)')} AS reading_value_min,
         {_round2('MAX(reading_value)')} AS reading_value_max,
         {_round2('STDDEV_SAMP(reading_value)')} AS reading_value_std,
         CAST(COUNT(reading_value) AS BIGINT) AS reading_value_count
  FROM enriched
  WHERE farm_id IS NOT NULL AND date IS NOT NULL AND sensor_type IS NOT NULL
    AND region IS NOT NULL AND crop_type IS NOT NULL
  GROUP BY farm_id, date, sensor_type, region, crop_type),
soil AS (SELECT * FROM daily WHERE sensor_type = 'SoilMoisture'),
temperature AS (SELECT * FROM daily WHERE sensor_type = 'Temperature'),
low_days AS (
  SELECT farm_id, date, region, crop_type, reading_value_mean, reading_value_count
  FROM soil WHERE reading_value_mean < 30),
gaps AS (
  SELECT *, CAST(date - lag(date) OVER (PARTITION BY farm_id ORDER BY date) AS INTEGER) AS date_diff
  FROM low_days),
labelled AS (
  SELECT *, CAST(SUM(CASE WHEN date_diff = 1 THEN 0 ELSE 1 END) OVER (
           PARTITION BY farm_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         AS BIGINT) AS streak_id
  FROM gaps),
streaks AS (
  SELECT farm_id, streak_id, MIN(date) AS start_date, MAX(date) AS end_date,
         CAST(COUNT(*) AS BIGINT) AS consecutive_days,
         {_mean('reading_value_mean')} AS mean_moisture,
         ANY_VALUE(region) AS region, ANY_VALUE(crop_type) AS crop_type
  FROM labelled GROUP BY farm_id, streak_id),
alerts AS (
  SELECT farm_id, start_date, end_date, consecutive_days,
         {_round2('mean_moisture')} AS avg_moisture, region, crop_type,
         CASE WHEN mean_moisture < 20 THEN 'CRITICAL' ELSE 'WARNING' END AS severity
  FROM streaks WHERE consecutive_days >= 3),
per_farm AS (
  SELECT farm_id, CAST(COUNT(*) AS BIGINT) AS readings
  FROM clean_readings WHERE farm_id IS NOT NULL GROUP BY farm_id)"""


FILE_ORDER = "src_file, src_line"
ARRIVAL_ORDER = "ingested_at, src_file, src_line"
LANDING_ORDER = "landed_at, src_file, src_line"
_READINGS_WITH_LANDING = (
    "(SELECT r.*, l.landed_at FROM sensor_readings r "
    "LEFT JOIN landing_files l ON r.src_file = l.file_name)"
)


def _with(
    body: str, extra: str = "", order: str = FILE_ORDER, readings_from: str = _READINGS_WITH_LANDING
) -> str:
    more = f",{extra}" if extra else ""
    return f"WITH {_clean_ctes(order, readings_from)}{more}\n{body}"


SCAN_FARMS_SQL = _with("SELECT * FROM scan_farms")
SCAN_READINGS_SQL = _with("SELECT * EXCLUDE (ingested_at, landed_at) FROM scan_readings")
DEDUP_FARMS_SQL = _with("SELECT * FROM dedup_farms")
DEDUP_READINGS_SQL = _with("SELECT * EXCLUDE (ingested_at, landed_at) FROM dedup_readings")
RECODE_SENSOR_TYPE_SQL = _with(f"""
SELECT sensor_type AS raw_sensor_type,
       CASE WHEN {_nt('sensor_type')} = 'SoilM' THEN 'SoilMoisture' ELSE {_nt('sensor_type')} END AS sensor_type,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM sensor_readings GROUP BY sensor_type""")
COERCE_NUMERIC_SQL = _with(f"""
SELECT reading_value AS raw_value, {_value(_nt('reading_value'))} AS reading_value,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM sensor_readings GROUP BY reading_value""")
PARSE_READING_TS_SQL = _with(f"""
SELECT reading_ts AS raw_ts, {_ts(_nt('reading_ts'))} AS reading_ts, CAST(COUNT(*) AS BIGINT) AS row_count
FROM sensor_readings GROUP BY reading_ts""")
FARM_DATE_CHECK_SQL = _with(f"""
SELECT start_date AS raw_start_date, {_iso_date(_nt('start_date'))} AS start_date,
       ({_nt('start_date')} IS NULL OR {_iso_date(_nt('start_date'))} IS NOT NULL) AS is_valid,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM farms GROUP BY start_date""")
CLEAN_FARMS_SQL = _with("SELECT * FROM clean_farms")
CLEAN_READINGS_SQL = _with("SELECT * FROM clean_readings")
CLEAN_INPUTS_SQL = CLEAN_READINGS_SQL
REJECTED_READINGS_SQL = _with("""
SELECT reading_id, src_file, src_line, raw_value, raw_ts, reason FROM (
  SELECT reading_id, src_file, src_line, reading_value AS raw_value, reading_ts AS raw_ts,
         'duplicate' AS reason,
         row_number() OVER (PARTITION BY reading_id ORDER BY src_file, src_line) AS rn
  FROM scan_readings) WHERE rn > 1
UNION ALL
SELECT reading_id, src_file, src_line, raw_value, raw_ts,
       CASE WHEN reading_value IS NULL AND reading_ts IS NULL THEN 'invalid_value_and_timestamp'
            WHEN reading_value IS NULL THEN 'invalid_value' ELSE 'invalid_timestamp' END
FROM typed_readings WHERE reading_value IS NULL OR reading_ts IS NULL""")
DROPPED_FARM_ROWS_SQL = _with("""
SELECT d.farm_id, d.src_file, d.src_line, k.src_file AS kept_src_file, k.src_line AS kept_src_line,
       (d.region IS NOT DISTINCT FROM k.region AND d.crop_type IS NOT DISTINCT FROM k.crop_type
        AND d.area_hectares IS NOT DISTINCT FROM k.area_hectares
        AND d.owner_name IS NOT DISTINCT FROM k.owner_name
        AND d.start_date IS NOT DISTINCT FROM k.start_date) AS same_as_kept
FROM (SELECT *, row_number() OVER (PARTITION BY farm_id ORDER BY src_file, src_line) AS rn
      FROM scan_farms) d
JOIN dedup_farms k ON d.farm_id IS NOT DISTINCT FROM k.farm_id
WHERE d.rn > 1""")
ENRICH_READINGS_SQL = _with("SELECT * FROM enriched")
GROUPABLE_READINGS_SQL = _with("""
SELECT reading_id, farm_id, sensor_type, reading_value, date, region, crop_type FROM enriched
WHERE farm_id IS NOT NULL AND date IS NOT NULL AND sensor_type IS NOT NULL
  AND region IS NOT NULL AND crop_type IS NOT NULL""")
DAILY_METRICS_SQL = _with("SELECT * FROM daily")
DAILY_SOIL_MOISTURE_SQL = _with("SELECT * FROM soil")
DAILY_TEMPERATURE_SQL = _with("SELECT * FROM temperature")
TRANSFORM_BUNDLE_SQL = _with("SELECT * FROM soil UNION ALL SELECT * FROM temperature")
SORTED_DAILY_SQL = _with("""
SELECT farm_id, sensor_type, date,
       CAST(row_number() OVER (PARTITION BY farm_id, sensor_type ORDER BY date) AS BIGINT) AS day_index
FROM daily""")
LOW_MOISTURE_DAYS_SQL = _with("SELECT * FROM low_days")
DAY_GAP_SQL = _with("SELECT farm_id, date, date_diff FROM gaps")
STREAK_ID_SQL = _with("SELECT farm_id, date, streak_id FROM labelled")
STREAK_STATS_SQL = _with(
    "SELECT farm_id, start_date, end_date, consecutive_days, mean_moisture FROM streaks"
)
MIN_STREAK_LENGTH_SQL = _with(
    "SELECT farm_id, start_date, end_date, consecutive_days, mean_moisture FROM streaks "
    "WHERE consecutive_days >= 3"
)
LOW_MOISTURE_ALERTS_SQL = _with("SELECT * FROM alerts")
FULL_RUN_SQL = LOW_MOISTURE_ALERTS_SQL
DISTINCT_FARMS_SQL = _with("SELECT DISTINCT farm_id FROM soil")
FIRST_FARM_ATTRIBUTES_SQL = _with("""
SELECT farm_id, arg_min(region, date) AS region, arg_min(crop_type, date) AS crop_type
FROM soil GROUP BY farm_id""")
MOISTURE_BY_REGION_SQL = _with(
    f"SELECT region, {_mean('reading_value_mean')} AS avg_moisture FROM soil GROUP BY region"
)
MOISTURE_BY_CROP_SQL = _with(f"""
SELECT crop_type, {_mean('reading_value_mean')} AS avg_moisture, CAST(COUNT(*) AS BIGINT) AS farm_days
FROM soil GROUP BY crop_type""")
TEMPERATURE_TREND_SQL = _with(
    f"SELECT date, {_mean('reading_value_mean')} AS avg_temperature FROM temperature GROUP BY date"
)
REGION_MOISTURE_TREND_SQL = _with(f"""
SELECT region, date, {_mean('reading_value_mean')} AS avg_moisture, CAST(COUNT(*) AS BIGINT) AS farms
FROM soil GROUP BY region, date""")
READINGS_PER_FARM_SQL = _with("SELECT * FROM per_farm")
FIRST_TEN_FARMS_SQL = _with("SELECT * FROM per_farm ORDER BY farm_id LIMIT 10")
TOP_FARMS_BY_READINGS_SQL = _with("""
SELECT farm_id, readings, CAST(row_number() OVER (ORDER BY readings DESC, farm_id) AS INTEGER) AS place
FROM per_farm ORDER BY readings DESC, farm_id LIMIT 10""")
ALERT_KPIS_SQL = _with("""
SELECT CAST(COUNT(DISTINCT farm_id) AS BIGINT) AS farms_with_alerts,
       CAST(COUNT(*) AS BIGINT) AS total_alerts,
       CAST(COUNT(*) FILTER (WHERE severity = 'CRITICAL') AS BIGINT) AS critical_alerts,
       CAST(COUNT(*) FILTER (WHERE severity = 'WARNING') AS BIGINT) AS warning_alerts
FROM alerts""")
OVERALL_AVERAGES_SQL = _with(f"""
SELECT (SELECT {_round2(_mean('reading_value_mean'))} FROM soil) AS avg_soil_moisture,
       (SELECT {_round2(_mean('reading_value_mean'))} FROM temperature) AS avg_temperature""")
MOST_AFFECTED_REGION_SQL = _with("""
SELECT region, alerts FROM (
  SELECT region, CAST(COUNT(*) AS BIGINT) AS alerts, MIN(farm_id) AS first_farm
  FROM alerts GROUP BY region) ORDER BY alerts DESC, first_farm LIMIT 1""")
ALERTS_BY_REGION_SEVERITY_SQL = _with("""
SELECT region, severity, CAST(COUNT(*) AS BIGINT) AS alerts,
       CAST(COUNT(DISTINCT farm_id) AS BIGINT) AS farms
FROM alerts GROUP BY region, severity""")
SEVERITY_DISTRIBUTION_SQL = _with("""
SELECT severity, alerts,
       CAST(round_even(CAST(alerts AS DECIMAL(38,0)) * 1000 / SUM(alerts) OVER (), 0) AS DOUBLE) / 10 AS pct
FROM (SELECT severity, CAST(COUNT(*) AS BIGINT) AS alerts FROM alerts GROUP BY severity)""")
SOIL_COVERAGE_GAPS_SQL = _with("""
SELECT farm_id, MIN(date) AS first_date, MAX(date) AS last_date,
       CAST(COUNT(*) AS BIGINT) AS days_with_data,
       CAST(MAX(date) - MIN(date) + 1 - COUNT(*) AS BIGINT) AS missing_days
FROM soil GROUP BY farm_id""")
READING_LATENESS_SQL = _with("""
SELECT CAST(CAST(ingested_at AS DATE) - CAST(reading_ts AS DATE) AS INTEGER) AS lateness_days,
       CAST(COUNT(*) AS BIGINT) AS readings
FROM typed_readings WHERE reading_value IS NOT NULL AND reading_ts IS NOT NULL
GROUP BY 1""")
DUPLICATE_COUNTS_SQL = _with("""
SELECT (SELECT COUNT(*) FROM farms) - (SELECT COUNT(*) FROM dedup_farms) AS duplicates_removed_farms,
       (SELECT COUNT(*) FROM sensor_readings) - (SELECT COUNT(*) FROM dedup_readings)
         AS duplicates_removed_sensors""")
NULL_CELLS_REMOVED_SQL = _with("""
SELECT CAST(COALESCE(SUM(
         CAST(reading_id IS NULL AS BIGINT) + CAST(farm_id IS NULL AS BIGINT)
         + CAST(sensor_type IS NULL AS BIGINT) + CAST(reading_value IS NULL AS BIGINT)
         + CAST(reading_ts IS NULL AS BIGINT)), 0) AS BIGINT) AS null_values_removed
FROM typed_readings WHERE reading_value IS NULL OR reading_ts IS NULL""")
QUALITY_REPORT_SQL = _with("""
SELECT (SELECT COUNT(*) FROM farms) - (SELECT COUNT(*) FROM dedup_farms) AS duplicates_removed_farms,
       (SELECT COUNT(*) FROM sensor_readings) - (SELECT COUNT(*) FROM dedup_readings)
         AS duplicates_removed_sensors,
       (SELECT CAST(COALESCE(SUM(
          CAST(reading_id IS NULL AS BIGINT) + CAST(farm_id IS NULL AS BIGINT)
          + CAST(sensor_type IS NULL AS BIGINT) + CAST(reading_value IS NULL AS BIGINT)
          + CAST(reading_ts IS NULL AS BIGINT)), 0) AS BIGINT)
        FROM typed_readings WHERE reading_value IS NULL OR reading_ts IS NULL) AS null_values_removed,
       'Completed' AS timestamp_standardization,
       'SoilM -> SoilMoisture' AS sensor_type_fixes""")
SOURCE_PROFILE_SQL = _with("""
SELECT 'farms.csv' AS name, CAST(COUNT(*) AS BIGINT) AS rows_loaded,
       ['farm_id', 'region', 'crop_type', 'area_hectares', 'owner_name', 'start_date'] AS columns
FROM farms
UNION ALL
SELECT 'sensor_readings.csv', CAST(COUNT(*) AS BIGINT),
       ['reading_id', 'farm_id', 'sensor_type', 'reading_value', 'reading_ts']
FROM sensor_readings""")
UNMATCHED_READINGS_REPORT_SQL = _with("""
SELECT cause, CAST(readings AS BIGINT) AS readings FROM (
  SELECT COUNT(*) FILTER (WHERE null_farm_id) AS null_farm_id,
         COUNT(*) FILTER (WHERE unknown_farm) AS unknown_farm,
         COUNT(*) FILTER (WHERE null_region) AS null_region,
         COUNT(*) FILTER (WHERE null_crop_type) AS null_crop_type,
         COUNT(*) FILTER (WHERE null_sensor_type) AS null_sensor_type,
         COUNT(*) FILTER (WHERE null_farm_id OR unknown_farm OR null_region OR null_crop_type
                          OR null_sensor_type) AS "any"
  FROM flags)
UNPIVOT (readings FOR cause IN (null_farm_id, unknown_farm, null_region, null_crop_type,
                                null_sensor_type, "any"))""", extra="""
flags AS (
  SELECT c.farm_id IS NULL AS null_farm_id,
         c.farm_id IS NOT NULL AND k.known IS NULL AS unknown_farm,
         k.known IS NOT NULL AND k.region IS NULL AS null_region,
         k.known IS NOT NULL AND k.crop_type IS NULL AS null_crop_type,
         c.sensor_type IS NULL AS null_sensor_type
  FROM clean_readings c
  LEFT JOIN (SELECT farm_id, region, crop_type, TRUE AS known FROM clean_farms) k
    ON c.farm_id IS NOT DISTINCT FROM k.farm_id)""")

STREAMING_READING_DEDUP_SQL = _with("SELECT * FROM clean_readings", order=ARRIVAL_ORDER)
STREAMING_DAILY_METRICS_SQL = _with("SELECT * FROM daily", order=ARRIVAL_ORDER)
STREAMING_LOW_MOISTURE_ALERTS_SQL = _with("SELECT * FROM alerts", order=ARRIVAL_ORDER)
INCREMENTAL_DAILY_REFRESH_SQL = _with("SELECT * FROM daily", order=LANDING_ORDER)
APPROX_TOP_FARMS_BY_READINGS_SQL = _with(
    "SELECT farm_id, CAST(readings AS DOUBLE) AS readings FROM per_farm "
    "ORDER BY readings DESC, farm_id LIMIT 10"
)
LEARNED_MOISTURE_ANOMALIES_SQL = _with("""
SELECT farm_id, date, reading_value_mean, baseline_median, baseline_deviation,
       abs(reading_value_mean - baseline_median) / baseline_deviation AS anomaly_score,
       CASE WHEN reading_value_mean < baseline_median THEN 'low' ELSE 'high' END AS direction
FROM soil JOIN baselines USING (farm_id)
WHERE baseline_deviation > 0 AND abs(reading_value_mean - baseline_median) / baseline_deviation > 3.5""", extra="""
medians AS (
  SELECT farm_id, quantile_cont(reading_value_mean, 0.5) AS baseline_median
  FROM soil GROUP BY farm_id),
spreads AS (
  SELECT farm_id, ANY_VALUE(baseline_median) AS baseline_median, COUNT(*) AS days,
         CASE WHEN quantile_cont(abs(reading_value_mean - baseline_median), 0.5) > 0
              THEN quantile_cont(abs(reading_value_mean - baseline_median), 0.5) / 0.6745
              ELSE avg(abs(reading_value_mean - baseline_median)) * 1.2533 END AS own
  FROM soil JOIN medians USING (farm_id) GROUP BY farm_id),
baselines AS (
  SELECT farm_id, baseline_median, (days * own + 7 * (SELECT avg(own) FROM spreads)) / (days + 7) AS baseline_deviation
  FROM spreads)""")
LANDING_FILE_PROFILE_SQL = _with("""
SELECT l.file_name, l.landed_at,
       CAST(COALESCE(p.lines, 0) AS BIGINT) AS lines,
       CAST(COALESCE(p.reading_ids, 0) AS BIGINT) AS reading_ids,
       len(list_filter(['reading_id', 'farm_id', 'sensor_type', 'reading_value', 'reading_ts'],
                       lambda x: NOT COALESCE(list_contains(l.header, x), FALSE))) = 0 AS header_ok,
       list_filter(['reading_id', 'farm_id', 'sensor_type', 'reading_value', 'reading_ts'],
                   lambda x: NOT COALESCE(list_contains(l.header, x), FALSE)) AS missing_columns
FROM landing_files l
LEFT JOIN (SELECT src_file, COUNT(*) AS lines, COUNT(DISTINCT reading_id) AS reading_ids
           FROM scan_readings GROUP BY src_file) p ON p.src_file = l.file_name
WHERE l.dataset = 'sensor_readings'""")
VALIDATED_LANDING_LOAD_SQL = _with(
    "SELECT * FROM clean_readings",
    readings_from=(
        "(SELECT r.*, l.landed_at FROM sensor_readings r JOIN landing_files l "
        "ON r.src_file = l.file_name WHERE l.dataset = 'sensor_readings' "
        "AND list_has_all(l.header, ['reading_id', 'farm_id', 'sensor_type', 'reading_value', "
        "'reading_ts']))"
    ),
)
ALERT_THRESHOLD_SWEEP_SQL = _with("""
SELECT g.low_threshold, g.min_days,
       CAST(COUNT(s.farm_id) AS BIGINT) AS alerts,
       CAST(COUNT(DISTINCT s.farm_id) AS BIGINT) AS farms,
       CAST(COUNT(s.farm_id) FILTER (WHERE s.mean_moisture < 20) AS BIGINT) AS critical_alerts
FROM grid g LEFT JOIN sweep_streaks s
  ON s.low_threshold = g.low_threshold AND s.consecutive_days >= g.min_days
GROUP BY g.low_threshold, g.min_days""", extra="""
grid AS (
  SELECT CAST(t AS DOUBLE) AS low_threshold, CAST(d AS INTEGER) AS min_days
  FROM (VALUES (25), (30), (35)) a(t), (VALUES (2), (3), (4), (5)) b(d)),
sweep_low AS (
  SELECT CAST(t AS DOUBLE) AS low_threshold, farm_id, date, reading_value_mean
  FROM soil, (VALUES (25), (30), (35)) a(t) WHERE reading_value_mean < t),
sweep_labelled AS (
  SELECT *, SUM(CASE WHEN date - prev = 1 THEN 0 ELSE 1 END) OVER (
           PARTITION BY low_threshold, farm_id ORDER BY date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS streak_id
  FROM (SELECT *, lag(date) OVER (PARTITION BY low_threshold, farm_id ORDER BY date) AS prev
        FROM sweep_low)),
sweep_streaks AS (
  SELECT low_threshold, farm_id, COUNT(*) AS consecutive_days,
         """ + _mean("reading_value_mean") + """ AS mean_moisture
  FROM sweep_labelled GROUP BY low_threshold, farm_id, streak_id)""")
_SEVERITY_COUNTS = """
SELECT severity, alerts,
       CAST(round_even(CAST(alerts AS DECIMAL(38,0)) * 1000 / SUM(alerts) OVER (), 0) AS DOUBLE) / 10 AS pct
FROM (SELECT severity, CAST(COUNT(*) AS BIGINT) AS alerts FROM alerts GROUP BY severity)"""
DASHBOARD_DATA_SQL = _with(f"""
SELECT 'moisture_by_region' AS chart, region AS label,
       {_mean('reading_value_mean')} AS amount
FROM soil GROUP BY region
UNION ALL
SELECT 'temperature_trend', strftime(date, '%Y-%m-%d'), {_mean('reading_value_mean')}
FROM temperature GROUP BY date
UNION ALL
SELECT 'severity_distribution', severity, pct FROM ({_SEVERITY_COUNTS})
UNION ALL
SELECT 'first_ten_farms', farm_id, CAST(readings AS DOUBLE)
FROM (SELECT * FROM per_farm ORDER BY farm_id LIMIT 10)""")
RUN_SUMMARY_SQL = _with(f"""
SELECT 'data_sources' AS section, 'farms.csv' AS metric, CAST(COUNT(*) AS VARCHAR) AS figure FROM farms
UNION ALL SELECT 'data_sources', 'sensor_readings.csv', CAST(COUNT(*) AS VARCHAR) FROM sensor_readings
UNION ALL SELECT 'data_quality', 'duplicates_removed_farms',
  CAST((SELECT COUNT(*) FROM farms) - (SELECT COUNT(*) FROM dedup_farms) AS VARCHAR)
UNION ALL SELECT 'data_quality', 'duplicates_removed_sensors',
  CAST((SELECT COUNT(*) FROM sensor_readings) - (SELECT COUNT(*) FROM dedup_readings) AS VARCHAR)
UNION ALL SELECT 'data_quality', 'null_values_removed', CAST(COALESCE(SUM(
    CAST(reading_id IS NULL AS BIGINT) + CAST(farm_id IS NULL AS BIGINT)
    + CAST(sensor_type IS NULL AS BIGINT) + CAST(reading_value IS NULL AS BIGINT)
    + CAST(reading_ts IS NULL AS BIGINT)), 0) AS VARCHAR)
  FROM typed_readings WHERE reading_value IS NULL OR reading_ts IS NULL
UNION ALL SELECT 'key_insights', m, v FROM (
  SELECT 'farms_with_alerts' AS m, CAST(COUNT(DISTINCT farm_id) AS VARCHAR) AS v, COUNT(*) AS n FROM alerts
  UNION ALL SELECT 'total_alerts', CAST(COUNT(*) AS VARCHAR), COUNT(*) FROM alerts
  UNION ALL SELECT 'critical_alerts', CAST(COUNT(*) FILTER (WHERE severity = 'CRITICAL') AS VARCHAR),
                   COUNT(*) FROM alerts
  UNION ALL SELECT 'warning_alerts', CAST(COUNT(*) FILTER (WHERE severity = 'WARNING') AS VARCHAR),
                   COUNT(*) FROM alerts) WHERE n > 0
UNION ALL SELECT 'key_insights', m, v FROM (
  SELECT region, alerts FROM (
    SELECT region, COUNT(*) AS alerts, MIN(farm_id) AS first_farm FROM alerts GROUP BY region)
  ORDER BY alerts DESC, first_farm LIMIT 1) top,
  (VALUES ('most_affected_region'), ('most_affected_region_alerts')) k(m),
  LATERAL (SELECT CASE WHEN k.m = 'most_affected_region' THEN top.region
                       ELSE CAST(top.alerts AS VARCHAR) END AS v)
UNION ALL SELECT 'key_insights', 'avg_soil_moisture', printf('%.2f', {_round2(_mean('reading_value_mean'))})
  FROM soil HAVING COUNT(*) > 0
UNION ALL SELECT 'key_insights', 'avg_temperature', printf('%.2f', {_round2(_mean('reading_value_mean'))})
  FROM temperature HAVING COUNT(*) > 0""")


# Farm attributes over time.
_HISTORY = """
lines AS (
  SELECT f.farm_id, l.landed_at AS valid_from, f.region, f.crop_type, f.area_hectares, f.owner_name,
         row_number() OVER (PARTITION BY f.farm_id, l.landed_at ORDER BY f.src_file, f.src_line) AS rn
  FROM scan_farms f JOIN landing_files l ON f.src_file = l.file_name WHERE f.farm_id IS NOT NULL),
compared AS (
  SELECT *, row_number() OVER w = 1
         OR (region, crop_type, area_hectares, owner_name) IS DISTINCT FROM
            (lag(region) OVER w, lag(crop_type) OVER w, lag(area_hectares) OVER w, lag(owner_name) OVER w) AS starts
  FROM lines WHERE rn = 1 WINDOW w AS (PARTITION BY farm_id ORDER BY valid_from)),
history AS (
  SELECT farm_id, valid_from, lead(valid_from) OVER (PARTITION BY farm_id ORDER BY valid_from) AS valid_to,
         region, crop_type, area_hectares, owner_name
  FROM compared WHERE starts)"""
FARM_ATTRIBUTE_HISTORY_SQL = _with("SELECT * FROM history", extra=_HISTORY)
READINGS_WITH_FARM_HISTORY_SQL = _with("""
SELECT c.*, h.valid_from, h.region, h.crop_type, h.area_hectares, h.owner_name
FROM clean_readings c LEFT JOIN history h
  ON c.farm_id = h.farm_id AND h.valid_from <= c.reading_ts AND (h.valid_to > c.reading_ts OR h.valid_to IS NULL)""", extra=_HISTORY)
ALERT_WORKLIST_SQL = _with("""
SELECT row_number() OVER (ORDER BY severity, avg_moisture, a.farm_id) AS priority, a.farm_id, a.region, a.crop_type,
       f.area_hectares, a.start_date, a.end_date, consecutive_days, avg_moisture, severity
FROM alerts a JOIN (SELECT farm_id, MAX(date) AS latest FROM soil GROUP BY farm_id) l
  ON a.farm_id = l.farm_id AND a.end_date = l.latest
LEFT JOIN dedup_farms f ON a.farm_id = f.farm_id""")
REGIONAL_DRY_LAND_SQL = _with("""
SELECT s.region, s.date, COUNT(*) AS farms_reporting, COUNT(a.farm_id) AS farms_dry,
       COUNT(*) FILTER (a.severity = 'CRITICAL') AS farms_critical,
       CAST(COALESCE(SUM(f.area_hectares), 0) AS BIGINT) AS hectares_reporting,
       CAST(COALESCE(SUM(f.area_hectares) FILTER (a.farm_id IS NOT NULL), 0) AS BIGINT) AS hectares_dry
FROM soil s LEFT JOIN alerts a ON s.farm_id = a.farm_id AND s.date BETWEEN a.start_date AND a.end_date
LEFT JOIN dedup_farms f ON s.farm_id = f.farm_id GROUP BY s.region, s.date""")
QUALITY_BY_ARRIVAL_DAY_SQL = _with("""
SELECT l.*, l.lines - COALESCE(kept, 0) AS duplicates, COALESCE(kept - valid, 0) AS invalid,
       COALESCE(valid - grouped, 0) AS ungrouped, COALESCE(grouped, 0) AS usable, COALESCE(late, 0) AS late
FROM (SELECT CAST(ingested_at AS DATE) AS arrival_date, COUNT(*) AS lines FROM scan_readings GROUP BY 1) l
LEFT JOIN (
  SELECT CAST(ingested_at AS DATE) AS arrival_date, COUNT(*) AS kept, COUNT(*) FILTER (ok) AS valid,
         COUNT(*) FILTER (ok AND sensor_type IS NOT NULL AND region IS NOT NULL AND crop_type IS NOT NULL
                          AND t.farm_id IS NOT NULL) AS grouped,
         COUNT(*) FILTER (ok AND ingested_at > reading_ts + INTERVAL 24 HOUR) AS late
  FROM (SELECT *, reading_value IS NOT NULL AND reading_ts IS NOT NULL AS ok FROM typed_readings) t
  LEFT JOIN clean_farms f ON t.farm_id = f.farm_id GROUP BY 1) k USING (arrival_date)""")


def _converted(column: str, conversion: str, test: str, source: str) -> str:
    return f"SELECT '{column}' AS column_name, '{conversion}' AS conversion, COUNT(*) FILTER ({test}) AS cells FROM {source}"


CONVERSION_REPORT_SQL = _with("\nUNION ALL ".join([
    _converted("sensor_type", "recoded", "sensor_type = 'SoilM'", "dedup_readings"),
    _converted("reading_ts", "year_repaired", "contains(reading_ts, '20023')", "dedup_readings"),
    _converted("reading_ts", "stripped", f"regexp_matches(reading_ts, '^{_WS}|{_WS}$')", "dedup_readings"),
    _converted("reading_value", "parsed", "reading_value IS NOT NULL", "typed_readings"),
    _converted("reading_value", "failed", "raw_value IS NOT NULL AND reading_value IS NULL", "typed_readings"),
    _converted("reading_ts", "parsed", "reading_ts IS NOT NULL", "typed_readings"),
    _converted("reading_ts", "failed", "raw_ts IS NOT NULL AND reading_ts IS NULL", "typed_readings"),
    _converted("start_date", "parsed", f"({_iso_date('start_date')}) IS NOT NULL", "dedup_farms"),
    _converted("start_date", "failed", f"start_date IS NOT NULL AND ({_iso_date('start_date')}) IS NULL", "dedup_farms"),
]))
# The alerts as they stood after each week of arrivals, each compared with the week before.
LATE_ALERT_REVISIONS_SQL = _with("""
SELECT week AS batch_start, farm_id, change, start_date, end_date, severity FROM (
  SELECT *, unnest(list_filter([
    CASE WHEN is_new AND n = 0 THEN 'added' END, CASE WHEN is_new AND n > 0 AND lacking THEN 'extended' END,
    CASE WHEN is_new AND regraded THEN 'regraded' END, CASE WHEN NOT is_new AND n = 0 THEN 'withdrawn' END,
    CASE WHEN NOT is_new AND n > 1 THEN 'split' END, CASE WHEN NOT is_new AND n = 1 AND lacking THEN 'shortened' END
  ], lambda x: x IS NOT NULL)) AS change
  FROM (
    SELECT a.is_new, a.week, a.farm_id, a.start_date, a.end_date, a.severity, COUNT(b.farm_id) AS n,
           COALESCE(SUM(least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date) + 1), 0)
             < a.end_date - a.start_date + 1 AS lacking,
           COALESCE(bool_or(a.severity <> b.severity), FALSE) AS regraded
    FROM sides a LEFT JOIN sides b ON a.week = b.week AND a.is_new <> b.is_new AND a.farm_id = b.farm_id
      AND a.start_date <= b.end_date AND b.start_date <= a.end_date
    GROUP BY a.is_new, a.week, a.farm_id, a.start_date, a.end_date, a.severity))""", order=ARRIVAL_ORDER, extra=f"""
weeks AS (SELECT *, row_number() OVER (ORDER BY week) AS k FROM (
  SELECT DISTINCT CAST(date_trunc('week', ingested_at) AS DATE) AS week FROM scan_readings)),
soil_firsts AS (
  SELECT t.farm_id, CAST(reading_ts AS DATE) AS date, reading_value, CAST(date_trunc('week', ingested_at) AS DATE) AS since
  FROM typed_readings t JOIN clean_farms f ON t.farm_id = f.farm_id
  WHERE reading_value IS NOT NULL AND reading_ts IS NOT NULL AND sensor_type = 'SoilMoisture'
    AND region IS NOT NULL AND crop_type IS NOT NULL),
dry_as_of AS (
  SELECT k, farm_id, date, {_round2(_mean('reading_value'))} AS mean
  FROM soil_firsts JOIN weeks ON since <= week GROUP BY ALL HAVING {_round2(_mean('reading_value'))} < 30),
runs_as_of AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY k, farm_id ORDER BY date) AS INTEGER) AS run FROM dry_as_of),
alerts_as_of AS (
  SELECT k, farm_id, MIN(date) AS start_date, MAX(date) AS end_date,
         CASE WHEN {_mean('mean')} < 20 THEN 'CRITICAL' ELSE 'WARNING' END AS severity
  FROM runs_as_of GROUP BY k, farm_id, run HAVING COUNT(*) >= 3),
sides AS (
  SELECT TRUE AS is_new, w.week, a.* EXCLUDE (k) FROM alerts_as_of a JOIN weeks w ON a.k = w.k
  UNION ALL
  SELECT FALSE, w.week, a.* EXCLUDE (k) FROM alerts_as_of a JOIN weeks w ON a.k = w.k - 1)""")
SENSOR_OUTAGES_SQL = _with("""
SELECT farm_id, region, silent_from, silent_until
FROM (SELECT farm_id, ingested_at AS silent_from,
             lead(ingested_at) OVER (PARTITION BY farm_id ORDER BY ingested_at) AS silent_until,
             (SELECT MAX(ingested_at) FROM scan_readings) AS latest
      FROM scan_readings) JOIN dedup_farms USING (farm_id)
WHERE COALESCE(silent_until, latest) > silent_from + INTERVAL 72 HOUR""")
WITHDRAW_ARRIVALS_SQL = _with("SELECT * FROM daily", readings_from=f"""(
  SELECT * FROM {_READINGS_WITH_LANDING}
  WHERE CAST(ingested_at AS DATE) NOT BETWEEN DATE '2023-07-01' AND DATE '2023-07-07')""")
