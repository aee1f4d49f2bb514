"""Reference SQL (DuckDB dialect) stating what the observation jobs return, used as test oracles.

Written with plain window functions over the stored tables (registered as
views under their own names), independently of the Spark plans.
"""

from __future__ import annotations

from wxspark.schemas import OBS_MEASURES, OBS_NAMES

_C28 = ", ".join(OBS_NAMES)
_M11 = ", ".join(OBS_MEASURES)
_M11_NONAN = ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in OBS_MEASURES)

_BASE = rf"""
stacked AS (
  SELECT 0 AS src, arch_line AS line, 'archive' AS source, NULL::VARCHAR AS drop_file, NULL::INTEGER AS line_no, {_C28}
  FROM obs_archive
  UNION ALL
  SELECT 1, NULL, 'drop', drop_file, line_no, {_C28} FROM obs_drops),
obs_union AS (
  SELECT row_number() OVER (ORDER BY src, line, drop_file, line_no) AS arrival_seq,
         source, drop_file, line_no, {_C28}
  FROM stacked),
dedup AS (
  SELECT arrival_seq, {_C28} FROM (
    SELECT *, row_number() OVER (PARTITION BY station_number, date_text, time_text ORDER BY arrival_seq) AS rn
    FROM obs_union) WHERE rn = 1),
parsed AS (
  SELECT *, strftime(obs_time, '%H%M') AS hhmm FROM (
    SELECT *, CASE WHEN regexp_full_match(date_text, '\d{{1,2}}/\d{{1,2}}/\d{{4}}')
                    AND regexp_full_match(time_text, '\d{{1,2}}:\d{{1,2}}')
                   THEN try_strptime(date_text || ' ' || time_text, '%m/%d/%Y %H:%M') END AS obs_time
    FROM dedup)),
projected AS (
  SELECT arrival_seq, station_number, station_name, date_text, time_text, {_M11_NONAN}, obs_time, hhmm
  FROM parsed WHERE obs_time IS NOT NULL),
qc AS (
  SELECT arrival_seq, station_number, station_name, date_text, time_text,
    CASE WHEN temp_max < -30 THEN NULL ELSE temp_max END AS temp_max,
    CASE WHEN temp_now < -30 THEN NULL ELSE temp_now END AS temp_now,
    CASE WHEN temp_min < -30 THEN NULL ELSE temp_min END AS temp_min,
    CASE WHEN wind_speed < 0 THEN NULL ELSE wind_speed END AS wind_speed,
    CASE WHEN wind_max < 0 OR wind_max > 150 THEN NULL ELSE wind_max END AS wind_max,
    CASE WHEN wind_dir < 0 THEN NULL ELSE wind_dir END AS wind_dir,
    CASE WHEN wind_dir_sd < 0 THEN NULL ELSE wind_dir_sd END AS wind_dir_sd,
    CASE WHEN snowpack < 0 THEN NULL ELSE snowpack END AS snowpack,
    CASE WHEN new_snow < 0 THEN NULL ELSE new_snow END AS new_snow,
    CASE WHEN precip_hourly < 0 THEN 0.0 ELSE precip_hourly END AS precip_hourly,
    CASE WHEN precip_new < 0 THEN NULL ELSE precip_new END AS precip_new,
    obs_time, hhmm
  FROM projected),
clean AS (
  SELECT q.arrival_seq, q.station_number, q.station_name, q.date_text, q.time_text, q.obs_time, q.hhmm,
         {", ".join("q." + c for c in OBS_MEASURES)}, r.name, r.has_temp, r.has_precip, r.has_wind, r.has_hs
  FROM qc q LEFT JOIN obs_registry r ON r.station_number = q.station_number),
named AS (SELECT * FROM clean WHERE name IS NOT NULL),
latest AS (
  SELECT * FROM (SELECT *, max(obs_time) OVER (PARTITION BY name) AS t_latest FROM named) WHERE obs_time = t_latest),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY arrival_seq) AS rn FROM named) WHERE rn = 1),
first_latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY arrival_seq) AS rn2 FROM latest) WHERE rn2 = 1)"""


def _with(body: str) -> str:
    return "WITH " + _BASE.strip() + body


OBS_UNION_SQL = _with(f"""
SELECT arrival_seq, source, drop_file, line_no, {_C28} FROM obs_union""")

OBS_DROP_SCAN_SQL = f"""
SELECT row_number() OVER (ORDER BY drop_file, line_no) AS drop_seq, drop_file, line_no, {_C28} FROM obs_drops"""

DEDUP_OBSERVATIONS_SQL = _with("""
SELECT * FROM dedup""")

PARSE_OBSERVATION_TIME_SQL = _with("""
SELECT arrival_seq, station_number, date_text, time_text, obs_time, hhmm FROM parsed""")

DROP_UNPARSED_TIME_SQL = _with("""
SELECT arrival_seq, station_number, date_text, time_text, obs_time, hhmm FROM parsed WHERE obs_time IS NOT NULL""")

OBS_UNPARSED_ROWS_SQL = _with("""
SELECT arrival_seq, station_number, date_text, time_text FROM parsed WHERE obs_time IS NULL""")

OBSERVATION_PROJECT_SQL = _with("""
SELECT * FROM projected""")

QC_NULL_OUT_OF_RANGE_SQL = _with("""
SELECT arrival_seq, station_number, station_name, date_text, time_text,
  CASE WHEN temp_max < -30 THEN NULL ELSE temp_max END AS temp_max,
  CASE WHEN temp_now < -30 THEN NULL ELSE temp_now END AS temp_now,
  CASE WHEN temp_min < -30 THEN NULL ELSE temp_min END AS temp_min,
  CASE WHEN wind_speed < 0 THEN NULL ELSE wind_speed END AS wind_speed,
  CASE WHEN wind_max < 0 OR wind_max > 150 THEN NULL ELSE wind_max END AS wind_max,
  CASE WHEN wind_dir < 0 THEN NULL ELSE wind_dir END AS wind_dir,
  CASE WHEN wind_dir_sd < 0 THEN NULL ELSE wind_dir_sd END AS wind_dir_sd,
  CASE WHEN snowpack < 0 THEN NULL ELSE snowpack END AS snowpack,
  CASE WHEN new_snow < 0 THEN NULL ELSE new_snow END AS new_snow,
  precip_hourly,
  CASE WHEN precip_new < 0 THEN NULL ELSE precip_new END AS precip_new,
  obs_time, hhmm
FROM projected""")

QC_FLOOR_PRECIP_SQL = _with(f"""
SELECT arrival_seq, station_number, station_name, date_text, time_text,
  {", ".join(c if c != "precip_hourly" else "CASE WHEN precip_hourly < 0 THEN 0.0 ELSE precip_hourly END AS precip_hourly" for c in OBS_MEASURES)},
  obs_time, hhmm
FROM projected""")

STATION_ENRICH_SQL = _with(f"""
SELECT p.arrival_seq, p.station_number, p.station_name, p.date_text, p.time_text,
       {", ".join("p." + c for c in OBS_MEASURES)}, p.obs_time, p.hhmm,
       r.name, r.has_temp, r.has_precip, r.has_wind, r.has_hs
FROM projected p LEFT JOIN obs_registry r ON r.station_number = p.station_number""")

OBSERVATION_CLEAN_SQL = _with("""
SELECT * FROM clean""")

SENSOR_FILTER_SQL = _with("""
SELECT * FROM clean WHERE has_wind""")

WIND_POLAR_POINTS_SQL = _with("""
SELECT arrival_seq, name, obs_time, wind_dir * pi() / 180 AS theta, wind_speed AS r
FROM clean WHERE has_wind AND wind_dir IS NOT NULL AND wind_speed IS NOT NULL""")

DISTINCT_STATIONS_SQL = _with("""
SELECT name, min(arrival_seq) AS first_arrival, count(*) AS rows FROM named GROUP BY name""")

LATEST_OBSERVATIONS_SQL = _with("""
SELECT * EXCLUDE (t_latest) FROM latest""")

FIRST_IN_ARRIVAL_ORDER_SQL = _with("""
SELECT * EXCLUDE (rn) FROM firsts""")

SNOWPACK_DELTA_SQL = _with("""
SELECT f.name, l.snowpack AS hs_latest, f.snowpack AS hs_first, l.snowpack - f.snowpack AS hs_delta
FROM firsts f JOIN first_latest l USING (name)""")

NULL_AWARE_SUM_SQL = _with("""
SELECT name, sum(precip_hourly) AS hn24_swe FROM latest GROUP BY name""")

STATION_SUMMARY_SQL = _with("""
, agg AS (SELECT name, max(temp_max) AS tmax, min(temp_min) AS tmin, sum(precip_hourly) AS hn FROM latest GROUP BY name)
SELECT a.name AS Station, a.tmax AS Tmax, l.temp_now AS Tpres, a.tmin AS Tmin, a.hn AS HN24SWE,
       NULL::DOUBLE AS HN24, NULL::DOUBLE AS Rain24, l.snowpack AS HS, l.snowpack - f.snowpack AS HSdelta,
       NULL::DOUBLE AS WS, NULL::DOUBLE AS WD, NULL::DOUBLE AS STD
FROM agg a JOIN first_latest l USING (name) JOIN firsts f USING (name)""")

OBSERVATION_REPORT_SQL = STATION_SUMMARY_SQL

OBS_QC_COUNTS_SQL = _with("""
, cells AS (
  SELECT station_number, 'temp_max' AS "column", temp_max < -30 AS hit FROM projected UNION ALL
  SELECT station_number, 'temp_now', temp_now < -30 FROM projected UNION ALL
  SELECT station_number, 'temp_min', temp_min < -30 FROM projected UNION ALL
  SELECT station_number, 'new_snow', new_snow < 0 FROM projected UNION ALL
  SELECT station_number, 'precip_new', precip_new < 0 FROM projected UNION ALL
  SELECT station_number, 'wind_speed', wind_speed < 0 FROM projected UNION ALL
  SELECT station_number, 'wind_dir', wind_dir < 0 FROM projected UNION ALL
  SELECT station_number, 'wind_dir_sd', wind_dir_sd < 0 FROM projected UNION ALL
  SELECT station_number, 'snowpack', snowpack < 0 FROM projected UNION ALL
  SELECT station_number, 'wind_max', wind_max < 0 OR wind_max > 150 FROM projected UNION ALL
  SELECT station_number, 'precip_hourly', precip_hourly < 0 FROM projected)
SELECT station_number, "column", count(*) FILTER (WHERE hit) AS changed
FROM cells GROUP BY station_number, "column" HAVING count(*) FILTER (WHERE hit) > 0""")

OBS_DUPLICATE_CONFLICTS_SQL = _with(f"""
, variants AS (
  SELECT station_number, date_text, time_text,
         {", ".join(f"CASE WHEN isnan({c}) THEN 'NaN' ELSE CAST({c} AS VARCHAR) END" if c in OBS_MEASURES or c not in ("station_number", "station_name", "date_text", "time_text", "road_status") else c for c in OBS_NAMES if c not in ("station_number", "date_text", "time_text"))},
         count(*) AS n
  FROM obs_union GROUP BY ALL)
SELECT station_number, date_text, time_text, sum(n)::BIGINT AS copies, count(*) AS variants
FROM variants GROUP BY station_number, date_text, time_text HAVING count(*) >= 2""")

ARCHIVE_COMPACT_SQL = _with(f"""
SELECT row_number() OVER (ORDER BY arrival_seq) AS arch_line, {_C28} FROM dedup""")

OBS_OUTAGES_SQL = _with("""
, reports AS (SELECT station_number, obs_time, max(name) AS name FROM clean GROUP BY ALL),
gaps AS (
  SELECT *, lead(obs_time) OVER (PARTITION BY station_number ORDER BY obs_time) AS first_after,
         coalesce(first_after, (SELECT max(obs_time) FROM clean)) AS until
  FROM reports)
SELECT station_number, obs_time AS last_before, first_after, (epoch_us(until) - epoch_us(obs_time)) // 60000000 AS gap_minutes, name
FROM gaps WHERE until > obs_time + INTERVAL 120 MINUTE""")

STATION_DAILY_HISTORY_SQL = _with("""
, readings AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY station_number, obs_time ORDER BY arrival_seq) AS k FROM clean) WHERE k = 1),
hours AS (
  SELECT station_number, date_trunc('hour', obs_time) AS hour, arg_max(precip_hourly, obs_time) AS precip
  FROM readings GROUP BY ALL),
amounts AS (SELECT station_number, hour::DATE AS date, sum(precip) AS precip FROM hours GROUP BY ALL),
days AS (
  SELECT station_number, obs_time::DATE AS date, max(name) AS name, count(*) AS readings, max(temp_max) AS tmax, min(temp_min) AS tmin,
         arg_max(snowpack, obs_time) AS hs, avg(wind_speed) AS wind_speed, max(wind_max) AS wind_max,
         avg(sin(radians(wind_dir))) AS east, avg(cos(radians(wind_dir))) AS north
  FROM readings GROUP BY ALL),
turned AS (SELECT *, CASE WHEN sqrt(east * east + north * north) >= 1e-9 THEN (degrees(atan2(east, north)) + 360) % 360 END AS direction FROM days)
SELECT d.station_number, d.date, name, readings, tmax, tmin, precip, hs,
       hs - last_value(hs IGNORE NULLS) OVER (PARTITION BY d.station_number ORDER BY d.date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hs_change,
       wind_speed, wind_max, CASE WHEN direction < 1e-6 OR direction > 360 - 1e-6 THEN 0.0 ELSE direction END AS wind_dir
FROM turned d JOIN amounts a ON d.station_number IS NOT DISTINCT FROM a.station_number AND d.date = a.date""")
