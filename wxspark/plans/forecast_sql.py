"""Reference SQL (DuckDB dialect) stating what the forecast jobs return, used as test oracles.

Each constant is a complete query over the stored tables registered as views
under their own names. The SQL is written independently of the Spark plans
(window functions instead of ``max_by``, RE2 patterns without back
references) so that agreement means something.
"""

from __future__ import annotations

from wxspark.catalog import PROFILES, Profile

# Final attempt per request, pixel values, and samples of series without failures.
_SAMPLES = r"""
outcomes AS (
  SELECT run_id, station, layer, valid_time, attempt AS attempts, status, http_status, body, fetched_at,
         coalesce(status = 'ok', false) AS ok
  FROM (SELECT *, row_number() OVER (PARTITION BY run_id, station, layer, valid_time
                                     ORDER BY attempt DESC, fetched_at DESC, response_id DESC) AS rn
        FROM fx_responses)
  WHERE rn = 1),
value_lines AS (
  SELECT run_id, station, layer, valid_time,
         list_filter(string_split(coalesce(body, ''), chr(10)), lambda l: contains(l, 'value_0')) AS vl
  FROM outcomes WHERE ok),
pixel AS (
  SELECT run_id, station, layer, valid_time,
         CASE WHEN len(vl) = 1 THEN try_cast(coalesce(
           nullif(regexp_extract(vl[1], '^value_0\s*=\s*''([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)''\s*$', 1), ''),
           nullif(regexp_extract(vl[1], '^value_0\s*=\s*"([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)"\s*$', 1), '')
         ) AS DOUBLE) END AS num
  FROM value_lines),
extracted AS (
  SELECT run_id, station, layer, valid_time,
         CASE WHEN num IS NOT NULL AND isfinite(num) THEN num ELSE 0.0 END AS value,
         coalesce(num IS NOT NULL AND isfinite(num), false) AS parsed
  FROM pixel),
failed_series AS (SELECT DISTINCT run_id, station, layer FROM outcomes WHERE NOT ok),
samples AS (
  SELECT e.* FROM extracted e
  WHERE NOT EXISTS (SELECT 1 FROM failed_series f
                    WHERE f.run_id = e.run_id AND f.station = e.station AND f.layer = e.layer)),
ruled AS (
  SELECT s.*, l.layer_id, l.rule FROM samples s JOIN fx_layers l ON s.layer = l.layer)"""


def _with(body: str) -> str:
    return "WITH " + _SAMPLES.strip() + body


REQUEST_OUTCOMES_SQL = _with("""
SELECT run_id, station, layer, valid_time, attempts, status, http_status, body, fetched_at, ok FROM outcomes""")

EXTRACT_PIXEL_VALUE_SQL = _with("""
SELECT run_id, station, layer, valid_time, value, parsed FROM extracted""")

DROP_FAILED_SERIES_SQL = _with("""
SELECT run_id, station, layer, valid_time, value, parsed FROM samples""")

LAYER_RULE_DISPATCH_SQL = _with("""
SELECT run_id, station, layer, valid_time, value, layer_id, rule FROM ruled""")

FORECAST_RUN_COVERAGE_SQL = _with("""
, distinct_rows AS (SELECT DISTINCT response_id, run_id, station, layer, fetched_at FROM fx_responses),
unparsed AS (SELECT run_id, station, layer, count(*) FILTER (WHERE NOT parsed) AS n FROM extracted GROUP BY ALL)
SELECT o.run_id, o.station, o.layer,
       count(*) AS requests,
       (SELECT count(*) FROM distinct_rows d
         WHERE d.run_id = o.run_id AND d.station = o.station AND d.layer = o.layer) AS attempts,
       count(*) FILTER (WHERE NOT o.ok) AS failed,
       coalesce(max(u.n), 0) AS unparsed,
       count(*) FILTER (WHERE NOT o.ok) > 0 AS dropped,
       (SELECT max(d.fetched_at) FROM distinct_rows d
         WHERE d.run_id = o.run_id AND d.station = o.station AND d.layer = o.layer) AS last_fetched_at
FROM outcomes o LEFT JOIN unparsed u USING (run_id, station, layer)
GROUP BY o.run_id, o.station, o.layer""")

WIND_SECTOR_SQL = _with("""
SELECT r.run_id, r.station, r.layer, r.valid_time, r.value,
       coalesce(CASE (((CAST(trunc((r.value + 45) / 180) AS BIGINT)) % 2) + 2) % 2
                  WHEN 0 THEN st.wind_in ELSE st.wind_out END, '~') AS sector
FROM ruled r LEFT JOIN fx_stations st ON st.name = r.station
WHERE r.rule = 'sector_mode'""")

WIND_SPEED_CLASS_SQL = _with("""
SELECT run_id, station, layer, valid_time, value,
       CASE WHEN isnan(value) THEN NULL WHEN value <= 1 THEN 'C' WHEN value <= 7 THEN 'L'
            WHEN value <= 11 THEN 'M' WHEN value <= 17 THEN 'S' ELSE 'X' END AS class
FROM ruled WHERE rule = 'speed_mode'""")


def _daily(rule: str, select: str) -> str:
    return _with(f"""
SELECT run_id, station, layer, CAST(valid_time AS DATE) AS date, {select}
FROM ruled WHERE rule = '{rule}' GROUP BY run_id, station, layer, CAST(valid_time AS DATE)""")


DAILY_MIN_MAX_SQL = _daily(
    "min_max", "round_even(min(value), 0) + 0 AS min_value, round_even(max(value), 0) + 0 AS max_value")
DAILY_MEAN_SQL = _daily(
    "mean", "CAST(round_even(sum(CAST(value AS DECIMAL(38,12))) / count(*), 0) AS DOUBLE) + 0 AS mean_value")
DAILY_TOTAL_SQL = _daily(
    "total", "CAST(round_even(sum(CAST(value AS DECIMAL(38,12))), 0) AS DOUBLE) + 0 AS total_value")
DAILY_SNOW_DEPTH_SQL = _daily(
    "snow",
    "CAST(round_even(sum(CAST(value AS DECIMAL(38,12))) / 50, 0) AS DOUBLE) + 0 AS depth_5, "
    "CAST(round_even(sum(CAST(value AS DECIMAL(38,12))) / 100, 0) AS DOUBLE) + 0 AS depth_10")


def _mode_sql(labelled: str, label: str, order: str) -> str:
    return f"""
, counted AS (SELECT run_id, station, layer, CAST(valid_time AS DATE) AS date, {label} AS label, count(*) AS n
             FROM {labelled} GROUP BY ALL),
ranked AS (SELECT *, max(n) OVER (PARTITION BY run_id, station, layer, date) AS top FROM counted)
SELECT run_id, station, layer, date, string_agg({order[0]}, '/' ORDER BY {order[1]}) AS mode, max(top) AS mode_count
FROM ranked WHERE n = top GROUP BY run_id, station, layer, date"""


DAILY_WIND_SECTOR_MODE_SQL = _with(f"""
, sectors AS ({WIND_SECTOR_SQL.split(chr(10) + "SELECT r.run_id", 1)[1].join(["SELECT r.run_id", ""])})""" + _mode_sql(
    "sectors", "sector", ("label", "label")))

DAILY_WIND_CLASS_MODE_SQL = _with(f"""
, classes AS ({WIND_SPEED_CLASS_SQL.split(chr(10) + "SELECT run_id", 1)[1].join(["SELECT run_id", ""])})""" + _mode_sql(
    "(SELECT * FROM classes WHERE class IS NOT NULL)", "class", ("label", "label")))

DAILY_RAW_MODE_SQL = _with("""
, winds AS (SELECT * FROM ruled WHERE rule IN ('sector_mode', 'speed_mode'))""" + _mode_sql(
    "winds", "value", ("CAST(label AS VARCHAR)", "label")))


def _snapshot_sql(at: str) -> str:
    return _with(f"""
SELECT run_id, station, layer, CAST(valid_time - INTERVAL 24 HOUR AS DATE) AS date, round_even(value, 0) + 0 AS value
FROM ruled
WHERE rule = 'snapshot' AND strftime(valid_time - INTERVAL 24 HOUR, '%H:%M:%S.%f') = '{at}:00.000000'""")


DAILY_SNAPSHOT_SQL = _snapshot_sql("00:00")

FORECAST_SPINE_SQL = """
SELECT run_id, CAST(k AS INTEGER) AS k, CAST(fetched_at AS DATE) + CAST(k AS INTEGER) AS date
FROM fx_capabilities CROSS JOIN range(16) t(k)"""

METRIC_LABELS_SQL = """
WITH m(rule, position, id_suffix, description_suffix) AS (VALUES
  ('min_max', 0, '_min', ' Min'), ('min_max', 1, '_max', ' Max'), ('mean', 0, '_mean', ' Mean'),
  ('total', 0, '_total', ' Total'), ('snow', 0, '_5%', ' 5%'), ('snow', 1, '_10%', ' 10%'),
  ('sector_mode', 0, '', ''), ('speed_mode', 0, '', ''), ('snapshot', 0, '', ''))
SELECT layer_id, 'id' AS style, position, layer || id_suffix AS metric FROM fx_layers JOIN m USING (rule)
UNION ALL
SELECT layer_id, 'description', position, description || description_suffix FROM fx_layers JOIN m USING (rule)"""


def _forecast_table_sql(profile: Profile) -> str:
    """The long table under ``profile``: pairs x horizon x metrics, left-joined to daily values."""
    snow_rows = (
        "('snow', 0, '_5%', ' 5%', 'depth_5'), ('snow', 1, '_10%', ' 10%', 'depth_10')"
        if profile.snow == "depth" else "('snow', 0, '_total', ' Total', 'total')"
    )
    sector_kind = "sector" if profile.wind == "classified" else "raw"
    speed_kind = "speed" if profile.wind == "classified" else "raw"
    label = "layer || id_suffix" if profile.labels == "id" else "description || description_suffix"
    at = profile.snapshot_at
    return _with(f"""
, kinds(rule, position, id_suffix, description_suffix, kind) AS (VALUES
  ('min_max', 0, '_min', ' Min', 'min'), ('min_max', 1, '_max', ' Max', 'max'), ('mean', 0, '_mean', ' Mean', 'mean'),
  ('total', 0, '_total', ' Total', 'total'), {snow_rows},
  ('sector_mode', 0, '', '', '{sector_kind}'), ('speed_mode', 0, '', '', '{speed_kind}'),
  ('snapshot', 0, '', '', 'snapshot')),
metrics AS (SELECT l.layer, {label} AS metric, k.kind FROM fx_layers l JOIN kinds k USING (rule)),
runs AS (SELECT run_id, CAST(fetched_at AS DATE) AS run_date FROM fx_capabilities),
pairs AS (SELECT DISTINCT run_id, station FROM fx_responses),
horizon AS (SELECT p.run_id, p.station, r.run_date + CAST(t.k AS INTEGER) AS date
            FROM pairs p JOIN runs r USING (run_id) CROSS JOIN range(16) t(k)),
days AS (SELECT run_id, station, layer, CAST(valid_time AS DATE) AS date,
                min(value) AS vmin, max(value) AS vmax,
                sum(CAST(value AS DECIMAL(38,12))) / count(*) AS vmean, sum(CAST(value AS DECIMAL(38,12))) AS vsum
         FROM ruled GROUP BY ALL),
numeric_values AS (
  SELECT run_id, station, layer, date, 'min' AS kind, vmin AS v FROM days UNION ALL
  SELECT run_id, station, layer, date, 'max', vmax FROM days UNION ALL
  SELECT run_id, station, layer, date, 'mean', vmean FROM days UNION ALL
  SELECT run_id, station, layer, date, 'total', vsum FROM days UNION ALL
  SELECT run_id, station, layer, date, 'depth_5', vsum / 50 FROM days UNION ALL
  SELECT run_id, station, layer, date, 'depth_10', vsum / 100 FROM days UNION ALL
  SELECT run_id, station, layer, CAST(valid_time - INTERVAL 24 HOUR AS DATE), 'snapshot', value FROM ruled
  WHERE rule = 'snapshot' AND strftime(valid_time - INTERVAL 24 HOUR, '%H:%M:%S.%f') = '{at}:00.000000'),
labels AS (
  SELECT r.run_id, r.station, r.layer, CAST(r.valid_time AS DATE) AS date, 'sector' AS kind,
         coalesce(CASE (((CAST(trunc((r.value + 45) / 180) AS BIGINT)) % 2) + 2) % 2
                    WHEN 0 THEN st.wind_in ELSE st.wind_out END, '~') AS label, NULL::DOUBLE AS num
  FROM ruled r LEFT JOIN fx_stations st ON st.name = r.station WHERE r.rule = 'sector_mode'
  UNION ALL
  SELECT run_id, station, layer, CAST(valid_time AS DATE), 'speed',
         CASE WHEN value <= 1 THEN 'C' WHEN value <= 7 THEN 'L' WHEN value <= 11 THEN 'M'
              WHEN value <= 17 THEN 'S' ELSE 'X' END, NULL
  FROM ruled WHERE rule = 'speed_mode'
  UNION ALL
  SELECT run_id, station, layer, CAST(valid_time AS DATE), 'raw', NULL, value
  FROM ruled WHERE rule IN ('sector_mode', 'speed_mode')),
label_counts AS (SELECT run_id, station, layer, date, kind, label, num, count(*) AS n FROM labels GROUP BY ALL),
label_top AS (SELECT *, max(n) OVER (PARTITION BY run_id, station, layer, date, kind) AS top FROM label_counts),
text_values AS (
  SELECT run_id, station, layer, date, kind,
         CASE WHEN kind = 'raw' THEN string_agg(CAST(num AS VARCHAR), '/' ORDER BY num)
              ELSE string_agg(label, '/' ORDER BY label) END AS t
  FROM label_top WHERE n = top GROUP BY run_id, station, layer, date, kind)
SELECT h.run_id, h.station, h.date, m.metric,
       CAST(round_even(nv.v, 0) AS DOUBLE) + 0 AS value_num, tv.t AS value_text
FROM horizon h CROSS JOIN metrics m
LEFT JOIN numeric_values nv
  ON nv.run_id = h.run_id AND nv.station = h.station AND nv.layer = m.layer AND nv.date = h.date AND nv.kind = m.kind
LEFT JOIN text_values tv
  ON tv.run_id = h.run_id AND tv.station = h.station AND tv.layer = m.layer AND tv.date = h.date AND tv.kind = m.kind""")


FORECAST_TABLE_DEPTH_SQL = _forecast_table_sql(PROFILES["depth"])
FORECAST_TABLE_DESCRIBED_SQL = _forecast_table_sql(PROFILES["described"])
FORECAST_TABLE_TOTALS_SQL = _forecast_table_sql(PROFILES["totals"])
FORECAST_TABLE_RAW_SQL = _forecast_table_sql(PROFILES["raw"])

FORECAST_TRANSPOSED_SQL = (
    "WITH long AS (" + FORECAST_TABLE_DEPTH_SQL + """),
runs AS (SELECT run_id, CAST(fetched_at AS DATE) AS run_date FROM fx_capabilities)
SELECT long.run_id, station, metric, run_date, """
    + ", ".join(
        f"max(CASE WHEN date = run_date + {i} THEN coalesce(value_text, CAST(value_num AS VARCHAR)) END) AS day_{i:02d}"
        for i in range(16)
    )
    + """
FROM long JOIN runs USING (run_id) GROUP BY long.run_id, station, metric, run_date"""
)

HORIZON_ALIGN_SQL = _with("""
, runs AS (SELECT run_id, CAST(fetched_at AS DATE) AS run_date FROM fx_capabilities),
pairs AS (SELECT DISTINCT run_id, station FROM fx_responses),
days AS (SELECT run_id, station, layer, CAST(valid_time AS DATE) AS date, min(value) AS lo, max(value) AS hi
         FROM ruled WHERE rule = 'min_max' GROUP BY ALL)
SELECT p.run_id, p.station, l.layer, r.run_date + CAST(t.k AS INTEGER) AS date,
       round_even(d.lo, 0) + 0 AS low, round_even(d.hi, 0) + 0 AS high
FROM pairs p JOIN runs r USING (run_id) CROSS JOIN range(16) t(k)
CROSS JOIN (SELECT layer FROM fx_layers WHERE rule = 'min_max') l
LEFT JOIN days d ON d.run_id = p.run_id AND d.station = p.station AND d.layer = l.layer
                AND d.date = r.run_date + CAST(t.k AS INTEGER)""")

FORECAST_STATION_SCAN_SQL = """
SELECT name, x, y, wind_in, wind_out FROM fx_stations
WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
  AND x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90"""

STATION_BBOX_SQL = """
SELECT name, x - 0.25 AS min_x, y - 0.25 AS min_y, x + 0.25 AS max_x, y + 0.25 AS max_y
FROM (""" + FORECAST_STATION_SCAN_SQL + ")"

FORECAST_CSV_SINK_SQL = (
    "WITH long AS (" + FORECAST_TABLE_DEPTH_SQL + """),
pairs AS (SELECT DISTINCT r.run_id, r.station, c.fetched_at FROM fx_responses r JOIN fx_capabilities c USING (run_id)),
latest AS (SELECT station, arg_max(run_id, (fetched_at, run_id)) AS run_id FROM pairs GROUP BY station)
SELECT l.station, l.metric, l.date, coalesce(l.value_text, CAST(l.value_num AS VARCHAR)) AS value
FROM long l JOIN latest USING (station, run_id)"""
)

FORECAST_STATION_QUARANTINE_SQL = """
SELECT name, x, y, wind_in, wind_out,
       CASE WHEN x IS NULL OR y IS NULL THEN 'missing coordinate'
            WHEN NOT isfinite(x) OR NOT isfinite(y) THEN 'non-finite coordinate'
            WHEN x < -180 OR x > 180 THEN 'longitude out of range'
            ELSE 'latitude out of range' END AS reason
FROM fx_stations
WHERE NOT coalesce(x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
                   AND x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90, false)"""

FORECAST_LONG_WRITTEN_SQL = f"""
WITH latest AS (SELECT run_id FROM fx_capabilities ORDER BY fetched_at DESC, run_id DESC LIMIT 1)
SELECT * FROM ({FORECAST_TABLE_TOTALS_SQL}) WHERE run_id NOT IN (SELECT run_id FROM latest)
UNION ALL
SELECT * FROM ({FORECAST_TABLE_DEPTH_SQL}) WHERE run_id IN (SELECT run_id FROM latest)"""

FORECAST_NEWEST_SQL = f"""
WITH ranked AS (
  SELECT t.*, row_number() OVER newest AS k, lead(t.run_id) OVER newest AS prev_run_id,
         lead(value_num) OVER newest AS prev_num, lead(value_text) OVER newest AS prev_text,
         count(*) OVER (PARTITION BY station, date, metric) AS runs
  FROM ({FORECAST_TABLE_DEPTH_SQL}) t JOIN fx_capabilities c USING (run_id)
  WHERE value_num IS NOT NULL OR value_text IS NOT NULL
  WINDOW newest AS (PARTITION BY station, date, metric ORDER BY c.fetched_at DESC, t.run_id DESC))
SELECT station, date, metric, run_id, value_num, value_text, prev_run_id, prev_num, prev_text,
       value_num - prev_num AS num_change, runs
FROM ranked WHERE k = 1"""

#: Whole numbers are written with ``.0``; the raw profile's other numbers are multiples of 0.25.
FORECAST_CSV_BY_DATE_SQL = f"""
WITH raw AS ({FORECAST_TABLE_RAW_SQL}),
latest AS (
  SELECT station, arg_max(run_id, (fetched_at, run_id)) AS run_id
  FROM (SELECT DISTINCT run_id, station FROM raw) JOIN fx_capabilities USING (run_id) GROUP BY station)
SELECT station, date, metric, coalesce(value_text, CAST(value_num + 0.0 AS VARCHAR)) AS value
FROM raw SEMI JOIN latest USING (station, run_id)"""
