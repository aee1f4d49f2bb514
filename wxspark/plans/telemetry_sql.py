"""Reference SQL (DuckDB dialect) stating what the telemetry jobs return, used as test oracles."""

from __future__ import annotations

_RECORDS = r"""
parsed AS (
  SELECT poll_id, station_id, polled_at, start_date, end_date, status_code,
         CASE WHEN json_valid(body) THEN body::JSON END AS j
  FROM tel_polls WHERE status_code = 200),
list_items AS (
  SELECT poll_id, station_id, polled_at, start_date, end_date, u.i - 1 AS pos, j -> ('$[' || (u.i - 1) || ']') AS e
  FROM parsed, LATERAL (SELECT unnest(range(1, CAST(json_array_length(j) AS BIGINT) + 1)) AS i) u
  WHERE json_type(j) = 'ARRAY'),
list_records AS (
  SELECT poll_id, station_id, polled_at, start_date, end_date, pos,
         e -> '$.time' AS t, e -> '$.sensor' AS s, e -> '$.value' AS v
  FROM list_items WHERE json_type(e) = 'OBJECT'),
objects AS (
  SELECT *, greatest(
      CASE WHEN json_type(j, '$.time') = 'ARRAY' THEN json_array_length(j, '$.time') ELSE 0 END,
      CASE WHEN json_type(j, '$.sensor') = 'ARRAY' THEN json_array_length(j, '$.sensor') ELSE 0 END,
      CASE WHEN json_type(j, '$.value') = 'ARRAY' THEN json_array_length(j, '$.value') ELSE 0 END) AS n
  FROM parsed WHERE json_type(j) = 'OBJECT'),
object_records AS (
  SELECT poll_id, station_id, polled_at, start_date, end_date, u.i - 1 AS pos,
         CASE WHEN json_type(j, '$.time') = 'ARRAY' THEN j -> ('$.time[' || (u.i - 1) || ']') END AS t,
         CASE WHEN json_type(j, '$.sensor') = 'ARRAY' THEN j -> ('$.sensor[' || (u.i - 1) || ']') END AS s,
         CASE WHEN json_type(j, '$.value') = 'ARRAY' THEN j -> ('$.value[' || (u.i - 1) || ']') END AS v
  FROM objects, LATERAL (SELECT unnest(range(1, CAST(n AS BIGINT) + 1)) AS i) u),
raw_records AS (SELECT * FROM list_records UNION ALL SELECT * FROM object_records),
records AS (
  SELECT poll_id, station_id, polled_at, start_date, end_date, CAST(pos AS INTEGER) AS pos,
         CASE WHEN json_type(t) = 'VARCHAR' AND regexp_full_match(t ->> '$', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try_strptime(t ->> '$', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) END AS time,
         CASE WHEN json_type(s) = 'VARCHAR' THEN s ->> '$' END AS sensor,
         CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN CAST(v AS DOUBLE) END AS value
  FROM raw_records),
firsts AS (
  SELECT station_id, time, sensor, value, poll_id AS first_poll_id FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, time, sensor ORDER BY polled_at, poll_id) AS rn
    FROM records WHERE time IS NOT NULL) WHERE rn = 1)"""


def _with(body: str) -> str:
    return "WITH " + _RECORDS.strip() + body


JSON_RECORDS_SQL = _with("""
SELECT poll_id, station_id, pos, time, sensor, value FROM records""")

TELEMETRY_TABLE_SQL = _with("""
SELECT poll_id, station_id, pos, time, sensor, value, polled_at,
       CASE WHEN time IS NULL THEN NULL
            ELSE coalesce(time >= try_strptime(start_date, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S'])
                      AND time <= try_strptime(end_date, ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']), false) END
         AS in_window
FROM records""")

TELEMETRY_ERRORS_SQL = """
SELECT poll_id, station_id, polled_at, status_code,
       CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.error') = 'VARCHAR'
            THEN body::JSON ->> '$.error' END AS error,
       CASE WHEN json_valid(body) AND json_type(body::JSON) = 'OBJECT' AND json_type(body::JSON, '$.message') = 'VARCHAR'
            THEN body::JSON ->> '$.message' END AS message,
       body
FROM tel_polls WHERE status_code <> 200"""

RESPONSE_STATUS_SPLIT_SQL = _with("""
, counts AS (SELECT poll_id, count(*) AS n FROM records GROUP BY poll_id)
SELECT p.poll_id, p.station_id, p.status_code,
       CASE WHEN p.status_code = 200 THEN 'data' ELSE 'error' END AS outcome,
       coalesce(c.n, 0) AS records
FROM tel_polls p LEFT JOIN counts c USING (poll_id)""")

LOOKBACK_WINDOW_SQL = _with("""
, clock AS (SELECT max(polled_at) AS now FROM tel_polls)
SELECT station_id, time, sensor, value FROM firsts, clock
WHERE time BETWEEN now - INTERVAL 120 MINUTE AND now""")

STREAM_TELEMETRY_POLL_SQL = _with("""
SELECT station_id, time, sensor, value, first_poll_id FROM firsts""")

TELEMETRY_LATEST_READINGS_SQL = _with("""
SELECT station_id, sensor, time, value FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, sensor ORDER BY time DESC) AS rn
  FROM firsts WHERE sensor IS NOT NULL) WHERE rn = 1""")

TELEMETRY_POLL_HEALTH_SQL = _with("""
, counts AS (SELECT poll_id, count(*) AS n FROM records GROUP BY poll_id),
per AS (
  SELECT p.station_id, count(*) AS polls, count(*) FILTER (WHERE status_code = 200) AS data_polls,
         count(*) FILTER (WHERE status_code <> 200) AS error_polls, coalesce(sum(c.n), 0)::BIGINT AS records,
         min(polled_at) AS first_polled_at, max(polled_at) AS last_polled_at,
         arg_max(status_code, (polled_at, poll_id)) AS last_status
  FROM tel_polls p LEFT JOIN counts c USING (poll_id) GROUP BY p.station_id)
SELECT coalesce(s.station_id, per.station_id) AS station_id, s.active,
       coalesce(per.polls, 0) AS polls, coalesce(per.data_polls, 0) AS data_polls,
       coalesce(per.error_polls, 0) AS error_polls, coalesce(per.records, 0) AS records,
       per.first_polled_at, per.last_polled_at, per.last_status
FROM tel_stations s FULL OUTER JOIN per ON s.station_id = per.station_id""")

TELEMETRY_STREAM_HOURLY_SQL = _with("""
SELECT station_id, sensor, date_trunc('hour', time)::TIMESTAMP AS hour, count(*) AS readings,
       CASE WHEN abs(avg(value)) > 1e-9 THEN avg(value) ELSE 0 END AS mean,
       min(value) AS min, max(value) AS max, arg_max(value, time) AS last
FROM firsts WHERE value IS NOT NULL GROUP BY ALL""")

DISTINCT_TELEMETRY_RECORDS_SQL = STREAM_TELEMETRY_POLL_SQL

TELEMETRY_STATION_CSV_SQL = f"""
SELECT station_id, time, sensor, value FROM ({STREAM_TELEMETRY_POLL_SQL}) WHERE sensor IS NOT NULL AND value IS NOT NULL"""
