"""Reference SQL (DuckDB dialect) for the request-building jobs, used as test oracles.

The capabilities documents are cut at each ``<Layer`` tag with string
functions rather than parsed as XML, an independent reading of the same
documents for catalogues of flat, named layers.
"""

from __future__ import annotations

_AXES = r"""
parts AS (SELECT run_id, string_split(xml, '<Layer') AS p FROM fx_capabilities),
chunks AS (SELECT run_id, unnest(p) AS chunk, generate_subscripts(p, 1) AS ord FROM parts),
named AS (
  SELECT run_id, ord, trim(regexp_extract(chunk, '<Name>([^<]*)</Name>', 1)) AS layer,
         trim(split_part(regexp_extract(chunk, '<Dimension name="time"[^>]*>([^<]*)</Dimension>', 1), ',', 1))
           AS time_dimension
  FROM chunks
  WHERE regexp_matches(chunk, '<Name>') AND regexp_matches(chunk, '<Dimension name="time"')),
scan AS (
  SELECT run_id, layer, time_dimension FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, layer ORDER BY ord) AS rn FROM named WHERE layer <> '')
  WHERE rn = 1),
split AS (SELECT run_id, layer, string_split(time_dimension, '/') AS s FROM scan),
parsed AS (
  SELECT run_id, layer,
         CAST(try_strptime(s[1], '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS start_time,
         CAST(try_strptime(s[2], '%Y-%m-%dT%H:%M:%SZ') AS TIMESTAMP) AS end_time,
         CASE WHEN regexp_full_match(s[3], 'P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?)?')
              THEN CAST(coalesce(try_cast(nullif(regexp_extract(s[3], 'P(?:(\d+)D)?', 1), '') AS BIGINT), 0) * 1440
                      + coalesce(try_cast(nullif(regexp_extract(s[3], 'T(?:(\d+)H)', 1), '') AS BIGINT), 0) * 60
                      + coalesce(try_cast(nullif(regexp_extract(s[3], 'T(?:\d+H)?(\d+)M', 1), '') AS BIGINT), 0)
                   AS INTEGER) END AS step_minutes,
         len(s) AS n_parts
  FROM split),
dims AS (
  SELECT run_id, layer, start_time, end_time, step_minutes,
         coalesce(n_parts = 3 AND start_time IS NOT NULL AND end_time IS NOT NULL AND step_minutes > 0, false) AS valid
  FROM parsed),
axes AS (
  SELECT run_id, layer, CAST(k AS INTEGER) AS k, start_time + to_minutes(CAST(k * step_minutes AS BIGINT)) AS valid_time
  FROM (SELECT *, CASE WHEN end_time <= start_time THEN 0
                       ELSE CAST(ceil((epoch_us(end_time) - epoch_us(start_time)) / (step_minutes * 60000000.0)) AS BIGINT) END AS last
        FROM dims WHERE valid), LATERAL (SELECT unnest(range(0, last + 1)) AS k)),
stations AS (
  SELECT name, x, y FROM fx_stations
  WHERE x IS NOT NULL AND y IS NOT NULL AND isfinite(x) AND isfinite(y)
    AND x BETWEEN -180 AND 180 AND y BETWEEN -90 AND 90),
grid AS (
  SELECT a.run_id, s.name AS station, a.layer, a.valid_time
  FROM axes a JOIN fx_layers l ON l.layer = a.layer CROSS JOIN stations s)"""


def _with(body: str) -> str:
    return "WITH " + _AXES.strip() + body


CAPABILITIES_SCAN_SQL = _with("""
SELECT run_id, layer, time_dimension FROM scan""")

PARSE_TIME_DIMENSION_SQL = _with("""
SELECT run_id, layer, start_time, end_time, step_minutes, valid FROM dims""")

EXPAND_TIME_AXIS_SQL = _with("""
SELECT run_id, layer, k, valid_time FROM axes""")

REQUEST_GRID_SQL = _with("""
SELECT run_id, station, layer, valid_time FROM grid""")

REQUEST_PARAMS_SQL = _with("""
SELECT g.run_id, g.station, g.layer, g.valid_time, 'EPSG:4326' AS crs,
       CAST(s.y - 0.25 AS VARCHAR) || ',' || CAST(s.x - 0.25 AS VARCHAR) || ','
         || CAST(s.y + 0.25 AS VARCHAR) || ',' || CAST(s.x + 0.25 AS VARCHAR) AS bbox,
       100 AS width, 100 AS height, 50 AS i, 50 AS j, 'text/plain' AS info_format, 1 AS feature_count,
       strftime(g.valid_time, '%Y-%m-%dT%H:%M:%SZ') AS time_param
FROM grid g JOIN stations s ON s.name = g.station""")
