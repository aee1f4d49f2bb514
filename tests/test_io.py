"""Files, streams and HTTP fetchers on inputs the tests build themselves."""

from __future__ import annotations

import csv
import os
from datetime import date, datetime

from pyspark.sql import functions as F
from wxspark import schemas
from wxspark.sinks.station_csv import read_station_csv, write_station_csv
from wxspark.functions.wind import sector_index
from wxspark.operators.telemetry import local_time
from wxspark.streaming.telemetry_stream import initialise_store, start_telemetry_stream, stored_records

HEADERS = dict(zip(schemas.OBS_NAMES, schemas.EXPORT_HEADERS))


def write_export(path, columns, rows, mtime):
    """A made-up logger export: header names as loggers write them, then data lines."""
    with open(path, "w") as fh:
        fh.write(",".join(HEADERS[c] for c in columns) + "\n")
        for r in rows:
            fh.write(",".join("" if v is None else str(v) for v in r) + "\n")
    os.utime(path, (mtime, mtime))


def test_station_csv_overwrites_only_written_stations(spark, tmp_path):
    cols = ", ".join(f"day_{i:02d} string" for i in range(16))
    schema = f"run_id bigint, station string, metric string, run_date date, {cols}"
    cells = [str(i) for i in range(16)]
    first = spark.createDataFrame(
        [(1, "Alpha (1 m)", "T_min", date(2026, 1, 1), *cells), (1, "Brûlé Bowl", "T_min", date(2026, 1, 1), *cells)],
        schema,
    )
    runs = spark.createDataFrame([(1, datetime(2026, 1, 1, 6)), (2, datetime(2026, 1, 2, 6))], "run_id bigint, fetched_at timestamp_ntz")
    folder = str(tmp_path / "out")
    write_station_csv(first, folder, runs)
    second = spark.createDataFrame([(2, "Alpha (1 m)", "T_min", date(2026, 1, 2), *(["9"] * 15 + [None]))], schema)
    write_station_csv(second, folder, runs)
    back = read_station_csv(spark, folder)
    alpha = sorted((r.date, r.value) for r in back.filter(F.col("station") == "Alpha (1 m)").collect())
    assert alpha[0] == (date(2026, 1, 2), "9") and alpha[-1] == (date(2026, 1, 17), None)
    brule = sorted((r.date, r.value) for r in back.filter(F.col("station") == "Brûlé Bowl").collect())
    assert brule[0] == (date(2026, 1, 1), "0") and len(brule) == 16


def test_telemetry_stream_keeps_first_copy_and_late_records(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # made-up polls: the second repeats a record and carries one older than its window
    polls = [
        (1, "s1", datetime(2026, 1, 1, 10), "2026-01-01T08:00:00", "2026-01-01T10:00:00", 200,
         '[{"time": "2026-01-01T09:00:00", "sensor": "t", "value": 1.0}]'),
        (2, "s1", datetime(2026, 1, 2, 10), "2026-01-02T08:00:00", "2026-01-02T10:00:00", 200,
         '{"time": ["2026-01-01T09:00:00", "2025-12-01T00:00:00"], "sensor": ["t", null], "value": [2.0, 3]}'),
        (3, "s1", datetime(2026, 1, 2, 11), "2026-01-02T09:00:00", "2026-01-02T11:00:00", 401,
         '{"status": 401, "error": "Unauthorized", "message": "made-up refusal"}'),
    ]
    for i, p in enumerate(polls):
        df = spark.createDataFrame([p], schemas.TEL_POLLS)
        path = str(landing / f"p{i}")
        df.coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.replace(os.path.join(path, f), str(landing / f"p{i}.parquet"))
    store, ckpt = str(tmp_path / "store"), str(tmp_path / "ckpt")
    initialise_store(spark, store)
    start_telemetry_stream(spark, str(landing), store, ckpt).awaitTermination()
    got = sorted((str(r.time), r.sensor, r.value, r.first_poll_id) for r in stored_records(spark, store).collect())
    assert got == [("2025-12-01 00:00:00", None, 3.0, 2), ("2026-01-01 09:00:00", "t", 1.0, 1)]


class FlakyTransport:
    """Made-up server: the first two calls for layer 'A' fail, layer 'B' always fails."""

    calls: dict = {}

    def get(self, url, params, headers, timeout):
        key = params["LAYERS"]
        FlakyTransport.calls[key] = FlakyTransport.calls.get(key, 0) + 1
        if key == "B" or FlakyTransport.calls[key] <= 2:
            return 503, "unavailable"
        return 200, "value_0 = '1.5'"


class RefusingApi:
    """Made-up telemetry API that refuses station 'bad'."""

    def get(self, url, params, headers, timeout):
        assert headers["Authorization"] == "Bearer made-up-token"
        if params["stationIds[]"] == ["bad"]:
            return 401, '{"status": 401, "error": "Unauthorized", "message": "no"}'
        return 200, "[]"


def test_large_direction_and_long_fraction_are_values(spark):
    row = spark.range(1).select(sector_index(F.lit(1e25)).alias("sector"), local_time(F.lit("2026-01-01T00:00:00.123456789")).alias("time")).first()
    assert row.sector in (0, 1) and row.time == datetime(2026, 1, 1, 0, 0, 0, 123456)
