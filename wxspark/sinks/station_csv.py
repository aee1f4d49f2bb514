"""Forecasts and telemetry as one CSV file per station, each later write replacing that station's file only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wxspark.catalog import HORIZON_DAYS
from wxspark.sinks.named_csv import read_named_csv, write_named_csv


def _day_columns(days: int) -> list[str]:
    return [f"day_{i:02d}" for i in range(days)]


def latest_run_per_station(transposed: DataFrame, runs: DataFrame) -> DataFrame:
    """Rows of each station's latest run by ``fetched_at`` (then ``run_id``)."""
    pairs = transposed.select("run_id", "station").distinct().join(runs.select("run_id", "fetched_at"), "run_id")
    latest = pairs.groupBy("station").agg(
        F.max_by("run_id", F.struct("fetched_at", "run_id")).alias("run_id")
    )
    return transposed.join(latest, ["station", "run_id"], "left_semi")


def write_station_csv(transposed: DataFrame, folder: str, runs: DataFrame, days: int = HORIZON_DAYS) -> None:
    """Write each station's transposed forecast as ``<folder>/<station>.csv``.

    ``transposed`` has ``run_id, station, metric, run_date, day_00..`` and ``runs``
    has ``run_id, fetched_at``. Runs take effect in ``fetched_at`` order, so each
    station's file ends up holding its latest run and only that run is written. The
    header is ``metric`` and the run's dates (yyyy-MM-dd). Other stations' files stay.
    """
    dates = F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda i: F.date_add("run_date", i).cast("string"))
    lines = latest_run_per_station(transposed, runs).select(
        F.col("station").alias("name"), "metric",
        F.concat(F.array(F.lit("metric")), dates).alias("header"), F.array("metric", *_day_columns(days)).alias("cells"),
    )
    write_named_csv(lines, folder, ["metric"])


def read_station_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder back: one row per station, metric and date of its file; empty cells are null."""
    return _cells(read_named_csv(spark, folder)).select(
        "station", F.col("line").alias("metric"), F.to_date("column").alias("date"), "value"
    )


def write_dated_csv(wide: DataFrame, folder: str, runs: DataFrame, metrics: list[str]) -> None:
    """Write each station's forecast with a line per date and a column for each of ``metrics``.

    ``wide`` has ``run_id, station, date`` and a text column per metric. As with
    :func:`write_station_csv`, a station's file holds its latest run.
    """
    lines = latest_run_per_station(wide, runs).select(
        F.col("station").alias("name"), "date",
        F.lit(["date", *metrics]).alias("header"), F.array(F.col("date").cast("string"), *(F.col(f"`{name}`") for name in metrics)).alias("cells"),
    )
    write_named_csv(lines, folder, ["date"])


def read_dated_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder back: one row per station, date and metric; empty cells are null."""
    return _cells(read_named_csv(spark, folder)).select(
        "station", F.to_date("line").alias("date"), F.col("column").alias("metric"), "value"
    )


def write_sensor_csv(records: DataFrame, folder: str) -> None:
    """Write telemetry records as one file per station, with a line per time and a column per sensor.

    ``records`` has one value for each ``station_id``, ``time`` and ``sensor``; those
    without a sensor or value are left out. A station's columns are its own sensors.
    """
    known = records.where("sensor IS NOT NULL AND value IS NOT NULL")
    sensors = known.groupBy("station_id").agg(F.array_sort(F.collect_set("sensor")).alias("sensors"))
    values = known.groupBy("station_id", "time").agg(
        F.map_from_entries(F.collect_list(F.struct("sensor", F.col("value").cast("string")))).alias("values")
    )
    lines = values.join(sensors, "station_id").select(
        F.col("station_id").alias("name"), "time", F.concat(F.array(F.lit("time")), "sensors").alias("header"),
        F.concat(F.array(F.col("time").cast("string")), F.transform("sensors", lambda s: F.try_element_at("values", s))).alias("cells"),
    )
    write_named_csv(lines, folder, ["time"])


def read_sensor_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder back: one row per station, time and sensor that has a value."""
    return _cells(read_named_csv(spark, folder)).where("value IS NOT NULL").select(
        F.col("station").alias("station_id"), F.col("line").cast("timestamp_ntz").alias("time"),
        F.col("column").alias("sensor"), F.col("value").cast("double").alias("value"),
    )


def _cells(lines: DataFrame) -> DataFrame:
    """Each cell beside its station, the first cell of its line and its column's name."""
    cell = F.posexplode(F.slice("header", F.lit(2), F.size("header") - 1)).alias("k", "column")
    return lines.select("name", "cells", cell).select(
        F.col("name").alias("station"), F.col("cells")[0].alias("line"), "column", F.get("cells", F.col("k") + 1).alias("value")
    )
