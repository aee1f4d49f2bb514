"""Forecast jobs over the stored tables ``fx_responses``, ``fx_layers``, ``fx_capabilities`` and ``fx_stations``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wxspark.catalog import PROFILES
from wxspark.operators import forecast as fx
from wxspark.operators import requests as rq
from wxspark.plans.live_forecast import write_forecast
from wxspark.session import scratch_path
from wxspark.sinks.station_csv import read_dated_csv, read_station_csv, write_dated_csv, write_station_csv
from wxspark.sources.capabilities import capabilities_scan as scan_capabilities
from wxspark.sources.stations import station_scan
from wxspark.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fx.drop_failed_series(fx.settle_samples(_t(spark, tables_dir, "fx_responses")))


# --- settling and parsing ---------------------------------------------------

def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored request settled to its final attempt."""
    return fx.request_outcomes(_t(spark, tables_dir, "fx_responses"))


def extract_pixel_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sampled number of every successful request, flagged when unparsed."""
    return fx.extract_pixel_value(fx.request_outcomes(_t(spark, tables_dir, "fx_responses")))


def drop_failed_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples of series whose requests all succeeded."""
    return _samples(spark, tables_dir)


def forecast_run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: requests, attempts, failures, unparsed answers and whether it was dropped."""
    return fx.forecast_run_coverage(_t(spark, tables_dir, "fx_responses"))


# --- per-sample labels and daily reductions --------------------------------

def layer_rule_dispatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with their catalogue layer id and rule."""
    d = fx.layer_rule_dispatch(_samples(spark, tables_dir), _t(spark, tables_dir, "fx_layers"))
    return d.select("run_id", "station", "layer", "valid_time", "value", "layer_id", "rule")


def wind_sector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind-direction samples labelled with the station's sector names."""
    return fx.wind_sector(
        _samples(spark, tables_dir), _t(spark, tables_dir, "fx_layers"), _t(spark, tables_dir, "fx_stations")
    )


def wind_speed_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wind-speed samples with their class."""
    return fx.wind_speed_class(_samples(spark, tables_dir), _t(spark, tables_dir, "fx_layers"))


def daily_min_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded daily minimum and maximum of temperature-type layers."""
    return fx.daily_min_max(_samples(spark, tables_dir), _t(spark, tables_dir, "fx_layers"))


def daily_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded daily mean of pressure and humidity layers."""
    return fx.daily_mean(_samples(spark, tables_dir), _t(spark, tables_dir, "fx_layers"))


def daily_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded daily sum of accumulation layers."""
    return fx.daily_total(_samples(spark, tables_dir), _t(spark, tables_dir, "fx_layers"))


def daily_snow_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily snow as depth at 5% and 10% density."""
    return fx.daily_snow_depth(_samples(spark, tables_dir), _t(spark, tables_dir, "fx_layers"))


def daily_wind_sector_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent wind sector per day, ties kept."""
    return fx.daily_wind_sector_mode(
        _samples(spark, tables_dir), _t(spark, tables_dir, "fx_layers"), _t(spark, tables_dir, "fx_stations")
    )


def daily_wind_class_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent wind speed class per day, ties kept."""
    return fx.daily_wind_class_mode(_samples(spark, tables_dir), _t(spark, tables_dir, "fx_layers"))


def daily_raw_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent raw wind value per day, ties kept."""
    return fx.daily_raw_mode(_samples(spark, tables_dir), _t(spark, tables_dir, "fx_layers"))


def daily_snapshot(spark: SparkSession, tables_dir: str, at: str = "00:00") -> DataFrame:
    """Once-a-day values of 24-hour layers at time of day ``at`` after a one-day shift."""
    return fx.daily_snapshot(_samples(spark, tables_dir), _t(spark, tables_dir, "fx_layers"), at)


# --- the 16-day table -------------------------------------------------------

def forecast_cells(spark: SparkSession, tables_dir: str, profile: str = "depth") -> DataFrame:
    """Per run, station and metric: the 16 daily cells under ``profile``."""
    return fx.forecast_cells(
        _t(spark, tables_dir, "fx_responses"), _t(spark, tables_dir, "fx_layers"),
        _t(spark, tables_dir, "fx_capabilities"), _t(spark, tables_dir, "fx_stations"), PROFILES[profile],
    )


def forecast_table(spark: SparkSession, tables_dir: str, profile: str = "depth") -> DataFrame:
    """The long 16-day forecast table under ``profile``."""
    return fx.forecast_table(forecast_cells(spark, tables_dir, profile))


def forecast_table_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth profile: snow as depth at two densities, wind classified, snapshots at 08:00."""
    return forecast_table(spark, tables_dir, "depth")


def forecast_table_described(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth profile with readable metric names."""
    return forecast_table(spark, tables_dir, "described")


def forecast_table_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals profile: snow as a daily total, snapshots at 00:00."""
    return forecast_table(spark, tables_dir, "totals")


def forecast_table_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw profile: wind as the day's most frequent raw values."""
    return forecast_table(spark, tables_dir, "raw")


def forecast_transposed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The depth table with one text column per horizon day."""
    return fx.forecast_transposed(forecast_cells(spark, tables_dir, "depth"))


def forecast_wide(spark: SparkSession, tables_dir: str, profile: str = "raw") -> DataFrame:
    """The forecast by date: one row per run, station and date, one text column per metric."""
    metrics = fx.metric_names(_t(spark, tables_dir, "fx_layers"), profile)
    return fx.forecast_wide(forecast_cells(spark, tables_dir, profile), metrics)


def horizon_align(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily low and high of min/max layers on each run's 16 horizon dates."""
    return fx.horizon_align(
        _t(spark, tables_dir, "fx_responses"), _t(spark, tables_dir, "fx_layers"),
        _t(spark, tables_dir, "fx_capabilities"),
    )


def forecast_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16 horizon dates of each run."""
    return fx.forecast_spine(_t(spark, tables_dir, "fx_capabilities"))


def metric_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric names of every catalogue layer in both naming styles."""
    return fx.metric_labels(_t(spark, tables_dir, "fx_layers"))


def run_forecast_job(spark: SparkSession, tables_dir: str, profile: str, out_dir: str, runs: DataFrame | None = None) -> DataFrame:
    """Write the long forecast table under ``profile`` to ``out_dir`` and return it read back.

    ``runs`` (``run_id``) restricts the job to some forecast runs. Output is parquet
    partitioned by ``run_id``; exactly the runs written are replaced, so a rerun after
    a stop rewrites the same partitions and leaves other runs alone.
    """
    table = forecast_table(spark, tables_dir, profile)
    return write_forecast(table if runs is None else table.join(runs, "run_id", "left_semi"), out_dir)


def latest_run(capabilities: DataFrame) -> DataFrame:
    """The ``run_id`` of the run fetched last, the greatest of equals."""
    return capabilities.orderBy(F.desc("fetched_at"), F.desc("run_id")).limit(1).select("run_id")


def forecast_long_written(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """All runs written under the totals profile, then the latest again under the depth profile."""
    target = out_dir or scratch_path(spark, "forecast-long")
    run_forecast_job(spark, tables_dir, "totals", target)
    return run_forecast_job(spark, tables_dir, "depth", target, latest_run(_t(spark, tables_dir, "fx_capabilities")))


def forecast_newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's newest value per date and metric, with its change from the run before."""
    return fx.forecast_newest(forecast_table(spark, tables_dir, "depth"), _t(spark, tables_dir, "fx_capabilities"))


# --- requests ----------------------------------------------------------------

def forecast_station_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that locate a point; the rest go to a quarantine."""
    valid, _ = station_scan(_t(spark, tables_dir, "fx_stations"))
    return valid


def forecast_station_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations whose coordinates cannot locate a point, with the reason."""
    _, quarantine = station_scan(_t(spark, tables_dir, "fx_stations"))
    return quarantine


def capabilities_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's named layers with the first value of their time dimension."""
    return scan_capabilities(_t(spark, tables_dir, "fx_capabilities"))


def parse_time_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each layer's time axis as start, end and step, with a validity flag."""
    return rq.parse_time_dimension(capabilities_scan(spark, tables_dir))


def expand_time_axis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid time each listed layer will be requested at."""
    return rq.expand_time_axis(parse_time_dimension(spark, tables_dir))


def station_bbox(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request box around each valid station."""
    return rq.station_bbox(forecast_station_scan(spark, tables_dir))


def request_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every point-sample request each run must send."""
    return rq.request_grid(
        expand_time_axis(spark, tables_dir), _t(spark, tables_dir, "fx_layers"), forecast_station_scan(spark, tables_dir)
    )


def request_params(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query parameters of every point-sample request."""
    return rq.request_params(request_grid(spark, tables_dir), station_bbox(spark, tables_dir))


def forecast_csv_sink(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the transposed depth forecast as one CSV per station into ``folder`` and read it back.

    Without ``folder``, a fresh folder under the session's checkpoint root is used.
    """
    target = folder or scratch_path(spark, "forecast-csv")
    transposed = forecast_transposed(spark, tables_dir)
    write_station_csv(transposed, target, _t(spark, tables_dir, "fx_capabilities"))
    return read_station_csv(spark, target)


def forecast_csv_by_date(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write the raw-profile forecast as one CSV per station, a line per date, and read it back."""
    target = folder or scratch_path(spark, "forecast-by-date")
    metrics = fx.metric_names(_t(spark, tables_dir, "fx_layers"), "raw")
    write_dated_csv(forecast_wide(spark, tables_dir, "raw"), target, _t(spark, tables_dir, "fx_capabilities"), metrics)
    return read_dated_csv(spark, target)
