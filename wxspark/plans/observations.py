"""Observation jobs over the stored tables ``obs_archive``, ``obs_drops`` and ``obs_registry``."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from wxspark import schemas
from wxspark.operators import observations as ob
from wxspark.operators import station_history
from wxspark.operators.ordering import sort_partitions
from wxspark.session import scratch_path
from wxspark.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ob.obs_arrivals(_t(spark, tables_dir, "obs_archive"), _t(spark, tables_dir, "obs_drops"))


def _unnumbered_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis table for summaries, which compare arrivals but don't return their numbers."""
    return ob.observation_clean(ob.dedup_observations(_arrivals(spark, tables_dir)), _t(spark, tables_dir, "obs_registry"))


def obs_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive and new drops stacked by name, numbered in arrival order."""
    return ob.obs_union(_t(spark, tables_dir, "obs_archive"), _t(spark, tables_dir, "obs_drops"))


def obs_drop_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New drop rows with their position in file-name and line order."""
    return ob.drop_scan(_t(spark, tables_dir, "obs_drops"))


def dedup_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First arrival of each station, date text and time text."""
    return ob.first_arrivals(_t(spark, tables_dir, "obs_archive"), _t(spark, tables_dir, "obs_drops"))


def obs_duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose repeated copies disagree."""
    return ob.duplicate_conflicts(_arrivals(spark, tables_dir))


def parse_observation_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every deduplicated row with its parsed timestamp and HHmm."""
    return ob.parse_observation_time(dedup_observations(spark, tables_dir)).select(
        "arrival_seq", "station_number", "date_text", "time_text", "obs_time", "hhmm"
    )


def drop_unparsed_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicated rows whose timestamp parsed."""
    return parse_observation_time(spark, tables_dir).filter("obs_time IS NOT NULL")


def obs_unparsed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of rows whose date and time do not parse."""
    return ob.unparsed_rows(ob.parse_observation_time(dedup_observations(spark, tables_dir)))


def observation_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows narrowed to the analysis columns, before QC."""
    return ob.observation_project(ob.parse_observation_time(dedup_observations(spark, tables_dir)))


def qc_null_out_of_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis columns with implausible cells nulled."""
    return ob.qc_null_out_of_range(observation_project(spark, tables_dir))


def qc_floor_precip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Analysis columns with negative hourly precipitation set to zero."""
    return ob.qc_floor_precip(observation_project(spark, tables_dir))


def station_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed rows labelled from the sensor registry."""
    return ob.station_enrich(observation_project(spark, tables_dir), _t(spark, tables_dir, "obs_registry")).select(
        *ob.PROJECT_COLUMNS, "name", *ob.REGISTRY_FLAGS
    )


def observation_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analysis table: deduplicated, parsed, QC applied, labelled."""
    return ob.observation_clean(dedup_observations(spark, tables_dir), _t(spark, tables_dir, "obs_registry"))


def obs_qc_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many cells each QC rule changed, per station number and column."""
    return ob.qc_counts(ob.observation_project(ob.parse_observation_time(ob.dedup_observations(_arrivals(spark, tables_dir)))))


def sensor_filter(spark: SparkSession, tables_dir: str, flag: str = "has_wind") -> DataFrame:
    """Cleaned rows of stations that carry sensor ``flag``."""
    return ob.sensor_filter(observation_clean(spark, tables_dir), flag)


def wind_polar_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data behind the wind rose of wind stations."""
    return ob.wind_polar_points(observation_clean(spark, tables_dir))


def distinct_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named stations in order of first appearance, with row counts."""
    return ob.distinct_stations(observation_clean(spark, tables_dir))


def latest_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each named station's rows at its latest timestamp."""
    return ob.latest_observations(observation_clean(spark, tables_dir), _unnumbered_clean(spark, tables_dir))


def snowpack_delta(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in snowpack height per station."""
    return ob.snowpack_delta(_unnumbered_clean(spark, tables_dir))


def null_aware_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly precipitation at each station's latest timestamp, summed skipping missing values."""
    return ob.null_aware_sum(_unnumbered_clean(spark, tables_dir))


def first_in_arrival_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each named station's first cleaned row in arrival order."""
    return ob.first_in_arrival_order(observation_clean(spark, tables_dir))


def station_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station summary table."""
    return ob.station_summary(_unnumbered_clean(spark, tables_dir))


def approx_station_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct reporting hours per station number."""
    return ob.approx_station_hours(_unnumbered_clean(spark, tables_dir))


def obs_temperature_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of present temperature per station."""
    return ob.temperature_quantiles(_unnumbered_clean(spark, tables_dir))


# --- jobs that write -----------------------------------------------------------

#: Schema of the written station summary, used to read it back even when it has no rows.
SUMMARY_SCHEMA = "Station string, " + ", ".join(
    f"{c} double" for c in ["Tmax", "Tpres", "Tmin", "HN24SWE", "HN24", "Rain24", "HS", "HSdelta", "WS", "WD", "STD"]
)


def _version_name() -> str:
    return "version=" + datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def write_archive(spark: SparkSession, archive: DataFrame, drops: DataFrame, archive_root: str) -> str:
    """Compact archive plus drops into a new archive version under ``archive_root``; return its path.

    Earlier versions stay readable and input files are never deleted. The
    archive is parquet sorted by ``arch_line``; readers pick the version.
    """
    compacted = ob.first_arrivals(archive, drops, count_copies=False).withColumnRenamed("arrival_seq", "arch_line")
    path = f"{archive_root.rstrip('/')}/{_version_name()}"
    compacted.sortWithinPartitions("arch_line").write.mode("errorifexists").parquet(path)
    return path


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read one archive version with the declared archive schema."""
    return spark.read.schema(schemas.OBS_ARCHIVE).parquet(path)


def archive_compact(spark: SparkSession, tables_dir: str, archive_root: str | None = None) -> DataFrame:
    """Write the compacted archive as a new version and return it read back."""
    root = archive_root or scratch_path(spark, "obs-archive")
    path = write_archive(spark, _t(spark, tables_dir, "obs_archive"), _t(spark, tables_dir, "obs_drops"), root)
    return read_archive(spark, path)


def run_observation_report(
    spark: SparkSession, archive: DataFrame, drops: DataFrame, registry: DataFrame, out_root: str
) -> DataFrame:
    """The whole observation job; returns the station summary read back.

    Writes under ``out_root``: ``archive/version=...`` (compacted history),
    ``quarantine`` (rows whose time does not parse) and ``summary``. The
    analysis reads the archive version just written, so deduplication happens
    before any parsing or QC and the expensive merge is not recomputed.
    """
    root = out_root.rstrip("/")
    archive_path = write_archive(spark, archive, drops, f"{root}/archive")
    history = read_archive(spark, archive_path).withColumnRenamed("arch_line", "arrival_seq")
    parsed = ob.parse_observation_time(history)
    ob.unparsed_rows(parsed).write.mode("overwrite").parquet(f"{root}/quarantine")
    clean = ob.observation_clean(history, registry)
    ob.station_summary(clean, sort_partitions(history)).write.mode("overwrite").parquet(f"{root}/summary")
    return spark.read.schema(SUMMARY_SCHEMA).parquet(f"{root}/summary")


def observation_report(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Run the observation job on the stored tables and return the station summary."""
    root = out_root or scratch_path(spark, "obs-report")
    return run_observation_report(
        spark, _t(spark, tables_dir, "obs_archive"), _t(spark, tables_dir, "obs_drops"),
        _t(spark, tables_dir, "obs_registry"), root,
    )


def obs_outages(spark: SparkSession, tables_dir: str, minutes: int = 120) -> DataFrame:
    """Every period of more than ``minutes`` in which a station reported nothing, open ones included."""
    return station_history.outages(_unnumbered_clean(spark, tables_dir), minutes)


def station_daily_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's weather by day over the whole record."""
    return station_history.daily_history(_unnumbered_clean(spark, tables_dir))
