"""The writing jobs: outputs land where asked, reruns replace only what they write."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.oracle import normalise
from wxspark.plans import forecast, observations
from wxspark.sources.tables import read_table


def rows(df):
    return normalise([tuple(r) for r in df.collect()])


def test_forecast_job_rerun_replaces_its_runs_only(spark, small_tables, tmp_path):
    out = str(tmp_path / "forecast")
    first = forecast.run_forecast_job(spark, small_tables, "depth", out)
    expected = forecast.forecast_table_depth(spark, small_tables)
    assert rows(first) == rows(expected)
    # a partition of another run written earlier must survive a rerun
    other = expected.limit(1).withColumn("run_id", F.lit(999_999).cast("long"))
    other.write.mode("append").partitionBy("run_id").parquet(out)
    again = forecast.run_forecast_job(spark, small_tables, "depth", out)
    assert again.filter("run_id = 999999").count() == 1
    assert rows(again.filter("run_id <> 999999")) == rows(expected)


def test_observation_job_writes_archive_quarantine_and_summary(spark, small_tables, tmp_path):
    out = str(tmp_path / "obs")
    archive = read_table(spark, small_tables, "obs_archive")
    drops = read_table(spark, small_tables, "obs_drops")
    registry = read_table(spark, small_tables, "obs_registry")
    summary = observations.run_observation_report(spark, archive, drops, registry, out)
    assert rows(summary) == rows(observations.station_summary(spark, small_tables))
    versions = os.listdir(os.path.join(out, "archive"))
    assert len([v for v in versions if v.startswith("version=")]) == 1
    quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
    assert quarantine.count() == observations.obs_unparsed_rows(spark, small_tables).count()
    assert os.path.exists(os.path.join(small_tables, "obs_drops.parquet"))
