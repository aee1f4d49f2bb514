"""How work is dealt out: few tasks for many small files, many tasks for large products, narrow rows for numbering."""

from __future__ import annotations

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wxspark import schemas
from wxspark.operators import observations as ob
from wxspark.operators.ordering import with_position
from wxspark.plans import observations


@pytest.fixture
def inbox(tmp_path):
    """Made-up export files of one row each."""
    folder = tmp_path / "inbox"
    folder.mkdir()
    for i in range(300):
        (folder / f"f{i:03d}.csv").write_text(f"station_number,date_text,time_text\n{i},1/1/2026,1:00\n")
    return str(folder)


@pytest.fixture
def request_parts(spark):
    axes = spark.createDataFrame(
        [(run, "L1", k, datetime(2026, 1, 1 + k)) for run in (1, 2) for k in range(20)],
        "run_id long, layer string, k int, valid_time timestamp_ntz",
    ).coalesce(1)
    return axes, spark.createDataFrame([("L1",)], "layer string"), spark.createDataFrame([("a",), ("b",), ("c",)], "name string")


@pytest.mark.parametrize("name", [
    "dedup_observations",
    "archive_compact",
    "latest_observations",
    "distinct_stations",
    "observation_report",
    "station_enrich",
    "observation_clean",
    "qc_null_out_of_range",
    "qc_floor_precip",
    "observation_project",
    "first_in_arrival_order",
    "drop_unparsed_time",
    "parse_observation_time",
    "sensor_filter",
    "wind_polar_points",
    "obs_unparsed_rows",
])
def test_numbering_moves_no_measures(spark, small_tables, monkeypatch, name):
    moved, number = [], ob.with_position
    monkeypatch.setattr(ob, "with_position", lambda df, *a, **k: moved.extend(df.columns) or number(df, *a, **k))
    getattr(observations, name)(spark, small_tables)
    assert moved and not set(moved) & set(schemas.OBS_MEASURES)


def test_counting_quality_rules_reads_only_their_columns(spark, small_tables):
    plan = observations.obs_qc_counts(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    assert "precip_hourly" in plan and "road_status" not in plan


def test_first_arrivals_number_like_the_union(spark):
    def rows(places, schema):
        return spark.createDataFrame([
            tuple({**place, "station_number": key[0], "date_text": key[1], "time_text": key[2], "temp_now": t}.get(f.name) for f in schema)
            for place, key, t in places
        ], schema)

    archive = rows([({"arch_line": 5}, ("1", None, "1:00"), 1.0), ({"arch_line": 9}, ("1", None, "1:00"), 2.0)], schemas.OBS_ARCHIVE)
    drops = rows([
        ({"drop_file": "b", "line_no": 1}, ("1", None, "1:00"), 3.0), ({"drop_file": "b", "line_no": 7}, (None, None, None), 4.0),
        ({"drop_file": "a", "line_no": 2}, (None, None, None), 5.0), ({"drop_file": "c", "line_no": 1}, ("", None, None), 6.0),
    ], schemas.OBS_DROPS)
    numbers = lambda df: sorted((r.arrival_seq, r.temp_now) for r in df.collect())
    assert numbers(ob.first_arrivals(archive, drops)) == numbers(ob.dedup_observations(ob.obs_union(archive, drops))) == [(1, 1.0), (3, 5.0), (6, 6.0)]
    assert numbers(ob.first_arrivals(archive, drops, count_copies=False)) == [(1, 1.0), (2, 5.0), (3, 6.0)]


@pytest.mark.parametrize("first", [
    lambda archive, drops: ob.first_arrivals(archive, drops),
    lambda archive, drops: ob.dedup_observations(ob.obs_arrivals(archive, drops)),
], ids=["numbered", "unnumbered"])
def test_a_stations_day_moves_together(spark, first):
    rows = [{"arch_line": i, "station_number": "1", "date_text": "1/5/2026", "time_text": f"{i // 60}:{i % 60:02d}"} for i in range(300)]
    archive, drops = spark.createDataFrame(rows, schemas.OBS_ARCHIVE), spark.createDataFrame([], schemas.OBS_DROPS)
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")  # else Spark puts all of so few rows in one part anyway
    try:
        found = first(archive, drops).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(merging, before)
    assert [part["count"] for part in found] == [300]


def test_rows_are_sorted_in_parts_by_their_size_in_memory(spark, tmp_path):
    """Five million rows take over a gigabyte, though their file holds little more than their numbers."""
    spark.range(5_000_000).selectExpr("id AS arch_line").write.parquet(str(tmp_path / "archive"))
    archive = spark.read.schema(schemas.OBS_ARCHIVE).parquet(str(tmp_path / "archive"))
    drops = spark.createDataFrame([], schemas.OBS_DROPS)
    plan = ob.dedup_observations(ob.obs_arrivals(archive, drops))._jdf.queryExecution().executedPlan().toString()
    parts = re.findall(r"hashpartitioning\(station_number#\d+, date_text#\d+, (\d+)\)", plan)
    assert parts and int(parts[0]) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_numbering_broadcasts_where_parts_start(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large table, whose parts' count isn't known beforehand
    try:
        plan = with_position(spark.range(10), ["id"], "nth")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin [_part" in plan


def test_latest_times_move_no_observations(spark, small_tables):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    clean = observations.observation_clean(spark, small_tables)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large table, whose size isn't known beforehand
    try:
        plan = ob.latest_observations(clean)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin [obs_time" in plan


def test_report_moves_its_history_before_sorting_it(spark, small_tables, monkeypatch):
    """A task that reads a large file would otherwise sort all of its split."""
    states, state = [], ob.station_state
    monkeypatch.setattr(ob, "station_state", lambda *a: states.append(state(*a)) or states[-1])
    report = observations.observation_report(spark, small_tables)
    plan = states[0]._jdf.queryExecution().executedPlan().toString()
    moves = re.findall(r"hashpartitioning\(name#\d+, obs_time#\d+, \d+\)", plan)
    assert len(moves) == 1
    assert "Aggregate" not in plan[plan.index(moves[0]):]
    summary = observations.station_summary(spark, small_tables)
    assert sorted(map(str, report.collect())) == sorted(map(str, summary.collect()))
