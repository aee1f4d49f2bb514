"""CSV files named by station: odd names and cells, own headers, replacement and failed writes."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wxspark.sinks.named_csv import read_named_csv, write_named_csv
from wxspark.sinks.station_csv import read_sensor_csv, write_sensor_csv

SCHEMA = "name string, at int, header array<string>, cells array<string>"


def test_odd_names_and_cells_survive_and_other_files_stay(spark, tmp_path):
    folder = str(tmp_path / "out")
    names = ["Pic (Été)", "a/b", ".hidden", "_x", "50%", "", "quote\"d", "Ω:1"]
    long = "x" * 200_000
    rows = [(name, i, ["k", f"of {name}", "c,d"], [str(i), 'say "hi",\nyou', None if i else long]) for name in names for i in range(3)]
    write_named_csv(spark.createDataFrame(rows, SCHEMA), folder, ["at"])
    assert "Pic (Été).csv" in os.listdir(folder) and len(os.listdir(folder)) == len(names)
    assert {(r.name, *r.header, *r.cells) for r in read_named_csv(spark, folder).collect()} == {(n, *h, *c) for n, _, h, c in rows}

    write_named_csv(spark.createDataFrame([("a/b", 0, ["new"], ["1"])], SCHEMA), folder, ["at"])
    back = {(r.name, len(r.header)) for r in read_named_csv(spark, folder).collect()}
    assert back == {(n, 1 if n == "a/b" else 3) for n in names}


def test_a_failed_write_changes_nothing(spark, tmp_path):
    folder = str(tmp_path / "out")
    write_named_csv(spark.createDataFrame([("a", 0, ["old"], ["1"])], SCHEMA), folder, ["at"])
    bad = spark.createDataFrame([("a", 0, ["new"], ["2"]), ("b", 1, ["new"], ["2"])], SCHEMA)
    with pytest.raises(Exception, match="made-up failure"):
        write_named_csv(bad.withColumn("cells", F.when(F.col("at") == 1, F.raise_error(F.lit("made-up failure"))).otherwise(F.col("cells"))), folder, ["at"])
    assert [r.header for r in read_named_csv(spark, folder).collect()] == [["old"]]
    assert os.listdir(folder) == ["a.csv"]


def test_sensor_files_hold_each_record(spark, tmp_path):
    t = datetime(2026, 1, 2, 3, 4, 5)
    rows = [("s1", t, "temp, air", 0.1 + 0.2), ("s1", t, "Temp", -0.0), ("s1", t.replace(microsecond=250), "Temp", 1e-300), ("s2", t, 'a "b"\n', 3.0)]
    records = spark.createDataFrame([*rows, ("s1", t, None, 1.0), ("s3", t, "x", None)], "station_id string, time timestamp_ntz, sensor string, value double")
    for _ in range(2):
        write_sensor_csv(records, str(tmp_path / "out"))
    assert sorted(os.listdir(tmp_path / "out")) == ["s1.csv", "s2.csv"]
    assert {tuple(r) for r in read_sensor_csv(spark, str(tmp_path / "out")).collect()} == set(rows)
