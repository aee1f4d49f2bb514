"""Versions of the observation archive on small made-up rows."""

from __future__ import annotations

import pytest

from wxspark.operators import ordering
from wxspark.schemas import OBS_ARCHIVE, OBS_DROPS, OBS_NAMES
from wxspark.session import scratch_path
from wxspark.sinks import archive_store


def observation(station, time, note):
    return {"station_number": station, "date_text": "1/5/2026", "time_text": time, "road_status": note}


def archived(spark, rows):
    return spark.createDataFrame([{"arch_line": line} | observation(*row) for line, *row in rows], OBS_ARCHIVE)


def dropped(spark, rows):
    return spark.createDataFrame([{"drop_file": name, "line_no": line} | observation(*row) for name, line, *row in rows], OBS_DROPS)


def lines(spark, root, version=None):
    found = archive_store.read_archive_version(spark, root, version)
    assert found.columns == ["arch_line", *OBS_NAMES]
    return sorted((r.arch_line, r.station_number, r.time_text, r.road_status) for r in found.collect())


@pytest.fixture
def root(spark):
    return scratch_path(spark, "archive's versions")


def test_each_version_adds_new_keys_and_stays_readable(spark, root):
    archive_store.create_archive(spark, archived(spark, [(1, "a", "1:00", "old"), (2, None, "1:00", "old")]), root, buckets=3)
    first = dropped(spark, [("f2", 1, "a", "2:00", "later copy"), ("f1", 2, "a", "2:00", "new"), ("f1", 1, None, "1:00", "known"), ("f2", 2, "", "1:00", "empty isn't null")])
    assert archive_store.add_delivery(spark, first, root) == 1
    assert archive_store.add_delivery(spark, dropped(spark, [("f3", 1, "a", "2:00", "known"), ("f3", 2, "b", None, "new")]), root) == 2
    assert archive_store.add_delivery(spark, dropped(spark, []), root) == 3
    given = [(1, "a", "1:00", "old"), (2, None, "1:00", "old")]
    added = [(3, "a", "2:00", "new"), (4, "", "1:00", "empty isn't null")]
    by_line = lambda rows: sorted(rows, key=lambda row: row[0])
    assert by_line(lines(spark, root, 0)) == given
    assert by_line(lines(spark, root, 1)) == given + added
    assert by_line(lines(spark, root, 2)) == by_line(lines(spark, root)) == given + added + [(5, "b", None, "new")]
    with pytest.raises(ValueError):
        archive_store.read_archive_version(spark, root, 4)


def test_version_0_is_kept_as_given_and_later_ones_hold_each_key_once(spark, root):
    given = [(3, "a", "1:00", "first"), (5, "a", "1:00", "copy"), (9, "b", "1:00", "other")]
    archive_store.create_archive(spark, archived(spark, given), root, buckets=2)
    archive_store.add_delivery(spark, dropped(spark, [("f", 1, "c", "1:00", "new")]), root)
    assert lines(spark, root, 0) == given
    assert lines(spark, root, 1) == [(1, "a", "1:00", "first"), (2, "b", "1:00", "other"), (3, "c", "1:00", "new")]


def test_an_empty_archive_starts_with_its_first_delivery(spark, root):
    archive_store.create_archive(spark, archived(spark, []), root, buckets=2)
    archive_store.add_delivery(spark, dropped(spark, [("f", 1, "a", "1:00", "new")]), root)
    assert (lines(spark, root, 0), lines(spark, root, 1)) == ([], [(1, "a", "1:00", "new")])


def test_a_delivery_does_not_shuffle_the_history(spark, root):
    archive_store.create_archive(spark, archived(spark, [(1, "a", "1:00", "old")]), root, buckets=4)
    history = archive_store._rows(spark, root, 4)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for a large history
    try:
        plan = archive_store.new_rows(dropped(spark, [("f", 1, "a", "2:00", "new")]), history, 4)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Exchange") == 1 and "Bucketed: true" in plan


def test_a_larger_archive_has_more_buckets(spark, root, monkeypatch):
    monkeypatch.setattr(ordering, "TARGET_SORT_BYTES", 2000)  # so that a hundred rows count as many
    archive_store.create_archive(spark, archived(spark, [(i, "a", f"{i}:00", "old") for i in range(1, 101)]), root)
    assert archive_store._lists(spark, root).first().buckets > int(spark.conf.get("spark.sql.shuffle.partitions"))
