"""Observation rules on small hand-made tables: dedup order, QC bounds, summaries."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.oracle import normalise
from wxspark import schemas
from wxspark.operators import observations as ob


def obs_rows(spark, rows):
    """Union-shaped rows from (arrival_seq, station_number, date_text, time_text, overrides)."""
    out = []
    for seq, number, date_text, time_text, values in rows:
        rec = {n: None for n in schemas.OBS_NAMES}
        rec.update(station_number=number, station_name="made-up station", date_text=date_text, time_text=time_text)
        rec.update(values)
        out.append(tuple([seq] + [rec[n] for n in schemas.OBS_NAMES]))
    schema = "arrival_seq long, " + ", ".join(f"{n} {t.simpleString()}" for n, t in schemas.OBS_COLUMNS)
    return spark.createDataFrame(out, schema)


def registry(spark, rows):
    return spark.createDataFrame(rows, schemas.OBS_REGISTRY)


def test_dedup_keeps_first_arrival_and_exact_text_keys(spark):
    union = obs_rows(spark, [
        (1, "100", "1/5/2026", "7:00", {"temp_now": -5.0}),
        (2, "100", "1/5/2026", "7:00", {"temp_now": -1.0}),
        (3, "100", "01/05/2026", "07:00", {"temp_now": -2.0}),
        (4, " 100", "1/5/2026", "7:00", {"temp_now": -3.0}),
        (5, None, None, None, {"temp_now": 1.0}),
        (6, None, None, None, {"temp_now": 2.0}),
    ])
    got = sorted((r.arrival_seq, r.temp_now) for r in ob.dedup_observations(union).collect())
    assert got == [(1, -5.0), (3, -2.0), (4, -3.0), (5, 1.0)]


def test_qc_bounds_and_precip_floor(spark):
    union = obs_rows(spark, [
        (1, "100", "1/5/2026", "1:00", {"temp_max": -30.0, "wind_max": 150.0, "wind_dir": 400.0, "precip_hourly": -0.2}),
        (2, "100", "1/5/2026", "2:00", {"temp_max": -30.1, "wind_max": 150.1, "snowpack": -1.0, "precip_hourly": None}),
        (3, "100", "1/5/2026", "3:00", {"temp_now": float("nan"), "new_snow": -0.5, "wind_max": -1.0}),
    ])
    clean = ob.observation_clean(ob.dedup_observations(union), registry(spark, [("100", "A", True, None, True, True)]))
    got = {r.arrival_seq: r for r in clean.collect()}
    assert (got[1].temp_max, got[1].wind_max, got[1].wind_dir, got[1].precip_hourly) == (-30.0, 150.0, 400.0, 0.0)
    assert (got[2].temp_max, got[2].wind_max, got[2].snowpack, got[2].precip_hourly) == (None, None, None, None)
    assert (got[3].temp_now, got[3].new_snow, got[3].wind_max) == (None, None, None)


def test_unparsed_rows_leave_analysis(spark):
    union = obs_rows(spark, [
        (1, "100", "02/30/2026", "1:00", {}), (2, "100", "1/5/2026", "24:00", {}),
        (3, "100", "1/5/2026", None, {}), (4, "100", "1/5/2026", "1:00", {}),
    ])
    parsed = ob.parse_observation_time(ob.dedup_observations(union))
    assert sorted(r.arrival_seq for r in ob.unparsed_rows(parsed).collect()) == [1, 2, 3]
    assert [r.arrival_seq for r in ob.observation_project(parsed).collect()] == [4]


def test_snowpack_delta_uses_arrival_order_not_time(spark):
    union = obs_rows(spark, [
        (1, "100", "1/5/2026", "10:00", {"snowpack": 50.0}),
        (2, "100", "1/5/2026", "8:00", {"snowpack": 40.0}),
        (3, "100", "1/5/2026", "12:00", {"snowpack": 65.0}),
    ])
    clean = ob.observation_clean(ob.dedup_observations(union), registry(spark, [("100", "A", None, None, None, True)]))
    row = ob.snowpack_delta(clean).first()
    assert (row.hs_latest, row.hs_first, row.hs_delta) == (65.0, 50.0, 15.0)


def test_summary_ties_nulls_and_unknown_stations(spark):
    union = obs_rows(spark, [
        (1, "100", "1/5/2026", "12:00", {"temp_max": 1.0, "temp_min": -4.0, "precip_hourly": None, "temp_now": None}),
        (2, "100", "01/05/2026", "12:00", {"temp_max": 3.0, "temp_min": None, "precip_hourly": 0.0, "temp_now": 2.0}),
        (3, "100", "1/5/2026", "11:00", {"temp_max": 9.0}),
        (4, "200", "1/5/2026", "12:00", {"temp_max": 5.0}),
        (5, "300", "1/5/2026", "12:00", {"precip_hourly": None}),
    ])
    reg = registry(spark, [("100", "A", True, True, True, True), ("300", "C", None, None, None, None)])
    clean = ob.observation_clean(ob.dedup_observations(union), reg)
    rows = {r.Station: r for r in ob.station_summary(clean).collect()}
    assert set(rows) == {"A", "C"}
    a = rows["A"]
    assert (a.Tmax, a.Tmin, a.Tpres, a.HN24SWE, a.HN24, a.WS) == (3.0, -4.0, None, 0.0, None, None)
    assert rows["C"].HN24SWE is None
    latest = sorted(r.arrival_seq for r in ob.latest_observations(clean).filter(F.col("name") == "A").collect())
    assert latest == [1, 2]


def test_duplicate_conflicts_count_variants(spark):
    union = obs_rows(spark, [
        (1, "100", "1/5/2026", "1:00", {"temp_now": float("nan")}),
        (2, "100", "1/5/2026", "1:00", {"temp_now": float("nan")}),
        (3, "100", "1/5/2026", "2:00", {"temp_now": 1.0}),
        (4, "100", "1/5/2026", "2:00", {"temp_now": 1.5}),
        (5, "100", "1/5/2026", "2:00", {"temp_now": None}),
    ])
    got = [(r.time_text, r.copies, r.variants) for r in ob.duplicate_conflicts(union).collect()]
    assert got == [("2:00", 3, 3)]


def test_station_hours_and_quantiles_against_brute_force(spark, small_tables):
    from wxspark.plans import observations as plans

    clean = plans.observation_clean(spark, small_tables).cache()
    exact = {
        r.station_number: r.n
        for r in clean.groupBy("station_number").agg(F.countDistinct(F.date_trunc("hour", "obs_time")).alias("n")).collect()
    }
    approx = {r.station_number: r.hours for r in plans.approx_station_hours(spark, small_tables).collect()}
    assert set(exact) == set(approx)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n

    temps = {}
    for r in clean.filter("name IS NOT NULL AND temp_now IS NOT NULL").select("name", "temp_now").collect():
        temps.setdefault(r.name, []).append(r.temp_now)
    for r in plans.obs_temperature_quantiles(spark, small_tables).collect():
        values = sorted(temps[r.name])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(i - q * n) for i in ranks + [ranks[-1] + 1]) <= 0.01 * n + 1
    clean.unpersist()


def test_results_do_not_depend_on_partitioning(spark, small_tables):
    from wxspark.plans import observations as plans

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = normalise([tuple(r) for r in plans.station_summary(spark, small_tables).collect()])
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = normalise([tuple(r) for r in plans.station_summary(spark, small_tables).collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many


def test_archive_compaction_is_idempotent(spark, small_tables, tmp_path):
    from wxspark.plans import observations as plans
    from wxspark.sources.tables import read_table

    first = plans.archive_compact(spark, small_tables, str(tmp_path / "a"))
    empty_drops = read_table(spark, small_tables, "obs_drops").limit(0)
    again_path = plans.write_archive(spark, first, empty_drops, str(tmp_path / "b"))
    again = plans.read_archive(spark, again_path)
    assert normalise([tuple(r) for r in first.collect()]) == normalise([tuple(r) for r in again.collect()])


def test_qc_is_idempotent(spark, small_tables):
    from wxspark.plans import observations as plans

    projected = plans.observation_project(spark, small_tables)
    once = ob.qc_floor_precip(ob.qc_null_out_of_range(projected))
    twice = ob.qc_floor_precip(ob.qc_null_out_of_range(once))
    assert normalise([tuple(r) for r in once.collect()]) == normalise([tuple(r) for r in twice.collect()])


def test_every_station_and_metric_has_sixteen_dates(spark, small_tables):
    from wxspark.plans import forecast

    for profile in ("depth", "described", "totals", "raw"):
        counts = forecast.forecast_table(spark, small_tables, profile).groupBy("run_id", "station", "metric").agg(
            F.countDistinct("date").alias("dates"), F.count(F.lit(1)).alias("rows")
        )
        assert counts.filter("dates <> 16 OR rows <> 16").count() == 0
        per_station = counts.groupBy("run_id", "station").count().select("count").distinct().collect()
        assert [r[0] for r in per_station] == [29 if profile in ("totals", "raw") else 30]
