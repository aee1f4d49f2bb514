"""Point-forecast operators: settle responses, reduce samples per day, build the 16-day table.

Plan shape. The response log is hash-partitioned once by series
``(run_id, station, layer)``. Every later reduction groups by a superset of
those keys (request, series-day, series-day-label, series), so Spark reuses
that single exchange for the whole reduction: one shuffle of narrow columns
(the answer text is parsed before it). The table skeleton (runs x stations x
catalogue layers) is tiny next to the samples and is the only side that moves
for the final join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from wxspark.catalog import HORIZON_DAYS, PROFILES, Profile
from wxspark.functions.modes import label_mode, numeric_mode
from wxspark.functions.numbers import (
    COLUMNS, exact_mean, exact_sum_parts, exact_total, float_text, merge_exact_sum_parts, round_even,
)
from wxspark.functions.pixel import pixel_value
from wxspark.functions.wind import sector_index, sector_label, speed_class

SERIES = ["run_id", "station", "layer"]
REQUEST = SERIES + ["valid_time"]

#: Largest layer catalogue inlined into the plan; the catalogue is fixed and small.
MAX_CATALOGUE_LAYERS = 10_000


def _final_attempt() -> Column:
    """Ordering of a request's rows: highest attempt, then latest fetch, then highest id."""
    return F.struct("attempt", "fetched_at", "response_id")


def _is_ok(status: Column | str = "status") -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return F.coalesce(s == "ok", F.lit(False))


# ---------------------------------------------------------------------------
# Settling requests
# ---------------------------------------------------------------------------


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Each request (run, station, layer, valid time) settled to its final attempt.

    Logged copies of a row (same ``response_id``) collapse naturally: the
    final attempt is picked with ``max_by``, which map-side combines.
    """
    outcome = F.max_by(F.struct("attempt", "status", "http_status", "body", "fetched_at"), _final_attempt())
    return (
        responses.groupBy(*REQUEST)
        .agg(outcome.alias("o"))
        .select(
            *REQUEST,
            F.col("o.attempt").alias("attempts"),
            F.col("o.status").alias("status"),
            F.col("o.http_status").alias("http_status"),
            F.col("o.body").alias("body"),
            F.col("o.fetched_at").alias("fetched_at"),
            _is_ok("o.status").alias("ok"),
        )
    )


def extract_pixel_value(outcomes: DataFrame) -> DataFrame:
    """The sampled number of every successful request, with a ``parsed`` flag (0.0 when unparsed)."""
    value, parsed = pixel_value("body")
    return outcomes.filter("ok").select(*REQUEST, value.alias("value"), parsed.alias("parsed"))


def settle_samples(responses: DataFrame) -> DataFrame:
    """Final attempt of every request as ``(ok, value, parsed)``, clustered by series.

    The answer text is parsed before the exchange so only narrow columns move,
    and the exchange hashes on the series key so later per-series and
    per-series-day reductions need no further shuffle.
    """
    value, parsed = pixel_value("body")
    narrow = responses.select(
        *REQUEST, "attempt", "fetched_at", "response_id",
        _is_ok().alias("ok"), value.alias("value"), parsed.alias("parsed"),
    )
    return (
        narrow.repartition(*SERIES)
        .groupBy(*REQUEST)
        .agg(F.max_by(F.struct("ok", "value", "parsed"), _final_attempt()).alias("o"))
        .select(*REQUEST, "o.ok", "o.value", "o.parsed")
    )


def drop_failed_series(settled: DataFrame) -> DataFrame:
    """Samples of series whose requests all succeeded; one failed request drops its whole series."""
    series_ok = F.bool_and("ok").over(Window.partitionBy(*SERIES))
    return (
        settled.withColumn("_series_ok", series_ok)
        .filter("_series_ok")
        .select(*REQUEST, "value", "parsed")
    )


def forecast_run_coverage(responses: DataFrame) -> DataFrame:
    """Per series: requests, attempt rows, failed and unparsed requests, dropped flag, last fetch."""
    _, parsed = pixel_value("body")
    narrow = responses.select(
        *REQUEST, "attempt", "fetched_at", "response_id", _is_ok().alias("ok"), parsed.alias("parsed")
    )
    per_request = (
        narrow.repartition(*SERIES)
        .groupBy(*REQUEST)
        .agg(
            F.max_by(F.struct("ok", "parsed"), _final_attempt()).alias("o"),
            F.size(F.collect_set("response_id")).alias("attempt_rows"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    return (
        per_request.groupBy(*SERIES)
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("attempt_rows").cast("long").alias("attempts"),
            F.count_if(~F.col("o.ok")).alias("failed"),
            F.count_if(F.col("o.ok") & ~F.col("o.parsed")).alias("unparsed"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
        .select(*SERIES, "requests", "attempts", "failed", "unparsed",
                (F.col("failed") > 0).alias("dropped"), "last_fetched_at")
    )


# ---------------------------------------------------------------------------
# Per-sample labels and per-day reductions
# ---------------------------------------------------------------------------


def layer_rule_dispatch(samples: DataFrame, layers: DataFrame) -> DataFrame:
    """Attach ``layer_id`` and ``rule`` from the catalogue; samples of unknown layers are dropped.

    The catalogue is a fixed, small table, so it is broadcast.
    """
    return samples.join(F.broadcast(layers.select("layer", "layer_id", "rule")), "layer", "inner")


def _with_rule(samples: DataFrame, layers: DataFrame, *rules: str) -> DataFrame:
    return layer_rule_dispatch(samples, layers).filter(F.col("rule").isin(*rules))


def wind_sector(samples: DataFrame, layers: DataFrame, stations: DataFrame) -> DataFrame:
    """Label each wind-direction sample with the station's inflow (index 0) or outflow (1) name."""
    directions = _with_rule(samples, layers, "sector_mode")
    labels = stations.select(F.col("name").alias("station"), "wind_in", "wind_out")
    return (
        directions.join(labels, "station", "left")
        .select(*REQUEST, "value", sector_label(sector_index("value"), F.col("wind_in"), F.col("wind_out")).alias("sector"))
    )


def wind_speed_class(samples: DataFrame, layers: DataFrame) -> DataFrame:
    """Class each wind-speed sample: C, L, M, S or X; NaN has no class."""
    speeds = _with_rule(samples, layers, "speed_mode")
    return speeds.select(*REQUEST, "value", speed_class("value").alias("class"))


def _utc_day() -> Column:
    return F.to_date("valid_time").alias("date")


def daily_stats(samples: DataFrame, layers: DataFrame, rule: str) -> DataFrame:
    """Per run, station, layer and UTC day: n, min, max and sum of the samples of ``rule`` layers."""
    return (
        _with_rule(samples, layers, rule)
        .groupBy(*SERIES, _utc_day())
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("value").alias("vmin"),
            F.max("value").alias("vmax"),
            *exact_sum_parts("value"),
        )
    )


def daily_min_max(samples: DataFrame, layers: DataFrame) -> DataFrame:
    d = daily_stats(samples, layers, "min_max")
    return d.select(*SERIES, "date", round_even("vmin").alias("min_value"), round_even("vmax").alias("max_value"))


def daily_mean(samples: DataFrame, layers: DataFrame) -> DataFrame:
    d = daily_stats(samples, layers, "mean")
    return d.select(*SERIES, "date", exact_mean(COLUMNS, F.col("n")).alias("mean_value"))


def daily_total(samples: DataFrame, layers: DataFrame) -> DataFrame:
    d = daily_stats(samples, layers, "total")
    return d.select(*SERIES, "date", exact_total(COLUMNS).alias("total_value"))


def daily_snow_depth(samples: DataFrame, layers: DataFrame) -> DataFrame:
    d = daily_stats(samples, layers, "snow")
    return d.select(
        *SERIES, "date",
        exact_total(COLUMNS, 50.0).alias("depth_5"),
        exact_total(COLUMNS, 100.0).alias("depth_10"),
    )


def _label_mode_per_day(labelled: DataFrame, label: str) -> DataFrame:
    counts = labelled.groupBy(*SERIES, _utc_day(), F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.groupBy(*SERIES, "date")
        .agg(label_mode(F.collect_list(F.struct("label", "n"))).alias("m"))
        .select(*SERIES, "date", "m.mode", "m.mode_count")
    )


def daily_wind_sector_mode(samples: DataFrame, layers: DataFrame, stations: DataFrame) -> DataFrame:
    """Most frequent sector label per series and day, every tie kept ('/'-joined, sorted)."""
    return _label_mode_per_day(wind_sector(samples, layers, stations), "sector")


def daily_wind_class_mode(samples: DataFrame, layers: DataFrame) -> DataFrame:
    """Most frequent speed class per series and day, every tie kept."""
    classed = wind_speed_class(samples, layers).filter(F.col("class").isNotNull())
    return _label_mode_per_day(classed, "class")


def daily_raw_mode(samples: DataFrame, layers: DataFrame) -> DataFrame:
    """Most frequent raw direction or speed value per series and day, ties ascending."""
    winds = _with_rule(samples, layers, "sector_mode", "speed_mode")
    counts = winds.groupBy(*SERIES, _utc_day(), F.col("value").alias("num")).agg(F.count(F.lit(1)).alias("n"))
    return (
        counts.groupBy(*SERIES, "date")
        .agg(numeric_mode(F.collect_list(F.struct("num", "n"))).alias("m"))
        .select(*SERIES, "date", "m.mode", "m.mode_count")
    )


def _shifted() -> Column:
    return F.col("valid_time") - F.expr("INTERVAL 24 HOURS")


def _at_time_of_day(ts: Column, minutes: int) -> Column:
    return (F.date_trunc("minute", ts) == ts) & (F.hour(ts) * 60 + F.minute(ts) == minutes)


def daily_snapshot(samples: DataFrame, layers: DataFrame, at: str = "00:00") -> DataFrame:
    """Once-a-day values of 24-hour layers: shift back a day, keep the sample at ``at``, round."""
    hours, minutes = at.split(":")
    at_minutes = int(hours) * 60 + int(minutes)
    snaps = _with_rule(samples, layers, "snapshot")
    return snaps.filter(_at_time_of_day(_shifted(), at_minutes)).select(
        *SERIES, F.to_date(_shifted()).alias("date"), round_even("value").alias("value")
    )


# ---------------------------------------------------------------------------
# The 16-day table
# ---------------------------------------------------------------------------


def forecast_spine(capabilities: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """The horizon dates of each run: ``days`` consecutive dates from the run date (UTC)."""
    return capabilities.select(
        "run_id", F.posexplode(F.sequence(F.to_date("fetched_at"), F.date_add(F.to_date("fetched_at"), days - 1)))
    ).select("run_id", F.col("pos").cast("int").alias("k"), F.col("col").alias("date"))


def series_days(settled: DataFrame, layers: DataFrame, profile: Profile) -> DataFrame:
    """One row per series with ``failed`` requests and a map day -> reduced state.

    Three aggregations in a row (series-day-label, series-day, series) all
    group by supersets of the series key, so they run in the partitions
    :func:`settle_samples` produced. Mode layers keep a small per-day array of
    label counts; numeric layers keep count, min, max, sum and the snapshot.
    """
    s = settled.join(F.broadcast(layers.select("layer", "rule")), "layer", "inner")
    rule, ok, value = F.col("rule"), F.col("ok"), F.col("value")
    is_snap = rule == "snapshot"
    day = F.when(is_snap, F.to_date(_shifted())).otherwise(F.to_date("valid_time"))
    snap_hit = is_snap & _at_time_of_day(_shifted(), profile.snapshot_minutes)
    windy = rule.isin("sector_mode", "speed_mode")
    if profile.wind == "classified":
        mode_label = (
            F.when(rule == "sector_mode", sector_index(value).cast("string"))
            .when(rule == "speed_mode", speed_class(value))
        )
        mode_num = F.lit(None).cast("double")
    else:
        mode_label = F.lit(None).cast("string")
        mode_num = F.when(windy, value)

    per_label = s.groupBy(
        *SERIES, day.alias("day"), mode_label.alias("label"), mode_num.alias("num")
    ).agg(
        F.count_if(~ok).alias("failed"),
        F.count_if(ok).alias("n"),
        F.min(F.when(ok, value)).alias("vmin"),
        F.max(F.when(ok, value)).alias("vmax"),
        *exact_sum_parts(F.when(ok, value)),
        F.max(F.when(ok & snap_hit, value)).alias("snap"),
    )
    has_mode = F.col("label").isNotNull() | F.col("num").isNotNull()
    per_day = per_label.groupBy(*SERIES, "day").agg(
        F.sum("failed").alias("failed"),
        F.sum("n").alias("n"),
        F.min("vmin").alias("vmin"),
        F.max("vmax").alias("vmax"),
        *merge_exact_sum_parts(),
        F.max("snap").alias("snap"),
        F.collect_list(F.when(has_mode & (F.col("n") > 0), F.struct("label", "num", "n"))).alias("modes"),
    )
    return per_day.groupBy(*SERIES).agg(
        F.sum("failed").alias("failed"),
        F.map_from_entries(
            F.collect_list(F.struct("day", F.struct("n", "vmin", "vmax", "dsum", "fsum", "inexact", "snap", "modes")))
        ).alias("days"),
    )


def _catalogue(layers: DataFrame) -> list:
    """The layer catalogue as rows; it is fixed and small, and drives plan shape."""
    rows = layers.select("layer_id", "layer", "description", "rule").orderBy("layer_id").limit(MAX_CATALOGUE_LAYERS + 1).collect()
    if len(rows) > MAX_CATALOGUE_LAYERS:
        raise ValueError(f"layer catalogue larger than {MAX_CATALOGUE_LAYERS} rows")
    return rows


def _metric_cell(kind: str, d: Column) -> tuple[Column, Column]:
    """(value_num, value_text) of one metric kind from a day's reduced state ``d``."""
    none_num, none_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    if kind == "min":
        return round_even(d["vmin"]), none_text
    if kind == "max":
        return round_even(d["vmax"]), none_text
    if kind == "mean":
        return exact_mean(d, d["n"]), none_text
    if kind == "total":
        return exact_total(d), none_text
    if kind == "depth_5":
        return exact_total(d, 50.0), none_text
    if kind == "depth_10":
        return exact_total(d, 100.0), none_text
    if kind == "snapshot":
        return round_even(d["snap"]), none_text
    if kind == "sector":
        entries = F.transform(
            d["modes"],
            lambda e: F.struct(
                sector_label(e["label"].cast("int"), F.col("wind_in"), F.col("wind_out")).alias("label"),
                e["n"].alias("n"),
            ),
        )
        return none_num, label_mode(entries)["mode"]
    if kind == "speed":
        entries = F.transform(d["modes"], lambda e: F.struct(e["label"].alias("label"), e["n"].alias("n")))
        return none_num, label_mode(entries)["mode"]
    if kind == "raw":
        entries = F.transform(d["modes"], lambda e: F.struct(e["num"].alias("num"), e["n"].alias("n")))
        return none_num, numeric_mode(entries)["mode"]
    raise ValueError(f"unknown metric kind {kind!r}")


def _day_cell(kind: str):
    """A one-argument lambda for ``transform``: day offset -> (date, value_num, value_text)."""

    def cell(k: Column) -> Column:
        date = F.date_add(F.col("run_date"), k)
        d = F.try_element_at(F.col("days"), date)
        num, text = _metric_cell(kind, d)
        return F.struct(date.alias("date"), num.alias("value_num"), text.alias("value_text"))

    return cell


def forecast_cells(
    responses: DataFrame,
    layers: DataFrame,
    capabilities: DataFrame,
    stations: DataFrame,
    profile: Profile | str = "depth",
    days: int = HORIZON_DAYS,
) -> DataFrame:
    """One row per run, station with a response in the run, and metric; ``cells`` holds the days.

    ``cells`` is an array of ``days`` structs ``(date, value_num, value_text)``
    from the run date on. Failed series and days without samples are null.
    """
    if isinstance(profile, str):
        profile = PROFILES[profile]
    catalogue = _catalogue(layers)
    if not catalogue:
        raise ValueError("the layer catalogue is empty")
    settled = settle_samples(responses)
    per_series = series_days(settled, layers, profile)

    pairs = responses.select("run_id", "station").distinct()
    runs = capabilities.select("run_id", F.to_date("fetched_at").alias("run_date"))
    layer_rows = F.array(*[
        F.struct(
            F.lit(r["layer_id"]).cast("int").alias("layer_id"),
            F.lit(r["layer"]).alias("layer"),
            F.lit(r["description"]).alias("description"),
            F.lit(r["rule"]).alias("rule"),
        )
        for r in catalogue
    ])
    skeleton = (
        pairs.join(runs, "run_id", "inner")
        .select("run_id", "station", "run_date", F.explode(layer_rows).alias("l"))
        .select("run_id", "station", "run_date", "l.*")
    )
    wind_names = stations.select(F.col("name").alias("station"), "wind_in", "wind_out")
    joined = (
        skeleton.join(per_series, SERIES, "left")
        .join(wind_names, "station", "left")
        .withColumn("days", F.when(F.coalesce(F.col("failed"), F.lit(0)) == 0, F.col("days")))
    )

    def metric_entries(rule_name: str) -> Column:
        specs = profile.metrics(rule_name)
        entries = []
        for pos, spec in enumerate(specs):
            suffix = spec.id_suffix if profile.labels == "id" else spec.description_suffix
            base = F.col("layer") if profile.labels == "id" else F.col("description")
            cell = _day_cell(spec.kind)
            entries.append(F.struct(
                F.lit(pos).alias("position"),
                F.concat(base, F.lit(suffix)).alias("metric"),
                F.transform(F.sequence(F.lit(0), F.lit(days - 1)), cell).alias("cells"),
            ))
        return F.array(*entries)

    rules = sorted({r["rule"] for r in catalogue if profile.metrics(r["rule"])})
    chooser = None
    for rule_name in rules:
        cond, entries = F.col("rule") == rule_name, metric_entries(rule_name)
        chooser = F.when(cond, entries) if chooser is None else chooser.when(cond, entries)
    if chooser is None:
        raise ValueError("catalogue yields no metrics")
    return joined.select(
        "run_id", "station", "run_date", "layer_id", F.explode(chooser).alias("m")
    ).select("run_id", "station", "run_date", "layer_id", "m.position", "m.metric", "m.cells")


def forecast_table(cells: DataFrame) -> DataFrame:
    """The long forecast table: one row per run, station, date and metric."""
    return cells.select("run_id", "station", "metric", F.explode("cells").alias("c")).select(
        "run_id", "station", F.col("c.date").alias("date"), "metric",
        F.col("c.value_num").alias("value_num"), F.col("c.value_text").alias("value_text"),
    )


def forecast_transposed(cells: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """One row per run, station and metric; ``day_00`` .. ``day_NN`` hold each day as text.

    The cells are rendered to text in one pass over the array (one copy of the
    number-to-text expression) and then picked out by day.
    """
    texts = F.transform(
        F.col("cells"), lambda c: F.coalesce(c["value_text"], float_text(c["value_num"]))
    )
    rendered = cells.select("run_id", "station", "metric", "run_date", texts.alias("_texts"))
    return rendered.select(
        "run_id", "station", "metric", "run_date",
        *[F.get(F.col("_texts"), i).alias(f"day_{i:02d}") for i in range(days)],
    )


def metric_names(layers: DataFrame, profile: Profile | str = "depth") -> list[str]:
    """The metric names a profile yields, in catalogue and position order (fixed, small catalogue)."""
    if isinstance(profile, str):
        profile = PROFILES[profile]
    names = []
    for r in _catalogue(layers):
        base = r["layer"] if profile.labels == "id" else r["description"]
        for spec in profile.metrics(r["rule"]):
            names.append(base + (spec.id_suffix if profile.labels == "id" else spec.description_suffix))
    return names


def forecast_wide(cells: DataFrame, metrics: list[str]) -> DataFrame:
    """One row per run, station and date; one text column per metric (the layout written by date).

    A pivot on the known metric names, so Spark needs no extra pass to find
    them; numbers are written as shortest decimal text, labels unchanged.
    """
    long = cells.select("run_id", "station", "metric", F.explode("cells").alias("c")).select(
        "run_id", "station", F.col("c.date").alias("date"), "metric",
        F.coalesce(F.col("c.value_text"), float_text(F.col("c.value_num"))).alias("value"),
    )
    return long.groupBy("run_id", "station", "date").pivot("metric", metrics).agg(F.first("value"))


def forecast_newest(table: DataFrame, runs: DataFrame) -> DataFrame:
    """The newest known value of every station, date and metric over all runs, and the one before it.

    Runs rank by ``fetched_at``, then ``run_id``; rows without a value don't count, so a
    dropped series hides nothing. A date lies in the horizon of the runs of 16 days only,
    so the values gathered for a key stay few however long the history is.
    """
    key = ["station", "date", "metric"]
    known = table.where("value_num IS NOT NULL OR value_text IS NOT NULL").join(F.broadcast(runs.select("run_id", "fetched_at")), "run_id")
    entry = F.struct("fetched_at", "run_id", "value_num", "value_text")
    newest = known.groupBy(*key).agg(F.slice(F.sort_array(F.collect_list(entry), asc=False), 1, 2).alias("two"), F.count("*").alias("runs"))
    now, before = F.get("two", F.lit(0)), F.get("two", F.lit(1))
    return newest.select(
        *key, now["run_id"].alias("run_id"), now["value_num"].alias("value_num"), now["value_text"].alias("value_text"),
        before["run_id"].alias("prev_run_id"), before["value_num"].alias("prev_num"), before["value_text"].alias("prev_text"),
        (now["value_num"] - before["value_num"]).alias("num_change"), "runs",
    )


def horizon_align(
    responses: DataFrame, layers: DataFrame, capabilities: DataFrame, days: int = HORIZON_DAYS
) -> DataFrame:
    """Daily low and high of min/max layers aligned to each run's horizon; missing days are null."""
    cells = forecast_cells(
        responses, layers.filter(F.col("rule") == "min_max"), capabilities,
        _no_stations(responses), "depth", days,
    )
    lows = cells.filter(F.col("position") == 0).select("run_id", "station", "layer_id", F.col("cells").alias("lo"))
    highs = cells.filter(F.col("position") == 1).select("run_id", "station", "layer_id", F.col("cells").alias("hi"))
    names = F.broadcast(layers.select("layer_id", "layer"))
    return (
        lows.join(highs, ["run_id", "station", "layer_id"])
        .join(names, "layer_id")
        .select("run_id", "station", "layer", F.explode(F.arrays_zip("lo", "hi")).alias("z"))
        .select(
            "run_id", "station", "layer",
            F.col("z.lo.date").alias("date"),
            F.col("z.lo.value_num").alias("low"),
            F.col("z.hi.value_num").alias("high"),
        )
    )


def _no_stations(like: DataFrame) -> DataFrame:
    """An empty station table, for tables that use no wind labels."""
    spark = like.sparkSession
    return spark.createDataFrame([], "name string, wind_in string, wind_out string")


def metric_labels(layers: DataFrame, profile: Profile | str = "depth") -> DataFrame:
    """The metric names every catalogue layer yields, in the id and the description style."""
    if isinstance(profile, str):
        profile = PROFILES[profile]
    by_rule = None
    for rule_name in ("min_max", "mean", "total", "snow", "sector_mode", "speed_mode", "snapshot"):
        specs = profile.metrics(rule_name)
        arr = F.array(*[
            F.struct(
                F.lit(pos).alias("position"),
                F.lit(s.id_suffix).alias("id_suffix"),
                F.lit(s.description_suffix).alias("description_suffix"),
            )
            for pos, s in enumerate(specs)
        ])
        by_rule = F.when(F.col("rule") == rule_name, arr) if by_rule is None else by_rule.when(F.col("rule") == rule_name, arr)
    exploded = layers.select("layer_id", "layer", "description", F.explode(by_rule).alias("s"))
    ids = exploded.select(
        "layer_id", F.lit("id").alias("style"), F.col("s.position").cast("int").alias("position"),
        F.concat("layer", "s.id_suffix").alias("metric"),
    )
    descs = exploded.select(
        "layer_id", F.lit("description").alias("style"), F.col("s.position").cast("int").alias("position"),
        F.concat("description", "s.description_suffix").alias("metric"),
    )
    return ids.unionByName(descs)
