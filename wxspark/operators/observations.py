"""Station observation operators: merge, deduplicate, parse, quality-check, label and summarise.

Plan shape. The archive and the new drops are stacked, and numbered in arrival
order (one range exchange) where the numbers are part of the result. Deduplication keeps the first row of each exact-text key;
rows are sorted once, where their key lies. Per-station
summaries use two-level aggregation, first by (name, timestamp) and then by
name, so a station that logs every minute is spread over many tasks and
pre-aggregated instead of funnelled through one window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from wxspark.catalog import QC_FLOOR_RULES, QC_NULL_RULES
from wxspark.functions.timeparse import observation_time
from wxspark.operators.ordering import sort_partitions, with_position
from wxspark.schemas import OBS_KEY, OBS_MEASURES, OBS_NAMES

#: Columns of the analysis table, in order.
CLEAN_COLUMNS = (
    ["arrival_seq", "station_number", "station_name", "date_text", "time_text", "obs_time", "hhmm"]
    + OBS_MEASURES
    + ["name", "has_temp", "has_precip", "has_wind", "has_hs"]
)
PROJECT_COLUMNS = (
    ["arrival_seq", "station_number", "station_name", "date_text", "time_text"] + OBS_MEASURES + ["obs_time", "hhmm"]
)
#: Columns that order stacked rows by arrival.
ARRIVAL = ["_src", "_line", "drop_file", "line_no"]
REGISTRY_FLAGS = ["has_temp", "has_precip", "has_wind", "has_hs"]


# ---------------------------------------------------------------------------
# Merge and deduplicate
# ---------------------------------------------------------------------------


def drop_scan(drops: DataFrame) -> DataFrame:
    """Drop rows with ``drop_seq``: their position ordered by file name (binary) then line."""
    numbered = with_position(drops.select("drop_file", "line_no", *OBS_NAMES), ["drop_file", "line_no"], "drop_seq")
    return numbered.select("drop_seq", "drop_file", "line_no", *OBS_NAMES)


def _stacked(archive: DataFrame, drops: DataFrame) -> DataFrame:
    a = archive.select(
        F.lit(0).alias("_src"), F.col("arch_line").cast("long").alias("_line"),
        F.lit("archive").alias("source"), F.lit(None).cast("string").alias("drop_file"),
        F.lit(None).cast("int").alias("line_no"), *OBS_NAMES,
    )
    d = drops.select(
        F.lit(1).alias("_src"), F.lit(None).cast("long").alias("_line"),
        F.lit("drop").alias("source"), "drop_file", "line_no", *OBS_NAMES,
    )
    return a.unionByName(d, allowMissingColumns=True)


def obs_union(archive: DataFrame, drops: DataFrame) -> DataFrame:
    """Archive and drops stacked by column name, with ``arrival_seq`` in arrival order.

    Arrival order is the archive by ``arch_line``, then the drops by file name
    and line; ``arrival_seq`` is the 1-based position in that order.
    """
    rows = _stacked(archive, drops)
    numbered = with_position(rows, ARRIVAL, "arrival_seq", sort_partitions(rows))
    return numbered.select("arrival_seq", "source", "drop_file", "line_no", *OBS_NAMES)


def obs_arrivals(archive: DataFrame, drops: DataFrame) -> DataFrame:
    """Archive and drops stacked, with an ``arrival_seq`` that sorts in arrival order but isn't a number.

    It holds the row's source, line and file, so no row is moved or written to
    find it. Enough for every result that compares arrivals without returning them.
    """
    return _stacked(archive, drops).select(F.struct(*ARRIVAL).alias("arrival_seq"), *OBS_NAMES)


def dedup_observations(union: DataFrame) -> DataFrame:
    """The first arrival of each exact-text key (station number, date text, time text); nulls are equal.

    Only the columns that the result needs are moved.
    """
    return _first(union, OBS_KEY, ["arrival_seq"], sort_partitions(union)).select("arrival_seq", *OBS_NAMES)


def _first(rows: DataFrame, key: list[str], order: list[str], parts: int) -> DataFrame:
    """The first row of each key: the one with none before it.

    Rows move by all of the key but its last part, the time. A station's day thus stays
    together, in the order in which it was read; its rows share most of their text, so they
    take less room on the way than rows dealt out one by one. The number of ``parts`` is given,
    since Spark would merge parts by that smaller size and then sort too many rows at once.

    A filter on ``row_number`` would make Spark sort each input split too, before
    the rows move, which takes memory by the size of the split.
    """
    before = F.lag(F.lit(1)).over(Window.partitionBy(*key).orderBy(*order))
    return rows.repartition(parts, *key[:-1]).withColumn("_before", before).filter("_before IS NULL").drop("_before")


def first_arrivals(archive: DataFrame, drops: DataFrame, count_copies: bool = True) -> DataFrame:
    """The first arrival of each key of archive and drops, numbered: ``dedup_observations(obs_union(archive, drops))``.

    Numbering sorts keys and places alone. The numbers then move to their key along with the
    whole rows, which move once, and lie before them there: the row right after a number is the
    first. Without ``count_copies``, later copies take no number.
    """
    key = ["day", "time"]  # structs, in which nulls are equal
    others = [c for c in OBS_NAMES if c not in OBS_KEY]
    rows = _stacked(archive, drops).select(F.struct(*OBS_KEY[:-1]).alias("day"), F.struct(OBS_KEY[-1]).alias("time"), *ARRIVAL, *others)
    parts = sort_partitions(rows)
    arrivals = rows.select(*key, *ARRIVAL)
    numbered = with_position(arrivals if count_copies else _first(arrivals, key, ARRIVAL, parts), ARRIVAL, "number", parts)
    numbers = numbered.select(*key, F.lit(-1).alias("_src"), "number")
    together = rows.unionByName(numbers, allowMissingColumns=True).repartition(parts, "day")
    before = F.lag("number").over(Window.partitionBy(*key).orderBy(*ARRIVAL, F.desc("number")))
    first = together.withColumn("arrival_seq", before).filter("_src >= 0 AND arrival_seq IS NOT NULL")
    return first.select("arrival_seq", "day.*", "time.*", *others).select("arrival_seq", *OBS_NAMES)


def duplicate_conflicts(union: DataFrame) -> DataFrame:
    """Keys whose copies disagree: ``copies`` rows, ``variants`` distinct tuples of the other 25 columns."""
    others = [c for c in OBS_NAMES if c not in OBS_KEY]
    per_variant = union.groupBy(*OBS_KEY, *others).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_variant.groupBy(*OBS_KEY)
        .agg(F.sum("n").cast("long").alias("copies"), F.count(F.lit(1)).alias("variants"))
        .filter(F.col("variants") >= 2)
    )


# ---------------------------------------------------------------------------
# Parse, project, QC, label
# ---------------------------------------------------------------------------


def parse_observation_time(dedup: DataFrame) -> DataFrame:
    """``obs_time`` from month-first date text and hour:minute text (null when invalid), and ``hhmm``."""
    ts = observation_time("date_text", "time_text")
    return dedup.withColumn("obs_time", ts).withColumn("hhmm", F.date_format("obs_time", "HHmm"))


def _nan_to_null(c: str) -> Column:
    return F.nanvl(F.col(c), F.lit(None).cast("double")).alias(c)


def observation_project(parsed: DataFrame) -> DataFrame:
    """Rows with a parsed time, narrowed to identity, the eleven measures (NaN as null), time and HHmm."""
    kept = parsed.filter(F.col("obs_time").isNotNull())
    return kept.select(
        "arrival_seq", "station_number", "station_name", "date_text", "time_text",
        *[_nan_to_null(c) for c in OBS_MEASURES], "obs_time", "hhmm",
    )


def unparsed_rows(parsed: DataFrame) -> DataFrame:
    """Quarantine: rows whose date and time do not form a valid timestamp."""
    return parsed.filter(F.col("obs_time").isNull()).select("arrival_seq", "station_number", "date_text", "time_text")


def _null_rule(c: str, low: float | None, high: float | None) -> Column:
    bad = F.lit(False)
    if low is not None:
        bad = bad | (F.col(c) < low)
    if high is not None:
        bad = bad | (F.col(c) > high)
    return F.when(bad, F.lit(None).cast("double")).otherwise(F.col(c))


def qc_null_out_of_range(obs: DataFrame) -> DataFrame:
    """Null cells outside their plausible range, keeping every row (see ``catalog.QC_NULL_RULES``)."""
    return obs.withColumns({c: _null_rule(c, lo, hi) for c, (lo, hi) in QC_NULL_RULES.items()})


def qc_floor_precip(obs: DataFrame) -> DataFrame:
    """Set negative hourly precipitation to zero; missing stays missing."""
    return obs.withColumns({
        c: F.when(F.col(c) < floor, F.lit(floor)).otherwise(F.col(c)) for c, floor in QC_FLOOR_RULES.items()
    })


def station_enrich(obs: DataFrame, registry: DataFrame) -> DataFrame:
    """Add the registry name and sensor flags by exact station number; unknown stations keep nulls."""
    reg = registry.select("station_number", "name", *REGISTRY_FLAGS)
    return obs.join(reg, "station_number", "left")


def observation_clean(dedup: DataFrame, registry: DataFrame) -> DataFrame:
    """The analysis table: parsed times only, NaN as null, QC applied, labelled from the registry."""
    projected = observation_project(parse_observation_time(dedup))
    cleaned = qc_floor_precip(qc_null_out_of_range(projected))
    return station_enrich(cleaned, registry).select(*CLEAN_COLUMNS)


def qc_counts(projected: DataFrame) -> DataFrame:
    """Per station number and measure: how many cells the QC rules changed (nulled or floored)."""
    changes = []
    for c, (lo, hi) in QC_NULL_RULES.items():
        hit = F.lit(False)
        if lo is not None:
            hit = hit | (F.col(c) < lo)
        if hi is not None:
            hit = hit | (F.col(c) > hi)
        changes.append((c, hit))
    for c, floor in QC_FLOOR_RULES.items():
        changes.append((c, F.col(c) < floor))
    per_station = projected.groupBy("station_number").agg(
        *[F.count_if(F.coalesce(hit, F.lit(False))).alias(c) for c, hit in changes]
    )
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).alias("changed")) for c, _ in changes
    ]))
    return (
        per_station.select("station_number", stacked.alias("s"))
        .select("station_number", "s.column", "s.changed")
        .filter(F.col("changed") > 0)
    )


def sensor_filter(clean: DataFrame, flag: str = "has_wind") -> DataFrame:
    """Rows of stations whose registry ``flag`` is true."""
    return clean.filter(F.coalesce(F.col(flag), F.lit(False)))


def wind_polar_points(clean: DataFrame) -> DataFrame:
    """Direction in radians and speed of every reading of wind stations."""
    winds = sensor_filter(clean, "has_wind").filter(F.col("wind_dir").isNotNull() & F.col("wind_speed").isNotNull())
    return winds.select("arrival_seq", "name", "obs_time", F.radians("wind_dir").alias("theta"), F.col("wind_speed").alias("r"))


# ---------------------------------------------------------------------------
# Per-station summaries
# ---------------------------------------------------------------------------


def _named(clean: DataFrame) -> DataFrame:
    return clean.filter(F.col("name").isNotNull())


def distinct_stations(clean: DataFrame) -> DataFrame:
    """Named stations with their first arrival and row count."""
    return _named(clean).groupBy("name").agg(
        F.min("arrival_seq").alias("first_arrival"), F.count(F.lit(1)).alias("rows")
    )


def first_in_arrival_order(clean: DataFrame) -> DataFrame:
    """Each named station's first row in arrival order, values as they are."""
    first = F.min_by(F.struct(*CLEAN_COLUMNS), F.col("arrival_seq"))
    return _named(clean).groupBy("name").agg(first.alias("r")).select("r.*")


def latest_observations(clean: DataFrame, times: DataFrame | None = None) -> DataFrame:
    """Each named station's rows at its greatest timestamp, ties kept.

    The latest time per name is a map-side partial aggregate (one row per
    name); joining it back keeps the rows at that time. These times are
    broadcast, so no observation moves to meet them; no group of rows is ever
    collected into one value. ``times`` may be
    the same table without arrival numbers, which costs less to read for the times.
    """
    named = _named(clean)
    latest = _named(clean if times is None else times).groupBy("name").agg(F.max("obs_time").alias("_latest"))
    return (
        named.join(F.broadcast(latest), "name")
        .filter(F.col("obs_time") == F.col("_latest"))
        .select(*CLEAN_COLUMNS)
    )


def station_state(clean: DataFrame, parts: int | None = None) -> DataFrame:
    """Per named station: the reduced state of its latest rows and its first row in arrival order.

    ``latest`` holds Tmax, Tmin, the first latest row's temp_now and snowpack,
    and the null-aware sum of hourly precipitation; ``first`` holds the
    snowpack of the station's first row in arrival order.

    A station seldom has two rows of one time, so adding rows up before they move saves
    nothing, yet sorts each input split. For rows read from large files give ``parts``:
    the rows then move first, and each task sorts one of so many parts.
    """
    named = _named(clean)
    if parts:
        named = named.repartition(parts, "name", "obs_time")
    per_time = named.groupBy("name", "obs_time").agg(
        F.max("temp_max").alias("tmax"),
        F.min("temp_min").alias("tmin"),
        F.min_by(F.struct("temp_now", "snowpack"), F.col("arrival_seq")).alias("first_latest"),
        F.sum("precip_hourly").alias("hn24_swe"),
        F.min_by(F.struct("arrival_seq", "snowpack"), F.col("arrival_seq")).alias("first_row"),
    )
    return per_time.groupBy("name").agg(
        F.max_by(F.struct("tmax", "tmin", "first_latest", "hn24_swe"), F.col("obs_time")).alias("latest"),
        F.min("first_row").alias("first"),
    )


def snowpack_delta(clean: DataFrame) -> DataFrame:
    """Latest snowpack (first latest row in arrival order) minus the first row's snowpack."""
    s = station_state(clean)
    return s.select(
        "name",
        F.col("latest.first_latest.snowpack").alias("hs_latest"),
        F.col("first.snowpack").alias("hs_first"),
        (F.col("latest.first_latest.snowpack") - F.col("first.snowpack")).alias("hs_delta"),
    )


def null_aware_sum(clean: DataFrame) -> DataFrame:
    """Hourly precipitation summed over each station's latest rows; null only when all are null."""
    return station_state(clean).select("name", F.col("latest.hn24_swe").alias("hn24_swe"))


def station_summary(clean: DataFrame, parts: int | None = None) -> DataFrame:
    """The daily weather summary of each named station; five columns stay empty by design.

    ``parts`` is that of :func:`station_state`.
    """
    s = station_state(clean, parts)
    empty = F.lit(None).cast("double")
    hs = F.col("latest.first_latest.snowpack")
    return s.select(
        F.col("name").alias("Station"),
        F.col("latest.tmax").alias("Tmax"),
        F.col("latest.first_latest.temp_now").alias("Tpres"),
        F.col("latest.tmin").alias("Tmin"),
        F.col("latest.hn24_swe").alias("HN24SWE"),
        empty.alias("HN24"),
        empty.alias("Rain24"),
        hs.alias("HS"),
        (hs - F.col("first.snowpack")).alias("HSdelta"),
        empty.alias("WS"),
        empty.alias("WD"),
        empty.alias("STD"),
    )


def approx_station_hours(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct reporting hours per station number (HyperLogLog++, relative sd ``rsd``)."""
    return clean.groupBy("station_number").agg(
        F.approx_count_distinct(F.date_trunc("hour", "obs_time"), rsd).alias("hours")
    )


def temperature_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of present temperature per named station, exact count."""
    temps = _named(clean).filter(F.col("temp_now").isNotNull())
    return temps.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("temp_now", [0.5, 0.9], accuracy).alias("q"),
    ).select("name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def archive_rows(dedup: DataFrame) -> DataFrame:
    """The compacted archive: first copies in arrival order, numbered ``arch_line`` 1, 2, ..."""
    numbered = with_position(dedup, ["arrival_seq"], "arch_line")
    return numbered.select("arch_line", *OBS_NAMES)
