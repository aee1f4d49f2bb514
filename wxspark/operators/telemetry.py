"""Telemetry operators: decode polled JSON into records and errors, deduplicate overlapping polls.

Each poll body is parsed once into a VARIANT inside the task, so either body
shape (a list of records, or one object of parallel columns) is handled by
built-in expressions. A poll's records are kept as an array column first,
which gives per-poll record counts without a join; exploding it gives the
records table. Deduplication across overlapping polls is a map-side
``min_by`` keyed by (station, time, sensor).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, functions as F

#: Local timestamps in bodies and request windows: ISO date-time with an optional fraction.
LOCAL_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?$"
LOCAL_TIME_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"

#: Default trailing window of the telemetry pull, in minutes.
LOOKBACK_MINUTES = 120

RECORD_KEY = ["station_id", "time", "sensor"]


def local_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with an optional fraction, cut to microseconds, as a local (zone-less) timestamp; null otherwise."""
    return F.when(
        text.rlike(LOCAL_TIME),
        F.try_to_timestamp(F.substring(text, 1, 26), F.lit(LOCAL_TIME_PATTERN)).cast("timestamp_ntz"),
    )


def _json_number(v: Column) -> Column:
    """A variant's value as a double when it is a JSON number, else null."""
    kind = F.schema_of_variant(v)
    numeric = kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)")
    return F.when(numeric, F.try_variant_get(v, "$", "double"))


def _json_string(v: Column) -> Column:
    """A variant's value when it is a JSON string, else null."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def _record(pos: Column, time: Column, sensor: Column, value: Column) -> Column:
    return F.struct(
        pos.cast("int").alias("pos"),
        local_time(_json_string(time)).alias("time"),
        _json_string(sensor).alias("sensor"),
        _json_number(value).alias("value"),
    )


def poll_records(polls: DataFrame) -> DataFrame:
    """Add ``records``: the array of decoded records of each successful poll (empty otherwise).

    A JSON array yields one record per element that is an object; a JSON
    object yields one record per index below its longest array among
    ``time``, ``sensor`` and ``value``. Other shapes and invalid JSON give none.
    """
    v = F.try_parse_json(F.col("body"))
    ok = F.col("status_code") == 200
    as_list = F.try_variant_get(v, "$", "array<variant>")
    from_list = F.filter(
        F.transform(
            as_list,
            lambda e, i: F.struct(
                F.schema_of_variant(e).startswith("OBJECT").alias("is_object"),
                _record(i, F.try_variant_get(e, "$.time", "variant"), F.try_variant_get(e, "$.sensor", "variant"),
                        F.try_variant_get(e, "$.value", "variant")).alias("r"),
            ),
        ),
        lambda x: x["is_object"],
    )
    from_list = F.transform(from_list, lambda x: x["r"])

    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    cols = {k: F.try_variant_get(v, f"$.{k}", "array<variant>") for k in ("time", "sensor", "value")}
    length = F.greatest(*[F.coalesce(F.size(c), F.lit(0)) for c in cols.values()])
    from_columns = F.when(
        is_object & (length > 0),
        F.transform(
            F.sequence(F.lit(0), length - 1),
            lambda i: _record(i, F.get(cols["time"], i), F.get(cols["sensor"], i), F.get(cols["value"], i)),
        ),
    )
    empty = F.array().cast(
        "array<struct<pos:int,time:timestamp_ntz,sensor:string,value:double>>"
    )
    records = F.when(ok, F.coalesce(from_list, from_columns, empty)).otherwise(empty)
    return polls.withColumn("records", records)


def json_records(polls: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per decoded record of a successful poll, tagged with station and poll.

    The parsed elements are exploded directly (a list's elements, or the
    columns zipped and padded with nulls to the longest), so the per-record
    field expressions are code-generated rather than run inside lambdas.
    Columns named in ``extra`` are carried along from the polls.
    """
    keep = ["poll_id", "station_id", "polled_at", "start_date", "end_date", *extra]
    parsed = polls.filter(F.col("status_code") == 200).select(*keep, F.try_parse_json(F.col("body")).alias("v"))
    listed = (
        parsed.select(*keep, F.posexplode(F.try_variant_get("v", "$", "array<variant>")).alias("pos", "e"))
        .filter(F.schema_of_variant("e").startswith("OBJECT"))
        .select(*keep, _record(F.col("pos"), F.try_variant_get("e", "$.time", "variant"),
                               F.try_variant_get("e", "$.sensor", "variant"),
                               F.try_variant_get("e", "$.value", "variant")).alias("r"))
    )
    empty = F.array().cast("array<variant>")
    column = {k: F.coalesce(F.try_variant_get("v", f"$.{k}", "array<variant>"), empty) for k in ("time", "sensor", "value")}
    zipped = F.arrays_zip(column["time"].alias("t"), column["sensor"].alias("s"), column["value"].alias("x"))
    columnar = (
        parsed.filter(F.coalesce(F.schema_of_variant("v").startswith("OBJECT"), F.lit(False)))
        .select(*keep, F.posexplode(zipped).alias("pos", "z"))
        .select(*keep, _record(F.col("pos"), F.col("z.t"), F.col("z.s"), F.col("z.x")).alias("r"))
    )
    return listed.unionByName(columnar).select(*keep, "r.*")


def telemetry_table(polls: DataFrame) -> DataFrame:
    """Records with their poll time, flagged ``in_window`` when inside the poll's requested window.

    The window bounds are parsed once per poll, before the records are exploded.
    """
    bounded = polls.withColumn("_start", local_time(F.col("start_date"))).withColumn(
        "_end", local_time(F.col("end_date"))
    )
    recs = json_records(bounded, extra=("_start", "_end"))
    in_window = F.when(
        F.col("time").isNotNull(),
        F.coalesce((F.col("time") >= F.col("_start")) & (F.col("time") <= F.col("_end")), F.lit(False)),
    )
    return recs.select("poll_id", "station_id", "pos", "time", "sensor", "value", "polled_at", in_window.alias("in_window"))


def telemetry_errors(polls: DataFrame) -> DataFrame:
    """Failed polls with status and the service's ``error`` and ``message`` text, body unchanged."""
    v = F.try_parse_json(F.col("body"))
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))

    def field(k: str) -> Column:
        return F.when(is_object, _json_string(F.try_variant_get(v, f"$.{k}", "variant")))

    return polls.filter(F.col("status_code") != 200).select(
        "poll_id", "station_id", "polled_at", "status_code",
        field("error").alias("error"), field("message").alias("message"), "body",
    )


def response_status_split(polls: DataFrame) -> DataFrame:
    """Every poll classed as data (status 200) or error, with the number of records it carried."""
    return poll_records(polls).select(
        "poll_id", "station_id", "status_code",
        F.when(F.col("status_code") == 200, F.lit("data")).otherwise(F.lit("error")).alias("outcome"),
        F.size("records").cast("long").alias("records"),
    )


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record (station, time, sensor) with non-null time; the earliest poll's value wins.

    Earliest is by ``polled_at`` then ``poll_id``. Null sensors form their own record.
    """
    first = F.min_by(F.struct("value", "poll_id"), F.struct("polled_at", "poll_id"))
    return (
        records.filter(F.col("time").isNotNull())
        .groupBy(*RECORD_KEY)
        .agg(first.alias("f"))
        .select(*RECORD_KEY, F.col("f.value").alias("value"), F.col("f.poll_id").alias("first_poll_id"))
    )


def lookback_window(records: DataFrame, now: datetime, minutes: int = LOOKBACK_MINUTES) -> DataFrame:
    """Distinct records with ``now - minutes <= time <= now`` (both ends inclusive).

    The time filter is on a grouping key, so Catalyst applies it before the
    aggregation and only the window's records are shuffled.
    """
    upper = F.lit(now).cast("timestamp_ntz")
    lower = upper - F.make_dt_interval(mins=F.lit(minutes))
    window = distinct_records(records).filter((F.col("time") >= lower) & (F.col("time") <= upper))
    return window.select(*RECORD_KEY, "value")


def latest_readings(distinct: DataFrame) -> DataFrame:
    """Per station and non-null sensor, the record with the greatest time and its value."""
    latest = F.max_by(F.struct("time", "value"), F.col("time"))
    return (
        distinct.filter(F.col("sensor").isNotNull())
        .groupBy("station_id", "sensor")
        .agg(latest.alias("l"))
        .select("station_id", "sensor", F.col("l.time").alias("time"), F.col("l.value").alias("value"))
    )


def hourly_figures(distinct: DataFrame) -> DataFrame:
    """Per station, sensor and clock hour: readings with a value, their mean, least, greatest and last value.

    Takes each record once, as :func:`distinct_records` gives them. A null sensor is one of its own.
    """
    hour = F.date_trunc("hour", "time").cast("timestamp_ntz").alias("hour")
    mean = F.avg("value")
    return distinct.where(F.col("value").isNotNull()).groupBy("station_id", "sensor", hour).agg(
        F.count("*").alias("readings"), F.when(F.abs(mean) > 1e-9, mean).otherwise(0.0).alias("mean"),
        F.min("value").alias("min"), F.max("value").alias("max"), F.max_by("value", "time").alias("last"),
    )


def poll_health(polls: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station (known or polled): poll counts, failures, records, span and latest status.

    Poll counts and record counts are each reduced per station (map-side
    partial aggregation) and the two small results are joined.
    """
    per_station = polls.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count_if(F.col("status_code") == 200).alias("data_polls"),
        F.count_if(F.col("status_code") != 200).alias("error_polls"),
        F.min("polled_at").alias("first_polled_at"),
        F.max("polled_at").alias("last_polled_at"),
        F.max_by("status_code", F.struct("polled_at", "poll_id")).alias("last_status"),
    )
    record_counts = json_records(polls).groupBy("station_id").agg(F.count(F.lit(1)).alias("records"))
    known = stations.select("station_id", "active")
    joined = known.join(per_station, "station_id", "full_outer").join(record_counts, "station_id", "left")
    zero = F.lit(0).cast("long")
    return joined.select(
        "station_id", "active",
        F.coalesce("polls", zero).alias("polls"),
        F.coalesce("data_polls", zero).alias("data_polls"),
        F.coalesce("error_polls", zero).alias("error_polls"),
        F.coalesce("records", zero).alias("records"),
        "first_polled_at", "last_polled_at", "last_status",
    )
