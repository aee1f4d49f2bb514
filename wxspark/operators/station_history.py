"""What observation stations did over time: outages and daily weather.

Both reduce a station's readings by day first. A station that logs every minute is thus
spread over tasks, and what runs over its whole history is a row per day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

DAY = ["station_number", "day"]


def _minutes(earlier: Column, later: Column) -> Column:
    return F.timestamp_diff("MINUTE", earlier, later)


def outages(clean: DataFrame, minutes: int = 120) -> DataFrame:
    """Every period of more than ``minutes`` without a report of a station, open ones included.

    Reports are different ``obs_time`` values. Gaps are found within each day, and
    between a day's last report and the next one's first. A station whose last report lies more than ``minutes``
    before the latest of all stations has an outage without an end, counted up to that report.
    """
    too_long = lambda earlier, later: later > earlier + F.make_dt_interval(mins=F.lit(minutes))
    gap = lambda earlier, later: F.struct(earlier.alias("last_before"), later.alias("first_after"), _minutes(earlier, later).alias("gap_minutes"))
    days = clean.groupBy("station_number", F.to_date("obs_time").alias("day")).agg(
        F.array_sort(F.collect_set("obs_time")).alias("times"), F.max("name").alias("name")
    )
    pairs = F.zip_with(F.slice("times", 1, F.greatest(F.size("times") - 1, F.lit(0))), F.slice("times", 2, F.size("times")), gap)
    within = F.filter(pairs, lambda p: too_long(p["last_before"], p["first_after"]))
    days = days.select(*DAY, "name", F.array_min("times").alias("first"), F.array_max("times").alias("last"), within.alias("gaps"))

    latest = clean.agg(F.max("obs_time")).scalar()
    by_day = Window.partitionBy("station_number").orderBy("day")
    edges = days.withColumn("next", F.lead("first").over(by_day)).withColumn("until", F.coalesce("next", latest))
    until = F.col("until")
    after = gap(F.col("last"), F.col("next")).withField("gap_minutes", _minutes(F.col("last"), until))
    found = F.when(too_long(F.col("last"), until), F.array_append("gaps", after)).otherwise(F.col("gaps"))
    return edges.select("station_number", "name", F.explode(found).alias("gap")).select(
        "station_number", "gap.last_before", "gap.first_after", "gap.gap_minutes", "name"
    )


def _latest_value(name: str) -> Column:
    return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("obs_time")))


def daily_history(clean: DataFrame) -> DataFrame:
    """Each station's weather by day, from the first arrival of each of its timestamps.

    ``precip`` adds each hour's latest amount; ``hs`` is the day's latest snowpack and
    ``hs_change`` its difference from the latest earlier day that has one. ``wind_dir`` is
    the direction of the mean of unit vectors, null where they cancel out.
    """
    values = ["name", "temp_max", "temp_min", "precip_hourly", "snowpack", "wind_speed", "wind_max", "wind_dir"]
    readings = clean.groupBy("station_number", "obs_time").agg(F.min_by(F.struct(*values), "arrival_seq").alias("r")).select("station_number", "obs_time", "r.*")
    angle = F.radians("wind_dir")
    hours = readings.groupBy("station_number", F.date_trunc("hour", "obs_time").cast("timestamp_ntz").alias("hour")).agg(
        F.max("name").alias("name"), F.count("*").alias("readings"), F.max("temp_max").alias("tmax"), F.min("temp_min").alias("tmin"),
        _latest_value("precip_hourly").alias("precip"), _latest_value("snowpack").alias("hs"),
        F.sum("wind_speed").alias("speed"), F.count("wind_speed").alias("speeds"), F.max("wind_max").alias("wind_max"),
        F.sum(F.sin(angle)).alias("east"), F.sum(F.cos(angle)).alias("north"), F.count("wind_dir").alias("directions"),
    )
    days = hours.groupBy("station_number", F.to_date("hour").alias("date")).agg(
        F.max("name").alias("name"), F.sum("readings").alias("readings"), F.max("tmax").alias("tmax"), F.min("tmin").alias("tmin"),
        F.sum("precip").alias("precip"), F.max_by("hs", F.when(F.col("hs").isNotNull(), F.col("hour"))).alias("hs"),
        F.try_divide(F.sum("speed"), F.sum("speeds")).alias("wind_speed"), F.max("wind_max").alias("wind_max"),
        *(F.try_divide(F.sum(name), F.sum("directions")).alias(name) for name in ("east", "north")),
    )
    earlier = Window.partitionBy("station_number").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    direction = F.pmod(F.degrees(F.atan2("east", "north")), F.lit(360.0))
    direction = F.when((direction < 1e-6) | (direction > 360 - 1e-6), 0.0).otherwise(direction)
    return days.select(
        "station_number", "date", "name", "readings", "tmax", "tmin", "precip", "hs",
        (F.col("hs") - F.last("hs", ignorenulls=True).over(earlier)).alias("hs_change"), "wind_speed", "wind_max",
        F.when(F.hypot("east", "north") >= 1e-9, direction).alias("wind_dir"),
    )
