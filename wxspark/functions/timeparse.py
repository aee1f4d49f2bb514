"""Time parsing: ISO durations of map-service time axes and observation date/time text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: ISO 8601 duration subset honoured for time axes: P[nD][T[nH][nM]].
DURATION = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?)?$"

#: Map-service instant: yyyy-MM-ddTHH:mm:ssZ, in UTC.
ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss'Z'"

#: Observation dates are month/day/year, times hour:minute, one or two digits
#: each but a four-digit year.
OBS_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
OBS_TIME = r"^\d{1,2}:\d{1,2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def duration_minutes(period: Column | str) -> Column:
    """Minutes in an ISO period (``P1D`` -> 1440, ``PT3H`` -> 180); null for other forms."""
    p = _col(period)
    ok = p.rlike(DURATION)

    def part(i: int) -> Column:
        return F.coalesce(F.regexp_extract(p, DURATION, i).try_cast("long"), F.lit(0))

    total = part(1) * 1440 + part(2) * 60 + part(3)
    return F.when(ok & (total <= 2**31 - 1), total.cast("int"))


def iso_utc_time(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ssZ`` to a UTC wall-clock timestamp; null when it does not parse."""
    return F.try_to_timestamp(_col(text), F.lit(ISO_UTC_PATTERN)).cast("timestamp_ntz")


def observation_time(date_text: Column | str, time_text: Column | str) -> Column:
    """Timestamp from month-first date text and hour:minute text; null for anything else.

    Impossible dates (2/30/2026, 13/01/2026), 24:00, ISO dates and nulls give null.
    """
    d, t = _col(date_text), _col(time_text)
    shaped = d.rlike(OBS_DATE) & t.rlike(OBS_TIME)
    ts = F.try_to_timestamp(F.concat(d, F.lit(" "), t), F.lit("M/d/yyyy H:m")).cast("timestamp_ntz")
    return F.when(shaped, ts)
