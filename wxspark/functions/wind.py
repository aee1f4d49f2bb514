"""Wind direction sectors and wind speed classes."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: Label used when a station has no name for a wind sector.
MISSING_LABEL = "~"

#: Speed classes in m/s: (upper bound inclusive, class). Above the last bound is 'X'.
SPEED_CLASSES = [(1.0, "C"), (7.0, "L"), (11.0, "M"), (17.0, "S")]
TOP_CLASS = "X"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sector_index(direction: Column | str) -> Column:
    """0 for the inflow sector, 1 for the outflow sector.

    ``trunc((d + 45) / 180)`` truncated toward zero, then taken mod 2 as 0 or 1,
    so [135, 315) is 1 and 0, 134.9, 315 and 360 are 0.
    """
    turns = (_col(direction) + 45.0) / 180.0
    # stays a double, since a finite direction may exceed any integer type
    return F.pmod(turns - turns % 1.0, F.lit(2.0)).cast("int")


def sector_label(index: Column, wind_in: Column, wind_out: Column) -> Column:
    """The station's name for a sector index, ``'~'`` when it has none."""
    name = F.when(index == 0, wind_in).when(index == 1, wind_out)
    return F.coalesce(name, F.lit(MISSING_LABEL))


def speed_class(speed: Column | str) -> Column:
    """Calm 'C' up to 1 m/s, 'L' to 7, 'M' to 11, 'S' to 17, 'X' above; NaN and null have none."""
    v = F.nanvl(_col(speed), F.lit(None).cast("double"))
    expr = None
    for bound, label in SPEED_CLASSES:
        expr = F.when(v <= bound, F.lit(label)) if expr is None else expr.when(v <= bound, F.lit(label))
    return expr.when(v > SPEED_CLASSES[-1][0], F.lit(TOP_CLASS))
