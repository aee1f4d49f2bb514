"""Column expressions shared by the jobs; all run JVM-side inside whole-stage codegen."""

from wxspark.functions.numbers import float_text, round_even
from wxspark.functions.pixel import pixel_value
from wxspark.functions.wind import sector_index, sector_label, speed_class
from wxspark.functions.timeparse import duration_minutes, observation_time, iso_utc_time

__all__ = [
    "float_text", "round_even", "pixel_value", "sector_index", "sector_label", "speed_class",
    "duration_minutes", "observation_time", "iso_utc_time",
]
