"""Reading the sampled number out of a point-sample (GetFeatureInfo) text answer."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

#: The one line that carries the sample: ``value_0 = '<number>'`` with single or
#: double quotes, decimal or exponent notation.
VALUE_LINE = r"""^value_0\s*=\s*(['"])([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\1\s*$"""

#: Value given to answers that hold no single usable number.
UNPARSED_VALUE = 0.0


def pixel_value(body: Column | str, on_missing: float | None = UNPARSED_VALUE) -> tuple[Column, Column]:
    """Return ``(value, parsed)`` columns for a text answer.

    The answer is usable when exactly one of its lines mentions ``value_0`` and
    that line is ``value_0 = '<finite number>'``. Otherwise ``parsed`` is false
    and ``value`` is ``on_missing`` (0.0 by default, so the sample still counts,
    as the forecast tables expect): empty answers, "no results" answers,
    ``nan`` and answers with two ``value_0`` lines.
    """
    b = F.col(body) if isinstance(body, str) else body
    lines = F.filter(F.split(F.coalesce(b, F.lit("")), "\n"), lambda line: line.contains("value_0"))
    number = F.regexp_extract(F.get(lines, 0), VALUE_LINE, 2).try_cast("double")
    usable = (
        (F.size(lines) == 1)
        & number.isNotNull()
        & ~F.isnan(number)
        & (F.abs(number) != F.lit(float("inf")))
    )
    parsed = F.coalesce(usable, F.lit(False))
    value = F.when(parsed, number).otherwise(F.lit(on_missing).cast("double"))
    return value, parsed
