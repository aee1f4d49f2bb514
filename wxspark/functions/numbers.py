"""Rounding and number-to-text rules of the forecast tables."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_even(c: Column | str) -> Column:
    """Round to a whole number, halves to even (0.5 -> 0, 1.5 -> 2, -2.5 -> -2)."""
    return F.bround(_col(c), 0)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (keeps big expressions from being copied)."""
    return F.get(F.transform(F.array(value), body), 0)


def _digits_and_exponent(text: Column) -> Column:
    """``struct(digits, exp)``: significant digits (no sign, no trailing zeros) and decimal exponent.

    Accepts ``1.2345E7`` / ``1.5e-05`` forms and positional ``123.456`` / ``0.001``.
    """

    def split(t: Column) -> Column:
        body = F.regexp_replace(F.lower(t), "^-", "")
        mant = F.substring_index(body, "e", 1)
        exp_part = F.when(body.contains("e"), F.substring_index(body, "e", -1).cast("int")).otherwise(F.lit(0))
        whole = F.substring_index(mant, ".", 1)
        frac = F.when(mant.contains("."), F.substring_index(mant, ".", -1)).otherwise(F.lit(""))
        return F.struct(whole.alias("whole"), F.concat(whole, frac).alias("all"), exp_part.alias("e"))

    def measure(p: Column) -> Column:
        stripped = F.regexp_replace(p["all"], "^0+", "")
        lead = F.length(p["all"]) - F.length(stripped)
        digits = F.regexp_replace(stripped, "0+$", "")
        exp = F.length(p["whole"]) - 1 - lead + p["e"]
        return F.when(digits == "", F.struct(F.lit("0").alias("digits"), F.lit(0).alias("exp"))).otherwise(
            F.struct(digits.alias("digits"), exp.alias("exp"))
        )

    return _let(_let(text, split), measure)


def _layout(d: Column, negative: Column) -> Column:
    """Lay ``d.digits`` with exponent ``d.exp`` out positionally or in ``e`` notation."""
    digits, exp = d["digits"], d["exp"]
    n = F.length(digits)
    point = exp + 1  # digits before the decimal point
    head = digits.substr(F.lit(1), F.lit(1))
    tail = F.when(n > 1, F.concat(F.lit("."), digits.substr(F.lit(2), n))).otherwise(F.lit(""))
    exp_text = F.concat(F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")), F.format_string("%02d", F.abs(exp)))
    scientific = F.concat(head, tail, F.lit("e"), exp_text)
    positional = (
        F.when(point >= n, F.concat(digits, F.repeat(F.lit("0"), point - n), F.lit(".0")))
        .when(point > 0, F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n)))
        .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
    )
    sign = F.when(negative, F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, F.when((exp < -4) | (exp >= 16), scientific).otherwise(positional))


def float_text(c: Column | str) -> Column:
    """Shortest round-trip decimal text of a double, in the familiar scripting style.

    Whole numbers keep a trailing ``.0`` (``-3.0``, ``101325.0``), negative zero
    reads ``0.0``, magnitudes from 1e-4 up to 1e16 are positional and the rest
    use ``e`` notation with a signed exponent of at least two digits
    (``1e-05``, ``1.5e+16``, ``5e-324``).

    Whole numbers below 1e15 (rounded metrics) take a direct integer path.
    Otherwise the digits start from Spark's own text of the double, which always reads
    back as the same double; on some JVMs it carries one digit more than
    needed, so one rendering with a digit fewer is tried and kept when it
    still reads back as the same double.
    """

    def render(v: Column) -> Column:
        def shorten(d: Column) -> Column:
            fmt = F.concat(F.lit("%."), (F.length(d["digits"]) - 2).cast("string"), F.lit("e"))
            shorter = F.call_function("format_string", fmt, v)
            fits = (F.length(d["digits"]) >= 2) & (shorter.try_cast("double") == v)
            return F.when(fits, _digits_and_exponent(shorter)).otherwise(d)

        best = _let(_digits_and_exponent(v.cast("string")), shorten)
        return _let(best, lambda d: _layout(d, v < 0))

    x = _col(c)
    whole = (F.abs(x) < 1e15) & (x == F.floor(x))
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when(whole, F.concat(x.cast("long").cast("string"), F.lit(".0")))
        .otherwise(_let(F.when(x == 0, F.lit(0.0)).otherwise(x), render))
    )


#: Decimal type used to add samples exactly before rounding.
EXACT_DECIMAL = "decimal(38,12)"


def exact_sum_parts(value: Column | str) -> list[Column]:
    """Aggregates for an exact daily sum: decimal sum, double sum, and how many values did not fit.

    Samples are decimal text, so adding them as decimals gives sums and means
    that round exactly at halves; values too large for the decimal fall back
    to the double sum. Use with :func:`exact_total` and :func:`exact_mean`.
    """
    v = _col(value)
    dec = v.try_cast(EXACT_DECIMAL)
    return [
        F.sum(dec).alias("dsum"),
        F.sum(v).alias("fsum"),
        F.count_if(v.isNotNull() & dec.isNull()).alias("inexact"),
    ]


def merge_exact_sum_parts(prefix: str = "") -> list[Column]:
    """Re-aggregate the parts of :func:`exact_sum_parts` (for a second grouping level)."""
    return [
        F.sum(f"{prefix}dsum").alias("dsum"),
        F.sum(f"{prefix}fsum").alias("fsum"),
        F.sum(f"{prefix}inexact").alias("inexact"),
    ]


def exact_total(parts, divisor: float | None = None) -> Column:
    """Rounded (half even) sum, optionally divided, from the exact-sum parts of a row or struct."""
    dsum, fsum = parts["dsum"], parts["fsum"]
    if divisor is not None:
        dsum, fsum = dsum / F.lit(int(divisor)), fsum / float(divisor)
    return F.when(parts["inexact"] == 0, F.bround(dsum, 0).cast("double")).otherwise(F.bround(fsum, 0))


def exact_mean(parts, n: Column) -> Column:
    """Rounded (half even) mean from the exact-sum parts and the sample count ``n``."""
    return F.when(parts["inexact"] == 0, F.bround(parts["dsum"] / n, 0).cast("double")).otherwise(
        F.bround(parts["fsum"] / n, 0)
    )


class _TopLevel:
    """Index top-level columns like struct fields: ``COLUMNS["dsum"]`` is ``col("dsum")``."""

    def __getitem__(self, name: str) -> Column:
        return F.col(name)


#: Accessor passing a row's own columns to :func:`exact_total` / :func:`exact_mean`.
COLUMNS = _TopLevel()
