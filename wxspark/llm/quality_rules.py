"""Quality rules: text statistics, and ordered threshold rules learned from labelled documents.

Everything here is built from Spark's own functions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from wxspark.session import stage

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: What the rules may test: counts, or ratios of counts, from the columns that add_statistics gives.
FEATURES = {
    "words": "n_words",
    "word length": "word_chars / n_words",
    "symbols per character": "n_symbols / word_chars",
    "repeated lines": "n_dup_lines / n_lines",
    "repeated words": "n_repeat_words / n_words",
    "different words": "n_different_words / n_words",
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def repeated_words(words: Column) -> Column:
    """How many of the ``words`` lie in a window of three that occurs twice or more."""

    def covered(places: Column) -> Column:
        # a window covers up to three words that the one before it doesn't
        new = F.transform(places, lambda at, i: F.when(i == 0, 3).otherwise(F.least(F.lit(3), at - F.get(places, i - 1))))
        return F.aggregate(new, F.lit(0), lambda total, n: total + n)

    def repeats(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda window, i: F.struct(window.alias("w"), i.alias("at"))))

        def twice(all_windows: Column) -> Column:
            same = lambda x, i: F.coalesce(x["w"] == F.get(all_windows, i)["w"], F.lit(False))
            found = F.filter(all_windows, lambda x, i: same(x, i - 1) | same(x, i + 1))
            return _let(F.sort_array(F.transform(found, lambda x: x["at"])), covered)

        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), _let(ordered, twice)).otherwise(0)

    def windows(all_words: Column) -> Column:
        starts = F.slice(all_words, 1, F.greatest(F.size(all_words) - 2, F.lit(0)))
        return F.transform(starts, lambda word, i: F.xxhash64(word, F.get(all_words, i + 1), F.get(all_words, i + 2)))

    return _let(_let(words, windows), repeats)


def add_statistics(documents: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules use, all long, in place of input columns with these names.

    Words are runs of characters other than ASCII white space. ``word_chars``
    counts their characters, ``n_symbols`` characters such as ``#`` or ``|``,
    ``n_lines`` lines that have a word, ``n_dup_lines`` those equal to an earlier
    line, and ``n_repeat_words`` words in a window of three words that the text
    holds twice or more. A null or empty text gives zeros.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: _without(line, SPACES) > 0)
    counted = documents.withColumn(
        "_counts",
        _let(
            F.regexp_extract_all(whole, F.lit(WORD), F.lit(0)),
            lambda words: F.struct(F.size(words).alias("n"), F.size(F.array_distinct(words)).alias("different"), repeated_words(words).alias("repeated")),
        ),
    ).withColumn("_lines", _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different"))))
    counts = {
        "n_words": F.col("_counts.n"),
        "word_chars": _without(whole, SPACES),
        "n_symbols": F.length(whole) - _without(whole, SYMBOLS),
        "n_dup_lines": F.col("_lines.n") - F.col("_lines.different"),
        "n_repeat_words": F.col("_counts.repeated"),
        "n_lines": F.col("_lines.n"),
        "n_different_words": F.col("_counts.different"),
    }
    return counted.withColumns({name: count.cast("long") for name, count in counts.items()}).drop("_counts", "_lines")


def fails_base() -> Column:
    """Whether a text has fewer than 50 words, or repeats more than half of them."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


class Condition(NamedTuple):
    """``feature`` is at least ``threshold`` (``above``) or less than it."""

    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = _feature(self.feature)
        return value >= self.threshold if self.above else value < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.4g}"


def _feature(name: str) -> Column:
    """A count, or a ratio of two, which is 0 where the second is 0."""
    top, _, bottom = FEATURES[name].partition(" / ")
    return F.coalesce(F.try_divide(F.col(top), F.col(bottom)), F.lit(0.0)) if bottom else F.col(top).cast("double")


def _reached(value: Column, cuts: list[float]) -> Column:
    """How many of ``cuts`` the value is equal to or above."""
    return F.size(F.filter(F.lit(cuts), lambda cut: value >= cut)) if cuts else F.lit(0)


def _all(conditions: list[Condition]) -> Column:
    out = F.lit(True)
    for condition in conditions:
        out = out & condition.column()
    return out


class DecisionList(NamedTuple):
    """Rules in the order in which they were learned; a document that fits one is rejected."""

    rules: list[list[Condition]]

    def accepts(self) -> Column:
        """Whether no rule rejects the row, as one conditional expression over the statistics."""
        out = None
        for rule in self.rules:
            out = F.when(_all(rule), False) if out is None else out.when(_all(rule), False)
        return F.lit(True) if out is None else out.otherwise(True)

    def __str__(self) -> str:
        return "\n".join([*(f"reject if {' and '.join(map(str, rule))}" for rule in self.rules), "otherwise keep"])


def learn_rules(
    labelled: DataFrame, bad: Column, key: str = "doc_id", most_rules: int = 8, most_conditions: int = 4, thresholds: int = 32, least_precision: float = 0.9
) -> DecisionList:
    """Learn when to reject a row of ``labelled``, which has the statistics, from the boolean ``bad``.

    Sequential covering: a rule grows on two thirds of the rows by the condition
    with the greatest information gain, and loses its last conditions while that
    helps on the other third. Rows that it covers are set aside, and the next rule
    is learned from the rest. Learning ends at a rule that isn't right for
    ``least_precision`` of the rows it covers in the last third. Conditions compare
    a feature with one of its quantiles. Each step is one aggregation over all
    rows, which returns a count for each feature and quantile. Rows with an
    unknown ``bad`` are left out; without bad or good rows there are no rules.
    """
    names = list(FEATURES)
    quantiles = labelled.select(*(F.percentile_approx(_feature(name), [i / thresholds for i in range(1, thresholds)]).alias(str(i)) for i, name in enumerate(names))).first()
    cuts = {name: sorted(set(values or ())) for name, values in zip(names, quantiles, strict=True)}
    reached = [_reached(_feature(name), cuts[name]) for name in names]
    used = sorted({column for sql in FEATURES.values() for column in sql.split(" / ")})
    rows = labelled.select(*used, bad.alias("bad"), (F.pmod(F.xxhash64(key), F.lit(3)) > 0).alias("grow"), F.array(*reached).alias("reached"))
    rows, bad, grow = stage(rows.where("bad is not null"), "labelled"), F.col("bad"), F.col("grow")
    rules: list[list[Condition]] = []

    def counts(some: DataFrame) -> dict[str, dict[int, tuple[int, int]]]:
        """Bad and good rows of each feature by how many of its thresholds they reach."""
        by = some.select("bad", F.posexplode("reached").alias("feature", "reached")).groupBy("feature", "reached")
        out = defaultdict(dict)
        for row in by.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect():
            out[names[row.feature]][row.reached] = (row.bad, row.good)
        return out

    while len(rules) < most_rules:
        left = rows.where(DecisionList(rules).accepts())
        rule: list[Condition] = []
        while len(rule) < most_conditions:
            found = counts(left.where(grow & _all(rule)))
            total = [sum(x[i] for x in found[names[0]].values()) for i in (0, 1)]
            if not total[0] or not total[1]:
                break
            gains = [
                (_gain(covered, total), Condition(name, above, cut))
                for name in names
                for i, cut in enumerate(cuts[name])
                for above in (True, False)
                if (covered := [sum(x[j] for reached, x in found[name].items() if (reached > i) == above) for j in (0, 1)])[0]
            ]
            gain, condition = max(gains, default=(0.0, None), key=lambda x: x[0])
            if gain <= 0:
                break
            rule.append(condition)
        if not rule:
            break
        ends = range(1, len(rule) + 1)
        tested = left.where(~grow).agg(*(F.count_if(_all(rule[:n]) & x).alias(f"{n}{c}") for n in ends for c, x in (("b", bad), ("g", ~bad)))).first()
        worth = lambda n: (tested[f"{n}b"] - tested[f"{n}g"]) / max(1, tested[f"{n}b"] + tested[f"{n}g"])
        n = max(ends, key=lambda n: (worth(n), -n))
        if tested[f"{n}b"] == 0 or tested[f"{n}b"] < least_precision * (tested[f"{n}b"] + tested[f"{n}g"]):
            break
        rules.append(rule[:n])
    return DecisionList(rules)


def _gain(covered: list[int], total: list[int]) -> float:
    """Bits saved on the bad rows that stay covered."""
    return covered[0] * (math.log2(covered[0] / sum(covered)) - math.log2(total[0] / sum(total)))
