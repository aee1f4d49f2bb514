"""What each of several document filters removes, under every order of applying them.

Which filters a document fails doesn't depend on the order, so documents are first
counted by the set of filters that they fail. Each such count is then folded over all
orders with higher-order functions, and the folded arrays are summed element by element.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from wxspark.llm.words import mix, text_bytes, text_pieces, words_of
from wxspark.session import stage

COUNTS = ("kept", "removed", "redundant", "unique_fails")
SYMBOLS = np.array([chr(c) in "#$%&*|" for c in range(256)])


def _per_text(found: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many of the marked bytes each text has."""
    return np.diff(np.searchsorted(np.flatnonzero(found), bounds))


def text_measures(texts: pa.Array) -> dict[str, np.ndarray]:
    """Words, different words, ASCII capitals, code points and symbols of each text; a null text has none."""
    data, bounds = text_bytes(texts)
    words = words_of(texts)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(words.first))
    _, first = np.unique(mix(words.codes + mix(text + np.uint64(1))), return_index=True)
    return {
        "n_words": np.diff(words.first),
        "n_different": np.bincount(text[first].astype(np.int64), minlength=len(texts)),
        "n_capitals": _per_text((data >= ord("A")) & (data <= ord("Z")), bounds),
        "n_chars": np.diff(bounds) - _per_text((data & 0xC0) == 0x80, bounds),
        "n_symbols": _per_text(SYMBOLS[data], bounds),
    }


def measure(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's other columns in the struct ``row``, with ``text_measures`` and ``is_copy``.

    A document is a copy if its text is that of a document with a smaller id; null and
    empty texts are equal, and a document without an id is no copy. Texts are compared by
    their SHA-256 digests.
    """
    others = [F.col(f"`{name}`") for name in documents.columns if name != text]
    rows = documents.select(F.struct(*others).alias("row"), F.col(doc_id).alias("id"), F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)).alias("digest"), F.coalesce(text, F.lit("")).alias("text"))
    names = ["n_words", "n_different", "n_capitals", "n_chars", "n_symbols"]
    kept = rows.drop("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text"):
            found = text_measures(batch.column("text"))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *(pa.array(found[name].astype(np.int64)) for name in names)], names=["row", "id", "digest", *names])

    schema = kept.schema
    for name in names:
        schema = schema.add(name, "long")
    counted = stage(rows.mapInArrow(count, schema), "measures")
    firsts = counted.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copy = F.col("id").isNotNull() & F.col("first").isNull()
    return counted.join(firsts, ["digest", "id"], "left").select("row", "id", *names, copy.alias("is_copy"))


def audit(rows: DataFrame, part: Column, filters: dict[str, Column], losses: dict[str, Column]) -> DataFrame:
    """Counts per part, order of ``filters`` and step, for all orders; zeros are included.

    ``filters`` maps one-letter names to conditions that a removed row meets, and
    ``losses`` maps column names to conditions on removed rows to count; a null
    condition isn't met. Columns: ``part`` (null is the empty string), ``filter_order``,
    ``step`` from 1, ``kept`` after the step, ``removed`` at it, ``redundant`` (it would
    remove them, but an earlier step did), ``unique_fails`` (no other filter removes
    them), the losses, and ``shapley``: what its filter removes, summed over all orders.
    """
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(filters.values())), F.lit(0))
    flags = [F.coalesce(lost, F.lit(False)).alias(f"lost{i}") for i, lost in enumerate(losses.values())]
    cells = rows.select(F.coalesce(part.cast("string"), F.lit("")).alias("part"), mask.alias("mask"), *flags)
    cells = cells.groupBy(*cells.columns).agg(F.count("*").alias("n"))

    orders = list(permutations(range(len(filters))))
    names = [*COUNTS, *losses]
    lost = "".join(f", if((mask & bit) != 0 AND (done.gone & mask) = 0 AND lost{i}, n, 0L) AS lost{i}" for i in range(len(losses)))
    step = f"""struct(
        if((mask & (done.gone | bit)) = 0, n, 0L) AS kept,
        if((mask & bit) != 0 AND (mask & done.gone) = 0, n, 0L) AS removed,
        if((mask & bit) != 0 AND (mask & done.gone) != 0, n, 0L) AS redundant,
        if(mask = bit, n, 0L) AS unique_fails{lost})"""
    fields = ", ".join(f"{name}: BIGINT" for name in [*COUNTS, *(f"lost{i}" for i in range(len(losses)))])
    folded = F.expr(f"""flatten(transform(orders, filters -> aggregate(
        filters,
        struct(0 AS gone, CAST(array() AS ARRAY<STRUCT<{fields}>>) AS steps),
        (done, bit) -> struct(done.gone | bit AS gone, concat(done.steps, array({step})) AS steps),
        done -> done.steps)))""")
    cells = cells.withColumn("orders", F.lit([[1 << i for i in order] for order in orders])).select("part", folded.alias("steps"))

    added = ", ".join(f"a.{name} + b.{name} AS {name}" for name in [*COUNTS, *(f"lost{i}" for i in range(len(losses)))])
    total = F.expr(f"aggregate(slice(cells, 2, size(cells)), cells[0], (sums, cell) -> zip_with(sums, cell, (a, b) -> struct({added})))")
    summed = cells.groupBy("part").agg(F.collect_list("steps").alias("cells")).select("part", F.posexplode(total).alias("at", "step_counts"))

    letters, n = list(filters), len(filters)
    order = F.lit(["".join(letters[i] for i in order) for order in orders])[F.floor(F.col("at") / n).cast("int")]
    counted = summed.select("part", order.alias("filter_order"), (F.col("at") % n + 1).cast("int").alias("step"), "step_counts.*").toDF("part", "filter_order", "step", *names)
    own = Window.partitionBy("part", F.substring("filter_order", F.col("step"), F.lit(1)))
    return counted.withColumn("shapley", F.sum("removed").over(own))
