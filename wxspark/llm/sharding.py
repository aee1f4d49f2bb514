"""A reproducible shuffle of rows into shards whose result can be computed from a row's number alone."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from wxspark.llm.words import mix
from wxspark.operators.ordering import with_position

ROUNDS = 4


def permute(index: np.ndarray, size: int, seed: int) -> np.ndarray:
    """The place of each ``index`` in a pseudo-random permutation of ``0 .. size - 1``.

    A Feistel network permutes the smallest power of four that holds ``size``;
    a value that lands outside is sent through again until it lies inside,
    which keeps the map one to one.
    """
    half = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) + np.uint64(seed % (1 << 63)) * np.uint64(ROUNDS))
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & mask
        for key in keys:
            left, right = right, left ^ (mix(right ^ key) & mask)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= size]
    return out.astype(np.int64)


def shuffle_into_shards(rows: DataFrame, order_by: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (int) and ``slot`` (long): every row's place in a shuffle over all rows.

    Rows are numbered in the order of ``order_by``; the number's place ``p`` in
    the permutation gives shard ``p % shards`` and slot ``p // shards``, so shard
    sizes differ by one row at most and slots have no gaps. The same rows and
    seed give the same result on any cluster. Nulls are numbered first; rows
    equal in ``order_by`` share out their places in no set order. An input
    column named ``shard`` or ``slot`` is replaced. Pass narrow rows, since each
    row moves once.
    """
    rows = rows.drop("shard", "slot")
    size = rows.count()
    number = "_row_number"
    place = F.pandas_udf(lambda n: pd.Series(permute(n.to_numpy() - 1, size, seed)), "long")
    numbered = with_position(rows, order_by, number).withColumn(number, place(number))
    return numbered.select(
        *rows.columns,
        (F.col(number) % shards).cast("int").alias("shard"),
        F.expr(f"{number} div {shards}").alias("slot"),
    )
