"""Token ids of all documents in binary shards, with access by document key.

A store is a folder. Each shard has two files: ``*.ids``, the raw ids of its
documents in key order, and ``*.index``, a numpy archive with a minimal perfect
hash from keys to records and the place where each record starts. The Parquet table ``shards`` lists
the files that count, so files left by failed tasks are never read.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from wxspark.llm import perfect_hash
from wxspark.llm.tokens import shared_encoder
from wxspark.llm.words import text_pieces

SHARDS = "ids string, index string, first_key long, last_key long, records long, n_ids long"
#: The key under which documents without one are stored.
NULL_KEY = -(1 << 63)


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("file:") else f"file://{path}")


def write_token_store(documents: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the ids in ascending order of ``key`` to a new ``folder``.

    ``tokenizer`` is a tokenizer's JSON text. ``folder`` must be one that all
    executors share and pyarrow can open. A null text is empty, so its record is
    the end id alone. A null key counts as the smallest long. Documents that
    share a key are stored one after another and found together. Spark's shuffle
    partitions become the shards; a task holds its shard's index and a few
    megabytes of text.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, name = shared_encoder(tokenizer), f"{folder}/{uuid.uuid4().hex}"
        keys, sizes = [], []
        system, path = _open(name)
        with system.open_output_stream(f"{path}.ids") as file:
            for batch in text_pieces(batches, "text"):
                keys.append(batch.column(0).to_numpy())
                ids, bounds = encoder.encode(batch.column(1), end_id)
                sizes.append(np.diff(bounds))
                file.write(ids)
        if not keys:
            return
        all_keys, starts = np.concatenate(keys), np.concatenate([[0], np.cumsum(np.concatenate(sizes), dtype=np.int64)])
        different, first = np.unique(all_keys, return_index=True)
        index = perfect_hash.build(different)
        record = np.empty((len(different), 2), dtype=np.int64)
        record[perfect_hash.slots(index, different)] = np.stack([first, np.append(first[1:], len(all_keys))], axis=1)
        with io.BytesIO() as memory, system.open_output_stream(f"{path}.index") as file:
            np.savez(memory, **index._asdict(), record=record, starts=starts, width=encoder.dtype.itemsize)
            file.write(memory.getvalue())
        row = [f"{name}.ids", f"{name}.index", int(all_keys[0]), int(all_keys[-1]), len(all_keys), int(starts[-1])]
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["ids", "index", "first_key", "last_key", "records", "n_ids"])

    system, path = _open(folder)
    system.create_dir(path, recursive=True)
    rows = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(NULL_KEY)).alias("key"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(write, SHARDS).write.parquet(f"{folder}/shards")


def read_token_store(keys: DataFrame, folder: str, key: str = "doc_id") -> DataFrame:
    """The stored record of each key: ``key``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers. Keys that aren't in the
    store give no row; a key stored several times gives a row for each record.
    Repeated keys are looked up once. The first key of each shard is read to the driver: one number for a whole shard.
    """
    spark: SparkSession = keys.sparkSession
    before = F.sum("n_ids").over(Window.orderBy("first_key")) - F.col("n_ids")
    shards = spark.read.parquet(f"{folder}/shards").withColumn("before", before)
    bounds = np.array([row[0] for row in shards.select("first_key").orderBy("first_key").collect()], dtype=np.int64)
    which = F.pandas_udf(lambda k: pd.Series(bounds.searchsorted(k.to_numpy(), side="right") - 1), "long")
    wanted = keys.select(F.coalesce(F.col(key).cast("long"), F.lit(NULL_KEY)).alias("key")).distinct()
    numbered = shards.withColumn("shard", F.row_number().over(Window.orderBy("first_key")).cast("long") - 1)
    found = wanted.withColumn("shard", which("key")).join(numbered.select("shard", "ids", "index", "before"), "shard")

    def read(table: pa.Table) -> pa.Table:
        system, path = _open(table["index"][0].as_py())
        with system.open_input_file(path) as file:
            index = np.load(io.BytesIO(file.read()))
        perfect = perfect_hash.PerfectHash(*(index[name] for name in perfect_hash.PerfectHash._fields))
        asked = table["key"].to_numpy()
        slot = perfect_hash.slots(perfect, asked)
        asked, record = asked[slot >= 0], index["record"][slot[slot >= 0]]
        copies = record[:, 1] - record[:, 0]
        asked = np.repeat(asked, copies)
        number = np.repeat(record[:, 0] - np.cumsum(copies) + copies, copies) + np.arange(len(asked))
        start, end, width = index["starts"][number], index["starts"][number + 1], int(index["width"])
        system, path = _open(table["ids"][0].as_py())
        with system.open_input_file(path) as file:
            payload = [
                np.frombuffer(file.read_at((b - a) * width, a * width), dtype=f"<u{width}").astype("<u4").tobytes()
                for a, b in zip(start.tolist(), end.tolist(), strict=True)
            ]
        no_key = pa.array(asked, mask=asked == NULL_KEY)
        return pa.table({key: no_key, "start": start + table["before"][0].as_py(), "n_tokens": end - start, "ids": pa.array(payload, pa.binary())})

    return found.groupBy("shard").applyInArrow(read, f"`{key}` long, start long, n_tokens long, ids binary")
