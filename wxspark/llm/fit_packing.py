"""Packing of all documents into as few sequences as possible, cutting only documents that are too long.

Spark counts the pieces of each length and numbers them, by length and then by task.
A plan made from these counts alone (``bin_plan``) says which numbers share a
sequence, so every task places its own pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from wxspark.llm.bin_plan import Plan, plan
from wxspark.llm.tokens import binary_column, shared_encoder
from wxspark.llm.words import text_pieces
from wxspark.session import stage

TOKENS = "doc_id long, part int, first int, nth long, nth_full long, ids binary"
PIECES = "doc_id long, piece int, start long, length long, sequence_id long, offset long, ids binary"


class Places:
    """The sequence and offset of every piece, by its number among all pieces in order of length."""

    def __init__(self, filled: Plan):
        config, size = np.nonzero(filled.counts)
        own = filled.counts[config, size].astype(np.int64)
        held = np.cumsum(filled.counts * np.arange(filled.counts.shape[1]), axis=1)[config, size] - own * size
        order = np.lexsort((config, size))
        self.size, self.own, self.held = size[order], own[order], held[order]
        self.sequence = (np.cumsum(filled.repeats) - filled.repeats)[config[order]]
        self.first = np.append(0, np.cumsum(filled.repeats[config[order]] * self.own))

    def of(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(self.first, number, side="right") - 1
        sequence, slot = np.divmod(number - self.first[at], self.own[at])
        return self.sequence[at] + sequence, self.held[at] + slot * self.size[at]


def tokenize(documents: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """Every document's ids, the length of its first piece, and how many such and full pieces its task had before."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = shared_encoder(tokenizer), TaskContext.get().partitionId(), np.zeros(length + 1, dtype=np.int64)
        for batch in text_pieces(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text"), end_id)
            full, first = np.divmod(np.diff(bounds) - 1, length)
            first += 1
            order = np.argsort(first, kind="stable")
            nth = np.empty(len(first), dtype=np.int64)
            nth[order] = np.arange(len(first)) - np.searchsorted(first[order], first[order])
            nth += seen[first]
            nth_full = np.cumsum(full) - full + seen[0]  # place 0 counts full pieces after the first
            seen += np.bincount(first, minlength=length + 1)
            seen[0] += full.sum()
            columns = [batch.column("doc_id"), np.full(len(first), part, np.int32), first.astype(np.int32), nth, nth_full, binary_column(ids, bounds)]
            yield pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=["doc_id", "part", "first", "nth", "nth_full", "ids"])

    return documents.mapInArrow(encode, TOKENS)


def pack_whole(documents: DataFrame, tokenizer: str, end_id: int, length: int = 1024, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Put all documents' tokens into as few sequences of at most ``length`` tokens as the plan finds.

    A document of up to ``length`` tokens stays whole. A longer one is cut into pieces
    of ``length`` tokens, of which only the first may be shorter. Each piece has
    ``doc_id``, ``piece`` (from 0), ``start`` (its document's ids before it),
    ``length``, ``sequence_id``, ``offset`` and ``ids`` (little-endian unsigned 32-bit
    integers). Sequences are numbered from 0 and have no gaps. A null text is the end
    id alone; repeated rows and rows without an id are packed as often as they occur.

    At most ``length`` counts reach the driver, whatever the number of documents.
    """
    width = shared_encoder(tokenizer).dtype.itemsize
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    tokens = stage(tokenize(rows, tokenizer, end_id, length), "tokens")

    full = F.floor((F.octet_length("ids") / width - 1) / length)
    counts = (
        tokens.groupBy("part", "first").agg(F.count("*").alias("pieces"))
        .union(tokens.groupBy("part").agg(F.sum(full).alias("pieces")).select("part", F.lit(0), "pieces"))
    )
    # full pieces (counted under 0) come after the first pieces that are as long
    size = F.when(F.col("first") == 0, length).otherwise(F.col("first"))
    counts = stage(counts.withColumn("size", size), "piece-counts")
    pieces = np.zeros(length + 1, dtype=np.int64)
    for row in counts.groupBy("size").agg(F.sum("pieces").alias("pieces")).collect():
        pieces[row["size"]] = row.pieces
    places, before = Places(plan(pieces)), np.cumsum(pieces) - pieces
    shorter = F.lit(before.tolist())[F.col("size")]
    own = F.sum("pieces").over(Window.partitionBy("size").orderBy(F.desc("first"), "part")) - F.col("pieces")
    firsts = counts.select("part", "first", (own + shorter).alias("number")).groupBy("part").agg(
        F.map_from_entries(F.collect_list(F.struct("first", "number"))).alias("numbers")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                yield _pieces(batch.slice(i, 1000), places, length, width)

    numbered = tokens.join(stage(firsts, "piece-numbers"), "part").select(
        "doc_id", "first", (F.col("nth") + F.col("numbers")[F.col("first")]).alias("number"),
        (F.col("nth_full") + F.col("numbers")[F.lit(0)]).alias("number_full"), "ids",
    )
    return numbered.mapInArrow(cut, PIECES)


def _pieces(batch: pa.RecordBatch, places: Places, length: int, width: int) -> pa.RecordBatch:
    first, number, number_full = (batch.column(name).to_numpy() for name in ("first", "number", "number_full"))
    texts = [np.frombuffer(x, dtype=f"<u{width}") for x in batch.column("ids").to_pylist()]
    count = np.array([1 + (len(x) - 1) // length for x in texts])
    doc = np.repeat(np.arange(len(texts)), count)
    piece = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)
    size = np.where(piece == 0, first[doc], length)
    sequence, offset = places.of(np.where(piece == 0, number[doc], number_full[doc] + piece - 1))
    start = np.where(piece == 0, 0, first[doc] + (piece - 1) * length)
    ids = binary_column(np.concatenate(texts).astype("<u4"), np.append(0, np.cumsum(size)))
    columns = [batch.column("doc_id").take(pa.array(doc)), piece.astype(np.int32), start, size.astype(np.int64), sequence, offset, ids]
    names = ["doc_id", "piece", "start", "length", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns], names=names)
