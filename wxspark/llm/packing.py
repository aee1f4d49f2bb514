"""Packing of all documents into training sequences that keep each source's share of tokens.

Each source is a queue of tokens. Queues are served by deficit round-robin: in
every round a queue earns its share of one sequence, and sends as many whole
grains (runs of tokens) as it has earned; what is left over counts in later
rounds. A queue that earns ``q`` tokens a round has sent ``floor(r * q / grain)``
grains after ``r`` rounds, so the round and the place of any token follow from its
number in the queue. Tasks therefore pack their documents independently, and the
deficits carry across sequences and partitions.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from wxspark.llm.tokens import binary_column, shared_encoder
from wxspark.llm.words import text_pieces
from wxspark.session import stage

TOKENS = "doc_id long, source string, part int, before long, n_tokens long, ids binary"
PIECES = "doc_id long, source string, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Schedule:
    """Where the tokens of each queue go, given the queues' sizes and shares."""

    def __init__(self, tokens: np.ndarray, shares: np.ndarray, length: int, grain: int):
        self.tokens, self.length, self.grain = tokens, length, grain
        self.rate = shares / shares.sum() * length / grain  # grains that a queue earns in a round

    def sent(self, rounds: np.ndarray, queue: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Tokens that the queues have sent after so many rounds."""
        return np.minimum(np.floor(rounds * self.rate[queue]).astype(np.int64) * self.grain, self.tokens[queue])

    def places(self, queue: np.ndarray, grain: np.ndarray) -> np.ndarray:
        """The place of each grain's first token among all tokens."""
        rate = self.rate[queue]
        rounds = np.ceil((grain + 1) / rate).astype(np.int64)
        rounds -= np.floor((rounds - 1) * rate) >= grain + 1  # division may be off by one in the last bit
        rounds += np.floor(rounds * rate) < grain + 1
        out = grain * self.grain - self.sent(rounds - 1, queue)
        for other in range(len(self.tokens)):
            behind = self.sent(rounds - 1, np.full(len(rounds), other))
            out += np.where(other < queue, self.sent(rounds, np.full(len(rounds), other)), behind)
        return out


def tokenize(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Every document's ids with the end id, and the tokens before it in its task's part of its source."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = shared_encoder(tokenizer), TaskContext.get().partitionId(), defaultdict(int)
        for batch in text_pieces(batches, "text"):
            ids, bounds = encoder.encode(batch.column("text"), end_id)
            sizes, before = np.diff(bounds), []
            for source, size in zip(batch.column("source").to_pylist(), sizes.tolist(), strict=True):
                before.append(seen[source])
                seen[source] += size
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array([part] * len(sizes), pa.int32()), pa.array(before, pa.int64()), pa.array(sizes), binary_column(ids, bounds)],
                names=["doc_id", "source", "part", "before", "n_tokens", "ids"],
            )

    return documents.mapInArrow(encode, TOKENS)


def pack(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    length: int = 2048,
    grain: int = 128,
    shares: dict[str, float] | None = None,
    queues: int = 256,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Cut all documents' tokens into pieces and lay them into sequences of ``length`` tokens.

    Each piece has ``doc_id``, ``source``, ``start`` (its document's ids before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` and ``ids``
    (little-endian unsigned 32-bit integers). Every id lies in exactly one piece,
    and only the last sequence may be short. While no source has run out, each
    sequence holds a source's share within about two grains, and so do all sequences up to
    it together. ``shares`` gives sources' weights, by default their tokens;
    sources without a weight keep that default's scale. Sources named in ``shares``
    have queues of their own, and so have the largest others up to ``queues - 1`` in
    all; the rest share one, which bounds the schedule each task receives. A null text is the end id alone; null and empty
    sources are one. Repeated rows are packed as often as they occur.
    """
    width = shared_encoder(tokenizer).dtype.itemsize
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("source"), F.col(text).alias("text"))
    tokens = stage(tokenize(rows, tokenizer, end_id), "tokens")

    parts = tokens.groupBy("source", "part").agg(F.sum("n_tokens").alias("tokens"))
    sources = parts.groupBy("source").agg(F.sum("tokens").alias("tokens"))
    named = list(shares or {})
    largest = sources.orderBy(F.col("source").isin(named).desc(), F.desc("tokens"), "source").limit(max(queues - 1, len(named))).collect()
    rest = sources.agg(F.sum("tokens")).first()[0] or 0
    sizes = [row.tokens for row in largest]
    weights = [(shares or {}).get(row.source, row.tokens) for row in largest]
    if rest > sum(sizes):
        sizes.append(rest - sum(sizes))
        weights.append(rest - sum(sizes[:-1]))
    schedule = Schedule(np.array(sizes, dtype=np.int64), np.array(weights, dtype=np.float64), length, grain)

    own = documents.sparkSession.createDataFrame([(row.source, i) for i, row in enumerate(largest)], "source string, queue int")
    in_queue = Window.partitionBy("queue").orderBy("part", "source")
    # written first, so that its size is known and a small table is sent to the tokens
    offsets = stage(
        parts.join(F.broadcast(own), "source", "left")
        .withColumn("queue", F.coalesce("queue", F.lit(len(largest))))
        .withColumn("first", F.sum("tokens").over(in_queue) - F.col("tokens"))
        .select("source", "part", "queue", "first"),
        "offsets",
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                yield _pieces(batch.slice(i, 1000), schedule, width)

    return tokens.join(offsets, ["source", "part"]).select("doc_id", "source", "queue", (F.col("first") + F.col("before")).alias("at"), "n_tokens", "ids").mapInArrow(cut, PIECES)


def _pieces(batch: pa.RecordBatch, schedule: Schedule, width: int) -> pa.RecordBatch:
    queue, at, n = (batch.column(name).to_numpy() for name in ("queue", "at", "n_tokens"))
    grain, length = schedule.grain, schedule.length
    # the part of each grain that belongs to each document
    low, high = at // grain, (at + n - 1) // grain
    doc = np.repeat(np.arange(len(at)), high - low + 1)
    number = np.arange(len(doc)) - np.repeat(np.cumsum(high - low + 1) - (high - low + 1), high - low + 1) + low[doc]
    begin = np.maximum(number * grain, at[doc])
    size = np.minimum((number + 1) * grain, (at + n)[doc]) - begin
    place = schedule.places(queue[doc], number) + begin - number * grain
    # cut where a sequence ends; a grain is never longer than a sequence
    over = np.maximum(place % length + size - length, 0)
    twice = np.repeat(np.arange(len(doc)), 1 + (over > 0))
    second = np.append(False, twice[1:] == twice[:-1])
    doc, begin, place, over, size = doc[twice], begin[twice], place[twice], over[twice], size[twice]
    begin, place = begin + np.where(second, size - over, 0), place + np.where(second, size - over, 0)
    size = np.where(second, over, size - over)
    # join what lies side by side
    first = np.append(True, (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + size[:-1]) | (place[1:] % length == 0))
    head = np.flatnonzero(first)
    size, doc, place = np.add.reduceat(size, head), doc[head], place[head]
    start = begin[head] - at[doc]
    ids = batch.column("ids")
    texts = [np.frombuffer(x, dtype=f"<u{width}").astype("<u4") for x in ids.to_pylist()]
    payload = [texts[d][a : a + s].tobytes() for d, a, s in zip(doc.tolist(), start.tolist(), size.tolist(), strict=True)]
    columns = [batch.column("doc_id").take(pa.array(doc)), batch.column("source").take(pa.array(doc)), start, size, n[doc], place // length, place % length, payload]
    names = ["doc_id", "source", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, pa.binary() if x is payload else pa.int64()) for x in columns], names=names)
