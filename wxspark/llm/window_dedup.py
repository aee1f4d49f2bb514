"""Removal of word windows that an earlier document holds, counted exactly in minimiser buckets.

Consecutive windows that share their least shingle travel together, as one string
with the words of all of them, to the bucket of that shingle. Equal windows have
equal shingles and so meet in one bucket, whose strings arrive sorted by document:
a window is a repeat if the bucket has seen it in a smaller document. Windows that
documents of one batch share travel once, so a passage found everywhere doesn't
fill its bucket. Strings bound for the same task are compressed together, since
neighbouring runs repeat each other's words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wxspark.llm.words import minimiser_runs, shingles, text_pieces, within, words_of
from wxspark.session import stage

RUNS = "bucket int, doc_id long, begin int, end int, words binary"
PACKED = "part int, runs binary"
SPANS = "doc_id long, begin int, end int"
#: Words of the shingles among which a window's least one is chosen.
SHINGLE = 3


#: Text handled at once. A task holds about 30 times as much in arrays of words.
STEP_BYTES = 2 << 20


def _joined(places: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last of each run of neighbouring places with one key."""
    new = np.append(True, (np.diff(places) > 1) | (key[1:] != key[:-1]))[: len(places)]
    return places[new], places[np.append(new[1:], True)[: len(places)]]


def _packed(runs: pa.RecordBatch, parts: int) -> pa.RecordBatch:
    """The runs of each part, by bucket, as one compressed Arrow stream."""
    part = runs.column("bucket").to_numpy().view(np.uint32) % parts
    order = np.argsort(part, kind="stable")
    runs, part = runs.take(pa.array(order)), part[order]
    bounds = np.flatnonzero(np.diff(part, prepend=-1, append=parts))
    streams = []
    for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, runs.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(runs.slice(low, high - low))
        streams.append(sink.getvalue().to_pybytes())
    return pa.RecordBatch.from_arrays([pa.array(part[bounds[:-1]].astype(np.int32)), pa.array(streams, pa.binary())], names=["part", "runs"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for runs in batch.column("runs"):
            yield from pa.ipc.open_stream(runs.as_buffer())


def window_runs(documents: DataFrame, window: int) -> DataFrame:
    """Each run of windows with one minimiser: its bucket, document, place and words. A bucket lies in one partition.

    Windows that a smaller document of the same batch holds are known to be
    repeats. They give a row with the span of their words, ``begin`` to ``end``, and no words.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = min(SHINGLE, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text", STEP_BYTES):
            words = words_of(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            least, _ = minimiser_runs(shingles(words.codes, size), window - size + 1)
            whole = np.flatnonzero(within(words.first, window, len(least)))
            doc = np.searchsorted(words.first, whole, side="right") - 1
            _, which = np.unique(shingles(words.codes, window)[whole], return_inverse=True)
            owner = np.full(which.max(initial=-1) + 1, np.iinfo(np.int64).max)
            np.minimum.at(owner, which, ids[doc])
            repeat = owner[which] < ids[doc]
            head, tail = _joined(whole[~repeat], least[whole[~repeat]])
            known, last = _joined(whole[repeat], doc[repeat])
            data = words.data.tobytes()
            spans = zip(words.starts[head].tolist(), words.ends[tail + window - 1].tolist(), strict=True)
            at = np.concatenate([head, known])
            doc = np.searchsorted(words.first, at, side="right") - 1
            begin = at - words.first[doc]
            end = np.concatenate([np.zeros(len(head), dtype=np.int64), last - known + window + begin[len(head) :]])
            bucket = np.concatenate([least[head] >> np.uint64(32), known.astype(np.uint64)]).astype(np.uint32).view(np.int32)
            texts = [data[a:b] for a, b in spans] + [None] * len(known)
            columns = [pa.array(bucket), pa.array(ids[doc]), pa.array(begin.astype(np.int32)), pa.array(end.astype(np.int32)), pa.array(texts, pa.binary())]
            yield _packed(pa.RecordBatch.from_arrays(columns, names=["bucket", "doc_id", "begin", "end", "words"]), parts)

    return documents.mapInArrow(cut, PACKED).repartitionById(parts, "part").mapInArrow(_unpacked, RUNS)


def repeated_spans(documents: DataFrame, window: int) -> DataFrame:
    """The word spans ``begin`` to ``end`` of each document covered by windows that a smaller ``doc_id`` also has."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket, seen, owner = None, np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        for batch in batches:
            words = words_of(batch.column("words").cast(pa.string()))
            code = shingles(words.codes, window)
            at = np.flatnonzero(within(words.first, window, len(code)))
            code, row = code[at], np.searchsorted(words.first, at, side="right") - 1
            buckets, docs = batch.column("bucket").to_numpy(), batch.column("doc_id").to_numpy()
            # the first document of each different window; rows come in order of document within a bucket
            different, first, which = np.unique(code, return_index=True, return_inverse=True)
            owners = docs[row[first]]
            if buckets[0] != bucket:
                seen, owner = seen[:0], owner[:0]
            elif len(seen):
                near = np.minimum(np.searchsorted(seen, different), len(seen) - 1)
                owners = np.where(seen[near] == different, owner[near], owners)
            # only the last bucket can go on in the next batch
            if buckets[-1] != buckets[0]:
                seen, owner = seen[:0], owner[:0]
            bucket = buckets[-1]
            last = np.unique(which[buckets[row] == bucket])
            last = last[~np.isin(different[last], seen, assume_unique=True)]
            seen, owner = np.concatenate([seen, different[last]]), np.concatenate([owner, owners[last]])
            order = np.argsort(seen, kind="stable")
            seen, owner = seen[order], owner[order]

            repeat = owners[which] < docs[row]
            row, at = row[repeat], at[repeat]
            head, tail = _joined(at, row)
            row = np.searchsorted(words.first, head, side="right") - 1
            begin, end = batch.column("begin").to_numpy(), batch.column("end").to_numpy()
            known = np.flatnonzero(end)
            base = begin[row] - words.first[row]
            columns = [
                np.concatenate([docs[row], docs[known]]),
                np.concatenate([head + base, begin[known]]).astype(np.int32),
                np.concatenate([tail + base + window, end[known]]).astype(np.int32),
            ]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["doc_id", "begin", "end"])

    runs = window_runs(documents, window)
    return runs.sortWithinPartitions("bucket", "doc_id").mapInArrow(find, SPANS)


def remove_repeats(documents: DataFrame, window: int = 13, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's ``doc_id``, ``n_words``, ``n_removed`` and ``text`` of kept words, joined by one space.

    A word goes if a window of ``window`` words over it also starts in a document
    with a smaller ``doc_id``; windows are judged on the input. Repeats within a
    document stay. A null text has no words and gives an empty text. A null
    ``doc_id`` counts as the smallest. Rows that share an id are one document:
    they aren't repeats of each other, and what goes from one goes from the same
    place in the others.
    """
    lowest = -(1 << 63)
    rows = documents.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(lowest)).alias("doc_id"), F.col(text).alias("text"))
    spans = stage(repeated_spans(rows, window), "repeated-windows")
    spans = spans.groupBy("doc_id").agg(F.collect_list("begin").alias("begin"), F.collect_list("end").alias("end"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text", STEP_BYTES):
            words = words_of(batch.column("text"))
            change = np.zeros(len(words.codes) + 1, dtype=np.int64)
            size = np.diff(words.first)
            for name, step in (("begin", 1), ("end", -1)):
                column = batch.column(name)
                counts = np.diff(column.offsets.to_numpy()) if len(column) else size
                doc = np.repeat(np.arange(len(column)), np.where(column.is_null().to_numpy(zero_copy_only=False), 0, counts))
                np.add.at(change, words.first[doc] + np.minimum(column.flatten().to_numpy(), size[doc]), step)
            gone = np.cumsum(change[:-1]) > 0
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
            data, texts = words.data.tobytes(), []
            for low, high in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
                left = low + np.flatnonzero(~gone[low:high])
                texts.append(b" ".join([data[a:b] for a, b in zip(words.starts[left].tolist(), words.ends[left].tolist(), strict=True)]))
            ids = batch.column("doc_id").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, mask=ids == lowest), pa.array(size), pa.array(removed), pa.array(texts, pa.binary()).cast(pa.string())],
                names=["doc_id", "n_words", "n_removed", "text"],
            )

    return rows.join(spans, "doc_id", "left").mapInArrow(keep, "doc_id long, n_words long, n_removed long, text string")
