"""Passages that repeat across documents, found with sparse suffix arrays over words.

Suffixes are kept only where a text's words select them: at the least shingle of
every stretch of shingles. A passage of the wanted length holds such a place near
its beginning in every copy. Suffixes that begin with the same words are sorted
together, neighbours are compared, and each match is extended to the left. What
isn't settled by neighbours is looked up by whole windows of the wanted length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from wxspark.llm.words import BASE, minimiser_runs, mix, shingles, text_pieces, within, words_of
from wxspark.session import stage

SUFFIXES = "doc_id long, at int, suffix binary, before binary"
MEMBERS = "doc_id long, at int, suffix binary, before binary, run long, left int, right int, other long, sure_left int, sure_right int, most int"
PASSAGES = "doc_id long, begin int, end int, also_in long, window long"
#: Words of a shingle.
SHINGLE = 4
#: Words with which suffixes must begin alike to meet. Fewer give larger groups, more a denser selection.
PREFIX = 10


def selected_suffixes(documents: DataFrame, least_words: int) -> DataFrame:
    """Suffixes at selected places, cut to ``least_words`` words of 16 bits, and the words before them, nearest first."""
    reach = least_words - PREFIX  # a passage has a place in its first `reach` words, and PREFIX words after it

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text"):
            words = words_of(batch.column("text"))
            least, place = minimiser_runs(shingles(words.codes, SHINGLE), reach)
            whole = np.flatnonzero(within(words.first, reach + SHINGLE - 1, len(least)))
            # in a text that repeats itself equal shingles follow each other: one place in each stretch will do
            new = np.append(True, (np.diff(whole) > 1) | (least[whole[1:]] != least[whole[:-1]]))[: len(whole)]
            since = np.arange(len(whole)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(whole) else whole
            at = np.unique(place[whole[since % reach == 0]])
            doc = np.searchsorted(words.first, at, side="right") - 1
            codes = (words.codes >> np.uint64(48)).astype(">u2")  # big-endian, so bytes sort as numbers
            forward, backward, n = codes.tobytes(), codes[::-1].tobytes(), len(codes)
            ends, begins = np.minimum(at + least_words, words.first[doc + 1]), np.maximum(at - reach, words.first[doc])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(doc)),
                    pa.array((at - words.first[doc]).astype(np.int32)),
                    pa.array([forward[2 * a : 2 * b] for a, b in zip(at.tolist(), ends.tolist(), strict=True)], pa.binary()),
                    pa.array([backward[2 * (n - a) : 2 * (n - b)] for a, b in zip(at.tolist(), begins.tolist(), strict=True)], pa.binary()),
                ],
                names=["doc_id", "at", "suffix", "before"],
            )

    return documents.mapInArrow(select, SUFFIXES)


def _table(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The 16-bit words of each string as a row, and which of its places are filled."""
    offsets = np.frombuffer(strings.buffers()[1], dtype=np.int32)[strings.offset : strings.offset + len(strings) + 1] // 2
    there = np.arange(width) < np.diff(offsets)[:, None]
    table = np.zeros(there.shape, dtype=np.uint16)
    table[there] = np.frombuffer(strings.buffers()[2] or b"", dtype=np.uint16)[offsets[0] : offsets[-1]]
    return table, there


def _common(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How many words from the first on the rows of ``a`` share with those of ``b``."""
    equal = (a[0] == b[0]) & a[1] & b[1]
    return np.where(equal.all(axis=1), equal.shape[1], equal.argmin(axis=1))


def _column(table: pa.Table, name: str) -> pa.Array:
    return table[name].combine_chunks().chunk(0) if isinstance(table[name].combine_chunks(), pa.ChunkedArray) else table[name].combine_chunks()


def neighbour_matches(suffixes: DataFrame, least_words: int) -> DataFrame:
    """The suffixes that begin like a neighbour in sorted order; those that begin alike have one ``run``.

    ``left`` and ``right`` count the words, before the place and from it on, that
    neighbours of a smaller id share if they share ``least_words`` or more in all;
    ``other`` is such a neighbour. ``sure_left`` and ``sure_right`` are what a single
    one of them shares, and ``most`` is how many words from the place on any
    neighbour shares; no other suffix shares more.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, held, link = TaskContext.get().partitionId() << 40, None, None
        for batch in batches:
            # the last suffix so far waits until its next neighbour is known
            rows = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks().to_batches()[0]
            suffix, before = _table(rows.column("suffix"), least_words), _table(rows.column("before"), least_words)
            right = _common([x[1:] for x in suffix], [x[:-1] for x in suffix])
            left = _common([x[1:] for x in before], [x[:-1] for x in before])
            alike = right >= PREFIX
            left = np.where(alike & (right + left >= least_words), left, -1)  # -1: no match
            doc = rows.column("doc_id").to_numpy()
            # each suffix with the one before it, and with the one after it
            link = link or (False, 0, 0, 0)
            back = [np.append(x, y) for x, y in zip(link, (alike, right, left, doc[:-1]), strict=True)]
            ahead = [alike, right, left, doc[1:]]
            runs = run + np.concatenate([[0], np.cumsum(~alike)])
            yield from _members(rows.slice(0, len(alike)), [x[:-1] for x in back], ahead, runs[:-1])
            held, run, link = rows.slice(len(alike)), int(runs[-1]), tuple(x[-1] for x in back)
        if held is not None:
            none = [np.zeros(1, dtype=bool), *(np.zeros(1, dtype=np.int64) for _ in range(3))]
            yield from _members(held, [np.array([x]) for x in link], none, np.array([run]))

    prefix = F.substring("suffix", 1, 2 * PREFIX)
    together = suffixes.repartition(prefix).sortWithinPartitions("suffix", "before", "doc_id", "at")
    return together.mapInArrow(compare, MEMBERS)


def _members(rows: pa.RecordBatch, back: list[np.ndarray], ahead: list[np.ndarray], run: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows that begin like a neighbour; ``back`` and ``ahead`` say whether they do, the words shared to the right and left, and with whom."""
    doc = rows.column("doc_id").to_numpy()
    smaller = [x[0].astype(bool) & (x[2] >= 0) & (x[3] < doc) for x in (back, ahead)]
    right, left = (np.maximum(*(np.where(is_smaller, x[i], 0) for is_smaller, x in zip(smaller, (back, ahead), strict=True))) for i in (1, 2))
    other = np.where(smaller[0], back[3], ahead[3])
    whole = [np.where(is_smaller, x[1] + x[2], -1) for is_smaller, x in zip(smaller, (back, ahead), strict=True)]
    sure = [np.where(np.maximum(*whole) < 0, 0, np.where(whole[0] >= whole[1], back[i], ahead[i])) for i in (2, 1)]
    most = np.maximum(*(np.where(x[0].astype(bool), x[1], 0) for x in (back, ahead)))
    keep = np.flatnonzero(back[0].astype(bool) | ahead[0].astype(bool))
    if len(keep):
        own = rows.take(pa.array(keep))
        added = [pa.array(run[keep]), *(pa.array(x[keep].astype(np.int32)) for x in (left, right)), pa.array(other[keep], mask=right[keep] == 0)]
        added += [pa.array(x[keep].astype(np.int32)) for x in (*sure, most)]
        yield pa.RecordBatch.from_arrays([*own.columns, *added], names=["doc_id", "at", "suffix", "before", "run", "left", "right", "other", "sure_left", "sure_right", "most"])


def _open_windows(batch: pa.RecordBatch, settled: list[tuple[np.ndarray, np.ndarray]], least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``least_words`` words about each place that others may hold: row, words before the place, and hash.

    Left out are windows that one smaller document is known to hold (``settled``: words
    shared to the left and right), so the first holder of a window always keeps it.
    """
    reach = least_words - PREFIX
    (suffix, _), (before, there) = _table(batch.column("suffix"), least_words), _table(batch.column("before"), reach)
    back = np.arange(reach + 1)
    is_open = (back <= there.sum(axis=1)[:, None]) & (least_words - back <= batch.column("most").to_numpy()[:, None])
    for left, right in settled:
        is_open &= (back > left[:, None]) | (least_words - back > right[:, None])
    row, back = np.nonzero(is_open)
    codes = mix(np.concatenate([before[:, ::-1], suffix], axis=1).astype(np.uint64) + np.uint64(1)).ravel()
    at, window = row * (reach + least_words) + reach - back, np.zeros(len(row), dtype=np.uint64)
    for i in range(least_words):
        window = window * BASE + codes[at + i]
    return row, back, mix(window).view(np.int64)


def first_matches(members: DataFrame, least_words: int) -> DataFrame:
    """What each member shares with the smallest document of its run, and with its neighbours of smaller ids.

    Rows with a ``window`` aren't matches yet, but windows that another document may hold.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            right, left = (_common(_table(batch.column(name), least_words), _table(batch.column(f"first_{name}"), least_words)) for name in ("suffix", "before"))
            doc, first, other = (batch.column(name).fill_null(0).to_numpy() for name in ("doc_id", "first_id", "other"))
            linked = (right + left >= least_words) & (first < doc)
            settled = [(np.where(linked, left, 0), np.where(linked, right, 0)), tuple(batch.column(f"sure_{name}").to_numpy() for name in ("left", "right"))]
            row, back, window = _open_windows(batch, settled, least_words)
            right = np.maximum(np.where(linked, right, 0), batch.column("right").to_numpy())
            left = np.maximum(np.where(linked, left, 0), batch.column("left").to_numpy())
            keep, at = right > 0, batch.column("at").to_numpy()
            columns = [doc, (at - left).astype(np.int32), (at + right).astype(np.int32), np.where(linked, first, other)]
            names = ["doc_id", "begin", "end", "also_in", "window"]
            yield pa.RecordBatch.from_arrays([*(pa.array(x[keep]) for x in columns), pa.nulls(int(keep.sum()), pa.int64())], names=names)
            begin = (at[row] - back).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(doc[row]), pa.array(begin), pa.array(begin + np.int32(least_words)), pa.nulls(len(row), pa.int64()), pa.array(window)], names=names)

    text = F.struct("doc_id", "suffix", "before")
    first = members.groupBy("run").agg(F.min_by(text, F.struct("doc_id", "at")).alias("first"))
    first = first.select("run", *(F.col(f"first.{a}").alias(f"first_{b}") for a, b in (("doc_id", "id"), ("suffix", "suffix"), ("before", "before"))))
    return members.join(first, "run").mapInArrow(compare, PASSAGES)


def repeated_passages(documents: DataFrame, least_words: int = 50, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The passages of each document that a document with a smaller id holds too.

    One row per passage: ``doc_id``, its words ``begin`` up to ``end`` (numbers from
    0), and ``also_in``, one of those documents. The smallest document that holds a
    passage isn't reported for it, so cutting all of them leaves a copy. Words are
    runs of characters other than ASCII white space. Passages have ``least_words`` words or more;
    overlapping ones are one. Repeats within a document don't count. Null and
    short texts have no passages. A null id counts as the smallest long, and rows
    that share an id are one document.
    """
    if least_words < PREFIX + SHINGLE:
        raise ValueError(f"least_words must be {PREFIX + SHINGLE} or more")
    rows = documents.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(-(1 << 63))).alias("doc_id"), F.col(text).alias("text"))
    members = stage(neighbour_matches(selected_suffixes(rows, least_words), least_words), "matches")
    matches = stage(first_matches(members, least_words), "windows")
    windows = matches.where("window is not null")
    holders = windows.groupBy("window").agg(F.min("doc_id").alias("holder"), F.max("doc_id").alias("last")).where("holder < last")
    others = windows.join(holders, "window").where("doc_id > holder").select("doc_id", "begin", "end", F.col("holder").alias("also_in"))
    repeats = matches.where("window is null").drop("window").union(others).groupBy("doc_id", "begin", "end").agg(F.min("also_in").alias("also_in"))
    in_text = Window.partitionBy("doc_id").orderBy("begin", "end")
    reached = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    islands = repeats.withColumn("new", F.coalesce(F.col("begin") > reached, F.lit(True)).cast("int")).withColumn("island", F.sum("new").over(in_text))
    return islands.groupBy("doc_id", "island").agg(F.min("begin").alias("begin"), F.max("end").alias("end"), F.min("also_in").alias("also_in")).drop("island")


def cut_passages(documents: DataFrame, passages: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` without the words of ``passages``; white space before a cut word goes with it. Other texts stay as they are."""
    spans = passages.groupBy(F.col("doc_id").alias("doc")).agg(F.sort_array(F.collect_list(F.struct("begin", "end"))).alias("spans"))

    @F.pandas_udf("string")
    def cut(texts, spans):
        out = []
        for one, some in zip(texts, spans, strict=True):
            words = words_of(pa.array([one]))
            data, parts, at = words.data.tobytes(), [], 0
            for span in some:
                begin, end = min(span["begin"], len(words.codes)), min(span["end"], len(words.codes))
                if begin < end:
                    parts.append(data[at : words.ends[begin - 1] if begin else 0])
                    at = int(words.ends[end - 1])
            out.append(b"".join([*parts, data[at:]]).decode())
        return type(texts)(out)

    whole = F.col("row").getField(text)
    joined = documents.select(F.struct("*").alias("row")).join(spans, F.coalesce(F.col("row").getField(doc_id).cast("long"), F.lit(-(1 << 63))) == F.col("doc"), "left")
    has = F.col("spans").isNotNull() & whole.isNotNull()
    cut_text = F.when(has, cut(F.when(has, whole).otherwise(""), F.coalesce("spans", F.array().cast("array<struct<begin: int, end: int>>")))).otherwise(whole)
    return joined.select(F.col("row").withField(text, cut_text).alias("row")).select("row.*")
