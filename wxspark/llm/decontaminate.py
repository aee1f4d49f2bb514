"""Benchmark items found in documents by SimHash over windows of the item's size.

A window's fingerprint has a bit for each bit of its words' codes: whether most
words have it set. Windows and items whose fingerprints differ in at most
``radius`` bits are candidates. If two 64-bit fingerprints do, one of their four
16-bit blocks differs in at most a quarter of that, so looking up each block among
the near values of all items finds every one of them. Fingerprints miss some copies
that lack an item's beginning or end, and texts shorter than the item. Those are found
by the item's rarest shingles, one of which every copy has. Shingles then decide.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, functions as F

from wxspark.llm.words import BASE, mix, shingles, text_pieces, within, words_of
from wxspark.session import stage

FOUND = "doc_id long, item_id long, begin int, end int, similarity double"
BLOCKS, BLOCK_BITS = 4, 16
#: Slots of the table that rules out most shingles of documents at once.
SIEVE = 1 << 22


def sums_of_bits(codes: np.ndarray) -> np.ndarray:
    """For each bit: how many of the first words have it, for each number of words."""
    bits = np.unpackbits(codes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return np.concatenate([np.zeros((1, 64), dtype=np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])


def fingerprints(sums: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """The SimHash of ``size`` words from each start."""
    most = 2 * (sums[starts + size] - sums[starts]) > size
    return np.packbits(most, axis=1, bitorder="little").view("<u8")[:, 0]


class Items:
    """Benchmark items of one size, indexed by the values near each block of their fingerprints."""

    def __init__(self, size: int, ids: list[int], codes: np.ndarray, k: int, radius: int):
        self.size, self.ids, self.radius = size, ids, radius
        self.prints = np.array([fingerprints(sums_of_bits(x), np.zeros(1, dtype=np.int64), size)[0] for x in codes], dtype=np.uint64)
        self.shingles = [Counter(shingles(x, k).tolist()) for x in codes]
        flips = [sum(1 << bit for bit in bits) for n in range(radius // BLOCKS + 1) for bits in combinations(range(BLOCK_BITS), n)]
        near = self.blocks(self.prints)[:, :, None] ^ np.array(flips, dtype=np.int64)
        self.index = []
        for block in near:
            values, item = block.ravel(), np.repeat(np.arange(len(ids)), len(flips))
            order = np.argsort(values, kind="stable")
            self.index.append((values[order], item[order]))

    @staticmethod
    def blocks(prints: np.ndarray) -> np.ndarray:
        shifts = np.arange(BLOCKS, dtype=np.uint64) * np.uint64(BLOCK_BITS)
        return ((prints >> shifts[:, None]) & np.uint64((1 << BLOCK_BITS) - 1)).astype(np.int64)

    def candidates(self, prints: np.ndarray) -> Iterable[tuple[int, int]]:
        """All pairs of a window and an item whose fingerprints are within the radius."""
        pairs = []
        for block, (values, item) in zip(self.blocks(prints), self.index, strict=True):
            low, high = np.searchsorted(values, block, side="left"), np.searchsorted(values, block, side="right")
            window = np.repeat(np.arange(len(block)), high - low)
            place = np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[window]
            pairs.append(window * len(self.ids) + item[place])
        pairs = np.unique(np.concatenate(pairs))
        window, item = pairs // len(self.ids), pairs % len(self.ids)
        near = np.bitwise_count(prints[window] ^ self.prints[item]) <= self.radius
        return zip(window[near].tolist(), item[near].tolist(), strict=True)


def weighted_similarity(a: Counter, b: Counter, weight: dict[int, float]) -> float:
    """The weight of the shingles that both have over that of all; unknown ones weigh 1."""
    shared = sum(min(n, b[x]) * weight.get(x, 1.0) for x, n in a.items() if x in b)
    return shared / (sum(n * weight.get(x, 1.0) for some in (a, b) for x, n in some.items()) - shared)


def greater_similarity(a: Counter, b: Counter, weight: dict[int, float]) -> float:
    """The plain or the weighted similarity, whichever is greater."""
    return max(weighted_similarity(a, b, {}), weighted_similarity(a, b, weight))


class RareShingles:
    """Items by their rarest shingles: so many of each that no text alike to ``similarity`` lacks them all."""

    def __init__(self, groups: list[Items], weight: dict[int, float], similarity: float):
        self.weight, self.similarity, self.items, found = weight, similarity, [], []
        for group in groups:
            for item_id, own in zip(group.ids, group.shingles, strict=True):
                codes = sorted(own)
                weights = np.array([weight.get(x, 1.0) for x in codes])
                number, whole = own.total(), sum(n * weight.get(x, 1.0) for x, n in own.items())
                count = heavy = 0.0
                for x in sorted(codes, key=lambda x: (-weight.get(x, 1.0), x)):
                    found.append((x, len(self.items)))
                    count, heavy = count + own[x], heavy + own[x] * weight.get(x, 1.0)
                    if count > (1 - similarity) * number + 1e-6 and heavy > (1 - similarity) * whole + 1e-6:
                        break
                self.items.append((item_id, group.size, own, np.array(codes, dtype=np.uint64), weights, number, whole))
        found.sort()
        self.codes, self.holder = np.array([x for x, _ in found], dtype=np.uint64), np.array([i for _, i in found], dtype=np.int64)

    def candidates(self, codes: np.ndarray, doc: np.ndarray) -> list[tuple[int, int]]:
        """Pairs of a document and an item that share a rare shingle."""
        low, high = np.searchsorted(self.codes, codes, side="left"), np.searchsorted(self.codes, codes, side="right")
        n = high - low
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        pairs = np.unique(np.repeat(doc, n) * len(self.items) + self.holder[place])
        return list(zip((pairs // len(self.items)).tolist(), (pairs % len(self.items)).tolist(), strict=True))

    def best_window(self, item: int, text: np.ndarray, k: int) -> tuple[float, int, int]:
        """Similarity, first word and size of the best window in a text's shingles; a text shorter than the item is one window."""
        _, size, own, codes, weights, number, whole = self.items[item]
        n = min(size - k + 1, len(text))
        at = np.minimum(np.searchsorted(codes, text), len(codes) - 1)
        known = codes[at] == text
        count, heavy = (np.concatenate([[0], np.cumsum(x)]) for x in (known, np.where(known, weights[at], 0)))
        # a window can't share more than all of its shingles that the item has
        may = (count[n:] - count[:-n] >= self.similarity * number - 1e-6) | (heavy[n:] - heavy[:-n] >= self.similarity * whole - 1e-6)
        scores = [(greater_similarity(Counter(text[a : a + n].tolist()), own, self.weight), -a) for a in np.flatnonzero(may).tolist()]
        score, begin = max(scores, default=(0.0, 0))
        return score, -begin, n + k - 1


def common_shingles(texts: DataFrame, k: int) -> DataFrame:
    """Shingles that several different texts have, and how many; texts with the same words are one."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text"):
            words = words_of(batch.column("text"))
            for a, b in zip(words.first[:-1], words.first[1:], strict=True):
                own = np.unique(shingles(words.codes[a:b], k))
                content = np.bitwise_xor.reduce(mix(words.codes[a:b] + np.arange(b - a, dtype=np.uint64) * BASE)) if b > a else np.uint64(0)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (own, np.full(len(own), content))], names=["shingle", "content"])

    pairs = texts.select("text").mapInArrow(work, "shingle long, content long").distinct()
    return pairs.groupBy("shingle").agg(F.count("*").alias("texts")).where("texts > 1")


def _find(documents: DataFrame, items: list[Row], common: DataFrame, k: int, similarity: float, radius: int) -> DataFrame:
    words = words_of(pa.array([item.text for item in items], pa.string()))
    by_size: dict[int, list[int]] = {}
    for i, size in enumerate(np.diff(words.first).tolist()):
        if size >= k:
            by_size.setdefault(size, []).append(i)
    codes = [words.codes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]
    groups = [Items(size, [items[i].item_id for i in some], [codes[i] for i in some], k, radius) for size, some in sorted(by_size.items())]
    holders = {x for group in groups for own in group.shingles for x in own}
    shared = ((row.shingle % (1 << 64), row.texts) for row in common.toLocalIterator())
    weight = {x: 1 / n for x, n in shared if x in holders}  # wording that many items share says less
    rare = RareShingles(groups, weight, similarity)
    known = np.array(sorted(holders), dtype=np.uint64)
    sieve = np.zeros(SIEVE, dtype=bool)
    sieve[known % np.uint64(SIEVE)] = True

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text"):
            text = words_of(batch.column("text"))
            code = shingles(text.codes, k)
            hits = np.flatnonzero(sieve[(code & np.uint64(SIEVE - 1)).astype(np.int64)] & within(text.first, k, len(code)))
            hits = hits[known[np.minimum(np.searchsorted(known, code[hits]), len(known) - 1)] == code[hits]]
            if not len(hits):
                continue
            doc = np.searchsorted(text.first, hits, side="right") - 1
            low, high = text.first[doc], text.first[doc + 1]
            best: dict[tuple[int, int], tuple[float, int, int]] = {}
            # a window without a shingle of any item has similarity 0, so only windows about the others are formed
            reach = groups[-1].size
            near = np.unique(np.concatenate([np.clip(hits + step, low, high - 1) for step in range(-reach, reach + k)]))
            sums = sums_of_bits(text.codes[near])
            for group in groups:
                starts = [(hits - step)[(hits - step >= low) & (hits - step + group.size <= high)] for step in range(group.size - k + 1)]
                starts = np.unique(np.concatenate(starts))
                for window, item in group.candidates(fingerprints(sums, np.searchsorted(near, starts), group.size)):
                    begin = int(starts[window])
                    own = Counter(code[begin : begin + group.size - k + 1].tolist())
                    score = greater_similarity(own, group.shingles[item], weight)
                    key = int(np.searchsorted(text.first, begin, side="right")) - 1, group.ids[item]
                    if score >= similarity and score > best.get(key, (0.0,))[0]:
                        best[key] = score, begin - int(text.first[key[0]]), group.size
            for d, item in rare.candidates(code[hits], doc):
                key = d, rare.items[item][0]
                if best.get(key, (0.0,))[0] < 1:
                    score, begin, size = rare.best_window(item, code[text.first[d] : text.first[d + 1] - k + 1], k)
                    if score >= similarity and score > best.get(key, (0.0,))[0]:
                        best[key] = score, begin, size
            ids = batch.column("doc_id").to_pylist()
            rows = [(ids[doc], item, begin, begin + size, score) for (doc, item), (score, begin, size) in best.items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True) if rows else [[]] * 5, (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.float64()), strict=True)],
                names=["doc_id", "item_id", "begin", "end", "similarity"],
            )

    return documents.mapInArrow(search, FOUND) if groups else documents.sparkSession.createDataFrame([], FOUND)


def contaminated_documents(
    documents: DataFrame, benchmark: DataFrame, k: int = 5, similarity: float = 0.8, radius: int = 11, items_at_once: int = 20_000,
    doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """The benchmark items that documents hold: ``doc_id``, ``item_id``, words ``begin`` to ``end`` and ``similarity``.

    A document holds an item if a window of as many words has shingles of ``k``
    words alike to ``similarity`` or more, by plain or weighted Jaccard; the best window
    counts. A document shorter than the item is compared as a whole. A shingle weighs less the more different items of the benchmark have it. Items go to the tasks ``items_at_once`` at a time, each time
    over all documents, so a task's memory is bounded for any benchmark. Null
    texts hold nothing, and items of fewer than ``k`` words are held by nothing.
    Repeated documents and items are reported for each id once for each row.
    """
    rows = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("text")).toLocalIterator()
    common = stage(common_shingles(benchmark.select(F.col(item_text).alias("text")), k), "common-shingles")
    found = []
    while block := list(islice(items, items_at_once)):
        found.append(_find(rows, block, common, k, similarity, radius))
    return reduce(DataFrame.unionAll, found) if found else documents.sparkSession.createDataFrame([], FOUND)
