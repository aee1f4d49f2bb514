"""Near-duplicate documents by order MinHash, verified by alignment.

A sketch takes a document's few least shingles under one hash and keeps them in
text order, so it changes when passages are moved as well as when words change.
Shingles carry their occurrence number, which makes each one unique in its text.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from wxspark.llm.components import connect
from wxspark.llm.words import BASE, mix, powers, shingles, text_pieces, within, words_of
from wxspark.session import stage

SKETCHES = "doc_id long, content long, content2 long, n_words long, sketches array<long>, codes binary"
#: Shingles in a sketch.
DEPTH = 3
NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Texts, and words, that a block of a large bucket holds on average at most.
BLOCK_TEXTS, BLOCK_WORDS = 1000, 1 << 20
#: Shingles that more texts of a block hold are counted by matrix products, others pair by pair.
FEW = 32


def label(codes: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
    """The codes with the number of earlier equal ones (in the same group) mixed in."""
    keyed = codes if group is None else mix(codes ^ mix(group.astype(np.uint64)))
    order = np.argsort(keyed, kind="stable")
    new = np.append(True, keyed[order][1:] != keyed[order][:-1])[: len(codes)]
    number = np.arange(len(codes)) - np.flatnonzero(new)[np.cumsum(new) - 1] if len(codes) else order
    out = codes.copy()
    again = number > 0
    out[order[again]] = mix(codes[order[again]] + number[again].astype(np.uint64) * BASE)
    return out


def sketch(labels: np.ndarray, first: np.ndarray, tables: int) -> np.ndarray:
    """``tables`` order MinHash sketches of each non-empty run of labels; runs begin at ``first``."""
    size = np.diff(np.append(first, len(labels)))
    run = np.repeat(np.arange(len(first)), size)
    out = np.empty((len(first), tables), dtype=np.uint64)
    for table in range(tables):
        values = mix(labels ^ mix(np.full(1, table + 1, dtype=np.uint64)))
        places = np.empty((len(first), DEPTH), dtype=np.int64)
        for depth in range(DEPTH):
            least = np.minimum.reduceat(values, first)
            at = np.flatnonzero(values == least[run])
            places[run[at[::-1]], depth] = at[::-1]
            values[at] = NONE
        places.sort(axis=1)
        out[:, table] = table + 1
        for depth in range(DEPTH):
            out[:, table] = out[:, table] * BASE + labels[places[:, depth]]
    return mix(out)


def sketch_documents(documents: DataFrame, k: int, tables: int) -> DataFrame:
    """Each document's content key, sketches, and words as 16-bit codes; texts without words are left out."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_pieces(batches, "text"):
            words = words_of(batch.column("text"))
            size = np.diff(words.first)
            has = np.flatnonzero(size)
            if not len(has):
                continue
            first, size = words.first[:-1][has], size[has]
            position = np.arange(len(words.codes)) - np.repeat(first, size)
            terms = mix(words.codes + position.astype(np.uint64) * BASE)
            content = np.add.reduceat(terms, first), np.add.reduceat(mix(terms), first)
            # a text of fewer than k words is one shingle
            code = np.append(shingles(words.codes, k), np.zeros(min(k - 1, len(words.codes)), dtype=np.uint64))[: len(words.codes)]
            inside = np.zeros(len(code), dtype=bool)
            whole = within(words.first, k, len(words.codes) - k + 1)
            inside[: len(whole)] = whole
            short = first[size < k]
            code[short], inside[short] = content[0][size < k], True
            at = np.flatnonzero(inside)
            run = np.searchsorted(first, at, side="right") - 1
            labels = label(code[at], run)
            sketches = sketch(labels, np.searchsorted(run, np.arange(len(has))), tables)
            narrow = (words.codes >> np.uint64(48)).astype("<u2")
            packed = [narrow[a : a + n].tobytes() for a, n in zip(first.tolist(), size.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(has)),
                    *(pa.array(x.view(np.int64)) for x in content),
                    pa.array(size),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(has) + 1, dtype=np.int32) * tables), pa.array(sketches.ravel().view(np.int64))),
                    pa.array(packed, pa.binary()),
                ],
                names=["doc_id", "content", "content2", "n_words", "sketches", "codes"],
            )

    return documents.mapInArrow(work, SKETCHES)


def alignment(a: np.ndarray, b: np.ndarray, similarity: float) -> float:
    """Aligned labelled shingles over all labelled shingles of both texts.

    Labelled shingles are unique in a text, so the longest alignment is the
    longest increasing run of their places. Only places in a band about the
    diagonal count: a pair outside it skips more shingles than ``similarity`` allows.
    """
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = (1 - similarity) * (len(a) + len(b))
    near = np.abs(i - j) <= band
    j = j[near][np.argsort(i[near])]
    if not len(j) or len(j) < similarity * max(len(a), len(b)):
        return 0.0
    aligned = len(j)
    if np.any(j[1:] < j[:-1]):
        ends: list[int] = []
        for place in j.tolist():
            at = bisect_left(ends, place)
            ends[at : at + 1] = [place]
        aligned = len(ends)
    return aligned / (len(a) + len(b) - aligned)


def overlaps(labels: list[np.ndarray]) -> np.ndarray:
    """How many labels each two of the texts share; labels are unique in a text."""
    n = len(labels)
    code, text = np.concatenate(labels), np.repeat(np.arange(n), [len(x) for x in labels])
    order = np.lexsort((text, code))
    code, text = code[order], text[order]
    new = np.append(True, code[1:] != code[:-1])[: len(code)]
    column = np.cumsum(new) - 1
    holders = np.bincount(column)[column] if len(column) else column
    shared = np.zeros((n, n), dtype=np.float32)
    rare = (holders > 1) & (holders <= FEW)
    own, at = column[rare], text[rare]
    for step in range(1, FEW):
        same = own[step:] == own[:-step]
        if not same.any():
            break
        shared += np.bincount(at[:-step][same] * n + at[step:][same], minlength=n * n).reshape(n, n)
    shared += shared.T
    often = holders > FEW
    own, at = np.unique(column[often], return_inverse=True)[1], text[often]
    for low in range(0, int(own[-1]) + 1 if len(own) else 0, 4096):
        a, b = np.searchsorted(own, [low, low + 4096])
        held = np.zeros((n, 4096), dtype=np.float32)
        held[at[a:b], own[a:b] - low] = 1
        shared += held @ held.T
    return shared


def links_within(ids: list[int], roots: list[int], sides: np.ndarray, labels: list[np.ndarray], similarity: float) -> list[tuple[int, int]]:
    """Links that join all texts of a block which ``similarity`` connects and ``roots`` doesn't yet.

    ``sides`` has a bit for each half of the block that a text is in; only texts of
    different halves are compared. An alignment can't be longer than the number of
    shared labels, which rules out most pairs.
    """
    size = np.array([len(x) for x in labels])
    root = np.unique(roots, return_inverse=True)[1]
    alike = overlaps(labels) >= similarity / (1 + similarity) * (size[:, None] + size) - 1e-3
    alike &= (root[:, None] != root) & ((sides[:, None] | sides) == 3) & (size > 0)
    found = []
    for i, j in np.argwhere(np.triu(alike, 1)).tolist():
        if root[i] != root[j] and alignment(labels[i], labels[j], similarity) >= similarity:
            found.append((ids[i], ids[j]))
            root[root == root[j]] = root[i]
    return found


def _unsettled(texts: DataFrame, roots: DataFrame) -> DataFrame:
    """The texts of buckets of more than four that aren't all in one class, dealt so that each two of a bucket meet in a block."""
    classed = texts.join(roots.toDF("doc_id", "root"), "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    bucket = Window.partitionBy("sketch")
    members = (
        classed.select("doc_id", "root", "n_words", F.explode("sketches").alias("sketch"))
        .select("*", F.count("*").over(bucket).alias("texts"), F.min("root").over(bucket).alias("least"), F.max("root").over(bucket).alias("most"))
        .where("texts > 4 and least < most")
    )
    members = stage(members.select("sketch", "doc_id", "root", "n_words"), "crowded-buckets")
    number = F.greatest(F.ceil(F.col("texts") / BLOCK_TEXTS), F.ceil(F.col("words") / BLOCK_WORDS)).cast("int")
    buckets = (
        members.groupBy("sketch")
        .agg(
            F.count("*").alias("texts"), F.sum("n_words").alias("words"),
            F.bit_xor(F.xxhash64("doc_id")).alias("who"), F.bit_xor(F.xxhash64("doc_id", F.lit(1))).alias("who2"),
        )
        .groupBy("texts", "words", "who", "who2")  # the same texts often meet in several tables
        .agg(F.min("sketch").alias("sketch"))
        .select("sketch", number.alias("blocks"))
    )
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    return (
        members.join(buckets, "sketch")
        .select("sketch", "doc_id", "root", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select(
            "sketch", "doc_id", "root", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
            F.when(F.col("own") == F.col("other"), 3).when(F.col("own") < F.col("other"), 1).otherwise(2).alias("sides"),
        )
    )


def near_duplicates(
    documents: DataFrame, k: int = 5, similarity: float = 0.8, tables: int = 12, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every document's ``doc_id`` and ``class_id``, the smallest id among its near-duplicates and their near-duplicates.

    Two documents are linked if their shingles of ``k`` words align in order to
    ``similarity`` or more. Texts with the same words are one text. Different texts
    that share a sketch in one of ``tables`` tables are compared with the first of
    them and the two before them in order of id, which links most texts however
    many are alike. Where more than four share a sketch and aren't all in one class
    by then, every two of different classes are compared too, block by block. A
    null text, or one without words, is in a class of its own. A null id counts as
    the smallest long. Rows that share an id are one document.
    """
    lowest = -(1 << 63)
    rows = documents.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(lowest)).alias("doc_id"), F.col(text).alias("text"))
    sketched = stage(sketch_documents(rows, k, tables), "sketches")
    content = ["content", "content2", "n_words"]
    first = sketched.groupBy(*content).agg(F.min("doc_id").alias("first"))
    copies = stage(sketched.select("doc_id", *content).join(first, content).select("doc_id", "first"), "copies")
    different = sketched.join(copies.where("doc_id = first").select("doc_id").distinct(), "doc_id", "left_semi")

    bucket = Window.partitionBy("sketch").orderBy("doc_id")
    partners = F.array_distinct(F.array_compact(F.array(F.first("doc_id").over(bucket), F.lag("doc_id", 1).over(bucket), F.lag("doc_id", 2).over(bucket))))
    pairs = (
        different.select("doc_id", F.explode("sketches").alias("sketch"))
        .select(F.col("doc_id").alias("b"), partners.alias("partners"))
        .select("b", F.explode("partners").alias("a"))
        .where("a < b")
        .distinct()
    )

    def labels(codes: bytes) -> np.ndarray:
        return label(shingles(np.frombuffer(codes, dtype="<u2").astype(np.uint64) + np.uint64(1), k))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column("codes_a"), batch.column("codes_b"), strict=True)
            linked = [alignment(labels(a.as_py()), labels(b.as_py()), similarity) >= similarity for a, b in texts]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    codes = sketched.select("doc_id", "codes")
    compared = pairs.join(codes.toDF("a", "codes_a"), "a").join(codes.toDF("b", "codes_b"), "b")
    roots = connect(compared.mapInArrow(verify, "a long, b long"))

    def compare(block: pa.Table) -> pa.Table:
        sides = block["sides"].to_numpy()
        found = links_within(block["doc_id"].to_pylist(), block["root"].to_pylist(), sides, [labels(x.as_py()) for x in block["codes"]], similarity)
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    blocks = stage(_unsettled(different, roots), "blocks")
    missed = stage(blocks.join(codes, "doc_id").groupBy("sketch", "low", "high").applyInArrow(compare, "a long, b long"), "missed-links")
    if not missed.isEmpty():
        roots = connect(roots.toDF("a", "b").union(missed))
    classes = copies.distinct().join(roots.toDF("first", "root"), "first", "left").select("doc_id", F.coalesce("root", "first").alias("class_id"))
    found = rows.select("doc_id").join(classes, "doc_id", "left")
    return found.select(*(F.nullif(x, F.lit(lowest)).alias(name) for x, name in ((F.col("doc_id"), "doc_id"), (F.coalesce("class_id", "doc_id"), "class_id"))))
