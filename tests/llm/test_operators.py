"""Training-data operators on small rows built here, against plain versions of the same rules. All texts are made up."""

from __future__ import annotations

import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wxspark.llm import (
    decontaminate, license_scan, near_dedup, packing, perfect_hash, quality_rules, sharding, suffix_dedup, token_store, url_filter, window_dedup,
)
from wxspark.llm.tokens import tokenizer_json

SCHEMA = "doc_id long, text string, source string, n_words string"
WORDS = [f"{a}{b}" for a in "bcdfglmn" for b in ("a", "eta", "o", "ilu", "ü")]


def some_words(n: int, seed: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    """Copies, near copies, a shared passage, repeated words, nulls, empty texts, and a column whose name clashes."""
    base, passage = some_words(300, 1), some_words(60, 2)
    edited = base.split()
    edited[150] = "edited"
    rows = [base, base, " ".join(edited), f"{some_words(40, 3)}\n{passage} {some_words(30, 4)}", f"{some_words(25, 5)} {passage}", None, "", " \n\t", "one", "la " * 200, some_words(20_000, 6)]
    return [(i, text, ["a", "b", None][i % 3], "clash") for i, text in enumerate(rows)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame(texts, SCHEMA).repartition(3)


def test_window_dedup_equals_plain_version(documents, texts):
    first: dict[tuple, int] = {}
    for i, text, *_ in texts:
        own = words(text)
        for j in range(len(own) - 12):
            first.setdefault(tuple(own[j : j + 13]), i)
    got = {r.doc_id: r for r in window_dedup.remove_repeats(documents).collect()}
    for i, text, *_ in texts:
        own, gone = words(text), set()
        for j in range(len(own) - 12):
            if first[tuple(own[j : j + 13])] < i:
                gone |= set(range(j, j + 13))
        assert (got[i].n_words, got[i].n_removed) == (len(own), len(gone))
        assert got[i].text == " ".join(w for j, w in enumerate(own) if j not in gone)


def test_near_duplicates_share_a_class(documents):
    classes = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(documents).collect()}
    assert classes == {i: 0 if i < 3 else i for i in range(11)}


def test_near_duplicates_are_found_among_texts_that_share_boilerplate(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_TEXTS", 100)
    common, n = some_words(170, 7), 200
    rows = []
    for i in range(n):
        own = [f"own{i}x{j}" for j in range(26)]
        rows += [(i, f"{common} {' '.join(own)}"), (n + i, f"{common} {' '.join(own[:13])} changed{i} {' '.join(own[14:])}")]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: i % n for i in range(2 * n)}


def test_repeated_passages_are_cut_once(documents, texts):
    passages = suffix_dedup.repeated_passages(documents)
    spans = {(r.doc_id, r.begin, r.end) for r in passages.collect()}
    assert spans == {(1, 0, 300), (2, 0, 150), (2, 151, 300), (4, 25, 85)}
    cut = {r.doc_id: r.text for r in suffix_dedup.cut_passages(documents, passages).collect()}
    assert words(cut[2]) == ["edited"] and words(cut[4]) == words(texts[4][1])[:25]
    assert all(cut[i] == texts[i][1] for i in (0, 3, 5, 6, 7, 8, 9, 10))


def test_passages_that_end_in_a_frequent_sentence_are_found(spark):
    sentence, rows = some_words(30, 8), []
    for i in range(60):
        passage = f"{some_words(30, 1000 + i)} {sentence}"
        rows += [(100 + i + 60 * copy, f"{some_words(20, 2000 + 3 * i + copy)} {passage} {some_words(40, 3000 + 3 * i + copy)}") for copy in range(3)]
    rows += [(i if i < 100 else 1000 + i, f"{some_words(60, 4000 + i)} {sentence} {some_words(40, 5000 + i)}") for i in range(400)]
    got = {(r.doc_id, r.begin, r.end) for r in suffix_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    first, expected = {}, {}
    for i, text in sorted(rows):
        own = text.split()
        for j in range(len(own) - 49):
            if first.setdefault(tuple(own[j : j + 50]), i) < i:
                expected[i] = (min(j, expected.get(i, (j, 0))[0]), j + 50)
    assert len(expected) == 120
    assert got == {(i, *span) for i, span in expected.items()}


def test_benchmark_items_are_found_where_they_lie(spark, documents):
    items = spark.createDataFrame([(7, some_words(60, 2)), (8, some_words(40, 99)), (9, None), (10, "too short")], "item_id long, text string")
    found = decontaminate.contaminated_documents(documents, items)
    assert {(r.doc_id, r.item_id, r.begin, r.end, r.similarity) for r in found.collect()} == {(3, 7, 40, 100, 1.0), (4, 7, 25, 85, 1.0)}
    assert decontaminate.contaminated_documents(documents, items.limit(0)).count() == 0


def found_items(spark, texts: list[str], items: list[str], **options) -> set[tuple]:
    documents, benchmark = (spark.createDataFrame(list(enumerate(x)), f"{name} long, text string") for x, name in ((texts, "doc_id"), (items, "item_id")))
    return {(r.doc_id, r.item_id) for r in decontaminate.contaminated_documents(documents, benchmark, **options).collect()}


def test_changed_copies_of_repeated_items_are_found(spark):
    item = some_words(59, 20).split()
    changed = " ".join([*item[:29], "changed", *item[30:]])
    for items_at_once in (1, 10):
        assert found_items(spark, [changed], [" ".join(item)] * 2, items_at_once=items_at_once) == {(0, 0), (0, 1)}


def test_documents_shorter_than_an_item_are_compared(spark):
    item = some_words(59, 21)
    assert found_items(spark, [item.rsplit(" ", 1)[0], " ".join(item.split()[:30])], [item]) == {(0, 0)}


def test_all_copies_without_an_end_are_found_down_to_the_least_similarity(spark):
    items, texts = [], []
    for i in range(900):
        size = 30 + i % 30
        item = [f"w{x}" for x in random.Random(i).sample(range(100_000), size)]
        lost = (size - 4) // 9  # of n shingles n / 9 may differ: (n - n / 9) / (n + n / 9) = 0.8
        around = [f"x{i}y{j}" for j in range(40 + lost)]
        items.append(" ".join(item))
        texts.append(" ".join([*around[:20], *item[: size - lost], *around[20:]] if i % 2 else [*around[:20], *item[lost:], *around[20:]]))
    assert found_items(spark, texts, items) == {(i, i) for i in range(len(items))}


def test_fingerprints_within_radius_are_all_candidates():
    rng = np.random.default_rng(3)
    items = decontaminate.Items(20, list(range(50)), rng.integers(0, 1 << 63, (50, 20), dtype=np.uint64), 5, radius=11)
    prints = items.prints ^ np.array([sum(1 << int(b) for b in rng.choice(64, 11, replace=False)) for _ in range(50)], dtype=np.uint64)
    expected = {(i, j) for i in range(50) for j in range(50) if int(prints[i] ^ items.prints[j]).bit_count() <= 11}
    assert set(items.candidates(prints)) == expected >= {(i, i) for i in range(50)}


def test_statistics_and_learned_rules(spark, documents):
    got = {r.doc_id: r for r in quality_rules.add_statistics(documents).collect()}
    assert (got[9].n_words, got[9].n_repeat_words, got[9].word_chars) == (200, 200, 400)
    assert all(got[i].n_words == got[i].n_lines == got[i].n_repeat_words == 0 for i in (5, 6, 7))
    rows = [(i, some_words(60, i) if i % 4 else "### " * (30 + i % 9)) for i in range(600)]
    counted = quality_rules.add_statistics(spark.createDataFrame(rows, "doc_id long, text string"))
    learned, held_out = counted.where("doc_id < 400"), counted.where("doc_id >= 400")
    rules = quality_rules.learn_rules(learned, bad=F.col("doc_id") % 4 == 0)
    assert rules.rules and held_out.where(rules.accepts() == (F.col("doc_id") % 4 != 0)).count() == 200
    assert quality_rules.learn_rules(learned.limit(0), bad=F.lit(True)).rules == []


def test_licences_are_inherited_from_the_nearest_directory(spark):
    rows = [
        ("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "la bo"), ("a/c/NOTICE", "All rights reserved."), ("a/c/d/y", None),
        ("a/c/z", "// Licensed under the Apache License, Version 2.0.\nla bo"), ("e", "license to grill"), (None, "la"),
    ]
    got = {r.path: (r.license, r.license_origin) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "header"), "a/b/x.txt": ("MIT", "inherited"), "a/c/NOTICE": ("proprietary", "header"),
        "a/c/d/y": ("proprietary", "inherited"), "a/c/z": ("Apache-2.0", "header"), "e": (None, None), None: (None, None),
    }


def test_full_licence_texts_and_headers_are_recognised(spark):
    texts = license_scan.full_texts()
    gpl = "\n".join(f" * {line}".rstrip() for line in license_scan.HEADERS["GPL-3.0-or-later"].split("\n"))
    mit = "\n".join(f"# {line}".rstrip() for line in texts["MIT"].split("\n"))
    owner = "Copyright (c) 2020, A Made-up Owner\nAll rights reserved.\n\n"
    code = "\n".join(f"value{i} = compute{i}(other{i})" for i in range(200))
    rows = [(f"all/{name}/LICENSE", text, name) for name, text in texts.items()] + [(f"all/{name}/src/a.py", code, name) for name in texts]
    rows += [("b/terms", owner + texts["BSD-3-Clause"], "BSD-3-Clause"), ("b/x.py", code, "BSD-3-Clause"), ("c/x.c", f"/*\n{gpl}\n */\n{code}", "GPL-3.0-or-later")]
    rows += [("c/y.py", f"{mit}\n{code}", "MIT"), ("c/z.py", code, None), ("c/w.py", f"{code}\nAll rights reserved.", "proprietary")]
    found = license_scan.scan_licenses(spark.createDataFrame(rows, "path string, text string, expected string"))
    assert {r.path: r.license for r in found.collect()} == {path: name for path, _, name in rows}


def test_longest_url_rule_wins_however_rules_are_split(spark):
    rules = [url_filter.UrlRule(*x) for x in (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"))]
    urls = ["http://a.Example.org/es/1?q", "https://example.org/en/12/3", "x://example.org/en/2", "http://example.org", "http://notexample.org/es/", "no url", None, "http://b.net/#/"]
    rows = spark.createDataFrame([(u, "clash") for u in urls], "url string, host string")
    expected = ["example.org/es/", "example.org/en/1", "org/", None, "org/", None, None, None]
    for size in (1, 100):
        got = {r.url: r.rule for r in url_filter.filter_urls(rows, "url", rules, rules_per_trie=size).collect()}
        assert [got[u] for u in urls] == expected


def test_shuffle_is_a_permutation_with_even_shards(spark):
    for size in (1, 2, 5, 1000):
        assert sorted(sharding.permute(np.arange(size), size, seed=4)) == list(range(size))
    placed = sharding.shuffle_into_shards(spark.range(103).withColumn("slot", F.lit("clash")), ["id"], 8, seed=1).collect()
    slots = sorted((r.shard, r.slot) for r in placed)
    assert slots == sorted((i % 8, i // 8) for i in range(103))
    assert sharding.shuffle_into_shards(spark.range(0), ["id"], 8).count() == 0


def test_perfect_hash_finds_its_keys_only():
    keys = np.random.default_rng(1).choice(1 << 40, 5000, replace=False) - (1 << 39)
    index = perfect_hash.build(keys[:4000])
    assert sorted(perfect_hash.slots(index, keys[:4000])) == list(range(4000))
    assert (perfect_hash.slots(index, keys[4000:]) == -1).all()


def test_token_store_round_trip(spark, documents, texts, tmp_path):
    tokenizer = tokenizer_json("word_bpe_49k.json")
    plain, at = Tokenizer.from_str(tokenizer), 0
    twice = documents.union(spark.createDataFrame([(1, "again", None, None), (None, "no key", None, None)], SCHEMA))
    token_store.write_token_store(twice, str(tmp_path / "store"), tokenizer, end_id=2)
    got = token_store.read_token_store(twice.union(spark.createDataFrame([(99, "", "", "")], SCHEMA)), str(tmp_path / "store")).collect()
    assert len(got) == 13 and sum(r.doc_id is None for r in got) == 1 and all(r.doc_id != 99 for r in got)
    for r in sorted(got, key=lambda r: r.start):
        assert (r.start, r.n_tokens * 4) == (at, len(r.ids))
        at += r.n_tokens
        if r.doc_id not in (None, 1):
            assert np.frombuffer(r.ids, "<u4").tolist() == [*plain.encode(texts[r.doc_id][1] or "", add_special_tokens=False).ids, 2]


def test_packing_places_every_token_once(documents, texts):
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    plain = Tokenizer.from_str(tokenizer)
    for queues in (256, 2):
        pieces = packing.pack(documents, tokenizer, end_id=1, length=256, grain=32, queues=queues).collect()
        ids = {i: b"" for i, *_ in texts}
        for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
            assert p.start * 4 == len(ids[p.doc_id])
            ids[p.doc_id] += p.ids
        for i, text, *_ in texts:
            assert zlib.crc32(ids[i]) == zlib.crc32(np.array([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4").tobytes())
        at = 0
        for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
            assert p.sequence_id * 256 + p.offset == at
            at += p.length


def test_small_sources_named_in_shares_keep_their_share(spark):
    rows = [(i, some_words(300, 6000 + i), "large" if i < 20 else "small" if i < 22 else "other") for i in range(30)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    total = sum(p.length for p in packing.pack(documents, tokenizer, end_id=1).where("source != 'small'").collect())
    pieces = packing.pack(documents, tokenizer, end_id=1, length=1024, grain=32, queues=2, shares={"small": total}).collect()
    assert abs(sum(p.length for p in pieces if p.sequence_id == 0 and p.source == "small") - 512) <= 64


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    for found in (window_dedup.remove_repeats(none), near_dedup.near_duplicates(none), suffix_dedup.repeated_passages(none), packing.pack(none, tokenizer, 1), quality_rules.add_statistics(none)):
        assert found.count() == 0
