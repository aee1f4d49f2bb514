"""Packing into as few sequences as possible: every token once, only long documents cut, little room left."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from wxspark.llm import bin_plan, fit_packing
from wxspark.llm.tokens import tokenizer_json


def first_fit_decreasing(lengths: list[int], room: int) -> int:
    free: list[int] = []
    for n in sorted(lengths, reverse=True):
        at = next((i for i, left in enumerate(free) if left >= n), len(free))
        if at == len(free):
            free.append(room)
        free[at] -= n
    return len(free)


def test_plan_holds_every_piece_and_comes_close_to_the_tokens():
    rng = np.random.default_rng(1)
    for n in (0, 1, 30, 100_000):
        pieces = np.bincount(np.minimum(rng.lognormal(4, 1, n).astype(int) + 1, 256), minlength=257)
        found = bin_plan.plan(pieces)
        assert (found.repeats @ found.counts == pieces).all()
        tokens = pieces @ np.arange(257)
        assert (found.counts @ np.arange(257) <= 256).all()
        assert found.repeats.sum() <= -(-tokens // 256) * 1.005 + 1
    halves = np.zeros(11, dtype=int)
    halves[[6, 10]] = 3, 2
    assert bin_plan.plan(halves).repeats.sum() == 5


def test_documents_are_packed_whole(spark):
    rng = np.random.default_rng(2)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 999, n)) for n in rng.integers(0, 60, 300)]
    texts += [None, "", "a <|endoftext|> b", "x " * 700, "y " * 127, "tab\t\there\x1f--", "last"]
    rows = [(i, text, "clash") for i, text in enumerate(texts)] + [(None, "no id", ""), (5, texts[5], "")]
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    pieces = fit_packing.pack_whole(spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(5), tokenizer, end_id=2, length=128).collect()
    plain, own, sequences = Tokenizer.from_str(tokenizer), defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        if i == 5:
            assert [p.length for p in own[i]] == [len(ids)] * 2
            continue
        found = sorted(own[i], key=lambda p: p.piece)
        assert np.frombuffer(b"".join(p.ids for p in found), "<u4").tolist() == ids
        assert [p.piece for p in found] == list(range(-(-len(ids) // 128)))
        assert [p.length for p in found[1:]] == [128] * (len(found) - 1)
        assert [p.start for p in found] == [sum(q.length for q in found[:k]) for k in range(len(found))]
    for held in sequences.values():
        at = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 128
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= first_fit_decreasing([p.length for p in pieces], 128) + 1


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fit_packing.pack_whole(none, tokenizer_json("byte_bpe_50k.json"), end_id=2).count() == 0
