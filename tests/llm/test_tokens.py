"""Token ids against the plain library, on texts with odd white space, controls and special tokens."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from wxspark.llm.tokens import TextEncoder, tokenizer_json

#: Made-up parts of texts; any of them may meet.
PARTS = [*"  \n\t\xa0　 \x1f\x1c\x85aAbéж漢。-,.;:!?\x00́﻿​Σİ😀", "  ", "'s", "'t", "23", "--", "...", "<|endoftext|>", "</s>", "word", " Word"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_are_those_of_the_library(name):
    rng = random.Random(5)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(20_000)] + [None, ""]
    encoder, plain = TextEncoder(tokenizer_json(name), memory=100_000), Tokenizer.from_str(tokenizer_json(name))
    assert encoder.by_word
    for i in range(0, len(texts), 3000):
        some = texts[i : i + 3000]
        ids, bounds = encoder.encode(pa.array(some + ["cut off"]).slice(0, len(some)), end_id=7)
        for text, a, b in zip(some, bounds[:-1], bounds[1:], strict=True):
            assert ids[a:b].tolist() == [*plain.encode(text or "", add_special_tokens=False).ids, 7]
