"""Token ids of whole texts, with the ids of repeated words remembered."""

from __future__ import annotations

import os
import uuid
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import AddedToken, Tokenizer

from wxspark.llm.words import SPACES, text_bytes

#: A token of our own that stands between texts encoded together; no text holds it.
SEPARATOR = f"<{uuid.uuid4().hex}>"
#: The last two bytes of each white space character beyond ASCII.
WIDE_SPACES = np.unique([int.from_bytes(chr(c).encode()[-2:]) for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)])
LETTERS = np.array([chr(c).isalpha() and c < 0x80 for c in range(256)])
STOPS = np.array([chr(c) in ".,;:!?" for c in range(256)])
#: Text with white space, letters, digits and signs in many orders.
PROBE = " It's 2 o'clock,  they\n\n said...\tŽluťoučký kůň -- 3.14% (über) \n x_y </s> 漢字。　\t\tend\xa0 \x1f-- "
#: What a remembered word costs beside its characters, in bytes.
ENTRY_BYTES = 150


def tokenizer_json(file_name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), encoding="utf-8") as file:
        return file.read()


def split_words(texts: pa.Array) -> tuple[pa.LargeStringArray, np.ndarray]:
    """All texts cut into words and stops, and the number of pieces before each text.

    A cut lies before an ASCII space or control that no other white space precedes,
    and between an ASCII letter and a stop such as a comma. A piece is thus a word
    with the white space before it, or what follows a word.
    """
    data, bounds = text_bytes(texts)
    space = SPACES[data]
    cut = space.copy()
    cut[1:] &= ~space[:-1]
    at = np.flatnonzero(cut)
    at = at[at > 1]
    at = at[data[at - 1] >= 0x80]
    last_two = data[at - 2].astype(np.int64) << 8 | data[at - 1]
    cut[at[np.isin(last_two, WIDE_SPACES)]] = False
    cut[1:] |= STOPS[data[1:]] & LETTERS[data[:-1]]
    cut[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    offsets = np.append(starts, len(data)).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(data))
    return words, np.searchsorted(starts, bounds)


class TextEncoder:
    """Encodes texts with a ``tokenizers`` tokenizer, given as JSON text, adding no special tokens.

    The ids are those of the library's ``encode(text, add_special_tokens=False)``: a
    special token's own string in a text becomes that token, unless
    ``special_as_text``. Most tokenizers never join characters across the beginning
    of white space, so a text's ids are those of its words in turn. Then each
    different word is encoded once and remembered, within ``memory`` bytes. Other
    tokenizers encode whole texts.
    """

    def __init__(self, json_text: str, special_as_text: bool = False, memory: int = 200_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # each task has one core
        self.tokenizer = Tokenizer.from_str(json_text)
        self.tokenizer.encode_special_tokens = special_as_text
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.tokenizer.add_tokens([AddedToken(SEPARATOR, normalized=False)])
        self.separator = self.tokenizer.token_to_id(SEPARATOR)
        self.memory = memory
        self._forget()
        self.by_word = np.array_equal(self._encode(split_words(pa.array([PROBE]))[0].to_pylist())[0], self._encode([PROBE])[0])

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = np.empty(0, dtype=self.dtype)  # of all remembered words, in order of their numbers
        self.ends = np.zeros(1, dtype=np.int64)
        self.used = 0

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, and the ids before each text.

        Texts are encoded many at a time with a separator token between them, which
        costs far less than as many calls. Ids never depend on what lies beyond a token.
        """
        ids = [np.empty(0, dtype=np.int64)]
        for i in range(0, len(texts), 100):
            joined = SEPARATOR.join(texts[i : i + 100]) + SEPARATOR
            ids.append(np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, dtype=np.int64))
        found = np.concatenate(ids)
        ends = np.flatnonzero(found == self.separator)
        return found[found != self.separator].astype(self.dtype), np.append(0, ends - np.arange(len(ends)))

    def _remember(self, words: list[str]) -> None:
        ids, bounds = self._encode(words)
        self.number.update(zip(words, range(len(self.number), len(self.number) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, ids])
        self.ends = np.concatenate([self.ends, self.ends[-1] + bounds[1:]])
        self.used += sum(map(len, words)) + ENTRY_BYTES * len(words)

    def encode(self, texts: pa.Array, end_id: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in turn, each followed by ``end_id`` if given, and the ids before each text.

        A null text has no ids of its own.
        """
        if self.by_word:
            words, first = split_words(texts)
            counted = words.dictionary_encode()
            different = counted.dictionary.to_numpy(zero_copy_only=False).tolist()
            if self.used > self.memory:
                self._forget()
            if new := [word for word in different if word not in self.number]:
                self._remember(new)
            word = np.fromiter(map(self.number.__getitem__, different), np.int64, len(different))[counted.indices.to_numpy()]
            sizes = self.ends[word + 1] - self.ends[word]
            ends = np.concatenate([[0], np.cumsum(sizes)])
            ids = self.ids[np.repeat(self.ends[word] - ends[:-1], sizes) + np.arange(ends[-1])]
            bounds = ends[first]
        else:
            ids, bounds = self._encode([text or "" for text in texts.to_pylist()])
        if end_id is not None:
            ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
        return ids, bounds


@lru_cache(maxsize=1)
def shared_encoder(json_text: str) -> TextEncoder:
    """The encoder that all tasks of one Python worker use in turn, so that words stay remembered."""
    return TextEncoder(json_text)


def binary_column(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Consecutive runs of ``ids`` as binary values."""
    offsets = (bounds * ids.dtype.itemsize).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(ids))])
