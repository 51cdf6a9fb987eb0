"""Byte-level BPE token ids of many texts, with each distinct word encoded once.

The tokenizer splits a text before it merges bytes, and some places always start a
new piece: a single space or line break between two other characters, and the end of
a row of letters. So texts can be cut there, and words seen before need not be encoded again.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

# Words kept per worker process; later ones are encoded once for each call.
MEMO_WORDS = 600_000
# Texts encoded together, in bytes; their new words are learned in one go.
ENCODED_BYTES = 4 << 20
TOKENIZER_FILE = "byte_bpe_50k.json"

# Latin letters, with a space before them or not, are one piece.
_LETTERS = re.compile("[ ]?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+").fullmatch

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(65, 91), *range(97, 123)]] = True
# First bytes of characters that are never white space; others may be.
_SOLID = np.zeros(256, dtype=bool)
_SOLID[[*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]] = True


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def word_starts(raw: np.ndarray) -> np.ndarray:
    """Whether the tokenizer starts a new piece at each byte of UTF-8 text, whatever else the text holds.

    It may start others too.
    """
    letter, solid = _LETTER[raw], _SOLID[raw]
    inner = (raw & 0xC0) == 0x80
    # The letters from U+00C0 to U+00FF, without the signs for times and divided.
    letter[1:] |= (raw[:-1] == 0xC3) & (raw[1:] != 0x97) & (raw[1:] != 0xB7)
    for _ in range(3):
        solid[1:] |= inner[1:] & solid[:-1]
    starts = np.zeros(len(raw), dtype=bool)
    if len(raw) < 3:
        return starts
    starts[1:] = letter[:-1] & (raw[1:] < 0x80) & ~letter[1:]
    between = solid[:-2] & solid[2:]
    line = between & (raw[1:-1] == 10)
    starts[1:-1] |= line | between & (raw[1:-1] == 32)
    starts[2:] |= line
    return starts


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level tokenizers write for each byte: printable ones as themselves, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (byte for byte in range(256) if byte not in printable)
    return {byte: chr(byte) for byte in printable} | {byte: chr(256 + k) for k, byte in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


def _ids(tokenizer: Tokenizer, text: str) -> np.ndarray:
    return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype="<u4")


class Encoder:
    """Encodes texts with a byte-level BPE ``tokenizers`` file; special tokens are plain text."""

    def __init__(self, path: str) -> None:
        tokenizer = Tokenizer.from_file(path)
        # Both without the special tokens of the file. Letters are one piece, so lines of them need no further split.
        self._any, self._lines = Tokenizer(tokenizer.model), Tokenizer(tokenizer.model)
        self._any.pre_tokenizer = tokenizer.pre_tokenizer
        self._lines.pre_tokenizer = pre_tokenizers.Split(_BYTE_LETTERS[10], "isolated")
        self._line_end = _ids(self._any, "\n")[0]
        self._memo: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> dict[str, bytes]:
        """Ids of new words, each encoded on its own, as little-endian 32-bit integers."""
        letters = [word for word in words if _LETTERS(word)]
        found = dict.fromkeys(letters)
        found = {word: _ids(self._any, word).tobytes() for word in words if word not in found}
        if letters:
            ids = _ids(self._lines, "\n".join(letters).encode().decode("latin-1").translate(_BYTE_LETTERS))
            ends = np.append(np.flatnonzero(ids == self._line_end), len(ids)) * 4
            data, start = ids.tobytes(), 0
            for word, end in zip(letters, ends.tolist()):
                found[word] = data[start:end]
                start = end + 4
        return found

    def encode_all(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row and the number of each text; a null text counts as empty."""
        data = [(text or "").encode() for text in texts]
        ends = np.cumsum([0, *map(len, data)])
        raw = np.frombuffer(b"".join(data), dtype=np.uint8)
        if not len(raw):
            return np.empty(0, dtype="<u4"), np.zeros(len(texts), dtype=np.int64)
        starts = word_starts(raw)
        starts[ends[ends < len(raw)]] = True
        starts = np.flatnonzero(starts)
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(np.append(starts, len(raw))), pa.py_buffer(raw)).dictionary_encode()
        memo, different = self._memo, words.dictionary.to_pylist()
        new = self._learn([word for word in different if word not in memo])
        made = [memo.get(word) or new[word] for word in different]
        if len(memo) < MEMO_WORDS:
            memo.update(new)
        # The ids of all words in a row, taken from those of the different ones.
        sizes = np.array([len(ids) // 4 for ids in made])
        of = words.indices.to_numpy()
        counts = sizes[of]
        before = np.concatenate([[0], np.cumsum(counts)])
        places = np.repeat((np.cumsum(sizes) - sizes)[of] - before[:-1], counts) + np.arange(before[-1])
        return np.frombuffer(b"".join(made), dtype="<u4")[places], np.diff(before[np.searchsorted(starts, ends)])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; a null text counts as empty."""
        ids, sizes = self.encode_all(texts)
        return np.split(ids, np.cumsum(sizes)[:-1]) if texts else []

    def count(self, text: str) -> int:
        """Number of token ids of one short text."""
        known = self._memo.get(text)
        return len(self._any.encode(text, add_special_tokens=False)) if known is None else len(known) // 4


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per worker process and tokenizer file."""
    return Encoder(path)
