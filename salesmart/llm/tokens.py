"""Token ids of whole texts from a ``tokenizers`` file, word by word.

A byte-pair vocabulary merges inside words only, so a text's ids are its words'
ids one after another. Words repeat: each worker keeps the ids of the words it
has met and asks the library's model for new ones only. The ids equal those of
``Tokenizer.encode(text, add_special_tokens=False)``.
"""

from __future__ import annotations

import functools
import json
import re
from array import array

import numpy as np
import regex
from tokenizers import Tokenizer

#: How a byte-level vocabulary without a pattern of its own cuts text.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: A space that is not followed by a word's first character.
LOOSE_SPACE = re.compile(r" (?!\S)")
WORD_START = re.compile(r"(?= \S)")
#: Memory for the words whose ids a worker keeps.
MOST_BYTES = 250_000_000
#: Longer words are met again too seldom to be kept: texts without spaces are one word.
LONG_WORD = 50
#: What a kept word takes beside its characters and ids.
_ENTRY = 180


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary:
    itself where printable, else the next free letter from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class Words(dict):
    """Ids of each word met so far, as little-endian bytes; ``size`` estimates their memory."""

    def __init__(self, ids_of):
        super().__init__()
        self.ids_of, self.size = ids_of, 0

    def __missing__(self, word: str) -> bytes:
        ids = self.ids_of(word)
        if len(word) <= LONG_WORD:
            self[word] = ids
            self.size += _ENTRY + 2 * len(word) + len(ids)
        return ids

    def clear(self) -> None:
        super().clear()
        self.size = 0


class WordEncoder:
    """Ids of texts, with what is known of words kept between texts."""

    def __init__(self, path: str, most_bytes: int = MOST_BYTES):
        """``most_bytes``: when the words kept take more, all are forgotten."""
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.code = "H" if self.vocabulary <= 1 << 16 else "I"
        self.dtype = np.dtype(f"u{array(self.code).itemsize}")
        steps = spec["pre_tokenizer"].get("pretokenizers", [spec["pre_tokenizer"]])
        own = [s["pattern"]["Regex"] for s in steps if s["type"] == "Split"]
        self.keeps_space = not own
        self.pieces = regex.compile(own[0] if own else BYTE_LEVEL_PATTERN).findall
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.normalizer = self.tokenizer.normalizer
        self.letters = byte_letters()
        self.tokenize = self.tokenizer.model.tokenize
        self.most_bytes = most_bytes
        self.words = Words(self._new)

    def _new(self, word: str) -> bytes:
        """Ids of a word that was not met before."""
        if not word.isalpha() and any(s in word for s in self.special):
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
            return array(self.code, ids).tobytes()
        word = self._plain(word)
        if not (word.removeprefix(" ") if self.keeps_space else word).isalpha():
            pieces = self.pieces(word)
            if pieces != [word]:
                return b"".join(map(self.words.__getitem__, pieces))
        letters = word.encode().decode("latin-1").translate(self.letters)
        return array(self.code, [t.id for t in self.tokenize(letters)]).tobytes()

    def _plain(self, word: str) -> str:
        if self.normalizer is None:
            return word
        return word.lower() if word.isascii() else self.normalizer.normalize_str(word)

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; none for null."""
        if not text:
            return np.empty(0, self.dtype)
        if self.keeps_space:
            words = WORD_START.split(text) if LOOSE_SPACE.search(text) else _spaced(text)
        else:
            words = text.split(" ")
        if self.words.size > self.most_bytes:
            self.words.clear()
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), self.dtype)


def _spaced(text: str) -> list[str]:
    """Words with the single space before each."""
    return text.replace(" ", "\0 ").split("\0") if "\0" not in text else WORD_START.split(text)


@functools.lru_cache(maxsize=2)
def encoder(path: str, most_bytes: int = MOST_BYTES) -> WordEncoder:
    """One encoder for each file and worker process."""
    return WordEncoder(path, most_bytes)
