"""Byte-level token ids of texts, worked out once per distinct word.

A byte-level pre-tokenizer always starts a new token at a single space between two other
characters, so a text's ids are those of its words in a row, each word with its space.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
import tiktoken

# The pre-tokenizer's split pattern and the one special token of the 50k vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = "<|endoftext|>"

_WORD_END = re.compile(r"(?<=\S) (?=\S)")
_OTHER_SPACES = re.compile(r"\s\s|^ | $")


def read_tokenizer(folder: str | None, name: str) -> bytes:
    """The tokenizer file ``name`` of ``folder`` (default: the folder in TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def words_of(text: str) -> list[str]:
    """The text cut at every single space between two other characters: joined by spaces, the
    words are the text again."""
    return _WORD_END.split(text) if _OTHER_SPACES.search(text) else text.split(" ")


class ByteTokens:
    """Token ids of words that follow a space. ``ranks`` is a rank file's content."""

    def __init__(self, ranks: bytes):
        found = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.special = len(found)
        self.coder = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=found, special_tokens={SPECIAL: self.special})
        self.pieces = np.full(len(found) + 1, SPECIAL.encode(), object)
        self.pieces[list(found.values())] = list(found)
        self.starts = np.array([p[:1] == b" " for p in self.pieces])

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``words``, one word after another, and how many each word has."""
        alone = [" " in w or w != w.strip() for w in words]
        ids = np.array(self.coder.encode_ordinary("".join([" " + w for w, a in zip(words, alone) if not a])), np.int64)
        counts = np.diff(np.flatnonzero(np.append(self.starts[ids], True)))
        if not any(alone):
            return ids, counts
        rows = iter(np.split(ids, np.cumsum(counts)[:-1]))
        found = [np.array(self.coder.encode_ordinary(" " + w), np.int64) if a else next(rows) for w, a in zip(words, alone)]
        return np.concatenate(found), np.array([len(f) for f in found])
