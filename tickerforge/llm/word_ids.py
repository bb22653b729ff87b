"""Token ids of whole texts from the ids of their distinct words.

A large text has far fewer distinct words than words. The words of a slice are dictionary-encoded, only distinct ones
go through a tokenizer, and their ids are laid out again in text order."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa


class WordBook:
    """Remembers the ids of words between slices. Words not met for a while are forgotten, to bound its memory."""

    def __init__(self, tokenize: Callable[[list[str]], list[bytes]], keep: int):
        self.tokenize, self.keep = tokenize, keep
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def look_up(self, words: list[str]) -> dict[str, bytes]:
        """The ids of distinct words, as bytes; new words are tokenized in one call."""
        if len(self.recent) > self.keep:
            self.older, self.recent = self.recent, {}
        recent, older = self.recent, self.older
        new = []
        for word in words:
            if word not in recent:
                if (ids := older.get(word)) is None:
                    new.append(word)
                else:
                    recent[word] = ids
        if new:
            recent.update(zip(new, self.tokenize(new)))
        return recent


def lay_out(codes: np.ndarray, ends: np.ndarray, ids: list[bytes], kind: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """The ids of texts and the end of each text in them. ``codes`` number the words of all texts in order, ``ends``
    says where each text's words end, and ``ids`` holds the ids of each distinct word."""
    flat = np.frombuffer(b"".join(ids), kind)
    sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // kind.itemsize
    lengths = sizes[codes]
    after = np.cumsum(lengths)
    small = np.int32 if max(len(flat), after[-1] if len(after) else 0) < 1 << 31 else np.int64
    places = np.repeat(((np.cumsum(sizes) - sizes)[codes] - after + lengths).astype(small), lengths)
    places += np.arange(len(places), dtype=places.dtype)
    return flat[places], np.concatenate([[0], after])[ends]


def distinct(words: pa.ListArray) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Word codes, the end of each text's words, and the distinct words."""
    offsets = words.offsets.to_numpy()
    coded = words.flatten().dictionary_encode()
    return coded.indices.to_numpy(), offsets[1:] - offsets[0], coded.dictionary.to_pylist()
