"""Word shingles of whole texts as 64-bit hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tickerforge.llm.word_ids import distinct

#: Words in a shingle.
WORDS = 5
STEP, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * MIX
    return x ^ (x >> np.uint64(32))


def shingle_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of all texts, repeats included, and where each text's end.

    Words are what ASCII white space separates, with A-Z in lower case. A text of one to four words has its whole
    sequence as its only shingle; a null or blank text has none."""
    codes, ends, words = distinct(pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null(""))))
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    filled = np.fromiter(map(bool, words), bool, len(words))[codes]
    ends, hashes = np.concatenate([[0], np.cumsum(filled)])[ends], hashes[codes[filled]]
    starts = np.concatenate([[0], ends[:-1]])
    sizes = ends - starts
    rolled = np.zeros(len(hashes), np.uint64)
    left = np.repeat(ends, sizes) - np.arange(len(hashes))  # words from here to the end of the text
    padded = np.concatenate([hashes, np.zeros(WORDS, np.uint64)])
    for i in range(WORDS):
        rolled = rolled * STEP + np.where(left > i, padded[i:i + len(hashes)], np.uint64(i))
    keep = left >= WORDS
    keep[starts[(sizes > 0) & (sizes < WORDS)]] = True
    return scramble(rolled[keep]), np.concatenate([[0], np.cumsum(keep)])[ends]


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, ends = shingle_hashes(texts)
    return [np.unique(part) for part in np.split(hashes, ends[:-1])] if len(ends) else []
