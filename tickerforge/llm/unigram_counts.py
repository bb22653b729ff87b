"""Token counts under a unigram vocabulary, without writing any tokens.

A text's best segmentation is that of its words. Distinct words are walked as a trie: sorted, so that each word
shares its leading letters with the one before. Forward scores belong to prefixes and are computed once for each; the
score at a word's last letter brings its number of tokens, which is kept and summed over the text."""

from __future__ import annotations

import math
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from tickerforge.llm.texts import map_texts, read_documents
from tickerforge.llm.word_ids import WordBook, distinct

#: Marks the beginning of a word in the vocabulary.
WORD_START = "▁"
WORDS_KEPT, SLICE_BYTES = 600_000, 16 << 20
#: Score of a byte that no piece covers, in the units of ``piece_scores``.
BYTE_SCORE = -20_000


def piece_scores(model: bytes) -> dict[str, int]:
    """Pieces and their scores in thousandths: log-probabilities after Zipf's law, from each piece's rank.
    Whole numbers make equal segmentations equal on every machine."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = [i for i in range(pieces.get_piece_size()) if not (pieces.is_control(i) or pieces.is_unknown(i) or pieces.is_byte(i))]
    return {pieces.id_to_piece(i): -round(1000 * math.log(rank + 2)) for rank, i in enumerate(ids)}


def trie_counts(words: list[str], scores: dict[str, int], longest: int) -> list[int]:
    """Tokens in the best segmentation of each distinct word; of equal ones, the fewest.

    ``best[d]`` is the forward score of the current trie node at depth d, with the tokens that reach it (negative, so
    that a plain comparison prefers fewer)."""
    counts = [0] * len(words)
    best: list[tuple[int, int]] = [(0, 0)]
    last = ""
    for at in sorted(range(len(words)), key=words.__getitem__):
        word = words[at]
        shared = len(os.path.commonprefix((last, word)))
        del best[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            missing = len(word[end - 1].encode("utf-8", "replace"))
            score, tokens = best[end - 1]
            top = (score + missing * BYTE_SCORE, tokens - missing)
            for start in range(max(0, end - longest), end):
                if (own := scores.get(word[start:end])) is not None:
                    score, tokens = best[start]
                    if (found := (score + own, tokens - 1)) > top:
                        top = found
            best.append(top)
        counts[at] = -best[-1][1]
        last = word
    return counts


@lru_cache(maxsize=1)
def counter(model: bytes) -> WordBook:
    """The worker's counts of known words, kept between tasks."""
    scores = piece_scores(model)
    longest = max(map(len, scores), default=1)
    return WordBook(lambda words: trie_counts([WORD_START + word for word in words], scores, longest), WORDS_KEPT)


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, ``n_words`` and ``n_tokens`` of the whole text; both are 0 for null, empty and blank texts.

    The vocabulary file (under a megabyte) is read on the driver and shipped with the tasks."""
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(texts):
        codes, ends, words = distinct(pc.utf8_split_whitespace(texts.fill_null("")))
        known = counter(model.value).look_up([word for word in words if word])
        sizes = np.array([known[word] if word else 0 for word in words], np.int64)
        filled = np.array([bool(word) for word in words], np.int64)
        total = lambda values: pa.array(np.diff(np.concatenate([[0], np.cumsum(values[codes])])[ends], prepend=0), pa.int64())
        return {"n_words": total(filled), "n_tokens": total(sizes)}

    return map_texts(docs, work, "n_words bigint, n_tokens bigint", SLICE_BYTES)


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Token counts of every document under the public 32k piece vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(read_documents(spark, base), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
