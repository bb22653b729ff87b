"""Language identification of mixed texts: word scores, then the cheapest labelling of the whole word sequence.

Each word's script narrows the candidate languages, letter triples score it in each of them, and a Viterbi pass with a
price for every change of language labels spans. A text's language is the one with most letters in its spans."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerforge.llm.texts import in_sample, map_texts, read_documents
from tickerforge.llm.word_ids import distinct

#: First code points of the scripts told apart; letters below the first range and between unlisted scripts fall in the
#: range that begins before them. Names: Latin, Greek, Cyrillic, Armenian, Hebrew, Arabic, Indic scripts, Thai and its
#: neighbours, Georgian, Hangul letters, Ethiopic and others, Latin and Greek additions, kana, Han, Hangul, other.
SCRIPT_STARTS = np.array([0x0, 0x370, 0x400, 0x530, 0x590, 0x600, 0x900, 0xE00, 0x10A0, 0x1100, 0x1200, 0x1E00, 0x3040,
                          0x3400, 0xAC00, 0xD7B0], np.uint32)
#: Labelled documents that a model learns from, about so many at most; cells of the table of letter triples.
SAMPLE_ROWS, CELLS = 20_000, 1 << 16
#: The log-probability that a change of language costs; a script is a language's own from this share of its letters.
SWITCH_PRICE, SCRIPT_SHARE = 6.0, 0.01
#: Text labelled at a time: the pass walks all texts of a slice together, word by word.
SLICE_BYTES = 16 << 20


def letter_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """Codes of the lower-case words of letters, where each text's words end, and the distinct words."""
    return distinct(pc.split_pattern_regex(pc.utf8_lower(texts.fill_null("")), r"[^\pL\pM]+"))


def triples(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For distinct words: table cells of all letter triples (with the word's borders), where each word's begin, the
    script of each word's first letter, and word lengths."""
    points = np.frombuffer(" ".join(["", *words, ""]).encode("utf-32-le"), np.uint32).astype(np.uint64)
    gaps = np.flatnonzero(points == 32)
    lengths = np.diff(gaps) - 1
    mixed = (points[:-2] * np.uint64(0x9E3779B1) + points[1:-1] * np.uint64(0x85EBCA77) + points[2:] * np.uint64(0xC2B2AE3D))
    cells = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
    first = points[np.minimum(gaps[:-1] + 1, len(points) - 1)]
    return cells, gaps[:-1], np.searchsorted(SCRIPT_STARTS, first, "right") - 1, lengths


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    table: np.ndarray  # cell x language: log-probability of a letter triple
    scripts: np.ndarray  # script x language: whether the language uses the script

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Score of each distinct word in each language, and its letters. A script that no language uses decides nothing."""
        cells, starts, scripts, lengths = triples(words)
        sums = np.concatenate([np.zeros((1, len(self.languages))), np.cumsum(self.table[cells], axis=0, dtype=np.float64)])
        scores = sums[np.minimum(starts + lengths, len(cells))] - sums[starts]
        allowed = self.scripts[scripts] | ~self.scripts[scripts].any(1, keepdims=True)
        scores[~allowed] -= 1e3
        scores[~self.scripts[scripts].any(1) | (lengths == 0)] = 0
        return scores, lengths


def best_path(scores: np.ndarray, codes: np.ndarray, ends: np.ndarray, price: float) -> np.ndarray:
    """The language of every word: Viterbi over all texts at once, one word of each text per step."""
    starts = np.concatenate([[0], ends[:-1]])
    order = np.argsort(starts - ends, kind="stable")  # longest text first
    starts, sizes = starts[order], (ends - np.concatenate([[0], ends[:-1]]))[order]
    path = np.zeros(len(codes), np.int16)
    if not len(codes):
        return path
    active = np.searchsorted(-sizes, -np.arange(sizes[0] + 1), "left")  # texts with more than so many words
    stayed, best = np.zeros((len(codes), scores.shape[1]), bool), np.zeros(len(codes), np.int16)
    state = scores[codes[starts[:active[0]]]]
    finals = np.zeros(len(sizes), np.int16)
    finals[:active[0]] = state.argmax(1)
    for step in range(1, sizes[0]):
        n = active[step]
        state = state[:n]
        leader = state.argmax(1)
        changed = state[np.arange(n), leader][:, None] - price
        at = starts[:n] + step
        keep = state >= changed
        stayed[at], best[at] = keep, leader
        state = np.where(keep, state, changed) + scores[codes[at]]
        finals[:n] = state.argmax(1)
    now = finals
    for step in range(sizes[0] - 1, -1, -1):
        n = active[step]
        at = starts[:n] + step
        path[at] = now[:n]
        now[:n] = np.where(stayed[at, now[:n]], now[:n], best[at]) if step else now[:n]
    return path


def fit(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Learn letter triples and scripts from columns ``text`` and ``lang``; rows where either is null teach nothing.

    The sample is drawn by a hash of the text, and its size does not grow with the table."""
    known = labelled.select("lang", "text").where("text IS NOT NULL AND lang IS NOT NULL")
    part = min(1.0, sample_rows / max(1, known.count()))
    chosen = known.where(in_sample(F.col("text"), part))

    def work(batches):
        for batch in batches:
            for lang in batch.column("lang").unique():
                codes, _, words = letter_words(batch.filter(pc.equal(batch.column("lang"), lang)).column("text"))
                cells, starts, scripts, lengths = triples(words)
                times = np.bincount(codes, minlength=len(words))
                per_cell = np.bincount(cells, np.concatenate([np.repeat(times, np.diff([*starts, len(cells)]))]), CELLS)
                per_cell = np.concatenate([per_cell, np.bincount(scripts, times * lengths, len(SCRIPT_STARTS))])
                at = np.flatnonzero(per_cell)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(at)), pa.array(at), pa.array(per_cell[at])],
                                                 ["lang", "cell", "n"])

    counts = chosen.mapInArrow(work, "lang string, cell bigint, n double").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = tuple(sorted(counts["lang"].unique()))
    sums = np.zeros((CELLS + len(SCRIPT_STARTS), len(languages)))
    for i, lang in enumerate(languages):
        own = counts[counts["lang"] == lang]
        sums[own["cell"].to_numpy(), i] = own["n"]
    table, scripts = sums[:CELLS] + 0.5, sums[CELLS:]
    return LanguageModel(languages, np.log(table / table.sum(0)).astype(np.float32),
                         scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1))


def label_texts(docs: DataFrame, model: LanguageModel, price: float = SWITCH_PRICE) -> DataFrame:
    """doc_id, ``lang_pred``, ``score`` (its share of the text's letters) and ``spans`` (language, first word, words).

    A null text and one without letters are ``und`` with score 0. Ties go to the language first in alphabetical order."""
    names = pa.array([*model.languages, "und"])

    def work(texts):
        codes, ends, words = letter_words(texts)
        if not model.languages:
            nothing = pa.array([0.0] * len(texts)), pa.array([[]] * len(texts), SPANS)
            return {"lang_pred": pa.array(["und"] * len(texts)), "score": nothing[0], "spans": nothing[1]}
        scores, lengths = model.word_scores(words)
        # Splitting leaves empty strings at the borders of a text, and marks without a letter are no word.
        filled = pc.match_substring_regex(pa.array(words, pa.string()), r"\pL").to_numpy(zero_copy_only=False)[codes]
        ends, codes = np.concatenate([[0], np.cumsum(filled)])[ends], codes[filled]
        path = best_path(scores, codes, ends, price)
        text = np.repeat(np.arange(len(ends)), np.diff([0, *ends]))
        share = np.zeros((len(ends), len(model.languages)))
        np.add.at(share, (text, path), lengths[codes])
        total = share.sum(1)
        top = np.where(total > 0, share.argmax(1), len(model.languages))
        begins = np.flatnonzero(np.diff(path, prepend=-1) | np.diff(text, prepend=-1))
        spans = pa.StructArray.from_arrays(
            [names.take(pa.array(path[begins])), pa.array(begins - np.concatenate([[0], ends])[text[begins]]),
             pa.array(np.diff([*begins, len(path)]))], ["lang", "first_word", "words"])
        bounds = np.searchsorted(text[begins], np.arange(len(ends) + 1)).astype(np.int32)
        return {"lang_pred": names.take(pa.array(top)), "score": pa.array(share.max(1) / np.maximum(total, 1)),
                "spans": pa.ListArray.from_arrays(bounds, spans).cast(SPANS)}

    return map_texts(docs, work, "lang_pred string, score double, spans array<struct<lang: string, first_word: bigint, words: bigint>>", SLICE_BYTES)


SPANS = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("words", pa.int64())]))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document. A quarter of them, by a checksum of the id, is held out from learning."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4) == 2
    docs = spark.read.parquet(f"{base}/documents.parquet")
    found = label_texts(docs, fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")
