"""Encoding against the tokenizer libraries, and exact round trips."""

import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tiktoken
from hypothesis import given, settings, strategies as st
from tokenizers import Tokenizer

from tickerforge.llm import byte_bpe, token_store, unigram_counts

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, WORDS, PIECES = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"))
TEXTS = ["The cat's hat, again.", "", None, "   ", "a  b   c \n\n d\t e ", "Ünïcödé — 中文 é", "x" * 1000, "ab" * 700, "The cat's hat, again.",
         "odd\x1cspace", "<|endoftext|>. <|ENDOFTEXT|>.", "12,345.67 ...wait, what?!", "end. ", "   x"]


@pytest.fixture(scope="module")
def library():
    ranks = byte_bpe.coder(open(RANKS, "rb").read()).ranks
    return tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_byte_bpe_matches_library_and_decodes_to_the_same_bytes(table, library):
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(table(enumerate(TEXTS)), RANKS), RANKS).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: library.encode_ordinary(t or "") for i, t in enumerate(TEXTS)}
    assert {r.doc_id: bytes(r.decoded) for r in rows} == {i: (t or "").encode() for i, t in enumerate(TEXTS)}


def test_one_pass_gives_the_same_ids_and_bytes(table, monkeypatch):
    monkeypatch.setattr(byte_bpe, "IDS_PER_QUERY", 5)
    docs = table(enumerate(TEXTS))
    apart = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, RANKS), RANKS)
    assert sorted(byte_bpe.encode_and_decode(docs, RANKS).collect()) == sorted(apart.collect())
    assert list(byte_bpe.runs(np.array([0, 3, 3, 20, 21]))) == [(0, 3), (3, 4), (4, 5)]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="abc thein'. \n\té1"), max_size=4))
def test_byte_bpe_on_random_texts(library, texts):
    ids, ends = byte_bpe.coder(open(RANKS, "rb").read()).encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, ends[:-1])][:len(texts)] == [library.encode_ordinary(t) for t in texts]


def test_token_files_hold_library_ids_in_order(spark, table, tmp_path):
    docs = [(9 - i, text) for i, text in enumerate(TEXTS[:10])] + [(20 + i, text) for i, text in enumerate(TEXTS[10:])]
    token_store.write_tokens(table(docs), WORDS, str(tmp_path / "ids"))
    rows = sorted(token_store.read_tokens(spark, str(tmp_path / "ids")).collect())
    library, start = Tokenizer.from_file(WORDS), 0
    for row, (doc_id, text) in zip(rows, sorted(docs, key=lambda d: d[0]), strict=True):
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert (row.doc_id, row.start, zlib.crc32(row.ids)) == (doc_id, start, zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_files_of_an_empty_table(spark, table, tmp_path):
    token_store.write_tokens(table([]), WORDS, str(tmp_path / "none"))
    assert token_store.read_tokens(spark, str(tmp_path / "none")).count() == 0


@given(st.lists(st.integers(0, 5000), min_size=1, max_size=300))
def test_elias_fano_selects_every_value(steps):
    values = np.cumsum(steps)
    coded = token_store.EliasFano.encode(values)
    assert coded.values().tolist() == values.tolist()
    assert [coded.select(i) for i in range(len(values))] == values.tolist()


@given(st.lists(st.text("abé", min_size=1, max_size=7), min_size=1, unique=True))
def test_trie_counts_match_every_segmentation(words):
    scores = {"a": -5, "b": -6, "ab": -7, "ba": -12, "aba": -11, "bb": -12}

    def best(word):
        if not word:
            return 0, 0
        size = len(word[0].encode())
        options = [(best(word[1:]), size * unigram_counts.BYTE_SCORE, size)]
        options += [(best(word[n:]), scores[word[:n]], 1) for n in range(1, len(word) + 1) if word[:n] in scores]
        return max((score + own, tokens - used) for (score, tokens), own, used in options)

    assert unigram_counts.trie_counts(words, scores, 3) == [-best(word)[1] for word in words]


def test_token_counts_cover_blank_texts(table):
    rows = {r.doc_id: (r.n_words, r.n_tokens) for r in unigram_counts.count_tokens(table([(1, None), (2, " "), (3, "the the"), (4, "the")]), PIECES).collect()}
    assert rows[1] == rows[2] == (0, 0) and rows[3] == (2, 2 * rows[4][1])


def test_byte_bpe_cuts_long_input_over_queries(library, monkeypatch):
    """Long words and a long text, made up for the test, that no single query may hold."""
    monkeypatch.setattr(byte_bpe, "IDS_PER_QUERY", 1_000)
    coder = byte_bpe.coder(open(RANKS, "rb").read())
    texts = [" ".join(chr(97 + i) * 3 + "xyzq" * 80 for i in range(12)), "plain words again " * 500]
    ids, ends = coder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, ends[:-1])] == [library.encode_ordinary(text) for text in texts]
    long = ids[ends[0]:]
    assert len(long) > 1_000 and coder.decode(long, np.array([len(long)])) == [texts[1].encode()]
