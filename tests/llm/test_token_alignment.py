"""Alignments against the definition, applied to one text at a time. All texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tickerforge.llm import token_alignment
from tickerforge.llm.token_alignment import Fragment, byte_ranges

BPE, PIECES = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
TEXTS = ["", None, "a", " ", "The cat's hat, again.", "   x  y \n\n z\t ", "Ünïcödé — 中文 é à la　x  y", "already a ▁ sign", "<|endoftext|></s> <s>",
         "tokenization tokenization", "x" * 300, "a\n  b\xa0 c \xa0  d", "nul \0 sign", "The cat's hat, again."]


@pytest.fixture(scope="module")
def libraries():
    first = Tokenizer.from_file(BPE)
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    signs = token_alignment.byte_signs()
    names = {number: token for token, number in first.get_vocab().items()}

    def encode(text):
        whole = (" " + text).encode()
        a = [(i, bytes(signs[sign] for sign in names[i])) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text)]
        if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
            return [], []
        return a, b
    return encode


def expected(texts, encode):
    """Spans, groups and links of each text by their definitions."""
    made, total = [], Counter()
    for text in texts:
        spans = []
        for tokens in encode(text or ""):
            ends = np.cumsum([len(t) for _, t in tokens]).tolist()
            spans.append([(i, end - len(t), end) for (i, t), end in zip(tokens, ends)])
        a, b = spans
        links = [(x, y) for x, s, e in a for y, s2, e2 in b if s < e2 and s2 < e]
        cuts, groups, start = sorted({e for *_, e in a} & {e for *_, e in b}), [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if s >= start and e <= cut) for side in (a, b)))
            start = cut
        total.update(links)
        made.append((len(a), len(b), len(groups), links, ";".join(groups)))
    best = {}
    for (_, y), count in total.items():
        best[y] = max(best.get(y, 0), count)
    return [(a, b, groups, len(links), sum(total[link] == best[link[1]] for link in links), sum(total[link] for link in links),
             hashlib.sha256(text.encode()).hexdigest() if text else "") for a, b, groups, links, text in made]


@pytest.mark.parametrize("range_bytes", [7, 64 << 10])
def test_alignments(table, libraries, range_bytes):
    random.seed(2)
    texts = TEXTS + ["".join(random.choices(["a", "the", " ", "  ", "é", "中", "ing", "\n", ".", "Q", "12"], k=60)) for _ in range(25)]
    rows = token_alignment.align_documents(table(enumerate(texts)), BPE, PIECES, range_bytes).collect()
    assert [tuple(row)[1:] for row in sorted(rows)] == expected(texts, libraries)


@pytest.mark.parametrize("range_bytes", [1, 6, 64 << 10])
def test_one_space_at_the_end_is_a_token(table, libraries, range_bytes):
    texts = ["hello ", "The cat's hat. ", "a b ", "a  ", "中 ", "hello"]
    rows = token_alignment.align_documents(table(enumerate(texts)), BPE, PIECES, range_bytes).collect()
    assert [tuple(row)[1:] for row in sorted(rows)] == expected(texts, libraries)
    assert all(row.n_a for row in rows)


def test_slices_of_a_column_give_their_own_tokens():
    own = token_alignment.TwoTokenizers(*(open(path, "rb").read() for path in (BPE, PIECES)))
    texts = pa.array(TEXTS * 3)
    for part in (texts.slice(5, 20), texts.slice(20)):
        found, wanted = own.encode(part), own.encode(pa.array(part.to_pylist()))
        assert [tokens.ids.tolist() for tokens in found[:2]] == [tokens.ids.tolist() for tokens in wanted[:2]]
        assert found[2].tolist() == wanted[2].tolist()


def test_null_and_repeated_ids_and_an_empty_table(table):
    assert token_alignment.align_documents(table([]), BPE, PIECES).count() == 0
    rows = token_alignment.align_documents(table([(None, "a b"), (None, "a b"), (1, "a b"), (1, "c")]), BPE, PIECES, 2).collect()
    assert len(rows) == 4 and len({tuple(row)[1:] for row in rows if row.doc_id is None}) == 1


def test_ranges_cover_a_text_without_spaces():
    text = b"word " * 30 + b"x" * 500 + b" end" * 20
    found = list(byte_ranges(text, 64))
    assert [start for start, *_ in found] == [0, *[stop for _, stop, *_ in found[:-1]]] and found[-1][1] == len(text) + 1
    assert all(base <= start and base + len(stretch) >= stop for start, stop, base, stretch in found)
    assert sum(len(stretch) for *_, stretch in found) < 3 * len(text)


def test_joining_fragments_is_associative():
    random.seed(4)
    part = lambda: np.array([random.randrange(99) for _ in range(random.randrange(3))], np.int64)
    some = lambda: Fragment(part(), True, part()) if random.random() < .5 else Fragment(part(), False, part()[:0])

    def join(x, y):
        (one, closed), (other, more) = x, y
        whole, middle = one.join(other)
        return whole, closed + ([middle.tolist()] if middle is not None else []) + more

    flat = lambda x: (x[0].head.tolist(), x[0].cut, x[0].tail.tolist(), x[1])
    for _ in range(200):
        a, b, c = ((some(), []) for _ in range(3))
        assert flat(join(join(a, b), c)) == flat(join(a, join(b, c)))
