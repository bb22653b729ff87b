"""Rearranged texts against the definition applied to one text at a time. All texts are made up for the tests."""

import hashlib
import re

import pytest

from tickerforge.llm import fill_middle

TEXTS = ["", None, "one", " ", "  two words\n", "a b c d e f g h", "ünï 中文 　x\x1fy  z ", "has <M> in it", "x" * 40, "<P", "tie tie tie", *["w%d é" % i * 5 for i in range(40)]]


def expected(doc_id, text, rate=50):
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest, n = hashlib.sha256(f"42:{doc_id}".encode()).hexdigest(), len(units)
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= rate:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("piece_bytes", [4, 64 << 10])
def test_outputs_and_restored_texts(table, piece_bytes):
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(10, "tie tie tie"), (10, "another text of ten")]
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = sorted((i, *expected(i, text)[:4], sha(expected(i, text)[4]), sha(text or "")) for i, text in rows)
    found = fill_middle.rearrangement_digests(table(rows), piece_bytes=piece_bytes)
    key = lambda row: tuple(str(value) for value in row)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(want, key=key)
    assert {row[2] for row in want} == {"plain", "psm", "spm"}
    outputs = fill_middle.rearranged_texts(table(rows), rate=100, piece_bytes=piece_bytes).collect()
    assert sorted((r.doc_id, r.text) for r in outputs) == sorted((i, expected(i, text, 100)[4]) for i, text in rows)


def test_long_text_travels_in_pieces(table):
    text = "long text " * 30_000 + "y" * 200_000
    pieces = fill_middle.output_pieces(table([(5, text)]), rate=100).collect()
    assert len(pieces) > 8 and max(len(p.piece) for p in pieces) <= fill_middle.PIECE_BYTES + 3
    assert b"".join(bytes(p.piece) for p in sorted(pieces, key=lambda p: p.place)).decode() == expected(5, text, 100)[4]


def test_null_ids_and_an_empty_table(table):
    assert fill_middle.rearrangement_digests(table([])).count() == 0
    rows = fill_middle.rearrangement_digests(table([(None, "a b"), (None, "c d"), (None, "a b")])).collect()
    assert [r.restored_sha256 for r in sorted(rows)].count(hashlib.sha256(b"a b").hexdigest()) == 2
