"""Archives written and read back, with the splits of a large cluster. All pages are made up for the tests."""

import gzip
import hashlib
import itertools
import random
import zlib
from pathlib import Path

import pandas as pd
import pytest

from tickerforge.llm import web_archive
from tickerforge.llm.web_archive import MAGIC, compress, join_members, mend, page_record, parse

DATE = "2024-01-01T00:00:00Z"
LONG = "ü" * 600


@pytest.fixture
def small_splits(spark):
    before = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def archive(spark, tmp_path, rows):
    folder = str(tmp_path / "archive")
    web_archive.write_archive(spark.createDataFrame(rows, "page_id bigint, url string, html string, payload string"), folder)
    return folder


def test_pages_come_back_from_many_splits(spark, tmp_path, small_splits):
    random.seed(5)
    rows = [(i, f"http://a/{i}", "".join(random.choices("abc<>é ", k=random.randrange(900))), "x") for i in range(60)]
    rows += [(100, "u", LONG, "x"), (300, None, LONG, "x"), (200, "a b\r\nX: y", LONG, "x"), (7, "u", None, "x"), (None, "u", LONG, "x")]
    found = web_archive.read_archive(spark, archive(spark, tmp_path, rows)).collect()
    assert len(found) == len(rows)
    by_id = {(r.record_id, r.url): r for r in found}
    for i, url, html, _ in rows:
        if html != LONG:
            record = by_id[f"urn:page:{i}", url]
            assert bytes(record.payload) == (html or "").encode() and record.record_type == "response"
            assert record.payload_digest == hashlib.sha1((html or "").encode()).hexdigest()
    kept, *others = sorted((r for r in found if r.payload_bytes == 1200), key=lambda r: r.record_type)
    assert (kept.record_id, kept.url, bytes(kept.payload).decode()) == ("urn:page:300", None, LONG)
    assert {(r.record_id, r.url, r.refers_to) for r in others} == {
        ("urn:page:100", "u", "urn:page:300"), ("urn:page:200", "a%20b%0D%0AX:%20y", "urn:page:300"), ("urn:page:", "u", "urn:page:300")}
    assert all(r.payload is None and r.payload_digest == kept.payload_digest for r in others)


def test_files_are_plain_gzip_with_one_member_for_each_record(spark, tmp_path):
    folder = archive(spark, tmp_path, [(1, "u", "<p>one", "x"), (2, "u", "<p>two", "x")])
    text = b"".join(gzip.decompress(path.read_bytes()) for path in sorted(Path(folder).glob("part-*")))
    assert text.count(b"WARC/1.1\r\n") == 2 and b"<p>one\r\n\r\n" in text and text.endswith(b"<p>two\r\n\r\n")


def test_empty_table(spark, tmp_path):
    assert web_archive.read_archive(spark, archive(spark, tmp_path, [])).count() == 0


def test_payloads_below_the_limit_are_always_written(spark, tmp_path):
    found = web_archive.read_archive(spark, archive(spark, tmp_path, [(1, "u", "a" * 999, "x"), (2, "u", "a" * 999, "x")])).collect()
    assert [r.record_type for r in found] == ["response"] * 2


def test_very_long_page():
    html = random.Random(3).randbytes(17 << 20)
    raw = compress(page_record(1, "u", html, None, DATE))
    assert raw.endswith(compress(b"")) and parse(raw)["payload"] == html


def split_at(data: bytes, ends: list[int]):
    """What the text source hands over for byte ranges that end at ``ends``."""
    spots = [i for i in range(len(data)) if data.startswith(MAGIC, i)]
    rows = [("f", 0, b"")]
    for spot, after in zip(spots, [*spots[1:], len(data)]):
        start = max([0, *[end for end in ends if end < spot]])
        rows.append(("f", start, data[spot + len(MAGIC):after]))
    return rows


def test_magic_number_inside_a_record_is_no_boundary_in_any_split():
    """Stored, not deflated, members keep the magic number and even whole members of their payload."""
    def plain(record):
        packer = zlib.compressobj(0, zlib.DEFLATED, 31)
        return packer.compress(record) + packer.flush()

    pages = [b"a" + MAGIC + b"b" + MAGIC, b"", MAGIC * 3]
    data = b"".join(plain(page_record(i, "u", page, None, DATE)) for i, page in enumerate(pages))
    for end, width in itertools.product(range(0, len(data), 7), (150, 400)):
        rows = split_at(data, [end, end + width])
        found = [(*row, place) for place, row in enumerate(join_members(rows))]
        cut = pd.DataFrame([row for row in found if row[2]], columns=["file", "start", "state", "raw", "place"])
        whole = [row[3] for row in found if not row[2]] + (mend(cut).raw.tolist() if len(cut) else [])
        assert sorted(parse(raw)["payload"] for raw in whole) == sorted(pages)


def test_cut_archive_fails():
    raw = compress(page_record(1, "u", b"text", None, DATE))[:-30]
    with pytest.raises(ValueError, match="ends inside a record"):
        mend(pd.DataFrame([("f", 0, 1, raw, 0)], columns=["file", "start", "state", "raw", "place"]))
