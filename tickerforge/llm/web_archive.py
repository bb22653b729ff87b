"""Web archives (WARC): write pages as compressed records, and read archives in splits.

An archive is a run of gzip members, one for each record. Spark's text source does the input and output, so archives can
lie in any store that Spark reads:

* writing: every member ends in a zero byte, the top byte of its length. The text writer puts that byte between its rows
  as the separator, so its files are plain archives;
* reading: the separator is the magic number of gzip. Each task scans its byte range for it, owns the members that start
  inside, and reads the last one beyond the end of the range.

The magic number also occurs inside compressed data. A member therefore counts as a new record only if its first bytes
decode to a record's header; otherwise it goes on with the record before it."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerforge.llm.texts import slices, stored
from tickerforge.sources.store import fresh_folder

MAGIC = b"\x1f\x8b\x08"
#: A page with the payload of another one refers to it from this size on (in bytes).
LEAST_SHARED = 1000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ID_PREFIX = "urn:page:"

RECORD_SCHEMA = ("record_id string, record_type string, url string, refers_to string, payload_bytes bigint, "
                 "payload_digest string, payload binary")
RECORD_ARROW = pa.schema([(name, {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}[kind])
                          for name, kind in map(str.split, RECORD_SCHEMA.split(", "))])


# -- writing --------------------------------------------------------------------

def compress(record: bytes) -> bytes:
    """One gzip member. From 16 MB on the top byte of the length may not be zero: an empty member then follows."""
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    member = packer.compress(record) + packer.flush()
    return member if member.endswith(b"\0") else member + compress(b"")


def page_record(page_id: object, url: str | None, html: bytes, refers_to: object, date: str) -> bytes:
    """A response with its payload, or a revisit that names the page with the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    block = http + html if refers_to is None else http
    fields = {"WARC-Type": "response" if refers_to is None else "revisit",
              "WARC-Record-ID": f"<{ID_PREFIX}{'' if page_id is None else page_id}>", "WARC-Date": date,
              "WARC-Payload-Digest": "sha1:" + base64.b32encode(hashlib.sha1(html).digest()).decode(),
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if url is not None:
        fields["WARC-Target-URI"] = re.sub(r"[\0-\x20\x7f]", lambda sign: f"%{ord(sign[0]):02X}", url)
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<{ID_PREFIX}{refers_to}>", "WARC-Profile": SAME_PAYLOAD}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def write_archive(pages: DataFrame, folder: str, date: dt.datetime | None = None) -> None:
    """Write a record for each row of ``pages`` (page_id, url, html) to ``folder``, dated ``date`` (by default now).

    Of pages with equal payloads of 1000 bytes or more, the one with the largest page_id is written in full and the
    others refer to it. A null html is an empty payload, a null url is left out, and a null page_id gives a record
    without a number that others never refer to. Of rows that repeat the largest page_id, each is written in full."""
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    keyed = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("text")).withColumn("digest", F.sha1("text"))
    shared = (keyed.where(F.octet_length("text") >= LEAST_SHARED).groupBy("digest")
              .agg(F.max("page_id").alias("largest"), F.count(F.lit(1)).alias("pages")).where("pages > 1"))
    # Written first, so that Spark knows its size when it plans the join.
    rows = (keyed.join(stored(shared.select("digest", "largest"), "shared-payloads"), "digest", "left")
            .select("page_id", "url", "text", F.expr("CASE WHEN page_id <=> largest THEN NULL ELSE largest END").alias("refers_to")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            ids, urls, texts, others = (part.column(name).to_pylist() for name in ("page_id", "url", "text", "refers_to"))
            members = [compress(page_record(i, url, text.encode(), other, stamp))[:-1]
                       for i, url, text, other in zip(ids, urls, texts, others)]
            yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])

    rows.mapInArrow(run, "member binary").select(F.col("member").cast("string")).write.option("lineSep", "\0").text(folder)


# -- reading --------------------------------------------------------------------

def starts_record(member: bytes) -> bool:
    """Whether a candidate member decodes to the header of a record."""
    try:
        return zlib.decompressobj(31).decompress(member, 5) == b"WARC/"
    except zlib.error:
        return False


def parse(raw: bytes) -> dict | None:
    """The record in one or more gzip members; None if its end is missing."""
    parts = []
    while raw:
        member = zlib.decompressobj(31)
        parts.append(member.decompress(raw))
        if not member.eof:
            return None
        raw = member.unused_data
    head, _, block = b"".join(parts).partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    size = int(fields["content-length"])
    if len(block) < size:
        return None
    payload, kind = block[:size], fields["warc-type"]
    length, digest = size, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        sizes = re.findall(rb"(?im)^content-length:\s*(\d+)", http)
        length = int(sizes[0]) if kind == "revisit" and sizes else len(payload)
    if kind != "revisit":
        digest = hashlib.sha1(payload).hexdigest()
    elif fields.get("warc-payload-digest", "").startswith("sha1:"):
        digest = base64.b32decode(fields["warc-payload-digest"][5:]).hex()
    name = lambda field: fields[field].strip("<>") if field in fields else None
    return {"record_id": name("warc-record-id"), "record_type": kind, "url": name("warc-target-uri"),
            "refers_to": name("warc-refers-to"), "payload_bytes": length, "payload_digest": digest,
            "payload": None if kind == "revisit" else payload}


def join_members(rows: Iterable[tuple[str, int, bytes]]) -> Iterator[tuple[str, int, int, bytes]]:
    """Put the members of each record together. ``rows`` are (file, start of the byte range, bytes after a magic number).

    Returns (file, range, state, bytes) with state 0 for whole records, 1 for the last record of a range if its end is
    missing, and 2 for what stands before the first record of a range. The latter two only occur where a range ends in
    a record that holds the magic number by chance."""
    place, held = None, None

    def last() -> Iterator[tuple[str, int, int, bytes]]:
        if held is not None:
            yield *place, int(parse(held) is None), held

    for file, start, rest in rows:
        if (file, start) != place:
            yield from last()
            place, held = (file, start), None
            if start == 0:
                if rest:
                    raise ValueError(f"{file} does not start with a gzip member")
                continue
        member = MAGIC + rest
        if starts_record(member):
            if held is not None:
                yield *place, 0, held
            held = member
        elif held is not None:
            held += member
        else:
            yield *place, 2, member
    yield from last()


def mend(rows: pd.DataFrame) -> pd.DataFrame:
    """Join the cut records of one file with what the next ranges hold of them."""
    made, held = [], None
    for state, raw in rows.sort_values(["start", "place"])[["state", "raw"]].itertuples(index=False):
        if state == 2 and held is not None:
            held += raw
        elif state == 2 and raw != compress(b""):
            raise ValueError(f"{rows.file.iloc[0]} holds data outside its records")
        elif state == 1:
            held = raw
        if held is not None and parse(held) is not None:
            made.append(held)
            held = None
    if held is not None:
        raise ValueError(f"{rows.file.iloc[0]} ends inside a record")
    return pd.DataFrame({"raw": made})


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``: its id, type, address and payload, with the payload's size and SHA-1.

    A revisit has no payload of its own; its size, digest and ``refers_to`` are those that the record states. Names of
    files must not end in .gz, since Spark would then unpack each file in one task. A damaged archive fails the job."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for place, (file, start, state, raw) in enumerate(join_members(rows)):
            yield pa.RecordBatch.from_pylist([{"file": file, "start": start, "place": place, "state": state, "raw": raw}], found)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (pa.RecordBatch.from_pylist([parse(raw)], RECORD_ARROW) for raw in batch.column(0).to_pylist())

    found = pa.schema([("file", pa.string()), ("start", pa.int64()), ("place", pa.int64()), ("state", pa.int32()), ("raw", pa.binary())])
    text = spark.read.option("lineSep", MAGIC.decode("latin-1")).option("encoding", "ISO-8859-1").text(folder)
    members = text.select("_metadata.file_path", "_metadata.file_block_start", F.col("value").cast("binary"))
    records = members.mapInArrow(scan, "file string, start bigint, place bigint, state int, raw binary")
    cut = records.where("state > 0").groupBy("file").applyInPandas(mend, "raw binary")
    return records.where("state = 0").select("raw").unionByName(cut).mapInArrow(decode, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to an archive, read it back, and list what it holds of each page."""
    folder = fresh_folder(spark, "archive")
    write_archive(spark.read.parquet(f"{base}/pages.parquet"), folder)
    number = lambda name: F.expr(f"try_cast(substring({name}, {len(ID_PREFIX) + 1}) AS BIGINT)")
    return read_archive(spark, folder).select(
        number("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        number("refers_to").alias("refers_to"), "url")
