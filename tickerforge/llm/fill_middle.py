"""Fill-in-the-middle examples: move a random middle part of a text to its end, so that a model learns to fill gaps.

A text is cut into units (a word with the white space before it) and at two random units into prefix, middle and suffix.
Its parts travel as pieces of bounded size, keyed by document and by position in the output. A secondary sort streams
them in output order into running digests or files, and another sort by their place in the text restores it. No task ever
holds a whole output, whatever the length of a text."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tickerforge.llm.texts import SLICE_BYTES, read_documents, slices

#: The marks before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: The order of the parts in the output, and in the text.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
TEXT_ORDER = {mark: place for place, mark in enumerate((PREFIX, MIDDLE, SUFFIX))}
#: Text in a piece (in bytes). Longer parts are cut after a unit, or inside one that is longer itself.
PIECE_BYTES = 64 << 10
#: Positions that a part of a text leaves for its pieces.
ROOM = 1 << 40

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: What is known of a document, and the columns of a piece. (spread, row) tell documents apart.
FACTS = "n bigint, form string, prefix_chars bigint, middle_chars bigint"
PIECES = f"spread bigint, row bigint, place bigint, piece binary, {FACTS}"
ARROW = {"bigint": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def typed_batches(rows: Iterable[tuple], columns: str, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Record batches of ``columns``, of which doc_id comes last and has the documents' own type."""
    names, kinds = zip(*(column.split() for column in columns.split(", ")))
    schema = pa.schema([*zip(names, (ARROW[kind] for kind in kinds)), ("doc_id", id_type)])
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 100 + sum(len(value) for value in row if isinstance(value, bytes))
        if size > SLICE_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*held), schema)], schema=schema)


def by_document(batches: Iterator[pa.RecordBatch]) -> Iterator[Iterator[tuple]]:
    """The sorted rows of each document in turn. The columns start with spread and row."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    return (found for _, found in groupby(rows, itemgetter(0, 1)))


def unit_ends(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the units of texts end, and how many of these ends lie before each text's start and after the last text's.

    ``text`` holds the bytes of all texts end to end. White space at the end of a text is a unit of its own."""
    last = np.zeros(len(text), bool)
    last[ends[ends > starts] - 1] = True
    after = np.ones(len(text), bool)
    after[:-1] = SPACE[text[1:]]
    found = np.flatnonzero((~SPACE[text] & after) | last) + 1
    return found, np.searchsorted(found, np.append(starts, len(text)), "right")


def cut_part(part: bytes, ends: np.ndarray, size: int) -> Iterator[bytes]:
    """Cut a part into pieces of up to ``size`` bytes; ``ends`` says where its units end."""
    start = 0
    while len(part) - start > size:
        fits = int(np.searchsorted(ends, start + size, "right")) - 1
        stop = int(ends[fits]) if fits >= 0 and ends[fits] > start else start + size
        yield part[start:stop]
        start = stop
    yield part[start:]


def random_numbers(seed: int) -> list[Column]:
    """Four random integers of 32 bits for each document, from a digest of the seed and its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint").alias(f"h{i + 1}") for i in range(4)]


def output_pieces(docs: DataFrame, seed: int = 42, rate: int = 50, spm_rate: int = 80, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The output of each document of ``docs`` (doc_id, text) in pieces: ``place`` is a piece's place in the output.

    ``rate`` percent of the texts are rearranged, ``spm_rate`` percent of those with the suffix first. Texts that are
    null, empty or hold one of the marks stay plain. Null and repeated ids are documents of their own; they are cut by
    the same random numbers if their ids are equal."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        row = TaskContext.get().partitionId() << 33
        for part in slices(batches):
            texts = part.column("text").cast(pa.large_binary())
            bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
            bounds = bounds - bounds[0]
            ends, firsts = unit_ends(raw, bounds[:-1], bounds[1:])
            columns = (part.column(name).to_pylist() for name in ("spread", "doc_id", "h1", "h2", "h3", "h4"))
            for i, (spread, doc_id, h1, h2, h3, h4) in enumerate(zip(*columns)):
                text, own = raw[bounds[i]:bounds[i + 1]].tobytes(), ends[firsts[i]:firsts[i + 1]] - bounds[i]
                n, row = len(own), row + 1
                if not text or h3 % 100 >= rate or any(mark in text for mark in TEXT_ORDER):
                    form, parts, sizes = "plain", [(b"", 0, len(text))], (None, None)
                else:
                    form = "spm" if h4 % 100 < spm_rate else "psm"
                    a, b = (int(own[unit - 1]) if unit else 0 for unit in sorted((h1 % (n + 1), h2 % (n + 1))))
                    spans = {PREFIX: (0, a), MIDDLE: (a, b), SUFFIX: (b, len(text))}
                    parts = [(mark, *spans[mark]) for mark in ORDERS[form]]
                    sizes = len(text[:a].decode()), len(text[a:b].decode())
                for k, (mark, start, stop) in enumerate(parts):
                    ends_inside = own[np.searchsorted(own, start, "right"):] - start
                    for j, piece in enumerate(cut_part(text[start:stop], ends_inside, piece_bytes)):
                        yield spread, row, k * ROOM + j, piece if j else mark + piece, n, form, *sizes, doc_id

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    id_type = rows.schema["doc_id"].dataType
    return (rows.select("*", F.xxhash64("doc_id", "text").alias("spread"), *random_numbers(seed))
            .mapInArrow(lambda batches: typed_batches(cut(batches), PIECES, to_arrow_type(id_type)), f"{PIECES}, doc_id {id_type.simpleString()}"))


def in_output_order(pieces: DataFrame) -> DataFrame:
    """Bring the pieces of each document together, in the order of the output."""
    return pieces.repartition("spread").sortWithinPartitions("spread", "row", "place")


def rearranged_texts(docs: DataFrame, **options: int) -> DataFrame:
    """doc_id, ``form`` (plain, psm or spm) and ``text``, the output, of every document. See ``output_pieces``."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows in by_document(batches):
            *_, pieces, forms, ids = zip(*rows)
            yield forms[0], b"".join(pieces), ids[0]

    pieces = in_output_order(output_pieces(docs, **options)).select("spread", "row", "piece", "form", "doc_id")
    id_type = pieces.schema["doc_id"].dataType
    made = pieces.mapInArrow(lambda batches: typed_batches(join(batches), "form string, text binary", to_arrow_type(id_type)),
                             f"form string, text binary, doc_id {id_type.simpleString()}")
    return made.select("doc_id", "form", F.col("text").cast("string"))


def text_places(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Give each piece of an output its place in the text, which the marks and the form tell, and take the marks out.

    A last row for each document brings the digest of the output."""
    for rows in by_document(batches):
        digest, part, at = hashlib.sha256(), 0, 0
        for spread, row, _, piece, *facts, doc_id in rows:
            digest.update(piece)
            if facts[1] != "plain" and piece[:3] in TEXT_ORDER:
                part, at, piece = TEXT_ORDER[piece[:3]], 0, piece[3:]
            yield spread, row, part * ROOM + at, piece, None, None, None, None, None, doc_id
            at += 1
        yield spread, row, len(TEXT_ORDER) * ROOM, None, *facts, digest.hexdigest(), doc_id


def text_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The digest of each restored text, with what the last row of each document brings."""
    for rows in by_document(batches):
        digest = hashlib.sha256()
        for _, _, _, piece, *facts, doc_id in rows:
            digest.update(piece or b"")
        yield *facts, digest.hexdigest(), doc_id


def rearrangement_digests(docs: DataFrame, **options: int) -> DataFrame:
    """Digests of each document's output, and of the text that output and form restore. See ``output_pieces``."""
    pieces = in_output_order(output_pieces(docs, **options))
    kind = pieces.schema["doc_id"].dataType
    for work, columns in ((text_places, f"{PIECES}, output_sha256 string"), (text_digests, f"{FACTS}, output_sha256 string, restored_sha256 string")):
        pieces = pieces.mapInArrow(lambda batches, work=work, columns=columns: typed_batches(work(batches), columns, to_arrow_type(kind)),
                                   f"{columns}, doc_id {kind.simpleString()}")
        if work is text_places:
            pieces = pieces.sortWithinPartitions("spread", "row", "place")
    return pieces.select("doc_id", *pieces.columns[:-1])


def document_rearrangements(spark: SparkSession, base: str) -> DataFrame:
    """Rearrange every document and restore it again: its units, form, the sizes of its parts, and both digests."""
    return rearrangement_digests(read_documents(spark, base))
