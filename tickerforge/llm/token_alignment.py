"""Align the tokens of two tokenizers over the same texts, and count which of their ids go together.

Both tokenizations cut the bytes of a space and the text. Where tokens of both end together, the text falls into groups;
tokens whose bytes overlap are linked. How often a pair of ids is linked in the whole corpus tells how well they match.

A very long text is cut into byte ranges that go to different tasks. A range yields a fragment: the tokens up to its first
common end (the open head), the groups closed inside, and the tokens after its last common end (the open tail). Joining
neighbouring fragments is associative, so that a tree of small joins closes the groups which cross ranges.

Documents are handled in blocks. A block keeps its distinct id pairs in a table of its own, and its documents refer to
the entries of that table: Spark then sums and joins one row for each pair and block, not one for each link."""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tickerforge.llm.texts import read_documents, slices, stored
from tickerforge.llm.word_ids import WordBook, lay_out

#: Text handled at a time, stretches of it that the tokenizers get in one call, and how many of them a worker remembers.
BLOCK_BYTES, STRETCHES_PER_CALL, WORDS_KEPT = 2 << 20, 5_000, 200_000
#: Longer texts are cut into ranges of this many bytes, and so many neighbouring fragments are joined at a time.
RANGE_BYTES, FAN_IN = 64 << 10, 8
#: A token of an open group as one integer: its end in the text, which tokenizer made it, and its id.
END_SHIFT, SIDE = 21, 1 << 20

#: White space of Unicode beyond ASCII, as integers of its UTF-8 bytes.
WIDE_SPACES = np.array([int.from_bytes(chr(sign).encode()) for sign in (
    0x85, 0xa0, 0x1680, *range(0x2000, 0x200b), 0x2028, 0x2029, 0x202f, 0x205f, 0x3000)])
#: What a byte before a space says: 0 for ASCII white space, 2 for bytes that may end other white space, else 1.
BEFORE_SPACE = np.ones(256, np.uint8)
BEFORE_SPACE[WIDE_SPACES & 255] = 2
BEFORE_SPACE[[*range(9, 14), *range(28, 33)]] = 0


def byte_signs() -> dict[str, int]:
    """The sign that stands for each byte in a byte-level vocabulary: printable Latin-1 signs stand for themselves, the
    other bytes take the signs from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (byte for byte in range(256) if byte not in plain)
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


def stretch_starts(text: np.ndarray) -> np.ndarray:
    """Where a space follows a word. No token of either vocabulary crosses such a place, and what stands on one side has
    no influence on the tokens of the other. Callers leave out a space that ends a text: the piece model adds the first
    space of a stretch itself, but none to an empty one."""
    spots = np.flatnonzero(text[1:] == 32)
    kinds = BEFORE_SPACE[text[spots]]
    unsure = spots[kinds == 2]
    two = text[np.maximum(unsure - 1, 0)].astype(np.int64) << 8 | text[unsure]
    three = text[np.maximum(unsure - 2, 0)].astype(np.int64) << 16 | two
    kinds[kinds == 2] = ~(np.isin(two, WIDE_SPACES) | np.isin(three, WIDE_SPACES))
    return spots[kinds > 0] + 1


class Tokens(NamedTuple):
    """Token ids of several texts laid end to end, and where each token ends in their bytes."""
    ids: np.ndarray
    ends: np.ndarray


class TwoTokenizers:
    """A byte-level BPE (first) and a piece model (second), asked once for each new stretch of text."""

    def __init__(self, bpe: bytes, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.first = Tokenizer.from_buffer(bpe)
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        signs, vocabulary = byte_signs(), self.first.get_vocab()
        self.first_bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.first_bytes[number] = bytes(signs[sign] for sign in token) if set(token) <= signs.keys() else token.encode()
        self.second_bytes = [bytes([int(self.second.id_to_piece(i)[3:-1], 16)]) if self.second.is_byte(i)
                             else self.second.id_to_piece(i).replace("▁", " ").encode() for i in range(self.second.vocab_size())]
        self.sizes = [np.array([len(token) for token in tokens]) for tokens in (self.first_bytes, self.second_bytes)]
        self.book = WordBook(self.tokenize, WORDS_KEPT)

    def tokenize(self, stretches: list[bytes]) -> list[tuple[bytes, bytes] | None]:
        """The ids of both tokenizers; None if the tokens of one of them don't have the stretch's bytes."""
        made, whole = [], lambda ids, tokens, stretch: b"".join([tokens[i] for i in ids]) == stretch
        for some in batched(stretches, STRETCHES_PER_CALL):
            texts = [stretch.decode("utf-8", "replace") for stretch in some]
            first = [found.ids for found in self.first.encode_batch_fast(texts, add_special_tokens=False)]
            second = self.second.encode([text[1:] for text in texts], num_threads=1)
            made += [(array("i", a).tobytes(), array("i", b).tobytes())
                     if whole(a, self.first_bytes, stretch) and whole(b, self.second_bytes, stretch) else None
                     for a, b, stretch in zip(first, second, some)]
        return made

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens, np.ndarray]:
        """The tokens of both for all texts, and where each text ends in their bytes. Texts that are null or empty or
        whose bytes a tokenizer changes have no tokens and take no bytes."""
        texts = texts.cast(pa.large_binary())
        texts = pc.replace_with_mask(texts, pc.equal(pc.binary_length(texts), 0), pa.scalar(None, texts.type))
        raw = pc.binary_join_element_wise(pa.scalar(b" ", texts.type), texts, pa.scalar(b"", texts.type)).fill_null(b"")
        stops = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
        data = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[stops[0]:stops[-1]]
        stops, starts = stops[1:] - stops[0], (stops[:-1] - stops[0])[stops[1:] > stops[:-1]]
        inner = stretch_starts(data)
        starts = np.union1d(inner[~np.isin(inner + 1, stops)], starts)
        bounds = np.append(starts, len(data)).astype(np.int64)
        stretches = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)]).dictionary_encode()
        words, codes = stretches.dictionary.to_pylist(), stretches.indices.to_numpy()
        known = self.book.look_up(words)
        found = [known[word] for word in words]
        if None in found:
            changed = np.array([ids is None for ids in found])[codes]
            without = np.isin(np.arange(len(texts)), np.searchsorted(stops, starts[changed], "right"))
            return self.encode(pc.replace_with_mask(texts, pa.array(without), pa.scalar(None, texts.type)))
        ids = [lay_out(codes, np.array([len(codes)]), [pair[side] for pair in found], np.dtype(np.int32))[0] for side in (0, 1)]
        tokens = [Tokens(own, np.cumsum(sizes[own])) for own, sizes in zip(ids, self.sizes)]
        return *tokens, stops


@lru_cache(maxsize=1)
def two_tokenizers(bpe: bytes, pieces: bytes) -> TwoTokenizers:
    """The worker's tokenizers, kept between tasks."""
    return TwoTokenizers(bpe, pieces)


class Alignment:
    """How the tokens of several texts line up. ``stops`` says where each text ends in the bytes of all of them."""

    def __init__(self, first: Tokens, second: Tokens, stops: np.ndarray):
        marks = np.zeros(int(stops[-1]) + 1 if len(stops) else 1, np.uint8)
        marks[first.ends] = 1
        marks[second.ends] += 2
        ends = np.flatnonzero(marks)
        marks = marks[ends]
        self.of_first, self.of_second, self.common = marks & 1 > 0, marks > 1, marks == 3
        self.first, self.second = first, second
        self.bounds = np.concatenate([[0], np.searchsorted(ends, stops, "right")])

    def number(self, chosen: np.ndarray) -> np.ndarray:
        """How many of the chosen ends each text has."""
        return np.diff(np.concatenate([[0], np.cumsum(chosen)])[self.bounds])

    def links(self) -> np.ndarray:
        """The linked ids, one integer for each link. Every end of a token closes the link of the two tokens before it."""
        before = lambda chosen: np.cumsum(chosen) - chosen
        return self.first.ids[before(self.of_first)].astype(np.int64) << 32 | self.second.ids[before(self.of_second)]

    def group_texts(self) -> list[bytes]:
        """The groups of each text, each closed by a semicolon: ids of the first tokenizer, a bar, ids of the second."""
        group = np.cumsum(self.common) - self.common
        first_until, second_until = (np.concatenate([[0], np.cumsum(own)[self.common]]) for own in (self.of_first, self.of_second))
        ids = np.empty(len(self.first.ids) + len(self.second.ids), np.int64)
        signs = np.empty(len(ids), np.uint8)
        for own, place, close in (
                (self.first.ids, second_until[group[self.of_first]], (self.of_first, b"|")),
                (self.second.ids, first_until[group[self.of_second] + 1], (self.of_second, b";"))):
            place = place + np.arange(len(own))
            ids[place], signs[place] = own, np.where(self.common[close[0]], close[1][0], b","[0])
        powers = 10 ** np.arange(len(str(ids.max(initial=0))))[::-1]
        digits = np.empty((len(ids), len(powers) + 1), np.uint8)
        for column, power in enumerate(powers):
            digits[:, column] = np.where((ids >= power) | (power == 1), ids // power % 10 + 48, 0)
        digits[:, -1] = signs
        sizes = np.concatenate([[0], np.cumsum(np.count_nonzero(digits, axis=1))])
        bounds = sizes[np.concatenate([[0], np.cumsum(self.number(self.of_first) + self.number(self.of_second))])]
        text = digits[digits > 0].tobytes()
        return [text[a:b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


# -- blocks -----------------------------------------------------------------------

COUNTS = ("n_a", "n_b", "n_groups", "n_links")
BLOCK = ("block bigint, first array<int>, second array<int>, times array<bigint>, codes array<int>, repeats array<int>, "
         "stops array<bigint>, rows array<bigint>, n_a array<bigint>, n_b array<bigint>, n_groups array<bigint>, "
         "n_links array<bigint>, digests array<string>")


def block_row(block: int, rows: Sequence[int], aligned: Alignment, digests: list[str | None]) -> dict:
    """One block: its table of id pairs with their links, and for each document its entries and how often it has them."""
    pairs = pa.array(aligned.links()).dictionary_encode()
    table, codes = pairs.dictionary.to_numpy(), pairs.indices.to_numpy()
    document = np.repeat(np.arange(len(rows)), np.diff(aligned.bounds))
    own, repeats = np.unique(document * max(1, len(table)) + codes, return_counts=True)
    stops = np.searchsorted(own, np.arange(1, len(rows) + 1) * max(1, len(table)))
    counts = [aligned.number(chosen) for chosen in (aligned.of_first, aligned.of_second, aligned.common)]
    return {"block": block, "first": table >> 32, "second": table & 0xffffffff, "times": np.bincount(codes, minlength=len(table)),
            "codes": own % max(1, len(table)), "repeats": repeats, "stops": stops, "rows": rows,
            **dict(zip(COUNTS, [*counts, np.diff(aligned.bounds)])), "digests": digests}


def block_batch(row: dict, ids: pa.Array) -> pa.RecordBatch:
    kinds = {"array<int>": pa.int32(), "array<bigint>": pa.int64(), "array<string>": pa.string()}
    columns = [pa.array([row["block"]], pa.int64())]
    for field in BLOCK.split(", ")[1:]:
        values = pa.array(row[field.split()[0]]).cast(kinds[field.split()[1]])
        columns.append(pa.ListArray.from_arrays([0, len(values)], values))
    columns.append(pa.ListArray.from_arrays([0, len(ids)], ids))
    return pa.RecordBatch.from_arrays(columns, [*(field.split()[0] for field in BLOCK.split(", ")), "doc_ids"])


def counter() -> Iterator[int]:
    """Numbers that no other task of the stage gives."""
    first = TaskContext.get().partitionId() << 33
    return iter(range(first, first + (1 << 33)))


def score_pairs(blocks: DataFrame) -> DataFrame:
    """For each block the corpus-wide links of its pairs (``totals``), and whether no other pair of the same second id has
    more (``best``), in the order of its table."""
    pairs = blocks.select("block", F.posexplode(F.arrays_zip("first", "second", "times")).alias("code", "pair")).select("block", "code", "pair.*")
    totals = stored(pairs.groupBy("first", "second").agg(F.sum("times").alias("total")), "pair-totals")
    highest = totals.groupBy("second").agg(F.max("total").alias("highest"))
    scored = totals.join(highest, "second").select("first", "second", "total", (F.col("total") == F.col("highest")).alias("best"))
    return (pairs.join(scored, ["first", "second"]).groupBy("block")
            .agg(F.sort_array(F.collect_list(F.struct("code", "total", "best"))).alias("scores"))
            .select("block", F.col("scores.total").alias("totals"), F.col("scores.best").alias("best")))


RESULT = "row bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"


def score_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each document of each block."""
    for batch in batches:
        for i in range(len(batch)):
            values = lambda name: batch.column(name)[i].values
            numbers = lambda name: values(name).to_numpy(zero_copy_only=False)
            sums = [np.zeros(len(values("rows")), np.int64)] * 2
            if batch.column("totals")[i].is_valid:
                codes, repeats, stops = numbers("codes"), numbers("repeats"), np.concatenate([[0], numbers("stops")])
                sums = [np.diff(np.concatenate([[0], np.cumsum(numbers(name)[codes] * repeats)])[stops]) for name in ("best", "totals")]
            yield pa.RecordBatch.from_arrays(
                [values("rows"), *map(values, COUNTS), *map(pa.array, sums), values("digests"), values("doc_ids")],
                [*(field.split()[0] for field in RESULT.split(", ")), "doc_id"])


# -- long texts -------------------------------------------------------------------

def byte_ranges(text: bytes, size: int) -> Iterator[tuple[int, int, int, bytes]]:
    """Cut a space and the text into ranges of about ``size`` bytes: (start, stop, start of the stretch, stretch).

    The stretch reaches to the next places that no token crosses, so that its tokens are those of the whole text. Where
    there is no such place for long, a range is longer."""
    data = b" " + text
    inner = stretch_starts(np.frombuffer(data, np.uint8))
    spots = np.concatenate([[0], inner[inner < len(data) - 1], [len(data)]])
    cuts = np.arange(size, len(data), size)
    _, kept = np.unique(np.searchsorted(spots, cuts, "right"), return_index=True)
    cuts = [0, *cuts[kept].tolist(), len(data)]
    for start, stop in zip(cuts[:-1], cuts[1:]):
        a = int(spots[np.searchsorted(spots, start, "right") - 1])
        b = int(spots[np.searchsorted(spots, stop, "left")])
        yield start, stop, a, data[a:b]


class Fragment(NamedTuple):
    """The open ends of a range. Without a common end inside (``cut`` is false) all its tokens are in ``head``."""
    head: np.ndarray
    cut: bool
    tail: np.ndarray

    def join(self, other: Fragment) -> tuple[Fragment, np.ndarray | None]:
        """The fragment of two neighbouring ranges, and the tokens of the groups that their border closes, if any."""
        if not self.cut:
            return Fragment(np.concatenate([self.head, other.head]), other.cut, other.tail), None
        middle = np.concatenate([self.tail, other.head])
        if not other.cut:
            return Fragment(self.head, True, middle), None
        return Fragment(self.head, True, other.tail), middle


def fragment(first: Tokens, second: Tokens) -> tuple[Fragment, np.ndarray]:
    """The fragment of one range and the tokens of the groups closed inside."""
    tokens = np.sort(np.concatenate([first.ends << END_SHIFT | first.ids, second.ends << END_SHIFT | SIDE | second.ids]))
    common = np.intersect1d(first.ends, second.ends, assume_unique=True)
    if not len(common):
        return Fragment(tokens, False, tokens[:0]), tokens[:0]
    a, b = np.searchsorted(tokens, (common[[0, -1]] + 1) << END_SHIFT)
    return Fragment(tokens[:a], True, tokens[b:]), tokens[a:b]


OPEN = "row bigint, part bigint, place bigint, head binary, cut boolean, tail binary, closed binary"


def join_fragments(rows: pd.DataFrame) -> pd.DataFrame:
    """Join neighbouring fragments of one document; closed groups go on in rows of their own."""
    rows, made, whole = rows.sort_values("part"), [], None
    for part in rows.itertuples():
        own = Fragment(np.frombuffer(part.head, np.int64), part.cut, np.frombuffer(part.tail, np.int64))
        whole, closed = (own, None) if whole is None else whole.join(own)
        if closed is not None and len(closed):
            made.append((part.row, None, closed[0] >> END_SHIFT, None, None, None, closed.tobytes()))
    made.append((part.row, part.part // FAN_IN, None, whole.head.tobytes(), whole.cut, whole.tail.tobytes(), None))
    return pd.DataFrame(made, columns=[field.split()[0] for field in OPEN.split(", ")]).astype({"part": "Int64", "place": "Int64"})


class Aligner:
    """The Spark side: blocks of short texts, fragments of long ones, and the results of both."""

    def __init__(self, spark: SparkSession, bpe_path: str, piece_path: str, range_bytes: int = RANGE_BYTES):
        files = []
        for path in (bpe_path, piece_path):
            with open(path, "rb") as file:
                files.append(file.read())
        self.files, self.range_bytes = spark.sparkContext.broadcast(files), range_bytes

    def short_blocks(self, docs: DataFrame) -> DataFrame:
        """Blocks of whole texts."""
        files = self.files

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, numbers = two_tokenizers(*files.value), counter()
            for part in slices(batches, BLOCK_BYTES):
                first, second, stops = own.encode(part.column("text"))
                aligned = Alignment(first, second, stops)
                digests = [hashlib.sha256(text[:-1]).hexdigest() if text else "" for text in aligned.group_texts()]
                yield block_batch(block_row(next(numbers), range(len(digests)), aligned, digests), part.column("doc_id"))

        kind = docs.schema["doc_id"].dataType.simpleString()
        return docs.mapInArrow(run, f"{BLOCK}, doc_ids array<{kind}>")

    def ranges(self, docs: DataFrame) -> DataFrame:
        """Long texts in byte ranges, dealt over all tasks."""
        size = self.range_bytes

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = counter()
            for part in slices(batches):
                for doc_id, text in zip(part.column("doc_id"), part.column("text").to_pylist()):
                    row = next(rows)
                    for i, (start, stop, base, stretch) in enumerate(byte_ranges(text.encode(), size)):
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([row]), pa.array([i]), pa.array([start]), pa.array([stop]), pa.array([base]),
                             pa.array([stretch[1:]], pa.binary()), pa.array([doc_id.as_py()], doc_id.type)],
                            ["row", "part", "start", "stop", "base", "text", "doc_id"])

        kind = docs.schema["doc_id"].dataType.simpleString()
        return docs.mapInArrow(run, f"row bigint, part bigint, start bigint, stop bigint, base bigint, text binary, doc_id {kind}")

    def fragments(self, ranges: DataFrame) -> DataFrame:
        """Open ends and closed groups of each range. A range whose bytes a tokenizer changes has null ends."""
        files = self.files

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = two_tokenizers(*files.value)
            for part in slices(batches):
                for row in part.to_pylist():
                    first, second, stops = own.encode(pa.array([row["text"]], pa.binary()))
                    made = {"row": row["row"], "part": row["part"]}
                    if stops[-1]:
                        inside = []
                        for ids, ends in (first, second):
                            ends = ends + row["base"]
                            chosen = (ends > row["start"]) & (ends <= row["stop"])
                            inside.append(Tokens(ids[chosen].astype(np.int64), ends[chosen]))
                        ends, closed = fragment(*inside)
                        made |= {"head": ends.head.tobytes(), "cut": ends.cut, "tail": ends.tail.tobytes()}
                        if len(closed):
                            made |= {"place": int(closed[0] >> END_SHIFT), "closed": closed.tobytes()}
                    yield pa.RecordBatch.from_pylist([made], open_schema)

        kinds = {"bigint": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}
        open_schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, OPEN.split(", "))])
        return ranges.mapInArrow(run, OPEN)

    def closed_groups(self, fragments: DataFrame) -> DataFrame:
        """The tokens of all groups of all long texts, in runs: row, ``place`` in the text, ``closed``."""
        runs, open_ends = [fragments.where("closed IS NOT NULL").select("row", "place", "closed")], fragments.where("head IS NOT NULL")
        parts = fragments.agg(F.max("part")).first()[0] or 0
        while True:
            joined = stored(open_ends.groupBy("row", F.floor(F.col("part") / FAN_IN).alias("joint"))
                            .applyInPandas(join_fragments, OPEN), "joined-fragments")
            runs.append(joined.where("closed IS NOT NULL").select("row", "place", "closed"))
            open_ends, parts = joined.where("head IS NOT NULL"), parts // FAN_IN
            if not parts:
                break
        # The start of a text closes the first group.
        runs.append(open_ends.where("octet_length(head) > 0").select("row", F.lit(0).cast("bigint").alias("place"), F.col("head").alias("closed")))
        made = runs[0]
        for more in runs[1:]:
            made = made.unionByName(more)
        return made


def run_alignment(runs: list[bytes]) -> Alignment:
    """Line up runs of whole groups, each as a text of its own."""
    tokens = [np.frombuffer(run, np.int64) for run in runs]
    firsts = [int(own[0] >> END_SHIFT) - 1 for own in tokens]
    sizes = np.array([int(own[-1] >> END_SHIFT) for own in tokens]) - firsts
    stops = np.cumsum(sizes)
    shift = np.repeat(stops - sizes - firsts, [len(own) for own in tokens])
    merged = np.concatenate(tokens)
    ends, second = (merged >> END_SHIFT) + shift, merged & SIDE > 0
    ids = merged & (SIDE - 1)
    return Alignment(Tokens(ids[~second], ends[~second]), Tokens(ids[second], ends[second]), stops)


def run_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of runs: the documents of such a block are parts of long texts."""
    numbers = counter()
    for batch in batches:
        for part in slices([batch.rename_columns(["row", "place", "text", "doc_id"])], BLOCK_BYTES * 4):
            rows = part.column("row").to_pylist()
            aligned = run_alignment(part.column("text").to_pylist())
            # Negative numbers keep these blocks apart from those of whole texts.
            yield block_batch(block_row(-1 - next(numbers), rows, aligned, [None] * len(rows)), part.column("doc_id"))


def run_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each long text's groups, from its runs in order."""
    row, digest, held = None, None, b""
    done = lambda: pa.RecordBatch.from_arrays([pa.array([row]), pa.array([digest.hexdigest()])], ["row", "groups_sha256"])
    for batch in batches:
        for number, closed in zip(batch.column("row").to_pylist(), batch.column("closed").to_pylist()):
            if number != row:
                if row is not None:
                    digest.update(held[:-1])
                    yield done()
                row, digest, held = number, hashlib.sha256(), b""
            digest.update(held)
            held, = run_alignment([closed]).group_texts()
    if row is not None:
        digest.update(held[:-1])
        yield done()


def align_documents(docs: DataFrame, bpe_path: str, piece_path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Align both tokenizations of every row of ``docs`` (doc_id, text).

    Returns doc_id, the numbers of tokens of each tokenizer (``n_a``, ``n_b``), of groups and of links, ``n_best`` (links
    of a pair that no other pair with the same second id exceeds in the corpus), ``count_sum`` (corpus-wide links of the
    pair, summed over all links) and a digest of the groups. A text that is null or empty, or whose bytes a tokenizer
    changes, has no tokens and an empty digest. Null and repeated ids are documents of their own."""
    aligner = Aligner(docs.sparkSession, bpe_path, piece_path, range_bytes)
    docs = docs.select("doc_id", "text")
    long = F.coalesce(F.octet_length("text") > range_bytes, F.lit(False))
    ranges = stored(aligner.ranges(docs.where(long)), "byte-ranges")
    owners = ranges.where("part = 0").select("row", "doc_id")
    fragments = stored(aligner.fragments(ranges.repartition("row", "part")), "fragments")
    changed = fragments.where("head IS NULL").select("row").distinct()
    runs = aligner.closed_groups(fragments).join(changed, "row", "left_anti")
    runs = stored(runs, "group-runs")

    kind = docs.schema["doc_id"].dataType.simpleString()
    no_id = F.lit(None).cast(kind).alias("doc_id")
    blocks = aligner.short_blocks(docs.where(~long)).unionByName(
        runs.select("row", "place", "closed", no_id).mapInArrow(run_blocks, f"{BLOCK}, doc_ids array<{kind}>"))
    blocks = stored(blocks, "aligned-blocks")
    scored = (blocks.drop("first", "second", "times").join(score_pairs(blocks), "block", "left")
              .mapInArrow(score_documents, f"{RESULT}, doc_id {kind}"))
    names = [field.split()[0] for field in RESULT.split(", ")[1:-1]]
    digests = runs.select("row", "place", "closed").repartition("row").sortWithinPartitions("row", "place").mapInArrow(
        run_digests, "row bigint, groups_sha256 string")
    sums = scored.where("groups_sha256 IS NULL").groupBy("row").agg(*[F.sum(name).alias(name) for name in names])
    long_texts = (owners.join(sums, "row", "left").join(digests, "row", "left")
                  .select("doc_id", *[F.coalesce(name, F.lit(0)).alias(name) for name in names], F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256")))
    return scored.where("groups_sha256 IS NOT NULL").select("doc_id", *names, "groups_sha256").unionByName(long_texts)


def document_alignments(spark: SparkSession, base: str) -> DataFrame:
    """Align the public byte-level and piece vocabularies in ``TOKENIZER_DIR`` over all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_documents(read_documents(spark, base), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
