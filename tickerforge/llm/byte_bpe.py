"""Byte-level BPE: encode texts to token ids and decode ids to bytes with DuckDB queries inside each partition.

Each task turns its new pre-tokens into (word, position, id) rows. A recursive query joins neighbouring ids to the
merge table and contracts the leftmost pair of lowest rank in each word until no pair is left. Decoding joins ids to
the vocabulary and concatenates their bytes in position order."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerforge.llm.texts import map_texts, read_documents
from tickerforge.llm.word_ids import WordBook, distinct, lay_out

#: How texts are cut into pre-tokens before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Remembered pre-tokens of one worker, and ids of one query (bytes at first, when encoding).
WORDS_KEPT, IDS_PER_QUERY = 100_000, 500_000
#: Text encoded at a time: larger slices repeat fewer words, but a worker keeps the memory that they took.
SLICE_BYTES = 2 << 20
#: A longer pre-token (in bytes) is merged with a heap: the recursive query rewrites the whole word at each merge.
LONG_WORD = 400

MERGE_WORDS = """
WITH RECURSIVE step AS (
  SELECT word, pos, id, true AS open FROM symbols
  UNION ALL
  (WITH pairs AS MATERIALIZED (
     SELECT s.word, s.pos, s.id, s.before, m.merged
     FROM (SELECT word, pos, id, lag(pos) OVER line AS before,
                  CASE WHEN lead(word) OVER line = word THEN lead(id) OVER line END AS after
           FROM step WHERE open WINDOW line AS (ORDER BY pos)) s
     LEFT JOIN merges m ON m.head = s.id AND m.tail = s.after),
   lowest AS (
     SELECT word, min((merged::BIGINT << 31) | pos) & 2147483647 AS spot
     FROM pairs WHERE merged IS NOT NULL GROUP BY word)
   SELECT p.word, p.pos, CASE WHEN p.pos = l.spot THEN p.merged ELSE p.id END, l.spot IS NOT NULL
   FROM pairs p LEFT JOIN lowest l ON l.word = p.word
   WHERE l.spot IS NULL OR p.before IS DISTINCT FROM l.spot)
)
SELECT word, list(id ORDER BY pos) AS ids FROM step WHERE NOT open GROUP BY word ORDER BY word
"""

JOIN_BYTES = """
SELECT doc, string_agg(chars, '') AS chars
FROM (SELECT t.doc, v.chars FROM tokens t JOIN vocabulary v ON v.id = t.id ORDER BY t.pos)
GROUP BY doc
"""


class BytePairCoder:
    """The vocabulary of one rank file, with the tables that the queries join to."""

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB", "temp_directory": ""})
        pairs = [(head, tail, rank) for token, rank in self.ranks.items() for cut in range(1, len(token))
                 if (head := self.ranks.get(token[:cut])) is not None
                 and (tail := self.ranks.get(token[cut:])) is not None]
        self._table("merges", dict(zip(("head", "tail", "merged"), np.array(pairs, np.int32).T)))
        self._table("vocabulary", {"id": pa.array(self.ranks.values(), pa.int32()),
                                   "chars": [token.decode("latin-1") for token in self.ranks]})
        self.book = WordBook(self.tokenize, WORDS_KEPT)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def _table(self, name: str, columns: dict) -> None:
        rows = pa.table(columns)
        self.db.register("incoming", rows)
        self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def _query(self, sql: str, name: str, columns: dict) -> pa.Table:
        self.db.register(name, pa.table(columns))
        found = self.db.sql(sql).to_arrow_table()
        self.db.unregister(name)
        return found

    def merge_long(self, word: bytes) -> list[int]:
        """The same merges for one long pre-token: a heap of pairs over a linked list of symbols."""
        parts: list[bytes | None] = [word[i:i + 1] for i in range(len(word))]
        after, before = list(range(1, len(word) + 1)), list(range(-1, len(word) - 1))
        heap: list[tuple[int, int, bytes]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(parts) and (rank := self.ranks.get(pair := parts[i] + parts[after[i]])) is not None:
                heapq.heappush(heap, (rank, i, pair))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, pair = heapq.heappop(heap)
            if parts[i] is None or after[i] >= len(parts) or parts[i] + parts[after[i]] != pair:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = pair, None, after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [self.ranks[part] for part in parts if part is not None]

    def tokenize(self, words: list[str]) -> list[bytes]:
        """The ids of new pre-tokens."""
        made, todo = [b""] * len(words), []
        for i, word in enumerate(words):
            raw = word.encode()
            if (rank := self.ranks.get(raw)) is not None:
                made[i] = rank.to_bytes(4, "little")
            elif len(raw) > LONG_WORD:
                made[i] = np.array(self.merge_long(raw), "<i4").tobytes()
            else:
                todo.append((i, raw))
        for start, stop in runs(np.cumsum([len(raw) for _, raw in todo])):
            some = todo[start:stop]
            text = np.frombuffer(b"".join([raw for _, raw in some]), np.uint8)
            word = np.repeat(np.arange(len(some), dtype=np.int32), [len(raw) for _, raw in some])
            found = self._query(MERGE_WORDS, "symbols", {"word": word, "pos": np.arange(len(text), dtype=np.int32),
                                                         "id": self.byte_ids[text]})["ids"].combine_chunks()
            ids, ends = found.flatten().to_numpy().tobytes(), (found.offsets.to_numpy() - found.offsets[0].as_py()) * 4
            for (i, _), a, b in zip(some, ends[:-1].tolist(), ends[1:].tolist()):
                made[i] = ids[a:b]
        return made

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts laid end to end, and where each text ends. A null text has none.

        Texts are cut before single spaces, which are pre-token boundaries, and each distinct stretch is split by the
        pattern once. Where a space follows other white space the pattern must see both: such a text is one stretch."""
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, r"[\s\x0b\x1c-\x1f\x85\p{Z}] ")
        stretches = pc.split_pattern(texts, " ")
        if pc.any(whole).as_py():
            stretches = pc.if_else(whole, pc.split_pattern(texts, "\0never\0"), stretches)
        codes, ends, words = distinct(stretches)
        firsts = np.concatenate([[0], ends])[:-1]
        opening, numbers = np.unique(codes[firsts], return_inverse=True)
        codes = codes.copy()
        codes[firsts] = len(words) + numbers  # a text's first stretch has no space before it
        found = [self.split(" " + word) for word in words] + [self.split(words[i]) for i in opening]
        known = self.book.look_up(list({piece for pieces in found for piece in pieces}))
        return lay_out(codes, ends, [b"".join([known[piece] for piece in pieces]) for pieces in found], np.dtype("<i4"))

    def decode(self, ids: np.ndarray, lengths: np.ndarray) -> list[bytes]:
        """The bytes of each of several id sequences laid end to end. One that is too long for a query is cut."""
        if len(ids) > IDS_PER_QUERY and len(lengths) == 1:
            parts = (ids[start:start + IDS_PER_QUERY] for start in range(0, len(ids), IDS_PER_QUERY))
            return [b"".join(self.decode(part, np.array([len(part)]))[0] for part in parts)]
        made = [b""] * len(lengths)
        found = self._query(JOIN_BYTES, "tokens", {"doc": np.repeat(np.arange(len(lengths), dtype=np.int32), lengths),
                                                   "pos": np.arange(len(ids), dtype=np.int32), "id": ids})
        for doc, chars in zip(found["doc"].to_pylist(), found["chars"].to_pylist()):
            made[doc] = chars.encode("latin-1")
        return made


def runs(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of sequences that fit one query. ``ends`` says where each sequence ends."""
    start = before = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, before + IDS_PER_QUERY, "right")))
        yield start, stop
        start, before = stop, ends[stop - 1]


@lru_cache(maxsize=1)
def coder(rank_file: bytes) -> BytePairCoder:
    """The worker's coder, kept between tasks."""
    return BytePairCoder(rank_file)


def encode_texts(docs: DataFrame, rank_path: str) -> DataFrame:
    """doc_id and ``ids``, the token ids of the whole text. A null or empty text has an empty array.

    The rank file (about a megabyte) is read on the driver and shipped with the tasks."""
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(texts):
        ids, ends = coder(ranks.value).encode(texts)
        return {"ids": pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), ids)}

    return map_texts(docs, work, "ids array<int>", SLICE_BYTES)


def decode_ids(encoded: DataFrame, rank_path: str) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for. Null ids decode to no bytes."""
    with open(rank_path, "rb") as file:
        ranks = encoded.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        for batch in batches:
            lists = batch.column("ids")
            lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for start, stop in runs(np.cumsum(lengths)):
                part = batch.slice(start, stop - start)
                made = coder(ranks.value).decode(part.column("ids").flatten().to_numpy(), lengths[start:stop])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(made, pa.binary())], [*part.schema.names, "decoded"])

    rows = encoded.select("doc_id", "ids")
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, decoded binary")


def encode_and_decode(docs: DataFrame, rank_path: str) -> DataFrame:
    """doc_id, ``ids`` and ``decoded``, as ``encode_texts`` and ``decode_ids`` give them, in one pass: each task then needs
    one worker with one vocabulary."""
    with open(rank_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())

    def work(texts):
        own = coder(ranks.value)
        ids, ends = own.encode(texts)
        bounds, decoded = np.concatenate([[0], ends]), []
        for start, stop in runs(ends):
            decoded += own.decode(ids[bounds[start]:bounds[stop]], np.diff(bounds[start:stop + 1]))
        return {"ids": pa.ListArray.from_arrays(bounds.astype(np.int32), ids), "decoded": pa.array(decoded, pa.binary())}

    return map_texts(docs, work, "ids array<int>, decoded binary", SLICE_BYTES)


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes for every document."""
    return encode_and_decode(docs, rank_path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Encode and decode every document with the public 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return token_digests(read_documents(spark, base), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
