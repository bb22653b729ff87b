"""Token-id files: documents' ids laid end to end in blocks, with Elias-Fano coded document boundaries.

A stored folder holds Parquet rows, one per block of documents in ascending doc_id order:

* ``shard``, ``first_id``: the range partition that wrote the block, and the ids in that shard before it;
* ``doc_ids``: the block's documents;
* ``ids``: their token ids, little-endian unsigned integers of ``width`` bytes, laid end to end;
* ``low_width``, ``low``, ``high``: the Elias-Fano code of the documents' end positions in ``ids``.

With n documents and u ids the boundaries take about 2 + log2(u / n) bits a document instead of 64. Spark writes and
commits the files, so a lost executor only repeats its own blocks, and any store that Spark writes to will do."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from tokenizers import Tokenizer

from tickerforge.llm.texts import read_documents, slices
from tickerforge.llm.word_ids import WordBook, distinct, lay_out
from tickerforge.sources.store import fresh_folder

#: Ids in a block (a longer document makes a longer block), and words whose ids a worker remembers.
BLOCK_IDS, WORDS_KEPT = 1 << 18, 1_200_000
#: Text tokenized at a time: larger slices repeat fewer words.
SLICE_BYTES = 16 << 20
#: A full stop or comma at the end of a word is always a token of its own: cut off, it leaves fewer distinct words.
#: Not so after a capital I with dot, whose lower-case form ends in a mark that joins the sign.
LAST_SIGN = r"([^\PLİ])([.,])(\s|$)"
#: Texts to tokenize in one piece: with control characters that only Arrow takes for white space, or with what may be
#: the name of a special token.
NOT_WORDS = r"[\x1c-\x1f]|<\|"


class EliasFano:
    """A rising sequence of integers as packed low bits and a unary-coded bit vector of high parts."""

    def __init__(self, low_width: int, low: bytes, high: bytes, size: int):
        self.low_width, self.size = low_width, size
        self.low, self.high = np.frombuffer(low, np.uint8), np.frombuffer(high, np.uint8)
        self.ones_before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.high), dtype=np.int64)[63::64]])

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        low_width = max(0, int(values[-1] // n).bit_length() - 1) if n else 0
        bits = (values[:, None] >> np.arange(low_width)) & 1
        high = np.zeros(n + (int(values[-1]) >> low_width) + 1 if n else 0, np.uint8)
        high[(values >> low_width) + np.arange(n)] = 1
        pack = lambda x: np.packbits(x.astype(np.uint8), bitorder="little").tobytes()
        return cls(low_width, pack(bits.ravel()), pack(high), n)

    def _low(self, i: int) -> int:
        start, width = i * self.low_width, self.low_width
        part = int.from_bytes(self.low[start >> 3:(start + width + 7) >> 3].tobytes(), "little")
        return (part >> (start & 7)) & ((1 << width) - 1)

    def select(self, i: int) -> int:
        """The i-th value: find the i-th one bit through the directory of counts, then add the low bits."""
        stretch = int(np.searchsorted(self.ones_before, i, "right")) - 1
        bits = np.unpackbits(self.high[stretch * 64:(stretch + 1) * 64], bitorder="little")
        place = stretch * 512 + int(np.flatnonzero(bits)[i - self.ones_before[stretch]])
        return ((place - i) << self.low_width) | self._low(i)

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little")) - np.arange(self.size)
        bits = np.unpackbits(self.low, bitorder="little")[:self.size * self.low_width].reshape(self.size, self.low_width)
        return (ones << self.low_width) + bits @ (1 << np.arange(self.low_width, dtype=np.int64))


class WordTokenizer:
    """The tokenizers library over whole texts, asked once for each new white-space separated word.

    The vocabulary drops white space and merges inside words only, so a text's ids are those of its words."""

    def __init__(self, tokenizer: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_buffer(tokenizer)
        self.type = np.dtype("<u2" if self.library.get_vocab_size() <= 1 << 16 else "<u4")
        self.book = WordBook(self.tokenize, WORDS_KEPT)

    def tokenize(self, words: list[str]) -> list[bytes]:
        found = self.library.encode(words, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(found.ids, self.type).tobytes()
        ends = np.searchsorted(np.array(found.word_ids, np.int64), np.arange(len(words) + 1)) * self.type.itemsize
        return [ids[a:b] for a, b in pairwise(ends.tolist())]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts laid end to end, and where each text ends. A null text has none."""
        texts = texts.fill_null("")
        words = pc.utf8_split_whitespace(pc.replace_substring_regex(pc.ascii_lower(texts), LAST_SIGN, r"\1 \2\3"))
        whole = pc.match_substring_regex(texts, NOT_WORDS)
        if pc.any(whole).as_py():
            words = pc.if_else(whole, pc.split_pattern(texts, "\0never\0"), words)
        codes, ends, words = distinct(words)
        known = self.book.look_up(words)
        return lay_out(codes, ends, [known[word] for word in words], self.type)


@lru_cache(maxsize=1)
def word_tokenizer(tokenizer: bytes) -> WordTokenizer:
    """The worker's tokenizer, kept between tasks."""
    return WordTokenizer(tokenizer)


BLOCK_SCHEMA = ("shard int, first_id bigint, doc_ids array<bigint>, n_ids bigint, width int, ids binary, "
                "low_width int, low binary, high binary")


def write_tokens(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int = 1) -> None:
    """Encode whole texts and write them, each followed by ``end_id``, to ``folder`` in ascending doc_id order.

    A null text counts as empty. Rows with a null doc_id come first; repeated ids stay, ordered by their text. The
    tokenizer file (a few megabytes) is read on the driver and shipped with the tasks."""
    with open(tokenizer_path, "rb") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        words, shard, first = word_tokenizer(tokenizer.value), TaskContext.get().partitionId(), 0
        for part in slices(batches, SLICE_BYTES):
            ids, ends = words.encode(part.column("text"))
            ends = ends + np.arange(1, len(ends) + 1)
            stream = np.full(len(ids) + len(ends), end_id, words.type)
            stream[np.delete(np.arange(len(stream)), ends - 1)] = ids
            start = 0
            while start < len(ends):
                before = int(ends[start - 1]) if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_IDS, "right")))
                bounds = EliasFano.encode(ends[start:stop] - before)
                block = stream[before:ends[stop - 1]]
                yield pa.RecordBatch.from_pylist([{
                    "shard": shard, "first_id": first, "doc_ids": part.column("doc_id")[start:stop].to_pylist(),
                    "n_ids": len(block), "width": words.type.itemsize, "ids": block.tobytes(),
                    "low_width": bounds.low_width, "low": bounds.low.tobytes(), "high": bounds.high.tobytes()}], BLOCK_ARROW)
                first, start = first + len(block), stop

    rows = docs.select("doc_id", "text").withColumn("tie", F.xxhash64("text"))
    (rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
     .mapInArrow(run, BLOCK_SCHEMA).write.option("parquet.block.size", 16 << 20).parquet(folder))


BLOCK_ARROW = pa.schema([("shard", pa.int32()), ("first_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                         ("n_ids", pa.int64()), ("width", pa.int32()), ("ids", pa.binary()), ("low_width", pa.int32()),
                         ("low", pa.binary()), ("high", pa.binary())])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: doc_id, ``start`` (ids before it in the whole folder), ``ids`` (little-endian unsigned
    32-bit integers). The ids of each shard are summed first; that table has one row per writing task."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    totals = sorted(tuple(row) for row in blocks.groupBy("shard").agg(F.sum("n_ids")).collect())
    before = dict(zip((shard for shard, _ in totals), np.cumsum([0, *(n for _, n in totals)]).tolist()))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ends = EliasFano(row["low_width"], row["low"], row["high"], len(row["doc_ids"])).values()
                ids = np.frombuffer(row["ids"], f"<u{row['width']}").astype("<u4")
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + before[row["shard"]] + row["first_id"]),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())], ["doc_id", "start", "ids"])

    return blocks.mapInArrow(run, "doc_id bigint, start bigint, ids binary")


def document_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Store every document's ids under the public 49k word vocabulary in ``TOKENIZER_DIR``, then read the files back:
    where each document starts, how many ids it has, and their checksum."""
    folder = fresh_folder(spark, "token-ids")
    write_tokens(read_documents(spark, base), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), folder)
    return read_tokens(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
