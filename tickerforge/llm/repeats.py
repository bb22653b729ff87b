"""Remove byte strings that repeat earlier text, within a document or across documents.

A suffix array would sort every byte position. Here names double in length as in prefix doubling (a name of 2n bytes is a
pair of names of n bytes, n further on), but Spark sorts them only at sampled positions, the anchors. Anchors are chosen
by content, so that each string of LENGTH bytes holds one, and equal strings hold the same one.

1. Names of GRAM bytes at all anchors are sorted. An anchor whose name is unique is done: no string around it repeats.
2. The remaining anchors are told apart by a longer name, of everything within reach of a string through the anchor.
   Where that has been seen before, all of it repeats.
3. Only where texts agree for a while and then part is a comparison string by string needed."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickerforge.llm.texts import map_texts, read_documents, slices, stored

#: Bytes of a string that must not repeat, and of the names that are sorted first.
LENGTH, GRAM = 100, 32
#: Bytes before an anchor that a string through it may begin at; any so many positions in a row hold an anchor.
BEFORE = LENGTH - GRAM
#: Rows whose strings a task compares at a time, and rows of one anchor name that still count as few.
GROUP_ROWS, CROWDED = 20_000, 50_000
FACTOR = 0x9E3779B97F4A7C15
#: What each byte counts for; the last entry stands for the space between documents.
VALUES = np.array([(i + 1) * 0xD6E8FEB86659FD93 % (1 << 64) for i in range(257)], np.uint64)


def double(names: np.ndarray, size: int) -> np.ndarray:
    """Names of ``2 * size`` bytes from those of ``size`` bytes."""
    return names[:-size] * np.uint64(pow(FACTOR, size, 1 << 64)) + names[size:]


def spread(names: np.ndarray) -> np.ndarray:
    names = (names ^ (names >> np.uint64(32))) * np.uint64(FACTOR)
    return names ^ (names >> np.uint64(29))


def running(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each ``width`` values in a row."""
    size = 1
    while size < width:
        step = min(size, width - size)
        values = pick(values[:-step], values[step:])
        size += step
    return values


def find_anchors(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every anchor: its text, its byte position there, the name of the GRAM bytes from it, and the name of all
    bytes from BEFORE before it to LENGTH after it, with the borders of the text."""
    raw = [text.encode("utf-8", "surrogatepass") for text in texts.fill_null("").to_pylist()]
    sizes = np.array([len(text) for text in raw])
    starts = LENGTH + np.cumsum(sizes + LENGTH) - sizes - LENGTH
    codes = np.full(int((sizes + LENGTH).sum()) + LENGTH, 256, np.int16)
    inside = np.zeros(len(codes) + 1, np.int8)
    for start, text in zip(starts.tolist(), raw):
        codes[start:start + len(text)] = np.frombuffer(text, np.uint8)
    np.add.at(inside, starts[sizes >= LENGTH], 1)
    np.add.at(inside, (starts + sizes - GRAM + 1)[sizes >= LENGTH], -1)
    names, size = VALUES[codes], 1
    while size < GRAM:
        names, size = double(names, size), 2 * size
    grams, longer = spread(names), double(names, size)
    order = np.where(np.cumsum(inside[:len(grams)], dtype=np.int8) > 0, (grams >> np.uint64(33)).astype(np.uint32), np.uint32(0xFFFFFFFF))
    least = running(np.minimum, order, BEFORE + 1)
    highest = running(np.maximum, np.concatenate([np.zeros(BEFORE, np.uint32), least, np.zeros(BEFORE, np.uint32)]), BEFORE + 1)
    at = np.flatnonzero((order == highest) & (order != 0xFFFFFFFF))
    around = longer[at - BEFORE] * np.uint64(3) + spread(longer[at - BEFORE + 2 * GRAM]) * np.uint64(5) + spread(longer[at + LENGTH - 2 * GRAM] ^ np.uint64(7))
    text = np.searchsorted(starts, at, "right") - 1
    return text, at - starts[text], grams[at], spread(around)


def anchors(docs: DataFrame) -> DataFrame:
    """doc_id, position, name and surroundings of every anchor."""
    def run(batches):
        for part in slices(batches):
            text, at, grams, around = find_anchors(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(text)), pa.array(at.astype(np.int32)),
                                              pa.array(grams.view(np.int64)), pa.array(around.view(np.int64))],
                                             ["doc_id", "at", "gram", "around"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id bigint, at int, gram bigint, around bigint")


def surroundings(texts: DataFrame) -> DataFrame:
    """The bytes around the anchors in ``open`` (position and name) of each text: gram, doc_id, at, ``before`` (how many
    bytes precede the anchor) and ``bytes``."""
    def run(batches):
        for part in slices(batches):
            rows = []
            for doc, text, places in zip(*(part.column(name).to_pylist() for name in ("doc_id", "text", "open"))):
                text = text.encode("utf-8", "surrogatepass")
                rows += [(place["gram"], doc, at := place["at"], min(at, BEFORE), text[max(0, at - BEFORE):at + LENGTH]) for place in places]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["gram", "doc_id", "at", "before", "bytes"])

    return texts.mapInArrow(run, "gram bigint, doc_id bigint, at bigint, before bigint, bytes binary")


def string_names(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Names of the strings of LENGTH bytes that begin 0 to BEFORE bytes after the first possible place, for each row,
    and which of them lie inside their document."""
    before = np.array(table["before"])
    codes = np.full((len(before), BEFORE + LENGTH), 256, np.int16)
    sizes = np.zeros(len(before), np.int64)
    for i, (skip, text) in enumerate(zip((BEFORE - before).tolist(), table["bytes"].to_pylist())):
        codes[i, skip:skip + len(text)] = np.frombuffer(text, np.uint8)
        sizes[i] = len(text)
    names, size = VALUES[codes].T, 1
    while size < GRAM:
        names, size = double(names, size), 2 * size
    names = double(names, size)
    whole = spread(names[:BEFORE + 1]) * np.uint64(3) + spread(names[LENGTH - 2 * GRAM:][:BEFORE + 1] ^ np.uint64(7))
    begin = np.arange(BEFORE + 1)[:, None]
    return whole.T, ((begin >= BEFORE - before) & (begin + LENGTH <= BEFORE - before + sizes)).T


def later_strings(names: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and places of the strings whose name an earlier row has at the same place."""
    rows, begins = [], []
    for begin in range(BEFORE + 1):
        held = np.flatnonzero(inside[:, begin])
        later = np.ones(len(held), bool)
        later[np.unique(names[held, begin], return_index=True)[1]] = False
        rows.append(held[later])
        begins.append(np.full(later.sum(), begin - BEFORE))
    rows, begins = np.concatenate(rows), np.concatenate(begins)
    order = np.lexsort((begins, rows))
    return rows[order], begins[order]


def repeated_strings(found: DataFrame) -> DataFrame:
    """Of the strings through one anchor name, those that another row holds earlier, as byte ranges of their documents.

    Rows arrive sorted by name, and a task compares those of many names at once."""
    def run(batches):
        held: list[pa.RecordBatch] = []
        for batch in chain(batches, [None]):
            if batch is not None:
                held.append(batch)
                if sum(map(len, held)) < GROUP_ROWS:
                    continue
            if not held:
                return
            table = pa.Table.from_batches(held).combine_chunks()
            grams = np.array(table["gram"])
            cut = len(table) if batch is None else int(np.searchsorted(grams, grams[-1]))  # the last name may go on
            held = table.slice(cut).to_batches()
            if not cut:
                continue
            table = table.slice(0, cut)
            names, inside = string_names(table)
            rows, begins = later_strings(names ^ spread(grams[:cut].view(np.uint64))[:, None], inside)
            first = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(begins, prepend=-LENGTH) != 1))
            last = np.append(first[1:], len(rows))[:len(first)] - 1
            at, docs = np.array(table["at"]), np.array(table["doc_id"])
            yield pa.RecordBatch.from_arrays([pa.array(docs[rows[first]]), pa.array(at[rows[first]] + begins[first]),
                                              pa.array(at[rows[last]] + begins[last] + LENGTH)], ["doc_id", "start", "end"])

    return (found.repartition("gram").sortWithinPartitions("gram", "doc_id", "at")
            .mapInArrow(run, "doc_id bigint, start bigint, end bigint"))


def repeated_strings_of_many(found: DataFrame) -> DataFrame:
    """The same for names with very many rows: Spark sorts every single string, so no task holds all rows of a name."""
    def run(batches):
        for batch in batches:
            names, inside = string_names(pa.Table.from_batches([batch]))
            rows, begins = np.nonzero(inside)
            yield pa.RecordBatch.from_arrays([pa.array(names[rows, begins].view(np.int64)), pa.array(np.array(batch["doc_id"])[rows]),
                                              pa.array(np.array(batch["at"])[rows] + begins - BEFORE)], ["name", "doc_id", "start"])

    strings = found.mapInArrow(run, "name bigint, doc_id bigint, start bigint")
    earlier = F.lag("start").over(Window.partitionBy("name").orderBy("doc_id", "start"))
    return (strings.distinct().withColumn("earlier", earlier).where("earlier IS NOT NULL")
            .select("doc_id", "start", (F.col("start") + LENGTH).alias("end")))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans``: the byte ranges (start, end) covered by strings of LENGTH bytes that also start earlier, that
    is in a document with a smaller doc_id or further ahead in the same one. Ranges may overlap. Rows with a null doc_id
    or text are left out; doc_id must tell documents apart."""
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    same = Window.partitionBy("gram").orderBy("around", "doc_id", "at")
    everything = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sorted_names = (anchors(docs)
                    .withColumn("seen", F.coalesce(F.lag("around").over(same) == F.col("around"), F.lit(False)))
                    .withColumn("parts", F.first("around").over(everything) != F.last("around").over(everything))
                    .where("seen OR parts"))
    marks = stored(sorted_names.groupBy("doc_id").agg(
        F.collect_list(F.when(F.col("seen"), F.col("at"))).alias("seen"),
        F.collect_list(F.when(~F.col("seen"), F.struct("at", "gram"))).alias("open")), "marks")
    places = marks.select("doc_id", F.explode("open").alias("place")).select("doc_id", "place.*")
    crowded = stored(places.groupBy("gram").count().where(F.col("count") > CROWDED).select("gram", F.lit(True).alias("many")), "crowded")
    found = surroundings(docs.join(marks.where(F.size("open") > 0).select("doc_id", "open"), "doc_id"))
    found = stored(found.join(crowded, "gram", "left"), "surroundings")
    parted = repeated_strings(found.where("many IS NULL").drop("many")).unionAll(repeated_strings_of_many(found.where("many").drop("many")))
    whole = marks.select("doc_id", F.explode("seen").alias("at")).select(
        "doc_id", F.greatest(F.col("at") - BEFORE, F.lit(0)).cast("bigint").alias("start"), (F.col("at") + LENGTH).cast("bigint").alias("end"))
    return whole.unionAll(parted).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Every document with its repeats taken out: doc_id, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept`` (the remaining bytes). Null and empty texts have no bytes; rows with a null doc_id keep theirs."""
    def run(batches):
        for part in slices(batches):
            rows = []
            for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist()):
                text = (text or "").encode("utf-8", "surrogatepass")
                kept, done, removed, runs = [], 0, 0, 0
                end = -1
                for start, stop in sorted((span["start"], min(span["end"], len(text))) for span in spans or ()):
                    if start > end:
                        runs += 1
                        kept.append(text[done:start])
                    removed += max(0, stop - max(start, end))
                    end = done = max(end, stop)
                kept.append(text[done:])
                rows.append((len(text), removed, runs, b"".join(kept)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(column) for column in zip(*rows))],
                                             ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    docs = docs.select("doc_id", "text")
    return docs.join(repeated_spans(docs), "doc_id", "left").mapInArrow(run, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What each document loses to repeated strings, and a digest of what it keeps."""
    return cut_repeats(read_documents(spark, base)).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
