"""An exact similarity join of texts in the metric space of Jaccard distance between their word shingles.

Links join texts at distance RADIUS or less (similarity 0.8 or more). The join narrows the space in three steps:

1. **Regions.** The first pivots are single shingles: a text is nearer than 1 to such a pivot only if it holds the
   shingle. Each text belongs to the region of its rarest shingle, and is copied to the regions of its next rarest ones
   as far as the radius reaches: two linked texts differ in at most a fifth of their shingles, so they meet in at least
   one region. Rare shingles come first, so passages that many texts share make no large regions.
2. **Recursion.** Regions of many texts are joined again with whole texts as pivots. Distances to a pivot give links, and
   by the triangle inequality only texts whose distances to it lie within RADIUS of each other can still be linked.
   Texts near the border of a group stay in play; those that can only meet their own group leave.
3. **Verification.** Pairs left in small regions first meet by short parity sketches, whose difference is never more than
   that of the sets, so no link is lost. What they leave open is compared by whole shingle sets: each text with one
   partner, then only pairs that these links have not joined yet.

Equal shingle sets are joined once. Links are combined into connected components, so the members of a group that is
already connected need no further comparison."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tickerforge.llm.components import components, lowest_linked
from tickerforge.llm.shingles import shingle_hashes, shingle_sets
from tickerforge.llm.texts import SLICE_BYTES, map_texts, read_documents, slices, stored

#: Least similarity of linked texts, in hundredths, and the greatest distance that follows.
SIMILAR = 80
RADIUS = 1 - SIMILAR / 100
#: Texts in a region that is compared pair by pair; pivots of larger ones, and texts in a block of them.
SMALL_REGION, PIVOTS, BLOCK = 256, 4, 256
#: Cells of the table of shingle counts, by the leading bits of the hash, and its rows while it is summed.
COUNT_BITS, COUNT_ROWS = 20, 64
#: Partners of one text that are compared in one task.
PARTNERS = 512


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """How many shingles of all texts fall in each cell of a fixed table: four megabytes, however large the input.

    Every task sums its own table; tables are then summed in two levels, so that no task gathers all of them."""
    width = (1 << COUNT_BITS) // COUNT_ROWS

    def count(batches):
        sums = np.zeros(1 << COUNT_BITS, np.int64)
        for part in slices(batches, SLICE_BYTES):
            hashes, _ = shingle_hashes(part.column("text"))
            sums += np.bincount((hashes >> np.uint64(64 - COUNT_BITS)).astype(np.int64), minlength=len(sums))
        yield pa.RecordBatch.from_arrays([pa.array(range(COUNT_ROWS), pa.int32()), pa.array([row.tobytes() for row in sums.reshape(-1, width)])],
                                         ["row", "sums"])

    def add(table):
        total = sum(np.frombuffer(sums.as_py(), np.int64) for sums in table["sums"])
        return pa.table({"row": table["row"][:1].cast(pa.int32()), "sums": [total.tobytes()]})

    tables = docs.select("text").mapInArrow(count, "row int, sums binary").withColumn("part", F.spark_partition_id() % 256)
    partly = tables.groupBy("row", "part").applyInArrow(add, "row int, sums binary")
    rows = sorted(map(tuple, partly.groupBy("row").applyInArrow(add, "row int, sums binary").collect()))
    return np.concatenate([np.frombuffer(sums, np.int64) for _, sums in rows]) if rows else np.zeros(1 << COUNT_BITS, np.int64)


def parities(own: np.ndarray) -> bytes:
    """A sketch of a shingle set: for each of two to four cells a shingle, whether it holds an odd number of them."""
    cells = 1 << max(6, (2 * len(own) - 1).bit_length())
    held = np.bincount((own & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(held.astype(np.uint8), bitorder="little").tobytes()


def least_difference(one: bytes, two: bytes) -> int:
    """A lower bound, from their sketches, of how many shingles are in only one of two sets."""
    short, long = sorted((one, two), key=len)
    cells, folded = 8 * len(long), int.from_bytes(long, "little")
    while cells > 8 * len(short):
        cells //= 2
        folded = (folded >> cells) ^ (folded & ((1 << cells) - 1))
    return (folded ^ int.from_bytes(short, "little")).bit_count()


def describe(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """doc_id, ``n_shingles``, ``signature`` and ``sketch`` of the whole shingle set, and ``rarest``: the shingles whose
    regions the text is copied to."""
    table = docs.sparkSession.sparkContext.broadcast(frequencies.astype(np.uint64))
    low = np.uint64((1 << 32) - 1)

    def work(texts):
        sets = shingle_sets(texts)
        rarest = []
        for own in sets:
            reach = len(own) - -(-SIMILAR * len(own) // 100) + 1 if len(own) else 0
            order = (np.minimum(table.value[own >> np.uint64(64 - COUNT_BITS)], low) << np.uint64(32)) | (own & low)
            rarest.append(own[np.lexsort((own, order))[:reach]].view(np.int64))
        return {"n_shingles": pa.array(map(len, sets), pa.int64()),
                "signature": pa.array([xxhash.xxh3_128_digest(own.tobytes()) for own in sets], pa.binary()),
                "sketch": pa.array(map(parities, sets), pa.binary()),
                "rarest": pa.array(rarest, pa.list_(pa.int64()))}

    return map_texts(docs, work, "n_shingles bigint, signature binary, sketch binary, rarest array<bigint>", SLICE_BYTES)


def compatible(a, b) -> F.Column:
    """Whether two set sizes allow a link."""
    return F.lit(100) * F.least(a, b) >= F.lit(SIMILAR) * F.greatest(a, b)


def plausible(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` that may be linked by the sketches in ``texts``. Every linked pair is among them."""
    def run(batches):
        for batch in batches:
            sides = [batch.column(name).to_pylist() for name in ("sketch_a", "sketch_b", "size_a", "size_b")]
            keep = [(100 + SIMILAR) * least_difference(one, two) <= (100 - SIMILAR) * (size + other) for one, two, size, other in zip(*sides)]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    side = lambda end: texts.select(F.col("doc_id").alias(end), F.col("sketch").alias(f"sketch_{end}"), F.col("n_shingles").alias(f"size_{end}"))
    return stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a bigint, b bigint"), "plausible-pairs")


class Comparison:
    """Exact distances between texts named by pairs of ids."""

    def __init__(self, docs: DataFrame, wanted: DataFrame):
        """``wanted`` holds the ids (column ``doc_id``) of texts that take part in any pair."""
        texts = docs.join(wanted, "doc_id", "left_semi")
        work = lambda texts: {"own": pa.array([own.tobytes() for own in shingle_sets(texts)], pa.binary())}
        self.sets = stored(map_texts(texts, work, "own binary"), "shingle-sets")

    def distances(self, pairs: DataFrame) -> DataFrame:
        """``a``, ``b``, ``linked`` and ``distance`` of distinct pairs. Texts with very many partners belong in ``b``: their
        partners are dealt to several tasks."""
        def run(batches):
            for batch in batches:
                linked, distance = [], []
                for left, right in zip(batch.column("own_a"), batch.column("own_b")):
                    one, two = (np.frombuffer(x.as_buffer(), np.uint64) for x in (left, right))
                    place = np.minimum(np.searchsorted(two, one), len(two) - 1)
                    shared = int((two[place] == one).sum())
                    union = len(one) + len(two) - shared
                    linked.append(100 * shared >= SIMILAR * union)
                    distance.append(1 - shared / union)
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(linked), pa.array(distance, pa.float64())],
                                                 ["a", "b", "linked", "distance"])

        side = lambda end: self.sets.select(F.col("doc_id").alias(end), F.col("own").alias(f"own_{end}"))
        shares = pairs.groupBy("b").agg(F.ceil(F.count("*") / PARTNERS).cast("int").alias("shares"))
        dealt = pairs.join(shares, "b").select("a", "b", F.pmod(F.xxhash64("a"), "shares").cast("int").alias("share"))
        copied = side("b").join(shares, "b").select("b", "own_b", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)).alias("share"))
        both = dealt.join(side("a"), "a").join(copied, ["b", "share"]).select("a", "b", "own_a", "own_b")
        return stored(both.mapInArrow(run, "a bigint, b bigint, linked boolean, distance double"), "distances")

    def links(self, pairs: DataFrame) -> DataFrame:
        """Links among stored pairs, as far as they are needed to connect all that the pairs connect.

        Each text is compared with one partner first; then only pairs whose ends are still apart are."""
        first = stored(pairs.groupBy(F.col("b").alias("a")).agg(F.min("a").alias("b")), "first-pairs")
        found = self.distances(first).where("linked").select("a", "b")
        groups = components(found)
        side = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
        apart = (pairs.join(first.select(F.col("b").alias("a"), F.col("a").alias("b")), ["a", "b"], "left_anti")
                 .join(side("a"), "a", "left").join(side("b"), "b", "left")
                 .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"))
        return found.unionAll(self.distances(stored(apart, "pairs-apart")).where("linked").select("a", "b"))


def ordered_pairs(rows: DataFrame, one: str, two: str) -> DataFrame:
    return rows.select(F.least(one, two).alias("a"), F.greatest(one, two).alias("b")).distinct()


def compare_blocks(table: pa.Table) -> pa.Table:
    """Links between the texts of two blocks, as one edge from each linked text to the first text of its group."""
    sets = [np.frombuffer(own.as_buffer(), np.uint64) for own in table["own"]]
    sizes, ids, side = np.array(list(map(len, sets))), np.array(table["doc_id"]), np.array(table["side"])
    left, right = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    held = [np.concatenate([sets[i] for i in rows]) if len(rows) else np.zeros(0, np.uint64) for rows in (left, right)]
    common = np.intersect1d(*held)
    marks = []
    for rows, hashes in zip((left, right), held):
        place = np.minimum(np.searchsorted(common, hashes), max(0, len(common) - 1))
        known = common[place] == hashes if len(common) else np.zeros(len(hashes), bool)
        marks.append(np.zeros((len(rows), len(common)), np.float32))
        marks[-1][np.repeat(np.arange(len(rows)), sizes[rows])[known], place[known]] = 1
    shared = marks[0] @ marks[1].T
    linked = (100 * shared >= SIMILAR * (sizes[left][:, None] + sizes[right] - shared)) & (ids[left][:, None] != ids[right])
    group = lowest_linked(linked, left, right, len(ids))
    at = np.flatnonzero(group != np.arange(len(ids)))
    return pa.table({"a": ids[at], "b": ids[group[at]]})


def join_large_regions(regions: DataFrame, sketches: DataFrame, compare: Comparison) -> DataFrame:
    """Links within large regions (columns shingle, doc_id, n_shingles), as ``a``, ``b``.

    Regions that overlap are joined as one area. First all texts of an area are compared with its first pivot, and those not
    linked to it with the other pivots that their sketches let them be linked to. Texts that this leaves outside the area's largest group are then compared, block by block, with each other and with those members of
    the group that the triangle inequality lets be near them."""
    leader = regions.groupBy("shingle").agg(F.min("doc_id").alias("b"))
    areas = components(regions.join(leader, "shingle").select(F.col("doc_id").alias("a"), "b"))
    texts = (regions.groupBy("doc_id", "n_shingles").agg(F.count("*").alias("regions"))
             .join(areas.select(F.col("node").alias("doc_id"), F.col("component").alias("area")), "doc_id"))
    texts = stored(texts, "area-texts")
    # The text that most others were copied from lies in most of their regions.
    place = F.row_number().over(Window.partitionBy("area").orderBy(F.desc("regions"), "doc_id"))
    pivots = stored(texts.withColumn("place", place).where(F.col("place") <= PIVOTS)
                    .select("area", "place", F.col("doc_id").alias("pivot"), F.col("n_shingles").alias("pivot_size")), "pivots")
    met = texts.join(pivots, "area").where((F.col("doc_id") != F.col("pivot")) & compatible("n_shingles", "pivot_size"))
    met = met.select("place", F.col("doc_id").alias("a"), F.col("pivot").alias("b"))
    found = compare.distances(met.where("place = 1").select("a", "b"))
    near = found.where("linked").select("a", "b")
    others = plausible(met.where("place > 1").join(near.select("a"), "a", "left_anti").select("a", "b"), sketches)
    links = near.unionAll(compare.distances(others).where("linked").select("a", "b"))
    groups = components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    first = pivots.where("place = 1").select("area", F.col("pivot").alias("first"))
    distances = found.select(F.col("a").alias("doc_id"), F.col("b").alias("first"), "distance")
    # A text too long or too short for the first pivot has no distance to it and may be anywhere.
    texts = stored(texts.join(groups, "doc_id", "left").join(first, "area").join(distances, ["doc_id", "first"], "left")
                   .select("area", "doc_id", F.coalesce("group", "doc_id").alias("group"), "distance"), "grouped-texts")
    sizes = texts.groupBy("area", "group").agg(
        F.count("*").alias("size"), F.min(F.coalesce("distance", F.lit(0.0))).alias("near"), F.max(F.coalesce("distance", F.lit(1.0))).alias("far"))
    largest = sizes.groupBy("area").agg(F.max_by("group", F.struct("size", "group")).alias("largest"), F.sum("size").alias("texts"))
    rest = (sizes.join(largest, "area").where("group <> largest").groupBy("area", "largest", "texts")
            .agg(F.sum("size").alias("outside"), F.min("near").alias("near"), F.max("far").alias("far")))
    outside = F.col("group") != F.col("largest")
    reach = F.col("distance").isNull() | F.col("distance").between(F.col("near") - RADIUS - 1e-9, F.col("far") + RADIUS + 1e-9)
    blocks = lambda count: F.ceil(F.col(count) / BLOCK).cast("int")
    own = lambda count: F.pmod(F.xxhash64("doc_id"), blocks(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), blocks(count) - 1))
    open_texts = stored(texts.join(rest, "area").where(outside | reach), "open-texts")
    left = open_texts.where(outside).select("area", own("outside").alias("row"), every("texts").alias("column"), "doc_id", F.lit(0).alias("side"))
    right = open_texts.select("area", every("outside").alias("row"), own("texts").alias("column"), "doc_id", F.lit(1).alias("side"))
    more = (left.unionAll(right).join(compare.sets, "doc_id").groupBy("area", "row", "column")
            .applyInArrow(compare_blocks, "a bigint, b bigint"))
    return links.unionAll(stored(more, "block-links"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """doc_id, ``n_shingles`` (distinct shingles) and ``component_id`` (smallest doc_id reachable by links) of every row.

    Null and blank texts have no shingles and stand alone, as do rows with a null doc_id."""
    docs = docs.select("doc_id", "text")
    described = stored(describe(docs, shingle_frequencies(docs)), "described")
    usable = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    single = stored(usable.groupBy("signature").agg(F.min(F.struct("doc_id", "n_shingles", "sketch", "rarest")).alias("text"))
                    .select("signature", "text.*"), "distinct-sets")
    copies = F.count("*").over(Window.partitionBy("shingle"))
    regions = stored(single.select("doc_id", "n_shingles", F.explode("rarest").alias("shingle")).withColumn("size", copies).where("size > 1"), "regions")
    small, large = regions.where(F.col("size") <= SMALL_REGION), regions.where(F.col("size") > SMALL_REGION)
    other = small.select("shingle", F.col("doc_id").alias("other"), F.col("n_shingles").alias("other_size"))
    met = stored(ordered_pairs(small.join(other, "shingle").where((F.col("doc_id") < F.col("other")) & compatible("n_shingles", "other_size")),
                               "doc_id", "other"), "pairs")
    pairs = plausible(met, single)
    wanted = pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select("b")).unionAll(large.select("doc_id")).distinct()
    compare = Comparison(docs, stored(wanted, "wanted-ids"))  # stored ids have a known size, so few of them move no texts
    links = compare.links(pairs)
    if not large.isEmpty():
        links = links.unionAll(join_large_regions(large.drop("size"), single, compare))
    groups = (single.select("signature", "doc_id").join(components(links), F.col("doc_id") == F.col("node"), "left")
              .select("signature", F.coalesce("component", "doc_id").alias("group")))
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return (described.join(groups, "signature", "left")
            .select("doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("group")).alias("component_id")))


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return similar_groups(read_documents(spark, base))
