"""Near-duplicate vectors through a pivot-permutation index.

A vector is described by its nearest reference points (pivots), in order of nearness. Every pivot has an inverted list
of the vectors that name it. Vectors that share enough pivots are candidates, and candidates are compared by cosine in
double precision. Equal vectors are compared once. A long list is cut into parts that are joined pair by pair, so no
task holds a whole list, and links leave a task as counts and as one edge per vector, not as pairs.

Reference points lie apart from each other. A dense group would otherwise get many of them, all almost equally near to
its members, which would then name different ones and not meet in a list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerforge.llm.components import components, lowest_linked
from tickerforge.llm.texts import stored

COSINE = 0.95
#: Reference points drawn from the vectors, pivots that describe a vector, and pivots that candidates share at least.
PIVOTS, DESCRIBED_BY, SHARED = 256, 8, 3
#: Vectors looked at for each reference point, and the cosine to the points already chosen from which one is passed over.
SAMPLED, APART = 16, 0.8
#: Vectors of an inverted list in one part.
PART_ROWS = 2_000


def unit_vectors(embeddings: DataFrame) -> DataFrame:
    """Distinct usable vectors: ``id`` (smallest vec_id), ``copies``, ``vector``. Null and zero vectors and those with a
    null or non-finite component are left out."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = embeddings.where(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0))
    return usable.groupBy(vector.alias("vector")).agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))


def spread_points(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` unit vectors of the sample, in its order, without those close to an earlier one."""
    chosen, free = [], np.ones(len(sample), bool)
    while len(chosen) < count and free.any():
        chosen.append(int(free.argmax()))
        free &= sample @ sample[chosen[-1]] < APART
        free[chosen[-1]] = False
    return sample[chosen]


def describe(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``pivots``: the numbers of each vector's nearest reference points, nearest first. Vectors of another length
    than the reference points get a list of their own per length."""
    def run(batches):
        for batch in batches:
            near = []
            for vector in batch.column("vector"):
                x = vector.values.to_numpy()
                size = pivots.shape[1]
                near.append(np.argsort(-(pivots @ (x / np.linalg.norm(x))), kind="stable")[:DESCRIBED_BY] if len(x) == size
                            else np.full(SHARED, -len(x)) - np.arange(SHARED) * (1 << 20))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near, pa.list_(pa.int32()))], [*batch.schema.names, "pivots"])

    return vectors.mapInArrow(run, "vector array<double>, id bigint, copies bigint, pivots array<int>")


def matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1).astype(kind)


def shared_pivots(left: np.ndarray, right: np.ndarray, pivot: int, least: int) -> np.ndarray:
    """Which pairs share at least ``least`` pivots and have ``pivot`` as the lowest of them, so that one list only reports them."""
    names, places = np.unique(np.concatenate([left, right]), return_inverse=True)
    rows = np.zeros((len(left) + len(right), len(names)), np.float32)
    np.put_along_axis(rows, places.reshape(len(rows), -1), 1, axis=1)
    a, b, lower = rows[:len(left)], rows[len(left):], names < pivot
    return (a @ b.T >= least) & (a[:, lower] @ b[:, lower].T == 0)


def join_parts(table: pa.Table, least: int) -> pa.Table:
    """Links within one part of an inverted list, or between two: per vector, how many vectors it links to, and an edge
    to the first vector of its group. Linked vectors share at least ``least`` pivots."""
    first, second = table["part"][0].as_py(), table["other"][0].as_py()
    own = np.array(table["own"])
    rows = matrix(table["vector"], np.float64)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    ids, copies, pivots = np.array(table["id"]), np.array(table["copies"]), matrix(table["pivots"], np.int64)
    left = np.flatnonzero(own == first)
    right = np.flatnonzero(own == second)
    linked = rows[left] @ rows[right].T >= COSINE
    if first == second:
        np.fill_diagonal(linked, False)
    # Few vectors have a near one, so pivots are compared for those only.
    some, others = linked.any(1), linked.any(0)
    left, right, linked = left[some], right[others], linked[np.ix_(some, others)]
    if linked.size:
        linked &= shared_pivots(pivots[left], pivots[right], table["pivot"][0].as_py(), least)
    found = np.zeros(len(ids), np.int64)
    found[left] += linked @ copies[right]
    if first != second:
        found[right] += copies[left] @ linked
    group = lowest_linked(linked, left, right, len(ids))
    at = np.flatnonzero(found)
    return pa.table({"id": ids[at], "links": found[at], "first": ids[group[at]]})


def link_vectors(embeddings: DataFrame, pivots: int = PIVOTS) -> DataFrame:
    """vec_id, ``n_links`` (other vectors at the cosine threshold or above), ``component_id`` (smallest vec_id reachable
    by links) and ``kept`` for every row. Unusable vectors stand alone; rows with a null vec_id link with nothing."""
    vectors = stored(unit_vectors(embeddings), "vectors")
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    size = sizes[0]["size"] if sizes else 1
    sample = vectors.where(F.size("vector") == size).orderBy(F.xxhash64("id")).limit(pivots * SAMPLED).select("vector").toArrow()
    sample = sample["vector"].combine_chunks().flatten().to_numpy().reshape(-1, size)
    points = spread_points(sample / np.linalg.norm(sample, axis=1, keepdims=True), pivots)
    lists = stored(describe(vectors, points), "described-vectors").withColumn("pivot", F.explode("pivots"))
    parts = lists.groupBy("pivot").agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    pair = lambda i: F.struct(F.least("own", i).alias("part"), F.greatest("own", i).alias("other"))
    tasks = (lists.join(parts, "pivot").withColumn("own", F.pmod(F.xxhash64("id"), "parts").cast("int"))
             .withColumn("pair", F.explode(F.transform(F.sequence(F.lit(0), F.col("parts") - 1), pair)))
             .select("pivot", "pair.part", "pair.other", "own", "id", "copies", "vector", "pivots"))
    least = min(SHARED, len(points))

    def join(table: pa.Table) -> pa.Table:
        return join_parts(table, least)

    found = stored(tasks.groupBy("pivot", "part", "other").applyInArrow(join, "id bigint, links bigint, first bigint"), "links")
    groups = components(found.select(F.col("id").alias("a"), F.col("first").alias("b")))
    # Vectors without a link keep the defaults below. The hash comes first in the join, since arrays are slow to sort.
    known = (vectors.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(groups, F.col("id") == F.col("node"), "left")
             .select(F.xxhash64("vector").alias("hash"), "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")).where("n_links > 0"))
    rows = (embeddings.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("embedding").cast("array<double>")).alias("vector"))
            .withColumn("hash", F.xxhash64("vector")))
    return (rows.join(known, ["hash", "vector"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def embedding_links(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(spark.read.parquet(f"{base}/embeddings.parquet").select("vec_id", "embedding"))
