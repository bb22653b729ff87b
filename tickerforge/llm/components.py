"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tickerforge.llm.texts import stored

#: Edges that one task joins by itself; more are first contracted in rounds over all tasks.
FEW_EDGES = 1 << 16


def lowest_linked(linked: np.ndarray, left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For ``size`` rows, the lowest row number that each one reaches. ``linked`` says which of the rows ``left`` and
    ``right`` are linked."""
    group = np.arange(size)
    while len(left) and len(right):
        before = group.copy()
        group[left] = np.minimum(group[left], np.where(linked, group[right], size).min(1))
        np.minimum.at(group, right, np.where(linked, group[left][:, None], size).min(0))
        if (group == before).all():
            break
    return group


def lowest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ends of some edges in ascending order, and the lowest end that each one reaches."""
    nodes, places = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = np.split(places, 2)
    group = np.arange(len(nodes))
    while (group[one] != group[two]).any():
        ends = group[one], group[two]
        for end in ends:
            np.minimum.at(group, end, np.minimum(*ends))
        while (group[group] != group).any():
            group = group[group]
    return nodes, nodes[group]


def join_few(batches):
    """The groups of edges that fit one task."""
    parts = [[batch.column(name).to_numpy(zero_copy_only=False) for name in ("a", "b")] for batch in batches]
    if parts:
        nodes, lowest = lowest_reachable(*map(np.concatenate, zip(*parts)))
        yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(lowest)], ["node", "root"])


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of the edges ``a``, ``b``.

    Each round hooks every node to the neighbour of lowest random rank and contracts the edges accordingly, so long
    chains shrink as fast as stars. Once few edges are left, one task joins them, which saves the many short rounds at
    the end. Rounds are written to the shared folder, which cuts the lineage. Null ends and loops are no edges."""
    edges = stored(edges.select("a", "b").where("a <> b").distinct(), "edges")
    rounds: list[DataFrame] = []
    while edges.count() > FEW_EDGES:
        rank = lambda node: F.struct(F.xxhash64(node, F.lit(len(rounds))).alias("rank"), node.alias("node"))
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(rank(F.col("b"))).alias("best"))
                       .select("node", F.least("best", rank(F.col("node")))["node"].alias("root")), "hooks")
        ends = [hooks.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")) for end in "ab"]
        moved = edges.join(ends[0], "a").join(ends[1], "b").where("root_a <> root_b")
        edges = stored(moved.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "edges")
        rounds.append(hooks)
    kind = edges.schema["a"].dataType.simpleString()
    last = stored(edges.coalesce(1).mapInArrow(join_few, f"node {kind}, root {kind}"), "hooks")
    if not rounds:
        return last.select("node", F.col("root").alias("component"))
    follow = lambda found, hooks: (found.join(hooks.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
                                   .select("node", F.coalesce("next", "root").alias("root")))
    found = stored(reduce(follow, [*rounds[1:], last], rounds[0]), "roots")
    return found.join(found.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")
