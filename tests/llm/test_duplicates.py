"""Similarity joins and repeated strings against brute force, on small tables that the tests make up."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tickerforge.llm import components as graph, repeats, shingle_join, vector_links
from tickerforge.llm.components import components


def groups(items, linked):
    """Smallest id reachable from each id."""
    root = {i: i for i in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if root[a] != root[b] and linked(a, b):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return root


def copies(seed, groups=6, size=9, words=60):
    """Texts in groups of near copies; each copy has a few words changed. A common passage runs through all."""
    pick = random.Random(seed)
    common = " ".join(f"shared{i}" for i in range(12))
    texts = []
    for g in range(groups):
        base = [f"w{pick.randrange(10**6)}" for _ in range(words)]
        for _ in range(size):
            own = list(base)
            for _ in range(pick.randrange(4)):
                own[pick.randrange(words)] = f"n{pick.randrange(10**6)}"
            texts.append(" ".join(own) + " " + common)
    return texts + [None, "", " \t", "One", "one", "one two three", "ONE two Three", "one two three four five"]


@pytest.mark.parametrize("small, pivots, block", [(256, 4, 256), (3, 2, 4)])
def test_similar_groups_match_brute_force(table, monkeypatch, small, pivots, block):
    monkeypatch.setattr(shingle_join, "SMALL_REGION", small)
    monkeypatch.setattr(shingle_join, "PIVOTS", pivots)
    monkeypatch.setattr(shingle_join, "BLOCK", block)
    texts = dict(enumerate(copies(small)))

    def shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = {i: shingles(text) for i, text in texts.items()}
    want = groups(list(texts), lambda a, b: sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]))
    rows = shingle_join.similar_groups(table(texts.items())).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), want[i]) for i in texts}


def test_sketches_never_overstate_a_difference():
    pick = np.random.default_rng(3)
    for size in (1, 5, 40, 700):
        for other in (size, size + size // 5):
            one = np.unique(pick.integers(0, 2**63, size, np.uint64))
            two = np.unique(np.concatenate([one[:size // 2], pick.integers(0, 2**63, other - size // 2, np.uint64)]))
            least = shingle_join.least_difference(shingle_join.parities(one), shingle_join.parities(two))
            assert least <= len(np.setxor1d(one, two)) and (size < 40 or least > size // 2)
            assert shingle_join.least_difference(shingle_join.parities(one), shingle_join.parities(one)) == 0


def test_similar_groups_of_an_empty_table(table):
    assert shingle_join.similar_groups(table([])).count() == 0


@pytest.mark.parametrize("crowded", [50_000, 2])
def test_repeated_strings_match_brute_force(table, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    texts = copies(1, groups=3, size=5) + ["é" * 130, "z" * 99, "z" * 300, "ab" * 200]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        cut = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                cut[at:at + 100] = True
            seen.add(raw[at:at + 100])
        runs = int((np.diff(cut.astype(int), prepend=0) == 1).sum())
        want[i] = (len(raw), int(cut.sum()), runs, np.frombuffer(raw, np.uint8)[~cut].tobytes())
    rows = repeats.cut_repeats(table(enumerate(texts))).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in rows} == want


def test_vector_links_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "PART_ROWS", 7)
    random_rows = np.random.default_rng(5)
    centres = random_rows.normal(size=(12, 16))
    vectors = [(centres[i % 12] + random_rows.normal(size=16) * 0.1).tolist() for i in range(80)]
    vectors += [vectors[3], vectors[3], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0], [2.0, 4.0]]
    usable = {i: np.array(v) / np.linalg.norm(v) for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)}
    linked = lambda a, b: a != b and a in usable and b in usable and len(usable[a]) == len(usable[b]) and usable[a] @ usable[b] >= 0.95
    ids = list(range(len(vectors)))
    want = groups(ids, linked)
    rows = vector_links.link_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in rows} == {i: (sum(linked(i, j) for j in ids), want[i]) for i in ids}


def test_vector_links_inside_a_large_group_of_near_copies(spark):
    random_rows = np.random.default_rng(6)
    vectors = random_rows.normal(size=(1200, 32))
    vectors[::3] = vectors[0] + random_rows.normal(size=(400, 32)) * 0.15
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.95).sum(1) - 1
    rows = vector_links.link_vectors(spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id bigint, embedding array<double>")).collect()
    found = {r.vec_id: r.n_links for r in rows}
    assert true.sum() > 100_000 and all(found[i] <= n for i, n in enumerate(true))
    assert sum(found.values()) >= 0.9 * true.sum()


def test_pivots_are_compared_for_near_vectors_only(monkeypatch):
    vectors = np.eye(20)
    vectors[7] = vectors[3] + vectors[19] * 0.1
    size, given, keep = len(vectors), [], vector_links.shared_pivots
    monkeypatch.setattr(vector_links, "shared_pivots", lambda left, right, *rest: given.append((len(left), len(right))) or keep(left, right, *rest))
    columns = {"pivot": [0] * size, "part": [0] * size, "other": [0] * size, "own": [0] * size, "id": list(range(size)), "copies": [1] * size, "pivots": [[0, 1, 2]] * size}
    assert vector_links.join_parts(pa.table(columns | {"vector": vectors.tolist()}), 3).to_pydict() == {"id": [3, 7], "links": [1, 1], "first": [3, 3]}
    assert vector_links.join_parts(pa.table(columns | {"vector": np.eye(20).tolist()}), 3).num_rows == 0
    assert given == [(2, 2)]


def test_each_vector_is_stored_once_with_its_pivots(spark, monkeypatch):
    written, keep = {}, vector_links.stored
    monkeypatch.setattr(vector_links, "stored", lambda df, name: written.setdefault(name, keep(df, name)))
    vectors = np.random.default_rng(7).normal(size=(30, 8)).tolist()
    assert vector_links.link_vectors(spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")).count() == 30
    assert {name: df.count() for name, df in written.items() if "vector" in df.columns} == {"vectors": 30, "described-vectors": 30}


def test_vector_links_with_repeated_ids_and_signed_zeros(spark):
    """Rows 1 and 2 are equal but for the sign of a zero. Id 5 has two different vectors, the first near to id 6."""
    rows = [(1, [1.0, 0.0, 0.0]), (2, [1.0, -0.0, 0.0]), (5, [0.0, 1.0, 0.0]), (5, [0.0, 0.0, 1.0]), (6, [0.0, 1.0, 0.1]), (7, [-1.0, 0.0, 0.0]),
            (None, [1.0, 0.0, 0.0]), (8, None), (9, []), (10, [0.0, 0.0, 0.0])]
    found = vector_links.link_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        (1, 1, 1, True), (2, 1, 1, False), (5, 1, 5, True), (5, 1, 5, True), (6, 1, 5, False), (7, 0, 7, True),
        (None, 0, None, None), (8, 0, 8, True), (9, 0, 9, True), (10, 0, 10, True)], key=str)
    joined = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftOuter" in line]
    assert "(hash#" in joined[0].split("=")[0]


def test_the_only_two_vectors_link(spark):
    rows = vector_links.link_vectors(spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 0.1])], "vec_id bigint, embedding array<double>")).collect()
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in rows} == {(1, 1, 1, True), (2, 1, 1, False)}


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(200)] + [(500, 501), (7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_components_of_few_edges_take_no_rounds(spark, monkeypatch):
    written = []
    keep = graph.stored
    monkeypatch.setattr(graph, "stored", lambda df, name: written.append(name) or keep(df, name))
    found = {r.node: r.component for r in components(spark.createDataFrame([(i + 1, i) for i in range(100)], "a int, b int")).collect()}
    assert found == dict.fromkeys(range(101), 0) and written == ["edges", "hooks"]


def test_components_of_more_edges_than_one_task_joins(spark, monkeypatch):
    monkeypatch.setattr(graph, "FEW_EDGES", 20)
    edges = [(i, i + 1) for i in range(200)] + [(i, 300) for i in range(301, 350)] + [(None, 3), (9, 9)]
    found = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(201), 0), **dict.fromkeys(range(300, 350), 300)}
