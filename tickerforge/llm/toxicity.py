"""Toxicity by cumulative-link ordinal regression: how severe a text is, on a scale of ordered grades.

The features are densities of telling words and word beginnings (inflected insults share one). All
grades share one weight per feature; only the thresholds between neighbouring grades differ:

    P(grade <= k) = sigmoid(threshold[k] - weights . features)

Labels only say toxic or not. Toxic rows are graded by how dense their telling words are, in equal thirds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from tickerforge.llm.texts import in_sample, map_texts, read_documents

#: Labelled rows that a model learns from, at most about so many; features it keeps; grades above "not toxic".
SAMPLE_ROWS, FEATURES, SEVERE_GRADES = 20_000, 300, 3
#: Of the rows that hold a feature so many must be toxic, and with so much evidence that not one of a million words
#: passes by chance.
LEAST_PURITY, LEAST_EVIDENCE = 0.8, 15.0
#: Letters in a word's beginning: inflected insults share one of these.
STEMS = (4, 5, 6)


@dataclass(frozen=True)
class SeverityModel:
    """Feature names (a beginning is marked with a trailing hyphen), shared weights (the last is for all features
    together) and rising thresholds."""

    features: tuple[str, ...]
    weights: np.ndarray
    thresholds: np.ndarray

    def expected(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected grade, and the probability of any grade above 0. The expectation is the sum of P(grade > k)."""
        above = 1 - sigmoid(self.thresholds - (x @ self.weights)[:, None])
        return above.sum(1), above[:, 0]


@dataclass(frozen=True)
class HeldFeatures:
    """The densities above 0 of some texts, as a matrix of ``shape`` texts and features. Most texts hold few features."""

    shape: tuple[int, int]
    texts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def by_text(self, weights: np.ndarray) -> np.ndarray:
        """Each text's densities times the features' weights, added up."""
        return np.bincount(self.texts, self.values * weights[self.features], self.shape[0])

    def by_feature(self, weights: np.ndarray) -> np.ndarray:
        """Each feature's densities times the texts' weights, added up."""
        return np.bincount(self.features, self.values * weights[self.texts], self.shape[1])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def feature_counts(texts: pa.Array, features: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """How often each text has each feature, and its number of words."""
    words = pc.split_pattern_regex(pc.utf8_lower(texts.fill_null("")), r"\PL+")
    offsets, flat = words.offsets.to_numpy() - words.offsets[0].as_py(), words.flatten()
    counts = np.zeros((len(texts), len(features)), np.float32)
    for size in (None, *STEMS):
        mark = "" if size is None else "-"
        names = {name.removesuffix("-"): i for i, name in enumerate(features)
                 if name.endswith("-") == bool(mark) and (size is None or len(name) == size + 1)}
        if names:
            hits = pc.index_in(pc.utf8_slice_codeunits(flat, 0, size), pa.array(names)).fill_null(-1).to_numpy()
            at = np.flatnonzero(hits >= 0)
            np.add.at(counts, (np.searchsorted(offsets, at, "right") - 1, np.array([*names.values()])[hits[at]]), 1)
    return counts, np.diff(offsets)


def densities(counts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Each feature's occurrences in a thousand words and those of all features together, as logarithms."""
    return np.log1p(np.column_stack([counts, counts.sum(1)]) * (1000 / np.maximum(words, 1))[:, None])


def telling_features(labelled: DataFrame, keep: int) -> tuple[str, ...]:
    """The words and beginnings that stand in toxic rows far more often than chance, best first. The evidence bounds the
    chance of such a count from above by exp(-evidence)."""
    words = F.split(F.lower("text"), r"\PL+")
    stems = [F.transform(F.filter(words, lambda w: F.length(w) > size), lambda w: F.concat(F.substring(w, 1, size), F.lit("-")))
             for size in STEMS]
    rows = labelled.select("toxic", F.explode(F.array_distinct(F.concat(words, *stems))).alias("feature"))
    total = labelled.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("rows")).first()
    if not total["toxic"]:
        return ()
    share = total["toxic"] / total["rows"]
    counts = rows.where("feature <> ''").groupBy("feature").agg(F.sum("toxic").alias("hits"), F.count("*").alias("rows"))
    part = F.col("hits") / F.col("rows")
    clean = F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - share))).otherwise(0)
    evidence = F.col("rows") * (part * F.log(part / share) + clean)
    found = counts.where(part >= LEAST_PURITY).withColumn("evidence", evidence).where(F.col("evidence") >= LEAST_EVIDENCE)
    best = {row["feature"]: row["hits"] for row in found.orderBy(F.desc("evidence"), "feature").limit(3 * keep).collect()}
    # A beginning that stands for little more than one telling word would only add that word's innocent relatives.
    one_word = {stem for word, hits in best.items() if word[-1] != "-" for size in STEMS
                if 1.2 * hits > best.get(stem := word[:size] + "-", 0)}
    return tuple(name for name in best if name not in one_word)[:keep]


def fit(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS, features: int = FEATURES) -> SeverityModel:
    """Learn from a sample of the labelled documents whose size does not grow with the table.

    Rows without a text or a label teach nothing. Without toxic rows the model finds every text clean."""
    known = labels.select("doc_id", "toxic").where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    part = min(1.0, sample_rows / max(1, known.count()))
    chosen = known.where(in_sample(F.col("doc_id"), part))
    labelled = docs.select("doc_id", "text").where("text IS NOT NULL").join(chosen, "doc_id").select("doc_id", "text", "toxic").persist()
    names = telling_features(labelled, features)

    def work(texts):
        counts, words = feature_counts(texts, names)
        values = densities(counts, words)
        held = np.nonzero(values)
        ends = pa.array(np.searchsorted(held[0], np.arange(len(values) + 1)), pa.int32())
        return {"features": pa.ListArray.from_arrays(ends, pa.array(held[1], pa.int32())),
                "values": pa.ListArray.from_arrays(ends, pa.array(values[held], pa.float64())),
                "density": pa.array(counts.sum(1) / words.clip(1), pa.float64())}

    marked = labelled.select(F.struct("doc_id", "toxic").alias("doc_id"), "text")
    rows = (map_texts(marked, work, "features array<int>, values array<double>, density double")
            .select("doc_id.toxic", "features", "values", "density").toArrow())
    labelled.unpersist()
    if not names:
        return SeverityModel((), np.zeros(0), np.full(SEVERE_GRADES, 30.0))
    toxic, density = rows["toxic"].to_numpy() > 0, rows["density"].to_numpy()
    cuts = np.quantile(density[toxic], np.arange(1, SEVERE_GRADES) / SEVERE_GRADES)
    grades = np.where(toxic, 1 + np.searchsorted(cuts, density, "right"), 0)
    texts = np.repeat(np.arange(len(rows)), pc.list_value_length(rows["features"]).to_numpy())
    held = HeldFeatures((len(rows), len(names) + 1), texts, *(pc.list_flatten(rows[name]).to_numpy() for name in ("features", "values")))
    return SeverityModel(names, *fit_cumulative(held, grades, SEVERE_GRADES + 1))


def fit_cumulative(x: HeldFeatures, grades: np.ndarray, levels: int, steps: int = 400) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of least penalised log loss, by gradient steps with momentum and scaling (Adam).
    A telling feature never lowers the
    grade, so weights stay at 0 or above. The first threshold is free; the gaps above it are exponentials, hence positive."""
    rows, size = x.shape
    values, mean, spread = np.concatenate([np.zeros(size), [1.0], np.zeros(levels - 2)]), 0.0, 0.0
    for step in range(1, steps + 1):
        gaps = np.exp(values[size + 1:])
        thresholds = values[size] + np.concatenate([[0], np.cumsum(gaps)])
        severity = x.by_text(values[:size])
        below = sigmoid(np.concatenate([thresholds, [np.inf]])[grades] - severity)
        below[grades == levels - 1] = 1
        under = sigmoid(np.concatenate([[-np.inf], thresholds])[grades] - severity)
        under[grades == 0] = 0
        chance = np.maximum(below - under, 1e-9)
        up, down = below * (1 - below) / chance, under * (1 - under) / chance
        by_threshold = np.array([-up[grades == k].sum() + down[grades == k + 1].sum() for k in range(levels - 1)]) / rows
        slope = np.concatenate([x.by_feature(up - down) / rows + 1e-3 * values[:size], [by_threshold.sum()],
                                gaps * by_threshold[::-1].cumsum()[::-1][1:]])
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        values -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        values[:size] = np.maximum(values[:size], 0)
    return values[:size], values[size] + np.concatenate([[0], np.cumsum(np.exp(values[size + 1:]))])


def score(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """doc_id, ``severity`` (expected grade, 0 to SEVERE_GRADES), ``p_toxic`` and ``toxic`` (p_toxic of a half or more).
    Null and empty texts are not toxic."""
    def work(texts):
        if not model.features:
            severity = chance = np.zeros(len(texts))
        else:
            counts, words = feature_counts(texts, model.features)
            severity, chance = model.expected(densities(counts, words))
        return {"severity": pa.array(severity, pa.float64()), "p_toxic": pa.array(chance, pa.float64()),
                "toxic": pa.array(chance >= 0.5)}

    return map_texts(docs, work, "severity double, p_toxic double, toxic boolean")


def document_severity(spark: SparkSession, base: str) -> DataFrame:
    """Expected severity of every document, by a model fitted on the labelled ones."""
    docs = read_documents(spark, base)
    return score(docs, fit(docs, spark.read.parquet(f"{base}/labels.parquet")))
