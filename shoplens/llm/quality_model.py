"""A quality classifier that stays readable: a sum of one lookup table per feature and one per pair of features.

Each text is reduced to a few shares and lengths, and each of these to a bin.
Learning goes round the features again and again; every turn fits a shallow
tree to what the tables so far get wrong and adds its leaves to the feature's
table, then the same happens for pairs of features. Scoring a text only adds up
table entries.

Labelled rows are dealt into bags of bounded size. Tasks learn one model a bag,
and the tables of all bags are averaged, so any number of labels can be used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.llm.quality_rules import measure
from shoplens.plans.storage import ensure_checkpoint_dir

# What the model sees of a text; a share of nothing counts as 0.
FEATURES = {
    "length": "ln(1 + n_words)",
    "word_length": "try_divide(word_chars, n_words)",
    "line_length": "ln(1 + try_divide(n_words, n_lines))",
    "symbols": "try_divide(n_symbols, n_words)",
    "capitals": "try_divide(n_capitals, n_letters)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
}
PAIRS = tuple(combinations(range(len(FEATURES)), 2))

BINS, PAIR_BINS = 32, 8
BAG_ROWS = 20_000
FEATURE_ROUNDS, PAIR_ROUNDS = 200, 40
LEARNING_RATE, TREE_DEPTH = 0.1, 2
# Added to the weight of every leaf, which keeps leaves of few rows close to 0.
SHRINKAGE = 2.0


@dataclass(frozen=True)
class AdditiveModel:
    """``edges`` holds the upper ends of each feature's bins but the last; ``tables`` those of all features, then pairs."""

    edges: list[np.ndarray]
    intercept: float
    tables: list[np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        cells = _cells(np.stack([np.searchsorted(e, x) for e, x in zip(self.edges, features.T, strict=True)], axis=1))
        total = np.full(len(features), self.intercept)
        for cell, table in zip(cells, self.tables, strict=True):
            total += table[cell]
        return 1 / (1 + np.exp(-total))


def _cells(bins: np.ndarray) -> list[np.ndarray]:
    """The entry of each table that each row falls on."""
    coarse = bins // (BINS // PAIR_BINS)
    return [*bins.T, *(coarse[:, a] * PAIR_BINS + coarse[:, b] for a, b in PAIRS)]


def _tree(errors: np.ndarray, weights: np.ndarray, depth: int) -> np.ndarray:
    """Fits a tree to a table's sums of errors and weights, and returns its leaves' values for each entry."""
    value = np.full(errors.shape, errors.sum() / (weights.sum() + SHRINKAGE))
    best = errors.sum() ** 2 / (weights.sum() + SHRINKAGE) + 1e-9
    cut = None
    for axis in range(errors.ndim if depth else 0):
        others = tuple(k for k in range(errors.ndim) if k != axis)
        e, w = errors.sum(others).cumsum(), weights.sum(others).cumsum()
        gains = e[:-1] ** 2 / (w[:-1] + SHRINKAGE) + (e[-1] - e[:-1]) ** 2 / (w[-1] - w[:-1] + SHRINKAGE)
        if len(gains) and gains.max() > best:
            best, cut = gains.max(), (axis, int(gains.argmax()) + 1)
    if cut:
        axis, at = cut
        parts = zip(np.split(errors, [at], axis), np.split(weights, [at], axis), strict=True)
        value = np.concatenate([_tree(e, w, depth - 1) for e, w in parts], axis)
    return value


def fit_tables(bins: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Learns the intercept and all tables from the bins and 0/1 labels of some rows."""
    cells = _cells(bins)
    shapes = [(BINS,)] * len(FEATURES) + [(PAIR_BINS, PAIR_BINS)] * len(PAIRS)
    tables = [np.zeros(np.prod(shape)) for shape in shapes]
    share = (labels.sum() + 1) / (len(labels) + 2)
    intercept = float(np.log(share / (1 - share)))
    total = np.full(len(labels), intercept)
    turns = [*range(len(FEATURES))] * FEATURE_ROUNDS + [*range(len(FEATURES), len(tables))] * PAIR_ROUNDS
    for k in turns:
        expected = 1 / (1 + np.exp(-total))
        sums = [np.bincount(cells[k], values, len(tables[k])).reshape(shapes[k])
                for values in (labels - expected, expected * (1 - expected))]
        step = LEARNING_RATE * _tree(*sums, TREE_DEPTH).ravel()
        tables[k] += step
        total += step[cells[k]]
    return intercept, tables


def text_features(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``features``, one number for each of FEATURES, from the whole text; null and empty texts have zeros."""
    measured = measure(docs, text_col)
    values = [F.coalesce(F.expr(e).cast("double"), F.lit(0.0)) for e in FEATURES.values()]
    return measured.select(*docs.columns, F.array(*values).alias("features"))


def train(examples: DataFrame) -> AdditiveModel:
    """Learns a model from the rows' ``features`` and ``label`` (0 or 1); rows without a label are left out.

    All labelled rows are used, dealt into bags by a hash of all their columns.
    Without any the model gives every text 0.5.
    """
    dealt = F.xxhash64(*examples.columns).alias("dealt")
    examples = examples.where("label IS NOT NULL").select("features", F.col("label").cast("double").alias("label"), dealt)
    columns = examples.select("label", *(F.col("features")[k].alias(f"f{k}") for k in range(len(FEATURES))))
    steps = [k / BINS for k in range(1, BINS)]
    found = columns.approxQuantile([f"f{k}" for k in range(len(FEATURES))], steps, 0.1 / BINS)
    edges = [np.unique(e) for e in found]
    n_bags = -(-examples.count() // BAG_ROWS)

    def fit(bag: pa.Table) -> pa.Table:
        features = np.stack(bag["features"].to_pylist())
        bins = np.stack([np.searchsorted(e, x) for e, x in zip(edges, features.T, strict=True)], axis=1)
        intercept, tables = fit_tables(bins, np.asarray(bag["label"]))
        sizes = [1, *map(len, tables)]
        values = np.concatenate([[intercept], *tables])
        return pa.table({"part": np.repeat(np.arange(len(sizes)), sizes), "cell": np.concatenate([np.arange(s) for s in sizes]),
                         "value": values, "weight": np.full(len(values), float(len(features)))})

    bagged = examples.withColumn("bag", F.pmod("dealt", F.lit(max(n_bags, 1))))
    learnt = bagged.groupBy("bag").applyInArrow(fit, "part long, cell long, value double, weight double")
    # One row for each entry of the model's tables.
    rows = learnt.groupBy("part", "cell").agg((F.sum(F.col("value") * F.col("weight")) / F.sum("weight")).alias("value")).collect()
    tables = [np.zeros(BINS) for _ in FEATURES] + [np.zeros(PAIR_BINS ** 2) for _ in PAIRS]
    intercept = 0.0
    for row in rows:
        if row.part:
            tables[row.part - 1][row.cell] = row.value
        else:
            intercept = row.value
    return AdditiveModel(edges, intercept, tables)


def apply_model(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Adds ``score``, the probability of label 1 by the row's ``features``."""
    position = docs.columns.index("features")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = np.asarray(batch.column(position).flatten()).reshape(len(batch), len(FEATURES))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(flat))], [*batch.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("score", T.DoubleType())]))


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Scores every row of ``docs`` by a model of its labelled rows; columns: the id, ``held_out`` and ``score``.

    ``labels`` has the id column and ``label`` (0, 1 or null); ids may repeat
    and may be missing in ``docs``. ``held_out`` is a condition on the id; rows
    that it holds for are not learnt from, rows that it is null for are. Only
    the text decides a score.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.col(id_col), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).cast("string").alias("text"))
    # Texts are read once; their features serve both learning and scoring.
    features = text_features(rows).drop("text").checkpoint()
    model = train(features.where("NOT held_out").join(labels.select(id_col, "label"), id_col).checkpoint())
    return apply_model(features, model).select(id_col, "held_out", "score")
