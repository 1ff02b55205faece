"""The additive quality model on held-out rows and on invented features whose label depends on a pair."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shoplens.llm import quality_model, queries


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """The chance that a row of label 1 scores higher than one of label 0; ties count half."""
    good, bad = scores[labels == 1], scores[labels == 0]
    return float(np.mean((good[:, None] > bad).astype(float) + 0.5 * (good[:, None] == bad)))


def test_held_out_documents_are_told_apart(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scored = queries.document_quality_scores(spark, folder).checkpoint()
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert scored.columns == ["doc_id", "held_out", "score", "predicted"]
    assert scored.select("doc_id").exceptAll(documents.select("doc_id")).count() == 0
    assert scored.count() == documents.count()
    rows = scored.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    scores, labels = np.array([r.score for r in rows]), np.array([r.quality for r in rows])
    assert auc(scores, labels) > 0.9
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.9


def test_pairs_and_bags(spark, monkeypatch):
    monkeypatch.setattr(quality_model, "BAG_ROWS", 1000)
    rng = np.random.default_rng(3)
    features = rng.random((4000, len(quality_model.FEATURES)))
    # Neither feature tells anything alone.
    labels = ((features[:, 0] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)
    rows = [(x.tolist(), int(y)) for x, y in zip(features, labels, strict=True)]
    examples = spark.createDataFrame([*rows[:3000], (rows[0][0], None)], "features array<double>, label int")
    model = quality_model.train(examples)
    assert np.mean((model.score(features[3000:]) > 0.5) == labels[3000:]) > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "word " * 3000, "b"), (3, "", "c"), (4, "x" * 50_000, "d")],
                                 "doc_id long, text string, features string")
    labels = spark.createDataFrame([(1, 0), (3, None), (9, 1), (None, 1)], "doc_id long, label int")
    got = quality_model.score_quality(docs, labels, F.col("doc_id") == 4).collect()
    assert sorted((r.doc_id or 0, r.held_out) for r in got) == [(0, False), (1, False), (1, False), (3, False), (4, True)]
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.score for r in quality_model.score_quality(docs, labels.where("false"), F.lit(False)).collect()} == {0.5}
    assert quality_model.score_quality(docs.where("false"), labels, F.lit(False)).count() == 0
