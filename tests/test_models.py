"""Learned models: well-formed outputs and better-than-chance held-out scores."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pytest

from shoplens.operators import quality
from shoplens.plans import jobs


@pytest.fixture(scope="module")
def data_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def test_recommendations_are_ranked_per_user(spark, data_dir):
    rows = jobs.product_recommendations(spark, data_dir, top_n=5).collect()
    per_user: dict[int, list] = {}
    for r in rows:
        per_user.setdefault(r.user_id, []).append(r)
    assert per_user
    for recs in per_user.values():
        recs.sort(key=lambda r: r.rank)
        assert [r.rank for r in recs] == list(range(1, len(recs) + 1))
        assert len({r.product_id for r in recs}) == len(recs) <= 5
        scores = [r.score for r in recs]
        assert scores == sorted(scores, reverse=True)
