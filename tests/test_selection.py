"""Exact medians against sorting, over groups of very different sizes and ranges."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from frames import diff, duck_rows, duckdb_for, rows_of, spark_rows

from shoplens.operators.selection import exact_medians
from shoplens.plans import jobs
from shoplens.reference_sql import reference_sql


def test_medians_of_groups(spark):
    rng = random.Random(8)
    rows = [(None, "one", Decimal("5.00")), ("wide", None, Decimal("-9000000000000.01")), ("wide", None, Decimal("9000000000000.00")),
            ("none", "x", None)]
    # Half of all rows lie in one group, many of them at one price.
    rows += [("hot", "x", Decimal(rng.choice([199, 199, rng.randint(1, 10**6)])) / 100) for _ in range(3000)]
    rows += [(f"g{k % 40}", "x", Decimal(rng.randint(-500, 10**9)) / 100 if k % 7 else None) for k in range(3000)]
    groups = defaultdict(list)
    for a, b, price in rows:
        if price is not None:
            groups[a, b].append(price)
    expected = {key: sorted(prices)[(len(prices) + 1) // 2 - 1] for key, prices in groups.items()}
    df = spark.createDataFrame(rows, "a string, b string, price decimal(18,2)")
    assert {(r.a, r.b): r.median for r in exact_medians(df, ["a", "b"], "price", "median").collect()} == expected
    everything = sorted(price for prices in groups.values() for price in prices)
    assert [tuple(r) for r in exact_medians(df, [], "price", "median").collect()] == [(everything[(len(everything) + 1) // 2 - 1],)]
    assert exact_medians(df.where("a = 'none'"), ["a"], "price", "median").count() == 0


@pytest.mark.parametrize("report", ["price_summary", "monthly_sales"])
def test_reports_with_exact_medians(spark, data_root, report):
    data_dir = os.path.join(data_root, "odd")
    columns, rows = spark_rows(getattr(jobs, report)(spark, data_dir, exact=True))
    expected_columns, expected = duck_rows(duckdb_for(data_dir), reference_sql(report))
    assert columns == expected_columns
    assert diff(rows_of(rows), rows_of(expected)) == ""
