"""Basket mining and connected components against brute force.

Baskets and links are read from DuckDB's own cleaning of the same tables;
the expected sets and components are then counted by plain Python over all
subsets of every basket and by union-find, without sharing any code with the
Spark jobs. A low basket threshold makes the comparison non-trivial on the
small tables.
"""

from __future__ import annotations

import itertools
import os
from collections import Counter, defaultdict

import pytest
from frames import duckdb_for

from shoplens.operators import graph
from shoplens.plans import jobs
from shoplens.reference_sql import reference_sql

FOLDERS = ("odd", "sf0.001")


def clean_baskets(data_dir: str) -> list[frozenset]:
    con = duckdb_for(data_dir)
    con.execute(f"CREATE TEMP TABLE clean AS {reference_sql('build_clean_events')}")
    rows = con.execute(
        "SELECT user_session, list(DISTINCT product_id) FROM clean WHERE event_type = 'purchase' "
        "AND product_id IS NOT NULL GROUP BY 1"
    ).fetchall()
    return [frozenset(items) for _, items in rows]


def brute_itemsets(basket_list: list[frozenset], min_baskets: int) -> dict[tuple, int]:
    counts: Counter = Counter()
    for b in basket_list:
        items = sorted(b)
        for size in range(1, len(items) + 1):
            for subset in itertools.combinations(items, size):
                counts[subset] += 1
    return {k: v for k, v in counts.items() if v >= min_baskets}


def union_find(nodes, links) -> dict:
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("min_baskets", [2, 10])
def test_frequent_itemsets_match_subset_counts(spark, data_root, folder, min_baskets):
    data_dir = os.path.join(data_root, folder)
    got = {tuple(r.itemset): (r.itemset_size, r.support_count)
           for r in jobs.frequent_itemsets(spark, data_dir, min_baskets).collect()}
    expected = brute_itemsets(clean_baskets(data_dir), min_baskets)
    assert got == {k: (len(k), v) for k, v in expected.items()}
    for itemset, (_, n) in got.items():
        for size in range(1, len(itemset)):
            for sub in itertools.combinations(itemset, size):
                assert got[sub][1] >= n


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_pairs_low_threshold(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    basket_list = clean_baskets(data_dir)
    total = len(basket_list)
    counts = brute_itemsets(basket_list, 2)
    expected = {}
    for k, v in counts.items():
        if len(k) == 2:
            na, nb = counts[(k[0],)], counts[(k[1],)]
            expected[k] = (v, v / total, v / na, v / nb, (v / total) / ((na / total) * (nb / total)))
    got = {(r.product_a, r.product_b): (r.pair_baskets, r.support, r.confidence_a_b, r.confidence_b_a, r.lift)
           for r in jobs.frequent_product_pairs(spark, data_dir, 2).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k][0] == v[0]
        assert got[k][1:] == pytest.approx(v[1:], rel=1e-12)


@pytest.mark.parametrize("folder", FOLDERS)
def test_co_purchase_components_match_union_find(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    basket_list = clean_baskets(data_dir)
    nodes = {p for b in basket_list for p in b}
    links = [(min(b), p) for b in basket_list for p in b]
    expected = union_find(nodes, links)
    got = {r.product_id: (r.component_id, r.component_size)
           for r in jobs.co_purchase_components(spark, data_dir).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_linked_accounts_match_union_find(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    con = duckdb_for(data_dir)
    pairs = con.execute(
        "SELECT DISTINCT user_session, user_id FROM shop_events WHERE user_session IS NOT NULL"
    ).fetchall()
    by_session = defaultdict(set)
    for s, u in pairs:
        by_session[s].add(u)
    nodes = {u for _, u in pairs}
    links = [(min(us), u) for us in by_session.values() for u in us]
    expected = {u: v for u, v in union_find(nodes, links).items() if v[1] >= 2}
    got = {r.user_id: (r.group_id, r.group_size) for r in jobs.linked_accounts(spark, data_dir).collect()}
    assert got == expected


def test_components_of_a_long_chain_and_isolated_nodes(spark):
    # A made-up graph: a 300-node path given in scrambled order, a triangle,
    # a self loop, a repeated edge and two nodes without edges.
    path = [(i, i + 1) for i in range(1000, 1299)]
    edges = path[::2] + path[1::2] + [(5, 6), (6, 7), (7, 5), (9, 9), (5, 6)]
    nodes = list(range(1000, 1300)) + [5, 6, 7, 9, 42, 43]
    node_df = spark.createDataFrame([(n,) for n in nodes], "id bigint")
    edge_df = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.id: (r.component_id, r.component_size) for r in graph.connected_components(node_df, edge_df).collect()}
    expected = union_find(set(nodes), [e for e in edges if e[0] != e[1]])
    assert got == expected


def test_pairs_of_baskets_that_share_many_products(spark):
    from shoplens.operators.baskets import frequent_pairs

    rows = [(f"s{b}", p) for b in range(12) for p in range(18)]
    got = frequent_pairs(spark.createDataFrame(rows, "user_session string, product_id long")).collect()
    assert len(got) == 153
    assert {(r.pair_baskets, r.support, r.lift) for r in got} == {(12, 1.0, 1.0)}


def test_edges_that_are_stars_take_no_round(spark, monkeypatch):
    monkeypatch.setattr(graph, "_large_star", lambda e: pytest.fail("a round over finished stars"))
    edge_df = spark.createDataFrame([(3, 1), (1, 5), (5, 1), (4, 4), (2, 9)], "src long, dst long")
    node_df = spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 5, 9)], "id long")
    got = {r.id: (r.component_id, r.component_size) for r in graph.connected_components(node_df, edge_df).collect()}
    assert got == {1: (1, 3), 3: (1, 3), 5: (1, 3), 4: (4, 1), 2: (2, 2), 9: (2, 2)}
