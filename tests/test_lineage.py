"""Lineage queries against DuckDB and a brute-force graph walk."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from compare import assert_same_as_sql, rows_match
from shoplane.operators import lineage as ops
from shoplane.plans import lineage as plans

PAIRS = [
    (plans.lineage_edges, plans.LINEAGE_EDGES_SQL),
    (plans.lineage_nodes, plans.LINEAGE_NODES_SQL),
    (plans.lineage_summary, plans.LINEAGE_SUMMARY_SQL),
    (plans.lineage_name_variants, plans.LINEAGE_NAME_VARIANTS_SQL),
    (plans.lineage_downstream, plans.LINEAGE_DOWNSTREAM_SQL),
    (plans.lineage_upstream, plans.LINEAGE_UPSTREAM_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same_as_sql(query(spark, tables), tables, sql)


def _expected_levels(tables_dir):
    con = duckdb.connect()
    triples = con.execute("SELECT DISTINCT source, target FROM read_parquet(?) WHERE source IS NOT NULL AND "
                          "transformation IS NOT NULL AND target IS NOT NULL",
                          [os.path.join(tables_dir, "lineage_log.parquet")]).fetchall()
    deps, datasets = {}, set()
    for s, t in triples:
        datasets |= {s, t}
        deps.setdefault(t, set()).add(s)
    # On a cycle or depending on one: reachable from itself, or from a node that is.
    reach = {d: set() for d in datasets}
    for d in datasets:
        stack, seen = list(deps.get(d, ())), set()
        while stack:
            p = stack.pop()
            if p not in seen:
                seen.add(p)
                stack.extend(deps.get(p, ()))
        reach[d] = seen
    cyclic = {d for d in datasets if d in reach[d]}
    tainted = {d for d in datasets if d in cyclic or reach[d] & cyclic}
    memo = {}

    def level(d):
        if d in tainted:
            return None
        if d not in memo:
            parents = deps.get(d, set())
            memo[d] = 1 + max(level(p) for p in parents) if parents else 0
        return memo[d]

    return [(d, level(d)) for d in datasets]


@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_levels_brute_force(spark, request, which):
    tables = request.getfixturevalue(which)
    got = [tuple(r) for r in plans.lineage_levels(spark, tables).collect()]
    ok, why = rows_match(got, _expected_levels(tables))
    assert ok, why


TRIPLES = [("orders.csv", "revenue_by_category_transformation", "revenue_by_category"),
           ("orders_enriched", "sales_pipeline_transformation", "enriched_sales"),
           ("enriched_sales", "customer_metrics_transformation", "customer_metrics"),
           ("enriched_sales", "product_metrics_transformation", "product_metrics"),
           ("enriched_sales", "revenue_by_category_transformation", "revenue_by_category")]


def _log(spark, triples):
    return spark.createDataFrame(triples, "source string, transformation string, target string")


def test_five_triples_graph(spark, scratch_dir):
    log = _log(spark, TRIPLES)
    store = os.path.join(scratch_dir, "lineage")
    first = ops.record_lineage(spark, log, store)
    assert first.count() == 9
    again = ops.record_lineage(spark, log, store)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    nodes = ops.lineage_nodes(again).collect()
    assert len(nodes) == 10
    assert sum(1 for n in nodes if n.kind == "Dataset") == 6
    summary = {(r.role, r.name) for r in ops.lineage_summary(again).collect()}
    assert {n for r, n in summary if r == "source"} == {"orders.csv", "orders_enriched"}
    assert len([1 for r, _ in summary if r == "target"]) == 4
    levels = {r.dataset: r.level for r in ops.levels(again).collect()}
    assert levels["orders_enriched"] == 0 and levels["enriched_sales"] == 1
    assert levels["revenue_by_category"] == 2


def test_null_triples_set_aside(spark, scratch_dir):
    # Made-up recordings, two of them missing a name on purpose.
    log = _log(spark, [("a", "t", "b"), ("a", None, "b"), (None, "t", "c")])
    store = os.path.join(scratch_dir, "lineage")
    edges = ops.record_lineage(spark, log, store)
    assert edges.count() == 2
    ops.record_lineage(spark, log, store)
    assert ops.read_set_aside(spark, store).count() == 2


def test_concurrent_recordings_keep_every_edge(spark, scratch_dir):
    store = os.path.join(scratch_dir, "store")

    def record(n):
        log = spark.createDataFrame([(f"in{n}", f"step{n}", "shared")], ops.TRIPLE_SCHEMA)
        ops.record_lineage(spark, log, store, set_aside=False)

    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(record, range(20)))
    assert ops.read_edges(spark, store).count() == 40


def test_cycle_gives_null_level_and_self_reach(spark):
    log = _log(spark, [("a", "t1", "b"), ("b", "t2", "c"), ("c", "t3", "b"), ("c", "t4", "d"), ("x", "t5", "y")])
    edges = ops.lineage_edges(log)
    levels = {r.dataset: r.level for r in ops.levels(edges).collect()}
    assert levels == {"a": 0, "b": None, "c": None, "d": None, "x": 0, "y": 1}
    down = {(r.dataset, r.downstream): r.hops for r in ops.downstream(edges).collect()}
    assert down[("a", "d")] == 3 and down[("b", "b")] == 2 and ("a", "a") not in down
    up = {r.dataset: r.hops for r in ops.upstream(edges, "d").collect()}
    assert up == {"c": 1, "b": 2, "a": 3}
