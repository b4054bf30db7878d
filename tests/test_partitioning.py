"""Results do not depend on how the inputs are partitioned."""

from __future__ import annotations

import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from compare import rows_match
from shoplane.functions.ordering import number_rows, sort_key
from shoplane.operators import explore, joins, marts


def _read(spark, tables, name, parts=None):
    df = spark.read.parquet(os.path.join(tables, f"{name}.parquet"))
    return df.repartition(parts) if parts else df


@pytest.mark.parametrize("parts", [1, 7])
def test_marts_ignore_partitioning(spark, odd, parts):
    base = joins.enrich_sales(_read(spark, odd, "order_lines"), _read(spark, odd, "customer_feed"),
                              _read(spark, odd, "product_feed"))
    moved = joins.enrich_sales(_read(spark, odd, "order_lines", parts), _read(spark, odd, "customer_feed", parts),
                               _read(spark, odd, "product_feed", parts))
    for build in (marts.revenue_by_category, marts.customer_metrics, marts.product_metrics):
        ok, why = rows_match([tuple(r) for r in build(moved).collect()], [tuple(r) for r in build(base).collect()])
        assert ok, why


@pytest.mark.parametrize("parts", [1, 5])
def test_explore_page_ignores_partitioning(spark, odd, parts):
    def page(p):
        sales = joins.enrich_sales(_read(spark, odd, "order_lines", p), _read(spark, odd, "customer_feed"),
                                   _read(spark, odd, "product_feed"))
        return [tuple(r) for r in explore.explore(sales, "category", ["Kitchen", "Audio"], "nimbus|turntable",
                                                  "total_price").orderBy("position").collect()]
    assert page(parts) == page(None)


@pytest.mark.parametrize("parts", [1, 3, 9])
def test_sort_positions_ignore_partitioning(spark, odd, parts):
    products = _read(spark, odd, "product_feed", parts)
    got = explore.sort_rows(products, "price", True, ["product_id", "product_name", "category"])
    rows = sorted((tuple(r) for r in got.collect()), key=lambda r: r[0])
    assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
    baseline = explore.sort_rows(_read(spark, odd, "product_feed"), "price", True,
                                 ["product_id", "product_name", "category"])
    ok, why = rows_match([tuple(r) for r in got.collect()], [tuple(r) for r in baseline.collect()])
    assert ok, why


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=0, max_size=60),
       parts=st.integers(1, 6))
def test_number_rows_matches_python_sort(spark, values, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int").repartition(parts)
    got = sorted((r.position, r.v, r.id) for r in number_rows(df, [sort_key("v", True), sort_key("id")]).collect())
    expected = sorted(enumerate(values), key=lambda t: (t[1] is None, -(t[1] or 0), t[0]))
    assert [(p, v, i) for p, v, i in got] == [(k + 1, v, i) for k, (i, v) in enumerate(expected)]
