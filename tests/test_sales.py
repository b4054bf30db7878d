"""Sales queries against DuckDB over the same tables, and hand-sized edge cases."""

from __future__ import annotations

import datetime

import pytest

from compare import assert_ranked_same_as_sql, assert_same_as_sql, duckdb_rows, rows_match
from shoplane.operators import joins, marts, rollups
from shoplane.plans import sales

PAIRS = [
    (sales.enriched_sales, sales.ENRICHED_SALES_SQL),
    (sales.join_customers, sales.JOIN_CUSTOMERS_SQL),
    (sales.join_products, sales.JOIN_PRODUCTS_SQL),
    (sales.total_price, sales.TOTAL_PRICE_SQL),
    (sales.revenue_by_category, sales.REVENUE_BY_CATEGORY_SQL),
    (sales.revenue_by_category_flat, sales.REVENUE_BY_CATEGORY_FLAT_SQL),
    (sales.customer_metrics, sales.CUSTOMER_METRICS_SQL),
    (sales.product_metrics, sales.PRODUCT_METRICS_SQL),
    (sales.product_metrics_flat, sales.PRODUCT_METRICS_FLAT_SQL),
    (sales.top_customers_by_spend, sales.TOP_CUSTOMERS_BY_SPEND_SQL),
]

RANKED = [
    (sales.top_customers_by_spend, sales.TOP_CUSTOMERS_BY_SPEND_SQL, "total_spend"),
    (sales.top_products_by_revenue, sales.TOP_PRODUCTS_BY_REVENUE_SQL, "total_revenue"),
]


@pytest.mark.parametrize("query,sql,value", RANKED, ids=[q.__name__ for q, _, _ in RANKED])
@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_top_lists(spark, request, which, query, sql, value):
    tables = request.getfixturevalue(which)
    assert_ranked_same_as_sql(query(spark, tables), tables, sql, value)
    ranked = sorted((tuple(r) for r in query(spark, tables).collect()), key=lambda r: r[0])
    cols, expected = duckdb_rows(tables, sql)
    ok, why = rows_match(ranked, sorted(expected, key=lambda r: r[0]), ordered=True)
    assert ok, why


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_sql_sf001(spark, sf001, query, sql):
    assert_same_as_sql(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
def test_matches_sql_odd(spark, odd, query, sql):
    assert_same_as_sql(query(spark, odd), odd, sql)


def _fixture_frames(spark):
    d = datetime.date
    orders = spark.createDataFrame(
        [(1, 1, 10, 2, d(2025, 1, 1)), (2, 1, 11, 1, d(2025, 1, 2)), (2, 1, 11, 1, d(2025, 1, 2)),
         (2, 1, 11, 1, d(2025, 1, 2)), (3, 2, 10, 1, d(2025, 1, 3)), (4, 9, 10, 3, d(2025, 1, 4)),
         (5, 1, 99, 4, d(2025, 1, 5)), (6, 1, 12, 1, d(2025, 1, 6)), (None, 1, 10, 1, d(2025, 1, 7)),
         (None, None, 10, None, d(2025, 1, 8))],
        "order_id bigint, customer_id bigint, product_id bigint, quantity int, order_date date")
    customers = spark.createDataFrame(
        [(1, "Ann", "Oslo", d(2024, 1, 5)), (2, "Bo", "Lima", d(2024, 2, 10)),
         (2, "Bo", "Cusco", d(2024, 3, 1)), (3, "Cy", "Pune", d(2024, 4, 1))],
        "customer_id bigint, customer_name string, city string, signup_date date")
    products = spark.createDataFrame(
        [(10, "Lamp", "Home", 20.0), (11, "Lamp", "Home", 5.5), (12, "Atlas", "Books", None)],
        "product_id bigint, product_name string, category string, price double")
    return orders, customers, products


def test_hand_sized_marts(spark):
    orders, customers, products = _fixture_frames(spark)
    sales_df = joins.enrich_sales(orders, customers, products)
    assert sales_df.count() == 11
    rev = {r.category: r.total_revenue for r in marts.revenue_by_category(sales_df).collect()}
    assert rev == {"Home": 176.5, "Books": None, None: None}
    cm = sorted((tuple(r) for r in marts.customer_metrics(sales_df).collect()),
                key=lambda r: (r[0] is None, r[0] or 0))
    assert cm == [(1, "Ann", 6, 76.5, 15.3), (2, "Bo", 2, 40.0, 20.0), (9, None, 1, 60.0, 60.0),
                  (None, None, 0, None, None)]
    pm = {(r.product_name, r.category): (r.units_sold, r.total_revenue)
          for r in marts.product_metrics(sales_df).collect()}
    assert pm == {("Lamp", "Home"): (11, 176.5), ("Atlas", "Books"): (1, None), (None, None): (4, None)}


def test_enrichment_column_order(spark, sf001):
    cols = sales.enriched_sales(spark, sf001).columns
    assert cols == ["product_id", "customer_id", "order_id", "quantity", "order_date", "customer_name",
                    "email", "city", "country", "signup_date", "product_name", "category", "price",
                    "total_price"]


def test_shared_column_names_fail_early(spark):
    a = spark.createDataFrame([(1, "x")], "k bigint, name string")
    b = spark.createDataFrame([(1, "y")], "k bigint, name string")
    with pytest.raises(ValueError, match="name"):
        joins.join_dimension(a, b, "k")


def test_approx_distinct_customers_within_bounds(spark, sf01):
    from compare import duckdb_rows
    got = {r.category: r.approx_customers for r in sales.approx_distinct_customers(spark, sf01).collect()}
    _, exact = duckdb_rows(sf01, f"WITH {sales.ENRICHED_SALES_CTE} SELECT category, "
                                 "COUNT(DISTINCT customer_id) FROM enriched GROUP BY category")
    exact = dict(exact)
    assert set(got) == set(exact)
    for cat, n in exact.items():
        if n < 100:
            assert got[cat] == n, (cat, got[cat], n)
        else:
            assert abs(got[cat] - n) <= 0.05 * n, (cat, got[cat], n)


def test_approx_distinct_small_groups_exact(spark):
    rows = [(f"c{k}", i) for k in range(1, 200, 7) for i in range(k)] + [("c1", None)]
    df = spark.createDataFrame(rows, "category string, customer_id bigint")
    got = {r.category: r.approx_customers for r in marts.approx_distinct_customers(df).collect()}
    for k in range(1, 200, 7):
        assert got[f"c{k}"] == k


def test_totals_with_infinite_prices_and_many_repeated_customers(spark, monkeypatch):
    inf = float("inf")
    orders = spark.createDataFrame([(1, 1, 2), (1, 2, -1), (2, 3, 2), (3, 1, 0), (4, 1, 5), (4, None, -2), (None, 1, 1)],
                                   "product_id long, customer_id long, quantity int")
    customers = spark.createDataFrame([(1,), (1,), (2,), (3,)], "customer_id long")
    products = spark.createDataFrame([(1, "a", inf), (2, "b", inf), (3, "c", inf), (4, "d", 2.0), (4, "d", 1.0)],
                                     "product_id long, product_name string, price double")
    for limit in (rollups.COPIED_LISTINGS, 0):
        monkeypatch.setattr(rollups, "COPIED_LISTINGS", limit)
        got = {r.product_name: (r.order_lines, r.units_sold, str(r.total_revenue))
               for r in rollups.sales_totals(orders, customers, products, ["product_name"]).collect()}
        assert got == {"a": (3, 3, "nan"), "b": (1, 2, "inf"), "c": (2, 0, "nan"), "d": (6, 16, "24.0"), None: (2, 2, "None")}
