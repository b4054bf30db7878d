"""Daily revenue, re-listed customers, malformed emails and offset gaps against DuckDB."""

from __future__ import annotations

import pytest

from compare import assert_same_as_sql
from shoplane.operators import quality as ops
from shoplane.plans import quality, sales, stream
from shoplane.streaming import checks

PAIRS = [
    (sales.revenue_by_canonical_category, sales.REVENUE_BY_CANONICAL_CATEGORY_SQL),
    (sales.revenue_by_day, sales.REVENUE_BY_DAY_SQL),
    (quality.customer_listing_changes, quality.CUSTOMER_LISTING_CHANGES_SQL),
    (quality.email_format_issues, quality.EMAIL_FORMAT_ISSUES_SQL),
    (stream.stream_offset_gaps, stream.STREAM_OFFSET_GAPS_SQL),
    (quality.late_orders, quality.LATE_ORDERS_SQL),
    (quality.category_spellings, quality.CATEGORY_SPELLINGS_SQL),
    (sales.repeat_customers, sales.REPEAT_CUSTOMERS_SQL),
    (sales.sales_cube, sales.SALES_CUBE_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same_as_sql(query(spark, tables), tables, sql)


def test_listing_changes_counts_null_as_value(spark):
    df = spark.createDataFrame([(1, "Oslo", "NO"), (1, "Oslo", "NO"), (2, "Lima", "PE"), (2, None, "PE"),
                                (3, "Pune", "IN")], "customer_id bigint, city string, country string")
    got = {r.customer_id: (r.listings, r.variants) for r in ops.listing_changes(df, "customer_id",
                                                                                 ["city", "country"]).collect()}
    assert got == {2: (2, 2)}


def test_malformed_emails(spark):
    # Made-up addresses on reserved example domains.
    df = spark.createDataFrame([("a@example.org", "NO"), ("a example.org", "NO"), ("a@@example.org", "NO"),
                                (None, "NO"), ("b@example", "PE")], "email string, country string")
    got = {r.country: (r.listings, r.with_email, r.malformed) for r in ops.malformed_emails(df).collect()}
    assert got == {"NO": (4, 3, 2), "PE": (1, 1, 1)}


def test_offset_gaps(spark):
    df = spark.createDataFrame([("t", 0, 0), ("t", 0, 1), ("t", 0, 4), ("t", 0, 4), ("t", 1, 7)],
                               "topic string, partition int, offset bigint")
    got = {r.partition: r.missing for r in checks.offset_gaps(df).collect()}
    assert got == {0: 2, 1: 0}


def test_late_orders_small(spark):
    import datetime
    d = datetime.date
    rows = [(i, d(2025, 6, 1)) for i in range(1, 10)] + [(10, d(2025, 5, 1)), (10, d(2025, 5, 1)),
                                                       (11, d(2025, 5, 25)), (None, d(2020, 1, 1))]
    df = spark.createDataFrame(rows, "order_id bigint, order_date date")
    got = [tuple(r) for r in ops.late_orders(df, id_range=100).collect()]
    assert got == [(10, d(2025, 5, 1), d(2025, 6, 1), 31, 2)]


def test_spelling_variants(spark):
    df = spark.createDataFrame([(" Kitchen",), ("KITCHEN",), ("Kitchen",), ("Kitchen",), ("Audio",), (None,)], "c string")
    got = sorted(tuple(r) for r in ops.spelling_variants(df, "c").collect())
    assert got == [("kitchen", " Kitchen", 1), ("kitchen", "KITCHEN", 1), ("kitchen", "Kitchen", 2)]
