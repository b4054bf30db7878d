"""Exploration queries against DuckDB, plus the worked edge cases."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_as_sql, conf
from shoplane.functions.ordering import sort_key
from shoplane.operators import explore as ops
from shoplane.plans import explore as plans

PAIRS = [
    (plans.select_columns, plans.SELECT_COLUMNS_SQL),
    (plans.filter_values, plans.FILTER_VALUES_SQL),
    (plans.search_rows, plans.SEARCH_ROWS_SQL),
    (plans.distinct_values, plans.DISTINCT_VALUES_SQL),
    (plans.result_count, plans.RESULT_COUNT_SQL),
    (plans.sort_rows, plans.SORT_ROWS_SQL),
    (plans.preview_rows, plans.PREVIEW_ROWS_SQL),
    (plans.explore, plans.EXPLORE_SQL),
    (plans.export_result_csv, plans.EXPORT_RESULT_CSV_SQL),
]


@pytest.mark.parametrize("query,sql", PAIRS, ids=[q.__name__ for q, _ in PAIRS])
@pytest.mark.parametrize("which", ["sf001", "sf01", "odd"])
def test_matches_sql(spark, request, which, query, sql):
    tables = request.getfixturevalue(which)
    assert_same_as_sql(query(spark, tables), tables, sql)


def test_select_defaults(spark):
    df = spark.createDataFrame([(1, 2, 3, 4, 5, 6, 7)], "a int, b int, c int, d int, e int, f int, g int")
    assert ops.select_columns(df).columns == ["a", "b", "c", "d", "e", "f"]
    assert ops.select_columns(df, []).columns == df.columns
    assert ops.select_columns(df, ["g", "a"]).columns == ["g", "a"]


def test_distinct_values_text_order(spark):
    df = spark.createDataFrame([(2,), (10,), (None,), (2,)], "v int")
    assert [tuple(r) for r in ops.distinct_values(df, "v").collect()] == [(1, "10"), (2, "2")]


def test_sort_nulls_last_both_ways(spark):
    df = spark.createDataFrame([(2,), (None,), (1,)], "v int")
    asc = [r.v for r in ops.sort_rows(df, "v", descending=False).orderBy("position").collect()]
    desc = [r.v for r in ops.sort_rows(df, "v", descending=True).orderBy("position").collect()]
    assert asc == [1, 2, None] and desc == [2, 1, None]


def test_sort_positions_across_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).selectExpr("id", "(id * 7919) % 5000 AS v")
    out = ops.sort_rows(df, "v", descending=True, tie_breakers=["id"]).collect()
    by_pos = sorted(out, key=lambda r: r.position)
    assert [r.position for r in by_pos] == list(range(1, 5001))
    assert [r.v for r in by_pos] == sorted((r.v for r in out), reverse=True)


def test_search_is_regex_per_cell(spark):
    df = spark.createDataFrame([("abc", "x"), ("ab", "c"), (None, "zz")], "a string, b string")
    assert [r.a for r in ops.search_rows(df, "A.C").collect()] == ["abc"]
    assert ops.search_rows(df, "bc").count() == 1
    assert ops.search_rows(df, "").count() == 3
    assert ops.search_rows(df, "a.c", literal=True).count() == 0


def test_search_unicode_case(spark):
    df = spark.createDataFrame([("Ångström",), ("zorro",), ("azo",)], "name string")
    assert sorted(r.name for r in ops.search_rows(df, "ång|^zo").collect()) == ["zorro", "Ångström"]


def test_filter_values_typed_and_text(spark):
    import datetime
    df = spark.createDataFrame([(5, datetime.date(2025, 1, 2), " Kitchen"), (15, None, "Kitchen")],
                               "n bigint, d date, c string")
    assert ops.filter_values(df, "n", ["5", "+15"]).count() == 1
    assert ops.filter_values(df, "d", ["2025-01-02"]).count() == 1
    assert ops.filter_values(df, "c", ["Kitchen"]).count() == 1
    assert ops.filter_values(df, "c", []).count() == 2


def test_explore_search_sees_dropped_columns(spark):
    df = spark.createDataFrame([(i, f"name{i}", "needle" if i == 3 else "hay") for i in range(10)],
                               "id int, name string, note string")
    page = ops.explore(df, search="needle", sort_column="id", columns=["id", "name"], n=5)
    assert [tuple(r) for r in page.collect()] == [(1, 3, "name3")]


def test_page_size_range(spark):
    df = spark.range(3)
    with pytest.raises(ValueError):
        ops.preview_rows(df, [sort_key("id")], 4)
    assert ops.preview_rows(df, [sort_key("id")], 100).count() == 3


def test_export_replaces_earlier(spark, scratch_dir):
    df = spark.createDataFrame([(i, "x" if i % 2 else None) for i in range(30)], "id int, t string")
    path = os.path.join(scratch_dir, "export")
    ops.export_result(df, path, sort_column="id")
    again = ops.export_result(df, path, filter_column="id", filter_values_=["1", "2"], sort_column="id")
    assert sorted(tuple(r) for r in again.collect()) == [(1, "x"), (2, None)]


def test_chart_series(spark, sf001):
    from shoplane.plans import sales
    series = ops.chart_series(sales.revenue_by_category(spark, sf001), "category", "total_revenue")
    assert series.columns == ["label", "value"]
    assert series.count() == sales.revenue_by_category(spark, sf001).count()


def test_export_reads_back_in_order(spark, scratch_dir):
    df = spark.range(5000).select("id", F.when(F.col("id") % 7 == 0, F.lit("two\nlines")).otherwise(F.lit("x")).alias("t"))
    # Parts of very different size, which a plain scan would reorder.
    with conf(spark, **{"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        back = ops.export_result(df.where("id < 4000 OR id % 50 = 0"), os.path.join(scratch_dir, "export"),
                                 sort_column="id", descending=False)
    ids = [r.id for r in back.collect()]
    assert len(os.listdir(os.path.join(scratch_dir, "export"))) > 4
    assert ids == [i for i in range(5000) if i < 4000 or i % 50 == 0]
