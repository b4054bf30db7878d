"""Exploration queries: the dashboard's ad-hoc filter, search, sort and export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.functions.ordering import sort_key
from shoplane.operators import explore as ops
from shoplane.plans.sales import ENRICHED_SALES_CTE, enriched_sales_frame
from shoplane.session import run_dir
from shoplane.sources.tables import read_table

#: The dashboard's example query over enriched sales.
EXAMPLE_FILTER = ("category", ["Kitchen", "Audio"])
EXAMPLE_SEARCH = "nimbus|turntable"
EXAMPLE_SORT = "total_price"

ENRICHED_COLUMNS = ["product_id", "customer_id", "order_id", "quantity", "order_date", "customer_name",
                    "email", "city", "country", "signup_date", "product_name", "category", "price",
                    "total_price"]


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City and customer id of every customer listing."""
    return ops.select_columns(read_table(spark, tables_dir, "customer_feed"), ["city", "customer_id"])


SELECT_COLUMNS_SQL = "SELECT city, customer_id FROM customer_feed"


def filter_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products whose category text is exactly Kitchen or Audio."""
    return ops.filter_values(read_table(spark, tables_dir, "product_feed"), *EXAMPLE_FILTER)


FILTER_VALUES_SQL = "SELECT * FROM product_feed WHERE category IN ('Kitchen', 'Audio')"


def _search_predicate(columns: list[str], pattern: str) -> str:
    return " OR ".join(f"COALESCE(regexp_matches(CAST(\"{c}\" AS VARCHAR), '{pattern}', 'i'), FALSE)"
                       for c in columns)


def search_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer listings where some cell matches 'ång|^zo', ignoring case."""
    return ops.search_rows(read_table(spark, tables_dir, "customer_feed"), "ång|^zo")


SEARCH_ROWS_SQL = "SELECT * FROM customer_feed WHERE " + _search_predicate(
    ["customer_id", "customer_name", "email", "city", "country", "signup_date"], "ång|^zo")


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 500 distinct cities of enriched sales, as offered to a filter."""
    buyers = read_table(spark, tables_dir, "order_lines").select("customer_id").distinct()
    return ops.distinct_values(read_table(spark, tables_dir, "customer_feed").join(buyers, "customer_id", "left_semi"),
                               "city")


DISTINCT_VALUES_SQL = f"""
WITH {ENRICHED_SALES_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY value) AS INTEGER) AS position, value
FROM (SELECT DISTINCT CAST(city AS VARCHAR) AS value FROM enriched WHERE city IS NOT NULL)
ORDER BY value LIMIT 500
"""

_EXAMPLE_WHERE = ("category IN ('Kitchen', 'Audio') AND ("
                  + _search_predicate(ENRICHED_COLUMNS, EXAMPLE_SEARCH) + ")")
_EXAMPLE_ORDER = "total_price DESC NULLS LAST, " + ", ".join(
    f"{c} ASC NULLS LAST" for c in ENRICHED_COLUMNS if c != "total_price")


def _example_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, list]:
    return ops.query_rows(enriched_sales_frame(spark, tables_dir), EXAMPLE_FILTER[0], EXAMPLE_FILTER[1],
                          EXAMPLE_SEARCH, EXAMPLE_SORT, True)


def result_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many enriched sales rows the example query matches, before paging."""
    rows, _ = _example_rows(spark, tables_dir)
    return ops.result_count(rows)


RESULT_COUNT_SQL = f"WITH {ENRICHED_SALES_CTE} SELECT COUNT(*) AS row_count FROM enriched WHERE {_EXAMPLE_WHERE}"


def sort_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every product listing numbered by price, highest first, nulls last."""
    return ops.sort_rows(read_table(spark, tables_dir, "product_feed"), "price", True,
                         ["product_id", "product_name", "category"])


SORT_ROWS_SQL = """
SELECT ROW_NUMBER() OVER (ORDER BY price DESC NULLS LAST, product_id ASC NULLS LAST,
                          product_name ASC NULLS LAST, category ASC NULLS LAST) AS position, *
FROM product_feed
"""


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 20 order lines by quantity, largest first."""
    order = [sort_key("quantity", True)] + [sort_key(c) for c in
                                            ["order_id", "customer_id", "product_id", "order_date"]]
    return ops.preview_rows(read_table(spark, tables_dir, "order_lines"), order)


PREVIEW_ROWS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY quantity DESC NULLS LAST, order_id ASC NULLS LAST,
       customer_id ASC NULLS LAST, product_id ASC NULLS LAST, order_date ASC NULLS LAST) AS INTEGER)
       AS position, *
FROM order_lines
ORDER BY position LIMIT 20
"""


def explore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The example ad-hoc query: first page of six columns, highest totals first."""
    return ops.explore(enriched_sales_frame(spark, tables_dir), EXAMPLE_FILTER[0], EXAMPLE_FILTER[1],
                       EXAMPLE_SEARCH, EXAMPLE_SORT, True, None)


EXPLORE_SQL = f"""
WITH {ENRICHED_SALES_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {_EXAMPLE_ORDER}) AS INTEGER) AS position,
       product_id, customer_id, order_id, quantity, order_date, customer_name
FROM enriched WHERE {_EXAMPLE_WHERE}
ORDER BY position LIMIT 20
"""


def export_result_csv(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Export every row of the example query as CSV and read the file back."""
    path = path or f"{run_dir(spark, 'export')}/result_csv"
    return ops.export_result(enriched_sales_frame(spark, tables_dir), path, EXAMPLE_FILTER[0],
                             EXAMPLE_FILTER[1], EXAMPLE_SEARCH, EXAMPLE_SORT, True, None)


EXPORT_RESULT_CSV_SQL = f"""
WITH {ENRICHED_SALES_CTE}
SELECT product_id, customer_id, order_id, quantity, order_date, customer_name
FROM enriched WHERE {_EXAMPLE_WHERE}
"""
