"""Quality queries over the batch feeds and the sales job's inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.operators import quality
from shoplane.operators.rollups import enriched_count
from shoplane.plans.sales import ENRICHED_SALES_CTE
from shoplane.schemas import EXPECTED_COLUMNS, FEED_SCHEMAS, ORDER_FEED, ORDER_PROFILE_COLUMNS
from shoplane.session import run_dir
from shoplane.sources.reports import load_report, save_report
from shoplane.sources.tables import read_table

#: Key column per batch feed, for repeated-key checks.
FEED_KEYS = {"order_lines": "order_id", "order_feed": "order_id",
             "customer_feed": "customer_id", "product_feed": "product_id"}


def _feeds(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in EXPECTED_COLUMNS}


def schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each batch feed has every column its job expects (names only)."""
    feeds = _feeds(spark, tables_dir)
    return quality.schema_check(spark, {n: (feeds[n], EXPECTED_COLUMNS[n]) for n in EXPECTED_COLUMNS})


SCHEMA_CHECK_SQL = "SELECT e.dataset, e.column_name, (c.column_name IS NOT NULL) AS present FROM (VALUES " + ", ".join(
    f"('{d}', '{c}')" for d, cols in EXPECTED_COLUMNS.items() for c in cols) + """) AS e(dataset, column_name)
LEFT JOIN information_schema.columns c
  ON c.table_name = e.dataset AND c.column_name = e.column_name"""


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null count per order column of the keyed orders, in one pass."""
    return quality.null_counts(read_table(spark, tables_dir, "order_lines"), ORDER_PROFILE_COLUMNS)


NULL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count FROM order_lines"
    for c in ORDER_PROFILE_COLUMNS)


def feed_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and null count for every column of every batch feed."""
    return quality.feed_null_profile(_feeds(spark, tables_dir))


FEED_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{d}' AS dataset, '{f.name}' AS column_name, COUNT(*) AS row_count, "
    f"COUNT(*) FILTER (WHERE \"{f.name}\" IS NULL) AS null_count FROM {d}"
    for d, schema in FEED_SCHEMAS.items() for f in schema.fields)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of order_id values (null included) found in two or more order lines."""
    return quality.duplicate_keys(read_table(spark, tables_dir, "order_lines"), "order_id")


DUPLICATE_KEYS_SQL = """
SELECT COUNT(*) AS duplicate_count
FROM (SELECT order_id FROM order_lines GROUP BY order_id HAVING COUNT(*) > 1)
"""


def feed_duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated keys, surplus rows and repeated whole rows per batch feed."""
    feeds = _feeds(spark, tables_dir)
    return quality.feed_duplicate_profile({n: (feeds[n], FEED_KEYS[n]) for n in FEED_KEYS})


FEED_DUPLICATE_PROFILE_SQL = " UNION ALL ".join(f"""
SELECT '{d}' AS dataset, '{k}' AS key_column,
  (SELECT COUNT(*) FROM (SELECT {k} FROM {d} GROUP BY {k} HAVING COUNT(*) > 1)) AS duplicate_keys,
  (SELECT COUNT(*) FROM {d}) - (SELECT COUNT(*) FROM (SELECT DISTINCT {k} FROM {d})) AS surplus_rows,
  (SELECT COUNT(*) FROM {d}) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {d})) AS repeated_rows""" for d, k in FEED_KEYS.items())


def _enriched_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enriched_count(read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "customer_feed"),
                          read_table(spark, tables_dir, "product_feed"))


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the keyed orders against rows of the enriched sales built from them."""
    return quality.reconcile_counts(quality.row_count(read_table(spark, tables_dir, "order_lines")),
                                    _enriched_count(spark, tables_dir))


RECONCILE_COUNTS_SQL = f"""
WITH {ENRICHED_SALES_CTE}
SELECT s AS source_count, t AS target_count, s - t AS difference
FROM (SELECT COUNT(*) AS s FROM order_lines), (SELECT COUNT(*) AS t FROM enriched)
"""


def flat_quality_report_frame(orders: DataFrame) -> DataFrame:
    """The flat job's report over a flat order feed; the target is the priced feed."""
    from shoplane.functions.pricing import with_total_price
    flat_columns = [f.name for f in ORDER_FEED.fields]
    return quality.quality_report(orders, quality.row_count(with_total_price(orders)), flat_columns, flat_columns, ["order_id"])


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat batch job's quality report over the flat order feed, in one record."""
    return flat_quality_report_frame(read_table(spark, tables_dir, "order_feed"))


QUALITY_REPORT_SQL = """
SELECT TRUE AS schema_validation,
  MAP(['order_id', 'product', 'category', 'price', 'quantity'],
      [n.order_id, n.product, n.category, n.price, n.quantity]) AS null_check,
  d.duplicate_count,
  {'source_count': n.total, 'target_count': n.total, 'difference': 0::BIGINT} AS reconciliation
FROM (SELECT COUNT(*) AS total,
             COUNT(*) FILTER (WHERE order_id IS NULL) AS order_id,
             COUNT(*) FILTER (WHERE product IS NULL) AS product,
             COUNT(*) FILTER (WHERE category IS NULL) AS category,
             COUNT(*) FILTER (WHERE price IS NULL) AS price,
             COUNT(*) FILTER (WHERE quantity IS NULL) AS quantity FROM order_feed) n,
     (SELECT COUNT(*) AS duplicate_count
      FROM (SELECT order_id FROM order_feed GROUP BY order_id HAVING COUNT(*) > 1)) d
"""


def sales_quality_report_frame(orders: DataFrame, customers: DataFrame, products: DataFrame,
                               enriched_rows: DataFrame) -> DataFrame:
    expected = {"order_lines": (orders, EXPECTED_COLUMNS["order_lines"]),
                "customer_feed": (customers, EXPECTED_COLUMNS["customer_feed"]),
                "product_feed": (products, EXPECTED_COLUMNS["product_feed"])}
    return quality.quality_report(orders, enriched_rows, expected, ORDER_PROFILE_COLUMNS, ["order_id"])


def sales_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales job's quality report: schemas, order nulls, repeated ids, reconciliation."""
    feeds = _feeds(spark, tables_dir)
    return sales_quality_report_frame(feeds["order_lines"], feeds["customer_feed"], feeds["product_feed"],
                                      _enriched_count(spark, tables_dir))


SALES_QUALITY_REPORT_SQL = f"""
WITH {ENRICHED_SALES_CTE}
SELECT TRUE AS schema_validation,
  MAP(['order_id', 'customer_id', 'product_id', 'quantity'],
      [n.order_id, n.customer_id, n.product_id, n.quantity]) AS null_check,
  d.duplicate_count,
  {{'source_count': n.total, 'target_count': t.total,
    'difference': n.total - t.total}} AS reconciliation
FROM (SELECT COUNT(*) AS total,
             COUNT(*) FILTER (WHERE order_id IS NULL) AS order_id,
             COUNT(*) FILTER (WHERE customer_id IS NULL) AS customer_id,
             COUNT(*) FILTER (WHERE product_id IS NULL) AS product_id,
             COUNT(*) FILTER (WHERE quantity IS NULL) AS quantity FROM order_lines) n,
     (SELECT COUNT(*) AS total FROM enriched) t,
     (SELECT COUNT(*) AS duplicate_count
      FROM (SELECT order_id FROM order_lines GROUP BY order_id HAVING COUNT(*) > 1)) d
"""


def quality_report_store(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Save the flat job's report as JSON, then read it back as the dashboards do."""
    path = report_path or f"{run_dir(spark, 'quality_report')}/report"
    save_report(quality_report(spark, tables_dir), path)
    return load_report(spark, path)


QUALITY_REPORT_STORE_SQL = QUALITY_REPORT_SQL


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four readable check results from the saved flat-job quality report."""
    return quality.quality_summary(quality_report_store(spark, tables_dir))


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and product ids used by order lines but absent from their feeds."""
    lines = read_table(spark, tables_dir, "order_lines")
    return quality.orphan_keys(lines, read_table(spark, tables_dir, "customer_feed"), "customer_id").unionByName(
        quality.orphan_keys(lines, read_table(spark, tables_dir, "product_feed"), "product_id"))


ORPHAN_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{k}' AS key_column, o.{k} AS key_value, COUNT(*) AS line_count
FROM order_lines o
WHERE o.{k} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {d} x WHERE x.{k} = o.{k})
GROUP BY o.{k}""" for k, d in [("customer_id", "customer_feed"), ("product_id", "product_feed")])


def join_fanout_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension ids listed more than once, with the order lines they multiply."""
    lines = read_table(spark, tables_dir, "order_lines")
    return quality.join_fanout_keys(lines, read_table(spark, tables_dir, "customer_feed"), "customer_id",
                                    "customer").unionByName(
        quality.join_fanout_keys(lines, read_table(spark, tables_dir, "product_feed"), "product_id", "product"))


JOIN_FANOUT_KEYS_SQL = " UNION ALL ".join(f"""
SELECT '{label}' AS dimension, d.k AS key_value, d.listings, l.matched_lines,
       l.matched_lines * (d.listings - 1) AS extra_rows
FROM (SELECT {k} AS k, COUNT(*) AS listings FROM {dim} GROUP BY {k} HAVING COUNT(*) >= 2) d
JOIN (SELECT {k} AS k, COUNT(*) AS matched_lines FROM order_lines WHERE {k} IS NOT NULL GROUP BY {k}) l
  ON d.k = l.k""" for label, k, dim in [("customer", "customer_id", "customer_feed"),
                                       ("product", "product_id", "product_feed")])


def merged_product_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product name and category pairs carried by several product ids."""
    return quality.merged_product_names(read_table(spark, tables_dir, "product_feed"))


MERGED_PRODUCT_NAMES_SQL = """
SELECT product_name, category, COUNT(DISTINCT product_id) AS product_ids, COUNT(*) AS listings
FROM product_feed GROUP BY product_name, category HAVING COUNT(DISTINCT product_id) >= 2
"""


def complete_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat order lines, priced, whose six order columns are all present."""
    return quality.complete_priced_orders(read_table(spark, tables_dir, "order_feed"))


COMPLETE_ROWS_SQL = """
SELECT * FROM (SELECT order_id, product, category, price, quantity,
                      CAST(price AS DOUBLE) * CAST(quantity AS DOUBLE) AS total_price FROM order_feed)
WHERE order_id IS NOT NULL AND product IS NOT NULL AND category IS NOT NULL AND price IS NOT NULL
  AND quantity IS NOT NULL AND total_price IS NOT NULL
"""


def cast_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order message fields whose text a strict cast to its type would reject."""
    return quality.cast_rejects(read_table(spark, tables_dir, "order_messages"))


def customer_listing_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers listed again with another city or country."""
    return quality.listing_changes(read_table(spark, tables_dir, "customer_feed"), "customer_id",
                                   ["city", "country"])


CUSTOMER_LISTING_CHANGES_SQL = """
SELECT customer_id, COUNT(*) AS listings, COUNT(DISTINCT {'city': city, 'country': country}) AS variants
FROM customer_feed GROUP BY customer_id
HAVING COUNT(DISTINCT {'city': city, 'country': country}) >= 2
"""


def email_format_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per country, customer emails that do not look like an address."""
    return quality.malformed_emails(read_table(spark, tables_dir, "customer_feed"))


EMAIL_FORMAT_ISSUES_SQL = """
SELECT country, COUNT(*) AS listings, COUNT(email) AS with_email,
       COUNT(*) FILTER (WHERE email IS NOT NULL
                        AND NOT regexp_matches(email, '^[^@\\s]+@[^@\\s]+\\.[^@\\s]+$')) AS malformed
FROM customer_feed GROUP BY country
"""


def late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders dated more than two weeks before the orders with neighbouring ids."""
    return quality.late_orders(read_table(spark, tables_dir, "order_lines"))


LATE_ORDERS_SQL = """
WITH d AS (SELECT order_id, order_date, order_id // 1000 AS block FROM order_lines
           WHERE order_id IS NOT NULL AND order_date IS NOT NULL),
t AS (SELECT block, quantile_disc(order_date, 0.5) AS typical_date FROM d GROUP BY block)
SELECT d.order_id, d.order_date, t.typical_date,
       CAST(date_diff('day', d.order_date, t.typical_date) AS INTEGER) AS days_late, COUNT(*) AS lines
FROM d JOIN t USING (block)
WHERE d.order_date < t.typical_date - INTERVAL 14 DAY
GROUP BY d.order_id, d.order_date, t.typical_date
"""


def category_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category spellings that differ only in case or spaces, per feed, with row counts."""
    parts = [quality.spelling_variants(read_table(spark, tables_dir, feed), "category")
             .select(F.lit(feed).alias("dataset"), "*") for feed in ["product_feed", "order_feed"]]
    return parts[0].unionByName(parts[1])


CATEGORY_SPELLINGS_SQL = " UNION ALL ".join(f"""
SELECT '{feed}' AS dataset, s.canonical, s.spelling, s.rows
FROM (SELECT category AS spelling, COUNT(*) AS rows,
             lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS canonical
      FROM {feed} WHERE category IS NOT NULL GROUP BY category) s
JOIN (SELECT lower(regexp_replace(category, '^\\s+|\\s+$', '', 'g')) AS canonical
      FROM {feed} WHERE category IS NOT NULL
      GROUP BY 1 HAVING COUNT(DISTINCT category) >= 2) m USING (canonical)""" for feed in ["product_feed", "order_feed"])
