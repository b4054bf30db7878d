"""Sales queries: enrichment joins, pricing and marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.functions.pricing import with_total_price
from shoplane.operators import baskets, cube, joins, marts, rollups
from shoplane.sources.tables import read_table

#: The enriched sales fact, as a SQL common table expression.
ENRICHED_SALES_CTE = """
enriched AS (
  SELECT o.product_id, o.customer_id, o.order_id, o.quantity, o.order_date,
         c.customer_name, c.email, c.city, c.country, c.signup_date,
         p.product_name, p.category, p.price,
         CAST(p.price AS DOUBLE) * CAST(o.quantity AS DOUBLE) AS total_price
  FROM order_lines o
  LEFT JOIN customer_feed c ON o.customer_id = c.customer_id
  LEFT JOIN product_feed p ON o.product_id = p.product_id)
"""


def enriched_sales_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched sales fact built from the three feeds under ``tables_dir``."""
    return joins.enrich_sales(read_table(spark, tables_dir, "order_lines"),
                              read_table(spark, tables_dir, "customer_feed"),
                              read_table(spark, tables_dir, "product_feed"))


def _priced_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rollups.priced_lines(read_table(spark, tables_dir, "order_lines"),
                                read_table(spark, tables_dir, "product_feed"))


def _totals(spark: SparkSession, tables_dir: str, by: list[str]) -> DataFrame:
    return rollups.sales_totals(read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "customer_feed"),
                                read_table(spark, tables_dir, "product_feed"), by)


def enriched_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines left-joined to customers and products, priced per line."""
    return enriched_sales_frame(spark, tables_dir)


ENRICHED_SALES_SQL = f"WITH {ENRICHED_SALES_CTE} SELECT * FROM enriched"


def join_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its customer's attributes (null when unknown)."""
    return joins.join_customers(read_table(spark, tables_dir, "order_lines"),
                                read_table(spark, tables_dir, "customer_feed"))


JOIN_CUSTOMERS_SQL = """
SELECT o.customer_id, o.order_id, o.product_id, o.quantity, o.order_date,
       c.customer_name, c.email, c.city, c.country, c.signup_date
FROM order_lines o LEFT JOIN customer_feed c ON o.customer_id = c.customer_id
"""


def join_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its product's name, category and price (null when unknown)."""
    return joins.join_products(read_table(spark, tables_dir, "order_lines"),
                               read_table(spark, tables_dir, "product_feed"))


JOIN_PRODUCTS_SQL = """
SELECT o.product_id, o.order_id, o.customer_id, o.quantity, o.order_date,
       p.product_name, p.category, p.price
FROM order_lines o LEFT JOIN product_feed p ON o.product_id = p.product_id
"""


def total_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat order feed with total_price = price * quantity on every line."""
    return with_total_price(read_table(spark, tables_dir, "order_feed"))


TOTAL_PRICE_SQL = """
SELECT order_id, product, category, price, quantity,
       CAST(price AS DOUBLE) * CAST(quantity AS DOUBLE) AS total_price
FROM order_feed
"""


def revenue_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category over the enriched sales fact."""
    return _totals(spark, tables_dir, ["category"]).select("category", "total_revenue")


REVENUE_BY_CATEGORY_SQL = f"""
WITH {ENRICHED_SALES_CTE}
SELECT category, SUM(total_price) AS total_revenue FROM enriched GROUP BY category
"""


def revenue_by_canonical_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category with spellings that differ in case or outer white space merged."""
    return marts.merge_spellings(revenue_by_category(spark, tables_dir), read_table(spark, tables_dir, "product_feed"))


REVENUE_BY_CANONICAL_CATEGORY_SQL = rf"""
WITH {ENRICHED_SALES_CTE},
named AS (SELECT regexp_replace(category, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g') AS spelling, COUNT(*) AS listings
          FROM product_feed GROUP BY 1),
canonical AS (SELECT lower(spelling) AS same, spelling FROM named
              QUALIFY ROW_NUMBER() OVER (PARTITION BY lower(spelling) ORDER BY listings DESC, spelling) = 1)
SELECT spelling AS category, SUM(total_price) AS total_revenue
FROM enriched LEFT JOIN canonical
  ON same = lower(regexp_replace(category, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g'))
GROUP BY spelling
"""


def revenue_by_category_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category straight from the flat order feed."""
    return marts.revenue_by_category_flat(read_table(spark, tables_dir, "order_feed"))


REVENUE_BY_CATEGORY_FLAT_SQL = """
SELECT category, SUM(CAST(price AS DOUBLE) * CAST(quantity AS DOUBLE)) AS total_revenue
FROM order_feed GROUP BY category
"""


def customer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, spend and mean line value per customer over enriched sales."""
    return rollups.customer_totals(_priced_lines(spark, tables_dir), read_table(spark, tables_dir, "customer_feed"))


CUSTOMER_METRICS_SQL = f"""
WITH {ENRICHED_SALES_CTE}
SELECT customer_id, customer_name, COUNT(order_id) AS total_orders,
       SUM(total_price) AS total_spend, AVG(total_price) AS avg_order_value
FROM enriched GROUP BY customer_id, customer_name
"""


def product_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per product name and category over enriched sales."""
    return _totals(spark, tables_dir, ["product_name", "category"]).drop("order_lines")


PRODUCT_METRICS_SQL = f"""
WITH {ENRICHED_SALES_CTE}
SELECT product_name, category, CAST(SUM(quantity) AS BIGINT) AS units_sold,
       SUM(total_price) AS total_revenue
FROM enriched GROUP BY product_name, category
"""


def product_metrics_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per product and category straight from the flat feed."""
    return marts.product_metrics(read_table(spark, tables_dir, "order_feed"), name="product",
                                 amount=None)


PRODUCT_METRICS_FLAT_SQL = """
SELECT product, category, CAST(SUM(quantity) AS BIGINT) AS units_sold,
       SUM(CAST(price AS DOUBLE) * CAST(quantity AS DOUBLE)) AS total_revenue
FROM order_feed GROUP BY product, category
"""


def top_customers_by_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 customers with the highest spend."""
    return marts.top_customers_by_spend(customer_metrics(spark, tables_dir))


TOP_CUSTOMERS_BY_SPEND_SQL = f"""
WITH {ENRICHED_SALES_CTE},
m AS (SELECT customer_id, customer_name, COUNT(order_id) AS total_orders,
             SUM(total_price) AS total_spend, AVG(total_price) AS avg_order_value
      FROM enriched GROUP BY customer_id, customer_name)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ROUND(total_spend, 6) DESC NULLS LAST, customer_id ASC NULLS LAST,
                               customer_name ASC NULLS LAST) AS INTEGER) AS rank, *
FROM m ORDER BY ROUND(total_spend, 6) DESC NULLS LAST, customer_id ASC NULLS LAST, customer_name ASC NULLS LAST
LIMIT 20
"""


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 product name and category pairs with the highest revenue."""
    return marts.top_products_by_revenue(product_metrics(spark, tables_dir))


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {ENRICHED_SALES_CTE},
m AS (SELECT product_name, category, CAST(SUM(quantity) AS BIGINT) AS units_sold,
             SUM(total_price) AS total_revenue
      FROM enriched GROUP BY product_name, category)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY ROUND(total_revenue, 6) DESC NULLS LAST, product_name ASC NULLS LAST,
                               category ASC NULLS LAST) AS INTEGER) AS rank, *
FROM m ORDER BY ROUND(total_revenue, 6) DESC NULLS LAST, product_name ASC NULLS LAST, category ASC NULLS LAST
LIMIT 20
"""


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buying customers per category, for dashboards."""
    return marts.approx_distinct_customers(joins.join_products(read_table(spark, tables_dir, "order_lines"),
                                                               read_table(spark, tables_dir, "product_feed")))


def revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines, units and revenue per order day over enriched sales."""
    return _totals(spark, tables_dir, ["order_date"])


REVENUE_BY_DAY_SQL = f"""
WITH {ENRICHED_SALES_CTE}
SELECT order_date, COUNT(*) AS order_lines, CAST(SUM(quantity) AS BIGINT) AS units_sold,
       SUM(total_price) AS total_revenue
FROM enriched GROUP BY order_date
"""


def repeat_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with orders on two or more distinct days, for retention dashboards."""
    return marts.repeat_customers(read_table(spark, tables_dir, "order_lines"))


REPEAT_CUSTOMERS_SQL = """
SELECT customer_id, COUNT(DISTINCT order_date) AS order_days, MIN(order_date) AS first_order,
       MAX(order_date) AS last_order,
       CAST(date_diff('day', MIN(order_date), MAX(order_date)) AS DOUBLE) / (COUNT(DISTINCT order_date) - 1)
         AS avg_days_between
FROM order_lines WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_id HAVING COUNT(DISTINCT order_date) >= 2
"""


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products in the same order, and how much more often than by chance."""
    return baskets.bought_together(read_table(spark, tables_dir, "order_lines"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
orders AS (SELECT COUNT(DISTINCT order_id) AS n FROM baskets),
products AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id GROUP BY 1, 2)
SELECT product_a, product_b, orders_together,
       CAST(orders_together AS DOUBLE) * orders.n / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN products a ON a.product_id = product_a JOIN products b ON b.product_id = product_b, orders
"""


def sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines, orders, customers and revenue by month, country and category, with every subtotal."""
    return cube.sales_cube(read_table(spark, tables_dir, "order_lines"), read_table(spark, tables_dir, "customer_feed"),
                           read_table(spark, tables_dir, "product_feed"))


SALES_CUBE_SQL = f"""
WITH {ENRICHED_SALES_CTE},
dated AS (SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM enriched)
SELECT concat_ws(',', CASE WHEN GROUPING(month) = 0 THEN 'month' END, CASE WHEN GROUPING(country) = 0 THEN 'country' END,
                 CASE WHEN GROUPING(category) = 0 THEN 'category' END) AS level,
       month, country, category, COUNT(*) AS order_lines, COUNT(DISTINCT order_id) AS orders,
       COUNT(DISTINCT customer_id) AS customers, SUM(total_price) AS total_revenue
FROM dated GROUP BY CUBE (month, country, category)
"""
