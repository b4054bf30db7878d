"""Schemas of the feeds, stream layers and reports, defined once."""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, BooleanType, DateType, DoubleType, IntegerType, LongType,
                               MapType, StringType, StructField, StructType, TimestampType)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


#: Keyed orders: one row per order line.
ORDER_LINES = _struct(("order_id", LongType()), ("customer_id", LongType()),
                      ("product_id", LongType()), ("quantity", IntegerType()),
                      ("order_date", DateType()))

#: Customer master list.
CUSTOMER_FEED = _struct(("customer_id", LongType()), ("customer_name", StringType()),
                        ("email", StringType()), ("city", StringType()),
                        ("country", StringType()), ("signup_date", DateType()))

#: Product catalog.
PRODUCT_FEED = _struct(("product_id", LongType()), ("product_name", StringType()),
                       ("category", StringType()), ("price", DoubleType()))

#: Flat (denormalised) order lines, as the CSV export and the order topic carry them.
ORDER_FEED = _struct(("order_id", LongType()), ("product", StringType()),
                     ("category", StringType()), ("price", DoubleType()),
                     ("quantity", IntegerType()))

#: Bronze and silver rows: a flat order line plus its total.
PRICED_ORDER = _struct(*[(f.name, f.dataType) for f in ORDER_FEED.fields],
                       ("total_price", DoubleType()))

#: Messages as a topic delivers them.
TOPIC_MESSAGE = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])

#: Lineage recordings.
LINEAGE_LOG = StructType([
    StructField("source", StringType(), True),
    StructField("transformation", StringType(), True),
    StructField("target", StringType(), True),
    StructField("recorded_at", TimestampType(), True),
])

#: Revenue per category, as the marts and the flat job's CSV hold it.
CATEGORY_REVENUE = _struct(("category", StringType()), ("total_revenue", DoubleType()))

#: Count reconciliation between a source and the table built from it.
RECONCILIATION = StructType([StructField("source_count", LongType(), True),
                             StructField("target_count", LongType(), True),
                             StructField("difference", LongType(), True)])

#: The quality report record.
QUALITY_REPORT = StructType([
    StructField("schema_validation", BooleanType(), True),
    StructField("null_check", MapType(StringType(), LongType(), True), True),
    StructField("duplicate_count", LongType(), True),
    StructField("reconciliation", RECONCILIATION, True),
])

#: Columns each job expects of its inputs, checked by name only.
EXPECTED_COLUMNS = {
    "order_lines": ["order_id", "customer_id", "product_id", "quantity", "order_date"],
    "customer_feed": ["customer_id", "customer_name", "city", "signup_date"],
    "product_feed": ["product_id", "product_name", "category", "price"],
    "order_feed": ["order_id", "product", "category", "price", "quantity"],
}

#: Order columns the sales job profiles for nulls.
ORDER_PROFILE_COLUMNS = ["order_id", "customer_id", "product_id", "quantity"]

#: The six columns a silver row must carry.
COMPLETE_ORDER_COLUMNS = ["order_id", "product", "category", "price", "quantity", "total_price"]

#: Declared schema per batch feed.
FEED_SCHEMAS = {
    "order_lines": ORDER_LINES,
    "customer_feed": CUSTOMER_FEED,
    "product_feed": PRODUCT_FEED,
    "order_feed": ORDER_FEED,
}
