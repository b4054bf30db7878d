"""Data-quality checks: schemas, nulls, repeated keys, counts and typing.

Checks report; only the schema gate stops a run.  Each check is one lazy
aggregate: null counts for every column come from a single pass, and repeated
keys from one grouped aggregate whose partial (map-side) step collapses hot
keys before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions.codec import field_texts
from shoplane.functions.pricing import with_total_price
from shoplane.schemas import COMPLETE_ORDER_COLUMNS, QUALITY_REPORT


# --- schema --------------------------------------------------------------

def missing_columns(df: DataFrame | list[str], expected: list[str]) -> list[str]:
    """Expected names absent from ``df`` (case-sensitive), in expected order."""
    present = set(df if isinstance(df, list) else df.columns)
    return [c for c in expected if c not in present]


def schema_check(spark: SparkSession, checks: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """One row per (dataset, expected column) telling whether the column exists.

    Built from the inputs' schemas alone; no table data is read.
    """
    rows = [(name, col, col in set(df.columns))
            for name, (df, expected) in checks.items() for col in expected]
    return spark.createDataFrame(rows, "dataset string, column_name string, present boolean")


# --- counts --------------------------------------------------------------

def _unpivot(one_row: DataFrame, columns: list[str], name: str, value: str) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return one_row.selectExpr(f"stack({len(columns)}, {pairs}) AS (`{name}`, `{value}`)")


def null_count_exprs(columns: list[str]) -> list[Column]:
    """``count_if(c IS NULL)`` per column: 0 (not null) on an empty table; NaN is not null."""
    return [F.count_if(F.col(c).isNull()).alias(c) for c in columns]


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``(column_name, null_count)`` for each column, all from one pass."""
    columns = list(columns or df.columns)
    return _unpivot(df.agg(*null_count_exprs(columns)), columns, "column_name", "null_count")


def null_count_map(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row with ``null_check``: a map from column name to null count."""
    counts = df.agg(*null_count_exprs(columns))
    return counts.select(F.create_map(*[x for c in columns for x in (F.lit(c), F.col(c))])
                         .alias("null_check"))


def key_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows per key value; null is one value of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))


def duplicate_keys(df: DataFrame, keys: list[str] | str) -> DataFrame:
    """One row: ``duplicate_count`` = key values (null included) found in 2+ rows.

    Counts key values, not surplus rows: a value in five rows counts once.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    return key_counts(df, keys).agg(F.count_if(F.col("_rows") > 1).alias("duplicate_count"))


def single_row_product(*frames: DataFrame) -> DataFrame:
    """Place single-row aggregates side by side, as one row.

    Each input is a global aggregate with exactly one row.  The inputs are
    stacked (every row carries its own columns and nulls elsewhere) and one
    global aggregate keeps each column's single non-null value, so no join is
    planned at all.
    """
    fields = [f for df in frames for f in df.schema.fields]
    names = [f.name for f in fields]
    if len(set(names)) != len(names):
        raise ValueError(f"single-row frames share column names: {names}")
    stacked = [df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                           for f in fields]) for df in frames]
    union = reduce(DataFrame.unionByName, stacked)
    return union.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``row_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def reconcile_counts(source_count: DataFrame, target_count: DataFrame) -> DataFrame:
    """One row: source_count, target_count and difference = source - target.

    Takes two results of :func:`row_count`, or counts reached in a cheaper way.
    """
    counts = single_row_product(source_count.toDF("source_count"), target_count.toDF("target_count"))
    return counts.select("source_count", "target_count",
                         (F.col("source_count") - F.col("target_count")).alias("difference"))


def key_and_null_profile(df: DataFrame, keys: list[str], null_columns: list[str]) -> DataFrame:
    """One row from one scan: ``_rows``, ``duplicate_count`` and a null count per column.

    Rows are grouped by key with their null counts carried per group (partial
    aggregation first, so a hot key costs one row per task), then the groups
    are summed: the fact table is read once for the whole profile.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"),
                                    *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}")
                                      for i, c in enumerate(null_columns)])
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("_rows"),
        F.count_if(F.col("_n") > 1).alias("duplicate_count"),
        *[F.coalesce(F.sum(f"_null_{i}"), F.lit(0)).alias(c) for i, c in enumerate(null_columns)])


def quality_report(source: DataFrame, target_count: DataFrame, expected: list[str] | dict[str, tuple],
                   null_columns: list[str], keys: list[str]) -> DataFrame:
    """The quality report in one record.

    ``schema_validation`` is true when every expected column exists
    (``expected`` is a column list for ``source`` or a mapping of dataset name
    to ``(df, columns)``); ``null_check`` maps ``null_columns`` to their null
    counts in ``source``; ``duplicate_count`` counts repeated ``keys`` values;
    ``reconciliation`` compares the rows of ``source`` with ``target_count``, a
    :func:`row_count`.
    Source rows, null counts and repeated keys come from a single scan.
    """
    if isinstance(expected, dict):
        valid = all(not missing_columns(df, cols) for df, cols in expected.values())
    else:
        valid = not missing_columns(source, expected)
    nulls = [c for c in null_columns if c in source.columns]
    keys = [k for k in keys if k in source.columns]
    if keys:
        profile = key_and_null_profile(source, keys, nulls)
    else:
        profile = source.agg(F.count(F.lit(1)).alias("_rows"), *null_count_exprs(nulls)).withColumn(
            "duplicate_count", F.lit(None).cast("bigint"))
    null_check = (F.create_map(*[x for c in nulls for x in (F.lit(c), F.col(c))]) if nulls
                  else F.create_map().cast("map<string,bigint>"))
    joined = single_row_product(profile, target_count.toDF("_target_rows"))
    report = joined.select(
        F.lit(valid).alias("schema_validation"),
        null_check.alias("null_check"),
        F.col("duplicate_count"),
        F.struct(F.col("_rows").alias("source_count"), F.col("_target_rows").alias("target_count"),
                 (F.col("_rows") - F.col("_target_rows")).alias("difference")).alias("reconciliation"))
    return report.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in QUALITY_REPORT.fields])


def quality_summary(report: DataFrame) -> DataFrame:
    """Four ``(check, result)`` rows a person can read; no rows without a report."""
    return report.select(F.expr(
        "stack(4, "
        "'Schema Validation', CASE WHEN schema_validation THEN 'Passed' ELSE 'Failed' END, "
        "'Null Check', to_json(null_check), "
        "'Duplicate Check', CAST(duplicate_count AS STRING), "
        "'Reconciliation Check', to_json(reconciliation)) AS (check, result)"))


# --- feed profiles ---------------------------------------------------------

def feed_null_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    """``(dataset, column_name, row_count, null_count)`` for every column of every feed.

    One pass per feed computes the row count and all null counts together.
    """
    parts = []
    for name, df in feeds.items():
        cols = df.columns
        counts = df.agg(F.count(F.lit(1)).alias("_row_count"), *null_count_exprs(cols))
        long = counts.selectExpr(
            "_row_count",
            f"stack({len(cols)}, " + ", ".join(f"'{c}', `{c}`" for c in cols) + ") AS (column_name, null_count)")
        parts.append(long.select(F.lit(name).alias("dataset"), "column_name",
                                 F.col("_row_count").alias("row_count"), "null_count"))
    return reduce(DataFrame.unionByName, parts)


def duplicate_profile(df: DataFrame, key: str) -> DataFrame:
    """One row: repeated key values, surplus rows over distinct keys, repeated whole rows.

    Nulls are equal to each other and NaN to NaN, as in Spark's grouping.  One
    scan: whole rows are counted first, then regrouped by key, so the second
    shuffle moves distinct rows only.
    """
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = whole.groupBy(key).agg(F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct_rows"))
    totals = per_key.agg(
        F.count_if(F.col("_rows") > 1).alias("duplicate_keys"),
        F.count(F.lit(1)).alias("_distinct_keys"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows"),
        F.coalesce(F.sum("_distinct_rows"), F.lit(0)).alias("_distinct_rows"))
    return totals.select("duplicate_keys", (F.col("_rows") - F.col("_distinct_keys")).alias("surplus_rows"),
                         (F.col("_rows") - F.col("_distinct_rows")).alias("repeated_rows"))


def feed_duplicate_profile(feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``(dataset, key_column, duplicate_keys, surplus_rows, repeated_rows)`` per feed."""
    parts = [duplicate_profile(df, key).select(F.lit(name).alias("dataset"), F.lit(key).alias("key_column"), "*")
             for name, (df, key) in feeds.items()]
    return reduce(DataFrame.unionByName, parts)


# --- referential checks ------------------------------------------------------

def orphan_keys(facts: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """Non-null ``key`` values of ``facts`` absent from ``dimension``, with line counts.

    Facts are counted per key before the anti-join, so only distinct keys are
    shuffled against the dimension's distinct keys.
    """
    lines = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("line_count"))
    known = dimension.select(key).where(F.col(key).isNotNull()).distinct()
    return (lines.join(known, on=key, how="left_anti")
            .select(F.lit(key).alias("key_column"), F.col(key).alias("key_value"), "line_count"))


def join_fanout_keys(facts: DataFrame, dimension: DataFrame, key: str, label: str) -> DataFrame:
    """Dimension ids listed twice or more that match fact rows, with the extra rows they add."""
    listed = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("listings")).where("listings >= 2")
    matched = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("matched_lines"))
    return (listed.join(matched, on=key, how="inner")
            .select(F.lit(label).alias("dimension"), F.col(key).alias("key_value"), "listings",
                    "matched_lines", (F.col("matched_lines") * (F.col("listings") - 1)).alias("extra_rows")))


def merged_product_names(products: DataFrame) -> DataFrame:
    """(name, category) pairs carried by several product ids, which the product mart merges."""
    return (products.groupBy("product_name", "category")
            .agg(F.count_distinct("product_id").alias("product_ids"), F.count(F.lit(1)).alias("listings"))
            .where("product_ids >= 2"))


# --- row filters and typing ---------------------------------------------------

def complete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows whose chosen columns are all non-null; only SQL null removes a row.

    NaN, negative numbers, empty text and repeated rows all pass.  The
    ``IS NOT NULL`` conjunction is pushed into Parquet scans.
    """
    columns = list(columns or COMPLETE_ORDER_COLUMNS)
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def complete_priced_orders(orders: DataFrame) -> DataFrame:
    """Flat order lines priced, then kept only when all six order columns are present."""
    return complete_rows(with_total_price(orders))


def strict_cast(column: str, to_type: str) -> Column:
    """Cast text to ``to_type``; a non-null value that does not convert fails the job.

    Independent of the session's ANSI setting: the value is tried, and a
    failed conversion raises an error naming the column and the text.
    """
    source = F.col(column)
    tried = source.try_cast(to_type)
    if to_type in ("double", "float"):
        # The cast reads a type suffix, as in 12d or 1.5f, that no number in a feed has.
        tried = F.when(~source.cast("string").rlike(r"[0-9.][dDfF]\s*$"), tried)
    message = F.concat(F.lit(f"cannot read {column} as {to_type}: "), source.cast("string"))
    return F.when(source.isNotNull() & tried.isNull(), F.raise_error(message)).otherwise(tried).alias(column)


#: Target types of the text order feed's typed columns.
ORDER_TEXT_TYPES = {"order_id": "bigint", "quantity": "int", "price": "double"}


def cast_columns(df: DataFrame, types: dict[str, str] | None = None) -> DataFrame:
    """Type a text feed: chosen columns cast strictly, others passed through in place."""
    types = dict(types or ORDER_TEXT_TYPES)
    return df.select(*[strict_cast(c, types[c]) if c in types else F.col(c) for c in df.columns])


#: Text a field must match after trimming, per field of an order message.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INT_RANGES = {"order_id": (-(2 ** 63), 2 ** 63 - 1), "quantity": (-(2 ** 31), 2 ** 31 - 1)}


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"(?U)^\s+|\s+$", "")


def _field_ok(field: str, text: Column) -> Column:
    t = _trimmed(text)
    if field in _INT_RANGES:
        low, high = _INT_RANGES[field]
        as_decimal = t.try_cast("decimal(38,0)")
        return t.rlike(_INTEGER_TEXT) & as_decimal.isNotNull() & as_decimal.between(low, high)
    return t.rlike(_NUMBER_TEXT)


def cast_rejects(messages: DataFrame, value: str = "value",
                 fields: tuple[str, ...] = ("order_id", "quantity", "price")) -> DataFrame:
    """One row per (message, field) whose text would fail the strict cast.

    Only messages holding one JSON object are considered; a field's text is a
    JSON string's content or a JSON number's literal; absent fields and JSON
    null are skipped.  The text is reported untrimmed.
    """
    texts = field_texts(messages, value, list(fields), keep=["partition", "offset"])
    pairs = ", ".join(f"'{f}', `{f}`" for f in fields)
    long = texts.selectExpr("partition", "offset", f"stack({len(fields)}, {pairs}) AS (field, text)")
    bad = reduce(lambda a, b: a | b,
                 [(F.col("field") == f) & ~_field_ok(f, F.col("text")) for f in fields])
    return long.where(F.col("text").isNotNull() & bad)


# --- master-data checks ---------------------------------------------------------

def listing_changes(dimension: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """Ids listed with more than one distinct combination of ``attributes``.

    ``listings`` counts the id's rows and ``variants`` its distinct attribute
    combinations (nulls are values).  Partial aggregation per task keeps a
    frequently listed id cheap.
    """
    combo = F.struct(*[F.col(a) for a in attributes])
    return (dimension.groupBy(key)
            .agg(F.count(F.lit(1)).alias("listings"), F.count_distinct(combo).alias("variants"))
            .where(F.col("variants") >= 2))


#: A plausible address: one "@", no spaces, and a dot in the domain.
EMAIL_SHAPE = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"


def malformed_emails(customers: DataFrame, group: str = "country") -> DataFrame:
    """Per ``group``: listings, listings with an email, and emails that do not look like an address."""
    email = F.col("email")
    return customers.groupBy(group).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count(email).alias("with_email"),
        F.count_if(email.isNotNull() & ~email.rlike(EMAIL_SHAPE)).alias("malformed"))


# --- arrival checks ------------------------------------------------------------

def late_orders(lines: DataFrame, id_range: int = 1000, tolerance_days: int = 14) -> DataFrame:
    """Orders dated well before the orders around them, i.e. orders that arrived late.

    Order ids rise with arrival, so an order's neighbours are the orders in its
    block of ``id_range`` consecutive ids.  An order is late when its date lies
    more than ``tolerance_days`` before the median date of its block.  Blocks
    have a fixed id width, so every group is bounded and no global ordering is
    needed.  One row per late (order_id, order_date) with the block's median
    date, the days late and the number of lines.
    """
    dated = (lines.where(F.col("order_id").isNotNull() & F.col("order_date").isNotNull())
             .withColumn("_block", F.expr(f"order_id div {int(id_range)}")))
    typical = dated.groupBy("_block").agg(
        F.percentile_approx("order_date", 0.5, 1_000_000).alias("typical_date"))
    late = (dated.join(typical, "_block")
            .where(F.col("order_date") < F.date_sub("typical_date", tolerance_days)))
    return (late.groupBy("order_id", "order_date", "typical_date")
            .agg(F.count(F.lit(1)).alias("lines"))
            .select("order_id", "order_date", "typical_date",
                    F.datediff("typical_date", "order_date").alias("days_late"), "lines"))


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` equal up to case and surrounding white space, with rows per spelling.

    One row per stored spelling whose normalized form (trimmed, lower-cased
    under Unicode rules) has two or more spellings.  Rows are counted per
    spelling first, so the second step only sees distinct spellings.
    """
    canonical = F.lower(F.regexp_replace(F.col("spelling"), r"(?U)^\s+|\s+$", ""))
    per_spelling = (df.where(F.col(column).isNotNull())
                    .groupBy(F.col(column).alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
                    .withColumn("canonical", canonical))
    shared = (per_spelling.groupBy("canonical").agg(F.count(F.lit(1)).alias("_spellings"))
              .where(F.col("_spellings") >= 2).select("canonical"))
    return per_spelling.join(shared, "canonical").select("canonical", "spelling", "rows")
