"""End-to-end jobs: the flat batch job, the sales job, the daily refresh and more.

Jobs take DataFrames or feed paths and an output root; every output lives
under that root (:class:`Warehouse`), so two jobs never overwrite each other.
Each job checks its input columns first: on a missing column it saves a
report with ``schema_validation = false`` and stops before writing data.
Query functions of the form ``(spark, tables_dir)`` run a job on the shop's
tables into a fresh folder under the shared folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplane.functions.pricing import with_total_price
from shoplane.operators import lineage, marts, monitor
from shoplane.operators.alerts import quality_alerts
from shoplane.operators.joins import enrich_stored_sales
from shoplane.operators.quality import missing_columns, quality_report, row_count
from shoplane.operators.quarantine import judged_lines
from shoplane.operators.synth import synthesize_orders
from shoplane.plans.quality import sales_quality_report_frame
from shoplane.schemas import CATEGORY_REVENUE, EXPECTED_COLUMNS, ORDER_FEED, ORDER_PROFILE_COLUMNS
from shoplane.session import run_dir
from shoplane.sources.files import csv_scan, csv_sink
from shoplane.sources.ingest import ingest_feed
from shoplane.sources.reports import load_report, save_report
from shoplane.sources.snapshots import WHOLE, Snapshots
from shoplane.sources.tables import read_table, table_path
from shoplane.sources.topic import message_file_source
from shoplane.streaming.medallion import CUMULATIVE, StreamLayout, read_gold, run_medallion

FLAT_COLUMNS = [f.name for f in ORDER_FEED.fields]
CURATED = ["enriched_sales", "customer_metrics", "product_metrics", "revenue_by_category"]


@dataclass(frozen=True)
class Warehouse:
    """The folders jobs write under one root."""

    root: str

    def _at(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def raw_root(self) -> str:
        return self._at("raw")

    def raw(self, feed: str) -> str:
        return self._at("raw", feed)

    @property
    def published(self) -> Snapshots:
        """The curated datasets, whose refreshes appear all at once."""
        return Snapshots(self._at("curated"))

    @property
    def delivered(self) -> Snapshots:
        """Enriched sales and monthly revenue that grow with each delivery of order lines."""
        return Snapshots(self._at("delivered"))

    def curated(self, spark: SparkSession, dataset: str) -> DataFrame | None:
        """A curated dataset as last published, or ``None``."""
        return self.published.read(spark, dataset)

    def curated_csv(self, dataset: str) -> str:
        return self._at("curated_csv", dataset)

    def flat(self, dataset: str) -> str:
        return self._at("flat", dataset)

    def report(self, job: str) -> str:
        return self._at("reports", job)

    @property
    def lineage(self) -> str:
        return self._at("lineage")

    @property
    def stream(self) -> StreamLayout:
        return StreamLayout(self._at("stream"))


class Refresh:
    """Curated datasets written by one job, which appear together once it succeeds."""

    def __init__(self, spark: SparkSession, warehouse: Warehouse):
        self.spark = spark
        self.store = warehouse.published
        self.base = self.store.current(spark)
        self.changes: dict[str, dict[str, list[str]]] = {}

    def write(self, df: DataFrame, dataset: str) -> DataFrame:
        """Write a dataset for the next version; the data as written."""
        folder = self.store.write(df, self.base, dataset)
        self.changes[dataset] = {WHOLE: [folder]}
        return self.spark.read.parquet(f"{self.store.root}/{folder}")

    def publish(self, label: str) -> None:
        self.store.publish(self.spark, self.base, self.changes, label)


class LineageSteps:
    """Lineage triples of a job's completed steps, recorded in one merge.

    Steps add their triples as they finish; :meth:`flush` merges them into the
    warehouse's edge store at once, so a job costs one small write however many
    steps it has.  Jobs flush in a ``finally`` block: when a step fails, the
    steps that completed are still recorded.
    """

    def __init__(self, spark: SparkSession, warehouse: Warehouse):
        self.spark = spark
        self.warehouse = warehouse
        self.triples: list[tuple[str, str, str]] = []

    def add(self, *triples: tuple[str, str, str]) -> None:
        self.triples.extend(triples)

    def flush(self) -> None:
        if self.triples:
            log = self.spark.createDataFrame(self.triples, "source string, transformation string, target string")
            lineage.record_lineage(self.spark, log, self.warehouse.lineage, set_aside=False)
            self.triples = []


def _steps(spark: SparkSession, warehouse: Warehouse, steps: LineageSteps | None) -> tuple[LineageSteps, bool]:
    """The caller's step list, or a new one this job must flush itself."""
    return (steps, False) if steps is not None else (LineageSteps(spark, warehouse), True)


def _gate(report: DataFrame, path: str, missing: dict[str, list[str]]) -> None:
    """Save a failed report and stop when any expected column is missing."""
    if any(missing.values()):
        save_report(report, path)
        detail = "; ".join(f"{name}: {cols}" for name, cols in missing.items() if cols)
        raise ValueError(f"Missing columns: {detail}")


# --- flat batch job ----------------------------------------------------------------

def flat_orders_job(spark: SparkSession, orders: DataFrame, warehouse: Warehouse,
                    source_name: str = "order_feed", steps: LineageSteps | None = None) -> DataFrame:
    """Check the flat feed, price it, write revenue by category as CSV, save report and lineage.

    Returns the revenue rows as written.
    """
    steps, owned = _steps(spark, warehouse, steps)
    try:
        return _flat_orders_job(spark, orders, warehouse, source_name, steps)
    finally:
        if owned:
            steps.flush()


def _flat_orders_job(spark: SparkSession, orders: DataFrame, warehouse: Warehouse, source_name: str,
                     steps: LineageSteps) -> DataFrame:
    report_path = warehouse.report("flat_orders_job")
    missing = missing_columns(orders, FLAT_COLUMNS)
    _gate(quality_report(orders, row_count(orders), FLAT_COLUMNS, FLAT_COLUMNS, ["order_id"]), report_path,
          {source_name: missing})
    priced = with_total_price(orders)
    revenue_path = warehouse.flat("revenue_by_category")
    csv_sink(marts.revenue_by_category(priced), revenue_path)
    save_report(quality_report(orders, row_count(priced), FLAT_COLUMNS, FLAT_COLUMNS, ["order_id"]), report_path)
    steps.add((source_name, "revenue_by_category_transformation", "revenue_by_category"))
    return csv_scan(spark, revenue_path, CATEGORY_REVENUE, multi_line=True)


# --- sales job ---------------------------------------------------------------------

def sales_job(spark: SparkSession, orders: DataFrame, customers: DataFrame, products: DataFrame,
              warehouse: Warehouse, names: dict[str, str] | None = None) -> DataFrame:
    """Check three schemas, profile orders, enrich, reconcile, publish enriched sales, record lineage.

    Returns the enriched sales as written.
    """
    steps, refresh = LineageSteps(spark, warehouse), Refresh(spark, warehouse)
    try:
        written = _sales_job(spark, orders, customers, products, warehouse, names, steps, refresh)
        refresh.publish("sales_job")
        return written
    finally:
        steps.flush()


def _sales_job(spark: SparkSession, orders: DataFrame, customers: DataFrame, products: DataFrame, warehouse: Warehouse,
               names: dict[str, str] | None, steps: LineageSteps, refresh: Refresh) -> DataFrame:
    names = {"order_lines": "order_lines", "customer_feed": "customer_feed", "product_feed": "product_feed",
             **(names or {})}
    inputs = {"order_lines": orders, "customer_feed": customers, "product_feed": products}
    report_path = warehouse.report("sales_job")
    missing = {n: missing_columns(df, EXPECTED_COLUMNS[n]) for n, df in inputs.items()}
    _gate(quality_report(orders, row_count(orders), {n: (df, EXPECTED_COLUMNS[n]) for n, df in inputs.items()},
                         ORDER_PROFILE_COLUMNS, ["order_id"]), report_path, missing)
    written = refresh.write(enrich_stored_sales(orders, customers, products), "enriched_sales")
    save_report(sales_quality_report_frame(orders, customers, products, row_count(written)), report_path)
    steps.add(*[(names[n], "sales_transformation", "enriched_sales") for n in inputs])
    return written


# --- daily refresh -----------------------------------------------------------------

def build_marts(enriched: DataFrame, refresh: Refresh, steps: LineageSteps) -> dict[str, DataFrame]:
    """Write the customer, product and category marts over enriched sales."""
    builders = {"customer_metrics": marts.customer_metrics, "product_metrics": marts.product_metrics,
                "revenue_by_category": marts.revenue_by_category}
    written = {}
    for name, build in builders.items():
        written[name] = refresh.write(build(enriched), name)
        steps.add(("enriched_sales", f"{name}_transformation", name))
    return written


def curated_refresh(spark: SparkSession, feeds: dict[str, str], warehouse: Warehouse,
                    source_format: str = "csv", multi_line: bool = False) -> DataFrame:
    """Land three feeds, build enriched sales, then the three marts; stop at the first failure.

    The four datasets are published together at the end, so a failed refresh
    leaves the previous ones in place.  ``feeds`` maps ``order_lines``,
    ``customer_feed`` and ``product_feed`` to their source paths; ``multi_line``
    is for CSV text with line breaks.  Returns ``(dataset, row_count)`` of the
    four outputs, counted from what was written.
    """
    steps, refresh = LineageSteps(spark, warehouse), Refresh(spark, warehouse)
    try:
        raw = {}
        for feed in ["order_lines", "customer_feed", "product_feed"]:
            raw[feed] = ingest_feed(spark, feed, feeds[feed], warehouse.raw_root, source_format,
                                    multi_line=multi_line)
            steps.add((feeds[feed], "ingest_transformation", f"raw/{feed}"))
        enriched = _sales_job(spark, raw["order_lines"], raw["customer_feed"], raw["product_feed"], warehouse,
                             {f: f"raw/{f}" for f in raw}, steps, refresh)
        written = {"enriched_sales": enriched, **build_marts(enriched, refresh, steps)}
        refresh.publish("curated_refresh")
        csv_sink(written["revenue_by_category"], warehouse.curated_csv("revenue_by_category"))
        steps.add(("revenue_by_category", "csv_export_transformation", "revenue_by_category.csv"))
    finally:
        steps.flush()
    return monitor.dataset_status(spark, [(name, "curated", written[name]) for name in CURATED]) \
        .select("dataset", "row_count")


# --- daily run -----------------------------------------------------------------------

def daily_run(spark: SparkSession, feeds: dict[str, str], warehouse: Warehouse, source_format: str = "csv",
              multi_line: bool = False) -> DataFrame:
    """The whole daily batch: land the four feeds, run the flat order job, refresh the curated datasets.

    ``feeds`` maps each feed to its source path.  Stops at the first step that
    fails; running it again replaces all outputs.  Returns ``(source, category,
    total_revenue)`` as both jobs wrote it, ``source`` being ``flat`` or ``curated``.
    """
    orders = ingest_feed(spark, "order_feed", feeds["order_feed"], warehouse.raw_root, source_format, multi_line=multi_line)
    flat = flat_orders_job(spark, orders, warehouse, "raw/order_feed")
    curated_refresh(spark, feeds, warehouse, source_format, multi_line)
    curated = warehouse.curated(spark, "revenue_by_category")
    return flat.select(F.lit("flat").alias("source"), "*").unionByName(curated.select(F.lit("curated").alias("source"), "*"))


# --- orders_clean job -----------------------------------------------------------------

def orders_clean_job(spark: SparkSession, orders: DataFrame, warehouse: Warehouse,
                     source_name: str = "order_feed") -> DataFrame:
    """Save checked, priced flat orders as orders_clean, then roll them up.

    No row is removed.  Writes revenue by category and units and revenue by
    (product, category) beside it.  Returns orders_clean as written.
    """
    steps = LineageSteps(spark, warehouse)
    try:
        return _orders_clean_job(spark, orders, warehouse, source_name, steps)
    finally:
        steps.flush()


def _orders_clean_job(spark: SparkSession, orders: DataFrame, warehouse: Warehouse, source_name: str,
                      steps: LineageSteps) -> DataFrame:
    report_path = warehouse.report("orders_clean_job")
    missing = missing_columns(orders, FLAT_COLUMNS)
    _gate(quality_report(orders, row_count(orders), FLAT_COLUMNS, FLAT_COLUMNS, ["order_id"]), report_path,
          {source_name: missing})
    refresh = Refresh(spark, warehouse)
    clean = refresh.write(with_total_price(orders), "orders_clean")
    save_report(quality_report(orders, row_count(clean), FLAT_COLUMNS, FLAT_COLUMNS, ["order_id"]), report_path)
    refresh.write(marts.revenue_by_category(clean), "orders_clean_revenue_by_category")
    refresh.write(marts.product_metrics(clean, name="product"), "orders_clean_product_metrics")
    refresh.publish("orders_clean_job")
    steps.add((source_name, "orders_clean_transformation", "orders_clean"),
              ("orders_clean", "revenue_by_category_transformation", "orders_clean_revenue_by_category"),
              ("orders_clean", "product_metrics_transformation", "orders_clean_product_metrics"))
    return clean


# --- monitoring and quarantine ---------------------------------------------------------

def quality_alerts_job(spark: SparkSession, orders: DataFrame, customers: DataFrame, products: DataFrame,
                       warehouse: Warehouse) -> DataFrame:
    """Publish the daily alerts on the order feed for the dashboard, replacing earlier ones."""
    refresh = Refresh(spark, warehouse)
    written = refresh.write(quality_alerts(orders, customers, products), "quality_alerts")
    refresh.publish("quality_alerts_job")
    return written


def sales_quarantine_job(spark: SparkSession, orders: DataFrame, customers: DataFrame, products: DataFrame,
                         warehouse: Warehouse) -> DataFrame:
    """Publish trustworthy order lines and set the others aside with their reasons.

    ``trusted_sales`` and ``sales_quarantine`` are replaced together, once their rows
    add up to the input's.  Returns both.
    """
    store = warehouse.published
    base = store.current(spark)
    judged = judged_lines(orders, customers, products)
    folder = store.write(judged.withColumn("part", F.when(F.size("reasons") > 0, "rejected").otherwise("trusted")), base, "judged_sales", "part")
    written = spark.read.schema(f"{judged.schema.simpleString()[7:-1].replace(':', ' ')}, part string").parquet(f"{store.root}/{folder}")
    counts = {row.part: row["count"] for row in written.groupBy("part").count().collect()}
    expected = orders.count()
    if sum(counts.values()) != expected:
        raise ValueError(f"{expected} order lines, but {counts} were written")
    path = lambda part: {WHOLE: [f"{folder}/part={part}"]} if part in counts else {}
    store.publish(spark, base, {"trusted_sales": path("trusted"), "sales_quarantine": path("rejected")}, "sales_quarantine_job")
    return written.drop("part")


# --- queries over the shop's tables ------------------------------------------------------

def _warehouse(spark: SparkSession, job: str) -> Warehouse:
    return Warehouse(run_dir(spark, job))


def _parquet_feeds(tables_dir: str) -> dict[str, str]:
    return {f: table_path(tables_dir, f) for f in ["order_lines", "customer_feed", "product_feed"]}


def flat_orders_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the flat batch job on the flat order feed; the revenue it wrote."""
    return flat_orders_job(spark, read_table(spark, tables_dir, "order_feed"), _warehouse(spark, "flat_orders_job"))


def sales_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sales job on the three feeds; the enriched sales it wrote."""
    return sales_job(spark, read_table(spark, tables_dir, "order_lines"),
                     read_table(spark, tables_dir, "customer_feed"),
                     read_table(spark, tables_dir, "product_feed"), _warehouse(spark, "sales_job"))


def curated_refresh_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the daily refresh on the three feeds; rows written per curated dataset."""
    return curated_refresh(spark, _parquet_feeds(tables_dir), _warehouse(spark, "curated_refresh"), "parquet")


def orders_clean_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the orders_clean job on the flat order feed; orders_clean as written."""
    return orders_clean_job(spark, read_table(spark, tables_dir, "order_feed"),
                            _warehouse(spark, "orders_clean_job"))


def _status_rows(spark: SparkSession, warehouse: Warehouse) -> list[tuple[str, str, DataFrame | str | None]]:
    layout, version = warehouse.stream, warehouse.published.current(spark)
    return ([(name, "curated", warehouse.published.read(spark, name, version)) for name in CURATED]
            + [("bronze", "stream", layout.bronze), ("silver", "stream", layout.silver),
               ("gold", "stream", read_gold(spark, layout))])


def _refresh_and_stream(spark: SparkSession, tables_dir: str, warehouse: Warehouse,
                        extra_jobs: list | None = None) -> None:
    """Run the daily refresh, the stream layers and any ``extra_jobs`` side by side.

    The jobs share no inputs or outputs, so they are submitted from separate
    threads of one application and Spark schedules their stages together; the
    first failure is raised once all have finished.
    """
    tasks = [lambda: curated_refresh(spark, _parquet_feeds(tables_dir), warehouse, "parquet"),
             lambda: run_medallion(spark, message_file_source(spark, table_path(tables_dir, "order_messages")),
                                   warehouse.stream, CUMULATIVE),
             *(extra_jobs or [])]
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = [pool.submit(task) for task in tasks]
    for future in futures:
        future.result()


def dataset_status_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Availability and size of the curated datasets and stream layers after a refresh and a stream run."""
    warehouse = _warehouse(spark, "dataset_status")
    _refresh_and_stream(spark, tables_dir, warehouse)
    return monitor.dataset_status(spark, _status_rows(spark, warehouse))


def run_overview_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KPI row after the flat job, the daily refresh and the stream run."""
    warehouse = _warehouse(spark, "run_overview")
    flat_job = lambda: flat_orders_job(spark, read_table(spark, tables_dir, "order_feed"), warehouse)
    _refresh_and_stream(spark, tables_dir, warehouse, [flat_job])
    status = monitor.dataset_status(spark, _status_rows(spark, warehouse))
    return monitor.run_overview(status, load_report(spark, warehouse.report("flat_orders_job")))


def _feeds(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, f) for f in ("order_lines", "customer_feed", "product_feed")]


def quality_alerts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which the order feed departs from the four weeks before."""
    return quality_alerts_job(spark, *_feeds(spark, tables_dir), _warehouse(spark, "quality_alerts"))


def sales_quarantine_job_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order line with its price, or the reasons why it isn't published."""
    return sales_quarantine_job(spark, *_feeds(spark, tables_dir), _warehouse(spark, "sales_quarantine_job"))


def synthesize_orders_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """3,000 synthetic keyed orders drawn from the customer and product feeds (seed 42)."""
    return synthesize_orders(spark, read_table(spark, tables_dir, "customer_feed"),
                             read_table(spark, tables_dir, "product_feed"))


#: What the jobs return, stated in SQL over the same tables.
FLAT_ORDERS_JOB_SQL = """
SELECT category, SUM(CAST(price AS DOUBLE) * CAST(quantity AS DOUBLE)) AS total_revenue
FROM order_feed GROUP BY category
"""

ORDERS_CLEAN_JOB_SQL = """
SELECT order_id, product, category, price, quantity,
       CAST(price AS DOUBLE) * CAST(quantity AS DOUBLE) AS total_price
FROM order_feed
"""

_ENRICHED = """
enriched AS (
  SELECT o.product_id, o.customer_id, o.order_id, o.quantity, o.order_date,
         c.customer_name, c.email, c.city, c.country, c.signup_date,
         p.product_name, p.category, p.price,
         CAST(p.price AS DOUBLE) * CAST(o.quantity AS DOUBLE) AS total_price
  FROM order_lines o
  LEFT JOIN customer_feed c ON o.customer_id = c.customer_id
  LEFT JOIN product_feed p ON o.product_id = p.product_id)
"""

SALES_JOB_SQL = f"WITH {_ENRICHED} SELECT * FROM enriched"

CURATED_REFRESH_SQL = f"""
WITH {_ENRICHED}
SELECT 'enriched_sales' AS dataset, COUNT(*) AS row_count FROM enriched
UNION ALL SELECT 'customer_metrics', COUNT(*) FROM (SELECT DISTINCT customer_id, customer_name FROM enriched)
UNION ALL SELECT 'product_metrics', COUNT(*) FROM (SELECT DISTINCT product_name, category FROM enriched)
UNION ALL SELECT 'revenue_by_category', COUNT(*) FROM (SELECT DISTINCT category FROM enriched)
"""

RUN_OVERVIEW_SQL = """
SELECT TRUE AS batch_ok, (SELECT COUNT(*) FROM order_feed) AS records_processed,
       (SELECT COUNT(*) FROM (SELECT order_id FROM order_feed GROUP BY order_id HAVING COUNT(*) > 1))
         AS duplicate_count,
       TRUE AS streaming_active
"""

QUALITY_ALERTS_SQL = """
WITH known AS (
  SELECT order_date, order_id IS NULL OR customer_id IS NULL OR product_id IS NULL OR quantity IS NULL AS incomplete,
         (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customer_feed))
         OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM product_feed)) AS is_unknown
  FROM order_lines WHERE order_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY)) AS DATE) AS day FROM known),
totals AS (
  SELECT day, COUNT(order_date) AS lines, COUNT(*) FILTER (WHERE incomplete) AS incomplete, COUNT(*) FILTER (WHERE is_unknown) AS is_unknown
  FROM days LEFT JOIN known ON order_date = day GROUP BY day),
metrics AS (
  SELECT day, 'lines' AS metric, lines AS value FROM totals
  UNION ALL SELECT day, 'incomplete', incomplete FROM totals UNION ALL SELECT day, 'unknown', is_unknown FROM totals),
before AS (
  SELECT *, COUNT(*) OVER w AS n, AVG(value) OVER w AS mean, STDDEV_POP(value) OVER w AS spread FROM metrics
  WINDOW w AS (PARTITION BY metric ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT day, metric, value, CASE WHEN n = 28 THEN mean END AS usual, n = 28 AND ABS(value - mean) > 3 * spread AS alert FROM before
"""

SALES_QUARANTINE_JOB_SQL = """
WITH prices AS (
  SELECT product_id, MIN(price) FILTER (WHERE NOT isnan(price)) AS low, MAX(price) FILTER (WHERE NOT isnan(price)) AS high
  FROM product_feed GROUP BY product_id),
numbered AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_id, customer_id, product_id, quantity, order_date) AS copy FROM order_lines)
SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.order_date,
       CASE WHEN p.low = p.high THEN p.low * o.quantity END AS total_price,
       list_filter([
         CASE WHEN o.order_id IS NULL OR o.customer_id IS NULL OR o.product_id IS NULL OR o.quantity IS NULL OR o.order_date IS NULL
              THEN 'missing_value' END,
         CASE WHEN p.product_id IS NOT NULL AND p.low IS NULL THEN 'no_price' END,
         CASE WHEN p.low < p.high THEN 'price_conflict' END,
         CASE WHEN o.copy > 1 THEN 'repeated_row' END,
         CASE WHEN o.customer_id NOT IN (SELECT customer_id FROM customer_feed) THEN 'unknown_customer' END,
         CASE WHEN o.product_id IS NOT NULL AND p.product_id IS NULL THEN 'unknown_product' END], lambda x: x IS NOT NULL) AS reasons
FROM numbered o LEFT JOIN prices p ON o.product_id = p.product_id
"""
