"""Bronze, silver and gold layers of the order stream.

The same row functions serve batch and stream DataFrames.  Each streaming
layer is its own query with its own checkpoint, chained through storage:
bronze appends every decoded message, silver follows bronze's folder and
appends complete rows, gold follows silver's folder and replaces a snapshot
of revenue per category after every micro-batch.  Checkpoints make restarts
exact: a file sink commits each batch once, and gold's running totals live in
the state store, so a replayed batch gives the same snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from shoplane.functions.codec import payload_text, with_decoded_orders
from shoplane.functions.pricing import with_total_price
from shoplane.operators.marts import revenue_by_category
from shoplane.operators.quality import complete_rows
from shoplane.schemas import COMPLETE_ORDER_COLUMNS, PRICED_ORDER
from shoplane.sources.snapshots import WHOLE, Snapshots

#: Gold modes: revenue of the latest micro-batch only, or running totals.
LATEST_BATCH = "latest_batch"
CUMULATIVE = "cumulative"
DEFAULT_TRIGGER = {"availableNow": True}
CONTINUOUS_TRIGGER = {"processingTime": "10 seconds"}


# --- row functions (batch or stream) --------------------------------------------

def bronze_rows(messages: DataFrame, value: str = "value") -> DataFrame:
    """Every message decoded and priced; bad payloads become null rows; metadata dropped."""
    return with_total_price(with_decoded_orders(messages, value))


def silver_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows whose six order columns are all present; retries are kept."""
    return complete_rows(bronze, COMPLETE_ORDER_COLUMNS)


def reject_rows(messages: DataFrame, value: str = "value") -> DataFrame:
    """Messages whose bronze row silver drops, with the raw payload as text."""
    decoded = with_total_price(with_decoded_orders(
        messages, value, keep=["partition", "offset", payload_text(value).alias("value_text")]))
    incomplete = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in COMPLETE_ORDER_COLUMNS])
    return decoded.where(incomplete).select("partition", "offset", "value_text")


def gold_rows(silver: DataFrame) -> DataFrame:
    """Revenue per category over silver rows."""
    return revenue_by_category(silver)


# --- storage layout ------------------------------------------------------------

@dataclass(frozen=True)
class StreamLayout:
    """Where each layer and its checkpoint live, under one root folder."""

    root: str

    def _at(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze(self) -> str:
        return self._at("bronze")

    @property
    def silver(self) -> str:
        return self._at("silver")

    @property
    def gold(self) -> Snapshots:
        """Snapshots of revenue per category; a reader has time for eight more batches."""
        return Snapshots(self._at("gold"), keep=8)

    @property
    def hourly(self) -> Snapshots:
        """Snapshots of revenue per hour and category."""
        return Snapshots(self._at("hourly"), keep=8)

    @property
    def quarantine(self) -> str:
        return self._at("quarantine")

    def checkpoint(self, name: str) -> str:
        return self._at("_checkpoints", name)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or DEFAULT_TRIGGER))


def read_layer(spark: SparkSession, path: str, schema=PRICED_ORDER) -> DataFrame | None:
    """The bronze or silver layer as a batch table, or ``None`` when it holds no data yet."""
    try:
        df = spark.read.schema(schema).parquet(path)
        df.schema
        return df
    except AnalysisException:
        return None


# --- streaming queries -------------------------------------------------------------

def append_stream(rows: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append a stream to a Parquet folder, committing each micro-batch once.

    The file sink's log in ``path`` and the query's ``checkpoint`` together make
    a restart after a stop add no duplicates and lose no rows.
    """
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start(path)


def start_bronze(messages: DataFrame, layout: StreamLayout, trigger: dict | None = None) -> StreamingQuery:
    """Append decoded, priced messages to the bronze folder."""
    return append_stream(bronze_rows(messages), layout.bronze, layout.checkpoint("bronze"), trigger)


def follow_layer(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Follow a layer folder written by a file sink, as a stream with the layer schema."""
    reader = spark.readStream.schema(PRICED_ORDER)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def start_silver(spark: SparkSession, layout: StreamLayout, trigger: dict | None = None,
                 max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the complete bronze rows to the silver folder."""
    rows = silver_rows(follow_layer(spark, layout.bronze, max_files_per_trigger))
    return append_stream(rows, layout.silver, layout.checkpoint("silver"), trigger)


def replace_gold(rows: DataFrame, gold: Snapshots) -> None:
    """Make ``rows`` the gold snapshot; readers see the old one or the new one whole."""
    base = gold.current(rows.sparkSession)
    gold.publish(rows.sparkSession, base, {"revenue": {WHOLE: [gold.write(rows, base, "revenue")]}})


def read_gold(spark: SparkSession, layout: StreamLayout) -> DataFrame | None:
    """The gold snapshot, or ``None`` before the first."""
    return layout.gold.read(spark, "revenue")


def start_gold(spark: SparkSession, layout: StreamLayout, mode: str = CUMULATIVE,
               trigger: dict | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Replace the gold snapshot after each micro-batch of silver rows.

    ``cumulative`` keeps running totals per category in the state store (one
    row per category, so no watermark is needed); ``latest_batch`` reports the
    revenue of the newest micro-batch alone.  Each mode has its own checkpoint.
    """
    silver = follow_layer(spark, layout.silver, max_files_per_trigger)

    def replace_snapshot(batch: DataFrame, batch_id: int) -> None:
        replace_gold(batch if mode == CUMULATIVE else gold_rows(batch), layout.gold)

    if mode == CUMULATIVE:
        writer = gold_rows(silver).writeStream.outputMode("complete")
    elif mode == LATEST_BATCH:
        writer = silver.writeStream.outputMode("append")
    else:
        raise ValueError(f"unknown gold mode: {mode}")
    writer = writer.foreachBatch(replace_snapshot).option("checkpointLocation", layout.checkpoint(f"gold_{mode}"))
    return _trigger(writer, trigger).start()


def start_quarantine(messages: DataFrame, layout: StreamLayout, trigger: dict | None = None) -> StreamingQuery:
    """Append messages whose rows silver drops, with their raw payload, to quarantine."""
    return append_stream(reject_rows(messages), layout.quarantine, layout.checkpoint("quarantine"), trigger)


def drain(query: StreamingQuery) -> None:
    """Wait for a query to finish (an ``availableNow`` run) and surface its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def run_medallion(spark: SparkSession, messages: DataFrame, layout: StreamLayout,
                  gold_mode: str = CUMULATIVE, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run bronze, then silver, then gold until the input is drained.

    Returns ``(layer, row_count)``: bronze and silver rows, and gold rows (one
    per category).  Running again after new input, or after a stop, resumes
    from the checkpoints without duplicates or loss.
    """
    drain(start_bronze(messages, layout, trigger))
    drain(start_silver(spark, layout, trigger, max_files_per_trigger))
    drain(start_gold(spark, layout, gold_mode, trigger, max_files_per_trigger))
    return layer_counts(spark, layout)


def start_medallion(spark: SparkSession, messages: DataFrame, layout: StreamLayout, gold_mode: str = CUMULATIVE,
                    trigger: dict | None = None, max_files_per_trigger: int | None = None) -> list[StreamingQuery]:
    """Start bronze, silver and gold side by side; each follows the layer before it.

    They run until stopped (see :func:`run_until_stopped`), by default with a
    micro-batch every ten seconds.  If one fails to start, the others stop.
    """
    trigger = trigger or CONTINUOUS_TRIGGER
    queries = []
    try:
        queries.append(start_bronze(messages, layout, trigger))
        queries.append(start_silver(spark, layout, trigger, max_files_per_trigger))
        queries.append(start_gold(spark, layout, gold_mode, trigger, max_files_per_trigger))
    except Exception:
        stop_all(queries)
        raise
    return queries


def stop_all(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.stop()


def run_until_stopped(queries: list[StreamingQuery], poll_seconds: int = 1) -> None:
    """Wait until any of ``queries`` stops or fails, stop the others and surface the error."""
    try:
        while all(query.isActive for query in queries):
            queries[0].awaitTermination(poll_seconds)
    finally:
        stop_all(queries)
    for query in queries:
        if query.exception() is not None:
            raise query.exception()


def catch_up(queries: list[StreamingQuery]) -> None:
    """Wait until every message received so far has passed all layers, given in order."""
    for query in queries:
        query.processAllAvailable()


def layer_counts(spark: SparkSession, layout: StreamLayout) -> DataFrame:
    """``(layer, row_count)`` for bronze, silver and gold; an empty layer counts 0."""
    parts = []
    for name, df in [("bronze", read_layer(spark, layout.bronze)), ("silver", read_layer(spark, layout.silver)),
                     ("gold", read_gold(spark, layout))]:
        if df is None:
            parts.append(spark.createDataFrame([(name, 0)], "layer string, row_count bigint"))
        else:
            parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("layer"),
                                                                               "row_count"))
    return reduce(DataFrame.unionByName, parts)
