"""Dataset lineage kept as an edge table, and graph queries over it.

Each recording ``(source, transformation, target)`` gives two edges:
``Dataset source -INPUT_TO-> Transformation`` and
``Transformation -OUTPUT_TO-> Dataset target``.  Node identity is kind plus
exact name.  Graph walks are breadth-first over the bipartite graph, one
join per step, so a transformation with many inputs and outputs is crossed
edge by edge rather than expanded into all its input-output pairs.  Each
step's state is checkpointed to the shared folder, which keeps plans short
and lets a lost executor recompute only the current step.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from shoplane.session import shared_dir

DATASET = "Dataset"
TRANSFORMATION = "Transformation"
INPUT_TO = "INPUT_TO"
OUTPUT_TO = "OUTPUT_TO"
EDGE_COLUMNS = ["src_kind", "src", "rel", "dst_kind", "dst"]
EDGE_SCHEMA = "src_kind string, src string, rel string, dst_kind string, dst string"
TRIPLE = ["source", "transformation", "target"]
TRIPLE_SCHEMA = "source string, transformation string, target string"


def complete_triples(log: DataFrame) -> DataFrame:
    """Recordings with all three names present."""
    return log.where(F.col("source").isNotNull() & F.col("transformation").isNotNull()
                     & F.col("target").isNotNull())


def incomplete_triples(log: DataFrame) -> DataFrame:
    """Recordings with a null name, which are set aside instead of recorded."""
    return log.where(F.col("source").isNull() | F.col("transformation").isNull() | F.col("target").isNull())


def lineage_edges(log: DataFrame) -> DataFrame:
    """The distinct edges recorded by ``log``; repeated recordings add nothing."""
    triples = complete_triples(log).select(*TRIPLE).distinct()
    edges = triples.select(F.inline(F.array(
        F.struct(F.lit(DATASET).alias("src_kind"), F.col("source").alias("src"), F.lit(INPUT_TO).alias("rel"),
                 F.lit(TRANSFORMATION).alias("dst_kind"), F.col("transformation").alias("dst")),
        F.struct(F.lit(TRANSFORMATION).alias("src_kind"), F.col("transformation").alias("src"),
                 F.lit(OUTPUT_TO).alias("rel"), F.lit(DATASET).alias("dst_kind"),
                 F.col("target").alias("dst")))))
    return edges.distinct()


def read_edges(spark: SparkSession, store: str) -> DataFrame:
    """The stored edge set (distinct), empty when nothing was recorded yet."""
    return _recorded(spark, f"{store.rstrip('/')}/edges", EDGE_SCHEMA)


def read_set_aside(spark: SparkSession, store: str) -> DataFrame:
    """The distinct triples set aside for a null name."""
    return _recorded(spark, f"{store.rstrip('/')}/set_aside", TRIPLE_SCHEMA)


def _recorded(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The distinct rows of all recordings under ``folder``."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder).distinct()
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _write_new(rows: DataFrame, folder: str) -> None:
    """Write ``rows`` to ``folder`` unless there are none."""
    rows = _freeze(rows)
    if not rows.isEmpty():
        rows.write.parquet(folder)


def record_lineage(spark: SparkSession, log: DataFrame, store: str, set_aside: bool = True) -> DataFrame:
    """Merge the edges of ``log`` into the edge store at ``store``; return the store.

    Each recording writes the edges not yet stored to a folder of its own, and
    readers take the distinct edges of all folders.  So recording the same log
    again changes nothing and adds no file, and jobs that record at the same time
    lose no edge.
    Triples with a null name go to ``store/set_aside`` in the same way
    (``set_aside=False`` skips that write for logs known to be complete).
    """
    store = store.rstrip("/")
    recording = uuid.uuid4().hex
    _write_new(lineage_edges(log).join(read_edges(spark, store), on=EDGE_COLUMNS, how="left_anti"), f"{store}/edges/{recording}")
    if set_aside:
        triples = incomplete_triples(log).select(*TRIPLE).distinct().alias("new")
        known = read_set_aside(spark, store).alias("known")
        same = reduce(Column.__and__, [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in TRIPLE])
        _write_new(triples.join(known, same, "left_anti"), f"{store}/set_aside/{recording}")
    return read_edges(spark, store)


def lineage_nodes(edges: DataFrame) -> DataFrame:
    """Every ``(kind, name)`` at either end of an edge."""
    ends = edges.select(F.col("src_kind").alias("kind"), F.col("src").alias("name")).unionByName(
        edges.select(F.col("dst_kind").alias("kind"), F.col("dst").alias("name")))
    return ends.distinct()


def lineage_summary(edges: DataFrame) -> DataFrame:
    """``(role, name)``: targets (ends of OUTPUT_TO), sources (datasets never a target), transformations."""
    nodes = lineage_nodes(edges)
    targets = edges.where(F.col("rel") == OUTPUT_TO).select(F.col("dst").alias("name")).distinct()
    datasets = nodes.where(F.col("kind") == DATASET).select("name")
    sources = datasets.join(targets, "name", "left_anti")
    transformations = nodes.where(F.col("kind") == TRANSFORMATION).select("name")
    return reduce(DataFrame.unionByName, [
        targets.select(F.lit("target").alias("role"), "name"),
        sources.select(F.lit("source").alias("role"), "name"),
        transformations.select(F.lit("transformation").alias("role"), "name")])


def name_variants(nodes: DataFrame) -> DataFrame:
    """Node names equal up to case and surrounding white space, per kind."""
    canonical = F.lower(F.regexp_replace("name", r"(?U)^\s+|\s+$", ""))
    return (nodes.groupBy("kind", canonical.alias("canonical"))
            .agg(F.count_distinct("name").alias("variants"))
            .where(F.col("variants") >= 2))


def _inputs(edges: DataFrame) -> DataFrame:
    """(dataset, transformation) pairs: the dataset is an input of the transformation."""
    return edges.where(F.col("rel") == INPUT_TO).select(F.col("src").alias("dataset"),
                                                         F.col("dst").alias("transformation")).distinct()


def _outputs(edges: DataFrame) -> DataFrame:
    """(transformation, dataset) pairs: the transformation writes the dataset."""
    return edges.where(F.col("rel") == OUTPUT_TO).select(F.col("src").alias("transformation"),
                                                          F.col("dst").alias("dataset")).distinct()


def _freeze(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def downstream(edges: DataFrame) -> DataFrame:
    """``(dataset, downstream, hops)`` for every dataset reachable in one or more steps.

    Breadth-first from all datasets at once: step k follows the pairs found at
    step k-1 through the transformations they feed to the datasets those
    write, and keeps only pairs not found before, so ``hops`` is the fewest
    steps.  A transformation met again from the same origin can only lead to
    datasets already found, so no visited set is needed.  Each step's new
    pairs are checkpointed; the result is the union of the steps.
    """
    inputs = _freeze(_inputs(edges))
    writes = _freeze(_outputs(edges).withColumnRenamed("dataset", "reached"))
    frontier = _freeze(inputs.join(writes, "transformation")
                       .select(F.col("dataset").alias("origin"), "reached").distinct())
    steps = [frontier.withColumn("hops", F.lit(1))]
    hop = 1
    while not frontier.isEmpty():
        hop += 1
        found = _union_all([s.select("origin", "reached") for s in steps])
        reached = (frontier.join(inputs, frontier["reached"] == inputs["dataset"])
                   .select("origin", "transformation").distinct()
                   .join(writes, "transformation").select("origin", "reached").distinct()
                   .join(found, ["origin", "reached"], "left_anti"))
        frontier = _freeze(reached)
        steps.append(frontier.withColumn("hops", F.lit(hop)))
    return _union_all(steps).select(F.col("origin").alias("dataset"), F.col("reached").alias("downstream"),
                                    F.col("hops").cast("int").alias("hops"))


def upstream(edges: DataFrame, target: str) -> DataFrame:
    """``(dataset, hops)`` for every dataset from which ``target`` can be reached."""
    inputs = _freeze(_inputs(edges))
    outputs = _freeze(_outputs(edges))
    spark = edges.sparkSession
    frontier = spark.createDataFrame([(target,)], "dataset string")
    steps: list[DataFrame] = []
    hop = 0
    while not frontier.isEmpty():
        hop += 1
        found = (_union_all([s.select("dataset") for s in steps]) if steps
                 else spark.createDataFrame([], "dataset string"))
        feeding = (frontier.join(outputs, "dataset").select("transformation").distinct()
                   .join(inputs, "transformation").select("dataset").distinct()
                   .join(found, "dataset", "left_anti"))
        frontier = _freeze(feeding)
        steps.append(frontier.withColumn("hops", F.lit(hop)))
    return _union_all(steps).select("dataset", F.col("hops").cast("int").alias("hops"))


def levels(edges: DataFrame) -> DataFrame:
    """``(dataset, level)``: 0 with no dependencies, else 1 + the largest level it depends on.

    Levels are assigned in rounds: a transformation is ready once all its
    inputs have levels, a dataset once all transformations writing it are
    ready.  Datasets on a cycle, or depending on one, never become ready and
    get a null level.
    """
    inputs = _freeze(_inputs(edges))
    outputs = _freeze(_outputs(edges))
    datasets = _freeze(lineage_nodes(edges).where(F.col("kind") == DATASET).select(F.col("name").alias("dataset")))
    roots = datasets.join(outputs.select("dataset").distinct(), "dataset", "left_anti").withColumn("level", F.lit(0))
    assigned = _freeze(roots)
    count = assigned.count()
    while True:
        ready_t = (inputs.join(assigned, "dataset", "left")
                   .groupBy("transformation")
                   .agg(F.count_if(F.col("level").isNull()).alias("_missing"), F.max("level").alias("_level"))
                   .where(F.col("_missing") == 0).select("transformation", "_level"))
        produced = (outputs.join(ready_t, "transformation", "left")
                    .groupBy("dataset")
                    .agg(F.count_if(F.col("_level").isNull()).alias("_missing"), F.max("_level").alias("_level"))
                    .where(F.col("_missing") == 0)
                    .select("dataset", (F.col("_level") + 1).alias("level")))
        nxt = _freeze(roots.unionByName(produced))
        new_count = nxt.count()
        if new_count == count:
            break
        assigned, count = nxt, new_count
    return datasets.join(assigned, "dataset", "left").select("dataset", F.col("level").cast("int").alias("level"))


def staleness(log: DataFrame) -> DataFrame:
    """``(dataset, refreshed_at, newest_input_at, stale)`` for every dataset that ``log`` has as a target.

    A dataset was refreshed when it was last recorded as a target.  It is stale if
    anything it is derived from, directly or indirectly, was refreshed later.  The
    latest time moves along the edges, one step for each transformation, until
    nothing changes; so cycles end and no pairs of datasets are stored.  On a cycle a
    dataset is derived from itself.
    """
    edges = lineage_edges(log)
    inputs, outputs = _freeze(_inputs(edges)), _freeze(_outputs(edges))
    refreshed = _freeze(complete_triples(log).groupBy(F.col("target").alias("dataset")).agg(F.max("recorded_at").alias("refreshed_at")))
    found = refreshed.withColumn("newest_input_at", F.lit(None).cast("timestamp"))
    moved = found
    while not moved.isEmpty():
        passed = (moved.select("dataset", F.greatest("refreshed_at", "newest_input_at").alias("at"))
                  .join(inputs, "dataset").groupBy("transformation").agg(F.max("at").alias("at"))
                  .join(outputs, "transformation").groupBy("dataset").agg(F.max("at").alias("at")))
        later = F.col("at").isNotNull() & (F.col("newest_input_at").isNull() | (F.col("at") > F.col("newest_input_at")))
        step = _freeze(found.join(passed, "dataset", "left").select(
            "dataset", "refreshed_at", F.greatest("newest_input_at", "at").alias("newest_input_at"), later.alias("moved")))
        found, moved = step.drop("moved"), step.where("moved").drop("moved")
    return found.withColumn("stale", F.coalesce(F.col("newest_input_at") > F.col("refreshed_at"), F.lit(False)))
