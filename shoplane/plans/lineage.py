"""Lineage queries over the lineage log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplane.operators import lineage as ops
from shoplane.session import run_dir
from shoplane.sources.tables import read_table

#: The dataset every shop's revenue feeds, the subject of impact analysis.
SHARED_ROLLUP = "global/curated/revenue_rollup"

#: The edges recorded by the lineage log, as a SQL common table expression.
EDGES_CTE = """
triples AS (SELECT DISTINCT source, transformation, target FROM lineage_log
            WHERE source IS NOT NULL AND transformation IS NOT NULL AND target IS NOT NULL),
edges AS (SELECT 'Dataset' AS src_kind, source AS src, 'INPUT_TO' AS rel,
                 'Transformation' AS dst_kind, transformation AS dst FROM triples
          UNION
          SELECT 'Transformation', transformation, 'OUTPUT_TO', 'Dataset', target FROM triples)
"""


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.lineage_edges(read_table(spark, tables_dir, "lineage_log"))


def lineage_edges(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Record the lineage log into an edge store and return the stored edge set."""
    store = store or run_dir(spark, "lineage")
    return ops.record_lineage(spark, read_table(spark, tables_dir, "lineage_log"), store)


LINEAGE_EDGES_SQL = f"WITH {EDGES_CTE} SELECT * FROM edges"


def lineage_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every node of the lineage graph."""
    return ops.lineage_nodes(_edges(spark, tables_dir))


LINEAGE_NODES_SQL = f"""
WITH {EDGES_CTE}
SELECT src_kind AS kind, src AS name FROM edges UNION SELECT dst_kind, dst FROM edges
"""


def lineage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources, transformations and targets of the lineage graph."""
    return ops.lineage_summary(_edges(spark, tables_dir))


LINEAGE_SUMMARY_SQL = f"""
WITH {EDGES_CTE},
targets AS (SELECT DISTINCT dst AS name FROM edges WHERE rel = 'OUTPUT_TO'),
datasets AS (SELECT src AS name FROM edges WHERE src_kind = 'Dataset'
             UNION SELECT dst FROM edges WHERE dst_kind = 'Dataset')
SELECT 'target' AS role, name FROM targets
UNION ALL SELECT 'source', name FROM datasets WHERE name NOT IN (SELECT name FROM targets)
UNION ALL SELECT DISTINCT 'transformation', dst FROM edges WHERE dst_kind = 'Transformation'
"""


def lineage_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node names recorded under several spellings (case or surrounding spaces)."""
    return ops.name_variants(ops.lineage_nodes(_edges(spark, tables_dir)))


LINEAGE_NAME_VARIANTS_SQL = f"""
WITH {EDGES_CTE},
nodes AS (SELECT src_kind AS kind, src AS name FROM edges UNION SELECT dst_kind, dst FROM edges)
SELECT kind, lower(regexp_replace(name, '^\\s+|\\s+$', '', 'g')) AS canonical, COUNT(DISTINCT name) AS variants
FROM nodes GROUP BY 1, 2 HAVING COUNT(DISTINCT name) >= 2
"""

#: Dataset-to-dataset steps, for the recursive SQL checks of graph walks.
_LINKS_CTE = f"""
{EDGES_CTE},
links AS (SELECT DISTINCT i.src AS a, o.dst AS b FROM edges i JOIN edges o
          ON i.rel = 'INPUT_TO' AND o.rel = 'OUTPUT_TO' AND i.dst = o.src),
n AS (SELECT COUNT(*) + 1 AS cap FROM (SELECT a FROM links UNION SELECT b FROM links))
"""


def lineage_downstream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dataset derived from each dataset, with the fewest steps."""
    return ops.downstream(_edges(spark, tables_dir))


LINEAGE_DOWNSTREAM_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
walk(dataset, downstream, hops) AS (
  SELECT a, b, 1 FROM links
  UNION
  SELECT w.dataset, l.b, w.hops + 1 FROM walk w JOIN links l ON w.downstream = l.a
  WHERE w.hops < (SELECT cap FROM n))
SELECT dataset, downstream, CAST(MIN(hops) AS INTEGER) AS hops FROM walk GROUP BY 1, 2
"""


def lineage_upstream(spark: SparkSession, tables_dir: str, target: str = SHARED_ROLLUP) -> DataFrame:
    """Every dataset the shared revenue rollup depends on, with distance."""
    return ops.upstream(_edges(spark, tables_dir), target)


LINEAGE_UPSTREAM_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
walk(dataset, hops) AS (
  SELECT a, 1 FROM links WHERE b = '{SHARED_ROLLUP}'
  UNION
  SELECT l.a, w.hops + 1 FROM walk w JOIN links l ON l.b = w.dataset
  WHERE w.hops < (SELECT cap FROM n))
SELECT dataset, CAST(MIN(hops) AS INTEGER) AS hops FROM walk GROUP BY 1
"""


def lineage_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh order: each dataset's level in the lineage graph (null on cycles)."""
    return ops.levels(_edges(spark, tables_dir))


def stale_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Datasets that were refreshed before something they are derived from."""
    return ops.staleness(read_table(spark, tables_dir, "lineage_log"))


STALE_DATASETS_SQL = f"""
WITH RECURSIVE {_LINKS_CTE},
reach(dataset, upstream) AS (
  SELECT b, a FROM links
  UNION
  SELECT r.dataset, l.a FROM reach r JOIN links l ON l.b = r.upstream),
refreshed AS (
  SELECT target AS dataset, MAX(recorded_at) AS refreshed_at FROM lineage_log
  WHERE source IS NOT NULL AND transformation IS NOT NULL AND target IS NOT NULL GROUP BY target),
newest AS (
  SELECT reach.dataset, MAX(u.refreshed_at) AS newest_input_at
  FROM reach JOIN refreshed u ON u.dataset = reach.upstream GROUP BY reach.dataset)
SELECT dataset, refreshed_at, newest_input_at, COALESCE(newest_input_at > refreshed_at, FALSE) AS stale
FROM refreshed LEFT JOIN newest USING (dataset)
"""
