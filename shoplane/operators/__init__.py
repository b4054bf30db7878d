"""DataFrame -> DataFrame operators: joins, marts, quality checks, exploration, lineage."""
