"""shoplane: sales analytics, data quality and lineage on Spark.

The library is a set of DataFrame -> DataFrame operators with I/O at the
edges.  It lands order, customer and product feeds, checks them, enriches
order lines into a sales fact, builds category, customer and product marts,
carries JSON order messages through bronze, silver and gold stream layers,
keeps dataset lineage as tables, and answers ad-hoc filter, search and sort
queries.  Operators never create or stop a session; the caller owns it.
"""

__version__ = "0.1.0"
