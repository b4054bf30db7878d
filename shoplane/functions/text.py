"""Text forms of cells, as filters and searches compare them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType


def cell_text(df: DataFrame, column: str) -> Column:
    """The standard SQL string form of a cell (dates as ``yyyy-MM-dd``); null stays null.

    Nested values are written as JSON; binary values are read as UTF-8.
    """
    dtype = df.schema[column].dataType
    col = F.col(column)
    if isinstance(dtype, StringType):
        return col
    if isinstance(dtype, (ArrayType, MapType, StructType)):
        return F.to_json(col)
    return col.cast("string")


def regex_flags(pattern: str, ignore_case: bool = True, literal: bool = False) -> str:
    """Build a Java regular expression, case-insensitive under Unicode rules by default."""
    body = "\\Q" + pattern.replace("\\E", "\\E\\\\E\\Q") + "\\E" if literal else pattern
    return ("(?iu)" if ignore_case else "") + body


def any_cell_matches(df: DataFrame, pattern: str, columns: list[str] | None = None,
                     ignore_case: bool = True, literal: bool = False) -> Column:
    """True when some cell's text contains a match; each cell is matched on its own.

    Null cells have no text and never match.  The OR over columns is a plain
    boolean expression, so it stays inside whole-stage code generation.
    """
    columns = list(columns or df.columns)
    regex = regex_flags(pattern, ignore_case, literal)
    tests = [F.coalesce(cell_text(df, c).rlike(regex), F.lit(False)) for c in columns]
    return reduce(lambda a, b: a | b, tests, F.lit(False))
