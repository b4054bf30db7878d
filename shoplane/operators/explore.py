"""Ad-hoc exploration of a dataset: filter, search, sort, project, page, export.

Everything stays one lazy plan: filters reach the scan, a sort followed by a
page plans as a distributed top-k, and only the page itself is collected by
the caller.  Search and sort see every column, also those the projection
drops.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ByteType, DateType, IntegerType, LongType, ShortType, StringType)

from shoplane.functions.ordering import number_rows, sort_keys, top_rows
from shoplane.functions.text import any_cell_matches, cell_text
from shoplane.sources.files import csv_scan_in_order, export_csv

#: Columns shown when no choice is given.
DEFAULT_COLUMN_COUNT = 6
#: Rows per page: default and allowed range.
DEFAULT_PAGE_SIZE = 20
PAGE_SIZE_RANGE = (5, 100)
#: Longest value list offered for a filter.
DISTINCT_VALUE_LIMIT = 500


def select_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Chosen columns in the chosen order; ``None`` keeps the first six, ``[]`` keeps all."""
    if columns is None:
        return df.select(*df.columns[:DEFAULT_COLUMN_COUNT])
    if not columns:
        return df
    return df.select(*columns)


def chart_series(df: DataFrame, label: str, value: str) -> DataFrame:
    """Two columns ``(label, value)`` for a bar or line chart, e.g. revenue per category."""
    return df.select(F.col(label).alias("label"), F.col(value).alias("value"))


def _typed_values(dtype, values: list[str]) -> list | None:
    """Values whose text is the canonical form of a value of ``dtype``.

    Comparing typed values lets Parquet skip row groups; a non-canonical text
    (``+5`` for 5) can never equal a cell's text, so dropping it is exact.
    """
    if isinstance(dtype, (ByteType, ShortType, IntegerType, LongType)):
        out = []
        for v in values:
            try:
                if str(int(v)) == v:
                    out.append(int(v))
            except ValueError:
                pass
        return out
    if isinstance(dtype, DateType):
        out = []
        for v in values:
            try:
                if datetime.date.fromisoformat(v).isoformat() == v:
                    out.append(datetime.date.fromisoformat(v))
            except ValueError:
                pass
        return out
    return None


def value_filter(df: DataFrame, column: str, values: list[str]) -> Column:
    """True where ``column``'s text is one of ``values``; null never matches."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, StringType):
        return F.col(column).isin(list(values))
    typed = _typed_values(dtype, list(values))
    if typed is not None:
        return F.col(column).isin(typed) if typed else F.lit(False)
    return cell_text(df, column).isin(list(values))


def filter_values(df: DataFrame, column: str, values: list[str] | None) -> DataFrame:
    """Rows whose ``column`` text equals one of ``values`` exactly; no values keeps all."""
    if not values:
        return df
    return df.where(value_filter(df, column, values))


def search_rows(df: DataFrame, text: str | None, columns: list[str] | None = None,
                literal: bool = False) -> DataFrame:
    """Rows where some cell's text matches ``text`` (a case-insensitive regex).

    Each cell is matched on its own; nulls never match; empty text keeps all.
    ``literal=True`` matches the text as plain characters.
    """
    if not text:
        return df
    return df.where(any_cell_matches(df, text, columns, literal=literal))


def distinct_values(df: DataFrame, column: str, limit: int = DISTINCT_VALUE_LIMIT) -> DataFrame:
    """The first ``limit`` distinct texts of ``column`` in code point order, with positions."""
    values = df.select(cell_text(df, column).alias("value")).where(F.col("value").isNotNull()).distinct()
    return top_rows(values, [F.col("value").asc()], limit)


def result_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, the rows a query matches before any page limit."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def sort_rows(df: DataFrame, column: str, descending: bool = True,
              tie_breakers: list[str] | None = None) -> DataFrame:
    """Every row with its ``position`` when sorted on ``column`` (nulls last both ways).

    Ties are broken by the other orderable columns, ascending, nulls last.
    Positions are assigned without moving all rows into one task.
    """
    return number_rows(df, sort_keys(df, column, descending, tie_breakers))


def check_page_size(n: int) -> int:
    low, high = PAGE_SIZE_RANGE
    if not low <= n <= high:
        raise ValueError(f"page size must be between {low} and {high}, got {n}")
    return n


def preview_rows(df: DataFrame, order: list[Column], n: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """The first page of ``df`` in ``order``, numbered from 1."""
    return top_rows(df, order, check_page_size(n))


def query_rows(df: DataFrame, filter_column: str | None = None, filter_values_: list[str] | None = None,
               search: str | None = None, sort_column: str | None = None,
               descending: bool = True) -> tuple[DataFrame, list[Column] | None]:
    """Filter, then search; returns the matching rows and the sort order to apply."""
    rows = filter_values(df, filter_column, filter_values_) if filter_column else df
    rows = search_rows(rows, search)
    order = sort_keys(df, sort_column, descending) if sort_column else None
    return rows, order


def explore(df: DataFrame, filter_column: str | None = None, filter_values_: list[str] | None = None,
            search: str | None = None, sort_column: str | None = None, descending: bool = True,
            columns: list[str] | None = None, n: int = DEFAULT_PAGE_SIZE) -> DataFrame:
    """An ad-hoc query in fixed order: filter, search, sort, choose columns, first page.

    The page is a distributed top-k over all columns; the projection comes
    last, so search and sort see the columns it drops.
    """
    rows, order = query_rows(df, filter_column, filter_values_, search, sort_column, descending)
    if order is None:
        order = sort_keys(df, df.columns[0], False)
    page = top_rows(rows, order, check_page_size(n))
    shown = select_columns(df, columns).columns
    return page.select("position", *shown)


def export_result(df: DataFrame, path: str, filter_column: str | None = None,
                  filter_values_: list[str] | None = None, search: str | None = None,
                  sort_column: str | None = None, descending: bool = True,
                  columns: list[str] | None = None, single_file: bool = False) -> DataFrame:
    """Export every matching row, sorted and projected, as CSV with a header.

    Replaces an earlier export at ``path``; returns the rows read back with
    the projection's types, in order (empty fields are nulls).  Part files are named in
    sort order; ``single_file`` merges them for a small download.
    """
    rows, order = query_rows(df, filter_column, filter_values_, search, sort_column, descending)
    shown = select_columns(df, columns).columns
    result = (rows.orderBy(*order) if order else rows).select(*shown)
    export_csv(result, path, single_file)
    return csv_scan_in_order(df.sparkSession, path, result.schema)
