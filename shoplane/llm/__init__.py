"""Operators that turn raw web pages and documents into training sequences.

Each module holds one operator on DataFrames; :mod:`shoplane.llm.queries`
applies them to stored tables.  Nothing else in the library imports this
subpackage.
"""
