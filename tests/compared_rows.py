"""Rows of a DataFrame in a form that tests can compare."""

from __future__ import annotations


def rows(df):
    """Collected rows as sorted tuples, for order-free comparison."""
    return sorted((tuple(r) for r in df.collect()), key=repr)
