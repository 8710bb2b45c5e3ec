"""Attaching small per-category statistics back onto large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from giftlens.plans.materialize import materialize


def attach_lookup(df: DataFrame, lookup: DataFrame, key: str | list[str], how: str = "left") -> DataFrame:
    """Join a per-category ``lookup`` onto ``df`` by ``key``. A NULL key matches nothing.

    The lookup is stored first, so that Spark knows its size when it plans the
    join: it broadcasts a small one, and ``df`` stays where it is. From an
    aggregate it would expect as many rows as ``df`` has and shuffle both,
    which brings all rows of a popular category together. A large lookup is still
    shuffled, and adaptive execution then splits any hot category.
    """
    return df.join(materialize(lookup, "lookup"), on=key, how=how)
