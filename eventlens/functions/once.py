"""Evaluate an expensive expression once per row, even when later filters reference it often.

The optimizer pushes a filter below the projection that defines its columns by
substituting each column with its defining expression.  For a JSON parse that
means one parse per reference.  Columns produced by a generator are never
substituted, so a filter stops above it: ``inline(array(struct(...)))``
evaluates the struct exactly once per row and exposes its fields as columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_once(df: DataFrame, **columns: Column) -> DataFrame:
    """``df`` plus the given columns, each evaluated once per row."""
    fields = [expr.alias(name) for name, expr in columns.items()]
    return df.select("*", F.inline(F.array(F.struct(*fields))))
