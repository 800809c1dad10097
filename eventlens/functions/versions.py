"""Comparison of dotted version strings such as ``2.1.3``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMERIC_VERSION = r"^[0-9]+(\.[0-9]+)*\z"


def version_parts(v: Column) -> Column:
    """The dot-separated parts as an array of BIGINT, or null unless every part is an integer."""
    parts = F.transform(F.split(v, r"\."), lambda x: x.try_cast("bigint"))
    ok = v.rlike(_NUMERIC_VERSION) & ~F.exists(parts, lambda x: x.isNull())
    return F.when(ok, parts)


def is_downgrade(new: Column, old: Column) -> Column:
    """Whether ``new`` is lower than ``old``, part by part as integers, left to right.

    False when either version has a part that is not an integer.
    """
    a, b = version_parts(new), version_parts(old)
    return F.coalesce(a < b, F.lit(False))
