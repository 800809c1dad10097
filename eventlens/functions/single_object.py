"""Reading text that must hold exactly one JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def single_object(text: Column, schema: str, options: dict[str, str] | None = None) -> Column:
    """The JSON object in ``text`` as a struct of ``schema``; null if there is anything else or more.

    Spark's JSON reader stops after the first value and ignores what follows.
    The text is therefore read as the first of two elements of an array, where
    other text, a second object or a stray bracket shows.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"_end"}]')), f"array<struct<{schema}, _end: string>>",
                       options or {})
    both = F.transform(F.array(pair), lambda p: F.when((F.size(p) == 2) & (F.get(p, 1)["_end"] == "_end"), F.get(p, 0)))
    return F.get(both, 0)
