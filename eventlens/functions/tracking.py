"""Tolerant parsing of app tracking messages.

A tracking message value is JSON of the form
``{"basicProp": {...}, "properties": {...}}``.  Producers disagree on types
(``user_id`` and ``_datetime`` arrive as numbers or as quoted strings), so every
leaf is read as text: Spark's JSON reader writes a number into a string field
as its digits.  Sub-objects of another type, JSON text in quotes included, are null.

Each message gets a ``status``, checked in this order:

``null_message``  the value is null
``malformed``     the value is not exactly one JSON object (truncated text, blanks,
                  plain words, arrays, the literal ``null``, text after the object)
``missing_part``  ``basicProp`` or ``properties`` is absent, null or not an object
``no_user``       ``basicProp.user_id`` is absent or null
``no_version``    ``properties._app_version`` is absent, null or empty
``ok``            otherwise
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.once import with_once
from eventlens.functions.single_object import single_object
from eventlens.functions.text import digits_to_long

# Field names of the two sub-objects, in the producer's declaration order.
BASIC_FIELDS = ["id", "distinct_id", "event_code", "user_id", "_datetime", "_date"]
PROPERTY_FIELDS = [
    "_lib_version", "_os", "_carrier", "_city", "_os_version", "_province", "_title", "_lib",
    "_app_version", "_country", "_district", "_app_name", "_model", "_network_type", "_url", "_geo",
]

STATUSES = ["null_message", "malformed", "missing_part", "no_user", "no_version", "ok"]


def _struct_of_strings(fields: list[str]) -> str:
    return "struct<" + ", ".join(f"`{f}`: string" for f in fields) + ">"


def parse_tracking(df: DataFrame, value_col: str = "value",
                   basic: list[str] | None = None, props: list[str] | None = None) -> DataFrame:
    """Add ``status``, ``bp`` (basicProp) and ``pr`` (properties) to raw messages.

    ``basic`` and ``props`` narrow the parsed fields to what a job needs, so the
    parser skips the rest (some ``_url`` values run to kilobytes).  ``bp`` and
    ``pr`` are null unless the corresponding part is a JSON object.
    """
    basic = basic or BASIC_FIELDS
    props = props or PROPERTY_FIELDS
    value = F.col(value_col)
    schema = f"basicProp: {_struct_of_strings(basic)}, properties: {_struct_of_strings(props)}"
    out = with_once(df, _top=single_object(value, schema)).select(
        "*", F.col("_top").isNotNull().alias("_is_obj"),
        (F.col("_top.basicProp").isNotNull() & F.col("_top.properties").isNotNull()).alias("_parts_ok"),
        F.col("_top.basicProp").alias("bp"), F.col("_top.properties").alias("pr"))
    status = (
        F.when(value.isNull(), F.lit("null_message"))
        .when(~F.col("_is_obj"), F.lit("malformed"))
        .when(~F.col("_parts_ok"), F.lit("missing_part"))
    )
    if "user_id" in basic:
        status = status.when(F.col("bp.user_id").isNull(), F.lit("no_user"))
    if "_app_version" in props:
        version = F.col("pr._app_version")
        status = status.when(version.isNull() | (version == ""), F.lit("no_version"))
    out = out.withColumn("status", status.otherwise(F.lit("ok")))
    return out.drop("_top", "_is_obj")


def valid_tracking(df: DataFrame, **kwargs) -> DataFrame:
    """Messages whose value is an object holding both sub-objects (any later status)."""
    return parse_tracking(df, **kwargs).where(F.col("_parts_ok")).drop("_parts_ok")


def event_ms(datetime_text: Column) -> Column:
    """``_datetime`` as epoch ms when it is an integer number or a digit string, else null."""
    return digits_to_long(datetime_text)
