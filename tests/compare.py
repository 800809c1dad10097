"""Result comparison helpers: Spark DataFrames against DuckDB SQL or row lists."""

from __future__ import annotations

import math
from datetime import date, datetime, timezone

import duckdb

TABLES = ["track_msgs", "order_msgs", "goods_msgs", "behavior_lines", "amount_lines",
          "score_rows", "cohort_changes"]


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, date):
        return ("d", v.isoformat())
    if isinstance(v, float):
        if math.isnan(v):
            return ("f", "nan")
        return ("f", round(v, 6))
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("f", float(round(v, 6)))
    if v is None:
        return ("n", None)
    return ("s", str(v))


def _close(a, b) -> bool:
    if a[0] == "f" and b[0] == "f" and isinstance(a[1], float) and isinstance(b[1], float):
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(cols_a, rows_a, cols_b, rows_b, label: str = ""):
    assert [c.lower() for c in cols_a] == [c.lower() for c in cols_b], f"{label}: columns {cols_a} vs {cols_b}"
    na = sorted((tuple(_norm(v) for v in r) for r in rows_a), key=repr)
    nb = sorted((tuple(_norm(v) for v in r) for r in rows_b), key=repr)
    assert len(na) == len(nb), f"{label}: {len(na)} rows vs {len(nb)} rows"
    for ra, rb in zip(na, nb):
        assert all(_close(x, y) for x, y in zip(ra, rb)), f"{label}: first difference {ra} vs {rb}"


def assert_matches_sql(df, folder: str, sql: str, label: str = ""):
    cols_a, rows_a = spark_rows(df)
    cols_b, rows_b = duck_rows(folder, sql)
    assert_same_rows(cols_a, rows_a, cols_b, rows_b, label)
