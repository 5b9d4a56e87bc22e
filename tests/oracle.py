"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["ratings", "movie_lines", "rating_lines", "grading_list", "preferences", "grade_answers"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return ("~null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("~null",)
        return round(v, 6) + 0.0
    if isinstance(v, (pd.Timestamp,)):
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(x, (list, tuple, str)) and pd.isna(x)) else x) for x in rec))
    return sorted(out, key=repr)


def assert_same(spark_df, data_dir: str, sql: str) -> int:
    """Spark rows equal DuckDB rows as a bag, floats to 6 places; returns the row count."""
    got = spark_df.toPandas()
    want = duck(data_dir, sql)
    cols = list(got.columns)
    assert sorted(cols) == sorted(want.columns), (cols, list(want.columns))
    g, w = rows_of(got, cols), rows_of(want, cols)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from DuckDB"
    for a, b in zip(g, w):
        assert a == b, f"first difference: spark {a} vs duckdb {b}"
    return len(g)
