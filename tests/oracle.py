"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd

TABLES = ["seasons", "teams", "seeds", "regular_games", "tourney_games", "ordinals", "submission"]


def duck(base_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con.execute(sql).fetch_df()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows(pdf: pd.DataFrame, cols: list[str], digits: int) -> Counter:
    pdf = pdf[cols].astype(object).where(pdf[cols].notna(), None)
    return Counter(tuple(_norm(v, digits) for v in r) for r in pdf.itertuples(index=False, name=None))


def diff(spark_df, base_dir: str, sql: str, digits: int = 6) -> tuple[int, int, list, list]:
    """(spark rows, duckdb rows, rows only in Spark, rows only in DuckDB)."""
    s = spark_df.toPandas()
    d = duck(base_dir, sql)
    cols = list(s.columns)
    missing = [c for c in cols if c not in d.columns]
    if missing:
        raise AssertionError(f"oracle lacks columns {missing}")
    a, b = rows(s, cols, digits), rows(d, cols, digits)
    return sum(a.values()), sum(b.values()), list((a - b).elements())[:5], list((b - a).elements())[:5]
