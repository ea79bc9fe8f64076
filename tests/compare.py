"""Compare a Spark DataFrame with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ("dma_zones", "anomaly_schedule", "zone_readings", "feed_lines", "zone_links", "flow_logs")


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    """One comparable Python value; null and NaN both become None because
    pandas shows a null double as NaN on both sides."""
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    return [tuple(_norm(x) for x in rec) for rec in df[list(columns)].itertuples(index=False, name=None)]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.5f}"))
        else:
            out.append((1, str(v)[:10] if hasattr(v, "isoformat") else str(v)))
    return tuple(out)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return a == b
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) == 10 or len(str(b)) == 10 else a == b
    return a == b


def diff(spark_df, duck: pd.DataFrame, tol: float = 1e-9, key=None) -> str | None:
    """None when equal as multisets of rows (floats within ``tol``)."""
    columns = list(spark_df.columns)
    left = spark_df.toPandas()
    if list(duck.columns) != columns:
        return f"columns differ: {columns} vs {list(duck.columns)}"
    a = sorted(rows(left, columns), key=_key)
    b = sorted(rows(duck, columns), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} vs duckdb {len(b)}"
    for ra, rb in zip(a, b):
        if not all(_close(x, y, tol) for x, y in zip(ra, rb)):
            return f"first differing row: spark {ra} vs duckdb {rb}"
    return None
