"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pandas as pd

SQL_DIR = Path(__file__).resolve().parents[1] / "wayfarer" / "plans" / "sql"
TABLES = ["users", "calendar_events", "route_options", "route_legs", "bus_stops", "bus_arrivals", "train_alerts",
          "weather_forecast", "predictions", "payloads", "observations", "pipeline_runs",
          "alighting_polls"]


def duck(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = Path(root) / f"{t}.parquet"
        if p.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con.execute(sql).df()


def _norm_value(v):
    import numpy as np

    if v is None:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, np.ndarray):
        v = v.tolist()
    if isinstance(v, dict):
        return str({k: _norm_value(x) for k, x in sorted(v.items())})
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        try:
            ts = pd.Timestamp(v)
            if ts.tzinfo is not None:
                ts = ts.tz_convert("UTC").tz_localize(None)
            return ts.isoformat()
        except Exception:
            return str(v)
    if isinstance(v, (list, tuple)):
        return str([_norm_value(x) for x in v])
    try:
        from decimal import Decimal
        if isinstance(v, Decimal):
            return round(float(v), 6)
    except Exception:
        pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, root: str, sql: str, columns: list[str] | None = None):
    sp = spark_df.toPandas()
    dk = duck(root, sql)
    columns = columns or list(sp.columns)
    assert sorted(columns) == sorted(dk.columns) or set(columns) <= set(dk.columns), (list(sp.columns), list(dk.columns))
    a, b = rows(sp, columns), rows(dk, columns)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"\nspark={x}\nduck ={y}"


def sql_text(name: str) -> str:
    from wayfarer.plans.statements import statement

    return statement(name)
