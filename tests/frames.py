"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import duckdb

TABLES = (
    "change_rows", "change_feed", "dead_letters", "crm_records", "property_maps",
    "pipeline_stages", "invoice_snapshot", "sync_state", "status_observations", "send_attempts",
    "transition_log",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _numeric(x):
    if isinstance(x, float) and x.is_integer():
        return int(x)
    if isinstance(x, list):
        return [_numeric(i) for i in x]
    if isinstance(x, dict):
        return {k: _numeric(i) for k, i in x.items()}
    return x


def _norm(v, json_cols_value=False):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if json_cols_value:
        try:
            return ("json", json.dumps(_numeric(json.loads(v)), sort_keys=True))
        except Exception:
            return v
    return v


def spark_rows(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(_norm(r[c], c in json_cols) for c in cols))
    return cols, out


def duck_rows(con, sql, json_cols=()):
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    out = []
    for r in rel.fetchall():
        out.append(tuple(_norm(v, c in json_cols) for c, v in zip(cols, r)))
    return cols, out


def diff(df, con, sql, json_cols=()):
    """Return a message describing the difference, or None when both agree as multisets."""
    scols, srows = spark_rows(df, json_cols)
    dcols, drows = duck_rows(con, sql, json_cols)
    if scols != dcols:
        return f"columns differ: spark={scols} duckdb={dcols}"
    a, b = Counter(srows), Counter(drows)
    if a == b:
        return None
    only_s = list((a - b).elements())[:5]
    only_d = list((b - a).elements())[:5]
    return f"rows differ ({len(srows)} vs {len(drows)}): spark-only={only_s} duckdb-only={only_d}"
