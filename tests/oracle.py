"""Compare a Spark DataFrame with the reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime
from collections import Counter
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["readings", "labs", "encounters", "resp_orders", "roster", "ledger", "label_catalogue"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, list):
        return tuple(v)
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(None if (not isinstance(v, (list, tuple, np.ndarray)) and pd.isna(v)) else v)
                         for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    pdf = pd.DataFrame([r.asDict(recursive=True) for r in sdf.collect()], columns=sdf.columns)
    return list(sdf.columns), rows(pdf)


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    pdf = duck(folder).sql(sql).df()
    return list(pdf.columns), rows(pdf)


def assert_same(sdf, folder: str, sql: str) -> int:
    s_cols, s_rows = spark_rows(sdf)
    d_cols, d_rows = duck_rows(folder, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if s_rows != d_rows:
        s_count, d_count = Counter(s_rows), Counter(d_rows)
        only_s = list((s_count - d_count).elements())[:5]
        only_d = list((d_count - s_count).elements())[:5]
        raise AssertionError(
            f"{len(s_rows)} spark rows vs {len(d_rows)} sql rows\nonly spark: {only_s}\nonly sql: {only_d}")
    return len(s_rows)
