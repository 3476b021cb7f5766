"""Run SQL in DuckDB over a folder of Parquet tables and compare row multisets."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb

TABLES = ["taxi_trips", "vendor_lookup", "rate_lookup", "payment_lookup", "zone_lookup"]


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else "nan"
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_rows, duck, label: str = "") -> None:
    a = normalise(tuple(r) for r in spark_rows)
    b = normalise(duck)
    if a != b:
        only_a = list((a - b).items())[:5]
        only_b = list((b - a).items())[:5]
        raise AssertionError(f"{label}: {sum((a - b).values())} rows only in Spark {only_a}; "
                             f"{sum((b - a).values())} only in DuckDB {only_b}")
