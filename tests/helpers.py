"""Comparison helpers: Spark results against DuckDB over the same Parquet files."""

import math

import duckdb

from tierflow.sources.schemas import SCHEMAS


def duckdb_rows(root, sql):
    con = duckdb.connect()
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 4)
    if hasattr(v, "is_finite"):
        return round(float(v), 4)
    return v


def as_multiset(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]
