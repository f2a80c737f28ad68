"""Helpers to compare Spark results with DuckDB statements and with expected rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ["ads_views", "product_views", "advertiser_ids", "topctr_results", "topproduct_results",
          "ads_views_landed", "product_views_landed"]


def normalize(value):
    """A hashable, order-stable form of a Spark or DuckDB value."""
    if isinstance(value, Row):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, float):
        return ("nan",) if math.isnan(value) else round(value, 12)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def spark_rows(df: DataFrame) -> list:
    return sorted((normalize(r) for r in df.collect()), key=repr)


def duck_rows(sql: str, data_dir: str, tables: dict[str, str] | None = None) -> list:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(data_dir, name + '.parquet')}')")
    for name, path in (tables or {}).items():
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return sorted((normalize(r) for r in rows), key=repr)


def assert_same_rows(actual: list, expected: list) -> None:
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if actual != expected:
        missing = [r for r in expected if r not in set(actual)][:5]
        extra = [r for r in actual if r not in set(expected)][:5]
        raise AssertionError(f"rows differ; missing {missing}; extra {extra}")


def schema_of(df: DataFrame) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
