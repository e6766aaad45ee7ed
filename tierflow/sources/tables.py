"""Parquet tables of the report, read with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the report's tables under one folder: ``Tables(spark, root).bills``."""

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._overrides = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name in self._overrides:
            return self._overrides[name]
        return read_table(self.spark, self.root, name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy that serves ``df`` in place of table ``name``."""
        return Tables(self.spark, self.root, {**self._overrides, name: df})
