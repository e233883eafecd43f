"""Load the landed Parquet tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lotflow import schemas


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(schemas.LANDED[name]).parquet(os.path.join(base, f"{name}.parquet"))


class Tables:
    """Lazy access to the landed tables of one folder: ``Tables(spark, base).daily_bars``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.LANDED:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)


def read_csv_table(spark: SparkSession, path: str, schema) -> DataFrame:
    """A CSV table with a header line (watchlists, exported bars, earlier reports), typed by ``schema``."""
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)
