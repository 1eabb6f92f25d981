"""Read the project's stored input tables (Parquet) with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import INPUT_TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table by name; the scan reads only the columns and row groups a plan needs."""
    schema = INPUT_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


class Inputs:
    """Lazy access to every input table below one folder: ``Inputs(spark, root).log_events``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
