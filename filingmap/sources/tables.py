"""Loading the source tables of a deployment from a folder of Parquet files.

Each table lives at ``<folder>/<name>.parquet`` and is read with its declared
schema, so a drifted file fails loudly instead of being re-inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingmap.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


class Tables:
    """Lazy accessors for the source tables in one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)
