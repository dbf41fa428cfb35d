"""SQL access to the source tables: register them as views and run parameterised SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingmap.schemas import TABLE_SCHEMAS
from filingmap.sources.tables import read_table


def register_tables(spark: SparkSession, tables_dir: str, names: list[str] | None = None) -> None:
    """Create a temporary view for each source table, named after the table."""
    for name in names or list(TABLE_SCHEMAS):
        read_table(spark, tables_dir, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, tables_dir: str, statement: str, args: dict | None = None,
            names: list[str] | None = None) -> DataFrame:
    """Run a SQL statement over the source tables; ``args`` bind its named parameters (:name)."""
    register_tables(spark, tables_dir, names)
    return spark.sql(statement, args=args or {})
