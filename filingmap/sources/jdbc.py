"""Relational reporting tables reached over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmap.schemas import FACT_COLUMNS


# Databases without a date type, as their JDBC addresses name them.
WITHOUT_DATES = ("sqlite",)


def append_fact(fact: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append fact rows to ``table``; databases without a date type get ISO text."""
    rows = fact.select(*FACT_COLUMNS)
    if url.removeprefix("jdbc:").split(":")[0] in WITHOUT_DATES:
        rows = rows.withColumn("date", F.date_format("date", "yyyy-MM-dd"))
    rows.write.jdbc(url, table, mode="append", properties=properties)


def read_fact(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """Load a fact table back into the cluster, its date text parsed."""
    df = spark.read.jdbc(url, table, properties=properties)
    return df.select(F.to_date(F.col("date").cast("string")).alias("date"), "cik",
                     F.col("count").cast("long"), "country_iso_code",
                     F.col("geoname_id").cast("long"))
