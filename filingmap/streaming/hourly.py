"""Hourly request counts per country, kept current from the arriving log.

The stream joins each line to a static address directory: one row per /24
network start address that some block places in a city, built once from the
flattened blocks and stored as a table (at most 2^24 rows, whatever the log
size). Masked addresses always end in '.0', so the lookup is a single
equi-join on the address's leading 24 bits. Each micro-batch is counted per
hour and network before the lookup, and its counts are stored under its own
batch id (a replayed batch overwrites its own part); the table is their sum.
Late lines, even a day late, simply add to their own hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmap.functions.dates import strict_date
from filingmap.functions.ipv4 import ipv4_to_long
from filingmap.functions.normalise import mask_ip, repair_cik
from filingmap.operators import geo
from filingmap.streaming.common import log_stream, run_available


def address_directory(blocks: DataFrame) -> DataFrame:
    """(net24, geoname_id): the city of address net24 * 256 for every such address in a city.

    Ranges are first cut at /16 boundaries and then expanded to /24 starts, so
    no row expands into more than 65,536 (then 256) values, however wide its block.
    """
    ranges = geo.flatten_blocks(blocks).where(F.col("geoname_id").isNotNull())
    pieces = ranges.select(
        "first_ip", "last_ip", "geoname_id",
        F.explode(F.sequence(F.shiftright("first_ip", 16), F.shiftright("last_ip", 16))).alias("b16"))
    lo_ip = F.greatest(F.col("first_ip"), F.shiftleft(F.col("b16"), 16))
    hi_ip = F.least(F.col("last_ip"), F.shiftleft(F.col("b16") + 1, 16) - 1)
    lo = F.ceil(lo_ip / 256).cast("long")
    hi = F.floor(hi_ip / 256).cast("long")
    return (pieces.where(lo <= hi)
            .select(F.explode(F.sequence(lo, hi)).alias("net24"), "geoname_id"))


def event_hour(lines: DataFrame) -> F.Column:
    stamp = F.try_to_timestamp(F.concat_ws(" ", "date", "time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    ok = strict_date("date").isNotNull() & F.col("time").rlike(r"^\d{2}:\d{2}:\d{2}$")
    return F.date_trunc("hour", F.when(ok, stamp))


def country_counts(lines: DataFrame, directory: DataFrame, locations: DataFrame) -> DataFrame:
    """(hour, country_iso_code, lines) over the lines that the rollup would place in a known city."""
    ip_long = ipv4_to_long(mask_ip("ip"))
    keyed = (lines.select(event_hour(lines).alias("hour"),
                          F.shiftright(ip_long, 8).alias("net24"),
                          repair_cik("cik", "accession").alias("cik_norm"))
             .where(F.col("hour").isNotNull() & F.col("net24").isNotNull()
                    & F.col("cik_norm").isNotNull())
             .groupBy("hour", "net24").agg(F.count(F.lit(1)).alias("lines")))
    return (keyed.join(directory, "net24")
            .join(geo.location_countries(locations), "geoname_id")
            .groupBy(F.col("hour").cast("timestamp_ntz").alias("hour"), "country_iso_code")
            .agg(F.sum("lines").alias("lines")))


def hourly_country_counts(spark: SparkSession, source: str, blocks: DataFrame,
                          locations: DataFrame, directory_path: str, out_path: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Run the stream over all available files and return (hour, country_iso_code, lines)."""
    address_directory(blocks).write.mode("overwrite").parquet(directory_path)
    directory = spark.read.parquet(directory_path)

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        (country_counts(batch, directory, locations)
         .write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}"))

    query = (log_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(count_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    run_available(query)
    return (spark.read.parquet(out_path).groupBy("hour", "country_iso_code")
            .agg(F.sum("lines").alias("lines")))
