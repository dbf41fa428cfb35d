"""Deal the stored counts out to files so that reports on one company and on one city both read few of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmap.session import materialize, run_folder

# monotonically_increasing_id() holds the partition above this bit and the row's place within it below.
PARTITION_BIT = 33


def _positions(rows: DataFrame, *order: str | Column) -> DataFrame:
    """``rows`` with their ``position``, from 0, in the given order over all rows.

    Partitions by range are sorted side by side; only their sizes are needed to join up the numbers.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = materialize(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                              .withColumn("_at", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("_at", PARTITION_BIT)
    start, starts = 0, [F.lit(-1).cast("long"), F.lit(0).cast("long")]
    for number, count in sorted(sorted_rows.groupBy(part).count().collect()):  # one row a partition
        starts += [F.lit(number).cast("long"), F.lit(start).cast("long")]
        start += count
    place = F.col("_at").bitwiseAND(2**PARTITION_BIT - 1)
    return sorted_rows.withColumn("position", F.create_map(*starts)[part] + place).drop("_at")


def layout_by_city_and_company(counts: DataFrame, path: str | None = None, slices: int = 8) -> DataFrame:
    """Store the rows in ``slices`` x ``slices`` files of equal size; returns them with their ``file_no``.

    The rows are cut into slices by company, and each slice into files by city.
    So most companies lie in one slice, and most cities in one file of each. Rows are
    cut by number, not by key: a company with many rows spans several slices, and no file grows with it.
    """
    spark = counts.sparkSession
    path = path or run_folder(spark, "layout") + "/counts"
    total = counts.count()
    names = counts.columns
    by_company = _positions(counts, "cik", "geoname_id").withColumn(
        "slice", F.expr(f"position * {slices} DIV {max(total, 1)}")).drop("position")
    placed = _positions(by_company, "slice", "geoname_id", "cik")
    file_no = F.expr(f"CAST(position * {slices**2} DIV {max(total, 1)} AS INT)")
    (placed.select(*names, file_no.alias("file_no")).repartition(slices**2, "file_no")
     .sortWithinPartitions("file_no", "geoname_id", "cik").write.partitionBy("file_no").parquet(path))
    schema = placed.select(*names, file_no.alias("file_no")).schema
    return spark.read.schema(schema).parquet(path).select(*names, "file_no")
