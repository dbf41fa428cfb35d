"""Spike alerts: a company's daily requests well above its recent level.

Each micro-batch adds its per-(day, company) line counts to a partial-counts
table under its own batch id (a replayed batch overwrites its own part). The
days it touched, and the seven days after each (whose baselines they feed),
are then re-evaluated from all partial counts and replaced whole in the alert
table, so the final alerts never depend on the order files arrive in.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filingmap.functions.normalise import file_day, repair_cik
from filingmap.sources.day_table import DayTable
from filingmap.streaming.common import log_stream, run_available

ALERTS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("cik_norm", T.StringType()),
    T.StructField("lines", T.LongType()), T.StructField("baseline", T.DoubleType()),
])
BASELINE_DAYS = 7


def daily_company_lines(lines: DataFrame) -> DataFrame:
    """(day, cik_norm, lines) with day from the file name; NULL keys dropped."""
    return (lines.select(file_day("source_file").alias("day"),
                         repair_cik("cik", "accession").alias("cik_norm"))
            .where(F.col("day").isNotNull() & F.col("cik_norm").isNotNull())
            .groupBy("day", "cik_norm").agg(F.count(F.lit(1)).alias("lines")))


def spike_alerts(daily: DataFrame, min_lines: int = 20, factor: float = 3.0) -> DataFrame:
    """Rows of (day, cik_norm, lines, baseline) where lines >= min_lines and >= factor x baseline.

    baseline = the company's mean daily lines over the 7 calendar days before,
    missing days counting 0. The window holds one company's days.
    """
    before = (Window.partitionBy("cik_norm").orderBy(F.unix_date("day"))
              .rangeBetween(-BASELINE_DAYS, -1))
    baseline = F.coalesce(F.sum("lines").over(before), F.lit(0)) / F.lit(float(BASELINE_DAYS))
    scored = daily.select("day", "cik_norm", F.col("lines").cast("long"), baseline.alias("baseline"))
    return scored.where((F.col("lines") >= min_lines) & (F.col("lines") >= factor * F.col("baseline")))


def run_spike_alerts(spark: SparkSession, source: str, partials_path: str, alerts_path: str,
                     checkpoint: str, min_lines: int = 20,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Process all available files and return the alert table."""
    alerts = DayTable(spark, alerts_path, ALERTS, "day", sort_cols=["cik_norm"])

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        part = daily_company_lines(batch).withColumn("batch_id", F.lit(batch_id))
        # Partitioned by (day, batch): a replayed batch overwrites only its own
        # parts, and re-evaluating a few days reads only those days.
        (part.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day", "batch_id").parquet(partials_path))
        files = spark.read.parquet(partials_path).inputFiles()
        marker = f"/batch_id={batch_id}/"
        touched = sorted({date.fromisoformat(f.split("/day=", 1)[1].split("/", 1)[0])
                          for f in files if marker in f})
        if not touched:
            return
        # Touched days and the days whose baseline they enter: a short list of dates.
        affected = sorted({d + timedelta(days=i) for d in touched for i in range(BASELINE_DAYS + 1)})
        lo, hi = affected[0] - timedelta(days=BASELINE_DAYS), affected[-1]
        daily = (spark.read.parquet(partials_path)
                 .where(F.col("day").between(F.lit(lo), F.lit(hi)))
                 .groupBy("day", "cik_norm").agg(F.sum("lines").alias("lines")))
        fresh = spike_alerts(daily, min_lines).where(F.col("day").isin(affected))
        alerts.replace_days(fresh, affected)

    query = (log_stream(spark, source, max_files_per_trigger).writeStream
             .foreachBatch(per_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    run_available(query)
    return alerts.read()
