"""Incremental rollup: keep the daily fact current as log files land.

Each micro-batch only tells which file days were touched. Those days are
recomputed from all their landed lines (a batch read of the landed files,
filtered on the file names, so the scan prunes) and replaced whole in the
fact. A day split over batches, or landing after later days, is therefore
never overwritten by a partial count, and a replayed batch rewrites the same
days with the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmap.functions.normalise import day_of_file
from filingmap.operators import rollup
from filingmap.sources.fact_store import FactStore
from filingmap.streaming.common import landed_csv_stream, log_stream, run_available


def recompute_days(spark: SparkSession, landed: DataFrame, files: list[str], blocks: DataFrame,
                   locations: DataFrame, store: FactStore) -> None:
    """Rebuild the days of ``files`` from every landed line of those files and replace them."""
    lines = landed.where(F.col("source_file").isin(files))
    days = [d for d in (day_of_file(f) for f in files) if d]
    store.replace_days(rollup.backfill_rollup(lines, blocks, locations), days=days)


def start_incremental_rollup(spark: SparkSession, landed_path: str, landed: Callable[[], DataFrame],
                             blocks: DataFrame, locations: DataFrame, fact_path: str,
                             checkpoint: str, max_files_per_trigger: int | None = None,
                             available_now: bool = True, landed_format: str = "parquet"):
    """Start the stream; ``landed`` reads the same landed files as a batch.

    It is called again for every micro-batch, since a DataFrame keeps the list
    of files it was made with and would miss those that land later.

    ``landed_format`` is "parquet" for landed line tables or "csv" for the
    gzip CSV day files.
    """
    store = FactStore(spark, fact_path)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        # One entry per file of the batch: bounded by maxFilesPerTrigger.
        files = [r[0] for r in batch.select("source_file").distinct().collect()]
        if files:
            recompute_days(spark, landed(), files, blocks, locations, store)

    source = (landed_csv_stream(spark, landed_path, max_files_per_trigger) if landed_format == "csv"
              else log_stream(spark, landed_path, max_files_per_trigger))
    writer = (source.select("source_file")
              .writeStream.foreachBatch(per_batch).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def incremental_rollup(spark: SparkSession, landed_path: str, landed: Callable[[], DataFrame], blocks: DataFrame,
                       locations: DataFrame, fact_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None,
                       landed_format: str = "parquet") -> DataFrame:
    """Process every file not yet processed, then return the stored fact."""
    run_available(start_incremental_rollup(spark, landed_path, landed, blocks, locations, fact_path,
                                           checkpoint, max_files_per_trigger,
                                           landed_format=landed_format))
    return FactStore(spark, fact_path).read()
