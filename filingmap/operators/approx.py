"""Approximate aggregates: distinct addresses by sketch, heavy hitters by summary.

Distinct counts use DataSketches HLL (``hll_sketch_agg``), which is mergeable
across partitions, keeps a fixed few kilobytes per group, and counts small
groups exactly (its coupon list holds every value until the group grows).

Top companies use DataSketches frequent items (``approx_top_k``), which are
mergeable too and keep a bounded number of companies per month. An estimate is
never below the exact count, and above it by at most 3.5 / tracked of the
month's lines. With 8 * k companies tracked that is less than 1 / (k + 1), below
0.1% for k = 1000, and only these summaries cross the network.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmap.functions.dates import month_start
from filingmap.functions.normalise import file_day, mask_ip, repair_cik

HLL_LG_K = 12  # 4096 buckets: about 1.6% relative standard error
SUMMARY_SIZE = 1000


def distinct_addresses_per_month(lines: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """(month, cik_norm, addresses_est, lines) with an HLL estimate of distinct ip_net."""
    keyed = (lines.select(month_start(file_day("source_file")).alias("month"),
                          mask_ip("ip").alias("ip_net"),
                          repair_cik("cik", "accession").alias("cik_norm"))
             .where(F.col("ip_net").isNotNull() & F.col("cik_norm").isNotNull()))
    return (keyed.groupBy("month", "cik_norm")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("ip_net", lg_k)).alias("addresses_est"),
                 F.count(F.lit(1)).alias("lines")))


def approx_top_companies(lines: DataFrame, share: float = 0.01, limit: int = 100,
                         k: int = SUMMARY_SIZE) -> DataFrame:
    """Per month, up to ``limit`` companies whose estimated lines exceed ``share`` of the month.

    Every company above the share appears; estimates lie in
    [exact, exact + month_lines / (k + 1)].
    """
    keyed = (lines.select(month_start(file_day("source_file")).alias("month"),
                          repair_cik("cik", "accession").alias("cik_norm"))
             .where(F.col("month").isNotNull() & F.col("cik_norm").isNotNull()))
    # Enough counters that no company above the share can be missed.
    tracked = 8 * max(k, limit, math.ceil(1 / share))
    top = keyed.groupBy("month").agg(F.count(F.lit(1)).alias("month_lines"),
                                     F.expr(f"approx_top_k(cik_norm, {limit}, {tracked})").alias("top"))
    return (top.select("month", "month_lines", F.inline("top").alias("cik_norm", "lines_est"))
            .where(F.col("lines_est") > F.col("month_lines") * share)
            .select("month", "cik_norm", F.col("lines_est").cast("long")))
