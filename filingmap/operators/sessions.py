"""Visitor sessions: each address's requests split where it idles more than 30 minutes.

A bulk downloader can hold a large share of all lines, so sessions are never
built with one window over an address's whole history. Instead:

1. lines are pre-aggregated per (address, second, company);
2. inside each (address, hour) bucket a window finds local sessions;
3. local sessions (at most a few per address-hour) are chained across
   buckets with a window per address, which sees one row per local session;
4. lines are mapped to their final session through a join on
   (address, hour, local session), and companies are counted per session
   with a distinct aggregate that is pre-aggregated on the map side.

The local sessions feed both the chaining and the final join, so they are
written once as a table in the session's shared checkpoint folder instead
of being recomputed from the log for each use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingmap.functions.ipv4 import is_valid_ipv4
from filingmap.functions.normalise import mask_ip, repair_cik
from filingmap.session import materialize

GAP_SECONDS = 30 * 60


def visitor_sessions(lines: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """(ip_net, start, end, lines, companies) per session of each valid masked address."""
    ts = F.try_to_timestamp(F.concat_ws(" ", "date", "time"), F.lit("yyyy-MM-dd HH:mm:ss"))
    base = (lines.select(mask_ip("ip").alias("ip_net"),
                         F.when(F.col("date").isNotNull() & F.col("time").isNotNull(), ts).alias("ts"),
                         repair_cik("cik", "accession").alias("cik_norm"))
            .where(is_valid_ipv4("ip_net") & F.col("ts").isNotNull())
            .groupBy("ip_net", "ts", "cik_norm").agg(F.count(F.lit(1)).alias("n"))
            .withColumn("secs", F.unix_seconds("ts"))
            .withColumn("hour", F.floor(F.col("secs") / 3600)))

    # (ip_net, ts, cik_norm) is unique in base, so this order is total and
    # the gap flags and their running sum see the rows in the same order.
    in_hour = Window.partitionBy("ip_net", "hour").orderBy("secs", "cik_norm")
    gap = F.col("secs") - F.lag("secs").over(in_hour)
    local = (base.withColumn("brk", F.when(gap > gap_seconds, 1).otherwise(0))
             .withColumn("local", F.sum("brk").over(in_hour.rowsBetween(Window.unboundedPreceding, 0)))
             .select("ip_net", "hour", "local", "ts", "secs", "cik_norm", "n"))
    local = materialize(local, "local-sessions")

    pieces = (local.groupBy("ip_net", "hour", "local")
              .agg(F.min("secs").alias("first"), F.max("secs").alias("last")))
    chain = Window.partitionBy("ip_net").orderBy("first")
    prev_last = F.max("last").over(chain.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(prev_last.isNull() | (F.col("first") - prev_last > gap_seconds), 1).otherwise(0)
    sessions = (pieces.withColumn("new", starts)
                .withColumn("sid", F.sum("new").over(chain.rowsBetween(Window.unboundedPreceding, 0)))
                .select("ip_net", "hour", "local", "sid"))

    return (local.join(sessions, ["ip_net", "hour", "local"])
            .groupBy("ip_net", "sid")
            .agg(F.min("ts").alias("start"), F.max("ts").alias("end"),
                 F.sum("n").alias("lines"), F.countDistinct("cik_norm").alias("companies"))
            .select("ip_net", F.col("start").cast("timestamp_ntz"), F.col("end").cast("timestamp_ntz"),
                    F.col("lines").cast("long"), "companies"))
