"""Audits and profiles of the raw request log.

All are grouped aggregations with map-side partial aggregation; distinct
counts go through Spark's two-level (expand) plan, so a hot company or
address is pre-aggregated on every mapper before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingmap.functions.dates import month_start, strict_date
from filingmap.functions.ipv4 import is_valid_ipv4
from filingmap.functions.normalise import (accession_filer, file_day, mask_ip, repair_cik,
                                           truncated_cik)
from filingmap.functions.text import strip_space
from filingmap.operators.joins import broadcast_if_small
from filingmap.schemas import LOG_FIELDS
from filingmap.session import materialize

_MASKED = r"^(\d{1,3})\.(\d{1,3})\.(\d{1,3})\.[a-z]{3}$"
_HHMMSS = r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"


def flag(col: str | Column) -> Column:
    """A 0/1 log flag written as float text: '1.0' true, '0.0' false, anything else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == "1.0", True).when(c == "0.0", False)


def numeric(col: str | Column) -> Column:
    """Float text as a double; NULL when missing or not numeric."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("double")


def keyed(lines: DataFrame, *extra: str) -> DataFrame:
    """(day, ip_net, cik_norm, extra...) of lines whose address and key are non-null."""
    return (lines.select(file_day("source_file").alias("day"), mask_ip("ip").alias("ip_net"),
                         repair_cik("cik", "accession").alias("cik_norm"), *extra)
            .where(F.col("ip_net").isNotNull() & F.col("cik_norm").isNotNull()))


def hourly_request_profile(lines: DataFrame) -> DataFrame:
    hour = F.when(F.col("time").rlike(_HHMMSS), F.substring("time", 1, 2).cast("int"))
    return (lines.groupBy(hour.alias("hour"), flag("crawler").alias("crawler"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.countDistinct(file_day("source_file")).alias("days")))


def status_code_daily(lines: DataFrame) -> DataFrame:
    status = numeric("code").try_cast("int")
    return (lines.groupBy(file_day("source_file").alias("day"), status.alias("status"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum(numeric("size")), F.lit(0.0)).alias("bytes")))


def crawler_share_by_company(lines: DataFrame) -> DataFrame:
    per = (lines.select(repair_cik("cik", "accession").alias("cik_norm"), "crawler")
           .where(F.col("cik_norm").isNotNull())
           .groupBy("cik_norm")
           .agg(F.count(F.lit(1)).alias("lines"),
                F.count(F.when(F.col("crawler") == "1.0", 1)).alias("crawler_lines")))
    return per.withColumn("share", F.col("crawler_lines") / F.col("lines"))


def top_documents_per_company(lines: DataFrame, k: int = 5) -> DataFrame:
    docs = (lines.select(repair_cik("cik", "accession").alias("cik_norm"), "accession")
            .where(F.col("cik_norm").isNotNull() & F.col("accession").isNotNull())
            .groupBy("cik_norm", "accession").agg(F.count(F.lit(1)).alias("lines")))
    rank = F.row_number().over(Window.partitionBy("cik_norm")
                               .orderBy(F.desc("lines"), F.asc("accession")))
    return (docs.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("cik_norm", F.col("rank").cast("int"), "accession", "lines"))


def filer_agent_activity(lines: DataFrame) -> DataFrame:
    rows = lines.select(accession_filer("accession").alias("filer"),
                        repair_cik("cik", "accession").alias("cik_norm"))
    return (rows.where(F.col("filer").isNotNull() & F.col("cik_norm").isNotNull()
                       & (F.col("filer") != "") & (F.col("filer") != F.col("cik_norm")))
            .groupBy("filer").agg(F.count(F.lit(1)).alias("lines"),
                                  F.countDistinct("cik_norm").alias("companies")))


def distinct_addresses_per_company_day(lines: DataFrame) -> DataFrame:
    return (keyed(lines).groupBy("day", "cik_norm")
            .agg(F.countDistinct("ip_net").alias("addresses"), F.count(F.lit(1)).alias("lines")))


def returning_visitors_by_company(lines: DataFrame) -> DataFrame:
    """Per month and company: valid addresses, those new to the company, and those that came before."""
    months = (keyed(lines).where(is_valid_ipv4("ip_net") & (F.col("cik_norm") != ""))
              .groupBy("cik_norm", "ip_net").agg(F.collect_set(month_start("day")).alias("months")))
    visits = months.select("cik_norm", F.array_min("months").alias("first"), F.explode("months").alias("month"))
    new = F.count(F.when(F.col("month") == F.col("first"), 1))
    return (visits.groupBy("month", "cik_norm")
            .agg(F.count(F.lit(1)).alias("addresses"), new.alias("new_addresses"))
            .withColumn("returning_addresses", F.col("addresses") - F.col("new_addresses")))


def bulk_downloaders(lines: DataFrame, min_companies: int = 50) -> DataFrame:
    return (keyed(lines, "crawler").groupBy("day", "ip_net")
            .agg(F.countDistinct("cik_norm").alias("companies"), F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(F.col("crawler") == "1.0", 1)).alias("crawler_lines"))
            .where(F.col("companies") >= min_companies))


def late_lines_by_file(lines: DataFrame) -> DataFrame:
    fday = file_day("source_file")
    lag = F.datediff(fday, strict_date("date"))
    return (lines.select(fday.alias("file_day"), lag.alias("lag_days"))
            .where(F.col("lag_days").isNull() | (F.col("lag_days") != 0))
            .groupBy("file_day", "lag_days").agg(F.count(F.lit(1)).alias("lines"))
            .select("file_day", F.col("lag_days").cast("int"), "lines"))


def duplicate_log_lines(lines: DataFrame) -> DataFrame:
    """Lines equal in all sixteen columns (NULL equal to NULL) that occur more than once.

    Hashes find the lines that may repeat; only these are compared whole, so
    no task has to hold all different lines of its files.
    """
    columns = [*LOG_FIELDS, "source_file"]
    hashed = lines.select(*columns, F.xxhash64(*columns).alias("hash"))
    repeated = materialize(hashed.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"),
                           "repeated-hashes")
    return (hashed.join(broadcast_if_small(repeated), "hash", "left_semi")
            .groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1)
            .select("source_file", "ip", "time", "cik", "accession", "copies"))


def unmasked_address_lines(lines: DataFrame) -> DataFrame:
    ip = F.col("ip")
    octets = [F.regexp_extract(ip, _MASKED, i).try_cast("int") for i in (1, 2, 3)]
    masked = ip.rlike(_MASKED) & (F.greatest(*octets) <= 255)
    full = is_valid_ipv4(ip)
    per_file = lines.groupBy("source_file").agg(
        F.count(F.when(masked, 1)).alias("masked"),
        F.count(F.when(~masked & full, 1)).alias("full_ipv4"),
        F.count(F.when(ip.isNotNull() & ~masked & ~full, 1)).alias("other"),
        F.count(F.when(ip.isNull(), 1)).alias("null_ip"))
    return per_file.where(F.col("full_ipv4") + F.col("other") + F.col("null_ip") > 0)


def over_long_cik_repairs(lines: DataFrame) -> DataFrame:
    return (lines.where(F.length(truncated_cik("cik")) > 7)
            .groupBy("cik", accession_filer("accession").alias("cik_norm"))
            .agg(F.count(F.lit(1)).alias("lines")))


def unknown_company_requests(lines: DataFrame, directory: DataFrame) -> DataFrame:
    per_key = (lines.select(repair_cik("cik", "accession").alias("cik_norm"),
                            file_day("source_file").alias("day"))
               .where(F.col("cik_norm").isNotNull())
               .groupBy("cik_norm").agg(F.count(F.lit(1)).alias("lines"),
                                        F.min("day").alias("first_day"),
                                        F.max("day").alias("last_day")))
    known = directory.select(F.col("cik").alias("cik_norm")).distinct()
    return per_key.join(known, "cik_norm", "left_anti")


def company_name_conflicts(directory: DataFrame) -> DataFrame:
    return (directory.groupBy("cik")
            .agg(F.countDistinct(strip_space("name")).alias("names"), F.min("name").alias("first_name"))
            .where(F.col("names") >= 2))
