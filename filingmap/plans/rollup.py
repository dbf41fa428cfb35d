"""Jobs that build, check and maintain the daily fact of requests per company and city."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmap.functions.dates import archive_path, date_sequence, log_file_name, strict_date
from filingmap.functions.normalise import file_day, mask_ip, repair_cik
from filingmap.operators import geo, rollup
from filingmap.plans.oracle_sql import BASE_FACT, NORMALISED_LINES
from filingmap.schemas import LOG_FIELDS
from filingmap.session import materialize, run_folder
from filingmap.sources import jdbc
from filingmap.sources.fact_store import FactStore
from filingmap.sources.logfiles import read_log_files
from filingmap.sources.tables import Tables


def normalise_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw line reduced to its masked address and repaired company key."""
    return rollup.normalise_log(Tables(spark, tables_dir).access_log)


NORMALISE_LOG_SQL = "WITH " + NORMALISED_LINES + " SELECT source_file, ip_net, cik_norm FROM norm"


def count_by_ip_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per file day, masked address and repaired company key."""
    return rollup.count_by_ip_company(Tables(spark, tables_dir).access_log)


COUNT_BY_IP_COMPANY_SQL = "WITH " + NORMALISED_LINES + """
SELECT day, ip_net, cik_norm, CAST(count(*) AS BIGINT) AS count FROM norm
WHERE ip_net IS NOT NULL AND cik_norm IS NOT NULL GROUP BY 1, 2, 3"""


def backfill_rollup(spark: SparkSession, tables_dir: str, fact_path: str | None = None) -> DataFrame:
    """Build the fact for every file day of the log in one job and store it by date.

    Rerunning replaces the same days with the same rows, so the store does not
    change. Returns the stored fact.
    """
    t = Tables(spark, tables_dir)
    store = FactStore(spark, fact_path or run_folder(spark, "fact") + "/daily_access")
    store.replace_days(rollup.backfill_rollup(t.access_log, t.geo_blocks, t.geo_locations))
    return store.read()


BACKFILL_ROLLUP_SQL = BASE_FACT + " SELECT date, cik, count, country_iso_code, geoname_id FROM fact"


def run_daily_rollup(spark: SparkSession, log_path: str, day: str, blocks: DataFrame,
                     locations: DataFrame, fact_path: str) -> DataFrame:
    """Roll up one landed daily file and replace that day in the fact store.

    ``log_path`` is the day's landed file logYYYYMMDD.csv.gz (or a folder of
    its parts), read with the declared fifteen-field schema. The day is replaced even when it yields no rows, so
    a rerun over a corrected file always leaves exactly its result. Returns the
    stored rows of the day.
    """
    lines = read_log_files(spark, log_path)
    # A gzip file is read by one task: spread its lines before the per-line
    # work, count them once, and write the counts so the address list and the
    # join read those instead of decompressing the file again.
    parallelism = spark.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < parallelism:
        lines = lines.repartition(parallelism)
    counts = materialize(rollup.count_by_file_ip_company(lines), "day-counts")
    fact = rollup.rollup_counts(counts, counts.select("ip_net"), blocks, locations,
                                day=F.to_date(F.lit(day)))
    store = FactStore(spark, fact_path)
    store.replace_day(fact, day)
    return store.read().where(F.col("date") == F.to_date(F.lit(day)))


def first_file_day(lines: DataFrame) -> str:
    """The earliest file day of the log as YYYY-MM-DD (a one-row aggregate)."""
    day = lines.select(F.min(file_day("source_file"))).first()[0]
    if day is None:
        raise ValueError("the log holds no line of a logYYYYMMDD.csv.gz file")
    return str(day)


def rollup_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file day: all lines, lines dropped at each rollup stage, and lines counted.

    Lines are first grouped by (day, address, key present), so only distinct
    addresses go through the lookup.
    """
    t = Tables(spark, tables_dir)
    groups = (t.access_log
              .select(file_day("source_file").alias("day"), mask_ip("ip").alias("ip_net"),
                      repair_cik("cik", "accession").isNull().alias("no_key"))
              .groupBy("day", "ip_net", "no_key").agg(F.count(F.lit(1)).alias("n")))
    located = geo.geolocate_addresses(rollup.addresses_of(t.access_log).distinct(), t.geo_blocks)
    known = geo.location_countries(t.geo_locations).select(
        F.col("geoname_id").alias("known_id"))
    g = (groups.join(located, "ip_net", "left")
         .join(geo.broadcast_if_small(known), F.col("geoname_id") == F.col("known_id"), "left"))
    bad_key = F.col("ip_net").isNull() | F.col("no_key")
    no_city = ~bad_key & F.col("geoname_id").isNull()
    unknown = ~bad_key & ~no_city & F.col("known_id").isNull()
    counted = ~bad_key & ~no_city & ~unknown

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("long")

    return g.groupBy("day").agg(total(F.lit(True)).alias("lines"), total(bad_key).alias("bad_key"),
                                total(no_city).alias("no_city"), total(unknown).alias("unknown_place"),
                                total(counted).alias("counted"))


ROLLUP_RECONCILIATION_SQL = BASE_FACT + r"""
, cls AS (
  SELECT n.day,
         CASE WHEN n.ip_net IS NULL OR n.cik_norm IS NULL THEN 'bad_key'
              WHEN l.geoname_id IS NULL THEN 'no_city'
              WHEN l.geoname_id NOT IN (SELECT geoname_id FROM geo_locations) THEN 'unknown_place'
              ELSE 'counted' END AS c
  FROM norm n LEFT JOIN located l USING (ip_net)
)
SELECT day, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE c = 'bad_key') AS BIGINT) AS bad_key,
       CAST(count(*) FILTER (WHERE c = 'no_city') AS BIGINT) AS no_city,
       CAST(count(*) FILTER (WHERE c = 'unknown_place') AS BIGINT) AS unknown_place,
       CAST(count(*) FILTER (WHERE c = 'counted') AS BIGINT) AS counted
FROM cls GROUP BY day"""


def quarantine_bad_log_lines(spark: SparkSession, tables_dir: str,
                             quarantine_path: str | None = None) -> DataFrame:
    """Every line the rollup drops, unchanged, with the first reason; stored as its own table."""
    t = Tables(spark, tables_dir)
    classified = rollup.classify_lines(t.access_log, t.geo_blocks, t.geo_locations,
                                       keep=LOG_FIELDS + ["source_file"])
    dropped = classified.where(F.col("reason").isNotNull())
    path = quarantine_path or run_folder(spark, "quarantine") + "/quarantined_lines"
    dropped.write.mode("overwrite").partitionBy("reason").parquet(path)
    return spark.read.parquet(path).select(*LOG_FIELDS, "source_file", "reason")


QUARANTINE_BAD_LOG_LINES_SQL = BASE_FACT + r"""
SELECT n.ip, n.date, n.time, n.zone, n.cik, n.accession, n.extention, n.code, n.size, n.idx,
       n.norefer, n.noagent, n.find, n.crawler, n.browser, n.source_file,
       CASE WHEN n.ip IS NULL THEN 'null_ip'
            WHEN n.cik_norm IS NULL THEN 'null_cik'
            WHEN NOT l.valid THEN 'bad_address'
            WHEN l.prefix_len IS NULL THEN 'no_network'
            WHEN l.geoname_id IS NULL THEN 'no_city'
            WHEN l.geoname_id NOT IN (SELECT geoname_id FROM geo_locations) THEN 'unknown_place'
       END AS reason
FROM norm n LEFT JOIN located l USING (ip_net)
WHERE n.ip IS NULL OR n.cik_norm IS NULL OR NOT l.valid OR l.prefix_len IS NULL
   OR l.geoname_id IS NULL OR l.geoname_id NOT IN (SELECT geoname_id FROM geo_locations)"""


def _stored(access_counts: DataFrame) -> DataFrame:
    """The legacy store in fact column order, its date text parsed."""
    return access_counts.select(strict_date("date").alias("date"), "cik", "count",
                                "country_iso_code", "geoname_id")


def stored_vs_recomputed_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day in both the store and a fresh rollup: rows, totals, repeated rows, difference."""
    t = Tables(spark, tables_dir)
    fresh = (rollup.backfill_rollup(t.access_log, t.geo_blocks, t.geo_locations)
             .groupBy("date").agg(F.count(F.lit(1)).alias("fresh_rows"),
                                  F.sum("count").alias("fresh_total")))
    copies = t.access_counts.groupBy("geoname_id", "cik", "count", "date", "country_iso_code").agg(
        F.count(F.lit(1)).alias("copies"))
    stored = (copies.groupBy(strict_date("date").alias("date"))
              .agg(F.sum("copies").alias("stored_rows"),
                   F.sum(F.col("count") * F.col("copies")).alias("stored_total"),
                   F.sum(F.col("copies") - 1).alias("repeated_rows")))
    return (stored.join(fresh, "date")
            .select("date", F.col("stored_rows").cast("long"), F.col("stored_total").cast("long"),
                    "fresh_rows", F.col("fresh_total").cast("long"),
                    F.col("repeated_rows").cast("long"),
                    (F.col("stored_total") - F.col("fresh_total")).cast("long").alias("diff")))


STORED_VS_RECOMPUTED_DAYS_SQL = BASE_FACT + r"""
, st AS (
  SELECT CAST(date AS DATE) AS date, CAST(sum(c) AS BIGINT) AS stored_rows,
         CAST(sum(count * c) AS BIGINT) AS stored_total, CAST(sum(c - 1) AS BIGINT) AS repeated_rows
  FROM (SELECT geoname_id, cik, count, date, country_iso_code, count(*) AS c FROM access_counts
        GROUP BY ALL) GROUP BY 1
), fr AS (
  SELECT date, CAST(count(*) AS BIGINT) AS fresh_rows, CAST(sum(count) AS BIGINT) AS fresh_total
  FROM fact GROUP BY date
)
SELECT date, stored_rows, stored_total, fresh_rows, fresh_total, repeated_rows,
       stored_total - fresh_total AS diff
FROM st JOIN fr USING (date)"""


def replace_fact_days(spark: SparkSession, tables_dir: str, store_path: str | None = None
                      ) -> DataFrame:
    """Merge a fresh rollup into the legacy store, replacing each recomputed day whole.

    Stored days the rollup does not produce are kept row for row (repeats
    included); each produced day takes only the new rows. The merged store is
    written by date, one whole day per partition, so a second run writes the
    same store.
    """
    t = Tables(spark, tables_dir)
    # Written once: both the list of days and the merged store read it.
    new_rows = materialize(rollup.backfill_rollup(t.access_log, t.geo_blocks, t.geo_locations), "new-days")
    new_days = new_rows.select("date").distinct()
    # One row per calendar day the log covers: bounded by the days of the log.
    kept = _stored(t.access_counts).join(F.broadcast(new_days), "date", "left_anti")
    store = FactStore(spark, store_path or run_folder(spark, "merged") + "/daily_access")
    store.replace_days(kept.unionByName(new_rows))
    return store.read()


REPLACE_FACT_DAYS_SQL = BASE_FACT + r"""
SELECT CAST(date AS DATE) AS date, cik, count, country_iso_code, geoname_id FROM access_counts
WHERE CAST(date AS DATE) NOT IN (SELECT date FROM fact)
UNION ALL
SELECT date, cik, count, country_iso_code, geoname_id FROM fact"""


def backfill_missing_days(spark: SparkSession, tables_dir: str, store_path: str | None = None
                          ) -> DataFrame:
    """Roll up only the file days the store lacks, and add them to the store.

    Days the store already holds are never recomputed. The missing days are a
    short list (one entry per calendar day), so they are pushed into the log
    scan as a filter on the file name. The new days are written whole, so a
    repeated run leaves the store as it was. Returns the added rows.
    """
    t = Tables(spark, tables_dir)
    file_days = t.access_log.select("source_file").distinct().select(
        "source_file", file_day("source_file").alias("day"))
    stored_days = t.access_counts.select(strict_date("date").alias("day")).distinct()
    missing = [r[0] for r in file_days.join(stored_days, "day", "left_anti")
               .select("source_file").collect()]
    lines = t.access_log.where(F.col("source_file").isin(missing))
    new_rows = rollup.backfill_rollup(lines, t.geo_blocks, t.geo_locations)
    path = store_path or run_folder(spark, "store") + "/daily_access"
    store = FactStore(spark, path)
    store.replace_days(new_rows)
    days = [r[0] for r in file_days.where(F.col("source_file").isin(missing)).select("day").collect()]
    return store.read().where(F.col("date").isin(days))


BACKFILL_MISSING_DAYS_SQL = BASE_FACT + r"""
SELECT date, cik, count, country_iso_code, geoname_id FROM fact
WHERE date NOT IN (SELECT CAST(date AS DATE) FROM access_counts)"""


def manifest_status(spark: SparkSession, tables_dir: str, start: str = "2016-01-01",
                    end: str = "2016-12-31") -> DataFrame:
    """For every calendar day of the period: landed lines, stored rows and totals, and state."""
    t = Tables(spark, tables_dir)
    days = spark.range(1).select(F.explode(date_sequence(start, end)).alias("day")).select(
        "day", log_file_name("day").alias("data_file"))
    landed = t.access_log.groupBy(F.col("source_file").alias("data_file")).agg(
        F.count(F.lit(1)).alias("landed_lines"))
    stored = t.access_counts.groupBy(strict_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("stored_rows"), F.sum("count").alias("stored_total"))
    out = (days.join(landed, "data_file", "left").join(stored, "day", "left")
           .select("day", "data_file",
                   F.coalesce("landed_lines", F.lit(0)).cast("long").alias("landed_lines"),
                   F.coalesce("stored_rows", F.lit(0)).cast("long").alias("stored_rows"),
                   F.coalesce("stored_total", F.lit(0)).cast("long").alias("stored_total")))
    state = (F.when(F.col("landed_lines") == 0, "missing")
             .when(F.col("stored_rows") == 0, "pending").otherwise("stored"))
    return out.withColumn("state", state)


MANIFEST_STATUS_SQL = r"""
WITH d AS (SELECT CAST(day AS DATE) AS day FROM range(DATE '2016-01-01', DATE '2017-01-01', INTERVAL 1 DAY) t(day)),
l AS (SELECT source_file, count(*) AS n FROM access_log GROUP BY 1),
s AS (SELECT CAST(date AS DATE) AS day, count(*) AS r, sum(count) AS t FROM access_counts GROUP BY 1)
SELECT d.day, 'log' || strftime(d.day, '%Y%m%d') || '.csv.gz' AS data_file,
       CAST(coalesce(l.n, 0) AS BIGINT) AS landed_lines, CAST(coalesce(s.r, 0) AS BIGINT) AS stored_rows,
       CAST(coalesce(s.t, 0) AS BIGINT) AS stored_total,
       CASE WHEN coalesce(l.n, 0) = 0 THEN 'missing' WHEN coalesce(s.r, 0) = 0 THEN 'pending'
            ELSE 'stored' END AS state
FROM d LEFT JOIN l ON l.source_file = 'log' || strftime(d.day, '%Y%m%d') || '.csv.gz'
LEFT JOIN s ON s.day = d.day"""


def log_manifest(spark: SparkSession, start: str, end: str) -> DataFrame:
    """Every day from start to end with its date parts, archive path and landed file name.

    archive_path is where the day's zip sits on the log site (YYYY/QtrN/logYYYYMMDD.zip);
    data_file is the name the landed gzip CSV takes.
    """
    days = spark.range(1).select(F.explode(date_sequence(start, end)).alias("day"))
    return days.select("day", F.year("day").alias("year"), F.month("day").alias("month"),
                       F.dayofmonth("day").alias("day_of_month"), F.quarter("day").alias("quarter"),
                       F.date_format("day", "yyyyMMdd").alias("yyyymmdd"),
                       archive_path("day").alias("archive_path"),
                       log_file_name("day").alias("data_file"))


def export_fact_to_database(spark: SparkSession, tables_dir: str, url: str | None = None,
                            table: str = "log_geolocation",
                            properties: dict[str, str] | None = None) -> DataFrame:
    """Append the freshly built fact to a relational table and return the rows appended.

    The connection comes from the arguments or from the session settings
    ``filingmap.jdbc.url`` / ``filingmap.jdbc.table``; without one the rows
    are computed and returned but nothing is sent. Appends are not
    de-duplicated: running twice appends twice, as with any append-only load.
    """
    t = Tables(spark, tables_dir)
    path = run_folder(spark, "export") + "/daily_access"
    FactStore(spark, path).replace_days(
        rollup.backfill_rollup(t.access_log, t.geo_blocks, t.geo_locations))
    rows = FactStore(spark, path).read()
    url = url or spark.conf.get("filingmap.jdbc.url", None)
    if url:
        jdbc.append_fact(rows, url, spark.conf.get("filingmap.jdbc.table", table), properties or {})
    else:
        logging.getLogger(__name__).warning("filingmap.jdbc.url is not set: the rows were not sent to a database")
    return rows


EXPORT_FACT_TO_DATABASE_SQL = BACKFILL_ROLLUP_SQL

