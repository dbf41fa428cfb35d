"""Jobs over the raw request log and the company directory: profiles, audits, approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmap.operators import approx, logstats, sessions
from filingmap.operators.archives import archive_day
from filingmap.plans.oracle_sql import NORMALISED_LINES
from filingmap.sources.tables import Tables


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).access_log


def hourly_request_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per hour of day, split by crawler flag."""
    return logstats.hourly_request_profile(_log(spark, tables_dir))


HOURLY_REQUEST_PROFILE_SQL = "WITH " + NORMALISED_LINES + r"""
SELECT CASE WHEN regexp_matches(time, '^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$') THEN CAST(substr(time, 1, 2) AS INTEGER) END AS hour,
       CASE crawler WHEN '1.0' THEN true WHEN '0.0' THEN false END AS crawler,
       CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT day) AS BIGINT) AS days
FROM norm GROUP BY 1, 2"""


def status_code_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests and bytes per file day and HTTP status."""
    return logstats.status_code_daily(_log(spark, tables_dir))


STATUS_CODE_DAILY_SQL = "WITH " + NORMALISED_LINES + r"""
SELECT day, TRY_CAST(TRY_CAST(code AS DOUBLE) AS INTEGER) AS status, CAST(count(*) AS BIGINT) AS lines,
       coalesce(sum(TRY_CAST(size AS DOUBLE)), 0.0) AS bytes
FROM norm GROUP BY 1, 2"""


def crawler_share_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's share of requests made by crawlers."""
    return logstats.crawler_share_by_company(_log(spark, tables_dir))


CRAWLER_SHARE_BY_COMPANY_SQL = "WITH " + NORMALISED_LINES + r"""
SELECT cik_norm, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE crawler = '1.0') AS BIGINT) AS crawler_lines,
       count(*) FILTER (WHERE crawler = '1.0') / count(*) AS share
FROM norm WHERE cik_norm IS NOT NULL GROUP BY 1"""


def top_documents_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's five most requested filings."""
    return logstats.top_documents_per_company(_log(spark, tables_dir))


TOP_DOCUMENTS_PER_COMPANY_SQL = "WITH " + NORMALISED_LINES + r"""
SELECT cik_norm, CAST(rank AS INTEGER) AS rank, accession, lines FROM (
  SELECT cik_norm, accession, CAST(count(*) AS BIGINT) AS lines,
         row_number() OVER (PARTITION BY cik_norm ORDER BY count(*) DESC, accession) AS rank
  FROM norm WHERE cik_norm IS NOT NULL AND accession IS NOT NULL GROUP BY 1, 2
) WHERE rank <= 5"""


def filer_agent_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests for filings submitted by a filer other than the company itself."""
    return logstats.filer_agent_activity(_log(spark, tables_dir))


FILER_AGENT_ACTIVITY_SQL = "WITH " + NORMALISED_LINES + r"""
SELECT filer, CAST(count(*) AS BIGINT) AS lines, CAST(count(DISTINCT cik_norm) AS BIGINT) AS companies
FROM (SELECT regexp_replace(split_part(accession, '-', 1), '^0+', '') AS filer, cik_norm FROM norm)
WHERE filer IS NOT NULL AND cik_norm IS NOT NULL AND filer <> '' AND filer <> cik_norm
GROUP BY 1"""


def distinct_addresses_per_company_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct masked addresses requesting each company per day."""
    return logstats.distinct_addresses_per_company_day(_log(spark, tables_dir))


DISTINCT_ADDRESSES_PER_COMPANY_DAY_SQL = "WITH " + NORMALISED_LINES + r"""
SELECT day, cik_norm, CAST(count(DISTINCT ip_net) AS BIGINT) AS addresses, CAST(count(*) AS BIGINT) AS lines
FROM norm WHERE ip_net IS NOT NULL AND cik_norm IS NOT NULL GROUP BY 1, 2"""


def returning_visitors_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many addresses are new to each company in a month, and how many come back."""
    return logstats.returning_visitors_by_company(Tables(spark, tables_dir).access_log)


def bulk_downloaders(spark: SparkSession, tables_dir: str, min_companies: int = 50) -> DataFrame:
    """Masked addresses that requested many different companies in a day."""
    return logstats.bulk_downloaders(_log(spark, tables_dir), min_companies)


BULK_DOWNLOADERS_SQL = "WITH " + NORMALISED_LINES + r"""
SELECT day, ip_net, CAST(count(DISTINCT cik_norm) AS BIGINT) AS companies, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE crawler = '1.0') AS BIGINT) AS crawler_lines
FROM norm WHERE ip_net IS NOT NULL AND cik_norm IS NOT NULL GROUP BY 1, 2
HAVING count(DISTINCT cik_norm) >= 50"""


def late_lines_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose own date differs from the day of their file, by lag."""
    return logstats.late_lines_by_file(_log(spark, tables_dir))


LATE_LINES_BY_FILE_SQL = "WITH " + NORMALISED_LINES + r"""
SELECT day AS file_day, lag_days, CAST(count(*) AS BIGINT) AS lines FROM (
  SELECT day, CAST(day - CASE WHEN regexp_matches(date, '^\d{4}-\d{2}-\d{2}$')
                              THEN CAST(TRY_STRPTIME(date, '%Y-%m-%d') AS DATE) END AS INTEGER) AS lag_days
  FROM norm)
WHERE lag_days IS NULL OR lag_days <> 0 GROUP BY 1, 2"""


def duplicate_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that occur more than once, identical in every column."""
    return logstats.duplicate_log_lines(_log(spark, tables_dir))


DUPLICATE_LOG_LINES_SQL = r"""
SELECT source_file, ip, time, cik, accession, CAST(count(*) AS BIGINT) AS copies
FROM access_log
GROUP BY ip, date, time, zone, cik, accession, extention, code, size, idx, norefer, noagent, find,
         crawler, browser, source_file
HAVING count(*) > 1"""


def unmasked_address_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, lines whose address is not masked as expected."""
    return logstats.unmasked_address_lines(_log(spark, tables_dir))


def over_long_cik_repairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose key was too long and was replaced by the accession's filer."""
    return logstats.over_long_cik_repairs(_log(spark, tables_dir))


OVER_LONG_CIK_REPAIRS_SQL = r"""
SELECT cik, regexp_replace(split_part(accession, '-', 1), '^0+', '') AS cik_norm,
       CAST(count(*) AS BIGINT) AS lines
FROM access_log WHERE length(cik) - 2 > 7 GROUP BY 1, 2"""


def unknown_company_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repaired keys in the log that the directory does not know, with their volume."""
    t = Tables(spark, tables_dir)
    return logstats.unknown_company_requests(t.access_log, t.cik_company)


UNKNOWN_COMPANY_REQUESTS_SQL = "WITH " + NORMALISED_LINES + r"""
SELECT cik_norm, CAST(count(*) AS BIGINT) AS lines, min(day) AS first_day, max(day) AS last_day
FROM norm WHERE cik_norm IS NOT NULL AND cik_norm NOT IN (SELECT cik FROM cik_company)
GROUP BY 1"""


def company_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies recorded under more than one name, with the name a report shows."""
    return logstats.company_name_conflicts(Tables(spark, tables_dir).cik_company)


def late_archive_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives that arrived more than a day after the day they cover."""
    archives = Tables(spark, tables_dir).log_archives.select("path", "modification_time")
    day = archive_day("path")
    day_end = F.date_add(day, 1).cast("timestamp_ntz")
    hours = F.floor(F.timestamp_diff("SECOND", day_end, F.col("modification_time")) / 3600)
    return (archives.select("path", day.alias("day"), "modification_time",
                            hours.cast("long").alias("delay_hours"))
            .where(F.col("delay_hours") > 24))


LATE_ARCHIVE_ARRIVALS_SQL = r"""
SELECT path, day, modification_time, delay_hours FROM (
  SELECT path, CAST(strptime(regexp_extract(path, 'log(\d{8})\.zip$', 1), '%Y%m%d') AS DATE) AS day,
         modification_time,
         CAST(floor((epoch(modification_time) - epoch(CAST(CAST(strptime(regexp_extract(path, 'log(\d{8})\.zip$', 1), '%Y%m%d') AS DATE) + INTERVAL 1 DAY AS TIMESTAMP))) / 3600) AS BIGINT) AS delay_hours
  FROM log_archives)
WHERE delay_hours > 24"""


def approx_distinct_addresses_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct masked addresses per company and month (HLL sketch)."""
    return approx.distinct_addresses_per_month(_log(spark, tables_dir))


def approx_top_companies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most requested companies per month, from mergeable per-partition summaries."""
    return approx.approx_top_companies(_log(spark, tables_dir))


def visitor_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each masked address's requests grouped into sessions split by 30 idle minutes."""
    return sessions.visitor_sessions(_log(spark, tables_dir))


VISITOR_SESSIONS_SQL = "WITH " + NORMALISED_LINES + r""",
v AS (
  SELECT ip_net, TRY_STRPTIME(date || ' ' || time, '%Y-%m-%d %H:%M:%S') AS ts, cik_norm FROM norm
  WHERE regexp_matches(ip_net, '^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$')
    AND greatest(TRY_CAST(split_part(ip_net, '.', 1) AS INT), TRY_CAST(split_part(ip_net, '.', 2) AS INT),
                 TRY_CAST(split_part(ip_net, '.', 3) AS INT), TRY_CAST(split_part(ip_net, '.', 4) AS INT)) <= 255
),
g AS (
  SELECT *, sum(brk) OVER (PARTITION BY ip_net ORDER BY ts, brk DESC ROWS UNBOUNDED PRECEDING) AS sid FROM (
    SELECT *, CASE WHEN epoch(ts) - epoch(lag(ts) OVER (PARTITION BY ip_net ORDER BY ts)) > 1800
                   THEN 1 ELSE 0 END AS brk
    FROM v WHERE ts IS NOT NULL)
)
SELECT ip_net, min(ts) AS start, max(ts) AS "end", CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT cik_norm) AS BIGINT) AS companies
FROM g GROUP BY ip_net, sid"""


def crawler_classifier(spark: SparkSession, tables_dir: str, model_dir: str | None = None
                       ) -> DataFrame:
    """Crawler probability of each address-day in Oct-Dec 2016, learned from Jan-Sep's flags."""
    from filingmap.operators import crawlers
    from filingmap.session import run_folder
    path = model_dir or run_folder(spark, "crawler-model") + "/model"
    return crawlers.train_and_score(_log(spark, tables_dir), path, "2016-01-01", "2016-09-30",
                                    "2016-10-01", "2016-12-31")


# unmasked_address_lines: per-file address shapes, as reference SQL.
UNMASKED_ADDRESS_LINES_SQL = r"""
WITH c AS (
  SELECT source_file, ip,
         coalesce(regexp_matches(ip, '^\d{1,3}\.\d{1,3}\.\d{1,3}\.[a-z]{3}$')
                  AND greatest(TRY_CAST(split_part(ip, '.', 1) AS INT), TRY_CAST(split_part(ip, '.', 2) AS INT),
                               TRY_CAST(split_part(ip, '.', 3) AS INT)) <= 255, false) AS masked,
         coalesce(regexp_matches(ip, '^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$')
                  AND greatest(TRY_CAST(split_part(ip, '.', 1) AS INT), TRY_CAST(split_part(ip, '.', 2) AS INT),
                               TRY_CAST(split_part(ip, '.', 3) AS INT), TRY_CAST(split_part(ip, '.', 4) AS INT)) <= 255,
                  false) AS full4
  FROM access_log
), f AS (
  SELECT source_file,
         CAST(count(*) FILTER (WHERE masked) AS BIGINT) AS masked,
         CAST(count(*) FILTER (WHERE NOT masked AND full4) AS BIGINT) AS full_ipv4,
         CAST(count(*) FILTER (WHERE ip IS NOT NULL AND NOT masked AND NOT full4) AS BIGINT) AS other,
         CAST(count(*) FILTER (WHERE ip IS NULL) AS BIGINT) AS null_ip
  FROM c GROUP BY source_file
)
SELECT * FROM f WHERE full_ipv4 + other + null_ip > 0"""

# company_name_conflicts: names compared after trimming any white space, as reference SQL.
COMPANY_NAME_CONFLICTS_SQL = r"""
WITH t AS (
  SELECT cik, name,
         regexp_replace(name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\p{Z}]+$', '', 'g') AS trimmed
  FROM cik_company
)
SELECT cik, CAST(count(DISTINCT trimmed) AS BIGINT) AS names, min(name) AS first_name
FROM t GROUP BY cik HAVING count(DISTINCT trimmed) >= 2"""
