"""Report, search and request-answering jobs over the stored counts and the directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmap.functions.dates import strict_date
from filingmap.operators import reports, requests
from filingmap.plans.oracle_sql import REPORT_PARAMS
from filingmap.session import materialize, run_folder
from filingmap.sources.tables import Tables


def report_params(counts: DataFrame) -> tuple[str, str, str]:
    """Default report parameters: the company with the most stored requests, whole stored period.

    A single-row aggregate each; ties go to the smallest key.
    """
    top = (counts.groupBy("cik").agg(F.sum("count").alias("t"))
           .orderBy(F.desc("t"), F.asc("cik")).select("cik").first())
    if top is None:
        raise ValueError("the stored counts are empty: pass cik, start and end explicitly")
    span = counts.agg(F.min("date"), F.max("date")).first()
    return top[0], span[0], span[1]


def _params(counts: DataFrame, cik: str | None, start: str | None, end: str | None):
    if cik is None or start is None or end is None:
        d_cik, d_start, d_end = report_params(counts)
        cik = d_cik if cik is None else cik
        start = d_start if start is None else start
        end = d_end if end is None else end
    return cik, start, end


def country_totals(spark: SparkSession, tables_dir: str, cik: str | None = None,
                   start: str | None = None, end: str | None = None) -> DataFrame:
    """One company's requests by country over a date range, for the world map."""
    counts = Tables(spark, tables_dir).access_counts
    return reports.country_totals(counts, *_params(counts, cik, start, end))


COUNTRY_TOTALS_SQL = "WITH " + REPORT_PARAMS + """
SELECT country_iso_code AS country, CAST(sum(count) AS BIGINT) AS value, country_iso_code AS name
FROM access_counts, params
WHERE cik = params.c AND CAST(date AS DATE) BETWEEN CAST(params.s AS DATE) AND CAST(params.e AS DATE)
GROUP BY country_iso_code"""


# The same country totals as a parameterised statement over the registered views.
COUNTRY_TOTALS_STATEMENT = """
SELECT country_iso_code AS country, CAST(sum(count) AS BIGINT) AS value, country_iso_code AS name
FROM access_counts
WHERE cik = :cik AND date >= :start AND date <= :end
  AND try_to_date(date, 'yyyy-MM-dd') BETWEEN to_date(:start) AND to_date(:end)
  AND date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'
GROUP BY country_iso_code"""


def country_totals_by_sql(spark: SparkSession, tables_dir: str, cik: str, start: str, end: str
                          ) -> DataFrame:
    """country_totals written as SQL over the table views, with bound parameters."""
    from filingmap.sources.views import run_sql
    return run_sql(spark, tables_dir, COUNTRY_TOTALS_STATEMENT,
                   {"cik": cik, "start": start, "end": end}, names=["access_counts"])


def city_totals(spark: SparkSession, tables_dir: str, cik: str | None = None,
                start: str | None = None, end: str | None = None) -> DataFrame:
    """One company's requests by city over a date range."""
    counts = Tables(spark, tables_dir).access_counts
    return reports.city_totals(counts, *_params(counts, cik, start, end))


CITY_TOTALS_SQL = "WITH " + REPORT_PARAMS + """
SELECT params.c AS cik, geoname_id, CAST(sum(count) AS BIGINT) AS total
FROM access_counts, params
WHERE cik = params.c AND CAST(date AS DATE) BETWEEN CAST(params.s AS DATE) AND CAST(params.e AS DATE)
GROUP BY params.c, geoname_id"""


def top_cities(spark: SparkSession, tables_dir: str, cik: str | None = None,
               start: str | None = None, end: str | None = None,
               k: int = reports.TOP_CITIES) -> DataFrame:
    """A company's k busiest cities in a date range with names and coordinates."""
    t = Tables(spark, tables_dir)
    counts = t.access_counts
    return reports.top_cities(counts, t.city_coordinates, *_params(counts, cik, start, end), k=k)


TOP_CITIES_SQL = "WITH " + REPORT_PARAMS + """,
top AS (
  SELECT geoname_id, CAST(sum(count) AS BIGINT) AS total
  FROM access_counts, params
  WHERE cik = params.c AND CAST(date AS DATE) BETWEEN CAST(params.s AS DATE) AND CAST(params.e AS DATE)
  GROUP BY geoname_id ORDER BY total DESC, geoname_id LIMIT 20
)
SELECT top.geoname_id, top.total AS value, c.country_name AS country, c.region_name AS region,
       c.city_name AS name, c.lat, c.lng AS lon
FROM top JOIN city_coordinates c USING (geoname_id)"""

# Title case in SQL: capitalise every run of letters.
TITLE_CASE_SQL = (r"array_to_string(list_transform(regexp_extract_all({x}, '(\p{{L}}+|\P{{L}}+)'), lambda "
                  r"r: CASE WHEN regexp_matches(r, '^\p{{L}}') THEN upper(r[1]) || lower(r[2:]) "
                  r"ELSE r END), '')")
STRIP_SQL = (r"regexp_replace({x}, '^[\s\x{{0b}}\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}]+|"
             r"[\s\x{{0b}}\x{{1c}}-\x{{1f}}\x{{85}}\p{{Z}}]+$', '', 'g')")


def company_display_name(spark: SparkSession, tables_dir: str, cik: str | None = None
                         ) -> DataFrame:
    """The title-cased display name of a company for the report header."""
    t = Tables(spark, tables_dir)
    if cik is None:
        cik = report_params(t.access_counts)[0]
    return reports.display_name(t.cik_company, cik)


COMPANY_DISPLAY_NAME_SQL = "WITH " + REPORT_PARAMS + """
SELECT params.c AS cik, """ + TITLE_CASE_SQL.format(x="(SELECT min(name) FROM cik_company WHERE cik = params.c)") + """ AS name
FROM params"""


def default_keyword(reqs: DataFrame) -> str:
    """The keyword with a letter or digit that users searched most often (ties to the smallest)."""
    row = (reqs.where((F.col("kind") == "search") & F.col("keyword").rlike(r"[\p{L}\p{N}]"))
           .groupBy("keyword").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.asc("keyword")).select("keyword").first())
    return row[0] if row else ""


def company_search(spark: SparkSession, tables_dir: str, keyword: str | None = None) -> DataFrame:
    """Directory companies whose name contains a keyword, with tidied display names."""
    t = Tables(spark, tables_dir)
    if keyword is None:
        keyword = default_keyword(t.report_requests)
    return reports.search_companies(t.cik_company, keyword)


COMPANY_SEARCH_SQL = r"""
WITH k AS (
  SELECT keyword FROM report_requests WHERE kind = 'search' AND regexp_matches(keyword, '[\p{L}\p{N}]')
  GROUP BY keyword ORDER BY count(*) DESC, keyword LIMIT 1
)
SELECT cik, """ + TITLE_CASE_SQL.format(x=STRIP_SQL.format(x="name")) + r""" AS name
FROM cik_company, k
WHERE name LIKE '%' || replace(upper(k.keyword), '\', '\\') || '%' ESCAPE '\'"""


def company_report(spark: SparkSession, tables_dir: str, cik: str | None = None,
                   start: str | None = None, end: str | None = None,
                   record_path: str | None = None) -> DataFrame:
    """The report form's answer in one row: name, period, country totals and top cities.

    The row is also stored as the JSON record that the map page reads.
    """
    t = Tables(spark, tables_dir)
    counts = t.access_counts
    report = materialize(reports.company_report(counts, t.cik_company, t.city_coordinates,
                                                *_params(counts, cik, start, end)), "report")
    reports.report_json(report).select("record").write.text(record_path or run_folder(spark, "report-record"))
    return report


def city_map_totals(spark: SparkSession, tables_dir: str, start: str | None = None,
                    end: str | None = None) -> DataFrame:
    """All companies' requests per city over a date range, with coordinates."""
    t = Tables(spark, tables_dir)
    counts = t.access_counts
    if start is None or end is None:
        span = counts.agg(F.min("date"), F.max("date")).first()
        start = span[0] if start is None else start
        end = span[1] if end is None else end
    in_range = counts.where((F.col("date") >= start) & (F.col("date") <= end)
                            & strict_date("date").between(F.to_date(F.lit(start)),
                                                          F.to_date(F.lit(end))))
    per_city = in_range.groupBy("geoname_id").agg(F.sum("count").alias("total"),
                                                  F.countDistinct("cik").alias("companies"))
    return (per_city.join(t.city_coordinates, "geoname_id")
            .select("geoname_id", F.col("total").cast("long"), "companies", "city_name",
                    "country_name", "lat", "lng"))


CITY_MAP_TOTALS_SQL = "WITH " + REPORT_PARAMS + """,
pc AS (
  SELECT geoname_id, CAST(sum(count) AS BIGINT) AS total, CAST(count(DISTINCT cik) AS BIGINT) AS companies
  FROM access_counts, params
  WHERE CAST(date AS DATE) BETWEEN CAST(params.s AS DATE) AND CAST(params.e AS DATE)
  GROUP BY geoname_id
)
SELECT pc.geoname_id, total, companies, city_name, country_name, lat, lng
FROM pc JOIN city_coordinates USING (geoname_id)"""


def answer_report_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country totals for every report request users sent, in one batch."""
    t = Tables(spark, tables_dir)
    return requests.answer_country_totals(t.report_requests, t.access_counts)


VALID_REPORTS_SQL = r"""
rq AS (
  SELECT request_id, cik, CAST(TRY_STRPTIME(start_date, '%Y-%m-%d') AS DATE) AS s,
         CAST(TRY_STRPTIME(end_date, '%Y-%m-%d') AS DATE) AS e
  FROM report_requests
  WHERE kind = 'report' AND regexp_matches(start_date, '^\d{4}-\d{2}-\d{2}$')
    AND regexp_matches(end_date, '^\d{4}-\d{2}-\d{2}$')
),
ok AS (SELECT * FROM rq WHERE s IS NOT NULL AND e IS NOT NULL)"""

ANSWER_REPORT_REQUESTS_SQL = "WITH " + VALID_REPORTS_SQL + """
SELECT ok.request_id, a.country_iso_code AS country, CAST(sum(a.count) AS BIGINT) AS value
FROM ok JOIN access_counts a ON a.cik = ok.cik AND CAST(a.date AS DATE) BETWEEN ok.s AND ok.e
GROUP BY 1, 2"""


def answer_report_requests_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 cities with coordinates for every report request, in one batch."""
    t = Tables(spark, tables_dir)
    return (requests.answer_top_cities(t.report_requests, t.access_counts, t.city_coordinates)
            .select("request_id", "geoname_id", "value", "country", "name", "lat", "lon"))


ANSWER_REPORT_REQUESTS_CITIES_SQL = "WITH " + VALID_REPORTS_SQL + """,
tot AS (
  SELECT ok.request_id, a.geoname_id, CAST(sum(a.count) AS BIGINT) AS value
  FROM ok JOIN access_counts a ON a.cik = ok.cik AND CAST(a.date AS DATE) BETWEEN ok.s AND ok.e
  GROUP BY 1, 2
),
top AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY value DESC, geoname_id) AS rn
                 FROM tot) WHERE rn <= 20
)
SELECT top.request_id, top.geoname_id, top.value, c.country_name AS country, c.city_name AS name,
       c.lat, c.lng AS lon
FROM top JOIN city_coordinates c USING (geoname_id)"""


def report_records_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each answerable report request's result as the JSON record the map page reads."""
    t = Tables(spark, tables_dir)
    return requests.report_records(t.report_requests, t.access_counts, t.cik_company,
                                   t.city_coordinates)


def validate_report_requests(spark: SparkSession, tables_dir: str, rejected_path: str | None = None) -> DataFrame:
    """Each report request's usable dates and key, with the reason when it cannot be answered.

    Requests that cannot be answered are also stored as a table of their own.
    """
    t = Tables(spark, tables_dir)
    checked = materialize(requests.validate_reports(t.report_requests, t.cik_company), "checked-requests")
    checked.where(F.col("status") != "ok").write.parquet(rejected_path or run_folder(spark, "rejected-requests"))
    return checked


VALIDATE_REPORT_REQUESTS_SQL = r"""
WITH rq AS (
  SELECT request_id, cik,
         CASE WHEN regexp_matches(start_date, '^\d{4}-\d{2}-\d{2}$')
              THEN CAST(TRY_STRPTIME(start_date, '%Y-%m-%d') AS DATE) END AS "start",
         CASE WHEN regexp_matches(end_date, '^\d{4}-\d{2}-\d{2}$')
              THEN CAST(TRY_STRPTIME(end_date, '%Y-%m-%d') AS DATE) END AS "end"
  FROM report_requests WHERE kind = 'report'
)
SELECT request_id, cik, "start", "end",
       CASE WHEN "start" IS NULL OR "end" IS NULL THEN 'bad_date'
            WHEN "end" < "start" THEN 'reversed'
            WHEN cik NOT IN (SELECT cik FROM cik_company) OR cik IS NULL THEN 'unknown_cik'
            ELSE 'ok' END AS status
FROM rq"""


def report_demand_by_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Companies ranked by how often users asked for their report."""
    return requests.report_demand(Tables(spark, tables_dir).report_requests)


REPORT_DEMAND_BY_COMPANY_SQL = r"""
WITH d AS (
  SELECT """ + STRIP_SQL.format(x="cik") + r""" AS cik, count(*) AS requests,
         min(requested_at) AS first_at, max(requested_at) AS last_at
  FROM report_requests WHERE kind = 'report' AND cik IS NOT NULL GROUP BY 1
)
SELECT cik, CAST(requests AS BIGINT) AS requests, first_at, last_at,
       CAST(dense_rank() OVER (ORDER BY requests DESC) AS INTEGER) AS rank
FROM d"""


def answer_search_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every search users typed, how many directory names and companies it matches."""
    t = Tables(spark, tables_dir)
    return requests.answer_searches(t.report_requests, t.cik_company)


SEARCH_MATCHES_SQL = r"""
s AS (SELECT request_id, keyword FROM report_requests WHERE kind = 'search'),
m AS (
  SELECT s.request_id, count(c.cik) AS matches, count(DISTINCT c.cik) AS companies
  FROM s LEFT JOIN cik_company c
    ON c.name LIKE '%' || replace(upper(s.keyword), '\', '\\') || '%' ESCAPE '\'
  GROUP BY s.request_id
)"""

ANSWER_SEARCH_REQUESTS_SQL = "WITH " + SEARCH_MATCHES_SQL + """
SELECT s.request_id, s.keyword, CAST(coalesce(m.matches, 0) AS BIGINT) AS matches,
       CAST(coalesce(m.companies, 0) AS BIGINT) AS companies
FROM s LEFT JOIN m USING (request_id)"""


def search_keyword_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What users search for, tidied to terms, and how often a term found nothing."""
    t = Tables(spark, tables_dir)
    return requests.keyword_stats(t.report_requests, t.cik_company)


SEARCH_KEYWORD_STATS_SQL = "WITH " + SEARCH_MATCHES_SQL + """
SELECT upper(""" + STRIP_SQL.format(x="s.keyword") + """) AS term, CAST(count(*) AS BIGINT) AS searches,
       CAST(count(*) FILTER (WHERE coalesce(m.matches, 0) = 0) AS BIGINT) AS zero_hit
FROM s LEFT JOIN m USING (request_id) WHERE s.keyword IS NOT NULL GROUP BY 1"""
