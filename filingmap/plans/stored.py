"""Jobs over the stored daily counts: trends, rankings, shares, audits and forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filingmap.operators import stored
from filingmap.operators.layout import layout_by_city_and_company
from filingmap.schemas import FACT_COLUMNS
from filingmap.session import run_folder
from filingmap.sources.fact_store import FactStore
from filingmap.sources.tables import Tables
from filingmap.sources.unloads import read_unloads, unload_report
from filingmap.sources.views import run_sql


def _counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).access_counts


def country_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests for all companies per day and country."""
    return stored.country_daily_totals(_counts(spark, tables_dir))


COUNTRY_DAILY_TOTALS_SQL = """
SELECT CAST(date AS DATE) AS date, country_iso_code, CAST(sum(count) AS BIGINT) AS total,
       CAST(count(DISTINCT cik) AS BIGINT) AS companies, CAST(count(DISTINCT geoname_id) AS BIGINT) AS cities
FROM access_counts GROUP BY 1, 2"""


def company_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's requests per day, with the cities and countries they came from."""
    return stored.company_daily_totals(_counts(spark, tables_dir))


COMPANY_DAILY_TOTALS_SQL = """
SELECT cik, CAST(date AS DATE) AS date, CAST(sum(count) AS BIGINT) AS total,
       CAST(count(DISTINCT geoname_id) AS BIGINT) AS cities,
       CAST(count(DISTINCT country_iso_code) AS BIGINT) AS countries
FROM access_counts GROUP BY 1, 2"""


def top_companies_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most requested companies in each country over the stored period."""
    return stored.top_companies_by_country(_counts(spark, tables_dir))


TOP_COMPANIES_BY_COUNTRY_SQL = """
SELECT country_iso_code, CAST(rank AS INTEGER) AS rank, cik, total FROM (
  SELECT country_iso_code, cik, CAST(sum(count) AS BIGINT) AS total,
         row_number() OVER (PARTITION BY country_iso_code ORDER BY sum(count) DESC, cik) AS rank
  FROM access_counts WHERE country_iso_code IS NOT NULL GROUP BY 1, 2
) WHERE rank <= 10"""


def monthly_company_country_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily counts rolled up to months per company and country."""
    return stored.monthly_company_country_totals(_counts(spark, tables_dir))


MONTHLY_COMPANY_COUNTRY_TOTALS_SQL = """
SELECT CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month, cik, country_iso_code,
       CAST(sum(count) AS BIGINT) AS total, CAST(count(DISTINCT date) AS BIGINT) AS days
FROM access_counts GROUP BY 1, 2, 3"""


def country_share_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each country's share of a company's requests over the stored period."""
    return stored.country_share_per_company(_counts(spark, tables_dir))


COUNTRY_SHARE_PER_COMPANY_SQL = """
SELECT cik, country_iso_code, CAST(sum(count) AS BIGINT) AS total,
       sum(count) / nullif(sum(sum(count)) OVER (PARTITION BY cik), 0) AS share
FROM access_counts GROUP BY 1, 2"""


def rolling_7day_company_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's requests over the seven days ending on each active day."""
    return stored.rolling_7day_company_requests(_counts(spark, tables_dir))


ROLLING_7DAY_COMPANY_REQUESTS_SQL = """
WITH d AS (SELECT cik, CAST(date AS DATE) AS date, sum(count) AS t FROM access_counts GROUP BY 1, 2)
SELECT cik, date, CAST(t AS BIGINT) AS day_total,
       CAST(sum(t) OVER (PARTITION BY cik ORDER BY date
                         RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS BIGINT) AS total_7d
FROM d"""


def week_over_week_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company's weekly requests per country against the week before."""
    return stored.week_over_week_change(_counts(spark, tables_dir))


WEEK_OVER_WEEK_CHANGE_SQL = """
WITH w AS (
  SELECT cik, country_iso_code, CAST(date_trunc('week', CAST(date AS DATE)) AS DATE) AS week,
         sum(count) AS total
  FROM access_counts GROUP BY 1, 2, 3
)
SELECT a.cik, a.country_iso_code, a.week, CAST(a.total AS BIGINT) AS total,
       CAST(coalesce(b.total, 0) AS BIGINT) AS prev_total,
       CAST(a.total - coalesce(b.total, 0) AS BIGINT) AS change
FROM w a LEFT JOIN w b ON a.cik = b.cik AND a.country_iso_code IS NOT DISTINCT FROM b.country_iso_code
                      AND b.week = a.week - INTERVAL 7 DAY"""


def new_countries_per_company(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per company, when each country first requested its filings."""
    return stored.new_countries_per_company(_counts(spark, tables_dir))


NEW_COUNTRIES_PER_COMPANY_SQL = """
WITH r AS (SELECT cik, country_iso_code, CAST(date AS DATE) AS d, count FROM access_counts
           WHERE country_iso_code IS NOT NULL AND count > 0),
f AS (SELECT cik, country_iso_code, min(d) AS first_date FROM r GROUP BY 1, 2)
SELECT f.cik, f.country_iso_code, f.first_date,
       CAST(date_trunc('month', f.first_date) AS DATE) AS first_month,
       CAST(sum(r.count) AS BIGINT) AS total_first_day
FROM f JOIN r ON r.cik = f.cik AND r.country_iso_code = f.country_iso_code AND r.d = f.first_date
GROUP BY 1, 2, 3, 4"""


def company_country_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals per company and country, per company, and overall, in one pass."""
    return stored.company_country_rollup(_counts(spark, tables_dir))


COMPANY_COUNTRY_ROLLUP_SQL = """
SELECT CAST(CASE grouping(cik, country_iso_code) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       cik, country_iso_code, CAST(sum(count) AS BIGINT) AS total
FROM access_counts GROUP BY ROLLUP (cik, country_iso_code)"""


def interest_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How concentrated each company's interest is across cities, per month."""
    return stored.interest_concentration(_counts(spark, tables_dir))


INTEREST_CONCENTRATION_SQL = """
WITH g AS (
  SELECT CAST(date_trunc('month', CAST(date AS DATE)) AS DATE) AS month, cik, geoname_id,
         CAST(sum(count) AS DOUBLE) AS t
  FROM access_counts GROUP BY 1, 2, 3
)
SELECT month, cik, CAST(sum(t) AS BIGINT) AS total, CAST(count(*) FILTER (WHERE t > 0) AS BIGINT) AS cities,
       max(t) / sum(t) AS top_share, sum(t * t) / (sum(t) * sum(t)) AS hhi
FROM g GROUP BY 1, 2 HAVING sum(t) <> 0"""


def cities_without_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cities carrying stored requests but missing display coordinates."""
    t = Tables(spark, tables_dir)
    return stored.cities_without_coordinates(t.access_counts, t.city_coordinates)


CITIES_WITHOUT_COORDINATES_SQL = """
SELECT geoname_id, CAST(sum(count) AS BIGINT) AS total, CAST(count(DISTINCT cik) AS BIGINT) AS companies
FROM access_counts WHERE geoname_id NOT IN (SELECT geoname_id FROM city_coordinates)
GROUP BY geoname_id"""


def fact_key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored keys that occur more than once or have a NULL part."""
    return stored.fact_key_violations(_counts(spark, tables_dir))


FACT_KEY_VIOLATIONS_SQL = """
SELECT geoname_id, cik, date, CAST(count(*) AS BIGINT) AS n,
       CAST(count(DISTINCT count) AS BIGINT) AS distinct_counts
FROM access_counts GROUP BY 1, 2, 3
HAVING count(*) > 1 OR geoname_id IS NULL OR cik IS NULL OR date IS NULL"""


def dedupe_access_counts(spark: SparkSession, tables_dir: str, store_path: str | None = None
                         ) -> DataFrame:
    """Remove rows repeated by loading a day twice, and store the result by date."""
    store = FactStore(spark, store_path or run_folder(spark, "deduped") + "/daily_access")
    store.replace_days(stored.dedupe_access_counts(_counts(spark, tables_dir)))
    return store.read().select(*FACT_COLUMNS)


DEDUPE_ACCESS_COUNTS_SQL = """
SELECT DISTINCT CAST(date AS DATE) AS date, cik, count, country_iso_code, geoname_id FROM access_counts"""


def approx_request_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each company's daily requests."""
    return stored.request_quantiles(_counts(spark, tables_dir))


def request_volume_forecast(spark: SparkSession, tables_dir: str, horizon: int = 14) -> DataFrame:
    """Each company's forecast daily requests for the two weeks after the stored period."""
    return stored.forecast_daily_requests(_counts(spark, tables_dir), horizon=horizon)


def read_fact_from_database(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Load the reporting database's daily counts back from its text unloads into a store by date.

    Only days whose unload is complete are replaced; see ``database_unload_report`` for the others.
    """
    store = FactStore(spark, store_path or run_folder(spark, "unloaded") + "/daily_access")
    store.replace_days(read_unloads(Tables(spark, tables_dir).reporting_dump))
    return store.read()


READ_FACT_FROM_DATABASE_SQL = r"""
WITH f AS (SELECT dump_file, line, string_split(line, chr(9)) AS p FROM reporting_dump),
done AS (SELECT dump_file FROM f GROUP BY 1
         HAVING bool_or(line = '\.') AND bool_and(line = '\.' OR len(p) = 5))
SELECT CAST(p[4] AS DATE) AS date, nullif(p[2], '\N') AS cik, CAST(p[3] AS BIGINT) AS count,
       nullif(p[5], '\N') AS country_iso_code, CAST(nullif(p[1], '\N') AS BIGINT) AS geoname_id
FROM f WHERE line <> '\.' AND dump_file IN (SELECT dump_file FROM done)"""


def database_unload_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of every unload file of the reporting database: complete, interrupted or damaged."""
    return unload_report(Tables(spark, tables_dir).reporting_dump)


DATABASE_UNLOAD_REPORT_SQL = r"""
SELECT dump_file, CASE WHEN NOT bool_or(line = '\.') THEN 'interrupted'
                       WHEN bool_or(line <> '\.' AND len(string_split(line, chr(9))) <> 5) THEN 'damaged'
                       ELSE 'complete' END AS state,
       count(*) FILTER (WHERE line <> '\.' AND len(string_split(line, chr(9))) = 5) AS rows,
       count(*) FILTER (WHERE line <> '\.' AND len(string_split(line, chr(9))) <> 5) AS bad_lines
FROM reporting_dump GROUP BY 1"""


COMPARE_TWO_COMPANIES = """
WITH counted AS (
  SELECT cik, country_iso_code, count FROM access_counts
  WHERE date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AND try_cast(date AS date) BETWEEN date(:start) AND date(:end)
), busiest AS (
  SELECT cik, row_number() OVER (ORDER BY count(*) DESC, cik) AS place FROM counted GROUP BY cik
  ORDER BY place LIMIT 2
), pair AS (
  SELECT coalesce(:a, max(CASE WHEN place = 1 THEN cik END)) AS a,
         coalesce(:b, max(CASE WHEN place = 2 THEN cik END)) AS b FROM busiest
)
SELECT country_iso_code, coalesce(sum(CASE WHEN cik = a THEN count END), 0) AS total_a,
       coalesce(sum(CASE WHEN cik = b THEN count END), 0) AS total_b
FROM counted JOIN pair ON cik = a OR cik = b GROUP BY country_iso_code"""


def sql_over_views(spark: SparkSession, tables_dir: str, statement: str = COMPARE_TWO_COMPANIES,
                   args: dict | None = None, names: list[str] | None = None) -> DataFrame:
    """Run SQL over the tables by name (all, or those in ``names``), its parameters (:name) bound as values.

    The statement given here compares two companies' requests country by
    country: ``a`` and ``b``, or the two with the most stored rows, from ``start`` to ``end``.
    """
    if statement == COMPARE_TWO_COMPANIES:
        args = {"a": None, "b": None, "start": "2016-01-01", "end": "2016-01-31"} | (args or {})
    return run_sql(spark, tables_dir, statement, args, names)


SQL_OVER_VIEWS_SQL = """
WITH c AS (SELECT * FROM access_counts WHERE TRY_CAST(date AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2016-01-31'),
p AS (SELECT cik, row_number() OVER (ORDER BY count(*) DESC, cik) AS n FROM c GROUP BY 1)
SELECT country_iso_code, CAST(coalesce(sum(count) FILTER (WHERE n = 1), 0) AS BIGINT) AS total_a,
       CAST(coalesce(sum(count) FILTER (WHERE n = 2), 0) AS BIGINT) AS total_b
FROM c JOIN p USING (cik) WHERE n <= 2 GROUP BY 1"""


def fact_layout_by_city_and_company(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored counts in 64 files, so that reports on one company or one city read few of them."""
    return layout_by_city_and_company(_counts(spark, tables_dir), out_dir)
