"""Answering the report and search requests users sent, as batches.

Each batch joins the requests to stored counts that are already summed per
company, span of days and country or city, so thousands of reports are one
shuffle instead of thousands of queries, and a report over a year reads a few
sums instead of a year of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingmap.functions.dates import period_label, strict_date
from filingmap.functions.text import strip_space, title_case
from filingmap.operators import reports, search
from filingmap.operators.joins import broadcast_if_small


def parsed_reports(requests: DataFrame) -> DataFrame:
    """Report requests with start and end parsed strictly (NULL when not YYYY-MM-DD)."""
    return (requests.where(F.col("kind") == "report")
            .select("request_id", "requested_at", "cik",
                    strict_date("start_date").alias("start"), strict_date("end_date").alias("end")))


def answerable_reports(requests: DataFrame) -> DataFrame:
    """Report requests whose two dates are valid: (request_id, cik, start, end)."""
    return (parsed_reports(requests)
            .where(F.col("start").isNotNull() & F.col("end").isNotNull())
            .select("request_id", "cik", "start", "end"))


def validate_reports(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """Every report request with its first failing check, or 'ok'."""
    known = directory.select("cik").distinct().withColumn("known", F.lit(True))
    parsed = parsed_reports(requests).join(known, "cik", "left")
    status = (F.when(F.col("start").isNull() | F.col("end").isNull(), "bad_date")
              .when(F.col("end") < F.col("start"), "reversed")
              .when(F.col("known").isNull(), "unknown_cik")
              .otherwise("ok"))
    return parsed.select("request_id", "cik", "start", "end", status.alias("status"))


def _totals(requests: DataFrame, counts: DataFrame, key: str) -> DataFrame:
    """(request_id, <key>, value): stored requests over the days of each answerable report.

    Spans of 2^level days start at multiples of their width. Every report's
    days are split into at most two spans of each level, and counts are summed
    over the same spans, so a company's reports never meet each of its days.
    """
    asked = answerable_reports(requests).where(F.col("start") <= F.col("end"))
    day = F.unix_date(strict_date("date"))
    first, last = counts.agg(F.min(day), F.max(day)).first()
    days = 0 if first is None else last - first + 1
    level = F.explode(F.sequence(F.lit(0), F.lit(max(days.bit_length() - 1, 0)))).alias("level")
    width = F.pow(F.lit(2), F.col("level"))

    low, high = F.ceil(F.col("from_day") / width), F.floor(F.col("to_day") / width)
    ends = F.array(F.when(low % 2 != 0, low), F.when(high % 2 != 0, high - 1))
    spans = (asked.select("request_id", "cik", F.greatest(F.unix_date("start"), F.lit(first)).alias("from_day"),
                          (F.least(F.unix_date("end"), F.lit(last)) + 1).alias("to_day"), level)
             .where(low < high).select("request_id", "cik", "level", F.explode(ends).alias("span"))
             .where(F.col("span").isNotNull()))
    stored = (counts.join(broadcast_if_small(asked.select("cik").distinct()), "cik", "left_semi")
              .groupBy("cik", day.alias("day"), key).agg(F.sum("count").alias("total"))
              .select("cik", "day", key, "total", level)
              .groupBy("cik", "level", F.floor(F.col("day") / width).alias("span"), key)
              .agg(F.sum("total").alias("total")))
    return (spans.join(stored, ["cik", "level", "span"])
            .groupBy("request_id", key).agg(F.sum("total").alias("value")))


def answer_country_totals(requests: DataFrame, counts: DataFrame) -> DataFrame:
    """(request_id, country, value) for every answerable report request."""
    return (_totals(requests, counts, "country_iso_code")
            .select("request_id", F.col("country_iso_code").alias("country"),
                    F.col("value").cast("long")))


def answer_top_cities(requests: DataFrame, counts: DataFrame, coordinates: DataFrame,
                      k: int = reports.TOP_CITIES) -> DataFrame:
    """Per answerable report request: its k busiest cities, cut, then joined to coordinates.

    The per-request cut is a row_number filter, which Spark applies partially
    before the shuffle (a window group limit), so no request ships more than
    k cities per task.
    """
    totals = _totals(requests, counts, "geoname_id")
    rank = F.row_number().over(Window.partitionBy("request_id")
                               .orderBy(F.desc("value"), F.asc("geoname_id")))
    top = totals.withColumn("rank", rank).where(F.col("rank") <= k)
    return (top.join(coordinates, "geoname_id")
            .select("request_id", "geoname_id", F.col("value").cast("long"),
                    F.col("country_name").alias("country"), F.col("region_name").alias("region"),
                    F.col("city_name").alias("name"), "lat", F.col("lng").alias("lon")))


def report_records(requests: DataFrame, counts: DataFrame, directory: DataFrame,
                   coordinates: DataFrame) -> DataFrame:
    """(request_id, record): each answerable report as the JSON the map page reads."""
    reqs = answerable_reports(requests)
    countries = (answer_country_totals(requests, counts)
                 .withColumn("name", F.col("country"))
                 .groupBy("request_id")
                 .agg(F.collect_list(F.struct("country", "value", "name")).alias("c"))
                 .select("request_id", reports.sorted_countries(F.col("c")).alias("countries")))
    cities = (answer_top_cities(requests, counts, coordinates)
              .groupBy("request_id").agg(F.collect_list(reports.city_record()).alias("c"))
              .select("request_id", reports.sorted_cities(F.col("c")).alias("cities")))
    names = directory.groupBy("cik").agg(F.min("name").alias("first_name"))
    rows = (reqs.join(names, "cik", "left")
            .join(countries, "request_id", "left").join(cities, "request_id", "left")
            .select("request_id", title_case("first_name").alias("name"),
                    period_label("start", "end").alias("period"),
                    F.coalesce("countries", F.array().cast(f"array<{reports.COUNTRY_STRUCT}>"))
                    .alias("countries"),
                    F.coalesce("cities", F.array().cast(f"array<{reports.CITY_STRUCT}>"))
                    .alias("cities")))
    return reports.report_json(rows).select("request_id", "record")


def answer_searches(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """(request_id, keyword, matches, companies) for every search request."""
    searches = requests.where(F.col("kind") == "search").select("request_id", "keyword")
    counted = search.pattern_matches(search.pattern_table(searches), directory)
    return (searches.join(counted.hint("merge"), F.upper("keyword") == F.col("upper_kw"), "left")
            .select("request_id", "keyword",
                    F.coalesce("matches", F.lit(0)).cast("long").alias("matches"),
                    F.coalesce("companies", F.lit(0)).cast("long").alias("companies")))


def keyword_stats(requests: DataFrame, directory: DataFrame) -> DataFrame:
    """(term, searches, zero_hit): typed keywords tidied, and how often they found nothing."""
    answered = answer_searches(requests.where(F.col("keyword").isNotNull()), directory)
    return (answered.groupBy(F.upper(strip_space("keyword")).alias("term"))
            .agg(F.count(F.lit(1)).alias("searches"),
                 F.count(F.when(F.col("matches") == 0, 1)).alias("zero_hit")))


def report_demand(requests: DataFrame) -> DataFrame:
    """(cik, requests, first_at, last_at, rank): companies by how often their report was asked."""
    demand = (requests.where((F.col("kind") == "report") & F.col("cik").isNotNull())
              .groupBy(strip_space("cik").alias("cik"))
              .agg(F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_at"),
                   F.max("requested_at").alias("last_at")))
    # A dense rank depends only on the distinct request counts, a short list,
    # so only that list is ordered in one window; companies join back to it.
    levels = demand.select("requests").distinct()
    ranked = levels.select("requests", F.dense_rank().over(
        Window.partitionBy(F.lit(0)).orderBy(F.desc("requests"))).cast("int").alias("rank"))
    return demand.join(ranked, "requests").select("cik", "requests", "first_at", "last_at", "rank")
