"""Company reports over the stored daily counts: totals by country and city, top cities.

A report selects one company's rows over an inclusive date range. Both
filters reach the Parquet scan (exact key, ISO text range), and the date is
also parsed strictly so malformed text never matches.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmap.functions.dates import period_label, strict_date
from filingmap.functions.text import strip_space, title_case

TOP_CITIES = 20


def check_period(start: str, end: str) -> None:
    """Reject a report period whose dates are not real YYYY-MM-DD dates.

    A reversed period is allowed and simply selects nothing.
    """
    for value in (start, end):
        try:
            ok = re.fullmatch(r"\d{4}-\d{2}-\d{2}", value or "") and date.fromisoformat(value)
        except ValueError:
            ok = False
        if not ok:
            raise ValueError(f"report dates must be YYYY-MM-DD, got {value!r}")


def company_period(counts: DataFrame, cik: str, start: str, end: str) -> DataFrame:
    """Stored rows of one company with a date from start to end, both included."""
    check_period(start, end)
    return counts.where((F.col("cik") == F.lit(cik))
                        & (F.col("date") >= F.lit(start)) & (F.col("date") <= F.lit(end))
                        & strict_date("date").between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))


def country_totals(counts: DataFrame, cik: str, start: str, end: str) -> DataFrame:
    """(country, value, name): the period's requests per country; NULL country is a group."""
    return (company_period(counts, cik, start, end)
            .groupBy("country_iso_code").agg(F.sum("count").alias("value"))
            .select(F.col("country_iso_code").alias("country"), F.col("value").cast("long"),
                    F.col("country_iso_code").alias("name")))


def city_totals(counts: DataFrame, cik: str, start: str, end: str) -> DataFrame:
    """(cik, geoname_id, total): the period's requests per city."""
    return (company_period(counts, cik, start, end)
            .groupBy("geoname_id").agg(F.sum("count").alias("total"))
            .select(F.lit(cik).alias("cik"), "geoname_id", F.col("total").cast("long")))


def top_cities(counts: DataFrame, coordinates: DataFrame, cik: str, start: str, end: str,
               k: int = TOP_CITIES) -> DataFrame:
    """The k busiest cities, cut before the join to coordinates.

    Cities without coordinates drop (ranks are not refilled); a city with two
    coordinate rows appears twice. The cut side has at most k rows, so it is
    the broadcast side.
    """
    ranked = (city_totals(counts, cik, start, end)
              .orderBy(F.desc("total"), F.asc("geoname_id")).limit(k))
    return (F.broadcast(ranked).join(coordinates, "geoname_id")
            .select("geoname_id", F.col("total").alias("value"),
                    F.col("country_name").alias("country"), F.col("region_name").alias("region"),
                    F.col("city_name").alias("name"), "lat", F.col("lng").alias("lon")))


def display_name(directory: DataFrame, cik: str) -> DataFrame:
    """One row (cik, name): the smallest stored name of the company, title-cased, NULL if unknown."""
    return (directory.where(F.col("cik") == F.lit(cik))
            .agg(F.min("name").alias("name"))
            .select(F.lit(cik).alias("cik"), title_case("name").alias("name")))


def search_companies(directory: DataFrame, keyword: str) -> DataFrame:
    """Directory rows whose stored name contains the keyword's pattern; names tidied."""
    pattern = "%" + keyword.upper().replace("\\", "\\\\") + "%"
    return (directory.where(F.col("name").like(pattern))
            .select("cik", title_case(strip_space("name")).alias("name")))


COUNTRY_STRUCT = "struct<country:string,value:bigint,name:string>"
CITY_STRUCT = "struct<value:bigint,country:string,region:string,name:string,lat:double,lon:double>"


def sorted_countries(rows: Column) -> Column:
    """Country records ordered by value descending, then country ascending with NULL last."""
    keyed = F.transform(rows, lambda r: F.struct(
        (-r["value"]).alias("k1"), r["country"].isNull().alias("k2"), r["country"].alias("k3"),
        r.alias("rec")))
    return F.transform(F.sort_array(keyed), lambda x: x["rec"])


def sorted_cities(rows: Column) -> Column:
    """City records ordered by value descending, then geoname_id ascending, without the id."""
    keyed = F.transform(rows, lambda r: F.struct(
        (-r["value"]).alias("k1"), r["geoname_id"].alias("k2"), r.alias("rec")))
    return F.transform(F.sort_array(keyed), lambda x: F.struct(
        x["rec"]["value"].alias("value"), x["rec"]["country"].alias("country"),
        x["rec"]["region"].alias("region"), x["rec"]["name"].alias("name"),
        x["rec"]["lat"].alias("lat"), x["rec"]["lon"].alias("lon")))


def country_record() -> Column:
    return F.struct("country", "value", "name")


def city_record() -> Column:
    return F.struct("geoname_id", "value", "country", "region", "name", "lat", "lon")


def company_report(counts: DataFrame, directory: DataFrame, coordinates: DataFrame,
                   cik: str, start: str, end: str) -> DataFrame:
    """One row: cik, display name, period label, sorted country and city records.

    The three parts are single-row aggregates keyed by the company, joined on
    that key.
    """
    countries = country_totals(counts, cik, start, end)
    countries = countries.agg(F.collect_list(country_record()).alias("c")).select(
        F.lit(cik).alias("cik"), sorted_countries(F.col("c")).alias("countries"))
    cities = top_cities(counts, coordinates, cik, start, end)
    cities = cities.agg(F.collect_list(city_record()).alias("c")).select(
        F.lit(cik).alias("cik"), sorted_cities(F.col("c")).alias("cities"))
    name = display_name(directory, cik).withColumn(
        "period", period_label(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
    return (name.join(countries, "cik").join(cities, "cik")
            .select("cik", "name", "period", "countries", "cities"))


def report_json(report: DataFrame) -> DataFrame:
    """Add ``record``: the report as a JSON object with NULL fields kept."""
    body = F.struct("name", "period", "countries", "cities")
    return report.withColumn("record", F.to_json(body, {"ignoreNullFields": "false"}))
