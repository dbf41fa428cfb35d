"""Analytics over the stored daily counts (the legacy store or a rebuilt fact).

Input rows are (geoname_id, cik, count, date, country_iso_code) with the date
as ISO text; every stored row counts, repeated rows included. Windows are
partitioned by company (or company and country), so each window holds one
company's days, never the whole table; top-k cuts use row_number filters,
which Spark evaluates partially before the shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filingmap.functions.dates import month_start, strict_date, week_start
from filingmap.schemas import FACT_COLUMNS


def with_day(counts: DataFrame) -> DataFrame:
    """The rows with ``day``, their date text parsed."""
    return counts.withColumn("day", strict_date("date"))


def country_daily_totals(counts: DataFrame) -> DataFrame:
    return (with_day(counts).groupBy("day", "country_iso_code")
            .agg(F.sum("count").alias("total"), F.countDistinct("cik").alias("companies"),
                 F.countDistinct("geoname_id").alias("cities"))
            .select(F.col("day").alias("date"), "country_iso_code",
                    F.col("total").cast("long"), "companies", "cities"))


def company_daily_totals(counts: DataFrame) -> DataFrame:
    return (with_day(counts).groupBy("cik", "day")
            .agg(F.sum("count").alias("total"), F.countDistinct("geoname_id").alias("cities"),
                 F.countDistinct("country_iso_code").alias("countries"))
            .select("cik", F.col("day").alias("date"), F.col("total").cast("long"),
                    "cities", "countries"))


def top_companies_by_country(counts: DataFrame, k: int = 10) -> DataFrame:
    totals = (counts.where(F.col("country_iso_code").isNotNull())
              .groupBy("country_iso_code", "cik").agg(F.sum("count").alias("total")))
    rank = F.row_number().over(Window.partitionBy("country_iso_code")
                               .orderBy(F.desc("total"), F.asc("cik")))
    return (totals.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("country_iso_code", F.col("rank").cast("int"), "cik",
                    F.col("total").cast("long")))


def monthly_company_country_totals(counts: DataFrame) -> DataFrame:
    return (with_day(counts).groupBy(month_start("day").alias("month"), "cik", "country_iso_code")
            .agg(F.sum("count").cast("long").alias("total"), F.countDistinct("day").alias("days")))


def country_share_per_company(counts: DataFrame) -> DataFrame:
    totals = counts.groupBy("cik", "country_iso_code").agg(F.sum("count").alias("total"))
    company = F.sum("total").over(Window.partitionBy("cik"))
    return totals.select("cik", "country_iso_code", F.col("total").cast("long"),
                         F.try_divide(F.col("total").cast("double"), company).alias("share"))


def daily_company_totals(counts: DataFrame) -> DataFrame:
    """(cik, day, day_total): each company's stored requests per day."""
    return with_day(counts).groupBy("cik", "day").agg(F.sum("count").alias("day_total"))


def rolling_7day_company_requests(counts: DataFrame) -> DataFrame:
    last_7 = (Window.partitionBy("cik").orderBy(F.unix_date("day")).rangeBetween(-6, 0))
    return (daily_company_totals(counts)
            .select("cik", F.col("day").alias("date"), F.col("day_total").cast("long"),
                    F.sum("day_total").over(last_7).cast("long").alias("total_7d")))


def week_over_week_change(counts: DataFrame) -> DataFrame:
    weekly = (with_day(counts).groupBy("cik", "country_iso_code", week_start("day").alias("week"))
              .agg(F.sum("count").alias("total")))
    week_before = (Window.partitionBy("cik", "country_iso_code")
                   .orderBy(F.unix_date("week")).rangeBetween(-7, -7))
    prev = F.coalesce(F.sum("total").over(week_before), F.lit(0))
    return weekly.select("cik", "country_iso_code", "week", F.col("total").cast("long"),
                         prev.cast("long").alias("prev_total"),
                         (F.col("total") - prev).cast("long").alias("change"))


def new_countries_per_company(counts: DataFrame) -> DataFrame:
    daily = (with_day(counts)
             .where(F.col("country_iso_code").isNotNull() & (F.col("count") > 0))
             .groupBy("cik", "country_iso_code", "day").agg(F.sum("count").alias("t")))
    first = (daily.groupBy("cik", "country_iso_code")
             .agg(F.min("day").alias("first_date"),
                  F.min_by("t", "day").alias("total_first_day")))
    return first.select("cik", "country_iso_code", "first_date",
                        month_start("first_date").alias("first_month"),
                        F.col("total_first_day").cast("long"))


def company_country_rollup(counts: DataFrame) -> DataFrame:
    """Totals for the grouping sets (cik, country), (cik) and () in one aggregation."""
    rolled = counts.rollup("cik", "country_iso_code").agg(
        F.sum("count").alias("total"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "cik", "country_iso_code",
                         F.col("total").cast("long"))


def interest_concentration(counts: DataFrame) -> DataFrame:
    """Per (month, company): total, cities with requests, top city share and HHI.

    HHI = sum of squared city shares = sum(t_g^2) / T^2, so one aggregation
    over the city totals suffices.
    """
    per_city = (with_day(counts)
                .groupBy(month_start("day").alias("month"), "cik", "geoname_id")
                .agg(F.sum("count").alias("t")))
    agg = (per_city.groupBy("month", "cik")
           .agg(F.sum("t").alias("total"), F.count(F.when(F.col("t") > 0, 1)).alias("cities"),
                F.max("t").alias("top"),
                F.sum(F.col("t").cast("double") * F.col("t").cast("double")).alias("sq")))
    total = F.col("total").cast("double")
    return (agg.where(F.col("total") != 0)
            .select("month", "cik", F.col("total").cast("long"), "cities",
                    (F.col("top") / total).alias("top_share"),
                    (F.col("sq") / (total * total)).alias("hhi")))


def cities_without_coordinates(counts: DataFrame, coordinates: DataFrame) -> DataFrame:
    per_city = counts.groupBy("geoname_id").agg(F.sum("count").cast("long").alias("total"),
                                                F.countDistinct("cik").alias("companies"))
    return per_city.join(coordinates.select("geoname_id"), "geoname_id", "left_anti")


def fact_key_violations(counts: DataFrame) -> DataFrame:
    """Keys (geoname_id, cik, date) stored more than once or with a NULL part."""
    keys = counts.groupBy("geoname_id", "cik", "date").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("count").alias("distinct_counts"))
    has_null = F.col("geoname_id").isNull() | F.col("cik").isNull() | F.col("date").isNull()
    return keys.where((F.col("n") > 1) | has_null)


def dedupe_access_counts(counts: DataFrame) -> DataFrame:
    """Distinct stored rows (all five columns, NULL equal to NULL), date parsed."""
    return counts.select(strict_date("date").alias("date"), "cik", "count", "country_iso_code",
                         "geoname_id").distinct().select(*FACT_COLUMNS)


def request_quantiles(counts: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per company: days, approximate median and 95th percentile of daily totals, max day.

    ``percentile_approx`` keeps a bounded summary per company (relative rank
    error 1/accuracy) and returns an actual daily total, the smallest whose
    cumulative share reaches the percentile: the nearest-rank definition.
    """
    daily = daily_company_totals(counts)
    q = F.percentile_approx("day_total", [0.5, 0.95], accuracy)
    return (daily.groupBy("cik")
            .agg(F.count(F.lit(1)).alias("days"), q.alias("q"), F.max("day_total").alias("max_day"))
            .select("cik", "days", F.col("q")[0].cast("long").alias("p50"),
                    F.col("q")[1].cast("long").alias("p95"), F.col("max_day").cast("long")))


def forecast_daily_requests(counts: DataFrame, horizon: int = 14, half_life: int = 60) -> DataFrame:
    """Forecast each company's daily requests for ``horizon`` days after the last stored day.

    Every company in ``counts`` gets a forecast from its whole history, in one
    aggregation: the mean over all days (days without requests count 0), a
    day's weight halving every ``half_life`` days, averaged with the same mean
    over the forecast day's weekday. Rows that a repeated load appended twice
    count once. Returns (cik, date, forecast, level, weekday_mean).
    """
    daily = daily_company_totals(counts.distinct())
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return daily.select("cik", F.col("day").alias("date"), *[
            F.lit(None).cast("double").alias(c) for c in ("forecast", "level", "weekday_mean")]).limit(0)
    # Total weight of each weekday (1 is Sunday) over the calendar, of which there is one entry a day.
    weights = [0.0] * 8
    for age in range((last - first).days + 1):
        weights[(last - timedelta(days=age)).isoweekday() % 7 + 1] += 0.5 ** (age / half_life)
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(last), "day") / half_life)
    weighted = F.col("day_total") * weight
    means = daily.groupBy("cik").agg(
        (F.sum(weighted) / sum(weights)).alias("level"),
        F.array(*[F.coalesce(F.sum(F.when(F.dayofweek("day") == d, weighted)), F.lit(0.0)) / (weights[d] or 1.0)
                  for d in range(1, 8)]).alias("weekdays"))
    days = F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), horizon))
    return (means.select("cik", "level", "weekdays", F.explode(days).alias("date"))
            .withColumn("weekday_mean", F.get("weekdays", F.dayofweek("date") - 1))
            .select("cik", "date", (0.5 * F.col("level") + 0.5 * F.col("weekday_mean")).alias("forecast"),
                    "level", "weekday_mean"))
