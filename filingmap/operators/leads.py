"""Cities whose readers show more interest in a company than its size and theirs suggest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filingmap.operators.geo import address_cities
from filingmap.operators.joins import broadcast_if_small
from filingmap.operators.rollup import addresses_of, keyed_lines
from filingmap.session import materialize


def investor_leads(lines: DataFrame, blocks: DataFrame, locations: DataFrame, least_readers: int = 3,
                   least_lift: int = 2) -> DataFrame:
    """(cik, geoname_id, country_iso_code, city_name, readers, expected, lift) of each company's promising cities.

    A reader is an address on one day; repeated requests and crawlers don't
    count. ``expected`` is what the company would get if all cities read alike;
    ``lift`` is how many times more it has. Limits are compared in whole numbers.
    """
    places = locations.select("geoname_id", "country_iso_code", "city_name")
    readers = keyed_lines(lines.where(~F.col("crawler").eqNullSafe("1.0"))).distinct()
    cities = address_cities(addresses_of(lines), blocks).join(broadcast_if_small(places), "geoname_id", "left_semi")
    found = materialize(readers.join(cities, "ip_net").groupBy("cik_norm", "geoname_id")
                        .agg(F.count("*").alias("readers")), "readers-by-city")
    of_company = found.groupBy("cik_norm").agg(F.sum("readers").alias("of_company"))
    of_city = found.groupBy("geoname_id").agg(F.sum("readers").alias("of_city"))
    everyone = F.lit(found.agg(F.sum("readers")).first()[0] or 0).cast("decimal(19,0)")
    enough = F.col("readers") * everyone >= F.col("of_company").cast("decimal(19,0)") * F.col("of_city") * least_lift
    expected = F.col("of_company").cast("double") * F.col("of_city") / everyone.cast("double")
    return (found.where(F.col("readers") >= least_readers).join(broadcast_if_small(of_company), "cik_norm")
            .join(broadcast_if_small(of_city), "geoname_id").where(enough)
            .join(broadcast_if_small(places), "geoname_id")
            .select(F.col("cik_norm").alias("cik"), "geoname_id", "country_iso_code", "city_name", "readers",
                    expected.alias("expected"), (F.col("readers") / expected).alias("lift")))
