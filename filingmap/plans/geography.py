"""Jobs over the IP geography: block parsing, lookup, flattening and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filingmap.functions.normalise import mask_ip
from filingmap.operators import geo
from filingmap.plans.oracle_sql import LOCATED_ADDRESSES, NORMALISED_LINES, V4_BLOCKS
from filingmap.sources.tables import Tables


def prepare_geo_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every network block as a numeric address range, flagging unusable blocks."""
    return geo.prepare_blocks(Tables(spark, tables_dir).geo_blocks)


def location_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The id-to-country lookup the rollup joins against."""
    return geo.location_countries(Tables(spark, tables_dir).geo_locations)


LOCATION_COUNTRIES_SQL = "SELECT geoname_id, country_iso_code FROM geo_locations"


def geolocate_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct masked address of the log with its longest-prefix city."""
    t = Tables(spark, tables_dir)
    addresses = t.access_log.select(mask_ip("ip").alias("ip_net")).distinct()
    return geo.geolocate_addresses(addresses, t.geo_blocks)


GEOLOCATE_ADDRESSES_SQL = ("WITH " + ",".join([NORMALISED_LINES, V4_BLOCKS, LOCATED_ADDRESSES])
                           + " SELECT ip_net, valid, prefix_len, geoname_id FROM located")


def flatten_geo_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nested blocks as non-overlapping ranges carrying the deciding city."""
    return geo.flatten_blocks(Tables(spark, tables_dir).geo_blocks)


def geo_block_nesting_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks containing narrower blocks, and how many of those hide the city."""
    return geo.block_nesting_report(Tables(spark, tables_dir).geo_blocks)


GEO_BLOCK_NESTING_REPORT_SQL = "WITH " + V4_BLOCKS + r"""
SELECT o.network, o.geoname_id, CAST(count(*) AS BIGINT) AS nested,
       CAST(count(*) FILTER (WHERE i.geoname_id IS NULL AND o.geoname_id IS NOT NULL) AS BIGINT)
         AS nested_no_city
FROM blk o JOIN blk i ON i.prefix_len > o.prefix_len AND i.first_ip BETWEEN o.first_ip AND o.last_ip
GROUP BY o.network, o.geoname_id"""


def dangling_location_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City ids used by blocks but missing from the locations."""
    t = Tables(spark, tables_dir)
    return geo.dangling_location_ids(t.geo_blocks, t.geo_locations)


DANGLING_LOCATION_IDS_SQL = """
SELECT geoname_id, CAST(count(*) AS BIGINT) AS blocks FROM geo_blocks
WHERE geoname_id IS NOT NULL AND geoname_id NOT IN (SELECT geoname_id FROM geo_locations)
GROUP BY geoname_id"""


def unresolved_address_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Masked addresses the geography cannot place in a city, why, and their request volume."""
    t = Tables(spark, tables_dir)
    per_address = (t.access_log.where(F.col("ip").isNotNull())
                   .groupBy(mask_ip("ip").alias("ip_net"))
                   .agg(F.count(F.lit(1)).alias("lines")))
    located = geo.geolocate_addresses(per_address, t.geo_blocks)
    reason = (F.when(~F.col("valid"), "invalid")
              .when(F.col("prefix_len").isNull(), "no_network")
              .when(F.col("geoname_id").isNull(), "country_only"))
    return (located.select("ip_net", reason.alias("reason"), "lines")
            .where(F.col("reason").isNotNull()))


UNRESOLVED_ADDRESS_REPORT_SQL = ("WITH " + ",".join([NORMALISED_LINES, V4_BLOCKS, LOCATED_ADDRESSES]) + r"""
SELECT l.ip_net,
       CASE WHEN NOT l.valid THEN 'invalid' WHEN l.prefix_len IS NULL THEN 'no_network'
            ELSE 'country_only' END AS reason,
       CAST(count(*) AS BIGINT) AS lines
FROM norm n JOIN located l USING (ip_net)
WHERE l.geoname_id IS NULL
GROUP BY 1, 2""")



# prepare_geo_blocks: every block parsed, as reference SQL.
PREPARE_GEO_BLOCKS_SQL = r"""
WITH p AS (
  SELECT network, geoname_id,
         regexp_matches(network, '^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}/\d{1,2}$') AS shape,
         TRY_CAST(split_part(split_part(network, '/', 1), '.', 1) AS BIGINT) AS o1,
         TRY_CAST(split_part(split_part(network, '/', 1), '.', 2) AS BIGINT) AS o2,
         TRY_CAST(split_part(split_part(network, '/', 1), '.', 3) AS BIGINT) AS o3,
         TRY_CAST(split_part(split_part(network, '/', 1), '.', 4) AS BIGINT) AS o4,
         TRY_CAST(split_part(network, '/', 2) AS INTEGER) AS n
  FROM geo_blocks
), q AS (
  SELECT *, coalesce(shape AND greatest(o1, o2, o3, o4) <= 255 AND n <= 32, false) AS v4,
         o1 * 16777216 + o2 * 65536 + o3 * 256 + o4 AS a
  FROM p
)
SELECT network,
       CAST(CASE WHEN v4 THEN 4 WHEN network LIKE '%:%' THEN 6 END AS INTEGER) AS family,
       CASE WHEN v4 THEN n END AS prefix_len,
       CASE WHEN v4 THEN (a >> (32 - n)) << (32 - n) END AS first_ip,
       CASE WHEN v4 THEN ((a >> (32 - n)) << (32 - n)) + (CAST(1 AS BIGINT) << (32 - n)) - 1 END AS last_ip,
       CASE WHEN v4 THEN a = (a >> (32 - n)) << (32 - n) END AS aligned,
       geoname_id
FROM q"""

# flatten_geo_blocks: elementary ranges between block edges, resolved by the
# longest covering block, then consecutive ranges of equal city merged.
FLATTEN_GEO_BLOCKS_SQL = "WITH " + V4_BLOCKS + r""",
edges AS (SELECT first_ip AS p FROM blk UNION SELECT last_ip + 1 FROM blk),
pieces AS (SELECT p AS s, lead(p) OVER (ORDER BY p) - 1 AS t FROM edges),
covered AS (
  SELECT pieces.s, pieces.t, arg_max_null(blk.geoname_id, blk.prefix_len) AS g
  FROM pieces JOIN blk ON pieces.s BETWEEN blk.first_ip AND blk.last_ip
  GROUP BY pieces.s, pieces.t
),
marked AS (
  SELECT *, CASE WHEN lag(t) OVER (ORDER BY s) + 1 = s
                  AND lag(g) OVER (ORDER BY s) IS NOT DISTINCT FROM g THEN 0 ELSE 1 END AS brk
  FROM covered
),
runs AS (SELECT *, sum(brk) OVER (ORDER BY s ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT min(s) AS first_ip, max(t) AS last_ip, any_value(g) AS geoname_id FROM runs GROUP BY run"""
