"""IP geography: CIDR blocks, longest-prefix lookup, flattening and audits.

The per-row GeoIP library call of a classic log job becomes a join. Each
address to resolve is paired with every prefix length present among the
IPv4 blocks (at most 33, in practice a handful), its network key at that
length is computed with a shift, and the pairs are equi-joined to the blocks
on (prefix length, key). The longest matching prefix decides, even when that
block has no city, so a narrower city-less block hides the city of a wider
one. Only distinct addresses are looked up; the result is joined back to the
(much larger) request counts by address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filingmap.functions.ipv4 import NETWORK, ipv4_to_long, network_key
from filingmap.operators.joins import broadcast_if_small

BUCKET_BITS = 16  # flattening works inside /16 buckets of the address space


def _step(df: DataFrame, **columns: Column) -> DataFrame:
    """Compute columns once: an exploded struct keeps the optimizer from repeating them for each later use."""
    parts = F.struct(*[column.alias(name) for name, column in columns.items()])
    return df.withColumn("_step", F.explode(F.array(parts))).select("network", "geoname_id", "_step.*")


def prepare_blocks(blocks: DataFrame) -> DataFrame:
    """Parse every block into a numeric range; family 4, 6 or NULL for unusable text.

    family is 4 for a well-formed ``a.b.c.d/n`` (octets 0-255, n 0-32) and 6 for
    text containing ':'. first_ip and last_ip bound an IPv4 block as unsigned
    32-bit numbers; aligned tells whether the written address had its host bits clear.
    """
    split = _step(blocks, parts=F.when(F.col("network").rlike(NETWORK), F.split("network", "[./]")))
    numbers = _step(split, n=F.transform("parts", lambda part: part.cast("long")))
    octets = [F.get("n", i) for i in range(4)]
    valid = (F.greatest(*octets) <= 255) & (F.get("n", F.lit(4)) <= 32)
    address = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    placed = _step(numbers, ip=F.when(valid, address), prefix_len=F.when(valid, F.get("n", F.lit(4))).cast("int"))
    size = F.call_function("shiftleft", F.lit(1).cast("long"), F.lit(32) - F.col("prefix_len"))
    ranged = _step(placed, ip=F.col("ip"), prefix_len=F.col("prefix_len"), first_ip=F.col("ip") - F.col("ip") % size,
                   size=size)
    family = F.when(F.col("ip").isNotNull(), F.lit(4)).when(F.col("network").contains(":"), F.lit(6)).cast("int")
    return ranged.select("network", family.alias("family"), "prefix_len", "first_ip",
                         (F.col("first_ip") + F.col("size") - 1).alias("last_ip"),
                         (F.col("first_ip") == F.col("ip")).alias("aligned"), "geoname_id")


def ipv4_blocks(blocks: DataFrame) -> DataFrame:
    """IPv4 blocks with their join key (the network's leading prefix_len bits)."""
    return (prepare_blocks(blocks)
            .where(F.col("family") == 4)
            .select("network", "prefix_len", "first_ip", "last_ip", "aligned", "geoname_id",
                    network_key(F.col("first_ip"), F.col("prefix_len")).alias("net_key")))


def prefix_lengths(v4_blocks: DataFrame) -> list[int]:
    """The distinct prefix lengths among IPv4 blocks; at most 33 values by construction."""
    return sorted(r[0] for r in v4_blocks.select("prefix_len").distinct().collect())


def unique_blocks(v4_blocks: DataFrame) -> DataFrame:
    """One block per (prefix_len, net_key).

    Two spellings of one network keep the aligned one, then the smaller text,
    so lookups never depend on task order. Runs once over the block table.
    """
    pick = F.min_by(F.struct("geoname_id", "network"),
                    F.struct((~F.col("aligned")).alias("a"), F.col("network").alias("n")))
    return (v4_blocks.groupBy("prefix_len", "net_key").agg(pick.alias("b"))
            .select("prefix_len", "net_key", F.col("b.geoname_id").alias("geoname_id")))


def longest_prefix_match(points: DataFrame, point_col: str, v4_blocks: DataFrame,
                         lengths: list[int] | None = None) -> DataFrame:
    """For each distinct numeric address in ``points``, the longest-prefix block containing it.

    Returns (point_col, prefix_len, geoname_id) for points covered by some
    block; the geoname_id of the deciding block may be NULL. Points must be
    distinct, non-null unsigned 32-bit numbers.
    """
    if lengths is None:
        lengths = prefix_lengths(v4_blocks)
    if not lengths:
        return points.select(point_col, F.lit(None).cast("int").alias("prefix_len"),
                             F.lit(None).cast("long").alias("geoname_id")).limit(0)
    probes = (points
              .select(point_col, F.explode(F.array(*[F.lit(n) for n in lengths])).alias("prefix_len"))
              .withColumn("net_key", network_key(F.col(point_col), F.col("prefix_len"))))
    keyed = unique_blocks(v4_blocks)
    matches = probes.join(keyed, ["prefix_len", "net_key"])
    return (matches.groupBy(point_col)
            .agg(F.max("prefix_len").alias("prefix_len"),
                 F.max_by("geoname_id", "prefix_len").alias("geoname_id")))


def geolocate_addresses(addresses: DataFrame, blocks: DataFrame, address_col: str = "ip_net"
                        ) -> DataFrame:
    """Resolve distinct address strings to (address, valid, prefix_len, geoname_id, ...).

    One pass: each address is paired with every prefix length, left-joined to
    the blocks on (length, key), and its longest match kept with a hash
    aggregate. Invalid addresses and addresses in no IPv4 block get NULL
    prefix_len and geoname_id; IPv6 blocks never match. Other columns of
    ``addresses`` (which must be distinct on ``address_col``) are carried along.
    """
    extra = [c for c in addresses.columns if c != address_col]
    v4 = ipv4_blocks(blocks)
    lengths = [F.lit(n) for n in prefix_lengths(v4)] or [F.lit(None).cast("int")]
    ip = ipv4_to_long(address_col)
    probes = (addresses.where(F.col(address_col).isNotNull())
              .select(*addresses.columns, ip.alias("_ip"), F.explode(F.array(*lengths)).alias("_len"))
              .withColumn("_key", network_key(F.col("_ip"), F.col("_len"))))
    keyed = unique_blocks(v4).select(F.col("prefix_len").alias("_len"), F.col("net_key").alias("_key"),
                                     F.col("geoname_id").alias("_geo"), F.lit(True).alias("_hit"))
    hit_len = F.when(F.col("_hit"), F.col("_len"))
    return (probes.join(keyed, ["_len", "_key"], "left")
            .groupBy(address_col, *extra)
            .agg(F.max(hit_len).alias("prefix_len"), F.max_by("_geo", hit_len).alias("geoname_id"),
                 F.max(F.col("_ip").isNotNull()).alias("valid"))
            .select(address_col, "valid", F.col("prefix_len").cast("int"),
                    F.col("geoname_id").cast("long"), *extra))


def address_cities(addresses: DataFrame, blocks: DataFrame, address_col: str = "ip_net"
                   ) -> DataFrame:
    """(address, geoname_id) for addresses that resolve to a city; others are absent.

    ``addresses`` may repeat an address; it is made distinct first.
    """
    distinct = addresses.select(address_col).distinct()
    return (geolocate_addresses(distinct, blocks, address_col)
            .where(F.col("geoname_id").isNotNull())
            .select(address_col, "geoname_id"))


def location_countries(locations: DataFrame) -> DataFrame:
    """The id-to-country lookup: geoname_id and country_iso_code, NULL country kept."""
    return locations.select(F.col("geoname_id").cast("long"), "country_iso_code")


def join_country(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Inner join on geoname_id that adds country_iso_code; unknown ids are dropped.

    The location table is a dimension; it is broadcast only after its row count
    is checked.
    """
    return df.join(broadcast_if_small(location_countries(locations)), "geoname_id", "inner")


def dangling_location_ids(blocks: DataFrame, locations: DataFrame) -> DataFrame:
    """Block city ids absent from the locations, with the number of blocks using each."""
    used = (blocks.where(F.col("geoname_id").isNotNull())
            .groupBy("geoname_id").agg(F.count(F.lit(1)).alias("blocks")))
    return used.join(locations.select("geoname_id"), "geoname_id", "left_anti")


def block_nesting_report(blocks: DataFrame) -> DataFrame:
    """IPv4 blocks that contain narrower blocks, and how many of those hide their city.

    Each block is paired with the blocks that contain it by probing its first
    address at every shorter prefix length present, an equi-join like the
    address lookup; a block has at most one ancestor per length, so the pairs
    grow linearly with the table.
    """
    v4 = ipv4_blocks(blocks)
    lengths = prefix_lengths(v4)
    inner = v4.select(F.col("first_ip").alias("c_first"), F.col("prefix_len").alias("c_len"),
                      F.col("geoname_id").alias("c_geo"))
    probes = (inner.select("*", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("prefix_len"))
              .where(F.col("prefix_len") < F.col("c_len"))
              .withColumn("net_key", network_key(F.col("c_first"), F.col("prefix_len"))))
    outer = v4.select("network", "geoname_id", "prefix_len", "net_key")
    pairs = outer.join(probes, ["prefix_len", "net_key"])
    return (pairs.groupBy("network", "geoname_id")
            .agg(F.count(F.lit(1)).alias("nested"),
                 F.count(F.when(F.col("c_geo").isNull() & F.col("geoname_id").isNotNull(), 1))
                 .alias("nested_no_city")))


def flatten_blocks(blocks: DataFrame) -> DataFrame:
    """Non-overlapping address ranges, each with the city of its deciding block.

    Every block start and end+1 is a boundary; so is every /16 bucket start
    inside a wider block, which keeps each elementary range inside one bucket
    and lets the ordering windows run per bucket instead of over the whole
    address space. Each elementary range is resolved through its first
    address, uncovered ranges are dropped, and consecutive ranges with equal city (NULL equal to NULL)
    are merged: first inside buckets, then, for the few runs that touch a
    bucket edge (at most two per bucket), across buckets.
    """
    v4 = ipv4_blocks(blocks)
    # Blocks wider than a bucket add the starts of the buckets they run into,
    # so every elementary range stays inside one bucket; narrower blocks never
    # cross a bucket edge. There are at most 2^16 distinct such starts.
    wide = v4.where(F.col("prefix_len") < 32 - BUCKET_BITS)
    bucket_starts = wide.select(F.explode(F.sequence(
        F.shiftright("first_ip", BUCKET_BITS) + 1, F.shiftright("last_ip", BUCKET_BITS))).alias("k")
    ).select(F.shiftleft(F.col("k"), BUCKET_BITS).alias("b"))
    bounds = (v4.select(F.col("first_ip").alias("b"))
              .union(v4.select((F.col("last_ip") + 1).alias("b")))
              .union(bucket_starts)
              .where(F.col("b") < (1 << 32))
              .distinct()
              .withColumn("bucket", F.shiftright("b", BUCKET_BITS)))
    in_bucket = Window.partitionBy("bucket").orderBy("b")
    bucket_end = F.shiftleft(F.col("bucket") + 1, BUCKET_BITS) - 1
    pieces = bounds.select(
        "bucket", F.col("b").alias("first_ip"),
        F.coalesce(F.lead("b").over(in_bucket) - 1, bucket_end).alias("last_ip"))
    found = longest_prefix_match(pieces.select("first_ip"), "first_ip", v4)
    covered = pieces.join(found, "first_ip").select("bucket", "first_ip", "last_ip", "geoname_id")

    def merge_runs(df: DataFrame, window: Window) -> DataFrame:
        prev_end = F.lag("last_ip").over(window)
        prev_geo = F.lag("geoname_id").over(window)
        starts = (prev_end.isNull() | (prev_end + 1 != F.col("first_ip"))
                  | ~prev_geo.eqNullSafe(F.col("geoname_id")))
        return df.withColumn("_new", starts.cast("int")).withColumn(
            "_run", F.sum("_new").over(window.rowsBetween(Window.unboundedPreceding, 0)))

    by_first = Window.partitionBy("bucket").orderBy("first_ip")
    runs = (merge_runs(covered, by_first)
            .groupBy("bucket", "_run")
            .agg(F.min("first_ip").alias("first_ip"), F.max("last_ip").alias("last_ip"),
                 F.first("geoname_id").alias("geoname_id")))
    lo = F.shiftleft(F.col("bucket"), BUCKET_BITS)
    hi = F.shiftleft(F.col("bucket") + 1, BUCKET_BITS) - 1
    touches_edge = (F.col("first_ip") == lo) | (F.col("last_ip") == hi)
    inner_runs = runs.where(~touches_edge).select("first_ip", "last_ip", "geoname_id")
    # At most two edge runs per bucket: a bounded table, ordered in one window.
    edge = runs.where(touches_edge).select("first_ip", "last_ip", "geoname_id").withColumn(
        "bucket", F.lit(0))
    merged_edge = (merge_runs(edge, Window.partitionBy("bucket").orderBy("first_ip"))
                   .groupBy("_run")
                   .agg(F.min("first_ip").alias("first_ip"), F.max("last_ip").alias("last_ip"),
                        F.first("geoname_id").alias("geoname_id"))
                   .select("first_ip", "last_ip", "geoname_id"))
    return inner_runs.union(merged_edge)
