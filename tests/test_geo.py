"""Block flattening and nesting against brute force over small made-up block sets."""

import random

from filingmap.operators import geo
from filingmap.schemas import GEO_BLOCKS


def make_blocks(spark, rows):
    return spark.createDataFrame([(n, g, None, 0, None, None, None, None) for n, g in rows], GEO_BLOCKS)


def random_blocks(seed: int):
    rnd = random.Random(seed)
    rows, seen = [], set()
    for _ in range(40):
        n = rnd.choice([8, 12, 16, 20, 24, 28, 30, 32])
        a = rnd.choice([10, 11]) << 24 | rnd.randrange(0, 1 << 24)
        a &= ~((1 << (32 - n)) - 1) & 0xFFFFFFFF
        net = f"{a >> 24}.{a >> 16 & 255}.{a >> 8 & 255}.{a & 255}/{n}"
        if net not in seen:
            seen.add(net)
            rows.append((net, rnd.choice([None, 1, 2, 3])))
    rows.append(("10.255.255.0/24", 1))
    rows.append(("11.0.0.0/24", 1))  # adjacent across a /8 edge, same city
    return rows


def brute_city(rows, ip):
    best = None
    for net, g in rows:
        a, n = net.split("/")
        n = int(n)
        o = [int(x) for x in a.split(".")]
        first = (o[0] << 24 | o[1] << 16 | o[2] << 8 | o[3]) >> (32 - n) << (32 - n)
        if first <= ip < first + (1 << (32 - n)) and (best is None or n > best[0]):
            best = (n, g)
    return best


def test_flattened_ranges_resolve_like_blocks(spark):
    rows = random_blocks(3)
    flat = sorted(tuple(r) for r in geo.flatten_blocks(make_blocks(spark, rows)).collect())
    for (f1, l1, g1), (f2, l2, g2) in zip(flat, flat[1:]):
        assert l1 < f2, "ranges overlap"
        assert not (l1 + 1 == f2 and g1 == g2), "adjacent ranges with the same city"
    rnd = random.Random(5)
    probes = [f for f, _, _ in flat] + [l for _, l, _ in flat] + [l + 1 for _, l, _ in flat]
    probes += [rnd.randrange(10 << 24, 12 << 24) for _ in range(300)]
    for ip in probes:
        want = brute_city(rows, ip)
        hit = [g for f, l, g in flat if f <= ip <= l]
        if want is None:
            assert hit == []
        else:
            assert hit == [want[1]]


def test_nesting_report_counts_contained_blocks(spark):
    rows = random_blocks(11)
    got = {r["network"]: (r["nested"], r["nested_no_city"])
           for r in geo.block_nesting_report(make_blocks(spark, rows)).collect()}
    want = {}
    for outer, g in rows:
        (on, og) = (int(outer.split("/")[1]), g)
        inner = [(net, ig) for net, ig in rows
                 if int(net.split("/")[1]) > on and (brute_city([(outer, og)], _first(net)) is not None)]
        if inner:
            want[outer] = (len(inner), sum(1 for _, ig in inner if ig is None and og is not None))
    assert got == want


def _first(net):
    a, n = net.split("/")
    o = [int(x) for x in a.split(".")]
    return (o[0] << 24 | o[1] << 16 | o[2] << 8 | o[3]) >> (32 - int(n)) << (32 - int(n))


def test_address_directory_places_every_network_start(spark):
    from filingmap.streaming.hourly import address_directory
    rows = random_blocks(17) + [("12.0.0.0/8", 2)]
    got = {r["net24"]: r["geoname_id"] for r in address_directory(make_blocks(spark, rows)).collect()}
    rnd = random.Random(2)
    probes = [rnd.randrange(10 << 16, 13 << 16) for _ in range(400)] + [12 << 16, (13 << 16) - 1]
    for k in probes:
        want = brute_city(rows, k << 8)
        assert got.get(k) == (want[1] if want and want[1] is not None else None), k
