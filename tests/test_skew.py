"""Jobs stay exact when one address and one company each hold a third of all lines."""

import random

from filingmap.plans import logs, rollup
from filingmap.plans.oracle_sql import BASE_FACT
from filingmap.schemas import ACCESS_LOG, GEO_BLOCKS, GEO_LOCATIONS
from filingmap.session import run_folder
from tests.conftest import canon_rows, duck_for


def skewed_tables(spark) -> str:
    """Write made-up tables: a hot crawler address, a hot company, and a long tail."""
    rnd = random.Random(9)
    lines = []
    for i in range(6000):
        hot_ip, hot_cik = i % 3 == 0, i % 3 == 1
        ip = "10.1.1.abc" if hot_ip else f"10.{rnd.randrange(1, 4)}.{rnd.randrange(0, 50)}.xyz"
        cik = "1000.0" if hot_cik else f"{rnd.randrange(2000, 2300)}.0"
        day = 1 + (i * 7919) % 28
        minute = (i * 37) % 60
        lines.append((ip, f"2016-02-{day:02d}", f"{(i * 13) % 24:02d}:{minute:02d}:{i % 60:02d}", "0.0",
                      cik, "0000001000-16-000001", "x.htm", "200.0", "1.0", "0.0", "0.0", "0.0",
                      "0.0", "1.0" if hot_ip else "0.0", None, f"log201602{day:02d}.csv.gz"))
    blocks = [("10.1.0.0/16", 1), ("10.2.0.0/16", 2), ("10.3.0.0/17", None)]
    locations = [(1, "AA"), (2, None)]
    folder = run_folder(spark, "skew-tables")
    spark.createDataFrame(lines, ACCESS_LOG).write.parquet(f"{folder}/access_log.parquet")
    spark.createDataFrame([(n, g, None, 0, None, None, None, None) for n, g in blocks],
                          GEO_BLOCKS).write.parquet(f"{folder}/geo_blocks.parquet")
    spark.createDataFrame([(g, "en", None, None, c, None, None, None, None, None, 0)
                           for g, c in locations], GEO_LOCATIONS).write.parquet(
        f"{folder}/geo_locations.parquet")
    return folder


def test_hot_keys_keep_exact_results(spark):
    folder = skewed_tables(spark)
    con = duck_for(folder)
    fact = rollup.backfill_rollup(spark, folder)
    want = con.sql(BASE_FACT + " SELECT date, cik, count, country_iso_code, geoname_id FROM fact").fetchall()
    assert canon_rows(fact.collect()) == canon_rows(want)
    hot = [r for r in fact.collect() if r["cik"] == "1000"]
    assert sum(r["count"] for r in hot) > 0
    sessions = logs.visitor_sessions(spark, folder)
    assert canon_rows(sessions.collect()) == canon_rows(con.sql(logs.VISITOR_SESSIONS_SQL).fetchall())
    recon = rollup.rollup_reconciliation(spark, folder)
    assert canon_rows(recon.collect()) == canon_rows(con.sql(rollup.ROLLUP_RECONCILIATION_SQL).fetchall())
