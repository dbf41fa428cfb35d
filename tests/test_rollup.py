"""The rollup on small made-up inputs: the worked example, edge rows, laws and reruns."""

import datetime as dt

import pytest
import os

from pyspark.sql import functions as F

from filingmap.operators import geo
from filingmap.plans import rollup as jobs
from filingmap.schemas import ACCESS_LOG, GEO_BLOCKS, GEO_LOCATIONS
from filingmap.session import run_folder
from tests.conftest import data_root


def log_rows(spark, rows):
    """rows: (ip, cik, accession, source_file, crawler, code); other fields constant."""
    full = [(ip, "2016-01-01", "00:00:01", "0.0", cik, acc, "index.htm", code, "100.0", "0.0",
             "0.0", "0.0", "0.0", crawler, "chr", src) for ip, cik, acc, src, crawler, code in rows]
    return spark.createDataFrame(full, ACCESS_LOG)


def blocks(spark, rows):
    return spark.createDataFrame([(n, g, None, 0, None, None, None, None) for n, g in rows], GEO_BLOCKS)


def locations(spark, rows):
    return spark.createDataFrame([(g, "en", None, None, c, None, None, None, None, None, 0)
                                  for g, c in rows], GEO_LOCATIONS)


F1 = "log20160101.csv.gz"


def test_lines_are_conserved(spark):
    folder = os.path.join(data_root(), "sf0.001")
    recon = jobs.rollup_reconciliation(spark, folder)
    totals = recon.agg(*[F.sum(c).alias(c) for c in
                         ("lines", "bad_key", "no_city", "unknown_place", "counted")]).first()
    assert totals["lines"] == sum(totals[c] for c in ("bad_key", "no_city", "unknown_place", "counted"))
    fact = jobs.backfill_rollup(spark, folder)
    assert fact.agg(F.sum("count")).first()[0] == totals["counted"]
    per_day = {r["date"]: r["c"] for r in fact.groupBy("date").agg(F.sum("count").alias("c")).collect()}
    for r in recon.where("counted > 0").collect():
        assert per_day[r["day"]] == r["counted"]


def test_rerun_leaves_fact_unchanged(spark):
    folder = os.path.join(data_root(), "sf0.001")
    path = run_folder(spark, "rerun") + "/fact"
    first = sorted(tuple(r) for r in jobs.backfill_rollup(spark, folder, fact_path=path).collect())
    second = sorted(tuple(r) for r in jobs.backfill_rollup(spark, folder, fact_path=path).collect())
    assert first == second and len(first) > 0


def test_geolocate_reports_prefix_and_validity(spark):
    b = blocks(spark, [("10.1.0.0/16", 1), ("10.1.2.0/24", None), ("10.1.2.0/28", 5)])
    addrs = spark.createDataFrame([("10.1.2.0",), ("10.1.3.0",), ("10.2.0.0",), ("x.0",)], "ip_net string")
    got = {r["ip_net"]: (r["valid"], r["prefix_len"], r["geoname_id"])
           for r in geo.geolocate_addresses(addrs, b).collect()}
    assert got == {"10.1.2.0": (True, 28, 5), "10.1.3.0": (True, 16, 1),
                   "10.2.0.0": (True, None, None), "x.0": (False, None, None)}
