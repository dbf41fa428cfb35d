"""Incremental jobs: files arriving in two runs (a restart in between) give the batch answer."""

import os

import pytest
from pyspark.sql import functions as F
from filingmap.schemas import ACCESS_LOG
from filingmap.session import run_folder
from filingmap.sources.tables import Tables
from filingmap.streaming import alerts, hourly
from tests.conftest import canon_rows, data_root


@pytest.fixture(scope="module")
def split_log(spark):
    """The sf0.001 log as many small files: each day split in two halves, landing in two waves.

    Wave one holds the first half of every day of the second half of the year;
    wave two everything else, so days are split across runs and earlier days
    arrive after later ones.
    """
    t = Tables(spark, os.path.join(data_root(), "sf0.001"))
    lines = t.access_log.withColumn("_half", F.abs(F.hash(*ACCESS_LOG.fieldNames())) % 2)
    day = F.substring("source_file", 4, 8)
    first = (F.col("_half") == 0) & (day >= "20160701")
    wave1, wave2 = lines.where(first), lines.where(~first)
    base = run_folder(spark, "waves")
    for name, df in (("wave1", wave1), ("wave2", wave2)):
        df.drop("_half").repartition(24).write.parquet(f"{base}/{name}")
    return t, f"{base}/wave1", f"{base}/wave2"


def land(spark, src, dst):
    """Move files of one wave into the landing folder (a copy through Spark)."""
    spark.read.schema(ACCESS_LOG).parquet(src).write.mode("append").parquet(dst)


def test_spike_alerts_do_not_depend_on_arrival_order(spark, split_log):
    t, w1, w2 = split_log
    run = run_folder(spark, "alerts-test")
    args = dict(partials_path=f"{run}/partials", alerts_path=f"{run}/alerts",
                checkpoint=f"{run}/ckpt", min_lines=3, max_files_per_trigger=7)
    land(spark, w1, f"{run}/landed")
    alerts.run_spike_alerts(spark, f"{run}/landed", **args)
    land(spark, w2, f"{run}/landed")
    got = alerts.run_spike_alerts(spark, f"{run}/landed", **args)
    want = alerts.spike_alerts(alerts.daily_company_lines(t.access_log), min_lines=3)
    assert got.count() > 0
    assert canon_rows(got.collect()) == canon_rows(want.collect())


def test_hourly_counts_across_restart(spark, split_log):
    t, w1, w2 = split_log
    run = run_folder(spark, "hourly-test")
    args = dict(blocks=t.geo_blocks, locations=t.geo_locations,
                directory_path=f"{run}/dir", out_path=f"{run}/out", checkpoint=f"{run}/ckpt")
    land(spark, w1, f"{run}/landed")
    hourly.hourly_country_counts(spark, f"{run}/landed", **args)
    land(spark, w2, f"{run}/landed")
    got = hourly.hourly_country_counts(spark, f"{run}/landed", **args)
    want = hourly.country_counts(t.access_log, hourly.address_directory(t.geo_blocks), t.geo_locations)
    assert canon_rows(got.collect()) == canon_rows(want.collect())
