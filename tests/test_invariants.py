"""Invariants between jobs, and round trips through the file formats."""

import os

from pyspark.sql import functions as F

from filingmap.functions.normalise import file_day
from filingmap.operators import reports
from filingmap.plans import reports as report_jobs
from filingmap.schemas import ACCESS_LOG
from filingmap.session import run_folder
from filingmap.sources.tables import Tables
from tests.conftest import canon_rows, data_root


def test_country_totals_equal_city_totals(spark):
    counts = Tables(spark, os.path.join(data_root(), "sf0.01")).access_counts
    cik, start, end = report_jobs.report_params(counts)
    by_country = reports.country_totals(counts, cik, start, end).agg(F.sum("value")).first()[0]
    by_city = reports.city_totals(counts, cik, start, end).agg(F.sum("total")).first()[0]
    assert by_country == by_city and by_country > 0


def test_backfill_missing_days_twice_leaves_the_store_unchanged(spark):
    from filingmap.plans.rollup import backfill_missing_days
    folder = os.path.join(data_root(), "sf0.001")
    path = run_folder(spark, "missing-twice") + "/store"
    first = canon_rows(backfill_missing_days(spark, folder, store_path=path).collect())
    second = canon_rows(backfill_missing_days(spark, folder, store_path=path).collect())
    assert first == second and first


def test_default_parameters_need_data(spark):
    import pytest
    from filingmap.plans.reports import report_params
    from filingmap.plans.rollup import first_file_day
    empty_counts = spark.createDataFrame([], "geoname_id bigint, cik string, count bigint, date string, "
                                             "country_iso_code string")
    with pytest.raises(ValueError):
        report_params(empty_counts)
    with pytest.raises(ValueError):
        first_file_day(spark.createDataFrame([], ACCESS_LOG))
