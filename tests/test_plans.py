"""Physical plan properties the jobs rely on at scale."""

import os
from filingmap.plans import reports, stored
from tests.conftest import data_root


def formatted(df) -> str:
    import contextlib
    import io
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def folder():
    return os.path.join(data_root(), "sf0.01")


def test_report_filters_reach_the_scan(spark):
    text = formatted(reports.country_totals(spark, folder(), "1437294", "2016-01-01", "2016-01-31"))
    pushed = [line for line in text.splitlines() if line.startswith("PushedFilters")]
    assert any("EqualTo(cik,1437294)" in p and "GreaterThanOrEqual(date,2016-01-01)" in p for p in pushed)


def test_top_k_is_cut_before_the_coordinate_join(spark):
    text = formatted(reports.top_cities(spark, folder(), "1437294", "2016-01-01", "2016-03-31"))
    assert "TakeOrderedAndProject" in text and "BroadcastExchange" in text


def test_per_group_top_k_limits_before_the_shuffle(spark):
    text = formatted(stored.top_companies_by_country(spark, folder()))
    assert "WindowGroupLimit" in text
