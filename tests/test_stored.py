"""Analytics over stored counts, against rows worked out by hand."""

from datetime import date

import pytest

from filingmap.operators import stored
from tests.conftest import canon_rows

# Made-up counts: a day loaded twice, a place without country, equal totals, and days on both sides of a
# week's start (2016-01-03 is a Sunday) and of a month's.
COUNTS = [(1, "7", 3, "2016-01-03", "AA"), (1, "7", 3, "2016-01-03", "AA"), (2, "7", 4, "2016-01-04", "BB"),
          (3, "7", 1, "2016-01-04", None), (1, "7", 2, "2016-01-10", "AA"), (1, "8", 6, "2016-01-04", "AA"),
          (1, "9", 6, "2016-02-01", "AA")]
SUN, MON, NEXT_SUN, FEB, JAN = (date(2016, 1, 3), date(2016, 1, 4), date(2016, 1, 10), date(2016, 2, 1),
                                date(2016, 1, 1))

EXPECTED = {
    stored.country_daily_totals: [(SUN, "AA", 6, 1, 1), (MON, "AA", 6, 1, 1), (MON, "BB", 4, 1, 1),
                                  (MON, None, 1, 1, 1), (NEXT_SUN, "AA", 2, 1, 1), (FEB, "AA", 6, 1, 1)],
    stored.company_daily_totals: [("7", SUN, 6, 1, 1), ("7", MON, 5, 2, 1), ("7", NEXT_SUN, 2, 1, 1),
                                  ("8", MON, 6, 1, 1), ("9", FEB, 6, 1, 1)],
    stored.top_companies_by_country: [("AA", 1, "7", 8), ("AA", 2, "8", 6), ("AA", 3, "9", 6), ("BB", 1, "7", 4)],
    stored.monthly_company_country_totals: [(JAN, "7", "AA", 8, 2), (JAN, "7", "BB", 4, 1), (JAN, "7", None, 1, 1),
                                            (JAN, "8", "AA", 6, 1), (FEB, "9", "AA", 6, 1)],
    stored.country_share_per_company: [("7", "AA", 8, 8 / 13), ("7", "BB", 4, 4 / 13), ("7", None, 1, 1 / 13),
                                       ("8", "AA", 6, 1.0), ("9", "AA", 6, 1.0)],
    stored.rolling_7day_company_requests: [("7", SUN, 6, 6), ("7", MON, 5, 11), ("7", NEXT_SUN, 2, 7),
                                           ("8", MON, 6, 6), ("9", FEB, 6, 6)],
    stored.week_over_week_change: [("7", "AA", date(2015, 12, 28), 6, 0, 6), ("7", "AA", MON, 2, 6, -4),
                                   ("7", "BB", MON, 4, 0, 4), ("7", None, MON, 1, 0, 1), ("8", "AA", MON, 6, 0, 6),
                                   ("9", "AA", FEB, 6, 0, 6)],
    stored.new_countries_per_company: [("7", "AA", SUN, JAN, 6), ("7", "BB", MON, JAN, 4), ("8", "AA", MON, JAN, 6),
                                       ("9", "AA", FEB, FEB, 6)],
    stored.company_country_rollup: [(2, "7", "AA", 8), (2, "7", "BB", 4), (2, "7", None, 1), (2, "8", "AA", 6),
                                    (2, "9", "AA", 6), (1, "7", None, 13), (1, "8", None, 6), (1, "9", None, 6),
                                    (0, None, None, 25)],
    stored.interest_concentration: [(JAN, "7", 13, 3, 8 / 13, 81 / 169), (JAN, "8", 6, 1, 1.0, 1.0),
                                    (FEB, "9", 6, 1, 1.0, 1.0)],
    stored.fact_key_violations: [(1, "7", "2016-01-03", 2, 1)],
    stored.request_quantiles: [("7", 3, 5, 6, 6), ("8", 1, 6, 6, 6), ("9", 1, 6, 6, 6)],
}


@pytest.fixture(scope="module")
def counts(spark):
    return spark.createDataFrame(COUNTS, "geoname_id bigint, cik string, count bigint, date string, "
                                         "country_iso_code string")


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows_worked_out_by_hand(counts, job):
    assert canon_rows(job(counts).collect()) == canon_rows(EXPECTED[job])


def test_repeated_rows_and_missing_coordinates(spark, counts):
    assert stored.dedupe_access_counts(counts).count() == len(COUNTS) - 1
    known = spark.createDataFrame([(1,)], "geoname_id bigint")
    assert canon_rows(stored.cities_without_coordinates(counts, known).collect()) == [(2, 4, 1), (3, 1, 1)]
