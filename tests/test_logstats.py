"""Profiles of the request log, against rows worked out by hand."""

from datetime import date

import pytest

from filingmap.operators import logstats
from filingmap.schemas import ACCESS_LOG, LOG_FIELDS
from tests.conftest import canon_rows, plan_of

FIRST, SECOND = "log20160102.csv.gz", "log20160103.csv.gz"
DAY, NEXT = date(2016, 1, 2), date(2016, 1, 3)


def line(source_file, **fields):
    return (*[fields.get(name) for name in LOG_FIELDS], source_file)


REPEATED = line(FIRST, ip="1.2.3.abc", date="2016-01-02", time="00:10:00", cik="7.0", accession="0000000005-16-000001",
                code="200.0", size="10.0", crawler="0.0")
# Made-up lines: a repeated one, a late one with an impossible time, one that holds only an address, and one with a
# junk address and an over-long company key.
LINES = [
    REPEATED, REPEATED,
    line(FIRST, ip="1.2.3.abc", date="2016-01-01", time="25:00:00", cik="8.0", accession="0000000008-16-000001",
         code="404.0", crawler="1.0"),
    line(SECOND, ip="5.6.7.xyz"),
    line(SECOND, ip="-", date="2016-01-03", time="00:59:59", cik="123456789.0", accession="0000000009-16-000002",
         code="x", size="5.0"),
]

EXPECTED = {
    logstats.hourly_request_profile: [(0, False, 2, 1), (None, True, 1, 1), (None, None, 1, 1), (0, None, 1, 1)],
    logstats.status_code_daily: [(DAY, 200, 2, 20.0), (DAY, 404, 1, 0.0), (NEXT, None, 2, 5.0)],
    logstats.crawler_share_by_company: [("7", 2, 0, 0.0), ("8", 1, 1, 1.0), ("9", 1, 0, 0.0)],
    logstats.top_documents_per_company: [("7", 1, "0000000005-16-000001", 2), ("8", 1, "0000000008-16-000001", 1),
                                         ("9", 1, "0000000009-16-000002", 1)],
    logstats.filer_agent_activity: [("5", 2, 1)],
    logstats.distinct_addresses_per_company_day: [(DAY, "7", 1, 2), (DAY, "8", 1, 1), (NEXT, "9", 1, 1)],
    logstats.late_lines_by_file: [(DAY, 1, 1), (NEXT, None, 1)],
    logstats.duplicate_log_lines: [(FIRST, "1.2.3.abc", "00:10:00", "7.0", "0000000005-16-000001", 2)],
    logstats.unmasked_address_lines: [(SECOND, 1, 0, 1, 0)],
    logstats.over_long_cik_repairs: [("123456789.0", "9", 1)],
}


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, ACCESS_LOG)


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows_worked_out_by_hand(lines, job):
    assert canon_rows(job(lines).collect()) == canon_rows(EXPECTED[job])


def test_bulk_downloaders_and_unknown_companies(spark, lines):
    assert canon_rows(logstats.bulk_downloaders(lines, 2).collect()) == [(DAY, "1.2.3.0", 2, 3, 1)]
    directory = spark.createDataFrame([("7", "ACME"), ("8", "ABLE")], "cik string, name string")
    assert canon_rows(logstats.unknown_company_requests(lines, directory).collect()) == [("9", 1, NEXT, NEXT)]


def test_returning_visitors(spark):
    # Made-up visits: one address in three months with a gap, one repeated, one junk address.
    visits = [("1.2.3.abc", 1), ("1.2.3.abc", 1), ("1.2.3.abc", 4), ("5.6.7.abc", 4), ("1.2.3.abc", 5), ("-", 5)]
    rows = [line(f"log2016{month:02d}03.csv.gz", ip=ip, cik="7.0") for ip, month in visits]
    got = logstats.returning_visitors_by_company(spark.createDataFrame(rows, ACCESS_LOG)).collect()
    assert canon_rows(got) == [(date(2016, 1, 1), "7", 1, 1, 0), (date(2016, 4, 1), "7", 2, 1, 1),
                               (date(2016, 5, 1), "7", 1, 0, 1)]


def test_only_repeated_lines_are_compared_whole(lines):
    assert "LeftSemi" in plan_of(logstats.duplicate_log_lines(lines))
