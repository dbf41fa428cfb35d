"""Session boundaries on made-up lines: exact 30-minute gaps, hour and day crossings."""

import datetime as dt

from filingmap.operators.sessions import visitor_sessions
from filingmap.schemas import ACCESS_LOG


def line(ip, day, time, cik="1000.0"):
    return (ip, day, time, "0.0", cik, "0001000-16-1", "a.htm", "200.0", "1.0", "0.0", "0.0", "0.0",
            "0.0", "0.0", None, "log20160101.csv.gz")


def test_sessions_split_only_on_gaps_over_thirty_minutes(spark):
    rows = [line("1.1.1.abc", "2016-01-01", "10:50:00"),
            line("1.1.1.abc", "2016-01-01", "11:15:00", "2000.0"),   # 25 min, across an hour
            line("1.1.1.abc", "2016-01-01", "11:45:00"),             # exactly 30 min: same session
            line("1.1.1.abc", "2016-01-01", "12:15:01"),             # 30 min 1 s: new session
            line("1.1.1.abc", "2016-01-01", "23:50:00"),
            line("1.1.1.abc", "2016-01-02", "00:10:00", "3000.0"),   # across midnight
            line("1.1.1.abc", "2016-01-02", "00:10:00", "3000.0"),   # repeated line
            line("2.2.2.xyz", "2016-01-01", "11:00:00"),
            line("2.2.2.xyz", "bad", "11:00:00"),                    # unparsable: dropped
            line("145.90.38.4", "2016-01-01", "11:00:00")]           # invalid masked address
    got = sorted(tuple(r) for r in visitor_sessions(spark.createDataFrame(rows, ACCESS_LOG)).collect())
    t = dt.datetime
    assert got == [
        ("1.1.1.0", t(2016, 1, 1, 10, 50), t(2016, 1, 1, 11, 45), 3, 2),
        ("1.1.1.0", t(2016, 1, 1, 12, 15, 1), t(2016, 1, 1, 12, 15, 1), 1, 1),
        ("1.1.1.0", t(2016, 1, 1, 23, 50), t(2016, 1, 2, 0, 10), 3, 2),
        ("2.2.2.0", t(2016, 1, 1, 11, 0), t(2016, 1, 1, 11, 0), 1, 1)]
