"""Keyword matching against a brute force, and report shapes on made-up rows."""


import datetime as dt
import json
import os
import re

from pyspark.sql import functions as F

from filingmap.operators import reports, requests, search
from filingmap.plans import reports as jobs
from filingmap.session import run_folder
from tests.conftest import data_root, plan_of


def like(name: str, pattern: str) -> bool:
    """LIKE with '%' and '_' wildcards, everything else literal (pattern not escaped)."""
    rx = "".join(".*" if c == "%" else "." if c == "_" else re.escape(c) for c in pattern)
    return re.fullmatch(rx, name, flags=re.S) is not None


def test_pattern_matches_equals_brute_force(spark):
    # Made-up directory names with punctuation, repeats, spaces and a backslash.
    names = [("1", "AT&T INC."), ("1", "AT&T INC."), ("2", "ALPHA BETA LP"), ("3", "A_B CORP"),
             ("4", "X\\Y HOLDINGS"), ("5", " TAB\tNAME "), ("6", "Ω MEGA"), ("7", "AB"), ("8", "A")]
    keywords = ["a_&t", "", "%", "__", "___", "lp", "a", "x\\y", "\\", "zzz", "b%a", "ω", "t i", "_B"]
    directory = spark.createDataFrame(names, "cik string, name string")
    kws = spark.createDataFrame([(k,) for k in keywords], "keyword string")
    got = {r["upper_kw"]: (r["matches"], r["companies"]) for r in
           search.pattern_matches(search.pattern_table(kws), directory).collect()}
    for k in keywords:
        hits = [c for c, n in names if like(n, "%" + k.upper() + "%")]
        assert got[k.upper()] == (len(hits), len(set(hits))), k


def test_search_companies_tidies_names(spark):
    directory = spark.createDataFrame([("1", "AT&T INC. "), ("2", "O'REILLY AUTOMOTIVE"),
                                       ("3", "\t3M CO")], "cik string, name string")
    got = sorted(tuple(r) for r in reports.search_companies(directory, "a_&t").collect())
    assert got == [("1", "At&T Inc.")]
    assert len(reports.search_companies(directory, "").collect()) == 3
    assert reports.search_companies(directory, "\\").count() == 0
    assert sorted(r["name"] for r in reports.search_companies(directory, "").collect()) == [
        "3M Co", "At&T Inc.", "O'Reilly Automotive"]


def counts_df(spark, rows):
    return spark.createDataFrame(rows, "geoname_id bigint, cik string, count bigint, date string, "
                                       "country_iso_code string")


def coords_df(spark, ids):
    return spark.createDataFrame([(g, "C", None, f"CITY{g}", 1.0, 2.0) for g in ids],
                                 "geoname_id bigint, country_name string, region_name string, "
                                 "city_name string, lat double, lng double")


def test_top_cities_cuts_before_join_and_breaks_ties_by_id(spark):
    # 21 made-up cities; the busiest has no coordinates; 20 and 21 tie.
    rows = [(g, "7", 100 - g, "2016-01-02", "AA") for g in range(1, 20)]
    rows += [(20, "7", 5, "2016-01-02", "AA"), (21, "7", 5, "2016-01-03", "AA")]
    counts = counts_df(spark, rows)
    coords = coords_df(spark, range(2, 22))
    got = reports.top_cities(counts, coords, "7", "2016-01-01", "2016-01-31").collect()
    assert len(got) == 19 and 21 not in {r["geoname_id"] for r in got}
    assert reports.top_cities(counts, coords, "7", "2016-02-01", "2016-01-01").count() == 0


def test_display_name_smallest_name_untrimmed_or_null(spark):
    directory = spark.createDataFrame([("1", "ZED CORP"), ("1", " ABLE INC")], "cik string, name string")
    assert reports.display_name(directory, "1").first()["name"] == " Able Inc"
    assert reports.display_name(directory, "9").first()["name"] is None


def test_company_report_json_keeps_nulls(spark):
    counts = counts_df(spark, [(1, "7", 3, "2016-01-01", None), (2, "7", 5, "2016-01-01", "BB")])
    coords = coords_df(spark, [1, 2])
    directory = spark.createDataFrame([("7", "ACME CO")], "cik string, name string")
    report = reports.company_report(counts, directory, coords, "7", "2016-01-01", "2016-01-31")
    record = json.loads(reports.report_json(report).first()["record"])
    assert record["name"] == "Acme Co" and record["period"] == "From 2016-01-01 to 2016-01-31"
    assert record["countries"] == [{"country": "BB", "value": 5, "name": "BB"},
                                   {"country": None, "value": 3, "name": None}]
    assert [c["value"] for c in record["cities"]] == [5, 3]
    assert record["cities"][0]["region"] is None and "region" in record["cities"][0]
    empty = reports.company_report(counts, directory, coords, "8", "2016-01-01", "2016-01-31").first()
    assert empty["countries"] == [] and empty["cities"] == [] and empty["name"] is None


def test_report_records_match_single_reports(spark):
    folder = os.path.join(data_root(), "sf0.001")
    batch = {r["request_id"]: json.loads(r["record"]) for r in jobs.report_records_json(spark, folder).collect()}
    reqs = (spark.read.parquet(f"{folder}/report_requests.parquet")
            .where(F.col("kind") == "report").collect())
    checked = 0
    for r in reqs:
        if r["request_id"] not in batch:
            continue
        one = jobs.company_report(spark, folder, r["cik"], r["start_date"], r["end_date"])
        single = json.loads(reports.report_json(one).first()["record"])
        assert single == batch[r["request_id"]]
        checked += 1
        if checked == 5:
            break
    assert checked > 0


def test_validation_statuses(spark):
    reqs = spark.createDataFrame([
        (1, "report", " 7", "2016-01-01", "2016-01-02"), (2, "report", "7", "2016-13-01", "2016-01-02"),
        (3, "report", "7", "2016-02-01", "2016-01-02"), (4, "report", "7", "2016-01-01", "2016-01-02"),
        (5, "report", "7", None, "2016-01-02"), (6, "search", None, None, None)],
        "request_id bigint, kind string, cik string, start_date string, end_date string"
    ).withColumn("requested_at", F.current_timestamp().cast("timestamp_ntz"))
    directory = spark.createDataFrame([("7", "ACME")], "cik string, name string")
    got = {r["request_id"]: r["status"] for r in requests.validate_reports(reqs, directory).collect()}
    assert got == {1: "unknown_cik", 2: "bad_date", 3: "reversed", 4: "ok", 5: "bad_date"}


def test_rejected_requests_and_report_records_are_stored(spark):
    folder, run = os.path.join(data_root(), "sf0.001"), run_folder(spark, "stored-test")
    checked = jobs.validate_report_requests(spark, folder, f"{run}/rejected").collect()
    rejected = spark.read.parquet(f"{run}/rejected").collect()
    assert sorted(r["request_id"] for r in rejected) == sorted(r["request_id"] for r in checked if r["status"] != "ok")
    assert rejected
    report = jobs.company_report(spark, folder, record_path=f"{run}/record")
    assert spark.read.text(f"{run}/record").first()[0] == reports.report_json(report).first()["record"]


def test_every_date_range_of_a_busy_company_is_answered(spark):
    # Made-up counts of 37 days, some of them missing, and a report for every range of days.
    days = [dt.date(2016, 1, 20) + dt.timedelta(days=i) for i in range(37)]
    rows = [(i % 4, "7", i + 1, str(d), ("AA", "BB", None)[i % 3]) for i, d in enumerate(days) if i % 5]
    rows += [rows[0], (1, "8", 1000, "2016-02-01", "AA")]
    ranges = [(a, b) for i, a in enumerate(days) for b in days[i:]]
    ranges += [(dt.date(2001, 1, 1), dt.date(2031, 1, 1)), (dt.date(2017, 1, 1), dt.date(2018, 1, 1)), (days[3], days[1])]
    asked = spark.createDataFrame([(i, "report", "7", str(a), str(b)) for i, (a, b) in enumerate(ranges)],
                                  "request_id bigint, kind string, cik string, start_date string, end_date string"
                                  ).withColumn("requested_at", F.current_timestamp().cast("timestamp_ntz"))
    want = {}
    for i, (a, b) in enumerate(ranges):
        for _, cik, count, day, country in rows:
            if cik == "7" and str(a) <= day <= str(b):
                want[i, country] = want.get((i, country), 0) + count
    got = requests.answer_country_totals(asked, counts_df(spark, rows)).collect()
    assert {(r["request_id"], r["country"]): r["value"] for r in got} == want and len(got) == len(want)
    assert requests.answer_country_totals(asked, counts_df(spark, rows).limit(0)).count() == 0


def test_sql_statement_equals_dataframe_plan(spark):
    folder = os.path.join(data_root(), "sf0.001")
    cik, start, end = jobs.report_params(spark.read.parquet(f"{folder}/access_counts.parquet"))
    a = jobs.country_totals(spark, folder, cik, start, end).collect()
    b = jobs.country_totals_by_sql(spark, folder, cik, start, end).collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr) and a


def test_manifest_of_2016(spark):
    from filingmap.plans.rollup import log_manifest
    rows = log_manifest(spark, "2016-01-01", "2016-12-31").orderBy("day").collect()
    assert len(rows) == 366
    assert rows[0]["archive_path"] == "2016/Qtr1/log20160101.zip"
    assert rows[-1]["archive_path"] == "2016/Qtr4/log20161231.zip"
    assert rows[-1]["data_file"] == "log20161231.csv.gz" and rows[59]["yyyymmdd"] == "20160229"


def test_malformed_report_dates_are_rejected(spark):
    import pytest
    counts = counts_df(spark, [(1, "7", 3, "2016-01-01", "AA")])
    for bad in ("2016-13-01", "2016/03/05", "2016-02-30", ""):
        with pytest.raises(ValueError):
            reports.country_totals(counts, "7", bad, "2016-12-31")
    assert reports.country_totals(counts, "7", "2016-12-31", "2016-01-01").count() == 0
    assert reports.country_totals(counts, "7", "2016-01-01", "2016-01-01").count() == 1


def test_only_anchors_are_sent_to_every_executor(spark):
    directory = spark.createDataFrame([("1", "ACME INC"), ("2", "ABLE CO")], "cik string, name string")
    asked = spark.createDataFrame([(1, "search", "acme"), (2, "search", "_"), (3, "search", "zz")],
                                  "request_id long, kind string, keyword string")
    answers = requests.answer_searches(asked, directory)
    assert plan_of(answers).count("BroadcastHashJoin") <= 2
    assert {r.request_id: r.matches for r in answers.collect()} == {1: 1, 2: 2, 3: 0}
