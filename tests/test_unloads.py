"""Unload files made up for the test: complete, interrupted and damaged ones."""

import datetime as dt

from filingmap.plans.stored import sql_over_views
from filingmap.schemas import ACCESS_COUNTS, REPORTING_DUMP
from filingmap.sources.unloads import read_unloads, unload_report

LINES = [("a.tsv", "7\t100\t3\t2016-04-01\tDE"), ("a.tsv", "\\N\t\t4\t2016-04-01\t\\N"), ("a.tsv", "\\."),
         ("b.tsv", "7\t100\t3\t2016-04-02\tDE"), ("b.tsv", "7\t10"),
         ("c.tsv", "7\t100\t3\t2016-02-30\tDE"), ("c.tsv", "\\."), ("d.tsv", "\\."),
         ("e.tsv", "x\t100\t3\t2016-04-05\tDE"), ("e.tsv", "\\.")]


def test_only_complete_unloads_are_read(spark):
    lines = spark.createDataFrame(LINES, REPORTING_DUMP)
    day = dt.date(2016, 4, 1)
    assert sorted(map(tuple, read_unloads(lines).collect()), key=repr) == [
        (day, "", 4, None, None), (day, "100", 3, "DE", 7)]
    assert sorted(map(tuple, unload_report(lines).collect())) == [
        ("a.tsv", "complete", 2, 0), ("b.tsv", "interrupted", 1, 1), ("c.tsv", "damaged", 0, 1),
        ("d.tsv", "complete", 0, 0), ("e.tsv", "damaged", 0, 1)]
    assert read_unloads(lines.where("false")).collect() == []


def test_parameters_are_values_only(spark, tmp_path):
    odd = "1' OR '1' = '1"  # made up: a key that would match every row if it became part of the statement
    rows = [(1, odd, 5, "2016-01-03", "FR"), (1, "2", 7, "2016-01-03", "FR"), (1, "2", 9, "2016-01-31", None),
            (1, "3", 11, "2016-02-01", "FR"), (1, "2", 13, "2016-1-5", "FR")]
    spark.createDataFrame(rows, ACCESS_COUNTS).write.parquet(f"{tmp_path}/access_counts.parquet")

    def compare(**args):
        return sorted(map(tuple, sql_over_views(spark, str(tmp_path), args=args, names=["access_counts"]).collect()), key=repr)

    assert compare(a=odd, b="2") == [("FR", 5, 7), (None, 0, 9)]
    assert compare(a="2", b=odd) == [("FR", 7, 5), (None, 9, 0)]
    assert compare() == [("FR", 7, 5), (None, 9, 0)]
    assert compare(a="2", b="2") == [("FR", 7, 7), (None, 9, 9)]
