"""Date expressions: strict parsing, calendar buckets and report labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_date(text: str | Column) -> Column:
    """Parse exactly YYYY-MM-DD into a date; NULL for any other text or an impossible date."""
    text = _col(text)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))


def month_start(day: str | Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(day), "month")


def week_start(day: str | Column) -> Column:
    """Monday of the week of a date."""
    return F.trunc(_col(day), "week")


def period_label(start: str | Column, end: str | Column) -> Column:
    """'From <start> to <end>' with both dates as YYYY-MM-DD."""
    return F.format_string("From %s to %s", F.date_format(_col(start), "yyyy-MM-dd"),
                           F.date_format(_col(end), "yyyy-MM-dd"))


def log_file_name(day: str | Column) -> Column:
    """Name of the landed log file of a day: logYYYYMMDD.csv.gz."""
    return F.format_string("log%s.csv.gz", F.date_format(_col(day), "yyyyMMdd"))


def archive_path(day: str | Column) -> Column:
    """Path of a day's archive on the log site: YYYY/QtrN/logYYYYMMDD.zip."""
    day = _col(day)
    return F.format_string("%d/Qtr%d/log%s.zip", F.year(day), F.quarter(day),
                           F.date_format(day, "yyyyMMdd"))


def date_sequence(start: str, end: str) -> Column:
    """All calendar days from start to end inclusive, as an array column."""
    return F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)), F.expr("interval 1 day"))
