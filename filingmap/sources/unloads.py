"""Text unloads of a relational table: one file a day, fields between tabs, and a closing mark.

An unload that was interrupted stops in the middle of a line and lacks the
mark, so its rows can't be trusted to be all rows of the day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingmap.functions.dates import strict_date
from filingmap.operators.joins import broadcast_if_small
from filingmap.schemas import FACT_COLUMNS

END, NULL = "\\.", "\\N"
FIELDS = ["geoname_id", "cik", "count", "date", "country_iso_code"]


def _fields(line: Column) -> dict[str, Column]:
    """The typed fields of a line; text that doesn't fit its type gives NULL."""
    parts = F.split(line, "\t", -1)
    text = {name: F.nullif(F.get(parts, at), F.lit(NULL)) for at, name in enumerate(FIELDS)}
    return text | {"geoname_id": text["geoname_id"].try_cast("long"), "count": text["count"].try_cast("long"),
                   "date": strict_date(text["date"])}


def _is_row(line: Column) -> Column:
    """True for lines of five fields with a count and a day, and a place that is a number or NULL."""
    fields, parts = _fields(line), F.split(line, "\t", -1)
    return ((F.size(parts) == len(FIELDS)) & fields["count"].isNotNull() & fields["date"].isNotNull()
            & (fields["geoname_id"].isNotNull() | (F.get(parts, 0) == NULL)))


def unload_report(lines: DataFrame) -> DataFrame:
    """(dump_file, state, rows, bad_lines) for each unload file.

    A file is ``interrupted`` without its closing mark, ``damaged`` if a line
    of a closed file is no row of the table, and ``complete`` otherwise.
    """
    is_end = F.col("line") == END
    files = lines.groupBy("dump_file").agg(
        F.max(is_end).alias("closed"), F.count_if(~is_end & _is_row(F.col("line"))).alias("rows"),
        F.count_if(~is_end & ~_is_row(F.col("line"))).alias("bad_lines"))
    state = (F.when(~F.col("closed"), "interrupted").when(F.col("bad_lines") > 0, "damaged").otherwise("complete"))
    return files.select("dump_file", state.alias("state"), "rows", "bad_lines")


def read_unloads(lines: DataFrame) -> DataFrame:
    """Fact rows of all complete unload files; ``lines`` holds (dump_file, line).

    An empty company key stays empty, and repeated lines stay repeated rows.
    The files to read are known before their rows are parsed; their list is
    one row a day.
    """
    complete = broadcast_if_small(unload_report(lines).where("state = 'complete'").select("dump_file"))
    fields = _fields(F.col("line"))
    return (lines.join(complete, "dump_file", "left_semi").where(F.col("line") != END)
            .select(*[fields[name].alias(name) for name in FACT_COLUMNS]))
