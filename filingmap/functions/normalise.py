"""Normalisation of raw log fields, as the daily rollup applies it.

The published log masks the last octet of each address with three letters
(``101.81.133.jja``), and writes company keys as float text (``1288776.0``).
The rollup reduces an address to its network by cutting the last four
characters and appending ``.0``, and repairs the key by cutting the two
trailing characters; a key that is still longer than seven characters is
replaced by the filer key that opens the accession number. Cuts are by
character count, so unexpected shapes give odd values on purpose (they are then
rejected by the address check or the directory lookups downstream).
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# File names of the landed daily logs: logYYYYMMDD.csv.gz.
LOG_FILE_PATTERN = r"log(\d{8})\.csv(\.gz)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def mask_ip(ip: str | Column = "ip") -> Column:
    """Network of a masked address: drop the last 4 characters, append '.0'."""
    ip = _col(ip)
    return F.concat(F.left(ip, F.length(ip) - 4), F.lit(".0"))


def accession_filer(accession: str | Column = "accession") -> Column:
    """Filer key of an accession number: text before the first '-', leading zeros removed."""
    acc = _col(accession)
    return F.regexp_replace(F.substring_index(acc, "-", 1), r"^0+", "")


def truncated_cik(cik: str | Column = "cik") -> Column:
    """The key less its last two characters (the '.0' of the float text)."""
    cik = _col(cik)
    return F.left(cik, F.length(cik) - 2)


def repair_cik(cik: str | Column = "cik", accession: str | Column = "accession") -> Column:
    """Repaired company key: the truncated key, or the accession's filer when too long."""
    short = truncated_cik(cik)
    return F.when(F.length(short) > 7, accession_filer(accession)).otherwise(short)


def file_day(source_file: str | Column = "source_file") -> Column:
    """Day a landed log file covers, from its name logYYYYMMDD.csv.gz."""
    digits = F.regexp_extract(_col(source_file), LOG_FILE_PATTERN, 1)
    return F.try_to_date(digits, "yyyyMMdd")


def day_of_file(name: str) -> str | None:
    """The ISO day of a landed file name (for driver-side bookkeeping of a few file names)."""
    m = re.search(LOG_FILE_PATTERN, name)
    return f"{m[1][:4]}-{m[1][4:6]}-{m[1][6:]}" if m else None
