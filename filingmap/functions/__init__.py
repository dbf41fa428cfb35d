"""Column expressions shared by the jobs; all run inside the JVM."""

from filingmap.functions.normalise import (accession_filer, file_day, mask_ip, repair_cik,
                                           truncated_cik)
from filingmap.functions.ipv4 import ipv4_to_long, is_valid_ipv4
from filingmap.functions.text import like_keyword_pattern, strip_space, title_case
from filingmap.functions.dates import month_start, period_label, strict_date, week_start

__all__ = [
    "accession_filer", "file_day", "mask_ip", "repair_cik", "truncated_cik",
    "ipv4_to_long", "is_valid_ipv4",
    "like_keyword_pattern", "strip_space", "title_case",
    "month_start", "period_label", "strict_date", "week_start",
]
