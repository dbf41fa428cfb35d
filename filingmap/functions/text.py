"""Text expressions for company names and search keywords."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind: ASCII and Java white space, every Unicode space
# separator, and NEXT LINE (U+0085).
SPACE = r"[\p{javaWhitespace}\p{Z}\x{85}]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(text: str | Column) -> Column:
    """Remove leading and trailing white space of any kind (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(text), rf"^{SPACE}+|{SPACE}+$", "")


def title_case(text: str | Column) -> Column:
    """Capitalise each maximal run of letters: first upper case, the rest lower.

    Unlike ``initcap``, which starts words only after spaces, any non-letter
    ends a run: 'AT&T INC.' -> 'At&T Inc.', '3M CO' -> '3M Co',
    "O'REILLY" -> "O'Reilly".
    """
    runs = F.regexp_extract_all(_col(text), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(runs, lambda r: F.when(
        r.rlike(r"^\p{L}"), F.concat(F.upper(F.left(r, F.lit(1))), F.lower(F.substring(r, 2, 1 << 30)))
    ).otherwise(r))
    return F.when(_col(text).isNotNull(), F.array_join(cased, ""))


def like_keyword_pattern(keyword: str | Column) -> Column:
    """LIKE pattern for a typed keyword: '%' + upper(keyword) + '%'.

    '%' and '_' typed by the user stay wildcards; a backslash is doubled so it
    matches itself instead of acting as the escape character.
    """
    upper = F.upper(_col(keyword))
    return F.concat(F.lit("%"), F.replace(upper, F.lit("\\"), F.lit("\\\\")), F.lit("%"))
