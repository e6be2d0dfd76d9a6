"""Text normalisation expressions: trimming, keys and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space: spaces, tabs, line breaks, form feeds.
_EDGE_SPACE = r"^\s+|\s+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (not only spaces)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def type_key(c: Column | str) -> Column:
    """Offence category compared loosely: stripped and upper-cased."""
    return F.upper(strip_space(c))


def case_key(c: Column | str) -> Column:
    """Case number compared loosely: stripped and upper-cased."""
    return F.upper(strip_space(c))


def block_key(c: Column | str) -> Column:
    """Masked address compared loosely: stripped, inner white space runs made
    one space, upper-cased."""
    return F.upper(F.regexp_replace(strip_space(c), r"\s+", " "))


def title_case(c: Column | str) -> Column:
    """Strip, then upper-case each letter that starts the text or follows a
    non-letter and lower-case every other letter; non-letters are unchanged.

    ``initcap`` only splits on spaces, so the text is cut into alternating runs
    of letters and non-letters and each run is capitalised on its own.
    """
    runs = F.regexp_extract_all(strip_space(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    capitalised = F.transform(
        runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30)))
    )
    return F.when(_col(c).isNotNull(), F.array_join(capitalised, ""))
