"""Column expressions for scraped text. All run inside the JVM except ``casefold``."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 29 characters that Python's str.strip() treats as whitespace, which is how the
# scraped cells and entry lists are cleaned: U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Separator of the chart-entry list cell.
LIST_SEPARATOR = ","


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove the whitespace set above from both ends (Spark's ``trim`` removes only spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def split_list(c: Column | str) -> Column:
    """Split on every comma: no quoting, empty pieces kept, pieces not trimmed."""
    return F.split(_col(c), LIST_SEPARATOR, -1)


def list_length(c: Column | str) -> Column:
    """Number of pieces ``split_list(strip_ws(c))`` yields, without building the array."""
    stripped = strip_ws(c)
    return (F.length(stripped) - F.length(F.regexp_replace(stripped, LIST_SEPARATOR, "")) + 1).cast("int")


def stringify(c: Column | str) -> Column:
    """Render a value as text, with null as the empty string (the text SQL sink's rule)."""
    return F.coalesce(_col(c).cast("string"), F.lit(""))


def is_ascii_digits(c: Column | str) -> Column:
    """True when the value is one or more ASCII digits 0-9; null is never digits."""
    return F.coalesce(_col(c).rlike(r"^[0-9]+\z"), F.lit(False))


def is_year(c: Column | str) -> Column:
    """True when the value is exactly four ASCII digits."""
    return F.coalesce(_col(c).rlike(r"^[0-9]{4}\z"), F.lit(False))


@F.pandas_udf(T.StringType())
def _casefold(values: pd.Series) -> pd.Series:
    return values.map(lambda v: v.casefold() if isinstance(v, str) else None)


def casefold(c: Column | str) -> Column:
    """Unicode full case folding (``'Straße'`` -> ``'strasse'``), vectorised through Arrow.

    Spark has no case-folding function and ``lower`` differs from folding on several
    scripts, so this is the one place a Python helper touches values; callers apply it
    to distinct values only.
    """
    return _casefold(_col(c))
