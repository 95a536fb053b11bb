"""Null-safe key lookups between fact rows and dimensions.

Keys compare exactly and null matches null, so every condition is ``<=>``. Spark still
plans these as equi-joins (sort-merge, or broadcast when AQE measures a small side at
runtime).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]], take: Sequence[str],
           how: str = "left") -> DataFrame:
    """Join ``right``'s ``take`` columns onto ``left`` where every (left, right) pair is equal.

    Equality is null-safe. Right key columns are dropped from the output unless taken.
    """
    r = right.select(*dict.fromkeys([p[1] for p in pairs] + list(take)))
    aliases = {c: f"__r_{c}" for c in r.columns}
    r = r.select(*[F.col(c).alias(a) for c, a in aliases.items()])
    cond = None
    for lcol, rcol in pairs:
        term = left[lcol].eqNullSafe(r[aliases[rcol]])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    return joined.select(*left.columns, *[F.col(aliases[c]).alias(c) for c in take])
