"""Order-aware distinct and keep-first operators.

``dropDuplicates`` keeps an arbitrary survivor; these keep the row first in an explicit
order, so results do not depend on file or partition order. All group with Spark's
null-safe grouping (null equals null), and aggregate partially before the shuffle, so a
hot key is combined on each map task instead of in one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FIRST = "__first"
_HASH = "__key_hash"


def keep_first(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str],
               payload_cols: Sequence[str] = ()) -> DataFrame:
    """One row per distinct ``key_cols``: the row first in ``order_cols`` order.

    Output columns: keys, then order columns, then payload columns, all taken from that row.

    The grouping leads with a 64-bit hash of the keys. Grouping by (hash, keys) is the same
    grouping as by keys, but the sort under the aggregate then compares a long prefix
    instead of long text keys (titles run to thousands of characters).
    """
    first = F.min(F.struct(*[F.col(c) for c in (*order_cols, *payload_cols)])).alias(_FIRST)
    hashed = F.xxhash64(*[F.col(c) for c in key_cols]).alias(_HASH)
    return df.groupBy(hashed, *key_cols).agg(first).select(*key_cols, f"{_FIRST}.*")


def first_seen(df: DataFrame, value_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Distinct ``value_cols`` tuples with the order columns of their first occurrence."""
    return keep_first(df, value_cols, order_cols)

