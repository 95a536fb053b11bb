"""Words and word shingles as column expressions, shared by the text operators.

A word is a run of characters other than the blank and U+0009 to U+000D.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words, as a Java pattern.
GAPS = r"[\x20\x09-\x0D]+"
#: Whole texts that a Python worker takes at a time, where their results are held together.
TEXTS_AT_ONCE = 1000


def word_list(text: Column) -> Column:
    """The words of a text in order; empty for a null text or one without words."""
    return F.coalesce(F.array_remove(F.split(text, GAPS), ""), F.array().cast("array<string>"))


def shingle_hashes(words: Column, width: int) -> Column:
    """64-bit hashes of every run of ``width`` words, in order.

    A shorter list of words counts as one run; no words give no hashes. ``words`` must be a
    plain column so that it is computed once.
    """
    n = F.size(words)
    return (
        F.when(n >= width, F.transform(F.sequence(F.lit(1), F.greatest(n - (width - 1), F.lit(1))),
                                       lambda i: F.xxhash64(F.slice(words, i, width))))
        .when(n > 0, F.array(F.xxhash64(words)))
        .otherwise(F.array().cast("array<bigint>")))


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values one to one, so that sums of them identify sets."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
