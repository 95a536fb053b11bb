"""Document fingerprints: the set of a document's 5-word shingle hashes.

Every hash is kept, so likeness holds for texts of a few words as for long ones, and
containment even between a paragraph and a book. Fingerprints merge by union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.words import shingle_hashes, word_list

#: Words per shingle.
WIDTH = 5


def with_sketch(df: DataFrame, text: str, into: str, width: int = WIDTH) -> DataFrame:
    """Add column ``into``: the sorted shingle hashes of a text, letters compared in lower case.

    A null text, an empty one and one of white space only give an empty sketch; fewer words
    than ``width`` give one hash.
    """
    words = f"_{into}_words"
    return (
        df.withColumn(words, word_list(F.lower(F.col(text))))
        .withColumn(into, F.sort_array(F.array_distinct(shingle_hashes(F.col(words), width))))
        .drop(words))


def likeness(a: Column, b: Column) -> Column:
    """Share of shingles that two texts have in common (0 to 1).

    Two empty sketches are alike (1); an empty one is unlike any other (0).
    """
    both, either = F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))
    return F.when(either == 0, 1.0).otherwise(both / either)


def containment(a: Column, b: Column) -> Column:
    """Share of the shingles of ``a`` that ``b`` has too; 0 if ``a`` has none."""
    return F.when(F.size(a) == 0, 0.0).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def merged(sketch: Column) -> Column:
    """Aggregate: the sketch of several texts together, from their sketches."""
    return F.array_sort(F.array_distinct(F.flatten(F.collect_set(sketch))))


def as_text(sketch: Column) -> Column:
    """A sketch as one string: its hashes in hexadecimal, joined by dots."""
    return F.array_join(F.transform(sketch, lambda h: F.lower(F.hex(h))), ".")
