"""Similarity join of texts by Jaccard similarity of their word shingles, without losing a link.

The universe of shingles is cut into segments by hash, as many as fit the size band of the
sets compared. Two sets that differ in at most h shingles agree in all their segments but h,
so they share many whole segments. Each set indexes only the subset of its segments that is
cheapest: the ones shared with the fewest other sets. Since all sets rank segments alike, two
linked sets always keep one in common, and passages that many texts quote cost nothing. Very
small sets, which may differ in one shingle only, index themselves and their one-deletion
neighbourhood. Candidates are verified on the full sets.

A shingle that no other candidate holds cannot be shared, which bounds the similarity of
every pair before it is formed. So a set with many shingles of its own is left alone, however
many sets surround it. Most sets are, and a part of their shingles shows it before any is indexed. Within a group of candidates, members are first compared with the one
that has the fewest shingles of its own, as an original has among its edited copies; afterwards
only members that are not yet connected are compared with the rest, over the finest cut of the universe:
each shingle is a segment, and the rarest ones are the cheapest.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from chartlake.llm.words import TEXTS_AT_ONCE, mixed
from chartlake.session import materialize

#: Words per shingle, and least similarity of a link in hundredths.
WIDTH = 5
PERCENT = 80
#: Sets of up to this many shingles that link differ in one shingle at most.
SMALL = 9
#: The lowest size band begins here; each band reaches to twice its beginning.
FIRST_BAND = 8

#: Share of all hashes whose shingles are looked up first, in hundredths. A set with more than
#: 100 - PERCENT hundredths of its size among them and in no other set links with nothing.
FIRST_LOOK = 30
#: Members of a large component that the sets around it are compared with first.
PIVOTS = 8

#: A random number for every byte; 0 for the blanks between words.
_BYTES = mixed(np.arange(1, 257, dtype=np.uint64))
_BLANK = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTES[_BLANK] = 0
_FACTOR = 0x9E3779B97F4A7C1B


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd factor modulo 2**64, and their inverses."""
    factors = np.array([_FACTOR, pow(_FACTOR, -1, 2**64)], np.uint64)
    return tuple(np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, f)]) for f in factors)


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words in order, A to Z taken as lower case.

    A word's hash is a polynomial over its bytes, taken for all words of the text at once.
    """
    data = np.frombuffer((text or "").encode().lower(), np.uint8)  # lower() of bytes knows A to Z only
    blank = _BLANK[data]
    starts = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1]))) if len(data) else data
    if not len(starts):
        return np.empty(0, np.uint64)
    powers, inverses = _powers(max(1 << 17, 1 << len(data).bit_length()))
    return mixed(np.add.reduceat(_BYTES[data] * powers[:len(data)], starts) * inverses[starts])


def shingle_set(words: np.ndarray) -> np.ndarray:
    """The sorted set of hashes of every run of ``WIDTH`` words; all words if they are fewer."""
    if not len(words):
        return words
    width = min(WIDTH, len(words))
    runs = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + words[i:i + len(runs)]
    runs = np.sort(mixed(runs))
    return runs[np.concatenate(([True], runs[1:] != runs[:-1]))]


def set_hash(shingles: np.ndarray) -> int:
    """One 64-bit number for a whole set."""
    return int(mixed(mixed(shingles).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def signatures(shingles: np.ndarray) -> list[tuple[int, int, np.ndarray]]:
    """The index entries of one set: (band, how many a linked set shares at least, entries).

    Links of at least 80 % between sets of n and up to 1.25 n shingles leave at most n // 4
    differences.
    """
    tokens, n = mixed(shingles), len(shingles)
    out = []
    if 4 <= n <= SMALL:
        whole = tokens.sum(dtype=np.uint64)
        out.append((1, 1, np.append(whole - tokens, whole)))
    if n < FIRST_BAND:
        return out
    band = int(n // FIRST_BAND).bit_length() - 1
    begins = FIRST_BAND << band
    bands = [band] if band == 0 or 4 * n > 5 * begins else [band, band - 1]
    for b in bands:
        segments = np.uint64(FIRST_BAND << b)
        segment = (tokens % segments).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        at = np.flatnonzero(np.r_[True, np.diff(segment[order]) > 0])
        whole = np.add.reduceat(tokens[order], at)
        shared = len(whole) - n // 4
        out.append((2 * b + 2, max(1, shared), mixed(whole + np.uint64(b))))
        if shared < 1:  # too uneven to promise a shared segment: index every shingle as well
            out.append((2 * b + 3, n - n // 4, mixed(tokens + segments)))
    return out


@F.pandas_udf(StructType().add("set_id", LongType()).add("n", LongType()).add("some", ArrayType(LongType())))
def _measured(texts: pd.Series) -> pd.DataFrame:
    end = np.uint64(2**64 * FIRST_LOOK // 100)
    sets = [shingle_set(word_hashes(text)) for text in texts]
    return pd.DataFrame({"set_id": [set_hash(s) for s in sets], "n": [len(s) for s in sets],
                         "some": [s[:np.searchsorted(s, end)].view(np.int64) for s in sets]})


def _members(docs: DataFrame) -> DataFrame:
    """Key, text hash, set hash, set size and the shingles to look up first (``some``) of every document."""
    return docs.select("key", F.xxhash64("text").alias("text_id"), _measured("text").alias("m")).select(
        "key", "text_id", "m.set_id", "m.n", "m.some")


def _not_alone(members: DataFrame) -> DataFrame:
    """One text (``text_id``) of every set that may link, as far as a part of the shingles shows."""
    own = members.select("set_id", F.explode("some").alias("shingle")).groupBy("shingle").agg(
        F.min("set_id").alias("set_id"), F.max("set_id").alias("other")).filter("set_id = other").groupBy("set_id").agg(
        F.count("*").alias("own"))
    sets = members.filter("n > 0").groupBy("set_id").agg(F.min("text_id").alias("text_id"), F.min("n").alias("n"))
    # Two sets together are at least as large as one of them.
    common = F.col("n") - F.coalesce("own", F.lit(0))
    return sets.join(own, "set_id", "left").filter(_reaches(common, F.col("n") + common)).select("text_id")


def _sets(docs: DataFrame) -> DataFrame:
    """Set hash and shingles of every document."""
    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [shingle_set(word_hashes(text)) for text in batch["text"]]
            yield pd.DataFrame({"set_id": [set_hash(s) for s in found], "shingles": [s.view(np.int64) for s in found]})

    return docs.select("text").mapInPandas(sets, "set_id long, shingles array<long>")


def _index(sets: DataFrame) -> DataFrame:
    """Cheapest index entries of every set: ``entry`` and ``set_id``."""
    def entries(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(set_id, (band << 32) | least, found.view(np.int64))
                    for set_id, shingles in zip(batch["set_id"], batch["shingles"])
                    for band, least, found in signatures(shingles.view(np.uint64))]
            yield pd.DataFrame(rows, columns=["set_id", "band", "entries"])

    rows = sets.select("set_id", "shingles").mapInPandas(
        entries, "set_id long, band long, entries array<long>").select(
        "set_id", "band", F.explode("entries").alias("entry"))
    same = Window.partitionBy("entry")
    shared = (rows.withColumn("a", F.min("set_id").over(same)).withColumn("b", F.max("set_id").over(same))
              .withColumn("cost", F.count("*").over(same)).filter("a < b"))
    chosen = shared.groupBy("set_id", "band").agg(
        F.array_sort(F.collect_set(F.struct("cost", "entry"))).alias("entries"))
    least = F.col("band").bitwiseAND(2**32 - 1).cast("int")
    return chosen.filter(F.size("entries") >= least).select("set_id", F.explode(
        F.slice("entries", F.lit(1), F.size("entries") - least + 1)).alias("e")).select("e.entry", "set_id")


def _with_bounds(index: DataFrame, sets: DataFrame) -> DataFrame:
    """Index entries with their set's size (``n``) and how many of its shingles another
    candidate holds as well (``shared``)."""
    alone = sets.select("set_id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(
        F.min("set_id").alias("set_id"), F.count("*").alias("holders")).filter("holders = 1").groupBy("set_id").agg(
        F.count("*").alias("alone"))
    bounds = sets.select("set_id", F.size("shingles").alias("n")).join(alone, "set_id", "left").select(
        "set_id", "n", (F.col("n") - F.coalesce("alone", F.lit(0))).cast("int").alias("shared"))
    return index.join(bounds, "set_id").select("entry", "set_id", "n", "shared")


def _finest(sets: DataFrame) -> DataFrame:
    """Index entries of single shingles, the rarest of each set, with bounds as in ``_with_bounds``.

    All sets rank shingles alike, by how many sets hold them. If an entry is the first that two
    sets have in common, they can share only it and those after it: ``shared`` counts these.
    """
    shingles = sets.select("set_id", F.size("shingles").alias("n"), F.explode("shingles").alias("entry"))
    holders = shingles.groupBy("entry").agg(F.count("*").alias("holders")).filter("holders > 1")
    ranked = shingles.join(holders, "entry").groupBy("set_id", "n").agg(
        F.array_sort(F.collect_list(F.struct("holders", "entry"))).alias("ranked"))
    return ranked.select("set_id", "n", F.size("ranked").alias("held"), F.posexplode("ranked").alias("at", "e")).select(
        "e.entry", "set_id", "n", F.expr("held - at").alias("shared")).filter(100 * F.col("shared") >= PERCENT * F.col("n"))


def _reaches(common: Column, sizes: Column) -> Column:
    """Whether two sets of ``sizes`` shingles together link if they have ``common`` in common."""
    return 100 * common >= PERCENT * (sizes - common)


def _may_link(a: str, b: str) -> Column:
    """Whether the bounds of two different sets, given as structs, leave a link possible."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    return _reaches(F.least(F.col(f"{a}.shared"), F.col(f"{b}.shared"), F.greatest(n, m) - 1), n + m)


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar enough."""
    both = pairs.join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("y")), "b").join(
        sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("x")), "a")
    shared = F.size(F.array_intersect("x", "y"))
    return both.withColumn("n", shared).filter(
        100 * F.col("n") >= PERCENT * (F.size("x") + F.size("y") - F.col("n"))).select("a", "b")


def components(links: DataFrame) -> DataFrame:
    """The least node (``label``) that each ``node`` of undirected links reaches.

    Every round, each node takes the least label around it and then its label's own label,
    so paths halve; tables are written between rounds.
    """
    links = materialize(links.select(F.col("a").alias("node"), F.col("b").alias("near")).union(
        links.select("b", "a")).distinct(), "links")
    labels = materialize(links.groupBy("node").agg(F.least(F.col("node"), F.min("near")).alias("label")), "labels")
    while True:
        around = links.join(labels.select(F.col("node").alias("near"), "label"), "near").groupBy("node").agg(
            F.min("label").alias("least"))
        hooked = labels.join(around, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "least").alias("via"))
        jumped = materialize(hooked.join(labels.select(F.col("node").alias("via"), "label"), "via").select(
            "node", "old", F.least("via", "label").alias("label")), "labels")
        changed = jumped.filter("label < old").limit(1).count()
        labels = jumped.select("node", "label")
        if not changed:
            return labels


def _divided(index: DataFrame, labels: DataFrame) -> DataFrame:
    """Index entries whose sets are not all connected yet, with each set's component
    (``label``) and the entry's largest component (``top``).

    Sets that no size found in the entry lets link are left out.
    """
    index = index.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "entry", F.coalesce("label", "set_id").alias("label"), F.struct("set_id", "n", "shared").alias("s"))
    groups = index.groupBy("entry", "label").agg(
        F.count("*").alias("n"), F.min("s.n").alias("low"), F.max("s.n").alias("high")).groupBy("entry").agg(
        F.max(F.struct("n", "label")).alias("top"), F.count("*").alias("parts"),
        F.min("low").alias("low"), F.max("high").alias("high")).filter("parts > 1")
    # The best partner is as large as what this set can share; different sets of one size differ.
    best = F.greatest("low", F.least("high", "s.shared"))
    common = F.least(F.col("s.shared"), best - F.when(F.col("low") == F.col("high"), 1).otherwise(0))
    return materialize(index.join(groups, "entry").filter(_reaches(common, F.col("s.n") + best)).select(
        "entry", "label", F.col("top.label").alias("top"), "s"), "divided")


def _pairs(candidates: DataFrame) -> DataFrame:
    """Distinct pairs of the sets ``s`` and ``t``, the lesser id first."""
    return candidates.select(F.least("s.set_id", "t.set_id").alias("a"),
                             F.greatest("s.set_id", "t.set_id").alias("b")).distinct()


def _to_centres(index: DataFrame) -> DataFrame:
    """Pair each set with the one of its entry that has the fewest shingles of its own."""
    index = index.select("entry", F.struct("set_id", "n", "shared").alias("s"))
    centres = index.groupBy("entry").agg(
        F.min(F.struct(F.expr("s.n - s.shared").alias("alone"), "s")).alias("least")).select(
        "entry", F.col("least.s").alias("t"))
    return _pairs(index.join(centres, "entry").filter((F.col("s.set_id") != F.col("t.set_id")) & _may_link("s", "t")))


def _to_pivots(divided: DataFrame) -> DataFrame:
    """Pair each set outside its entry's largest component with one member of that component.

    Entries pick among ``PIVOTS`` members, so a set meets several of them, however large
    the component is.
    """
    turn = F.pmod("entry", F.lit(PIVOTS))
    pivots = divided.filter("label = top").groupBy("entry").agg(
        F.min(F.struct(F.xxhash64("s.set_id", turn).alias("turn"), "s")).alias("least")).select(
        "entry", F.col("least.s").alias("t"))
    return _pairs(divided.filter("label != top").join(pivots, "entry").filter(_may_link("s", "t")))


def _across(divided: DataFrame) -> DataFrame:
    """All pairs of sets that share an entry but no component and may link by their bounds.

    Only sets outside the largest component are paired with the others, so a large group
    that is connected but for a few sets gives few pairs.
    """
    outside = divided.filter("label != top").select("entry", F.col("label").alias("other"), F.col("s").alias("t"))
    return _pairs(outside.join(divided, "entry").filter(
        (F.col("label") != F.col("other")) & _may_link("s", "t")
        & ((F.col("label") == F.col("top")) | (F.col("t.set_id") < F.col("s.set_id")))))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The group of every document: documents connected by links of at least 80 %.

    Returns the key, ``n_shingles`` and ``component_id``, the least key of the group. Words
    are compared with A to Z in lower case; a text of fewer than five words is one shingle.
    Texts without words, null ones included, link with nothing. Rows with equal keys are
    documents of their own; a group of null keys only has a null id.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    members = materialize(_members(docs), "members", TEXTS_AT_ONCE)
    # One text of each set is enough to index and verify it.
    wanted = materialize(_sets(docs.select("text", F.xxhash64("text").alias("text_id")).join(
        _not_alone(members), "text_id", "left_semi")).dropDuplicates(["set_id"]), "sets", TEXTS_AT_ONCE)
    index = materialize(_index(wanted), "index", TEXTS_AT_ONCE)
    wanted = materialize(wanted.join(index.select("set_id").distinct(), "set_id", "left_semi"), "candidates")

    index = materialize(_with_bounds(index, wanted), "bounded")
    links = materialize(_linked(_to_centres(index), wanted), "links")
    divided = _divided(index, components(links))
    links = materialize(links.union(_linked(_to_pivots(divided), wanted)), "links")
    labels = components(links)
    open_sets = _divided(index, labels).select("s.set_id").distinct()
    divided = _divided(_finest(wanted.join(open_sets, "set_id", "left_semi")), labels)
    links = materialize(links.union(_linked(_across(divided), wanted)), "links")
    labels = components(links)

    labelled = members.join(labels.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "group", F.coalesce("label", "set_id"))
    least = labelled.filter("n > 0").groupBy("group").agg(F.min("key").alias("component_id"))
    return labelled.join(least, "group", "left").select(
        F.col("key").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"))
