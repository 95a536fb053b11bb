"""Packing documents into training sequences of fixed length with next to no padding.

Documents that fit into a sequence stay whole. Their lengths, in classes of ``STEP`` tokens,
form a cutting-stock problem: which mixes of classes ("patterns") fill sequences best, and
how often to use each. The linear program is solved by column generation, a knapsack
finding the next worthwhile pattern; it sees only a histogram, so its size does not depend
on the number of documents. Documents are ranked within their class and take the patterns'
slots in that order. Longer documents are laid end to end and cut into whatever room is left.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.llm.neighbours import running_total
from chartlake.session import materialize

#: Tokens per sequence and per length class.
LENGTH = 2048
STEP = 32
#: Tokens per cell when cut documents and free room are matched by position.
CELL = 65_536
#: Documents that a Python worker making ids holds at a time.
TEXTS_AT_ONCE = 1000


def best_pattern(worth: np.ndarray, sizes: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the mix of items of greatest worth that fits into ``room``."""
    best, last = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(1, room + 1):
        fit = np.flatnonzero(sizes <= r)
        gain = best[r - sizes[fit]] + worth[fit]
        best[r] = best[r - 1]
        if len(fit) and gain.max() > best[r] + 1e-12:
            last[r] = fit[gain.argmax()]
            best[r] = gain.max()
    mix, r = np.zeros(len(sizes), np.int64), room
    while r > 0:
        if last[r] < 0:
            r -= 1
        else:
            mix[last[r]] += 1
            r -= sizes[last[r]]
    return float(best[room]), mix


def patterns(demand: dict[int, int], room: int) -> list[tuple[dict[int, int], int]]:
    """Patterns and how often to use each, so that every class is used as often as demanded.

    ``demand`` maps an item's size to how many there are. The linear program's solution is
    rounded down; the few items left over are packed first-fit, longest first.
    """
    sizes = np.array(sorted(s for s, n in demand.items() if n > 0), np.int64)
    if not len(sizes):
        return []
    wanted = np.array([demand[s] for s in sizes.tolist()], float)
    basis = np.diag(room // sizes).astype(float)  # a column per pattern
    for _ in range(50 * len(sizes)):
        worth = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, mix = best_pattern(worth, sizes, room)
        if value <= 1 + 1e-9:
            break
        used, change = np.linalg.solve(basis, wanted), np.linalg.solve(basis, mix.astype(float))
        ratio = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, ratio.argmin()] = mix
    used = np.floor(np.maximum(np.linalg.solve(basis, wanted), 0) + 1e-9).astype(np.int64)
    mixes = np.rint(basis).astype(np.int64)
    left = wanted.astype(np.int64) - mixes @ used
    for i in np.flatnonzero(left < 0):  # rounding noise only: give back whole patterns
        while left[i] < 0:
            j = int(np.flatnonzero((mixes[i] > 0) & (used > 0))[0])
            used[j] -= 1
            left += mixes[:, j]
    out = [({int(s): int(a) for s, a in zip(sizes, mixes[:, j], strict=True) if a}, int(used[j]))
           for j in range(len(sizes)) if used[j]]
    open_bins: list[tuple[int, dict[int, int]]] = []
    for i in range(len(sizes))[::-1]:
        size = int(sizes[i])
        for _ in range(int(left[i])):
            at = next((k for k, (free, _) in enumerate(open_bins) if free >= size), None)
            if at is None:
                open_bins.append((room, {}))
                at = len(open_bins) - 1
            free, mix = open_bins[at]
            mix[size] = mix.get(size, 0) + 1
            open_bins[at] = (free - size, mix)
    return out + [(mix, 1) for _, mix in open_bins]


def _ranked(docs: DataFrame) -> DataFrame:
    """Number the documents of each class from 0, in parts so that no task sees a whole class."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.withColumn("part", F.pmod(F.xxhash64("row_id"), F.lit(parts)))
    earlier = Window.partitionBy("size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = docs.groupBy("size", "part").count().select(
        "size", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("size", "part").orderBy("row_id")) - 1
    return docs.withColumn("inside", inside).join(offsets, ["size", "part"]).withColumn(
        "rank", F.col("before") + F.col("inside")).drop("part", "inside", "before")


def _cells(df: DataFrame, start: str, length: str) -> DataFrame:
    """Repeat each interval for every cell of positions that it touches."""
    return df.withColumn("cell", F.explode(F.sequence(
        F.floor(F.col(start) / CELL), F.floor((F.col(start) + F.col(length) - 1) / CELL))))


def pack(docs: DataFrame, key: str = "doc_id", ids: str = "ids", length: int = LENGTH,
         step: int = STEP) -> DataFrame:
    """Place all ids of all documents into sequences of ``length`` ids.

    ``ids`` is binary, four bytes an id, at least one id a row. Returns a row per piece: the
    key, ``start`` (ids of the document before the piece), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` within the sequence. Documents of up to
    ``length`` ids stay whole. Rows with equal or null keys are packed as documents of their
    own. Without documents there are no pieces.
    """
    spark = docs.sparkSession
    n = (F.octet_length(ids) / 4).cast("long")
    docs = materialize(docs.select(
        F.monotonically_increasing_id().alias("row_id"), F.col(key).alias("key"), n.alias("n"),
        F.crc32(ids).alias("crc"), F.when(n > length, F.col(ids)).alias("long_ids")), "packing", TEXTS_AT_ONCE)
    short = docs.filter(F.col("n") <= length).select(
        "row_id", "key", "n", "crc", F.ceil(F.col("n") / step).cast("int").alias("size"))
    # At most length / step rows.
    demand = {r["size"]: r["count"] for r in short.groupBy("size").count().collect()}
    slots, sequences = [], 0
    taken = dict.fromkeys(demand, 0)
    for mix, times in patterns(demand, length // step):
        for size, each in mix.items():
            slots.append((size, taken[size], taken[size] + each * times, each, sequences))
            taken[size] += each * times
        sequences += times
    slots = spark.createDataFrame(slots, "size int, first long, past long, each long, sequence long")
    placed = _ranked(short).join(F.broadcast(slots), "size").filter(
        (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("past"))).withColumn(
        "sequence_id", (F.col("sequence") + F.floor((F.col("rank") - F.col("first")) / F.col("each"))).cast("long"))
    before = Window.partitionBy("sequence_id").orderBy("size", "rank").rowsBetween(Window.unboundedPreceding, -1)
    whole = materialize(placed.select(
        "key", "n", "crc", "sequence_id",
        F.coalesce(F.sum("n").over(before), F.lit(0)).cast("long").alias("offset")), "whole-documents")

    long = docs.filter(F.col("n") > length)
    cut_tokens = long.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    used = whole.groupBy("sequence_id").agg(F.sum("n").alias("used"))
    free = sequences * length - (whole.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0])
    fresh = max(0, -(-(cut_tokens - free) // length))
    rooms = used.unionByName(spark.range(sequences, sequences + fresh).select(
        F.col("id").alias("sequence_id"), F.lit(0).cast("long").alias("used")))
    rooms = running_total(rooms.withColumn("room", length - F.col("used")), "sequence_id", "room", "at")
    lines = running_total(long.select("row_id", "n"), "row_id", "n", "from")
    lo = F.greatest("at", "from")
    pieces = (_cells(rooms.filter(F.col("room") > 0), "at", "room").join(_cells(lines, "from", "n"), "cell")
              .withColumn("lo", lo)
              .withColumn("length", F.least(F.col("at") + F.col("room"), F.col("from") + F.col("n")) - lo)
              .filter((F.col("length") > 0) & (F.floor(F.col("lo") / CELL) == F.col("cell"))))
    pieces = pieces.groupBy("row_id").agg(F.collect_list(F.struct(
        (F.col("lo") - F.col("from")).alias("start"), "length", "sequence_id",
        (F.col("used") + F.col("lo") - F.col("at")).alias("offset"))).alias("pieces"))
    cut = long.join(pieces, "row_id").select("key", "n", F.inline(F.transform("pieces", lambda p: F.struct(
        p.start.alias("start"), p.length.alias("length"),
        F.crc32(F.substring("long_ids", (4 * p.start + 1).cast("int"), (4 * p.length).cast("int"))).alias("crc"),
        p.sequence_id.alias("sequence_id"), p.offset.alias("offset")))))
    columns = [F.col("key").alias(key), "start", "length", F.col("crc").alias("ids_crc32"),
               F.col("n").alias("doc_tokens"), "sequence_id", "offset"]
    return whole.withColumns({"start": F.lit(0).cast("long"), "length": F.col("n")}).select(*columns).unionByName(
        cut.select(*columns))
