"""The prefix tree of conversations: which openings they share, and what sharing would save.

Every distinct sequence of first turns is a node. Conversations are cut into shards of
consecutive ids. A shard indexes (position, turn) to a bitset of the conversations with that turn
there; walking down from the root, a node's bitset intersected with the postings of its
conversations' next turns gives its children, their sizes and who ends there. A node reached in
several shards has the same key in all of them, so sums over that key complete it. Counts over
subtrees are summed inside each shard first, each node counting only where its first conversation is,
so they add up as well.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.session import materialize

#: A shard holds about this many turns at most, unless one conversation has more.
SHARD_TURNS = 50_000

_NODES = ("shard string, key binary, parent binary, depth long, first_id long, members long, size long, "
          "n_inner long, ends string")


def conversations(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order, each as a 128-bit ``key`` of role and text and its ``size``.

    Turns are ordered by ``turn``, null first, then by role, the text's first 32 characters and the
    key. Null roles and texts are empty; repeated rows are repeated turns. Rows without a
    ``conv_id`` belong to no conversation. ``size`` is the number of code points.
    Texts are hashed where they are read, so a turn moves as some 100 bytes.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.concat(F.hex(F.xxhash64(role, text)), F.lit("-"), F.hex(F.xxhash64(F.lit(1), text, role)))
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(32)).alias("begin"), key.alias("key"),
                    F.length(text).cast("long").alias("size"))
    rows = turns.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("t"))
    return rows.select("conv_id", F.transform("t", lambda t: F.struct(t["key"], t["size"])).alias("turns"))


def shard_nodes(ids: list[int], turns: list[list]) -> Iterator[tuple]:
    """The nodes of one shard, parents first: ``_NODES`` without the shard's name.

    ``ids`` ascend; ``turns`` holds each conversation's (key, size) pairs.
    """
    postings: dict[tuple, int] = {}
    ending: dict[int, int] = {}
    for i, sequence in enumerate(turns):
        for at, (key, _) in enumerate(sequence):
            postings[at, key] = postings.get((at, key), 0) | 1 << i
        ending[len(sequence)] = ending.get(len(sequence), 0) | 1 << i
    open_nodes = [(b"", None, 0, (1 << len(ids)) - 1, 0)]
    while open_nodes:
        node, parent, depth, members, size = open_nodes.pop()
        ends = members & ending.get(depth, 0)
        inner = members ^ ends
        yield (node, parent, depth, ids[_lowest(members)], members.bit_count(), size, inner.bit_count(),
               ",".join(str(ids[i]) for i in _bits(ends)) if ends else None)
        while inner:
            key, length = turns[_lowest(inner)][depth]
            child = inner & postings[depth, key]
            inner ^= child
            open_nodes.append((hashlib.blake2b(node + key.encode(), digest_size=16).digest(), node, depth + 1,
                               child, length))


def _lowest(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


def _bits(bits: int) -> Iterator[int]:
    while bits:
        yield _lowest(bits)
        bits &= bits - 1


def _in_shards(batches: Iterator[pd.DataFrame], most: int) -> Iterator[pd.DataFrame]:
    """The nodes of every ``most`` consecutive conversations, or fewer if they are long."""
    columns = [f.split()[0] for f in _NODES.split(", ")]

    def closed(ids, turns):
        rows = [(f"{ids[0]}-{ids[-1]}", *node) for node in shard_nodes(ids, turns)]
        return pd.DataFrame(rows, columns=columns)

    ids, turns, n_turns = [], [], 0
    for batch in batches:
        for conv_id, sequence in zip(batch["conv_id"].tolist(), batch["turns"]):
            if ids and (len(ids) == most or n_turns + len(sequence) > SHARD_TURNS):
                yield closed(ids, turns)
                ids, turns, n_turns = [], [], 0
            ids.append(conv_id)
            turns.append([(t["key"], t["size"]) for t in sequence])
            n_turns += len(sequence)
    if ids:
        yield closed(ids, turns)


_SUMS = ("key binary, first_id long, depth long, parent_id long, n_convs long, n_children long, n_leaves long, "
         "saved_size long")


def _subtree_sums(nodes: pd.DataFrame) -> pd.DataFrame:
    """This shard's share of every node's counts, from nodes that know their members in all shards."""
    nodes = nodes.sort_values("depth", ascending=False)
    owner = dict(zip(nodes["key"], nodes["owner"]))
    totals = {key: [0, 0, 0] for key in owner}  # children, leaves, saved
    rows = []
    for n in nodes.itertuples(index=False):
        mine = n.first_id == n.owner
        children, leaves, saved = totals.pop(n.key)
        leaves += mine and n.all_inner == 0
        saved += (n.members - mine) * n.size
        parent = None if n.depth == 0 else n.parent
        rows.append((n.key, n.owner, n.depth, owner.get(parent), n.members, children, leaves, saved))
        if parent is not None:
            above = totals[parent]
            above[0] += mine
            above[1] += leaves
            above[2] += saved
    frame = pd.DataFrame(rows, columns=[f.split()[0] for f in _SUMS.split(", ")])
    return frame.astype({"parent_id": "Int64"})


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each key's lists joined by commas, from rows sorted by key, without holding a list whole."""
    key, digest = None, None
    for batch in batches:
        done = []
        for k, ends in zip(batch["key"], batch["ends"]):
            if k != key:
                if digest is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = k, hashlib.sha256(ends.encode())
            else:
                digest.update(b"," + ends.encode())
        yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if digest is not None:
        yield pd.DataFrame([(key, digest.hexdigest())], columns=["key", "ends_sha256"])


def prefix_trie(convs: DataFrame, shard_conversations: int = 4096) -> DataFrame:
    """One row per node of the prefix tree of ``convs``, as returned by ``conversations``.

    ``conv_id`` is the node's smallest conversation and ``depth`` its number of turns; together they
    identify it. ``parent_conv_id`` is the parent's (null for the root). ``n_convs`` counts the
    conversations that begin with it, ``n_children`` its children, ``n_leaves`` the childless nodes of
    its subtree. ``saved_size`` sums, over the subtree, the code points that storing each shared
    turn once would save. ``ends_sha256`` digests the ids that end at the node, ascending, joined by
    commas. Conversations without turns end at the root; no conversations give no rows. Ids are unique.

    One conversation is handled by one task. The list behind one digest is read in order, in
    pieces of one shard each, by one task that holds a piece at a time.
    """
    convs = materialize(convs.select("conv_id", "turns"), "conversations")
    nodes = materialize(convs.repartitionByRange("conv_id").sortWithinPartitions("conv_id")
                        .mapInPandas(lambda batches: _in_shards(batches, shard_conversations), _NODES), "trie-nodes")
    same = Window.partitionBy("key")
    known = nodes.drop("ends").select("*", F.min("first_id").over(same).alias("owner"),
                                      F.sum("n_inner").over(same).alias("all_inner"))
    sums = known.groupBy("shard").applyInPandas(_subtree_sums, _SUMS).groupBy("key").agg(
        F.first("first_id").alias("conv_id"), F.first("depth").alias("depth"), F.max("parent_id").alias("parent_conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_size")])
    ends = (nodes.filter("ends is not null").select("key", "first_id", "ends").repartition("key")
            .sortWithinPartitions("key", "first_id").mapInPandas(_digests, "key binary, ends_sha256 string"))
    return sums.join(ends, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_size",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
