"""The prefix tree of conversations against one built turn by turn."""

import hashlib
from collections import defaultdict

import pytest

from chartlake.llm import conversation_trie
from chartlake.llm.conversation_trie import conversations, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, size string, parent string"


def plain_trie(convs: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """What ``prefix_trie`` returns, from every prefix of every conversation."""
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(convs):
        for d in range(len(convs[c]) + 1):
            members[tuple(convs[c][:d])].append(c)
            if d:
                children[tuple(convs[c][:d - 1])].add(tuple(convs[c][:d]))
    rows = set()

    def walk(node):
        leaves, saved = 0 if children[node] else 1, (len(members[node]) - 1) * len(node[-1][1] if node else "")
        for child in children[node]:
            below = walk(child)
            leaves, saved = leaves + below[0], saved + below[1]
        ends = ",".join(str(c) for c in members[node] if len(convs[c]) == len(node))
        rows.add((members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]),
                  len(children[node]), leaves, saved, hashlib.sha256(ends.encode()).hexdigest()))
        return leaves, saved

    if convs:
        walk(())
    return rows


#: Made up for the test: copies, shared openings, one conversation inside another, repeated turns.
TALKS = {
    1: [("user", "hello"), ("assistant", "hi 😀"), ("user", "bye")],
    2: [("user", "hello"), ("assistant", "hi 😀"), ("user", "bye")],
    4: [("user", "hello"), ("assistant", "hi 😀")],
    5: [("user", "hello"), ("user", "hello"), ("user", "hello")],
    9: [("", "")],
    10: [("user", "")],
    11: [("assistant", "hello")],
    200: [("user", "hello"), ("assistant", "hi 😀"), ("user", "bye"), ("", "more")],
} | {i: [("system", "same start"), ("user", f"question {i % 7}"), ("assistant", "answer")] for i in range(20, 90)}


@pytest.mark.parametrize("shard", [1, 3, 4096])
def test_equals_a_tree_built_turn_by_turn(spark, shard):
    ids = sorted(TALKS)
    turns = [[(role + "|" + text, len(text)) for role, text in TALKS[i]] for i in ids]
    nodes = list(conversation_trie.shard_nodes(ids, turns))
    assert len(nodes) == len(plain_trie(TALKS))
    rows = [(c, i, role or None, text or None, "clash", "clash") for c, talk in TALKS.items()
            for i, (role, text) in enumerate(talk)]
    table = spark.createDataFrame([*rows, (None, 0, "user", "nobody's", None, None)], SCHEMA)
    got = [tuple(r) for r in prefix_trie(conversations(table), shard).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(TALKS)


def test_order_of_turns_and_conversations_without_any(spark):
    rows = [(1, 2, "user", "c"), (1, None, "user", "a"), (1, 1, "user", "b2"), (1, 1, "user", "b1"), (1, 2, "user", "c")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert [t.size for t in conversations(table).first().turns] == [1, 2, 2, 1, 1]
    alone = conversations(table).selectExpr("conv_id + 1 as conv_id", "slice(turns, 1, 0) as turns")
    both = {tuple(r)[:6] for r in prefix_trie(conversations(table).unionAll(alone)).collect()}
    assert (1, 0, None, 2, 1, 1) in both and len(both) == 6
    assert prefix_trie(conversations(table.limit(0))).count() == 0
