"""The prefix tree of conversations against one that is walked turn by turn.

All turns are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from larder.llm.conversation_tree import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, node string, depth string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)

    def totals(node):
        leaves, saved = (0 if below[node] else 1), 0
        if node:
            saved = (len(members[node]) - 1) * len(node[-1][1].encode())
        for child in below[node]:
            more = totals(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    out = set()
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        out.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(below[node]),
                 *totals(node), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def tree_of(spark, conversations, shuffle=False):
    rows = [(c, i, role or None, text or None, "x", None) for c, turns in conversations.items()
            for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in prefix_tree(spark.createDataFrame(rows, TURNS).repartition(5), ids).collect()]
    assert len(got) == len(set(got))
    return set(got)


def test_matches_a_walk_over_random_conversations(spark):
    draw = random.Random(5)
    conversations = {}
    for c in range(0, 160):
        turns = [("user" if i % 2 == 0 else "assistant", draw.choice(["a", "é", "long text", ""]))
                 for i in range(draw.choice([0, 1, 2, 3, 4, 5, 8, 9, 13]))]
        if c % 4 == 0 and c:  # a copy, cut or continued
            turns = conversations[draw.randrange(c)][:draw.choice([3, 4, 7, 20])] + draw.choice([[], [("user", "bye")]])
        conversations[c * 37 % 4099] = conversations[c] = turns
    assert tree_of(spark, conversations) == plain_tree(conversations)


def test_many_copies_and_one_long_conversation(spark):
    hello = [("user", "hello"), ("assistant", "hi")]
    conversations = {c: hello for c in range(9000)} | {9000 + c: hello + [("user", str(c))] for c in range(50)}
    conversations[20000] = [("user", str(i)) for i in range(300)]
    assert tree_of(spark, conversations) == plain_tree(conversations)


def test_null_turns_come_first_and_ties_follow_their_content(spark):
    rows = [(1, None, "user", "a"), (1, 0, "user", "b"), (1, 0, "user", "c"), (2, 5, "user", "a"),
            (2, 6, "user", "c"), (2, 6, "user", "b"), (None, 1, "user", "lost")]
    got = prefix_tree(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert [(r["depth"], r["n_convs"]) for r in sorted(got)] == [(0, 2), (1, 2), (2, 2), (3, 2)]


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], TURNS)).collect() == []
