"""The prefix trie against a plain walk over all beginnings."""

import hashlib
import random
from collections import defaultdict

import pytest

from strata.llm.prefix_trie import conversation_turns, prefix_trie

# The conversations below are made up for these tests.
TURNS = "conv_id long, turn long, role string, text string, extra int"


def plain_nodes(rows):
    """Every distinct beginning with its members, in the order of the operator's columns."""
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((role, text) for _, _, role, text in sorted(t)) for c, t in turns.items()}
    members = defaultdict(list)
    for c, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(c)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    found = {}
    for path in sorted(members, key=len, reverse=True):
        ids, below = members[path], [found[child] for child in children[path]]
        ends = ",".join(str(c) for c in sorted(ids) if len(paths[c]) == len(path))
        saved = (len(ids) - 1) * len(path[-1][1].encode()) if path else 0
        found[path] = (
            min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(below),
            sum(b[5] for b in below) or 1, saved + sum(b[6] for b in below), hashlib.sha256(ends.encode()).hexdigest(),
        )
    return sorted(map(repr, found.values()))


def nodes(df, container):
    names = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    return sorted(repr(tuple(r)) for r in prefix_trie(conversation_turns(df), container).select(names).collect())


def made_up(seed):
    dice, rows = random.Random(seed), []
    for c in range(120):
        start = [("system", "Be brief.")] * (c % 3 > 0) + [("user", "hé")] * (c % 4 > 0) * 3
        own = [(dice.choice(["user", "assistant", None]), dice.choice(["a", "b", "", None, "ö" * 3])) for _ in range(dice.randint(0, 4))]
        rows += [(c, k, *turn, None) for k, turn in enumerate(start + own)]
    rows += [(c, k, "user", "same", 1) for c in range(500, 560) for k in range(12)]  # copies
    rows += [(900, k, "user", f"turn {k}", 1) for k in range(700)]  # one very long conversation
    rows += [(901, None, "user", "no turn", 1), (901, 0, "user", "first", 1), (901, 0, "user", "first", 1), (902, 0, "use", "rx", 1), (903, 0, "user", "x", 1)]
    return rows


@pytest.mark.parametrize("container", [3, 25, 1 << 15])
def test_nodes_match_a_plain_walk(spark, container):
    rows = made_up(container)
    assert nodes(spark.createDataFrame(rows, TURNS).repartition(5), container) == plain_nodes(rows)


def test_conversations_without_turns_end_at_the_root(spark):
    assert nodes(spark.createDataFrame([(None, 1, "user", "x", 1)], TURNS), 4) == []
    turns = spark.createDataFrame([(5, None), (3, [])], "conv_id long, turns array<struct<id: string, bytes: bigint>>")
    (root,) = prefix_trie(turns).collect()
    assert (root.conv_id, root.depth, root.parent_conv_id, root.n_convs, root.n_children, root.n_leaves) == (3, 0, None, 2, 0, 1)
    assert root.ends_sha256 == hashlib.sha256(b"3,5").hexdigest()
