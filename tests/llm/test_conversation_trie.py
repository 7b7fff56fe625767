import hashlib
import random
from collections import defaultdict

import pytest

from sievework.llm.conversation_trie import conversation_trie
from sievework.llm.tree_contraction import subtree_totals


def brute_force(rows):
    """The nodes of the prefix tree from whole sequences in plain Python."""
    turns = defaultdict(list)
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[conv]))
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
        ends[path].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path, convs in members.items():
        if path:
            children[path[:-1]] += 1
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += not children[path]
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1]) if path else 0
    hashed = lambda path: hashlib.sha256(",".join(map(str, ends[path])).encode()).hexdigest()
    return sorted(
        (convs[0], len(path), members[path[:-1]][0] if path else None, len(convs), children[path], leaves[path], saved[path], hashed(path)) for path, convs in members.items()
    )


def test_nodes_match_brute_force(spark):
    # The turns of these chats are made up for the test.
    rng = random.Random(3)
    rows = [(None, 0, "user", "lost"), (900, None, None, None), (901, None, None, ""), (902, 0, "user", "é" * 20000)]
    for conv in range(200):
        for turn in range(rng.randrange(1, 7)):
            rows.append((conv, turn, "user" if turn % 2 else "system", f"says {rng.randrange(1 + turn)}"))
    long = [(turn, "user", f"line {turn % 7}") for turn in range(60)]
    rows += [(conv, *turn) for conv in (300, 301, 302) for turn in long[: len(long) - 9 * (conv - 300)]]
    rows += [(303, 1, "user", "again"), (303, 1, "user", "again"), (-5, 1, "user", "again"), (-5, 2, "user", "again")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, id string, depth int")
    assert sorted(map(tuple, conversation_trie(frame).collect()), key=str) == sorted(brute_force(rows), key=str)
    assert conversation_trie(frame.limit(0)).count() == 0


def test_totals_of_odd_trees(spark):
    chain = [(k, k - 1 if k else None, k) for k in range(90)]
    star = [(1000 + k, 89 if k else None, None) for k in range(50)]
    frame = spark.createDataFrame([*chain, *star, (2000, 5000, 3)], "id long, parent long, n long")
    got = {r.id: r.n for r in subtree_totals(frame, ["n"]).collect()}
    assert len(got) == 141 and got[2000] == 3 and got[1000] == 0
    assert all(got[k] == sum(range(k, 90)) for k in range(90))
    assert subtree_totals(frame.limit(0), ["n"]).count() == 0
    with pytest.raises(ValueError, match="cycle"):
        subtree_totals(spark.createDataFrame([(1, 2, 1), (2, 1, 1)], "id long, parent long, n long"), ["n"])
