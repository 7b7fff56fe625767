import itertools
import random

import pytest

from sievework.llm import jaccard_join


def brute_force(rows, size, percent):
    """Smallest id of each component, from all pairs."""
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} or ({tuple(words)} if words else set())
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            old, new = max(label[a], label[b]), min(label[a], label[b])
            label = {i: new if x == old else x for i, x in label.items()}
    return label


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_groups_match_brute_force(spark, size, percent):
    rng = random.Random(size)
    words = [f"w{k}" for k in range(300)]
    base = [rng.choice(words) for _ in range(120)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "One"), (4, " "), (5, "a b c d e f"), (6, "a b c d e f g")]
    for k in range(60):  # many copies of one text with some words changed, so that its shingles are frequent
        copy = list(base)
        for _ in range(k % 5):
            copy[rng.randrange(120)] = rng.choice(words)
        rows.append((100 + k, " ".join(copy)))
    for k in range(60):  # texts that share a passage and little else
        rows.append((200 + k, " ".join(base[:40] + [rng.choice(words) for _ in range(k)])))
    got = jaccard_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"), size=size, percent=percent)
    assert {r.doc_id: r.component_id for r in got.collect()} == brute_force(rows, size, percent)


def test_empty_table(spark):
    assert jaccard_join.similar_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
