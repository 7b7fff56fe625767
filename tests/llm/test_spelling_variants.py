import random
import re
from collections import Counter

from sievework.llm.spelling_variants import count_words, group_spellings, spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def brute_force(counts, ratio):
    """Forms from all pairs of words."""
    forms, found = {}, {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= ratio * n else None
        found[word] = len(near)
    root = lambda w: w if forms[w] is None else root(forms[w])
    return {w: (forms[w], root(w), n, found[w], counts.get(forms[w])) for w, n in counts.items()}


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    counts = {}
    for base in ("letter", "lettre", "straße", "aaaaaaa", "abcabcabc", "éèêëéèê", "x"):
        for size in (1, 12, 150):
            word = list(base)
            for _ in range(40):
                at = rng.randrange(len(word))
                word[at : at + rng.randrange(2)] = rng.choice(["", "a", "é", "t", "st"])
                if word:
                    counts["".join(word)] = rng.choice([1, 2, 2, size, 10 * size])
                word = word or ["b"]
    counts["z" * 30000] = 3
    counts["z" * 30001] = 30
    frame = spark.createDataFrame([(w, n, "x") for w, n in counts.items()] + [(None, 5, ""), ("", 5, ""), ("null", None, "")], "word string, n long, near string")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in group_spellings(frame).collect()}
    assert got == brute_force(counts, 10)
    assert group_spellings(frame.limit(0)).count() == 0


def test_words_of_texts(spark):
    texts = [None, "", "Weather WEATHER weathEr, wether", "Éclairage éclairage x1weather_2", "weather " * 9000]
    docs = spark.createDataFrame([(t, "n") for t in texts], "text string, word string")
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    expected = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "") for w in [w.translate(lower)] if len(w) > 6)
    assert {r.word: r.n for r in count_words(docs).collect()} == expected
    assert [r.word for r in spelling_variants(docs).collect()] == ["weather"]
