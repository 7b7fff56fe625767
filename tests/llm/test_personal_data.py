"""All personal data here is made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest

from sievework.llm import personal_data
from sievework.llm.char_tagger import CLASSES, Tagger

WORDS = "the river was cold and nobody had seen ihr Haus über dem Tal seit gestern".split()


def small(labels, seed=0):
    tagger = Tagger.fresh(labels, 3, seed)
    tagger.moves[:] = np.random.default_rng(seed).normal(size=(labels, labels))
    return tagger


def test_gradients_match_differences():
    tagger, rng = small(3), np.random.default_rng(1)
    windows, labels = rng.integers(0, CLASSES, (6, 4)), rng.integers(0, 3, (6, 4))
    loss = lambda: tagger._loss(tagger.run(windows)[0].astype(float), labels)
    scores, traces = tagger.run(windows, keep=True)
    _, slope, moves = tagger._loss(scores.astype(float), labels)
    for weights, gradient in zip(tagger.weights(), [*tagger._back(windows, traces, slope), moves], strict=True):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept = weights[at]
        weights[at] = kept + 0.01
        above = loss()[0]
        weights[at] = kept - 0.01
        below = loss()[0]
        weights[at] = kept
        assert (above - below) / 0.02 == pytest.approx(gradient[at], rel=0.02)


def test_decoding_finds_the_best_of_all_paths():
    rng = np.random.default_rng(2)
    for seed in range(20):
        tagger = small(3, seed)
        tagger.bias[0] += seed / 4
        windows = rng.integers(0, CLASSES, (5, 3))
        scores, got = tagger.run(windows)[0], tagger.decode(windows)
        value = lambda path, k: sum(scores[t, y, k] for t, y in enumerate(path)) + sum(tagger.moves[a, b] for a, b in itertools.pairwise(path))
        for k in range(3):
            assert value(got[:, k], k) == pytest.approx(max(value(path, k) for path in itertools.product(range(3), repeat=5)), abs=1e-4)


def plain_spans(text):
    """The patterns as single expressions."""
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        yield "email", *m.span()
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m.group().split(".")):
            yield "ip", *m.span()
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        if 16 <= len(digits(m)) <= 19 and personal_data.passes_luhn(digits(m)):
            yield "card", *m.span()
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 8 <= len(digits(m)) <= 15:
            yield "phone", *m.span()


def test_patterns_match_plain_expressions():
    rng = random.Random(4)
    for _ in range(4000):
        text = "".join(rng.choice(["1", "25", "0", ".", ".", "@", "a", "-", " ", "+", "é", "4111 1111 1111 1111", "b.c"]) for _ in range(rng.randrange(30)))
        assert personal_data.pattern_spans(text) == list(plain_spans(text)), text
    assert personal_data.passes_luhn("4111111111111111") and not personal_data.passes_luhn("4111111111111112")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(6)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    rows = [(k, f"{prose(40)} {rng.randrange(1900, 2030)} {prose(20)}", "x") for k in range(300)]
    hidden = "4111111111111112"  # its checksum is wrong
    rows += [(1000, None, "x"), (1001, "", "x"), (None, "mail a.b@c.org", "x"), (1002, f"{prose(9000)} {hidden} {prose(9000)}", "x"), (1003, "9" * 200_000, "x"), (1003, "é 10.0.0.7", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string")


def test_tagger_on_held_out_text(docs):
    tagger = personal_data.train_tagger(docs, sample_docs=300, windows=3000, epochs=8)
    windows, labels = personal_data.lessons([" ".join(WORDS[k:] + WORDS[:k]) for k in range(9)], 1000, seed=77)
    got = tagger.decode(windows)
    assert (got == labels)[labels > 0].mean() > 0.9 and (got == labels)[got > 0].mean() > 0.9
    found = {(r.doc_id, len(r.spans)): r.spans for r in personal_data.find_personal_data(docs, tagger).collect()}
    (hidden,) = found[1002, 1]
    text = docs.filter("doc_id = 1002").first().text
    assert text[hidden.start : hidden.end] == "4111111111111112" and not hidden.by_pattern
    assert (1000, 0) in found and (1001, 0) in found and found[None, 1][0].kind == "email" and found[1003, 1][0].start == 2


def test_report(docs):
    rows = personal_data.personal_data_report(docs).collect()
    assert len(rows) == 306
    (mail,) = [r for r in rows if r.doc_id is None]
    assert (mail.n_email, mail.n_ip, mail.n_card, mail.n_phone) == (1, 0, 0, 0) and mail.base_sha256 == hashlib.sha256(b"email:5:14").hexdigest()
    assert personal_data.personal_data_report(docs.limit(0)).count() == 0
