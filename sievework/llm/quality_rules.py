"""Quality rules as a cascade that stops at a document's first failure.

The rules differ in cost and in how much they reject. Both are measured on a
small sample, and the rules then run in the order of rejections per second:
cheap rules that reject much come first, and an expensive one only sees what
is left. The order changes the time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sievework.llm.words import SPACE, Texts, chunks, hash_spans, mix

SAMPLE_ROWS = 400
SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
DIGITS = np.isin(np.arange(256), [ord(c) for c in "0123456789"])
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


class Rule(NamedTuple):
    """``rejects`` takes texts and returns a boolean for each of them."""

    name: str
    rejects: Callable[[Texts], np.ndarray]


def word_chars(texts: Texts) -> np.ndarray:
    """Code points inside words."""
    return texts.per_text(texts.inside & ((texts.data & 0xC0) != 0x80))


def lines_with_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each line with a word, its text's index and its hash."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.union1d(texts.offsets[:-1], breaks + 1)
    ends = np.concatenate([starts[1:], [len(texts.data)]]) if len(starts) else starts
    ends = np.where(np.isin(ends - 1, breaks), ends - 1, ends)
    text = np.searchsorted(texts.offsets, starts, "right") - 1
    words = np.concatenate([[0], np.cumsum(texts.inside)])
    use = (text < len(texts)) & (words[np.maximum(ends, starts)] > words[np.minimum(starts, len(texts.data))])
    return text[use], hash_spans(texts.data, starts[use], ends[use])


def _seen_twice(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item whether its text has it more than once, and whether it is a repeat of an earlier one."""
    keys = mix(hashes + mix(text.astype(np.uint64) + np.uint64(1)))
    _, first, group, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
    later = np.ones(len(keys), bool)
    later[first] = False
    return count[group] > 1, later


def duplicate_lines(texts: Texts) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    text, hashes = lines_with_words(texts)
    return np.bincount(text[_seen_twice(text, hashes)[1]], minlength=len(texts))


def repeated_words(texts: Texts) -> np.ndarray:
    """Words in windows of three words that their text has more than once, the first time included."""
    hashes, at = texts.windows(3)
    owner = np.repeat(np.arange(len(texts)), np.diff(texts.first))
    covered = np.zeros(len(owner), bool)
    if len(at):
        twice = at[_seen_twice(owner[at], hashes)[0]]
        for k in range(3):
            covered[twice + k] = True
    return np.bincount(owner[covered], minlength=len(texts))


def _words(texts: Texts) -> np.ndarray:
    return np.maximum(1, np.diff(texts.first))


def _long_words(texts: Texts) -> np.ndarray:
    mean = word_chars(texts) / _words(texts)
    return (mean > 14) | (mean < 2)


#: A text fails with fewer than 50 words or when more than half of its words lie in repeated windows.
BASE_RULES = (
    Rule("few_words", lambda t: np.diff(t.first) < 50),
    Rule("repeated_words", lambda t: 100 * repeated_words(t) > 50 * np.diff(t.first)),
)
#: What the cascade rejects beyond the basic measures: a symbol for every four words, digits outweigh letters,
#: most lines repeat, or words have an impossible mean length.
RULES = (
    Rule("symbols", lambda t: t.per_text(SYMBOLS[t.data]) > 0.25 * _words(t)),
    Rule("digits", lambda t: t.per_text(DIGITS[t.data]) > 0.4 * np.maximum(1, t.per_text(~SPACE[t.data]))),
    Rule("repeated_lines", lambda t: duplicate_lines(t) > 0.5 * np.maximum(1, t.per_text(t.data == 10) + 1)),
    Rule("word_length", _long_words),
)


def measure_rules(docs: DataFrame, text_col: str, rules: tuple[Rule, ...] = RULES) -> dict[str, float]:
    """Rejections per second of each rule, measured in one task on at most SAMPLE_ROWS documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, hits = dict.fromkeys(range(len(rules)), 1e-9), dict.fromkeys(range(len(rules)), 0)
        for batch in batches:
            for _, part in chunks(batch.column(0)):
                for k, rule in enumerate(rules):
                    texts, start = Texts(part), time.perf_counter()
                    hits[k] += int(rule.rejects(texts).sum())
                    spent[k] += time.perf_counter() - start
        yield pa.RecordBatch.from_pydict({"rule": list(spent), "rate": [(hits[k] + 0.01) / spent[k] for k in spent]})

    sample = docs.select(text_col).limit(SAMPLE_ROWS).coalesce(1)
    rates: dict[str, float] = {}
    for row in sample.mapInArrow(run, "rule long, rate double").collect():
        rates[rules[row.rule].name] = max(row.rate, rates.get(rules[row.rule].name, 0.0))
    return rates


def ordered(rules: tuple[Rule, ...], rates: dict[str, float]) -> tuple[Rule, ...]:
    return tuple(sorted(rules, key=lambda r: -rates.get(r.name, 0.0)))


def cascade(column: pa.Array, alive: np.ndarray, rules: tuple[Rule, ...]) -> np.ndarray:
    """Index of the rule that rejects each text, or -1. Only texts that are ``alive`` are looked at."""
    verdict = np.full(len(column), -1)
    left = np.flatnonzero(alive)
    for k, rule in enumerate(rules):
        if not len(left):
            break
        bad = rule.rejects(Texts(column.take(pa.array(left))))
        verdict[left[bad]] = k
        left = left[~bad]
    return verdict


def judge_texts(column: pa.Array, rules: tuple[Rule, ...]) -> dict[str, np.ndarray]:
    """The basic measures of each text, whether they fail, and the name of the rule that rejects it."""
    parts: dict[str, list[np.ndarray]] = {k: [] for k in (*MEASURES, "base_failed", "rejected_by")}
    names = np.array([*(r.name for r in rules), None], object)
    for _, part in chunks(column):
        texts = Texts(part)
        words, repeats = np.diff(texts.first), repeated_words(texts)
        failed = (words < 50) | (100 * repeats > 50 * words)
        values = (words, word_chars(texts), texts.per_text(SYMBOLS[texts.data]), duplicate_lines(texts), repeats, failed)
        for name, value in zip(parts, (*values, names[cascade(part, ~failed, rules)]), strict=True):
            parts[name].append(value)
    return {k: np.concatenate(v) if v else np.zeros(0) for k, v in parts.items()}


def quality_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: the id, the measures, ``base_failed`` and ``kept``.

    A text fails at once with fewer than 50 words or when more than half of its words lie in repeated
    windows. A null text has no words, so it fails. Rows are judged one by one: repeated rows and ids
    get equal verdicts.
    """
    chosen = ordered(rules, measure_rules(docs, text_col, rules))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = judge_texts(batch.column(1), chosen)
            kept = ~found["base_failed"].astype(bool) & np.array([x is None for x in found["rejected_by"]], bool)
            columns = [batch.column(0), *(pa.array(found[m].astype(np.int64)) for m in MEASURES)]
            columns += [pa.array(found["base_failed"].astype(bool)), pa.array(kept), pa.array(list(found["rejected_by"]), pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["id", *MEASURES, "base_failed", "kept", "rejected_by"]
    kind = dict(docs.dtypes)[id_col]
    schema = f"id {kind}, {', '.join(f'{m} long' for m in MEASURES)}, base_failed boolean, kept boolean, rejected_by string"
    # Which rule came first depends on their measured times, so it isn't told.
    return docs.select(id_col, text_col).mapInArrow(run, schema).drop("rejected_by").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass, with all their columns.

    All rules, the basic ones too, form one cascade, so a text is measured only until its first failure.
    Null and empty texts fail. Rows are judged one by one: repeated rows stay or go together.
    """
    every = BASE_RULES + rules
    chosen, at = ordered(every, measure_rules(docs, text_col, every)), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [cascade(part, np.ones(len(part), bool), chosen) < 0 for _, part in chunks(batch.column(at))]
            yield batch.filter(pa.array(np.concatenate([np.zeros(0, bool), *good])))

    return docs.mapInArrow(run, docs.schema)
