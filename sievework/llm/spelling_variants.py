"""Group spelling variants: words that differ from a far more common word by one letter.

A word's letters, the second ``e`` apart from the first, are a binary vector. One replaced letter changes two of
its bits, an inserted or deleted one changes one. The bits are dealt into more parts than an edit can touch, so
two near words agree in some choice of whole parts (the PartEnum scheme): each choice is a signature, and an equal
join on signatures loses no pair. An edit also leaves the first or the last half of a word as it was, and every
signature carries the half that it takes as untouched, which keeps anagrams apart. What meets is then verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievework.llm.storage import stored
from sievework.llm.words import mix

#: Distinct words that a task gathers before it passes their counts on.
GATHERED = 200_000
#: Parts of the letter vector: one more than the bits that a replaced, and an inserted or deleted, letter changes.
PARTS_REPLACED, PARTS_INSERTED = 3, 2
#: What each signature takes its word for: one of two equally long words, the shorter or the longer of two.
EQUAL, SHORTER, LONGER = 0, 1, 2
ROLES = np.repeat([EQUAL, SHORTER, LONGER], [2 * PARTS_REPLACED, 2 * PARTS_INSERTED, 2 * PARTS_INSERTED]).astype(np.int8)


def count_words(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``word, n``: the runs of Latin letters in ``text`` of at least ``shortest`` code points, A-Z lower-cased, with their number.

    Counts cover every whole text. A null text has no words. Other columns are ignored.
    """
    run = re.compile(f"[a-zÀ-ÿ]{{{shortest},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()

        def told() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({"word": list(found.keys()), "n": list(found.values())}, schema=pa.schema([("word", pa.string()), ("n", pa.int64())]))

        for batch in batches:
            for text in batch.column(0):
                if text.is_valid:
                    # Lower-casing bytes touches A-Z alone.
                    found.update(run.findall(text.as_buffer().to_pybytes().lower().decode()))
                    if len(found) > GATHERED:
                        yield told()
                        found.clear()
        yield told()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _signatures(letters: np.ndarray) -> np.ndarray:
    """A row of signatures for each word, in the order of ROLES; ``letters`` holds the code points of words of one length."""
    count, length = letters.shape
    place = np.arange(length, dtype=np.uint64)
    ordered = np.sort(letters, axis=1)
    fresh = np.ones(ordered.shape, bool)
    fresh[:, 1:] = ordered[:, 1:] != ordered[:, :-1]
    repeat = place - np.maximum.accumulate(np.where(fresh, place, np.uint64(0)), axis=1)
    bits = mix(ordered + (repeat << np.uint64(32)) + np.uint64(1))

    def parts(number: int) -> list[np.ndarray]:
        part = (bits >> np.uint64(40)) % np.uint64(number)
        return [np.where(part == k, bits, np.uint64(0)).sum(axis=1, dtype=np.uint64) for k in range(number)]

    placed = mix(letters + ((place + np.uint64(1)) << np.uint64(32)))
    from_end = mix(letters + ((np.uint64(length) - place) << np.uint64(32)) + np.uint64(7))

    def halves(shorter: int) -> list[np.ndarray]:
        first = shorter // 2
        return [placed[:, :first].sum(axis=1, dtype=np.uint64), from_end[:, length - shorter + first :].sum(axis=1, dtype=np.uint64)]

    found = []
    # Two words of different lengths meet where the longer one also signs as if a letter were gone.
    for shorter, kept in ((length, parts(PARTS_REPLACED)), (length, parts(PARTS_INSERTED)), (length - 1, parts(PARTS_INSERTED))):
        for h, half in enumerate(halves(shorter)):
            for p, part in enumerate(kept):
                found.append(mix(half + mix(part + np.uint64(shorter << 8 | len(kept) << 4 | h << 2 | p))))
    return np.stack(found, axis=1)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = np.array(batch.column(0).to_pylist(), object)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            letters = np.frombuffer("".join(words[at]).encode("utf-32-le"), "<u4").reshape(len(at), length).astype(np.uint64)
            signatures = _signatures(letters)
            rows = pa.array(np.repeat(at, signatures.shape[1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(signatures.reshape(-1).view(np.int64)), pa.array(np.tile(ROLES, len(at))), batch.column(0).take(rows), batch.column(1).take(rows)],
                ["signature", "role", "word", "n"],
            )


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, near, near_n``: each pair of words that one inserted, deleted or replaced code point makes equal, both ways round."""
    signed = words.select("word", "n").mapInArrow(_signed, "signature long, role byte, word string, n long")
    a, b = signed.alias("a"), signed.alias("b")
    fit = F.when(F.col("a.role") == EQUAL, F.col("a.word") < F.col("b.word")).otherwise((F.col("a.role") == SHORTER) & (F.col("b.role") == LONGER))
    # Spark can't see that signatures outnumber words, and would broadcast them.
    met = a.join(b.hint("merge"), (F.col("a.signature") == F.col("b.signature")) & fit & (F.levenshtein("a.word", "b.word", 1) == 1))
    pairs = met.select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("near"), F.col("b.n").alias("near_n")).distinct()
    return pairs.select(F.inline(F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))))


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word's chain of forms ends. Each round doubles the links that a word has followed."""
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(onward, "root", "left_semi").isEmpty():
            return links
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "spelling-roots")


def group_spellings(words: DataFrame, ratio: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every row of ``words`` (``word, n``, each word once).

    ``form`` is the most common near word (of equals the first by code point) if it occurs at least ``ratio``
    times as often, else null; ``form_n`` is its count and ``n_near`` the number of near words. ``root`` is where
    following forms ends, the word itself if it has none. Rows with a null or empty word, or a null count, are
    left out; an empty table gives an empty result.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more")
    words = stored(words.filter("word != '' and n is not null").select("word", "n"), "spelling-words")
    best = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    is_form = -F.col("best.less") >= F.lit(ratio) * F.col("n")
    judged = stored(
        words.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = _roots(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(docs: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """The spelling groups of all words in ``text`` that have ``shortest`` letters and occur ``least`` times or more."""
    return group_spellings(count_words(docs, shortest).filter(F.col("n") >= least), ratio)
