"""Score texts by a unigram subword model over all their segmentations.

The pieces are those of an existing tokenizer vocabulary; their probabilities
are estimated here by expectation maximisation. A word's probability is the
sum over every way to cut it into pieces, found by a forward recursion in log
space, and the first piece of a word is of a kind of its own, so that pieces
also say where words end. Single bytes are pieces, so no text is impossible.

Word counts also give a plain word model to compare with. They have no bound, so
they are never gathered: chunks of documents are stored with their distinct words,
Spark sums the words' counts, each distinct word is scored once, and a join brings
counts and scores back to the chunks. No task needs more than one chunk at a time.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievework.llm.storage import stored
from sievework.llm.words import _BASE, _BYTE_CODE, Texts, chunks, mix

ROUNDS = 3
#: The most common words, whose counts and scores every task is sent (6 MB).
FREQUENT = 1 << 18
#: Bytes of words whose lattices are worked on at once; a longer word is taken alone.
BATCH_BYTES = 1 << 17


def read_pieces(path: str) -> list[tuple[bool, bytes]]:
    """The pieces of a byte-level vocabulary by rank, A-Z lower-cased: whether one begins a word, and its bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    found = dict.fromkeys((first, bytes([b])) for b in range(256) for first in (True, False))
    for piece in sorted(vocabulary, key=vocabulary.get):
        raw = bytes(byte_of[c] for c in piece if c in byte_of).lower()
        first, raw = raw[:1] == b" ", raw.lstrip(b" ")
        if raw and not raw.isspace():
            found[(first, raw)] = None
    return list(found)


class Lattice:
    """Pieces with log probabilities. The last entry of ``log_p`` is the end of a text, the one before it no piece at all."""

    def __init__(self, pieces: list[tuple[bool, bytes]]):
        keys = np.array([self._key(first, raw) for first, raw in pieces], np.uint64)
        self.order = np.argsort(keys)
        self.keys, self.none, self.end = keys[self.order], len(pieces), len(pieces) + 1
        self.sizes = np.unique([len(raw) for _, raw in pieces])
        self.maybe = np.zeros(1 << 20, bool)  # by the first bits of a key: most strings that are no piece end here
        self.maybe[keys >> np.uint64(44)] = True
        self.log_p = np.full(len(pieces) + 2, -np.inf)
        weights = 1 / (np.arange(len(pieces) + 1) + 50.0)
        self.log_p[[*range(len(pieces)), self.end]] = np.log(weights / weights.sum())

    @staticmethod
    def _key(first: bool, raw: bytes) -> int:
        h = np.zeros(1, np.uint64)
        for b in reversed(raw):
            h = h * _BASE + _BYTE_CODE[b]
        return int(mix(h + np.uint64(first))[0])

    def _pieces(self, codes: np.ndarray, within: np.ndarray, left: np.ndarray) -> np.ndarray:
        """For each byte of some words the pieces that begin there, by size; ``left`` bytes of the word remain."""
        sizes = self.sizes[self.sizes <= left.max()]
        out = np.full((len(codes), len(sizes)), self.none, np.int32)
        steps = np.full(len(codes), _BASE)
        steps[0] = 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * np.cumprod(steps))])
        steps[1:] = pow(int(_BASE), -1, 1 << 64)
        back, first = np.cumprod(steps), (within == 0).astype(np.uint64)
        at = np.arange(len(codes))
        for k, size in enumerate(sizes):
            at = at[left[at] >= size]
            key = mix((sums[at + size] - sums[at]) * back[at] + first[at])
            likely = np.flatnonzero(self.maybe[key >> np.uint64(44)])
            key = key[likely]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = self.keys[place] == key
            out[at[likely[found]], k] = self.order[place[found]]
        return out

    def words(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Log probabilities of words, and the expected uses of each piece if the words have ``weights``."""
        out, uses = np.zeros(len(starts)), np.zeros(len(self.log_p))
        order = np.argsort(-lengths, kind="stable")
        part = np.cumsum(lengths[order]) // BATCH_BYTES
        for rows in np.split(order, np.flatnonzero(np.diff(part)) + 1) if len(order) else []:
            n = lengths[rows]
            begin = np.cumsum(n) - n
            word = np.repeat(np.arange(len(rows)), n)
            within = np.arange(n.sum()) - begin[word]
            piece = self._pieces(_BYTE_CODE[data[within + starts[rows][word]]], within, n[word] - within)
            log_p, sizes = self.log_p[piece], self.sizes[: piece.shape[1]]
            # A word of n bytes has n + 1 places between them, and all words' places lie behind each other.
            place = begin + np.arange(len(rows))
            forward = np.full(len(word) + len(rows), -np.inf)
            forward[place] = 0
            live = np.searchsorted(-n, -np.arange(n[0] + 1), "right")
            fitting = np.searchsorted(sizes, np.arange(n[0] + 1), "right")
            for end in range(1, n[0] + 1):
                back, k = end - sizes[: fitting[end]], live[end]
                forward[place[:k] + end] = _log_sum(forward[place[:k, None] + back] + log_p[begin[:k, None] + back, np.arange(len(back))])
            total = out[rows] = forward[place + n]
            if weights is None:
                continue
            backward = np.full(len(forward) + int(sizes[-1]), -np.inf)
            backward[place + n] = 0
            for start in range(n[0] - 1, -1, -1):
                k = live[start + 1]
                backward[place[:k] + start] = _log_sum(backward[place[:k, None] + start + sizes] + log_p[begin[:k] + start])
            byte, size = np.nonzero(piece != self.none)
            used, own = piece[byte, size], word[byte]
            share = np.exp(forward[byte + own] + self.log_p[used] + backward[byte + own + sizes[size]] - total[own])
            uses += np.bincount(used, weights[rows][own] * share, len(uses))
        return out, uses


def _log_sum(logs: np.ndarray) -> np.ndarray:
    """Logarithms of the sums of the rows' exponentials."""
    most = np.maximum(logs.max(axis=1), -1e300)
    with np.errstate(divide="ignore"):
        return most + np.log(np.exp(logs - most[:, None]).sum(axis=1))


def is_held_out(doc_id: object) -> bool:
    """Whether a document is kept out of training: one in ten, by its id."""
    return zlib.crc32(str(doc_id).encode()) % 10 == 0


def _split(docs: DataFrame) -> DataFrame:
    """One row per chunk of documents: what is known of them, their distinct words with training counts, and the texts as numbers of these words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at, part in chunks(batch.column(1)):
                chunk += 1
                ids, texts = batch.column(0).slice(at, len(part)), Texts(part, lower=True)
                held, n_words = np.array([is_held_out(i) for i in ids.to_pylist()], bool), np.diff(texts.first)
                keys, first, numbers = np.unique(texts.hashes, return_index=True, return_inverse=True)
                counts = np.bincount(numbers[np.repeat(~held, n_words)], minlength=len(keys))
                starts, ends = (x[first] for x in texts.spans)
                lengths = ends - starts
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                data = texts.data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
                words = pa.LargeStringArray.from_buffers(len(keys), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())
                row = [[chunk], [ids.to_pylist()], [held], [n_words], [pa.compress(numbers.astype("<i4").tobytes(), "zstd", asbytes=True)]]
                lists = [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), x) for x in (words, pa.array(counts, pa.int64()))]
                yield pa.RecordBatch.from_arrays([*(pa.array(v, t) for v, t in zip(row, types, strict=True)), *lists], names=names)

    id_type = docs.select("id").limit(0).toArrow().schema.field(0).type
    types = [pa.int64(), pa.list_(id_type), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary()]
    names = ["chunk", "ids", "held", "n_words", "numbers", "words", "counts"]
    kind = docs.dtypes[0][1]
    return docs.mapInArrow(run, f"chunk long, ids array<{kind}>, held array<boolean>, n_words array<long>, numbers binary, words array<string>, counts array<long>")


def train(words: DataFrame, ends: int, pieces: list[tuple[bool, bytes]], rounds: int = ROUNDS) -> Lattice:
    """Estimate the pieces' probabilities on ``words``, a table of distinct words and their counts in ``ends`` training texts.

    Every word counts as often as the texts have it, so their order and batches make no difference.
    """
    model = Lattice(pieces)
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(model)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lattice = shared.value
            sums = np.zeros(len(lattice.log_p))
            for batch in batches:
                texts = Texts(batch.column(0))
                sums += lattice.words(texts.data, texts.offsets[:-1], np.diff(texts.offsets), batch.column(1).to_numpy().astype(float))[1]
            used = np.flatnonzero(sums)
            yield pa.RecordBatch.from_pydict({"piece": used, "uses": sums[used]})

        uses = words.filter("count > 0").select("word", "count").mapInArrow(run, "piece long, uses double").groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
        sums = np.zeros(len(model.log_p))
        sums[uses.column(0).to_numpy()] = uses.column(1).to_numpy()
        sums[model.end] = ends
        sums += 0.01
        sums[model.none] = 0
        if ends:
            with np.errstate(divide="ignore"):
                model.log_p = np.log(sums / sums.sum())
    return model


def _score_words(words: DataFrame, model: Lattice) -> DataFrame:
    """``key, count, log_p`` of each distinct word."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = Texts(batch.column(2))
            log_p = shared.value.words(texts.data, texts.offsets[:-1], np.diff(texts.offsets))[0]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(log_p)], names=["key", "count", "log_p"])

    return words.select(F.xxhash64("word").alias("key"), "count", "word").mapInArrow(run, "key long, count long, log_p double")


def _sums(doc: np.ndarray, word: np.ndarray, count: np.ndarray, log_p: np.ndarray, docs: int) -> list[np.ndarray]:
    """Per document: its words that training has, and the sums of both models' logarithms over all its words."""
    values = count > 0, np.log10(count + 0.1), log_p / np.log(10)
    return [np.bincount(doc, x[word], docs).astype(float) for x in values]


def _add_frequent(split: DataFrame, scored: DataFrame) -> DataFrame:
    """Each chunk with the sums over its frequent words, and the words that are still open.

    The FREQUENT most common words make up most of a text. Every task has their counts and scores, so only the rarer
    words need a join.
    """
    top = scored.orderBy(F.col("count").desc(), "key").limit(FREQUENT).toArrow().sort_by("key")
    shared = split.sparkSession.sparkContext.broadcast([top[c].to_numpy() for c in ("key", "count", "log_p")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, log_p = shared.value
        for batch in batches:
            rows = []
            for n_words, numbers, own in zip(*batch.columns[3:], strict=True):
                n_words, own = n_words.values.to_numpy(), own.values.to_numpy()
                word = np.frombuffer(pa.decompress(numbers.as_py(), 4 * int(n_words.sum()), "zstd", asbytes=True), "<i4")
                doc = np.repeat(np.arange(len(n_words), dtype="<i4"), n_words)
                at = np.minimum(np.searchsorted(keys, own), max(0, len(keys) - 1))
                known = keys[at] == own if len(keys) else np.zeros(len(own), bool)
                seen = known[word]
                sums = _sums(doc[seen], word[seen], counts[at], log_p[at], len(n_words)) if seen.any() else [np.zeros(len(n_words))] * 3
                packed = [pa.compress(x[~seen].tobytes(), "zstd", asbytes=True) for x in (doc, word)]
                places = np.flatnonzero(~known)
                rows.append([*sums, int((~seen).sum()), *packed, places, own[places]])
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *(pa.array(c, t) for c, t in zip(zip(*rows), kinds, strict=True))], names=names)

    keyed = split.select("chunk", "ids", "held", "n_words", "numbers", F.transform("words", lambda w: F.xxhash64(w)).alias("keys"))
    longs, doubles = pa.list_(pa.int64()), pa.list_(pa.float64())
    kinds = [doubles, doubles, doubles, pa.int64(), pa.binary(), pa.binary(), longs, longs]
    names = ["chunk", "ids", "held", "n_words", "n_known", "log_sum", "score", "open", "open_doc", "open_word", "places", "keys"]
    first = f"chunk long, ids {dict(split.dtypes)['ids']}, held array<boolean>, n_words array<long>"
    schema = f"{first}, n_known array<double>, log_sum array<double>, score array<double>, open long, open_doc binary, open_word binary, places array<long>, keys array<long>"
    return keyed.mapInArrow(run, schema)


def _add_up(chunk: pa.Table, words: pa.Table) -> dict[str, object]:
    """The sums of each document of one chunk, once the counts and log probabilities of its rarer words are there."""
    n_words, left = chunk["n_words"][0].values.to_numpy(), chunk["open"][0].as_py()
    sums = [chunk[c][0].values.to_numpy() for c in ("n_known", "log_sum", "score")]
    if left:
        doc, word = (np.frombuffer(pa.decompress(chunk[c][0].as_py(), 4 * left, "zstd", asbytes=True), "<i4") for c in ("open_doc", "open_word"))
        place = words["place"].to_numpy()
        count, log_p = np.zeros(place.max() + 1), np.zeros(place.max() + 1)
        count[place], log_p[place] = words["count"].to_numpy(), words["log_p"].to_numpy()
        sums = [a + b for a, b in zip(sums, _sums(doc, word, count, log_p, len(n_words)), strict=True)]
    return {"id": chunk["ids"][0].values, "held_out": chunk["held"][0].values, "n_words": n_words, "n_known": sums[0].astype(np.int64), "log_sum": sums[1], "score": sums[2]}


def score_texts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Scores are log10 probabilities; tokens are the words, A-Z lower-cased, and one end. A null text is
    empty: its only token is the end. Rows with equal ids are scored one by one. Without training
    documents the pieces keep their first estimates by rank.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    split = stored(_split(slim), "split-texts")
    counted = split.selectExpr("inline(arrays_zip(words, counts)) as (word, count)").groupBy("word").agg(F.sum("count").alias("count"))
    words = stored(counted, "word-counts")
    ends = int(split.select(F.sum(F.size(F.filter("held", lambda held: ~held)))).first()[0] or 0)
    known, total = words.filter("count > 0").agg(F.count("*"), F.sum("count")).first()
    train_tokens, distinct = int(total or 0) + ends, known + (ends > 0)
    model = train(words, ends, read_pieces(vocabulary_path))
    scored = stored(_score_words(words, model), "word-scores")
    summed = stored(_add_frequent(split, scored), "frequent-words")
    places = summed.selectExpr("chunk as owner", "inline(arrays_zip(places, keys)) as (place, key)")
    found = places.join(scored, "key").select("owner", "place", "count", "log_p")
    schema = f"id {slim.dtypes[0][1]}, held_out boolean, n_words long, n_known long, log_sum double, score double"
    rows = summed.drop("places", "keys").groupBy("chunk").cogroup(found.groupBy("owner")).applyInArrow(
        lambda chunk, own: pa.table(_add_up(chunk, own)), schema
    )
    n_tokens, below = F.col("n_words") + 1, float(np.log10(train_tokens + 0.1 * (distinct + 1)))
    return rows.select(
        F.col("id").alias(id_col), "held_out", n_tokens.alias("n_tokens"), (F.col("n_known") + int(ends > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("log_sum") + float(np.log10(ends + 0.1)) - n_tokens * below).alias("base_score"),
        (F.col("score") + float(model.log_p[model.end] / np.log(10))).alias("score"),
    )
