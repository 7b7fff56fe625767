"""Find personal data in texts: by exact patterns, and by a character tagger for what the patterns miss.

The patterns find addresses and numbers in their usual notation. The tagger, a bidirectional LSTM with CRF
transitions, learns from spans of such data in the corpus's own text, in more notations than the patterns know, and
adds what looks alike: numbers that stand side by side, lack a plus sign or fail a checksum, addresses written to
hide from patterns. Texts are read in overlapping windows; a character takes its label from the window in which it
lies farther from an end, so spans join across windows and no text is cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievework.llm.char_tagger import END, Tagger, classes
from sievework.llm.words import chunks

KINDS = ("email", "ip", "card", "phone")
#: Characters in a window, how many of them the next one shares, and windows that are read at once.
WINDOW, SHARED, LOT = 384, 48, 1024
#: Windows of labelled text that the tagger learns from are so long.
LESSON = 96
SPANS = "array<struct<kind:string,start:int,end:int,by_pattern:boolean>>"

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can't begin inside a run of digits, and saying so spares long runs from being searched again and again.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What a span of the tagger must hold, and how often.
_SIGNS = {"email": re.compile(r"[@(\[]"), "ip": re.compile("[0-9]"), "card": re.compile("[0-9]"), "phone": re.compile("[0-9]")}
_LEAST = {"email": 1, "ip": 4, "card": 13, "phone": 7}


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the checksum that card numbers carry."""
    return sum(int(d) if k % 2 == 0 else sum(divmod(2 * int(d), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        found = _DOMAIN.match(text, at) if start < at else None
        if found:
            end = found.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str, checked: bool = True) -> list[tuple[str, int, int]]:
    """``kind, start, end`` by kind and place: leftmost matches that do not overlap within a kind.

    A match whose numbers are out of range, or whose checksum is wrong, is dropped; ``checked=False`` keeps it.
    """
    found = [("email", *span) for span in _emails(text)]
    digits = lambda m: re.sub("[^0-9]", "", m.group())
    found += [("ip", *m.span()) for m in _IP.finditer(text) if not checked or all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m.group().split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() > 15 and 16 <= len(d := digits(m)) <= 19 and (not checked or passes_luhn(d))]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(digits(m)) <= 15]


def _invented(rng: np.random.Generator) -> tuple[str, int]:
    """Invented personal data in one of many notations with its label, or with label 0 a number or code that is none."""
    number = lambda n: "".join(map(str, rng.integers(0, 10, n)))
    pick = lambda *options: options[rng.integers(len(options))]
    name = lambda: "".join(pick(*"abcdefghijklmnopqrstuvwxyz") for _ in range(rng.integers(2, 9)))
    kind = int(rng.integers(0, len(KINDS) + 2))
    if kind == 1:
        at, dot = pick(("@", "."), ("@", "."), (" (at) ", "."), ("[at]", "[dot]"), (" (at) ", " (dot) "), (" [at] ", " [dot] "))
        user = name() + pick("", "." + number(2), "_" + name(), number(3))
        return pick(str, str.upper)(user + at + name() + pick("", number(1)) + dot + pick("com", "org", "net", "de", f"{name()}{dot}com")), 1
    if kind == 2:
        return ".".join(str(rng.integers(0, 256)) for _ in range(4)), 2
    if kind == 3:
        joint = pick("", "", " ", "-", ".")
        return joint.join(number(4) for _ in range(4)) + pick("", "", number(3) if not joint else ""), 3
    if kind == 4:
        a, b, c = number(3), number(3), number(4)
        return pick(f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+{number(2)} {number(2)} {number(7)}", f"00{number(2)} {a} {number(6)}", f"{a}.{b}.{c}"), 4
    year, hexes = f"{pick(19, 20)}{number(2)}", "".join(pick(*"0123456789abcdef") for _ in range(40))
    return pick(
        year, number(2), number(5), f"{number(1)},{number(3)}.{number(2)}", f"{year}-0{number(1)}-1{number(1)}", f"1{number(1)}/0{number(1)}/{year}", f"1{number(1)}:2{number(1)}:3{number(1)}",
        f"v{number(1)}.{number(2)}.{number(1)}", f'key = "{hexes}"', hexes[:12], f"#{number(6)}", f"{year}-{year}", f"{number(2)}%", f"@{name()}", f"${number(3)}.{number(2)}",
    ), 0


def lessons(excerpts: list[str], count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Windows of characters and their labels, ``(LESSON, count)`` each.

    A third are excerpts as they stand, with the spans that the patterns see in them; the others have invented data
    put between two of their words.
    """
    rng = np.random.Generator(np.random.PCG64(seed))
    windows, labels = np.full((LESSON, count), END, np.uint8), np.zeros((LESSON, count), np.int64)
    excerpts = [e for e in excerpts if e] or [" "]
    for k in range(count):
        text = excerpts[rng.integers(len(excerpts))]
        marks = np.zeros(len(text), np.int64)
        for kind, start, end in pattern_spans(text, checked=False):
            marks[start:end] = KINDS.index(kind) + 1
        if k % 3:
            gaps = [m.start() for m in re.finditer(r"\s", text) if not marks[m.start()]] or [len(text)]
            at, (item, label) = gaps[rng.integers(len(gaps))], _invented(rng)
            text = f"{text[:at]} {item}{text[at:]}"
            marks = np.concatenate([marks[:at], [0], np.full(len(item), label), marks[at:]])
            first = max(0, at - int(rng.integers(0, LESSON - 20)))
        else:
            first = int(rng.integers(0, max(1, len(text) - LESSON + 1)))
        seen = classes(text[first : first + LESSON])
        windows[: len(seen), k], labels[: len(seen), k] = seen, marks[first : first + LESSON]
    return windows, labels


def train_tagger(docs: DataFrame, sample_docs: int = 2000, windows: int = 6000, epochs: int = 8, hidden: int = 8) -> Tagger:
    """Train the tagger on excerpts of about ``sample_docs`` documents (``doc_id, text``), twice that many at most.

    Each gives 300 characters from a place that its hash names and 300 around its first digit or at sign. This
    sample alone reaches the driver; it is the same for the same documents.
    """
    share = min(1.0, sample_docs / max(1, docs.count()))
    code = F.xxhash64("doc_id")
    chosen = docs.select("doc_id", "text").filter((F.pmod(code, F.lit(1 << 20)) < int(share * (1 << 20)) + 1) & (F.length("text") > 0))
    somewhere = F.substring("text", (F.pmod(code, F.length("text")) + 1).cast("int"), F.lit(300))
    number = F.substring("text", F.greatest(F.lit(1), F.regexp_instr("text", F.lit("[0-9@]")) - 100), F.lit(300))
    rows = chosen.select(somewhere.alias("a"), number.alias("b")).limit(2 * sample_docs).collect()
    tagger = Tagger.fresh(len(KINDS) + 1, hidden, seed=1)
    tagger.learn(*lessons(sorted(e for row in rows for e in row), windows), epochs)
    return tagger


def tagged_labels(tagger: Tagger, texts: list[str]) -> list[np.ndarray | None]:
    """The label of every character of each text, or None where all are 0."""
    codes = [classes(t).astype(np.uint8) for t in texts]
    starts = [(k, s) for k, c in enumerate(codes) for s in range(0, max(1, len(c) - SHARED), WINDOW - SHARED) if len(c)]
    # Windows of about one length are read together, each filled up by its own length alone, so neighbours don't matter.
    sizes = np.array([-(-min(WINDOW, len(codes[k]) - s) // SHARED) * SHARED for k, s in starts], np.int64)
    found: list[np.ndarray | None] = [None] * len(texts)
    for size in np.unique(sizes):
        alike = np.flatnonzero(sizes == size)
        for lot in np.split(alike, range(LOT, len(alike), LOT)):
            windows = np.full((len(lot), size), END, np.uint8)
            for row, w in zip(windows, lot, strict=True):
                k, s = starts[w]
                part = codes[k][s : s + WINDOW]
                row[: len(part)] = part
            labels = tagger.decode(np.ascontiguousarray(windows.T))
            for column in np.flatnonzero(labels.any(axis=0)):
                k, s = starts[lot[column]]
                if found[k] is None:
                    found[k] = np.zeros(len(codes[k]), np.int8)
                first = SHARED // 2 if s else 0
                last = WINDOW - SHARED // 2 if s + WINDOW < len(codes[k]) else len(codes[k]) - s
                found[k][s + first : s + last] = labels[first:last, column]
    return found


def _whole(text: str, start: int, end: int) -> bool:
    """Whether the span is no part of a longer word, number or code."""
    return end > start and not (text[max(0, start - 1) : start].isalnum() or text[end : end + 1].isalnum())


def text_spans(text: str, labels: np.ndarray | None) -> list[tuple[str, int, int, bool]]:
    """The spans by patterns, and those of the labels that touch none of them and look their part; by kind and place."""
    spans = [(*span, True) for span in pattern_spans(text)]
    if labels is not None:
        taken = np.zeros(len(text) + 1, bool)
        for _, start, end, _ in spans:
            taken[start:end] = True
        cuts = np.flatnonzero(np.diff(labels, prepend=0, append=0))
        for start, end in zip(cuts, cuts[1:]):
            if labels[start] and not taken[start:end].any():
                start += len(text[start:end]) - len(text[start:end].lstrip())
                end = start + len(text[start:end].rstrip(" \t\r\n.,;:"))
                kind = KINDS[labels[start] - 1]
                if _whole(text, start, end) and len(_SIGNS[kind].findall(text, start, end)) >= _LEAST[kind]:
                    spans.append((kind, int(start), int(end), False))
    return sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """``doc_id, spans`` for every row of ``docs``; other columns are ignored.

    Each span has ``kind`` (email, ip, card, phone), ``start`` and ``end`` in code points, and whether a pattern found it
    (``by_pattern``). Whole texts are read, whatever their length; a null or empty one has no spans.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("by_pattern", pa.bool_())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, column in chunks(batch.column(1)):
                texts = [t or "" for t in column.to_pylist()]
                spans = [[dict(zip(("kind", "start", "end", "by_pattern"), s)) for s in text_spans(t, labels)] for t, labels in zip(texts, tagged_labels(tagger, texts), strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(texts)), pa.array(spans, kind)], ["doc_id", "spans"])

    out = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, spans {SPANS}"
    return docs.select("doc_id", "text").mapInArrow(run, out)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each kind the patterns found, a hash of those, and all spans as text.

    A span is written ``kind:start:end``; they are joined by commas, by kind and then place. The tagger learns from
    a sample of the same documents first.
    """
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    by_pattern = F.filter("spans", lambda s: s.by_pattern)
    counts = [F.expr(f"cast(size(filter(spans, s -> s.by_pattern and s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    found = find_personal_data(docs, train_tagger(docs))
    return found.select("doc_id", *counts, F.sha2(written(by_pattern).cast("binary"), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
