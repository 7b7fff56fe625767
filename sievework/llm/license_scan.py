"""Find licence notices by comparing windows of words with templates.

Texts and templates are normalised to lower-case words without punctuation. A
window of words, wherever it begins, is compared with a template by the Dice
coefficient of their distinct word pairs, ``2 * shared / (own + template's)``.
That cannot reach the threshold unless a text has most of the template's pairs,
which rules out most templates before any windows are compared. A window has no
fewer pairs than the template unless it is made of whole lines; otherwise a
notice that differs in its last words would match by leaving them off.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sievework.llm.words import LOWER, Texts, chunks

_GNU = (
    ("GPL-1.0", "program", "GNU General Public License", "1"),
    ("GPL-2.0", "program", "GNU General Public License", "2"),
    ("GPL-3.0", "program", "GNU General Public License", "3"),
    ("AGPL-3.0", "program", "GNU Affero General Public License", "3"),
    ("LGPL-2.0", "library", "GNU Library General Public License", "2"),
    ("LGPL-2.1", "library", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "library", "GNU Lesser General Public License", "3"),
)
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Public notices of common licences and versions, then full texts.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("ISC", "Released under the ISC License."),
    *((name, f"This work is licensed under the {title}, version {version}.") for name, _, title, version in _GNU),
    *(
        (name, f"This {work} is free software; you can redistribute it and/or modify it under the terms of the {title} as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
        for name, work, title, version in _GNU
    ),
    *((f"CC-{short}-{version}", f"Licensed under CC {short} {version}.") for short in _CREATIVE_COMMONS for version in ("2.0", "3.0", "4.0")),
    *((f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {title} 4.0 International License.") for short, title in _CREATIVE_COMMONS.items()),
    *((f"CC-{short}-3.0", f"This work is licensed under a Creative Commons {title} 3.0 Unported License.") for short, title in _CREATIVE_COMMONS.items()),
    *((path.stem, path.read_text(encoding="utf-8")) for path in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))),
)
THRESHOLD = 0.8
#: Letters, digits and bytes of other scripts stay; line breaks stay; the rest separates words.
PLAIN = np.array([b if chr(b).isalnum() or b > 127 or b == 10 else 32 for b in LOWER], np.uint8)


def _normal(column: pa.Array) -> Texts:
    texts = Texts(column)
    texts.data = PLAIN[texts.data]
    return texts


def size_bounds(size: int, threshold: float) -> tuple[float, float]:
    """The fewest and most pairs with which a text can reach the threshold against a template of ``size`` pairs."""
    return size * threshold / (2 - threshold), size * (2 - threshold) / threshold


def _windows(own: np.ndarray, before: np.ndarray, line: np.ndarray, size: int, length: int, threshold: float) -> Iterator[tuple[int, int, int, float]]:
    """For each start the best window of one text that reaches the threshold: weight, first and last pair, score.

    ``own`` flags the text's pairs that the template has, ``before`` is where each pair last occurred, ``line`` has
    the line of each word. The template has ``size`` distinct pairs, ``length`` with repeats.
    """
    low, high = size_bounds(size, threshold)
    span = int(size_bounds(length, threshold)[1]) + 1
    turns = np.concatenate([[True], line[1:] != line[:-1], [True]])
    begins, ends = turns[: len(own)], turns[2:]
    at, hits = np.flatnonzero(own | begins), np.flatnonzero(own)
    for first in at[np.searchsorted(hits, at + span) - np.searchsorted(hits, at) >= low].tolist():
        new = before[first : first + span] < first
        pairs, shared = np.cumsum(new), np.cumsum(new & own[first : first + span])
        fits = (pairs >= size) | (begins[first] & ends[first : first + span])
        score = np.where(fits & (pairs <= high), 2 * shared / (pairs + size), 0)
        k = int(score.argmax())
        if score[k] >= threshold:
            yield int(3 * shared[k] - pairs[k] - size), first, first + k, float(score[k])


def find_notices(column: pa.Array, templates: tuple[tuple[str, str], ...], threshold: float) -> list[list[dict]]:
    """For each text its notices: licence, score, and the first and last line, from 0."""
    whole, out = [_normal(pa.array([text])).windows(2)[0] for _, text in templates], [[] for _ in range(len(column))]
    known = np.unique(np.concatenate(whole))
    has = np.stack([np.isin(known, pairs) for pairs in whole], axis=1)
    sizes = has.sum(axis=0)
    low = size_bounds(sizes, threshold)[0]
    for begin, part in chunks(column):
        texts = _normal(part)
        hashes, at = texts.windows(2)
        place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = known[place] == hashes
        owner = np.searchsorted(texts.first, at, "right") - 1
        doc, pair = np.divmod(np.unique(owner[hit] * len(known) + place[hit]), len(known))
        docs, start = np.unique(doc, return_index=True)
        breaks = np.flatnonzero(texts.data == 10)
        for i, enough in zip(docs.tolist(), np.add.reduceat(has[pair], start, dtype=np.int64) >= low if len(docs) else [], strict=True):
            if not enough.any():
                continue
            mine = slice(*np.searchsorted(owner, [i, i + 1]))
            order = np.argsort(hashes[mine], kind="stable")
            again = np.flatnonzero(np.diff(hashes[mine][order]) == 0)
            before = np.full(len(order), -1)
            before[order[again + 1]] = order[again]
            line = np.searchsorted(breaks, texts.spans[0][texts.first[i] : texts.first[i + 1]]) - np.searchsorted(breaks, texts.offsets[i])
            found = [
                (-weight, t, first, last, score)
                for t in np.flatnonzero(enough).tolist()
                for weight, first, last, score in _windows(hit[mine] & has[place[mine], t], before, line, int(sizes[t]), len(whole[t]), threshold)
            ]
            free, kept = np.ones(len(line), bool), {}
            for _, t, first, last, score in sorted(found):
                if free[first : last + 2].all():
                    free[first : last + 2] = False
                    kept[first] = {"license": templates[t][0], "score": score, "first_line": int(line[first]), "last_line": int(line[last + 1])}
            out[begin + i] = [kept[first] for first in sorted(kept)]
    return out


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", templates: tuple[tuple[str, str], ...] = TEMPLATES, threshold: float = THRESHOLD
) -> DataFrame:
    """One row per document: ``id_col``, ``notices`` in text order, and the ``license`` of the best one, or null.

    A null or empty text has no notices. Where notices overlap, the one with the most pairs shared
    beyond those that differ counts, then the earlier template. Rows are scanned one by one, repeated rows and ids included.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = find_notices(batch.column(1), templates, threshold)
            best = [max(f, key=lambda n: n["score"])["license"] if f else None for f in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, notice), pa.array(best, pa.string())], names=["id", "notices", "license"])

    notice = pa.list_(pa.struct([("license", pa.string()), ("score", pa.float64()), ("first_line", pa.int64()), ("last_line", pa.int64())]))
    kind = dict(docs.dtypes)[id_col]
    schema = f"id {kind}, notices array<struct<license:string,score:double,first_line:long,last_line:long>>, license string"
    return docs.select(id_col, text_col).mapInArrow(run, schema).withColumnRenamed("id", id_col)
