import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sievework.llm import exact_dedup, html_text, lattice_score, license_scan, mixing, packing, quality_rules, token_files, url_filter

DOCS = "doc_id long, text string, source string, doc string, id string"
ODD = [
    (1, "Same text", "a", "x", "y"),
    (2, "same TEXT", "a", None, "y"),
    (3, "sAme text É", None, "x", None),
    (4, None, "b", None, None),
    (5, "", "b", "x", "y"),
    (6, "word " * 3000, "c", "x", "y"),
    (7, "tab\tand  two spaces \n\n end ", None, "x", "y"),
    (8, "x" * 5000, "c", "x", "y"),
]


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates(docs, no_docs):
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.duplicate_report(docs).collect()}
    assert got[1] == (2, 2, False) and got[2] == (2, 2, True) and got[3] == (3, 1, True)
    assert got[4] == (5, 2, False) and got[5] == (5, 2, True)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {2, 3, 5, 6, 7, 8}
    assert exact_dedup.duplicate_report(no_docs).count() == exact_dedup.drop_exact_duplicates(no_docs).count() == 0


def test_mix_reaches_targets_and_repeats(spark, no_docs):
    rows = [(i, "w " * (1 + i % 7), ["a", "b", "c", None][min(i % 8, 3)], "", "") for i in range(4000)]
    frame = spark.createDataFrame(rows, DOCS)
    first, second = (sorted(map(tuple, mixing.mix_report(f).collect())) for f in (frame, frame.repartition(5)))
    assert first == second
    taken, targets = Counter(), {}
    for _, size, source_size, target, words in first:
        taken[source_size, target] += words
        assert words <= 3 * size
    for (source_size, target), words in taken.items():
        assert abs(words - target) <= 7 and target <= 3 * source_size + 1e-6
    assert abs(sum(t for _, t in taken) - sum(r[1] for r in first)) < 1e-6
    assert mixing.mix_report(no_docs).count() == 0 and mixing.mix_documents(frame).columns == frame.columns


def test_url_rules_and_parts(spark):
    urls = ["http://A.Example.com/en/1", "https://www.example.com/en/?q", "http://x.net/es/a", "http://org?x=://y/z", None, "no scheme", "http://x.com"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")).orderBy("page_id").collect()
    assert [(r.host, r.path) for r in rows[:4]] == [("a.example.com", "/en/1"), ("www.example.com", "/en/"), ("x.net", "/es/a"), ("org", "")]
    assert [r.rule for r in rows] == ["example.com/en/", "www.example.com/en/", "net/es/", None, None, None, None]
    assert [r.verdict for r in rows[:3]] == ["block", "allow", "block"] and {r.verdict for r in rows} == {"allow", "block"}


def test_url_scores_see_queries_and_numbers(spark):
    known = [u for k in range(60) for u in (f"http://a.com/{k}?id=good77", f"http://a.net/es/{k}?id=poor33")]
    asked = ["http://u.org/x?id=good", "http://u.org/x?id=poor", "http://u.org/77", "http://u.org/33"]
    rows = url_filter.judge_urls(spark.createDataFrame(list(enumerate(asked + known)), "page_id long, url string")).orderBy("page_id").limit(4).collect()
    assert rows[0].url_score > rows[1].url_score and rows[2].url_score > rows[3].url_score


def test_url_characters_are_never_broadcast(spark, tmp_path, capsys):
    urls = [(f"a.com/{k}", k % 2 == 0) for k in range(50)]
    spark.createDataFrame(urls, "_address string, accepted boolean").write.parquet(f"{tmp_path}/urls")
    known = spark.read.parquet(f"{tmp_path}/urls")
    url_filter.address_scores(known, known).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_packing_leaves_no_words_in_its_workers(spark, docs, vocabulary):
    def remembered(batches):
        from sievework.llm import tokens

        yield from (pa.RecordBatch.from_pydict({"n": [len(t.memory) for t in tokens._known.values()]}) for _ in batches)

    packing.pack(docs, vocabulary, end_id=1).count()
    assert spark.range(0, 64, 1, 8).mapInArrow(remembered, "n long").where("n > 0").count() == 0


@pytest.mark.parametrize("kind", ["json", "tiktoken"])
def test_packing_round_trip(docs, no_docs, vocabulary, kind):
    from tokenizers import Tokenizer

    coder, pieces = Tokenizer.from_file(vocabulary), packing.pack(docs, vocabulary.replace("json", kind), end_id=1, sequence_length=64).collect()
    for i, text, *_ in ODD:
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist()
        assert ids == [*coder.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(p.ids_crc32 == zlib.crc32(p.ids) and p.doc_tokens == len(ids) for p in own)
    places = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert all(a + n == b for (a, n), (b, _) in zip(places, places[1:])) and places[0][0] == 0
    assert packing.pack(no_docs, vocabulary, end_id=1).count() == 0


def test_quality_measures(spark, no_docs):
    texts = ["a b a b a b\n\na b\na b", None, "", " \n \n", "word% " * 60, " ".join("abcdefghij"[k % 10] * 3 + "klmnopqr"[k // 10] for k in range(80))]
    frame = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], DOCS)
    rows = quality_rules.quality_report(frame).orderBy("doc_id").collect()
    assert (rows[0].n_words, rows[0].word_chars, rows[0].n_dup_lines, rows[0].n_repeat_words) == (10, 10, 1, 10)
    assert [r.kept for r in rows] == [False] * 5 + [True]
    assert [r.doc_id for r in quality_rules.keep_good(frame).collect()] == [5] and quality_rules.quality_report(no_docs).count() == 0


def test_lattice_sums_all_segmentations():
    """The forward recursion against a sum over every way to cut a word."""
    model = lattice_score.Lattice([*((f, bytes([b])) for b in b"abc" for f in (True, False)), (True, b"ab"), (False, b"bc"), (False, b"c")])
    known = dict(zip([(f, bytes([b])) for b in b"abc" for f in (True, False)] + [(True, b"ab"), (False, b"bc")], np.exp(model.log_p), strict=False))

    def total(word, first=True):
        return 1.0 if not word else sum(known.get((first, word[:k]), 0) * total(word[k:], False) for k in range(1, len(word) + 1))

    data = np.frombuffer(b"abc", np.uint8)
    model.keys, model.order = model.keys[model.order < 8], model.order[model.order < 8]
    assert np.exp(model.words(data, np.array([0]), np.array([3]))[0][0]) == pytest.approx(total(b"abc"))


def test_long_pieces_are_tried(vocabulary):
    pieces = lattice_score.read_pieces(vocabulary)
    model, word = lattice_score.Lattice(pieces), b"international"
    log_p = model.words(np.frombuffer(word, np.uint8), np.array([0]), np.array([len(word)]))[0][0]
    assert log_p >= model.log_p[pieces.index((True, word))]


def test_base_scores_match_counts(docs, vocabulary):
    rows = {r.doc_id: r for r in lattice_score.score_texts(docs, vocabulary).collect()}
    lower = {i: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for i, t, *_ in ODD}
    counts = Counter(w for i, ws in lower.items() if zlib.crc32(str(i).encode()) % 10 for w in ws)
    all_tokens, distinct = sum(counts.values()), len(counts)
    for i, words in lower.items():
        assert rows[i].n_tokens == len(words) and rows[i].train_tokens == all_tokens
        assert rows[i].base_score == pytest.approx(sum(np.log10((counts[w] + 0.1) / (all_tokens + 0.1 * (distinct + 1))) for w in words))
        assert rows[i].score < 0


def test_scores_are_the_lattice_probabilities(docs, vocabulary):
    """Words that training has and words that it lacks are scored alike, by their pieces."""
    rows = {r.doc_id: r.score for r in lattice_score.score_texts(docs, vocabulary).collect()}
    known = Counter(w.lower().decode() for i, text, *_ in ODD if not lattice_score.is_held_out(i) for w in (text or "").encode().split())
    ends = sum(not lattice_score.is_held_out(i) for i, *_ in ODD)
    model = lattice_score.train(docs.sparkSession.createDataFrame([*known.items()], "word string, count long"), ends, lattice_score.read_pieces(vocabulary))
    for i, text, *_ in ODD:
        words = [w.lower() for w in (text or "").encode().split()]
        lengths = np.array([len(w) for w in words], np.int64)
        logs = model.words(np.frombuffer(b"".join(words) or b" ", np.uint8), np.cumsum(lengths) - lengths, lengths)[0]
        assert rows[i] == pytest.approx((logs.sum() + model.log_p[model.end]) / np.log(10), rel=1e-5)


def test_scores_do_not_depend_on_batches(spark, vocabulary):
    frame = spark.createDataFrame([(i, f"common words and common number{i % 7} again{i}") for i in range(60)], "doc_id long, text string")
    one, many = ({r.doc_id: r.score for r in lattice_score.score_texts(f, vocabulary).collect()} for f in (frame.coalesce(1), frame.repartition(9)))
    assert one == pytest.approx(many)


def test_a_chunk_is_added_up_from_its_own_words():
    pack = lambda x: pa.compress(np.array(x, "<i4").tobytes(), "zstd", asbytes=True)
    chunk = pa.table({
        "ids": [[7, 8]], "held": [[False, True]], "n_words": [[2, 3]], "open": [3], "open_doc": [pack([0, 0, 1])], "open_word": [pack([1, 0, 1])],
        "n_known": [[0.0, 2.0]], "log_sum": [[0.0, 5.0]], "score": [[0.0, -4.0]],
    })
    got = lattice_score._add_up(chunk, pa.table({"place": [1, 0], "count": [9, 0], "log_p": np.log([0.1, 0.01])}))
    assert got["id"].to_pylist() == [7, 8] and got["n_known"].tolist() == [1, 3]
    assert got["score"] == pytest.approx([-3, -5]) and got["log_sum"] == pytest.approx([np.log10(9.1) - 1, np.log10(9.1) + 5])


def test_main_text(spark):
    page = '<nav><a href="/">Menu</a></nav><article><h1>Big &amp; small</h1><p>Whales are <b>big</b>ger than\n shrimps, and that is all there is to say about it.</p></article><footer>Imprint</footer>'
    rows = html_text.extract_main_text(spark.createDataFrame([(1, page), (2, None), (3, "<p"), (4, "")], "page_id long, html string")).orderBy("page_id").collect()
    assert rows[0].text == "Big & small Whales are bigger than shrimps, and that is all there is to say about it."
    assert rows[0].n_chars == len(rows[0].text) and rows[1].text == rows[3].text == ""


def test_licenses(spark, no_docs):
    texts = ["intro\nReleased under the MIT licence\nend", "released\nunder the MIT License.", "a license to sing", None]
    frame = spark.createDataFrame([(i, t, "", "", "") for i, t in enumerate(texts)], DOCS)
    assert [r.license for r in license_scan.scan_licenses(frame).orderBy("doc_id").collect()] == [None, "MIT", None, None]
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_licenses_inside_long_lines():
    filler = " ".join(f"word{k}" for k in range(200))
    texts = ["Copyright 2020 Ann Lee. Released under the MIT License.", f"{filler} Licensed under CC BY-SA 4.0. {filler}\n{filler} released under the MIT License", filler]
    found = license_scan.find_notices(pa.array(texts), license_scan.TEMPLATES, license_scan.THRESHOLD)
    assert [[(n["license"], n["first_line"], n["last_line"]) for n in f] for f in found] == [[("MIT", 0, 0)], [("CC-BY-SA-4.0", 0, 0), ("MIT", 1, 1)], []]


def test_every_template_is_told_from_its_relatives():
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    headers = {"GPL-2.0": ("program", "General Public", 2), "AGPL-3.0": ("program", "Affero General Public", 3), "LGPL-2.1": ("library", "Lesser General Public", 2.1)}
    cases = [*license_scan.TEMPLATES, *((name, gnu.format(*words)) for name, words in headers.items())]
    found = license_scan.find_notices(pa.array([f"Some words before. {text}" for _, text in cases]), license_scan.TEMPLATES, license_scan.THRESHOLD)
    assert [f[0]["license"] for f in found] == [name for name, _ in cases]
    assert {"ISC", "CC0-1.0", "Unlicense", *headers} <= {name for name, _ in license_scan.TEMPLATES}


@pytest.mark.parametrize("block", [1, 2, 3, 100])
def test_token_files_across_blocks(spark, tmp_path, block):
    np.array([5, 5, 9, 9, 7, 7, 7, 7, 9, 1], "<u2").tofile(tmp_path / "a.bin")
    np.array([9], "<u2").tofile(tmp_path / "b.bin")
    (tmp_path / "c.bin").touch()
    rows = token_files.count_document_tokens(spark, f"file://{tmp_path}", 9, block_tokens=block).orderBy("path", "document").collect()
    assert [(r.document, r.first_token, r.n_tokens) for r in rows] == [(0, 0, 2), (1, 3, 0), (2, 4, 4), (3, 9, 1), (0, 0, 0)]


def test_block_starts_are_small_rows(spark):
    ends = spark.createDataFrame([("a", 0, 4, [1, 3]), ("a", 1, 8, []), ("a", 2, 9, [8])], "path string, block long, stop long, ends array<long>")
    starts = token_files.block_starts(ends)
    assert [tuple(r) for r in starts.orderBy("block").collect()] == [("a", 0, 0, 0, False), ("a", 1, 2, 4, False), ("a", 2, 2, 4, True)]
    assert not any("array" in kind for _, kind in starts.dtypes)


def test_many_short_documents_in_one_block(spark, tmp_path):
    ids = np.tile(np.array([5, 6, 7, 0], "<u2"), 60_000)
    ids.tofile(tmp_path / "short.bin")
    found = token_files.count_document_tokens(spark, f"file://{tmp_path}", 0).selectExpr("count(*)", "sum(n_tokens)", "max(document)", "max(first_token)").first()
    assert tuple(found) == (60_000, 180_000, 59_999, 4 * 59_999)


def test_frequent_words_are_scored_like_others(docs, vocabulary, monkeypatch):
    score = lambda: sorted((r.doc_id, r.n_known, round(r.base_score, 6), round(r.score, 6)) for r in lattice_score.score_texts(docs, vocabulary).collect())
    joined = score()
    monkeypatch.setattr(lattice_score, "FREQUENT", 1)
    assert score() == joined


@pytest.mark.parametrize("element", ["<svg/>", '<svg class="x" />', "<button>Go", "<select><option>1", "<button>Go<button>Stop", "<svg><path/></svg>", "<button><div>Go</div></button>"])
def test_text_after_skipped_elements_stays(element):
    _, runs = html_text.read_blocks(f"<body><div>{element}</div><p>after</p><button>x</button><p>end</p></body>")
    assert "".join(text for _, text in runs) == "afterend"


def test_end_of_text_mark_has_its_own_id(vocabulary):
    texts = ["a<|endoftext|> b", "<|endoftext|>", "x\n\ny<|endoftext|><|endoftext|>", "plain words", "w" * 500]
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(vocabulary)
    for path in (vocabulary, vocabulary.replace(".json", ".tiktoken")):
        coder = packing.tokenizer(path)
        assert [np.frombuffer(ids, coder.width).tolist() for ids in coder.encode(texts)] == [whole.encode(t, add_special_tokens=False).ids for t in texts]
        assert max(map(len, coder.memory)) <= 64
