"""The stages in a row, and operators against plain Python, on rows made up for these tests."""

import random
import re
from collections import Counter

import corpus_pipeline
from sievework.llm import exact_dedup, html_text, mixing, quality_rules, url_filter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def article(seed, n=120):
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefghijklmnop", k=6)) for _ in range(n))


def test_stages_drop_what_they_should(spark, tmp_path):
    texts = {i: article(i) for i in range(1, 31)}
    texts |= {40: article(1).upper(), 41: article(2) + " one more", 42: None, 43: "", 44: "too short", 45: "same words again " * 40}
    rows = [(i, text, "abc"[i % 3], 7.5, i) for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, target double, epochs long").write.parquet(f"{tmp_path}/documents.parquet")
    docs, left = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "source", "target", "epochs"]
        left[name] = {r.doc_id for r in docs.collect()}
    assert left["quality rules"] == {*range(1, 31), 40, 41}
    assert left["exact dedup"] == {*range(2, 31), 40, 41}
    assert left["near duplicates"] == {*range(2, 31), 40}
    assert left["source mix"] <= left["near duplicates"]
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == left["source mix"]
    filled = Counter()
    for r in packed:
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 2048 and sorted(filled.values())[1:] == [2048] * (len(filled) - 1)


def test_stages_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_filters_in_slices_miss_no_repeat(spark):
    keys = spark.range(40000).selectExpr("if(id < 300, id % 100, id) as k")
    flagged = exact_dedup.flag_possible_repeats(keys, "k", max_cells=1 << 17)
    counts = {(r.repeated, r.may_repeat): r["count"] for r in flagged.selectExpr("k < 100 as repeated", "may_repeat").groupBy("repeated", "may_repeat").count().collect()}
    assert counts[True, True] == 300 and (True, False) not in counts
    assert counts[False, True] + counts[False, False] == 39700 and counts[False, True] < 0.05 * 39700


def measured(text):
    words, seen, repeats = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered)


def test_quality_matches_plain_python(spark):
    chosen = random.Random(5)
    texts = [None, "", *("".join(chosen.choices("ab#é \t\n", k=chosen.choice([3, 40, 400, 9000]))) for _ in range(300)), *(article(i) for i in range(20))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = quality_rules.quality_report(frame).collect()
    assert {r.doc_id: tuple(r[m] for m in quality_rules.MEASURES) for r in rows} == {i: measured(t) for i, t in enumerate(texts)}
    assert {r.doc_id for r in quality_rules.keep_good(frame).collect()} == {r.doc_id for r in rows if r.kept} >= set(range(302, 322))


def test_columns_with_the_names_of_results(spark):
    pages = spark.createDataFrame([("https://a.net/es/x", "old", "old", "<p>words</p>", 5)], "url string, host string, text string, html string, epochs int")
    judged, read = url_filter.judge_urls(pages), html_text.extract_main_text(pages)
    assert judged.columns.count("host") == 1 and judged.first().host == "a.net"
    assert read.columns == ["url", "host", "epochs", "text", "n_chars"] and read.first().text != "old"
    docs = spark.createDataFrame([(i, article(i), "a", i, 3, -1.0) for i in range(9)], "doc_id long, text string, source string, target long, epochs int, _key double")
    assert sorted(map(tuple, mixing.mix_documents(docs).collect())) == sorted(map(tuple, docs.collect()))
