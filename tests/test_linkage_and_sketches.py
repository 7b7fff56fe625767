import random
import math

from pyspark.sql import functions as F

from sievework.operators.graph import connected_components
from sievework.plans import linkage_reports
from sievework.plans.linkage_reports import impute_vehicle_years, spelling_links
from sievework.plans.silver import quality_latest, typed_latest
from sievework.sources.landing import Landing


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def union_find(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def brute_links(keys):
    out = []
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            short, long_ = sorted((a, b), key=len)
            if levenshtein(a, b) <= 1 or (len(short) >= 5 and long_.startswith(short)):
                out.append((a, b))
    return out


def components_of(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "key string")
    labels = connected_components(spelling_links(df), df.select(F.col("key").alias("id")))
    return {r.id: r.label for r in labels.collect()}


def test_spelling_links_match_all_pairs_on_odd_keys(spark):
    keys = ["ARVELA", "ARVEL", "ARVELAINC", "ARVLA", "RVELA", "ABC", "ABD", "XBC", "A", "B", "", "ZZZZZ", "ZZZZZZZZ",
            "TOYOTA", "TOYOTB", "TOYOT", "TOYO", "PÉLAIRE", "PELAIRE", "AB", "BA"]
    keys = [k for k in keys if k]
    assert components_of(spark, keys) == union_find(keys, brute_links(keys))


def test_spelling_clusters_match_all_pairs_on_the_data(spark, tables):
    got = {r.key: r.cluster for r in linkage_reports.make_spelling_clusters(spark, tables).collect()}
    from sievework.plans.gold_reports import make_spelling_variants_frame

    lines = {r.key: r.lines for r in make_spelling_variants_frame(Landing.load(spark, tables)).collect()}
    keys = sorted(lines)
    comp = union_find(keys, brute_links(keys))
    members = {}
    for k, c in comp.items():
        members.setdefault(c, []).append(k)
    want = {}
    for group in members.values():
        head = sorted(group, key=lambda k: (-lines[k], k))[0]
        for k in group:
            want[k] = head
    assert got == want


def test_connected_components_on_a_long_chain(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(n)] + [(1000, 1001)], "src bigint, dst bigint")
    labels = {r.id: r.label for r in connected_components(edges).collect()}
    assert all(labels[i] == 0 for i in range(n + 1)) and labels[1001] == 1000


def test_connected_components_on_a_shuffled_chain(spark):
    ids = list(range(2000))
    random.Random(7).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])), "src bigint, dst bigint")
    labels = connected_components(edges).collect()
    assert len(labels) == 2000 and {r.label for r in labels} == {0}


def test_record_linkage_matches_union_find(spark, small_tables):
    got = {(r.file_id, r.line_no): r.entity_id for r in linkage_reports.vehicle_record_linkage(spark, small_tables).collect()}
    from sievework.functions.text import clean_text
    from sievework.operators.contract import apply_contract
    from sievework.operators.presets import VEHICLES
    from sievework.operators.validation import accepted_files, lines_of

    landing = Landing.load(spark, small_tables)
    lines = lines_of(landing, "vehicles", [f.file_id for f in accepted_files(landing, VEHICLES)])
    typed = apply_contract(lines, VEHICLES, keep=("file_id", "line_no")).join(
        lines.select("file_id", "line_no", clean_text("VEHICLE_ID").alias("token")), ["file_id", "line_no"]
    ).where(F.col("unique_id").isNotNull()).collect()
    uids = {r.unique_id for r in typed}
    by_token = {}
    for r in typed:
        if r.token:
            by_token.setdefault(r.token, []).append(r.unique_id)
    pairs = [(v[0], x) for v in by_token.values() for x in v[1:]]
    comp = union_find(uids, pairs)
    assert got == {(r.file_id, r.line_no): comp[r.unique_id] for r in typed}


def test_quantiles_respect_rank_bounds(spark, tables):
    values = sorted(r.vehicle_year for r in typed_latest(Landing.load(spark, tables)).collect() if r.vehicle_year is not None)
    n = len(values)
    for r in linkage_reports.approx_vehicle_year_quantiles(spark, tables).collect():
        below = sum(v < r.vehicle_year for v in values)
        at_or_below = sum(v <= r.vehicle_year for v in values)
        assert r.vehicle_year in values
        assert below < (r.p + 0.01) * n and at_or_below >= (r.p - 0.01) * n


def test_heavy_hitters_bounds(spark, tables):
    from sievework.functions.text import trim_whitespace
    from sievework.sources.landing import resolve_latest

    landing = Landing.load(spark, tables)
    raw = landing.file_frame(resolve_latest(landing, "vehicles", "full").file_id)
    makes = [r[0] for r in raw.select(F.upper(trim_whitespace("VEHICLE_MAKE"))).collect()]
    n = len(makes)
    true = {}
    for m in makes:
        if m:
            true[m] = true.get(m, 0) + 1
    got = {r.make: r.est_lines for r in linkage_reports.approx_top_makes(spark, tables).collect()}
    assert {m for m, c in true.items() if c >= 0.01 * n} <= set(got)
    assert all(true[m] >= 0.005 * n and abs(got[m] - true[m]) <= 0.005 * n for m in got)


def test_sampled_estimate_within_bound(spark, tables):
    tagged = quality_latest(Landing.load(spark, tables)).tagged
    n = tagged.count()
    true = {"quarantine_rate": tagged.where("route = 'quarantine'").count() / n, "discard_rate": tagged.where("route = 'discard'").count() / n}
    m = 0.01 * n
    for r in linkage_reports.sampled_quality_estimate(spark, tables).collect():
        rate = true[r.metric]
        assert abs(r.estimate - rate) <= 4 * math.sqrt(rate * (1 - rate) / m) + 2 / m
        assert r.ci_low <= r.estimate <= r.ci_high


def test_year_imputation_beats_the_median(spark, tables):
    out, err = impute_vehicle_years(Landing.load(spark, tables))
    assert err["model_mae"] <= 0.8 * err["baseline_mae"]
    rows = out.collect()
    assert rows and all(1900 <= r.predicted_year <= 2027 for r in rows)
    assert len({(r.file_id, r.line_no) for r in rows}) == len(rows)


def test_type_prediction_beats_the_overall_mode(spark, tables):
    from sievework.plans.linkage_reports import predict_vehicle_types

    out, acc = predict_vehicle_types(Landing.load(spark, tables))
    assert acc["model_accuracy"] >= acc["baseline_accuracy"]
    assert out.where(F.col("predicted_type").isNull()).count() == 0


def test_skew_split_join_equals_plain_join_on_the_data(spark, tables):
    from sievework.operators.joins import skew_safe_left_lookup
    from sievework.plans.gold_reports import crash_lookup

    landing = Landing.load(spark, tables)
    clean = quality_latest(landing).clean.drop("run_date")
    crashes = crash_lookup(landing).select("collision_id", "crash_date", "borough")
    hot = [r[0] for r in clean.groupBy("collision_id").count().orderBy(F.col("count").desc()).limit(3).collect()]
    split = skew_safe_left_lookup(clean, crashes, "collision_id", hot)
    plain = clean.join(crashes, "collision_id", "left")
    assert sorted(map(tuple, split.select(*plain.columns).collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
