import itertools
import math
import random

import pytest

from sievework.operators.nearest import EARTH_RADIUS
from sievework.plans.crash_facts import CRASH_FACTS, publish_crash_facts, read_crash_facts
from sievework.plans.crash_patterns import association_rules
from sievework.plans.record_history import record_versions
from sievework.session import fresh_root

LOCATED = "collision_id string, borough string, latitude double, longitude double"


def metres(a, b):
    (la, lo), (lb, lp) = ([math.radians(x) for x in p] for p in (a, b))
    h = math.sin((lb - la) / 2) ** 2 + math.cos(la) * math.cos(lb) * math.sin((lp - lo) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(min(1.0, math.sqrt(h)))


def test_association_rules_against_all_sets(spark):
    rng = random.Random(4)
    baskets = [{i for i in "abcdefgh" if rng.random() < 0.15 + 0.1 * (ord(i) - 97)} for _ in range(200)] + [set("xyz")] * 10 + [set()] * 30
    n = len(baskets)
    support = {s: sum(set(s) <= b for b in baskets) for size in range(1, 9) for s in itertools.combinations("abcdefghxyz", size)}
    expected = {}
    for items, count in support.items():
        if len(items) > 1 and 20 * count >= n:
            for one in items:
                rest = tuple(i for i in items if i != one)
                expected[rest, one] = (count, count / support[rest], count / support[rest] / (support[(one,)] / n))
    frame = spark.createDataFrame([(k, i) for k, b in enumerate(baskets) for i in b], "basket long, item string")
    got = {(tuple(r.antecedent), r.consequent): (r.crashes, pytest.approx(r.confidence), pytest.approx(r.lift)) for r in association_rules(frame, n).collect()}
    assert got == expected and any(len(rest) > 2 for rest, _ in expected)
    assert association_rules(frame.limit(0), 0).count() == 0


def test_one_year_is_replaced_alone(spark):
    table = fresh_root(spark, "facts-test")
    row = lambda key, year, borough: (key, None, year, None, borough, None, None, [(1, None, "make", None)])
    frame = lambda *rows: spark.createDataFrame(rows, CRASH_FACTS)
    read = lambda: {(r.collision_id, r.crash_year, r.borough) for r in read_crash_facts(spark, table).collect()}
    publish_crash_facts(frame(row("1", 2023, "A"), row("2", 2024, "A"), row("3", None, "A")), table)
    publish_crash_facts(frame(row("1", 2023, "B"), row("2", 2024, "B"), row("4", 2024, "B"), row("3", None, "B")), table, year=2024)
    assert read() == {("1", 2023, "A"), ("2", 2024, "B"), ("4", 2024, "B"), ("3", None, "A")}
    publish_crash_facts(frame(row("1", 2023, "C")), table, year=2024)
    assert read() == {("1", 2023, "A"), ("3", None, "A")}
    assert read_crash_facts(spark, table).schema == CRASH_FACTS


def test_record_versions(spark):
    columns = "unique_id long, collision_id string, vehicle_type string, vehicle_make string, vehicle_year long, modified_at long, file_name string, file_id long, line_no long"
    old, new, odd = ("c", "suv", "Make", 2010), ("c", "suv", "MAKE", None), ("d", "suv", "MAKE", None)
    rows = [(7, *old, 1, "a", 5, 2), (7, *old, 1, "a", 5, 9), (7, *new, 2, "b", 3, 2), (7, *old, 3, "c", 4, 2), (7, *odd, 3, "c", 4, 8), (8, *odd, 1, "a", 5, 3), (None, *odd, 1, "a", 5, 4)]
    got = {(r.unique_id, r.version): (r[2:6], r.changed_columns, r.file_ids) for r in record_versions(spark.createDataFrame(rows, columns)).collect()}
    assert got == {
        (7, 1): (old, [], [4, 5]), (7, 2): (new, ["vehicle_make", "vehicle_year"], [3]), (7, 3): (odd, ["collision_id"], [4]), (8, 1): (odd, [], [5]),
    }
