import pytest

from sievework.operators.metrics import metrics_by_reason, metrics_summary
from sievework.operators.presets import VEHICLE_RULES
from sievework.operators.quality import apply_quality_rules

RUN = "2026-02-27"
Y = 2026


def frame(spark, rows, collision_type="bigint", with_year=True):
    cols = f"unique_id bigint, collision_id {collision_type}" + (", vehicle_year bigint" if with_year else "")
    return spark.createDataFrame(rows, cols)


def run(df):
    return apply_quality_rules(df, VEHICLE_RULES, RUN, Y)


@pytest.mark.parametrize("ctype", ["bigint", "string"])
def test_valid_rows_are_clean_and_stamped(spark, ctype):
    cid = (lambda v: v) if ctype == "bigint" else (lambda v: None if v is None else str(v))
    r = run(frame(spark, [(70418, cid(4401), 1987), (70533, cid(4402), Y + 1), (70534, cid(4402), 1900)], ctype))
    clean = r.clean.collect()
    assert len(clean) == 3 and all(row.run_date == RUN for row in clean)
    assert "dq_reasons" not in r.clean.columns and "route" not in r.clean.columns
    assert r.quarantine.count() == 0 and r.discard.count() == 0


def test_year_out_of_range_is_quarantined(spark):
    r = run(frame(spark, [(811, 52, 20019), (812, 52, Y + 2), (813, 60, None), (814, 61, 1900), (815, 61, 1899)]))
    q = {row.unique_id: row.dq_reasons for row in r.quarantine.collect()}
    assert q == dict.fromkeys((811, 812, 813, 815), "invalid_vehicle_year_range")
    assert [row.unique_id for row in r.clean.collect()] == [814]


def test_missing_year_column_quarantines_every_row(spark):
    r = run(frame(spark, [(1, 10)], with_year=False))
    assert [row.dq_reasons for row in r.quarantine.collect()] == ["No_vehicle_year"]


def test_missing_ids_are_discarded_with_all_reasons(spark):
    r = run(frame(spark, [(903, None, 1994), (None, 77, 2003), (904, 78, 2003), (None, None, 0)]))
    d = sorted((row.unique_id or 0, row.dq_reasons) for row in r.discard.collect())
    assert d == [(0, "discard_missing_id"), (0, "invalid_vehicle_year_range;discard_missing_id"), (903, "discard_missing_id")]
    assert r.clean.count() == 1 and r.quarantine.count() == 0


def test_missing_key_column_discards_nothing(spark):
    df = spark.createDataFrame([(None, 2010)], "unique_id bigint, vehicle_year bigint")
    r = run(df)
    assert r.discard.count() == 0 and r.clean.count() == 1


def test_blank_or_text_collision_id_passes(spark):
    r = run(frame(spark, [(1, "", 2010), (2, "PENDING", 2010), (2, "4O1", 2010)], "string"))
    assert r.clean.count() == 3


def test_routes_are_disjoint_and_cover_every_row(spark):
    rows = [(i if i % 7 else None, (i * 3) if i % 11 else None, [None, 1899, 2010, 2030][i % 4]) for i in range(200)]
    r = run(frame(spark, rows))
    counts = {row.route: row["count"] for row in r.tagged.groupBy("route").count().collect()}
    assert sum(counts.values()) == 200
    assert counts["clean"] == r.clean.count()


def test_summary_and_reason_counts(spark):
    r = run(frame(spark, [(31, 5, 1999), (32, None, 1999), (33, 6, 3), (34, 6, 2015)]))
    s = {row.metric: row.value for row in metrics_summary(r.tagged, RUN).collect()}
    assert s == {"total_rows_read": 4, "total_clean": 2, "total_quarantine": 1, "total_discard": 1}
    r2 = run(frame(spark, [(35, 9, 212), (None, 9, 2999)]))
    reasons = [(row.reason, row["count"]) for row in metrics_by_reason(r2.tagged, RUN).collect()]
    assert reasons == [("invalid_vehicle_year_range", 2), ("discard_missing_id", 1)]


def test_empty_input_gives_four_zero_rows(spark):
    r = run(frame(spark, []))
    s = [(row.metric, row.value) for row in metrics_summary(r.tagged, RUN).collect()]
    assert s == [("total_rows_read", 0), ("total_clean", 0), ("total_quarantine", 0), ("total_discard", 0)]
    assert metrics_by_reason(r.tagged, RUN).count() == 0
    assert metrics_by_reason(r.tagged, RUN).columns == ["run_date", "reason", "count"]


def test_existing_reason_and_date_columns_are_replaced(spark):
    df = spark.createDataFrame([(1, 10, 2010, "old", "1999-01-01")],
                               "unique_id bigint, collision_id bigint, vehicle_year bigint, dq_reasons string, run_date string")
    row = run(df).tagged.collect()[0]
    assert row.dq_reasons == "" and row.run_date == RUN and row.route == "clean"


def test_plan_has_no_python_and_no_exchange_before_routing(spark):
    r = run(frame(spark, [(1, 10, 2010)]))
    plan = r.clean._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
