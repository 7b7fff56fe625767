import os

import pytest

from sievework.operators.presets import VEHICLES
from sievework.plans.incremental import load_daily_increment
from sievework.plans.linkage_reports import write_held_out
from sievework.plans.silver import SilverLayout, dispatch, run_silver, typed_file
from sievework.plans.vehicle_runs import silver_preview, silver_table_scan
from sievework.session import fresh_root
from sievework.sources.landing import Landing, latest_snapshot, resolve_latest
from sievework.sources.silver import VEHICLE_QUARANTINE_SCHEMA, VEHICLE_SILVER_SCHEMA, read_partitioned_parquet


def local(uri):
    return uri.replace("file:", "")


@pytest.fixture(scope="module")
def landing(spark, tables):
    return Landing.load(spark, tables)


def report(df):
    return {(r.metric, r.reason): r.value for r in df.collect()}


def test_latest_snapshot_prefers_time_then_name(landing):
    chosen = {(r.dataset, r.variant): r.file_name for r in latest_snapshot(landing.files).collect()}
    assert chosen[("vehicles", "full")] == "vehicles_raw_20260226.csv"
    assert chosen[("vehicles", "daily")] == "vehicles_daily_20260224a.csv"
    with pytest.raises(FileNotFoundError, match="No CSV found in vehicles/none"):
        resolve_latest(landing, "vehicles", "none")


def test_contract_failure_names_every_missing_column(landing):
    with pytest.raises(KeyError, match=r"\['UNIQUE_ID', 'COLLISION_ID', 'VEHICLE_TYPE', 'VEHICLE_MAKE', 'VEHICLE_YEAR'\]"):
        typed_file(landing, VEHICLES, 1002)


def test_surplus_line_fails_the_read(landing):
    with pytest.raises(Exception, match="Surplus field values"):
        typed_file(landing, VEHICLES, 1007).collect()


def test_two_runs_keep_only_second_silver_but_both_quarantines(spark, landing):
    root = fresh_root(spark, "test_two_runs")
    first = run_silver(landing, root, run_date="2026-02-26", year=2026)
    second = run_silver(landing, root, run_date="2026-02-27", year=2026)
    layout = SilverLayout(root, "vehicles", "v1")
    silver = read_partitioned_parquet(spark, layout.silver, VEHICLE_SILVER_SCHEMA)
    assert [r.run_date for r in silver.select("run_date").distinct().collect()] == ["2026-02-27"]
    rep = report(second)
    assert silver.count() == rep[("total_clean", None)]
    q = read_partitioned_parquet(spark, layout.quarantine, VEHICLE_QUARANTINE_SCHEMA)
    per_date = {r.run_date: r["count"] for r in q.groupBy("run_date").count().collect()}
    assert per_date == {"2026-02-26": rep[("total_quarantine", None)], "2026-02-27": rep[("total_quarantine", None)]}
    assert sorted(os.listdir(local(layout.metrics))) == ["run_date=2026-02-26", "run_date=2026-02-27"]
    assert report(first) == {k: v for k, v in rep.items()}
    total = rep[("total_rows_read", None)]
    assert total == rep[("total_clean", None)] + rep[("total_quarantine", None)] + rep[("total_discard", None)]


def test_rerun_gives_same_outputs(spark, landing):
    root = fresh_root(spark, "test_rerun")
    a = report(run_silver(landing, root, run_date="2026-02-27", year=2026))
    layout = SilverLayout(root, "vehicles", "v1")
    rows_a = sorted(map(tuple, read_partitioned_parquet(spark, layout.silver, VEHICLE_SILVER_SCHEMA).collect()), key=str)
    b = report(run_silver(landing, root, run_date="2026-02-27", year=2026))
    rows_b = sorted(map(tuple, read_partitioned_parquet(spark, layout.silver, VEHICLE_SILVER_SCHEMA).collect()), key=str)
    assert a == b and rows_a == rows_b


def test_dry_run_writes_nothing(spark, landing):
    root = fresh_root(spark, "test_dry_run")
    rep = report(run_silver(landing, root, run_date="2026-02-27", year=2026, dry_run=True))
    assert rep[("total_rows_read", None)] > 0
    assert not os.path.exists(local(root))


def test_bad_run_date_and_unknown_job_are_refused_before_io(spark, landing):
    root = fresh_root(spark, "test_refuse")
    with pytest.raises(ValueError, match="ISO date"):
        run_silver(landing, root, run_date="27/02/2026")
    with pytest.raises(ValueError, match="silver/trucks/v1"):
        dispatch(landing, root, dataset="trucks")
    with pytest.raises(ValueError, match="silver/vehicles/v2"):
        dispatch(landing, root, version="v2")
    assert not os.path.exists(local(root))


def test_incremental_load_matches_one_shot_and_never_repeats(spark, landing):
    root = fresh_root(spark, "test_incremental")
    assert load_daily_increment(landing, root, max_files=1)
    while load_daily_increment(landing, root, max_files=2):
        pass
    assert load_daily_increment(landing, root) == []
    layout = SilverLayout(root, "vehicles", "v1")
    got = read_partitioned_parquet(spark, layout.silver, VEHICLE_SILVER_SCHEMA)
    one_shot = fresh_root(spark, "test_incremental_once")
    load_daily_increment(landing, one_shot)
    want = read_partitioned_parquet(spark, SilverLayout(one_shot, "vehicles", "v1").silver, VEHICLE_SILVER_SCHEMA)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert got.count() > 0


def test_run_scan_is_pruned_to_one_file_and_the_contract_columns(landing):
    from sievework.plans.silver import quality_latest

    plan = quality_latest(landing).tagged._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(file_id,1004)" in plan
    read_schema = plan[plan.index("ReadSchema"):].split("\n")[0]
    assert "VEHICLE_MODEL" not in read_schema and "VEHICLE_YEAR" in read_schema
    assert "Python" not in plan


def test_preview_shows_rows_of_the_silver_table(spark, small_tables):
    shown = silver_preview(spark, small_tables).collect()
    table = silver_table_scan(spark, small_tables)
    assert len(shown) == min(10, table.count()) and {tuple(r) for r in shown} <= {tuple(r) for r in table.collect()}


def test_held_out_figures_are_written(spark):
    path = write_held_out(spark, "figures", {"model_mae": 1.5, "baseline_mae": None})
    assert {r.measure: r.value for r in spark.read.schema("measure string, value string").json(path).collect()} == {"model_mae": "1.5", "baseline_mae": None}
