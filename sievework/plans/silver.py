"""Bronze to silver: the composed job over one landing file.

A run resolves its input, run date and current year once, types the file by
its dataset contract, tags and routes every row, computes the run's metrics
in one aggregate (which is also where a surplus-field line fails the read),
and only then writes the clean table, the run's quarantine directory and its
metrics report. A dry run stops after the metrics and writes nothing.

The input lines are immutable, so the three writes re-read the same rows and
describe the same run; each scan reads only the contract columns.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievework.operators.contract import Contract, apply_contract
from sievework.operators.metrics import report_frame, report_rows, run_metrics
from sievework.operators.presets import PRESETS, VEHICLE_RULES, VEHICLES
from sievework.operators.quality import (
    QualityResult,
    Rule,
    apply_quality_rules,
    current_year,
    possible_reasons,
    tag_reasons,
)
from sievework.sinks.files import write_metrics_csv, write_run_directory, write_table
from sievework.sources.csv_files import latest_csv, read_csv_strings
from sievework.sources.landing import Landing, resolve_latest

ISO_DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


@dataclass(frozen=True)
class SilverLayout:
    """Where a dataset version's outputs live under one storage root."""

    root: str
    dataset: str
    version: str

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/{self.dataset}/{self.version}"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/silver_quarantine/{self.dataset}/{self.version}"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics/silver/{self.dataset}/{self.version}"


def check_run_date(run_date: str | None) -> str:
    """Default to today; require an ISO ``YYYY-MM-DD`` date before any write."""
    if run_date is None:
        return _dt.date.today().isoformat()
    if not isinstance(run_date, str) or not ISO_DATE.match(run_date):
        raise ValueError(f"run_date must be an ISO date (YYYY-MM-DD), got {run_date!r}")
    _dt.date.fromisoformat(run_date)
    return run_date


def typed_file(landing: Landing, contract: Contract, file_id: int, keep_position: bool = False) -> DataFrame:
    """One landing file read as all-text, checked against the contract and typed."""
    raw = landing.file_frame(file_id, keep_position=keep_position)
    keep = ("file_id", "line_no") if keep_position else ()
    return apply_contract(raw, contract, keep=keep)


def typed_latest(
    landing: Landing, contract: Contract = VEHICLES, variant: str = "full", keep_position: bool = False
) -> DataFrame:
    info = resolve_latest(landing, contract.dataset, variant)
    return typed_file(landing, contract, info.file_id, keep_position)


def quality_latest(
    landing: Landing,
    run_date: str = "2026-02-27",
    year: int | None = 2026,
    variant: str = "full",
    contract: Contract = VEHICLES,
    rules: tuple[Rule, ...] = VEHICLE_RULES,
    keep_position: bool = False,
) -> QualityResult:
    typed = typed_latest(landing, contract, variant, keep_position)
    return apply_quality_rules(typed, rules, check_run_date(run_date), year)


def run_silver(
    landing: Landing,
    root: str,
    dataset: str = "vehicles",
    version: str = "v1",
    run_date: str | None = None,
    variant: str = "full",
    year: int | None = None,
    dry_run: bool = False,
    file_id: int | None = None,
) -> DataFrame:
    """Run one dataset's bronze-to-silver job; returns the metrics report rows.

    Reads the newest CSV of ``<dataset>/<variant>`` (or ``file_id``). Side
    outputs: the clean rows replace the whole silver table partitioned by
    ``run_date`` (earlier dates disappear); the quarantined rows replace
    ``run_date=<d>`` of the quarantine root (other dates stay); the report
    replaces ``run_date=<d>`` of the metrics root. Discarded rows are counted
    but never written.
    """
    key = (dataset, version)
    if key not in PRESETS:
        raise ValueError(f"No silver job for silver/{dataset}/{version}")
    d = check_run_date(run_date)
    fid = file_id if file_id is not None else resolve_latest(landing, dataset, variant).file_id
    return publish_run(landing.file_frame(fid), root, dataset, version, d, year, dry_run)


def publish_run(
    raw: DataFrame,
    root: str,
    dataset: str,
    version: str,
    run_date: str,
    year: int | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """Type, tag, count and publish one raw all-text frame; returns the report.

    The metrics aggregate runs first, so a contract or surplus-field failure
    stops the run before anything is written.
    """
    contract, rules = PRESETS[(dataset, version)]
    d = check_run_date(run_date)
    y = current_year() if year is None else year
    result = apply_quality_rules(apply_contract(raw, contract), rules, d, y)
    metrics = run_metrics(result.tagged, possible_reasons(rules))
    report = report_frame(raw.sparkSession, report_rows(metrics, d))
    if dry_run:
        return report
    layout = SilverLayout(root, dataset, version)
    write_table(result.clean, layout.silver, ("run_date",))
    write_run_directory(result.quarantine, layout.quarantine, d)
    write_metrics_csv(report, layout.metrics, d)
    return report


def run_silver_csv(
    spark,
    bronze_root: str,
    root: str,
    dataset: str = "vehicles",
    version: str = "v1",
    run_date: str | None = None,
    variant: str = "full",
    year: int | None = None,
    dry_run: bool = False,
) -> DataFrame:
    """The same job reading real CSV exports from ``<bronze_root>/<dataset>/<variant>``."""
    if (dataset, version) not in PRESETS:
        raise ValueError(f"No silver job for silver/{dataset}/{version}")
    d = check_run_date(run_date)
    path = latest_csv(spark, f"{bronze_root.rstrip('/')}/{dataset}/{variant}")
    return publish_run(read_csv_strings(spark, path), root, dataset, version, d, year, dry_run)


def dispatch(
    landing: Landing,
    root: str,
    dataset: str = "vehicles",
    version: str = "v1",
    variant: str = "full",
    run_date: str | None = None,
    dry_run: bool = False,
    year: int | None = None,
) -> DataFrame:
    """Start the silver job a run request names, or refuse it before any I/O.

    Only ``vehicles/v1`` is served by this entry point.
    """
    if (dataset, version) != ("vehicles", "v1"):
        raise ValueError(f"Unknown silver job: silver/{dataset}/{version}")
    return run_silver(landing, root, dataset, version, run_date, variant, year, dry_run)


def file_quality(
    lines: DataFrame,
    run_date: str | F.Column,
    year: int,
    contract: Contract = VEHICLES,
    rules: tuple[Rule, ...] = VEHICLE_RULES,
    keep: tuple[str, ...] = ("file_id", "line_no"),
) -> DataFrame:
    """Type and tag the lines of many accepted files in one pass.

    ``lines`` are raw line-table rows of files whose header carries every
    contract name with exact case, so the contract columns bind directly;
    their missing-value tokens are mapped here. ``run_date`` may
    be a column (for instance each file's arrival date) listed in ``keep``.
    """
    typed = apply_contract(lines, contract, keep=keep, map_tokens=True)
    return tag_reasons(typed, rules, run_date, year)
