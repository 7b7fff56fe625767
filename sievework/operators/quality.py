"""Ordered data-quality rules, reason tagging and three-way routing.

A rule names a reason code, a severity and a predicate. All rules of a
dataset are evaluated in one projection: the reasons of a row are joined with
``;`` in rule order (``""`` when none fires), a row is discarded when any
discard-severity rule fires, quarantined when any other rule fires, and clean
otherwise. Routes are disjoint and cover every row: each predicate is reduced
to true or false before routing, so a NULL never drops a row.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARANTINE, DISCARD = "quarantine", "discard"
CLEAN = "clean"
ROUTE_COLUMNS = ("dq_reasons", "run_date", "route")


@dataclass(frozen=True)
class RuleContext:
    columns: tuple[str, ...]
    current_year: int


@dataclass(frozen=True)
class Rule:
    """One quality rule.

    ``build`` gets the frame's columns and the run parameters and returns the
    reason code and predicate to evaluate, or ``None`` when the rule does not
    apply to this frame.
    """

    reasons: tuple[str, ...]
    severity: str
    build: Callable[[RuleContext], tuple[str, Column] | None]


def year_range_rule(column: str, reason: str, missing_reason: str, low: int = 1900) -> Rule:
    """Reason when the year is NULL, below ``low`` or above the current year + 1.

    When the column is absent every row gets ``missing_reason``.
    """

    def build(ctx: RuleContext):
        if column not in ctx.columns:
            return missing_reason, F.lit(True)
        c = F.col(column)
        return reason, c.isNull() | (c < F.lit(low)) | (c > F.lit(ctx.current_year + 1))

    return Rule((reason, missing_reason), QUARANTINE, build)


def required_keys_rule(columns: tuple[str, ...], reason: str, severity: str = DISCARD) -> Rule:
    """Reason when any key column is NULL; applies only when all keys exist."""

    def build(ctx: RuleContext):
        if any(c not in ctx.columns for c in columns):
            return None
        pred = F.lit(False)
        for c in columns:
            pred = pred | F.col(c).isNull()
        return reason, pred

    return Rule((reason,), severity, build)


def not_null_rule(column: str, reason: str, severity: str = QUARANTINE) -> Rule:
    """Reason when a typed column is NULL (for instance, text that did not parse)."""

    def build(ctx: RuleContext):
        if column not in ctx.columns:
            return reason, F.lit(True)
        return reason, F.col(column).isNull()

    return Rule((reason,), severity, build)


def current_year() -> int:
    return _dt.date.today().year


def tag_reasons(
    df: DataFrame,
    rules: tuple[Rule, ...],
    run_date: str | Column,
    year: int | None = None,
) -> DataFrame:
    """Add ``dq_reasons``, ``run_date`` and ``route`` to every row.

    Existing columns of those names are replaced; all other columns pass
    through unchanged.
    """
    ctx = RuleContext(tuple(df.columns), current_year() if year is None else year)
    fired, discard = [], F.lit(False)
    for rule in rules:
        built = rule.build(ctx)
        if built is None:
            continue
        reason, pred = built
        hit = F.coalesce(pred, F.lit(False))
        fired.append(F.when(hit, F.lit(reason)))
        if rule.severity == DISCARD:
            discard = discard | hit
    reasons = F.concat_ws(";", *fired) if fired else F.lit("")
    date = F.lit(run_date) if isinstance(run_date, str) else run_date
    base = df.drop(*[c for c in ROUTE_COLUMNS if c in df.columns])
    return base.select(
        "*",
        reasons.alias("dq_reasons"),
        date.alias("run_date"),
        F.when(discard, F.lit(DISCARD)).when(reasons != "", F.lit(QUARANTINE)).otherwise(F.lit(CLEAN)).alias("route"),
    )


def possible_reasons(rules: tuple[Rule, ...]) -> tuple[str, ...]:
    out: list[str] = []
    for rule in rules:
        for r in rule.reasons:
            if r not in out:
                out.append(r)
    return tuple(out)


def route_clean(tagged: DataFrame) -> DataFrame:
    """Rows with no reason, without the reason and route columns."""
    return tagged.where(F.col("route") == CLEAN).drop("dq_reasons", "route")


def route_quarantine(tagged: DataFrame) -> DataFrame:
    """Rows with a reason that are not discarded, with their reasons."""
    return tagged.where(F.col("route") == QUARANTINE).drop("route")


def route_discard(tagged: DataFrame) -> DataFrame:
    """Rows marked for discard, with all their reasons."""
    return tagged.where(F.col("route") == DISCARD).drop("route")


@dataclass
class QualityResult:
    """The tagged frame and its three routes; all are lazy views of one plan."""

    tagged: DataFrame
    run_date: str
    rules: tuple[Rule, ...]

    @property
    def clean(self) -> DataFrame:
        return route_clean(self.tagged)

    @property
    def quarantine(self) -> DataFrame:
        return route_quarantine(self.tagged)

    @property
    def discard(self) -> DataFrame:
        return route_discard(self.tagged)


def apply_quality_rules(
    df: DataFrame, rules: tuple[Rule, ...], run_date: str | None = None, year: int | None = None
) -> QualityResult:
    """Tag and route a typed frame; the run date defaults to today's ISO date."""
    d = run_date if run_date is not None else _dt.date.today().isoformat()
    return QualityResult(tag_reasons(df, rules, d, year), d, rules)
