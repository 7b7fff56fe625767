"""Column contracts: check, project, rename and type a raw all-text frame.

A dataset is described by data, not code: the raw header names it requires,
their snake_case targets, and how each target is typed. ``apply_contract``
turns a raw frame into the typed frame in one projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sievework.functions.text import coerce_integer, map_null_tokens, normalize_time, parse_crash_date, trim_whitespace

TEXT, INTEGER, DATE, TIME = "text", "integer", "date", "time"


@dataclass(frozen=True)
class ContractField:
    source: str
    target: str
    kind: str = TEXT


@dataclass(frozen=True)
class Contract:
    dataset: str
    version: str
    fields: tuple[ContractField, ...]

    @property
    def required(self) -> list[str]:
        return [f.source for f in self.fields]

    @property
    def targets(self) -> list[str]:
        return [f.target for f in self.fields]


def missing_columns(columns: list[str], required: list[str]) -> list[str]:
    """Required names absent from ``columns``, exact case, in required order."""
    present = set(columns)
    return [c for c in required if c not in present]


def require_columns(df: DataFrame, required: list[str], what: str = "Bronze CSV") -> DataFrame:
    """Fail while building the plan when a required column is absent.

    Names are compared with exact case against the frame's own column names,
    because Spark's resolver would otherwise match ``unique_id`` to
    ``UNIQUE_ID``.
    """
    missing = missing_columns(df.columns, required)
    if missing:
        raise KeyError(f"Missing required columns in {what}: {missing}")
    return df


def typed_value(kind: str, raw: Column) -> Column:
    text = trim_whitespace(raw)
    if kind == INTEGER:
        return coerce_integer(text)
    if kind == DATE:
        return parse_crash_date(text)
    if kind == TIME:
        return normalize_time(text)
    return text


def select_rename(df: DataFrame, contract: Contract, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep the contract columns in order under their target names (no typing)."""
    return df.select(*[F.col(c) for c in keep], *[F.col(f.source).alias(f.target) for f in contract.fields])


def apply_contract(df: DataFrame, contract: Contract, keep: tuple[str, ...] = (), map_tokens: bool = False) -> DataFrame:
    """Check, project, rename, trim and type a raw all-text frame.

    ``keep`` names extra columns (such as ``file_id`` and ``line_no``) that
    pass through untouched ahead of the contract columns. ``map_tokens``
    maps the missing-value tokens of the contract columns first, for lines
    taken straight from a line table rather than through the file reader.
    """
    require_columns(df, contract.required)

    def source(name: str) -> Column:
        return map_null_tokens(F.col(name)) if map_tokens else F.col(name)

    typed = [typed_value(f.kind, source(f.source)).alias(f.target) for f in contract.fields]
    return df.select(*[F.col(c) for c in keep], *typed)


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip surrounding white space from every string column, in one projection."""
    return df.select(
        *[
            trim_whitespace(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "string" else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def stamp_run_date(df: DataFrame, run_date: str | Column) -> DataFrame:
    value = F.lit(run_date) if isinstance(run_date, str) else run_date
    return df.withColumn("run_date", value)
