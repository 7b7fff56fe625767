"""File-level checks of landing files against the read rules and a contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievework.operators.contract import Contract
from sievework.sources.landing import SURPLUS_COLUMN, Landing, is_csv_candidate


def line_stats(lines: DataFrame) -> DataFrame:
    """Per file: all lines, and lines with a surplus field value."""
    if SURPLUS_COLUMN in lines.columns:
        surplus = F.col(SURPLUS_COLUMN)
        has_surplus = surplus.isNotNull() & (surplus != "")
    else:
        has_surplus = F.lit(False)
    return lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(has_surplus).alias("surplus_lines"),
    )


def validate_files(landing: Landing, contract: Contract) -> DataFrame:
    """One row per landing file of the contract's dataset, accepted or not.

    A file is accepted when it is a CSV candidate, its header carries every
    contract name with exact case, and none of its lines has a surplus value.
    """
    return validate(landing.folder_files(contract.dataset), landing.lines(contract.dataset), contract)


def validate(files: DataFrame, lines: DataFrame, contract: Contract) -> DataFrame:
    """File-level verdicts for a listing and the lines that arrived for it."""
    names = F.split(F.col("header_line"), ",", -1)
    required = F.array(*[F.lit(c) for c in contract.required])
    missing = F.when(
        F.col("header_line").isNotNull(), F.filter(required, lambda c: ~F.array_contains(names, c))
    )
    stats = line_stats(lines)
    out = files.join(stats, "file_id", "left").select(
        "file_id",
        "file_name",
        is_csv_candidate("file_name").alias("is_csv"),
        missing.alias("missing_columns"),
        F.coalesce(F.col("surplus_lines"), F.lit(0)).cast("bigint").alias("surplus_lines"),
        F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
        "variant",
        "modified_at",
    )
    accepted = F.col("is_csv") & F.coalesce(F.size("missing_columns") == 0, F.lit(False)) & (F.col("surplus_lines") == 0)
    return out.withColumn("accepted", accepted)


def rejection_reasons() -> F.Column:
    """Why a validated file was rejected, as a list of short texts."""
    parts = F.array(
        F.when(~F.col("is_csv"), F.lit("not a CSV export")),
        F.when(F.col("missing_columns").isNull(), F.lit("no header")),
        F.when(F.size("missing_columns") > 0, F.concat(F.lit("missing columns: "), F.array_join("missing_columns", ","))),
        F.when(F.col("surplus_lines") > 0, F.concat(F.lit("lines with surplus fields: "), F.col("surplus_lines").cast("string"))),
    )
    return F.filter(parts, lambda x: x.isNotNull())


def accepted_files(landing: Landing, contract: Contract, variants: tuple[str, ...] | None = None) -> list:
    """Listing rows of accepted files, in arrival order (time, then name).

    The result is file metadata, one row per file, small enough for the
    driver; the checks themselves run as one aggregate over the lines.
    """
    v = validate_files(landing, contract).where(F.col("accepted"))
    if variants is not None:
        v = v.where(F.col("variant").isin(*variants))
    return v.select("file_id", "file_name", "variant", "modified_at", "lines").orderBy("modified_at", "file_name").collect()


def lines_of(landing: Landing, dataset: str, file_ids: list[int]) -> DataFrame:
    """Raw lines of the given files; the id list reaches the Parquet scan as a filter.

    Fields still carry the missing-value tokens: type them with
    ``apply_contract(..., map_tokens=True)`` or clean them with ``clean_text``.
    """
    return landing.lines(dataset).where(F.col("file_id").isin(*file_ids) if file_ids else F.lit(False))
