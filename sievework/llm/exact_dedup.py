"""Exact deduplication behind a two-pass Bloom filter.

The first pass counts how many rows fall into each cell of a Bloom filter with
two hash functions and keeps the cells that were hit more than once. In the
second pass, a row with a cell that was hit once cannot have a copy: it goes
straight to the output. Only the other rows are shuffled and compared exactly.

A filter has a fixed largest size. More rows than it can tell apart are dealt
into slices by their keys' hashes, and each slice gets a filter of its own.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from sievework.llm.storage import stored
from sievework.session import fresh_root

HASHES = 2
WORD_BITS = 64
#: Cells of one hash function. The largest filter has HASHES * MAX_CELLS / WORD_BITS rows, two million, and may be broadcast.
MIN_CELLS, MAX_CELLS = 1 << 16, 1 << 26
#: With so many cells a row at least, 1.4 % of rows without a copy are flagged at most.
LEAST_CELLS = 8


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z and nothing else."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _cell(key: Column, number: int, cells: int) -> Column:
    return F.pmod(F.xxhash64(key, F.lit(number)), F.lit(cells))


def repeated_cells(keys: DataFrame, key: str, cells: int) -> DataFrame:
    """Filter words ``(number, word, bits)`` with a bit for each cell that two or more rows fall into."""
    hit = keys.select(
        F.explode(F.array(*[F.struct(F.lit(i).alias("number"), _cell(F.col(key), i, cells).alias("cell")) for i in range(HASHES)])).alias("h")
    ).select("h.*")
    return (
        hit.groupBy("number", "cell").count().filter("count > 1")
        .groupBy("number", F.floor(F.col("cell") / WORD_BITS).alias("word"))
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(cell % {WORD_BITS} as int))")).alias("bits"))
    )


def flag_possible_repeats(df: DataFrame, key: str, flag: str = "may_repeat", max_cells: int = MAX_CELLS) -> DataFrame:
    """Add a boolean column that is false only where no other row has the same ``key``.

    ``df`` is read twice. Where it has more rows than one filter can tell apart, it is first written
    in slices, without a shuffle, and the slices are flagged in turn, so one filter is in memory at a time.
    """
    rows = df.count()
    slices = max(1, math.ceil(LEAST_CELLS * rows / max_cells))
    cells = min(max_cells, max(MIN_CELLS, 1 << (32 * rows // slices).bit_length()))
    if slices == 1:
        return _flag_slice(df, key, flag, cells)
    dealt, flagged = (fresh_root(df.sparkSession, name) for name in ("bloom-slices", "bloom-flagged"))
    df.withColumn("_slice", F.pmod(F.xxhash64(key, F.lit(HASHES)), F.lit(slices))).write.partitionBy("_slice").parquet(dealt)
    for i in range(slices):
        part = df.sparkSession.read.schema(StructType([*df.schema, StructField("_slice", LongType())])).parquet(dealt).filter(F.col("_slice") == i).drop("_slice")
        _flag_slice(part, key, flag, cells).write.parquet(f"{flagged}/{i}")
    return df.sparkSession.read.schema(StructType([*df.schema, StructField(flag, BooleanType())])).parquet(f"{flagged}/*")


def _flag_slice(df: DataFrame, key: str, flag: str, cells: int) -> DataFrame:
    words = stored(repeated_cells(df, key, cells), "bloom")
    flagged, hits = df, []
    for i in range(HASHES):
        cell = _cell(F.col(key), i, cells)
        side = words.filter(F.col("number") == i).select(F.col("word").alias(f"_word{i}"), F.col("bits").alias(f"_bits{i}"))
        flagged = flagged.join(F.broadcast(side), F.floor(cell / WORD_BITS) == F.col(f"_word{i}"), "left")
        bit = F.call_function("shiftright", F.coalesce(f"_bits{i}", F.lit(0).cast("long")), (cell % WORD_BITS).cast("int"))
        hits.append(bit.bitwiseAND(F.lit(1)) == 1)
    helpers = [f"_{part}{i}" for i in range(HASHES) for part in ("word", "bits")]
    return flagged.withColumn(flag, hits[0] & hits[1]).drop(*helpers)


def duplicate_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; null counts as empty. The largest id
    of each group stays; a null id stays only where the group has no other. Rows that repeat both id
    and text share one verdict. An empty table gives an empty result.
    """
    slim = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.sha2(F.encode(lower_ascii(F.coalesce(F.col(text_col), F.lit(""))), "UTF-8"), 256).alias("text_sha256"),
        ),
        "text-hashes",
    )
    flagged = flag_possible_repeats(slim, "text_sha256")
    single = flagged.filter(~F.col("may_repeat")).select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    maybe = flagged.filter("may_repeat").select("id", "text_sha256")
    groups = maybe.groupBy("text_sha256").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    compared = maybe.join(groups, "text_sha256").select("id", "keep_id", "group_size", "text_sha256")
    return single.union(compared).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one row of each group of equal texts, the one with the largest id.

    Every column is kept as it is. Rows that may have a copy are reduced to one per group before they
    are shuffled, so a group of any size costs one row per task.
    """
    # Equal after lower-casing A-Z implies equal after full lower-casing, which is cheaper to hash.
    keyed = docs.withColumn("_key", F.xxhash64(F.lower(F.coalesce(F.col(text_col), F.lit("")))))
    flagged = flag_possible_repeats(keyed, "_key", "_may_repeat").drop("_key")
    single = flagged.filter(~F.col("_may_repeat")).select(*docs.columns)
    best = (
        flagged.filter("_may_repeat")
        .groupBy(F.sha2(F.encode(lower_ascii(F.coalesce(F.col(text_col), F.lit(""))), "UTF-8"), 256).alias("_sha"))
        .agg(F.max_by(F.struct(*docs.columns), F.struct(F.col(id_col).isNotNull(), F.col(id_col))).alias("_row"))
    )
    return single.unionByName(best.select("_row.*"))
