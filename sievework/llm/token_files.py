"""Count the tokens of each document in flat token files.

A token file is nothing but numbers of fixed width; an end-of-document number
closes each document, and no index says where. Files are cut into blocks that
tasks read and search on their own. A document may cross any number of blocks:
the prefix maximum over the last separators before each block says where its
first document began, and prefix sums over the blocks' separators number the
documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sievework.llm.storage import broadcast_if_small, stored

BLOCK_TOKENS = 4 << 20


def _blocks(spark: SparkSession, folder: str, width: int, block_tokens: int) -> DataFrame:
    """``path, block, first, tokens``: the blocks of all files, from the listing alone."""
    listing = spark.read.format("binaryFile").load(folder).select("path", F.floor(F.col("length") / width).alias("all"))
    cut = listing.filter("all > 0").select("path", "all", F.explode(F.expr(f"sequence(0L, (all - 1) div {block_tokens})")).alias("block"))
    first = F.col("block") * block_tokens
    return cut.select("path", "block", first.alias("first"), F.least(F.lit(block_tokens), F.col("all") - first).alias("tokens"))


def block_starts(ends: DataFrame) -> DataFrame:
    """``path, block, documents, begin, is_last``: how many documents end before each block, and where its first one begins.

    All blocks of a file pass through one task here, so each is one small row without its separators.
    """
    last = F.element_at("ends", F.when(F.size("ends") > 0, F.lit(-1)).otherwise(F.lit(None)))
    in_file = Window.partitionBy("path").orderBy("block")
    before = in_file.rowsBetween(Window.unboundedPreceding, -1)
    return ends.select("path", "block", F.size("ends").alias("found"), last.alias("last")).select(
        "path", "block", F.coalesce(F.sum("found").over(before), F.lit(0)).alias("documents"),
        (F.coalesce(F.max("last").over(before), F.lit(-1)) + 1).alias("begin"), F.lead("block").over(in_file).isNull().alias("is_last"),
    )


def count_document_tokens(
    spark: SparkSession, folder: str, end_id: int, token_type: str = "<u2", block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """One row per document: ``path, document`` (from 0), ``first_token`` and ``n_tokens`` without its separator.

    Tokens after a file's last separator are a document too; documents of no tokens count, empty files
    have none. ``folder`` must be readable for tasks through Arrow's file systems.
    """
    kind = np.dtype(token_type)
    blocks = _blocks(spark, folder, kind.itemsize, block_tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block, first, tokens in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                store, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file:///") else path)
                with store.open_input_file(name) as file:
                    ids = np.frombuffer(file.read_at(tokens * kind.itemsize, first * kind.itemsize), kind)
                ends = first + np.flatnonzero(ids == end_id)
                yield pa.RecordBatch.from_pydict({"path": [path], "block": [block], "stop": [first + tokens], "ends": [ends]}, schema=found)

    found = pa.schema([("path", pa.string()), ("block", pa.int64()), ("stop", pa.int64()), ("ends", pa.list_(pa.int64()))])
    spread = blocks.repartition("path", "block")
    ends = stored(spread.mapInArrow(run, "path string, block long, stop long, ends array<long>"), "separators")
    summed = ends.join(broadcast_if_small(block_starts(ends)), ["path", "block"])
    # The file's end closes what its last separator leaves open.
    open_end = F.col("is_last") & (F.col("stop") > F.coalesce(F.array_max("ends") + 1, F.col("begin")))
    closed = summed.withColumn("ends", F.when(open_end, F.concat("ends", F.array("stop"))).otherwise(F.col("ends")))
    # Starts and ends lie side by side, so that no document's row holds those of others.
    begins = F.slice(F.concat(F.array("begin"), F.transform("ends", lambda e: e + 1)), F.lit(1), F.size("ends"))
    found = closed.select("path", "documents", F.posexplode(F.arrays_zip(begins.alias("begin"), F.col("ends").alias("end"))).alias("k", "d"))
    return found.select("path", (F.col("documents") + F.col("k")).alias("document"), F.col("d.begin").alias("first_token"), (F.col("d.end") - F.col("d.begin")).alias("n_tokens"))
