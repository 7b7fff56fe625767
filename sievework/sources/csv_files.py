"""Readers of real CSV exports in a landing folder.

These read files on shared storage the way the landing tables were made:
every field as text, the header naming the columns, missing-value tokens as
NULL, quoted commas, doubled quotes and quoted newlines kept intact. An export
is one file or, when many tasks wrote it, a folder of part files, each with the
header.
"""

from __future__ import annotations

import itertools
import operator
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from sievework.functions.text import map_null_tokens


def latest_csv(spark: SparkSession, folder: str) -> str:
    """Path of the most recently modified ``*.csv`` directly inside ``folder``, a file or a folder of part files.

    A folder is as new as its newest part. Ties on modification time go to the alphabetically first name. Only the
    listing is read, never file contents. No match raises FileNotFoundError.
    """
    try:
        listing = (
            spark.read.format("binaryFile")
            .load(f"{folder.rstrip('/')}/*.csv")
            .groupBy(F.regexp_replace("path", r"(\.csv)/part-[^/]*$", "$1").alias("path"))
            .agg(F.max("modificationTime").alias("modified"))
            .orderBy(F.col("modified").desc(), F.col("path").asc())
            .limit(1)
            .collect()
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            listing = []
        else:
            raise
    if not listing:
        raise FileNotFoundError(f"No CSV found in {folder}")
    return listing[0].path


def _reader(spark: SparkSession):
    return (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def csv_header(spark: SparkSession, path: str) -> list[str]:
    return _reader(spark).csv(path).columns


def _open_blocks(lines: DataFrame) -> set[tuple[int, int]]:
    """File and beginning of the blocks that start inside a quoted field: an odd number of quotes stands before them."""
    quotes = F.sum(F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2
    odd = lines.groupBy("file", "block").agg(quotes.alias("odd")).orderBy("file", "block").collect()
    inside = set()
    for _, blocks in itertools.groupby(odd, lambda r: r.file):
        blocks = list(blocks)
        before = itertools.accumulate((r.odd for r in blocks), operator.xor, initial=0)
        inside |= {(r.file, r.block) for r, within in zip(blocks, before) if within}
    return inside


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the data records of a headered CSV as text, quoted newlines included; many tasks read a large file.

    Spark cuts a file into blocks at any newline. Whether a block begins inside a quoted field follows from the
    quotes in the blocks before it, so these are counted first (one number per block reaches the driver). Each task
    then joins the lines of its own records, and only a record that crosses a block's end is put together from
    pieces. Empty lines between records are skipped.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    text = text.select("value", F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"))
    inside = _open_blocks(text)

    def join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """``piece`` is 0 for a whole record, 1 for one's beginning and 2 for what follows of it in a later block."""
        block, held, piece, header = None, [], 0, False
        schema = pa.schema([("file", pa.int64()), ("block", pa.int64()), ("piece", pa.int32()), ("record", pa.string())])

        def told(rows: list[tuple[tuple[int, int], int, str]]) -> pa.RecordBatch:
            places, *rest = zip(*rows)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip([*zip(*places), *rest], schema)], schema=schema)

        for batch in batches:
            out = []
            quotes = pc.count_substring(batch.column(0), '"').to_numpy(zero_copy_only=False)
            places = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True)
            for line, n, at in zip(batch.column(0).to_pylist(), quotes, places, strict=True):
                if at != block:
                    if held:
                        out.append((block, piece or 1, "\n".join(held)))
                    block, held, header = at, [], at[1] == 0
                    piece = 2 if at in inside else 0
                    still_open = at in inside
                held.append(line)
                still_open ^= bool(n % 2)
                if not still_open:
                    record = "\n".join(held).removesuffix("\r")
                    if header and record:
                        header = False
                    elif record or piece:
                        out.append((block, piece, record))
                    held, piece = [], 0
            if out:
                yield told(out)
        if held:
            yield told([(block, piece or 1, "\n".join(held))])

    joined = text.mapInArrow(join_lines, "file long, block long, piece int, record string")
    if not inside:
        return joined.select("record")
    begun = F.count_if(F.col("piece") == 1).over(Window.partitionBy("file").orderBy("block", F.col("piece").desc()))
    crossing = joined.where("piece > 0").withColumn("begun", begun).groupBy("file", "begun").agg(F.array_sort(F.collect_list(F.struct("block", "record"))).alias("pieces"))
    return joined.where("piece = 0").select("record").unionByName(crossing.select(F.array_join("pieces.record", "\n").alias("record")))


def _fields(records: DataFrame, kinds: list[str]) -> DataFrame:
    """``f``: the fields ``c0, c1, ...`` of each record, read as the given types."""
    columns = ", ".join(f"c{k} {kind}" for k, kind in enumerate(kinds))
    options = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return records.select(F.from_csv("record", F.lit(columns), options).alias("f"))


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV with every column as text and null tokens as NULL.

    Columns come from the file's own header, in file order. A record with more fields than the header fails when it
    is read, whichever of them holds text; a bare trailing comma passes. Missing fields are NULL.
    """
    names = csv_header(spark, path)
    field_text = r'(?:"(?:[^"]|"")*+"[^,]*+|[^,"][^,]*+|)'
    surplus = F.regexp_extract("record", rf"^{field_text}(?:,{field_text}){{{len(names) - 1}}},([\s\S]*)$", 1)
    # Most records have no more commas than they should, and need no closer look.
    commas = F.length("record") - F.length(F.replace("record", F.lit(","), F.lit("")))
    failed = F.when((commas >= len(names)) & (surplus != ""), F.raise_error(F.lit(f"Surplus field values in {path}"))).otherwise(F.lit(True))
    parsed = _fields(csv_records(spark, path).where(failed), ["string"] * len(names))
    return parsed.select(*[map_null_tokens(F.col(f"f.c{k}")).alias(n) for k, n in enumerate(names)])


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headered CSV with the column types that Spark infers from all its values, for exploration.

    Types are inferred from single records, so that many tasks read a large file.
    """
    names, records = csv_header(spark, path), csv_records(spark, path)
    # Spark counts the columns in the first record; one of empty fields has no say in their types.
    widest = spark.sparkContext.parallelize([",".join(['""'] * len(names))], 1)
    inferred = _reader(spark).option("header", False).option("inferSchema", True).csv(widest.union(records.rdd.map(lambda r: r.record)))
    parsed = _fields(records, [kind for _, kind in inferred.dtypes])
    return parsed.select(*[F.col(f"f.c{k}").alias(n) for k, n in enumerate(names)])


def inferred_types(spark: SparkSession, path: str) -> DataFrame:
    """``column_name, inferred_type, values``: the type that each column of a CSV is read with, and how many values it has."""
    read = read_csv_inferred(spark, path)
    counts = read.agg(*[F.count(F.col(f"`{n}`")).alias(f"c{k}") for k, n in enumerate(read.columns)])
    rows = [F.struct(F.lit(n).alias("column_name"), F.lit(kind).alias("inferred_type"), F.col(f"c{k}").alias("values")) for k, (n, kind) in enumerate(read.dtypes)]
    return counts.select(F.inline(F.array(*rows)))
