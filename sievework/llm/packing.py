"""Pack documents into sequences of equal length: concatenate all, then cut.

The first pass encodes each partition and notes where its documents begin
within it. Prefix sums over the partitions' totals turn these into offsets in
one long row of tokens. The second pass cuts the row at fixed distances; a
document that crosses a cut becomes several pieces. Only the last sequence is
shorter than the others.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievework.llm.storage import stored
from sievework.llm.tokens import tokenizer

#: Documents encoded or cut at once.
ROWS = 500


def encode_partitions(docs: DataFrame, tokenizer_path: str, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """``part, id, start, length, ids``: each document's tokens with its end token, and where they begin in their partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at, coder = TaskContext.get().partitionId(), 0, tokenizer(tokenizer_path)
        end = np.array([end_id], coder.width).tobytes()
        for whole in batches:
            for k in range(0, whole.num_rows, ROWS):
                batch = whole.slice(k, ROWS)
                ids = [tokens + end for tokens in coder.encode(batch.column(1).to_pylist())]
                lengths = np.array([len(x) // coder.width.itemsize for x in ids], np.int64)
                starts = at + np.cumsum(lengths) - lengths
                at += int(lengths.sum())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ids), part, np.int64)), batch.column(0), pa.array(starts), pa.array(lengths), pa.array(ids, pa.binary())], names=names
                )
        coder.forget()  # the worker lives on, and later steps need the room

    names = ["part", "id", "start", "length", "ids"]
    return docs.select(id_col, text_col).mapInArrow(run, f"part long, id {dict(docs.dtypes)[id_col]}, start long, length long, ids binary")


def pack(
    docs: DataFrame, tokenizer_path: str, end_id: int, sequence_length: int = 2048, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = True
) -> DataFrame:
    """One row per piece: ``id_col, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and, if wanted, its ``ids``.

    ``start`` counts the document's tokens before the piece, ``offset`` those before it in its sequence.
    ``ids`` holds little-endian 32-bit numbers, and ``ids_crc32`` is their checksum. A null or empty text
    is its end token alone. Repeated rows and ids are packed as often as they occur.
    """
    tokens = stored(encode_partitions(docs, tokenizer_path, end_id, id_col, text_col), "token-partitions")
    totals = tokens.groupBy("part").agg(F.sum("length").alias("total"))
    before = F.sum("total").over(Window.orderBy("part")) - F.col("total")  # one row for each partition
    # With one row for each partition the totals are small at any size, and the tokens needn't move.
    placed = tokens.join(F.broadcast(totals.select("part", before.alias("base"))), "part").select("id", (F.col("base") + F.col("start")).alias("at"), "ids")
    width = tokenizer(tokenizer_path).width

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, ROWS) for whole in batches for k in range(0, whole.num_rows, ROWS)):
            rows, source = [], []
            for i, (at, raw) in enumerate(zip(batch.column(1).to_pylist(), batch.column(2), strict=True)):
                ids = np.frombuffer(raw.as_buffer(), width).astype("<u4")
                cuts = [0, *range(sequence_length - at % sequence_length, len(ids), sequence_length), len(ids)]
                for a, b in zip(cuts, cuts[1:]):
                    piece = ids[a:b].tobytes()
                    rows.append((a, b - a, zlib.crc32(piece), len(ids), (at + a) // sequence_length, (at + a) % sequence_length, piece if with_ids else None))
                    source.append(i)
            columns = list(zip(*rows)) if rows else [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(source, pa.int64())), *(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.binary())], names=names
            )

    names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]
    kind = dict(docs.dtypes)[id_col]
    pieces = placed.mapInArrow(run, f"id {kind}, {', '.join(f'{n} long' for n in names[1:7])}, ids binary").withColumnRenamed("id", id_col)
    return pieces if with_ids else pieces.drop("ids")
