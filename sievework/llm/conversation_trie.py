"""The prefix tree of all conversations: what they share, turn by turn.

Conversations that begin alike share a path from the root. Each node tells how many conversations pass through it
and how many characters a cache of common beginnings would save below it.

Texts are read once and become two 64-bit codes for each turn. A conversation's first d turns are known by the
exclusive or of the codes of its turns, each taken with its place; that can be summed in any grouping, so a
conversation that holds a large part of all turns is numbered and coded in blocks by many tasks. Only nodes that
several conversations share enter the tree contraction: below any other there is a single path.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sievework.llm.storage import stored
from sievework.llm.tree_contraction import subtree_totals

#: Turns of one conversation that are coded together, and ids of conversations that are hashed as one piece.
BLOCK = 4096


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, code_a, code_b, n_chars``: every turn's place in its conversation from 1, and codes of its role and text.

    Turns follow ``turn``, null first; equal ones follow their codes. A null role or text is empty. Rows without a
    ``conv_id`` are left out. ``n_chars`` is the length of the text.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    codes = conversations.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("code_a"), F.xxhash64(text, F.lit(1), role).alias("code_b"), F.length(text).cast("long").alias("n_chars")
    )
    codes = stored(codes.withColumn("row", F.monotonically_increasing_id()), "turn-codes")
    order = ["turn", "code_a", "code_b", "row"]
    ranges = int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = stored(codes.repartitionByRange(ranges, "conv_id", *order).withColumn("range", F.spark_partition_id()), "turn-ranges")
    earlier = Window.partitionBy("conv_id").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("conv_id", "range").count().select("conv_id", "range", F.sum("count").over(earlier).alias("before"))
    within = F.row_number().over(Window.partitionBy("conv_id", "range").orderBy(*order))
    placed = ranged.withColumn("within", within).join(before.filter("before is not null"), ["conv_id", "range"], "left")
    return placed.select("conv_id", (F.col("within") + F.coalesce("before", F.lit(0))).alias("place"), "code_a", "code_b", "n_chars")


def _prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id, depth, a, b, up_a, up_b, n_chars``: the code of each conversation's first ``depth`` turns, and of one less."""
    turn_a, turn_b = F.xxhash64("place", "code_a", "code_b"), F.xxhash64("code_b", "place", "code_a")
    coded = turns.select("conv_id", F.col("place").cast("long").alias("depth"), F.expr(f"place div {BLOCK}").alias("block"), turn_a.alias("turn_a"), turn_b.alias("turn_b"), "n_chars")
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = coded.groupBy("conv_id", "block").agg(F.bit_xor("turn_a").alias("a"), F.bit_xor("turn_b").alias("b"))
    before = blocks.select("conv_id", "block", F.bit_xor("a").over(earlier).alias("before_a"), F.bit_xor("b").over(earlier).alias("before_b")).filter("before_a is not null")
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    running = coded.select("*", F.bit_xor("turn_a").over(so_far).alias("a"), F.bit_xor("turn_b").over(so_far).alias("b")).join(before, ["conv_id", "block"], "left")
    a = F.col("a").bitwiseXOR(F.coalesce("before_a", F.lit(0)))
    b = F.col("b").bitwiseXOR(F.coalesce("before_b", F.lit(0)))
    return running.select("conv_id", "depth", a.alias("a"), b.alias("b"), a.bitwiseXOR(F.col("turn_a")).alias("up_a"), b.bitwiseXOR(F.col("turn_b")).alias("up_b"), "n_chars")


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The hash of each node's list, whose pieces follow each other, maybe over several batches."""
    node, digest = None, None
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    for batch in batches:
        done = []
        for a, b, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if node != (a, b):
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(piece.encode())
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], schema=schema)
    if node:
        yield pa.RecordBatch.from_pylist([{"a": node[0], "b": node[1], "ends_sha256": digest.hexdigest()}], schema=schema)


def _ends(prefixes: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """``a, b, ends_sha256`` of the nodes at which conversations end. Ids are put together in pieces before one task hashes a node's list."""
    whole = prefixes.groupBy("conv_id").agg(*[F.bit_xor(F.col(c).bitwiseXOR(F.col(f"up_{c}"))).alias(c) for c in ("a", "b")])
    ends = conv_ids.join(whole, "conv_id", "left").select("conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("a", "b")])
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string"))
    pieces = ends.groupBy("a", "b", F.floor(F.col("conv_id") / BLOCK).alias("piece")).agg(F.array_join(ids, ",").alias("ids"))
    return pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece").select("a", "b", "ids").mapInArrow(_hash_lists, "a long, b long, ends_sha256 string")


def prefix_tree(turns: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """One row per distinct beginning of the numbered ``turns``: the columns of ``conversation_trie``.

    ``conv_ids`` names every conversation (``conv_id``, whole numbers, each once), those without turns too.
    """
    prefixes = stored(_prefixes(turns), "turn-prefixes")
    below = prefixes.groupBy("a", "b", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b"), F.min("n_chars").alias("n_chars")
    )
    root = conv_ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).filter("n_convs > 0").select(
        F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"), F.lit(0).cast("long").alias("depth"), "conv_id", "n_convs",
        F.lit(None).cast("long").alias("up_a"), F.lit(None).cast("long").alias("up_b"), F.lit(0).cast("long").alias("n_chars"),
    )
    key = F.struct("a", "b").alias("id")
    up = F.when(F.col("depth") > 0, F.struct(F.col("up_a").alias("a"), F.col("up_b").alias("b"))).alias("parent")
    nodes = stored(below.unionByName(root).select(key, up, "depth", "conv_id", "n_convs", "n_chars"), "trie-nodes")
    children = nodes.filter("parent is not null").groupBy(F.col("parent").alias("id")).agg(
        F.count(F.lit(1)).alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("single")
    )
    counted = stored(nodes.join(children, "id", "left").fillna(0, ["n_children", "single"]), "trie-children")
    # Below a node of one conversation lies one leaf and nothing is shared, so those need no contraction.
    leaves = F.when(F.col("n_children") == 0, 1).otherwise(F.col("single"))
    shared = counted.filter("n_convs > 1").select("id", "parent", leaves.alias("n_leaves"), ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved_tokens"))
    totals = subtree_totals(shared, ["n_leaves", "saved_tokens"])
    ends = _ends(prefixes, conv_ids).select(F.struct("a", "b").alias("id"), "ends_sha256")
    parents = nodes.select(F.col("id").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return counted.join(totals, "id", "left").join(ends, "id", "left").join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """The prefix tree of a table of turns (``conv_id, turn, role, text``), one row per node.

    A node is a distinct sequence of first turns; the root, of depth 0, has none. ``conv_id`` is the smallest of
    the ``n_convs`` conversations that begin so, ``parent_conv_id`` that of the parent (null for the root).
    ``n_leaves`` counts childless nodes and ``saved_tokens`` sums ``(n_convs - 1) * characters of the last turn``,
    both over the node's subtree with itself. ``ends_sha256`` hashes the rising, comma-joined ids of the
    conversations that end here.

    Turns follow ``turn``, null first; a null role or text is empty; repeated rows are turns of their own. Rows
    without a ``conv_id`` are left out. An empty table has no nodes. Other columns are ignored.
    """
    conv_ids = conversations.filter("conv_id is not null").select("conv_id").distinct()
    return prefix_tree(number_turns(conversations), conv_ids)
