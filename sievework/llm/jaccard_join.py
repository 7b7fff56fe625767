"""Link documents whose sets of word shingles are alike, and group linked documents.

Candidates come from signatures. A document's shingles are ordered, the rare
ones first, and so few of them can be missing from a similar document that a
short prefix of that order must be shared. Rare shingles are signatures by
themselves. Where a document has too few of them, as copies of one text do or
texts made of common passages, the prefix is extended into the frequent
shingles, and neighbouring pairs of those are the signatures: a pair is far
rarer than its parts.

Why a signature is shared: let x and y be similar, with at most ``slack``
shingles of x missing from y, and let x's prefix end first in the common order.
A shared rare shingle of it is then in both prefixes. If there is none, x's
r rare ones are all missing, so at most ``slack - r`` frequent ones are, and
each breaks at most two neighbouring pairs. With those that y has in between,
at most ``2 * (slack - r) + 1`` pairs break, and the prefix holds one more.

Candidates are then compared exactly. A signature of a few documents gives
pairs. Documents around signatures of many are compared in blocks, first by
sketches and then by their sets, and a block yields only enough links to
connect what belongs together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sievework.llm.storage import broadcast_if_small, stored
from sievework.llm.words import Texts, chunks, mix
from sievework.operators.graph import connected_components

#: A shingle of so many texts is frequent, and a signature of more documents than that is compared in blocks.
FREQUENT = 16
#: The most frequent shingles that are sent to all tasks (8 MB). Others count as rare, which costs time, not links.
MAX_FREQUENT = 1 << 20
#: Shingles counted together, and how often one must occur among them to be reported.
COUNT_BLOCK, COUNT_LEAST = 6 << 20, 2
#: Shingles in one block of a comparison, and the least that each document counts as, so that a block holds at most 1,500.
BLOCK, LEAST = 1500 * 1400, 1400
#: Bits of the filter that picks texts to be read again (1 MB); an exact join follows it.
FILTER_BITS = 1 << 23
#: Bits of a set's sketch, 64 in each number; a set of more than twice as many shingles has a finer one besides.
SKETCH_BITS = 1024
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its shingles, A-Z lower-cased.

    A text with fewer than ``size`` words has its whole sequence as one shingle, one without words none.
    """
    for _, part in chunks(column):
        texts = Texts(part, lower=True)
        hashes, at = texts.windows(size)
        bounds = np.searchsorted(at, texts.first)
        for i, n in enumerate(np.diff(texts.first)):
            if n >= size:
                found = np.sort(hashes[bounds[i] : bounds[i + 1]])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            else:
                h = np.full(min(n, 1), n, np.uint64)
                for word in texts.hashes[texts.first[i] : texts.first[i + 1]]:
                    h = mix(h * _GOLD + word)
                yield h


def signatures(shingles: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """The signatures of one document; ``frequent`` is sorted."""

    def is_common(some: np.ndarray) -> np.ndarray:
        if not len(frequent):
            return np.zeros(len(some), bool)
        return frequent[np.minimum(np.searchsorted(frequent, some), len(frequent) - 1)] == some

    slack = (100 - percent) * len(shingles) // 100
    # Most texts have enough rare shingles among their first ones.
    for some in (shingles[: 2 * slack + 8], shingles):
        common = is_common(some)
        rare = some[~common]
        if len(rare) > slack:
            return rare[: slack + 1]
    often = shingles[common][: 2 * (slack - len(rare)) + 3]
    return np.concatenate([rare, mix(often[:-1] * _GOLD + mix(often[1:]))])


def sketch(mixed: np.ndarray, bits: int = SKETCH_BITS) -> np.ndarray:
    """Whether the number of shingles in each of ``bits`` cells is odd, as 64-bit numbers, from their mixed hashes.

    Where two sketches differ, so do the sets: the bits that differ are no more than the shingles that
    only one of both has. The halves of a sketch, combined by exclusive or, are the sketch of half as many bits.
    """
    cells = (mixed & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(cells, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def fine_bits(n: int) -> int:
    """Bits enough to tell apart sets of ``n`` shingles: a power of two, at least half of ``n``."""
    return max(SKETCH_BITS, 1 << (max(n - 1, 1) // 2).bit_length())


def frequent_shingles(docs: DataFrame, text_col: str, size: int) -> np.ndarray:
    """The shingles that occur in many texts, most frequent first up to MAX_FREQUENT, then sorted."""

    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        values = np.concatenate(found)
        values.sort()
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)
        counts = np.diff(np.concatenate([starts, [len(values)]]))
        often = counts >= COUNT_LEAST
        return pa.RecordBatch.from_arrays([pa.array(values[starts[often]].view(np.int64)), pa.array(counts[often])], names=["shingle", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, total = [], 0
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), size):
                found.append(shingles)
                total += len(shingles)
                if total >= COUNT_BLOCK:
                    yield counted(found)
                    found, total = [], 0
        if found:
            yield counted(found)

    counts = docs.select(text_col).mapInArrow(run, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    top = counts.filter(F.col("n") > FREQUENT).orderBy(F.desc("n"), "shingle").limit(MAX_FREQUENT).select("shingle")
    return np.sort(top.toArrow().column(0).to_numpy().view(np.uint64))


def _profiles(docs: DataFrame, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """``id, n_shingles, set_id, signatures, sketch, fine`` of each document; equal sets have equal ``set_id``."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def lists(found: list[np.ndarray]) -> pa.ListArray:
        ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int64), *found])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, names, found, sketches, fine = [], [], [], [], []
            for s in shingle_sets(batch.column(1), size):
                mixed = mix(s)
                sizes.append(len(s))
                names.append(np.array([mixed.sum(), np.bitwise_xor.reduce(mixed)], np.uint64).tobytes())
                found.append(signatures(s, shared.value, percent).view(np.int64))
                sketches.append(sketch(mixed))
                fine.append(sketch(mixed, fine_bits(len(s))) if len(s) > 2 * SKETCH_BITS else sketches[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), lists(found), lists(sketches), lists(fine)], names=columns
            )

    columns = ["id", "n_shingles", "set_id", "signatures", "sketch", "fine"]
    kinds = "n_shingles long, set_id binary, signatures array<long>, sketch array<long>, fine array<long>"
    return docs.mapInArrow(run, f"id {docs.dtypes[0][1]}, {kinds}")


def _sets_of(docs: DataFrame, size: int, wanted: DataFrame) -> DataFrame:
    """``id, shingles, label, kind`` of the documents in ``wanted`` (``id, label, kind``). Texts are read again, but only wanted ones are moved."""
    cell = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    words = wanted.select(cell.alias("cell")).groupBy(F.floor(F.col("cell") / 32).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(cell % 32 as int))")).alias("bits")
    ).toArrow()
    bits = np.zeros(FILTER_BITS // 32, np.uint32)
    bits[words.column(0).to_numpy()] = words.column(1).to_numpy().astype(np.uint32)
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch.column(2).to_numpy()
            batch = batch.filter(pa.array((shared.value[cells // 32] >> (cells % 32).astype(np.uint32)) & 1 == 1))
            found = [s.view(np.int64) for s in shingle_sets(batch.column(1), size)]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else np.zeros(0, np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["id", "shingles"])

    texts = docs.filter("id is not null").withColumn("cell", cell)
    return texts.mapInArrow(run, f"id {docs.dtypes[0][1]}, shingles array<long>").join(broadcast_if_small(wanted), "id")


def spanning_links(ids: np.ndarray, typical: np.ndarray, near: Callable[[int], np.ndarray]) -> list[tuple]:
    """Links that connect all items of a block that are near each other, directly or through others.

    ``near(p)`` flags the items near item p. Items take turns, the most typical first; an item whose
    ``typical`` is 0 has none near it. Once a large part
    is connected, only the items outside it still need a turn: every link that is missing has one of
    them at an end.
    """
    label, todo, links = np.arange(len(ids)), typical > 0, []
    while True:
        members = np.bincount(label, minlength=len(ids))
        left = np.flatnonzero(todo & (label != members.argmax()))
        if not len(left) or members.max() == len(ids):
            return links
        p = left[typical[left].argmax()]
        todo[p] = False
        found = np.flatnonzero(near(p) & (label != label[p]))
        if len(found):
            joined, one_each = np.unique(label[found], return_index=True)
            links += [(ids[p], ids[x]) for x in found[one_each]]
            label[np.isin(label, joined)] = label[p]


def link_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple]:
    """Links that connect all similar sets. A set whose shingles many others have is typical."""
    sizes = np.array([len(s) for s in sets])
    _, flat, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    begins = np.cumsum(sizes) - sizes
    inside = np.zeros(len(counts), np.int32)

    def near(p: int) -> np.ndarray:
        mine = flat[begins[p] : begins[p] + sizes[p]]
        inside[mine] = 1
        shared = np.add.reduceat(inside[flat], begins)
        inside[mine] = 0
        return 100 * shared >= percent * (sizes + sizes[p] - shared)

    return spanning_links(ids, np.add.reduceat(counts[flat], begins) / sizes, near)


def link_sketches(ids: np.ndarray, sizes: np.ndarray, sketches: list[np.ndarray], percent: int) -> list[tuple]:
    """Links that connect all sets that may be similar by their sizes and sketches.

    Sketches of unlike length are compared at the shorter one's.
    """
    lengths = np.array([len(s) for s in sketches])
    levels = {}
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths >= n)
        levels[n] = at, np.stack([np.bitwise_xor.reduce(sketches[i].reshape(-1, n)) for i in at])

    def near(p: int) -> np.ndarray:
        close = 100 * np.minimum(sizes, sizes[p]) >= percent * np.maximum(sizes, sizes[p])
        out = np.zeros(len(ids), bool)
        for n, (at, rows) in levels.items():
            if n <= lengths[p]:
                some = np.flatnonzero(close[at] & (np.minimum(lengths[at], lengths[p]) == n))
                own = rows[np.searchsorted(at, p)]
                differ = np.bitwise_count(rows[some] ^ own).sum(1, dtype=np.int64)
                out[at[some]] = (100 + percent) * differ <= (100 - percent) * (sizes[at[some]] + sizes[p])
        return out

    return spanning_links(ids, np.ones(len(ids)), near)


def _possible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(low, high)`` that may be similar by the sizes and sketches of their sets."""
    for side in ("low", "high"):
        facts = sets.select(F.col("id").alias(side), F.col("n_shingles").alias(f"n_{side}"), F.col("sketch").alias(f"sketch_{side}"), F.col("fine").alias(f"fine_{side}"))
        pairs = pairs.join(facts, side)
    # Sets of about one size have finer sketches of one length.
    finer = F.size("fine_low") == F.size("fine_high")
    a, b = (F.when(finer, F.col(f"fine_{side}")).otherwise(F.col(f"sketch_{side}")) for side in ("low", "high"))
    differ = F.aggregate(F.zip_with(a, b, lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, bits: n + bits)
    n, m = F.col("n_low"), F.col("n_high")
    fits = (100 * F.least(n, m) >= percent * F.greatest(n, m)) & ((100 + percent) * differ <= (100 - percent) * (n + m))
    return pairs.filter(fits).select("low", "high")


def _met_in_blocks(members: DataFrame, key: str) -> DataFrame:
    """``members`` (``key``, ``id``, ``n_shingles``) dealt into blocks so that any two of a key meet in one ``(key, low, high)``."""
    blocks = members.groupBy(key).agg(F.ceil(F.sum(F.greatest("n_shingles", F.lit(LEAST))) / BLOCK).alias("blocks"))
    dealt = members.join(blocks, key).withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
    return dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        key, "id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")
    )


def _crowds(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``(id, label)``: groups of the documents around large signatures, so that similar ones share a group."""

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sketches = [np.asarray(s, np.int64).view(np.uint64) for s in block["fine"]]
        return pd.DataFrame(link_sketches(block["id"].to_numpy(), block["n_shingles"].to_numpy(), sketches, percent), columns=["src", "dst"])

    kind = dict(members.dtypes)["id"]
    met = _met_in_blocks(members, "signature").join(sets.select("id", "n_shingles", "fine"), "id")
    return connected_components(met.groupBy("signature", "low", "high").applyInPandas(compare, f"src {kind}, dst {kind}"))


def _crowd_links(shingles: DataFrame, percent: int) -> DataFrame:
    """Links that connect the similar documents of each crowd; ``shingles`` has ``id, label, kind, shingles``.

    Each set moves once, to its group, which ``label`` and ``kind`` name. Only crowds too large for one comparison are dealt into several blocks.
    """

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sets = [np.asarray(s) for s in block["shingles"]]
        return pd.DataFrame(link_sets(block["id"].to_numpy(), sets, percent), columns=["src", "dst"])

    kind = dict(shingles.dtypes)["id"]
    weight = F.sum(F.greatest(F.size("shingles"), F.lit(LEAST)))
    large = stored(shingles.groupBy("label", "kind").agg(F.ceil(weight / BLOCK).alias("blocks")).filter("blocks > 1"), "large-crowds")
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = shingles.join(broadcast_if_small(large), ["label", "kind"], "left").withColumn("own", F.pmod(F.xxhash64("id"), blocks))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    met = met.select("label", "kind", "id", "shingles", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    return met.groupBy("label", "kind", "low", "high").applyInPandas(compare, f"src {kind}, dst {kind}")


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One row per document: ``id_col, n_shingles, component_id``.

    Two documents link when ``100 * shared >= percent * all`` of their distinct shingles of ``size`` words.
    ``component_id`` is the smallest id that can be reached by links. A null or empty text links with
    nothing and is its own component. Rows that share an id count as one document; a row with a null id
    links with nothing and has a null component. ``percent`` must be 60 or more.
    """
    slim = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    profiles = stored(_profiles(slim, size, percent, frequent_shingles(slim, "text", size)), "shingle-profiles")
    sets = stored(
        profiles.filter("id is not null and n_shingles > 0").groupBy("set_id").agg(
            F.min("id").alias("id"), *[F.first(c).alias(c) for c in ("n_shingles", "signatures", "sketch", "fine")]
        ),
        "shingle-sets",
    )
    index = sets.select("id", "n_shingles", F.explode("signatures").alias("signature"))
    buckets = stored(
        index.groupBy("signature").agg(
            F.count(F.lit(1)).alias("size"), F.min("id").alias("low"), F.max("id").alias("high"), F.bit_xor(F.xxhash64("id")).alias("members")
        ).filter("size > 1"),
        "shared-signatures",
    )
    # Copies of a text share many signatures: one for each set of members is enough.
    enough = buckets.filter("size > 2").groupBy("size", "members").agg(F.min("signature").alias("signature")).select("signature", "size")
    more = stored(index.join(broadcast_if_small(stored(enough, "large-signatures")), "signature"), "signature-members")

    lists = more.filter(F.col("size") <= FREQUENT).groupBy("signature").agg(F.sort_array(F.collect_list("id")).alias("ids")).select("ids").distinct()
    pairs = lists.select("ids", F.posexplode("ids").alias("k", "low")).select("low", F.explode(F.expr("slice(ids, k + 2, size(ids))")).alias("high"))
    pairs = buckets.filter("size = 2").select("low", "high").union(pairs).filter("low < high").distinct()
    pairs = stored(_possible(pairs, sets, percent), "candidate-pairs")
    crowds = stored(_crowds(more.filter(F.col("size") > FREQUENT).select("signature", "id", "n_shingles"), sets, percent), "crowds")

    # A few documents that pairs connect are compared in one place, to which each set moves once. Long chains of
    # pairs would meet far more of each other there than the pairs say, so those are joined pair by pair.
    chains = stored(connected_components(pairs.select(F.col("low").alias("src"), F.col("high").alias("dst"))), "pair-groups")
    short = chains.groupBy("label").count().filter(F.col("count") <= FREQUENT).select("label", F.lit("pairs").alias("kind"))
    marked = stored(chains.join(short, "label", "left").select("id", "label", F.coalesce("kind", F.lit("chain")).alias("kind")), "marked-pairs")
    wanted = stored(marked.union(crowds.select("id", "label", F.lit("crowd"))), "candidates")
    shingles = stored(_sets_of(slim, size, wanted), "candidate-sets")
    chained = shingles.filter("kind = 'chain'")
    listed = stored(pairs.join(marked.filter("kind = 'chain'").select(F.col("id").alias("low")), "low", "left_semi"), "chained-pairs")
    both = broadcast_if_small(listed).join(chained.select(F.col("id").alias("low"), F.col("shingles").alias("a")), "low").join(
        chained.select(F.col("id").alias("high"), F.col("shingles").alias("b")), "high"
    )
    fits = 100 * F.col("shared") >= percent * (F.size("a") + F.size("b") - F.col("shared"))
    near = both.withColumn("shared", F.size(F.array_intersect("a", "b"))).filter(fits).select(F.col("low").alias("src"), F.col("high").alias("dst"))
    groups = connected_components(near.union(_crowd_links(shingles.filter("kind != 'chain'"), percent)))

    # One join over all documents, so that Spark can split a large group of copies.
    found = sets.select("set_id", "id").join(groups, "id", "left").select("set_id", F.coalesce("label", "id").alias("component"))
    return profiles.join(found, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without those that another one stands for: of each group the smallest id stays.

    Documents without words, with a null text or with a null id all stay, as do all rows of an id that stays.
    """
    groups = similar_groups(docs, id_col, text_col)
    extra = groups.filter(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(extra, id_col, "left_anti").select(*docs.columns)
