"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight
(Efraimidis and Spirakis): taking documents in the order of their keys is a
weighted sample. A source first gives as many complete epochs as its target
holds; the rest of the target is filled from the smallest keys on. So one row
per source, ``(epochs, cut_key)``, says which documents are taken how often,
and no text moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sievework.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def markup_quality(text: Column, size: Column) -> Column:
    """A quality weight from 1 down to 0.05: the fewer symbols a word, the likelier a document is taken."""
    symbols = F.coalesce(F.regexp_count(text, F.lit(r"[#$%&*|<>{}\\]")), F.lit(0))
    return F.greatest(F.lit(0.05), 1 - symbols / F.greatest(size, F.lit(1)))


def sampling_key(weight: Column, seed: int, *identity: Column) -> Column:
    """An exponential key with rate ``weight``, the same in every run for the same row."""
    uniform = (F.call_function("shiftrightunsigned", F.xxhash64(F.lit(seed), *identity), F.lit(11)) + 0.5) / F.lit(float(1 << 53))
    return -F.log(uniform) / weight


def with_draw(docs: DataFrame, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``_size`` (words) and ``_key`` (the sampling key) to each document."""
    sized = docs.withColumn("_size", word_count(F.col(text_col)))
    weight = markup_quality(F.col(text_col), F.col("_size"))
    return sized.withColumn("_key", sampling_key(weight, seed, F.col(id_col), F.col(text_col)))


def source_targets(draws: DataFrame, source_col: str, weights: tuple[float, ...], max_epochs: int) -> DataFrame:
    """Targets ``(source_col, source_size, target)`` in words; together they are as large as all sources.

    Sources in code-point order, null last, weigh ``weights`` in turn. A target stops at ``max_epochs``
    times its source's size, and what is left over is shared among the others by weight.
    """
    by_name, by_need = Window.orderBy(F.col(source_col).asc_nulls_last()), Window.orderBy("_need", F.col(source_col).asc_nulls_last())
    everything, before = Window.partitionBy(F.lit(1)), by_need.rowsBetween(Window.unboundedPreceding, -1)
    turn = F.array(*[F.lit(float(w)) for w in weights])[(F.row_number().over(by_name) - 1) % len(weights)]
    sources = draws.groupBy(source_col).agg(F.sum("_size").alias("source_size")).withColumn("_weight", turn)
    sources = sources.withColumn("_need", max_epochs * F.col("source_size") / F.col("_weight"))
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(max_epochs * F.col("source_size")).over(before), F.lit(0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    # By rising need, a source is capped while the share of those not yet capped would exceed its cap.
    sources = sources.withColumn("_level", left / weight_left).withColumn("_capped", F.col("_need") <= F.col("_level"))
    level = F.min(F.when(~F.col("_capped"), F.struct("_need", "_level"))).over(everything)["_level"]
    return sources.select(
        source_col, "source_size",
        F.when(F.col("_capped"), max_epochs * F.col("source_size").cast("double")).otherwise(F.col("_weight") * level).alias("target"),
    )


def mixing_plan(draws: DataFrame, source_col: str = "source", weights: tuple[float, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """One row per source: ``source_size, target, epochs, cut_key``.

    A large source is never sorted in one task. Its keys fall into about as many ranges as each range
    has documents; range totals show in which range the target is reached, and only that one is sorted.
    """
    targets = source_targets(draws, source_col, weights, max_epochs).withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(0).cast("int")
    )
    targets = stored(
        targets.withColumn("_rest", F.greatest(F.lit(0.0), F.col("target") - F.col("epochs") * F.col("source_size")))
        .withColumn("_ranges", F.ceil(F.sqrt(F.col("source_size") / 1000 + 1))), "mix-targets"
    )
    same = draws[source_col].eqNullSafe(targets[source_col])
    ranged = draws.join(targets, same).select(
        targets[source_col].alias("_source"), "_size", "_key", "_rest",
        F.floor((1 - F.exp(-F.col("_key"))) * F.col("_ranges")).alias("_range"),
    )
    totals = ranged.groupBy("_source", "_range", "_rest").agg(F.sum("_size").alias("_total"))
    upto = Window.partitionBy("_source").orderBy("_range")
    border = (
        totals.withColumn("_before", F.sum("_total").over(upto) - F.col("_total"))
        .filter("_before <= _rest and _before + _total > _rest").select("_source", "_range", "_before")
    )
    inside = Window.partitionBy("_source", "_range").orderBy("_key")
    near = ranged.join(border.withColumnsRenamed({"_source": "_s", "_range": "_r"}), F.col("_source").eqNullSafe(F.col("_s")) & (F.col("_range") == F.col("_r")))
    # A document is taken while more than half of it fits, so the mix ends at the nearest document border.
    cuts = (
        near.withColumn("_upto", F.col("_before") + F.sum("_size").over(inside))
        .groupBy("_source")
        .agg(F.max(F.when(F.col("_upto") - F.col("_size") / 2 <= F.col("_rest"), F.col("_key"))).alias("_cut"), F.min("_key").alias("_first"))
    )
    plan = targets.join(cuts, F.col(source_col).eqNullSafe(F.col("_source")), "left")
    none_fits = F.col("_first") - F.abs(F.col("_first")) * 1e-12
    return plan.select(
        source_col, "source_size", "target", "epochs",
        F.when(F.col("_rest") <= 0, F.lit(-1.0)).otherwise(F.coalesce("_cut", none_fits, F.lit(-1.0))).alias("cut_key"),
    )


def times_taken(draws: DataFrame, plan: DataFrame, source_col: str = "source") -> DataFrame:
    """Add ``source_size``, ``target`` and ``_times``, how often the mix takes each document."""
    sources = plan.withColumnRenamed(source_col, "_source")
    return (
        draws.join(sources, F.col(source_col).eqNullSafe(F.col("_source")))
        .withColumn("_times", F.col("epochs") + (F.col("_key") <= F.col("cut_key")).cast("int"))
        .drop("_source", "epochs", "cut_key")
    )


def mix_report(docs: DataFrame, seed: int = 0) -> DataFrame:
    """One row per document: ``doc_id, size, source_size, target, taken``.

    ``taken`` counts the words that the mix takes of the document, repeats included. Null and empty
    texts have no words. A null source is a source of its own. Rows that repeat an id and a text draw
    the same key and are taken together.
    """
    draws = stored(with_draw(docs.select("doc_id", "source", "text"), seed).drop("text"), "mix-draws")
    taken = times_taken(draws, stored(mixing_plan(draws), "mix-plan"))
    return taken.select("doc_id", F.col("_size").alias("size"), "source_size", "target", (F.col("_size") * F.col("_times")).alias("taken"))


def mix_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with the columns of ``docs``.

    Documents without words are taken like others, as they fill nothing. A null source is a source of its
    own, and rows that repeat an id and a text are taken together. An empty table gives an empty mix.
    """
    slim = stored(with_draw(docs.select("doc_id", "source", "text"), seed).drop("text"), "mix-draws")
    # Each row travels as one value, so that no column of it can clash with the plan's.
    rows = docs.select("doc_id", "source", "text", F.struct("*").alias("_row"))
    taken = times_taken(with_draw(rows, seed), stored(mixing_plan(slim), "mix-plan"))
    return taken.select("_row", F.explode(F.array_repeat(F.lit(1), F.col("_times")))).select("_row.*")
