"""The corpus pipeline: from raw documents to packed token sequences.

Each stage takes the session, the documents that its predecessor kept and the
folder of the tables. What it returns is written as Parquet and read again as
the next stage's documents, so a lost executor costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sievework.llm.exact_dedup import drop_exact_duplicates
from sievework.llm.jaccard_join import drop_near_duplicates
from sievework.llm.mixing import mix_documents
from sievework.llm.packing import pack
from sievework.llm.quality_rules import keep_good
from sievework.llm.storage import stored

END_ID = 1


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return keep_good(docs)


def keep_one_of_equal_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group linked by common five-word shingles."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take documents so that the sources reach their target weights; some are taken more than once."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 2048."""
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), END_ID)


STAGES = [
    ("quality rules", keep_good_documents),
    ("exact dedup", keep_one_of_equal_texts),
    ("near duplicates", keep_one_of_similar_texts),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), f"corpus-{name.replace(' ', '-')}")
    return docs
