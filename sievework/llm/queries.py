"""The operators over whole tables: each function takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sievework.llm import exact_dedup, html_text, jaccard_join, lattice_score, license_scan, mixing, packing, personal_data, quality_rules, url_filter


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every page address, by rule or else by the character models."""
    pages = _table(spark, tables, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages).select("page_id", "host", "path", "rule", "verdict", "url_score")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document go into a mix of the sources with weights 1, 2, 3 in turn."""
    return mixing.mix_report(_table(spark, tables, "documents"))


def exact_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, the copy that stays, the size of its group and the hash of its normalised text."""
    return exact_dedup.duplicate_report(_table(spark, tables, "documents").select("doc_id", "text"))


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """The group of each document, linked by a Jaccard similarity of 0.85 over four-word shingles."""
    return jaccard_join.similar_groups(_table(spark, tables, "documents"), size=4, percent=85)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """The measures of every document and whether the quality rules keep it."""
    return quality_rules.quality_report(_table(spark, tables, "documents"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens, with checksums in place of the ids."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packing.pack(_table(spark, tables, "documents"), path, end_id=1, with_ids=False)


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's log probability under the subword lattice and under a plain word model."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return lattice_score.score_texts(_table(spark, tables, "documents"), path)


def page_main_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length."""
    return html_text.extract_main_text(_table(spark, tables, "pages").select("page_id", "url", "html"))


def document_licenses(spark: SparkSession, tables: str) -> DataFrame:
    """The licence notices in every document."""
    return license_scan.scan_licenses(_table(spark, tables, "documents"))


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Addresses, card and phone numbers in every document, by patterns and by a trained tagger."""
    return personal_data.personal_data_report(_table(spark, tables, "documents"))
