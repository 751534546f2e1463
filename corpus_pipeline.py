"""From raw documents to packed training sequences: drop toxic texts, exact and near copies, then pack the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revwell.llm import exact_dedup, near_duplicates, packing, queries, storage, toxicity


def toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drops documents whose restored text is toxic, as learnt from all labels."""
    scored = toxicity.score_toxicity(docs, queries.table(spark, source_dir, "labels"))
    return scored.where("predicted = 0").select(docs.columns)


def exact_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one of the documents with equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keeps one of the documents linked by sharing at least 80 % of their 5-word shingles."""
    return near_duplicates.drop_near_duplicates(docs)


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Packs what is left into training sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer("byte_bpe_50k.json"))


STAGES = [("toxicity", toxic), ("exact_dedup", exact_copies), ("near_dedup", near_copies), ("packing", packed)]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in turn over the ``documents`` table, each written as Parquet and read again by the next."""
    docs = queries.table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = storage.stored(stage(spark, docs, source_dir))
    return docs
