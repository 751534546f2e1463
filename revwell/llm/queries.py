"""Each operator applied to whole tables of a source folder, with its result in digest columns."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revwell.llm import (
    decontamination,
    exact_dedup,
    hard_negatives,
    line_templates,
    near_duplicates,
    packing,
    ranked_search,
    sharding,
    storage,
    token_files,
    toxicity,
    url_rules,
    vector_search,
    word_bpe,
)


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    pieces = packing.pack_documents(table(spark, source_dir, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def encoded_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of each document's word-BPE ids and of the text that they decode to."""
    path = tokenizer("word_bpe_49k.json")
    return word_bpe.encode_words(table(spark, source_dir, "documents"), path, decode=True).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in 24 contiguous shards of near-equal bytes."""
    text = F.encode(F.coalesce(F.col("text"), F.lit("")), "UTF-8")
    rows = table(spark, source_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.assign_shards(rows, "size", ["doc_id"], 24).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_file_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Writes all documents as Huffman-coded token files and returns what the files hold."""
    path = storage.shared_folder(spark)
    token_files.write_token_files(table(spark, source_dir, "documents"), path, tokenizer("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents with equal texts, and the one of each that stays."""
    return exact_dedup.exact_duplicates(table(spark, source_dir, "documents"))


def recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without lines whose template an earlier document has."""
    return line_templates.drop_recurring_lines(table(spark, source_dir, "documents"))


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's URL judged by the site list, or by what its verdicts teach about URL tokens."""
    rules = [
        url_rules.ListedRule("block", "net", "/"),
        url_rules.ListedRule("allow", "example.net", "/en/"),
        url_rules.ListedRule("block", "example.com", "/de/"),
        url_rules.ListedRule("allow", "org", "/fr/"),
    ]
    pages = table(spark, source_dir, "pages").select("page_id", "url")
    return url_rules.filter_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 nearest neighbours of each embedding whose id is divisible by 100, among all others."""
    return vector_search.search(table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def toxic_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of three quarters of the ids."""
    learn = table(spark, source_dir, "labels").where(~toxicity.held_out(F.col("doc_id")))
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, learn)
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least 90 % of their 3-word shingles, directly or through others."""
    return near_duplicates.near_duplicate_groups(table(spark, source_dir, "documents"), words=3, percent=90)


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document stand in 10-word phrases of benchmark items, and which items these are."""
    found = decontamination.overlaps(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def documents_for_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 10 documents that match each benchmark item best."""
    return ranked_search.search(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def hard_negatives_of_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives of every 50th embedding; every seventh has its label moved on, as a stand-in for labelling errors."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, source_dir, "embeddings").withColumn("label", label)
    return hard_negatives.mine(vectors, F.col("vec_id") % 50 == 0)
