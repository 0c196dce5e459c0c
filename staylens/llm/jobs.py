"""Named corpus jobs over a folder of tables: ``job(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm import decontamination, jaccard_join, line_dedup, packing, quality, quality_rules, ranked_search, secrets, token_counts, toxicity, url_rules, whitening
from staylens.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
#: Which parts of which sites may be crawled: (host, path, verdict).
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents packed into sequences of 1024 tokens, with a checksum of each piece's ids."""
    packed = packing.pack_documents(read_table(spark, tables_dir, "documents"), _vocabulary())
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"), _vocabulary())


def judge_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes the rules of its language and source."""
    return quality_rules.judge_documents(read_table(spark, tables_dir, "documents"))


def find_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates of every document, and its number of links."""
    return jaccard_join.near_duplicates(read_table(spark, tables_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that each document contains."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    docs = read_table(spark, tables_dir, "documents")
    return quality.score_documents(docs, quality.fit_on_labels(docs, read_table(spark, tables_dir, "labels")))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by pattern, a checksum of these spans, and all spans."""
    docs = read_table(spark, tables_dir, "documents")
    found = secrets.scan_secrets(docs, secrets.learn_formats(docs))
    count = lambda kind: F.size(F.filter("base", lambda span: F.startswith(span, F.lit(f"{kind}:")))).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, secrets.KINDS), F.sha2(F.array_join("base", ","), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans")
    )


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier one has, and how many went."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability that each document is toxic."""
    docs = read_table(spark, tables_dir, "documents")
    return toxicity.score_documents(docs, toxicity.fit_on_labels(docs, read_table(spark, tables_dir, "labels")))


def judge_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the eight leading components, scaled to unit variance."""
    return whitening.whiten_embeddings(read_table(spark, tables_dir, "embeddings"))


def rank_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return ranked_search.rank_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
