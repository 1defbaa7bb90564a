"""The operators of this package, applied to the tables of one folder.

Each function takes a session and a folder with `<table>.parquet` and covers the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightings.llm import (
    bpe,
    decontaminate,
    lexical_search,
    license_scan,
    main_text,
    quality,
    secret_scan,
    sharding,
    simhash,
    token_counts,
    topk_search,
)
from sightings.session import new_output_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each document under a unigram vocabulary, to plan training budgets."""
    vocabulary = token_counts.ranked_vocabulary(token_counts.default_model_file())
    count = token_counts.token_count(spark, F.col("text"), vocabulary)
    return _table(spark, folder, "documents").select("doc_id", count.alias("n_tokens"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in each document: counts per kind, the spans of the three patterns, all spans."""
    found = _table(spark, folder, "documents").select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    kind = {name: i for i, name in enumerate(secret_scan.KINDS)}
    number = lambda name: F.size(F.filter("found", lambda x: x["kind"] == kind[name])).cast("long").alias(f"n_{name}")
    patterns = F.filter("found", lambda x: x["kind"] < kind["entropy"])
    return found.select(
        "doc_id",
        *[number(name) for name in secret_scan.KINDS],
        F.sha2(secret_scan.span_text(patterns), 256).alias("base_sha256"),
        secret_scan.span_text(F.col("found")).alias("spans"),
    ).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_entropy")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every license text or notice in a document, with coverage and position."""
    return license_scan.license_matches(_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    file = bpe.default_tokenizer_file()
    encoded = _table(spark, folder, "documents").select("doc_id", bpe.encode(spark, F.col("text"), file).alias("e"))
    return encoded.select(
        "doc_id",
        (F.octet_length("e.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("e.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("e.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of near duplicates it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", main_text.extract(spark, F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def selected_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that the quality model selects, with expected grade and probability."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    ratings = quality.graded(_table(spark, folder, "labels"))
    return quality.select_documents(documents, ratings).select("doc_id", "quality.*")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by inner product, for every fiftieth vector."""
    vectors = topk_search.whole_vectors(_table(spark, folder, "embeddings"), "vec_id", "embedding")
    return topk_search.top_k(vectors.where("id % 50 = 0"), vectors)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that occur in documents, which would spoil an evaluation."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty shards of documents with nearly equal bytes, and each document's place in its shard."""
    placed = sharding.shard_documents(_table(spark, folder, "documents"), 40, new_output_dir(spark, "slot-map"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        F.col("slot").alias("virtual_slot"),
    )


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The fifty documents that share most rare words with each benchmark item."""
    return lexical_search.rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
