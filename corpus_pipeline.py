"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. Its result is written and read
back before the next one starts, so a lost executor never costs more than one stage. All stages
but the last return the columns of `documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightings.llm import bpe, decontaminate, quality, secret_scan, simhash
from sightings.llm.staging import written


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects: poorly written or toxic ones."""
    ratings = quality.graded(spark.read.parquet(f"{tables_dir}/labels.parquet"))
    kept = quality.select_documents(docs.withColumn("row", F.struct(*docs.columns)), ratings)
    return kept.select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    kept = simhash.near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontaminate.contaminated(docs, benchmark).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace secrets in the texts; the documents stay."""
    found = docs.withColumn("text", F.struct("text", secret_scan.secret_spans(F.col("text")).alias("spans")))
    masked = found.withColumn("text", secret_scan.redact(F.col("text.text"), F.col("text.spans")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each text, packed in four bytes each, in place of the text."""
    encoded = bpe.encode(spark, F.col("text"), bpe.default_tokenizer_file())
    tokens = docs.select("doc_id", "lang", "source", encoded.alias("encoded"))
    return tokens.select(
        "doc_id", "lang", "source", (F.octet_length("encoded.ids") / 4).cast("long").alias("n_tokens"), "encoded.ids"
    )


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
