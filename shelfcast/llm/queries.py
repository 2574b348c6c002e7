"""Run each corpus operator on a folder of tables, using production settings.

The folder contains `documents`, `labels`, `benchmark`, `embeddings` and `conversations`, each
stored as `<table>.parquet`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from shelfcast.llm.chat import render_per_participant
from shelfcast.llm.decontamination import (
    find_benchmark_matches,
    flag_contaminated_documents,
)
from shelfcast.llm.embedding_dedup import embedding_components
from shelfcast.llm.language_id import fit_language_model, with_language
from shelfcast.llm.minhash_dedup import cluster_near_duplicates
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.phrase_dedup import remove_repeated_phrases
from shelfcast.llm.quality import fit_quality_model, with_quality
from shelfcast.llm.suffix_dedup import remove_repeated_bytes
from shelfcast.llm.toxicity import fit_toxicity_model, with_toxicity
from shelfcast.operators.distribution import repartition_if_few_files

# Selects a 20% holdout set, which is excluded from training and used to measure model accuracy.
HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 <=> 0"


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def repeated_bytes_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes in repeated 100-byte substrings and hash the remaining text."""
    return remove_repeated_bytes(read(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_phrases_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated 20-word windows and hash the remaining text."""
    return remove_repeated_phrases(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the one to keep."""
    return cluster_near_duplicates(read(spark, folder, "documents"))


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    documents = read(spark, folder, "documents").select("doc_id", "text", "lang")
    model = fit_language_model(documents.filter(f"NOT ({HOLDOUT_PREDICATE})"))
    return with_language(
        repartition_if_few_files(documents, "doc_id"), model
    ).selectExpr(
        "doc_id", f"{HOLDOUT_PREDICATE} AS held_out", "lang_pred", "lang_score AS score"
    )


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each document contains a benchmark item."""
    documents = read(spark, folder, "documents")
    matches = find_benchmark_matches(documents, read(spark, folder, "benchmark"))
    return flag_contaminated_documents(documents, matches)


def packing_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document chunk's position in a 4,096-token sequence and its token id checksum."""
    return pack_documents(read(spark, folder, "documents")).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def embedding_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edges (cosine similarity >= 0.9), connected component and keep flag."""
    return embedding_components(read(spark, folder, "embeddings"))


def chat_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation once per participant, with the spans to train on."""
    return render_per_participant(read(spark, folder, "conversations"))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a network fitted on the training split's labels."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    model = fit_toxicity_model(
        documents, read(spark, folder, "labels").filter(f"NOT ({HOLDOUT_PREDICATE})")
    )
    return with_toxicity(
        repartition_if_few_files(documents, "doc_id"), model
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "toxicity AS score",
        "int(toxicity >= 0.5) AS predicted",
    )


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality score and keep flag, using a weakly supervised model."""
    documents = read(spark, folder, "documents").select("doc_id", "text")
    return with_quality(
        repartition_if_few_files(documents, "doc_id"), fit_quality_model(documents)
    ).selectExpr("doc_id", "quality_score AS score", "quality_score >= 0.5 AS kept")
