"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. Its
result is checkpointed to Parquet and read back, so an executor failure or an interrupted run loses
at most one stage of work. Every stage except the last preserves its input columns, regardless of
their names, and all stages accept an empty DataFrame.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfcast.llm.cli import add_folder_arguments
from shelfcast.llm.decontamination import find_benchmark_matches
from shelfcast.llm.language_id import fit_language_model, filter_by_language_score
from shelfcast.llm.minhash_dedup import cluster_near_duplicates
from shelfcast.llm.packing import pack_documents
from shelfcast.llm.queries import HOLDOUT_PREDICATE, read
from shelfcast.llm.suffix_dedup import without_repeated_bytes
from shelfcast.operators.distribution import with_join_hint, repartition_if_few_files
from shelfcast.runtime import materialize
from shelfcast.session import build_session
from shelfcast.workspace import Workspace


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Remove `excluded_docs` from `docs` with a null-safe anti join on `doc_id`."""
    ids = with_join_hint(materialize(excluded_docs.select("doc_id")))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), "left_anti")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or have no language with probability above 0.5.

    The model is trained on the input's `lang` labels, so without labels every document is dropped.
    """
    model = fit_language_model(docs.filter(f"NOT ({HOLDOUT_PREDICATE})"))
    return filter_by_language_score(repartition_if_few_files(docs, "doc_id"), model)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate cluster.

    Documents are identified by id, so rows with a null id are kept, as are all rows that share a
    retained id. The next stage removes the duplicate text in those rows.
    """
    return _exclude_documents(docs, cluster_near_duplicates(docs).filter("NOT kept"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 100-byte substring that occurred earlier, and drop documents left empty."""
    deduplicated = without_repeated_bytes(docs).filter("text != ''")
    return deduplicated.withColumn("n_chars", length("text").cast("long")).select(
        *docs.columns
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, and any other rows that share their ids."""
    return _exclude_documents(
        docs, find_benchmark_matches(docs, read(spark, sf_dir, "benchmark"))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all documents and assign each chunk a position in a 4,096-token sequence."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_each_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the input directory's `documents` table and return the packed chunks.

    Each stage's result is written under its name in `output` (default: a new scratch directory).
    A rerun resumes after the stages completed there, so use a different output for new input.
    """
    workspace = Workspace(spark, sf_dir, output)
    docs = read(spark, sf_dir, "documents")
    is_complete = True
    for name, stage in STAGES:
        checkpoint = workspace.table(name, None)
        is_complete = is_complete and bool(checkpoint.live_versions())
        docs = (
            checkpoint.read()
            if is_complete
            else workspace.publish(name, stage(spark, docs, sf_dir))
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=run.__doc__)
    add_folder_arguments(parser)
    args = parser.parse_args(argv)
    run(build_session(), args.data, args.output)


if __name__ == "__main__":
    main()
