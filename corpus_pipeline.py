"""Corpus preprocessing pipeline that turns raw documents into a sequence packing plan.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Usage: ``spark-submit corpus_pipeline.py <input directory> <output directory>``.
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from pricecast.llm import jaccard_join, line_dedup, quality, secret_scan
from pricecast.llm.queries import plan_sequences, read_corpus
from pricecast.llm.staging import store
from pricecast.session import get_session
from pricecast.sources.outputs import publish


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the default quality policy. Null and empty texts are dropped as too short."""
    return quality.filter_by_quality(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence. Drop a document only if removing lines leaves it blank."""
    nested_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("others")
    )
    deduped_df = line_dedup.dedup_lines(nested_df).filter(
        (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
    )
    return _recompute_n_chars(
        deduped_df.select("others.*", "text").select(
            [f"`{name}`" for name in docs.columns]
        )
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per connected component, at 80% Jaccard similarity over five-word shingles."""
    return jaccard_join.deduplicate_by_component(
        docs, jaccard_join.ShingleConfig(n_words=5, percent=80)
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each detected secret with a placeholder, keeping all documents."""
    return _recompute_n_chars(secret_scan.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its position in a sequence of at most 2,048 tokens."""
    return plan_sequences(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared storage for the next stage to read.

    See each stage's operator for how it handles nulls, duplicate rows, empty tables and extra columns.
    """
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir)).rows
    return docs


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return (
        docs.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


if __name__ == "__main__":
    data_dir, output_dir = sys.argv[1:]
    publish(run(get_session(), data_dir), output_dir)
