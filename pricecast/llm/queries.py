"""Predefined corpus queries. Each takes a session and a data directory, and applies one operator to a whole table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from pricecast.llm import (
    bpe,
    jaccard_join,
    line_dedup,
    neighbours,
    packing,
    pseudonyms,
    quality,
    secret_scan,
)
from pricecast.llm.staging import store
from pricecast.session import tune_session

SEQUENCE_TOKENS = 2048
# Spark redacts settings whose names contain "secret" in its logs.
PSEUDONYM_KEY_SETTING = "spark.pricecast.pseudonyms.secret"
_DEMO_KEY = "public key for trial runs"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return tune_session(spark).read.parquet(f"{data_dir}/{table_name}.parquet")


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per known pattern, a digest of those spans, and all detected spans."""
    known_kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secret_scan.find_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ],
        sha2(format_spans(filter_by_kind(*known_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus from each document."""
    return line_dedup.dedup_lines(read_corpus(spark, data_dir).select("doc_id", "text"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its personal data pseudonymized, along with the replacement spans.

    The key is read from the ``spark.pricecast.pseudonyms.secret`` session setting. If it is unset, a public demo key
    is used, which lets anyone restore the original values.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, _DEMO_KEY).encode()
    rewritten = pseudonyms.pseudonymize(read_corpus(spark, data_dir), key)
    return rewritten.select(
        "doc_id",
        "text",
        size("pseudonyms").cast("bigint").alias("n_pseudonyms"),
        "pseudonyms",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours in the full table for each embedding whose id is divisible by 100."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings.filter(col("vec_id") % 100 == 0), embeddings, k=10
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's materialized quality metrics and its results under the minimal and standard policies."""
    leading_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    metrics = store(
        quality.with_quality_metrics(read_corpus(spark, data_dir)).select(
            "doc_id", *quality.METRICS, "failures"
        )
    )
    return quality.apply_policy(metrics.rows).select(
        "doc_id",
        *leading_cols,
        (~quality.MINIMAL.keeps(col("failures"))).alias("base_failed"),
        "kept",
        "policy",
        "failures",
        *[name for name in quality.METRICS if name not in leading_cols],
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, using a Jaccard similarity threshold of 85% on four-word shingles."""
    return jaccard_join.cluster_documents(
        read_corpus(spark, data_dir), jaccard_join.ShingleConfig(n_words=4, percent=85)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count, with digests of the token ids and the decoded bytes."""
    ranks = bpe.read_ranks(get_tokenizer_path("byte_bpe_50k.tiktoken"))
    return bpe.encode(read_corpus(spark, data_dir), ranks, verify=True).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document piece to a position in a 2,048-token training sequence."""
    return plan_sequences(read_corpus(spark, data_dir))


def plan_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize, chunk and pack documents, replacing each piece's token ids with a checksum."""
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    pieces = packing.chunk_documents(
        docs, tokenizer_path, SEQUENCE_TOKENS, end_id=0, by_word=True
    )
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
