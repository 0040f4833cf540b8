"""Exact Jaccard similarity self-join of documents on word shingles, using parity sketches.

Each shingle flips one bit of its document's sketch, so the Hamming distance between two sketches is at most the size
of the sets' symmetric difference. If matching sets differ in at most d shingles and the sketch is split into more than
d parts, they share at least one part by the pigeonhole principle. Documents are joined on these parts within size
bands, and candidate pairs are verified against their shingles. There are no false negatives.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    count,
    desc,
    explode,
    flatten,
    isnull,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from pricecast.llm.batches import Words, with_batch_columns
from pricecast.llm.columns import null_to_empty, temp_column_name
from pricecast.llm.components import find_similarity_components
from pricecast.llm.staging import StagedTable, bloom_prefilter, salted_join, store

# Wide parts keep accidental collisions rare at any corpus size. Sketches are sparse, so only set bits have a cost.
_PART_BITS = 2**32
_SKETCH_SCHEMA = "id bigint, n_shingles bigint, sketches array<struct<n_spare: int, parts: array<bigint>>>"


@dataclass(frozen=True)
class ShingleConfig:
    """Documents match if their sets of ``n_words``-word shingles have a Jaccard similarity of at least ``percent``.

    ASCII letters are lowercased and text is split on ASCII whitespace. A text under ``n_words`` words is one shingle.
    """

    n_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.n_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word at least, and the similarity must be within 1 and 100 percent"
            )

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as 64-bit hashes."""
        words = Words.of(pc.ascii_lower(texts))
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_pylist()
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[words.ids]
        bounds = np.searchsorted(words.rows, np.arange(len(texts) + 1)).tolist()
        shingle_sets = []
        for start, end in zip(bounds, bounds[1:]):
            width = max(1, min(self.n_words, end - start))
            shingles = hashes[start : end - width + 1]
            for offset in range(1, width):
                shingles = (
                    _mix64(shingles) + hashes[start + offset : end - width + 1 + offset]
                )
            sorted_hashes = np.sort(_mix64(shingles))
            shingle_sets.append(
                np.concatenate(
                    (
                        sorted_hashes[:1],
                        sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                    )
                )
            )
        return shingle_sets

    def sketches(self, shingles: np.ndarray) -> list[dict]:
        """Build a sketch for every size band in which this set could be the larger of a matching pair.

        A sketch has about 1.5 times as many parts as the band's maximum set difference, so ``n_spare`` can be pruned.
        """
        size = len(shingles)
        sketches = []
        band_max_size = 0
        while band_max_size < size:
            band_max_size += band_max_size // 2 + 4
            if 100 * band_max_size >= self.percent * size:
                n_parts = self.max_difference(band_max_size) * 3 // 2 + 2
                n_spare = n_parts - self.max_difference(min(size, band_max_size)) - 1
                sketches.append(
                    {
                        "n_spare": n_spare,
                        "parts": _compute_part_digests(
                            shingles, n_parts, band=band_max_size
                        ),
                    }
                )
        return sketches

    def max_difference(self, size: int) -> int:
        """Return the maximum size of the symmetric difference between a set of this size and any matching set."""
        return size * (100 - self.percent) // self.percent


def cluster_documents(
    docs: DataFrame, config: ShingleConfig = ShingleConfig()
) -> DataFrame:
    """Group near-duplicate documents into connected components.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``component_size`` for every
    input row, including rows with duplicate or null ids. ``component_id`` is null only if all ids in the component are.

    Texts are compared in full, and the threshold is inclusive. Null texts and texts without words have no shingles and
    match nothing. Empty input gives empty output, and other columns are ignored. Shingles and sets are compared by
    64-bit hashes.
    """
    labelled = _label_components(docs, config)
    return labelled.select(
        "doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        "component_size",
    )


def deduplicate_by_component(
    docs: DataFrame, config: ShingleConfig = ShingleConfig()
) -> DataFrame:
    """Return the row with the smallest ``doc_id`` per component, unchanged. Ties on id and text keep a single row."""
    key_col = temp_column_name("doc_key")
    canonical_keys = (
        _label_components(docs, config)
        .filter("doc_key = keeper.doc_key")
        .select(col("doc_key").alias(key_col))
    )
    distinct_docs = docs.groupBy(_doc_key().alias(key_col)).agg(
        any_value(struct("*")).alias("row")
    )
    return distinct_docs.join(
        canonical_keys.distinct().hint("merge"), key_col, "left_semi"
    ).select("row.*")


def _label_components(docs: DataFrame, config: ShingleConfig) -> DataFrame:
    """Label each document with its component. Identical shingle sets share an ``id`` and enter the join only once."""

    def sketch_batch(texts: pa.Array) -> dict[str, list]:
        shingle_sets = config.sets(texts)
        return {
            "id": [
                (
                    np.bitwise_xor.reduce(shingles.view(np.int64))
                    if len(shingles)
                    else None
                )
                for shingles in shingle_sets
            ],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "sketches": [config.sketches(shingles) for shingles in shingle_sets],
        }

    def shingle_batch(texts: pa.Array) -> dict[str, list]:
        return {"value": [shingles.view(np.int64) for shingles in config.sets(texts)]}

    texts = docs.select(
        "doc_id", _doc_key().alias("doc_key"), null_to_empty("text").alias("text")
    )
    doc_sketches = with_batch_columns(
        texts, col("text"), _SKETCH_SCHEMA, sketch_batch
    ).drop("text")
    doc_sketches, n_docs, _ = store(
        doc_sketches.withColumn("id", coalesce("id", "doc_key"))
    )
    sort_key = struct(isnull("doc_id").alias("is_nameless"), "doc_id", "doc_key")
    distinct_sets = doc_sketches.groupBy("id").agg(
        F.min(sort_key).alias("first"), count("*").alias("load")
    )
    distinct_sets, n_sets, _ = store(distinct_sets, effort=n_docs)
    bucket_members = _select_rare_parts(
        doc_sketches, has_few_copies=100 * n_sets >= 99 * n_docs
    )

    candidates = distinct_sets.join(
        bucket_members.rows.select("id").distinct().hint("merge"), "id"
    ).select("id", "first.doc_key")
    candidates = store(candidates, effort=n_docs)
    candidate_texts = bloom_prefilter(
        texts.drop("doc_id"), candidates, "doc_key"
    ).dropDuplicates(["doc_key"])
    candidate_texts = candidate_texts.join(candidates.rows.hint("merge"), "doc_key")
    candidate_shingles = store(
        with_batch_columns(
            candidate_texts, col("text"), "value array<bigint>", shingle_batch
        ).select("id", "value")
    )
    parents = find_similarity_components(
        bucket_members, candidate_shingles.rows, lambda value: value, config.percent
    )

    distinct_sets = distinct_sets.join(
        parents.rows.hint("merge"), "id", "left"
    ).withColumn("component", coalesce("parent", "id"))
    component_stats = store(
        distinct_sets.groupBy("component").agg(
            F.min("first").alias("keeper"), F.sum("load").alias("load")
        ),
        effort=n_docs,
    ).rows
    components = component_stats.withColumnRenamed("load", "component_size")
    labels = salted_join(
        distinct_sets.select("id", "component"),
        components,
        "component",
        component_stats,
        "id",
    )
    return salted_join(
        doc_sketches.drop("sketches"), labels, "id", distinct_sets, "doc_key"
    )


def _select_rare_parts(doc_sketches: DataFrame, has_few_copies: bool) -> StagedTable:
    """Select the sketch parts to use as join keys for each distinct set (prefix filtering).

    Each sketch drops its ``n_spare`` most frequent parts. The ranking is global, so a matching pair still shares its
    rarest common part, while documents that share only boilerplate are left with unique parts. Any consistent ranking
    works, so when duplicates are rare we skip the shuffle that would remove them before counting.
    """
    distinct_sets = doc_sketches.groupBy("id").agg(
        any_value("sketches").alias("sketches"), count("*").alias("copies")
    )
    bands = distinct_sets.select(
        "id", "copies", posexplode("sketches").alias("band", "sketch")
    )
    parts = bands.select(
        "id",
        "copies",
        "band",
        "sketch.n_spare",
        explode("sketch.parts").alias("bucket"),
    )
    parts_to_count = (
        doc_sketches.select(explode(flatten("sketches.parts")).alias("bucket"))
        if has_few_copies
        else parts
    )
    shared_buckets = store(
        parts_to_count.groupBy("bucket")
        .agg(count("*").alias("load"))
        .filter("load > 1")
    )
    parts_with_counts = salted_join(
        bloom_prefilter(parts, shared_buckets, "bucket"),
        shared_buckets.rows,
        "bucket",
        shared_buckets.rows,
        "id",
    )
    frequency_rank = row_number().over(
        Window.partitionBy("id", "band").orderBy(desc("load"), "bucket")
    )
    return store(
        parts_with_counts.withColumn("rank", frequency_rank)
        .filter("rank > n_spare")
        .select("bucket", "id", "copies")
    )


def _compute_part_digests(shingles: np.ndarray, n_parts: int, band: int) -> np.ndarray:
    """Compute a digest for each parity sketch part by XORing the part's hash with the hashes of its set bits."""
    bit_indices = shingles % np.uint64(n_parts * _PART_BITS)
    digests = _mix64(~(np.arange(n_parts, dtype=np.uint64) + np.uint64(band << 32)))
    np.bitwise_xor.at(
        digests, (bit_indices // _PART_BITS).astype(np.intp), _mix64(bit_indices)
    )
    return digests.view(np.int64)


def _mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _doc_key() -> Column:
    return xxhash64("doc_id", "text")
