"""Best-fit bin packing of documents into training sequences, with a provable bound on the optimality gap.

Pieces are hashed into partitions of bounded size and packed by best-fit decreasing. Dual-feasible functions then give
a lower bound on each partition's number of sequences. A partition that meets its bound is optimal and is left as is;
partitions with a gap are merged in pairs and repacked.
"""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from pricecast.llm.batches import with_batch_columns, cache_per_worker
from pricecast.llm.columns import null_to_empty, temp_column_name
from pricecast.llm.piece_cache import TOKEN_ID
from pricecast.llm.staging import store
from pricecast.llm.tokenizing import TextTokenizer, WordTokenizer

_PLAN_SCHEMA = (
    "key bigint, length bigint, partition bigint, bin bigint, offset bigint, gap bigint"
)
_MAX_ROUNDING_STEPS = 32


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    by_word: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document in full, append ``end_id``, and split it into pieces if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids`` as little-endian uint32 values.
    A null or empty text yields only the end token. Every row is a document, even with a null or duplicate id, and other
    columns are ignored. ``by_word`` is much faster, but only works for tokenizers that :class:`WordTokenizer` supports.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    get_tokenizer = cache_per_worker(
        docs.sparkSession, tokenizer_json, WordTokenizer if by_word else TextTokenizer
    )
    end_token = np.array([end_id], TOKEN_ID).tobytes()
    piece_bytes = capacity * TOKEN_ID.itemsize

    def chunk_batch(texts: pa.Array) -> dict[str, list]:
        encoded = [ids + end_token for ids in get_tokenizer().ids_of(texts).to_pylist()]
        return {
            "pieces": [
                [ids[i : i + piece_bytes] for i in range(0, len(ids), piece_bytes)]
                for ids in encoded
            ]
        }

    tokenized = with_batch_columns(
        docs.select("doc_id", text_col),
        null_to_empty(text_col),
        "pieces array<binary>",
        chunk_batch,
    )
    return tokenized.select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("bigint") * capacity).alias("start"),
        (F.length("ids") / TOKEN_ID.itemsize).cast("bigint").alias("length"),
        "ids",
    )


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    partition_pieces: int = 100_000,
    max_exchanges: int = 3,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, filling every sequence contiguously from offset 0.

    ``gap`` is the number of sequences that the piece's partition uses beyond its lower bound. Only keys and lengths
    are shuffled during packing, and a task holds at most two partitions of about ``partition_pieces`` pieces. Duplicate
    rows are packed separately, and pieces of equal length are packed in input order. A row whose ``length`` is null or
    not between 1 and ``capacity`` gets nulls. Other columns are preserved unless an added column has the same name.
    """
    key_col = temp_column_name("key")
    keyed, n_pieces, _ = store(
        pieces.withColumn(key_col, monotonically_increasing_id())
    )
    n_partitions = max(1, math.ceil(n_pieces / partition_pieces))

    def pack_partition(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("key")
        return _with_offsets_and_gap(
            pdf.assign(bin=best_fit_decreasing(pdf["length"].to_numpy(), capacity)),
            capacity,
        )

    def repack_pair(pdf: pd.DataFrame) -> pd.DataFrame:
        return _repack_partition_pair(pdf.sort_values("key"), capacity)

    lengths = keyed.where(col("length").between(1, capacity)).select(
        col(key_col).alias("key"), "length"
    )
    partitioned = lengths.withColumn(
        "partition", pmod(xxhash64("key"), lit(n_partitions))
    )
    plan = partitioned.groupBy("partition").applyInPandas(pack_partition, _PLAN_SCHEMA)
    optimal_plans = []
    # Hypercube exchange: each round pairs partitions whose ids differ in one bit, using a different bit per round.
    for bit in range(min(max_exchanges, (n_partitions - 1).bit_length())):
        plan = store(plan).rows
        optimal_plans.append(plan.where("gap = 0"))
        pairs = plan.where("gap > 0").groupBy(
            col("partition").bitwiseOR(1 << bit).alias("couple")
        )
        plan = pairs.applyInPandas(repack_pair, _PLAN_SCHEMA)
    for optimal_plan in optimal_plans:
        plan = plan.union(optimal_plan)

    sequence_id = (col("bin") * n_partitions + col("partition")).alias("sequence_id")
    assignments = plan.select(col("key").alias(key_col), sequence_id, "offset", "gap")
    return (
        keyed.drop("sequence_id", "offset", "gap")
        .join(assignments.hint("merge"), key_col, "left")
        .drop(key_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    sequences = (
        packed.where(isnotnull("sequence_id")).groupBy("sequence_id").agg(pieces)
    )
    return sequences.select(
        "sequence_id",
        aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return each piece's bin id, placing pieces longest first into the bin where they leave the least free space."""
    bins_by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    # Bit r of ``space_mask`` is set while some bin has exactly r tokens of free space.
    bins = np.empty(len(lengths), np.int64)
    space_mask = 0
    n_bins = 0
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        if fit_mask := space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_space[free_space].pop()
            if not bins_by_space[free_space]:
                space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        bins[piece] = bin_id
        bins_by_space[free_space - length].append(bin_id)
        space_mask |= 1 << (free_space - length)
    return bins


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins that any packing needs.

    A dual-feasible function maps lengths so that pieces that fit in a bin still fit, so the mapped total gives a
    bound. This uses Fekete and Schepers' rounding functions, each combined with every Martello and Toth threshold:
    pieces below the threshold count as zero, and those that leave less free space than it count as a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    steps = np.arange(1, _MAX_ROUNDING_STEPS + 1)[:, None]
    quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
    mapped_sizes = np.vstack(
        [sizes, np.where(remainder == 0, sizes * steps, quotient * capacity)]
    )
    mapped_capacity = mapped_sizes[:, -1:]
    prefix_sums = np.cumsum(mapped_sizes * counts, axis=1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    n_large = len(lengths) - np.cumsum(counts)[capacity - thresholds]
    totals = (
        prefix_sums[:, capacity - thresholds]
        - prefix_sums[:, thresholds - 1]
        + mapped_capacity * n_large
    )
    return int((-(-totals // mapped_capacity)).max())


def _with_offsets_and_gap(partition: pd.DataFrame, capacity: int) -> pd.DataFrame:
    gap = partition["bin"].nunique() - lower_bound(
        partition["length"].to_numpy(), capacity
    )
    return partition.assign(
        offset=partition.groupby("bin")["length"].cumsum() - partition["length"],
        gap=gap,
    )


def _repack_partition_pair(pair: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack two partitions together and redistribute the bins between them, if that reduces the bin count.

    Tries repacking only the partially filled bins as well as repacking everything, since either can use fewer bins.
    """
    partition_ids = np.unique(pair["partition"])
    lengths = pair["length"].to_numpy()
    current_bins = pair.groupby(["partition", "bin"]).ngroup().to_numpy()
    candidates = []
    for repack_mask in (
        np.bincount(current_bins, lengths)[current_bins] < capacity,
        np.full(len(lengths), True),
    ):
        bins = current_bins.copy()
        bins[repack_mask] = len(lengths) + best_fit_decreasing(
            lengths[repack_mask], capacity
        )
        candidates.append(np.unique(bins, return_inverse=True)[1])
    best_bins = min(candidates, key=np.max)
    if best_bins.max() >= current_bins.max():
        return pair
    repacked = pair.assign(
        partition=partition_ids[best_bins % len(partition_ids)],
        bin=best_bins // len(partition_ids),
    )
    return pd.concat(
        [
            _with_offsets_and_gap(partition, capacity)
            for _, partition in repacked.groupby("partition")
        ]
    )
