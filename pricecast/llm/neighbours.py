"""Approximate nearest neighbour search using query-aware LSH with collision counting.

Vectors are projected onto random directions, giving one sorted array per direction. Each query centres a window on its
own projection in every array; widening the windows replaces rehashing at a larger radius. A vector that falls in enough
windows is verified by its exact distance, and the search stops once k verified vectors lie within the radius.

Vectors are hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause skew. Each task indexes
one shard and searches it for one block of queries, and Spark merges the per-shard results.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

_HITS_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)
_QUERY_BATCH_SIZE = 128
_LEAST_GROWTH, _MOST_GROWTH = 1.1, 8.0
_MAX_TASKS = 100_000


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Parameters for the collision counting search.

    ``reach`` is the window half-width as a multiple of the search radius. ``recall`` is the approximate probability
    that a vector at the search radius is verified.
    """

    n_projections: int = 128
    reach: float = 1.5
    recall: float = 0.95
    shard_rows: int = 32_768
    block_queries: int = 4_096
    seed: int = 0

    @property
    def threshold(self) -> int:
        collision_prob = 2 * NormalDist().cdf(self.reach) - 1
        stddev = math.sqrt(self.n_projections * collision_prob * (1 - collision_prob))
        count_distribution = NormalDist(self.n_projections * collision_prob, stddev)
        return max(
            1,
            min(
                self.n_projections,
                math.floor(count_distribution.inv_cdf(1 - self.recall)),
            ),
        )

    def directions(self, n_dimensions: int) -> np.ndarray:
        """Generate random directions, orthogonal within each batch to reduce the variance of collision counts."""
        rng = np.random.default_rng(self.seed)
        batch_size = min(n_dimensions, self.n_projections)
        bases = [
            np.linalg.qr(rng.normal(size=(n_dimensions, batch_size))).Q
            for _ in range(0, self.n_projections, batch_size)
        ]
        return np.hstack(bases).T[: self.n_projections] * math.sqrt(n_dimensions)


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    search: CollisionSearchConfig = CollisionSearchConfig(),
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the Euclidean distance in
    double precision, with ties broken by the smaller id. A query never matches its own id or a vector of a different
    dimension. Rows are skipped if the id is null, or the vector is null, empty, all zeros or has a null or non-finite
    component. Rows with the same id count as one item, using their minimum distance. If either input is empty, the
    result is empty.
    """
    n_shards = max(1, math.ceil(vectors.count() / search.shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / search.block_queries))

    def partition_by_task(df: DataFrame, task_ids: Column) -> DataFrame:
        replicated = _select_valid_vectors(df).withColumn("task", explode(task_ids))
        return replicated.repartition(
            min(4 * n_shards * n_blocks, _MAX_TASKS), "task", "n_dimensions"
        )

    def search_shard(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        if not query_block.num_rows or not shard.num_rows:
            return _HITS_SCHEMA.empty_table()
        index = ProjectionIndex(*_as_arrays(shard), search)
        batches = (
            query_block.slice(start, _QUERY_BATCH_SIZE)
            for start in range(0, query_block.num_rows, _QUERY_BATCH_SIZE)
        )
        return pa.concat_tables(
            index.search(*_as_arrays(batch), k) for batch in batches
        )

    block_id, shard_id = (
        pmod(xxhash64("vec_id"), lit(n)) for n in (n_blocks, n_shards)
    )
    task_queries = partition_by_task(
        queries, sequence(block_id * n_shards, (block_id + 1) * n_shards - 1)
    )
    task_vectors = partition_by_task(
        vectors, sequence(shard_id, lit(n_blocks * n_shards - 1), lit(n_shards))
    )
    cogrouped = task_queries.groupBy("task", "n_dimensions").cogroup(
        task_vectors.groupBy("task", "n_dimensions")
    )
    hits = cogrouped.applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    distinct_hits = hits.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return distinct_hits.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


class ProjectionIndex:
    """An in-memory index of sorted random projections for one shard."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, search: CollisionSearchConfig
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._search = search
        self._directions = search.directions(vectors.shape[1])
        projections = self._directions @ vectors.T
        self._rows = np.argsort(projections, axis=1).astype(
            np.min_scalar_type(len(ids))
        )
        self._values = np.take_along_axis(projections, self._rows, axis=1)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pa.Table:
        centres = queries @ self._directions.T
        threshold = self._search.threshold
        starts = self._positions(centres, "left")
        ends = starts.copy()
        counts = np.zeros((len(queries), len(self._ids)), np.int32)
        distances = np.full(counts.shape, np.nan)
        # Initial windows cover about 10% of the vectors and are wider than a projection's rounding error.
        n_vectors = len(self._ids)
        initial_width = np.median(
            self._values[:, n_vectors * 11 // 20] - self._values[:, n_vectors * 9 // 20]
        )
        radii = (
            initial_width / (2 * self._search.reach)
            + np.linalg.norm(queries, axis=1) * 1e-6
            + np.finfo(float).tiny
        )
        active_queries = list(range(len(queries)))
        hits = []
        while active_queries:
            half_widths = self._search.reach * radii[:, None]
            new_starts = self._positions(centres - half_widths, "left")
            new_ends = self._positions(centres + half_widths, "right")
            for query_index in active_queries.copy():
                counts[query_index] += self._tally(
                    new_starts[query_index], starts[query_index]
                ) + self._tally(ends[query_index], new_ends[query_index])
                eligible = np.flatnonzero(self._ids != query_ids[query_index])
                candidates = eligible[counts[query_index, eligible] >= threshold]
                unverified = candidates[np.isnan(distances[query_index, candidates])]
                distances[query_index, unverified] = np.linalg.norm(
                    self._vectors[unverified] - queries[query_index], axis=1
                )
                ids, scores = _select_top_k(
                    self._ids[candidates], distances[query_index, candidates], k
                )
                kth_distance = scores[-1] if len(scores) == k else math.inf
                if kth_distance <= radii[query_index] or len(candidates) == len(
                    eligible
                ):
                    hits.append(
                        pa.table(
                            [np.full(len(ids), query_ids[query_index]), ids, scores],
                            schema=_HITS_SCHEMA,
                        )
                    )
                    active_queries.remove(query_index)
                else:
                    # Collision counts grow at most linearly with the radius, so this step rarely overshoots.
                    growth_factor = threshold / max(
                        1, np.sort(counts[query_index, eligible])[-k:][0]
                    )
                    radii[query_index] = min(
                        radii[query_index]
                        * np.clip(growth_factor, _LEAST_GROWTH, _MOST_GROWTH),
                        kth_distance,
                    )
            starts, ends = new_starts, new_ends
        return pa.concat_tables(hits).combine_chunks()

    def _positions(self, bounds: np.ndarray, side: str) -> np.ndarray:
        return np.column_stack(
            [
                values.searchsorted(column, side)
                for values, column in zip(self._values, bounds.T)
            ]
        )

    def _tally(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Count each vector's occurrences in the given slices of the sorted projection arrays."""
        row_slices = [
            rows[start:end]
            for rows, start, end in zip(self._rows, starts.tolist(), ends.tolist())
        ]
        counts = np.zeros(len(self._ids), np.int32)
        np.add.at(counts, np.concatenate(row_slices), np.int32(1))
        return counts


def _select_top_k(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    sorted_indices = np.lexsort((ids, distances))
    top_indices = sorted_indices[
        np.sort(np.unique(ids[sorted_indices], return_index=True)[1])[:k]
    ]
    return ids[top_indices], distances[top_indices]


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_vectors = df.filter(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )
    # Alias the columns to avoid ambiguous references when both sides of the cogroup come from the same table.
    return valid_vectors.select(
        col("vec_id").cast("bigint").alias("vec_id"),
        col("embedding").alias("vector"),
        size("embedding").alias("n_dimensions"),
    )


def _as_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    flat_values = table["vector"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), flat_values.astype(np.float64).reshape(
        table.num_rows, -1
    )
