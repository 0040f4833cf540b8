import math

import numpy as np
import pyarrow as pa
import pytest

from pricecast.llm import queries
from pricecast.llm.neighbours import CollisionSearchConfig, find_nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, score string, task string"


def recall(results, vectors, query_ids):
    hits = 0
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = results[results["query_id"] == query_id].sort_values("rank")
        assert (
            neighbours["rank"].tolist() == list(range(1, 11))
            and neighbours["score"].is_monotonic_increasing
        )
        np.testing.assert_allclose(
            neighbours["score"], distances[neighbours["vec_id"]], rtol=1e-12
        )
        hits += len(
            set(neighbours["vec_id"]) & set(np.argsort(distances, kind="stable")[:10])
        )
    return hits / (10 * len(query_ids))


@pytest.mark.parametrize("scale", [1e-12, 1e9])
def test_recall_across_shards_and_blocks_with_duplicate_vectors(spark, scale):
    vectors = np.random.default_rng(0).normal(size=(3000, 48)) * scale
    vectors[::3] = vectors[0]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": list(vectors)})
    )
    config = CollisionSearchConfig(shard_rows=1500, block_queries=32)
    results = find_nearest_neighbours(
        df.where("vec_id % 50 = 0"), df, search=config
    ).toPandas()
    assert recall(results, vectors, range(0, 3000, 50)) >= 0.95


def test_embedding_neighbours_query_meets_recall_target(spark, small_dir):
    embeddings = (
        queries.read_corpus(spark, small_dir, "embeddings").orderBy("vec_id").toPandas()
    )
    vectors = np.stack(embeddings["embedding"]).astype(float)
    assert (
        recall(
            queries.embedding_neighbours(spark, small_dir).toPandas(),
            vectors,
            range(0, len(vectors), 100),
        )
        >= 0.95
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_entries = [
        (0, [1.0, 0.0]),
        (2, [1.0, 1.0]),
        (1, [1.0, -1.0]),
        (3, [1.0, 0.0]),
        (3, [9.0, 0.0]),
        (4, [1.0, 0.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    entries = [
        *valid_entries,
        (None, [1.0, 0.0]),
        *[(100 * i, vector) for i, vector in enumerate(invalid_vectors, 1)],
    ]
    df = spark.createDataFrame([(*entry, "x", None) for entry in entries], SCHEMA)
    actual = (
        find_nearest_neighbours(df.where("vec_id % 100 = 0"), df)
        .orderBy("rank")
        .collect()
    )
    assert [tuple(row) for row in actual] == [
        (0, 1, 3, 0.0),
        (0, 2, 1, 1.0),
        (0, 3, 2, 1.0),
    ]


@pytest.mark.parametrize("entries", [[], [(0, [1.0], None, None)]])
def test_returns_no_rows_without_candidates(spark, entries):
    df = spark.createDataFrame(entries, SCHEMA)
    assert find_nearest_neighbours(df, df).collect() == []
