import random
from collections import Counter

import numpy as np
import pytest

from pricecast.llm import queries
from pricecast.llm.jaccard_join import (
    ShingleConfig,
    deduplicate_by_component,
    cluster_documents,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_words,
    brute_force_components,
    generate_text,
    words,
)


def shingles(text, width=4):
    tokens = words((text or "").encode().lower().decode())
    return {
        tuple(tokens[start : start + width])
        for start in range(max(1, len(tokens) - width + 1))
        if tokens
    }


def test_components_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    base = generate_text(0, 150)
    shared_prefix = generate_text(1, 90)
    long_text = generate_text(2, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        None,
        "ONE",
        "É",
        "é",
        long_text,
        replace_words(long_text, *range(0, 40_000, 60)),
        base.upper(),
    ]
    # Sharing 17 of 20 shingles is exactly at the Jaccard threshold; 16 of 20 is below it.
    texts += [
        " ".join(generate_text(seed, 23).split()[:n])
        for seed, n in [(3, 23), (3, 20), (4, 23), (4, 19)]
    ]
    texts += [
        replace_words(base, *rng.sample(range(150), rng.randint(1, 5)))
        for _ in range(60)
    ]
    texts += [
        f"{shared_prefix} {generate_text(seed, rng.randint(2, 40))}"
        for seed in range(10, 60)
    ]
    rng.shuffle(texts)
    documents(spark, texts, extra=["id", "n_shingles", "component_id"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = collect_sorted_by_id(
        queries.near_duplicate_components(spark, str(tmp_path))
    )
    shingle_sets = [shingles(text) for text in texts]
    expected = brute_force_components(shingle_sets, 85)
    assert [row["n_shingles"] for row in actual] == [
        len(shingle_set) for shingle_set in shingle_sets
    ]
    assert [row["component_id"] for row in actual] == expected
    assert [row["component_size"] for row in actual] == [
        Counter(expected)[label] for label in expected
    ]


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_similar_sets_of_any_size_share_more_sketch_parts_than_either_can_omit(percent):
    rng = np.random.default_rng(0)
    config = ShingleConfig(percent=percent)
    for n_shared in range(1, 400):
        n_diff = config.max_difference(n_shared)
        tokens = rng.integers(2**64, size=n_shared + n_diff, dtype=np.uint64)
        n_left_only = rng.choice([0, n_diff // 2, n_diff])
        left, right = config.sketches(
            tokens[: n_left_only + n_shared]
        ), config.sketches(tokens[n_left_only:])
        assert any(
            len(set(a["parts"]) & set(b["parts"])) > max(a["n_spare"], b["n_spare"])
            for a in left
            for b in right
        )


def test_keeps_one_row_per_component_with_null_and_duplicate_ids(spark):
    base = generate_text(0, 100)
    other = generate_text(1, 100)
    texts = [replace_words(base, 5), base, other, base, other, "", "", "alone"]
    ids = [None, 3, 5, 8, 5, 6, 7, None]
    docs_df = documents(spark, texts, ids, extra=["row", "doc_key", "a.b"])
    deduplicated_df = deduplicate_by_component(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert [
        (row["doc_id"], row["text"]) for row in collect_sorted_by_id(deduplicated_df)
    ] == [(3, base), (5, other), (6, ""), (7, ""), (None, "alone")]


def test_clusters_near_duplicates_when_input_has_no_exact_duplicates(spark):
    texts = [
        generate_text(0, 100),
        generate_text(1, 100),
        replace_words(generate_text(0, 100), 20, 70),
    ]
    assert [
        row["component_id"]
        for row in collect_sorted_by_id(cluster_documents(documents(spark, texts)))
    ] == [0, 1, 0]


def test_empty_input_returns_no_rows(spark):
    assert cluster_documents(documents(spark, [])).collect() == []
