import random
import re

from pyspark.sql.functions import col, collect_set, lit

from pricecast.llm.line_dedup import LineDedupConfig, compute_lsh_buckets, dedup_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_words,
    brute_force_components,
    get_physical_plan,
    generate_text,
    words,
)


def shingles(line):
    return (
        {line[start : start + 7] for start in range(max(1, len(line) - 6))}
        if words(line)
        else set()
    )


def brute_force_dedup(texts):
    lines = [
        (doc_id, line)
        for doc_id, text in enumerate(texts)
        for line in (text or "").split("\n")
    ]
    component_ids = brute_force_components([shingles(line) for _, line in lines], 80)
    unique_lines = [entry for i, entry in enumerate(lines) if component_ids[i] == i]
    return [
        text
        and "\n".join(
            line for line_doc_id, line in unique_lines if line_doc_id == doc_id
        )
        for doc_id, text in enumerate(texts)
    ]


def test_keeps_one_line_per_component(spark):
    base = generate_text(0, 60)
    long_line = generate_text(1, 30_000)
    letters = "αβγδεζηθικλμνξοπ"
    edit_chain = [replace_words(base, *range(0, 3 * step, 3)) for step in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        long_line,
        replace_words(long_line, 29_999),
        "ha " * 50,
        "ha " * 900,
        "a\n\n \na\n\nb\n",
    ]
    # The first pair of lines shares 8 of 10 shingles (exactly the threshold); the second only 7 of 10.
    texts += [
        f"{letters}\n{letters[:-2]}",
        f"{letters.upper()}\n{letters.upper()[:-3]}",
    ]
    texts += [
        f"All rights reserved.\n{line}\n{generate_text(seed, 12)}"
        for seed, line in enumerate(edit_chain[::-1], 10)
    ]
    docs_df = documents(
        spark, texts, extra=["line", "id", "doc_key", "n_removed_lines", "a.b"]
    )
    actual = collect_sorted_by_id(dedup_lines(docs_df))
    assert [row["text"] for row in actual] == brute_force_dedup(texts)
    assert [row["line"] for row in actual] == [
        row["line"] for row in collect_sorted_by_id(docs_df)
    ]
    assert actual[-1]["n_removed_lines"] == 2 and actual[0]["n_removed_lines"] == 0


def test_duplicate_rows_get_same_result_and_null_ids_sort_last(spark):
    actual = collect_sorted_by_id(
        dedup_lines(
            documents(spark, ["x\ny", "x\ny", "y\nz", "z\nw"], ids=[4, 4, 9, None])
        )
    )
    assert [(row["doc_id"], row["text"]) for row in actual] == [
        (4, "x\ny"),
        (4, "x\ny"),
        (9, "z"),
        (None, "w"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(documents(spark, [])).collect() == []


def test_native_lsh_finds_pairs_at_threshold_without_false_positives(spark):
    rng, lines = random.Random(0), []
    for seed in range(400):
        line = generate_text(seed, rng.choice([6, 20, 80, 300]))
        lines += [line, line[: len(line) - (len(line) - 6) // 5]]
    lines_df = documents(spark, lines).select(
        col("doc_id").alias("id"), col("text").alias("line"), lit(1).alias("copies")
    )
    buckets_df = compute_lsh_buckets(lines_df, LineDedupConfig())
    assert not re.search("Python|Arrow", get_physical_plan(buckets_df))
    candidate_pairs = {
        tuple(sorted(ids))
        for _, ids in buckets_df.groupBy("bucket").agg(collect_set("id")).collect()
        if len(ids) > 1
    }
    assert (
        candidate_pairs <= {(i, i + 1) for i in range(0, 800, 2)}
        and len(candidate_pairs) >= 0.98 * 400
    )


def test_deduplicates_repetitive_lines_differing_by_trailing_word(spark):
    # Synthetic spam. The prefix length varies so that the repetition starts at different offsets.
    lines = [
        generate_text(seed, 30 + seed) + f" {generate_text(100 + seed, 3)}" * 40
        for seed in range(40)
    ]
    lines += [
        " ".join([generate_text(200 + seed, 5)] * 4)[:-seed] for seed in range(1, 30)
    ]
    lines += [
        f"{letter} " * 149 + f"{letter}{letter}x " * 175 + f"{letter}{letter}x"
        for letter in "abcdefgh"
    ]
    texts = [text for line in lines for text in (line, line.rsplit(" ", 1)[0])]
    assert [
        row["text"]
        for row in collect_sorted_by_id(dedup_lines(documents(spark, texts)))
    ] == brute_force_dedup(texts)


def test_identical_shingle_sets_hash_to_same_buckets(spark):
    lines = []
    for seed in range(30):
        phrase = f"{generate_text(seed, 3 + seed)} "
        lines += [
            phrase + phrase[:6],
            phrase * 2,
            phrase * 3,
            phrase * 50,
            (phrase * 50)[5:],
        ]
    lines_df = documents(spark, lines).selectExpr(
        "doc_id AS id", "text AS line", "1 AS copies"
    )
    buckets_by_id = dict(
        compute_lsh_buckets(lines_df, LineDedupConfig())
        .groupBy("id")
        .agg(collect_set("bucket"))
        .collect()
    )
    signatures = {
        (frozenset(shingles(line)), frozenset(buckets_by_id[line_id]))
        for line_id, line in enumerate(lines)
    }
    assert len(signatures) == 30 and {
        len(buckets) for buckets in buckets_by_id.values()
    } == {LineDedupConfig().n_bands}
