import random
import re
from collections import Counter
from dataclasses import replace

from pyspark.sql.functions import col, count_if

from pricecast.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    words,
)

GOOD_TEXT = generate_text(0, 80)
# Synthetic low-quality texts, keyed by a rule that each must fail.
LOW_QUALITY_TEXTS = {
    "too_short": generate_text(0, 49),
    "repeated_phrases": f"{GOOD_TEXT} {GOOD_TEXT}",
    "many_symbols": GOOD_TEXT.replace(" ", "### "),
    "odd_word_length": GOOD_TEXT.replace(" ", "abcdefghijklmnop "),
    "few_letter_words": " ".join(map(str, range(100, 200))),
    "shouting": GOOD_TEXT.upper(),
    "garbled": GOOD_TEXT.replace("e", "\ufffd"),
    "repeated_lines": f"Menu.\n{GOOD_TEXT}\nMenu.",
    "bullet_list": f"- {GOOD_TEXT}",
    "cut_off_lines": f"{GOOD_TEXT}..",
    "few_sentences": GOOD_TEXT[:-1],
}


def reference_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(tokens) < 50 or 100 * n_repeat_words > 50 * len(tokens),
    }


def test_metrics_match_reference_implementation(spark, tmp_path):
    rng = random.Random(0)
    half_repeated = (
        f"{generate_text(1, 20)} {generate_text(2, 40)} {generate_text(1, 20)}"
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *LOW_QUALITY_TEXTS.values(),
        generate_text(0, 50),
        half_repeated,
        generate_text(3, 200_000),
        "a b",
        "c a b",
        "c",
    ]
    texts += [
        "".join(rng.choices("ab😀#  \n\n\r\v\u00a0", k=rng.randint(0, 400)))
        for _ in range(100)
    ]
    documents(spark, texts, extra=["n_words", "kept", "failures"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for text, row in zip(
        texts,
        collect_sorted_by_id(queries.quality_verdicts(spark, str(tmp_path))),
        strict=True,
    ):
        assert reference_metrics(text).items() <= row.items() and not (
            row["base_failed"] and row["kept"]
        )


def test_each_rule_sets_its_failure_bit_and_policies_differ_only_by_bitmask(spark):
    metrics_df = quality.with_quality_metrics(
        documents(spark, [GOOD_TEXT, *LOW_QUALITY_TEXTS.values()])
    )
    good_row, *low_quality_rows = collect_sorted_by_id(
        metrics_df.withColumns(
            {p.version: p.keeps(col("failures")) for p in quality.POLICIES}
        )
    )
    assert good_row["failures"] == 0 and all(
        row["failures"] & quality.rules_to_bitmask([rule])
        for rule, row in zip(LOW_QUALITY_TEXTS, low_quality_rows)
    )
    assert [
        sum(row[policy.version] for row in low_quality_rows)
        for policy in quality.POLICIES
    ] == [9, 4, 0]


def test_ablations_match_policy_with_each_rule_removed(spark):
    failures_df = spark.range(5000).select(
        (col("id") % 2 ** len(quality.RULES)).alias("failures")
    )
    policy = quality.STANDARD
    ablations = (
        quality.compute_ablations(failures_df)
        .filter(col("policy") == policy.version)
        .collect()
    )
    ablated_policies = [
        replace(
            policy,
            fatal=tuple({*policy.fatal} - {row.rule}),
            warnings=tuple({*policy.warnings} - {row.rule}),
        )
        for row in ablations
    ]
    expected = failures_df.select(
        [count_if(p.keeps(col("failures"))) for p in ablated_policies]
    ).first()
    assert len(ablations) == len(quality.RULES) and [
        row.n_kept + row.n_regained for row in ablations
    ] == list(expected)


def test_filter_leaves_passing_rows_unchanged(spark):
    docs_df = documents(
        spark,
        [GOOD_TEXT, GOOD_TEXT, None, ""],
        ids=[1, None, 2, 3],
        extra=["n_words", "row", "a.b"],
    )
    assert collect_sorted_by_id(quality.filter_by_quality(docs_df)) == [
        row for row in collect_sorted_by_id(docs_df) if row["text"]
    ]
    assert quality.filter_by_quality(documents(spark, [])).collect() == []
