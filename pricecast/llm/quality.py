"""Rule-based quality filtering, with rule failures recorded in a bitmask.

Texts are scanned once. The resulting table holds their metrics and one bit per failed rule, so evaluating another
policy or ablating a rule only takes a bitwise pass over a narrow table.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_count, col, inline, lit, struct

from pricecast.llm.batches import Words, with_batch_columns
from pricecast.llm.columns import null_to_empty

METRICS = {
    "n_words": "runs between ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_garbled_chars": "replacement and control characters",
    "n_letter_words": "words that hold a letter",
    "n_upper_words": "words whose letters are all capitals",
    "n_repeat_words": "words in three-word windows that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_bullet_lines": "lines that start with a bullet",
    "n_ellipsis_lines": "lines that end with an ellipsis",
    "n_sentence_lines": "lines that end like a sentence",
}

# Failure condition for each rule. A rule's position is its bit in persisted bitmasks, so add new rules at the end.
RULES = {
    "too_short": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "shouting": "100 * n_upper_words > 50 * n_words",
    "garbled": "100 * n_garbled_chars > word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "cut_off_lines": "100 * n_ellipsis_lines > 30 * n_lines",
    "few_sentences": "100 * n_sentence_lines < 10 * n_lines",
}


def rules_to_bitmask(rules: Iterable[str]) -> int:
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class Policy:
    """Rejects a document that fails any ``fatal`` rule, or more than ``tolerated`` of the ``warnings`` rules."""

    version: str
    fatal: tuple[str, ...]
    warnings: tuple[str, ...] = ()
    tolerated: int = 1

    def keeps(self, failures: Column) -> Column:
        n_warnings = bit_count(failures.bitwiseAND(rules_to_bitmask(self.warnings)))
        return (failures.bitwiseAND(rules_to_bitmask(self.fatal)) == 0) & (
            n_warnings <= self.tolerated
        )


MINIMAL = Policy("minimal-1", ("too_short", "repeated_phrases"))
STANDARD = Policy(
    "standard-1",
    (
        *MINIMAL.fatal,
        "many_symbols",
        "odd_word_length",
        "few_letter_words",
        "shouting",
        "garbled",
    ),
    ("repeated_lines", "bullet_list", "cut_off_lines", "few_sentences"),
)
STRICT = Policy("strict-1", (*STANDARD.fatal, *STANDARD.warnings))
POLICIES = (MINIMAL, STANDARD, STRICT)


def with_quality_metrics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the :data:`METRICS` columns and ``failures``, a bitmask of the failed :data:`RULES`, without a shuffle.

    Texts are never truncated. A null text is treated as empty: all its metrics are 0 and it fails ``too_short``.
    A value exactly at a rule's threshold passes. Rows, including duplicates, are evaluated independently, and empty
    input gives empty output. Other columns are preserved, nulls included, unless an added column has the same name.
    """
    schema = ", ".join(f"{name} bigint" for name in METRICS)
    metrics = with_batch_columns(
        docs, null_to_empty(text_col), schema, _compute_metrics
    )
    failure_bits = [
        F.expr(condition).cast("bigint") * rules_to_bitmask([rule])
        for rule, condition in RULES.items()
    ]
    return metrics.withColumn("failures", sum(failure_bits))


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD) -> DataFrame:
    """Add a ``kept`` flag and a ``policy`` column with the version of the policy applied."""
    return metrics.withColumns(
        {"kept": policy.keeps(col("failures")), "policy": lit(policy.version)}
    )


def filter_by_quality(
    docs: DataFrame, policy: Policy = STANDARD, text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass the policy, unchanged."""
    metrics = with_quality_metrics(
        docs.select(struct("*").alias("row"), col(text_col).alias("text"))
    )
    return metrics.filter(policy.keeps(col("failures"))).select("row.*")


def compute_ablations(
    metrics: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Per policy and rule, count the documents that fail the rule, are kept, or are rejected only due to that rule.

    The input is first aggregated to a count per failure bitmask. Empty input gives no rows.
    """
    failures = col("failures")
    ablations = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule).alias("rule"),
            (failures.bitwiseAND(rules_to_bitmask([rule])) != 0).alias("fails"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~rules_to_bitmask([rule]))).alias(
                "kept_without"
            ),
        )
        for policy in policies
        for rule in RULES
    ]
    outcomes = (
        metrics.groupBy("failures").count().select("count", inline(array(*ablations)))
    )
    conditions = {
        "n_failed": "fails",
        "n_kept": "kept",
        "n_regained": "kept_without AND NOT kept",
    }
    totals = [
        F.sum(F.expr(expr).cast("bigint") * col("count")).alias(name)
        for name, expr in conditions.items()
    ]
    return outcomes.groupBy("policy", "rule").agg(*totals)


def _compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    vocab_metrics = {
        "word_chars": pc.utf8_length(words.vocabulary),
        "n_symbols": pc.count_substring_regex(words.vocabulary, r"[#*$%&|<>]"),
        "n_garbled_chars": pc.count_substring_regex(
            words.vocabulary, r"[\p{Cc}\x{FFFD}]"
        ),
        "n_letter_words": pc.match_substring_regex(words.vocabulary, r"\pL"),
        "n_upper_words": pc.utf8_is_upper(words.vocabulary),
    }
    per_word = {
        name: values.to_numpy(zero_copy_only=False)[words.ids]
        for name, values in vocab_metrics.items()
    }
    per_word |= {"n_words": None, "n_repeat_words": _in_repeated_window(words)}

    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    line_rows = pc.list_parent_indices(lines_by_doc).to_numpy()
    patterns = {
        "n_lines": r"[^\x20\x09-\x0D]",
        "n_bullet_lines": r"^\s*[-*•‣◦▪]\s",
        "n_ellipsis_lines": r"(\.\.\.|…)\s*$",
        "n_sentence_lines": r"""[.!?。！？]["'”»)]*\s*$""",
    }
    per_line = {
        name: np.asarray(pc.match_substring_regex(lines, pattern))
        for name, pattern in patterns.items()
    }
    per_line["n_dup_lines"] = per_line["n_lines"].copy()
    per_line["n_dup_lines"][
        np.unique(line_rows * len(lines) + _factorize(lines), return_index=True)[1]
    ] = False

    return {
        name: np.bincount(rows, weights, len(texts)).astype(np.int64)
        for rows, columns in ((words.rows, per_word), (line_rows, per_line))
        for name, weights in columns.items()
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in a trigram that repeats within its text. Trigrams are factorized, not hashed, so this is exact."""
    ids, vocab_size = words.ids, len(words.vocabulary)
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    bigram_ids = _factorize(
        (words.rows[starts] * vocab_size + ids[starts]) * vocab_size + ids[starts + 1]
    )
    trigram_ids = _factorize(bigram_ids * vocab_size + ids[starts + 2])
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    mask = np.zeros(len(ids), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Encode values as dense integer codes, where equal values share a code."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
