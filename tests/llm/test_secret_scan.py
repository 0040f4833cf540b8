"""Tests for secret detection and redaction. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from pricecast.llm import queries
from pricecast.llm.secret_scan import find_secrets, peak_entropy, redact_secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    get_physical_plan,
    generate_text,
)

HEX_TOKEN = hashlib.sha1(b"made up").hexdigest()
AWS_ACCESS_KEY = "AKIA" + "MADE0UP1" * 2
HIGH_ENTROPY_TOKEN = "q7Zp2LxV9mKd4RtY8bNc3WsJ6hFg1E"


def reference_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_patterns_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "Secret",
        "API_KEY",
        "=",
        ": ",
        "'",
        " ",
        "😀",
        "é",
        "\n",
        "short",
        "long-enough",
        HEX_TOKEN,
        HEX_TOKEN[:31],
        AWS_ACCESS_KEY,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "token=secret: swallowed-whole",
        f"é token = '{HEX_TOKEN}' " * 3000,
        f"{generate_text(0, 50_000)} {AWS_ACCESS_KEY}",
    ]
    texts += ["".join(rng.choices(fragments, k=40)) for _ in range(60)]
    documents(spark, texts, extra=["spans", "secrets"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for text, row in zip(
        texts,
        collect_sorted_by_id(queries.secret_report(spark, str(tmp_path))),
        strict=True,
    ):
        spans = reference_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert (
            row["base_sha256"] == hashlib.sha256(serialized_spans.encode()).hexdigest()
        )
        assert (
            ",".join(span for span in row["spans"].split(",") if "entropy" not in span)
            == serialized_spans
        )
        assert Counter(
            {kind: row[f"n_{kind}"] for kind in ("assign", "access", "hex")}
        ) == Counter(s[0] for s in spans)


def test_peak_entropy_matches_max_over_sliding_windows(spark):
    rng = random.Random(1)
    tokens = [
        "".join(
            rng.choices(
                string.ascii_letters[: rng.randint(1, 52)], k=rng.randint(20, 90)
            )
        )
        for _ in range(40)
    ]

    def entropy(window):
        return -sum(
            count / 20 * math.log2(count / 20) for count in Counter(window).values()
        )

    actual = collect_sorted_by_id(
        documents(spark, tokens).withColumn("bits", peak_entropy(col("text"), 20))
    )
    expected = [
        max(entropy(token[start : start + 20]) for start in range(len(token) - 19))
        for token in tokens
    ]
    assert [row["bits"] for row in actual] == pytest.approx(expected, abs=1e-9)


def test_detects_high_entropy_tokens_unless_allowlisted(spark):
    non_secrets = [
        "3f2b8c1e-9d47-4a60-b5e3-7c0d1f6a2e98",
        "TheQuickBrownFoxJumpsOverLazyDogs",
        "/usr/share/zoneinfo/right/v2/Pacific",
        string.ascii_letters + string.digits,
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
        f"build-{HIGH_ENTROPY_TOKEN}",
    ]
    texts = [
        f"😀 {HIGH_ENTROPY_TOKEN}.",
        f"{'z' * 200}{HIGH_ENTROPY_TOKEN}{'z' * 200}",
        HEX_TOKEN.upper(),
        HEX_TOKEN,
        *non_secrets,
    ]
    detections = [
        row["secrets"]
        for row in collect_sorted_by_id(
            find_secrets(documents(spark, texts), allow=["^build-"])
        )
    ]
    assert [
        [(span["start"], span["end"]) for span in spans] for spans in detections[:4]
    ] == [
        [(2, 32)],
        [(0, 430)],
        [(0, 40)],
        [(0, 40)],
    ]
    assert detections[3][0]["kind"] == "hex" and not any(detections[4:])


def test_redaction_merges_overlapping_spans_and_preserves_other_content(spark):
    texts = [
        f"\ufeff😀 token = '{HEX_TOKEN}'\ufeff and {HIGH_ENTROPY_TOKEN}",
        f"{HEX_TOKEN} " * 2000,
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts, extra=["secrets", "a.b"])
    expected = [
        "\ufeff😀 token = '[SECRET]'\ufeff and [SECRET]",
        "[SECRET] " * 2000,
        *EDGE_CASE_TEXTS,
    ]
    assert collect_sorted_by_id(redact_secrets(docs)) == [
        row | {"text": text} for row, text in zip(collect_sorted_by_id(docs), expected)
    ]


def test_scan_has_no_python_udf_or_shuffle_and_handles_empty_input(spark):
    assert not re.search(
        "Python|Arrow|Exchange",
        get_physical_plan(find_secrets(documents(spark, ["x"]))),
    )
    assert find_secrets(documents(spark, [])).collect() == []


def test_redacts_random_lowercase_alphanumeric_keys_of_at_least_20_characters(spark):
    # These keys are synthetic.
    rng = random.Random(2)
    alphabet = string.ascii_lowercase + string.digits
    keys = [
        "".join(rng.choices(alphabet, k=length))
        for length in (20, 24, 32, 40)
        for _ in range(200)
    ]
    non_secrets = [
        "internationalizations",
        "uncharacteristically2024",
        "x1y2" * 8,
        "31415926535897932384",
        keys[0][:19],
    ]
    # The allowlist treats a generated key with no digits as an ordinary word.
    non_secrets += [key for key in keys if key.isalpha()]
    keys = [key for key in keys if not key.isalpha()]
    texts = [f"use {token} here" for token in (*keys, *non_secrets)]
    redacted_texts = [
        row["text"]
        for row in collect_sorted_by_id(redact_secrets(documents(spark, texts)))
    ]
    misses_by_length = Counter(
        len(key)
        for key, text in zip(keys, redacted_texts)
        if text != "use [SECRET] here"
    )
    assert misses_by_length <= Counter({20: 2, 24: 1})
    assert redacted_texts[len(keys) :] == texts[len(keys) :]


def test_assignment_span_includes_name_but_only_value_is_redacted(spark):
    docs = documents(spark, [f"😀 Token = '{HEX_TOKEN}' password=short"])
    (scanned,), (redacted,) = collect_sorted_by_id(
        find_secrets(docs)
    ), collect_sorted_by_id(redact_secrets(docs))
    spans = [(span["kind"], span["start"], span["end"]) for span in scanned["secrets"]]
    assert spans == [("assign", 2, 51), ("hex", 11, 51)]
    assert redacted["text"] == "😀 Token = '[SECRET]' password=short"
