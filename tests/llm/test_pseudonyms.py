"""Tests for PII pseudonymization. All personal data and keys are synthetic."""

import re

import pytest

from pricecast.llm import queries
from pricecast.llm.feistel import Permutation
from pricecast.llm.pseudonyms import pseudonymize, restore
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

KEY = b"made-up key"
PII_SAMPLES = {
    "Zoë.Doe+7@mail.example.com": "email",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "123-45-6789": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.45": "ipv4",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "02/29/2020": "date",
    "29/02/2020": "date",
}


@pytest.fixture(scope="module")
def pseudonym_of(spark):
    rows = collect_sorted_by_id(
        pseudonymize(
            documents(spark, [f"😀 see {value}, then" for value in PII_SAMPLES]), KEY
        )
    )
    assert [[span["kind"] for span in row["pseudonyms"]] for row in rows] == [
        [kind] for kind in PII_SAMPLES.values()
    ]
    assert all(
        row["pseudonyms"][0]["start"]
        == 6
        == len(row["text"]) - row["pseudonyms"][0]["end"]
        for row in rows
    )
    return {value: row["text"][6:-6] for value, row in zip(PII_SAMPLES, rows)}


@pytest.mark.parametrize("size", [2, 10, 97, 256, 1000])
def test_permutation_is_invertible_and_has_no_fixed_points(size):
    permuted = [Permutation(KEY).apply(value, size, "test") for value in range(size)]
    assert sorted(permuted) == list(range(size)) and all(
        new != old for old, new in enumerate(permuted)
    )
    assert [
        Permutation(KEY, -1).apply(value, size, "test") for value in permuted
    ] == list(range(size))


def test_pseudonyms_change_values_and_preserve_format(pseudonym_of):
    def to_format_mask(value):
        return re.sub(
            r"\w",
            lambda match: (
                "9" if match[0].isdigit() else "A" if match[0].isupper() else "a"
            ),
            value,
        )

    assert all(
        new != old and to_format_mask(new) == to_format_mask(old)
        for old, new in pseudonym_of.items()
    )


def test_pseudonyms_are_consistent_across_formats(pseudonym_of):
    assert (
        pseudonym_of["4111-1111-1111-1111"].replace("-", "")
        == pseudonym_of["4111111111111111"]
    )
    assert re.findall(r"\d+", pseudonym_of["+1 (202) 555-0143"])[1:] == pseudonym_of[
        "202.555.0143"
    ].split(".")
    assert (
        pseudonym_of["2020-02-29"].split("-")
        == pseudonym_of["29.02.2020"].split(".")[::-1]
    )


def test_restore_recovers_original_values_only_with_correct_key(spark):
    texts = [
        " and ".join(PII_SAMPLES),
        f"{generate_text(0, 50_000)}\nborn 14 March 1987",
        *EDGE_CASE_TEXTS,
    ]
    pseudonymized_df = pseudonymize(documents(spark, texts), KEY)
    assert [
        row["text"] for row in collect_sorted_by_id(restore(pseudonymized_df, KEY))
    ] == texts
    wrong_key_text = " ".join(
        row["text"] or ""
        for row in collect_sorted_by_id(restore(pseudonymized_df, b"another key"))
    )
    assert not any(value in wrong_key_text for value in [*PII_SAMPLES, "14 March 1987"])


def test_preserves_invalid_pii_edge_case_rows_and_other_columns(spark):
    texts = [
        "4111111111111112 999.1.1.1 1.2.3.4.5 2021-02-30 666-12-3456 GB00WEST12345698765432 a@b 42",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts, extra=["pseudonyms", "a.b"])
    assert collect_sorted_by_id(pseudonymize(docs_df, KEY)) == [
        row | {"pseudonyms": []} for row in collect_sorted_by_id(docs_df)
    ]
    assert pseudonymize(documents(spark, []), KEY).collect() == []


def test_query_replaces_all_email_and_ip_addresses(spark, tiny_dir):
    before = {
        row["doc_id"]: row["text"]
        for row in collect_sorted_by_id(queries.read_corpus(spark, tiny_dir))
    }
    after = {
        row["doc_id"]: row["text"]
        for row in collect_sorted_by_id(
            queries.pseudonymized_documents(spark, tiny_dir)
        )
    }
    addresses = [
        (doc_id, address)
        for doc_id, text in before.items()
        for address in re.findall(r"\S+@\S+|(?:\d+\.){3}\d+", text)
    ]
    assert addresses and not any(
        address in after[doc_id] for doc_id, address in addresses
    )
