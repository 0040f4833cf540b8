"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

from pricecast.llm import chat
from tests.llm.corpus import collect_sorted_by_id

SCHEMA = "conv_id long, turn long, role string, text string"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_template_delimits_turns_and_loss_spans_cover_only_assistant_text(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "</s>\\"), (1, 0, "user", "hé😀")], SCHEMA
    )
    (row,) = chat.format_conversations(turns_df).collect()
    assert row.text == "<|user|>\nhé😀</s>\n<|assistant|>\n<\\/s>\\\\</s>\n"
    assert [row.text[start:end] for start, end in row.loss_spans] == ["<\\/s>\\\\"]
    ((start, end),) = (
        chat.format_conversations(turns_df, learn_end=True).first().loss_spans
    )
    assert row.text[start:end] == "<\\/s>\\\\</s>\n"


def test_adversarial_malformed_and_long_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [*chat.CONTROL_STRINGS, *"\\<|>/s\n😀a"]
    roles = ["user", "assistant", "assistant", None, "|>\n<", "\\"]

    def random_text():
        return rng.choice([None, "", *["".join(rng.choices(fragments, k=12))] * 5])

    rows = [
        (
            rng.choice([0, 0, None, rng.randrange(30)]),
            rng.randrange(40),
            rng.choice(roles),
            random_text(),
        )
        for _ in range(900)
    ]
    rows += [
        (1, None, "user", "last"),
        (2, 0, "assistant", "é</s>" * 400_000),
        *[(3, 0, "user", "again")] * 50,
    ]
    turns_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS block", "3 AS n_turns"
    )
    formatted_df = chat.format_conversations(turns_df, part_turns=16)
    parts = formatted_df.toArrow().to_pylist()
    assert all(
        part["text"].count("</s>") == part["n_turns"] <= 16
        and "[INST]" not in part["text"]
        for part in parts
    )

    audits = collect_sorted_by_id(chat.audit(formatted_df), "conv_id")
    assert {audit["conv_id"] for audit in audits} == {row[0] for row in rows}
    for audit in audits:
        conv_turns = sorted(
            (row[1] is None, row[1], row[2] or "", row[3] or "")
            for row in rows
            if row[0] == audit["conv_id"]
        )
        assistant_text = "".join(
            text for *_, role, text in conv_turns if role == "assistant"
        )
        assert (audit["n_turns"], audit["loss_chars"], audit["loss_sha256"]) == (
            len(conv_turns),
            len(assistant_text),
            sha256(assistant_text),
        )
        assert audit["turns_sha256"] == sha256(
            "".join(f"{role}\n{text}\n" for *_, role, text in conv_turns)
        )
        assert audit["formatted_chars"] == sum(
            len(part["text"]) for part in parts if part["conv_id"] == audit["conv_id"]
        )


def test_empty_input_returns_no_rows(spark):
    assert (
        chat.audit(
            chat.format_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )
