import hashlib
import random

import pyarrow as pa
import pytest
import tiktoken

from pricecast.llm import bpe, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def make_tiktoken_encoding(ranks, pattern=bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(queries.get_tokenizer_path("byte_bpe_50k.tiktoken"))


def test_token_round_trip_matches_tiktoken_and_restores_text(spark, ranks, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "it's <|endoftext|>  we'll\n\n go  ",
        "a" * 20_001,
        generate_text(0, 30_000),
        generate_text(1, 2000).replace(" ", ""),
    ]
    documents(spark, texts, extra=["ids", "decoded"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    reference = make_tiktoken_encoding(ranks)
    for text, row in zip(
        texts,
        collect_sorted_by_id(queries.token_round_trip(spark, str(tmp_path))),
        strict=True,
    ):
        ids = reference.encode_ordinary(text or "")
        assert row["n_tokens"] == len(ids)
        assert (
            row["ids_sha256"]
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert (
            row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        )


@pytest.mark.parametrize(
    ("name", "pattern"),
    [
        ("byte_bpe_50k.tiktoken", bpe.SPLIT_PATTERN),
        ("byte_bpe_multi_50k.tiktoken", r"\S+\s*|\s+"),
    ],
)
def test_encoder_matches_tiktoken_when_cache_overflows(monkeypatch, name, pattern):
    monkeypatch.setattr("pricecast.llm.piece_cache._MAX_BYTES", 1000)
    rng = random.Random(0)
    ranks = bpe.read_ranks(queries.get_tokenizer_path(name))
    encoder = bpe.TextEncoder(bpe.Vocabulary(ranks), pattern)
    reference = make_tiktoken_encoding(ranks, pattern)
    for alphabet in (
        "aaab ",
        "the'sll 19 \n\t\x1c\x85\u00a0\u2003\u3000\u200bé\u0301語😀.!",
        "etaoinshr" * 4 + " ",
    ):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 120))) for _ in range(300)
        ]
        assert encoder.ids_of(pa.array(texts)).to_pylist() == [
            reference.encode_ordinary(text) for text in texts
        ]
    assert encoder.ids_of(pa.array(["", ""])).to_pylist() == [[], []]


def test_unknown_ids_decode_to_null_and_empty_input_returns_no_rows(spark, ranks):
    id_lists = [[ranks[b"a"], ranks[b"b"]], [], None, [None], [-5], [10**6]]
    df = spark.createDataFrame(
        enumerate(id_lists), "doc_id long, ids array<int>"
    ).coalesce(1)
    assert [row["decoded"] for row in collect_sorted_by_id(bpe.decode(df, ranks))] == [
        b"ab",
        b"",
        None,
        None,
        None,
        None,
    ]
    assert bpe.encode(documents(spark, []), ranks).collect() == []
