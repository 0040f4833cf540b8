import random
import zlib
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pricecast.llm import packing, queries
from pricecast.llm.tokenizing import TextTokenizer, WordTokenizer
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text


def assert_gapless(plan, capacity):
    sorted_plan = plan.sort_values(["sequence_id", "offset"])
    end_offsets = sorted_plan.groupby("sequence_id")["length"].cumsum()
    assert (
        end_offsets - sorted_plan["length"] == sorted_plan["offset"]
    ).all() and end_offsets.max() <= capacity


def brute_force_min_bins(lengths, capacity):
    def count_next_fit_bins(ordered_lengths):
        n_bins, remaining = 0, 0
        for length in ordered_lengths:
            n_bins, remaining = (
                (n_bins, remaining - length)
                if length <= remaining
                else (n_bins + 1, capacity - length)
            )
        return n_bins

    return min(map(count_next_fit_bins, permutations(lengths)))


def test_packing_plan_assigns_every_token_exactly_once(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 2047,
        "a " * 2048,
        generate_text(0, 20_000),
        *[generate_text(seed, 10 * seed) for seed in range(60)],
    ]
    documents(spark, texts, extra=["length", "pieces", "offset"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    plan = (
        queries.packing_plan(spark, str(tmp_path))
        .toPandas()
        .sort_values(["doc_id", "piece"])
    )
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = np.split(ids, range(2048, len(ids), 2048))
        expected += [
            [doc_id, i, 2048 * i, len(chunk), zlib.crc32(chunk.tobytes())]
            for i, chunk in enumerate(chunks)
        ]
    assert (
        plan[["doc_id", "piece", "start", "length", "ids_crc32"]].to_numpy().tolist()
        == expected
    )
    assert_gapless(plan, 2048)


def test_per_word_tokenization_matches_full_text_tokenization():
    rng = random.Random(0)
    tokenizer_json = Path(queries.get_tokenizer_path("word_bpe_49k.json")).read_text(
        encoding="utf-8"
    )
    fragments = [
        *"theTHEÉéßİΣς'sS.,!<|>12    \n\x1c\u00a0\u0301\u0338語😀",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(1000)]
    reference = Tokenizer.from_str(tokenizer_json)
    word_tokenizer = WordTokenizer(tokenizer_json)
    expected = [
        np.array(reference.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        for text in texts
    ]
    assert word_tokenizer.ids_of(pa.array(texts)).to_pylist() == expected
    assert TextTokenizer(tokenizer_json).ids_of(pa.array(texts)).to_pylist() == expected
    assert word_tokenizer.ids_of(pa.array(["", " "])).to_pylist() == [b"", b""]


def test_lower_bound_never_exceeds_optimum_and_is_tighter_than_total_length_bound():
    rng = np.random.default_rng(0)
    for capacity in [1, 2, 7, 20, 21] * 20:
        lengths = rng.integers(1, capacity + 1, size=6)
        bins = packing.best_fit_decreasing(lengths, capacity)
        assert np.bincount(bins, lengths).max() <= capacity
        assert (
            packing.lower_bound(lengths, capacity)
            <= brute_force_min_bins(lengths.tolist(), capacity)
            <= bins.max() + 1
        )
    assert packing.lower_bound(np.full(10, 34), 100) == 5


def test_best_fit_selects_bin_with_least_remaining_capacity():
    assert packing.best_fit_decreasing(np.array([1, 4, 5, 7]), 10).tolist() == [
        1,
        1,
        1,
        0,
    ]


def test_exchanges_between_underfilled_partitions_reduce_sequence_count(spark):
    chunks_df = spark.createDataFrame(
        pa.table({"length": np.random.default_rng(0).integers(15, 50, size=1600)})
    )
    baseline, exchanged = (
        packing.pack_sequences(
            chunks_df, 100, partition_pieces=100, max_exchanges=n
        ).toPandas()
        for n in (0, 2)
    )
    assert_gapless(exchanged, 100)
    assert (
        len(exchanged.dropna()) == 1600
        and exchanged["sequence_id"].nunique() < baseline["sequence_id"].nunique()
    )


def test_assembled_sequences_include_documents_with_duplicate_and_null_ids(spark):
    docs_df = documents(spark, ["a b", "a b", None], ids=[1, 1, None]).coalesce(1)
    chunks_df = packing.chunk_documents(
        docs_df,
        queries.get_tokenizer_path("byte_bpe_50k.json"),
        capacity=8,
        end_id=50256,
    )
    (sequence,) = packing.assemble_sequences(
        packing.pack_sequences(chunks_df, 8)
    ).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [
        64,
        275,
        50256,
        64,
        275,
        50256,
        50256,
    ]
    assert (sequence.doc_ids, sequence.offsets) == ([1, 1, None], [0, 3, 6])


@pytest.mark.parametrize("lengths", [[], [None, 0, 11]])
def test_chunks_with_invalid_lengths_get_null_sequence_id_and_offset(spark, lengths):
    chunks_df = spark.createDataFrame(
        [(length, 5, 5) for length in lengths], "length long, offset long, key long"
    )
    assert [
        (row.key, row.sequence_id, row.offset)
        for row in packing.pack_sequences(chunks_df, 10).collect()
    ] == [(5, None, None) for _ in lengths]
