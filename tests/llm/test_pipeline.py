import hashlib

from pyspark.sql.functions import length

import corpus_pipeline
from pricecast.llm.staging import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)


def test_each_stage_processes_previous_stage_output(spark):
    first, second, third, footer = (generate_text(seed, 90) for seed in range(4))
    # Same words as the original, rewrapped into lines too short to match in line deduplication.
    rewrapped = "".join(
        word + (" " if i % 9 else "\n") for i, word in enumerate(first.split(), 1)
    )
    # The credential is a fake test value.
    text_with_secret = f"{third} token = {hashlib.sha1(b'made up').hexdigest()}"
    texts = [
        first,
        first,
        rewrapped,
        f"{second}\n{footer}",
        f"{text_with_secret}\n{footer}",
        second.upper(),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(
        spark,
        texts,
        extra=["failures", "n_removed_lines", "others", "secrets", "length", "a.b"],
    )
    docs_df = docs_df.withColumn("n_chars", length("text").cast("bigint"))
    input_dtypes, results = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = store(stage(spark, docs_df, "unused")).rows
        results.append(collect_sorted_by_id(docs_df))

    assert [[row["doc_id"] for row in rows] for rows in results] == [
        [0, 1, 2, 3, 4],
        [0, 2, 3, 4],
        *[[0, 3, 4]] * 3,
    ]
    assert [row["text"] for row in results[3]] == [
        first,
        texts[3],
        f"{third} token = [SECRET]",
    ]
    assert all(
        row["n_chars"] == len(row["text"]) for rows in results[:4] for row in rows
    )


def test_empty_input_returns_empty_packing_plan(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
