"""Synthetic texts and brute-force reference helpers for the corpus tests."""

import random
import re
import string
from itertools import combinations

import pyarrow as pa

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "naïve 😀 café\u00a0au\u2003lait\x1c!",
    "\ufeffmark\x00nul",
    "same",
    "same",
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8)))
            for _ in range(n_words)
        )
        + "."
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, ids=None, extra=()):
    """Build a documents DataFrame. Each column in ``extra`` alternates between its own name and null."""
    columns = {
        "doc_id": pa.array(ids or range(len(texts)), pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(
            [None if i % 2 else name for i in range(len(texts))], pa.string()
        )
        for name in extra
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(2)


def collect_sorted_by_id(df, id_column="doc_id") -> list[dict]:
    return sorted(
        df.toArrow().to_pylist(),
        key=lambda row: (row[id_column] is None, row[id_column]),
    )


def brute_force_components(sets: list[set], threshold_percent: int) -> list[int]:
    """Label each set with the lowest index in its connected component, using all-pairs Jaccard similarity."""
    labels = list(range(len(sets)))
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (
            labels[i] != labels[j]
            and a
            and 100 * len(a & b) >= threshold_percent * len(a | b)
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return labels


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
