"""Format conversations as training texts with a loss mask.

A turn is written as ``<|role|>``, a newline, its text, ``</s>`` and a newline. A whole batch is assembled at once:
offsets are computed from the segment lengths, and a single scatter copies the bytes into a preallocated buffer.

Roles and texts are escaped by doubling backslashes and inserting a backslash after a control string's first character.
This prevents text from injecting a turn, and unescaping restores the original.
"""

import hashlib
import re
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pricecast.llm.batches import (
    with_batch_columns,
    limit_batch_size,
    lengths_to_offsets,
)
from pricecast.llm.columns import null_to_empty

# Control strings of this chat template and of other common ones, which a tokenizer may also treat as special tokens.
CONTROL_STRINGS = (
    "<|",
    "|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<<SYS>>",
    "<</SYS>>",
)

_OPEN, _CLOSE, _END = "<|", "|>\n", "</s>\n"
_TURN = re.compile(
    f"{re.escape(_OPEN)}(.*?){re.escape(_CLOSE)}(.*?){re.escape(_END)}", re.DOTALL
)
_ESCAPE = re.compile(r"\\(.)", re.DOTALL)
_SCATTER_BYTES = 2**20
_FORMATTED_SCHEMA = (
    "n_turns int, text string, loss_spans array<struct<start: bigint, end: bigint>>"
)
_AUDIT_SCHEMA = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def format_conversations(
    turns_df: DataFrame,
    loss_role: str = "assistant",
    learn_end: bool = False,
    part_turns: int = 1024,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` into a single ``text`` with its ``loss_spans``.

    Spans are in code points and cover the texts of ``loss_role``, plus their end markers if ``learn_end`` is set. Each
    conversation produces one row unless it exceeds ``part_turns`` turns. In that case it is split across tasks into
    multiple rows, whose texts concatenate in ``part`` order.

    Texts are never truncated, and a null role or text is treated as empty. Every row is a turn, including duplicates.
    Ties on ``turn`` are broken by role and then text, and null turns sort last. Rows with a null ``conv_id`` form one
    conversation. Empty input gives empty output, and other columns are ignored.
    """
    block = coalesce(floor(col("turn") / part_turns), lit(2**63 - 1)).alias("block")
    normalized_df = turns_df.select(
        "conv_id",
        block,
        "turn",
        null_to_empty("role").alias("role"),
        null_to_empty("text").alias("text"),
    )
    row_index = (
        row_number().over(
            Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
        )
        - 1
    )
    page_groups = normalized_df.withColumn(
        "page", floor(row_index / part_turns)
    ).groupBy("conv_id", "block", "page")
    aggregated_df = page_groups.agg(
        sort_array(collect_list(struct("turn", "role", "text"))).alias("turns")
    )
    parts_df = aggregated_df.select(
        "conv_id", struct("block", "page").alias("part"), "turns"
    )

    def assemble_batch(conversations: pa.ListArray) -> dict[str, pa.Array]:
        return _assemble(conversations, loss_role, learn_end)

    return with_batch_columns(
        parts_df, col("turns"), _FORMATTED_SCHEMA, assemble_batch
    ).drop("turns")


def unescape(text: str) -> str:
    return _ESCAPE.sub(r"\1", text)


def parse(formatted_text: str) -> list[tuple[str, str]]:
    """Parse a formatted text into one ``(role, text)`` pair per turn."""
    return [
        (unescape(role), unescape(text)) for role, text in _TURN.findall(formatted_text)
    ]


def audit(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and digests of formatted conversations for reconciliation against the source.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped text in the loss spans. SHA-256 is sequential, so one task streams all of a conversation's parts.
    """
    schema = StructType.fromDDL(_AUDIT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        audit_rows = (
            (conv_id, *_compute_digests(conv_parts))
            for conv_id, conv_parts in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(audit_rows, 4096):
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    limit_batch_size(formatted_df.sparkSession)
    return (
        formatted_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(audit_partition, schema)
    )


def _compute_digests(parts: Iterator[dict]) -> tuple[int, str, int, str, int]:
    n_turns = loss_chars = formatted_chars = 0
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    for part in parts:
        turns = parse(part["text"])
        loss_text = "".join(
            unescape(part["text"][span["start"] : span["end"]])
            for span in part["loss_spans"]
        )
        turns_digest.update(
            "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        n_turns += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(part["text"])
    return (
        n_turns,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )


def _assemble(
    conversations: pa.ListArray, loss_role: str, learn_end: bool
) -> dict[str, pa.Array]:
    turns = conversations.flatten()
    n_turns = conversations.value_lengths()
    roles, texts = (_escape_texts(turns.field(name)) for name in ("role", "text"))
    pool = pa.concat_arrays([pa.array([_OPEN, _CLOSE, _END], roles.type), roles, texts])

    # Each turn consists of five segments, stored as indices into the string pool.
    segments = np.tile([0, 3, 1, 3 + len(turns), 2], (len(turns), 1))
    segments[:, [1, 3]] += np.arange(len(turns))[:, None]
    segments = segments.ravel()
    turn_offsets = lengths_to_offsets(n_turns.to_numpy())
    byte_lengths = pc.binary_length(pool).to_numpy()
    src_offsets = lengths_to_offsets(byte_lengths)[segments]
    dst_offsets = lengths_to_offsets(byte_lengths[segments])
    output = pa.allocate_buffer(int(dst_offsets[-1]))
    _scatter(
        np.frombuffer(pool.buffers()[2], np.uint8),
        src_offsets,
        np.frombuffer(output, np.uint8),
        dst_offsets,
    )
    formatted_texts = pa.LargeStringArray.from_buffers(
        len(conversations), pa.py_buffer(dst_offsets[5 * turn_offsets]), output
    )

    char_offsets = lengths_to_offsets(pc.utf8_length(pool).to_numpy()[segments])
    loss_turns = np.flatnonzero(pc.equal(turns.field("role"), loss_role))
    conv_starts = np.repeat(char_offsets[5 * turn_offsets[:-1]], n_turns)[loss_turns]
    starts = char_offsets[5 * loss_turns + 3] - conv_starts
    ends = char_offsets[5 * loss_turns + 4 + learn_end] - conv_starts
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    loss_spans = pa.ListArray.from_arrays(
        np.searchsorted(loss_turns, turn_offsets), spans
    )
    return {"n_turns": n_turns, "text": formatted_texts, "loss_spans": loss_spans}


def _scatter(
    pool: np.ndarray,
    src_offsets: np.ndarray,
    output: np.ndarray,
    dst_offsets: np.ndarray,
) -> None:
    """Copy each segment from the pool to its output offset. Index arrays are large, so they are built in chunks."""
    shifts = src_offsets - dst_offsets[:-1]
    for start in range(0, len(output), _SCATTER_BYTES):
        end = min(start + _SCATTER_BYTES, len(output))
        output[start:end] = pool[
            np.arange(start, end)
            + np.repeat(shifts, np.diff(dst_offsets.clip(start, end)))
        ]


def _escape_texts(texts: pa.Array) -> pa.Array:
    texts = pc.replace_substring(texts, "\\", "\\\\")
    for control in CONTROL_STRINGS:
        texts = pc.replace_substring(texts, control, f"{control[0]}\\{control[1:]}")
    return texts
