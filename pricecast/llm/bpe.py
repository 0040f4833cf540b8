"""Byte-level BPE encoding and decoding.

A piece starts as one token per byte. A segment tree over its byte positions stores, at each token's start, the rank
of merging that token with the next, with the position in the low bits. The root is therefore the leftmost pair with
the lowest rank. A merge updates three leaves, so a piece of n bytes takes O(n log n) in the worst case.
"""

import base64
from collections.abc import Sequence
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pricecast.llm.batches import (
    with_batch_columns,
    lengths_to_offsets,
    cache_per_worker,
)
from pricecast.llm.columns import null_to_empty
from pricecast.llm.piece_cache import TOKEN_ID, PieceCache, join_ids, split_ids

# GPT-2's pre-tokenization pattern, which splits a text into pieces that are merged independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_PAIR = np.iinfo(np.int64).max
# Below this many pieces of the same tree width, NumPy's per-call overhead outweighs the gain from vectorizing.
_VECTORIZED_PIECES = 32
# Maximum positions per vectorized batch, so that the trees fit in the CPU cache.
_VECTORIZED_POSITIONS = 2**15
# UTF-8 lead bytes of the Unicode whitespace characters.
_WHITESPACE_LEAD_BYTES = list(b"\t\n\v\f\r \xc2\xe1\xe2\xe3")


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file with one base64 token and its rank per line. Only the driver needs the file."""
    fields = Path(path).read_bytes().split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2], strict=True)
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} is not byte-level: it lacks a token for some byte")
    return ranks


def encode(
    df: DataFrame,
    ranks: dict[bytes, int],
    pattern: str = SPLIT_PATTERN,
    text_col: str = "text",
    verify: bool = False,
) -> DataFrame:
    """Add ``ids``, the token ids of the full text. With ``verify``, also add ``decoded``, the round-tripped bytes.

    There are no special tokens. Null and empty texts produce no ids, and rank ties merge leftmost first. Each row is
    encoded independently, including duplicates, and empty input gives empty output. Other columns pass through
    unchanged, nulls included, unless an added column of the same name replaces them. No shuffle is required.
    """
    get_encoder = cache_per_worker(
        df.sparkSession,
        ranks,
        lambda broadcast_ranks: TextEncoder(Vocabulary(broadcast_ranks), pattern),
    )

    def encode_batch(texts: pa.Array) -> dict[str, pa.Array]:
        ids = get_encoder().ids_of(texts)
        return (
            {"ids": ids, "decoded": get_encoder().vocabulary.decode(ids)}
            if verify
            else {"ids": ids}
        )

    return with_batch_columns(
        df,
        null_to_empty(text_col),
        "ids array<int>" + ", decoded binary" * verify,
        encode_batch,
    )


def decode(df: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes the ids decode to. It is null if the list is null or has a null or unknown id."""
    get_vocabulary = cache_per_worker(df.sparkSession, ranks, Vocabulary)
    return with_batch_columns(
        df,
        col(ids_col),
        "decoded binary",
        lambda batch: {"decoded": get_vocabulary().decode(batch)},
    )


class Vocabulary:
    """Per-worker lookup tables for one set of BPE ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        # The last entry is a null sentinel for out-of-vocabulary ids.
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 2)],
            pa.binary(),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        indices = ids.flatten().fill_null(-1).to_numpy().astype(np.uint32)
        tokens = self._tokens.take(np.minimum(indices, len(self._tokens) - 1))
        offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def encode(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Return the packed token ids of each piece. Pieces with the same tree width are batched together."""
        pieces_by_width: dict[int, list[bytes]] = {}
        for piece in pieces:
            pieces_by_width.setdefault(1 << len(piece).bit_length(), []).append(piece)
        ids_by_piece: dict[bytes, bytes] = {}
        for width, group in pieces_by_width.items():
            for batch in batched(group, max(1, _VECTORIZED_POSITIONS // width)):
                if len(batch) >= _VECTORIZED_PIECES:
                    ids_by_piece.update(
                        zip(batch, self._merge_in_lockstep(batch, width))
                    )
                else:
                    ids_by_piece.update(
                        (piece, self._merge_alone(piece, width)) for piece in batch
                    )
        return [ids_by_piece[piece] for piece in pieces]

    def _merge_alone(self, piece: bytes, width: int) -> bytes:
        """Apply BPE merges to one piece, tracking its tokens in a doubly linked list indexed by start byte."""
        size, tree = len(piece), [_NO_PAIR] * (2 * width)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size + 1))

        def compute_leaf(start: int) -> int:
            rank = (
                self._ranks.get(piece[start : next_pos[next_pos[start]]])
                if next_pos[start] < size
                else None
            )
            return _NO_PAIR if rank is None else rank << _POSITION_BITS | start

        def update_tree(position: int, value: int) -> None:
            node = width + position
            while node and tree[node] != value:
                tree[node], value, node = value, min(value, tree[node ^ 1]), node >> 1

        for position in range(size):
            update_tree(position, compute_leaf(position))
        while tree[1] != _NO_PAIR:
            left = tree[1] & _POSITION_MASK
            right = next_pos[left]
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            update_tree(right, _NO_PAIR)
            update_tree(left, compute_leaf(left))
            if left:
                update_tree(prev_pos[left], compute_leaf(prev_pos[left]))

        ids, start = [], 0
        while start < size:
            ids.append(self._ranks[piece[start : next_pos[start]]])
            start = next_pos[start]
        return np.array(ids, TOKEN_ID).tobytes()

    def _merge_in_lockstep(self, pieces: Sequence[bytes], width: int) -> list[bytes]:
        """Vectorized :meth:`_merge_alone` with one row per piece. Each step applies one merge per unfinished tree.

        Inactive positions hold token id -1. Every row ends with one, because its tree is wider than its piece.
        """
        rows, positions = np.arange(len(pieces)), np.arange(width)
        tokens = np.full((len(pieces), width), -1)
        is_byte = positions < np.array([len(piece) for piece in pieces])[:, None]
        tokens[is_byte] = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        next_pos = np.tile(positions + 1, (len(pieces), 1))
        prev_pos = np.tile(positions - 1, (len(pieces), 1))

        tree = np.full((len(pieces), 2 * width), _NO_PAIR)
        tree[:, width:-1] = self._pairs(tokens[:, :-1], tokens[:, 1:], positions[:-1])
        for level in (width >> shift for shift in range(1, width.bit_length())):
            children = tree[:, 2 * level : 4 * level]
            tree[:, level : 2 * level] = np.minimum(children[:, ::2], children[:, 1::2])
        nodes = tree.reshape(-1)

        def update_trees(rows: np.ndarray, starts: np.ndarray) -> None:
            values = self._pairs(
                tokens[rows, starts], tokens[rows, next_pos[rows, starts]], starts
            )
            row_offsets = rows * 2 * width
            node = width + starts
            for _ in range(width.bit_length()):
                nodes[row_offsets + node] = values
                values = np.minimum(values, nodes[row_offsets + (node ^ 1)])
                node = node >> 1

        while len(rows := rows[tree[rows, 1] != _NO_PAIR]):
            rank = tree[rows, 1] >> _POSITION_BITS
            left = tree[rows, 1] & _POSITION_MASK
            right = next_pos[rows, left]
            successor = next_pos[rows, right]
            tokens[rows, left], tokens[rows, right] = rank, -1
            next_pos[rows, left], prev_pos[rows, successor] = successor, left
            update_trees(rows, right)
            update_trees(rows, left)
            update_trees(rows[left > 0], prev_pos[rows, left][left > 0])
        return split_ids(tokens[tokens >= 0], (tokens >= 0).sum(axis=1))

    def _pairs(
        self, left: np.ndarray, right: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the tree leaves for token id pairs. An inactive token makes the key negative, so the lookup misses."""
        keys = left << _POSITION_BITS | right
        indices = self._merges.index.get_indexer(keys.ravel()).reshape(keys.shape)
        return np.where(
            indices < 0,
            _NO_PAIR,
            self._merges.to_numpy()[indices] << _POSITION_BITS | positions,
        )

    @cached_property
    def _merges(self) -> pd.Series:
        """The merged token's rank for every mergeable id pair, plus a sentinel so the table is never empty."""
        merges = {_NO_PAIR: 0}
        for token, rank in self._ranks.items():
            for split in range(1, len(token)):
                if token[:split] in self._ranks and token[split:] in self._ranks:
                    merges[
                        self._ranks[token[:split]] << _POSITION_BITS
                        | self._ranks[token[split:]]
                    ] = rank
        return pd.Series(merges)


class TextEncoder:
    """A caching BPE encoder that splits and merges a chunk of text only on a cache miss."""

    def __init__(self, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN) -> None:
        self.vocabulary = vocabulary
        self._splitter = regex.compile(pattern)
        self._cache = PieceCache(self._encode)

    def ids_of(self, texts: pa.Array) -> pa.ListArray:
        data = np.frombuffer(
            b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8
        )
        text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._splitter.pattern == SPLIT_PATTERN:
            # With this pattern, a space followed by non-whitespace always starts a new piece.
            spaces = np.flatnonzero(data[:-1] == ord(" "))
            is_boundary[spaces[~np.isin(data[spaces + 1], _WHITESPACE_LEAD_BYTES)]] = (
                True
            )
        boundaries = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        packed_ids = join_ids(
            self._cache.ids_of(chunks), np.searchsorted(boundaries, text_offsets)
        ).to_pylist()
        offsets = lengths_to_offsets(
            [len(ids) // TOKEN_ID.itemsize for ids in packed_ids]
        )
        return pa.ListArray.from_arrays(
            offsets, np.frombuffer(b"".join(packed_ids), TOKEN_ID).astype(np.int32)
        )

    def _encode(self, chunks: list[str]) -> list[bytes]:
        pieces_per_chunk = [
            self._splitter.findall(chunk, concurrent=False) for chunk in chunks
        ]
        unique_pieces = list(set(chain.from_iterable(pieces_per_chunk)))
        ids_by_piece = dict(
            zip(
                unique_pieces,
                self.vocabulary.encode([piece.encode() for piece in unique_pieces]),
            )
        )
        return [
            b"".join([ids_by_piece[piece] for piece in pieces])
            for pieces in pieces_per_chunk
        ]
