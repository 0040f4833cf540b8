"""Token id caching, to avoid tokenizing the same piece of text repeatedly."""

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Token ids are serialized to bytes with this dtype.
TOKEN_ID = np.dtype("<u4")

_ENTRY_BYTES = 120
_MAX_BYTES = 112 * 2**20


class PieceCache:
    """Caches token ids by piece. The cache is cleared when full, since frequent pieces quickly repopulate it."""

    def __init__(self, encode_pieces: Callable[[list[str]], Iterable[bytes]]) -> None:
        self._encode_pieces = encode_pieces
        self._ids: dict[str, bytes] = {}
        self._bytes = 0

    def ids_of(self, pieces: pa.Array) -> pa.BinaryArray:
        if self._bytes > _MAX_BYTES:
            self._ids, self._bytes = {}, 0
        dict_array = pc.dictionary_encode(pieces)
        distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
        ids = np.fromiter(map(self._ids.get, distinct), object, len(distinct))
        if misses := distinct[is_miss := np.equal(ids, None)].tolist():
            encoded = np.fromiter(self._encode_pieces(misses), object, len(misses))
            ids[is_miss] = encoded
            self._ids.update(zip(misses, encoded))
            self._bytes += _ENTRY_BYTES * len(misses) + sum(
                map(len, chain(misses, encoded))
            )
        return pa.array(ids, pa.binary()).take(dict_array.indices)


def split_ids(ids: np.ndarray | list[int], counts: np.ndarray) -> list[bytes]:
    """Split token ids into consecutive byte strings with the given token counts."""
    packed = np.asarray(ids, TOKEN_ID).tobytes()
    ends = (np.cumsum(counts) * TOKEN_ID.itemsize).tolist()
    return [packed[start:end] for start, end in zip([0, *ends], ends)]


def join_ids(ids: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate the token ids of the pieces between each pair of consecutive offsets."""
    return pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")
