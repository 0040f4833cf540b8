"""Batch text tokenization using the ``tokenizers`` library."""

import string
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from pricecast.llm.batches import Words
from pricecast.llm.piece_cache import PieceCache, join_ids, split_ids

_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
# Excludes the apostrophe and the angle bracket, which can start a contraction or a special token.
_PLAIN_PUNCTUATION = '!"#$%&()*,.:;?'
_PIECES_PER_CALL = 256


class TextTokenizer:
    """Encodes whole texts with any tokenizer, without adding special tokens."""

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def ids_of(self, texts: pa.Array) -> pa.BinaryArray:
        return pa.array(list(_encode(self._tokenizer, texts.to_pylist())), pa.binary())


class WordTokenizer(TextTokenizer):
    """A much faster :class:`TextTokenizer` that produces the same token IDs for CLIP-style tokenizers.

    These lowercase the text, drop whitespace and split letters from punctuation, so each distinct word is tokenized
    only once. A run of Latin letters needs no further normalization and is passed directly to the byte-level model.
    """

    def __init__(self, tokenizer_json: str) -> None:
        super().__init__(tokenizer_json)
        byte_level = Tokenizer(self._tokenizer.model)
        byte_level.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._stems, self._rests = PieceCache(partial(_encode, byte_level)), PieceCache(
            partial(_encode, self._tokenizer)
        )

    def ids_of(self, texts: pa.Array) -> pa.BinaryArray:
        words = Words.of(texts)
        stems = pc.ascii_rtrim(words.vocabulary, _PLAIN_PUNCTUATION)
        is_latin = pc.match_substring_regex(stems, f"^[{_LATIN_LETTERS}]+$")
        suffixes = pc.if_else(
            is_latin, pc.utf8_ltrim(words.vocabulary, _LATIN_LETTERS), words.vocabulary
        )
        stems = pc.if_else(is_latin, pc.utf8_lower(stems), "")
        ids = pc.binary_join_element_wise(
            self._stems.ids_of(stems), self._rests.ids_of(suffixes), b""
        )
        return join_ids(
            ids.take(words.ids), np.searchsorted(words.rows, np.arange(len(texts) + 1))
        )


def _encode(tokenizer: Tokenizer, pieces: list[str]) -> Iterator[bytes]:
    for batch in batched(pieces, _PIECES_PER_CALL):
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        yield from split_ids(
            encoding.ids,
            np.bincount(np.array(encoding.word_ids, int), minlength=len(batch)),
        )
