"""Batch encoding with a cache, so that each distinct word is tokenized only once.

Byte-level tokenizers pre-tokenize text into :mod:`pieces` and never merge across piece boundaries.
Some boundaries can be detected from just two bytes. The *chunks* between them, typically a space
followed by a word, encode to the same ids regardless of context.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from daybook.llm import arrays

ID_LIST_TYPE = pa.list_(pa.int32())

# Bytes of text encoded per batch. Larger batches contain more duplicate chunks.
ENCODE_BATCH_BYTES = 4 * 1024**2

# The cache of chunks and their token ids is cleared when it exceeds this size.
MEMO_BYTES = 32 * 1024**2

# Bytes that can start a whitespace character in UTF-8.
_MAY_START_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r\xc2\xe1\xe2\xe3"))


def find_chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of chunk boundaries.

    A chunk starts at the beginning of a text, at a space before a word, at a period or comma after
    an ASCII letter, or at a newline after any visible ASCII character.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_start = np.zeros(len(data) + 1, bool)
    is_start[:-2] = (prev_bytes == ord(" ")) & ~_MAY_START_SPACE.take(next_bytes)
    is_start[1:-1] |= (
        (next_bytes == ord("\n")) & (prev_bytes > ord(" ")) & (prev_bytes < 0x80)
    )
    is_letter = (prev_bytes | 0x20) - ord("a") < 26
    is_start[1:-1] |= is_letter & ((next_bytes == ord(".")) | (next_bytes == ord(",")))
    is_start[text_offsets] = True
    return np.flatnonzero(is_start)


class ChunkEncoder:
    """Encodes texts chunk by chunk, passing only cache misses to ``encode_chunks``."""

    def __init__(self, encode_chunks: Callable[[pa.Array], pa.ListArray]):
        self._encode_chunks = encode_chunks
        self._forget()

    def _forget(self) -> None:
        self._chunks = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def _places(self, chunks: pa.Array) -> np.ndarray:
        """Return the cache indices of the distinct ``chunks``, encoding and caching any new ones."""
        matches = pc.index_in(self._chunks, chunks)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[matches.drop_null().to_numpy()] = pc.indices_nonzero(
            matches.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._chunks) + np.arange(len(cache_misses))
        new_chunks = chunks.take(cache_misses)
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_chunks(new_chunks.cast(pa.string()))]
        )
        self._chunks = pa.concat_arrays([self._chunks, new_chunks])
        return cache_indices

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._chunks.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        data, text_offsets = arrays.flatten_bytes(texts)
        chunk_offsets = find_chunk_offsets(data, text_offsets)
        chunks = arrays.binaries(data, chunk_offsets).dictionary_encode()
        cache_indices = self._places(chunks.dictionary)
        token_ids, id_offsets = arrays.flatten_lists(
            self._ids.take(cache_indices).take(chunks.indices)
        )
        return arrays.lists(
            token_ids, id_offsets[np.searchsorted(chunk_offsets, text_offsets)]
        )
