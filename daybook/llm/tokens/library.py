"""Encoding of Arrow string arrays with the Hugging Face ``tokenizers`` library."""

from collections.abc import Callable
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from daybook.llm import arrays
from daybook.llm.tokens.chunks import ID_LIST_TYPE, ChunkEncoder

CHUNKS_PER_CALL = 128


def _supports_chunking(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer covers all bytes and uses only the standard byte-level split."""
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not getattr(tokenizer.model, "continuing_subword_prefix", None)
        and not getattr(tokenizer.model, "end_of_word_suffix", None)
        and all(
            tokenizer.token_to_id(byte) is not None for byte in ByteLevel.alphabet()
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _ids(tokenizer: Tokenizer, text: str | list[str]) -> list[int]:
    """Return the token ids of one text or pre-tokenized sequence.

    A single-item batch stays on the task's core and skips the offsets that ``encode`` computes.
    """
    [encoding] = tokenizer.encode_batch_fast(
        [text], is_pretokenized=isinstance(text, list), add_special_tokens=False
    )
    return encoding.ids


def _encode_texts(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        [_ids(tokenizer, text) for text in arrays.to_python_list(texts)], ID_LIST_TYPE
    )


def _encode_chunks(
    tokenizer: Tokenizer, token_lengths: np.ndarray, chunks: pa.Array
) -> pa.ListArray:
    """Encode chunks in batches, recovering chunk boundaries from the tokens' byte lengths."""
    flat_ids = []
    texts = arrays.to_python_list(chunks)
    for start in range(0, len(texts), CHUNKS_PER_CALL):
        flat_ids += _ids(tokenizer, texts[start : start + CHUNKS_PER_CALL])
    token_ids = np.array(flat_ids, np.int32)
    token_offsets = arrays.lengths_to_offsets(token_lengths[token_ids])
    chunk_offsets = arrays.flatten_bytes(chunks)[1]
    return arrays.lists(token_ids, np.searchsorted(token_offsets, chunk_offsets))


@lru_cache(maxsize=1)
def library_encoder(tokenizer_json: str) -> Callable[[pa.Array], pa.ListArray]:
    """Build an encoder that never truncates and treats special token strings as ordinary text."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _supports_chunking(tokenizer):
        return partial(_encode_texts, tokenizer)
    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    return ChunkEncoder(partial(_encode_chunks, tokenizer, token_lengths)).encode
