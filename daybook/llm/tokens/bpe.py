"""Byte-level BPE tokenization of a corpus, producing the same ids as tiktoken for ordinary text.

``ranks_path`` points to a file with one token per line: its base64-encoded bytes and its rank. The
file is broadcast, and each Python worker caches its transducer across tasks. No shuffle is needed.
"""

from base64 import b64decode
from functools import cached_property, lru_cache
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    coalesce,
    col,
    lit,
    sha2,
    size,
    transform,
)

from daybook.llm import arrays
from daybook.llm.frames import unique_column_name
from daybook.llm.runtime import prepare_session, make_text_udf, sanitize_text
from daybook.llm.tokens.chunks import ENCODE_BATCH_BYTES, ChunkEncoder
from daybook.llm.tokens.decoding import Decoder
from daybook.llm.tokens.pieces import split_pieces
from daybook.llm.tokens.transducer import Transducer


class Codec:
    """An encoder and decoder built from the contents of a rank file."""

    def __init__(self, rank_data: bytes):
        entries = (line.rpartition(b" ") for line in rank_data.splitlines() if line)
        self.ranks = {b64decode(token): int(rank) for token, _, rank in entries}

    @cached_property
    def encoder(self) -> ChunkEncoder:
        """The encoder, which runs each match of the split pattern through the transducer."""
        encode_piece = Transducer(self.ranks).encode

        def encode_chunks(chunks: pa.Array) -> pa.ListArray:
            token_ids, offsets = [], [0]
            for chunk in arrays.to_python_list(chunks):
                for piece in split_pieces(chunk):
                    token_ids += encode_piece(piece.encode())
                offsets.append(len(token_ids))
            return arrays.lists(pa.array(token_ids, pa.int32()), offsets)

        return ChunkEncoder(encode_chunks)

    @cached_property
    def decoder(self) -> Decoder:
        """The decoder, which converts token ids to text in batch or streaming mode."""
        return Decoder(self.ranks)

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's token ids and the result of decoding them."""
        token_ids = self.encoder.encode(texts)
        return arrays.to_struct_array(
            token_ids=token_ids, decoded=self.decoder.decode(token_ids)
        )


@lru_cache(maxsize=1)
def _load_codec(rank_data: bytes) -> Codec:
    return Codec(rank_data)


def _broadcast_rank_file(df: DataFrame, ranks_path: str) -> Broadcast:
    prepare_session(df.sparkSession)
    return df.sparkSession.sparkContext.broadcast(Path(ranks_path).read_bytes())


def encode(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Tokenize each row's full text into ``token_ids``, overwriting that column if it exists.

    Null or empty text produces no ids. Special token strings are treated as ordinary text. Ties
    between merges are resolved leftmost first. Rows are encoded independently, so duplicate rows
    get identical ids and empty input produces empty output.
    """
    ranks_broadcast = _broadcast_rank_file(documents, ranks_path)
    encode_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: _load_codec(ranks_broadcast.value).encoder.encode(texts),
        "array<int>",
        ENCODE_BATCH_BYTES,
    )
    return documents.withColumn("token_ids", encode_udf(sanitize_text()))


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` into ``decoded``, overwriting that column if it exists.

    A null or empty array decodes to an empty string. Null ids, unknown ids and invalid UTF-8
    sequences decode to U+FFFD.
    """
    ranks_broadcast = _broadcast_rank_file(encoded, ranks_path)

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return _load_codec(ranks_broadcast.value).decoder.decode(id_lists)

    token_ids = col("token_ids").try_cast("array<int>")
    token_ids = coalesce(
        transform(token_ids, lambda token_id: coalesce(token_id, lit(-1))), array()
    )
    return encoded.withColumn("decoded", decode_udf(token_ids))


def round_trip(documents: DataFrame, ranks_path: str) -> DataFrame:
    """Perform :func:`encode` followed by :func:`decode` in a single Python UDF."""
    ranks_broadcast = _broadcast_rank_file(documents, ranks_path)
    round_trip_udf = make_text_udf(
        documents.sparkSession,
        lambda texts: _load_codec(ranks_broadcast.value).round_trip(texts),
        "struct<token_ids: array<int>, decoded: string>",
        ENCODE_BATCH_BYTES,
    )
    temp_col = unique_column_name(documents, "round_trip")
    output_columns = {field: col(temp_col)[field] for field in ("token_ids", "decoded")}
    return (
        documents.withColumn(temp_col, round_trip_udf(sanitize_text()))
        .withColumns(output_columns)
        .drop(temp_col)
    )


def round_trip_digest_columns() -> list[Column]:
    """Return the token count and SHA-256 digest columns used to verify a :func:`round_trip`."""
    ids_csv = array_join(col("token_ids").cast("array<string>"), ",")
    return [
        size("token_ids").cast("bigint").alias("n_tokens"),
        sha2(ids_csv, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
