"""Test token file round trips against the tokenizer, random access and corruption detection."""

import shutil
import zlib
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from daybook.llm import queries
from daybook.llm.inputs import read_corpus, resolve_tokenizer_path
from daybook.llm.tokens.files import read_token_files, write_token_files
from daybook.llm.tokens.seekable import CorruptFile, SeekableReader, SeekableWriter
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support import to_multiset, rows


def encoder(name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def compress_seekable(payloads):
    sink = pa.BufferOutputStream()
    writer = SeekableWriter(sink)
    for payload in payloads:
        writer.add(payload)
    writer.finish(b"note")
    return sink.getvalue().to_pybytes()


@pytest.mark.parametrize(
    ("name", "end_id"), [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 70_000)]
)
def test_edge_case_rows_round_trip_in_order_with_offsets(spark, tmp_path, name, end_id):
    corpus_df = documents(spark, make_edge_case_rows()).withColumns(
        {"tie": lit("a"), "start": lit("b")}
    )
    path = tmp_path / "with space"
    write_token_files(
        corpus_df, str(path), resolve_tokenizer_path(name), end_id, file_bytes=300
    )
    stored_rows = rows(read_token_files(spark, str(path)).orderBy("start"))

    encode = encoder(name)
    expected = [
        (doc_id, (*encode(text), end_id)) for doc_id, text in make_edge_case_rows()
    ]
    assert to_multiset(
        [(doc_id, tuple(ids)) for doc_id, _, _, ids in stored_rows]
    ) == to_multiset(expected)
    doc_ids, offsets, lengths, id_lists = zip(*stored_rows)
    assert doc_ids[:2] == (None, None) and list(doc_ids[2:]) == sorted(doc_ids[2:])
    assert list(offsets) == [0, *np.cumsum(lengths)[:-1]]

    compressed = b"".join(
        file.read_bytes() for file in sorted(path.glob("files/*.zst"))
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    token_ids = np.frombuffer(decompressed, "<u2" if end_id < 2**16 else "<u4")
    assert token_ids.tolist() == [token for ids in id_lists for token in ids]


def test_reads_only_requested_documents_and_committed_files(spark, tmp_path):
    texts = [prose(Random(seed), 80) for seed in range(100)]
    path = str(tmp_path)
    tokenizer_path = resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    write_token_files(documents(spark, enumerate(texts)), path, tokenizer_path, 2)
    first_file, *_, last_file = sorted(Path(path).glob("files/*.zst"))

    # Simulate an orphan file left by a task attempt on a lost executor.
    shutil.copy(last_file, last_file.with_name("tokens-9999999-00000-lost.zst"))
    assert read_token_files(spark, path).count() == 100
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, []), path, tokenizer_path, 2)

    # Corrupt the first document's frame and truncate the last file to zero bytes.
    corrupted = bytearray(first_file.read_bytes())
    corrupted[40] ^= 0xFF
    first_file.write_bytes(corrupted)
    last_file.write_bytes(b"")
    actual = rows(
        read_token_files(spark, path, [1, 50, 777]).select("doc_id", "token_ids")
    )
    encode = encoder(queries.TRAINING_TOKENIZER)
    assert sorted(actual) == [(n, [*encode(texts[n]), 2]) for n in (1, 50)]
    with pytest.raises(PythonException, match="CorruptFile"):
        read_token_files(spark, path, [0]).collect()


def test_frames_are_validated_against_seek_table():
    compressed = compress_seekable([b"one", b"", b"three"])
    reader = SeekableReader(pa.BufferReader(compressed))
    assert reader.note() == b"note"
    assert list(reader.frames(np.array([0, 2]))) == [b"one", b"three"]

    # Corrupt the third frame's checksum in the seek table.
    corrupted = bytearray(compressed)
    corrupted[-9 - 12 - 1] ^= 1
    with pytest.raises(CorruptFile):
        list(SeekableReader(pa.BufferReader(corrupted)).frames(np.array([2])))
    for truncated in (compressed[:-1], compressed[1:], b""):
        with pytest.raises(CorruptFile):
            SeekableReader(pa.BufferReader(truncated))


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    tokenizer_path = resolve_tokenizer_path(queries.TRAINING_TOKENIZER)
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_path, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_sample_corpus_round_trips(spark, sample_dir):
    encode = encoder(queries.TRAINING_TOKENIZER)
    expected = []
    offset = 0
    for doc_id, text in sorted(
        rows(read_corpus(spark, sample_dir).select("doc_id", "text"))
    ):
        ids = np.array([*encode(text), 2], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert to_multiset(queries.token_files(spark, sample_dir)) == to_multiset(expected)
