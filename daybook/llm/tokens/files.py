"""Compressed binary storage for token ids, with random access to individual documents.

A dataset is a directory with this layout::

    files/*.zst    one frame per document, sorted by document id (see :mod:`seekable`)
    manifest/      Parquet, one row per file

Each frame stores token ids as little-endian 16-bit integers, or 32-bit if the vocabulary requires
it, so ``zstd -d`` produces a flat array for training. Each file lists its document ids in its
metadata note. Every task attempt writes uniquely named files, and only files in the committed
manifest are read, so losing an executor cannot corrupt or duplicate data.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, lit, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from daybook.llm import arrays
from daybook.llm.runtime import iter_batch_slices, map_batches, sanitize_text
from daybook.llm.tokens.chunks import ENCODE_BATCH_BYTES
from daybook.llm.tokens.library import library_encoder
from daybook.llm.tokens.seekable import READ_BYTES, SeekableReader, SeekableWriter
from daybook.session import get_shuffle_parallelism
from daybook.sources.files import Folder
from daybook.sources.parquet import write_parquet
from daybook.sources.workspace import materialize, drop_materialized

# Roll over to a new file after the document that brings the current file to this size.
TARGET_FILE_BYTES = 256 * 1024**2

_FILE_COLUMNS = (
    "number bigint, id_bytes bigint, min_id bigint, max_id bigint, n_tokens bigint"
)
MANIFEST_SCHEMA = f"name string, {_FILE_COLUMNS}, start bigint"

_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("lacks_id", "?")])


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow filesystem and path."""
    if urlsplit(uri).scheme == "file":
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _encode_frames(
    batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int, id_bytes: int
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each document's id and uncompressed frame payload."""
    encode = library_encoder(tokenizer_json)
    for batch in iter_batch_slices(batches, limit=ENCODE_BATCH_BYTES):
        token_ids, offsets = arrays.flatten_lists(encode(batch["text"]))
        terminated_ids = np.insert(
            token_ids.astype(f"<u{id_bytes}"), offsets[1:], end_id
        )
        payloads = arrays.binaries(terminated_ids, offsets + np.arange(len(offsets)))
        yield from zip(batch["doc_id"].to_pylist(), arrays.to_python_list(payloads))


def _write_file(
    uri: str, frames: Iterator[tuple[int | None, bytes]], file_bytes: int
) -> tuple[pa.Array, int]:
    """Write frames until the file is full, and return their document ids and uncompressed size."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path.rpartition("/")[0])
    doc_ids, uncompressed_bytes = [], 0
    with filesystem.open_output_stream(
        path, compression=None, buffer_size=READ_BYTES
    ) as sink:
        writer = SeekableWriter(sink)
        for doc_id, payload in frames:
            writer.add(payload)
            doc_ids.append(doc_id)
            uncompressed_bytes += len(payload)
            if sink.tell() >= file_bytes:
                break
        doc_index = np.fromiter(
            ((doc_id or 0, doc_id is None) for doc_id in doc_ids), _DOCUMENT_DTYPE
        )
        writer.finish(doc_index.tobytes())
    return pa.array(doc_ids, pa.int64()), uncompressed_bytes


def _write_partition(
    batches: Iterator[pa.RecordBatch],
    *,
    folder: str,
    tokenizer: Broadcast,
    end_id: int,
    id_bytes: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write one range partition and yield a manifest entry per file. ``number`` is the sort key."""
    frames = _encode_frames(batches, tokenizer.value, end_id, id_bytes)
    partition_id = TaskContext.get().partitionId()
    for file_index, first_frame in enumerate(frames):
        file_name = f"tokens-{partition_id:07d}-{file_index:05d}-{uuid.uuid4().hex}.zst"
        doc_ids, uncompressed_bytes = _write_file(
            f"{folder}/{file_name}", chain([first_frame], frames), file_bytes
        )
        manifest_entry = {
            "name": [file_name],
            "number": [(partition_id << 32) + file_index],
            "id_bytes": [id_bytes],
            "min_id": [pc.min(doc_ids)],
            "max_id": [pc.max(doc_ids)],
            "n_tokens": [uncompressed_bytes // id_bytes],
        }
        yield pa.record_batch(manifest_entry)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    file_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Encode each text with a Hugging Face tokenizer file, append ``end_id``, and write the ids.

    Documents are sorted by ascending id, nulls first, with ties broken deterministically. Duplicate
    rows are preserved, and null or empty text is stored as just ``end_id``. Text is never truncated,
    and special token strings are treated as ordinary text. Other columns are ignored, and empty
    input produces an empty dataset. ``path`` must be on storage shared by all executors and must
    not already contain a dataset.
    """
    spark = documents.sparkSession
    root = Folder(spark, path).qualified()
    if root.has("manifest"):
        raise FileExistsError(f"{path} holds token files already")
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    write_partition = partial(
        _write_partition,
        folder=root.child("files").path,
        tokenizer=spark.sparkContext.broadcast(tokenizer_json),
        end_id=end_id,
        id_bytes=2 if max_token_id < 2**16 else 4,
        file_bytes=file_bytes,
    )
    # Salt the range key so that a skewed id, or even identical rows, can span several partitions.
    salt_columns = {"tie": xxhash64("text"), "origin": spark_partition_id()}
    sorted_documents = (
        documents.select("doc_id", sanitize_text().alias("text"))
        .withColumns(salt_columns)
        .repartitionByRange(get_shuffle_parallelism(spark), "doc_id", *salt_columns)
        .sortWithinPartitions("doc_id", "tie")
    )
    manifest = materialize(
        map_batches(sorted_documents, write_partition, f"name string, {_FILE_COLUMNS}"),
        "token_files",
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("number")) - col("n_tokens")
    write_parquet(
        manifest.withColumn("start", start_offset), root.child("manifest").path
    )
    drop_materialized(manifest)


def _read_file(
    folder: str, manifest_entry: dict, requested_ids: Sequence[int] | None, packed: bool
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(f"{folder}/{manifest_entry['name']}")
    with filesystem.open_input_file(path) as source:
        reader = SeekableReader(source)
        doc_index = np.frombuffer(reader.note(), _DOCUMENT_DTYPE)
        doc_ids = pa.array(
            doc_index["doc_id"].copy(), mask=doc_index["lacks_id"].copy()
        )
        token_counts = reader.content_sizes // manifest_entry["id_bytes"]
        start_offsets = manifest_entry["start"] + arrays.lengths_to_offsets(
            token_counts
        )
        frame_indices = np.arange(len(doc_index))
        if requested_ids is not None:
            frame_indices = frame_indices[
                np.isin(doc_index["doc_id"], requested_ids) & ~doc_index["lacks_id"]
            ]
        for batch_slice in arrays.bounded_slices(
            reader.content_sizes[frame_indices], READ_BYTES // 2
        ):
            batch_indices = frame_indices[batch_slice]
            token_ids = np.frombuffer(
                b"".join(reader.frames(batch_indices)),
                f"<u{manifest_entry['id_bytes']}",
            )
            to_arrow = arrays.binaries if packed else arrays.lists
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(batch_indices),
                    "start": start_offsets[batch_indices],
                    "n_tokens": token_counts[batch_indices],
                    "token_ids": to_arrow(
                        token_ids.astype("<i4"),
                        arrays.lengths_to_offsets(token_counts[batch_indices]),
                    ),
                }
            )


def read_token_files(
    spark: SparkSession,
    path: str,
    doc_ids: Sequence[int] | None = None,
    *,
    packed: bool = False,
) -> DataFrame:
    """Read a token dataset as ``doc_id``, ``start``, ``n_tokens`` and ``token_ids`` columns.

    ``start`` is the total token count of all preceding documents. If ``doc_ids`` is given, files
    are pruned by their id range and only the matching frames are read. With ``packed``, token ids
    are returned as a binary value of little-endian 32-bit integers instead of an array. A corrupt
    frame fails the read.
    """
    root = Folder(spark, path).qualified()
    folder = root.child("files").path
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(root.child("manifest").path)
    if doc_ids is not None:
        requested_ids = lit(np.array(doc_ids, np.int64))
        manifest = manifest.filter(
            exists(requested_ids, lambda x: x.between(manifest.min_id, manifest.max_id))
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for manifest_entry in batch.to_pylist():
                yield from _read_file(folder, manifest_entry, doc_ids, packed)

    token_ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, token_ids {token_ids_type}"
    return map_batches(
        manifest.repartition(get_shuffle_parallelism(spark)), read_partition, schema
    )
