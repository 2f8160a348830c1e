"""Row formats exchanged by the language model jobs: token blocks and packed count messages.

A request holds all counts that one block sends to one model shard, and a response holds that
shard's reply, so a shuffle moves packed arrays instead of one row per n-gram.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from daybook.llm import arrays
from daybook.llm.lm.automaton import BEGIN, END
from daybook.llm.runtime import iter_batch_slices

BLOCKS_SCHEMA = """block bigint, doc_ids array<bigint>, is_training array<boolean>, lengths array<bigint>,
    tokens binary, word_hashes binary, size bigint, train_tokens bigint"""
REQUESTS_SCHEMA = (
    "block bigint, shard bigint, hashes binary, small binary, large binary"
)
RESPONSES_SCHEMA = (
    "block bigint, shard bigint, n_owned bigint, small binary, large binary"
)

# Nearly all counts fit in a byte. This sentinel marks a count stored in the `large` column instead.
_ESCAPE = 255


class Block(NamedTuple):
    """A group of whole documents, stored as one array of block-local token IDs."""

    number: int
    doc_ids: pa.Array
    is_training: np.ndarray
    offsets: np.ndarray
    tokens: np.ndarray
    word_hashes: np.ndarray

    @classmethod
    def of_row(cls, table: pa.Table | pa.RecordBatch, row_index: int = 0) -> "Block":
        """Deserialize a block from one row of a ``BLOCKS_SCHEMA`` table."""
        return cls(
            table["block"][row_index].as_py(),
            table["doc_ids"][row_index].values,
            table["is_training"][row_index].values.to_numpy(zero_copy_only=False),
            arrays.lengths_to_offsets(table["lengths"][row_index].values.to_numpy()),
            _from_byte_planes(table["tokens"][row_index].as_buffer()),
            np.frombuffer(table["word_hashes"][row_index].as_buffer(), np.uint64),
        )

    def trained_positions(self) -> np.ndarray:
        """Return a boolean mask of the tokens that are training targets."""
        return self.is_training.repeat(np.diff(self.offsets)) & (self.tokens != BEGIN)


def _to_byte_planes(tokens: np.ndarray) -> bytes:
    """Serialize tokens grouped by byte position, so the high-order bytes compress well."""
    return tokens.view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_byte_planes(planes: pa.Buffer) -> np.ndarray:
    return (
        np.frombuffer(planes, np.uint8).reshape(4, -1).T.copy().view(np.int32).ravel()
    )


def tokenize(
    order: int, block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents into ``BLOCKS_SCHEMA`` rows, left-padding each to a full history."""
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, batch in enumerate(
        iter_batch_slices(batches, limit=block_bytes), first_block_id
    ):
        words = arrays.split_words(pc.ascii_lower(batch["text"]))
        encoded = words.values.dictionary_encode()
        n_words = np.diff(words.offsets)
        offsets = arrays.lengths_to_offsets(n_words + order)
        tokens = np.full(offsets[-1], BEGIN, np.int32)
        tokens[arrays.ranges(offsets[:-1] + order - 1, n_words)] = (
            encoded.indices.to_numpy() + 2
        )
        tokens[offsets[1:] - 1] = END
        # Words never contain a space, so these padding tokens cannot collide with a real word.
        padding = pa.array([" begin", " end"], words.values.type)
        vocabulary = pa.concat_arrays([padding, encoded.dictionary])
        is_training = batch["is_training"].to_numpy(zero_copy_only=False)
        single_row_offsets = np.array([0, len(batch)])
        yield pa.record_batch(
            {
                "block": [block_id],
                "doc_ids": arrays.lists(batch["doc_id"], single_row_offsets),
                "is_training": arrays.lists(is_training, single_row_offsets),
                "lengths": arrays.lists(np.diff(offsets), single_row_offsets),
                "tokens": [_to_byte_planes(tokens)],
                "word_hashes": [arrays.hash_strings(vocabulary).tobytes()],
                "size": [len(tokens)],
                "train_tokens": [(n_words + 1)[is_training].sum()],
            }
        )


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack count rows into ``small`` and ``large`` columns, split into messages at ``offsets``."""
    values = counts.ravel()
    offsets = offsets * counts.shape[1]
    large_indices = np.flatnonzero(values >= _ESCAPE)
    small_counts = values.astype(np.uint8)
    small_counts[large_indices] = _ESCAPE
    return {
        "small": arrays.binaries(small_counts, offsets),
        "large": arrays.binaries(
            values[large_indices].astype(np.int64),
            np.searchsorted(large_indices, offsets),
        ),
    }


def unpack_counts(messages: pa.Table, n_rows: int) -> np.ndarray:
    """Unpack ``messages`` into a count matrix with ``n_rows`` rows, preserving their order."""
    small_counts = arrays.flatten_bytes(messages["small"])[0]
    values = small_counts.astype(np.int64)
    values[small_counts == _ESCAPE] = arrays.flatten_bytes(messages["large"])[0].view(
        np.int64
    )
    return values.reshape(n_rows, -1)


def _partition_by_shard(
    hashes: np.ndarray, n_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's shard ID and the indices that sort the n-grams into message order."""
    shard_ids = (((hashes >> 32) * n_shards) >> 32).astype(np.min_scalar_type(n_shards))
    return shard_ids, np.argsort(shard_ids, kind="stable")


def reports(
    block_id: int, hashes: np.ndarray, counts: np.ndarray, n_shards: int
) -> pa.Table:
    """Partition a block's per-n-gram ``counts`` by shard into ``REQUESTS_SCHEMA`` rows."""
    shard_ids, sort_indices = _partition_by_shard(hashes, n_shards)
    offsets = arrays.run_offsets(shard_ids[sort_indices])
    return pa.table(
        {
            "block": np.full(len(offsets) - 1, block_id),
            "shard": shard_ids[sort_indices[offsets[:-1]]].astype(np.int64),
            "hashes": arrays.binaries(hashes[sort_indices], offsets),
            **pack_counts(counts.take(sort_indices, axis=0), offsets),
        }
    )


class _ShardRequests:
    """The requests sent to one shard. ``distinct`` holds their sorted, unique n-gram hashes."""

    def __init__(self, requests: pa.Table):
        hashes, offsets = arrays.flatten_bytes(requests["hashes"])
        self.distinct, self._gram = np.unique(
            hashes.view(np.uint64), return_inverse=True
        )
        self._parcels = requests
        self._offsets = offsets // 8

    def sums(self) -> list[np.ndarray]:
        """Sum each count column by n-gram."""
        counts = unpack_counts(self._parcels, len(self._gram))
        return [np.bincount(self._gram, column).astype(np.int64) for column in counts.T]

    def answers(self, sums: Sequence[np.ndarray], is_owned: np.ndarray) -> pa.Table:
        """Return each request's n-gram ``sums``, assigning one owner per ``is_owned`` n-gram."""
        response_counts = np.zeros((len(self._gram), len(sums) + 1), np.int64)
        for column, values in enumerate(sums):
            response_counts[:, column] = values[self._gram]
        owner_indices = np.empty(len(self.distinct), np.int64)
        owner_indices[self._gram] = np.arange(len(self._gram))
        response_counts[owner_indices, -1] = is_owned
        return pa.table(
            {
                "block": self._parcels["block"],
                "shard": self._parcels["shard"],
                "n_owned": arrays.row_sums(response_counts[:, -1], self._offsets),
                **pack_counts(response_counts, self._offsets),
            }
        )


def answer_reports(requests: pa.Table) -> pa.Table:
    """Return one shard's ``RESPONSES_SCHEMA`` rows, with n-gram counts summed over all blocks.

    An extra final count column marks exactly one block as the *owner* of each n-gram whose first
    count is positive. Blocks count only the n-grams they own, so each distinct n-gram is counted
    once across the corpus.
    """
    shard_requests = _ShardRequests(requests)
    sums = shard_requests.sums()
    return shard_requests.answers(sums, sums[0] > 0)


def merge_reports(requests: pa.Table) -> pa.Table:
    """Merge a relay's requests for one shard into one request, using ``relay`` as its block ID."""
    shard_requests = _ShardRequests(requests)
    single_row_offsets = np.array([0, len(shard_requests.distinct)])
    return pa.table(
        {
            "block": requests["relay"][:1],
            "shard": requests["shard"][:1],
            "hashes": arrays.binaries(shard_requests.distinct, single_row_offsets),
            **pack_counts(np.stack(shard_requests.sums(), axis=1), single_row_offsets),
        }
    )


def pass_on_answer(requests: pa.Table, merged_response: pa.Table) -> pa.Table:
    """Fan out the response to a :func:`merge_reports` request to the original ``requests``."""
    shard_requests = _ShardRequests(requests)
    *sums, is_owned = unpack_counts(merged_response, len(shard_requests.distinct)).T
    return shard_requests.answers(sums, is_owned)


def read_responses(
    responses: pa.Table, hashes: np.ndarray, n_shards: int
) -> np.ndarray:
    """Unpack a block's responses into count columns aligned with ``hashes``."""
    positions = np.empty(len(hashes), np.int64)
    positions[_partition_by_shard(hashes, n_shards)[1]] = np.arange(len(hashes))
    return (
        unpack_counts(responses.sort_by("shard"), len(hashes)).take(positions, axis=0).T
    )
