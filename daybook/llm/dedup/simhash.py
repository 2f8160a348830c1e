"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Fingerprints are deduplicated before comparison. Two fingerprints that differ in at most ``d`` bits
must match on one of ``d + 1`` bit blocks, so each is assigned to one cell (candidate bucket) per
block. Tasks search their cells with :mod:`gray_index` and emit only spanning edges, never all
pairs. The edges are then merged by distributed connected components. No match is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from daybook.graph.contraction import connected_components
from daybook.llm import arrays
from daybook.llm.dedup.gray_index import find_spanning_edges
from daybook.llm.frames import row_key, unique_column_name
from daybook.llm.runtime import (
    map_batches,
    make_text_udf,
    sanitize_text,
    rebatch_by_key,
)
from daybook.operators.joins import salted_join
from daybook.sources.workspace import materialize, drop_materialized

SEED = 42

# Small cells are batched into a shared index, this many fingerprints at a time.
ROWS_PER_INDEX = 65_536

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


@dataclass(frozen=True)
class SimHash:
    """Configuration for SimHash fingerprinting and matching.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` space-joined words is hashed
    with XXH64. A shorter text forms a single shingle. A fingerprint bit is set if it is set in more
    than half of the hashes. Fingerprints match at a Hamming distance of at most ``max_distance``.

    A cell with more than ``cell_rows`` fingerprints is sharded across tasks. This does not affect
    the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    cell_rows: int = 500_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "expected at least one word per shingle and a distance below 64"
            )


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes and the shingle count for each text."""
    words = arrays.split_words(pc.ascii_lower(texts))
    data, word_starts = arrays.flatten_bytes(
        pc.binary_join_element_wise(words.values, "", " ")
    )
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    first_word_indices = arrays.ranges(words.offsets[:-1], counts)
    starts = word_starts[first_word_indices]
    ends = (
        word_starts[
            first_word_indices + np.minimum(n_words, shingle_words).repeat(counts)
        ]
        - 1
    )
    content = data.tobytes()
    hashes = [
        xxh64_intdigest(content[a:b], SEED)
        for a, b in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, "<u8"), counts


def fingerprint_texts(shingle_words: int, texts: pa.Array) -> pa.Array:
    """Return the SimHash fingerprint of each text as a signed 64-bit integer."""
    hashes, counts = _hash_shingles(texts, shingle_words)
    bin_offsets = np.repeat(256 * np.arange(len(texts)), counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = np.packbits(2 * np.hstack(bit_counts) > counts[:, None], bitorder="little")
    return pa.array(bits.view("<i8"))


def _compute_fingerprints(documents: DataFrame, simhash: SimHash) -> DataFrame:
    kernel = partial(fingerprint_texts, simhash.shingle_words)
    fingerprint = make_text_udf(documents.sparkSession, kernel, "bigint")(
        sanitize_text()
    )
    df = documents.select(
        "doc_id", row_key().alias("row_key"), fingerprint.alias("fingerprint")
    )
    return materialize(df, "fingerprints")


def _assign_cells(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Replicate fingerprints into bounded-size cells so that every matching pair shares a cell.

    A skewed block key is hash-partitioned into shards, and each pair of shards forms a cell.
    """
    n_blocks = simhash.max_distance + 1
    bounds = [64 * block // n_blocks for block in range(n_blocks + 1)]
    masks = np.array(
        [2**high - 2**low for low, high in pairwise(bounds)], np.uint64
    ).view(np.int64)
    block_keys = [
        xxhash64(lit(m), col("fingerprint").bitwiseAND(m)) for m in masks.tolist()
    ]
    exploded = fingerprints.select(
        "fingerprint", explode(array(*block_keys)).alias("block")
    )

    sizes = exploded.groupBy("block").agg(
        ceil(count("*") / simhash.cell_rows).alias("shards")
    )
    skewed_blocks = materialize(sizes.filter(col("shards") > 1), "crowded_blocks")
    shard_id = pmod(xxhash64("fingerprint"), col("shards"))
    cell = xxhash64("block", least(shard_id, "other"), greatest(shard_id, "other"))
    return (
        salted_join(exploded, skewed_blocks, ["block"], "left")
        .fillna(1, "shards")
        .withColumn("other", explode(sequence(lit(0), col("shards") - 1)))
        .select(cell.alias("cell"), "fingerprint")
    )


def _search_cells(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "cell", ROWS_PER_INDEX):
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        endpoints = find_spanning_edges(
            fingerprints, batch["cell"].to_numpy(), max_distance
        )
        yield pa.record_batch([nodes.view(np.int64) for nodes in endpoints], ["a", "b"])


def _find_representatives(fingerprints: DataFrame, simhash: SimHash) -> DataFrame:
    """Map each fingerprint to its ``first`` row and its component's representative (``leader``)."""
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "row_key")
    distinct = fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    distinct = materialize(distinct, "distinct_fingerprints")

    cells = (
        _assign_cells(distinct, simhash)
        .repartition("cell")
        .sortWithinPartitions("cell")
    )
    edges = map_batches(
        cells, partial(_search_cells, simhash.max_distance), "a bigint, b bigint"
    )
    components = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = materialize(components.join(distinct, "fingerprint"), "members")

    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    matched = salted_join(members.drop("first"), representatives, ["component"]).drop(
        "component"
    )
    result = distinct.join(matched, "fingerprint", "left")
    result = materialize(
        result.withColumn("leader", coalesce("leader", "first")), "leaders"
    )
    drop_materialized(distinct, members)
    return result


def near_duplicate_groups(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (bigint) and ``component_id`` for each document.

    The component id is the lowest document id in the connected component, or null if all its ids
    are null. Null texts and texts with no words get fingerprint 0 and are matched like any other.
    A tie in the bitwise majority vote leaves the bit unset. Duplicate rows are preserved. Long
    texts are not truncated, other columns are ignored, and empty input gives an empty result.
    """
    fingerprints = _compute_fingerprints(documents, simhash)
    components = _find_representatives(fingerprints, simhash).select(
        "fingerprint", col("leader.doc_id").alias("component_id")
    )
    grouped = salted_join(fingerprints.drop("row_key"), components, ["fingerprint"])
    return grouped.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, simhash: SimHash = SimHash()
) -> DataFrame:
    """Keep exactly one row per group in :func:`near_duplicate_groups`, with its columns unchanged.

    The row with the lowest id is kept, with nulls sorted last. Ties are broken by a hash of the
    text. Among rows with the same id and text, an arbitrary one is kept.
    """
    join_key = unique_column_name(documents, "row_key")
    fingerprints = _compute_fingerprints(documents, simhash)
    canonical = _find_representatives(fingerprints, simhash).filter(
        "first.row_key = leader.row_key"
    )
    drop_materialized(fingerprints)
    return (
        documents.withColumn(join_key, row_key())
        .dropDuplicates([join_key])
        .join(
            canonical.select(col("leader.row_key").alias(join_key)),
            join_key,
            "left_semi",
        )
        .drop(join_key)
    )
