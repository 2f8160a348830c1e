"""Exact substring deduplication: remove all long repeated passages using suffix arrays.

A corpus has too many suffixes to sort in one task, so the work is partitioned by anchor. A byte
window's *anchor* is its minimizer (lowest-hash substring), so equal windows have equal anchors.
Texts are split into *chunks*, runs of windows with the same anchor, and only chunks whose anchor
repeats are shuffled. Identical chunks are deduplicated, and each task builds suffix arrays over the
chunks of a subset of anchors.

Anchors in very common lines are skewed: they have too many distinct chunks for one suffix array.
Those chunks are split recursively with longer anchors, until the anchor is the whole window. Every
step is exact.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from daybook.llm import arrays
from daybook.llm.dedup.suffix_array import find_repeated_windows
from daybook.llm.frames import digest, row_key
from daybook.llm.runtime import iter_batch_slices, map_batches, rebatch_by_key
from daybook.operators.joins import salted_join
from daybook.session import get_shuffle_parallelism
from daybook.sources.workspace import materialize, drop_materialized

# Maximum number of distinct chunks per anchor before they are split again.
MAX_CHUNKS_PER_ANCHOR = 256

# Approximate size limit of one suffix array, which covers the chunks of several anchors.
BYTES_PER_ARRAY = 256 * 1024

_WINDOWS_SCHEMA = "owner binary, first int, last int"


def _window_starts(offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every window contained in one text, and the window count per text."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return arrays.ranges(offsets[:-1], counts), counts


def _chunk_texts(
    width: int, anchor_width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split texts into one row per chunk. ``recurs`` is set if the anchor repeats in the chunk."""
    hashes_per_window = width - anchor_width + 1
    for batch in iter_batch_slices(batches, "content", BYTES_PER_ARRAY // 2):
        data, offsets = arrays.flatten_bytes(batch["content"])
        starts, counts = _window_starts(offsets, width)
        if not len(starts):
            continue
        hashes = arrays.hash_windows(data, anchor_width)
        anchors = arrays.reduce_windows(hashes, hashes_per_window, np.minimum)[starts]
        is_run_start = arrays.run_start_mask(anchors)
        is_run_start[arrays.lengths_to_offsets(counts[counts > 0])[:-1]] = True
        run_offsets = np.append(np.flatnonzero(is_run_start), len(starts))

        # Periodic text can keep the same anchor indefinitely, so also split long runs.
        chunks_per_run = -(-np.diff(run_offsets) // width)
        first_windows = run_offsets[:-1].repeat(chunks_per_run) + width * arrays.ranges(
            np.zeros_like(chunks_per_run), chunks_per_run
        )
        text_indices = np.searchsorted(offsets, starts[first_windows], "right") - 1
        windows_per_chunk = np.diff(first_windows, append=len(starts))
        yield pa.record_batch(
            {
                "owner": batch["owner"].take(text_indices),
                "anchor": anchors[first_windows].view(np.int64),
                "offset": (starts[first_windows] - offsets[text_indices]).astype(
                    np.int32
                ),
                "length": (windows_per_chunk + width - 1).astype(np.int32),
                "recurs": _has_repeated_anchor(
                    hashes,
                    anchors[first_windows],
                    starts[first_windows],
                    windows_per_chunk + hashes_per_window - 1,
                ),
            }
        )


def _has_repeated_anchor(
    hashes: np.ndarray, anchors: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return whether each anchor occurs more than once in its own slice of ``hashes``."""
    positions = np.flatnonzero(hashes <= anchors.max())
    start_indices, stop_indices = np.searchsorted(positions, [starts, starts + lengths])
    counts = stop_indices - start_indices
    is_anchor = hashes[
        positions[arrays.ranges(start_indices, counts)]
    ] == anchors.repeat(counts)
    return arrays.row_sums(is_anchor, arrays.lengths_to_offsets(counts)) > 1


def _find_repeats_in_chunks(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each chunk's runs of windows that repeat among the chunks with the same anchor."""
    for chunks in rebatch_by_key(
        batches, "anchor", max(BYTES_PER_ARRAY // (2 * width), 1)
    ):
        data, offsets = arrays.flatten_bytes(chunks["content"])
        starts, counts = _window_starts(offsets, width)
        occurrences = np.zeros(len(data), np.int8)
        occurrences[starts] = np.minimum(chunks["copies"].to_numpy(), 2).repeat(counts)
        is_repeated = find_repeated_windows(data, occurrences, width)
        run_starts, run_stops = (
            np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
        )
        chunk_indices = np.searchsorted(offsets, run_starts, "right") - 1
        yield pa.record_batch(
            {
                "owner": chunks["owner"].take(chunk_indices).combine_chunks(),
                "first": (run_starts - offsets[chunk_indices]).astype(np.int32),
                "last": (run_stops - 1 - offsets[chunk_indices]).astype(np.int32),
            }
        )


def _find_shared_anchor_chunks(
    texts: DataFrame, width: int, anchor_width: int
) -> DataFrame:
    """Return the chunks of ``texts`` whose anchor occurs more than once, with their content."""
    chunk_bounds = map_batches(
        texts,
        partial(_chunk_texts, width, anchor_width),
        "owner binary, anchor bigint, offset int, length int, recurs boolean",
    )
    chunk_bounds = materialize(chunk_bounds, "cuts")
    anchor_counts = chunk_bounds.groupBy("anchor").agg(
        (count("*") + count_if("recurs")).alias("uses")
    )
    shared_anchors = materialize(
        anchor_counts.filter(col("uses") > 1).select("anchor"), "shared_anchors"
    )
    candidate_bounds = (
        salted_join(chunk_bounds.drop("recurs"), shared_anchors, ["anchor"])
        .groupBy("owner")
        .agg(collect_set(struct("anchor", "offset", "length")).alias("cuts"))
    )
    candidate_bounds = materialize(candidate_bounds, "wanted_cuts")
    drop_materialized(chunk_bounds, shared_anchors)

    content = substring("content", col("offset") + 1, "length")
    chunks = (
        texts.join(candidate_bounds, "owner")
        .select("owner", "content", inline("cuts"))
        .select("owner", "offset", "anchor", content.alias("content"))
        .withColumn("piece", digest(col("content")))
    )
    chunks = materialize(chunks, "pieces", compression="zstd")
    drop_materialized(candidate_bounds)
    return chunks


def _merge_runs_by_owner(windows: DataFrame, reach: int) -> DataFrame:
    """Sort each owner's disjoint runs of windows and merge those at most ``reach`` apart."""

    def has_gap(prev_run: Column, next_run: Column) -> Column:
        return coalesce(next_run["first"] > prev_run["last"] + reach, lit(True))

    runs = col("runs")
    start_runs = F.filter(runs, lambda run, i: has_gap(get(runs, i - 1), run))
    end_runs = F.filter(runs, lambda run, i: has_gap(run, get(runs, i + 1)))
    merged_runs = zip_with(
        start_runs, end_runs, lambda start, end: start.withField("last", end["last"])
    )
    sorted_runs = sort_array(collect_set(struct("first", "last")))
    return (
        windows.groupBy("owner")
        .agg(sorted_runs.alias("runs"))
        .withColumn("runs", merged_runs)
    )


def _find_repeated_runs(
    texts: DataFrame,
    width: int,
    anchor_widths: Sequence[int],
    pieces_per_anchor: int,
    reach: int,
) -> DataFrame:
    """Return the ``runs`` of start offsets of repeated windows in each ``owner``'s ``content``."""
    anchor_width, *remaining_widths = anchor_widths
    occurrences = _find_shared_anchor_chunks(texts, width, anchor_width)
    chunks = occurrences.groupBy("anchor", "content").agg(count("*").alias("copies"))
    chunks = chunks.withColumn("owner", digest(col("content")))
    chunks = materialize(chunks, "distinct_pieces", compression="zstd")

    chunk_counts = chunks.groupBy("anchor").count()
    is_skewed = (col("count") > pieces_per_anchor) & lit(bool(remaining_widths))
    skewed_anchors = materialize(chunk_counts.filter(is_skewed), "crowded_anchors")
    flagged_chunks = salted_join(chunks, skewed_anchors, ["anchor"], "left")
    unskewed_chunks = (
        flagged_chunks.filter(isnull("count"))
        .repartition(get_shuffle_parallelism(texts.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
    )
    chunk_repeats = map_batches(
        unskewed_chunks, partial(_find_repeats_in_chunks, width), _WINDOWS_SCHEMA
    )
    if not skewed_anchors.isEmpty():
        # Two copies of a chunk are enough to detect it as a duplicate.
        capped_copies = array_repeat("content", least("copies", lit(2)).cast("int"))
        skewed_chunks = flagged_chunks.filter(isnotnull("count")).select(
            "owner", explode(capped_copies).alias("content")
        )
        skewed_repeats = _find_repeated_runs(
            skewed_chunks, width, remaining_widths, pieces_per_anchor, reach=1
        )
        chunk_repeats = chunk_repeats.union(
            skewed_repeats.select("owner", inline("runs"))
        )

    chunk_repeats = materialize(
        _merge_runs_by_owner(chunk_repeats, 1).toDF("piece", "runs"), "piece_repeats"
    )
    windows = (
        salted_join(
            occurrences.select("piece", "owner", "offset"), chunk_repeats, ["piece"]
        )
        .select("owner", "offset", inline("runs"))
        .selectExpr("owner", "offset + first AS first", "offset + last AS last")
    )
    repeats = materialize(_merge_runs_by_owner(windows, reach), "repeats")
    drop_materialized(occurrences, chunks, skewed_anchors, chunk_repeats)
    return repeats


def _remove_spans(content: Column, spans: Column) -> Column:
    """Remove the sorted byte ``spans`` from ``content``."""
    kept_segments = zip_with(
        array_prepend(spans["end"], 0),
        array_append(spans["start"], length(content)),
        lambda start, end: substring(content, start + 1, end - start).cast("string"),
    )
    return array_join(kept_segments, "").cast("binary")


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 400,
    *,
    pieces_per_anchor: int = MAX_CHUNKS_PER_ANCHOR
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, including the first. They may overlap or be in the same document,
    but never cross a document boundary. Returns one row per document: ``doc_id``, ``n_bytes``, the
    removed byte ``spans`` (``start`` inclusive, ``end`` exclusive) and the ``kept`` bytes. A span
    may split a multibyte character, so use ``make_valid_utf8`` to convert ``kept`` to text.

    Null text is treated as empty. Repeated rows count as duplicates whether their ids are equal,
    different or null. Long texts are never truncated, other columns are ignored, and empty input
    produces empty output. ``pieces_per_anchor`` affects only partitioning, not the result.
    """
    if min_bytes < 2:
        raise ValueError("passages must have at least two bytes")
    content = coalesce("text", lit("")).cast("binary")
    texts = documents.select(
        "doc_id", row_key().alias("owner"), content.alias("content")
    )
    anchor_widths = sorted(
        {max(min_bytes // 4, 1), min_bytes - min_bytes // 12, min_bytes}
    )
    repeats = _find_repeated_runs(
        texts.drop("doc_id"),
        min_bytes,
        anchor_widths,
        pieces_per_anchor,
        reach=min_bytes,
    )

    def run_to_span(run: Column) -> Column:
        return struct(
            run["first"].alias("start"), (run["last"] + min_bytes).alias("end")
        )

    return (
        texts.join(repeats, "owner", "left")
        .withColumn("spans", coalesce(transform("runs", run_to_span), array()))
        .select(
            "doc_id",
            length("content").cast("bigint").alias("n_bytes"),
            "spans",
            _remove_spans(col("content"), col("spans")).alias("kept"),
        )
    )
