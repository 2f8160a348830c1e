"""Quality filtering using heuristic rules and a likelihood ratio against trusted text.

Two multinomial models are fitted over hashed token unigrams and bigrams, one on trusted documents
and one on the full corpus. A document's score is the mean log ratio of its n-grams: near zero for
text resembling the trusted set, and strongly negative for text common only in the raw corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from daybook.llm import arrays
from daybook.llm.frames import bounded_sample, unique_column_name
from daybook.llm.runtime import (
    iter_batch_slices,
    map_batches,
    make_text_udf,
    sanitize_text,
)
from daybook.session import run_concurrently

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
WHITESPACE = b" \t\n\v\f\r"
REPEAT_WINDOW = 5

# Pseudocount per bucket, used to smooth the trusted counts towards the corpus distribution.
PRIOR_PER_BUCKET = 1.0

_SPACE, _MARK, _LETTER = range(3)
_BYTE_CLASS = np.full(256, _LETTER, np.uint8)
_BYTE_CLASS[list(punctuation.encode())] = _MARK
_BYTE_CLASS[list(WHITESPACE)] = _SPACE
_IS_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))


@dataclass(frozen=True)
class QualityModel:
    """The natural log of the trusted-to-corpus probability ratio for each hash bucket."""

    log_ratios: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log ratio of each text's n-grams, or 0 if it has none."""
        bucket_ids, offsets = hash_ngrams(texts, len(self.log_ratios))
        sums = arrays.row_sums(self.log_ratios[bucket_ids], offsets, np.float64)
        return sums / np.maximum(np.diff(offsets), 1)


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each token (a run of letters or punctuation) by its length and first and last 8 bytes."""
    data, offsets = arrays.flatten_bytes(texts)
    byte_classes = _BYTE_CLASS.take(data)
    is_boundary = np.append(arrays.run_start_mask(byte_classes), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != _SPACE)
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    lengths = (ends - starts).astype(np.uint64)
    shift_bits = 8 * (8 - np.minimum(lengths, 8))
    windows = arrays.read_uint64_windows(data)
    head = windows[starts] << shift_bits
    tail = windows[np.maximum(starts, ends - 8)] << shift_bits
    return arrays.mix_hashes(head + lengths) ^ tail, np.searchsorted(starts, offsets)


def hash_ngrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bucket ids of each token and the bigram ending at it, plus per-text offsets.

    All bigrams of two identical tokens share a bucket, so repetition is detected for any word.
    """
    unigrams, offsets = _hash_tokens(texts)
    previous = np.concatenate([np.zeros(1, np.uint64), unigrams])
    previous[offsets] = 1
    bigrams = arrays.mix_hashes(previous[:-1] * arrays.GOLDEN_RATIO_64 + unigrams) * (
        previous[:-1] != unigrams
    )
    hashes = np.column_stack([unigrams, bigrams]).ravel()
    return (((hashes >> 32) * buckets) >> 32).view(np.int64), 2 * offsets


def _count_partition_buckets(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in iter_batch_slices(batches):
        counts += np.bincount(hash_ngrams(batch["text"], buckets)[0], minlength=buckets)
    nonempty_buckets = np.flatnonzero(counts)
    yield pa.record_batch(
        {"bucket": nonempty_buckets, "ngrams": counts[nonempty_buckets]}
    )


def _collect_bucket_counts(documents: DataFrame, buckets: int) -> np.ndarray:
    texts = documents.select(sanitize_text().alias("text"))
    partial_counts = map_batches(
        texts,
        partial(_count_partition_buckets, buckets),
        "bucket bigint, ngrams bigint",
    )
    totals = (
        partial_counts.groupBy("bucket").agg(F.sum("ngrams").alias("ngrams")).toArrow()
    )
    return np.bincount(
        totals["bucket"].to_numpy(), totals["ngrams"].to_numpy(), buckets
    )


def fit_quality_model(
    trusted: DataFrame, corpus: DataFrame, buckets: int = 10_000
) -> QualityModel:
    """Fit the model on all n-grams in both DataFrames. Without trusted text, all log ratios are 0."""
    count_jobs = [
        partial(_collect_bucket_counts, documents, buckets)
        for documents in (trusted, corpus)
    ]
    trusted_counts, corpus_counts = run_concurrently(corpus.sparkSession, count_jobs)
    corpus_probs = (corpus_counts + 1) / (corpus_counts.sum() + buckets)
    prior = PRIOR_PER_BUCKET * buckets
    ratios = (trusted_counts / corpus_probs + prior) / (trusted_counts.sum() + prior)
    return QualityModel(np.log(ratios))


def sample_trusted_documents(
    documents: DataFrame, labels: DataFrame, max_labels: int = 100_000
) -> DataFrame:
    """Sample up to ``max_labels`` labels whose ``quality`` is 1 and return the matching documents."""
    trusted_ids = bounded_sample(
        labels.filter(col("quality") == 1).select("doc_id"), max_labels
    )
    return documents.join(broadcast(trusted_ids), "doc_id", "left_semi")


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = (
        pc.binary_length(pc.ascii_ltrim_whitespace(lines.flatten())).to_numpy() > 0
    )
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()
    line_keys = np.sort(
        ((arrays.offsets_to_row_indices(lines.offsets.to_numpy()) << 32) | line_ids)[
            has_word
        ]
    )
    return np.bincount(
        line_keys[~arrays.run_start_mask(line_keys)] >> 32, minlength=len(texts)
    )


def _find_duplicate_rows(
    sort_order: np.ndarray, columns: list[np.ndarray]
) -> np.ndarray:
    """Return the indices of rows that match an adjacent row in ``sort_order`` on all ``columns``."""
    is_run_start = np.logical_or.reduce(
        [arrays.run_start_mask(column[sort_order]) for column in columns]
    )
    return sort_order[~(is_run_start & np.roll(is_run_start, -1))]


def _count_repeated_words(words: arrays.Words) -> np.ndarray:
    """Count the words in each text covered by a window that occurs more than once in that text."""
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    text_ids = arrays.offsets_to_row_indices(words.offsets)
    hashes = arrays.hash_windows((text_ids << 32) | word_ids, REPEAT_WINDOW)
    starts = _find_duplicate_rows(np.argsort(hashes), [hashes])
    starts = starts[text_ids[starts] == text_ids[starts + REPEAT_WINDOW - 1]]
    # Hash matches are only candidates. Compare the words to rule out collisions.
    columns = [
        text_ids[starts],
        *(word_ids[starts + offset] for offset in range(REPEAT_WINDOW)),
    ]
    starts = starts[_find_duplicate_rows(np.lexsort(columns), columns)]
    is_covered = np.zeros(len(word_ids), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return arrays.row_sums(is_covered, words.offsets)


def _compute_text_metrics(model: QualityModel, texts: pa.Array) -> pa.StructArray:
    data, offsets = arrays.flatten_bytes(texts)
    words = arrays.split_words(texts)
    is_word_char_start = (_BYTE_CLASS.take(data) != _SPACE) & (data >> 6 != 0b10)
    return arrays.to_struct_array(
        n_words=np.diff(words.offsets),
        word_chars=arrays.row_sums(is_word_char_start, offsets),
        n_symbols=arrays.row_sums(_IS_SYMBOL.take(data), offsets),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(words),
        score=model.scores(texts),
    )


@dataclass(frozen=True)
class QualityRules:
    """Inclusive thresholds that a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeated_percent: int = 20
    min_score: float = -0.3


def _with_quality_assessment(
    documents: DataFrame, model: QualityModel, rules: QualityRules, output_col: str
) -> DataFrame:
    """Add the struct column ``output_col`` with all quality metrics and pass/fail flags."""
    count_fields = ", ".join(f"{field}: bigint" for field in COUNT_COLUMNS)
    metrics_udf = make_text_udf(
        documents.sparkSession,
        partial(_compute_text_metrics, model),
        f"struct<{count_fields}, score: double>",
    )
    metrics = col(output_col)
    base_failed = (metrics["n_words"] < rules.min_words) | (
        100 * metrics["n_repeat_words"]
        > rules.max_repeated_percent * metrics["n_words"]
    )
    passes_filter = ~base_failed & (metrics["score"] >= rules.min_score)
    assessment = metrics.withField("base_failed", base_failed).withField(
        "kept", passes_filter
    )
    return documents.withColumn(output_col, metrics_udf(sanitize_text())).withColumn(
        output_col, assessment
    )


def assess_quality(
    documents: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add these quality columns to each document, without a shuffle:

    - ``n_words`` and ``word_chars``: the number of words and of code points in them.
    - ``n_symbols``: the number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: the number of words in five-word windows that occur more than once.
    - ``base_failed``: whether the document has too few words or too many repeated words.
    - ``kept``: whether it passes those rules and its model ``score`` meets the threshold.

    Null or empty text gets zero for every metric and is rejected. Each result depends only on the
    row's full text, so duplicate rows get identical results. Existing columns with these names are
    overwritten, and empty input produces empty output.
    """
    temp_col = unique_column_name(documents, "assessment")
    output_columns = {
        field: col(temp_col)[field]
        for field in (*COUNT_COLUMNS, "base_failed", "kept", "score")
    }
    return (
        _with_quality_assessment(documents, model, rules, temp_col)
        .withColumns(output_columns)
        .drop(temp_col)
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, with the input columns unchanged."""
    temp_col = unique_column_name(documents, "assessment")
    return (
        _with_quality_assessment(documents, model, rules, temp_col)
        .filter(col(temp_col)["kept"])
        .drop(temp_col)
    )
