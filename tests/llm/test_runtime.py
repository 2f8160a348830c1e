"""Test the batching and text helpers used in Spark tasks, and the CLI."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from daybook.llm import arrays
from daybook.llm.__main__ import main
from daybook.llm.inputs import read_corpus
from daybook.llm.runtime import make_text_udf, sanitize_text, rebatch_by_key
from tests.llm.support import EDGE_CASE_TEXTS, words
from tests.support import rows


def test_slices_cover_all_rows_and_only_single_rows_exceed_limit():
    sizes = np.array([0, 4, 6, 0, 25, 3, 3, 3, 3])
    chunks = [
        sizes[row_slice].tolist() for row_slice in arrays.bounded_slices(sizes, 10)
    ]
    assert chunks == [[0, 4, 6, 0], [25], [3, 3, 3], [3]]


@pytest.mark.parametrize("batch_rows", [1, 3, 100])
def test_rebatch_does_not_split_keys_across_batches(batch_rows):
    keys = [1, 1, 2, 3, 3, 3, 3, 3, 4, 5]
    batches = pa.table({"key": keys}).to_batches(batch_rows)
    rebatched_keys = [
        table["key"].to_pylist() for table in rebatch_by_key(iter(batches), "key", 3)
    ]
    assert rebatched_keys == [[1, 1, 2], [3] * 5, [4, 5]]


def test_split_words_splits_sliced_array_on_ascii_whitespace_only():
    texts = pa.array([text or "" for text in EDGE_CASE_TEXTS])[2:]
    tokenized = arrays.split_words(texts)
    assert arrays.lists(*tokenized).to_pylist() == [
        words(text) for text in EDGE_CASE_TEXTS[2:]
    ]


def test_invalid_utf8_is_sanitized_before_udf(spark):
    # Intentionally invalid UTF-8: an ASCII letter followed by a truncated two-byte sequence.
    invalid_df = spark.range(1).select(lit(b"a\xc3").cast("string").alias("text"))
    identity_udf = make_text_udf(
        spark, lambda texts: pa.array(arrays.to_python_list(texts)), "string"
    )
    assert rows(invalid_df.select(identity_udf(sanitize_text()))) == [("a\ufffd",)]


def test_cli_runs_query_and_writes_output(spark, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    main(["document_quality", "--data", sample_dir, "--output", output_path])
    assert (
        spark.read.parquet(output_path).count()
        == read_corpus(spark, sample_dir).count()
    )
