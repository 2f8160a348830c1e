"""Test suffix arrays and repeated-passage removal against brute-force references."""

from collections import Counter
from hashlib import sha256
from itertools import compress, pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from daybook.llm import queries
from daybook.llm.dedup.passages import remove_repeated_passages
from daybook.llm.dedup.suffix_array import (
    build_lcp_array,
    s_type_suffix_mask,
    build_suffix_array,
)
from daybook.llm.inputs import read_corpus
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support import to_multiset, rows

BYTE_FRAGMENTS = [
    b"\x00",
    b"a",
    b"b",
    b"\xff",
    b"z" * 9,
    b"zyxwvutsr",
    b"ab" * 6,
    b"\x00" * 9,
]


@settings(deadline=None, max_examples=400, database=None)
@given(st.lists(st.sampled_from(BYTE_FRAGMENTS), min_size=1, max_size=40).map(b"".join))
def test_suffix_and_lcp_arrays_match_brute_force(content):
    data = np.frombuffer(content, np.uint8)
    expected_order = sorted(range(len(content)), key=lambda start: content[start:])
    expected_lcp = [
        len(commonprefix([content[a:], content[b:]]))
        for a, b in pairwise(expected_order)
    ]
    is_s_type = [content[start:] < content[start + 1 :] for start in range(len(data))]
    assert s_type_suffix_mask(data).tolist() == is_s_type
    assert build_suffix_array(data).tolist() == expected_order
    assert build_lcp_array(data, np.array(expected_order)).tolist() == [
        0,
        *expected_lcp,
    ]


def brute_force_deduplicate(corpus, width):
    """Return the ID, byte size, removed spans and remaining bytes of each document."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text in corpus]
    hashes_by_doc = [
        [hash(content[n : n + width]) for n in range(len(content) - width + 1)]
        for _, content in contents
    ]
    hash_counts = Counter(
        window_hash for hashes in hashes_by_doc for window_hash in hashes
    )
    results = []
    for (doc_id, content), hashes in zip(contents, hashes_by_doc):
        duplicate_mask = np.zeros(len(content), bool)
        for start in (
            n for n, window_hash in enumerate(hashes) if hash_counts[window_hash] > 1
        ):
            duplicate_mask[start : start + width] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        spans = tuple(zip(boundaries[::2], boundaries[1::2]))
        results.append(
            (doc_id, len(content), spans, bytes(compress(content, ~duplicate_mask)))
        )
    return results


def run_passage_removal(corpus_df, *args, **kwargs):
    result_df = remove_repeated_passages(corpus_df, *args, **kwargs)
    return [
        (doc_id, size, tuple((span["start"], span["end"]) for span in spans), remaining)
        for doc_id, size, spans, remaining in rows(result_df)
    ]


@pytest.mark.parametrize(("width", "pieces_per_anchor"), [(400, 256), (60, 2), (5, 3)])
def test_passage_removal_matches_brute_force(
    spark, tiny_slices, width, pieces_per_anchor
):
    rng = Random(width)
    passage = prose(rng, 200)
    texts = [passage] * 30
    for _ in range(60):
        start = rng.choice([0, rng.randrange(200)])
        excerpt = passage[start : start + rng.choice([50, 390, 420, 700])]
        texts.append(prose(rng, rng.randint(0, 99)) + excerpt + prose(rng, 30))
    corpus = [*make_edge_case_rows(100 * width), *enumerate(texts)]
    result = run_passage_removal(
        documents(spark, corpus), width, pieces_per_anchor=pieces_per_anchor
    )
    assert to_multiset(result) == to_multiset(brute_force_deduplicate(corpus, width))


def test_handles_boundaries_overlaps_and_column_name_collisions(spark):
    texts = [
        "<abcd>",
        "[abcd]",
        "efg1",
        "efg2",
        "xxxxx",
        "hi",
        "jk",
        "hijk",
        "abcdmnop",
        "mnop",
    ]
    texts += ["rsté", "rstè"]
    corpus_df = documents(spark, enumerate(texts), partitions=1)
    corpus_df = corpus_df.withColumns({"owner": lit(1), "kept": lit(2)})
    assert [row[2:] for row in sorted(run_passage_removal(corpus_df, 4))] == [
        (((1, 5),), b"<>"),
        (((1, 5),), b"[]"),
        ((), b"efg1"),
        ((), b"efg2"),
        (((0, 5),), b""),
        ((), b"hi"),
        ((), b"jk"),
        ((), b"hijk"),
        (((0, 8),), b""),
        (((0, 4),), b""),
        (((0, 4),), b"\xa9"),
        (((0, 4),), b"\xa8"),
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    corpus = rows(read_corpus(spark, sample_dir).select("doc_id", "text"))
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in brute_force_deduplicate(corpus, 400)
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        expected
    )


def test_min_passage_length_counts_bytes_not_words(spark, tmp_path):
    many_words = " ".join(f"w{n:03}" for n in range(80))
    one_word = "".join(f"x{n:03}" for n in range(100))
    assert (len(many_words), len(one_word)) == (399, 400)
    texts = [f"<{many_words}>", f"[{many_words}]", f"<{one_word}>", f"[{one_word}]"]
    documents(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert sorted(rows(queries.repeated_passages(spark, str(tmp_path)))) == [
        (0, 401, 0, 0, sha256(texts[0].encode()).hexdigest()),
        (1, 401, 0, 0, sha256(texts[1].encode()).hexdigest()),
        (2, 402, 400, 1, sha256(b"<>").hexdigest()),
        (3, 402, 400, 1, sha256(b"[]").hexdigest()),
    ]


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
