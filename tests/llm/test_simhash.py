"""Test SimHash clustering against a brute-force pairwise comparison."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from daybook.llm import queries
from daybook.llm.dedup import gray_index
from daybook.llm.dedup.simhash import (
    SimHash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from daybook.llm.inputs import read_corpus
from tests.llm.support import (
    documents,
    split_lowercase_words,
    make_edge_case_rows,
    prose,
)
from tests.support import to_multiset, rows


def fingerprint(text):
    tokens = split_lowercase_words(text)
    shingles = [
        " ".join(tokens[n : n + 4]) for n in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def cluster_fingerprints(fingerprints, max_distance):
    edges = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


def brute_force_cluster(input_rows):
    doc_fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in input_rows]
    clusters = cluster_fingerprints({simhash for _, simhash in doc_fingerprints}, 4)
    min_doc_ids = {}
    for doc_id, simhash in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_doc_ids.setdefault(clusters[simhash], doc_id)
    return [
        (doc_id, simhash, min_doc_ids.get(clusters[simhash]))
        for doc_id, simhash in doc_fingerprints
    ]


def make_near_duplicate_chains():
    """Build synthetic chains of one-word edits, plus a text repeated in a third of the rows."""
    rng, texts = Random(1), []
    for _ in range(4):
        tokens = prose(rng, 300).split()
        for _ in range(25):
            tokens[rng.randrange(len(tokens))] = "changed"
            texts.append(" ".join(tokens))
    return [
        *make_edge_case_rows(),
        *enumerate(texts + [texts[0].upper().replace("É", "é")] * 60),
    ]


@pytest.mark.parametrize("distance", [0, 1, 4, 9])
def test_index_connected_components_match_brute_force(distance, monkeypatch):
    monkeypatch.setattr(gray_index, "VISITS_PER_STEP", 200)
    rng = Random(distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    for _ in range(700):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    fingerprints = list({*fingerprints, *range(300)})
    endpoints = gray_index.find_spanning_edges(
        np.array(fingerprints, np.uint64), np.zeros(len(fingerprints)), distance
    )
    assert len(endpoints[0]) < len(fingerprints)
    assert find_connected_components(
        fingerprints, zip(*(nodes.tolist() for nodes in endpoints))
    ) == cluster_fingerprints(fingerprints, distance)


def test_internal_nodes_store_bits_shared_by_their_leaves():
    fingerprints = np.array([n ^ n >> 1 for n in range(64)], np.uint64)
    assert gray_index.gray_rank(fingerprints).tolist() == list(range(64))
    levels = gray_index.build_levels(fingerprints, np.zeros(64))
    masks = [set(level.mask.tolist()) for level in levels]
    assert masks == [{0b11}, {0b1100}, {0b110000}, {2**64 - 64}]


@pytest.mark.parametrize("cell_rows", [2, 1000])
def test_groups_match_brute_force(spark, tiny_slices, cell_rows):
    input_rows = make_near_duplicate_chains()
    groups_df = near_duplicate_groups(
        documents(spark, input_rows), SimHash(cell_rows=cell_rows)
    )
    unsigned_rows = [
        (doc_id, simhash % 2**64, min_doc_id)
        for doc_id, simhash, min_doc_id in rows(groups_df)
    ]
    assert to_multiset(unsigned_rows) == to_multiset(brute_force_cluster(input_rows))


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = brute_force_cluster(
        rows(read_corpus(spark, sample_dir).select("doc_id", "text"))
    )
    expected_hex = [
        (doc_id, f"{simhash:016x}", min_doc_id)
        for doc_id, simhash, min_doc_id in expected
    ]
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == to_multiset(
        expected_hex
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    text_a, text_b, text_c, text_d = (prose(Random(seed), 50) for seed in range(4))
    input_rows = [
        (5, text_a),
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (3, text_b),
        (None, text_c),
        (None, text_c),
    ]
    input_rows += [(None, text_d), (8, None), (9, " ")]
    corpus_df = documents(spark, input_rows).withColumns(
        {"row_key": lit(1), "fingerprint": lit(2)}
    )
    expected = [(3, text_a), (3, text_b), (None, text_c), (None, text_d), (8, None)]
    assert to_multiset(drop_near_duplicates(corpus_df)) == to_multiset(
        [(*row, 1, 2) for row in expected]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()
