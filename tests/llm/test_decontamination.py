"""Test the q-gram filter against brute-force alignment of every passage with every document."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark import Broadcast, SparkContext
from pyspark.sql.functions import lit

from daybook.llm import queries
from daybook.llm.inputs import read_corpus
from daybook.llm.leaks import qgrams
from daybook.llm.leaks.decontamination import drop_contaminated, find_leaks
from daybook.llm.leaks.qgrams import MatchConfig, PassageIndex, normalise_item
from daybook.session import create_small_df
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support import to_multiset, get_physical_plan, rows


def benchmark(spark, items):
    return create_small_df(spark, "item_id bigint, text string", items)


def edited(rng, text, n_edits):
    characters = list(text)
    for _ in range(n_edits):
        position = rng.randrange(len(characters))
        characters[position : position + rng.randint(0, 1)] = rng.choice(["", "x", "y"])
    return "".join(characters)


def min_edit_distance(item, text, config):
    """Return the minimum edit distance of any passage of ``item`` found in ``text``, or None.

    Uses the full dynamic programming table for each passage offset and length.
    """
    positions = np.arange(len(text) + 1, dtype=np.int16)
    costs = np.zeros((len(item), len(positions)), np.int16)
    starts = np.arange(len(item))
    for length in range(1, len(item) + 1):
        is_candidate = (starts + length <= len(item)) & (
            costs.min(axis=1) <= config.budget(len(item))
        )
        costs = costs[is_candidate]
        starts = starts[is_candidate]
        mismatches = text != item[starts + length - 1, None]
        costs[:, 1:] = np.minimum(costs[:, :-1] + mismatches, costs[:, 1:] + 1)
        costs[:, 0] = length
        costs = np.minimum.accumulate(costs - positions, axis=1) + positions
        is_passage = length >= max(
            min(config.passage_chars, len(item)), config.min_chars
        )
        if is_passage and costs.size and costs.min() <= config.budget(length):
            return costs.min()
    return None


def brute_force_align(text, items, config):
    chars = qgrams.normalise_texts([text], 0).chars
    distances = enumerate(
        min_edit_distance(normalise_item(item), chars, config) for item in items
    )
    return {item_id: edits for item_id, edits in distances if edits is not None}


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(40, 12, 20, 4), MatchConfig(30, 8, 0, 8)]
)
def test_qgram_filter_matches_brute_force_alignment(matching, monkeypatch):
    monkeypatch.setattr(qgrams, "HITS_PER_RUN", 3000)
    rng = Random(1)
    items = [prose(rng, rng.randint(3, 35)) for _ in range(8)]
    texts = []
    for item in rng.choices(items, k=80):
        leak = edited(rng, item, rng.choice([0, 1, len(item) // 8, len(item) // 5]))
        texts.append(leak.join(prose(rng, rng.randint(0, 8)) for _ in range(2)))
    for item in rng.choices(items, k=80):
        excerpt = item[rng.randrange(len(item) // 2) :][: rng.randint(60, 160)]
        leak = edited(rng, excerpt, len(excerpt) // rng.randint(5, 12))
        texts.append(leak.join(prose(rng, rng.randint(0, 8)) for _ in range(2)))

    actual = (
        PassageIndex(enumerate(items), matching).search(pa.array(texts)).to_pylist()
    )
    expected = [brute_force_align(text, items, matching) for text in texts]
    assert [
        {match["item_id"]: match["edits"] for match in matches} for matches in actual
    ] == expected
    assert sum(map(bool, expected)) > 15


@pytest.mark.parametrize(
    ("length", "typos"),
    [(72, []), (72, range(7, 63, 8)), (100, range(7, 87, 8)), (100, range(45, 55))],
)
def test_finds_excerpts_at_every_offset_up_to_max_edit_distance(length, typos):
    # The excerpts and their typos are synthetic.
    rng = Random(5)
    item, texts = prose(rng, 60), []
    for start in range(len(item) - length + 1):
        excerpt = "".join("7" if i in typos else item[start + i] for i in range(length))
        texts.append(f"{prose(rng, 10)}{excerpt}{prose(rng, 10)}")
    matches = (
        PassageIndex([(1, item)], MatchConfig()).search(pa.array(texts)).to_pylist()
    )
    assert len(matches) > 100 and all(matches)


def test_matches_report_offsets_and_ignore_case_and_punctuation(spark):
    rng = Random(2)
    item = prose(rng, 60)
    unrelated_text = prose(rng, 60)
    texts = [
        f"é🙂 — {item} (end)",
        item.upper().replace(" ", " |\n "),
        f"{prose(rng, 20)} {item[50:200]} {prose(rng, 20)}",
        item[:55],
        item[55:110],
        unrelated_text,
    ]
    result_df = find_leaks(
        documents(spark, enumerate(texts), 1), benchmark(spark, [(7, item)])
    )
    matches = dict(rows(result_df.select("doc_id", "matches")))
    assert matches[0] == [{"item_id": 7, "start": 5, "end": 5 + len(item), "edits": 0}]
    assert [len(matches[doc_id]) for doc_id in range(6)] == [1, 1, 1, 0, 0, 0]


@pytest.mark.parametrize("block_chars", [1, 25_000])
def test_handles_edge_case_documents_and_items_in_one_or_multiple_blocks(
    spark, block_chars
):
    rng = Random(3)
    first, second, third = (prose(rng, 30) for _ in range(3))
    items = [
        (1, first),
        (1, first),
        (None, second),
        (3, third),
        (4, None),
        (5, ""),
        (6, "ab ab"),
    ]
    contaminated_rows = [(None, f"{first} {third}"), (8, second), (8, second)]
    contaminated_rows.append((9, f"{prose(rng, 120_000)} {third}"))
    corpus_df = documents(spark, make_edge_case_rows() + contaminated_rows).withColumn(
        "row_key", lit("mine")
    )
    result_df = find_leaks(corpus_df, benchmark(spark, items), block_chars=block_chars)

    assert result_df.columns == ["doc_id", "text", "row_key", "matches"]
    actual = [
        (doc_id, tuple(ids))
        for doc_id, ids in rows(result_df.select("doc_id", "matches.item_id"))
    ]
    expected = [(None, (1, 3)), (8, (None,)), (8, (None,)), (9, (3,))]
    assert to_multiset(actual) == to_multiset(
        expected + [(doc_id, ()) for doc_id, _ in make_edge_case_rows()]
    )


def test_index_blocks_are_built_on_executors_and_broadcast_one_at_a_time(
    spark, monkeypatch
):
    items = [(n, prose(Random(n), 30)) for n in range(12)]
    calls = []
    broadcast = SparkContext.broadcast
    destroy = Broadcast.destroy
    monkeypatch.setattr(
        SparkContext, "broadcast", lambda *args: calls.append("+") or broadcast(*args)
    )
    monkeypatch.setattr(
        Broadcast, "destroy", lambda *args: calls.append("-") or destroy(*args)
    )
    monkeypatch.setattr(
        PassageIndex, "__init__", lambda *_: pytest.fail("built outside a task")
    )
    block_chars = sum(len(text) for _, text in items) // 2 + 1
    result_df = find_leaks(
        documents(spark, items), benchmark(spark, items), block_chars=block_chars
    )
    assert dict(rows(result_df.select("doc_id", "matches.item_id"))) == {
        n: [n] for n, _ in items
    }
    assert "".join(calls) == "+-+-"


def test_handles_column_name_collisions_and_empty_inputs(spark):
    item = prose(Random(4), 30)
    schema = "doc_id bigint, text string, matches int"
    corpus_df = create_small_df(spark, schema, [(1, item, 5), (2, "", 6)])
    benchmark_df = benchmark(spark, [(1, item)])
    assert rows(drop_contaminated(corpus_df, benchmark_df)) == [(2, "", 6)]
    assert to_multiset(
        drop_contaminated(corpus_df, benchmark_df.limit(0))
    ) == to_multiset(corpus_df)
    assert drop_contaminated(corpus_df.limit(0), benchmark_df).isEmpty()
    assert "Exchange" not in get_physical_plan(
        drop_contaminated(corpus_df, benchmark_df)
    )


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        row.text.lower()
        for row in read_corpus(spark, sample_dir, "benchmark").collect()
    ]
    texts = rows(read_corpus(spark, sample_dir).select("doc_id", "text"))
    exact_match_ids = {
        doc_id for doc_id, text in texts if any(item in text.lower() for item in items)
    }
    flagged = queries.benchmark_leaks(spark, sample_dir).filter("contaminated")
    flagged = {row.doc_id for row in flagged.collect()}
    assert (
        exact_match_ids
        and exact_match_ids <= flagged
        and len(flagged - exact_match_ids) <= 2
    )
