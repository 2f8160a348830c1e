"""Test quality metrics against a Python reference and likelihood-ratio scoring against labels."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, mean

from daybook.llm import quality
from daybook.llm.inputs import read_corpus
from daybook.session import create_small_df
from tests.llm.support import documents, make_edge_case_rows, prose, words
from tests.support import to_multiset, get_physical_plan, rows

ZERO_WEIGHT_MODEL = quality.QualityModel(np.zeros(16))


def compute_expected_quality(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    covered = {
        n + k
        for n, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * len(covered) > 20 * len(tokens)
    counts = (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )
    return (*counts, failed, not failed)


def test_quality_counts_match_reference(spark):
    rng = Random(1)
    fragments = ["a ", "b ", "a ", "A ", "#", "\n", "é> ", "\t"]
    noisy_texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)
    ]
    input_rows = [*make_edge_case_rows(), *enumerate(noisy_texts)]
    assessed_df = quality.assess_quality(
        documents(spark, input_rows), ZERO_WEIGHT_MODEL
    )
    result_df = assessed_df.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept"
    )
    assert to_multiset(result_df) == to_multiset(
        [(doc_id, *compute_expected_quality(text)) for doc_id, text in input_rows]
    )


def test_keeps_documents_exactly_at_thresholds(spark):
    def make_text_with_repeat(n_words):
        return "a b c d e " + " ".join(map(str, range(n_words - 10))) + " a b c d e"

    texts = [
        "1 2 3 4 5 6 7 8 9",
        "1 2 3 4 5 6 7 8 9 10",
        make_text_with_repeat(49),
        make_text_with_repeat(50),
    ]
    rules = quality.QualityRules(min_score=0)
    filtered_df = quality.drop_low_quality(
        documents(spark, enumerate(texts)), ZERO_WEIGHT_MODEL, rules
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 3]


def test_model_is_log_ratio_of_trusted_and_raw_distributions(spark):
    rng = Random(2)
    trusted_texts = [prose(rng, 200) for _ in range(40)]
    corpus = trusted_texts + [prose(rng, 200).replace(" ", " | ") for _ in range(10)]
    training_dfs = (
        documents(spark, enumerate(texts)) for texts in (trusted_texts, corpus)
    )
    model = quality.fit_quality_model(*training_dfs, buckets=500)

    trusted_counts, raw_counts = (
        np.bincount(quality.hash_ngrams(pa.array(texts), 500)[0], minlength=500)
        for texts in (trusted_texts, corpus)
    )
    raw_probs = (raw_counts + 1) / (raw_counts + 1).sum()
    trusted_probs = (trusted_counts + 500 * raw_probs) / (trusted_counts.sum() + 500)
    assert trusted_probs.sum() == pytest.approx(1)
    assert model.log_ratios == pytest.approx(np.log(trusted_probs / raw_probs))

    text = prose(rng, 300)
    short_score, long_score, noisy_score = model.scores(
        pa.array([text, f"{text} " * 20, text.replace(" ", " | ")])
    )
    assert long_score == pytest.approx(short_score, abs=0.01)
    assert noisy_score < quality.QualityRules().min_score < short_score


def test_predictions_match_holdout_labels(spark, sample_dir):
    corpus_df = read_corpus(spark, sample_dir)
    labels_df = read_corpus(spark, sample_dir, "labels")
    trusted_df = quality.sample_trusted_documents(
        corpus_df, labels_df.filter("doc_id % 2 = 0")
    )
    assessed_df = quality.assess_quality(
        corpus_df, quality.fit_quality_model(trusted_df, corpus_df)
    )
    holdout_df = assessed_df.join(labels_df.filter("doc_id % 2 = 1"), "doc_id").filter(
        "NOT base_failed"
    )
    pass_rates = dict(
        holdout_df.groupBy("quality").agg(mean(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.15


def test_trusted_sample_is_bounded_and_deterministic(spark):
    corpus_df = documents(spark, [(n, "text") for n in range(200)])
    labels_df = create_small_df(
        spark, "doc_id bigint, quality int", [(n, n % 2) for n in range(200)]
    )
    first, second = (
        to_multiset(
            quality.sample_trusted_documents(corpus_df, labels_df.repartition(n), 10)
        )
        for n in (1, 5)
    )
    assert (
        first == second and len(first) == 10 and all(doc_id % 2 for doc_id, _ in first)
    )


def test_handles_column_name_collisions_and_empty_input(spark):
    input_df = create_small_df(
        spark,
        "doc_id bigint, text string, kept string, Assessment int",
        [(1, prose(Random(3), 30), "mine", 7)],
    )
    model = quality.fit_quality_model(input_df.limit(0), input_df.limit(0))
    assert not model.log_ratios.any()
    assert rows(quality.drop_low_quality(input_df, model)) == rows(input_df)
    assert rows(
        quality.assess_quality(input_df, model).select("kept", "Assessment")
    ) == [(True, 7)]
    assert quality.assess_quality(input_df.limit(0), model).isEmpty()
    assert "Exchange" not in get_physical_plan(
        quality.drop_low_quality(input_df, model)
    )
