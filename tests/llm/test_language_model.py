"""Test the backoff automaton against a recursive reference implementation of Kneser-Ney."""

import zlib
from collections import Counter
from math import log10
from random import Random

import pytest
from pyspark.sql.functions import col, lit, pmod

from daybook.llm import queries
from daybook.llm.inputs import read_corpus
from daybook.llm.lm.scoring import score_documents
from tests.llm.support import (
    documents,
    split_lowercase_words,
    make_edge_case_rows,
    prose,
)
from tests.support import rows

BEGIN, END = " begin", " end"


class ReferenceKneserNey:
    def __init__(self, texts, order, discount=0.75):
        self.order, self.discount = order, discount
        self.words = Counter(ngram[-1] for text in texts for ngram in self.grams(text))
        self.counts = order_counts = Counter(
            ngram for text in texts for ngram in self.grams(text)
        )
        for _ in range(order - 1):
            order_counts = Counter(ngram[1:] for ngram in order_counts)
            self.counts = self.counts + order_counts
        self.totals, self.followers = Counter(), Counter(
            ngram[:-1] for ngram in self.counts
        )
        for ngram, count in self.counts.items():
            self.totals[ngram[:-1]] += count

    def grams(self, text):
        tokens = [BEGIN] * (self.order - 1) + split_lowercase_words(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        context = ngram[:-1]
        if not self.totals[context]:
            return lower_order_prob
        backoff_mass = self.discount * self.followers[context] * lower_order_prob
        return (
            max(self.counts[ngram] - self.discount, 0) + backoff_mass
        ) / self.totals[context]

    def report(self, text):
        ngrams = self.grams(text)
        total_tokens = self.words.total()
        word_counts = [self.words[ngram[-1]] for ngram in ngrams]
        base_score = sum(
            log10((count + 1) / (total_tokens + len(self.words) + 1))
            for count in word_counts
        )
        score = sum(log10(self.probability(ngram)) for ngram in ngrams)
        return (
            len(ngrams),
            sum(map(bool, word_counts)),
            total_tokens,
            base_score,
            score,
            10 ** (-score / len(ngrams)),
        )


def assert_scores_match_reference(result_df, corpus, is_training, order):
    def sort_key(row):
        return str(row[0]), row[2], round(row[5], 3)

    model = ReferenceKneserNey(
        [text for doc_id, text in corpus if is_training(doc_id)], order
    )
    expected = [
        (doc_id, not is_training(doc_id), *model.report(text))
        for doc_id, text in corpus
    ]
    expected.sort(key=sort_key)
    for actual_row, expected_row in zip(
        sorted(rows(result_df), key=sort_key), expected, strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


@pytest.mark.parametrize("order", [2, 3, 5])
def test_scores_match_reference_across_many_blocks(spark, order):
    rng = Random(order)
    repetitive_texts = [
        " ".join(rng.choices("aAbcd", k=rng.randint(0, 300))) for _ in range(60)
    ]
    corpus = [*make_edge_case_rows(20_000), *enumerate(repetitive_texts)]
    corpus_df = documents(spark, corpus).withColumns(
        {"score": lit("a"), "block": lit("b")}
    )
    result_df = score_documents(
        corpus_df, pmod("doc_id", 3) != 1, order, block_bytes=1000
    )
    assert_scores_match_reference(
        result_df, corpus, lambda doc_id: doc_id is not None and doc_id % 3 != 1, order
    )


def test_two_level_tree_aggregation_sums_ngram_shared_by_all_blocks(spark):
    rng = Random(3)
    corpus = [
        *make_edge_case_rows(200),
        *((doc_id, f"all say this {prose(rng, 30)}") for doc_id in range(40)),
    ]
    corpus_df = documents(spark, corpus)
    is_training = pmod("doc_id", 3) != 1
    result_df = score_documents(corpus_df, is_training, block_bytes=100, fan_in=5)
    assert_scores_match_reference(
        result_df, corpus, lambda doc_id: doc_id is not None and doc_id % 3 != 1, 3
    )


def test_sample_corpus_scores_match_reference(spark, sample_root):
    data_dir = str(sample_root / "sf0.001")
    corpus = rows(read_corpus(spark, data_dir).select("doc_id", "text"))
    result_df = queries.language_model_scores(spark, data_dir)
    assert_scores_match_reference(
        result_df, corpus, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 != 2, 3
    )


def test_reference_probabilities_sum_to_one_for_any_context():
    model = ReferenceKneserNey([prose(Random(1), 300), "ba ba ba", ""], 3)
    for context in [
        (BEGIN, BEGIN),
        ("ba", "ba"),
        ("unseen", "ba"),
        ("unseen", "unseen"),
    ]:
        probabilities = [
            model.probability((*context, word)) for word in [*model.words, "unknown"]
        ]
        assert sum(probabilities) == pytest.approx(1)


def test_word_order_affects_held_out_scores(spark):
    sentence = "the quick brown fox jumps over the lazy dog"
    corpus = [
        *enumerate([sentence] * 5),
        (-1, sentence),
        (-2, " ".join(sentence.split()[::-1])),
    ]
    scores_df = score_documents(documents(spark, corpus), col("doc_id") >= 0).filter(
        "held_out"
    )
    reversed_row, original_row = scores_df.orderBy("doc_id").collect()
    assert reversed_row.base_score == pytest.approx(original_row.base_score)
    assert reversed_row.score < original_row.base_score < original_row.score


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_df = score_documents(documents(spark, [(1, "a b")]), lit(False))
    assert rows(untrained_df) == [(1, True, 3, 0, 0, 0.0, 0.0, 1.0)]
    assert score_documents(documents(spark, []), lit(True)).isEmpty()
