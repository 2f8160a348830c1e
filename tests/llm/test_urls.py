"""Test URL rules and character n-gram models against reference results. All URLs are synthetic."""

import re
from collections import Counter, defaultdict
from math import log
from random import Random

import pytest
from pyspark.sql.functions import create_map, lit, spark_partition_id
from xxhash import xxh64_digest

from daybook.llm import queries, urls
from daybook.operators.hot_keys import MIN_SLICE_ROWS_SETTING
from daybook.session import setting, create_small_df
from tests.llm.support import prose
from tests.support import to_multiset, get_physical_plan, rows


def pages(spark, addresses):
    return create_small_df(spark, "page_id bigint, url string", enumerate(addresses))


def labelled(spark, seed, n_per_class):
    rng, examples = Random(seed), []
    for _ in range(n_per_class):
        name, topic = prose(rng, 2).split()
        spam_subdomain = "-".join(
            rng.sample(["win", "free", "casino", "cheap", "pills", "bets"], 2)
        )
        examples.append((f"https://{name}.example/articles/{topic}", True))
        query_id = rng.randrange(999)
        examples.append(
            (f"https://{spam_subdomain}.{name}.example/{topic}?id={query_id}", False)
        )
    return create_small_df(spark, "url string, is_accepted boolean", examples)


def log_likelihood(training_urls, url, order):
    def extract_ngrams(address):
        padded = b"\xfe" * order + address.lower().encode() + b"\xff"
        return [
            (padded[end - order : end], padded[end])
            for end in range(order, len(padded))
        ]

    next_byte_counts = defaultdict(Counter)
    for context, byte in (
        ngram for address in training_urls for ngram in extract_ngrams(address)
    ):
        for start in range(order + 1):
            next_byte_counts[context[start:]][byte] += 1
    total_log_prob = 0
    for context, byte in extract_ngrams(url):
        prob = 1 / 256
        for start in range(order, -1, -1):
            if counts := next_byte_counts[context[start:]]:
                prob = (counts[byte] + len(counts) * prob) / (
                    counts.total() + len(counts)
                )
        total_log_prob += log(prob)
    return total_log_prob / len(extract_ngrams(url))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://A.Example.NET/en/1?x=/y#z",
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, None),
        ("http://example.net:80/en/", "example.net:80", "/en/", None, None),
        ("x://org/fr/a://b", "org", "/fr/a://b", "org/fr/", "allow"),
        (
            "http://É.example.com/de/\n1#",
            "É.example.com",
            "/de/\n1",
            "example.com/de/",
            "block",
        ),
        ("http://example.com?/de/", "example.com", "", None, None),
        ("example.net/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    result_df = urls.apply_rules(
        pages(spark, [case[0] for case in cases]), queries.URL_RULES
    )
    assert to_multiset(result_df.drop("page_id")) == to_multiset(cases)


def test_block_takes_precedence_when_rule_lengths_tie(spark):
    rules = [urls.Rule("allow", "a.test", "/"), urls.Rule("block", "test", "/ab")]
    assert (
        urls.apply_rules(pages(spark, ["s://a.test/ab"]), rules).first().verdict
        == "block"
    )


@pytest.mark.parametrize("broadcast_grams", [0, 10**6])
def test_scores_match_reference(spark, tiny_slices, monkeypatch, broadcast_grams):
    def is_training(url):
        url_hash = int.from_bytes(xxh64_digest(url.lower().encode(), 42), signed=True)
        return url_hash % urls.CALIBRATION_ONE_IN

    monkeypatch.setattr(urls, "BROADCAST_GRAMS", broadcast_grams)
    examples_df = labelled(spark, 1, 30)
    accepted, rejected = (
        {
            url
            for url, label in rows(examples_df)
            if label == target_label and is_training(url)
        }
        for target_label in (True, False)
    )
    addresses = [
        None,
        "",
        "HTTPS://Win.example/한",
        "same",
        "same",
        "s://" + "long/" * 20_000,
    ]
    pages_df = pages(spark, addresses).withColumns(
        {"url_key": lit(1), "verdict": lit(2)}
    )
    classified_df = urls.classify_urls(
        pages_df, model=urls.fit_url_model(examples_df.union(examples_df), order=3)
    )
    expected = [
        log_likelihood(accepted, url or "", 3) - log_likelihood(rejected, url or "", 3)
        for url in addresses
    ]
    actual = classified_df.orderBy("page_id").collect()
    assert [row.score for row in actual] == pytest.approx(expected, abs=1e-8)
    assert all(row.url_key == 1 and row.verdict in ("allow", "block") for row in actual)


def test_hot_url_is_spread_across_partitions_and_columns_are_preserved(spark):
    addresses = [None] * 600 + [f"s://{n}.test/" for n in range(200)]
    extra_cols = {"salt": lit(1), "page": lit(2), "a.b": create_map(lit("k"), lit("v"))}
    pages_df = pages(spark, addresses).withColumns(extra_cols)
    model = urls.fit_url_model(labelled(spark, 1, 0))
    with (
        setting(spark, MIN_SLICE_ROWS_SETTING, 2),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False),
    ):
        classified_df = urls.classify_urls(pages_df, model=model)
        actual = classified_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row[:5] for row in actual) == sorted(map(tuple, pages_df.collect()))
    assert max(Counter(row.task for row in actual).values()) < 0.4 * len(addresses)


def test_classifies_holdout_urls_and_rules_override_model(spark):
    model = urls.fit_url_model(labelled(spark, 2, 150))
    classified_df = urls.classify_urls(
        labelled(spark, 3, 100), [urls.Rule("block", "ba.example")], model
    )
    unmatched = [row for row in classified_df.collect() if row.rule is None]
    assert sum(
        (row.verdict == "allow") == row.is_accepted for row in unmatched
    ) > 0.97 * len(unmatched)
    assert sum((row.p_allow - row.is_accepted) ** 2 for row in unmatched) < 0.03 * len(
        unmatched
    )
    assert {
        row.verdict for row in classified_df.where("rule IS NOT NULL").collect()
    } <= {"block"}


@pytest.mark.parametrize(
    "addresses", [[], ["s://a.net/x", "s://b.net/y", "s://c.test/"]]
)
def test_only_rules_block_when_a_training_class_is_missing(spark, addresses):
    classified_df = urls.classify_urls(
        pages(spark, addresses), queries.URL_RULES
    ).orderBy("page_id")
    verdicts = [row.verdict for row in classified_df.collect()]
    assert verdicts == ["block", "block", "allow"][: len(addresses)]


def test_classifies_all_sample_pages_without_python_udfs(spark, sample_dir):
    classified_df = queries.url_verdicts(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(classified_df))
    assert (
        classified_df.count()
        == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    )
    assert {row.verdict for row in classified_df.where("rule IS NULL").collect()} == {
        "allow",
        "block",
    }
