"""URL filtering with allow/block rules, falling back to n-gram models when no rule matches.

Accepted and rejected URLs each get a variable-order Markov model over the bytes of the lower-cased
URL, with Witten-Bell smoothing to interpolate each context with shorter ones. A URL's score is
its log-likelihood ratio per byte under the two models. Scores are calibrated to probabilities on
held-out examples.

The module uses only DataFrame expressions, so no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    exp,
    explode,
    lit,
    log,
    lower,
    mean,
    pmod,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    substring,
    translate,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from daybook.llm.frames import digest, unique_column_name
from daybook.operators.joins import salted_join
from daybook.sources.workspace import materialize, drop_materialized

CLASSES = ("accepted", "rejected")

# Start and end sentinels for a URL. These bytes never occur in UTF-8.
_BEFORE, _AFTER = b"\xfe", b"\xff"

# One in this many examples is held out of training for calibration.
CALIBRATION_ONE_IN = 5

# Variance floor, in case a small calibration set has identical scores.
MIN_VARIANCE = 1e-4

# Broadcast threshold in n-grams (a few dozen megabytes). Larger tables use a shuffle join.
BROADCAST_GRAMS = 500_000


@dataclass(frozen=True)
class Rule:
    """An allow/block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def parse_url(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path. Both are empty if there is no ``://``."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, ascii_uppercase, ascii_lowercase), path


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (null if none).

    Block rules take precedence over allow rules of the same length.
    """
    host, path = parse_url(col("url"))
    rule_name = verdict = when(lit(False), "")
    for rule in sorted(
        rules, key=lambda rule: (-len(str(rule)), rule.verdict == "allow")
    ):
        host_matches = concat(lit("."), "host").endswith(f".{rule.host}")
        matches = host_matches & col("path").startswith(rule.path)
        rule_name = rule_name.when(matches, str(rule))
        verdict = verdict.when(matches, rule.verdict)
    parsed = pages.withColumns({"host": host, "path": path})
    return parsed.withColumns({"rule": rule_name, "verdict": verdict})


def _normalized_url_bytes() -> Column:
    return lower(coalesce("url", lit(""))).cast("binary")


def _explode_ngrams(urls: DataFrame, order: int) -> DataFrame:
    """Explode ``spelling`` into an n-gram per byte and end sentinel, of length ``order + 1``."""
    padded = concat(lit(_BEFORE * order), "spelling", lit(_AFTER))
    return (
        urls.withColumn("spelling", padded)
        .withColumn("place", explode(sequence(lit(1), F.length("spelling") - order)))
        .withColumn("gram", substring("spelling", "place", order + 1))
        .drop("spelling", "place")
    )


def _explode_suffixes(order: int) -> Column:
    """Explode ``gram`` into its suffixes, one per context length from 0 to ``order``."""
    suffixes = [substring("gram", -length, length) for length in range(1, order + 2)]
    return explode(array(*suffixes))


def _suffix_context() -> Column:
    return substring("suffix", 1, F.length("suffix") - 1).alias("context")


def _smoothed_probability(name: str) -> Column:
    """Fold ``levels``, shortest first, into a class's probability of an n-gram's last byte."""

    def interpolate(lower_order: Column, level: Column) -> Column:
        count, total, num_distinct = (
            level[name + suffix] for suffix in ("", "_total", "_kinds")
        )
        smoothed = (zeroifnull(count) + num_distinct * lower_order) / (
            total + num_distinct
        )
        return when(total > 0, smoothed).otherwise(lower_order)

    return aggregate("levels", lit(1 / 256), interpolate)


@dataclass(frozen=True)
class UrlModel:
    """N-gram count tables for both classes, and a linear map from score to acceptance log-odds."""

    order: int
    suffixes: DataFrame
    contexts: DataFrame
    midpoint: float = 0.0
    slope: float = 1.0

    def log_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute the accepted-to-rejected log-likelihood ratio of each distinct ``gram``."""
        levels = ngrams.select(
            "gram", _explode_suffixes(self.order).alias("suffix")
        ).select("*", _suffix_context())
        levels = salted_join(levels, self.suffixes, ["suffix"], "left")
        levels = salted_join(levels, self.contexts, ["context"], "left")
        count_cols = [
            name + suffix for name in CLASSES for suffix in ("", "_total", "_kinds")
        ]
        sorted_levels = sort_array(
            collect_list(struct(F.length("suffix"), *count_cols))
        )
        log_ratio = log(
            _smoothed_probability("accepted") / _smoothed_probability("rejected")
        )
        grouped = levels.groupBy("gram").agg(sorted_levels.alias("levels"))
        return grouped.select("gram", log_ratio.alias("log_ratio"))

    def scores(self, pages: DataFrame) -> DataFrame:
        """Compute a ``score`` per distinct normalized URL, keyed by its digest ``url_key``."""
        urls = pages.select(_normalized_url_bytes().alias("spelling")).distinct()
        urls = materialize(urls.withColumn("url_key", digest(col("spelling"))), "urls")
        ngrams = _explode_ngrams(urls, self.order)
        distinct_ngrams = materialize(ngrams.select("gram").distinct(), "url_grams")
        ratios = materialize(self.log_ratios(distinct_ngrams), "gram_ratios")
        if ratios.count() <= BROADCAST_GRAMS:
            joined = ngrams.join(broadcast(ratios), "gram")
        else:
            joined = salted_join(ngrams, ratios, ["gram"])
        # Sum fixed-point integers so that the result does not depend on task order.
        scaled_sum = F.sum((col("log_ratio") * 1e9).cast("bigint"))
        scores = joined.groupBy("url_key").agg(
            (scaled_sum / F.count("*") / 1e9).alias("score")
        )
        scores = materialize(scores, "url_scores")
        drop_materialized(urls, distinct_ngrams, ratios)
        return scores

    def probability(self, score: Column) -> Column:
        """Convert a score to an acceptance probability, assuming equal class priors."""
        return 1 / (1 + exp(self.slope * (self.midpoint - score)))


def _fit_ngram_counts(examples: DataFrame, order: int) -> UrlModel:
    is_accepted = col("is_accepted")
    suffixes = (
        _explode_ngrams(
            examples.select(_normalized_url_bytes().alias("spelling"), is_accepted),
            order,
        )
        .groupBy("gram")
        .agg(
            count_if(is_accepted).alias("accepted"),
            count_if(~is_accepted).alias("rejected"),
        )
        .withColumn("suffix", _explode_suffixes(order))
        .groupBy("suffix")
        .agg(*(F.sum(name).alias(name) for name in CLASSES))
    )
    suffixes = materialize(suffixes, "url_suffixes")
    contexts = suffixes.groupBy(_suffix_context()).agg(
        *(F.sum(name).alias(f"{name}_total") for name in CLASSES),
        *(count_if(col(name) > 0).alias(f"{name}_kinds") for name in CLASSES),
    )
    return UrlModel(order, suffixes, materialize(contexts, "url_contexts"))


def _calibrate(model: UrlModel, examples: DataFrame) -> UrlModel:
    """Calibrate the model by fitting a Gaussian to each class's scores, with shared variance."""
    scored = examples.join(
        model.scores(examples), digest(_normalized_url_bytes()) == col("url_key")
    )
    moments = (
        scored.groupBy("is_accepted").agg(mean("score"), var_pop("score")).collect()
    )
    if len(moments) < 2:
        return model
    (_, rejected_mean, rejected_variance), (_, accepted_mean, accepted_variance) = (
        sorted(moments)
    )
    variance = max((accepted_variance + rejected_variance) / 2, MIN_VARIANCE)
    slope = max(accepted_mean - rejected_mean, 0) / variance
    return replace(model, midpoint=(accepted_mean + rejected_mean) / 2, slope=slope)


def fit_url_model(examples: DataFrame, order: int = 4) -> UrlModel:
    """Fit a model on ``url`` and ``is_accepted`` rows, with contexts of up to ``order`` bytes.

    Examples are deduplicated and those with nulls are dropped. If either class has no training
    examples, or the model shows no skill on the holdout set, every URL gets probability 0.5. If
    either class has no calibration examples, a score of 0 maps to probability 0.5.
    """
    examples = materialize(
        examples.select("url", "is_accepted").dropna().distinct(), "examples"
    )
    is_held_out = pmod(xxhash64(_normalized_url_bytes()), CALIBRATION_ONE_IN) == 0
    train_df = examples.filter(~is_held_out)
    model = _fit_ngram_counts(train_df, order)
    if train_df.select("is_accepted").distinct().count() < 2:
        return replace(model, slope=0.0)
    return _calibrate(model, examples.filter(is_held_out))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    model: UrlModel | None = None,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the columns of :func:`apply_rules`, and the model's ``score`` and ``p_allow``.

    If no rule matches, the ``verdict`` is ``allow`` if ``p_allow`` is at least ``min_probability``
    and ``block`` otherwise. Without a ``model``, one is fitted on the pages that match a rule.

    Null URLs are treated as empty, and long URLs are not truncated. Duplicate rows get the same
    result. Existing columns with output names are overwritten, and empty input gives empty output.

    Each distinct URL is scored once. Scores are joined back to the pages with a salted join to
    handle skew from very frequent URLs. The join shuffles whole rows, so drop any unneeded wide
    columns first.
    """
    labeled = apply_rules(pages, rules)
    if model is None:
        is_accepted = (col("verdict") == "allow").alias("is_accepted")
        model = fit_url_model(labeled.select("url", is_accepted))
    keyed = labeled.select(
        digest(_normalized_url_bytes()).alias("url_key"), struct("*").alias("page")
    )
    score_col = unique_column_name(labeled, "url_score")
    model_verdict = when(col("p_allow") >= min_probability, "allow").otherwise("block")
    return (
        salted_join(keyed, model.scores(pages), ["url_key"])
        .select("page.*", col("score").alias(score_col))
        .withColumns(
            {"score": col(score_col), "p_allow": model.probability(col(score_col))}
        )
        .withColumn("verdict", coalesce("verdict", model_verdict))
        .drop(score_col)
    )
