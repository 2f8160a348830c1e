"""Train an n-gram model on a subset of documents and score all documents with it.

The model is never pruned, broadcast or collected. N-grams are hash-partitioned into shards, whose
number grows with the corpus. From the highest order down, each block of documents sends its
distinct n-grams with their counts, and the shards respond with the sums over all blocks. A frequent
n-gram therefore costs one entry per block, however often it occurs. If that is still too much for
one task, the entries are tree-aggregated through intermediate relays. Once a block has all its
responses, it builds and traverses its part of the :mod:`automaton`. Blocks are bucketed and never
shuffled.

N-grams are identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64, zeroifnull

from daybook.llm import arrays
from daybook.llm.frames import materialize_bucketed
from daybook.llm.lm import blocks
from daybook.llm.lm.automaton import (
    BEGIN,
    BackoffAutomaton,
    HistoryStats,
    extract_block_ngrams,
)
from daybook.llm.lm.blocks import Block
from daybook.llm.runtime import map_batches, sanitize_text
from daybook.session import get_shuffle_parallelism
from daybook.sources.workspace import materialize, drop_materialized

# Text bytes per block and requested n-grams per shard. Both bound a task's memory usage.
BLOCK_BYTES = 4 * 1024**2
NGRAMS_PER_SHARD = 750_000

# Approximate maximum number of blocks whose counts for one n-gram are aggregated in one task.
FAN_IN = 100_000

SCORES_SCHEMA = """doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,
    base_score double, score double"""

# Rows can be several megabytes, so the Parquet writer must check its buffer size after every row.
_LARGE_ROW_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 1024**2),
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": "1",
}


@dataclass(frozen=True)
class _NGramCounter:
    """Computes the per-block n-gram counts that are sent to the shards.

    Highest-order n-grams use their training frequency. Lower-order n-grams use their continuation
    count, the number of distinct preceding tokens. They also serve as histories, so they include
    the two :class:`HistoryStats` columns. Unigrams additionally include their frequency.
    """

    shards: int

    def report_highest(
        self, order: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each block's requests for the highest n-gram order."""
        for batch in batches:
            for row_index in range(len(batch)):
                block = Block.of_row(batch, row_index)
                ngrams = extract_block_ngrams(block.tokens, block.word_hashes, order)[
                    -1
                ]
                counts = np.bincount(
                    ngrams.at[block.trained_positions()], None, len(ngrams.hashes)
                )
                requests = blocks.reports(
                    block.number, ngrams.hashes, counts[:, None], self.shards
                )
                yield from requests.to_batches()

    def report_lower(
        self, order: int, block_table: pa.Table, responses: pa.Table
    ) -> pa.Table:
        """Build a block's requests for ``order`` from its responses for ``order + 1``."""
        block = Block.of_row(block_table)
        *_, ngrams, higher_ngrams = extract_block_ngrams(
            block.tokens, block.word_hashes, order + 1
        )
        higher_counts, *_, is_owned = blocks.read_responses(
            responses, higher_ngrams.hashes, self.shards
        )
        owned = np.flatnonzero(is_owned)
        bincount = partial(np.bincount, minlength=len(ngrams.hashes))
        context = higher_ngrams.context[owned]
        columns = [
            bincount(higher_ngrams.suffix[owned]),
            bincount(context, higher_counts[owned]),
            bincount(context),
        ]
        if order == 1:
            columns.append(bincount(block.tokens[block.trained_positions()]))
        counts = np.stack(columns, axis=1, dtype=np.int64, casting="unsafe")
        return blocks.reports(block.number, ngrams.hashes, counts, self.shards)


@dataclass(frozen=True)
class _BlockScorer:
    """Scores a block using its shard responses and corpus-level statistics."""

    order: int
    discount: float
    shards: int
    train_tokens: int
    distinct_words: int
    distinct_pairs: int

    def score(self, block_table: pa.Table, responses: pa.Table) -> pa.Table:
        """Return a ``SCORES_SCHEMA`` row for each document in one block."""
        block = Block.of_row(block_table)
        automaton, word_counts = self._automaton(block, responses)
        unigram_log_probs = np.log10(
            (word_counts + 1) / (self.train_tokens + self.distinct_words + 1)
        )
        unigram_log_probs[BEGIN] = 0
        sum_by_document = partial(arrays.row_sums, offsets=block.offsets)
        return pa.table(
            {
                "doc_id": block.doc_ids,
                "held_out": ~block.is_training,
                "n_tokens": np.diff(block.offsets) - (self.order - 1),
                "n_known": sum_by_document((word_counts > 0)[block.tokens]),
                "train_tokens": np.full(len(block.doc_ids), self.train_tokens),
                "base_score": sum_by_document(
                    unigram_log_probs[block.tokens], dtype=np.float64
                ),
                "score": sum_by_document(
                    automaton.traverse(block.tokens), dtype=np.float64
                ),
            }
        )

    def _automaton(
        self, block: Block, responses: pa.Table
    ) -> tuple[BackoffAutomaton, np.ndarray]:
        """Return the block's automaton and the training frequency of each of its words."""
        levels = extract_block_ngrams(block.tokens, block.word_hashes, self.order)
        totals = [
            blocks.read_responses(
                responses.filter(pc.field("order") == n), ngrams.hashes, self.shards
            )
            for n, ngrams in enumerate(levels, 1)
        ]
        empty_history = HistoryStats(
            np.array([self.distinct_pairs]), np.array([self.distinct_words])
        )
        histories = [
            empty_history,
            *(HistoryStats(*columns[1:3]) for columns in totals[:-1]),
        ]
        counts = [columns[0] for columns in totals]
        return BackoffAutomaton(levels, counts, histories, self.discount), totals[0][3]


def _total(df: DataFrame, column: str) -> int:
    return df.agg(F.sum(column)).first()[0] or 0


def _apply_per_block(
    blocks_df: DataFrame, responses_df: DataFrame, func: Callable, schema: str
) -> DataFrame:
    cogrouped = blocks_df.groupBy("block").cogroup(responses_df.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block_table, responses: func(block_table, responses), schema
    )


def _compute_responses(
    requests: DataFrame, order: int, n_blocks: int, fan_in: int
) -> DataFrame:
    """Aggregate the ``requests`` from ``n_blocks`` blocks and materialize the responses."""

    def materialize_responses(responses: DataFrame) -> DataFrame:
        return materialize(
            responses.withColumn("order", lit(order)),
            "ngrams",
            **_LARGE_ROW_WRITE_OPTIONS,
        )

    if n_blocks <= fan_in:
        return materialize_responses(
            requests.groupBy("shard").applyInArrow(
                blocks.answer_reports, blocks.RESPONSES_SCHEMA
            )
        )

    n_relays = -(-n_blocks // fan_in)
    routed = requests.withColumn("relay", pmod(xxhash64("block"), n_relays))
    routed = materialize(routed, "ngram_reports", **_LARGE_ROW_WRITE_OPTIONS)
    by_relay = routed.groupBy("shard", "relay")
    relay_requests = by_relay.applyInArrow(blocks.merge_reports, blocks.REQUESTS_SCHEMA)
    relay_responses = _compute_responses(relay_requests, order, n_relays, fan_in)
    cogrouped = by_relay.cogroup(relay_responses.groupBy("shard", "block"))
    responses = materialize_responses(
        cogrouped.applyInArrow(blocks.pass_on_answer, blocks.RESPONSES_SCHEMA)
    )
    drop_materialized(routed, relay_responses)
    return responses


def score_documents(
    documents: DataFrame,
    is_training: Column,
    order: int = 3,
    discount: float = 0.75,
    *,
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Score every document with a Kneser-Ney model trained on rows where ``is_training`` is true.

    Tokens are the ASCII-lowercased words plus one end token. Returns for each document:

    - ``doc_id``, and ``held_out``, whether ``is_training`` is false or null;
    - ``n_tokens``, and ``n_known``, the number of those tokens seen in training;
    - ``train_tokens``, the total token count of the training documents;
    - ``base_score``, the text's log10 probability under an add-one smoothed unigram model;
    - ``score``, its log10 probability under the Kneser-Ney model, and the derived ``perplexity``.

    To score one corpus against another, pass their union. Null or empty text yields only the end
    token. Duplicate rows are counted and scored separately, regardless of ID. Without training text
    all scores are 0. A text larger than ``block_bytes`` gets its own block. Other columns are read
    only by ``is_training``, and empty input yields empty output. ``block_bytes`` and ``fan_in``
    only affect how the work is partitioned.
    """
    if min(order, fan_in) < 2 or not 0 < discount < 1:
        raise ValueError(
            "expected order and fan_in of at least 2 and a discount between 0 and 1"
        )
    texts = documents.select(
        col("doc_id").cast("bigint"),
        coalesce(is_training, lit(False)).alias("is_training"),
        sanitize_text().alias("text"),
    )
    tokenized = map_batches(
        texts, partial(blocks.tokenize, order, block_bytes), blocks.BLOCKS_SCHEMA
    )
    tokenized = materialize_bucketed(
        tokenized, "block", "token_blocks", **_LARGE_ROW_WRITE_OPTIONS
    )
    sum_exprs = (zeroifnull(F.sum(column)) for column in ("size", "train_tokens"))
    n_blocks, n_tokens, train_tokens = tokenized.agg(count("*"), *sum_exprs).first()
    n_shards = max(
        n_tokens // NGRAMS_PER_SHARD + 1, get_shuffle_parallelism(texts.sparkSession)
    )
    counter = _NGramCounter(n_shards)

    responses: dict[int, DataFrame] = {}
    for n in range(order, 0, -1):
        if n == order:
            requests = map_batches(
                tokenized, partial(counter.report_highest, n), blocks.REQUESTS_SCHEMA
            )
        else:
            build_requests = partial(counter.report_lower, n)
            requests = _apply_per_block(
                tokenized, responses[n + 1], build_requests, blocks.REQUESTS_SCHEMA
            )
        responses[n] = _compute_responses(requests, n, n_blocks, fan_in)

    scorer = _BlockScorer(
        order,
        discount,
        n_shards,
        train_tokens,
        distinct_words=_total(responses[1], "n_owned"),
        distinct_pairs=_total(responses[2], "n_owned"),
    )
    scores = _apply_per_block(
        tokenized,
        reduce(DataFrame.union, responses.values()),
        scorer.score,
        SCORES_SCHEMA,
    )
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))
