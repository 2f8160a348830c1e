"""Benchmark decontamination: search every document for every benchmark item.

Tasks index the benchmark in blocks and materialize the indexes. Each index is then broadcast in
turn and requires one corpus scan, so with a single block no documents are shuffled.
"""

import math
import pickle
from functools import reduce

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from daybook.llm.frames import row_key, unique_column_name
from daybook.llm.leaks.qgrams import MatchConfig, PassageIndex
from daybook.llm.runtime import prepare_session, make_text_udf, sanitize_text
from daybook.sources.workspace import materialize, drop_materialized

MATCHES_SCHEMA = (
    "array<struct<item_id: bigint, start: bigint, end: bigint, edits: bigint>>"
)

# Whole items are hash-partitioned into blocks of about this many characters.
BLOCK_CHARS = 1_000_000


def _build_indexes(
    benchmark: DataFrame, config: MatchConfig, block_chars: int
) -> DataFrame:
    """Materialize a table with the pickled ``index`` of each non-empty ``block``."""

    def build_block_index(items: pa.Table) -> pa.Table:
        index = PassageIndex(
            zip(items["item_id"].to_pylist(), items["text"].to_pylist()), config
        )
        return pa.table({"block": items["block"][:1], "index": [pickle.dumps(index)]})

    prepare_session(benchmark.sparkSession)
    items = benchmark.select("item_id", sanitize_text().alias("text"))
    items = items.filter(length("text") >= config.min_chars).distinct()
    num_blocks = math.ceil(
        (items.agg(F.sum(length("text"))).first()[0] or 1) / block_chars
    )
    bucketed_items = items.withColumn(
        "block", pmod(xxhash64("item_id", "text"), lit(num_blocks))
    )
    indexes = bucketed_items.groupBy("block").applyInArrow(
        build_block_index, "block bigint, index binary"
    )
    return materialize(indexes, "benchmark_indexes")


def _broadcast_index(
    indexes: DataFrame, block_id: int, config: MatchConfig
) -> Broadcast:
    """Broadcast one block's index, which is empty if the block has no items."""
    rows = indexes.filter(col("block") == block_id).collect()
    index = pickle.loads(rows[0]["index"]) if rows else PassageIndex([], config)
    return indexes.sparkSession.sparkContext.broadcast(index)


def _search_index(spark: SparkSession, index_broadcast: Broadcast) -> Column:
    return make_text_udf(
        spark, lambda texts: index_broadcast.value.search(texts), MATCHES_SCHEMA
    )(sanitize_text())


def _scan_documents(documents: DataFrame, index_broadcast: Broadcast) -> DataFrame:
    """Materialize one block's matches by document ``key``, then destroy the broadcast."""
    try:
        matches_col = _search_index(documents.sparkSession, index_broadcast).alias(
            "found"
        )
        matched_documents = documents.select("doc_id", "text", matches_col).filter(
            size("found") > 0
        )
        return materialize(
            matched_documents.select(row_key().alias("key"), inline("found")),
            "block_leaks",
        )
    finally:
        index_broadcast.destroy()


def _merge_scan_results(scan_results: list[DataFrame]) -> DataFrame:
    """Aggregate matches into a ``found`` array per document ``key``, then drop the input tables."""
    span_aggs = F.min("start").alias("start"), F.max("end").alias("end")
    matches = (
        reduce(DataFrame.union, scan_results)
        .groupBy("key", "item_id")
        .agg(*span_aggs, F.min("edits").alias("edits"))
        .groupBy("key")
        .agg(collect_list(struct("item_id", "start", "end", "edits")).alias("found"))
    )
    matches = materialize(matches, "leaks")
    drop_materialized(*scan_results)
    return matches


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    output: str = "matches",
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add an array column ``output`` listing the benchmark items found in each document.

    A ``benchmark`` item (``item_id``, ``text``) is found if one of its passages matches, as defined
    by :class:`MatchConfig`. Its entry holds the minimum ``edits`` of those passages and the
    character span from ``start`` to ``end`` (exclusive) that they cover, accurate to within their
    edit distance. Entries are sorted by item id.

    Null and empty texts, on either side, match nothing. Duplicate items count once, and an item
    without an id is reported with a null id. Each document row is searched on its full text,
    regardless of its id. An existing ``output`` column is replaced. An empty benchmark matches
    nothing, and empty ``documents`` give an empty result.
    """
    indexes = _build_indexes(benchmark, config, block_chars)
    block_ids = [row.block for row in indexes.select("block").collect()] or [0]
    if len(block_ids) == 1:
        index_broadcast = _broadcast_index(indexes, block_ids[0], config)
        drop_materialized(indexes)
        return documents.withColumn(
            output, sort_array(_search_index(documents.sparkSession, index_broadcast))
        )

    matches = _merge_scan_results(
        [
            _scan_documents(documents, _broadcast_index(indexes, block_id, config))
            for block_id in block_ids
        ]
    )
    drop_materialized(indexes)
    with_empty_matches = documents.withColumn(output, array().cast(MATCHES_SCHEMA))
    key_col = unique_column_name(with_empty_matches, "row_key")
    matches_col = unique_column_name(with_empty_matches, "found")
    joined = with_empty_matches.join(
        matches.toDF(key_col, matches_col), row_key() == col(key_col), "left"
    )
    return joined.withColumn(output, sort_array(coalesce(matches_col, output))).drop(
        key_col, matches_col
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows with no :func:`find_leaks` matches, leaving their columns unchanged."""
    matches_col = unique_column_name(documents, "matches")
    with_matches = find_leaks(documents, benchmark, config, output=matches_col)
    return with_matches.filter(size(matches_col) == 0).drop(matches_col)
