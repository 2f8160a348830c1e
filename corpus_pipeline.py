"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, pseudonymise and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input directory containing the
reference tables, and processes the full output of the previous stage. All but the last preserve the
input columns. Every stage accepts nulls, duplicate rows, empty or very long texts, extra columns
and an empty DataFrame; see the underlying operator for how each case is handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from daybook.llm.dedup.simhash import drop_near_duplicates
from daybook.llm.frames import unique_column_name
from daybook.llm.inputs import read_corpus, resolve_tokenizer_path
from daybook.llm.leaks.decontamination import drop_contaminated
from daybook.llm.pii.replacement import replace_personal_data
from daybook.llm.quality import (
    drop_low_quality,
    fit_quality_model,
    sample_trusted_documents,
)
from daybook.llm.queries import BPE_RANKS
from daybook.llm.tokens import bpe
from daybook.sources.workspace import materialize, drop_materialized


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, too short, repetitive or rejected by the quality model."""
    trusted_docs = sample_trusted_documents(docs, read_corpus(spark, sf_dir, "labels"))
    return drop_low_quality(docs, fit_quality_model(trusted_docs, docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and recompute ``n_chars`` for modified texts."""
    spans_col = unique_column_name(docs, "replaced")
    n_chars = when(size(spans_col) > 0, length("text")).otherwise(col("n_chars"))
    return (
        replace_personal_data(docs, output=spans_col)
        .withColumn("n_chars", n_chars)
        .drop(spans_col)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids per row (none for null text), with digests of the ids and decoded text."""
    encoded = bpe.round_trip(docs, resolve_tokenizer_path(BPE_RANKS))
    return encoded.select("doc_id", *bpe.round_trip_digest_columns(), "token_ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii_surrogates", pseudonymise),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        drop_materialized(previous_docs)
    return docs
