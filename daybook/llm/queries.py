"""Predefined corpus queries, each applying one operator to a full table as it runs in production.

Each query returns a compact summary per document or page. Call the operators directly to get the
underlying texts, spans and files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lower, lpad, sha2, size

from daybook.llm import quality, urls
from daybook.llm.dedup.passages import remove_repeated_passages
from daybook.llm.dedup.simhash import near_duplicate_groups
from daybook.llm.html.extraction import extract_main_text, fit_labeller
from daybook.llm.inputs import read_corpus, resolve_tokenizer_path
from daybook.llm.leaks.decontamination import find_leaks
from daybook.llm.lm.scoring import score_documents
from daybook.llm.pii.replacement import replace_personal_data
from daybook.llm.tokens import bpe
from daybook.llm.tokens.files import read_token_files, write_token_files
from daybook.sources.workspace import generate_unique_path

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2

URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)

# The language model is trained on every fold except the held-out one.
FOLDS, HELD_OUT_FOLD = 7, 2


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages, with the matching items and positions."""
    leaks = find_leaks(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    return leaks.select(
        "doc_id", (size("matches") > 0).alias("contaminated"), "matches"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the lowest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded text."""
    round_tripped = bpe.round_trip(
        read_corpus(spark, data_dir), resolve_tokenizer_path(BPE_RANKS)
    )
    return round_tripped.select("doc_id", *bpe.round_trip_digest_columns())


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus(spark, data_dir, "pages")
    n_chars = length("text").cast("bigint").alias("n_chars")
    return extract_main_text(pages, fit_labeller(pages)).select(
        "page_id", "url", "text", n_chars
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and flags, using documents labelled high quality as the trusted set."""
    documents = read_corpus(spark, data_dir)
    trusted = quality.sample_trusted_documents(
        documents, read_corpus(spark, data_dir, "labels")
    )
    assessed = quality.assess_quality(
        documents, quality.fit_quality_model(trusted, documents)
    )
    return assessed.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "score"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's duplicate passages of 400+ bytes and hash the remaining text."""
    return remove_repeated_passages(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back on similarity to rule-matched URLs."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    return urls.classify_urls(pages, URL_RULES).drop("url")


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogate values and report their positions."""
    pseudonymized = replace_personal_data(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    n_replaced = size("replaced").cast("bigint").alias("n_replaced")
    return pseudonymized.select("doc_id", "text", n_replaced, "replaced")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under a trigram model trained on six of seven folds."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    return score_documents(read_corpus(spark, data_dir), fold != HELD_OUT_FOLD)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read back each document's token offset and checksum."""
    path = generate_unique_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER)
    write_token_files(
        read_corpus(spark, data_dir), path, tokenizer_path, END_OF_DOCUMENT
    )
    tokenized = read_token_files(spark, path, packed=True)
    return tokenized.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )
