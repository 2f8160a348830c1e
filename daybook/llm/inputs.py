"""Read corpus tables from an input directory and locate public tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table from Parquet using its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``.

    Only the submitting machine needs the file. Executors get its content by broadcast.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(folder, filename)
