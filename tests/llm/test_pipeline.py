"""Test the corpus pipeline on a synthetic corpus with an injected case for each stage."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from daybook.llm.inputs import CORPUS_SCHEMAS, read_corpus
from daybook.session import create_small_df
from daybook.sources.workspace import materialize
from tests.llm.support import make_edge_case_rows, prose
from tests.support import rows

CLEAN_DOCS = {doc_id: prose(Random(doc_id), 600) for doc_id in range(1, 41)}
BENCHMARK_ITEM = prose(Random(500), 40)
# The email address is fictitious.
INJECTED_DOCS = {
    101: prose(Random(501), 2000).replace(" ", " | "),
    102: CLEAN_DOCS[1],
    103: CLEAN_DOCS[2].replace(" ", "\n").replace("b", "B", 3),
    104: f"{prose(Random(504), 200)} {BENCHMARK_ITEM}",
    105: f"{prose(Random(505), 200)} jo.doe@mail.example.com",
}


def write_corpus(spark, folder, texts):
    tables = {
        "documents": [
            (doc_id, text, None, "web", len(text or "")) for doc_id, text in texts
        ],
        "labels": [(doc_id, 1, 0) for doc_id in range(1, 31)]
        + [(None, 1, 0), (101, None, None)],
        "benchmark": [(1, BENCHMARK_ITEM), (None, None)],
    }
    for name, table_rows in tables.items():
        create_small_df(spark, CORPUS_SCHEMAS[name], table_rows).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


def test_each_stage_handles_its_injected_case_and_preserves_schema(spark, tmp_path):
    folder = write_corpus(spark, tmp_path, (CLEAN_DOCS | INJECTED_DOCS).items())
    colliding_cols = [
        "kept",
        "assessment",
        "row_key",
        "matches",
        "mentions",
        "replaced",
        "token_ids",
    ]
    docs_df = read_corpus(spark, folder).withColumns(
        dict.fromkeys(colliding_cols, lit("mine"))
    )
    dropped_ids, changed_ids = [], []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, schema = {row[0]: row for row in rows(docs_df)}, docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, folder), name)
        after = {row[0]: row for row in rows(docs_df)}
        assert docs_df.dtypes == schema
        dropped_ids.append(before.keys() - after.keys())
        changed_ids.append(
            {doc_id for doc_id in after if after[doc_id] != before[doc_id]}
        )
    assert dropped_ids == [{101}, {102, 103}, {104}, set()]
    assert changed_ids == [set(), set(), set(), {105}]
    assert all(
        n_chars == len(text)
        for text, n_chars in rows(docs_df.select("text", "n_chars"))
    )

    encoded_df = corpus_pipeline.run(spark, folder).select("doc_id", "decoded_sha256")
    digests = {
        doc_id: sha256(row[1].encode()).hexdigest() for doc_id, row in after.items()
    }
    assert dict(rows(encoded_df)) == digests


@pytest.mark.parametrize(
    ("stage", "kept"), list(zip(dict(corpus_pipeline.STAGES), [8, 14, 18, 18, 18]))
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, tmp_path, stage, kept):
    folder = write_corpus(spark, tmp_path, make_edge_case_rows())
    run_stage = dict(corpus_pipeline.STAGES)[stage]
    docs_df = read_corpus(spark, folder)
    assert len(rows(run_stage(spark, docs_df, folder))) == kept
    assert rows(run_stage(spark, docs_df.limit(0), folder)) == []
