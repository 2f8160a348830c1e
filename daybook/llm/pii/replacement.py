"""Assign one surrogate to each entity in a corpus and substitute it for every mention.

Documents without mentions are passed through and never shuffled.
"""

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from daybook.llm import arrays
from daybook.llm.frames import row_key, unique_column_name
from daybook.llm.pii.detection import MENTIONS_SCHEMA, find_mentions
from daybook.llm.pii.surrogates import match_formatting, generate_surrogate
from daybook.llm.runtime import prepare_session, make_text_udf, sanitize_text
from daybook.operators.joins import salted_join
from daybook.sources.workspace import materialize, drop_materialized

SECRET_CONFIG_KEY = "spark.daybook.surrogateSecret"

# Number of fallbacks to try when an entity's primary surrogate collides with a real corpus value.
NUM_FALLBACK_SURROGATES = 8

# Detection recompiles its prefilters for every batch slice, so use large slices.
DETECT_BYTES = 4 * 1024**2

_ENTITY_KEY_COLUMNS = ["kind", "value"]
_REPLACED_SPANS_SCHEMA = "array<struct<start: bigint, end: bigint, kind: string>>"


def _key(entities: DataFrame, secret: str | None) -> bytes:
    secret = secret or entities.sparkSession.conf.get(SECRET_CONFIG_KEY, None)
    if not secret:
        hash_exprs = (
            bit_xor(xxhash64(lit(seed), *_ENTITY_KEY_COLUMNS)) for seed in range(2)
        )
        secret = str(tuple(entities.agg(*hash_exprs).first()))
    return blake2b(secret.encode()).digest()


def _generate_surrogate_candidates(key: bytes, n_candidates: int) -> Column:
    """Generate ``n_candidates`` surrogates per entity, each using a subkey derived from ``key``."""
    subkeys = [
        blake2b(bytes([attempt]), key=key).digest() for attempt in range(n_candidates)
    ]

    @arrow_udf("array<string>")
    def generate_candidates(kinds: pa.Array, values: pa.Array) -> pa.Array:
        entities = zip(arrays.to_python_list(kinds), arrays.to_python_list(values))
        candidates = [
            [generate_surrogate(subkey, *entity) for subkey in subkeys]
            for entity in entities
        ]
        return pa.array(candidates, pa.list_(pa.string()))

    return generate_candidates.asNondeterministic()(*_ENTITY_KEY_COLUMNS)


def assign_surrogates(entities: DataFrame, secret: str | None = None) -> DataFrame:
    """Add a ``surrogate`` column, unique per kind, to distinct ``(kind, value)`` rows.

    Primary candidates are unique by construction, but may collide with a real value in the corpus.
    On a collision, the entity takes the first fallback that is not a real value, not any entity's
    primary candidate, and not claimed by a lower value. If a small pool leaves no fallback, as with
    given names, the primary candidate is kept: it is still unique and differs from the entity's own
    value.
    """
    prepare_session(entities.sparkSession)
    key = _key(entities, secret)
    primary = materialize(
        entities.withColumn("surrogate", _generate_surrogate_candidates(key, 1)[0]),
        "first_choices",
    )
    real_values = primary.select("kind", col("value").alias("surrogate"))
    fallbacks = (
        primary.join(real_values, ["kind", "surrogate"], "left_semi")
        .select(
            *_ENTITY_KEY_COLUMNS,
            _generate_surrogate_candidates(key, 1 + NUM_FALLBACK_SURROGATES).alias(
                "proposed"
            ),
        )
        .select(
            *_ENTITY_KEY_COLUMNS, posexplode("proposed").alias("attempt", "surrogate")
        )
        .join(
            real_values.union(primary.select("kind", "surrogate")),
            ["kind", "surrogate"],
            "left_anti",
        )
        .groupBy("kind", "surrogate")
        .agg(F.min(struct("value", "attempt")).alias("claim"))
        .groupBy("kind", "claim.value")
        .agg(min_by("surrogate", "claim.attempt").alias("spare"))
    )
    final_surrogate = coalesce("spare", "surrogate").alias("surrogate")
    assignments = primary.join(fallbacks, _ENTITY_KEY_COLUMNS, "left").select(
        *_ENTITY_KEY_COLUMNS, final_surrogate
    )
    assignments = materialize(assignments, "surrogates")
    drop_materialized(primary)
    return assignments


def _replace_mentions(text: str, mentions: list[dict]) -> dict:
    parts, spans, cursor, shift = [], [], 0, 0
    for mention in mentions:
        start = mention["start"]
        end = mention["end"]
        kind = mention["kind"]
        replacement = match_formatting(text[start:end], kind, mention["surrogate"])
        parts += [text[cursor:start], replacement]
        spans.append(
            {
                "start": start + shift,
                "end": start + shift + len(replacement),
                "kind": kind,
            }
        )
        cursor = end
        shift = shift + len(replacement) - (end - start)
    return {"text": "".join([*parts, text[cursor:]]), "replaced": spans}


def _replace_mentions_batch(texts: pa.Array, mentions: pa.Array) -> pa.Array:
    return pa.array(
        list(map(_replace_mentions, arrays.to_python_list(texts), mentions.to_pylist()))
    )


def replace_personal_data(
    documents: DataFrame, secret: str | None = None, *, output: str = "replaced"
) -> DataFrame:
    """Replace personal data in ``text`` and record the new spans in the array column ``output``.

    Covers email, IP, MAC and street addresses; phone, card, bank account and social security
    numbers; dates of birth; credentials; and names with a title or a known given name. Surrogates
    preserve format, script, checksum validity, a date's decade and a name's gender. An entity maps
    to the same surrogate across all documents and spellings, and different entities map to
    different surrogates.

    The key is derived from ``secret`` or the ``SECRET_CONFIG_KEY`` setting. If neither is set, it
    is a digest of all entities, which is deterministic and can only be computed from the original
    corpus. Intermediate tables under ``spark.checkpoint.dir`` contain real values, so secure that
    directory like the input.

    Texts without mentions, including nulls, are unchanged. Every row is returned regardless of ID,
    and duplicate rows get identical results. Long texts are scanned in full, and overlapping
    mentions resolve to the earliest one. An existing ``output`` column is overwritten, and empty
    input yields empty output.
    """
    spark = documents.sparkSession
    key_col = unique_column_name(documents, "row_key")
    mentions_col = unique_column_name(documents, "mentions")
    detect_udf = make_text_udf(spark, find_mentions, MENTIONS_SCHEMA, DETECT_BYTES)
    scanned = documents.withColumn(mentions_col, detect_udf(sanitize_text()))
    pii_documents = scanned.filter(size(mentions_col) > 0).withColumn(
        key_col, row_key()
    )
    pii_documents = materialize(pii_documents, "personal_documents")

    mentions = pii_documents.select(key_col, inline(mentions_col))
    entities = materialize(mentions.select(*_ENTITY_KEY_COLUMNS).distinct(), "entities")
    assignments = assign_surrogates(entities, secret)
    sorted_edits = sort_array(collect_set(struct("start", "end", "kind", "surrogate")))
    edits = (
        salted_join(mentions, assignments, _ENTITY_KEY_COLUMNS)
        .groupBy(key_col)
        .agg(sorted_edits.alias(mentions_col))
    )
    edits = materialize(edits, "edits")
    drop_materialized(entities, assignments)

    rewrite_udf = arrow_udf(
        _replace_mentions_batch,
        f"struct<text: string, replaced: {_REPLACED_SPANS_SCHEMA}>",
    )
    rewritten = (
        pii_documents.drop(mentions_col)
        .join(edits, key_col)
        .withColumn(mentions_col, rewrite_udf(sanitize_text(), mentions_col))
        .withColumns(
            {"text": col(mentions_col)["text"], output: col(mentions_col)["replaced"]}
        )
    )
    unchanged = scanned.filter(size(mentions_col) == 0).withColumn(
        output, array().cast(_REPLACED_SPANS_SCHEMA)
    )
    return unchanged.drop(mentions_col).unionByName(
        rewritten.drop(key_col, mentions_col)
    )
