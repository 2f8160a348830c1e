"""Test the BPE transducer against tiktoken and streaming decoding against Python's UTF-8 codec."""

import sys
from hashlib import sha256
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from daybook.llm import queries
from daybook.llm.inputs import read_corpus, resolve_tokenizer_path
from daybook.llm.tokens import bpe, chunks
from daybook.llm.tokens.decoding import Utf8StateMachine
from daybook.llm.tokens.pieces import SPLIT_PATTERN, split_pieces
from daybook.llm.tokens.transducer import Transducer
from daybook.session import create_small_df
from tests.llm.support import documents, make_edge_case_rows, prose
from tests.support import to_multiset, rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZst1é한🙂\x1c\x85\xa0\u1680\u2028\u3000—@[`{",
    "  ",
    "'ll",
    " the",
]


@pytest.fixture(scope="module")
def ranks_path():
    return resolve_tokenizer_path(queries.BPE_RANKS)


@pytest.fixture(scope="module")
def codec(ranks_path):
    return bpe.Codec(Path(ranks_path).read_bytes())


def build_tiktoken_encoding(ranks, pattern=SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def expected(codec):
    return build_tiktoken_encoding(codec.ranks)


@settings(deadline=None, max_examples=300, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_token_ids_match_tiktoken_at_split_boundaries(codec, expected, texts):
    result = codec.round_trip(pa.array(texts)).to_pylist()
    assert result == [
        {"token_ids": expected.encode_ordinary(t), "decoded": t} for t in texts
    ]


@pytest.mark.parametrize(("neighbour", "kind"), [("é", r"\p{L}"), ("½", r"\p{N}")])
def test_unicode_categories_match_tiktoken(neighbour, kind):
    characters = (
        "".join(map(chr, range(sys.maxunicode + 1))).encode(errors="ignore").decode()
    )
    category_chars = {
        char for char in characters if len(split_pieces(neighbour + char)) == 1
    }
    assert category_chars == set(
        bytes(
            build_tiktoken_encoding(BYTE_RANKS, kind).encode_ordinary(characters)
        ).decode()
    )


def test_recently_added_unicode_characters_do_not_trigger_contraction_split(
    codec, expected
):
    text = "\u088f's \U000323b0'll \U00011de0't"
    assert codec.encoder.encode(pa.array([text]))[
        0
    ].as_py() == expected.encode_ordinary(text)


@pytest.mark.parametrize("seed", range(12))
def test_merges_match_tiktoken_for_random_ranks(seed):
    rng = Random(seed)
    tokens = {bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)}
    shuffled = rng.sample(sorted(tokens), len(tokens))
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(shuffled, 256)}
    transducer = Transducer(ranks, max_arcs=50)
    reference = build_tiktoken_encoding(ranks, ".+")
    for _ in range(200):
        text = "".join(rng.choices("abc", k=rng.randint(1, 40)))
        assert transducer.encode(text.encode()) == reference.encode_ordinary(text)


def test_lookahead_does_not_grow_with_input_length(codec, expected):
    transducer = Transducer(codec.ranks)
    for piece in (
        prose(Random(1), 4000).replace(" ", ""),
        "=" * 5000,
        "." * 5000,
        "한" * 3000,
    ):
        assert transducer.encode(piece.encode()) == expected.encode_ordinary(piece)
    assert transducer.lookahead() <= 4 * max(map(len, codec.ranks))


def test_chunk_cache_eviction_does_not_change_token_ids(codec, expected, monkeypatch):
    monkeypatch.setattr(chunks, "MEMO_BYTES", 2000)
    for text in (prose(Random(seed), 60) for seed in range(10)):
        assert codec.encoder.encode(pa.array([text]))[
            0
        ].as_py() == expected.encode_ordinary(text)


@settings(deadline=None, max_examples=500, database=None)
@given(
    st.lists(
        st.sampled_from(b"a\x80\x8f\x90\x9f\xa0\xbf\xc1\xc2\xe0\xe1\xed\xf0\xf4\xf5")
    )
)
def test_invalid_utf8_replacement_matches_python(byte_values):
    state_machine = Utf8StateMachine()
    output = (
        b"".join(state_machine.feed(bytes([byte])) for byte in byte_values)
        + state_machine.finish()
    )
    assert output.decode() == bytes(byte_values).decode(errors="replace")


def test_streaming_decoder_emits_character_on_its_last_byte(codec):
    ids = [codec.ranks[bytes([byte])] for byte in "a한é".encode()[:-1]]
    assert list(codec.decoder.stream(ids)) == ["a", "", "", "한", "", "\ufffd"]


def test_batch_decoding_matches_streaming_for_random_ids(codec, expected):
    rng = Random(2)
    id_pool = [*range(256), *rng.sample(range(256, 50_000), 200)]
    sequences = [rng.choices(id_pool, k=rng.randint(0, 12)) for _ in range(500)]
    decoded = codec.decoder.decode(pa.array(sequences)).to_pylist()
    assert decoded == ["".join(codec.decoder.stream(ids)) for ids in sequences]
    assert decoded == [expected.decode(ids) for ids in sequences]


def test_edge_case_rows_round_trip(spark, ranks_path, expected):
    corpus_df = documents(spark, make_edge_case_rows()).withColumns(
        {"token_ids": lit(1), "decoded": lit(2)}
    )
    result = rows(bpe.decode(bpe.encode(corpus_df, ranks_path), ranks_path))
    assert to_multiset([row[:2] for row in result]) == to_multiset(
        make_edge_case_rows()
    )
    for _, text, ids, decoded in result:
        assert ids == expected.encode_ordinary(text or "") and decoded == (text or "")
    assert bpe.round_trip(corpus_df.limit(0), ranks_path).isEmpty()


def test_null_and_unknown_ids_decode_to_replacement_characters(
    spark, ranks_path, codec
):
    input_rows = [(None,), ([],), ([None, codec.ranks[b"a"], -7, 10**6, 2**40],)]
    decoded_df = bpe.decode(
        create_small_df(spark, "token_ids array<bigint>", input_rows), ranks_path
    )
    assert to_multiset(decoded_df.select("decoded")) == to_multiset(
        [("",), ("",), ("\ufffda" + "\ufffd" * 3,)]
    )


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir, expected):
    def build_expected_row(doc_id, text):
        ids = expected.encode_ordinary(text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (",".join(map(str, ids)), text)
        )
        return (doc_id, len(ids), *digests)

    corpus = rows(read_corpus(spark, sample_dir).select("doc_id", "text"))
    assert to_multiset(queries.token_round_trip(spark, sample_dir)) == to_multiset(
        [build_expected_row(*row) for row in corpus]
    )
