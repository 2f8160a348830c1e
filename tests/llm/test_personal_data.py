"""Test PII surrogate replacement. All names, numbers, addresses and credentials are synthetic."""

import ipaddress
import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, size

from daybook.llm import queries
from daybook.llm.inputs import read_corpus
from daybook.llm.pii.detection import find_mentions
from daybook.llm.pii.names import NAME_POOLS
from daybook.llm.pii.replacement import assign_surrogates, replace_personal_data
from daybook.llm.pii.surrogates import match_formatting, generate_surrogate
from daybook.session import create_small_df
from tests.llm.support import documents, make_edge_case_rows
from tests.support import to_multiset, rows

KEY = b"made-up key"

MENTIONS = [
    ("email", "write to <", "Jo.Doe+x7@Mail.Example.com", ">."),
    ("email", "", "józef.12@mail3.example.org", "###"),
    ("phone", "call +1 ", "(202) 555-0143", "."),
    ("phone", "call ", "202.555.0143", ", please"),
    ("phone", "+44 ", "20 7946 0958", ""),
    ("phone", "전화 0", "10-5555-0143", "으로"),
    ("card", "card ", "4111 1111 1111 1111", "."),
    ("card", "", "378282246310005", "!!"),
    ("iban", "IBAN ", "DE89 3704 0044 0532 0130 00", " please"),
    ("ssn", "SSN: ", "078-05-1120", ""),
    ("ipv4", "from ", "192.0.2.33", ":80."),
    ("ipv6", "at ", "2001:db8::8a2e:370:7334", " now"),
    ("secret", 'token = "', "0123456789abcdef0123456789abcdef", '"'),
    ("secret", "PASSWORD=", "Hunter2-again", " and"),
    ("secret", "key AKIA", "MADEUPMADEUP2345", "."),
    ("secret", "Authorization: Bearer ", "madeUp0123.madeUp4567.made-Up_89", "\n"),
    ("secret", "redis://app:", "madeup", "@localhost:6379"),
    ("mac", "ether ", "00:00:5E:00:53:AF", " up"),
    ("birth_date", "DOB: ", "1984-02-29", "."),
    ("birth_date", "born on ", "03/04/1975", " in"),
    ("birth_date", "née le ", "23/04/1975", ""),
    ("birth_date", "Geburtsdatum ", "01.12.2003", ","),
    ("street", "lives at ", "221B Old Quill Street", ", upstairs"),
    ("street", "in der ", "Federstraße 12a", "."),
    ("street", "au ", "7, rue de la Plume", " à"),
    ("street", "en la ", "Calle del Tintero, 105", ""),
]
TEXTS_WITHOUT_PII = [
    "Licensed under the Apache License, Version 2.0, or CC BY-NC 4.0.",
    "Order 4111111111111112 of 2024-01-15 at 12:30:45 cost 1,234,567.89 (up +3.5%).",
    "Version 1.2.3.4.5, or 999.1.1.1, std::vector and a::b @home",
    "Forgot your password: Please ask. The token: refreshed. Maria is a plural of mare.",
    "Born 1984-02-30, stubborn 2001-01-01, a Bearer of news, s://user:***@host, 10:20:30:40:50",
    "Wall Street fell 3 points on the 2 lane road, und der Weg 5 ist weg 7.",
]


def mentions(text):
    return find_mentions(pa.array([text]))[0].as_py()


def get_format_mask(text):
    return re.sub(
        r"\d",
        "9",
        re.sub(r"[^\W\d]", lambda match: "A" if match[0].isupper() else "a", text),
    )


@pytest.mark.parametrize(("kind", "before", "spelling", "after"), MENTIONS)
def test_surrogate_is_valid_and_preserves_format(kind, before, spelling, after):
    [mention] = mentions(before + spelling + after)
    span = len(before), len(before + spelling)
    assert (mention["kind"], mention["start"], mention["end"]) == (kind, *span)
    for surrogate in (
        generate_surrogate(bytes([n]), kind, mention["value"]) for n in range(20)
    ):
        replacement = match_formatting(spelling, kind, surrogate)
        assert replacement != spelling and get_format_mask(
            replacement
        ) == get_format_mask(spelling)
        assert mentions(before + replacement + after) == [
            mention | {"value": surrogate}
        ]


@pytest.mark.parametrize("length", [1000, 20_000])
@pytest.mark.parametrize(
    ("before", "after"),
    [("token=", "&page=2"), ("Bearer ", "\n"), ("db://app:", "@localhost")],
)
def test_long_credential_is_fully_replaced(before, after, length):
    # The token is synthetic.
    token = "madeUp.012" * (length // 10)
    [mention] = mentions(before + token + after)
    assert (mention["start"], mention["end"]) == (len(before), len(before + token))
    replacement = match_formatting(
        token, "secret", generate_surrogate(KEY, "secret", mention["value"])
    )
    assert (
        get_format_mask(replacement) == get_format_mask(token)
        and "madeUp.012" not in replacement
    )


@pytest.mark.parametrize("text", TEXTS_WITHOUT_PII)
def test_no_false_positives_on_text_resembling_pii(text):
    assert mentions(text) == []


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        ("ipv4", [".".join(f"{n:04d}") for n in range(10_000)]),
        ("given_name", list(NAME_POOLS)),
        (
            "birth_date",
            [f"1984-{m:02d}-{d:02d}" for m in range(1, 13) for d in range(1, 29)],
        ),
        (
            "street",
            [f"{n} rue {a}{b}" for n in range(1, 12) for a in "bdl" for b in "aeiou"],
        ),
        ("family_name", [a + b + c for a in "bdkz" for b in "aeiou" for c in "lnv"]),
    ],
)
def test_initial_surrogates_are_unique_key_dependent_and_differ_from_input(
    kind, values
):
    surrogates, other_key_surrogates = (
        [generate_surrogate(key, kind, v) for v in values] for key in (KEY, b"another")
    )
    assert len(set(surrogates)) == len(values) and surrogates != other_key_surrogates
    assert not any(map(str.__eq__, surrogates, values))


def test_surrogates_avoid_collisions_with_original_values_when_possible(spark):
    original_ips = [".".join(f"{n:04d}") for n in range(0, 10_000, 10)]
    entities = [("ipv4", value) for value in original_ips] + [
        ("given_name", name) for name in NAME_POOLS
    ]
    assignments = rows(
        assign_surrogates(
            create_small_df(spark, "kind string, value string", entities), "s"
        )
    )
    assert (
        len({(kind, surrogate) for kind, _, surrogate in assignments})
        == len(assignments)
        == len(entities)
    )
    assert all(original != surrogate for _, original, surrogate in assignments)
    surrogate_ips = {
        str(ipaddress.ip_address(surrogate))
        for kind, _, surrogate in assignments
        if kind == "ipv4"
    }
    assert not surrogate_ips & set(original_ips)


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Quill met Mr. Quill , and Mary left .",
        "Dr. Quill QUILL",
        "Анна Иванова",
        "김민준",
    ]
    result_df = replace_personal_data(documents(spark, enumerate(texts)), "secret")
    sentence, doctor, russian, korean = (
        row.text for row in result_df.orderBy("doc_id").collect()
    )

    given_name, family_name = sentence.split()[:2]
    assert (
        sentence
        == f"{given_name} {family_name} met Mr. {family_name} , and {given_name} left ."
    )
    assert (
        given_name != "Mary"
        and given_name.lower() in NAME_POOLS["mary"]
        and family_name != "Quill"
    )
    assert doctor == f"Dr. {family_name} {family_name.upper()}"
    given_name, family_name = russian.split()
    assert given_name.lower() in NAME_POOLS["анна"] and re.fullmatch(
        "(?!Иван)[А-Я][а-я]{3}ова", family_name
    )
    assert (
        korean[0] != "김" and korean[1:] != "민준" and korean[1:] in NAME_POOLS["민준"]
    )


def test_surrogates_are_consistent_across_formats_and_edge_case_rows(spark):
    long_text = "filler " * 200_000 + "202-555-0143"
    pii_rows = [
        (None, "+1 (202) 555-0143"),
        (7, long_text),
        (8, "Mary Quill a@b.org"),
    ] * 2
    corpus_df = documents(spark, make_edge_case_rows() + pii_rows)
    corpus_df = corpus_df.withColumns(
        {"row_key": lit(1), "mentions": lit(2), "replaced": lit(3)}
    )
    result_df = replace_personal_data(corpus_df)

    assert result_df.columns == corpus_df.columns
    unchanged_df = result_df.filter(size("replaced") == 0).drop("replaced")
    assert to_multiset(unchanged_df) == to_multiset(
        [(*row, 1, 2) for row in make_edge_case_rows()]
    )
    changed_rows = result_df.filter(size("replaced") > 0).collect()
    assert len(changed_rows) == 6 and len({row.text for row in changed_rows}) == 3
    texts = {row.doc_id: row.text for row in changed_rows}
    assert (
        re.sub(r"\D", "", texts[None])[1:]
        == re.sub(r"\D", "", texts[7])
        != "2025550143"
    )
    spans = next(row.replaced for row in changed_rows if row.doc_id == 8)
    assert [texts[8][span.start : span.end] for span in spans] == texts[8].split()


def test_birth_date_surrogate_is_consistent_across_formats(spark):
    texts = ["DOB 1975-04-23", "geboren am 23.04.1975", "born 04/23/1975"]
    result_df = replace_personal_data(documents(spark, enumerate(texts)), "secret")
    iso_text, *other_texts = (row.text for row in result_df.orderBy("doc_id").collect())
    year, month, day = iso_text.removeprefix("DOB ").split("-")
    assert iso_text != texts[0] and year.startswith("197")
    assert other_texts == [
        f"geboren am {day}.{month}.{year}",
        f"born {month}/{day}/{year}",
    ]


def test_empty_input_returns_empty_result(spark):
    assert replace_personal_data(documents(spark, [])).isEmpty()


def test_replaces_all_contact_details_in_sample_corpus(spark, sample_dir):
    contact_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+"
    )
    before = dict(rows(read_corpus(spark, sample_dir).select("doc_id", "text")))
    after = dict(
        rows(
            queries.personal_data_surrogates(spark, sample_dir).select("doc_id", "text")
        )
    )
    originals, surrogates = (
        set(contact_pattern.findall("\n".join(texts.values())))
        for texts in (before, after)
    )
    assert len(originals) == len(surrogates) > 20 and not originals & surrogates
    assert before.keys() == after.keys()
    assert all(
        after[doc_id] == text
        for doc_id, text in before.items()
        if not re.search(r"\d", text)
    )
