"""Detect mentions of personal data and credentials in text."""

import ipaddress
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex

from daybook.llm import arrays
from daybook.llm.pii import formats
from daybook.llm.pii.names import KOREAN_FAMILY_NAMES, NAME_POOLS, TITLES

MENTIONS_SCHEMA = (
    "array<struct<start: bigint, end: bigint, kind: string, value: string>>"
)
_MENTION_ARROW_TYPE = pa.struct(
    {"start": "int64", "end": "int64", "kind": "string", "value": "string"}
)


class Mention(NamedTuple):
    """A character span ``[start, end)``. Mentions of one entity share a normalised ``value``."""

    start: int
    end: int
    kind: str
    value: str


def luhn_check_digit(digits: str) -> str:
    """Compute the Luhn check digit to append to a partial card number."""
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return str(-sum(value // 10 + value % 10 for value in weighted) % 10)


def iban_check_digits(country: str, account: str) -> str:
    """Compute the two check digits of an IBAN."""
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{98 - number % 97:02d}"


def _lower(spelling: str) -> str:
    return "".join(char.lower()[0] for char in spelling)


def _normalise_alphanumeric(spelling: str) -> str:
    return _lower("".join(filter(str.isalnum, spelling)))


def _parse_card_number(spelling: str) -> str | None:
    digits = _normalise_alphanumeric(spelling)
    return digits if luhn_check_digit(digits[:-1]) == digits[-1] else None


def _parse_iban(spelling: str) -> str | None:
    value = _normalise_alphanumeric(spelling)
    return value if iban_check_digits(value[:2], value[4:]) == value[2:4] else None


def _parse_phone_number(spelling: str) -> str | None:
    digits = _normalise_alphanumeric(spelling)
    return digits if 7 <= len(digits) <= 13 else None


def _parse_ipv6(spelling: str) -> str | None:
    try:
        ipaddress.IPv6Address(spelling)
    except ValueError:
        return None
    return spelling.lower() if len(_normalise_alphanumeric(spelling)) >= 8 else None


def _parse_birth_date(spelling: str) -> str | None:
    parsed = formats.parse_date(spelling)
    return (
        parsed[0].date().isoformat()
        if parsed and 1900 <= parsed[0].year < 2100
        else None
    )


def _parse_secret(spelling: str) -> str | None:
    """Reject plain words, which after "password:" are more likely prose than a password."""
    is_word = spelling.isalpha() and spelling[1:].islower()
    return None if is_word else spelling


def _parse_password(spelling: str) -> str | None:
    return spelling if _normalise_alphanumeric(spelling) else None


class _Detector(NamedTuple):
    """A regex detector. ``hint`` is a fast prefilter; ``read`` validates and normalises matches."""

    kind: str
    hint: str
    pattern: regex.Pattern
    read: Callable[[str], str | None]

    def find(self, text: str) -> Iterator[Mention]:
        """Yield the mentions of this kind in ``text``."""
        for match in self.pattern.finditer(text):
            if value := self.read(match["value"]):
                yield Mention(*match.span("value"), self.kind, value)


def _build_detector(
    kind: str, prefilter: str, pattern: str, parser: Callable
) -> _Detector:
    return _Detector(kind, prefilter, regex.compile(pattern, regex.VERBOSE), parser)


def _with_token_boundaries(pattern: str) -> str:
    """Make the digits in ``pattern`` ASCII-only and prevent matches inside a number or word."""
    ascii_pattern = pattern.replace(r"\d", "[0-9]")
    return rf"(?=[0-9(+])(?<![A-Za-z0-9_]|[0-9][.-])(?:{ascii_pattern})(?![A-Za-z0-9_]|[.-][0-9])"


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_HOUSE_NUMBER = _with_token_boundaries(r"[1-9]\d{0,4}[A-Za-z]?")
_PLACE = r"\p{Lu}\p{Ll}{1,30}(?:[\ -]\p{Lu}\p{Ll}{1,30}){0,2}"
_PLACE_WITH_PARTICLES = rf"(?:(?:{formats.STREET_PARTICLES})\ ){{0,2}}{_PLACE}"

# When mentions have the same span, the detector listed first takes precedence.
_DETECTORS = (
    _build_detector(
        "email",
        "@",
        r"\b(?P<value>\w[\w.+%'-]{0,63}+@(?:[\w-]{1,63}\.){1,8}(?:[A-Za-z]{2,24}|\p{L}{2,24}))",
        _lower,
    ),
    _build_detector(
        "secret",
        r"""(?i:pass|pwd|secret|token|key)\w*["']? *[:=]|A[KS]IA|gh[pousr]_|Bearer """,
        r"""(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)
                ["']?\ {0,3}[:=]\ {0,3}["']?(?P<value>[A-Za-z0-9][^\s"',;&<>()]{4,}[A-Za-z0-9])
            | \bA[KS]IA(?P<value>[A-Z0-9]{16})\b
            | \bgh[pousr]_(?P<value>[A-Za-z0-9]{36})\b
            | \bBearer\ (?P<value>[A-Za-z0-9][A-Za-z0-9._~+/-]{18,}[A-Za-z0-9])""",
        _parse_secret,
    ),
    # URL passwords, for cases where the host name does not make them match as an email address.
    _build_detector(
        "secret", r"://\S+@", r"://[^\s:/@]*+:(?P<value>[^\s/@]++)@", _parse_password
    ),
    _build_detector(
        "birth_date",
        r"\d\d[./-]\d\d[./-]\d\d",
        rf"\b(?i:{formats.BIRTH_PHRASES})\ ?:?\ {{0,3}}"
        + _with_token_boundaries(
            r"(?P<value>\d{4}[./-]\d\d[./-]\d\d | \d\d[./-]\d\d[./-]\d{4})"
        ),
        _parse_birth_date,
    ),
    _build_detector(
        "street",
        rf" (?:{formats.ENGLISH_STREETS})\b|(?:{formats.GERMAN_STREETS}) \d"
        rf"|\d\w?,? (?:{formats.FRENCH_STREETS}) |(?:{formats.SPANISH_STREETS}) ",
        rf"""(?P<value>{_HOUSE_NUMBER}\ {_PLACE}\ (?:{formats.ENGLISH_STREETS})\b
            | \b\p{{Lu}}\p{{Ll}}{{2,30}}(?:{formats.GERMAN_STREETS})\ {_HOUSE_NUMBER}
            | {_HOUSE_NUMBER},?\ (?:{formats.FRENCH_STREETS})\ {_PLACE_WITH_PARTICLES}\b
            | \b(?:{formats.SPANISH_STREETS})\ {_PLACE_WITH_PARTICLES},?\ {_HOUSE_NUMBER})""",
        _lower,
    ),
    _build_detector(
        "mac",
        "(?:[0-9A-Fa-f]{2}:){5}",
        r"(?<![\w:])(?P<value>[0-9A-Fa-f]{2}(?::[0-9A-Fa-f]{2}){5})(?![\w:])",
        _lower,
    ),
    _build_detector(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}",
        r"\b(?P<value>[A-Z]{2}[0-9]{2}(?:\ ?[A-Z0-9]{4}){3,7}(?:\ ?[0-9]{1,3})?)\b",
        _parse_iban,
    ),
    _build_detector(
        "card",
        r"\d{4}[ -]?\d{4}",
        _with_token_boundaries(r"""(?P<value>[2-6]\d{3}
                (?:\d{9,15} | [ -]\d{4}[ -]\d{4}[ -]\d{4} | [ -]\d{6}[ -]\d{4,5}))"""),
        _parse_card_number,
    ),
    _build_detector(
        "ssn",
        r"\d{3}-\d\d-\d{4}",
        _with_token_boundaries(r"(?P<value>[0-8]\d\d-\d\d-\d{4})"),
        _normalise_alphanumeric,
    ),
    _build_detector(
        "ipv4",
        r"\d\.\d+\.\d+\.\d",
        _with_token_boundaries(rf"(?P<value>(?:{_OCTET}\.){{3}}{_OCTET})"),
        str,
    ),
    _build_detector(
        "ipv6",
        "[0-9A-Fa-f]:[0-9A-Fa-f]*:",
        r"(?<![\w:])(?P<value>[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
        _parse_ipv6,
    ),
    # The country code is left unchanged, so a number is the same entity with or without one.
    _build_detector(
        "phone",
        r"\+\d|\d{3}[ .-]\d{4}",
        _with_token_boundaries(
            r"""(?:\+?1[ .-]?)?(?P<value>(?:\(\d{3}\)\ ?|\d{3}[ .-])\d{3}[ .-]\d{4})
            | \+(?:[17]|\d{2,3}(?=[ .(-])|\d\d)[ .-]?
                (?P<value>(?:\(\d{1,4}\)\ ?)?\d{1,12}(?:[ .-]\d{2,8}){0,4})
            | 0(?P<value>\d{1,3}[ -]\d{3,4}[ -]\d{4})"""
        ),
        _parse_phone_number,
    ),
)

_CASED_NAMES = "|".join(name.capitalize() for name in NAME_POOLS if name.islower())
_KOREAN_NAMES = "|".join(name for name in NAME_POOLS if not name.islower())
_TITLES = "|".join(TITLES)
_NAME = r"\p{Lu}(?:\p{Ll}+|(?='\p{Lu}))(?:['-]?\p{Lu}\p{Ll}+){0,2}\b"
_NAME_HINT = rf"(?:{_CASED_NAMES}|{_TITLES})\.? [^a-z]|{_KOREAN_NAMES}"
_CAPITALISED = regex.compile(rf"\b(?:{_NAME}|\p{{Lu}}{{2,}}\b)")
_FULL_NAME = regex.compile(
    rf"""\b(?:{_TITLES})\.?\ (?P<part>{_NAME})(?:\ (?P<part>{_NAME}))?
    | \b(?:(?P<part>{_CASED_NAMES})\ ){{1,3}}(?:\p{{Lu}}\.\ )?(?P<part>{_NAME})
    | \b(?P<part>[{KOREAN_FAMILY_NAMES}])(?P<part>{_KOREAN_NAMES})""",
    regex.VERBOSE,
)


def _find_names(text: str) -> Iterator[Mention]:
    """Yield the parts of each full or titled name, plus standalone occurrences of those parts."""
    spans = {
        span for match in _FULL_NAME.finditer(text) for span in match.spans("part")
    }
    name_parts = {_lower(text[start:end]) for start, end in spans}
    if name_parts:
        spans |= {
            word.span()
            for word in _CAPITALISED.finditer(text)
            if _lower(word[0]) in name_parts
        }
    for start, end in spans:
        value = _lower(text[start:end])
        yield Mention(
            start, end, "given_name" if value in NAME_POOLS else "family_name", value
        )


_SEARCHES = [
    *((detector.hint, detector.find) for detector in _DETECTORS),
    (_NAME_HINT, _find_names),
]
_ANY_HINT = "|".join(f"(?:{prefilter})" for prefilter, _ in _SEARCHES)


def _remove_overlaps(mentions: list[Mention]) -> list[Mention]:
    """Resolve overlaps by keeping the earliest mention, preferring the longest on ties."""
    non_overlapping = []
    for mention in sorted(mentions, key=lambda mention: (mention.start, -mention.end)):
        if not non_overlapping or non_overlapping[-1].end <= mention.start:
            non_overlapping.append(mention)
    return non_overlapping


def find_mentions(texts: pa.Array) -> pa.ListArray:
    """Return each text's mentions as a ``MENTIONS_SCHEMA`` array, sorted by position.

    Prefiltering in Arrow eliminates most texts before the full patterns run.
    """
    candidate_indices = pc.indices_nonzero(pc.match_substring_regex(texts, _ANY_HINT))
    candidate_texts = texts.take(candidate_indices)
    mentions_by_row: list[list[Mention]] = [[] for _ in range(len(texts))]
    for prefilter, find in _SEARCHES:
        row_indices = candidate_indices.filter(
            pc.match_substring_regex(candidate_texts, prefilter)
        )
        for row_index, text in zip(
            row_indices.to_pylist(), arrays.to_python_list(texts.take(row_indices))
        ):
            mentions_by_row[row_index] += find(text)
    return pa.array(
        map(_remove_overlaps, mentions_by_row), pa.list_(_MENTION_ARROW_TYPE)
    )
