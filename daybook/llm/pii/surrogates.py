"""Generate keyed, format-preserving surrogates.

All values of one kind and format, such as card numbers of one network and length, are indexed.
The key defines a secret cyclic permutation of those indices, and a value's surrogate is its
successor in the cycle. No value maps to itself, and no two values share a surrogate.
"""

import unicodedata
from collections import Counter
from collections.abc import Callable, Sequence
from datetime import date
from functools import cache
from hashlib import blake2b, shake_256
from math import prod
from string import digits
from typing import NamedTuple

import regex

from daybook.llm.pii import formats
from daybook.llm.pii.detection import iban_check_digits, luhn_check_digit
from daybook.llm.pii.names import GENDERED_ENDINGS, KOREAN_FAMILY_NAMES, NAME_POOLS

FEISTEL_ROUNDS = 8

# Longer values are split in half recursively, since indexing symbol by symbol takes quadratic time.
SPLIT_SYMBOLS = 256

# Sets of interchangeable characters for words (keeping them pronounceable) and for codes.
WORD_ALPHABETS = (
    digits,
    "aeiou",
    "bcdfghjklmnprstvwz",
    "qxy",
    "àáâäèéêëíîïóôöúûü",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчш",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
    KOREAN_FAMILY_NAMES,
)
CODE_ALPHABETS = (
    digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "ABCDEF",
    "GHIJKLMNOPQRSTUVWXYZ",
)

_OCTETS = {
    size: [str(n) for n in range(256) if len(str(n)) == size] for size in (1, 2, 3)
}

# Tokenizes an address into single characters and street-type words, which are preserved.
_STREET_SYMBOL_PATTERN = regex.compile(
    rf"""\b(?:{formats.ENGLISH_STREETS}|{formats.FRENCH_STREETS}|{formats.SPANISH_STREETS}
        |{formats.STREET_PARTICLES})\b | (?:{formats.GERMAN_STREETS})\b | .""",
    regex.IGNORECASE | regex.VERBOSE,
)


class _ValueFormat(NamedTuple):
    """A value's ``symbols``, the allowed ``choices`` at each position, and a rendering function.

    ``spell`` renders symbols as a value, or returns ``None`` if it would have a different format.
    """

    symbols: Sequence[str]
    choices: Sequence[Sequence[str]]
    spell: Callable[[list[str]], str | None] = "".join


@cache
def _get_alphabet(character: str, alphabets: tuple[str, ...]) -> str:
    """Return a character's alphabet, or else nearby code points of the same script and category."""

    def classify(symbol: str) -> tuple[str, str]:
        return (
            unicodedata.category(symbol),
            unicodedata.name(symbol, "").partition(" ")[0],
        )

    for alphabet in alphabets:
        if character in alphabet:
            return alphabet
    if not character.isalnum():
        return character
    block_start = ord(character) // 128 * 128
    listed_chars = "".join(alphabets)
    block = map(chr, range(block_start, block_start + 128))
    return "".join(
        char
        for char in block
        if classify(char) == classify(character) and char not in listed_chars
    )


def _build_text_format(
    text: str,
    alphabets: tuple[str, ...],
    postprocess: Callable[[str], str | None] = str,
) -> _ValueFormat:
    choices = [_get_alphabet(character, alphabets) for character in text]
    return _ValueFormat(text, choices, lambda symbols: postprocess("".join(symbols)))


def _get_gendered_ending(name: str) -> str:
    return next(
        (ending for ending in GENDERED_ENDINGS if name[2:].endswith(ending)), ""
    )


def _build_family_name_format(name: str) -> _ValueFormat:
    ending = _get_gendered_ending(name)

    def append_ending(stem: str) -> str | None:
        return stem + ending if _get_gendered_ending(stem + ending) == ending else None

    return _build_text_format(name.removesuffix(ending), WORD_ALPHABETS, append_ending)


def _build_street_format(address: str) -> _ValueFormat:
    def get_choices(previous: str, symbol: str) -> Sequence[str]:
        if symbol in digits and not previous.isdigit():
            return digits[1:]
        return _get_alphabet(symbol, WORD_ALPHABETS) if len(symbol) == 1 else [symbol]

    def render(new_symbols: list[str]) -> str | None:
        return (
            "".join(new_symbols)
            if _STREET_SYMBOL_PATTERN.findall("".join(new_symbols)) == new_symbols
            else None
        )

    symbols = _STREET_SYMBOL_PATTERN.findall(address)
    return _ValueFormat(
        symbols, list(map(get_choices, ["", *symbols], symbols)), render
    )


@cache
def _get_candidate_dates(decade: int, is_ambiguous: bool) -> list[str]:
    """Return the decade's dates with a day of at most 12 if ``is_ambiguous``, otherwise the rest.

    Drawing from the same list ensures a surrogate parses with the same format as the original date.
    """
    start, stop = (date(year, 1, 1).toordinal() for year in (decade, decade + 10))
    dates = map(date.fromordinal, range(start, stop))
    return [
        candidate.isoformat()
        for candidate in dates
        if (candidate.day <= 12) == is_ambiguous
    ]


def _build_value_format(kind: str, value: str) -> _ValueFormat:
    match kind:
        case "given_name":
            return _ValueFormat([value], [NAME_POOLS[value]])
        case "family_name":
            return _build_family_name_format(value)
        case "street":
            return _build_street_format(value)
        case "birth_date":
            birth_date = date.fromisoformat(value)
            return _ValueFormat(
                [value],
                [
                    _get_candidate_dates(
                        birth_date.year // 10 * 10, birth_date.day <= 12
                    )
                ],
            )
        case "email":
            address, _, tld = value.rpartition(".")
            return _build_text_format(
                address, WORD_ALPHABETS, lambda new_address: f"{new_address}.{tld}"
            )
        case "ipv4":
            octets = value.split(".")
            return _ValueFormat(
                octets, [_OCTETS[len(octet)] for octet in octets], ".".join
            )
        case "card":
            network = value[0]
            return _build_text_format(
                value[1:-1],
                CODE_ALPHABETS,
                lambda body: network + body + luhn_check_digit(network + body),
            )
        case "iban":
            country = value[:2]
            return _build_text_format(
                value[4:],
                CODE_ALPHABETS,
                lambda account: country + iban_check_digits(country, account) + account,
            )
        case "phone" | "ssn":
            first_digit_choices = _get_alphabet(value[0], ("0", "1", "2345678", "9"))
            return _ValueFormat(
                value, [first_digit_choices, *[digits] * (len(value) - 1)]
            )
        case _:
            return _build_text_format(value, CODE_ALPHABETS)


class _FeistelPermutation:
    """A keyed permutation of ``range(size)``, using a Feistel network with cycle walking."""

    def __init__(self, key: bytes, size: int):
        self._key, self._size = key, size
        self._half_bits = ((size - 1).bit_length() + 1) // 2

    def _noise(self, round_index: int, half: int) -> int:
        n_bytes = self._half_bits // 8 + 1
        digest = shake_256(
            self._key + bytes([round_index]) + half.to_bytes(n_bytes)
        ).digest(n_bytes)
        return int.from_bytes(digest) % (1 << self._half_bits)

    def _walk(self, index: int, rounds: range) -> int:
        while True:
            left, right = divmod(index, 1 << self._half_bits)
            for round_index in rounds:
                left, right = right, left ^ self._noise(round_index, right)
            index = right << self._half_bits | left
            if index < self._size:
                return index

    def place_of(self, index: int) -> int:
        """Return the position of ``index`` in the permutation."""
        return self._walk(index, range(FEISTEL_ROUNDS))

    def at(self, position: int) -> int:
        """Return the index at ``position``, the inverse of :meth:`place_of`."""
        return self._walk(position, range(FEISTEL_ROUNDS)[::-1])


def _size(choices: Sequence[Sequence[str]]) -> int:
    return prod(radix**count for radix, count in Counter(map(len, choices)).items())


def _symbols_to_index(symbols: Sequence[str], choices: Sequence[Sequence[str]]) -> int:
    """Encode ``symbols`` as a mixed-radix index over ``choices``."""
    if len(choices) > SPLIT_SYMBOLS:
        mid = len(choices) // 2
        high = _symbols_to_index(symbols[:mid], choices[:mid])
        low = _symbols_to_index(symbols[mid:], choices[mid:])
        return high * _size(choices[mid:]) + low
    index = 0
    for symbol, alphabet in zip(symbols, choices):
        index = index * len(alphabet) + alphabet.index(symbol)
    return index


def _index_to_symbols(index: int, choices: Sequence[Sequence[str]]) -> list[str]:
    """Decode a mixed-radix ``index`` into its symbols."""
    if len(choices) > SPLIT_SYMBOLS:
        mid = len(choices) // 2
        high, low = divmod(index, _size(choices[mid:]))
        return _index_to_symbols(high, choices[:mid]) + _index_to_symbols(
            low, choices[mid:]
        )
    symbols = []
    for alphabet in reversed(choices):
        index, symbol_index = divmod(index, len(alphabet))
        symbols.append(alphabet[symbol_index])
    return symbols[::-1]


def generate_surrogate(key: bytes, kind: str, value: str) -> str:
    """Return the next value of the same format in the cycle defined by ``key``."""
    value_format = _build_value_format(kind, value)
    size = _size(value_format.choices)
    index = _symbols_to_index(value_format.symbols, value_format.choices)
    format_id = "".join(alphabet[0] for alphabet in value_format.choices)
    permutation = _FeistelPermutation(
        blake2b(f"{kind}:{format_id}".encode(), key=key).digest(), size
    )

    position = permutation.place_of(index)
    while True:
        position = (position + 1) % size
        if surrogate := value_format.spell(
            _index_to_symbols(permutation.at(position), value_format.choices)
        ):
            return surrogate


def match_formatting(original: str, kind: str, surrogate: str) -> str:
    """Format ``surrogate`` with the separators and letter case of the ``original`` mention."""
    if kind == "given_name":
        return surrogate.upper() if original.isupper() else surrogate.capitalize()
    if kind == "birth_date":
        return date.fromisoformat(surrogate).strftime(formats.parse_date(original)[1])
    symbols = filter(str.isalnum, surrogate)

    def replace_char(old: str) -> str:
        new = next(symbols) if old.isalnum() else old
        return new.upper() if old.isupper() and new.upper().lower() == new else new

    return "".join(map(replace_char, original))
