"""Pre-tokenization: splitting text into pieces that byte-level tokenizers never merge across."""

import regex

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Code points assigned as letters or numbers after Unicode 16.0. The regex package recognizes them,
# but tiktoken still treats them as unassigned and splits them like punctuation.
NEWER_LETTERS_AND_NUMBERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


def _compile_for_unicode_16(pattern: str) -> regex.Pattern:
    code_point_ranges = (
        entry.split("-") for entry in NEWER_LETTERS_AND_NUMBERS.split()
    )
    excluded = "".join(
        "-".join(chr(int(bound, 16)) for bound in bounds)
        for bounds in code_point_ranges
    )
    for category in (r"\p{L}", r"\p{N}"):
        pattern = pattern.replace(category, f"[{category}--[{excluded}]]")
    return regex.compile(pattern, regex.VERSION1)


_ASCII_PIECES = regex.compile(SPLIT_PATTERN)
_PIECES = _compile_for_unicode_16(SPLIT_PATTERN)


def split_pieces(text: str) -> list[str]:
    """Return all matches of ``SPLIT_PATTERN``, using Unicode 16.0 letter and number categories."""
    return (_ASCII_PIECES if text.isascii() else _PIECES).findall(text)
