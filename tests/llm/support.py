"""Helpers for building small test corpora. All text is synthetic."""

import re
from random import Random

from pyspark.sql import DataFrame

from daybook.session import create_small_df

SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu ve wa zé ñu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "x",
    "Two Words",
    "no\u00a0break\u2003em\x1cfile\x85next \x00 nul",
    "ÉCOLE École école İstanbul ß 한국어 문장 日本語のテキスト 🙂🙂 👩\u200d👩\u200d👧",
    "it's they'll 'tis I'M 12 345.6 a,b. <|endoftext|>  two   three \n\n \u3000x \u2003\n",
    "same line\nsame line\n\n\n \n \nsame line \nsame line",
    "a" * 3000,
    "ab " * 1500,
]


def prose(rng: Random, n_words: int) -> str:
    """Generate ``n_words`` space-separated words from random syllables."""
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


def make_edge_case_rows(
    long_text_words: int = 120_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts and with null, duplicate and negative ids.

    By default, one text is longer than a slice.
    """
    rng = Random(0)
    duplicate_row = (900, prose(rng, 150))
    return [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (2**62, prose(rng, long_text_words)),
        duplicate_row,
        duplicate_row,
        (900, prose(rng, 40)),
        (None, prose(rng, 40)),
        (None, None),
        (-5, prose(rng, 40)),
    ]


def documents(spark, rows, partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return create_small_df(spark, "doc_id bigint, text string", rows).repartition(
        partitions
    )


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Split text into words, lowercasing ASCII letters only."""
    return words((text or "").encode().lower().decode())
