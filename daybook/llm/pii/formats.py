"""Formats and regex fragments for dates of birth and street addresses."""

from contextlib import suppress
from datetime import datetime

# Ambiguous dates are parsed with the first matching format.
DATE_FORMATS = (
    "%Y-%m-%d",
    "%Y/%m/%d",
    "%Y.%m.%d",
    "%d.%m.%Y",
    "%m/%d/%Y",
    "%d/%m/%Y",
    "%d-%m-%Y",
)

# Context phrases that precede a date of birth.
BIRTH_PHRASES = (
    r"born(?:\ on)?|birth\ ?da(?:y|te)|date\ of\ birth|dob|geboren(?:\ am)?|geburtsdatum"
    r"|née?\ le|naissance|nacid[oa]\ el|nacimiento|생년월일"
)

# Street types: English ones follow the name, German ones are suffixes, and the others precede it.
ENGLISH_STREETS = "Avenue|Ave|Boulevard|Blvd|Lane|Road|Rd|Street|Terrace"
GERMAN_STREETS = "allee|gasse|straße|strasse|weg"
FRENCH_STREETS = "allée|avenue|boulevard|impasse|quai|rue"
SPANISH_STREETS = "Avenida|Calle|Paseo"
STREET_PARTICLES = "de|del|des|du|la|las|los"


def parse_date(text: str) -> tuple[datetime, str] | None:
    """Return the parsed date and its format, or ``None`` if ``text`` is not a valid date."""
    for date_format in DATE_FORMATS:
        with suppress(ValueError):
            return datetime.strptime(text, date_format), date_format
    return None
