"""Normalize and parse manually entered text. All functions propagate nulls.

POSIX character classes such as `Alpha` match ASCII only. Java evaluates them several times faster than a union of
ranges, which matters because these patterns run in every query that needs valid addresses.
"""

from __future__ import annotations

import unicodedata
from string import ascii_letters, digits

from pyspark.sql import Column
from pyspark.sql.functions import (
    initcap,
    lit,
    lower,
    octet_length,
    regexp_replace,
    regexp_substr,
    replace,
    translate,
    trim,
    upper,
    when,
)

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"
# Unicode blocks containing accented Latin letters.
_LATIN_RANGE = range(0x00C0, 0x2150)
# ASCII transliterations for Latin letters that do not decompose into a base letter and an accent.
_TRANSLITERATIONS = {
    "ß": "ss",
    "æ": "ae",
    "Æ": "Ae",
    "œ": "oe",
    "Œ": "Oe",
    "ø": "o",
    "Ø": "O",
    "ł": "l",
    "Ł": "L",
    "đ": "d",
    "Đ": "D",
    "ð": "d",
    "Ð": "D",
    "þ": "th",
    "Þ": "Th",
}
_INTRAWORD_SYMBOLS = r"(?<=\p{Alpha})[\p{P}\p{S}&&[^.,-]]+(?=\p{Alpha})"


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive ASCII whitespace into a single space and trim the result."""
    return trim(regexp_replace(text, r"\s+", " "))


def normalize_place_name(text: Column | str) -> Column:
    """Normalize a city or state to title-case words of ASCII letters and hyphens: `st. paul` becomes `St Paul`."""
    return initcap(trim(regexp_replace(text, r"[^\p{Alpha}-]+", " ")))


def normalize_country_name(text: Column | str) -> Column:
    """Uppercase a country name and normalize its whitespace."""
    return upper(normalize_whitespace(text))


def house_number(address: Column | str) -> Column:
    """Extract the first digit sequence from an address line. Returns null if it is missing or overflows a bigint."""
    return regexp_substr(address, lit("[0-9]+")).try_cast("bigint")


def extract_street_name(address: Column | str) -> Column:
    """Extract and title-case the text after the house number and its punctuation, or the whole line if unnumbered."""
    return initcap(normalize_whitespace(regexp_replace(address, r"^\D*\d+[\s.,]*", "")))


def place_join_key(text: Column | str) -> Column:
    """Build a city or state join key by lowercasing and keeping only ASCII letters."""
    return regexp_replace(lower(text), r"\P{Alpha}+", "")


def street_join_key(text: Column | str) -> Column:
    """Build a street join key by lowercasing and keeping only ASCII letters and digits."""
    return regexp_replace(lower(text), r"\P{Alnum}+", "")


def normalize_address_line(address: Column | str) -> Column:
    """Normalize an address line to valid street characters: `８ O'Héra St #B` becomes `8 OHera St B`.

    Strips accents and apostrophes, transliterates letters such as `ß`, and converts full-width digits to ASCII.
    Disallowed symbols are removed inside words and replaced with a space elsewhere. Returns null if a letter has no
    ASCII transliteration and would be lost.
    """
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, _LATIN_RANGE)
    }
    accent_map = {
        letter: base for letter, base in base_letters.items() if base in ascii_letters
    }
    transliterated = translate(
        address,
        "".join(accent_map) + _FULL_WIDTH_DIGITS,
        "".join(accent_map.values()) + digits,
    )
    for letter, replacement in _TRANSLITERATIONS.items():
        transliterated = replace(transliterated, lit(letter), lit(replacement))
    stripped = regexp_replace(
        regexp_replace(transliterated, r"[\p{M}'’]", ""), _INTRAWORD_SYMBOLS, ""
    )
    return when(
        ~transliterated.rlike(r"[\p{L}&&\P{Alpha}]"),
        trim(regexp_replace(stripped, r"[^\p{Alnum}.,-]+", " ")),
    )


def has_text(text: Column | str) -> Column:
    """Return a filter condition that keeps non-null, non-empty text."""
    return octet_length(text) > 0
