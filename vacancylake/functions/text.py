"""Normalize ad text and extract words, matching keys and years of experience."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)

# Punctuation that separates words. '+', '#' and '-' are excluded because skill names use them.
PUNCTUATION = "();:,[]/{}<>?!."

# The unit that follows a number of years, in English and Latvian.
YEAR_UNITS_PATTERN = "years?|gad"

# Legal forms, which boards include in employer names inconsistently.
LEGAL_FORMS = ("sia", "as", "oü", "uab", "ltd")

_SEPARATOR_PATTERN = rf"[\s{re.escape(PUNCTUATION)}]"
# Matches any run of separators except a single space, the common case, which needs no replacement.
_IRREGULAR_SEPARATOR_PATTERN = (
    rf"(?U){_SEPARATOR_PATTERN}(?:{_SEPARATOR_PATTERN}+|(?<! ))"
)
_WORD_CHARACTER_PATTERN = r"[\p{L}\p{N}_]"
_NAME_WORD_PATTERN = r"[\p{L}\p{N}+#]+"


def trim(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace from ``text``."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is null, empty or only whitespace."""
    return text.isNull() | (F.ltrim(text, F.lit(WHITE_SPACE)) == "")


def clean_text(*parts: Column | str) -> Column:
    """Concatenate strings or string arrays and normalize the result for alias matching.

    The result is lowercased and has exactly one space before and after every word. Nulls are
    skipped, so a text without words becomes a single space.
    """
    padded = F.concat_ws(" ", F.lit(""), *parts, F.lit(""))
    return F.lower(F.regexp_replace(padded, _IRREGULAR_SEPARATOR_PATTERN, " "))


def words(cleaned: Column) -> Column:
    """Split cleaned text into an array of words, preserving their order."""
    return F.array_remove(F.split(cleaned, " "), "")


def extract_year_mentions(cleaned: Column, units: str = YEAR_UNITS_PATTERN) -> Column:
    """Extract every number of years mentioned in cleaned text, as in '3+ years'.

    ``units`` is a regex for the whole word that must follow the number.
    """
    number_pattern = rf"[0-9](?<!{_WORD_CHARACTER_PATTERN}.)[0-9]*+"
    mention_pattern = rf"({number_pattern})\+? (?:{units})(?!{_WORD_CHARACTER_PATTERN})"
    return F.regexp_extract_all(cleaned, F.lit(mention_pattern), 1).cast(
        "array<double>"
    )


def max_years(mentions: Column) -> Column:
    """Return the largest value from ``extract_year_mentions``, or 0 if there is none."""
    return F.coalesce(F.array_max(mentions), F.lit(0.0))


def title_key(title: Column) -> Column:
    """Normalize a title into a matching key that ignores case, spacing and punctuation."""
    return F.lower(
        F.array_join(F.regexp_extract_all(title, F.lit(_NAME_WORD_PATTERN), 0), " ")
    )


def employer_key(name: Column) -> Column:
    """Return the ``title_key`` of an employer name, with legal forms removed."""
    name_words = F.filter(
        F.split(title_key(name), " "), lambda word: ~word.isin(*LEGAL_FORMS)
    )
    return F.array_join(name_words, " ")
