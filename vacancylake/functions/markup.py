"""Convert the HTML of an ad to plain text."""

import html
import json
import sys
from collections.abc import Callable
from functools import cache
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from vacancylake.functions.text import trim

_COMMENT_PATTERN = r"!--.*?-->"
_HIDDEN_ELEMENT_PATTERN = r"(script|style)(?=[\s/>])[^>]*+>.*?</\1\s*+>"
_TAG_PATTERN = r"[/!?]?[a-z][^>]*+>"
_MARKUP_PATTERN = (
    rf"(?is)<(?:{_COMMENT_PATTERN}|{_HIDDEN_ELEMENT_PATTERN}|{_TAG_PATTERN})"
)

# Comment, script and style delimiters, as (opener prefix, opener suffix, closer).
_BLOCK_DELIMITERS = (
    ("<", "!--", "-->"),
    ("<s", "cript", r"</script\s*+>"),
    ("<s", "tyle", r"</style\s*+>"),
)
_BLOCK_OPENER_PATTERN = "<(?i:!--|script|style)"
# Up to this many openers, matching takes linear time even if none of them is closed.
_OPENER_COUNT_THRESHOLD = 16
# Texts of up to this many bytes are also cheap enough to match directly.
_SHORT_TEXT_LENGTH = 4096

# Unicode noncharacters, which are reserved for a program's internal use.
_SENTINEL = "\ufdd0\ufdef\ufdd1\ufdee"

# Matches a character reference after its '&'. Some legacy names are also valid without the ';'.
_CHAR_REFERENCE_PATTERN = "^(?:#[0-9]++;?|#[xX][0-9a-fA-F]++;?|[A-Za-z0-9]++;)"
_LEGACY_ENTITY_NAMES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)
_LEGACY_ENTITY_PATTERN = f"^(?:{'|'.join(_LEGACY_ENTITY_NAMES)})"
# Capture at most eight digits, which is already outside the Unicode range.
_CODE_POINT_PATTERN = "^#[xX]?0*([0-9a-fA-F]{1,8})"


def strip_html(markup: Column, separator: str = "") -> Column:
    """Extract the trimmed text of an HTML fragment, decoding character entities once."""
    return trim(decode_entities(remove_markup(markup, separator)))


def remove_markup(markup: Column, separator: str = "") -> Column:
    """Replace comments, scripts, styles and tags with ``separator``, in linear time.

    A '<' that opens none of them, as in 'pay < 5', is kept as text. Each unclosed opener would make
    the regex scan to the end of the input. For long texts, everything after the last '>' is
    therefore excluded from matching, and if there are many block openers, those after the last
    closer of their type are masked with a sentinel. Nearly all texts thus need a single pass.
    """
    replacement = separator.replace("\\", r"\\").replace("$", r"\$")
    tail = F.substring_index(markup, ">", -1)
    head = masked = F.left(markup, F.length(markup) - F.length(tail))
    for prefix, suffix, closer in _BLOCK_DELIMITERS:
        unclosed_pattern = rf"(?is)\G((?:\A.*{closer})?+.*?{prefix})(?={suffix})"
        masked = F.regexp_replace(masked, unclosed_pattern, f"$1{_SENTINEL}")
    has_many_blocks = (
        F.regexp_count(markup, F.lit(_BLOCK_OPENER_PATTERN)) > _OPENER_COUNT_THRESHOLD
    )
    stripped_masked = F.replace(
        F.regexp_replace(masked, _MARKUP_PATTERN, replacement), F.lit(_SENTINEL)
    )
    stripped_head = F.regexp_replace(head, _MARKUP_PATTERN, replacement)
    long_text_result = F.concat(
        F.when(has_many_blocks, stripped_masked).otherwise(stripped_head), tail
    )
    is_short = F.octet_length(markup) <= _SHORT_TEXT_LENGTH
    return F.when(
        is_short, F.regexp_replace(markup, _MARKUP_PATTERN, replacement)
    ).otherwise(long_text_result)


def decode_entities(text: Column) -> Column:
    """Decode all named and numeric HTML5 character references once, without a Python UDF."""

    def decode_segment(segment: Column, index: Column) -> Column:
        def decode_prefix(pattern: str, decoder: Callable[[Column], Column]) -> Column:
            def replace_match(match: Column) -> Column:
                remainder = F.substr(segment, F.length(match) + 1)
                return F.when(match != "", F.concat(decoder(match), remainder))

            return _bind_once(F.regexp_extract(segment, pattern, 0), replace_match)

        original = F.concat(F.lit("&"), segment)
        candidates = (
            decode_prefix(_CHAR_REFERENCE_PATTERN, _decode_char_reference),
            decode_prefix(_LEGACY_ENTITY_PATTERN, _decode_named_entity),
            original,
        )
        return F.when(index == 0, segment).otherwise(F.coalesce(*candidates))

    return F.array_join(F.transform(F.split(text, "&"), decode_segment), "")


def _decode_char_reference(reference: Column) -> Column:
    base = F.when(reference.ilike("#x%"), 16).otherwise(10)
    digits = F.regexp_extract(reference, _CODE_POINT_PATTERN, 1)
    code_point = F.call_function("conv", digits, base, F.lit(10)).cast("long")
    return F.when(
        reference.startswith("#"), _bind_once(code_point, _decode_code_point)
    ).otherwise(_decode_named_entity(reference))


def _decode_named_entity(name: Column) -> Column:
    """Return the text of a named entity, or null if the name is unknown."""
    return F.from_json(
        F.lit(_build_entity_lookup()), "map<string, map<string, string>>"
    )[name.substr(1, 1)][name]


@cache
def _build_entity_lookup() -> str:
    """Build a JSON entity map by first letter, likeliest first, as Spark scans maps linearly."""
    by_first_letter: dict[str, dict[str, str]] = {}
    for name in sorted(html5, key=html5.get):
        by_first_letter.setdefault(name[0], {})[name] = html5[name]
    return json.dumps(by_first_letter)


def _decode_code_point(code: Column) -> Column:
    """Decode a code point. HTML replaces or drops some control codes and noncharacters."""
    overrides = {
        code_point: html.unescape(f"&#{code_point};") for code_point in range(0xA0)
    }
    overrides = {
        code_point: text
        for code_point, text in overrides.items()
        if text != chr(code_point)
    }
    replacement = F.from_json(F.lit(json.dumps(overrides)), "map<string, string>")[
        code.cast("string")
    ]
    # Prepend a byte order mark so that U+FEFF itself is not consumed as one.
    encoded = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0")))
    return (
        F.when((code > sys.maxunicode) | code.between(0xD800, 0xDFFF), "\ufffd")
        .when(code.between(0xFDD0, 0xFDEF) | (code % 0x10000 >= 0xFFFE), "")
        .otherwise(F.coalesce(replacement, F.decode(encoded, "UTF-32")))
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
