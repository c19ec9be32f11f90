"""Test column functions for text, HTML, loosely typed fields and timestamps."""

import html
import random
import re
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.builders import HOUR, evaluate_on_texts, make_df
from vacancylake.functions import ads, fields, text
from vacancylake.functions.markup import decode_entities, strip_html
from vacancylake.functions.time import (
    hour_start,
    timestamp_literal,
    try_add_seconds,
    time_slot_index,
)
from vacancylake.schemas import VACANCIES


def check(spark, column_fn, cases):
    assert dict(zip(cases, evaluate_on_texts(spark, column_fn, cases))) == cases


def test_clean_text_preserves_skill_name_characters(spark):
    cases = {
        "ASP.NET, CI/CD (C++); C#!": " asp net ci cd c++ c# ",
        'Ēnava\xa0un\N{EM SPACE} "e-veikals"\r\n': ' ēnava un "e-veikals" ',
        "a\tb  c": " a b c ",
        "...": " ",
        "": " ",
        None: " ",
    }
    check(spark, text.clean_text, cases)


def test_extracts_years_of_experience(spark):
    cases = {
        "3+ years": 3,
        "1.5 years": 5,
        "2-4 Years, 1 year": 4,
        "6\xa0gad.": 6,
        "founded 30 years ago": 30,
        "2 gadu pieredze, 5 gadā": 0,
        "9years, ā7 years, _8 years, x12 years, 3 yearsx": 0,
        "word " * 50_000 + "11 years": 11,
        None: 0,
    }
    check(
        spark,
        lambda raw: text.max_years(text.extract_year_mentions(text.clean_text(raw))),
        cases,
    )


def test_extracts_years_with_custom_unit_pattern(spark):
    def extract_inflected_years(raw):
        return text.extract_year_mentions(text.clean_text(raw), "gad(?:u|iem)?")

    check(spark, extract_inflected_years, {"2 gadu vai 3+ gadiem": [2, 3]})


def test_normalizes_title_and_employer_keys(spark):
    check(spark, text.title_key, {" C++/C#  Dev. ": "c++ c# dev", "--": "", None: None})
    employer_cases = {'SIA "Āboli & Co"': "āboli co", "OÜ Asia AS": "asia", "Ltd": ""}
    check(spark, text.employer_key, employer_cases)


def test_detects_blank_text(spark):
    check(spark, text.is_blank, {None: True, "": True, "\xa0\n": True, " . ": False})


def test_strip_html_returns_plain_text(spark):
    oversized_reference = "&#" + "9" * 5_000 + ";"
    cases = {
        "<p>R&amp;D <b>team</b></p>": "R&D team",
        "<li>Java</li><li>SQL</li>": "JavaSQL",
        '<SCRIPT a="b">t="</p>"</script ><!-- <b> --><style>p{}</style><p\nid=1>ok</p>': "ok",
        "<!DOCTYPE html><?xml?><scripted>kept</scripted>": "kept",
        "pay < 5 and > 2, a <b": "pay < 5 and > 2, a <b",
        "&amp;lt; &lt;b&gt; &#257;&#x12B;&scaron;": "&lt; <b> āīš",
        "&nbsp; in\xa0 side \n&nbsp;": "in\xa0 side",
        oversized_reference: "\ufffd",
        "": "",
        None: None,
    }
    check(spark, strip_html, cases)
    check(spark, lambda markup: strip_html(markup, "$"), {"Java<br>SQL": "Java$SQL"})


def test_decode_entities_matches_html_unescape(spark):
    code_points = [*range(300), 0xD7FF, 0xD800, 0xDFFF, 0xFDD0, 0xFEFF, 0xFFFE, 0x1F600]
    code_points += [0x10FFFF, 0x110000]
    texts = [f"a&{name}b" for name in html.entities.html5]
    texts += [f"&#{code};&#x{code:x}z&#X00{code:X};&#{code}a" for code in code_points]
    # Fuzz with randomly generated, malformed character references.
    tokens = [
        "&",
        "&",
        "#",
        "x",
        ";",
        "amp",
        "not",
        "in",
        "lt",
        "0",
        "38",
        "F",
        " ",
        "ā",
        "\n",
    ]
    rng = random.Random(6)
    texts += ["".join(rng.choices(tokens, k=rng.randrange(12))) for _ in range(4000)]
    check(
        spark,
        decode_entities,
        {None: None} | {text: html.unescape(text) for text in texts},
    )


def test_parse_number_accepts_only_plain_decimals(spark):
    invalid_cases = dict.fromkeys(
        ["12d", "1e3", "NaN", "7,5", "1 500", ".5", "5\n", "", None]
    )
    check(spark, fields.parse_number, {" 12.50 ": 12.5, "-3": -3, **invalid_cases})


def test_timestamps_are_validated_and_converted_to_utc(spark):
    valid_cases = {
        "2025-03-01": datetime(2025, 3, 1),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2025-03-01T10:00:00Z": datetime(2025, 3, 1, 10),
        "2025-03-01T01:00:00.250+02:00": datetime(2025, 2, 28, 23, 0, 0, 250_000),
        "2025-03-01T10:00:00-00:30": datetime(2025, 3, 1, 10, 30),
    }
    invalid_inputs = [
        "2023-02-29",
        "2025",
        "1.3.2025",
        "2025-03-01T24:00:00",
        "2025-03-01T10:00",
        "",
        None,
    ]
    check(
        spark,
        fields.parse_moment,
        valid_cases | dict.fromkeys([*invalid_inputs, "2025-03-01+02:00"]),
    )


def test_parses_boolean_flags(spark):
    check(
        spark,
        fields.parse_flag,
        dict.fromkeys([None, "", "0", "false"], False) | {"Jā": True},
    )
    check(
        spark,
        fields.is_hourly,
        {"MONTHLY": False, "monthly": True, "YEARLY": True, None: True},
    )


def test_salary_bounds_are_defaulted_but_not_swapped(spark):
    cases = {
        (None, None): (0, 0),
        ("900", ""): (900, 900),
        ("900", "0.0"): (900, 900),
        ("", "1500"): (0, 1500),
        ("900", "800"): (900, 800),
        ("lots", "800"): (None, 800),
    }
    df = make_df(spark, "low string, high string", cases)
    bounds = df.select(*fields.normalize_salary_bounds(df.low, df.high)).collect()
    assert dict(zip(cases, map(tuple, bounds))) == cases


def test_parses_salary_ranges(spark):
    cases = {
        "1200-1800": [1200, 1800],
        "1500": [1500, 1500],
        "7.5 - 9": [7.5, 9],
        "1-x-3": [1, 3],
        "1200-": [1200, None],
        None: [None, None],
    }
    check(spark, lambda raw: F.array(*fields.parse_salary_range(raw)), cases)


def test_parses_addresses(spark):
    cases = {
        "Latvija, Ozolu iela 1,\xa0Rīga ": ["Latvija", "Rīga"],
        "Latvija, Ozolu iela 1, LV-1010, Rīga": ["Latvija", "Rīga"],
        "Latvija, Ozolu iela 1, lv-1010, Rīga": ["Latvija", "lv-1010"],
        "Latvija, Ozolu iela 1, LV-1010": ["Latvija", None],
        "Latvija, Rīga": ["Latvija", None],
        ",,": ["", ""],
        None: [None, None],
    }
    check(spark, lambda raw: F.array(*fields.parse_address(raw)), cases)


def test_time_functions_ignore_session_time_zone_dst(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    timestamp = timestamp_literal(dst_gap_time)
    df = spark.range(1).select(
        hour_start(timestamp),
        time_slot_index(timestamp + HOUR, HOUR) - time_slot_index(timestamp, HOUR),
        try_add_seconds(timestamp, F.lit(2**62)),
        timestamp_literal(
            datetime(2024, 3, 10, 4, 30, tzinfo=timezone(timedelta(hours=2)))
        ),
    )
    assert tuple(df.first()) == (datetime(2024, 3, 10, 2), 1, None, dst_gap_time)


def test_derives_skills_and_relevance_from_summary(spark):
    summaries = [
        None,
        {"technologies": ["b", None, "b"], "frameworks": ["b", "Z"]},
        {"general_keywords": ["IT"], "languages": ["en"]},
        {"general_keywords": [None], "business_software": [None]},
    ]
    df = make_df(
        spark, VACANCIES, [{"summarized_description": summary} for summary in summaries]
    )
    assert [
        tuple(row) for row in df.select(ads.skills(), ads.relevance_verdict()).collect()
    ] == [
        ([], "no_summary"),
        (["Z", "b"], "no_general_keyword"),
        ([], "no_skill"),
        ([], "relevant"),
    ]


def test_oversized_numeric_reference_does_not_affect_other_references(spark):
    cases = {
        f"&#{'9' * 5000};&amp;": "\ufffd&",
        f"&#{'0' * 5000}65;&amp;lt;&#0;": "A&lt;\ufffd",
    }
    check(spark, strip_html, cases)


def test_strip_html_matches_reference_regex_on_unclosed_markup(spark):
    reference_regex = re.compile(
        r"<(?:!--.*?-->|(script|style)(?=[\s/>])[^>]*>.*?</\1\s*>|[/!?]?[a-z][^>]*>)",
        re.I | re.S,
    )
    # Fuzz with randomly generated, badly nested markup.
    tokens = [
        "<!--",
        "-->",
        "<script>",
        "<SCRIPT ",
        "</script >",
        "<style>",
        "</style>",
        "<a",
    ]
    tokens += [">", "<", "-", "x", "\n", "&lt;", "😀"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(tokens, k=rng.randrange(14))) for _ in range(4000)]
    # Long inputs take different code paths, so cover them with both few and many block openers.
    texts += ["x" * 5_000 + text for text in texts[:600]]
    texts += [
        "x" * 5_000 + "".join(rng.choices(rng.sample(tokens, 8), k=90))
        for _ in range(600)
    ]
    check(
        spark,
        strip_html,
        {text: html.unescape(reference_regex.sub("", text)).strip() for text in texts},
    )


@pytest.mark.parametrize(
    "opener", ["a<b", "<!--", "<!-- >", "<script>", "<style>x", "<script "]
)
def test_strip_html_avoids_quadratic_time_on_large_unclosed_markup(spark, opener):
    count = 2**20 // len(opener)
    start_time = time.monotonic()
    expected_fragment = {"<script>": "", "<style>x": "x"}.get(opener, opener)
    assert evaluate_on_texts(spark, strip_html, [opener * count]) == [
        (expected_fragment * count).strip()
    ]
    assert time.monotonic() - start_time < 20
