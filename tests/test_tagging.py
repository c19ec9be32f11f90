"""Tests for loading taxonomy files and tagging text. The malformed files here are synthetic."""

import json
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import (
    KEYWORDS,
    by,
    collect_sorted,
    evaluate_on_texts,
    make_df,
    make_taxonomy,
    vacancy,
)
from vacancylake.analytics import vocabulary
from vacancylake.functions.text import clean_text
from vacancylake.operators.tagging import with_summary
from vacancylake.schemas import TAXONOMY_FILES, VACANCIES
from vacancylake.sources.taxonomy import (
    CATEGORY_TO_SUMMARY_FIELD,
    MAX_INLINE_ALIASES,
    Taxonomy,
    can_match,
)

EMPTY_LABELS = dict.fromkeys(CATEGORY_TO_SUMMARY_FIELD, {})

parametrize_inline_limit = pytest.mark.parametrize(
    "limit", [MAX_INLINE_ALIASES, 0], ids=["inline", "joined"]
)


def test_aliases_preserve_file_order_and_whitespace(spark):
    keywords = EMPTY_LABELS | {"general": {"Z": ["z ", "y", "y"], "A": []}}
    aliases_df = make_taxonomy(spark, keywords).aliases.select(
        "label_no", "label", "alias_no", "alias"
    )
    expected = [
        (1, "Z", 1, "z "),
        (1, "Z", 2, "y"),
        (1, "Z", 3, "y"),
        (2, "A", 0, None),
    ]
    assert collect_sorted(aliases_df) == expected


def test_can_match_rejects_unmatchable_aliases(spark):
    unmatchable = [None, "Ēnava", "next.js", "a  b", "a\xa0b"]
    assert (
        evaluate_on_texts(spark, can_match, [*unmatchable, "c++", "go "])
        == [False] * 5 + [True] * 2
    )


@pytest.mark.parametrize(
    ("body", "message"),
    [
        (json.dumps(KEYWORDS)[:-1], "not valid JSON"),
        (json.dumps(KEYWORDS) + "}", "not valid JSON"),
        (json.dumps(KEYWORDS | {"general": {"IT": "no list"}}), "not valid JSON"),
        (
            '{"general": {}, "frameworks": {}}',
            "lacks the categories: programmingLanguages tech",
        ),
    ],
    ids=["cut short", "trailing text", "wrong shape", "missing categories"],
)
def test_malformed_taxonomy_raises_descriptive_error(spark, body, message):
    with pytest.raises(PySparkException, match=message):
        make_taxonomy(spark, body).aliases.collect()


def test_all_example_taxonomy_aliases_can_match(spark):
    path = Path(__file__).parents[1] / "examples" / "taxonomy.json"
    aliases_df = Taxonomy.from_file(spark, str(path)).aliases
    assert aliases_df.select(F.bool_and(can_match(aliases_df["alias"]))).first()[0]


@parametrize_inline_limit
def test_aliases_match_word_prefixes(spark, limit):
    texts = [
        "JavaScript (Next.js)",
        "MySQL, good pay",
        "C++/SQL; k8s and Docker. Go",
        None,
    ]
    texts_df = make_df(spark, "id int, text string", enumerate(texts))
    cleaned_df = texts_df.withColumn("cleaned", clean_text("text"))
    taxonomy = make_taxonomy(spark, inline_limit=limit)
    summarized_df = with_summary(cleaned_df, taxonomy, ["id"], F.lit(["en"]))
    tags_df = summarized_df.select("id", "summarized_description.*")
    assert collect_sorted(
        tags_df.select("id", "programming_languages", "frameworks", "technologies")
    ) == [
        (0, ["Java", "JavaScript"], ["Next.js"], []),
        (1, [], [], []),
        (2, ["SQL", "Go", "C++"], [], ["Containers"]),
        (3, [], [], []),
    ]


@parametrize_inline_limit
def test_tags_match_naive_substring_search(spark, limit):
    rng = random.Random(1)

    def random_text(max_length):
        return "".join(rng.choices("aā+\\$😀  ", k=rng.randint(0, max_length)))

    labels = {
        f"label {n}": [random_text(6) for _ in range(rng.randint(0, 3))]
        for n in range(60)
    }
    texts = {n: " ".join(random_text(40).split()) for n in range(80)}
    expected = [
        (n, "general", label, next(alias for alias in aliases if f" {alias}" in padded))
        for n, padded in (
            (n, f" {text} ".replace("  ", " ")) for n, text in texts.items()
        )
        for label, aliases in labels.items()
        if any(f" {alias}" in padded for alias in aliases)
    ]
    ads_df = make_df(
        spark, VACANCIES, [vacancy(n, title=text) for n, text in texts.items()]
    )
    tags_df = vocabulary.tag_keywords(
        ads_df, make_taxonomy(spark, EMPTY_LABELS | {"general": labels}, limit)
    )
    assert collect_sorted(tags_df) == sorted(expected, key=repr)


def test_first_revision_reports_labels_as_added(spark):
    revisions_df = make_df(
        spark, TAXONOMY_FILES, [{"revision": 4, "body": json.dumps(KEYWORDS)}]
    )
    before, after = (Taxonomy.from_revisions(revisions_df, offset) for offset in (1, 0))
    ads_df = make_df(spark, VACANCIES, [vacancy(1, title="Jira")])
    impact = by(vocabulary.taxonomy_change_impact(ads_df, before, after), "label")
    assert impact["Jira"][2:] == ("added", 0, 1, 1, 0)
    assert impact["Go"][2:] == ("added", 0, 0, 0, 0)
