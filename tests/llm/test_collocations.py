"""Tests for collocation mining on synthetic texts, checked against brute-force n-gram counts."""

import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, with_extra_columns
from vacancylake.llm import collocations
from vacancylake.llm.collocations import (
    SPLIT_RULES,
    PhraseRules,
    count_phrases,
    mine_collocations,
)
from vacancylake.llm.tries import PhraseTrie
from vacancylake.llm.words import WordBatch

# Two words with the same CRC-32 hash.
HASH_COLLISION_WORDS = ("plumless", "buckeroo")


def corpus(spark, rows, *extra_columns):
    docs = spark.createDataFrame(rows, "lang string, text string").coalesce(3)
    return with_extra_columns(docs, *extra_columns)


def reference_ngram_counts(rows, max_words):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, max_words + 1):
                counts["und" if lang is None else lang].update(
                    zip(*(words[offset:] for offset in range(size)))
                )
    return counts


def reference_collocations(rows, rules):
    result = []
    for lang, counts in reference_ngram_counts(rows, rules.max_words).items():
        frequent = {
            key: freq
            for key, freq in counts.items()
            if len(key) > 1 and freq >= rules.min_count
        }
        subsumed = {
            ngram[start:end]
            for ngram, freq in frequent.items()
            for start in range(len(ngram))
            for end in range(start + 2, len(ngram) + (start > 0))
            if 100 * freq >= rules.absorbing_percent * counts[ngram[start:end]]
        }
        candidates = []
        for words in frequent.keys() - subsumed:
            freq, splits = counts[words], range(1, len(words))
            part_counts = [
                (counts[words[:split]], counts[words[split:]]) for split in splits
            ]
            scores = [
                10**6 * freq * freq // (left * right) for left, right in part_counts
            ]
            candidates.append(
                (
                    -min(scores),
                    -freq,
                    " ".join(words),
                    *part_counts[scores.index(min(scores))],
                )
            )
        total_words = sum(count for words, count in counts.items() if len(words) == 1)
        for rank, (score, freq, phrase, *part_counts) in enumerate(
            sorted(candidates)[: rules.top], 1
        ):
            result.append(
                (lang, rank, phrase, -freq, *part_counts, total_words, -score)
            )
    return sorted(result, key=repr)


def make_random_rows(seed):
    rng = random.Random(seed)
    terms = [f"w{n}" for n in range(25)] + [
        "New York",
        "Éclair é",
        "a b c d",
        "la la la la",
    ]
    terms += [
        *HASH_COLLISION_WORDS,
        f"{HASH_COLLISION_WORDS[0]} pie",
        "x" * 70_000 + " y",
        "😀 ｚ",
    ]
    separators = [" "] * 9 + ["\t ", ". ", ",", "\r\n", "\x0b"]
    weights = [9] * 32 + [0.5, 3]

    def make_text(n_terms):
        return "".join(
            term + rng.choice(separators)
            for term in rng.choices(terms, weights, k=n_terms)
        )

    langs = rng.choices(["en", "en", "", None, "und"], k=200)
    rows = [(lang, make_text(rng.randrange(40))) for lang in langs]
    return (
        rows
        + rows[:30]
        + [("odd", text) for text in EDGE_CASE_TEXTS] * 4
        + [("en", make_text(3_000))]
    )


@pytest.mark.parametrize(
    ("rules", "trie_phrases"),
    [(PhraseRules(3, 3, 50, 100_000), 700), (PhraseRules(4, 2, 80, 7), 10**6)],
)
def test_mined_phrases_match_brute_force(spark, rules, trie_phrases):
    rows = make_random_rows(rules.top)
    docs = corpus(spark, rows, "phrase", "a", "score", "word", "rank")
    assert collect_sorted(
        mine_collocations(docs, rules, trie_phrases)
    ) == reference_collocations(rows, rules)


def test_finds_top_phrase_when_leading_candidates_are_all_subsumed(spark):
    rows = [("en", f"the rare{n} pair{n}") for n in range(12)] * 3
    rows += [("en", "good match")] * 9 + [("en", "good. match"), ("en", "the. " * 500)]
    (top_phrase,) = mine_collocations(
        corpus(spark, rows), PhraseRules(min_count=3, top=1)
    ).collect()
    assert tuple(top_phrase) == ("en", 1, "good match", 9, 10, 10, 628, 810_000)


def test_words_with_colliding_hashes_are_counted_separately(spark):
    assert zlib.crc32(HASH_COLLISION_WORDS[0].encode()) == zlib.crc32(
        HASH_COLLISION_WORDS[1].encode()
    )
    rows = [
        (
            "en",
            f"{HASH_COLLISION_WORDS[0]} pie. {HASH_COLLISION_WORDS[1]} pie. {HASH_COLLISION_WORDS[1]} hat",
        )
    ] * 2
    rows += [("en", f"{HASH_COLLISION_WORDS[0]}. {HASH_COLLISION_WORDS[1]} hat")]
    phrases_df = mine_collocations(
        corpus(spark, rows), PhraseRules(max_words=2, min_count=3)
    )
    assert collect_sorted(phrases_df["phrase", "a"]) == [
        (f"{HASH_COLLISION_WORDS[1]} hat", 3)
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "")]])
def test_empty_corpus_returns_no_phrases(spark, rows):
    assert mine_collocations(corpus(spark, rows)).isEmpty()


def test_count_phrases_respects_segment_and_language_boundaries(spark):
    docs = corpus(
        spark, [("en", "A a a. a"), ("en", "a"), ("lv", "a a"), (None, "a a")]
    )
    phrases = [
        ("en", "a a"),
        ("en", "a a"),
        ("en", "a"),
        ("und", "a a"),
        ("en", "b"),
        (None, "a"),
    ]
    counts = count_phrases(
        docs, spark.createDataFrame(phrases, "lang string, phrase string")
    )
    assert collect_sorted(counts) == [
        ("en", "a a", 2),
        ("en", "a", 5),
        ("und", "a a", 1),
    ]


def test_large_vocabulary_trie_counts_exactly_and_stays_compact():
    rng = random.Random(1)
    text = " ".join(str(int(200_000 ** rng.random())) for _ in range(400_000))
    counts = reference_ngram_counts([("en", text)], 2)["en"]
    phrases = rng.sample(sorted(counts), 200_000) + [
        (f"unseen{n}",) for n in range(30_000)
    ]
    trie = PhraseTrie.build(
        pa.repeat("en", len(phrases)), pa.array(map(" ".join, phrases))
    )
    actual = trie.count(
        pa.array(["en", "lv"]), WordBatch.of(pa.array([text, text]), SPLIT_RULES)
    )
    assert actual.tolist() == [counts[phrase] for phrase in phrases]
    assert (
        len(trie.shifts) == 3
        and len(trie.edges.check) < 5 * (trie.edges.check >= 0).sum()
    )


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [
        (10**15, 10**15, 10**15),
        (10**15, 10**15, 10**15 + 1),
        (3**30, 3**31, 3**32 + 7),
    ]
    counts = spark.createDataFrame(cases, "a long, l long, r long")
    scores = counts.select(
        collocations._ratio_in_millionths(*map(F.col, "aalr"))
    ).collect()
    assert [row[0] for row in scores] == [10**6 * a * a // (x * y) for a, x, y in cases]
