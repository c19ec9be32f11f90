"""Tests for removing repeated runs of lines against a brute-force reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.builders import by, collect_sorted
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, read_sample_table
from vacancylake.llm import queries
from vacancylake.llm.repeated_lines import (
    MIN_LINES,
    MIN_WORDS,
    LineWindows,
    fingerprints,
    hash_lines,
    remove_repeated_runs,
)


def reference_line_dedup(texts, min_lines, min_words, min_copies):
    line_counts = Counter(line.strip() for text in texts for line in text.split("\n"))
    seen, results = set(), []
    for text in texts:
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate(lines)
            if line.strip()
        ]
        line_numbers = [*(line_no for line_no, _ in non_blank), len(lines)]
        for start in range(len(non_blank)):
            for end in range(start, len(non_blank)):
                run = tuple(line for _, line in non_blank[start : end + 1])
                is_eligible = (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                )
                if len(run) == 1 and any(map(str.isalnum, run[0])):
                    is_eligible |= line_counts[run[0]] >= min_copies
                if is_eligible and run in seen:
                    removed.update(range(line_numbers[start], line_numbers[end + 1]))
                seen.add(run)
        retained_lines = [
            line for line_no, line in enumerate(lines) if line_no not in removed
        ]
        results.append(("\n".join(retained_lines), sorted(removed)))
    return results


@pytest.mark.parametrize(
    "limits", [(1, 50, 4), (3, 6, 400), (3, 50, 4), (4, 1000, 10**6)]
)
def test_removes_only_later_occurrences_of_repeated_runs(spark, limits):
    rng = random.Random(sum(limits))
    lines = ["a", " a\r", "b", "}", "d d", "e e e", "f f f f f f", "", " "]
    texts = [
        "\n".join(
            rng.choice([*lines, f"own {rng.random()}"])
            for _ in range(rng.randrange(14))
        )
        for _ in range(400)
    ]
    docs = documents(spark, enumerate(texts))
    rows = by(remove_repeated_runs(docs, *limits), "doc_id")
    actual = [
        (rows[doc_id].text, rows[doc_id].removed_lines) for doc_id in range(len(texts))
    ]
    assert actual == reference_line_dedup(texts, *limits)
    assert any(removed for _, removed in actual)


def test_removes_frequent_short_lines_but_keeps_rare_lines_and_braces(spark):
    texts = [f"Home\nMenu\n{n} {{\n}}\n{n} again\nThe end" for n in range(4)] + [
        "echo\nx\necho"
    ]
    rows = sorted(remove_repeated_runs(documents(spark, enumerate(texts))).collect())
    assert [row.removed_lines for row in rows] == [[], *[[0, 1, 5]] * 3, []]
    assert rows[1].text == "1 {\n}\n1 again"


def test_match_extends_in_both_directions_from_single_fingerprint(spark):
    runs = [f"before {n}\nmiddle {n}\nafter {n}" for n in range(20)]
    fingerprints_df = fingerprints(
        hash_lines(documents(spark, enumerate(runs)), 50), LineWindows(3, 50)
    )
    middle_hash = F.xxhash64(F.concat(F.lit("middle "), "document.doc_id"))
    assert fingerprints_df.count() == len(runs)
    run = runs[
        fingerprints_df.where(F.col("fingerprint") == middle_hash)
        .first()
        .document.doc_id
    ]
    cleaned = remove_repeated_runs(
        documents(spark, [(1, run), (2, f"own\n{run}\nlast")])
    )
    assert collect_sorted(cleaned["doc_id", "text"]) == [(1, run), (2, "own\nlast")]


def test_sample_corpus_has_fewer_fingerprints_than_lines(spark, sample_dir):
    hashed = hash_lines(
        queries.read_corpus_table(spark, sample_dir, "documents"), MIN_WORDS
    )
    num_lines = hashed.select(F.explode("lines")).count()
    assert (
        fingerprints(hashed, LineWindows(MIN_LINES, MIN_WORDS)).count()
        < 0.9 * num_lines
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    run = "one\ntwo\nthree"
    rows = [
        (None, run),
        (1, f"{run}\nmine"),
        (1, f"{run}\nmine"),
        (2, run),
        (2, "other"),
    ]
    rows += [(3, "x\ny\nz")] * 2 + [(9, text) for text in EDGE_CASE_TEXTS]
    docs = documents(spark, rows, "removed_lines", "lines", "row", "document", "a.b")
    cleaned = remove_repeated_runs(docs)
    assert cleaned.columns == docs.columns
    expected = [(None, run), (1, "mine"), (1, "mine"), (2, ""), *rows[4:]]
    assert collect_sorted(cleaned["doc_id", "text"]) == sorted(expected, key=repr)
    assert remove_repeated_runs(documents(spark, [])).isEmpty()


def test_very_long_document_is_deduplicated_in_linear_time(spark):
    text = "\n".join(map(str, range(60_000)))
    docs = documents(spark, [(1, text), (2, f"new\n{text}\nend")])
    rows = by(remove_repeated_runs(docs), "doc_id")
    assert (rows[1].text, rows[2].text) == (text, "new\nend")


def test_sample_corpus_is_deduplicated_without_python_udfs_or_broadcasts(
    spark, sample_dir, monkeypatch, capsys
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, path):
        writer._df.explain()
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    cleaned = queries.line_dedup(spark, sample_dir)
    cleaned.explain()
    plans = capsys.readouterr().out
    assert not any(
        keyword in plans
        for keyword in ("Python", "Arrow", "Pandas", "RDD", "Broadcast")
    )

    texts = [
        row["text"]
        for _, row in sorted(read_sample_table(sample_dir, "documents").items())
    ]
    actual = [(row.text, row.removed_lines) for row in sorted(cleaned.collect())]
    assert actual == reference_line_dedup(texts, 3, 50, 4)
