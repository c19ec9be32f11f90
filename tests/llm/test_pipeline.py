"""Tests for each stage of the corpus pipeline on synthetic documents."""

import random

import pytest

import corpus_pipeline
from tests.builders import by, collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_extra_columns,
)
from vacancylake.runtime import stage

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, output_dir, docs, labels):
    spark.createDataFrame(docs, DOCUMENT_SCHEMA).coalesce(2).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    labels_df.coalesce(1).write.parquet(f"{output_dir}/labels.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    rng = random.Random(1)
    vocabulary = make_random_text(rng, 300).split()

    def sample_words(count):
        return " ".join(rng.choices(vocabulary, k=count))

    # 'turnip' is a placeholder for a toxic word.
    texts = {
        n: f"{sample_words(20)} {'turnip' * (n % 4 == 0)} {sample_words(20)}"
        for n in range(200)
    }
    footer = "\n".join(sample_words(4) for _ in range(3))
    texts |= {
        201: f"{sample_words(30)}\n{footer}",
        202: f"{sample_words(30)}\n{footer}",
        203: footer,
        204: f"{texts[1]} {sample_words(1)}",
        205: None,
        206: "12 34",
        207: make_random_text(rng, 30, "αβγδε"),
        208: f"{sample_words(30_000)} turnip",
        209: sample_words(30_000),
    }
    docs = [
        (n, text, None if n == 207 else "xx", None, len(text or ""))
        for n, text in texts.items()
    ]
    labels = [(n, None, int(n % 4 == 0)) for n in range(160)]
    return write_corpus(
        spark, tmp_path_factory.mktemp("corpus"), [*docs, docs[2]], labels
    )


def test_each_stage_drops_only_expected_documents(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    docs = with_extra_columns(
        docs, "score", "predicted", "lang_pred", "removed_lines", "row"
    )
    expected_dtypes = docs.dtypes
    ids = {row.doc_id for row in docs.collect()}
    dropped = {}
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, transform in filters:
        docs = stage(transform(spark, docs, corpus_dir), name)
        assert docs.dtypes == expected_dtypes
        remaining_ids = {row.doc_id for row in docs.collect()}
        dropped[name], ids = ids - remaining_ids, remaining_ids
    assert dropped == {
        "toxicity": {*range(0, 200, 4), 208},
        "language_id": {205, 206, 207},
        "line_dedup": {203},
        "jaccard_join": {204},
    }
    rows_by_id = by(docs, "doc_id")
    assert [rows_by_id[n].text.count("\n") for n in (201, 202)] == [3, 0]
    assert all(
        row.n_chars == len(row.text) and row.score == "extra"
        for row in rows_by_id.values()
    )
    assert {row.doc_id for row in pack(spark, docs, corpus_dir).collect()} == ids


def test_single_line_footer_is_kept_only_in_first_document(spark, tmp_path):
    texts = [f"Text {n}" + "\nThe end" * (n % 3 == 0) for n in range(30)]
    rows = [(n, text, "xx", None, len(text)) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    cleaned_rows = sorted(
        corpus_pipeline.drop_repeated_lines(spark, docs, str(tmp_path)).collect()
    )
    assert [row.text for row in cleaned_rows] == [
        texts[0],
        *(f"Text {n}" for n in range(1, 30)),
    ]
    assert all(row.n_chars == len(row.text) for row in cleaned_rows)


def test_multiline_near_duplicate_is_dropped_entirely(spark, tmp_path):
    rng = random.Random(2)
    lines, other_lines = (
        [make_random_text(rng, 12) for _ in range(30)] for _ in range(2)
    )
    edited = [f"{line} too" if i % 10 == 5 else line for i, line in enumerate(lines)]
    texts = {
        1: other_lines,
        2: lines,
        3: edited,
        4: [*other_lines, "more"],
        5: [*lines[:4], make_random_text(rng, 90)],
    }
    rows = [(n, "\n".join(text), "xx", None, None) for n, text in texts.items()]
    data_dir = write_corpus(spark, tmp_path, rows, [])
    # Simulate an earlier stage dropping document 1, so its near-duplicate must be kept.
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").where("doc_id > 1")
    docs = stage(corpus_pipeline.drop_repeated_lines(spark, docs, data_dir), "cleaned")
    assert by(docs, "doc_id")[3].text.count("\n") == 2
    assert sorted(
        by(corpus_pipeline.drop_near_copies(spark, docs, data_dir), "doc_id")
    ) == [2, 4, 5]


def test_final_stages_handle_edge_case_rows_missing_from_source_tables(
    spark, corpus_dir
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 300),
        (None, "no id"),
        (1, "unlike"),
        (204, "each other"),
    ]
    docs = documents(spark, [*rows, rows[-1]], "document", "lines", "key")
    for name, transform in corpus_pipeline.STAGES[2:4]:
        docs = stage(transform(spark, docs, corpus_dir), name)
    assert collect_sorted(docs["doc_id", "text"]) == sorted(rows, key=repr)
    pieces = by(corpus_pipeline.pack_sequences(spark, docs, corpus_dir), "doc_id")
    assert len(pieces) == len(rows) and pieces[300].length == pieces[301].length == 1


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
