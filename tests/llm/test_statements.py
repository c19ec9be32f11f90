"""Parity tests between corpus queries and their DuckDB SQL equivalents."""

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, run_sql
from vacancylake.llm import queries, statements


def assert_matches_sql(result_df, statement, data_dir):
    expected = run_sql(statement, data_dir)
    assert list(expected[0]) == result_df.columns
    assert_same_rows([row.asDict() for row in result_df.collect()], expected)
    return expected


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.jaccard_join, statements.JACCARD_CLUSTERS_SQL),
        (queries.line_dedup, statements.REMOVE_REPEATED_RUNS_SQL),
        (queries.collocations, statements.RANKED_COLLOCATIONS_SQL),
    ],
    ids=["jaccard_join", "line_dedup", "collocations"],
)
def test_document_query_matches_sql(spark, sample_dir, query, statement):
    assert_matches_sql(query(spark, sample_dir), statement, sample_dir)


def test_unigram_scores_match_sql(spark, sample_dir):
    scores = [row.asDict() for row in queries.lm_scores(spark, sample_dir).collect()]
    assert_same_rows(scores, run_sql(statements.UNIGRAM_SCORES_SQL, sample_dir))


def test_embedding_dedup_matches_sql(spark, sample_dir, tmp_path):
    # The sample has no near-duplicates, so add perturbed copies on both sides of the similarity threshold.
    vectors = queries.read_corpus_table(spark, sample_dir, "embeddings")
    perturbed = F.transform(
        "embedding", lambda x: (x + F.col("vec_id") / 6000).cast("float")
    )
    copies = vectors.withColumns(
        {"vec_id": -F.col("vec_id") - 1, "embedding": perturbed}
    )
    vectors.union(copies).write.parquet(f"{tmp_path}/embeddings.parquet")
    clusters = queries.embedding_dedup(spark, str(tmp_path))
    rows = assert_matches_sql(
        clusters, statements.EMBEDDING_CLUSTERS_SQL, str(tmp_path)
    )
    assert {row["n_links"] for row in rows} == {0, 1}
