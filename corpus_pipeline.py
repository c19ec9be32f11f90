"""Turn raw documents into packed training sequences using the ``vacancylake.llm`` operators.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last return the retained documents with their input columns.

In every stage, texts are processed without truncation, columns other than ``doc_id``, ``text`` and
``lang`` may be null or have any name, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.llm.jaccard import drop_near_duplicates
from vacancylake.llm.language import UNDETERMINED, fit_language_filters, with_language
from vacancylake.llm.queries import tokenize_and_pack, read_corpus_table
from vacancylake.llm.repeated_lines import remove_repeated_runs
from vacancylake.llm.toxicity import fit_toxicity, with_toxicity
from vacancylake.runtime import stage

# Minimum fraction of a text's n-grams that must match one corpus language for it to be recognised.
MIN_LANGUAGE_SCORE = 0.2


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxic content anywhere in them, using a classifier trained on ``labels``.

    Null and empty texts are both scored as texts with no in-vocabulary words. Duplicate rows are
    kept or dropped together. If there are no labels, all rows are kept. Existing columns such as
    ``score`` are preserved.
    """
    labels = read_corpus_table(spark, sf_dir, "labels")
    model = fit_toxicity(docs, labels, fit_language_filters(docs))
    return with_toxicity(_nest_rows(docs), model).where("predicted = 0").select("row.*")


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match no language labelled in ``lang``.

    Rows with a null ``lang`` are excluded from training but still classified. Duplicate rows are
    kept or dropped together. If no document has a ``lang``, there is no training data and all rows
    are kept.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return with_language(_nest_rows(docs), filters).where(is_known).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines, update ``n_chars`` if present, and drop documents left blank.

    Null, empty and unaffected texts pass through unchanged. Duplicate rows are either all unchanged
    or all lose the same lines. An existing ``removed_lines`` column is preserved.
    """
    is_unchanged = F.size("removed_lines") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    cleaned_df = remove_repeated_runs(_nest_rows(docs)).where(
        is_unchanged | F.col("text").rlike(r"\S")
    )
    return cleaned_df.select(row.alias("row")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Documents match on either their current text or their original text in ``documents``, before
    line deduplication. Duplicate rows are reduced to one. Null and empty texts never match another
    document, and a null id sorts first.
    """
    return drop_near_duplicates(
        docs, originals=read_corpus_table(spark, sf_dir, "documents")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence.

    A null or empty text becomes a single end-of-text token, and a long text is split into chunks.
    Every row is packed, including duplicates. Other columns are ignored.
    """
    return tokenize_and_pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir), name)
    return docs


def _nest_rows(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct so that columns added by an operator cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
