"""Queries that apply each corpus operator to a full table in a dataset directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vacancylake.llm.collocations import mine_collocations
from vacancylake.llm.embedding_dedup import cluster_embeddings
from vacancylake.llm.jaccard import cluster_by_jaccard
from vacancylake.llm.language import fit_language_filters, with_language
from vacancylake.llm.learning import is_in_fold
from vacancylake.llm.lm_scoring import fit_language_model, score_texts
from vacancylake.llm.neighbours import find_neighbours
from vacancylake.llm.packing import split_into_pieces, pack_pieces
from vacancylake.llm.quality import fit_quality, with_quality
from vacancylake.llm.repeated_lines import remove_repeated_runs
from vacancylake.llm.sentence_pieces import with_piece_ids
from vacancylake.llm.token_files import read_token_files, write_token_files
from vacancylake.llm.tokenizing import tokenizer_path, with_token_ids
from vacancylake.llm.toxicity import fit_toxicity, with_toxicity
from vacancylake.llm.whitening import fit_whitening, identity_error, whiten
from vacancylake.runtime import (
    join_skewed_aggregate,
    new_scratch_path,
    repartition_small_scan,
    stage,
)

SEQUENCE_LENGTH = 1024
COMPONENTS = 8


def read_corpus_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table."""
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{table_name}.parquet")


def tokenize_and_pack(docs: DataFrame) -> DataFrame:
    """Return the position of each document piece in packed sequences of 1,024 byte-level BPE ids."""
    tokenized_df = with_token_ids(docs, tokenizer_path("byte_bpe_50k.json"), end_id=2)
    pieces_df = split_into_pieces(tokenized_df, SEQUENCE_LENGTH)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def nearest_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings_df = read_corpus_table(spark, sf_dir, "embeddings")
    return find_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 100 = 0"), count=10
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one third from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = is_in_fold(3, 1)
    predictions_df = with_language(docs, fit_language_filters(docs.where(~held_out)))
    return predictions_df.select(
        "doc_id", _held_out_flag(held_out), "lang_pred", "score"
    )


def sentence_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode every document as SentencePiece ids, with parity and round-trip checks."""
    encoded_df = with_piece_ids(
        _read_documents(spark, sf_dir), tokenizer_path("piece_bpe_32k.model")
    )
    return encoded_df.select(
        "doc_id", "ids", F.size("ids").alias("n_tokens"), "parity", "round_trip"
    )


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's cluster and links at Jaccard similarity 0.8 on five-word shingles."""
    return cluster_by_jaccard(_read_documents(spark, sf_dir))


def toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the toxicity of every document, holding out one fifth from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = is_in_fold(5, 0)
    train_df = docs.where(~held_out)
    labels = read_corpus_table(spark, sf_dir, "labels")
    scored_df = with_toxicity(
        docs, fit_toxicity(train_df, labels, fit_language_filters(train_df))
    )
    return scored_df.select("doc_id", _held_out_flag(held_out), "score", "predicted")


def best_fit_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into as few training sequences as possible."""
    return tokenize_and_pack(_read_documents(spark, sf_dir))


def embedding_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's cluster and links at a cosine similarity threshold of 0.95."""
    return cluster_embeddings(read_corpus_table(spark, sf_dir, "embeddings"))


def quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the quality of every document, holding out one fifth from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = is_in_fold(5, 0)
    model = fit_quality(
        docs.where(~held_out), read_corpus_table(spark, sf_dir, "labels")
    )
    return with_quality(docs, model).select(
        "doc_id", _held_out_flag(held_out), "score", "predicted"
    )


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate runs of lines across all documents and report the removed line numbers."""
    deduplicated_df = remove_repeated_runs(
        read_corpus_table(spark, sf_dir, "documents")["doc_id", "text"]
    )
    return deduplicated_df.withColumn("n_removed", F.size("removed_lines"))


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as entropy-coded token ids, then read them back and summarise each."""
    output_dir = new_scratch_path(spark, "token-files")
    docs = read_corpus_table(spark, sf_dir, "documents")
    write_token_files(docs, output_dir, tokenizer_path("word_bpe_49k.json"), end_id=1)
    stored_df = read_token_files(spark, output_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 bigrams and trigrams per language by association score."""
    return mine_collocations(_read_documents(spark, sf_dir))


def lm_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the log probability of every document, holding out one tenth from training."""
    docs = _read_documents(spark, sf_dir)
    held_out = _held_out_flag(is_in_fold(10, 0))
    model = fit_language_model(docs.where(~held_out))
    count_cols = (
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
    )
    return score_texts(docs, model).select(
        "doc_id", held_out, *count_cols, "base_score", "score"
    )


def whitening(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize every embedding to integers and whiten it along eight principal components.

    ``deviation`` is the exact squared distance from the mean, times ``n`` squared, or null on 64-bit
    overflow. Vectors that cannot be quantized are dropped.
    """

    def quantize(value: Column) -> Column:
        scaled = value.cast("double") * 1024
        return F.when(
            F.abs(scaled) < 2.0**63, F.try_add(F.floor(scaled), F.lit(100_000))
        )

    def add_square(acc: Column, x: Column) -> Column:
        return F.try_add(acc, F.try_multiply(x, x))

    embeddings_df = read_corpus_table(spark, sf_dir, "embeddings")
    quantized_embedding = F.transform("embedding", quantize).alias("embedding")
    quantized_df = stage(embeddings_df.select("vec_id", quantized_embedding), "grid")
    models = fit_whitening(quantized_df, COMPONENTS)
    length = F.size("embedding").alias("length")
    explained = F.lit(None).cast("array<double>")
    for dim, model in models.items():
        variance_ratios = F.lit(model.explained.tolist())
        explained = F.when(F.col("length") == dim, variance_ratios).otherwise(explained)

    scaled_diffs = F.zip_with(
        "embedding", "sums", lambda x, s: F.try_subtract(F.try_multiply("n", x), s)
    )
    return (
        join_skewed_aggregate(
            whiten(quantized_df, models).select("*", length),
            _compute_exact_sums(quantized_df),
            "length",
        )
        .withColumn(
            "deviation", F.aggregate(scaled_diffs, F.lit(0).cast("long"), add_square)
        )
        .select("vec_id", "length", "n", "deviation", F.posexplode("whitened"))
        .select(
            "vec_id",
            (F.col("pos") + 1).alias("component"),
            "n",
            "deviation",
            F.col("col").alias("whitened"),
            F.get(explained, "pos").alias("explained"),
            F.lit(identity_error(quantized_df, models)).alias("identity_error"),
        )
    )


def _compute_exact_sums(quantized_df: DataFrame) -> DataFrame:
    """Return the count ``n`` and element-wise ``sums`` of null-free vectors, per ``length``."""
    valid_df = quantized_df.where(~F.exists("embedding", F.isnull))
    return (
        valid_df.select(F.size("embedding").alias("length"), F.posexplode("embedding"))
        .groupBy("length", "pos")
        .agg(F.count("*").alias("n"), F.try_sum("col").alias("sum"))
        .groupBy("length", "n")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "sum")))["sum"].alias("sums"))
    )


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repartition_small_scan(
        read_corpus_table(spark, sf_dir, "documents"), "doc_id"
    )


def _held_out_flag(held_out: Column) -> Column:
    return F.coalesce(held_out, F.lit(False)).alias("held_out")
