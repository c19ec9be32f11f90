"""Search queries for job seekers: saved searches, facet counts and ranked full-text search."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.functions.ads import (
    cleaned_text,
    distinct_items,
    is_live,
    coalesce_unknown,
    skills,
    summary,
)
from vacancylake.functions.text import words
from vacancylake.functions.time import timestamp_literal
from vacancylake.operators.dimensions import CITY, COUNTRY, with_dimension_names
from vacancylake.operators.keys import boards, with_board_key
from vacancylake.operators.ranking import with_row_number_by_id, top_n_per_key
from vacancylake.operators.search import match_saved_searches
from vacancylake.runtime import stage
from vacancylake.schemas import SOURCES, VACANCIES
from vacancylake.sources.tables import TableReader

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def run_saved_searches(
    read: TableReader, searches: DataFrame, now: datetime
) -> DataFrame:
    """Return all matches for each saved search, numbered per search by ascending vacancy id."""
    ads = with_board_key(read(VACANCIES), read(SOURCES))
    matches = match_saved_searches(ads, searches, timestamp_literal(now))
    match_ids = stage(
        matches.select("search_id", F.col("id").alias("vacancy_id")), "matches"
    )
    return with_row_number_by_id(match_ids, ["search_id"], "vacancy_id", "result_no")


def search_facets(read: TableReader, now: datetime) -> DataFrame:
    """Count the live ads and distinct employers for each value of each search facet."""
    live_ads = read(VACANCIES).where(is_live(now))
    facets = {
        "website": F.array("website"),
        "country": F.array("country_code"),
        "city": F.array("city_name"),
        "remote": F.array(F.col("remote").cast("string")),
        "skill": skills(),
        "language": distinct_items(summary("languages")),
    }
    facet_map = F.map_from_arrays(F.lit(list(facets)), F.array(*facets.values()))
    return (
        with_dimension_names(live_ads, read, [COUNTRY, CITY])
        .join(boards(read(SOURCES)), "web_source", "left")
        .select("employer", F.explode(facet_map).alias("facet", "values"))
        .select("employer", "facet", F.explode_outer("values").alias("value"))
        .groupBy("facet", coalesce_unknown(F.col("value")).alias("facet_value"))
        .agg(F.count("*").alias("ads"), F.count_distinct("employer").alias("employers"))
        .withColumn("share", F.col("ads") / live_ads.agg(F.count("*")).scalar())
    )


def ranked_text_search(
    vacancies: DataFrame, query_words: Sequence[str], now: datetime, per_board: int = 50
) -> DataFrame:
    """Return each board's top live ads for a whole-word query, scored by BM25 over all live ads."""
    terms = {
        f"term_{index}": word for index, word in enumerate(map(str.lower, query_words))
    }
    doc_length = F.size("words")
    term_counts = stage(
        vacancies.where(is_live(now))
        .select("id", "web_source", words(cleaned_text()).alias("words"))
        .withColumn("length", doc_length)
        .withColumns(
            {
                name: doc_length - F.size(F.array_remove("words", word))
                for name, word in terms.items()
            }
        )
        .drop("words"),
        "term-counts",
    )
    doc_freq_aggs = (F.count_if(F.col(name) > 0).alias(name) for name in terms)
    corpus_aggs = F.count("*").alias("ads"), F.avg("length").alias("length")
    corpus_stats = term_counts.agg(*corpus_aggs, *doc_freq_aggs).first()
    length_norm = BM25_K1 * (
        1 - BM25_B + BM25_B * F.col("length") / (corpus_stats.length or 1)
    )

    def score_term(term_col: str) -> Column:
        idf = math.log(
            1
            + (corpus_stats.ads - corpus_stats[term_col] + 0.5)
            / (corpus_stats[term_col] + 0.5)
        )
        return idf * F.col(term_col) * (BM25_K1 + 1) / (F.col(term_col) + length_norm)

    scored_ads = term_counts.withColumn(
        "score", sum(map(score_term, terms), F.lit(0.0))
    )
    # Round so that scores differing only by floating-point error are treated as ties.
    order_by = [F.round("score", 6).desc(), "id"]
    top_ads = top_n_per_key(
        scored_ads.where(F.col("score") > 0), ["web_source"], order_by, per_board
    )
    return top_ads.select(
        F.col("id").alias("vacancy_id"), "web_source", "rank_no", "score"
    )
