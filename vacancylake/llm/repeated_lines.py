"""Deduplicate runs of lines using winnowing (Schleimer et al. 2003).

A window is ``min_lines`` consecutive lines, or fewer if they total at least ``min_words`` words. Its
fingerprint is its minimum line hash, so two copies of a run always share a fingerprint. Positions
with a unique fingerprint are dropped. The rest are extended to the left and right, and overlapping
matches combine into full runs. Extensions are compared by grouping rather than pairwise, so a
footer on a third of all documents costs no more than any other lines.

Boilerplate such as headers, footers and licence notices is usually one or two short lines, so a
line that occurs at least ``min_copies`` times in the corpus is treated as a window on its own.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.tasks import document_key, join_without_broadcast
from vacancylake.runtime import pushdown_barrier, stage

MIN_LINES = 3
MIN_WORDS = 50
MIN_COPIES = 4


def remove_repeated_runs(
    docs: DataFrame,
    min_lines: int = MIN_LINES,
    min_words: int = MIN_WORDS,
    min_copies: int = MIN_COPIES,
) -> DataFrame:
    """Remove duplicate runs of lines from ``text`` and list their numbers in ``removed_lines``.

    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words. A single line also
    qualifies if it occurs at least ``min_copies`` times in the corpus, unless it has no letter or
    digit (e.g. a closing brace). A run is removed if it already occurred in a document with a lower
    id or earlier in the same document, so the first occurrence of a line is always kept. Lines are
    split on line feeds, numbered from 0, and compared by a 64-bit hash after trimming whitespace.
    Blank lines neither count towards nor interrupt a run, and are attached to the preceding line.

    All rows and columns are preserved, except that an existing ``removed_lines`` is overwritten.
    Null, empty and unaffected texts are unchanged, and a text with every line removed becomes empty.
    Null ids sort first, and texts with the same id are ordered by hash. Rows with the same id and
    text are treated as one document and get the same result, but each counts towards ``min_copies``.
    """
    keyed_df = docs.select(F.struct("*").alias("row"), document_key().alias("document"))
    duplicates_df = find_repeated_lines(docs, min_lines, min_words, min_copies)
    joined_df = join_without_broadcast(keyed_df, duplicates_df, "document", "left")
    text = F.col("row.text")
    removed_lines = F.col("removed_lines")
    lines = F.col("lines")
    split_df = joined_df.withColumn(
        "lines",
        pushdown_barrier(F.when(removed_lines.isNotNull(), F.split(text, "\n"))),
    )
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), removed_lines
    )
    deduplicated_text = F.array_join(
        F.transform(retained_indices, lambda i: lines[i]), "\n"
    )
    updated_row = (
        F.col("row")
        .withField(
            "text", F.when(removed_lines.isNull(), text).otherwise(deduplicated_text)
        )
        .withField(
            "removed_lines", F.coalesce(removed_lines, F.array().cast("array<int>"))
        )
    )
    return split_df.select(pushdown_barrier(updated_row).alias("row")).select("row.*")


def find_repeated_lines(
    docs: DataFrame, min_lines: int, min_words: int, min_copies: int
) -> DataFrame:
    """Return ``(document, removed_lines)`` for each document that repeats an earlier run."""
    if min_lines < 1 or min_words < 1:
        raise ValueError("A run needs at least one line and one word.")
    windows = LineWindows(min_lines, min_words)
    hashed_df = stage(hash_lines(docs, min_words), "lines")
    fingerprints_df = stage(fingerprints(hashed_df, windows), "fingerprints")
    duplicate_keys_df = (
        fingerprints_df.groupBy("fingerprint")
        .count()
        .where("count > 1")
        .select("fingerprint")
    )
    shared_df = join_without_broadcast(
        fingerprints_df, duplicate_keys_df, "fingerprint", "left_semi"
    )

    extensions_df = shared_df.select("document", F.inline("extensions"))
    candidates_df = extensions_df.union(_find_frequent_lines(hashed_df, min_copies))
    matches_df = stage(
        candidates_df.select(
            "content", F.struct("document", "first", "last").alias("place")
        ),
        "matches",
    )
    earliest_df = (
        matches_df.groupBy("content")
        .agg(F.min("place").alias("earliest"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    duplicates_df = join_without_broadcast(matches_df, earliest_df, "content").where(
        "place != earliest"
    )
    lines_df = duplicates_df.select(
        "place.document",
        F.explode(F.sequence("place.first", "place.last")).alias("line"),
    )
    return lines_df.groupBy("document").agg(
        F.sort_array(F.collect_set("line")).alias("removed_lines")
    )


def hash_lines(docs: DataFrame, max_words: int) -> DataFrame:
    """Return ``(document, lines)`` with one struct per non-blank line.

    Each struct has a ``hash``, a ``words`` count capped at ``max_words``, a ``has_text`` flag, and
    the ``first`` and ``last`` line numbers it spans, including any trailing blank lines.
    """

    def to_line_struct(line: Column, line_number: Column) -> Column:
        trimmed = F.btrim(line, F.lit(" \t\r\f\v"))
        word_count = F.when(trimmed == "", 0).otherwise(
            F.size(F.split(trimmed, r"\s+", max_words))
        )
        return F.struct(
            F.xxhash64(trimmed).alias("hash"),
            word_count.alias("words"),
            line.rlike(r"[\p{L}\p{N}]").alias("has_text"),
            line_number.alias("first"),
        )

    def with_span_end(line: Column, next_line: Column) -> Column:
        return line.withField("last", next_line["first"] - 1)

    # Append a sentinel line so that the last real line has a successor.
    line_structs = F.transform(
        F.split(F.concat("text", F.lit("\n.")), "\n"), to_line_struct
    )
    non_blank_lines = F.filter(line_structs, lambda line: line["words"] > 0)
    num_lines = F.size("lines") - 1
    line_spans = F.zip_with(
        F.slice("lines", 1, num_lines), F.slice("lines", 2, num_lines), with_span_end
    )
    return (
        docs.where(F.isnotnull("text"))
        .select(
            document_key().alias("document"),
            pushdown_barrier(non_blank_lines).alias("lines"),
        )
        .select("document", line_spans.alias("lines"))
    )


def fingerprints(hashed_df: DataFrame, windows: LineWindows) -> DataFrame:
    """Return one row per line that is a window's minimum hash, with those windows as ``extensions``."""
    padding = F.array_repeat(F.lit(None), windows.reach)
    contexts = F.transform(
        "lines", lambda _, i: F.slice("lines", i + 1, 2 * windows.reach + 1)
    )
    fingerprint = F.get("around", windows.reach)["hash"].alias("fingerprint")
    extensions = pushdown_barrier(windows.extensions(F.col("around"))).alias(
        "extensions"
    )
    return (
        hashed_df.select(
            "document",
            pushdown_barrier(F.concat(padding, "lines", padding)).alias("lines"),
        )
        .select("document", F.explode(contexts).alias("around"))
        .select("document", fingerprint, extensions)
        .where(F.size("extensions") > 0)
    )


def _find_frequent_lines(hashed_df: DataFrame, min_copies: int) -> DataFrame:
    """Return ``(document, content, first, last)`` for every occurrence of a frequent line."""
    lines_df = hashed_df.select("document", F.inline("lines")).where("has_text")
    lines_df = lines_df.select(
        "document", F.col("hash").alias("content"), "first", "last"
    )
    frequent_df = (
        lines_df.groupBy("content").count().where(F.col("count") >= min_copies)
    )
    return join_without_broadcast(
        lines_df, frequent_df.select("content"), "content", "left_semi"
    )[lines_df.columns]


class LineWindows:
    """Builds the windows that contain the centre line of ``2 * reach + 1`` nullable context lines."""

    def __init__(self, min_lines: int, min_words: int) -> None:
        self.min_lines = min_lines
        self.min_words = min_words
        self.reach = min_lines - 1

    def extensions(self, context: Column) -> Column:
        """Return ``(content, first, last)`` per window whose leftmost minimum is the centre line."""
        spans = [
            self._window(context, left, right)
            for left in range(self.min_lines)
            for right in range(self.min_lines - left)
        ]
        return F.array_compact(F.array(*spans))

    def _window(self, context: Column, left: int, right: int) -> Column:
        lines = [
            F.get(context, self.reach + offset) for offset in range(-left, right + 1)
        ]
        hashes = [line["hash"] for line in lines]
        is_valid = hashes[0].isNotNull() & hashes[-1].isNotNull()
        if len(lines) < self.min_lines:
            is_valid &= reduce(add, (line["words"] for line in lines)) >= self.min_words
        for other_hash in hashes[:left]:
            is_valid &= hashes[left] < other_hash
        for other_hash in hashes[left + 1 :]:
            is_valid &= hashes[left] <= other_hash
        window = F.struct(
            F.xxhash64(*hashes).alias("content"),
            lines[0]["first"].alias("first"),
            lines[-1]["last"].alias("last"),
        )
        return F.when(is_valid, window)
