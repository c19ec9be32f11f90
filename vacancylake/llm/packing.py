"""Pack documents into training sequences using dominance reduction, then best-fit decreasing.

Pieces of equal length are interchangeable, so the whole corpus reduces to one bin packing problem
over a histogram with at most ``capacity`` entries. The solution is a short list of layouts, each
with the number of sequences that use it. Spark then ranks the pieces of each length and assigns
them to the layout slots for that length. The result does not depend on partitioning.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.tokenizing import ID_TYPE
from vacancylake.operators.ranking import with_cumulative_weight
from vacancylake.runtime import stage

# Pieces of each length are ranked in hash buckets so that a common length is not a hot key. Use at
# least MIN_BUCKETS, and enough to keep each bucket to about PIECES_PER_BUCKET pieces.
MIN_BUCKETS = 256
PIECES_PER_BUCKET = 1 << 18

# The piece lengths in one sequence, in order.
Layout = tuple[int, ...]

_PLACEMENT_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, "
    "first_sequence bigint, first_offset bigint, per_sequence bigint"
)


def split_into_pieces(tokenized: DataFrame, capacity: int) -> DataFrame:
    """Split ``(doc_id, ids)`` into ``(doc_id, piece, start, length, ids)``.

    Only documents longer than ``capacity`` are split. The first piece holds the remainder and all
    others are full. Null or empty ``ids`` produce no rows.
    """
    id_bytes = ID_TYPE.itemsize
    piece = F.col("piece")
    first_length = F.col("first")
    num_tokens = (F.octet_length("ids") / id_bytes).cast("long")
    start = F.when(piece == 0, 0).otherwise(first_length + (piece - 1) * capacity)
    length = F.when(piece == 0, first_length).otherwise(capacity)
    piece_indices = F.when(
        num_tokens > 0,
        F.sequence(F.lit(0), F.floor((num_tokens - 1) / capacity).cast("int")),
    )
    exploded = tokenized.select(
        "doc_id",
        "ids",
        ((num_tokens - 1) % capacity + 1).alias("first"),
        piece_indices.alias("numbers"),
    ).withColumn("piece", F.explode("numbers"))
    return exploded.select(
        "doc_id",
        "piece",
        start.alias("start"),
        length.alias("length"),
        F.substring(
            "ids", (start * id_bytes + 1).cast("int"), (length * id_bytes).cast("int")
        ).alias("ids"),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, num_buckets: int = MIN_BUCKETS
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Every row is assigned, including
    duplicates and rows with null ids. Existing ``sequence_id`` and ``offset`` columns are replaced,
    and all other columns are preserved. Rows of equal length are assigned by content hash. Empty
    input gives an empty result. A null or out-of-range length raises ``ValueError``.
    """
    pieces = pieces.drop("sequence_id", "offset")
    length = F.col("length").cast("long").alias("length")
    rows = stage(pieces.select(F.struct("*").alias("row"), length), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}."
        )
    placements = rows.sparkSession.createDataFrame(
        list(_iter_placements(plan_layouts(histogram, capacity))), _PLACEMENT_SCHEMA
    )

    row_hash = F.xxhash64(F.col("row").cast("string"))
    num_buckets = max(
        num_buckets, max(histogram.values(), default=0) // PIECES_PER_BUCKET
    )
    bucketed = rows.withColumns(
        {
            "turn": row_hash,
            "lane": F.pmod(row_hash, F.lit(num_buckets)),
            "one": F.lit(1),
        }
    )
    ranked = with_cumulative_weight(bucketed, ["length"], ["lane", "turn"], "one")
    # Safe to broadcast: the capacity bounds the number of placements, regardless of piece count.
    assigned = ranked.join(F.broadcast(placements), "length").where(
        "before >= first_rank AND before < end_rank"
    )
    sequence_id = F.expr("first_sequence + (before - first_rank) div per_sequence")
    offset = F.expr("first_offset + (before - first_rank) % per_sequence * length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one ``(sequence_id, ids, doc_ids, offsets)`` row per sequence."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces)
    return sequences.select(
        "sequence_id",
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> Counter[Layout]:
    """Return the number of sequences to fill with each layout, given a histogram of piece lengths."""
    fixed, remaining = fix_dominant_sets(histogram, capacity)
    return fixed + best_fit_decreasing(remaining, capacity)


def fix_dominant_sets(
    histogram: Mapping[int, int], capacity: int
) -> tuple[Counter[Layout], Counter[int]]:
    """Apply the Martello and Toth (1990) reduction; return the fixed layouts and remaining pieces.

    A set of up to three pieces is dominant if any other pieces that could be packed with its first
    piece fit into the space taken by the rest of the set. Some optimal packing then contains it.
    Removing pieces only removes alternatives, so the set is fixed as many times as the remaining
    piece counts allow.
    """
    remaining, fixed = +Counter(histogram), Counter()
    changed = True
    while changed:
        changed = False
        for length in sorted(remaining, reverse=True):
            while remaining[length] and (
                layout := _find_dominant_set(length, remaining, capacity)
            ):
                required = Counter(layout)
                copies = min(
                    remaining[size] // count for size, count in required.items()
                )
                remaining -= Counter(
                    {size: count * copies for size, count in required.items()}
                )
                fixed[layout] += copies
                changed = True
    return fixed, remaining


def _find_dominant_set(
    length: int, remaining: Counter[int], capacity: int
) -> Layout | None:
    free_space = capacity - length
    # The checks below need at most three pieces of each length.
    candidates = [
        size
        for size in sorted(remaining)
        if size <= free_space
        for _ in range(min(remaining[size] - (size == length), 3))
    ]
    if not candidates:
        return (length,)
    largest = candidates[-1]
    if largest == free_space:
        return (length, largest)
    if len(candidates) >= 3 and sum(candidates[:3]) <= free_space:
        return None
    # At most two more pieces fit. Pair each candidate with the largest later one that still fits.
    pairs = [
        (candidates[larger_idx], smaller)
        for smaller_idx, smaller in enumerate(candidates)
        if (larger_idx := bisect_right(candidates, free_space - smaller) - 1)
        > smaller_idx
    ]
    if all(sum(pair) <= largest for pair in pairs):
        return (length, largest)
    return (length, *pairs[-1]) if pairs[-1][0] == largest else None


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> Counter[Layout]:
    """Assign each piece, longest first, to the fullest sequence that has enough free space.

    Sequences with the same layout are filled together, so each length adds at most four layouts.
    """
    groups = [(capacity, (), sum(histogram.values()))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, layout, count = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, remaining)
            num_filled = min(remaining // per_sequence, count)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    layout + (length,) * per_sequence,
                    num_filled,
                ),
            )
            if num_filled < count:
                insort(groups, (free_space, layout, count - num_filled))
            remaining -= per_sequence * num_filled
    layouts = Counter()
    for _, layout, count in groups:
        layouts[layout] += count
    del layouts[()]
    return layouts


def _iter_placements(layouts: Counter[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield the rank range and target position for each run of equal lengths in each layout."""
    next_rank, sequence_id = Counter(), 0
    for layout, count in sorted(layouts.items(), reverse=True):
        offset = 0
        for length, run in groupby(layout):
            per_sequence = len(list(run))
            yield length, next_rank[length], next_rank[
                length
            ] + per_sequence * count, sequence_id, offset, per_sequence
            next_rank[length] += per_sequence * count
            offset += per_sequence * length
        sequence_id += count
