"""Tests for sequence packing against exhaustive search and a naive best-fit reference."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_sample_table,
    with_extra_columns,
)
from tests.llm.test_tokens import load_reference_tokenizer, encode_full_texts
from vacancylake.llm import queries
from vacancylake.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    split_into_pieces,
    fix_dominant_sets,
    pack_pieces,
    plan_layouts,
)
from vacancylake.llm.tokenizing import tokenizer_path, with_token_ids

BYTE_BPE_FILE = "byte_bpe_50k.json"


def min_sequence_count(lengths, capacity):
    @cache
    def search(idx, residuals):
        if idx == len(lengths):
            return len(residuals)
        choices = [(*residuals, capacity - lengths[idx])] + [
            (*residuals[:i], residual - lengths[idx], *residuals[i + 1 :])
            for i, residual in enumerate(residuals)
            if residual >= lengths[idx]
        ]
        return min(search(idx + 1, tuple(sorted(choice))) for choice in choices)

    return search(0, ())


def count_layout_lengths(layouts):
    return Counter(length for layout in layouts.elements() for length in layout)


def assert_contiguous(pieces, capacity):
    next_offsets = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == next_offsets[piece.sequence_id]
        next_offsets[piece.sequence_id] += piece.length
    assert max(next_offsets.values()) <= capacity and sorted(next_offsets) == list(
        range(len(next_offsets))
    )
    return len(next_offsets)


def test_dominance_reduction_preserves_optimal_sequence_count():
    rng, layout_sizes = random.Random(1), Counter()
    for _ in range(1500):
        lengths = sorted(
            (rng.randint(rng.choice([1, 5]), 20) for _ in range(8)), reverse=True
        )
        fixed, remaining = fix_dominant_sets(Counter(lengths), 24)
        assert count_layout_lengths(fixed) + remaining == Counter(lengths)
        num_sequences = fixed.total() + min_sequence_count(
            list(remaining.elements()), 24
        )
        assert num_sequences == min_sequence_count(lengths, 24)
        layout_sizes.update(map(len, fixed))
    assert layout_sizes.keys() == {1, 2, 3}


def test_histogram_best_fit_matches_naive_best_fit():
    rng = random.Random(2)
    for _ in range(200):
        lengths, loads = rng.choices(rng.sample(range(1, 51), 8), k=120), []
        for length in sorted(lengths, reverse=True):
            best_load = max(
                (load for load in loads if load + length <= 50), default=None
            )
            if best_load is not None:
                loads.remove(best_load)
            loads.append((best_load or 0) + length)
        layouts = best_fit_decreasing(Counter(lengths), 50)
        assert sorted(map(sum, layouts.elements())) == sorted(loads)
        assert count_layout_lengths(layouts) == Counter(lengths)


def test_plan_stays_small_for_billions_of_pieces():
    rng = random.Random(3)
    histogram = {length: rng.randrange(10**9) for length in range(1, 1025)}
    layouts = plan_layouts(histogram, 1024)
    assert len(layouts) < 5 * 1024
    assert sum(len(layout) * count for layout, count in layouts.items()) == sum(
        histogram.values()
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(random.Random(4), 5000),
        " a" * 15,
        " a" * 16,
        " a" * 31,
    ]
    rows = [*enumerate(texts), (None, "no id"), *[(99, "a repeated row")] * 30]
    tokenized = with_token_ids(
        documents(spark, rows, "ids", "first"), tokenizer_path(BYTE_BPE_FILE), 2
    )
    pieces = with_extra_columns(
        split_into_pieces(tokenized, 16), "offset", "row", "before"
    )
    packed = pack_pieces(pieces, 16)
    packed_rows = packed.collect()
    assert_contiguous(packed_rows, 16)
    assert collect_sorted(pack_pieces(pieces.repartition(5), 16)) == sorted(
        map(tuple, packed_rows), key=repr
    )

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    actual = defaultdict(list)
    expected = defaultdict(list)
    for piece in sorted(packed_rows, key=lambda piece: piece.piece):
        assert piece.length == 16 or piece.piece == 0
        ids = np.frombuffer(sequences[piece.sequence_id], "<u4")
        actual[piece.doc_id] += ids[piece.offset : piece.offset + piece.length].tolist()
    for (doc_id, _), ids in zip(
        rows,
        encode_full_texts(
            load_reference_tokenizer(BYTE_BPE_FILE), [text for _, text in rows]
        ),
    ):
        expected[doc_id] += [*ids, 2]
    assert actual == expected


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert queries.tokenize_and_pack(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(
            spark.createDataFrame([(0,), (17,), (None,), (3,)], "length int"), 16
        )


def test_sample_corpus_packs_close_to_lower_bound(spark, sample_dir):
    docs = read_sample_table(sample_dir, "documents")
    expected = set()
    for doc_id, ids in zip(
        docs,
        encode_full_texts(
            load_reference_tokenizer(BYTE_BPE_FILE),
            [row["text"] for row in docs.values()],
        ),
    ):
        ids = np.array([*ids, 2], "<u4")
        ends = range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.add(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed_rows = queries.best_fit_packing(spark, sample_dir).collect()
    assert sorted(piece[:5] for piece in packed_rows) == sorted(expected)
    assert (
        assert_contiguous(packed_rows, 1024)
        <= 1.01 * sum(piece.length for piece in packed_rows) / 1024
    )
