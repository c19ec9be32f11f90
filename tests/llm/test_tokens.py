"""Tests for tokenization, rANS coding and token files, with the tokenizers library as reference."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from tests.builders import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_sample_table,
)
from vacancylake.llm import queries, rans, tokenizing
from vacancylake.llm.token_files import read_token_files, write_token_files
from vacancylake.llm.tokenizing import WordEncoder, tokenizer_path

WORD_BPE_FILE = "word_bpe_49k.json"


def load_reference_tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def encode_full_texts(tokenizer, texts):
    encoded = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encoded]


def encode_by_word(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", WORD_BPE_FILE])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    rng = random.Random(1)
    tokenizer = load_reference_tokenizer(name)
    pieces = [
        *"abZéßİя東1'.,!?:;-<|>\n\t\r\u0301\xa0\x85\u2003    ",
        "'s",
        "'ll",
        "the",
        "😀",
    ]
    pieces += [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ][:2]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(pieces, k=rng.randrange(25))) for _ in range(5000)
    ]
    encoder = WordEncoder(tokenizer)
    expected = encode_full_texts(tokenizer, texts)
    assert (
        encode_by_word(encoder, texts[:3000]) + encode_by_word(encoder, texts[3000:])
        == expected
    )
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 0)
    assert encode_by_word(encoder, texts) == expected
    assert encode_by_word(encoder, [None, ""]) == [[], []]


def test_encoding_leaves_environment_variables_unchanged(monkeypatch):
    monkeypatch.setenv("RAYON_NUM_THREADS", "7")
    monkeypatch.delenv("TOKENIZERS_PARALLELISM", raising=False)
    env_before = dict(os.environ)
    encode_by_word(
        WordEncoder(load_reference_tokenizer(WORD_BPE_FILE)), EDGE_CASE_TEXTS
    )
    assert dict(os.environ) == env_before


@pytest.mark.parametrize("as_text", [False, True])
def test_special_token_literal_maps_to_its_id_unless_encoded_as_text(spark, as_text):
    docs = documents(spark, [(1, "a <|endoftext|> b")])
    tokenizer_file = tokenizer_path("byte_bpe_50k.json")
    ids = np.frombuffer(
        tokenizing.with_token_ids(docs, tokenizer_file, 2, as_text).first().ids, "<u4"
    )
    assert (len(ids), 50256 in ids) == ((10, False) if as_text else (5, True))


def test_context_dependent_tokenizer_falls_back_to_full_text_encoding():
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    assert encode_by_word(WordEncoder(tokenizer), EDGE_CASE_TEXTS) == encode_full_texts(
        tokenizer, EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize(
    "count", [1, 63, 64, 65, rans.BLOCK_IDS, 2 * rans.BLOCK_IDS + 1]
)
@pytest.mark.parametrize("vocabulary", [1, 3, 300_000])
def test_rans_round_trips_arbitrary_ids(count, vocabulary):
    ids = (np.random.default_rng(count).zipf(1.2, count) % vocabulary).astype("<u4")
    table = rans.FrequencyTable.of(ids)
    blocks = rans.encode(ids, table)
    restored_table = rans.FrequencyTable.from_bytes(table.to_bytes())
    assert np.array_equal(rans.decode(blocks, restored_table), ids)


def test_rans_blocks_are_near_entropy_independently_decodable_and_checksummed():
    ids = np.random.default_rng(0).geometric(0.01, 3 * rans.BLOCK_IDS).astype("<u4")
    table = rans.FrequencyTable.of(ids)
    counts = np.unique(ids, return_counts=True)[1]
    blocks = rans.encode(ids, table)
    entropy_bytes = -(counts * np.log2(counts / len(ids))).sum() / 8
    assert (
        sum(len(block.words + block.checkpoint) for block in blocks)
        < 1.02 * entropy_bytes
    )
    assert np.array_equal(rans.decode(blocks[2:], table), ids[2 * rans.BLOCK_IDS :])
    # Deliberately corrupt the block to trigger a checksum failure.
    with pytest.raises(ValueError, match="checksum"):
        rans.decode([blocks[0]._replace(words=bytes(4) + blocks[0].words[4:])], table)


def test_edge_case_documents_round_trip_through_token_files_in_order(
    spark, tmp_path, small_pieces
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        make_random_text(rng, 60_000),
        *(make_random_text(rng, 30) for _ in range(100)),
    ]
    rows = [
        (None, "no id"),
        *zip(range(-5, 10**6, 7), texts),
        (2**62, "twice"),
        (2**62, "twice"),
    ]
    docs = documents(spark, rng.sample(rows, len(rows)), "tie", "part", "ids")
    write_token_files(
        docs, str(tmp_path), tokenizer_path(WORD_BPE_FILE), end_id=1, segment_ids=500
    )

    stored = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    expected = [
        [*ids, 1]
        for ids in encode_full_texts(
            load_reference_tokenizer(WORD_BPE_FILE), [text for _, text in rows]
        )
    ]
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in rows]
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in stored] == expected
    assert [row.start + row.n_tokens for row in stored] == np.cumsum(
        [*map(len, expected)]
    ).tolist()
    assert len(list(Path(tmp_path, "segments").glob("*.parquet"))) > 1


def test_empty_input_writes_empty_dataset(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_path(WORD_BPE_FILE), end_id=1
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()


def test_sample_corpus_token_metadata_matches_reference_tokenizer(spark, sample_dir):
    docs = sorted(read_sample_table(sample_dir, "documents").items())
    expected, start = [], 0
    for (doc_id, _), ids in zip(
        docs,
        encode_full_texts(
            load_reference_tokenizer(WORD_BPE_FILE), [row["text"] for _, row in docs]
        ),
    ):
        expected.append(
            (doc_id, start, len(ids) + 1, zlib.crc32(np.array([*ids, 1], "<u4")))
        )
        start += len(ids) + 1
    assert sorted(collect_sorted(queries.token_files(spark, sample_dir))) == expected
