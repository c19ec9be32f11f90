"""Parity tests between PieceCodec and the SentencePiece library."""

import random
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.builders import by
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_random_text
from vacancylake.llm import queries
from vacancylake.llm.sentence_pieces import (
    PieceCodec,
    with_decoded_text,
    with_piece_ids,
)
from vacancylake.llm.tokenizing import WordEncoder, tokenizer_path


@pytest.fixture(scope="module")
def model_file():
    return tokenizer_path("piece_bpe_32k.model")


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(number, value):
    if isinstance(value, float):
        return encode_varint(number * 8 + 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(number * 8) + encode_varint(value)
    return encode_varint(number * 8 + 2) + encode_varint(len(value)) + value


def make_unigram_model(byte_fallback, normalizer, model_type=1):
    """Build a serialized model proto with a small vocabulary and arbitrary scores."""
    rng = random.Random(0)
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)]
    pieces += [(f"<0x{byte:02X}>", 0.0, 6) for byte in range(256 * byte_fallback)]
    texts = [*"▁abcs<>.é", "▁a", "ab", "bc", "abc", "▁ab", "ca", "cab", "▁é"]
    pieces += [(text, -rng.uniform(2, 9), 1) for text in texts]
    serialized_pieces = (
        field(1, text.encode()) + field(2, score) + field(3, piece_type)
        for text, score, piece_type in pieces
    )
    trainer_spec = field(3, model_type) + field(35, byte_fallback)
    return (
        b"".join(field(1, piece) for piece in serialized_pieces)
        + field(2, trainer_spec)
        + field(3, normalizer)
    )


def assert_matches_sentencepiece(model_proto, texts):
    codec = PieceCodec(model_proto)
    reference = SentencePieceProcessor(model_proto=model_proto)
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == reference.encode(texts, num_threads=1)
    assert codec.decode(ids).to_pylist() == [
        reference.decode(text_ids) for text_ids in ids.to_pylist()
    ]


def test_bpe_model_matches_sentencepiece(model_file):
    rng = random.Random(1)
    pieces = [
        *"aabetZéя東1'.,!-=*<>\n\t▁😀",
        " ",
        " ",
        " ",
        "    ",
        "the",
        "ing",
        "....",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(5000)]
    runs = [character * length for character in " a.=-" for length in range(50)]
    assert_matches_sentencepiece(
        Path(model_file).read_bytes(), EDGE_CASE_TEXTS[1:] + texts + runs
    )


@pytest.mark.parametrize("byte_fallback", [0, 1])
@pytest.mark.parametrize("rules", ["squeezed", "untouched", "nfkc"])
def test_unigram_model_matches_sentencepiece(byte_fallback, rules):
    normalizer = {"squeezed": b"", "untouched": field(3, 0) + field(4, 0)}.get(rules)
    if rules == "nfkc":
        normalizer = SentencePieceNormalizer(
            rule_name="nmt_nfkc",
            add_dummy_prefix=True,
            escape_whitespaces=True,
            remove_extra_whitespaces=True,
        ).serialized_normalizer_spec()
    rng = random.Random(2)
    pieces = [*"aabbcc  .éａ東\n", "<s>"]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(1000)]
    assert_matches_sentencepiece(make_unigram_model(byte_fallback, normalizer), texts)


def test_decoding_arbitrary_ids_matches_sentencepiece(model_file):
    rng = random.Random(3)
    model_proto = Path(model_file).read_bytes()
    id_lists = [
        [rng.choice([0, 1, 2, rng.randrange(400)]) for _ in range(n % 6)]
        for n in range(3000)
    ]
    decoded = PieceCodec(model_proto).decode(pa.array(id_lists, pa.list_(pa.int32())))
    reference = SentencePieceProcessor(model_proto=model_proto)
    assert decoded.to_pylist() == [reference.decode(ids) for ids in id_lists]


def test_rejects_unsupported_model_type():
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceCodec(make_unigram_model(0, b"", model_type=4))


def test_edge_case_documents_round_trip(spark, model_file):
    texts = [*EDGE_CASE_TEXTS, make_random_text(random.Random(4), 100_000)]
    encoded = with_piece_ids(
        documents(spark, enumerate(texts), "ids", "parity"), model_file
    )
    rows = by(with_decoded_text(encoded.drop("text"), model_file), "doc_id")
    assert [rows[doc_id].text for doc_id in range(len(texts))] == [
        text or "" for text in texts
    ]
    assert all(row.parity is True and row.round_trip for row in rows.values())


def test_handles_duplicate_rows_invalid_ids_and_empty_input(spark, model_file):
    encoded_rows = with_piece_ids(
        documents(spark, [(None, "a▁b")] * 2), model_file
    ).collect()
    assert [(row.parity, row.round_trip) for row in encoded_rows] == [(True, False)] * 2
    invalid_ids_df = spark.createDataFrame(
        [(None,), ([None, -1, 10**6],)], "ids array<int>"
    )
    assert [
        row.text for row in with_decoded_text(invalid_ids_df, model_file).collect()
    ] == ["", " ⁇ " * 3]
    assert with_piece_ids(documents(spark, []), model_file, verify=False).isEmpty()


def test_sample_corpus_passes_parity_and_round_trip_checks(spark, sample_dir):
    check_counts = (
        queries.sentence_pieces(spark, sample_dir)
        .groupBy("parity", "round_trip")
        .count()
    )
    assert list(map(tuple, check_counts.collect())) == [(True, True, 1000)]


def test_uncached_words_are_encoded_in_multithreaded_batch(model_file, monkeypatch):
    batched_words = []
    original_encode = WordEncoder._encode_whole

    def encode_spy(encoder, texts):
        batched_words.extend(texts)
        return original_encode(encoder, texts)

    monkeypatch.setattr(WordEncoder, "_encode_whole", encode_spy)
    model_proto = Path(model_file).read_bytes()
    texts = ["plain words and 42"]
    ids = PieceCodec(model_proto, threads=2).encode(pa.array(texts))
    assert {" plain", " words", " and", " 42"} <= set(batched_words)
    assert ids.to_pylist() == SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )
