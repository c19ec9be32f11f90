"""SentencePiece encoding and decoding implemented with the tokenizers library.

The model file is parsed here and rebuilt from tokenizers components: the normalizer, the whitespace
marker, the unigram scores or the BPE merges derived from the scores, and byte fallback. The
SentencePiece library itself is only used to verify the token ids.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers, pre_tokenizers

from vacancylake.llm.tasks import (
    from_bytes,
    offsets,
    distribute_library,
    to_bytes,
    with_text_columns,
)
from vacancylake.llm.tokenizing import WordEncoder, broadcast_file, word_bounds

WORD_START_MARKER = "▁"

# Field numbers and enum values from the public sentencepiece_model.proto.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_UNIGRAM, _BPE = 1, 2
_NORMAL = 1
_UNKNOWN = 2
_CONTROL = 3
_USER_DEFINED = 4
_UNUSED = 5
_BYTE = 6


def with_piece_ids(
    docs: DataFrame, model_file: str, verify: bool = True, threads: int = 2
) -> DataFrame:
    """Add ``ids``, the token ids of each full text, using ``threads`` threads per task.

    ``verify`` also adds ``parity`` (the ids match the SentencePiece library's) and ``round_trip``
    (the ids decode to the original text). Normalization or a literal word-start marker can make
    ``round_trip`` false. Null text is treated as empty and produces no ids. All rows and columns
    are preserved, except that existing columns with the output names are replaced.
    """
    model_broadcast = broadcast_file(docs.sparkSession, model_file)

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        codec = _load_codec(model_broadcast.value, threads)
        texts = texts.fill_null("").cast(pa.string())
        ids = codec.encode(texts)
        if not verify:
            return {"ids": ids}
        round_trip = pc.equal(codec.decode(ids), texts)
        return {
            "ids": ids,
            "parity": codec.has_parity(texts, ids),
            "round_trip": round_trip,
        }

    check_fields = {"parity": "boolean", "round_trip": "boolean"} if verify else {}
    return with_text_columns(docs, encode, {"ids": "array<int>", **check_fields})


def with_decoded_text(encoded_df: DataFrame, model_file: str) -> DataFrame:
    """Decode the ``ids`` array into the ``text`` column.

    Null arrays decode to an empty string and control pieces are skipped. Null or out-of-vocabulary
    ids are treated as unknown, and each invalid UTF-8 byte is replaced with U+FFFD.
    """
    distribute_library(encoded_df.sparkSession)
    model_broadcast = broadcast_file(encoded_df.sparkSession, model_file)
    decode_udf = F.arrow_udf(
        lambda ids: _load_codec(model_broadcast.value, 1).decode(ids), "string"
    )
    return encoded_df.withColumn("text", decode_udf("ids"))


@lru_cache(maxsize=1)
def _load_codec(content: bytes, threads: int) -> PieceCodec:
    return PieceCodec(content, threads)


class Piece(NamedTuple):
    text: str
    score: float
    kind: int

    @property
    def is_continuation(self) -> bool:
        """Whether this piece represents a UTF-8 continuation byte."""
        return self.kind == _BYTE and self.text[3] in "89AB"


class PieceCodec:
    """Codec for unigram and BPE models with word-start markers; others raise ``ValueError``."""

    def __init__(self, content: bytes, threads: int = 1) -> None:
        self._content, self._threads = content, threads
        fields = list(read_protobuf_fields(content))
        self._pieces = [
            _parse_piece(value)
            for field_number, value in fields
            if field_number == _PIECES
        ]
        self._trainer = dict(read_protobuf_fields(dict(fields).get(_TRAINER, b"")))
        self._rules = dict(read_protobuf_fields(dict(fields).get(_NORMALIZER, b"")))
        self._unknown = [piece.kind for piece in self._pieces].index(_UNKNOWN)
        self._is_control = np.array([piece.kind == _CONTROL for piece in self._pieces])
        self._is_continuation = np.array(
            [piece.is_continuation for piece in self._pieces]
        )
        if (
            self._trainer.get(_MODEL_TYPE, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or self._trainer.get(_SPACE_AS_SUFFIX)
            or not self._rules.get(_ESCAPE_SPACES, True)
        ):
            raise ValueError(
                "Only unigram and BPE models that mark word starts are supported."
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts into lists of token ids. The texts must not be null."""
        if self._normalizer is not None:
            texts = pa.array(
                map(self._normalizer.normalize_str, texts.to_pylist()), pa.string()
            )
        if self._rules.get(_DUMMY_PREFIX, True):
            prefixed = pc.binary_join_element_wise("", texts, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        ids, bounds = self._encoder.encode(texts)
        return pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int32))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode lists of token ids into texts."""
        flat_ids = ids.flatten().fill_null(self._unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self._pieces)), flat_ids, self._unknown
        )
        bounds = offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        # A control piece terminates a UTF-8 sequence, so a continuation byte after it is invalid.
        after_control = np.flatnonzero(self._is_control[flat_ids[:-1]]) + 1
        leading_indices = [
            after_control[self._is_continuation[flat_ids[after_control]]]
        ]
        for start, end in pairwise(bounds):
            leading_indices.append(
                start + np.arange(self._count_openers(flat_ids[start:end]))
            )
        flat_ids[np.concatenate(leading_indices)] += len(self._pieces)
        data, piece_bounds = to_bytes(self._surfaces.take(flat_ids))
        texts = from_bytes(data, piece_bounds[bounds])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [re.sub("[\udc80-\udcff]", "\ufffd", text) for text in escaped]
            )

    def has_parity(self, texts: pa.Array, ids: pa.ListArray) -> pa.Array:
        """Return whether the SentencePiece library produces the same ids for each full text."""
        ids_per_text = np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])
        pairs = zip(texts.to_pylist(), ids_per_text)
        return pa.array(
            [
                self._library.encode(text) == text_ids.tolist()
                for text, text_ids in pairs
            ]
        )

    def _count_openers(self, ids: np.ndarray) -> int:
        """Count the pieces at the start of a text whose leading space is stripped."""
        collapse_spaces = self._rules.get(_SQUEEZE_SPACES, True)
        if not (collapse_spaces or self._rules.get(_DUMMY_PREFIX, True)):
            return 0
        for count, piece_id in enumerate(ids, 1):
            piece = self._pieces[piece_id]
            if piece.kind != _CONTROL and not (
                collapse_spaces and piece.text == WORD_START_MARKER
            ):
                return count
        return len(ids)

    @cached_property
    def _surfaces(self) -> pa.Array:
        """The decoded bytes of every piece, followed by the start-of-text variant of each."""

        def decode_piece(piece: Piece, strip_prefix: str) -> bytes:
            if piece.kind == _BYTE:
                return bytes.fromhex(
                    "ff" if strip_prefix and piece.is_continuation else piece.text[3:5]
                )
            if piece.kind == _UNKNOWN:
                return self._trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
            text = (
                "" if piece.kind == _CONTROL else piece.text.removeprefix(strip_prefix)
            )
            return text.replace(WORD_START_MARKER, " ").encode()

        return pa.array(
            [
                decode_piece(piece, prefix)
                for prefix in ("", WORD_START_MARKER)
                for piece in self._pieces
            ]
        )

    @cached_property
    def _library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _normalizer(self) -> normalizers.Normalizer | None:
        steps = []
        if character_map := self._rules.get(_CHARACTER_MAP):
            steps.append(normalizers.Precompiled(character_map))
        if self._rules.get(_SQUEEZE_SPACES, True):
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(r"\A | \z"), ""))
        return normalizers.Sequence(steps) if steps else None

    @cached_property
    def _encoder(self) -> WordEncoder:
        tokenizer = Tokenizer(self._model())
        tokenizer.pre_tokenizer = pre_tokenizers.Metaspace(
            WORD_START_MARKER, "never", split=False
        )
        texts_by_kind = {
            kind: [
                piece.text.replace(WORD_START_MARKER, " ")
                for piece in self._pieces
                if piece.kind == kind
            ]
            for kind in (_NORMAL, _USER_DEFINED)
        }
        tokenizer.add_tokens(
            [
                AddedToken(text, normalized=False)
                for text in texts_by_kind[_USER_DEFINED]
            ]
        )
        data, bounds = to_bytes(pa.array(texts_by_kind[_NORMAL], pa.string()))
        no_multiword_pieces = len(word_bounds(data, bounds)) == len(bounds)
        # Without byte fallback, unknown characters in adjacent words would fuse into one piece.
        by_word = no_multiword_pieces and bool(self._trainer.get(_BYTE_FALLBACK))
        return WordEncoder(tokenizer, self._threads, by_word)

    def _model(self) -> models.Model:
        byte_fallback = bool(self._trainer.get(_BYTE_FALLBACK))
        # Pre-tokenized text contains no spaces, so prefixing a token with one stops it matching.
        tokens = [
            (
                f" {piece.text}"
                if piece.kind in (_UNKNOWN, _CONTROL, _UNUSED)
                else piece.text
            )
            for piece in self._pieces
        ]
        scores = {
            piece.text: piece.score for piece in self._pieces if piece.kind == _NORMAL
        }
        if self._trainer.get(_MODEL_TYPE, _UNIGRAM) == _UNIGRAM:
            # Encoding a literal "<0x00>" character by character must always outscore the byte piece.
            penalty = min(scores.values()) * len("<0x00>") - 1
            vocabulary = [(token, scores.get(token, penalty)) for token in tokens]
            return models.Unigram(vocabulary, self._unknown, byte_fallback)

        # SentencePiece breaks ties leftmost first. Preferring the longer left side matches that.
        merges = sorted(
            (-score, -split_at, text[:split_at], text[split_at:])
            for text, score in scores.items()
            for split_at in range(1, len(text))
            if text[:split_at] in scores and text[split_at:] in scores
        )
        return models.BPE(
            {token: token_id for token_id, token in enumerate(tokens)},
            [(left, right) for _, _, left, right in merges],
            unk_token=tokens[self._unknown],
            fuse_unk=True,
            byte_fallback=byte_fallback,
        )


def _parse_piece(message: bytes) -> Piece:
    fields = dict(read_protobuf_fields(message))
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(fields[_TEXT].decode(), score, fields.get(_KIND, _NORMAL))


def read_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs, with varints as integers and other values as bytes."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield field_number, value


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value, shift = 0, 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1
