"""Tokenize full texts with the Hugging Face ``tokenizers`` library.

Each text's token ids are packed into one binary value of little-endian unsigned 32-bit integers.
Spark can shuffle, slice and checksum binary values far more cheaply than arrays.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from vacancylake.llm.tasks import from_bytes, offsets, to_bytes, with_text_columns

ID_TYPE = np.dtype("<u4")

# A worker clears its word cache once the cached words and token ids exceed this size.
CACHE_BYTES = 64 << 20

_WORDS_PER_CALL = 2048
_EMPTY_WORDS = pa.array([], pa.binary())
_EMPTY_IDS = pa.array([], pa.list_(pa.uint32()))

# A word boundary lies between two bytes whose flags share a bit: before a space that follows a
# visible character, and before punctuation or a newline that follows an ASCII letter.
_SPACE, _STOP = 1, 2
_FLAGS_BEFORE = bytes(
    _SPACE * (32 < b < 127) | _STOP * bytes([b]).isalpha() for b in range(256)
)
_FLAGS_AFTER = bytes(
    _SPACE * (b == 32) | _STOP * (b in b"\n!,.:;?") for b in range(256)
)

# Latin, Greek and Cyrillic letters.
_LETTERS = [letter for letter in map(chr, range(0x530)) if letter.isalpha()]

_PROBE_TEXT = "It's a test, isn't it?  We'll see: 12 345.6\n\n camelCase\tÜber été; «да» 東京... <b>OK!  "


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Read a tokenizer file on the driver and broadcast it to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def with_token_ids(
    docs: DataFrame, tokenizer_file: str, end_id: int, specials_as_text: bool = False
) -> DataFrame:
    """Add an ``ids`` column with each text's token ids followed by ``end_id``.

    Null texts are treated as empty, and the tokenizer adds no special tokens. A special token that
    appears literally in a text is encoded as that token's id (the library default), or as ordinary
    text if ``specials_as_text`` is set.
    """
    tokenizer_bc = broadcast_file(docs.sparkSession, tokenizer_file)

    def encode(texts: pa.Array) -> dict[str, pa.Array]:
        ids, id_offsets = encode_documents(
            tokenizer_bc.value, texts, end_id, specials_as_text
        )
        return {"ids": from_bytes(ids, id_offsets)}

    return with_text_columns(docs, encode, {"ids": "binary"})


def encode_documents(
    definition: bytes, texts: pa.Array, end_id: int, specials_as_text: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids, with ``end_id`` after each text, and the per-text offsets."""
    ids, id_offsets = _encoder(definition, specials_as_text).encode(texts)
    return np.insert(ids, id_offsets[1:], end_id), id_offsets + np.arange(
        len(id_offsets)
    )


@lru_cache(maxsize=1)
def _encoder(definition: bytes, specials_as_text: bool) -> WordEncoder:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    tokenizer.encode_special_tokens = specials_as_text
    return WordEncoder(tokenizer)


def word_bounds(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of words in UTF-8 texts. Each word includes its leading delimiter."""
    raw = content.tobytes()
    left_flags = np.frombuffer(raw.translate(_FLAGS_BEFORE), np.uint8).copy()
    right_flags = np.frombuffer(raw.translate(_FLAGS_AFTER), np.uint8)
    # There are no whitespace characters between U+00C0 and U+07FF.
    left_flags[1:] |= ((content[:-1] >= 0xC3) & (content[:-1] <= 0xDF)) * np.uint8(
        _SPACE
    )
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = left_flags[:-1] & right_flags[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


class WordEncoder:
    """Tokenizer wrapper that encodes each distinct word once and caches the result.

    Most tokenizers never merge across word boundaries, and most words in a corpus are repeats. The
    encoder falls back to full-text encoding if the tokenizer has non-special added tokens, if
    word-level encoding of a probe text gives different ids, or if ``by_word=False``. Texts that
    contain a special token are always encoded in full.
    """

    def __init__(
        self, tokenizer: Tokenizer, threads: int = 1, by_word: bool = True
    ) -> None:
        self._tokenizer = tokenizer
        self._threads = threads
        self._words, self._ids = _EMPTY_WORDS, _EMPTY_IDS
        # Only batch encoding is multithreaded, so disable the plain-word fast path when threads > 1.
        self._spelling = {} if threads > 1 else self._find_spelling()
        self._plain = frozenset(map(chr, self._spelling)) - {" "}
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._specials = "|".join(re.escape(token.content) for token in added_tokens)
        self._by_word = (
            by_word
            and all(token.special for token in added_tokens)
            and [self._encode_words(pa.array([_PROBE_TEXT]))[0].tolist()]
            == self._encode_whole([_PROBE_TEXT])
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        if not self._by_word:
            return _flatten_ids(
                _to_list_array(self._encode_whole(texts.fill_null("").to_pylist()))
            )
        ids, id_offsets = self._encode_words(texts)
        if not self._specials:
            return ids, id_offsets
        has_special = pc.match_substring_regex(texts, self._specials).fill_null(False)
        if not has_special.true_count:
            return ids, id_offsets
        fallback_ids = _to_list_array(
            self._encode_whole(texts.filter(has_special).to_pylist())
        )
        combined = pa.concat_arrays(
            [pa.ListArray.from_arrays(id_offsets, ids), fallback_ids]
        )
        indices = np.arange(len(texts))
        indices[has_special.to_numpy(zero_copy_only=False)] = np.arange(
            len(texts), len(combined)
        )
        return _flatten_ids(combined.take(indices))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        content, text_offsets = to_bytes(texts)
        word_offsets = word_bounds(content, text_offsets)
        words = from_bytes(content, word_offsets).dictionary_encode()
        ids = self._look_up(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return ids.values.to_numpy().astype(ID_TYPE, copy=False), id_offsets.astype(
            np.int64
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > CACHE_BYTES:
            self._words, self._ids = _EMPTY_WORDS, _EMPTY_IDS
        query_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(query_indices >= 0)
        cache_indices = np.full(len(words), -1)
        cache_indices[query_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        new_ids = [
            self._encode_new(
                new_words[start : start + _WORDS_PER_CALL].cast(pa.string()).to_pylist()
            )
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _encode_new(self, words: list[str]) -> pa.ListArray:
        """Encode uncached words. Plain-letter words need no pre-tokenization, so call the model directly."""
        plain_mask = [
            self._plain.issuperset(word.removeprefix(" ") or word) for word in words
        ]
        fallback_ids = iter(
            self._encode_whole(
                [word for word, is_plain in zip(words, plain_mask) if not is_plain]
            )
        )
        tokenize = self._tokenizer.model.tokenize
        char_map = self._spelling
        return _to_list_array(
            [
                (
                    [token.id for token in tokenize(word.translate(char_map))]
                    if is_plain
                    else next(fallback_ids)
                )
                for word, is_plain in zip(words, plain_mask)
            ]
        )

    def _encode_whole(self, texts: list[str]) -> list[list[int]]:
        with _limit_threads(self._threads):
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        return [encoding.ids for encoding in encodings]

    def _find_spelling(self) -> dict[int, str]:
        """Map the leading space and each letter that never splits a word to its pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer

        def preprocess(text: str) -> list[str]:
            text = text if normalizer is None else normalizer.normalize_str(text)
            return (
                [text]
                if pre_tokenizer is None
                else [p for p, _ in pre_tokenizer.pre_tokenize_str(text)]
            )

        if preprocess("aa") != ["aa"] or len(space_parts := preprocess(" aa")) != 1:
            return {}
        letter_parts = {letter: preprocess(f"a{letter}a") for letter in _LETTERS}
        char_map = {
            ord(letter): parts[0][1:-1]
            for letter, parts in letter_parts.items()
            if len(parts) == 1
        }
        return {ord(" "): space_parts[0].removesuffix("aa"), **char_map}


@contextmanager
def _limit_threads(threads: int) -> Iterator[None]:
    """Limit ``tokenizers`` parallelism so that each task does not start one thread per core.

    This can only be configured through environment variables. They are restored on exit because
    Python workers are reused across tasks.
    """
    overrides = {
        "TOKENIZERS_PARALLELISM": str(threads > 1).lower(),
        "RAYON_NUM_THREADS": str(threads),
    }
    original_env = {name: os.environ[name] for name in overrides if name in os.environ}
    os.environ.update(overrides)
    try:
        yield
    finally:
        for name in overrides:
            del os.environ[name]
        os.environ.update(original_env)


def _to_list_array(ids: list[list[int]]) -> pa.ListArray:
    id_offsets = offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
    flat_ids = np.fromiter(chain.from_iterable(ids), np.uint32, id_offsets[-1])
    return pa.ListArray.from_arrays(id_offsets.astype(np.int32), flat_ids)


def _flatten_ids(ids: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    return ids.values.to_numpy().astype(ID_TYPE), ids.offsets.to_numpy().astype(
        np.int64
    )
