"""Score texts with a log-bilinear language model trained on the full corpus.

Exact counts for every word are stored in a table that grows with the corpus and stays on the
cluster. A word's probability is its smoothed unigram probability, multiplied by the network's
context-dependent factor for its symbol. The most frequent words each have a dedicated symbol; the
rest share symbols by suffix hash. All out-of-vocabulary words map to a single unknown outcome whose
probability is independent of context. The probabilities of these outcomes sum to 1.

Each task trains a replica of the network on its own texts, and the replicas are averaged several
times per epoch (iterative parameter mixing; McDonald, Hall and Mann 2010).
"""

from __future__ import annotations

import copy
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacancylake.llm.bilinear import VOCAB_SIZE, Network, UnigramPriors, build_contexts
from vacancylake.llm.tasks import (
    tree_reduce_partitions,
    distribute_library,
    to_bytes,
    sanitized_text,
)
from vacancylake.llm.words import (
    WordDelimiters,
    WordBatch,
    word_counts,
    iter_word_batches,
)
from vacancylake.runtime import stage

WORD_DELIMITERS = WordDelimiters(spaces=b" \t\n\v\f\r")

# Additive smoothing: the pseudocount added to every outcome.
SMOOTHING = 0.1

# End-of-text token. It cannot collide with a real word.
END_TOKEN = ""

# Limits on the number and byte length of the words broadcast with the network. Counts for all
# other words are looked up with a join.
MAX_COMMON_WORDS = 1 << 18
MAX_COMMON_WORD_BYTES = 64

# Words without a dedicated symbol are hashed by their last three bytes. The bucket count is prime.
SUFFIX_BUCKETS = 8191

AVERAGING_ROUNDS = 4

# Approximate number of tokens needed to justify training and transferring a network replica.
_TOKENS_PER_COPY = 500_000


@dataclass(frozen=True)
class Lexicon:
    """The subset of the corpus vocabulary that is broadcast to tasks.

    Attributes:
        words, uses: The most frequent words and their counts, in descending order of count.
        own_symbols: The dedicated symbols of the leading entries in ``words``.
        ending_symbols: The symbol for each suffix bucket, used for all other words.
    """

    words: pa.StringArray
    uses: np.ndarray
    own_symbols: np.ndarray
    ending_symbols: np.ndarray
    priors: UnigramPriors

    def read(self, words: WordBatch) -> Tokens:
        """Encode a batch of words as tokens, appending an end token to each text."""
        spellings = pa.concat_arrays([words.spellings, pa.array([END_TOKEN])])
        codes = np.insert(words.codes, words.bounds[1:], len(words.spellings))
        indices = (
            pc.index_in(spellings, self.words).fill_null(len(self.words)).to_numpy()
        )
        symbols = self.ending_symbols[_hash_suffixes(spellings)]
        has_own_symbol = indices < len(self.own_symbols)
        symbols[has_own_symbol] = self.own_symbols[indices[has_own_symbol]]
        bounds = words.bounds + np.arange(len(words.bounds))
        counts = np.append(self.uses, 0)[indices]
        return Tokens(spellings, counts, codes, symbols[codes], bounds)


@dataclass(frozen=True)
class Tokens:
    """Dictionary-encoded tokens.

    ``codes`` index into ``spellings``. ``uses`` holds the corpus count of each spelling, or 0 if it
    is not a common word.
    """

    spellings: pa.StringArray
    uses: np.ndarray
    codes: np.ndarray
    symbols: np.ndarray
    bounds: np.ndarray

    @property
    def contexts(self) -> np.ndarray:
        return build_contexts(self.symbols, self.bounds)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``counts`` has one ``(word, uses)`` row per distinct token. ``tokens`` and ``types`` are the
    total and distinct numbers of training tokens.
    """

    counts: DataFrame
    tokens: int
    types: int
    lexicon: Lexicon
    network: Network

    @property
    def unknown_score(self) -> float:
        """The log10 probability of the unknown word."""
        return math.log10(SMOOTHING / (self.tokens + SMOOTHING * (self.types + 1)))


def fit_language_model(
    docs: DataFrame, epochs: int = 1, mixes: int = AVERAGING_ROUNDS
) -> LanguageModel:
    """Count all tokens in the ``text`` column and train on them for ``epochs`` epochs.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Null
    texts are treated as empty. Rows are not deduplicated, and other columns are ignored. Empty
    input gives a model whose only outcome is the unknown word, with probability 1.
    """
    texts = docs.select(F.lit("").alias("lang"), sanitized_text().alias("text"))
    end_token_count = texts.agg(F.lit(END_TOKEN), F.count("*").alias("uses")).where(
        "uses > 0"
    )
    counts = stage(
        word_counts(texts, WORD_DELIMITERS).drop("lang").union(end_token_count),
        "word-counts",
    )
    num_tokens, num_types = counts.agg(
        F.zeroifnull(F.sum("uses")), F.count("*")
    ).first()
    lexicon = _build_lexicon(counts, num_tokens)
    network = Network.untrained()

    sc = docs.sparkSession.sparkContext
    round_bucket = F.pmod(F.xxhash64("text"), F.lit(mixes))
    lexicon_bc = sc.broadcast(lexicon)
    for round_idx in range(epochs * mixes if num_tokens else 0):
        round_texts = docs.where(round_bucket == round_idx % mixes).select(
            sanitized_text().alias("text")
        )
        network_bc = sc.broadcast(network)
        train_fn = partial(_train_partition, lexicon_bc, network_bc, round_idx)
        num_replicas = math.ceil(num_tokens / mixes / _TOKENS_PER_COPY)
        network, _ = tree_reduce_partitions(
            round_texts.coalesce(num_replicas), train_fn, _average_networks
        )
        network_bc.destroy()
    lexicon_bc.destroy()
    return LanguageModel(counts, num_tokens, num_types, lexicon, network)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each row's full text and return ``(doc_id, n_tokens, n_known, base_score, score)``.

    ``score`` is the text's log10 probability, ``base_score`` is its unigram log10 probability, and
    ``n_known`` is the number of its tokens seen in training. A null or empty text contains only the
    end token. Duplicate rows and rows with null ids are preserved. Other columns are ignored.
    """
    sum_fields = "n_tokens bigint, n_known bigint, weight double, gain double"
    schema = (
        f"doc_id bigint, {sum_fields}, rare array<struct<word: string, gain: float>>"
    )
    scored = _predicted(docs, model, _aggregate_text_scores, schema)
    scored = stage(
        scored.withColumn("row", F.monotonically_increasing_id()), "text-scores"
    )

    rare_word_totals = (
        scored.select("row", F.inline("rare"))
        .join(model.counts.hint("merge"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(_log_count_weight(F.col("uses"))).alias("rare_weight"),
            F.sum("gain").alias("rare_gain"),
        )
    )
    all_unknown_score = F.col("n_tokens") * model.unknown_score
    base_score = all_unknown_score + F.col("weight") + F.zeroifnull("rare_weight")
    return scored.join(rare_word_totals.hint("merge"), "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("gain") + F.zeroifnull("rare_gain")).alias("score"),
    )


def score_tokens(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each token of each row and return ``(doc_id, position, token, base_score, score)``.

    Token scores sum to the scores from ``score_texts`` and show where surprisal is high in a text.
    Positions are zero-based, and the last token of each text is ``END_TOKEN``. Nulls, empty texts
    and duplicates are handled as in ``score_texts``. Only tokens that are not common words are
    shuffled.
    """
    schema = "doc_id bigint, position bigint, word string, uses bigint, gain double"
    tokens = stage(_predicted(docs, model, _build_token_rows, schema), "token-scores")
    rare_tokens = (
        tokens.where("uses = 0")
        .drop("uses")
        .join(model.counts.hint("merge"), "word", "left")
    )
    tokens_with_counts = tokens.where("uses > 0").unionByName(rare_tokens)
    base_score = model.unknown_score + _log_count_weight(F.zeroifnull("uses"))
    return tokens_with_counts.select(
        "doc_id",
        "position",
        F.col("word").alias("token"),
        base_score.alias("base_score"),
        (base_score + F.when(F.isnotnull("uses"), F.col("gain")).otherwise(0)).alias(
            "score"
        ),
    )


def _log_count_weight(uses: Column) -> Column:
    """Return a word's unigram log10 probability relative to that of the unknown word."""
    return F.log10(uses / SMOOTHING + 1)


def _build_lexicon(counts: DataFrame, tokens: int) -> Lexicon:
    # Few words can reach this frequency threshold, which keeps the sort small.
    is_frequent = F.col("uses") >= tokens // (64 * MAX_COMMON_WORDS)
    is_short = F.octet_length("word") <= MAX_COMMON_WORD_BYTES
    ranked = counts.where(is_frequent & is_short).orderBy(F.desc("uses"), "word")
    common = ranked.limit(MAX_COMMON_WORDS).toArrow()
    words = common["word"].combine_chunks()
    frequencies = common["uses"].to_numpy()

    suffix_hex = F.hex(F.substring(F.col("word").cast("binary"), -3, 3))
    suffix_bucket = (
        F.conv(F.concat(F.lit("0"), suffix_hex), 16, 10).cast("int") % SUFFIX_BUCKETS
    )
    bucket_totals = np.zeros((SUFFIX_BUCKETS, 2), np.int64)
    for bucket, *sums in (
        counts.groupBy(suffix_bucket).agg(F.sum("uses"), F.count("*")).collect()
    ):
        bucket_totals[bucket] = sums
    word_totals = np.column_stack([frequencies, np.ones_like(frequencies)])[
        : VOCAB_SIZE - SUFFIX_BUCKETS
    ]
    np.subtract.at(
        bucket_totals, _hash_suffixes(words[: len(word_totals)]), word_totals
    )

    masses = np.zeros(VOCAB_SIZE)
    masses[: SUFFIX_BUCKETS + len(word_totals)] = (
        np.vstack([bucket_totals, word_totals]) @ [1, SMOOTHING] if tokens else 1
    )
    order = np.argsort(-masses, kind="stable")
    symbols = order.argsort().astype(np.int16)
    word_symbols = symbols[SUFFIX_BUCKETS : SUFFIX_BUCKETS + len(word_totals)]
    return Lexicon(
        words,
        frequencies,
        word_symbols,
        symbols[:SUFFIX_BUCKETS],
        UnigramPriors(masses[order]),
    )


def _hash_suffixes(spellings: pa.StringArray) -> np.ndarray:
    data, bounds = to_bytes(spellings)
    hashes = np.zeros(len(spellings), np.int64)
    lengths = np.diff(bounds)
    for offset in range(3):
        long_enough = np.flatnonzero(lengths > offset)
        hashes[long_enough] += data[bounds[long_enough + 1] - 1 - offset] * np.int64(
            256**offset
        )
    return hashes % SUFFIX_BUCKETS


def _train_partition(
    lexicon: Broadcast, start: Broadcast, seed: int, batches: Iterable[pa.RecordBatch]
) -> tuple[Network, int]:
    """Train a replica of the network on one partition and return it with the token count."""
    network = copy.deepcopy(start.value)
    num_tokens = 0
    for _, words in iter_word_batches(batches, WORD_DELIMITERS):
        tokens = lexicon.value.read(words)
        num_tokens += len(tokens.symbols)
        rng = np.random.default_rng([seed, num_tokens])
        network.train(lexicon.value.priors, tokens.contexts, tokens.symbols, rng)
    return network, num_tokens


def _average_networks(
    left: tuple[Network, int], right: tuple[Network, int]
) -> tuple[Network, int]:
    num_tokens = left[1] + right[1]
    return left[0].blended(right[0], right[1] / max(num_tokens, 1)), num_tokens


def _predicted(
    docs: DataFrame,
    model: LanguageModel,
    build_batch: Callable[[pa.Array, Tokens, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Run inference and pass each batch's ids, tokens and log10 context gains to ``build_batch``."""
    distribute_library(docs.sparkSession)
    model_bc = docs.sparkSession.sparkContext.broadcast((model.lexicon, model.network))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, network = model_bc.value
        for rows, words in iter_word_batches(batches, WORD_DELIMITERS):
            tokens = lexicon.read(words)
            gains = network.log_gains(lexicon.priors, tokens.contexts, tokens.symbols)
            yield build_batch(rows["doc_id"], tokens, gains / math.log(10))

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(predict, schema)


def _aggregate_text_scores(
    ids: pa.Array, tokens: Tokens, gains: np.ndarray
) -> pa.RecordBatch:
    """Sum each text's scores over its common words, and list the rest, which may be unknown.

    ``weight`` is the unigram log10 probability relative to the same number of unknown words, and
    ``gain`` is the additional contribution from context.
    """
    is_common = (tokens.uses > 0)[tokens.codes]
    text_starts = tokens.bounds[:-1]
    weights = np.log10(tokens.uses / SMOOTHING + 1)[tokens.codes]
    rare_indices = np.flatnonzero(~is_common)
    fields = [
        tokens.spellings.take(tokens.codes[rare_indices]),
        gains[rare_indices].astype(np.float32),
    ]
    rare_words = pa.StructArray.from_arrays(fields, ["word", "gain"])
    return pa.record_batch(
        {
            "doc_id": ids,
            "n_tokens": np.diff(tokens.bounds),
            "n_known": np.add.reduceat(is_common, text_starts, dtype=np.int64),
            "weight": np.add.reduceat(weights, text_starts),
            "gain": np.add.reduceat(gains * is_common, text_starts),
            "rare": pa.ListArray.from_arrays(
                rare_indices.searchsorted(tokens.bounds), rare_words
            ),
        }
    )


def _build_token_rows(
    ids: pa.Array, tokens: Tokens, gains: np.ndarray
) -> pa.RecordBatch:
    doc_indices = np.repeat(np.arange(len(ids)), np.diff(tokens.bounds))
    return pa.record_batch(
        {
            "doc_id": ids.take(doc_indices),
            "position": np.arange(len(doc_indices)) - tokens.bounds[doc_indices],
            "word": tokens.spellings.take(tokens.codes),
            "uses": tokens.uses[tokens.codes],
            "gain": gains,
        }
    )
