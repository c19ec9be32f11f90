"""Vectorized phrase counting over batches of texts, using a double-array trie (Aoe 1989).

State ``s`` has an edge labelled ``c`` to ``t = base[s] + c`` if ``check[t] == s``. A transition is
therefore two array lookups, which NumPy performs for all text positions at once. A phrase is
encoded as the bytes of its language id followed by those of its word ids. The small alphabet keeps
the array size within a small multiple of the number of states for any set of phrases.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from vacancylake.llm.words import WordBatch

ROOT = 0

_ALPHABET_SIZE = 256
_FREE_SLOT = -1


class DoubleArrayTrie:
    """Byte-level trie. The first and last 256 slots are empty padding that keeps lookups in bounds."""

    def __init__(self) -> None:
        self.base = np.zeros(2 * _ALPHABET_SIZE, np.int32)
        self.check = np.full(2 * _ALPHABET_SIZE, _FREE_SLOT, np.int32)

    def advance(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the states that have an edge for their label, and the target states."""
        targets = self.base[states] + labels
        matched = np.flatnonzero(self.check[targets] == states)
        return matched, targets[matched]

    def extend(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Add an edge per ``(state, label)`` pair and return the targets. The states must be leaves."""
        parents, edge_labels = np.divmod(
            np.unique(states.astype(np.int64) * _ALPHABET_SIZE + labels), _ALPHABET_SIZE
        )
        is_only_child = np.bincount(parents)[parents] == 1
        self._place_siblings(parents[~is_only_child], edge_labels[~is_only_child])
        self._place_only_children(parents[is_only_child], edge_labels[is_only_child])
        return self.base[states] + labels

    def _place_siblings(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Give each parent a random base in newly allocated space, retrying those that lose a collision."""
        rng = np.random.default_rng(0)
        while len(parents):
            unique_parents, parent_idx = np.unique(parents, return_inverse=True)
            capacity = 4 * len(labels)
            bases = rng.integers(capacity, size=len(unique_parents))
            slots = bases[parent_idx] + labels
            slot_owners = np.zeros(capacity + _ALPHABET_SIZE, np.int64)
            np.maximum.at(slot_owners, slots, parent_idx)
            fits = (np.bincount(parent_idx, slot_owners[slots] != parent_idx) == 0)[
                parent_idx
            ]
            start = self._grow(capacity + _ALPHABET_SIZE)
            self._occupy(parents[fits], labels[fits], start + slots[fits])
            parents, labels = parents[~fits], labels[~fits]

    def _place_only_children(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Place nodes without siblings in any free slot, growing the arrays if there are too few."""
        gaps = (
            _ALPHABET_SIZE
            + np.flatnonzero(self.check[_ALPHABET_SIZE:-_ALPHABET_SIZE] == _FREE_SLOT)[
                : len(labels)
            ]
        )
        n_missing = len(labels) - len(gaps)
        self._occupy(
            parents,
            labels,
            np.append(gaps, self._grow(n_missing) + np.arange(n_missing)),
        )

    def _occupy(
        self, parents: np.ndarray, labels: np.ndarray, slots: np.ndarray
    ) -> None:
        self.base[parents], self.check[slots] = slots - labels, parents

    def _grow(self, n_slots: int) -> int:
        """Allocate ``n_slots`` more slots and return the index of the first one."""
        self.base = np.pad(self.base, (0, n_slots))
        self.check = np.pad(self.check, (0, n_slots), constant_values=_FREE_SLOT)
        return len(self.check) - _ALPHABET_SIZE - n_slots


@dataclass(frozen=True)
class PhraseTrie:
    """Trie of distinct ``(language, phrase)`` pairs.

    Attributes:
        symbols: Dictionary of languages and words. A symbol's id is its index.
        shifts: Bit shifts that extract each byte of a symbol id.
        accepted: For each state, the 1-based index of the phrase that ends there, or 0 if none.
    """

    symbols: pa.StringArray
    shifts: range
    edges: DoubleArrayTrie
    accepted: np.ndarray
    size: int

    @classmethod
    def build(cls, langs: pa.StringArray, phrases: pa.StringArray) -> PhraseTrie:
        """Build a trie from phrases whose words are separated by single spaces."""
        words = pc.split_pattern(phrases, " ")
        encoded = pa.concat_arrays([langs, words.flatten()]).dictionary_encode()
        lang_ids, word_ids = np.split(encoded.indices.to_numpy(), [len(langs)])
        shifts = range(0, max(len(encoded.dictionary), 1).bit_length(), 8)
        lengths = words.value_lengths().to_numpy()
        phrase_starts = words.offsets.to_numpy()[:-1]

        edges = DoubleArrayTrie()
        states = np.full(len(phrases), ROOT)
        for depth in range(lengths.max(initial=0) + 1):
            active = np.flatnonzero(lengths >= depth)
            symbol_ids = (
                word_ids[phrase_starts[active] + depth - 1] if depth else lang_ids
            )
            for shift in shifts:
                states[active] = edges.extend(
                    states[active], (symbol_ids >> shift) & 255
                )
        accepted = np.zeros(len(edges.check), np.int32)
        accepted[states] = np.arange(1, len(phrases) + 1)
        return cls(encoded.dictionary, shifts, edges, accepted, len(phrases))

    def count(self, langs: pa.StringArray, words: WordBatch) -> np.ndarray:
        """Count each phrase's occurrences, including overlaps. Matches never span text segments."""
        word_ids = self._numbers(words.spellings)[words.codes]
        roots = np.full(len(langs), ROOT)
        text_indices, lang_states = self._follow(
            np.arange(len(langs)), roots, self._numbers(langs)
        )
        roots[text_indices] = lang_states
        start_states = words.per_word(roots)

        counts = np.zeros(self.size + 1, np.int64)
        positions = np.flatnonzero(start_states != ROOT)
        states = start_states[positions]
        while len(positions):
            positions, states = self._follow(positions, states, word_ids)
            counts += np.bincount(self.accepted[states], minlength=len(counts))
            has_next = ~words.is_last[positions]
            positions = positions[has_next] + 1
            states = states[has_next]
        return counts[1:]

    def _numbers(self, symbols: pa.StringArray) -> np.ndarray:
        return pc.index_in(symbols, self.symbols).fill_null(-1).to_numpy()

    def _follow(
        self, positions: np.ndarray, states: np.ndarray, symbol_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Advance each state by the symbol at its position, dropping states with no such transition."""
        in_vocab = np.flatnonzero(symbol_ids[positions] >= 0)
        positions = positions[in_vocab]
        states = states[in_vocab]
        for shift in self.shifts:
            matched, states = self.edges.advance(
                states, (symbol_ids[positions] >> shift) & 255
            )
            positions = positions[matched]
        return positions, states
