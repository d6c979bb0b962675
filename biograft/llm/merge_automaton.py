"""Compile BPE merges into a deterministic finite automaton (DFA) over tokens.

Each state represents the last token read, and the DFA accepts exactly the token sequences that
BPE produces (Berglund, Martens and van der Merwe, "Constructing a BPE Tokenization DFA", 2024).
Initially, any byte can follow any byte. Each merge of ``left`` and ``right`` then:

* adds a state for the merged token, copying the current transitions of the ``right`` state;
* redirects the ``left`` state's transition on ``right`` to the merged token.

Almost all transitions keep their default target, the state of their label, so only redirects are stored.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np

from biograft.llm.transducer import Transducer

_TOKEN_BITS = 21
_TOKEN_MASK = (1 << _TOKEN_BITS) - 1
_GOLDEN_RATIO = 0x61C8864680B583EB
_SLOTS_PER_ARC = 2
_OPEN = -1

# Below this number of unfinished words, a scalar loop is faster than vectorized processing.
_FEW_WORDS = 24


@dataclass(frozen=True)
class MergeAutomaton:
    """A BPE DFA stored as bit-packed (state, label, merged token) redirect ``entries`` and token ``lengths`` in bytes.

    The first id after the vocabulary is a zero-length sentinel that serves as the word boundary and start state.
    """

    entries: np.ndarray
    slot_bits: int
    lengths: np.ndarray

    @cached_property
    def table(self) -> np.ndarray:
        """A linear-probing hash table built from ``entries``, which must be sorted by home slot."""
        ranks = np.arange(len(self.entries), dtype=np.int32)
        home_slots = _home_slot(self.entries >> _TOKEN_BITS, self.slot_bits).astype(
            np.int32
        )
        slots = np.maximum.accumulate(home_slots - ranks) + ranks
        table = np.full(slots.max(initial=1 << self.slot_bits) + 2, _OPEN, np.int64)
        table[slots] = self.entries
        return table

    @property
    def boundary(self) -> int:
        """The sentinel token id that marks a word boundary."""
        return len(self.lengths) - 1

    def trace(self, token_buffer: np.ndarray) -> None:
        """Overwrite each byte's token in ``token_buffer`` with the last BPE token of the word prefix ending there.

        Each token is looked up in the state preceding its first byte and replaced by the merged token until
        no redirect applies. Words are processed in lockstep, and each must be enclosed by boundary tokens.
        """
        positions = np.flatnonzero(token_buffer == self.boundary)[:-1] + 1
        tokens = token_buffer[positions]
        while len(positions) >= _FEW_WORDS:
            merged = self._redirects(
                token_buffer.take(positions - self.lengths.take(tokens)), tokens
            )
            merge_indices = np.flatnonzero(merged != _OPEN)
            token_buffer[positions.take(merge_indices)] = merged.take(merge_indices)
            positions += merged == _OPEN
            tokens = token_buffer.take(positions)
            unfinished = tokens != self.boundary
            positions = positions[unfinished]
            tokens = tokens[unfinished]
        for position in positions.tolist():
            self._trace_word(memoryview(token_buffer), position)

    def _redirects(self, states: np.ndarray, labels: np.ndarray) -> np.ndarray:
        keys = states.astype(np.int64) << _TOKEN_BITS | labels
        slots = _home_slot(keys, self.slot_bits)
        entries = self.table.take(slots)
        collisions = np.flatnonzero(
            (entries != _OPEN) & (entries >> _TOKEN_BITS != keys)
        )
        while len(collisions):
            slots[collisions] += 1
            entries[collisions] = probed_entries = self.table.take(
                slots.take(collisions)
            )
            collisions = collisions[
                (probed_entries != _OPEN)
                & (probed_entries >> _TOKEN_BITS != keys.take(collisions))
            ]
        return np.minimum(entries, entries & _TOKEN_MASK)

    def _trace_word(self, token_buffer: memoryview, position: int) -> None:
        table = memoryview(self.table)
        lengths = memoryview(self.lengths)
        boundary = self.boundary
        while (token := token_buffer[position]) != boundary:
            key = token_buffer[position - lengths[token]] << _TOKEN_BITS | token
            slot = _home_slot(key, self.slot_bits)
            while table[slot] != _OPEN and table[slot] >> _TOKEN_BITS != key:
                slot += 1
            if table[slot] == _OPEN:
                position += 1
            else:
                token_buffer[position] = table[slot] & _TOKEN_MASK


def compile_merges(
    merges: Iterable[tuple[int, int, int]], token_lengths: list[int]
) -> MergeAutomaton:
    """Build the DFA from (left, right, merged) token ids in priority order and each token's length in bytes.

    As in any trained vocabulary, a merge must not produce a token that an earlier merge produced or used.
    """
    if len(token_lengths) >= _TOKEN_MASK:
        raise ValueError(f"A vocabulary may have at most {_TOKEN_MASK - 1} tokens")
    redirects: dict[int, dict[int, int]] = {}
    for left, right, merged in merges:
        if merged in redirects:
            raise ValueError(
                f"Token {merged} is produced by a merge after it was already in use"
            )
        redirects[merged] = dict(redirects.setdefault(right, {}))
        redirects.setdefault(left, {}).setdefault(right, merged)

    rows = redirects.values()
    states = np.fromiter(redirects, np.int64).repeat(
        np.fromiter(map(len, rows), np.intp)
    )
    keys = states << _TOKEN_BITS | np.fromiter(chain.from_iterable(rows), np.int64)
    entries = keys << _TOKEN_BITS | np.fromiter(
        chain.from_iterable(map(dict.values, rows)), np.int64
    )

    slot_bits = (_SLOTS_PER_ARC * len(keys) + 1).bit_length()
    slot_order = np.argsort(_home_slot(keys, slot_bits), kind="stable")
    return MergeAutomaton(
        entries[slot_order], slot_bits, np.array([*token_lengths, 0], np.int16)
    )


def _home_slot(keys: np.ndarray | int, slot_bits: int) -> np.ndarray | int:
    return (keys * _GOLDEN_RATIO >> (64 - slot_bits)) & ((1 << slot_bits) - 1)


def build_token_emitter(max_token_length: int) -> Transducer:
    """Build a transducer that scans a traced buffer's token lengths in reverse and emits 1 at each token end.

    The state is the number of bytes remaining in the current token, and it resets at word boundaries.
    """
    remaining, length = np.meshgrid(
        np.arange(max(max_token_length, 1)),
        np.arange(max_token_length + 1),
        indexing="ij",
    )
    next_states = np.where(
        length == 0, 0, np.where(remaining == 0, length, remaining) - 1
    )
    return Transducer(next_states, ((remaining == 0) & (length > 0)).astype(np.int8))
