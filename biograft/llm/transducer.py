"""Deterministic finite-state transducers that process all chunks of an input in parallel.

A chunk's entry state depends on the preceding chunks, so each chunk is first summarized as a
state map from every possible entry state to its exit state and output total. Map composition is
associative, so a prefix scan finds every chunk's actual entry state in a logarithmic number of
steps (Ladner and Fischer, "Parallel Prefix Computation", 1980; Mytkowicz et al.,
"Data-Parallel Finite-State Machines", 2014).
"""

from dataclasses import dataclass

import numpy as np

CHUNK_SYMBOLS = 256


@dataclass(frozen=True)
class StateMaps:
    """Exit states (``exits``) and output sums (``totals``), indexed by chunk and entry state."""

    exits: np.ndarray
    totals: np.ndarray

    def __getitem__(self, chunk_indices: np.ndarray) -> "StateMaps":
        return StateMaps(self.exits[chunk_indices], self.totals[chunk_indices])

    def then(self, other: "StateMaps") -> "StateMaps":
        """Compose each chunk's map with the corresponding map in ``other``, which is applied second."""
        chunk_indices = np.arange(len(self.exits))[:, None]
        return StateMaps(
            other.exits[chunk_indices, self.exits],
            self.totals + other.totals[chunk_indices, self.exits],
        )

    def scan(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's entry state and the cumulative output before it, starting from state 0.

        The up-sweep composes adjacent maps pairwise, and the down-sweep propagates entry values down the same tree.
        """
        num_chunks = len(self.exits)
        states = np.zeros(num_chunks, np.intp)
        totals = np.zeros(num_chunks, np.int64)
        if num_chunks > 1:
            left = np.arange(0, num_chunks, 2)
            states[::2], totals[::2] = (
                self[left].then(self[np.minimum(left + 1, num_chunks - 1)]).scan()
            )
            left = left[: num_chunks // 2]
            states[1::2] = self.exits[left, states[left]]
            totals[1::2] = totals[left] + self.totals[left, states[left]]
        return states, totals


@dataclass(frozen=True)
class Transducer:
    """Transition ``targets`` and ``outputs``, indexed by state and symbol. The initial state is 0."""

    targets: np.ndarray
    outputs: np.ndarray

    def run(self, symbols: np.ndarray) -> np.ndarray:
        """Return the output for each input symbol."""
        chunks = _split_into_chunks(symbols)
        states, _ = self.state_maps(chunks).scan()
        return self._replay(chunks, states).T.ravel()[: len(symbols)]

    def totals_before(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of the outputs at each of ``positions``."""
        chunks = _split_into_chunks(symbols)
        states, totals = self.state_maps(chunks).scan()
        chunk_indices, offsets = np.divmod(positions, CHUNK_SYMBOLS)
        outputs = self._replay(chunks[:, chunk_indices], states[chunk_indices])
        return totals[chunk_indices] + outputs.sum(
            axis=0, dtype=np.int64, where=np.arange(CHUNK_SYMBOLS)[:, None] < offsets
        )

    def state_maps(self, chunks: np.ndarray) -> StateMaps:
        """Compute the state map for each column of ``chunks``.

        Runs from different entry states converge quickly. After that, only the run from state 0 is tracked.
        """
        num_chunks = chunks.shape[1]
        exit_states = np.tile(np.arange(len(self.targets)), (num_chunks, 1))
        output_deltas = np.zeros(exit_states.shape, np.int64)
        state = np.zeros(num_chunks, np.intp)
        total = np.zeros(num_chunks, np.int64)
        unconverged = np.arange(num_chunks)
        for symbols in chunks:
            state, outputs = self._step(state, symbols)
            total += outputs
            if len(unconverged):
                next_states, outputs = self._step(
                    exit_states[unconverged], symbols[unconverged, None]
                )
                exit_states[unconverged] = next_states
                output_deltas[unconverged] += outputs - outputs[:, :1]
                unconverged = unconverged[
                    (next_states != next_states[:, :1]).any(axis=1)
                ]
        converged = np.delete(np.arange(num_chunks), unconverged)
        exit_states[converged] = state[converged, None]
        return StateMaps(exit_states, total[:, None] + output_deltas)

    def _replay(self, chunks: np.ndarray, states: np.ndarray) -> np.ndarray:
        outputs = np.empty(chunks.shape, self.outputs.dtype)
        for position, symbols in enumerate(chunks):
            states, outputs[position] = self._step(states, symbols)
        return outputs

    def _step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        transition_indices = states * self.targets.shape[1] + symbols
        return self.targets.take(transition_indices), self.outputs.take(
            transition_indices
        )


def _split_into_chunks(symbols: np.ndarray) -> np.ndarray:
    """Reshape the input to one chunk per column. The last chunk is always padded with at least one zero."""
    padded = np.pad(symbols, (0, CHUNK_SYMBOLS - len(symbols) % CHUNK_SYMBOLS))
    return np.ascontiguousarray(padded.reshape(-1, CHUNK_SYMBOLS).T)
