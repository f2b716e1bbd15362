"""Hidden Markov model (HMM) forward-backward algorithm, vectorized across sequences.

Long sequences are split into chunks, which are also processed in batches. Chunking is exact: each
chunk acts on the state probabilities as a single transfer matrix, and the products of these
matrices give the exact probabilities at both boundaries of every chunk.

Counts are stored in one matrix with a column per state: one row of initial state counts, one row of
transition counts per previous state, and one row of emission counts per symbol.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

# Additive smoothing for every count, so that no sequence has zero probability.
_PSEUDO_COUNT = 0.1

# The chunk length and batch size bound memory per task and do not affect results.
_PIECE_SYMBOLS = 2048
_BATCH_SIZE = 256


@dataclass(frozen=True)
class HiddenMarkovModel:
    """HMM with ``start[state]``, ``transition[previous, state]``, ``emission[symbol, state]``."""

    start: np.ndarray
    transition: np.ndarray
    emission: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "HiddenMarkovModel":
        start, transition, emission = np.split(
            counts + _PSEUDO_COUNT, [1, 1 + counts.shape[1]]
        )
        return cls(
            start[0] / start.sum(),
            transition / transition.sum(axis=1, keepdims=True),
            emission / emission.sum(axis=0),
        )

    def log_likelihoods(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Return the log10 probability of each sequence, marginalized over all state paths."""
        chunks, sequence_ids = _cut(sequences)
        priors, _ = self._ends(chunks, sequence_ids)
        totals = np.zeros(len(sequences))
        for chunk_ids, steps in _batch_by_length(chunks):
            log_probs = np.zeros(len(chunk_ids))
            for _, scale in self._forward(steps, priors[chunk_ids]):
                log_probs[: len(scale)] += np.log10(scale[:, 0])
            np.add.at(totals, sequence_ids[chunk_ids], log_probs)
        return totals

    def expected_counts(self, sequences: Sequence[np.ndarray]) -> np.ndarray:
        """Compute expected start, transition and emission counts (the Baum-Welch E-step)."""
        chunks, sequence_ids = _cut(sequences)
        priors, end_betas = self._ends(chunks, sequence_ids)
        is_first = np.diff(sequence_ids, prepend=-1) != 0
        has_next = np.diff(sequence_ids, append=-1) == 0
        starts, transitions, emissions = map(
            np.zeros_like, (self.start, self.transition, self.emission)
        )

        for chunk_ids, steps in _batch_by_length(chunks):
            state_probs, scales = zip(*self._forward(steps, priors[chunk_ids]))
            final_probs = np.array(
                [
                    state_probs[len(chunks[i]) - 1][row]
                    for row, i in enumerate(chunk_ids)
                ]
            )
            next_beta = end_betas[chunk_ids]
            next_beta /= (final_probs @ self.transition * next_beta).sum(
                axis=1, keepdims=True
            )
            transitions += (
                final_probs[has_next[chunk_ids]].T @ next_beta[has_next[chunk_ids]]
            )

            n_active = 0
            for step, probs, scale in zip(steps[::-1], state_probs[::-1], scales[::-1]):
                transitions += probs[:n_active].T @ next_beta[:n_active]
                n_active = len(step)
                beta = next_beta[:n_active] @ self.transition.T
                probs *= beta
                beta *= self.emission.take(step, axis=0)
                np.divide(beta, scale, out=next_beta[:n_active])

            starts += state_probs[0][is_first[chunk_ids]].sum(axis=0)
            symbols = np.concatenate(steps)
            for state, posteriors in enumerate(np.concatenate(state_probs).T):
                emissions[:, state] += np.bincount(symbols, posteriors, len(emissions))
        return np.vstack([starts, transitions * self.transition, emissions])

    def _forward(
        self, steps: Sequence[np.ndarray], prior: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the normalized forward probabilities and their scaling factor at each step."""
        ones = np.ones((len(self.start), 1))
        for step in steps:
            alpha = self.emission.take(step, axis=0)
            alpha *= prior[: len(step)]
            scale = alpha @ ones
            alpha /= scale
            yield alpha, scale
            prior = alpha @ self.transition

    def _ends(
        self, chunks: list[np.ndarray], sequence_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the boundary probabilities of each chunk.

        These are the prior over its first state, and the relative likelihood of the rest of the
        sequence given each state just after the chunk.
        """
        priors = np.tile(self.start, (len(chunks), 1))
        end_betas = np.ones_like(priors)
        non_final_ids = np.flatnonzero(np.diff(sequence_ids) == 0)
        linked_ids = np.union1d(non_final_ids, non_final_ids + 1)
        transfer_matrices = dict(
            zip(linked_ids, self._effects([chunks[i] for i in linked_ids]))
        )
        for chunk_id in non_final_ids:
            weights = priors[chunk_id] @ transfer_matrices[chunk_id]
            priors[chunk_id + 1] = weights / weights.sum()
        for chunk_id in non_final_ids[::-1]:
            weights = transfer_matrices[chunk_id + 1] @ end_betas[chunk_id + 1]
            end_betas[chunk_id] = weights / weights.sum()
        return priors, end_betas

    def _effects(self, chunks: list[np.ndarray]) -> np.ndarray:
        """Return each chunk's transfer matrix, up to a scale factor.

        The matrix maps the chunk's first state to the state just after the chunk.
        """
        n_states = len(self.start)
        transfer_matrices = np.empty((len(chunks), n_states, n_states))
        for chunk_ids, steps in _batch_by_length(chunks):
            products = np.tile(np.eye(n_states), (len(chunk_ids), 1, 1))
            for step in steps:
                active = products[: len(step)]
                weights = (
                    self.emission.take(step, axis=0)
                    / np.einsum("pij->p", active)[:, None]
                )
                np.matmul(active * weights[:, None, :], self.transition, out=active)
            transfer_matrices[chunk_ids] = products
        return transfer_matrices


def starting_counts(
    sequences: Sequence[np.ndarray], n_states: int, n_symbols: int
) -> np.ndarray:
    """Compute initial counts, taking the most recent symbol in ``0 .. n_states - 1`` as the state.

    These symbols should be the most frequent words. They distinguish languages and text types, so
    a few iterations from this initialization outperform many from a random one.
    """
    counts = np.zeros((1 + n_states + n_symbols) * n_states)
    for batch in batched(sequences, _BATCH_SIZE):
        symbols = np.concatenate(batch, dtype=np.int64)
        offsets = np.cumsum([0, *map(len, batch[:-1])])
        anchor_positions = np.where(symbols < n_states, np.arange(len(symbols)), 0)
        anchor_positions[offsets] = offsets
        prev_anchors = np.roll(np.maximum.accumulate(anchor_positions), 1)
        prev_anchors[offsets] = offsets
        states = symbols[prev_anchors] % n_states

        transition_rows = 1 + np.roll(states, 1)
        transition_rows[offsets] = 0
        for rows in (transition_rows, 1 + n_states + symbols):
            counts += np.bincount(rows * n_states + states, minlength=len(counts))
    return counts.reshape(-1, n_states)


def _cut(sequences: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    """Split sequences into chunks, returning the chunks in order and their sequence indices."""
    chunk_starts = [
        (i, start)
        for i, seq in enumerate(sequences)
        for start in range(0, len(seq), _PIECE_SYMBOLS)
    ]
    chunks = [sequences[i][start : start + _PIECE_SYMBOLS] for i, start in chunk_starts]
    return chunks, np.array([i for i, _ in chunk_starts], int)


def _batch_by_length(
    chunks: list[np.ndarray],
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Yield batches of similar-length chunks as their indices and their symbols at each step.

    Chunks are sorted longest first, so those still active at any step form a prefix of the batch.
    """
    all_lengths = np.array(list(map(len, chunks)), int)
    for chunk_ids in map(
        np.array, batched(np.argsort(-all_lengths, kind="stable"), _BATCH_SIZE)
    ):
        lengths = all_lengths[chunk_ids]
        is_active = np.arange(lengths[0]) < lengths[:, None]
        padded = np.zeros(is_active.shape, np.int64)
        padded[is_active] = np.concatenate([chunks[i] for i in chunk_ids])
        yield chunk_ids, [
            step[:n_active]
            for step, n_active in zip(padded.T.copy(), is_active.sum(axis=0))
        ]
