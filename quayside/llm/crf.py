"""Batched forward-backward inference for a linear-chain conditional random field (CRF).

Sequences are concatenated into arrays of shape ``(n_labels, n_positions)``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_LANE_LENGTH = 128
_CONVERGENCE_TOLERANCE = 1e-10
_MIN_LOG_POTENTIAL = -60.0


@dataclass(frozen=True)
class Posterior:
    """Posterior label distribution at each position, conditioned on its full sequence."""

    potentials: np.ndarray
    moves: np.ndarray
    opens: np.ndarray
    from_left: np.ndarray
    from_right: np.ndarray

    @classmethod
    def of(
        cls, scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
    ) -> Posterior:
        """Compute the posterior with the forward-backward algorithm.

        ``transitions[i, j]`` scores label ``j`` after ``i``. ``is_start`` marks sequence starts.
        """
        potentials = np.exp(np.maximum(scores - scores.max(axis=0), _MIN_LOG_POTENTIAL))
        transition_potentials = np.exp(transitions - transitions.max())
        is_end = np.append(is_start[1:], True)
        forward = _forward_messages(potentials, transition_potentials.T, is_start)
        backward = _forward_messages(
            potentials[:, ::-1], transition_potentials, is_end[::-1]
        )[:, ::-1]
        return cls(potentials, transition_potentials, is_start, forward, backward)

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        beliefs = self.from_left * self.potentials * self.from_right
        return beliefs / beliefs.sum(axis=0)

    def expected_transitions(self) -> np.ndarray:
        """Return the expected transition count for each pair of labels."""
        forward = (self.from_left * self.potentials)[:, :-1]
        backward = (self.from_right * self.potentials)[:, 1:]
        normalizers = (forward * (self.moves @ backward)).sum(axis=0)
        return self.moves * ((forward * ~self.opens[1:] / normalizers) @ backward.T)


def _forward_messages(
    potentials: np.ndarray, transition_potentials: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from the earlier part of its sequence.

    Positions are split into fixed-length lanes that run in lockstep, so one long text is as fast
    as many short ones. A lane is recomputed whenever its incoming message changes. The influence
    of earlier positions decays quickly, so this almost always converges in two passes.
    """
    n_labels, n_positions = potentials.shape
    padding = -n_positions % _LANE_LENGTH
    lanes = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1.0)
    lanes = lanes.reshape(n_labels, -1, _LANE_LENGTH).transpose(2, 0, 1)
    reset_masks = np.pad(is_start, (0, padding)).reshape(-1, _LANE_LENGTH).T
    messages = np.empty(lanes.shape)
    incoming = np.ones((n_labels, lanes.shape[2] + 1))
    stale = np.arange(lanes.shape[2])
    while len(stale):
        message = incoming[:, stale]
        buffer = np.ascontiguousarray(lanes[:, :, stale])
        for step, reset_mask in enumerate(reset_masks[:, stale]):
            message[:, reset_mask] = 1.0
            belief = message * buffer[step]
            buffer[step] = message
            message = transition_potentials @ (belief / belief.sum(axis=0))
        messages[:, :, stale] = buffer
        changed = (
            np.abs(message - incoming[:, stale + 1]) > _CONVERGENCE_TOLERANCE * message
        ).any(axis=0)
        incoming[:, stale + 1] = message
        stale = stale[changed & (stale + 1 < lanes.shape[2])] + 1
    return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_positions]
