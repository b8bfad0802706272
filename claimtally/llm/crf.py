"""A binary linear-chain conditional random field (CRF), trained on one target per chain.

The score of a label sequence is the sum of ``features @ weights`` over its positive items, plus ``coupling`` for each
adjacent pair with the same label. The score of a chain is the weighted mean of its items' positive-label marginals.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from claimtally.llm.arrays import offsets_to_row_indices, places

# Assumed fraction of mislabelled targets, which bounds the influence of any single target.
_LABEL_NOISE = 0.02
# Above this value, messages between adjacent items would round to a probability of 0 or 1.
_MAX_COUPLING = 12.0
_EPSILON = 1e-6
_MAX_STEPS = 40
_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Chains:
    """Item sequences. Each item has a row in ``features`` and a fraction of its chain's weight in ``shares``."""

    features: np.ndarray
    shares: np.ndarray
    offsets: np.ndarray

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per chain. Assumes that no chain is empty."""
        return np.add.reduceat(values, self.offsets[:-1])


def _compute_forward_messages(
    evidence: np.ndarray, edge_strength: float, positions: np.ndarray
) -> np.ndarray:
    """Return each item's forward message: the log odds contributed by all earlier items in its chain.

    With beliefs in [-1, 1], one forward step is the map x -> (a x + b) / (c x + 1). These maps are closed under
    composition, so a parallel prefix scan handles a chain of length n in O(log n) array operations.
    """
    incoming_strength = np.where(positions > 0, edge_strength, 0.0)
    a = incoming_strength.copy()
    b = evidence.copy()
    c = incoming_strength * evidence
    stride, active = 1, np.flatnonzero(positions > 0)
    while len(active):
        previous = active - stride
        a1 = a[previous]
        b1 = b[previous]
        c1 = c[previous]
        a2 = a[active]
        b2 = b[active]
        c2 = c[active]
        scale = c2 * b1 + 1
        a[active], b[active], c[active] = (
            (a2 * a1 + b2 * c1) / scale,
            (a2 * b1 + b2) / scale,
            (c2 * a1 + c1) / scale,
        )
        stride *= 2
        active = active[positions[active] >= stride]
    return 2 * np.arctanh(incoming_strength * np.roll(b, 1))


def marginals(log_odds: np.ndarray, coupling: float, offsets: np.ndarray) -> np.ndarray:
    """Compute each item's marginal probability of the positive label with the forward-backward algorithm."""
    evidence = np.tanh(log_odds / 2)
    edge_strength = np.tanh(np.clip(coupling, -_MAX_COUPLING, _MAX_COUPLING) / 2)
    positions = places(offsets)
    reverse_positions = (
        np.diff(offsets)[offsets_to_row_indices(offsets)] - 1 - positions
    )
    forward = _compute_forward_messages(evidence, edge_strength, positions)
    backward = _compute_forward_messages(
        evidence[::-1], edge_strength, reverse_positions[::-1]
    )[::-1]
    return (1 + np.tanh((log_odds + forward + backward) / 2)) / 2


def fit(
    chains: Chains, targets: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float]:
    """Fit the CRF to chain-level targets and return its weights and coupling.

    Item labels are latent, so a good line in a bad document is not treated as a negative example. The L2-regularised
    likelihood is maximised by Fisher scoring with step halving.
    """

    def evaluate(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        item_probs = marginals(
            chains.features @ parameters[:-1], parameters[-1], chains.offsets
        )
        chain_probs = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * chains.total(
            chains.shares * item_probs
        )
        log_likelihood = targets @ np.log(chain_probs) + (1 - targets) @ np.log1p(
            -chain_probs
        )
        return (
            item_probs,
            chain_probs,
            l2_penalty / 2 * parameters @ parameters - log_likelihood,
        )

    def compute_jacobian(parameters: np.ndarray, item_probs: np.ndarray) -> np.ndarray:
        # Covariances are symmetric, so one finite difference along the shares gives the score's gradient for all items.
        log_odds = chains.features @ parameters[:-1]
        coupling = parameters[-1]
        item_delta = (
            marginals(log_odds + _EPSILON * chains.shares, coupling, chains.offsets)
            - item_probs
        )
        coupling_delta = (
            marginals(log_odds, coupling + _EPSILON, chains.offsets) - item_probs
        )
        columns = [
            chains.total(chains.features * item_delta[:, None]),
            chains.total(chains.shares * coupling_delta),
        ]
        return np.column_stack(columns) * (1 - 2 * _LABEL_NOISE) / _EPSILON

    parameters = np.zeros(chains.features.shape[1] + 1)
    item_probs, chain_probs, loss = evaluate(parameters)
    for _ in range(_MAX_STEPS):
        jacobian = compute_jacobian(parameters, item_probs)
        weighted_jacobian = jacobian.T / (chain_probs * (1 - chain_probs))
        fisher_info = weighted_jacobian @ jacobian + l2_penalty * np.eye(
            len(parameters)
        )
        step = np.linalg.solve(
            fisher_info,
            weighted_jacobian @ (targets - chain_probs) - l2_penalty * parameters,
        )
        while (trial := evaluate(parameters + step))[2] > loss:
            step /= 2
        parameters, improvement = parameters + step, loss - trial[2]
        item_probs, chain_probs, loss = trial
        if improvement <= _TOLERANCE * loss:
            break
    return parameters[:-1], float(parameters[-1])
