"""Batched forward-backward algorithm for linear chains of different lengths.

The computation is vectorised across chains, with one time step per loop iteration, so a single long chain would
dominate the iteration count. Long chains are therefore split into segments that are also processed in parallel. Each
segment is summarised by a transfer matrix, and these matrices give the exact messages from the rest of the chain to
each segment's first and last label.
"""

import numpy as np

from marketlens.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

SEGMENT_LENGTH = 1024
# Transfer matrices multiply the cost per position by the number of labels, so splitting gives no speedup above this.
_MAX_LABELS_FOR_SPLIT = 16


def _normalise(weights: np.ndarray, axis: tuple[int, ...] | None = None) -> np.ndarray:
    return weights / weights.sum(axis=axis, keepdims=True)


def _count_active_chains(lengths: np.ndarray) -> np.ndarray:
    """Return the number of chains still active at each time step."""
    return np.cumsum(np.bincount(lengths)[::-1])[::-1][1:]


def _scaled_forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run forward-backward on exponentiated scores, with one iteration per position of the longest chain."""
    lengths = np.diff(offsets)
    # Pack positions in time-major order with the longest chains first, so the active chains are always a prefix.
    active_counts = _count_active_chains(lengths)
    step_offsets = lengths_to_offsets(active_counts)
    chain_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = (
        step_offsets[concat_ranges(np.zeros_like(lengths), lengths)]
        + chain_ranks[offsets_to_row_indices(offsets)]
    )
    spans = (step_offsets[:-2].data, step_offsets[1:-1].data, active_counts[1:].data)

    probs = np.empty(emissions.shape)
    ones = np.ones((len(transitions), 1))
    probs[packed_indices] = emissions
    initial_probs = probs[: np.count_nonzero(lengths)]
    initial_probs /= initial_probs @ ones

    # Forward pass: `probs` becomes the filtered probabilities; `predicted` holds the message from the previous step.
    predicted = np.empty(emissions.shape)
    for prev_start, start, count in zip(*spans):
        current_probs = probs[start : start + count]
        current_probs *= np.dot(
            probs[prev_start : prev_start + count],
            transitions,
            out=predicted[start : start + count],
        )
        current_probs /= current_probs.dot(ones)

    # Backward pass: smooth each step using the ratio of the next step's marginals to its predicted weights.
    transition_counts = np.zeros(transitions.shape)
    for prev_start, start, count in zip(*map(reversed, spans)):
        prev_probs = probs[prev_start : prev_start + count]
        ratio = probs[start : start + count] / predicted[start : start + count]
        transition_counts += prev_probs.T.dot(ratio)
        prev_probs *= ratio.dot(transitions.T)
    return probs.take(packed_indices, axis=0), transition_counts * transitions


def _compute_transfer_matrices(
    emissions: np.ndarray,
    transitions: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return one matrix per segment, where entry [a, b] is the relative weight of all label paths from a to b."""
    order = np.argsort(-lengths)
    num_labels = len(transitions)
    starts = starts[order]
    matrices = np.eye(num_labels) * emissions[starts, None]
    for step, count in enumerate(_count_active_chains(lengths)[1:].tolist(), 1):
        propagated = (
            matrices[:count]
            .reshape(-1, num_labels)
            .dot(transitions)
            .reshape(count, num_labels, num_labels)
        )
        matrices[:count] = _normalise(
            propagated * emissions[starts[:count] + step, None], (1, 2)
        )
    return matrices[np.argsort(order)]


def _compute_boundary_messages(
    transfers: np.ndarray, transitions: np.ndarray, splits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label probabilities just before and after each split, each given only its own side of the chain.

    Each split is identified by the index of the segment that follows it.
    """
    forward = transfers.sum(axis=1)
    backward = transfers.sum(axis=2)
    for segment in splits.tolist():
        forward[segment] = _normalise(
            forward[segment - 1].dot(transitions).dot(transfers[segment])
        )
    for segment in reversed(splits.tolist()):
        backward[segment - 1] = _normalise(
            transfers[segment - 1].dot(transitions.dot(backward[segment]))
        )
    return forward[splits - 1], backward[splits]


def forward_backward(
    scores: np.ndarray,
    transitions: np.ndarray,
    offsets: np.ndarray,
    piece_length: int = SEGMENT_LENGTH,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities at each position and the expected transition counts between labels.

    `scores` has one row per position and one column per label, `offsets` splits its rows into chains, and
    `transitions[a, b]` is the score of label b following label a. `piece_length` is the maximum segment length; it
    affects performance but not the result.
    """
    emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions - transitions.max())
    lengths = np.diff(offsets)
    splits = concat_ranges(
        offsets[:-1] + piece_length,
        np.maximum(lengths - 1, 0) // piece_length,
        piece_length,
    )
    if not len(splits) or len(exp_transitions) > _MAX_LABELS_FOR_SPLIT:
        return _scaled_forward_backward(emissions, exp_transitions, offsets)

    bounds = np.union1d(offsets, splits)
    starts = np.union1d(splits - piece_length, splits)
    transfers = _compute_transfer_matrices(
        emissions,
        exp_transitions,
        starts,
        bounds[np.searchsorted(bounds, starts, "right")] - starts,
    )
    forward, backward = _compute_boundary_messages(
        transfers, exp_transitions, np.searchsorted(starts, splits)
    )
    emissions[splits] *= forward.dot(exp_transitions)
    emissions[splits - 1] *= backward.dot(exp_transitions.T)
    marginals, transition_counts = _scaled_forward_backward(
        emissions, exp_transitions, bounds
    )
    return marginals, transition_counts + _normalise(
        forward[:, :, None] * exp_transitions * backward[:, None], (1, 2)
    ).sum(axis=0)
