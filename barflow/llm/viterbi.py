"""Viterbi decoding of a label sequence with a constant transition penalty."""

import numpy as np

_BLOCK_SIZE = 1024


def viterbi_decode(scores: np.ndarray, penalty: float) -> list[tuple[int, int, int]]:
    """Return the optimal label sequence as (start, end, label) segments.

    Maximises the sum of ``scores[label, step]`` minus ``penalty`` for each label change.
    Ties favour keeping the current label, then the lower label.
    """
    path_scores = np.zeros((len(scores), scores.shape[1] + 1))
    for start in range(0, scores.shape[1], _BLOCK_SIZE):
        block = scores[:, start : start + _BLOCK_SIZE]
        path_scores[:, start + 1 : start + 1 + _BLOCK_SIZE] = _forward_pass(
            path_scores[:, start], block, penalty
        )

    is_transition = path_scores[:, :-1] < path_scores[:, :-1].max(axis=0) - penalty
    segment_starts = np.maximum.accumulate(
        is_transition * np.arange(scores.shape[1]), axis=1
    )
    segments, end = [], scores.shape[1]
    while end:
        label = int(path_scores[:, end].argmax())
        start = int(segment_starts[label, end - 1])
        segments.append((start, end, label))
        end = start
    return segments[::-1]


def _forward_pass(
    initial_scores: np.ndarray, scores: np.ndarray, penalty: float
) -> np.ndarray:
    """Compute the Viterbi table: the best score of a path ending in each label at each step.

    The recurrence is ``best[l, t] = scores[l, t] + max(best[l, t - 1], m[t - 1] - penalty)``,
    where ``m`` is the maximum over all labels. Given ``m``, each row is a running maximum.
    Each iteration over the block allows one more transition, until ``m`` converges.
    """
    cumulative_scores = scores.cumsum(axis=1, dtype=np.float64)
    entry_scores = np.empty_like(cumulative_scores)
    entry_scores[:, 0] = np.maximum(initial_scores, initial_scores.max() - penalty)
    max_scores = (cumulative_scores + entry_scores[:, :1]).max(axis=0)
    while True:
        entry_scores[:, 1:] = max_scores[:-1] - penalty - cumulative_scores[:, :-1]
        path_scores = cumulative_scores + np.maximum.accumulate(entry_scores, axis=1)
        new_max_scores = path_scores.max(axis=0)
        if (new_max_scores <= max_scores).all():
            return path_scores
        max_scores = new_max_scores
