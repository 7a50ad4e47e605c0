"""Brute-force reference implementations of the graph algorithms, used to verify the Spark jobs."""

from collections.abc import Hashable, Iterable, Sequence

import numpy as np


def groups_of(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components.get(src, ()):
            merged = components.get(src, frozenset([src])) | components.get(
                dst, frozenset([dst])
            )
            components.update(dict.fromkeys(merged, merged))
    return components


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target, 1):
            row.append(
                min(
                    prev_row[j] + 1,
                    row[-1] + 1,
                    prev_row[j - 1] + (source_char != target_char),
                )
            )
    return row[-1]


def win_matrix(teams: Sequence[int], results: Iterable[tuple[int, int]]) -> np.ndarray:
    index = {team: position for position, team in enumerate(teams)}
    wins = np.zeros((len(teams), len(teams)))
    for winner, loser in results:
        wins[index[winner], index[loser]] += 1
    return wins


def bradley_terry_strengths(wins: np.ndarray) -> np.ndarray:
    """Compute regularized Bradley-Terry strengths using Newton's method on the dense win matrix."""
    scores = np.zeros(len(wins))
    for _ in range(200):
        lose_prob = 1 / (1 + np.exp(scores[:, None] - scores[None, :]))
        gradient = (
            (wins * lose_prob).sum(axis=1) - (wins * lose_prob).sum(axis=0) - scores
        )
        if np.abs(gradient).max() < 1e-8:
            return np.exp(scores)
        hessian_weights = (wins + wins.T) * lose_prob * (1 - lose_prob)
        scores += np.linalg.solve(
            np.diag(1 + hessian_weights.sum(axis=1)) - hessian_weights, gradient
        )
    raise AssertionError("Newton's method did not converge.")


def pagerank(wins: np.ndarray, damping: float = 0.85) -> np.ndarray:
    num_teams, losses = len(wins), wins.sum(axis=0)
    transition = np.where(losses > 0, wins / np.maximum(losses, 1), 1 / num_teams)
    return np.linalg.solve(
        np.eye(num_teams) - damping * transition,
        np.full(num_teams, (1 - damping) / num_teams),
    )
