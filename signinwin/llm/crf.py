"""A small linear-chain conditional random field over sparse text features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Example = tuple[list[list[str]], list[int]]


@dataclass(frozen=True)
class ChainModel:
    """``weights[feature]`` scores the tags of a token, ``moves[a, b]`` tag b after tag a, ``first`` the first tag."""

    weights: dict[str, np.ndarray]
    moves: np.ndarray
    first: np.ndarray


def _scores(features: list[list[str]], weights: dict[str, np.ndarray], first: np.ndarray) -> np.ndarray:
    out = np.zeros((len(features), len(first)))
    out[0] = first
    for row, names in zip(out, features, strict=True):
        for name in names:
            if (w := weights.get(name)) is not None:
                row += w
    return out


def _marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of each token's tag, and summed over the chain of each pair of neighbouring tags."""
    n, tags = scores.shape
    forward, backward = scores.copy(), np.zeros((n, tags))
    for t in range(1, n):
        forward[t] += np.logaddexp.reduce(forward[t - 1][:, None] + moves, 0)
    for t in range(n - 2, -1, -1):
        backward[t] = np.logaddexp.reduce(moves + scores[t + 1] + backward[t + 1], 1)
    total = np.logaddexp.reduce(forward[-1])
    pairs = np.zeros((tags, tags))
    for t in range(1, n):
        pairs += np.exp(forward[t - 1][:, None] + moves + scores[t] + backward[t] - total)
    return np.exp(forward + backward - total), pairs


def train(examples: list[Example], tags: int, forbidden: list[tuple[int, int]], not_first: list[int], epochs: int = 15,
          rate: float = 0.3, decay: float = 1e-4) -> ChainModel:
    """Maximise the likelihood of the tags by stochastic gradient steps that shrink per weight.

    ``forbidden`` pairs of tags never follow each other, and no chain starts with a tag of ``not_first``.
    """
    weights: dict[str, np.ndarray] = {}
    seen: dict[str, np.ndarray] = {}
    moves, moved = np.zeros((tags, tags)), np.full((tags, tags), 1e-6)
    for pair in forbidden:
        moves[pair] = -1e4
    first = np.zeros(tags)
    first[not_first] = -1e4
    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(examples)):
            features, gold = examples[i]
            chance, pairs = _marginals(_scores(features, weights, first), moves)
            slope = np.eye(tags)[gold] - chance
            for names, g in zip(features, slope, strict=True):
                for name in names:
                    w = weights.setdefault(name, np.zeros(tags))
                    step = g - decay * w
                    past = seen.setdefault(name, np.full(tags, 1e-6))
                    past += step * step
                    w += rate * step / np.sqrt(past)
            if len(gold) > 1:
                np.add.at(pairs := -pairs, (gold[:-1], gold[1:]), 1)
                moved += pairs * pairs
                moves += rate * pairs / np.sqrt(moved)
    return ChainModel(weights, moves, first)


def viterbi(features: list[list[str]], model: ChainModel) -> list[int]:
    """The likeliest tags of the chain; of equal ones, the lowest."""
    scores = _scores(features, model.weights, model.first)
    back = []
    best = scores[0]
    for row in scores[1:]:
        reach = best[:, None] + model.moves
        back.append(reach.argmax(0))
        best = reach.max(0) + row
    tags = [int(best.argmax())]
    for step in reversed(back):
        tags.append(int(step[tags[-1]]))
    return tags[::-1]
