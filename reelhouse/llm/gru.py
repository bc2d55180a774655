"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Inputs are windows of word numbers; each distinct word is a sum of trained feature vectors, so its
share of the gates is computed once however often it occurs.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Bags(NamedTuple):
    """Feature numbers of distinct words; word i has features[bounds[i]:bounds[i + 1]]."""

    features: np.ndarray
    bounds: np.ndarray

    def take(self, words: np.ndarray) -> Bags:
        """The bags of some words."""
        sizes = self.bounds[words + 1] - self.bounds[words]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        at = np.arange(ends[-1]) + np.repeat(self.bounds[words] - ends[:-1], sizes)
        return Bags(self.features[at], ends)

    def sums(self, table: np.ndarray) -> np.ndarray:
        return np.add.reduceat(table[self.features], self.bounds[:-1]) if len(self.bounds) > 1 else table[:0]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Network:
    """Parameters by name: E features, W and U gates of both directions, b biases, a attention, w output."""

    def __init__(self, features: int, width: int = 12, hidden: int = 12, seed: int = 3):
        random = np.random.default_rng(seed)

        def start(*shape: int) -> np.ndarray:
            return (random.standard_normal(shape) * 0.3).astype(np.float32)

        self.hidden = hidden
        self.p = {"E": start(features, width) * np.float32(0.1), "W": start(2, width, 3 * hidden),
                  "U": start(2, hidden, 3 * hidden), "b": np.zeros((2, 3 * hidden), np.float32),
                  "a": start(2 * hidden), "w": start(2 * hidden), "c": np.zeros(1, np.float32)}
        self.p["E"][0] = 0

    def _states(self, side: int, gates: np.ndarray, words: np.ndarray, tape: list | None) -> np.ndarray:
        """Hidden states in reading order; padding (-1) keeps the state."""
        size, u = self.hidden, self.p["U"][side]
        h = np.zeros((len(words), size), np.float32)
        out = np.empty((words.shape[1], len(words), size), np.float32)
        for step in range(words.shape[1])[:: 1 - 2 * side]:
            at = words[:, step]
            x, s = gates[at], h @ u
            zr = _sigmoid(x[:, : 2 * size] + s[:, : 2 * size])
            z, r = zr[:, :size], zr[:, size:]
            n = np.tanh(x[:, 2 * size :] + r * s[:, 2 * size :])
            live = (at >= 0)[:, None]
            new = n + z * (h - n)
            if not live.all():
                new = np.where(live, new, h)
            if tape is not None:
                tape.append((step, h, z, r, n, s[:, 2 * size :], live))
            out[step] = h = new
        return out

    def gates(self, vectors: np.ndarray) -> np.ndarray:
        """What each distinct word adds to the gates of both directions."""
        return vectors @ self.p["W"] + self.p["b"][:, None]

    def logits(self, gates: np.ndarray, words: np.ndarray, tape: dict | None = None) -> np.ndarray:
        """Score of each window; every window begins with a word."""
        tapes = ([], []) if tape is not None else (None, None)
        h = np.concatenate([self._states(k, gates[k], words, tapes[k]) for k in (0, 1)], 2)
        score = np.where(words.T >= 0, h @ self.p["a"], -np.inf)
        share = np.exp(score - score.max(axis=0))
        share /= share.sum(axis=0)
        pooled = np.einsum("tn,tnh->nh", share, h)
        if tape is not None:
            tape.update(h=h, share=share, pooled=pooled, tapes=tapes)
        return pooled @ self.p["w"] + self.p["c"]

    def gradients(self, bags: Bags, words: np.ndarray, target: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the mean logistic loss."""
        tape: dict = {"x": bags.sums(self.p["E"])}
        error = ((_sigmoid(self.logits(self.gates(tape["x"]), words, tape)) - target) / len(target)).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in self.p.items()}
        h, share, size = tape["h"], tape["share"], self.hidden
        g["w"], g["c"] = error @ tape["pooled"], error.sum(keepdims=True)
        to_pooled = error[:, None] * self.p["w"]
        to_share = np.einsum("nh,tnh->tn", to_pooled, h)
        to_score = share * (to_share - (share * to_share).sum(axis=0))
        g["a"] = np.einsum("tn,tnh->h", to_score, h)
        to_h = share[:, :, None] * to_pooled + to_score[:, :, None] * self.p["a"]
        to_x = np.zeros_like(tape["x"])
        for side in (0, 1):
            to_gates, carry = np.zeros((len(tape["x"]), 3 * size), np.float32), np.zeros((len(words), size), np.float32)
            for step, before, z, r, n, s, live in tape["tapes"][side][::-1]:
                total = carry + to_h[step][:, side * size : (side + 1) * size]
                d = np.where(live, total, 0)
                dn = d * (1 - z) * (1 - n * n)
                dz, dr = d * (before - n) * z * (1 - z), dn * s * r * (1 - r)
                back = np.concatenate([dz, dr, dn * r], axis=1)
                g["U"][side] += before.T @ back
                carry = np.where(live, d * z + back @ self.p["U"][side].T, total)
                np.add.at(to_gates, words[:, step], np.concatenate([dz, dr, dn], axis=1))
            g["W"][side], g["b"][side] = tape["x"].T @ to_gates, to_gates.sum(axis=0)
            to_x += to_gates @ self.p["W"][side].T
        np.add.at(g["E"], bags.features, np.repeat(to_x, np.diff(bags.bounds), axis=0))
        g["E"][0] = 0
        return g


class Adam:
    """Steps of the Adam optimiser over a network's parameters."""

    def __init__(self, net: Network, rate: float = 0.01):
        self.net, self.rate, self.t = net, rate, 0
        self.m = {k: np.zeros_like(v) for k, v in net.p.items()}
        self.v = {k: np.zeros_like(v) for k, v in net.p.items()}

    def step(self, g: dict[str, np.ndarray]) -> None:
        self.t += 1
        for k, x in g.items():
            self.m[k] += 0.1 * (x - self.m[k])
            self.v[k] += 0.01 * (x * x - self.v[k])
            self.net.p[k] -= self.rate * (self.m[k] / (1 - 0.9**self.t)) / (np.sqrt(self.v[k] / (1 - 0.99**self.t)) + 1e-8)
