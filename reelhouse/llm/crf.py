"""A linear-chain conditional random field over word shapes, in numpy.

A word's features score its own label and those of the words around it; label pairs score transitions.
Sequences are padded matrices of word numbers, so each distinct word is looked at once.
"""

from __future__ import annotations

import numpy as np

from reelhouse.llm import tokens

#: How far a word's features reach, in words.
REACH = 2

_FORM = np.arange(256, dtype=np.uint8)
_FORM[48:58], _FORM[65:91], _FORM[97:123], _FORM[128:] = ord("0"), ord("A"), ord("a"), ord("a")


def word_features(t: tokens.Texts, w: tokens.Words) -> np.ndarray:
    """Three numbers for each word: the word, its shape with runs of letters collapsed, and its
    form with runs of digits collapsed as well."""
    form = _FORM[t.data]
    repeated = np.concatenate([[False], form[1:] == form[:-1]])
    repeated[w.starts] = False
    out = [tokens.word_hashes(t, w)]
    for kinds in (b"Aa", b"Aa0"):
        keep = ~(repeated & np.isin(form, list(kinds)))
        place = np.concatenate([[0], np.cumsum(keep)])
        short = tokens.Texts(form[keep], np.array([0, place[-1]]))
        out.append(tokens.word_hashes(short, tokens.Words(place[w.starts], place[w.ends], w.bounds), lower=False))
    return np.stack([tokens.mix(h + np.uint64(k)) for k, h in enumerate(out)], axis=1)


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _around(rows: np.ndarray) -> list[np.ndarray]:
    """The words from ``REACH`` places after each place to as many before it; -1 beyond either end."""
    padded = np.pad(rows, ((0, 0), (REACH, REACH)), constant_values=-1)
    return [padded[:, k : k + rows.shape[1]] for k in range(2 * REACH, -1, -1)]


class Crf:
    """Weights of known features for the labels of words up to ``REACH`` places away."""

    def __init__(self, labels: int):
        self.labels, self.known = labels, np.empty(0, np.uint64)
        self.near = np.zeros((2 * REACH + 1, 1, labels))
        self.next = np.zeros((labels, labels))

    def word_scores(self, features: np.ndarray) -> np.ndarray:
        """Summed weights of each word; the last row, all zero, serves as padding."""
        at = np.minimum(np.searchsorted(self.known, features), len(self.known) - 1)
        at = np.where(self.known[at] == features, at, len(self.known))
        weights = np.concatenate([self.near, np.zeros((2 * REACH + 1, 1, self.labels))], axis=1).astype(np.float32)
        out = np.zeros((2 * REACH + 1, len(features) + 1, self.labels), np.float32)
        for column in at.T:
            out[:, :-1] += weights[:, column]
        return out

    @staticmethod
    def scores(words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Label scores by sequence and place; -1 in ``rows`` is padding."""
        return sum(words[k][at] for k, at in enumerate(_around(rows)))

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best label sequence of each row (Viterbi)."""
        by_step = np.ascontiguousarray(scores.transpose(1, 2, 0), np.float32)
        moves = self.next.astype(np.float32)[:, :, None]
        best, back = by_step[0], []
        for here in by_step[1:]:
            top, choice = best[0] + moves[0], np.zeros(best.shape, np.int8)
            for label in range(1, self.labels):
                way = best[label] + moves[label]
                choice[way > top] = label
                np.maximum(top, way, out=top)
            back.append(choice)
            best = top + here
        out = np.empty(scores.shape[:2], np.int64)
        out[:, -1] = best.argmax(axis=0)
        for step in range(scores.shape[1] - 1, 0, -1):
            out[:, step - 1] = back[step - 1][out[:, step], np.arange(len(out))]
        return out

    def fit(self, features: np.ndarray, rows: np.ndarray, gold: np.ndarray, steps: int = 150, rate: float = 0.1,
            decay: float = 0.002) -> None:
        """Maximise the labels' likelihood by gradient ascent with Adam and weight decay.

        ``rows`` holds sentences as places in ``features``, padded with -1, and ``gold`` their labels.
        """
        width, k = rows.shape[1], self.labels
        self.known, at = np.unique(features, return_inverse=True)
        has = np.zeros((len(features) + 1, len(self.known)))
        has[np.arange(len(features))[:, None], at.reshape(features.shape)] = 1
        real = rows >= 0
        around = _around(rows)
        self.near = np.zeros((len(around), len(self.known), k))
        truth = np.eye(k)[gold] * real[:, :, None]
        pairs = np.einsum("nti,ntj->ij", truth[:, :-1], truth[:, 1:])
        both = real[:, 1:] & real[:, :-1]
        moments = [[np.zeros_like(self.near), np.zeros_like(self.near)], [np.zeros_like(self.next), np.zeros_like(self.next)]]
        for t in range(1, steps + 1):
            e = self.scores(np.einsum("wf,ofk->owk", has, self.near), rows)
            ahead, behind = [e[:, 0]], [np.zeros((len(rows), k))]
            for s in range(1, width):
                moved = _logsum(ahead[-1][:, :, None] + self.next, 1) + e[:, s]
                ahead.append(np.where(real[:, s, None], moved, ahead[-1]))
            for s in range(width - 1, 0, -1):
                moved = _logsum(self.next + (e[:, s] + behind[-1])[:, None], 2)
                behind.append(np.where(real[:, s, None], moved, behind[-1]))
            a, b = np.stack(ahead, 1), np.stack(behind[::-1], 1)
            total = _logsum(a[:, -1], 1)
            chance = np.exp(a + b - total[:, None, None]) * real[:, :, None]
            joint = np.exp(a[:, :-1, :, None] + self.next + (e + b)[:, 1:, None] - total[:, None, None, None])
            error = truth - chance
            g_near = np.zeros_like(self.near)
            for o in range(len(around)):
                sums = np.zeros((len(has), k))
                np.add.at(sums, around[o], error)
                g_near[o] = has.T @ sums
            g_next = pairs - (joint * both[:, :, None, None]).sum(axis=(0, 1))
            for value, g, (m, v) in ((self.near, g_near, moments[0]), (self.next, g_next, moments[1])):
                g = g - decay * len(rows) * value
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                value += rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
