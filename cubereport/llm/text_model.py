"""A linear model over hashed words, with ordered thresholds between its grades.

Every text is a set of codes: its hashed words and word endings. Codes have 64 bits,
so that two words practically never share a weight, and a model keeps only the
codes that it has learned a weight for.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Texts are hashed in pieces of about this many bytes, which bounds the memory
# that a very long text takes.
PIECE_BYTES = 1 << 20

_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)
_BLANK = np.arange(256) <= 32
_NO_LETTER = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def pieces_of(data: bytes):
    """Cut long texts at a blank where there is one."""
    start = 0
    while len(data) - start > PIECE_BYTES:
        cut = data.rfind(b" ", start, start + PIECE_BYTES)
        cut = cut if cut > start else start + PIECE_BYTES
        yield data[start:cut]
        start = cut
    yield data[start:]


def _hashed(data: bytes, separators: np.ndarray, endings: bool) -> np.ndarray:
    raw = np.frombuffer(b" " * 8 + data + bytes(17), dtype=np.uint8)
    gap = separators[raw]
    edge = np.flatnonzero(gap[1:] != gap[:-1]) + 1
    start, end = edge[::2], edge[1::2]
    eight = np.ndarray((len(raw) - 7,), np.uint64, raw.data, 0, (1,))
    size = end - start
    word = (eight[start] & _KEEP[np.minimum(size, 8)]) * _MIX[0]
    word ^= (eight[start + 8 * (size > 8)] & _KEEP[np.clip(size - 8, 0, 8)]) * _MIX[1]
    word ^= (eight[end - 8] + size.astype(np.uint64)) * _MIX[2] * (size > 16).astype(np.uint64)
    word = (word ^ (word >> np.uint64(29))) * _MIX[1]
    if not endings:
        return np.unique(word)
    last = ((eight[end - 8] >> np.uint64(48)) + np.uint64(1)) * _MIX[2]
    repeated = np.mean(word[1:] == word[:-1]) if len(word) > 4 else 0.0
    return np.unique(np.concatenate([word, last, np.arange(repeated * 5, dtype=np.uint64)]))


def text_codes(text: str | None, letters_only: bool = False) -> np.ndarray:
    """The distinct codes of a text; none for a null or blank one.

    With ``letters_only``, ASCII punctuation separates words as blanks do.
    Otherwise it belongs to the words, and more codes stand for the last two bytes
    of each word and, from 0 on, for each fifth of the words that repeat the one before.
    """
    data = (text or "").lower().encode("utf-8", "replace")
    separators = _NO_LETTER if letters_only else _BLANK
    parts = [_hashed(piece, separators, not letters_only) for piece in pieces_of(data)]
    return parts[0] if len(parts) == 1 else np.unique(np.concatenate(parts))


@dataclass(frozen=True)
class OrdinalModel:
    """Weights by code and the rising thresholds between neighbouring grades."""

    codes: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def margin(self, codes: np.ndarray) -> float:
        if not len(self.codes):
            return 0.0
        at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
        return float(self.weights[at[self.codes[at] == codes]].sum())

    def tails(self, margins: np.ndarray) -> np.ndarray:
        """Probability of at least grade 1, 2, ... for each margin."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - np.asarray(margins)[:, None], -40, 40)))


def fit_ordinal(documents: list[np.ndarray], grades: np.ndarray, least_documents: int = 3,
                least_drift: float = 4.0, steps: int = 600, penalty: float = 1e-5) -> OrdinalModel:
    """Fit a cumulative-link model by accelerated gradient descent on the cross entropy.

    ``grades`` holds, for each document, a probability for every grade (ones and
    zeros where the grade is known). All grades share one weight for a code; the
    thresholds stay in order because their distances are exponentials. Only
    telling codes get a weight: those in ``least_documents`` documents or more that
    reach some grade ``least_drift`` standard errors more or less often than all
    documents. The many other words would only add noise to long texts. Without documents, every weight
    is zero and the grades are equally likely.
    """
    n_grades = grades.shape[1]
    if not documents:
        steps = np.arange(1, n_grades) / n_grades
        return OrdinalModel(np.empty(0, np.uint64), np.empty(0), np.log(steps / (1 - steps)))
    codes, column, seen = np.unique(np.concatenate(documents), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(documents)), [len(d) for d in documents])
    drift = np.zeros(len(codes))
    for k in range(1, n_grades):
        tail = grades[:, k:].sum(axis=1)
        drift = np.maximum(drift, np.abs(np.bincount(column, (tail - tail.mean())[row])) / np.sqrt(tail.var() + 1e-9))
    telling = (seen >= least_documents) & (drift >= least_drift * np.sqrt(seen))
    number = np.cumsum(telling) - 1
    row, column = row[telling[column]], number[column[telling[column]]]
    codes = codes[telling]

    # Frequent codes are centred implicitly by the thresholds; the step fits the
    # steepest curvature, that of the documents with the most codes.
    rate = 4 / (1 + np.bincount(row, minlength=len(documents)).mean() * 4)
    below = np.clip(np.cumsum(grades.mean(axis=0))[:-1], 1e-3, 1 - 1e-3)
    first = np.log(below / (1 - below))
    values = np.concatenate([np.zeros(len(codes)), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    before = values
    for step in range(steps):
        ahead = values + step / (step + 3) * (values - before)
        weights, free = ahead[:len(codes)], ahead[len(codes):]
        thresholds = free[0] + np.concatenate([[0.0], np.cumsum(np.exp(free[1:]))])
        margin = np.bincount(row, weights[column], len(documents))
        under = 1 / (1 + np.exp(np.clip(margin[:, None] - thresholds[None, :], -40, 40)))
        edges = np.hstack([np.zeros((len(margin), 1)), under, np.ones((len(margin), 1))])
        share = grades / np.maximum(np.diff(edges, axis=1), 1e-9)
        by_threshold = -(share[:, :-1] - share[:, 1:]) * under * (1 - under) / len(documents)
        by_margin = -by_threshold.sum(axis=1)
        total = by_threshold.sum(axis=0)
        tail = np.cumsum(total[::-1])[::-1]
        slope = np.concatenate([np.bincount(column, by_margin[row], len(codes)) + penalty * weights,
                                tail[:1], tail[1:] * np.exp(free[1:])])
        before, values = values, ahead - rate * slope
    free = values[len(codes):]
    thresholds = free[0] + np.concatenate([[0.0], np.cumsum(np.exp(free[1:]))])
    return OrdinalModel(codes, values[:len(codes)], thresholds)


def with_grade_shares(model: OrdinalModel, documents: list[np.ndarray], grades: np.ndarray, weights: np.ndarray) -> OrdinalModel:
    """Move the thresholds to the grade shares of all rows, where the sample was drawn unevenly.

    With each document counted ``weights`` times, the mean probability of at least
    each grade becomes the share of such documents.
    """
    if not len(weights) or np.ptp(weights) == 0:
        return model
    weights = weights / weights.sum()
    margins = np.array([model.margin(codes) for codes in documents])
    wanted = np.clip(np.cumsum((weights @ grades)[::-1])[::-1][1:], 1e-9, 1 - 1e-9)
    low, high = np.full(len(wanted), margins.min() - 30), np.full(len(wanted), margins.max() + 30)
    for _ in range(60):
        middle = (low + high) / 2
        above = weights @ OrdinalModel(model.codes, model.weights, middle).tails(margins) > wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)
    return OrdinalModel(model.codes, model.weights, (low + high) / 2)
