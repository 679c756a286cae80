"""A small tagger of characters: a bidirectional LSTM under a linear-chain CRF, in numpy.

It learns from texts with labelled spans and finds such spans in texts of any length. A text
is read in overlapping windows, so memory stays the same however long it is; what the windows
of a text say is settled together by ``reconcile``.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

Span = tuple[int, int, int]  # start, label, stop

HIDDEN = 12
EMBEDDED = 6
WINDOW = 256
OVERLAP = 48
WINDOWS_AT_ONCE = 512
TRAINED_WINDOW = 96
BATCH = 128
STEPS = 400
RATE = 0.02

# Signs the tagger tells apart: letters without case, one for all digits, other ASCII
# characters, all other characters, and the void beyond a text.
_SIGNS = np.full(257, 1, np.uint8)
_SIGNS[32:127] = np.arange(2, 97)
_SIGNS[65:91] = _SIGNS[97:123]
_SIGNS[48:58] = _SIGNS[48]
_SIGNS[9:14] = _SIGNS[32]
SIGNS = 97


def signs(text: str) -> np.ndarray:
    """The sign of every code point."""
    return _SIGNS[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 256)]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


class Tagger:
    """Label 0 is "nothing"; spans have labels from 1 on."""

    def __init__(self, labels: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        h, wide = HIDDEN, HIDDEN + EMBEDDED + 1
        shapes = {"embed": (EMBEDDED, SIGNS), "gates": (2, 4 * h, wide), "out": (labels, 2 * h), "bias": (labels,), "step": (labels, labels)}
        self.weights = {name: rng.normal(0, 0.2, shape).astype(np.float32) for name, shape in shapes.items()}
        self.weights["gates"][:, h : 2 * h, -1] += 0.5  # remember by default

    def _read(self, codes: np.ndarray, tape: list | None = None) -> np.ndarray:
        """Score of every label at every place: ``(place, label, window)`` for ``(place, window)`` signs.

        All gates are ``tanh``; three of them are moved to 0..1. Row 0 reads forwards, row 1 backwards.
        """
        mix, embedded = self.weights["gates"], np.take(self.weights["embed"], codes, axis=1)
        length, n = codes.shape
        h = HIDDEN
        hidden = np.empty((2, length, h, n), np.float32)
        seen = np.ones((2, h + EMBEDDED + 1, n), np.float32)  # state, sign, 1
        seen[:, :h] = 0
        cell = np.zeros((2, h, n), np.float32)
        for t in range(length):
            if tape is not None:
                seen = seen.copy()
            seen[0, h:-1], seen[1, h:-1] = embedded[:, t], embedded[:, length - 1 - t]
            gates = np.matmul(mix, seen)
            np.tanh(gates, out=gates)
            weigh = gates[:, : 3 * h] * np.float32(0.5)
            weigh += np.float32(0.5)
            before = cell
            cell = weigh[:, h : 2 * h] * cell
            cell += weigh[:, :h] * gates[:, 3 * h :]
            bent = np.tanh(cell)
            if tape is not None:
                tape.append((gates, weigh, before, bent, seen.copy()))
            np.multiply(weigh[:, 2 * h :], bent, out=seen[:, :h])
            hidden[0, t], hidden[1, length - 1 - t] = seen[0, :h], seen[1, :h]
        out = self.weights["out"]
        scores = np.matmul(out[:, :h], hidden[0])
        scores += np.matmul(out[:, h:], hidden[1])
        scores += self.weights["bias"][:, None]
        if tape is not None:
            tape.append(hidden)
        return scores

    def gradient(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean loss per window and its gradient, for signs and labels of shape ``(place, window)``."""
        tape: list = []
        scores = self._read(codes, tape).astype(np.float64)
        hidden = tape.pop()
        length, n = codes.shape
        step = self.weights["step"].astype(np.float64)
        ahead, back = np.zeros_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = _log_sum(ahead[t - 1][:, None] + step[:, :, None], 0) + scores[t]
            back[-t - 1] = _log_sum(step[:, :, None] + (scores[-t] + back[-t])[None], 1)
        total = _log_sum(ahead[-1], 0)
        share = np.exp(ahead + back - total)
        at, window = np.meshgrid(np.arange(length), np.arange(n), indexing="ij")
        gold = scores[at, labels, window].sum(0) + step[labels[:-1], labels[1:]].sum(0)
        loss = float((total - gold).mean())
        share[at, labels, window] -= 1
        d_scores = (share / n).astype(np.float32)
        moves = np.exp(ahead[:-1, :, None] + step[None, :, :, None] + (scores + back)[1:, None] - total).sum((0, 3))
        np.subtract.at(moves, (labels[:-1], labels[1:]), 1)

        h = HIDDEN
        out, mix = self.weights["out"], self.weights["gates"]
        grad = {"step": moves / n, "bias": d_scores.sum((0, 2)), "gates": np.zeros_like(mix)}
        grad["out"] = np.concatenate([np.einsum("tkn,thn->kh", d_scores, hidden[d]) for d in (0, 1)], 1)
        d_hidden = np.stack([np.matmul(out[:, :h].T, d_scores), np.matmul(out[:, h:].T, d_scores)[::-1]])
        d_sign = np.zeros((length, EMBEDDED, n), np.float32)
        d_state, d_cell = np.zeros((2, h, n), np.float32), np.zeros((2, h, n), np.float32)
        d = np.empty((2, 4 * h, n), np.float32)
        for t in range(length - 1, -1, -1):
            gates, weigh, before, bent, seen = tape[t]
            d_state = d_state + d_hidden[:, t]
            d_cell = d_cell + d_state * weigh[:, 2 * h :] * (1 - bent * bent)
            d[:, :h], d[:, h : 2 * h] = d_cell * gates[:, 3 * h :] / 2, d_cell * before / 2
            d[:, 2 * h : 3 * h], d[:, 3 * h :] = d_state * bent / 2, d_cell * weigh[:, :h]
            d *= 1 - gates * gates
            grad["gates"] += np.matmul(d, seen.transpose(0, 2, 1))
            d_seen = np.matmul(mix.transpose(0, 2, 1), d)
            d_state, d_cell = d_seen[:, :h], d_cell * weigh[:, h : 2 * h]
            d_sign[t] += d_seen[0, h:-1]
            d_sign[length - 1 - t] += d_seen[1, h:-1]
        grad["embed"] = np.einsum("ten,tns->es", d_sign, np.eye(SIGNS, dtype=np.float32)[codes], optimize=True)
        return loss, grad

    def train(self, codes: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 1) -> float:
        """Fit to windows of signs and labels (one per row) by Adam; returns the last loss."""
        rng = np.random.default_rng(seed)
        mean, spread = ({k: np.zeros_like(w) for k, w in self.weights.items()} for _ in range(2))
        loss = 0.0
        for k in range(1, steps + 1):
            pick = rng.integers(0, len(codes), BATCH)
            loss, grad = self.gradient(codes[pick].T, labels[pick].T)
            size = np.sqrt(sum(float((g * g).sum()) for g in grad.values()))
            rate = RATE * min(1.0, 2 * (1 - k / (steps + 1))) * np.sqrt(1 - 0.99**k) / (1 - 0.9**k)
            for name, g in grad.items():
                g = (g * min(1.0, 5 / max(size, 1e-9))).astype(np.float32)
                mean[name] += (g - mean[name]) * np.float32(0.1)
                spread[name] += (g * g - spread[name]) * np.float32(0.01)
                self.weights[name] -= np.float32(rate) * mean[name] / (np.sqrt(spread[name]) + np.float32(1e-6))
        return loss

    def best_labels(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most likely labels of windows that hold a span: their numbers and ``(window, place)`` labels.

        Where no label gains on "nothing" at any place, even with the kindest transition, the
        best sequence is all "nothing", and the search for it is left out.
        """
        scores = self._read(codes.T)
        step = self.weights["step"]
        gain = step - step[0, 0]
        gain[0, 0] = -np.inf
        rival = (scores[:, 1:].max(1) - scores[:, 0]).max(0)
        # Going back to "nothing" gains by its transition alone.
        some = np.flatnonzero((rival + gain.max() > 0) | (gain[1:, 0].max() > 0))
        scores = scores[:, :, some]
        length = len(scores)
        came = np.empty((length, scores.shape[1], len(some)), np.uint8)
        best = scores[0]
        for t in range(1, length):
            ways = best[:, None] + step[:, :, None]
            came[t] = ways.argmax(0)
            best = ways.max(0) + scores[t]
        labels = np.empty((len(some), length), np.uint8)
        labels[:, -1] = best.argmax(0)
        for t in range(length - 1, 0, -1):
            labels[:, t - 1] = came[t, labels[:, t], np.arange(len(some))]
        return some, labels

    def spans(self, texts: list[str]) -> list[list[Span]]:
        """The spans of every text, in code points."""
        found: list[list[Span]] = [[] for _ in texts]
        codes = [signs(text) for text in texts]
        owner, start = [], []
        for k, code in enumerate(codes):
            if len(code):
                cuts = list(range(0, max(len(code) - OVERLAP, 1), WINDOW - OVERLAP))
                owner += [k] * len(cuts)
                start += cuts
        if not owner:
            return found
        flat = np.concatenate([*codes, np.zeros(WINDOW, np.uint8)])
        base = np.cumsum([0, *map(len, codes)])
        owners, starts = np.array(owner), np.array(start)
        place = starts[:, None] + np.arange(WINDOW)
        inside = place < np.diff(base)[owners][:, None]
        windows = np.where(inside, flat[np.minimum(base[owners][:, None] + place, len(flat) - 1)], 0)
        for first in range(0, len(windows), WINDOWS_AT_ONCE):
            part = slice(first, first + WINDOWS_AT_ONCE)
            some, labels = self.best_labels(windows[part])
            labels *= inside[part][some]
            edge = np.zeros((len(some), 1), np.uint8)
            padded = np.concatenate([edge, labels, edge], 1)
            row, at = np.nonzero(padded[:, 1:] != padded[:, :-1])
            for r, a, b in zip(row[:-1], at[:-1], at[1:], strict=True):
                if a < WINDOW and labels[r, a]:
                    w = first + some[r]
                    found[owners[w]].append((int(starts[w] + a), int(labels[r, a]), int(starts[w] + b)))
        return [reconcile(spans) for spans in found]


def reconcile(spans: Iterable[Span]) -> list[Span]:
    """One reading of a text from what its windows say.

    Windows see parts of the same span, so overlapping ones of one label are joined. Of the
    rest, those without overlaps that cover most characters together are kept.
    """
    joined: dict[int, list[list[int]]] = {}
    for start, label, stop in sorted(spans):
        own = joined.setdefault(label, [])
        if own and start <= own[-1][2]:
            own[-1][2] = max(own[-1][2], stop)
        else:
            own.append([start, label, stop])
    ordered = sorted((tuple(s) for own in joined.values() for s in own), key=lambda s: (s[2], s[0], s[1]))
    if all(a[2] <= b[0] for a, b in zip(ordered, ordered[1:])):
        return ordered
    stops = [s[2] for s in ordered]
    best: list[tuple[int, int, bool]] = [(0, 0, False)]  # characters covered, where it goes on, whether taken
    for k, (start, _, stop) in enumerate(ordered):
        before = int(np.searchsorted(stops[:k], start, side="right"))
        with_it = best[before][0] + stop - start
        best.append((with_it, before, True) if with_it > best[k][0] else (best[k][0], k, False))
    kept, k = [], len(ordered)
    while k:
        _, before, taken = best[k]
        if taken:
            kept.append(ordered[k - 1])
        k = before
    return kept[::-1]
