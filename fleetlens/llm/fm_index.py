"""A full-text index of a sequence of symbols: Burrows-Wheeler transform, wavelet
matrix and sampled suffix positions. All searches run side by side in numpy."""

from __future__ import annotations

import numpy as np

#: Every so many positions of the sequence one is kept for locating.
SAMPLE = 8


def suffix_order(symbols: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by doubling the compared length.
    With ``depth``, suffixes that agree in at least so many symbols may stay in order of position."""
    n = len(symbols)
    packed, length, bits = symbols.astype(np.int64), 1, int(symbols.max()).bit_length()
    while 2 * length * bits <= 62:
        later = np.zeros(n, np.int64)
        later[: max(0, n - length)] = packed[length:]
        packed, length = (packed << (length * bits)) | later, 2 * length
    rank = np.unique(packed, return_inverse=True)[1].astype(np.int64)
    while True:
        later = np.zeros(n, np.int64)
        later[: max(0, n - length)] = rank[length:] + 1
        key = rank * (n + 1) + later
        order = np.argsort(key, kind="stable")
        steps = np.concatenate([[0], key[order[1:]] != key[order[:-1]]]).cumsum()
        rank = np.empty(n, np.int64)
        rank[order] = steps
        length *= 2
        if steps[-1] == n - 1 or depth and length >= depth:
            return order


class FmIndex:
    """Index of ``symbols``: whole numbers, of which 0 stands at the end and nowhere else."""

    def __init__(self, symbols: np.ndarray):
        order = suffix_order(symbols)
        self.size = len(symbols)
        self.last = symbols[order - 1]
        self.levels: list[tuple[int, np.ndarray, int]] = []
        row = self.last
        for bit in reversed(range(int(symbols.max()).bit_length())):
            one = (row >> bit) & 1
            zeros = np.concatenate([[0], np.cumsum(1 - one)])
            self.levels.append((bit, zeros, int(zeros[-1])))
            row = np.concatenate([row[one == 0], row[one == 1]])
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols))])
        sampled = order % SAMPLE == 0
        self.sampled, self.samples = sampled, order[sampled]
        self.sample_rank = np.concatenate([[0], np.cumsum(sampled)])

    def _step(self, symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes before ``rows`` that ``symbols`` precede end up once that symbol is put in front."""
        first = np.zeros(len(rows), np.int64)
        for bit, zeros, total in self.levels:
            one = (symbols >> bit) & 1 == 1
            first = np.where(one, total + first - zeros[first], zeros[first])
            rows = np.where(one, total + rows - zeros[rows], zeros[rows])
        return self.smaller[symbols] + rows - first

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Backward search for all ``patterns`` (rows padded at the end) at once: each one's range of suffixes."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        for back in range(int(lengths.max(initial=0))):
            live = np.flatnonzero((back < lengths) & (low < high))
            symbol = patterns[live, lengths[live] - 1 - back]
            known = symbol < len(self.smaller) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            low[live], high[live] = self._step(symbol, low[live]), self._step(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of the suffixes in ``rows``: each walks back to the nearest sampled one."""
        found, walked = np.empty(len(rows), np.int64), 0
        open_ = np.arange(len(rows))
        while len(open_):
            here = self.sampled[rows]
            found[open_[here]] = self.samples[self.sample_rank[rows[here]]] + walked
            open_, rows = open_[~here], rows[~here]
            rows = self._step(self.last[rows], rows)
            walked += 1
        return found
