"""A run-length compressed text index that finds long repeats.

The index is a Burrows-Wheeler transform: the byte before each suffix, in the
order of the suffixes.  Repetitive text gives long runs of equal bytes.  A
suffix inside a run matches its neighbour one byte less than the suffix before
it does, so only the matches at the ends of runs need to be known.  From these
samples all matches follow in text order.
"""

from __future__ import annotations

import numpy as np

# Bytes that one number holds at the start of the suffix sort, 9 bits each.
PACKED = 7


class RunLengthIndex:
    """The index over several texts, which are kept apart by separators."""

    def __init__(self, texts: list[bytes]) -> None:
        self.sizes = np.array([len(t) for t in texts])
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + 2
        symbols[self.starts + self.sizes] = 1
        self.symbols = np.r_[symbols, -1]
        self._sort_suffixes(symbols)
        before = self.symbols[self.order - 1]
        ends = np.flatnonzero(before[1:] != before[:-1])
        self.sample, self.neighbour = self.order[ends], self.order[ends + 1]

    def _sort_suffixes(self, symbols: np.ndarray) -> None:
        """Sort by the first 7 bytes, then 14, 28 and so on; only ties are sorted again."""
        n = len(symbols)
        padded = np.r_[symbols, np.zeros(PACKED, np.int64)]
        code = np.zeros(n, np.int64)
        for i in range(PACKED):
            code = code << 9 | padded[i : i + n]
        rank = np.full(n + 1, -1, np.int64)
        tied, depth = np.arange(n), PACKED
        rank[:n] = 0
        self.levels: list[tuple[int, np.ndarray]] = []
        while len(tied):
            order = np.argsort(code, kind="stable")
            tied, code = tied[order], code[order]
            place, old = np.arange(len(tied)), rank[tied]
            new = np.r_[True, code[1:] != code[:-1]]
            new_group = np.maximum.accumulate(np.where(new, place, 0))
            old_group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], place, 0))
            rank[tied] = old + new_group - old_group
            self.levels.append((depth, rank.astype(np.int32)))
            alone = new & np.r_[new[1:], True]
            tied = tied[~alone]
            code = rank[tied] * (n + 1) + rank[np.minimum(tied + depth, n)] + 1
            depth *= 2
        self.order = np.argsort(rank[:n])

    def _match(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of equal symbols from a and from b on."""
        length = np.zeros(len(a), np.int64)
        for depth, rank in reversed(self.levels):
            length += depth * (rank[a + length] == rank[b + length])
        going = np.ones(len(a), bool)
        for _ in range(PACKED - 1):
            going &= self.symbols[a + length] == self.symbols[b + length]
            length += going
        return length

    def _drop_first(self, repeated: np.ndarray, length: int) -> None:
        """Unmark the first start of each string that repeats.

        Two strings are equal if their beginnings and their ends are, as long
        as both together cover them.
        """
        place = np.flatnonzero(repeated)
        if len(place):
            depth, rank = max((level for level in self.levels if level[0] <= length), key=lambda level: level[0])
            string = rank[place].astype(np.int64) * len(rank) + rank[place + length - depth]
            repeated[place[np.unique(string, return_index=True)[1]]] = False

    def repeats(self, length: int, keep_first: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Stretches covered by strings of ``length`` that also start elsewhere: text, start, end.

        With ``keep_first``, only strings that also start earlier count; their
        ``length`` must be 7 or more.
        """
        match = self._match(self.sample, self.neighbour)
        long = match >= length
        change = np.zeros(len(self.symbols) + 1, np.int64)
        for place in (self.sample[long], self.neighbour[long]):
            np.add.at(change, place, 1)
            np.add.at(change, place + match[long] - length + 1, -1)
        repeated = np.cumsum(change)[: len(self.symbols)] > 0
        # A string must lie inside one text.
        inside = np.zeros(len(self.symbols) + 1, np.int64)
        fits = self.sizes >= length
        inside[self.starts[fits]] += 1
        np.add.at(inside, self.starts[fits] + self.sizes[fits] - length + 1, -1)
        repeated &= np.cumsum(inside)[: len(self.symbols)] > 0
        if keep_first:
            self._drop_first(repeated, length)
        edge = np.flatnonzero(np.diff(np.r_[False, repeated, False].astype(np.int8)))
        first, last = edge[::2], edge[1::2] - 1
        text = np.searchsorted(self.starts, first, "right") - 1
        return text, first - self.starts[text], last - self.starts[text] + length
