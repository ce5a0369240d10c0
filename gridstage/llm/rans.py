"""Range asymmetric numeral system coding of token ids, with one static frequency table.

A block holds its ids in rows of ``lanes`` neighbours. Every lane is a coder of its own, so a
row is coded at once; all lanes share one stream of 32-bit words. The states of the lanes are
kept every ``CHECKPOINT_ROWS`` rows, so a reader can start in the middle of a block.

Coding runs from the last row to the first, as decoding gives the ids back in reverse.
"""

from __future__ import annotations

import struct

import numpy as np

LOW = 31  # states stay in [2 ** LOW, 2 ** (LOW + 32))
LANES = 1024
CHECKPOINT_ROWS = 256
HEADER = struct.Struct("<QII")  # ids, lanes, words

U = np.uint64


class FrequencyTable:
    """Shares of the ids in a corpus, scaled to whole numbers of at least 1."""

    def __init__(self, ids: np.ndarray, counts: np.ndarray):
        order = np.argsort(ids)
        self.ids = np.asarray(ids, dtype=np.uint32)[order]
        counts = np.asarray(counts, dtype=np.float64)[order]
        # A few slots for each id; larger tables no longer fit a processor's cache.
        self.scale = len(self.ids).bit_length() + 2
        room = (1 << self.scale) - len(self.ids)
        shares = 1 + np.floor(counts / max(counts.sum(), 1) * room).astype(np.int64)
        if len(shares):
            shares[np.argmax(shares)] += (1 << self.scale) - shares.sum()
        self.shares = shares.astype(U)
        self.before = np.concatenate([[0], np.cumsum(shares)[:-1]]).astype(U)[: len(shares)]
        self.place = np.zeros(int(self.ids.max(initial=0)) + 1, dtype=np.int32)
        self.place[self.ids] = np.arange(len(self.ids))
        self._of_slot: np.ndarray | None = None

    @property
    def of_slot(self) -> np.ndarray:
        """The place in the table for each of the 2 ** scale slots."""
        if self._of_slot is None:
            self._of_slot = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.shares.astype(np.int64))
        return self._of_slot

    def encode(self, ids: np.ndarray) -> bytes:
        """One block. Every id must be in the table."""
        lanes = max(1, min(LANES, len(ids) // 64))
        at = self.place[ids]
        share, before = self.shares[at], self.before[at]
        limit = share << U(LOW + 32 - self.scale)
        state = np.full(lanes, 1 << LOW, dtype=U)
        words: list[np.ndarray] = []
        written, kept = 0, []
        for row in range(-(-len(ids) // lanes) - 1, -1, -1):
            part = slice(row * lanes, (row + 1) * lanes)
            f = share[part]
            x = state[: len(f)]
            full = x >= limit[part]
            out = x[full]
            words.append(out.astype(np.uint32))
            written += len(out)
            x[full] = out >> U(32)
            times = x // f
            x += times * (U(1 << self.scale) - f) + before[part]
            if row % CHECKPOINT_ROWS == 0:
                kept.append((written, state.copy()))
        stream = np.concatenate(words[::-1]) if words else np.zeros(0, np.uint32)
        # A reader at a checkpoint still needs the words written up to there.
        starts = np.array([written - n for n, _ in kept[::-1]], dtype="<u8")
        states = np.concatenate([s for _, s in kept[::-1]]) if kept else np.zeros(0, U)
        return b"".join([
            HEADER.pack(len(ids), lanes, written), starts.tobytes(),
            states.astype("<u8").tobytes(), stream.astype("<u4").tobytes(),
        ])

    def decode(self, block: bytes, first: int = 0, end: int | None = None) -> np.ndarray:
        """The ids from ``first`` to before ``end`` of a block, read from the checkpoint
        before ``first``."""
        count, lanes, n_words = HEADER.unpack_from(block)
        end = count if end is None else min(end, count)
        if first >= end:
            return np.zeros(0, dtype=np.uint32)
        points = -(-count // (lanes * CHECKPOINT_ROWS))
        starts = np.frombuffer(block, "<u8", points, HEADER.size)
        point = first // (lanes * CHECKPOINT_ROWS)
        states_at = HEADER.size + 8 * points
        state = np.frombuffer(block, "<u8", lanes, states_at + 8 * lanes * point).astype(U)
        words = np.frombuffer(block, "<u4", n_words, states_at + 8 * lanes * points).astype(U)
        used = int(starts[point])
        begin = point * lanes * CHECKPOINT_ROWS
        found = np.empty(min(count, -(-end // lanes) * lanes) - begin, dtype=np.int32)
        for row in range(0, len(found), lanes):
            x = state[: len(found) - row]
            slot = x & U((1 << self.scale) - 1)
            at = self.of_slot[slot]
            found[row : row + lanes] = at
            x[:] = self.shares[at] * (x >> U(self.scale)) + slot - self.before[at]
            empty = np.flatnonzero(x < U(1 << LOW))
            x[empty] = (x[empty] << U(32)) | words[used : used + len(empty)]
            used += len(empty)
        return self.ids[found[first - begin : end - begin]]
