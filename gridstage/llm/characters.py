"""Words and character n-grams of many texts at once, as hashes in NumPy arrays.

Texts are read in stretches of bounded length. Prefix sums of a polynomial over the code
points give the hash of any substring in constant time, so tokens and n-grams are hashed
without ever being cut out of the text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Characters looked at together. A longer text is read in stretches of this length.
STRETCH = 1 << 18
BASE = 0x9E3779B97F4A7C15
BLANK, LETTER, DIGIT, MARK = range(4)


class Tokens(NamedTuple):
    """Runs of characters of one class: text number, start, end, hash and class, and the
    prefix sums they were hashed with."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    kind: np.ndarray
    sums: np.ndarray


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    kinds = np.full(0x110000, MARK, dtype=np.uint8)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            kinds[code] = LETTER
        elif c.isspace():
            kinds[code] = BLANK
        elif c.isdigit():
            kinds[code] = DIGIT
    return kinds


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    n = 2 * STRETCH + 2
    up, down = np.full(n, BASE, dtype=np.uint64), np.full(n, pow(BASE, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the information of each hash over all of its bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def substring_hash(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mixed((sums[end] - sums[start]) * _powers()[1][start])


def _tokens(rows: list[int], parts: list[str]) -> Tokens:
    codes = np.frombuffer("\n".join(parts).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    offsets = np.cumsum([0] + [len(p) + 1 for p in parts[:-1]])
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * _powers()[0][: len(codes)], out=sums[1:])
    kinds = _classes()[codes]
    cuts = np.flatnonzero(kinds[1:] != kinds[:-1]) + 1
    start = np.concatenate([[0], cuts]) if len(codes) else cuts
    end = np.concatenate([cuts, [len(codes)]]) if len(codes) else cuts
    full = kinds[start] != BLANK
    start, end = start[full], end[full]
    row = np.asarray(rows)[np.searchsorted(offsets, start, side="right") - 1]
    return Tokens(row, start, end, substring_hash(sums, start, end), kinds[start], sums)


def tokens(texts: Iterable[str | None]) -> Iterator[Tokens]:
    """The tokens of all texts, some texts at a time; a text without any has none."""
    rows: list[int] = []
    parts: list[str] = []
    size = 0
    for row, text in enumerate(texts):
        for at in range(0, len(text or ""), STRETCH):
            part = text[at : at + STRETCH]
            if size + len(part) > STRETCH:
                yield _tokens(rows, parts)
                rows, parts, size = [], [], 0
            rows.append(row)
            parts.append(part)
            size += len(part) + 1
    if parts:
        yield _tokens(rows, parts)
