"""Pack documents into training sequences of several permitted lengths.

Longest pieces first, each piece goes into the open sequence it fills best. If none has
room, a new one is opened in the permitted length that costs least per word it would hold
when filled from the pieces still to be packed. At the end every sequence is downsized to
the shortest permitted length that holds its contents, so the lengths are chosen jointly
by what they cost rather than fixed in advance.

Packing runs inside each input partition, on a bounded number of words, pieces and
characters at a time: nothing is shuffled, and a lost task repeats only its own part.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from gridstage.llm.common import WORD, in_small_batches, table

LENGTHS = (512, 1024, 2048, 4096)
# Words packed together: enough that almost every sequence is filled to its end.
BATCH_WORDS = 2_000_000
# Pieces and characters that end a batch earlier: many empty texts, or very long words.
BATCH_PIECES = 250_000
BATCH_CHARACTERS = 32_000_000
# Cost of a sequence of n places: n for the places and n * n / ATTENTION for attention.
ATTENTION = 65_536
SCHEMA = "sequence_id long, capacity int, position int, doc_id long, piece int, first_char int, words int, text string"


def sequence_cost(capacity: int) -> float:
    return capacity + capacity * capacity / ATTENTION


def words_held(capacity: int, first: int, distinct: Sequence[int], left: Counter[int]) -> int:
    """Words in a new sequence that starts with a piece of ``first`` words and then takes
    the longest pieces that fit. ``distinct`` holds the sizes in order, ``left`` how many of
    each are still to be packed."""
    held = first
    at = bisect_right(distinct, capacity - held)
    while at and distinct[at - 1]:
        size = distinct[at - 1]
        held += size * min(left[size], (capacity - held) // size)
        at = min(at - 1, bisect_right(distinct, capacity - held))
    return held


def best_fit(sizes: Sequence[int], lengths: Sequence[int]) -> list[tuple[int, int]]:
    """(bin, position) of each item; no size may exceed the largest length."""
    lengths = sorted(lengths)
    placed: list[tuple[int, int]] = [(0, 0)] * len(sizes)
    used: list[int] = []
    room: list[int] = []  # the free spaces that some open bin has, in order
    with_room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    left_over = Counter(sizes)
    distinct = sorted(left_over)

    def cost_per_word(capacity: int, first: int) -> float:
        held = words_held(capacity, first, distinct, left_over)
        return sequence_cost(lengths[bisect_left(lengths, held)]) / max(1, held)

    for item in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        size = sizes[item]
        left_over[size] -= 1
        if not left_over[size]:
            distinct.pop()
        if (at := bisect_left(room, size)) < len(room):
            space = room[at]
            number, capacity = with_room[space].pop()
            if not with_room[space]:
                room.pop(at)
        else:
            capacity = min((c for c in lengths if c >= size), key=lambda c: cost_per_word(c, size))
            number = len(used)
            used.append(0)
        placed[item] = (number, used[number])
        used[number] += size
        left = capacity - used[number]
        if not with_room[left]:
            insort(room, left)
        with_room[left].append((number, capacity))
    return placed


def pieces(text: str | None, longest: int) -> Iterator[tuple[int, int, str]]:
    """Cut a text into (first character, words, piece); joined, the pieces are the text."""
    text = text or ""
    start = count = 0
    for word in re.finditer(WORD, text):
        if count == longest:
            yield start, count, text[start : word.start()]
            start, count = word.start(), 0
        count += 1
    yield start, count, text[start:]


def pack(
    documents: DataFrame,
    lengths: Sequence[int] = LENGTHS,
    batch_words: int = BATCH_WORDS,
    batch_pieces: int = BATCH_PIECES,
    batch_characters: int = BATCH_CHARACTERS,
) -> DataFrame:
    """One row per piece of each document, with the sequence and position that hold it.

    ``documents`` has doc_id and text; other columns are ignored. Lengths and positions
    count words. A document longer than the longest sequence is cut into several pieces.
    Null and empty texts are one piece of no words, which fits anywhere; repeated rows are
    packed as often as they occur; an empty table gives no rows.
    """
    lengths = sorted(lengths)

    def packed(rows: list[tuple], first: int) -> tuple[pd.DataFrame, int]:
        placed = best_fit([r[3] for r in rows], lengths)
        frame = pd.DataFrame(rows, columns=["doc_id", "piece", "first_char", "words", "text"])
        frame["doc_id"] = frame["doc_id"].astype("Int64")
        frame["sequence_id"] = [first + number for number, _ in placed]
        frame["position"] = [position for _, position in placed]
        filled = frame.groupby("sequence_id")["words"].sum()
        smallest = {k: lengths[bisect_left(lengths, n)] for k, n in filled.items()}
        frame["capacity"] = frame["sequence_id"].map(smallest)
        return frame[[c.split()[0] for c in SCHEMA.split(", ")]], first + len(filled)

    def pack_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 40
        rows, words, characters = [], 0, 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"]):
                for i, (start, n, piece) in enumerate(pieces(text, lengths[-1])):
                    rows.append((None if pd.isna(doc_id) else int(doc_id), i, start, n, piece))
                    words += n
                    characters += len(piece)
                    if words >= batch_words or len(rows) >= batch_pieces or characters >= batch_characters:
                        frame, number = packed(rows, number)
                        yield frame
                        rows, words, characters = [], 0, 0
        if rows:
            yield packed(rows, number)[0]

    return in_small_batches(documents).select("doc_id", "text").mapInPandas(pack_partition, SCHEMA)


def packed_sequences_of(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the corpus packed into sequences of 512 to 4,096 words."""
    return pack(table(spark, folder, "documents"))
