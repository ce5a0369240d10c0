"""Remove passages that repeat anywhere in a corpus, byte for byte.

A suffix order of the whole corpus would show each string next to its copies. Building one
column by column, a symbol per document and round, takes as many rounds as the longest
document has bytes. Here the same construction runs on short excerpts that are known to
belong together:

1. In every stretch as long as the shortest passage to remove, the 32-byte string of lowest
   hash is an anchor. Equal passages have equal anchors, at equal places.
2. Excerpts around an anchor that occurs more than once are lined up at it.
3. From their last column to their first, each round puts one more symbol before every
   excerpt's suffix and updates the order of the suffixes and the length that neighbours
   have in common. A suffix that shares enough with a neighbour repeats.

Copies of a whole text take part once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstage.llm.characters import mixed
from gridstage.llm.common import checkpoint_folder, saved, table
from gridstage.operators.materialize import Scratch

ANCHOR = 32
# Bytes hashed at a time, and excerpts ordered together.
STRETCH = 1 << 20
EXCERPTS = 16_384
# Digests of excerpts that a task remembers at a time.
REMEMBERED = 200_000
TEXT = ["text_key", "text_check"]


def _running(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` of each ``width`` neighbouring values, from overlapping powers of two."""
    span = 1
    while span * 2 <= width:
        values = best(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return best(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of the anchors of a byte array of at least ``length`` bytes."""
    hashes = data.astype(np.uint64) + np.uint64(1)
    span = 1
    while span < ANCHOR:
        hashes = mixed(hashes[:-span] * np.uint64(0x9E3779B97F4A7C15 + 2 * span) + hashes[span:])
        span *= 2
    rank = (hashes >> np.uint64(32)).astype(np.uint32)
    width = length - ANCHOR + 1
    lowest = _running(np.minimum, rank, width)
    edge = np.zeros(width - 1, dtype=np.uint32)
    chosen = _running(np.maximum, np.concatenate([edge, lowest, edge]), width)
    at = np.flatnonzero(chosen == rank)
    return at, hashes[at]


def find_anchors(texts: DataFrame, length: int) -> DataFrame:
    """(text_key, text_check, at, anchor) of all texts (text_key, text_check, data)."""

    def found(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            long_enough = batch[batch["data"].map(len) >= length]
            group = long_enough["data"].map(len).cumsum() // STRETCH
            for _, part in long_enough.groupby(group):
                sizes = part["data"].map(len).to_numpy()
                at, anchor = anchors(np.frombuffer(b"".join(part["data"]), dtype=np.uint8), length)
                ends = np.cumsum(sizes)
                row = np.searchsorted(ends, at, side="right")
                inside = at + ANCHOR <= ends[row]
                row, at, anchor = row[inside], at[inside] - (ends - sizes)[row[inside]], anchor[inside]
                yield pd.DataFrame({k: part[k].to_numpy()[row] for k in TEXT} | {"at": at, "anchor": anchor.view(np.int64)})

    return texts.mapInPandas(found, "text_key long, text_check int, at int, anchor long")


def repeated_starts(excerpts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Which ``length``-symbol strings of each excerpt another excerpt of its group repeats.

    ``excerpts`` has a row per excerpt, aligned in columns, -1 where a text has ended;
    ``group`` is ascending. The result has a column for each start that leaves room.
    """
    rows, columns = excerpts.shape
    symbols = np.ascontiguousarray(excerpts.T)
    repeated = np.zeros((columns - length + 1, rows), dtype=bool)
    order = np.arange(rows)
    common = np.zeros(rows, dtype=np.int32)  # with the suffix before, in order
    for column in range(columns - 1, -1, -1):
        symbol = symbols[column][order]
        key = group[order] * 512 + symbol
        if column == columns - 1 or (key[1:] < key[:-1]).any():
            moved = np.argsort(key, kind="stable")
            key, symbol = key[moved], symbol[moved]
        else:
            moved = None
        same = np.zeros(rows, dtype=bool)
        same[1:] = (key[1:] == key[:-1]) & (symbol[1:] >= 0)
        if moved is None:
            common = np.where(same, common + 1, 0)
        else:
            # Two suffixes share what every pair between them shared before.
            at = np.flatnonzero(same)
            ranges = np.column_stack([moved[at - 1] + 1, moved[at] + 1]).ravel()
            least = np.minimum.reduceat(np.append(common, 0), ranges)[::2] if len(at) else common[:0]
            common = np.zeros(rows, dtype=np.int32)
            common[at] = least + 1
            order = order[moved]
        if column <= columns - length:
            enough = common >= length
            enough[:-1] |= enough[1:]
            repeated[column, order] = enough
    return repeated.T


def _excerpts(texts: DataFrame, shared: DataFrame, before: int, after: int) -> DataFrame:
    """The bytes around every shared anchor (text_key, text_check, at, anchor, texts).

    Equal excerpts of one task, as from copies or from a word repeated over and over, are
    cut once. The others are sure to repeat: they have no bytes, only their ``size``.
    """
    marks = shared.groupBy(*TEXT).agg(F.collect_list(F.struct("at", "anchor", "texts")).alias("marks"))
    columns = [*TEXT, "at", "anchor", "texts", "size", "excerpt"]

    def cut(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, rows, first = None, [], {}
        for batch in batches:
            for key, check, data, at, anchor, texts in batch.itertuples(index=False):
                if (key, check) == last:
                    continue  # copies of a text follow each other
                last = key, check
                for a, name, n in zip(at.tolist(), anchor.tolist(), texts.tolist()):
                    excerpt = data[max(0, a - before) : a + after]
                    place = key, check, a, name, n, len(excerpt)
                    digest = xxhash.xxh3_128_digest(excerpt), min(a, before)
                    if digest not in first:
                        first[digest] = place
                        rows.append((*place, excerpt))
                    else:
                        rows.append((*place, None))
                        if earlier := first[digest]:
                            rows.append((*earlier, None))
                            first[digest] = None
                    if len(rows) >= 4096:
                        yield pd.DataFrame(rows, columns=columns)
                        rows = []
                if len(first) > REMEMBERED:
                    first = {}
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    return (
        texts.join(marks, TEXT).select(*TEXT, "data", "marks.at", "marks.anchor", "marks.texts")
        .mapInPandas(cut, "text_key long, text_check int, at int, anchor long, texts long, size int, excerpt binary")
    )


def _compare(rows: pd.DataFrame, before: int, length: int, group_rows: int) -> pd.DataFrame:
    """Repeated ranges of the excerpts of some anchors. An anchor in more than
    ``group_rows`` texts is compared in parts; for these the digests of its strings are
    returned too, so that copies in different parts can meet."""
    sure = rows[rows["excerpt"].isna() & (rows["size"] >= length)]
    start = np.maximum(sure["at"] - before, 0)
    none = lambda n: pd.array([None] * n, dtype="Int64")
    sure = sure[TEXT].assign(start=start, end=start + sure["size"], digest=none(len(sure)))
    rows = rows[rows["excerpt"].notna()].drop_duplicates([*TEXT, "at"]).sort_values(["anchor", *TEXT, "at"])
    if rows.empty:
        return sure
    at, anchor = rows["at"].to_numpy(), rows["anchor"].to_numpy()
    group = np.cumsum(np.append(0, anchor[1:] != anchor[:-1]))
    symbols = np.full((len(rows), before + length), -1, dtype=np.int16)
    for i, (excerpt, left) in enumerate(zip(rows["excerpt"], np.maximum(before - at, 0))):
        symbols[i, left : left + len(excerpt)] = np.frombuffer(excerpt, dtype=np.uint8)
    repeated = repeated_starts(symbols, group, length)

    def ranges(row: np.ndarray, first: np.ndarray, last: np.ndarray, **more: np.ndarray | bool | None) -> pd.DataFrame:
        places = {"start": at[row] - before + first, "end": at[row] - before + last + length}
        return pd.DataFrame({k: rows[k].to_numpy()[row] for k in TEXT} | places | more)

    edges = np.diff(np.pad(repeated, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    row, first = np.nonzero(edges == 1)
    found = [sure, ranges(row, first, np.nonzero(edges == -1)[1] - 1, digest=none(len(row)))]
    in_parts = rows["texts"].to_numpy() > group_rows
    if in_parts.any():
        full = (symbols[:, : before + 1] >= 0) & (symbols[:, length - 1 :] >= 0)
        row, first = np.nonzero(full & in_parts[:, None])
        digests = [xxhash.xxh3_64_intdigest(symbols[r, f : f + length].tobytes()) - 2**63 for r, f in zip(row, first)]
        strings = ranges(row, first, first, digest=pd.array(digests, dtype="Int64"))
        # One of those that were matched here stands for all of them.
        found.append(strings[~(strings["digest"].duplicated() & repeated[row, first])])
    return pd.concat(found)


def find_repeats(texts: DataFrame, length: int, group_rows: int = EXCERPTS) -> DataFrame:
    """(text_key, text_check, spans): the byte ranges of each text (text_key, text_check,
    data) covered by strings of ``length`` bytes that occur elsewhere too."""
    # Anchors are many: written as Parquet they take a third of a checkpoint's space.
    checkpoint_folder(texts.sparkSession)
    scratch = Scratch(texts.sparkSession, "passages")
    try:
        return _find_repeats(texts, length, group_rows, scratch)
    finally:
        scratch.close()


def _find_repeats(texts: DataFrame, length: int, group_rows: int, scratch: Scratch) -> DataFrame:
    known = scratch.write(find_anchors(texts, length).groupBy(*TEXT, "at", "anchor").agg((F.count("*") > 1).alias("copied")))
    times = scratch.write(
        known.groupBy("anchor", *TEXT).agg(F.count("*").alias("times"))
        .groupBy("anchor").agg(F.sum("times").alias("times"), F.count("*").alias("texts")).where("times > 1")
    )
    shared = known.join(times, "anchor").select(*TEXT, "at", "anchor", "texts")
    # Excerpts sure to repeat need no company and are dealt out evenly.
    place = F.xxhash64(*TEXT, "at")
    part = F.pmod(place, F.ceil(F.col("texts") / group_rows))
    groups = max(1, -(-2 * (times.agg(F.sum("times")).first()[0] or 0) // group_rows))
    bucket = F.pmod(F.when(F.col("excerpt").isNull(), place).otherwise(F.xxhash64("anchor", part)), F.lit(groups))
    before = length - ANCHOR
    found = scratch.write(
        _excerpts(texts, shared, before, length)
        .groupBy(bucket.alias("bucket"))
        .applyInPandas(
            lambda rows: _compare(rows, before, length, group_rows),
            "text_key long, text_check int, start int, end int, digest long",
        )
    )
    strings = found.where("digest is not null").distinct()
    met = strings.groupBy("digest").agg(F.count("*").alias("places")).where("places > 1").select("digest")
    copied = known.where("copied").select(*TEXT).distinct()
    spans = (
        found.where("digest is null").drop("digest")
        .union(strings.join(met, "digest").select(*TEXT, "start", "end"))
        .union(copied.select(*TEXT, F.lit(0), F.lit(2**31 - 1)))
    )
    return saved(spans.groupBy(*TEXT).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")))


def without_repeated_substrings(documents: DataFrame, length: int = 400) -> DataFrame:
    """(document, n_bytes, removed, kept): every input row as a struct, the size of its UTF-8
    text, the ranges removed from it, and the bytes left.

    A byte goes if any string of ``length`` bytes over it also starts elsewhere, in the same
    text or another; all occurrences go, the first included. Null counts as empty, and texts
    shorter than ``length`` stay whole. Repeated rows are copies of each other. A removed
    range can end inside a character, so ``kept`` is binary. An empty table gives no rows.
    """
    if length <= ANCHOR:
        raise ValueError(f"passages must be longer than {ANCHOR} bytes")

    @F.pandas_udf("n_bytes long, removed array<struct<start:int,end:int>>, kept binary")
    def cut(data: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, first, last in zip(data, starts, ends):
            removed, kept, at = [], [], 0
            for a, b in zip(*(x.tolist() if x is not None else () for x in (first, last))):
                b = min(b, len(text))
                if removed and a <= removed[-1]["end"]:
                    removed[-1]["end"] = at = max(at, b)
                else:
                    kept.append(text[at:a])
                    removed.append({"start": a, "end": b})
                    at = b
            rows.append((len(text), removed, b"".join([*kept, text[at:]])))
        return pd.DataFrame(rows, columns=["n_bytes", "removed", "kept"])

    text = F.coalesce(F.col("document.text"), F.lit(""))
    keys = F.xxhash64(text).alias("text_key"), F.hash(text).alias("text_check")
    rows = documents.select(F.struct("*").alias("document")).select("document", *keys, text.cast("binary").alias("data"))
    spans = find_repeats(rows.select(*TEXT, "data"), length)
    return (
        rows.join(spans, TEXT, "left")
        .select("document", cut("data", F.col("spans.start"), F.col("spans.end")).alias("cut"))
        .select("document", "cut.*")
    )


def without_repeated_substrings_of(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that repeat. In ``text``,
    a mark stands for a character that was cut apart."""
    result = without_repeated_substrings(table(spark, folder, "documents").select("doc_id", "text"))
    return result.select(
        "document.doc_id", "n_bytes",
        (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )
