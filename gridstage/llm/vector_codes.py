"""Compress vectors to a few bytes each: one codebook entry for each part of a vector.

All arithmetic is on integers, so every run on any machine gives the same codes. To find the
nearest of many entries, parts and entries are padded with zeros to a power of two, n, and put
through a Walsh-Hadamard transform. It multiplies every squared distance by n and gathers most
of it in the first coefficients, ordered by how often their pattern changes sign (sequency).
Squared differences are added up in that order, and an entry is given up as soon as its sum
exceeds the whole distance of another one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstage.llm.common import stored, table
from gridstage.operators.lookups import lookup_join

# Parts compared with all entries at a time.
ROWS = 1024


def sequency_transform(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of integer rows, zero-padded to a power of two."""
    size = 1 << max(0, rows.shape[1] - 1).bit_length()
    signs = np.ones((1, 1), dtype=np.int64)
    while len(signs) < size:
        signs = np.block([[signs, signs], [signs, -signs]])
    signs = signs[np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1))]
    return rows @ signs[:, : rows.shape[1]].T


def nearest_entries(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``parts`` the nearest entry, ties to the first, and the squared distance."""
    index, distance = np.zeros(len(parts), dtype=np.int64), np.zeros(len(parts), dtype=np.int64)
    of_entries = sequency_transform(entries)
    size = of_entries.shape[1]
    for at in range(0, len(parts), ROWS):
        of_parts = sequency_transform(parts[at : at + ROWS])
        done = max(1, size // 4)
        sums = np.zeros((len(of_parts), len(entries)), dtype=np.int64)
        for k in range(done):
            sums += np.square(of_parts[:, k, None] - of_entries[None, :, k])
        # The whole distance of one promising entry bounds that of the nearest.
        bound = np.square(of_parts - of_entries[sums.argmin(axis=1)]).sum(axis=1)
        row, entry = np.nonzero(sums <= bound[:, None])
        sums = sums[row, entry]
        while done < size:
            upto = min(size, 2 * done)
            sums = sums + np.square(of_parts[row, done:upto] - of_entries[entry, done:upto]).sum(axis=1)
            near = sums <= bound[row]
            row, entry, sums, done = row[near], entry[near], sums[near], upto
        best = np.lexsort((entry, sums, row))
        first = best[np.unique(row[best], return_index=True)[1]]
        index[at : at + ROWS], distance[at : at + ROWS] = entry[first], sums[first] // size
    return index, distance


def integer_vectors(vectors: DataFrame, parts: int, scale: int) -> DataFrame:
    """(vec_id, label, values) with each component x as floor(scale * x), without vectors that
    are null or hold null or non-finite components. Shorter vectors than the longest, and a
    length that ``parts`` does not divide, are continued with zeros."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    doubles = F.col("embedding").cast("array<double>").alias("vector")
    kept = vectors.select("vec_id", "label", doubles).where(F.col("vector").isNotNull() & F.forall("vector", finite))
    length = kept.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-length // parts))
    # Beyond this, sums of squares would no longer fit 64 bits.
    limit = int((2**61 / (2 * width) ** 3) ** 0.5)
    fits = F.when(F.forall("vector", lambda x: F.abs(x) * scale < limit), F.transform("vector", lambda x: F.floor(x * scale).cast("long")))
    values = F.coalesce(fits, F.raise_error(F.lit(f"a vector has a component of {limit / scale:.0f} or more")).cast("array<long>"))
    padding = F.array_repeat(F.lit(0).cast("long"), F.lit(parts * width) - F.size("vector"))
    return kept.select("vec_id", "label", F.concat(values, padding).alias("values"))


def _parts(batch: pa.RecordBatch, parts: int) -> np.ndarray:
    """(row, part, position) of the values in an Arrow batch."""
    return batch.column("values").flatten().to_numpy().reshape(len(batch), parts, -1)


def _improved(rows: DataFrame, books: np.ndarray) -> np.ndarray:
    """Every entry replaced by the floored mean of the parts that are nearest to it."""
    parts, entries, width = books.shape

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts, entries, width + 1), dtype=np.int64)  # the last one counts
        for batch in batches:
            cut = _parts(batch, parts)
            for p in range(parts):
                one = np.ones((len(cut), 1), dtype=np.int64)
                np.add.at(totals[p], nearest_entries(cut[:, p], books[p])[0], np.hstack([cut[:, p], one]))
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals.ravel()[used])], ["at", "total"])

    # At most one row for each component of the codebooks.
    found = rows.select("values").mapInArrow(summed, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).toPandas()
    totals = np.zeros(parts * entries * (width + 1), dtype=np.int64)
    totals[found["at"].to_numpy(dtype=np.int64)] = found["total"]
    totals = totals.reshape(parts, entries, width + 1)
    count = totals[:, :, -1:]
    return np.where(count > 0, totals[:, :, :-1] // np.maximum(count, 1), books)


def product_codes(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (vec_id, embedding, label), and the codebooks (part, entry, position).

    The codes are (vec_id, label, entries, error): the number of the nearest entry for each part
    and the squared distance to them. Codebooks start as the ``entries`` vectors of smallest
    vec_id and are improved over all vectors ``rounds`` times. See ``integer_vectors`` for
    vectors that take no part; without any, codes and codebooks are empty. Repeated rows count
    each time.
    """
    rows = stored(integer_vectors(vectors, parts, scale))
    first = rows.orderBy("vec_id", "values").limit(entries).toPandas()
    if first.empty:
        empty = rows.select("vec_id", "label", F.array().cast("array<int>").alias("entries"), F.lit(0).cast("long").alias("error"))
        return empty, np.zeros((parts, 0, 0), dtype=np.int64)
    books = np.stack(first["values"]).astype(np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _improved(rows, books)

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cut = _parts(batch, parts)
            found = [nearest_entries(cut[:, p], books[p]) for p in range(parts)]
            codes = pa.FixedSizeListArray.from_arrays(pa.array(np.stack([f[0] for f in found], axis=1).ravel(), pa.int32()), parts)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), codes.cast(pa.list_(pa.int32())), pa.array(sum(f[1] for f in found))],
                ["vec_id", "label", "entries", "error"],
            )

    types = dict(rows.dtypes)
    schema = f"vec_id {types['vec_id']}, label {types['label']}, entries array<int>, error long"
    return rows.mapInArrow(coded, schema), books


def vector_codes_of(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of all embeddings in hexadecimal, with the error of each vector and label."""
    codes, books = product_codes(table(spark, folder, "embeddings"))
    codes = stored(codes)
    # A null label is a label like any other.
    key = [F.coalesce(F.col("label").cast("string"), F.lit("")).alias("name"), F.col("label").isNull().alias("unnamed")]
    totals = codes.groupBy(*key).agg(F.sum("error").alias("label_error"))
    code = F.array_join(F.transform("entries", lambda e: F.lower(F.lpad(F.hex(e), 2, "0"))), "")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return lookup_join(codes.select("*", *key), totals, ["name", "unnamed"]).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
