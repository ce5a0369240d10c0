"""Near-duplicate documents by SimHash, matched with multi-index hashing.

A fingerprint has 64 bits: the majority bits of the hashes of all word shingles of a text.
Two fingerprints within three bits of each other agree to within one bit in at least one
half. So each half is a table of its own: every fingerprint looks up the 33 values that
differ from its half in at most one bit, and the fingerprints found are kept if their whole
distance is small enough. A table key has 32 bits, so few unrelated fingerprints meet.

Copies share a fingerprint and are one row throughout the search.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstage.llm.common import in_small_batches, saved, stored, table
from gridstage.llm.components import connected_components
from gridstage.operators.lookups import lookup_join

HALF = 32
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Shingles whose bits are added at a time.
BLOCK = 1 << 16


def simhash(text: str | None, shingle: int) -> int:
    """The fingerprint of a text, as a signed 64-bit number."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle + 1)
    last = ends[len(words) - n :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], 42) for a, b in zip(starts[:n].tolist(), last.tolist())], dtype=">u8")
    counts = sum(
        np.unpackbits(hashes[i : i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        for i in range(0, n, BLOCK)
    )
    return int(np.packbits(counts * 2 > n).view(">i8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """The rows with a fingerprint in place of their text; all other columns are numbers."""
    keys = [c for c in documents.columns if c != "text"]

    def hashed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([simhash(t, shingle) for t in batch["text"]], dtype=np.int64)
            yield batch[keys].assign(fingerprint=prints)

    schema = ", ".join(f"{c} long" for c in [*keys, "fingerprint"])
    return in_small_batches(documents).mapInPandas(hashed, schema)


def near_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints at most ``max_bits`` apart (3 or fewer)."""
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves searched within one bit find distances of up to 3 bits")
    low = F.lit((1 << HALF) - 1)
    halves = F.array(F.shiftrightunsigned("fingerprint", HALF), F.col("fingerprint").bitwiseAND(low))
    keyed = prints.select("fingerprint", F.posexplode(halves).alias("half", "value"))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(HALF)])
    probes = keyed.select(F.col("fingerprint").alias("a"), "half", F.explode(flips).alias("flip"), "value").select(
        "a", "half", F.col("value").bitwiseXOR(F.col("flip")).alias("value")
    )
    found = keyed.withColumnRenamed("fingerprint", "b")
    same = (probes["half"] == found["half"]) & (probes["value"] == found["value"])
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    # Spark takes the probes for as small as the fingerprints, 66 times too small, and would
    # broadcast them.
    return probes.hint("merge").join(found, same & (F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def rooted(prints: DataFrame, max_bits: int) -> DataFrame:
    """Add the root of its group to every row of ``prints``, one row per fingerprint."""
    roots = connected_components(near_fingerprints(prints.select("fingerprint"), max_bits))
    found = prints.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return found.withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, and
    component_id is the smallest doc_id that links lead to. Null, empty and blank texts
    have fingerprint zero; texts shorter than a shingle are one shingle. Repeated rows
    repeat in the result; a null doc_id never names a component unless it is alone in it.
    """
    prints = saved(fingerprints(documents.select("doc_id", "text"), shingle))
    smallest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    members = saved(rooted(smallest, max_bits))
    names = members.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = members.join(names, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicates_of(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    return near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each_group(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of each group of near-duplicates: the one with the smallest doc_id, or any if
    none has one. Of rows that share that doc_id one stays, too."""
    rows = stored(documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))
    prints = saved(fingerprints(rows.select("row", "document.doc_id", "document.text"), shingle))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    first = saved(prints.groupBy("fingerprint").agg(F.min(order).alias("first")))
    kept = saved(rooted(first, max_bits).groupBy("root").agg(F.min("first").alias("first")).select("first.row"))
    return lookup_join(rows, kept, ["row"], "inner").select(*[F.col("document")[c].alias(c) for c in documents.columns])
