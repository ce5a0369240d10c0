"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A word is a run of characters other than blanks and the ASCII control blanks.
WORD = r"[^\x20\x09-\x0D]+"

# Texts handed to a Python worker at a time, unless the session asks for another number than
# Spark's own. A batch is held in the JVM, in Arrow and in Python at once.
BATCH_SETTING, SPARK_BATCH, TEXT_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch", "10000", "1000"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder that the cluster names in ``spark.checkpoint.dir``. Only a session
    on one machine may do without the setting; it gets a temporary folder."""
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder and not re.match(r"local(\[[^,\]]*(,[^\]]*)?\])?$", context.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="corpus-"))
    return context.getCheckpointDir()


def in_small_batches(documents: DataFrame) -> DataFrame:
    """The same rows, in a session that hands texts to Python in small batches."""
    conf = documents.sparkSession.conf
    if conf.get(BATCH_SETTING) == SPARK_BATCH:
        conf.set(BATCH_SETTING, TEXT_BATCH)
    return documents


def saved(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder and read it back, so
    that a lost executor never restarts the steps before it."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """The same as ``saved``, but as Parquet, which takes less room for whole texts."""
    folder = f"{checkpoint_folder(df.sparkSession)}/rows-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def uniform(*columns: Column) -> Column:
    """A repeatable draw from (0, 1) hashed from the given columns."""
    bits = F.shiftrightunsigned(F.xxhash64(*columns), 12)
    return (bits.cast("double") + 0.5) / F.lit(float(2**52))


def shared_out(ids: DataFrame, label: str, rows: int) -> DataFrame:
    """At most ``rows`` of ``ids`` (doc_id and a label), chosen by hash: an equal share for
    every label, so that rare ones are not crowded out, and what they leave for the others.

    Only ids whose hash is low enough to be chosen are ranked, about four times ``rows``
    however many there are. Repeated ids count once.
    """
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    # One row for each label.
    sizes = ids.groupBy(label).agg(F.approx_count_distinct("doc_id").alias("size"))
    labels, total = sizes.agg(F.count("*"), F.sum("size")).first()
    share = max(1, rows // max(1, labels))
    # Twice what is wanted, as sizes are estimates and hashes are not quite even.
    reach = F.greatest((2 * share + 100) / F.col("size"), F.lit((2 * rows + 100) / max(1, total or 0)))
    low = F.xxhash64("doc_id").cast("double") / 2.0**64 + 0.5 <= reach
    near = ids.join(F.broadcast(sizes), label).where(low).select("doc_id", label).distinct()
    place = F.row_number().over(Window.partitionBy(label).orderBy(*order))
    return near.withColumn("extra", place > share).orderBy("extra", *order).limit(rows).drop("extra")


def labelled_sample(ids: DataFrame, documents: DataFrame, label: str, rows: int) -> DataFrame:
    """The documents named by at most ``rows`` of ``ids`` (see ``shared_out``). Only the
    chosen ids are broadcast, so the text is never shuffled."""
    chosen = shared_out(ids, label, rows)
    return in_small_batches(documents).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
