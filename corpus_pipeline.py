"""Prepare a document corpus for training, stage by stage.

Each stage takes (spark, docs, folder) and returns the documents that the next one works
on; the last one returns packed sequences. ``run`` writes every stage's result as Parquet
in the shared checkpoint folder and reads it again, so a failure repeats one stage only.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridstage.llm.common import checkpoint_folder, table
from gridstage.llm.language import in_known_languages
from gridstage.llm.mixing import mixed_documents
from gridstage.llm.packing import pack
from gridstage.llm.privacy import without_private_data
from gridstage.llm.simhash import one_of_each_group


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose text is in no language that can be told."""
    return in_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return one_of_each_group(docs, shingle=3, max_bits=3)


def remove_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put placeholders for personal data and the terms that disclose it."""
    return without_private_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out or repeat documents until the sources have their target shares."""
    return mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("private_data", remove_private_data),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    work = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
