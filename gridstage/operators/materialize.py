"""Materialise intermediate results as Parquet in the shared work folder.

Iterative jobs write each round and read it back: this cuts the lineage (a lost
executor recomputes one round, not all of them) and gives the optimizer the real size
of the round, where a checkpoint would keep the size estimate of the plan that made it
(an estimate that grows multiplicatively over repeated self-joins).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gridstage.sources.warehouse import work_dir


class Scratch:
    """Folders one job creates under the work folder, removed by ``close``."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
        self._n = 0

    def write(self, df: DataFrame) -> DataFrame:
        self._n += 1
        path = f"{self.root}/{self._n:04d}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def close(self) -> None:
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(self.root)
        p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)
