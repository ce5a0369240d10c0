"""A warehouse is a folder holding one Parquet table per name, ``<root>/<name>.parquet``.

A table is either a single Parquet file or a folder of segments
``<name>.parquet/load_id=<id>/``, one per load that appended to it. Segments make a
repeated publish of the same load idempotent: it overwrites its own segment only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridstage.model import (
    STAGED_EVENT_SCHEMA, STAGED_METADATA_SCHEMA, WAREHOUSE_SCHEMAS,
)

SEGMENT_COLUMN = "load_id"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder, in order; none if it does not exist."""
    p, fs = _hadoop_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file at ``path`` (parents included), replacing any earlier one:
    a progress marker whose existence is the whole message."""
    p, fs = _hadoop_path(spark, path)
    fs.create(p, True).close()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder, which must not replace another one; nothing happens if it is missing."""
    p, fs = _hadoop_path(spark, source)
    to, _ = _hadoop_path(spark, target)
    if fs.exists(p):
        fs.mkdirs(to.getParent())
        if not fs.rename(p, to):
            raise RuntimeError(f"cannot move {source} to {target}")


def swap_folders(spark: SparkSession, folders: list[str], table: str, new: str, old: str) -> None:
    """Put the partition folders found under ``new`` in place of those of a table, which move
    under ``old``. A named folder that ``new`` lacks has no rows left and only moves. Stopped at
    any point, the same call finishes the rest."""
    for folder in folders:
        current, fresh, kept = (f"{base}/{folder}" for base in (table, new, old))
        published = f"{new}/_published/{folder}"
        emptied = not path_exists(spark, fresh) and not path_exists(spark, published)
        if (emptied or path_exists(spark, fresh)) and not path_exists(spark, kept):
            rename(spark, current, kept)
        if path_exists(spark, fresh):
            touch(spark, published)
            rename(spark, fresh, current)


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name with the schema's types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs keep intermediate tables and progress markers there, so that every executor
    can read them and a lost executor loses nothing.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        jd = spark.sparkContext.getCheckpointDir()
        d = jd if jd else None
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return d.rstrip("/")


class Warehouse:
    """Read and write the eight warehouse tables and the two staged tables."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))

    def _read(self, name: str, schema: T.StructType) -> DataFrame:
        # The declared schema also covers an emptied table, which holds no files.
        return conform(self.spark.read.schema(schema).parquet(self.path(name)), schema)

    def table(self, name: str, without_load: str | None = None) -> DataFrame:
        """A table's rows; ``without_load`` leaves out the segment of one load, which
        lets a repeated attempt of that load see the table as it was before it."""
        if without_load is None:
            return self._read(name, WAREHOUSE_SCHEMAS[name])
        schema = WAREHOUSE_SCHEMAS[name]
        with_segment = T.StructType(schema.fields + [T.StructField(SEGMENT_COLUMN, T.StringType())])
        df = self.spark.read.schema(with_segment).parquet(self.path(name))
        keep = F.col(SEGMENT_COLUMN).isNull() | (F.col(SEGMENT_COLUMN) != F.lit(without_load))
        return conform(df.where(keep), schema)

    def staged_events(self) -> DataFrame:
        return self._read("eventos_raw", STAGED_EVENT_SCHEMA)

    def staged_metadata(self) -> DataFrame:
        return self._read("metadados_raw", STAGED_METADATA_SCHEMA)

    def raw(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE_SCHEMAS}

    # -- writes ---------------------------------------------------------------------

    def write_segment(self, name: str, rows: DataFrame, load_id: str) -> None:
        """Publish ``rows`` as the segment of one load; re-running replaces only it."""
        schema = WAREHOUSE_SCHEMAS.get(name)
        out = conform(rows, schema) if schema is not None else rows
        (out.withColumn(SEGMENT_COLUMN, F.lit(load_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(SEGMENT_COLUMN)
            .parquet(self.path(name)))

    def truncate(self, name: str) -> None:
        """Replace the table by an empty one; keys restart because they continue
        from the largest stored id."""
        empty = self.spark.createDataFrame([], WAREHOUSE_SCHEMAS[name])
        (empty.withColumn(SEGMENT_COLUMN, F.lit("empty").cast("string"))
            .write.mode("overwrite").option("partitionOverwriteMode", "static")
            .partitionBy(SEGMENT_COLUMN).parquet(self.path(name)))

    def create_missing(self) -> None:
        """Create the warehouse tables that don't exist yet, empty. Loads do so first;
        reading a table that nobody created is an error."""
        for name in WAREHOUSE_SCHEMAS:
            if not self.exists(name):
                self.truncate(name)

    def segment(self, name: str, load_id: str) -> DataFrame:
        """The rows that one load appended to a table."""
        schema = WAREHOUSE_SCHEMAS[name]
        with_segment = T.StructType(schema.fields + [T.StructField(SEGMENT_COLUMN, T.StringType())])
        rows = self.spark.read.schema(with_segment).parquet(self.path(name))
        return conform(rows.where(F.col(SEGMENT_COLUMN) == load_id), schema)

    def with_segments(self, name: str) -> DataFrame:
        """All rows of a table with the segment that each belongs to."""
        if name not in WAREHOUSE_SCHEMAS:
            return self.raw(name).withColumn(SEGMENT_COLUMN, F.col(SEGMENT_COLUMN).cast("string"))
        schema = T.StructType(WAREHOUSE_SCHEMAS[name].fields + [T.StructField(SEGMENT_COLUMN, T.StringType())])
        return conform(self.spark.read.schema(schema).parquet(self.path(name)), schema)

    def swap_segments(self, name: str, segments: list[str], new: str, old: str) -> None:
        """Put the segments found in folder ``new`` in place of those of a table (see
        ``swap_folders``)."""
        swap_folders(self.spark, [f"{SEGMENT_COLUMN}={s}" for s in segments], self.path(name), new, old)

    def copy_from(self, source: "Warehouse", names: list[str], load_id: str = "initial") -> None:
        """Create segmented tables here from another warehouse's tables."""
        for name in names:
            self.write_segment(name, source.raw(name), load_id)
