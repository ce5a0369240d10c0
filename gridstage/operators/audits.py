"""Constraint audits.

Spark's Parquet tables enforce no keys, NOT NULL or CHECK constraints, so each
constraint of the warehouse model becomes a job that returns its violations. Every
audit aggregates before it shuffles: hot keys collapse in the map-side partial
aggregation, and anti joins compare one row per distinct key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstage.model import (
    DOMAINS, FOREIGN_KEYS, REQUIRED, TABLES, UNIQUE, primary_key,
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def audit_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, row_id, rows) for each required column left NULL."""
    frames = []
    for table, columns in REQUIRED.items():
        df = tables[table]
        key = primary_key(table)
        # One pass per table: unpivot the NULL flags of all its required columns.
        flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
        frames.append(
            df.select(F.col(key).alias("row_id"), F.explode(flags).alias("column_name"))
            .where(F.col("column_name").isNotNull())
            .groupBy("column_name", "row_id").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table_name"), "column_name", "row_id", "rows"))
    return _union(frames)


def audit_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, rows, distinct_rows) for NULL or shared keys."""
    frames = []
    for table in TABLES:
        df = tables[table]
        key = primary_key(table)
        distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = distinct_rows.groupBy(F.col(key).alias("key_value")).agg(
            F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        frames.append(
            per_key.where(F.col("key_value").isNull() | (F.col("rows") > 1))
            .select(F.lit(table).alias("table_name"), "key_value", "rows", "distinct_rows"))
    return _union(frames)


def audit_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, name, acronym, rows) for repeated pairs without NULL parts."""
    frames = []
    for table, (name_col, acr_col) in UNIQUE.items():
        df = tables[table]
        frames.append(
            df.where(F.col(name_col).isNotNull() & F.col(acr_col).isNotNull())
            .groupBy(F.col(name_col).alias("name"), F.col(acr_col).alias("acronym"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), "name", "acronym", "rows"))
    return _union(frames)


def audit_domain(tables: dict[str, DataFrame]) -> DataFrame:
    """(id_evento, tipo_gatilho, rows) for trigger types outside the allowed list."""
    column, allowed = DOMAINS["evento"]
    df = tables["evento"]
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(allowed))
            .groupBy(primary_key("evento"), column).agg(F.count(F.lit(1)).alias("rows")))


def audit_foreign_key(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, missing_id, rows) for child ids with no parent."""
    frames = []
    for fk in FOREIGN_KEYS:
        child = (tables[fk.child].where(F.col(fk.column).isNotNull())
                 .groupBy(F.col(fk.column).alias("missing_id"))
                 .agg(F.count(F.lit(1)).alias("rows")))
        parent = tables[fk.parent].select(F.col(fk.parent_key).alias("missing_id")).distinct()
        frames.append(
            child.join(parent, "missing_id", "left_anti")
            .select(F.lit(fk.child).alias("table_name"), F.lit(fk.column).alias("column_name"),
                    "missing_id", "rows"))
    return _union(frames)


def constraint_checks() -> list[tuple[str, str]]:
    """Every (table_name, check_kind) pair the warehouse model defines."""
    checks = [(t, "not_null") for t in REQUIRED]
    checks += [(t, "primary_key") for t in TABLES]
    checks += [(t, "unique") for t in UNIQUE]
    checks += [(t, "domain") for t in DOMAINS]
    checks += [(fk.child, "foreign_key") for fk in FOREIGN_KEYS]
    return checks


def audit_all_constraints(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check_kind, violations, passed): one row per check, zeros included.

    Each violation count equals the sum of the ``rows`` column of the matching audit,
    computed with fewer passes: missing required values and domain violations of a
    table come from one aggregate over it, and one grouping by id per table serves both
    its primary-key check and the foreign keys that point at it.
    """
    counts: list[DataFrame] = []

    def total(table: str, kind: str, df: DataFrame, column: str) -> None:
        counts.append(df.agg(F.sum(column).alias("violations")).select(
            F.lit(table).alias("table_name"), F.lit(kind).alias("check_kind"), "violations"))

    per_key = {}
    for table in TABLES:
        df = tables[table]
        flags = []
        if table in REQUIRED:
            flags.append(reduce(lambda a, b: a + b, [
                F.count(F.when(F.col(c).isNull(), 1)) for c in REQUIRED[table]]).alias("not_null"))
        if table in DOMAINS:
            column, allowed = DOMAINS[table]
            flags.append(F.count(F.when(F.col(column).isNotNull() & ~F.col(column).isin(allowed), 1))
                         .alias("domain"))
        if flags:
            flat = df.agg(*flags)
            counts.append(flat.select(F.lit(table).alias("table_name"), F.explode(F.array(*[
                F.struct(F.lit(c).alias("check_kind"), F.col(c).cast("long").alias("violations"))
                for c in flat.columns])).alias("c")).select("table_name", "c.check_kind", "c.violations"))
        key = primary_key(table)
        per_key[table] = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        total(table, "primary_key",
              per_key[table].where(F.col("_key").isNull() | (F.col("_n") > 1)), "_n")
    total_unique = audit_unique(tables).groupBy("table_name").agg(F.sum("rows").alias("violations"))
    counts.append(total_unique.select("table_name", F.lit("unique").alias("check_kind"), "violations"))
    for fk in FOREIGN_KEYS:
        child = (tables[fk.child].where(F.col(fk.column).isNotNull())
                 .groupBy(F.col(fk.column).alias("_key")).agg(F.count(F.lit(1)).alias("_n")))
        parent = per_key[fk.parent].where(F.col("_key").isNotNull()).select("_key")
        total(fk.child, "foreign_key", child.join(parent, "_key", "left_anti"), "_n")
    found = _union(counts).groupBy("table_name", "check_kind").agg(F.sum("violations").alias("violations"))
    checks = spark.createDataFrame(constraint_checks(), "table_name string, check_kind string")
    return (checks.join(found, ["table_name", "check_kind"], "left")
            .select("table_name", "check_kind",
                    F.coalesce("violations", F.lit(0)).cast("long").alias("violations"))
            .withColumn("passed", F.col("violations") == 0))


def duplicate_natural_keys(df: DataFrame, natural_key: list[str], id_col: str) -> DataFrame:
    """Natural keys (NULLs equal) held by two or more distinct ids: ids and lowest_id."""
    ids = df.select(*natural_key, id_col).distinct()
    return (ids.groupBy(*natural_key)
            .agg(F.count(id_col).alias("ids"), F.min(id_col).alias("lowest_id"))
            .where(F.col("ids") > 1))


def audit_duplicate_points(tables: dict[str, DataFrame]) -> DataFrame:
    return duplicate_natural_keys(
        tables["localizacao"], ["id_unidade_federativa", "latitude", "longitude"], "id_localizacao")


def audit_duplicate_terminals(tables: dict[str, DataFrame]) -> DataFrame:
    return duplicate_natural_keys(
        tables["terminal"],
        ["nm_terminal", "tensao_base", "agente", "id_localizacao", "codigo_estacao"],
        "id_terminal")
