"""Find out what nobody declared: references, keys, near-equal names and near points."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridstage.functions.geo import EARTH_KM, distance_km
from gridstage.functions.text import not_blank, strip_space
from gridstage.model import METADATA_FILE_COLUMNS, TABLES
from gridstage.operators.materialize import Scratch
from gridstage.plans.staging import data_rows
from gridstage.sources.warehouse import Warehouse


# -- references ---------------------------------------------------------------------------

def column_values(tables: dict[str, DataFrame], places: list[tuple[str, str]]) -> DataFrame:
    """(kind, value, place, rows): how many rows of each column hold each value. ``place`` is
    the position of table and column in ``places``, ``kind`` the first column of its type."""
    first: dict[str, int] = {}

    def cell(table: str, name: str, kind: str) -> Column:
        value = F.col(name) + 0.0 if kind == "double" else F.col(name)  # -0.0 equals 0.0
        place = places.index((table, name))
        return F.struct(F.lit(first.setdefault(kind, place)).alias("kind"), value.cast("string").alias("value"), F.lit(place).alias("place"))

    cells = [rows.select(F.explode(F.array(*[cell(table, *column) for column in rows.dtypes])).alias("c")) for table, rows in tables.items()]
    return reduce(DataFrame.unionByName, cells).select("c.*").where("value is not null").groupBy("kind", "value", "place").agg(F.count("*").alias("rows"))


def discover_references(tables: dict[str, DataFrame], max_missing: float = 0.05) -> DataFrame:
    """Pairs of columns of one type where all but the share ``max_missing`` (below 1) of the
    rows with a value hold one that the other column has too: (table_name, column_name,
    parent_table, parent_column, rows, missing_rows, values_found, parent_values).

    Every value meets the columns that hold it once, as bits of a few numbers. Values held by the
    same columns are added up before pairs are formed, so the number of pairs depends on the
    columns, not on the data.
    """
    places = [(table, column) for table, rows in tables.items() for column in rows.columns]
    holders = [f"holders_{i}" for i in range(-(-len(places) // 64))]
    bit = lambda i: F.when(F.floor(F.col("place") / 64) == i, F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place") % 64)).otherwise(F.lit(0).cast("long"))
    same = Window.partitionBy("kind", "value")
    sets = (column_values(tables, places).select("place", "rows", *[F.bit_or(bit(i)).over(same).alias(h) for i, h in enumerate(holders)])
            .groupBy("place", *holders).agg(F.sum("rows").alias("rows"), F.count("*").alias("n"))).checkpoint()
    # From here on there are a few rows for each column.
    held = [F.when(F.call_function("getbit", F.col(holders[i // 64]), F.lit(i % 64)) == 1, F.lit(i)) for i in range(len(places))]
    columns = sets.groupBy("place").agg(F.sum("rows").alias("rows"), F.sum("n").alias("n"))
    pairs = (sets.select("place", "rows", "n", F.explode(F.array_compact(F.array(*held))).alias("parent")).where("place != parent")
             .groupBy("place", "parent").agg(F.sum("rows").alias("found_rows"), F.sum("n").alias("values_found")))
    parents = columns.select(F.col("place").alias("parent"), F.col("n").alias("parent_values"))
    names = F.array(*[F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name")) for t, c in places])
    return (pairs.join(columns.drop("n"), "place").join(parents, "parent")
            .withColumn("missing_rows", F.col("rows") - F.col("found_rows"))
            .where(F.col("missing_rows") <= max_missing * F.col("rows"))
            .withColumn("place", names[F.col("place")]).withColumn("parent", names[F.col("parent")])
            .select("place.*", F.col("parent.table_name").alias("parent_table"), F.col("parent.column_name").alias("parent_column"),
                    "rows", "missing_rows", "values_found", "parent_values"))


# -- unique keys --------------------------------------------------------------------------

# Rows of a large table that are compared before all are.
FIRST_ROWS = 100_000
# Shared hashes that are looked up for each set of columns.
WITNESSES = 1000


def _hitting(sets: set[frozenset[str]], columns: frozenset[str]) -> set[frozenset[str]]:
    """The smallest sets of columns that none of ``sets`` contains."""
    found: set[frozenset[str]] = {frozenset()}
    for known in sets:
        outside = columns - known
        grown = {f if f & outside else f | {c} for f in found for c in outside}
        found = {g for g in grown if not any(other < g for other in grown)}
    return found


def _agreements(rows: DataFrame, candidates: list[frozenset[str]]) -> set[frozenset[str]]:
    """Sets of columns in which two different rows agree, at least one that contains a candidate
    if there are any.

    Only hashes of the candidates are shuffled. Some that several rows share are looked up, and
    the rows behind them compared in full; all are if those rows only had the same hash.
    """
    hashes = F.array(*[F.xxhash64(*[e for c in rows.columns if c in chosen for e in (F.isnull(c), F.col(c))]) for chosen in candidates])
    shared = rows.select(F.posexplode(hashes).alias("candidate", "hash")).groupBy("candidate", "hash").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    some = shared.withColumn("place", F.row_number().over(Window.partitionBy("candidate").orderBy("hash"))).where(F.col("place") <= WITNESSES).drop("place")
    some = some.checkpoint()
    if some.isEmpty():
        return set()
    masked = F.array(*[F.struct(*[F.when(F.lit(c in chosen), F.col(c)).alias(c) for c in rows.columns]) for chosen in candidates])
    same = F.filter(F.array(*[F.when(F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}")), F.lit(c)) for c in rows.columns]), lambda c: c.isNotNull())
    met = rows.select(F.struct(*rows.columns).alias("row"), masked.alias("keys"), F.posexplode(hashes).alias("candidate", "hash"))
    for wanted in (F.broadcast(some), shared.hint("merge")):
        alike = (met.join(wanted, ["candidate", "hash"]).groupBy("candidate", F.col("keys")[F.col("candidate")].alias("key"))
                 .agg(F.min("row").alias("a"), F.max("row").alias("b")).where("a != b"))
        if found := {frozenset(r[0]) for r in alike.select(same).distinct().collect()}:
            return found
    return set()


def largest_agreements(rows: DataFrame, agreed: set[frozenset[str]] = frozenset({frozenset()})) -> set[frozenset[str]]:
    """The largest sets of columns in which two different rows agree, NULLs equal. ``agreed``
    are sets known to be among them or smaller.

    Two rows that agree in some columns show that no set of just these columns is a key. Each
    round takes the smallest sets that nothing known rules out and looks for such rows in all of
    them at once; what they agree in rules out more. The driver only sees sets of columns.
    """
    while found := _agreements(rows, sorted(_hitting(agreed, frozenset(rows.columns)), key=sorted)):
        agreed = agreed | found
        agreed = {a for a in agreed if not any(a < b for b in agreed)}
    return agreed


def smallest_keys(rows: DataFrame, agreed: set[frozenset[str]] = frozenset({frozenset()})) -> set[frozenset[str]]:
    """All smallest sets of columns in which no two different rows agree, NULLs equal: those
    that no agreement rules out (see ``largest_agreements``)."""
    return set() if rows.isEmpty() else _hitting(largest_agreements(rows, agreed), frozenset(rows.columns))


def discover_unique_keys(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Every smallest key of each table: (table_name, key_columns, has_null), the columns in
    table order. Equal rows count as one; an empty table has no keys.

    What some rows of a large table agree in holds for all of it, so most sets are ruled out
    before all rows are compared."""
    result, scratch = [], Scratch(spark, "keys")
    for name, table in tables.items():
        rows = scratch.write(table.distinct())
        size, *nulls = rows.agg(F.count("*"), *[F.max(F.col(c).isNull()) for c in rows.columns]).first()
        known = {frozenset()}
        if size > 2 * FIRST_ROWS:
            known = largest_agreements(scratch.write(rows.sample(FIRST_ROWS / size, seed=1)))
        for key in smallest_keys(rows, known):
            ordered = [c for c in rows.columns if c in key]
            result.append((name, ",".join(ordered), any(n for c, n in zip(rows.columns, nulls) if c in key)))
    scratch.close()
    return spark.createDataFrame(result, "table_name string, key_columns string, has_null boolean")


# -- names --------------------------------------------------------------------------------

def _shortened(name: Column, most: int) -> Column:
    """The name and all it can become by leaving out up to ``most`` characters."""
    names = F.array(name)
    for _ in range(most):
        without = lambda n: F.transform(F.sequence(F.lit(1), F.greatest(F.char_length(n), F.lit(1))),
                                        lambda i: F.concat(F.substring(n, F.lit(1), i - 1), F.substring(n, i + 1, F.char_length(n))))
        names = F.array_distinct(F.concat(names, F.flatten(F.transform(names, without))))
    return names


def similar_agent_names(events: DataFrame, terminal: DataFrame, max_distance: int = 1) -> DataFrame:
    """Reporting agents that own no terminal, each with the terminal owners whose names differ
    in at most ``max_distance`` characters: (agente, candidate, distance, data_rows). Case and
    outer white space don't count; an agent without such an owner has one row with NULLs.

    Names that near have a form in common once that many characters are left out of both, so
    only names that share such a form are compared.
    """
    owners = terminal.where(not_blank("agente")).select("agente").distinct()
    unknown = (data_rows(events).groupBy("agente").agg(F.count("*").alias("data_rows")).join(owners, "agente", "left_anti"))
    plain = F.lower(strip_space("agente"))
    forms = lambda names: names.select("agente", plain.alias("plain"), F.explode(_shortened(plain, max_distance)).alias("form"))
    distance = F.levenshtein("a.plain", "b.plain")
    near = (forms(unknown).alias("a").join(forms(owners).alias("b"), "form").where(distance <= max_distance)
            .select("a.agente", F.col("b.agente").alias("candidate"), distance.alias("distance")).distinct())
    return unknown.join(near, "agente", "left").select("agente", "candidate", "distance", "data_rows")


# -- points -------------------------------------------------------------------------------

def nearby_points(localizacao: DataFrame, max_km: float = 5.0) -> DataFrame:
    """Pairs of points less than ``max_km`` apart on the globe: (id_a, id_b, distance_km).
    Points without valid coordinates have no pairs.

    Points are dealt into cubes as wide as the distance, in space and not by degrees, so that
    the poles and the 180th meridian need no special care. A point is compared with those of its
    own cube and the ones around it.
    """
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)  # NaN is above all numbers
    lat, long = F.radians("latitude"), F.radians("longitude")
    width = 2 * EARTH_KM * F.sin(F.least(F.lit(max_km / (2 * EARTH_KM)), F.lit(1.5707963))) * (1 + 1e-6) + 1e-6
    place = [F.cos(lat) * F.cos(long), F.cos(lat) * F.sin(long), F.sin(lat)]
    cube = [F.floor(p * EARTH_KM / width).alias(n) for p, n in zip(place, "xyz")]
    points = localizacao.where(valid).select("id_localizacao", lat.alias("lat"), long.alias("long"), *cube).distinct()
    around = points
    for axis in "xyz":
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + d for d in (-1, 0, 1)])))
    a, b = around.alias("a"), points.alias("b")
    distance = distance_km(F.col("a.lat"), F.col("a.long"), F.col("b.lat"), F.col("b.long"))
    on = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in "xyz"]
    return a.join(b, [*on, F.col("a.id_localizacao") < F.col("b.id_localizacao"), distance < max_km]).select(
        F.col("a.id_localizacao").alias("id_a"), F.col("b.id_localizacao").alias("id_b"), distance.alias("distance_km"))


# -- folder-level entry points ------------------------------------------------------------

def discover_references_of(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return discover_references(wh.tables() | {n: wh.raw(n) for n in ("evento_instante", "metadados_raw", "eventos_raw")})


def discover_unique_keys_of(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the warehouse tables and of what the delivered metadata lines say."""
    wh = Warehouse(spark, folder)
    metadata = wh.staged_metadata().select(*METADATA_FILE_COLUMNS)
    return discover_unique_keys(spark, {n: wh.table(n) for n in TABLES} | {"metadados_raw": metadata})


def similar_agent_names_of(spark: SparkSession, folder: str) -> DataFrame:
    wh = Warehouse(spark, folder)
    return similar_agent_names(wh.staged_events(), wh.table("terminal"))


def nearby_points_of(spark: SparkSession, folder: str) -> DataFrame:
    return nearby_points(Warehouse(spark, folder).table("localizacao"))
