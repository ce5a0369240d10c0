"""Declarative model of the warehouse: table schemas, keys and constraints.

Every operator in the library that needs to know the grid schema asks this module;
nothing else hard-codes table relationships. Spark's Parquet tables enforce none of
these rules, so the audits in ``gridstage.operators.audits`` check them explicitly.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Columns of the staged event-log files, in file order.
EVENT_FILE_COLUMNS = [
    "idx", "data_evento", "agente", "inicio_utc", "inicio_bsb", "tr_ms",
    "variacao_defasagem", "link_sincro", "link_oscilo",
]

# Columns of the staged terminal-metadata files, in file order.
METADATA_FILE_COLUMNS = [
    "agente", "station_name", "idname", "idfluxo", "idcode", "voltlevel",
    "area", "state", "station", "lat", "long",
]


def text_schema(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


EVENT_FILE_SCHEMA = text_schema(EVENT_FILE_COLUMNS)
METADATA_FILE_SCHEMA = text_schema(METADATA_FILE_COLUMNS)

# Staged tables carry the delivering file and 1-based line ahead of the file columns.
STAGED_EVENT_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("src_line", T.LongType())]
    + EVENT_FILE_SCHEMA.fields
)
STAGED_METADATA_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("src_line", T.LongType())]
    + METADATA_FILE_SCHEMA.fields
)

L, D, S, I = T.LongType(), T.DoubleType(), T.StringType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    # Every field stays nullable: required columns are checked by audits, because
    # Spark would otherwise reject frames whose columns are merely nullable.
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


WAREHOUSE_SCHEMAS: dict[str, T.StructType] = {
    "area": _schema(("id_area", L), ("nm_area", S), ("acr_area", S)),
    "unidade_federativa": _schema(
        ("id_unidade_federativa", L), ("nm_unidade_federativa", S),
        ("acr_unidade_federativa", S), ("id_area", L)),
    "localizacao": _schema(
        ("id_localizacao", L), ("latitude", D), ("longitude", D),
        ("id_unidade_federativa", L)),
    "terminal": _schema(
        ("id_terminal", L), ("tensao_base", D), ("nm_terminal", S),
        ("id_localizacao", L), ("agente", S), ("codigo_estacao", S)),
    "evento": _schema(
        ("id_evento", L), ("tipo_gatilho", S), ("id_evento_validado", L),
        ("id_terminal", L)),
    "evento_sp": _schema(
        ("id_evento_sp", L), ("soc_inicial", I), ("soc_final", I), ("taxa", I),
        ("total_frames_faltantes", I), ("id_evento", L)),
    "evento_og": _schema(("id_evento_og", L), ("link_og", S), ("id_evento", L)),
    "evento_cf": _schema(("id_evento_cf", L), ("id_evento", L)),
}

# Parents before children: the order in which loads publish.
TABLES = list(WAREHOUSE_SCHEMAS)

# The four tables the seed empties: the event table and everything referring to it.
EVENT_TABLES = ["evento", "evento_sp", "evento_og", "evento_cf"]


def primary_key(table: str) -> str:
    """The surrogate key is always the first column."""
    return WAREHOUSE_SCHEMAS[table].fields[0].name


# Required (NOT NULL) non-key columns.
REQUIRED: dict[str, list[str]] = {
    "area": ["nm_area"],
    "unidade_federativa": ["nm_unidade_federativa", "acr_unidade_federativa"],
    "localizacao": ["latitude", "longitude"],
    "terminal": ["tensao_base", "nm_terminal"],
    "evento": ["tipo_gatilho"],
}

# Composite unique keys; a key with a NULL part never violates.
UNIQUE: dict[str, tuple[str, str]] = {
    "area": ("nm_area", "acr_area"),
    "unidade_federativa": ("nm_unidade_federativa", "acr_unidade_federativa"),
}

# Allowed trigger types of an event.
TRIGGER_TYPES = ["TIPO1", "TIPO2"]
DOMAINS: dict[str, tuple[str, list[str]]] = {"evento": ("tipo_gatilho", TRIGGER_TYPES)}


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str

    @property
    def parent_key(self) -> str:
        return primary_key(self.parent)


FOREIGN_KEYS = [
    ForeignKey("unidade_federativa", "id_area", "area"),
    ForeignKey("localizacao", "id_unidade_federativa", "unidade_federativa"),
    ForeignKey("terminal", "id_localizacao", "localizacao"),
    ForeignKey("evento", "id_terminal", "terminal"),
    ForeignKey("evento_sp", "id_evento", "evento"),
    ForeignKey("evento_og", "id_evento", "evento"),
    ForeignKey("evento_cf", "id_evento", "evento"),
]


def referencing(table: str) -> list[str]:
    """Tables holding a foreign key to ``table``, transitively, children first."""
    out: list[str] = []
    for fk in FOREIGN_KEYS:
        if fk.parent == table:
            for t in referencing(fk.child) + [fk.child]:
                if t not in out:
                    out.append(t)
    return out
