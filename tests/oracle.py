"""Compare a Spark DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ["eventos_raw", "metadados_raw", "linhas_arquivo", "area", "unidade_federativa",
          "localizacao", "terminal", "evento", "evento_sp", "evento_og", "evento_cf", "evento_instante",
          "metadados_datados", "eventos_entregas"]


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(df, sql: str, folder: str) -> None:
    cols, expected = duckdb_rows(sql, folder)
    got = [tuple(r) for r in df.select(*cols).collect()]
    e = Counter(tuple(_norm(v) for v in r) for r in expected)
    g = Counter(tuple(_norm(v) for v in r) for r in got)
    missing, extra = e - g, g - e
    assert not missing and not extra, (
        f"{len(expected)} expected, {len(got)} got; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}")
