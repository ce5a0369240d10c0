"""Plain-Python restatements of the event-log rules, used to check the Spark jobs on
small tables. They favour obviousness over speed."""

from __future__ import annotations

import datetime as dt
import re

import pandas as pd

SPACE = "\t\n\x0b\x0c\r                  　"


def strip(v):
    return None if v is None else v.strip(SPACE)


def parse_date(v):
    v = strip(v)
    if v is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{2}", v):
        return None
    d, m, y = int(v[:2]), int(v[3:5]), int(v[6:8])
    try:
        return dt.date(2000 + y, m, d)
    except ValueError:
        return None


def parse_clock(v):
    v = strip(v)
    if v is None:
        return None
    g = re.fullmatch(r"([0-9]{1,2}):([0-9]{2}):([0-9]{2})[.:]([0-9]{3})", v)
    if not g:
        return None
    h, m, s, ms = (int(x) for x in g.groups())
    if h > 23 or m > 59 or s > 59:
        return None
    return ((h * 60 + m) * 60 + s) * 1000 + ms


def parse_local(v):
    v = strip(v)
    if v is None:
        return None, False
    star = v.endswith("*")
    return parse_clock(v[:-1] if star else v), star


def parse_int(v):
    v = strip(v)
    if v is None or not re.fullmatch(r"[+-]?[0-9]+", v):
        return None
    n = int(v)
    return n if -2**31 <= n < 2**31 else None


def parse_angle(v):
    v = strip(v)
    if v is None or not re.fullmatch(r"[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)", v):
        return None
    return float(v.replace(",", "."))


EPOCH = dt.date(1970, 1, 1)


def epoch_ms(d, clock):
    if d is None or clock is None:
        return None
    return (d - EPOCH).days * 86_400_000 + clock


def is_data_row(r) -> bool:
    return r["agente"] not in (None, "") and r["idx"] is not None and r["idx"] != "#"


def load(folder: str) -> list[dict]:
    df = pd.read_parquet(f"{folder}/eventos_raw.parquet")
    df = df.astype(object).where(df.notna(), None)
    return df.to_dict("records")


def typed(rows: list[dict]) -> list[dict]:
    out = []
    for r in rows:
        d = parse_date(r["data_evento"])
        u = parse_clock(r["inicio_utc"])
        lc, star = parse_local(r["inicio_bsb"])
        ld = None if d is None else (d - dt.timedelta(days=1) if star else d)
        out.append({**r, "event_date": d, "utc_ms": epoch_ms(d, u), "local_ms": epoch_ms(ld, lc),
                    "u": u, "l": lc, "star": star,
                    "tr": parse_int(r["tr_ms"]), "angle": parse_angle(r["variacao_defasagem"])})
    return out


def observations(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = (r["src_file"], r["src_line"])
        if is_data_row(r) and k not in seen:
            seen.add(k)
            out.append(r)
    return typed(out)
