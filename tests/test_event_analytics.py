"""Event-log analytics against plain-Python versions of the same rules."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest

from gridstage.plans import events

import brute

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    from gridstage.sources.warehouse import Warehouse
    return Warehouse(spark, folder).staged_events(), brute.load(folder)


def ts(ms):
    return None if ms is None else dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ms)


def test_typed_event_log(case):
    df, rows = case
    expected = Counter(
        (r["src_file"], r["src_line"], r["event_date"], ts(r["utc_ms"]), ts(r["local_ms"]), r["tr"],
         None if r["angle"] is None else round(r["angle"], 9))
        for r in brute.typed([r for r in rows if brute.is_data_row(r)]))
    got = Counter((r.src_file, r.src_line, r.event_date, r.start_utc, r.start_local, r.tr_ms,
                   None if r.angle is None else round(r.angle, 9))
                  for r in events.typed_event_log(df).collect())
    assert got == expected


def test_daily_event_counts(case):
    df, rows = case
    expected = Counter((r["event_date"], r["agente"]) for r in brute.observations(rows))
    got = {(r.event_date, r.agente): r.events for r in events.daily_event_counts(df).collect()}
    assert got == dict(expected)


def test_clock_offsets(case):
    df, rows = case
    expected = {}
    for r in brute.observations(rows):
        u, l, star = r["u"], r["l"], r["star"]
        if u is None or l is None:
            continue
        offset = (l + (-86_400_000 if star else 0)) - (u - 10_800_000)
        ok = star == (u < 10_800_000)
        if offset != 0 or not ok:
            expected[(r["src_file"], r["src_line"])] = (offset, ok)
    got = {(r.src_file, r.src_line): (r.offset_ms, r.star_ok) for r in events.audit_clock_offsets(df).collect()}
    assert got == expected


def test_out_of_order_rows(case):
    df, rows = case
    by_file = defaultdict(list)
    for r in brute.observations(rows):
        by_file[r["src_file"]].append(r)
    expected = {}
    for f, rs in by_file.items():
        rs.sort(key=lambda r: r["src_line"])
        latest = None
        for r in rs:
            if r["utc_ms"] is not None and latest is not None and r["utc_ms"] < latest:
                expected[(f, r["src_line"])] = latest - r["utc_ms"]
            if r["utc_ms"] is not None:
                latest = r["utc_ms"] if latest is None else max(latest, r["utc_ms"])
    got = {(r.src_file, r.src_line): r.behind_ms for r in events.out_of_order_event_rows(df).collect()}
    assert got == expected


def test_fill_continuation_rows(case):
    df, rows = case
    lines = {}
    for r in rows:
        lines[(r["src_file"], r["src_line"])] = r
    by_file = defaultdict(list)
    for (f, line), r in lines.items():
        by_file[f].append(r)
    expected = {}
    for f, rs in by_file.items():
        rs.sort(key=lambda r: r["src_line"])
        last = None
        for r in rs:
            if r["idx"] is None and r["agente"] not in (None, "") and r["src_line"] > 2:
                expected[(f, r["src_line"])] = (last["idx"], last["data_evento"]) if last else (None, None)
            if r["idx"] is not None and r["idx"] != "#":
                last = r
    got = {(r.src_file, r.src_line): (r.filled_idx, r.filled_date)
           for r in events.fill_continuation_rows(df).collect()}
    assert got == expected


def test_cross_agent_matches(case):
    df, rows = case
    obs = sorted((r for r in brute.observations(rows) if r["utc_ms"] is not None), key=lambda r: r["utc_ms"])
    expected = set()
    for i, a in enumerate(obs):
        for b in obs[i + 1:]:
            if b["utc_ms"] - a["utc_ms"] > 1000:
                break
            if a["agente"] == b["agente"]:
                continue
            x, y = sorted([a, b], key=lambda r: (r["src_file"], r["src_line"]))
            expected.add((x["src_file"], x["src_line"], y["src_file"], y["src_line"], x["agente"], y["agente"],
                          y["utc_ms"] - x["utc_ms"]))
    got = [(r.file_a, r.line_a, r.file_b, r.line_b, r.agente_a, r.agente_b, r.delta_ms)
           for r in events.match_cross_agent_events(df).collect()]
    assert len(got) == len(set(got))
    assert set(got) == expected


@pytest.mark.parametrize("bucket_ms", [events.MS_PER_HOUR, 1500, 7])
def test_incident_clusters(case, bucket_ms):
    # Buckets shorter than the gap make incidents run across many buckets.
    df, rows = case
    obs = sorted((r for r in brute.observations(rows) if r["utc_ms"] is not None), key=lambda r: r["utc_ms"])
    incidents, current = [], []
    for r in obs:
        if current and r["utc_ms"] - current[-1]["utc_ms"] > 2000:
            incidents.append(current)
            current = []
        current.append(r)
    if current:
        incidents.append(current)
    expected = {ts(c[0]["utc_ms"]): (ts(c[-1]["utc_ms"]), len(c), len({r["agente"] for r in c}))
                for c in incidents}
    got = {r.incident_start: (r.incident_end, r.observations, r.agents)
           for r in events.incident_clusters(df, bucket_ms=bucket_ms).collect()}
    assert got == expected


def test_severity_summary(case):
    df, rows = case
    groups = defaultdict(list)
    for r in brute.observations(rows):
        if r["event_date"] is not None:
            groups[(r["agente"], r["event_date"].replace(day=1))].append(r)
    got = {(r.agente, r.month): r for r in events.severity_summary_monthly(df).collect()}
    assert set(got) == set(groups)
    for k, rs in groups.items():
        trs = [r["tr"] for r in rs if r["tr"] is not None]
        angles = [r["angle"] for r in rs if r["angle"] is not None]
        g = got[k]
        assert g.events == len(rs) and g.tr_count == len(trs)
        assert g.tr_max == (max(trs) if trs else None)
        assert (g.tr_avg is None) == (not trs) and (not trs or abs(g.tr_avg - sum(trs) / len(trs)) < 1e-9)
        assert (g.angle_max_abs is None) == (not angles)
        if angles:
            assert abs(g.angle_max_abs - max(abs(a) for a in angles)) < 1e-12
            assert abs(g.angle_avg - sum(angles) / len(angles)) < 1e-9


def test_quantiles_within_rank_error(case):
    df, rows = case
    values = defaultdict(list)
    for r in brute.observations(rows):
        if r["tr"] is not None:
            values[r["agente"]].append(r["tr"])
    got = {r.agente: r for r in events.approx_severity_quantiles(df).collect()}
    assert set(got) == set(values)
    import math
    for agent, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[agent].n == n
        for q, est in ((0.5, got[agent].p50), (0.9, got[agent].p90), (0.99, got[agent].p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == est]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_distinct_instants_within_error(case):
    df, rows = case
    exact = defaultdict(set)
    for r in rows:
        if brute.is_data_row(r):
            exact[r["agente"]].add((r["data_evento"], r["inicio_utc"]))
    got = {r.agente: r.instants_estimate for r in events.approx_distinct_instants(df).collect()}
    assert set(got) == set(exact)
    for a, s in exact.items():
        assert abs(got[a] - len(s)) <= max(1, 0.05 * len(s))


def test_severity_regression(case):
    df, rows = case
    pts = defaultdict(list)
    for r in brute.observations(rows):
        if r["tr"] is not None and r["angle"] is not None:
            pts[r["agente"]].append((r["angle"], r["tr"]))
    got = {r.agente: r for r in events.severity_regression(df).collect()}
    assert set(got) == {a for a, p in pts.items() if len(p) >= 3}
    for a, g in got.items():
        xs, ys = zip(*pts[a])
        n = len(xs)
        mx, my = sum(xs) / n, sum(ys) / n
        sxx = sum((x - mx) ** 2 for x in xs)
        sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
        syy = sum((y - my) ** 2 for y in ys)
        assert g.n == n
        if sxx == 0:
            assert g.slope is None and g.intercept is None
        else:
            assert abs(g.slope - sxy / sxx) < 1e-6 * max(1, abs(sxy / sxx))
            assert abs(g.intercept - (my - sxy / sxx * mx)) < 1e-6 * max(1, abs(my))
        if sxx > 0 and syy > 0:
            assert abs(g.r2 - sxy * sxy / (sxx * syy)) < 1e-9


def test_link_availability(case):
    df, rows = case
    def kind(v):
        if v is not None:
            v = v.rstrip(brute.SPACE)
        if v is None or v == "":
            return "blank"
        if v == "\U0001F4C2":
            return "folder"
        if v.lower().startswith(("http://", "https://")):
            return "url"
        return "note"
    expected = Counter()
    for r in rows:
        if brute.is_data_row(r):
            expected[(r["agente"], "link_sincro", kind(r["link_sincro"]))] += 1
            expected[(r["agente"], "link_oscilo", kind(r["link_oscilo"]))] += 1
    got = {(r.agente, r.link_column, r.link_kind): r.rows for r in events.link_availability_by_agent(df).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("window_days,min_days,factor", [(28, 7, 3.0), (10, 2, 1.5), (3, 1, 1.1)])
def test_event_rate_anomalies(case, window_days, min_days, factor):
    import statistics
    df, rows = case
    daily = Counter((r["agente"], r["event_date"]) for r in brute.observations(rows)
                    if r["event_date"] is not None)
    expected = {}
    for (agent, day), n in daily.items():
        history = [m for (a, d), m in daily.items()
                   if a == agent and day - dt.timedelta(days=window_days) <= d < day]
        if len(history) < min_days:
            continue
        median = statistics.median(history)
        if median > 0 and (n / median > factor or n / median < 1 / factor):
            expected[(agent, day)] = (n, median, len(history))
    got = {(r.agente, r.event_date): (r.events, r.trailing_median, r.history_days, r.ratio)
           for r in events.event_rate_anomalies(df, window_days, min_days, factor).collect()}
    assert set(got) == set(expected)
    for key, (n, median, days) in expected.items():
        g = got[key]
        assert g[0] == n and abs(g[1] - median) < 1e-9 and g[2] == days
        assert abs(g[3] - n / median) < 1e-9


def test_incidents_store_the_observations_once(case, monkeypatch):
    df, _ = case
    frame, stored = type(df), []
    plain = frame.checkpoint

    def counted(self, *args, **kwargs):
        stored.append(self.columns)
        return plain(self, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", counted)
    events.incident_clusters(df)
    assert len(stored) == 1
