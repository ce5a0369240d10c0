"""Archived and restored events against a replay, with the runs stopped on the way."""

from calendar import monthrange
from collections import Counter
from datetime import date

import pytest

from gridstage.model import TABLES
from gridstage.operators.materialize import Scratch
from gridstage.plans.archive import EVENT_DETAILS, archive_old_events, reachable, restore_archived_events
from gridstage.sources.warehouse import Warehouse


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("source, months", [("sf_small", 24), ("odd_dir", 5)])
def test_archive_equals_a_replay(spark, request, tmp_path, source, months):
    given = Warehouse(spark, request.getfixturevalue(source))
    wh, archive = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "archive")
    wh.copy_from(given, [*TABLES, "evento_instante"])
    rows = {n: [r.asDict() for r in given.raw(n).collect()] for n in EVENT_DETAILS}
    starts = {r["id_evento"]: r["inicio_utc"] for r in rows["evento_instante"] if r["inicio_utc"]}
    end = max(starts.values())
    month = end.year * 12 + end.month - 1 - months
    limit = end.replace(year=month // 12, month=month % 12 + 1, day=min(end.day, monthrange(month // 12, month % 12 + 1)[1]))
    ids = {r["id_evento"] for r in rows["evento"]}
    staying = {i for i in ids if i not in starts or starts[i] >= limit}
    while more := {r["id_evento_validado"] for r in rows["evento"] if r["id_evento"] in staying} & ids - staying:
        staying |= more
    moved = ids - staying

    def stop(name):
        if name == "evento_cf":
            raise Stop(name)

    with pytest.raises(Stop):
        archive_old_events(spark, wh, archive, "archive-1", months, stop)
    report = {r["month"]: tuple(r)[1:] for r in archive_old_events(spark, wh, archive, "archive-1", months).collect()}
    wanted = {}
    for place, name in enumerate(["evento", "evento_sp", "evento_og", "evento_cf"]):
        for i in (moved if name == "evento" else [r["id_evento"] for r in rows[name] if r["id_evento"] in moved]):
            wanted.setdefault(starts[i].date().replace(day=1), [0] * 4)[place] += 1
    assert report == {m: tuple(n) for m, n in wanted.items()} and report
    for name in EVENT_DETAILS:
        columns = given.raw(name).columns
        count = lambda table: Counter(map(tuple, table.select(*columns).collect()))
        kept, gone = count(wh.raw(name)), count(spark.read.parquet(f"{archive}/{name}.parquet"))
        everything = Counter(tuple(r.values()) for r in rows[name])
        assert kept + gone == everything
        assert gone == Counter(tuple(r.values()) for r in rows[name] if r["id_evento"] in moved)
    assert archive_old_events(spark, wh, archive, "archive-2", months).collect() == []


@pytest.mark.parametrize("source, months", [("sf_small", 24), ("odd_dir", 5)])
def test_restored_events_equal_a_replay(spark, request, tmp_path, source, months):
    given = Warehouse(spark, request.getfixturevalue(source))
    wh, archive = Warehouse(spark, str(tmp_path / "wh")), str(tmp_path / "archive")
    wh.copy_from(given, [*TABLES, "evento_instante"])
    archived = archive_old_events(spark, wh, archive, "archive-1", months).collect()
    events = spark.read.parquet(f"{archive}/evento.parquet").collect()
    # A terminal disappears and one archived id is given to a new event.
    gone = next(r["id_terminal"] for r in events if r["id_terminal"] is not None)
    wh.write_segment("terminal", given.table("terminal").where(f"id_terminal <> {gone}"), "initial")
    reused = max(r["id_evento"] for r in events)
    wh.write_segment("evento", spark.createDataFrame([(reused, "TIPO1", None, None)], wh.table("evento").schema), "later")

    wanted = [r["month"] for r in archived][1:]
    stored = {r["id_evento"] for r in wh.table("evento").collect()}
    terminals = {r["id_terminal"] for r in wh.table("terminal").collect()}
    asked = [r for r in events if r["month"] in wanted]
    back = {r["id_evento"] for r in asked} - stored
    while bad := {r["id_evento"] for r in asked if r["id_evento"] in back and (
            r["id_terminal"] not in terminals | {None} or r["id_evento_validado"] not in stored | back | {None})}:
        back -= bad
    columns = {n: given.raw(n).columns for n in EVENT_DETAILS}
    count = lambda name, table: Counter(map(tuple, table.select(*columns[name]).collect()))
    archive_of = lambda name: spark.read.parquet(f"{archive}/{name}.parquet")
    before = {n: (count(n, wh.raw(n)), count(n, archive_of(n))) for n in EVENT_DETAILS}

    def stop_at(place):
        def stop(name):
            if name == place:
                raise Stop(name)
        return stop

    for place in ("evento_og", "archive_evento_og"):
        with pytest.raises(Stop):
            restore_archived_events(spark, wh, archive, wanted, "restore-1", stop_at(place))
    report = {r["month"]: (r["restored"], r["refused"]) for r in restore_archived_events(spark, wh, archive, wanted, "restore-1").collect()}
    by_month = {m: {r["id_evento"] for r in asked if r["month"] == m} for m in wanted}
    assert report == {m: (len(ids & back), len(ids - back)) for m, ids in by_month.items()}
    assert back and sum(refused for _, refused in report.values())
    for name in EVENT_DETAILS:
        place = columns[name].index("id_evento")
        moved = Counter({r: n for r, n in before[name][1].items() if r[place] in back})
        assert count(name, wh.raw(name)) == before[name][0] + moved
        assert count(name, archive_of(name)) == before[name][1] - moved
    again = restore_archived_events(spark, wh, archive, wanted, "restore-2").collect()
    assert not any(r["restored"] for r in again)


def test_restoring_a_month_that_was_never_archived(spark, sf_small, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh"))
    wh.copy_from(Warehouse(spark, sf_small), [*TABLES, "evento_instante"])
    events = wh.table("evento").count()
    assert restore_archived_events(spark, wh, str(tmp_path / "archive"), [date(1999, 1, 1)], "restore-1").collect() == []
    assert wh.table("evento").count() == events


def test_long_chains_are_followed_in_few_rounds(spark):
    chain = [(i, i + 1) for i in range(200)]
    loop = [(1000, 1001), (1001, 1002), (1002, 1000)]
    steps = spark.createDataFrame([*chain, *loop, *loop, (2000, 2001)], "id_evento long, named long")
    start = spark.createDataFrame([(20,), (20,), (1001,)], "id_evento long")
    scratch = Scratch(spark, "chains")
    found = [r["id_evento"] for r in reachable(scratch, start, steps).collect()]
    assert sorted(found) == [*range(20, 201), 1000, 1001, 1002]
    assert scratch._n <= 20  # rounds write their rows; one for each step would be 180
    scratch.close()


def test_events_that_name_many_and_are_named_by_many(spark):
    """Jumps over such an event would be far more than the steps."""
    steps = [(i, 50) for i in range(50)] + [(50, i) for i in range(51, 100)] + [(99, 100), (100, 101), (101, 102)]
    scratch = Scratch(spark, "chains")
    found = reachable(scratch, spark.createDataFrame([(7,)], "id_evento long"), spark.createDataFrame(steps, "id_evento long, named long"))
    assert sorted(r["id_evento"] for r in found.collect()) == [7, *range(50, 103)]
    scratch.close()
