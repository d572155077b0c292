"""Versioned tables: every version against the lines it had, failed refreshes, and delivery by size or time."""

from __future__ import annotations

import collections
import datetime as dt
import threading
import time

import pytest

from sandlake.operators import records as R
from sandlake.plans import queries as Q
from sandlake.plans import versions
from sandlake.sources.tables import new_work_dir
from sandlake.streaming import ingest as ST
from sandlake.streaming.delivery import deliver
from tests.conftest import assert_same_rows

TEAM_COLUMNS = ["EquipoVoleyPlaya", "total_puntos_equipo", "media_puntos_equipo", "numero_jugadores"]


def test_every_version_equals_a_refresh_of_its_days(spark, data_root):
    from sandlake.operators import players as P
    from sandlake.operators import rawzone as Z

    root = f"{data_root}/sf0.001"
    lines = spark.read.parquet(f"{root}/raw_lines.parquet")
    days = sorted(r[0] for r in lines.select("processing_date").distinct().collect())
    got = collections.defaultdict(list)
    for r in Q.versioned_refresh(spark, root).collect():
        got[r.version, r.processing_date].append(r)
    assert sorted(got) == [(i + 1, day) for i, day in enumerate(days)]
    for i in (0, len(days) // 2, len(days) - 1):
        want = P.team_summary(Z.discovered_rows(lines.where(lines.processing_date <= days[i]))).collect()
        assert_same_rows(got[i + 1, days[i]], want, TEAM_COLUMNS, mean_columns=["media_puntos_equipo"])
    assert_same_rows(got[len(days), days[-1]], Q.refresh_team_table(spark, root).collect(), TEAM_COLUMNS, mean_columns=["media_puntos_equipo"])


def test_readers_see_whole_versions(spark, monkeypatch):
    # Lines made up for the test.
    out = new_work_dir(spark, "versions")
    zone, store, database = f"{out}/raw", f"{out}/store", "whole_versions"
    run = lambda: ST.run_to_end(versions.start_refresh(spark, zone, store, f"{out}/checkpoint"))
    add = lambda day, *rows: spark.createDataFrame([(r,) for r in rows], "value string").write.text(f"{zone}/processing_date={day}")
    seen = lambda: (sorted((r.EquipoVoleyPlaya, repr(r.total_puntos_equipo), r.numero_jugadores) for r in spark.table(f"{database}.teams").collect()),
                    spark.table(f"{database}.tiers").count())
    add("2026-03-02", '{"Puntos":1.5,"EquipoVoleyPlaya":"A"}', '{"Puntos":"NaN","EquipoVoleyPlaya":"B"}', "{", '{"EquipoVoleyPlaya":"C"}')
    run()
    versions.register_newest(spark, store, database)
    first = ([("A", "1.5", 1), ("B", "nan", 1), ("C", "None", 1)], 3)
    assert seen() == first
    run()
    assert versions.published(spark, store).count() == 1

    add("2026-03-03", '{"Puntos":2,"EquipoVoleyPlaya":"A"}', '{"Puntos":2,"EquipoVoleyPlaya":"B"}')
    with monkeypatch.context() as patch:  # fails after both tables are written, before they are published
        patch.setattr(versions.F, "greatest", lambda *args: 1 / 0)
        with pytest.raises(Exception, match="division"):
            run()
    assert seen() == first
    run()
    assert seen() == ([("A", "3.5", 2), ("B", "nan", 2), ("C", "None", 1)], 5)
    assert versions.read_tiers(spark, store, 1).count() == 3


def test_delivery_by_size_or_time(spark):
    out = new_work_dir(spark, "delivery")
    landing = f"{out}/landing"

    def land(n, rows):  # messages made up for the test
        spark.createDataFrame([(str(i), "k", "e30=", dt.datetime(2026, 3, 2)) for i in range(rows)], R.MESSAGE_SCHEMA).repartition(n).write.mode(
            "append").json(landing)

    land(4, 400)
    source = spark.readStream.schema(R.MESSAGE_SCHEMA).option("maxBytesPerTrigger", "1000").json(landing)
    start = lambda: ST.start_ingest(source, out, f"{out}/checkpoint")
    begun = time.monotonic()
    deliver(spark, landing, start, 1000, seconds=300, rounds=1)
    assert ST.read_deliveries(spark, out).select("batch").distinct().count() == 4 and time.monotonic() - begun < 100

    threading.Timer(1.0, land, (1, 100)).start()  # comes in while the second round waits, and ends the wait by its size
    begun = time.monotonic()
    deliver(spark, landing, start, 1000, seconds=300, poll=0.2, rounds=2)
    assert ST.read_deliveries(spark, out).count() == 500 and time.monotonic() - begun < 100
    threading.Timer(1.0, land, (1, 1)).start()  # too small, so the clock ends the wait
    deliver(spark, landing, start, 10 ** 6, seconds=6, poll=0.2, rounds=2)
    assert ST.read_deliveries(spark, out).count() == 501
