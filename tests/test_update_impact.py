"""Impacts of points updates against ranks counted player by player."""

from __future__ import annotations

import base64
import collections
import datetime as dt
import math

import pytest

from sandlake.operators import records as R
from sandlake.plans import queries as Q
from sandlake.sources.tables import RAW_PLAYERS_SCHEMA, new_work_dir
from sandlake.streaming import impact
from sandlake.streaming import ingest as ST
from tests.conftest import assert_same_rows

COLUMNS = ["record_id", "IdPersona", "points_before", "points_after", "rank_before", "rank_after", "tier_before", "tier_after"]


def height(points):
    """Null least, NaN greatest."""
    return (0, 0.0) if points is None else (2, 0.0) if math.isnan(points) else (1, points)


def tier(points):
    return next((name for least, name in ((10000, "Platino"), (1000, "Oro"), (100, "Plata")) if height(points) >= (1, least)), "Bronce")


def expected(updates, raw):
    standings = {}
    for r in updates:
        if r.arrived not in standings:
            days = collections.defaultdict(lambda: collections.defaultdict(list))
            for p in raw:
                if p.IdPersona is not None and p.processing_date < r.arrived:
                    days[p.IdPersona][p.processing_date].append(p.Puntos)
            standings[r.arrived] = {i: max(own[max(own)], key=height) for i, own in days.items()}
        standing = standings[r.arrived]
        others = [height(p) for i, p in standing.items() if i != r.IdPersona]
        rank = lambda points: 1 + sum(p > height(points) for p in others)
        stood, before = r.IdPersona in standing, standing.get(r.IdPersona)
        yield dict(zip(COLUMNS, [r.record_id, r.IdPersona, before, r.points_after, rank(before) if stood else None, rank(r.points_after),
                                 tier(before) if stood else None, tier(r.points_after)]))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_impacts_equal_ranks_counted_by_player(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    updates = impact.points_updates(spark.read.parquet(f"{root}/ranking_messages.parquet")).collect()
    raw = spark.read.parquet(f"{root}/raw_players.parquet").collect()
    want = list(expected(updates, raw))
    assert {w["rank_before"] is None for w in want} == {True, False}
    assert_same_rows(Q.update_impact(spark, root).collect(), want, COLUMNS)


def test_a_batch_stopped_midway_neither_loses_nor_repeats_rows(spark, monkeypatch):
    # Players and messages made up for the test.
    nan = float("nan")
    raw = [("a", 50.0, 1), ("a", 2000.0, 2), ("b", 300.0, 1), ("c", None, 1), ("d", nan, 2), ("e", 300.0, 1), (None, 900.0, 1)] * 2
    table = spark.createDataFrame([(i, None, p, None, f"2026-01-0{d}", None, None) for i, p, d in raw], RAW_PLAYERS_SCHEMA)
    texts = [(2, '{"IdPersona":"a","Puntos":"299"}'), (3, '{"IdPersona":"a","Puntos":"299"}'), (3, '{"IdPersona":"c","Puntos":300}'),
             (3, '{"IdPersona":7,"Puntos":"nan"}'), (1, '{"IdPersona":"b","Puntos":"1"}'), (9, '{"IdPersona":"b"}'), (9, '{"IdPersona":null,"Puntos":1}')]
    out = new_work_dir(spark, "impact")
    impact.store_standings(table, f"{out}/standings")
    spark.createDataFrame([(str(n), "k", base64.b64encode(t.encode()).decode(), dt.datetime(2026, 1, d, 12)) for n, (d, t) in enumerate(texts)],
                          R.MESSAGE_SCHEMA).write.parquet(f"{out}/landing")
    run = lambda: ST.run_to_end(impact.start_impacts(
        spark.readStream.schema(R.MESSAGE_SCHEMA).parquet(f"{out}/landing"), f"{out}/standings", out, f"{out}/checkpoint"))
    with monkeypatch.context() as patch:
        write = impact.write_impact_batch

        def stopped(*args):
            write(*args)
            raise RuntimeError("made to fail for the test")

        patch.setattr(impact, "write_impact_batch", stopped)
        with pytest.raises(Exception, match="made to fail"):
            run()
    run()
    run()
    got = {r.record_id: tuple(r[2:8]) for r in impact.read_impacts(spark, out).collect()}
    assert repr(got.pop("3")) == repr((None, nan, None, 1, None, "Platino"))
    assert got == {"0": (50.0, 299.0, 3, 3, "Bronce", "Plata"), "1": (2000.0, 299.0, 2, 4, "Oro", "Plata"),
                   "2": (None, 300.0, 5, 3, "Bronce", "Plata"), "4": (None, 1.0, None, 1, None, "Bronce")}
    assert impact.read_impacts(spark, out).count() == 5
