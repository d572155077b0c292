"""Ranking files written from the raw table, and player ids recovered by name, against plain statements."""

from __future__ import annotations

import collections
import math
import random
import struct
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from sandlake.functions.numbers import grouped_text
from sandlake.operators import snapshots as S
from sandlake.plans import exports
from sandlake.plans import queries as Q
from sandlake.plans.recovery import recover_player_ids
from sandlake.sources.tables import RAW_PLAYERS_SCHEMA, new_work_dir
from tests.conftest import assert_same_rows


def order(points):
    """Highest first: NaN, then numbers, then null."""
    return (points is None, not (points is not None and math.isnan(points)), -(points or 0) if points == points else 0)


def best(values):
    return min(values, key=order)


def current_players(rows):
    by_player = collections.defaultdict(list)
    for r in rows:
        if r.IdPersona is not None:
            by_player[r.IdPersona].append(r)
    for player, own in by_player.items():
        day = max(r.processing_date for r in own)
        own = [r for r in own if r.processing_date == day]
        points = best([r.Puntos for r in own])
        teams = [r.EquipoVoleyPlaya for r in own if order(r.Puntos) == order(points) and r.EquipoVoleyPlaya is not None]
        names = [r.ApellidosNombre for r in own if r.ApellidosNombre is not None]
        yield player, min(names, default=None), points, min(teams, default=None)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_exported_ranking_equals_plain_ranking(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/raw_players.parquet").collect()
    want = sorted(current_players(rows), key=lambda p: (order(p[2]), p[0].encode()))
    got = sorted(Q.export_ranking_files(spark, f"{data_root}/{folder}").collect())
    assert [r.position for r in got] == list(range(1, len(want) + 1))
    assert [(r.IdPersona, r.ApellidosNombre, r.EquipoVoleyPlaya) for r in got] == [(p[0], p[1], p[3]) for p in want]
    assert all((r.Puntos is None) == (p[2] is None) for r, p in zip(got, want))
    assert [repr(float(r.Puntos.replace(",", "")) + 0.0) for r in got if r.Puntos] == [repr(p[2] + 0.0) for p in want if p[2] is not None]


def test_a_rerun_replaces_the_files_and_the_publisher_reads_them(spark):
    row = lambda i, points: (f"p{i:02}", f'Name "{i}"\n', points, None, "2026-01-01", None, None)
    out = new_work_dir(spark, "export")
    exports.export_ranking(spark.createDataFrame([row(i, float(i)) for i in range(9)], RAW_PLAYERS_SCHEMA), out)
    again = spark.createDataFrame([row(i, 1000.5 * i if i else None) for i in range(7)], RAW_PLAYERS_SCHEMA)
    exports.export_ranking(again, out, file_players=3)
    files = exports.ranking_files(spark, out)
    assert sorted(r.snapshot_id for r in files.collect()) == [1, 4, 7]
    assert {(r.IdPersona, r.points) for r in S.snapshot_players(files).collect()} == {(f"p{i:02}", 1000.5 * i if i else None) for i in range(7)}
    assert {r.status for r in S.publish_plan(files).collect()} == {"published"}
    last = exports.exported_players(spark, out).where("position = 7").first()
    assert last.asDict() == {"position": 7, "IdPersona": "p00", "ApellidosNombre": 'Name "0"\n', "Puntos": None, "EquipoVoleyPlaya": None}
    exports.export_ranking(again.limit(0), out)
    assert exports.exported_players(spark, out).count() == 0


def test_grouped_text_is_plain_short_and_exact(spark):
    random.seed(5)
    values = [0.0, -0.0, 21922.0, 1234.5, -1234567.25, 0.001, 1e7, 1e22, 2e23, 5e-324, 1.7976931348623157e308, 2.0 ** 53 + 2, 0.1 + 0.2]
    values += [round(random.uniform(0, 10 ** random.randint(0, 9)), random.randint(0, 4)) for _ in range(2000)]
    values += [v for _ in range(2000) if math.isfinite(v := struct.unpack("d", random.randbytes(8))[0])]
    got = spark.createDataFrame([(v,) for v in values], "v double").select("v", grouped_text(F.col("v")).alias("t")).collect()
    for v, text in got:
        whole, _, decimals = text.lstrip("-").partition(".")
        assert float(text.replace(",", "")) == v and "e" not in text.lower()
        assert whole == f"{int(whole.replace(',', '')):,}"
        shortest = f"{Decimal(repr(v)).normalize():f}".partition(".")[2]
        assert len(decimals) <= len(shortest), (v, text)
    special = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),), (None,), (-0.0,)], "v double")
    assert [r[0] for r in special.select(grouped_text(F.col("v"))).collect()] == ["NaN", "Infinity", "-Infinity", None, "0"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_recovered_ids_equal_plain_lookup(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/raw_players.parquet").collect()
    key = lambda name: " ".join((name or "").split()).lower()
    owners = collections.defaultdict(set)
    for r in rows:
        if r.IdPersona is not None and key(r.ApellidosNombre):
            owners[key(r.ApellidosNombre)].add(r.IdPersona)
    columns = ["ApellidosNombre", "EquipoVoleyPlaya", "Puntos", "processing_date", "candidates", "recovered_id"]
    want = []
    for r in rows:
        if r.IdPersona is None:
            ids = owners.get(key(r.ApellidosNombre), set())
            want.append(dict(zip(columns, [r.ApellidosNombre, r.EquipoVoleyPlaya, r.Puntos, r.processing_date, len(ids),
                                           next(iter(ids)) if len(ids) == 1 else None])))
    assert_same_rows(Q.recover_player_ids(spark, f"{data_root}/{folder}").collect(), want, columns)


def test_recovered_table_keeps_every_other_value(spark):
    # Players made up for the test.
    rows = [("1", "Ana  Ruiz", 5.0, "A"), (None, " ana ruiz ", 7.0, "B"), ("2", "Eva", 1.0, "A"), ("3", "EVA", 1.0, "A"), (None, "Eva", None, None),
            (None, " ", 2.0, "A"), (None, None, 3.0, "A"), (None, "Ána Ruiz", 4.0, "A")]
    raw = spark.createDataFrame([(i, n, p, t, "2026-01-01", ("9", "F"), ["x"]) for i, n, p, t in rows], RAW_PLAYERS_SCHEMA)
    out = new_work_dir(spark, "recovery")
    assert recover_player_ids(raw, out).count() == 5
    table = spark.read.schema(RAW_PLAYERS_SCHEMA).parquet(f"{out}/players").select(*raw.columns).collect()
    want = [("1" if p == 7.0 else i, n, p, t, "2026-01-01", ("9", "F"), ["x"]) for i, n, p, t in rows]
    assert sorted(repr((*r[:5], tuple(r[5]), list(r[6]))) for r in table) == sorted(map(repr, want))
