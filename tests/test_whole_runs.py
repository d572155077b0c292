"""Runs over landed zones and per-date reports against plain-Python statements of the rules."""

from __future__ import annotations

import collections
import datetime as dt
import json
import math

import pytest

from sandlake.plans import cli
from sandlake.plans import queries as Q
from sandlake.sources.tables import new_work_dir
from tests import plain_ingest as P
from tests.test_snapshot_and_raw_queries import _array, _object, _players, _text


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-9)
    return a == b


def assert_same_table(got: dict, want: dict):
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert len(row) == len(got[key]) and all(map(same, got[key], row)), (key, got[key], row)


def utc(ts):
    return ts if ts.tzinfo else ts.astimezone(dt.timezone.utc)


@pytest.fixture(scope="module")
def good(spark, root):
    """Arrival in microseconds since 1970, day and landed object of every good message."""
    rows = spark.read.parquet(f"{root}/ranking_messages.parquet").selectExpr(
        "record_id", "data", "unix_micros(arrival_ts) as at").collect()
    found = []
    for r in rows:
        e = P.ingest(r.record_id, r.data, dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=r["at"]))
        if e[1] == "Ok":
            found.append((r["at"], e[3], e[4]))
    return found


def ranking_date(obj):
    text = obj.get("FechaRanking")
    try:
        return text if isinstance(text, str) and dt.date.fromisoformat(text).isoformat() == text else None
    except ValueError:
        return None


def test_restated_points(spark, root, good):
    groups = collections.defaultdict(list)
    for at, day, obj in good:
        player = obj.get("IdPersona")
        if "Puntos" in obj and isinstance(player, (str, int, float)) and not isinstance(player, bool):
            groups[_text(player), ranking_date(obj) or day].append((at, obj["Puntos"]))
    greatest = lambda rows, at: max((p for a, p in rows if a == at), key=lambda p: (math.isnan(p), p))
    want = {k: (greatest(v, max(v)[0]), greatest(v, min(a for a, _ in v)), max(a for a, _ in v), len(v))
            for k, v in groups.items()}
    got = Q.restated_points(spark, root).selectExpr("*", "unix_micros(last_arrival) as at").collect()
    assert_same_table({(r.IdPersona, r.ranking_date): (r.points, r.first_points, r["at"], r.messages) for r in got}, want)


def test_ingest_latency_by_hour(spark, root, good):
    hours = collections.defaultdict(list)
    for at, _, obj in good:
        if day := ranking_date(obj):
            start = (dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).days * 86_400_000_000
            hours[at // 3_600_000_000].append((at - start) / 1_000_000)
    at_share = lambda v, percent: sorted(v)[-(-len(v) * percent // 100) - 1]
    want = {h: (len(v), min(v), at_share(v, 50), at_share(v, 95), max(v)) for h, v in hours.items()}
    got = Q.ingest_latency_by_hour(spark, root).selectExpr("*", "unix_micros(hour_start) div 3600000000 as h").collect()
    assert_same_table({r.h: (r.messages, r.least_s, r.median_s, r.p95_s, r.greatest_s) for r in got}, want)


def test_final_ranking_run(spark, root, good):
    teams = collections.defaultdict(list)
    for _, _, obj in good:
        team = obj.get("EquipoVoleyPlaya")
        teams[team if isinstance(team, str) else None].append(obj.get("Puntos"))
    got = {r.EquipoVoleyPlaya: r for r in Q.final_ranking_run(spark, root).collect()}
    assert {t: len(v) for t, v in teams.items()} == {t: r.numero_jugadores for t, r in got.items()}
    for team, points in teams.items():
        row, known = got[team], [p for p in points if p is not None]
        assert same(row.total_puntos_equipo, math.fsum(known) if all(map(math.isfinite, known)) and known else
                    sum(known) if known else None)
        assert row.platino == sum(math.isnan(p) or p >= 10000 for p in known)
        assert row.platino + row.oro + row.plata + row.bronce == len(points)
    order = lambda r: (-1, 0.0) if r.total_puntos_equipo is None else (
        (1, 0.0) if math.isnan(r.total_puntos_equipo) else (0, r.total_puntos_equipo))
    for row in got.values():
        assert row.rank == 1 + sum(order(other) > order(row) for other in got.values())


def test_landing_ingest(spark, root):
    want = []
    for s in spark.read.parquet(f"{root}/ranking_snapshots.parquet").selectExpr(
            "body", "cast(to_date(exported_at) as string) as day").collect():
        for e in _array(s.body) or []:
            if isinstance(e, dict) and e.get("IdPersona") is not None:
                has, _, points = P.points_text(e)
                want.append((_text(e["IdPersona"]), "ProcessingFailed" if has and points is None else "Ok", repr(points)))
    got = Q.landing_ingest(spark, root).collect()
    assert collections.Counter((r.partition_key, r.result, repr(r.Puntos)) for r in got) == collections.Counter(want)
    for r in got:
        obj = json.loads(r.payload)
        assert (r.error_type, r.processing_date) == ((None, obj["processing_date"]) if r.result == "Ok" else ("number", None))


def test_ranking_file_audit(spark, root):
    landed = collections.defaultdict(list)
    for r in spark.read.parquet(f"{root}/raw_players.parquet").collect():
        landed[r.IdPersona, r.processing_date].append(r.Puntos)
    want = {}
    for s in spark.read.parquet(f"{root}/ranking_snapshots.parquet").selectExpr(
            "*", "date_format(to_utc_timestamp(exported_at, current_timezone()), 'yyyy-MM-dd') as day").collect():
        for player, points in _players(s).items():
            rows = landed.get((player, s.day), [])
            status = "missing" if not rows else "equal" if any(same(points, p) for p in rows) else "different"
            want[s.snapshot_id, player] = (points, len(rows), status)
    got = Q.ranking_file_audit(spark, root).collect()
    assert_same_table({(r.snapshot_id, r.IdPersona): (r.file_points, r.landed_rows, r.status) for r in got}, want)


def test_team_history(spark, root):
    raw = spark.read.parquet(f"{root}/raw_players.parquet")
    days = sorted(r[0] for r in raw.select("processing_date").distinct().collect())
    got = Q.team_history(spark, root).collect()
    for day in (days[0], days[len(days) // 2], days[-1]):
        from sandlake.operators.players import current_team_summary

        want = {r.team: (r.players, r.total) for r in current_team_summary(raw.where(raw.processing_date <= day)).collect()}
        assert_same_table({r.team: (r.players, r.total) for r in got if r.processing_date == day}, want)
    assert {r.processing_date for r in got} <= set(days)


def test_raw_zone_to_table(spark, root):
    text = lambda v: v if isinstance(v, str) else _text(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    want = {}
    for r in spark.read.parquet(f"{root}/raw_lines.parquet").collect():
        if (o := _object(r.line)) is not None:
            points = P.points_text(o if "Puntos" in o else {"Puntos": o.get("puntos")})[2]
            rest = {k: v for k, v in o.items() if k not in (
                "IdPersona", "ApellidosNombre", "EquipoVoleyPlaya", "Puntos", "puntos", "processing_date")}
            want[r.file_name, r.line_no] = (text(o.get("IdPersona")), text(o.get("ApellidosNombre")), points,
                                            text(o.get("EquipoVoleyPlaya")), r.processing_date, rest or None)
    got = Q.raw_zone_to_table(spark, root).collect()
    assert_same_table({(r.file_name, r.line_no): (
        r.IdPersona, r.ApellidosNombre, r.Puntos, r.EquipoVoleyPlaya, r.processing_date,
        None if r.rest is None else json.loads(r.rest)) for r in got}, want)


def test_refresh_command(spark):
    out = new_work_dir(spark, "refresh_command")
    # Two lines made up for the test, one of them broken.
    spark.createDataFrame([('{"IdPersona":"1","Puntos":50.0,"EquipoVoleyPlaya":"A"}', "2026-03-02"), ("{", "2026-03-02")],
                          "value string, processing_date string").write.partitionBy("processing_date").text(f"{out}/raw")
    database = "refresh_command_test"
    cli.main(["refresh", "--raw", f"{out}/raw", "--root", f"{out}/tables", "--database", database])
    assert [r.Categoria for r in spark.table(f"{database}.tiers").collect()] == ["Bronce"]
    assert spark.table(f"{database}.teams").count() == 1


def test_compact_raw_zone(spark, root):
    from sandlake.plans import flows

    lines = spark.read.parquet(f"{root}/raw_lines.parquet")
    want = collections.Counter((r.processing_date, r.line) for r in lines.collect())
    merged = Q.compact_raw_zone(spark, root)
    rows = merged.collect()
    assert collections.Counter((r.processing_date, r.line) for r in rows) == want
    assert len({(r.processing_date, r.file_name) for r in rows}) == len({day for day, _ in want})
    limit = 5000
    small = flows.compact_zone(merged.repartition(5), new_work_dir(spark, "small_files"), file_bytes=limit).collect()
    assert collections.Counter((r.processing_date, r.line) for r in small) == want
    sizes, longest = collections.Counter(), max(len(line.encode()) + 1 for _, line in want)
    for r in small:
        sizes[r.processing_date, r.file_name] += len(r.line.encode()) + 1
    assert max(sizes.values()) < limit + longest
    for day in {day for day, _ in want}:
        own = [n for (d, _), n in sizes.items() if d == day]
        assert len(own) <= 1 + sum(own) / limit


def test_refresh_reports_failed_and_skipped_stages(spark, root, monkeypatch):
    from sandlake.plans import jobs

    def broken(*args):
        raise ValueError("made to fail for the test")

    status = lambda: {r.stage: r.status for r in Q.full_refresh(spark, root).collect()}
    with monkeypatch.context() as patch:
        patch.setattr(jobs, "tier_job", broken)
        assert status() == {"discover": "SUCCEEDED", "tier": "FAILED", "team": "SKIPPED", "register": "FAILED"}
    monkeypatch.setattr(jobs.Z, "discovered_rows", broken)
    assert status() == {"discover": "FAILED", "tier": "SKIPPED", "team": "SKIPPED", "register": "FAILED"}
