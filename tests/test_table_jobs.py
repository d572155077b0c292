"""Publishing, registration, incremental and approximate queries over the raw table."""

from __future__ import annotations

import base64
import collections
import datetime as dt
import json
import math
import re

import pytest

from sandlake.plans import queries as Q


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def raw(spark, root):
    return spark.read.parquet(f"{root}/raw_players.parquet").collect()


def _row_key(d):
    out = []
    for k in ["IdPersona", "ApellidosNombre", "Puntos", "EquipoVoleyPlaya", "processing_date", "Licencia", "Torneos"]:
        v = d.get(k)
        if isinstance(v, float) and math.isnan(v):
            v = "nan"
        if isinstance(v, dict):
            v = tuple(sorted((a, b) for a, b in v.items() if b is not None))
        if hasattr(v, "asDict"):
            v = tuple(sorted((a, b) for a, b in v.asDict().items() if b is not None))
        if isinstance(v, list):
            v = tuple(v)
        out.append(v)
    return tuple(out)


def test_keyed_publish_round_trip(spark, root, raw):
    msgs = Q.keyed_publish(spark, root).collect()
    assert len({m.record_id for m in msgs}) == len(msgs) == len(raw)
    decoded = []
    for m in msgs:
        obj = json.loads(base64.b64decode(m.data).decode("utf-8"))
        assert m.partition_key == (obj.get("IdPersona") if obj.get("IdPersona") is not None else "None")
        assert all(v is not None for v in obj.values())
        decoded.append(_row_key(obj))
    assert collections.Counter(decoded) == collections.Counter(_row_key(r.asDict()) for r in raw)


def test_registered_tables_and_round_trip(spark, root, raw):
    rep = {r.table_name: r for r in Q.register_processed(spark, root).collect()}
    tiers = {("Platino" if (r.Puntos is not None and (math.isnan(r.Puntos) or r.Puntos >= 10000)) else
              "Oro" if r.Puntos is not None and r.Puntos >= 1000 else
              "Plata" if r.Puntos is not None and r.Puntos >= 100 else "Bronce") for r in raw}
    teams = {r.EquipoVoleyPlaya for r in raw}
    assert (rep["tiers"].partition_column, rep["tiers"].partitions, rep["tiers"].rows) == ("Categoria", len(tiers), len(raw))
    merged = {None if t == "" else t for t in teams}
    assert (rep["teams"].partition_column, rep["teams"].partitions, rep["teams"].rows) == \
        ("EquipoVoleyPlaya", len(merged), len(teams))
    back = Q.team_table_roundtrip(spark, root).collect()
    assert len(back) == len(teams)
    assert collections.Counter(r.EquipoVoleyPlaya for r in back) == collections.Counter(
        None if t == "" else t for t in teams)
    counts = collections.Counter(r.EquipoVoleyPlaya for r in raw)
    assert sorted(r.numero_jugadores for r in back) == sorted(counts.values())


def test_incremental_tiers_equal_tier_job(spark, root):
    cols = ["IdPersona", "ApellidosNombre", "Puntos", "EquipoVoleyPlaya", "processing_date", "Categoria"]
    key = lambda r: tuple("nan" if isinstance(r[c], float) and math.isnan(r[c]) else r[c] for c in cols)
    inc = collections.Counter(key(r) for r in Q.incremental_tiers(spark, root).collect())
    full = collections.Counter(key(r) for r in Q.tier_job(spark, root).collect())
    assert inc == full


def test_approximate_queries_within_bounds(spark, root, raw):
    for name, key in (("approx_distinct_players_per_day", "processing_date"),
                      ("approx_distinct_players_per_team", "EquipoVoleyPlaya")):
        exact = collections.defaultdict(set)
        rows = collections.Counter()
        for r in raw:
            rows[r[key]] += 1
            if r.IdPersona is not None:
                exact[r[key]].add(r.IdPersona)
        got = {r[key]: (r.players_estimate, r.rows) for r in getattr(Q, name)(spark, root).collect()}
        assert set(got) == set(rows)
        for k, (est, n) in got.items():
            assert n == rows[k]
            assert abs(est - len(exact[k])) <= 0.05 * len(exact[k])
    groups = collections.defaultdict(list)
    for r in raw:
        if r.Puntos is not None and not math.isnan(r.Puntos):
            groups[r.EquipoVoleyPlaya].append(r.Puntos)
    for r in Q.approx_points_quantiles(spark, root).collect():
        vals = sorted(groups[r.EquipoVoleyPlaya])
        assert r.n == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo - 0.01 * len(vals) - 1 <= q * len(vals) <= hi + 0.01 * len(vals) + 1


def test_heavy_keys_within_bounds(spark, root):
    msgs = spark.read.parquet(f"{root}/ranking_messages.parquet").collect()
    counts = collections.Counter(m.partition_key for m in msgs)
    got = {r.partition_key: r.share_estimate for r in Q.approx_heavy_partition_keys(spark, root).collect()}
    n = len(msgs)
    for k, c in counts.items():
        if c >= 0.01 * n:
            assert k in got
        if c < 0.005 * n:
            assert k not in got
    for k, s in got.items():
        assert abs(s - counts[k] / n) <= 0.005


def _team_key(t):
    return re.sub(r"\s+", " ", t).strip().lower() if t is not None else None


def test_transfers_and_clusters(spark, root, raw):
    day_team = collections.defaultdict(dict)
    for r in raw:
        k = _team_key(r.EquipoVoleyPlaya)
        if r.IdPersona is None or not k:
            continue
        cur = day_team[r.IdPersona].get(r.processing_date)
        day_team[r.IdPersona][r.processing_date] = k if cur is None or k < cur else cur
    want = set()
    for pid, days in day_team.items():
        ordered = sorted(days)
        for a, b in zip(ordered, ordered[1:]):
            if days[a] != days[b]:
                want.add((pid, b, days[a], days[b]))
    got = {tuple(r) for r in Q.player_transfers(spark, root).collect()}
    assert got == want
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for _, _, a, b in want:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comps = collections.defaultdict(set)
    for x in list(parent):
        comps[find(x)].add(x)
    expect = {x: (min(c), len(c)) for c in comps.values() for x in c}
    clusters = {r.team_key: (r.cluster, r.size) for r in Q.transfer_clusters(spark, root).collect()}
    assert clusters == expect


def test_late_rankings(spark, root):
    from tests import plain_ingest as P

    msgs = spark.read.parquet(f"{root}/ranking_messages.parquet").collect()
    lag = collections.defaultdict(list)
    for m in msgs:
        ts = m.arrival_ts if m.arrival_ts.tzinfo else m.arrival_ts.replace(tzinfo=dt.timezone.utc)
        e = P.ingest(m.record_id, m.data, ts)
        if e[1] != "Ok":
            continue
        f = e[4].get("FechaRanking")
        if not isinstance(f, str) or not re.fullmatch(r"\d{4}-\d{2}-\d{2}", f):
            continue
        try:
            d = dt.date.fromisoformat(f)
        except ValueError:
            continue
        lag[(dt.date.fromisoformat(e[3]) - d).days].append(m.partition_key)
    got = {r.lag_days: (r.messages, r.players) for r in Q.late_rankings(spark, root).collect()}
    assert got == {k: (len(v), len(set(v))) for k, v in lag.items()}


def test_team_name_variants(spark, root, raw):
    groups = collections.defaultdict(collections.Counter)
    for r in raw:
        if r.EquipoVoleyPlaya is not None:
            groups[_team_key(r.EquipoVoleyPlaya)][r.EquipoVoleyPlaya] += 1
    got = {r.team_key: (list(r.variants), r.spellings, r.rows) for r in Q.team_name_variants(spark, root).collect()}
    assert got == {k: (sorted(v), len(v), sum(v.values())) for k, v in groups.items()}
