"""Ranking-file and raw-zone-line queries against plain-Python parsing of the same rows."""

from __future__ import annotations

import collections
import json
import math

import pytest

from sandlake.plans import queries as Q
from tests import plain_ingest as P

BOM = chr(0xFEFF)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def root(request, data_root):
    return f"{data_root}/{request.param}"


def _array(body):
    if body.startswith(BOM):
        body = body[1:]
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _norm(v):
    return ("nan",) if isinstance(v, float) and math.isnan(v) else v


@pytest.fixture(scope="module")
def snapshots(spark, root):
    return spark.read.parquet(f"{root}/ranking_snapshots.parquet").collect()


def test_json_array_scan(spark, root, snapshots):
    want = []
    for s in snapshots:
        arr = _array(s.body)
        for i, e in enumerate(arr or []):
            o = e if isinstance(e, dict) else {}
            want.append((s.snapshot_id, i, isinstance(e, dict), _text(o.get("IdPersona")),
                         _text(o.get("ApellidosNombre")), _text(o.get("Puntos")), "Puntos" in o,
                         _text(o.get("EquipoVoleyPlaya"))))
    got = [tuple(r) for r in Q.json_array_scan(spark, root).collect()]
    got_keyed = {(g[0], g[1]): g for g in got}
    assert len(got) == len(want)
    for w in want:
        g = got_keyed[(w[0], w[1])]
        assert g[:3] == w[:3] and g[4] == w[4] and g[6] == w[6] and g[7] == w[7]
        assert g[3] == w[3] or (g[3] is not None and w[3] is not None and float(g[3]) == float(w[3]))


def test_snapshot_publish(spark, root, snapshots):
    want = collections.Counter()
    for s in snapshots:
        arr = _array(s.body)
        if arr is None:
            want[(s.snapshot_id, None, "rejected", None, None)] += 1
            continue
        for i, e in enumerate(arr):
            if isinstance(e, dict) and e.get("IdPersona") is not None:
                want[(s.snapshot_id, i, "published", _text(e["IdPersona"]), json.dumps(e, sort_keys=True))] += 1
            else:
                want[(s.snapshot_id, i, "rejected", None, None)] += 1
    got = collections.Counter(
        (r.snapshot_id, r.position, r.status, r.partition_key,
         None if r.message is None else json.dumps(json.loads(r.message), sort_keys=True))
        for r in Q.snapshot_publish(spark, root).collect()
    )
    assert got == want


def _players(snapshot):
    arr = _array(snapshot.body) or []
    out = {}
    for e in arr:
        if isinstance(e, dict) and e.get("IdPersona") is not None:
            has, _, val = P.points_text(e)
            out[_text(e["IdPersona"])] = val if has else None
    return out


def test_snapshot_diff_and_duplicates(spark, root, snapshots):
    order = sorted(snapshots, key=lambda s: (s.exported_at, s.snapshot_id))
    want = {}
    for prev, cur in zip(order, order[1:]):
        a, b = _players(cur), _players(prev)
        both = set(a) & set(b)
        changed = sum(1 for k in both if _norm(a[k]) != _norm(b[k]))
        want[cur.snapshot_id] = (prev.snapshot_id, len(set(a) - set(b)), len(set(b) - set(a)), changed, len(both) - changed)
    got = {r.snapshot_id: (r.previous_id, r.added, r.removed, r.changed, r.unchanged)
           for r in Q.snapshot_diff(spark, root).collect()}
    assert got == want
    dups = collections.Counter()
    for s in snapshots:
        for e in _array(s.body) or []:
            if isinstance(e, dict) and e.get("IdPersona") is not None:
                dups[(s.snapshot_id, _text(e["IdPersona"]))] += 1
    assert {(r.snapshot_id, r.IdPersona): r.copies for r in Q.snapshot_duplicate_ids(spark, root).collect()} == \
        {k: v for k, v in dups.items() if v > 1}


def test_snapshot_to_team_table(spark, root, snapshots):
    teams = collections.defaultdict(list)
    for s in snapshots:
        for e in _array(s.body) or []:
            if not (isinstance(e, dict) and e.get("IdPersona") is not None):
                continue
            has, _, val = P.points_text(e)
            if has and val is None:
                continue
            t = e.get("EquipoVoleyPlaya")
            teams[t if isinstance(t, str) else None].append(val if has else None)
    got = {r.EquipoVoleyPlaya: r for r in Q.snapshot_to_team_table(spark, root).collect()}
    assert set(got) == set(teams)
    for t, pts in teams.items():
        vals = [p for p in pts if p is not None]
        assert got[t].numero_jugadores == len(pts)
        if vals and all(math.isfinite(v) for v in vals):
            assert math.isclose(got[t].total_puntos_equipo, sum(vals), rel_tol=1e-9)
            assert abs(got[t].media_puntos_equipo - sum(vals) / len(vals)) < 0.0051


@pytest.fixture(scope="module")
def lines(spark, root):
    return spark.read.parquet(f"{root}/raw_lines.parquet").collect()


def _object(line):
    try:
        v = json.loads(line)
    except ValueError:
        return None
    return v if isinstance(v, dict) else None


def _cast(v):
    if isinstance(v, bool) or v is None or isinstance(v, (list, dict)):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    import re
    t = v.strip()
    if re.fullmatch(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?:NaN|Infinity)", t):
        return float(t)
    return None


def test_cast_points_and_payload_day(spark, root, lines):
    want = {}
    for l in lines:
        o = _object(l.line)
        if o is not None:
            want[(l.file_name, l.line_no)] = ("Puntos" in o, _norm(_cast(o.get("Puntos"))))
    got = {(r.file_name, r.line_no): (r.has_key, _norm(r.puntos)) for r in Q.cast_points(spark, root).collect()}
    assert got == want
    days = {}
    for l in lines:
        o = _object(l.line)
        pd_ = o.get("processing_date") if o else None
        pd_ = pd_ if isinstance(pd_, str) else None
        days[(l.file_name, l.line_no)] = (pd_, l.processing_date, None if pd_ is None else pd_ == l.processing_date)
    got_d = {(r.file_name, r.line_no): (r.payload_day, r.folder_day, r.matches) for r in Q.payload_day(spark, root).collect()}
    assert got_d == days


def test_discover_and_refresh(spark, root, lines):
    objs = [(l, _object(l.line)) for l in lines]
    objs = [(l, o) for l, o in objs if o is not None]
    kinds, non_null = collections.defaultdict(list), collections.Counter()
    for _, o in objs:
        for k, v in o.items():
            if k == "processing_date":
                continue
            kinds[k].append(P.json_kind(v))
            non_null[k] += v is not None
    want = {k: (P.combine_kinds(v), non_null[k]) for k, v in kinds.items()}
    want["processing_date"] = ("string", len(objs))
    got = {r.column_name: (r.kind, r.non_null) for r in Q.discover_raw(spark, root).collect()}
    assert got == want
    status = {r.stage: (r.status, r.rows) for r in Q.full_refresh(spark, root).collect()}
    teams = collections.defaultdict(list)
    tiers = collections.Counter()
    for l, o in objs:
        t = o.get("EquipoVoleyPlaya")
        p = _cast(o.get("Puntos"))
        teams[t if isinstance(t, str) else None].append(p)
        tier = "Bronce" if p is None else ("Platino" if math.isnan(p) or p >= 10000 else
                                          "Oro" if p >= 1000 else "Plata" if p >= 100 else "Bronce")
        tiers[(l.processing_date, tier)] += 1
    assert status == {"discover": ("SUCCEEDED", len(objs)), "tier": ("SUCCEEDED", len(objs)),
                      "team": ("SUCCEEDED", len(teams)), "register": ("SUCCEEDED", 2)}
    got_t = {(r.processing_date, r.Categoria): r.rows for r in Q.refresh_tier_counts(spark, root).collect()}
    assert got_t == dict(tiers)
    got_team = {r.EquipoVoleyPlaya: r.numero_jugadores for r in Q.refresh_team_table(spark, root).collect()}
    assert got_team == {t: len(v) for t, v in teams.items()}
