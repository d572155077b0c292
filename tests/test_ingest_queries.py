"""Message-stream queries against a plain-Python, record-by-record statement of the rules."""

from __future__ import annotations

import base64
import collections
import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from sandlake.plans import queries as Q
from sandlake.sources.tables import needs_spread
from sandlake.streaming import ingest as ST
from tests import plain_ingest as P
from tests.conftest import _norm, same_value


@pytest.fixture(scope="module")
def odd(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def messages(spark, odd):
    rows = spark.read.parquet(f"{odd}/ranking_messages.parquet").collect()
    return [(r.record_id, r.partition_key, r.data, r.arrival_ts.replace(tzinfo=dt.timezone.utc)
             if r.arrival_ts.tzinfo is None else r.arrival_ts) for r in rows]


@pytest.fixture(scope="module")
def expected(messages):
    return [P.ingest(rid, data, ts) for rid, _, data, ts in messages]


def _utc_day(ts):
    return ts.astimezone(dt.timezone.utc).strftime("%Y-%m-%d")


def _bag(rows):
    return collections.Counter(rows)


def _payload_key(p):
    if p is None:
        return None
    return json.dumps(p, sort_keys=True, default=str, allow_nan=True)


def _delivery_bag(rows):
    return _bag((r[0], r[1], r[2], r[3], _payload_key(r[4]), r[5]) for r in rows)


def _spark_deliveries(df):
    return [(r.record_id, r.result, r.error_type, r.processing_date,
             None if r.payload is None else json.loads(r.payload), r.data) for r in df.collect()]


@pytest.mark.parametrize("query", ["batch_ingest", "stream_ingest"])
def test_ingest_matches_rules(spark, odd, expected, query):
    got = _spark_deliveries(getattr(Q, query)(spark, odd))
    assert _delivery_bag(got) == _delivery_bag(expected)


def test_dedup_ingest_equals_ingest_of_distinct_rows(spark, odd, messages):
    distinct = list(dict.fromkeys(messages))
    want = [P.ingest(rid, data, ts) for rid, _, data, ts in distinct]
    got = _spark_deliveries(Q.dedup_ingest(spark, odd))
    assert _delivery_bag(got) == _delivery_bag(want)


def test_tag_records(spark, odd, expected):
    got = Q.tag_records(spark, odd).collect()
    assert len(got) == len(expected)
    want = _bag((e[0], e[1], e[5] if e[1] != "Ok" else _payload_key(e[4]), e[3]) for e in expected)
    seen = []
    for r in got:
        if r.result == "Ok":
            text = base64.b64decode(r.data).decode("utf-8")
            assert text.endswith("\n") and not text.endswith("\n\n")
            seen.append((r.record_id, r.result, _payload_key(json.loads(text)), r.partition_day))
        else:
            seen.append((r.record_id, r.result, r.data, r.partition_day))
    assert _bag(seen) == want


def test_encode_records(spark, odd, expected):
    got = Q.encode_records(spark, odd).collect()
    want = _bag((e[0], _payload_key(e[4])) for e in expected if e[1] == "Ok")
    assert _bag((r.record_id, _payload_key(json.loads(base64.b64decode(r.data).decode("utf-8")))) for r in got) == want


def test_stamp_date(spark, odd, messages, expected):
    got = _bag(tuple(r) for r in Q.stamp_date(spark, odd).collect())
    want = []
    for (rid, _, data, ts), e in zip(messages, expected):
        if e[1] != "Ok":
            continue
        obj = json.loads(base64.b64decode("".join(c for c in data if c in P._ALPHABET)).decode("utf-8"))
        inc = obj.get("processing_date")
        inc = None if inc is None else (inc if isinstance(inc, str) else json.dumps(inc))
        want.append((rid, inc, e[3], inc is not None and inc != e[3]))
    assert got == _bag(want)


def test_decode_records(spark, odd, messages):
    got = _bag((r.record_id, r.failure, r.text) for r in Q.decode_records(spark, odd).collect())
    want = _bag((rid,) + P.decode_stage(rid, data) for rid, _, data, _ in messages)
    assert got == want


def test_normalize_points(spark, odd, messages):
    got = Q.normalize_points(spark, odd).collect()
    want = []
    for rid, _, data, _ in messages:
        failure, text = P.decode_stage(rid, data)
        if failure is not None:
            continue
        has, raw, val = P.points_text(json.loads(text))
        want.append((rid, has, raw, val, (not has) or val is not None))
    norm = lambda v: ("nan",) if isinstance(v, float) and math.isnan(v) else v
    assert _bag((r.record_id, r.has_puntos, r.raw, norm(r.puntos), r.valid) for r in got) == \
        _bag((a, b, raw, norm(c), d) for a, b, raw, c, d in want)


def test_error_type_counts(spark, odd, messages, expected):
    groups = collections.defaultdict(list)
    for (rid, key, data, ts), e in zip(messages, expected):
        if e[2] is not None:
            groups[e[2]].append((key, ts))
    want = {k: (len(v), len({x[0] for x in v}), min(x[1] for x in v), max(x[1] for x in v)) for k, v in groups.items()}
    got = {r.error_type: (r.failed, r.keys, r.first_arrival, r.last_arrival)
           for r in Q.error_type_counts(spark, odd).collect()}
    utc = lambda ts: (ts if ts.tzinfo else ts.astimezone()).astimezone(dt.timezone.utc)
    assert {k: (*v[:2], *map(utc, v[2:])) for k, v in got.items()} == {k: (*v[:2], *map(utc, v[2:])) for k, v in want.items()}


def test_ingest_daily_summary_and_reconciliation(spark, odd, messages, expected):
    per_day = collections.defaultdict(collections.Counter)
    for (rid, key, data, ts), e in zip(messages, expected):
        c = per_day[_utc_day(ts)]
        c["messages"] += 1
        c[e[2] or "ok"] += 1
    for r in Q.ingest_daily_summary(spark, odd).collect():
        c = per_day[r.arrival_day]
        assert (r.messages, r.ok, r.envelope, r.encoding, r.json, r.number) == (
            c["messages"], c["ok"], c["envelope"], c["encoding"], c["json"], c["number"])
        assert r.ok + r.envelope + r.encoding + r.json + r.number == r.messages
    rec = Q.ingest_reconciliation(spark, odd).collect()[0]
    ok = sum(1 for e in expected if e[1] == "Ok")
    assert (rec.messages, rec.ok, rec.failed) == (len(messages), ok, len(messages) - ok)
    assert rec.repeated == len(messages) - len(set(messages))
    assert rec.null_record_ids == sum(1 for m in messages if m[0] is None)
    assert rec.days == len({e[3] for e in expected if e[1] == "Ok"})


def test_dead_letters_and_raw_days_account_for_every_message(spark, odd, messages, expected):
    dead = Q.dead_letter_sink(spark, odd).collect()
    want_dead = _bag((e[0], e[5], e[2], _utc_day(m[3])) for m, e in zip(messages, expected) if e[1] != "Ok")
    assert _bag(tuple(r) for r in dead) == want_dead
    days = {r.processing_date: r for r in Q.raw_day_sink(spark, odd).collect()}
    per = collections.Counter(e[3] for e in expected if e[1] == "Ok")
    assert {d: r.records for d, r in days.items()} == dict(per)
    assert sum(r.records for r in days.values()) + len(dead) == len(messages)
    for d, r in days.items():
        oks = [e for e in expected if e[1] == "Ok" and e[3] == d]
        assert r.with_points == sum(1 for e in oks if "Puntos" in e[4])
        assert r.nan_or_infinite == sum(1 for e in oks if "Puntos" in e[4] and not math.isfinite(e[4]["Puntos"]))


def test_payload_field_report(spark, odd, messages):
    kinds, counts = collections.defaultdict(list), collections.Counter()
    for rid, _, data, _ in messages:
        failure, text = P.decode_stage(rid, data)
        if failure is None:
            for k, v in json.loads(text).items():
                counts[k] += 1
                kinds[k].append(P.json_kind(v))
    got = {r.field: (r.messages, r.kind) for r in Q.payload_field_report(spark, odd).collect()}
    assert got == {k: (counts[k], P.combine_kinds(kinds[k])) for k in counts}


def test_streaming_summaries_equal_batch(spark, odd, expected):
    ok = [e for e in expected if e[1] == "Ok"]
    teams = collections.defaultdict(list)
    for e in ok:
        t = e[4].get("EquipoVoleyPlaya")
        teams[t if isinstance(t, str) else None].append(e[4].get("Puntos"))
    got = {r.EquipoVoleyPlaya: (r.players, r.total, r.mean) for r in Q.streaming_team_summary(spark, odd).collect()}
    assert set(got) == set(teams)
    for t, pts in teams.items():
        known = [p for p in pts if p is not None]
        total = sum(known) if known else None
        assert got[t][0] == len(pts) and same_value(_norm(got[t][1]), _norm(total), 1e-6)
        assert same_value(_norm(got[t][2]), _norm(total / len(known) if known else None), 0.0051)
    tiers = collections.Counter()
    for e in ok:
        p = e[4].get("Puntos")
        tier = "Bronce" if p is None else ("Platino" if (math.isnan(p) or p >= 10000) else
                                          "Oro" if p >= 1000 else "Plata" if p >= 100 else "Bronce")
        tiers[(e[3], tier)] += 1
    got_t = {(r.processing_date, r.Categoria): r.rows for r in Q.streaming_tier_counts(spark, odd).collect()}
    assert got_t == dict(tiers)


def test_streaming_error_counts(spark, odd, messages, expected):
    per = collections.Counter()
    hours = collections.Counter()
    for m, e in zip(messages, expected):
        h = m[3].astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0, tzinfo=None)
        hours[h] += 1
        if e[2]:
            per[(h, e[2])] += 1
    got = {(r.hour_start.replace(tzinfo=None), r.error_type): (r.failed, r.share)
           for r in Q.streaming_error_counts(spark, odd).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(per)
    assert all(math.isclose(share, failed / hours[hour]) for (hour, _), (failed, share) in got.items())


def test_buffered_delivery_accounts_for_every_message(spark, odd, expected):
    batches = Q.buffered_delivery(spark, odd).collect()
    assert sum(b.records for b in batches) == len(expected)
    assert sum(b.ok for b in batches) == sum(1 for e in expected if e[1] == "Ok")
    assert all(b.records >= b.ok for b in batches)


def test_every_micro_batch_is_decoded_by_all_cores(spark, odd, monkeypatch):
    """A micro-batch of few bytes is often a single file with a single row group."""
    used, write = [], ST.write_ingest_batch

    def counted(tagged, batch, root):
        used.append(tagged.select(F.spark_partition_id().alias("task")).distinct().count())
        write(tagged, batch, root)

    monkeypatch.setattr(ST, "write_ingest_batch", counted)
    Q.buffered_delivery(spark, odd)
    assert used and min(used) == spark.sparkContext.defaultParallelism


def test_a_stream_of_a_file_with_one_row_group_is_decoded_by_all_cores(spark, odd, tmp_path):
    """The file has more splits than there are cores, but only one of them holds rows."""
    names = {"spark.sql.files.maxPartitionBytes": "4k", "spark.sql.files.openCostInBytes": "1"}
    before = {k: spark.conf.get(k) for k in names}
    used = []
    try:
        for k, v in names.items():
            spark.conf.set(k, v)
        table = spark.read.parquet(f"{odd}/ranking_messages.parquet")
        assert table.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism and needs_spread(table)
        count = lambda df, _: used.append(df.select(F.spark_partition_id().alias("task")).distinct().count())
        ST.run_to_end(ST.start_batches(Q._message_stream(spark, odd), count, str(tmp_path)))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert used == [spark.sparkContext.defaultParallelism]
