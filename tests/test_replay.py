"""Replay of dead-lettered records against a plain statement of what is mended."""

from __future__ import annotations

import base64
import binascii
import collections
import datetime as dt
import json

import pytest

from sandlake.operators import records as R
from sandlake.plans import queries as Q
from sandlake.sources.tables import new_work_dir
from sandlake.streaming import ingest as ST
from sandlake.streaming import replay
from tests import plain_ingest as P


def mend(data):
    """Base64 text of the mended payload; the text itself where nothing can be decoded."""
    for padding in ("", "=", "=="):
        try:
            text = P._b64(data + padding).decode("utf-8")
            break
        except binascii.Error:
            continue
        except ValueError:
            return data
    else:
        return data
    text = text.removeprefix("\ufeff")
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if isinstance(obj, dict) and "Puntos" in obj:
        value = obj["Puntos"]
        if value is None or isinstance(value, str) and not any(c in "0123456789" for c in value) and P._float(value.replace(",", "")) is None:
            del obj["Puntos"]
            text = json.dumps(obj)
    return base64.b64encode(text.encode()).decode()


def outcome(record_id, data, at):
    first = P.ingest(record_id, data, at)
    after = P.ingest(record_id or "unknown", None if data is None else mend(data), at)
    return (record_id or "unknown", data or "", first[2], after[2], after[3], repr(after[4].get("Puntos")) if after[4] else "None")


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_replay_equals_plain_mending(spark, data_root, folder):
    rows = spark.read.parquet(f"{data_root}/{folder}/ranking_messages.parquet").selectExpr(
        "record_id", "data", "unix_micros(arrival_ts) as at").collect()
    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    want = collections.Counter(o for r in rows if (o := outcome(r.record_id, r.data, start + dt.timedelta(microseconds=r["at"])))[2])
    got = Q.dead_letter_replay(spark, f"{data_root}/{folder}").collect()
    assert collections.Counter(tuple(r[:5]) + (repr(r.Puntos),) for r in got) == want
    assert {r.error_after for r in got} > {None}


def test_replay_lands_each_record_once(spark, monkeypatch):
    # Messages made up for the test: one good, two that can be mended, one without data, one with empty data.
    encode = lambda text: base64.b64encode(text.encode()).decode()
    rows = [("1", encode('{"Puntos":"5"}')), (None, encode('{"a":1}')), ("3", encode('{"Puntos":"n/a"}')), ("4", None), ("5", "")]
    out = new_work_dir(spark, "replay")

    def deliver(number, rows):
        spark.createDataFrame([(i, "k", d, dt.datetime(2026, 3, 2, 12)) for i, d in rows], R.MESSAGE_SCHEMA).coalesce(1).write.parquet(
            f"{out}/landing/part={number}")
        stream = spark.readStream.schema(R.MESSAGE_SCHEMA + ", part int").parquet(f"{out}/landing").drop("part")
        ST.run_to_end(ST.start_ingest(stream, out, f"{out}/checkpoint"))

    run = lambda: ST.run_to_end(replay.start_replay(spark, out, f"{out}/replayed"))
    landed = lambda: sorted(r.value for r in ST.read_raw_zone(spark, out).collect())
    deliver(0, rows)
    assert len(landed()) == 1

    with monkeypatch.context() as patch:  # stops after the payloads are written, before the batch is done
        land = ST.land_payloads

        def stopped(*args):
            land(*args)
            raise RuntimeError("made to fail for the test")

        patch.setattr(ST, "land_payloads", stopped)
        with pytest.raises(Exception, match="made to fail"):
            run()
    for _ in range(2):
        run()
        assert len(landed()) == 3
    assert {(r.record_id, r.data, r.error_after) for r in replay.open_errors(spark, out).collect()} == {("4", None, "envelope"), ("5", "", "json")}
    deliver(1, [(None, encode("{}"))])
    run()
    assert len(landed()) == 4 and replay.read_replays(spark, out).count() == 5
