"""Numbers keep their JSON text through parsing, and odd number tokens stay invalid."""

from __future__ import annotations

import base64
import datetime as dt
import json

import pytest

from sandlake.operators import records as R
from sandlake.operators import snapshots as S

EXACT = ["21.50", "1e3", "1E400", "-0.0", "0", "-12", "9" * 400, "1.10E-07"]


def messages(spark, texts):
    rows = [(str(i), "k", base64.b64encode(t.encode()).decode(), dt.datetime(2026, 3, 2)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, R.MESSAGE_SCHEMA)


def test_numbers_keep_their_text(spark):
    found = R.normalize_points(messages(spark, [f'{{"a":"1,2","Puntos": {n} ,"b":[{n},"{n}"]}}' for n in EXACT])).collect()
    rows = {r.record_id: r for r in found}
    for i, n in enumerate(EXACT):
        assert (rows[str(i)].raw, rows[str(i)].puntos) == (n, float(n))
    payloads = R.transform(messages(spark, [f'{{"x":{n},"b":[{n},{{"c":{n}}},"{n}"]}}' for n in EXACT])).select("record_id", "payload").collect()
    for r in payloads:
        n = EXACT[int(r.record_id)]
        assert f'"x":{n},"b":[{n},{{"c":{n}}},"{n}"]' in r.payload.replace(" ", "")


def test_ranking_files_keep_number_text(spark):
    body = "[" + ",".join(f'{{"IdPersona":{n},"Puntos":{n}}}' for n in EXACT) + ',7.50,"7.50"]'
    files = spark.createDataFrame([(1, "f", dt.datetime(2026, 3, 2), body)], "snapshot_id long, file_name string, exported_at timestamp, body string")
    rows = {r.position: r for r in S.json_array_scan(files).collect()}
    assert [(rows[i].IdPersona, rows[i].Puntos) for i in range(len(EXACT))] == [(n, n) for n in EXACT] and len(rows) == len(EXACT) + 2


def test_odd_number_tokens(spark):
    # Texts made up for the test: each is parsed if and only if the standard parser takes it as an object.
    tokens = ["01", "-01", "1.", ".5", "1e", "+1", "-", "--1", "1_0", "0x1", "1 2", '1"2"', "1,", "tru1", "-Infinity", "NaN", "1.5.2", "٣", "-a", "1:2"]
    texts = [f'{{"a":{t}}}' for t in tokens] + ["{1:2}", "{1 :2}", '{"a":1,2:3}', '{"a" 1}', '{"a":"\\\\","b":1}', '{"a":"\\"1","b":-1}', "1", "[1]"]

    def is_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    got = {int(r.record_id): r.failure is None for r in R.decode_records(messages(spark, texts)).collect()}
    assert {texts[i]: ok for i, ok in got.items()} == {t: is_object(t) for t in texts}


@pytest.mark.parametrize("size", [50_000])
def test_long_payloads(spark, size):
    text = '{"a":[' + ",".join(["1", '"x"', "-a".replace("a", "2")] * size) + '],"Puntos":1.0}'
    assert [r.raw for r in R.normalize_points(messages(spark, [text])).collect()] == ["1.0"]
