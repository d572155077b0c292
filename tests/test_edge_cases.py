"""Edge cases of the ingest rules and the team summary, on rows built here.

The player rows and payloads below are made up for the tests.
"""

from __future__ import annotations

import base64
import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from sandlake.operators import players as P
from sandlake.operators import records as R

DAY = dt.datetime(2024, 1, 1, 12, 0, tzinfo=dt.timezone.utc)


def _b64(text: str) -> str:
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def _ingest(spark, cases):
    rows = [(str(i), "k", data, DAY) for i, data in enumerate(cases)]
    df = spark.createDataFrame(rows, R.MESSAGE_SCHEMA)
    out = {r.record_id: r for r in R.transform(df).select(*R.DELIVERY_COLUMNS).collect()}
    return [out[str(i)] for i in range(len(cases))]


OK_PAYLOADS = [
    ("{}", {}),
    ('{"puntos":"1,000"}', {"puntos": "1,000"}),
    ('{"Puntos":"1e3"}', {"Puntos": 1000.0}),
    ('{"Puntos":"1.234,56"}', {"Puntos": 1.23456}),
    ('{"Puntos":"5","x":{"y":[1,null]}}', {"Puntos": 5.0, "x": {"y": [1, None]}}),
    ('{"processing_date":"1999-01-01"}', {}),
    ('{"Puntos":"21,922"}', {"Puntos": 21922.0}),
    ('{"Puntos":"12,5"}', {"Puntos": 125.0}),
    ('{"Puntos":" 50 "}', {"Puntos": 50.0}),
    ('{"Puntos":907}', {"Puntos": 907.0}),
    ('{"Puntos":"1_000"}', {"Puntos": 1000.0}),
    ('{"Puntos":"1,2,3"}', {"Puntos": 123.0}),
    ('{"Puntos":1,"Puntos":2}', {"Puntos": 2.0}),
    ('  {"a":"x\\u00e9"}\n', {"a": "xé"}),
]


@pytest.mark.parametrize("payload,extra", OK_PAYLOADS)
def test_good_payloads(spark, payload, extra):
    (r,) = _ingest(spark, [_b64(payload)])
    assert (r.result, r.error_type, r.processing_date, r.data) == ("Ok", None, "2024-01-01", None)
    want = dict(extra)
    want["processing_date"] = "2024-01-01"
    assert json.loads(r.payload) == want


@pytest.mark.parametrize("token,check", [("NaN", math.isnan), ("Infinity", lambda v: v == math.inf),
                                         ("-Infinity", lambda v: v == -math.inf)])
def test_non_finite_points(spark, token, check):
    (r,) = _ingest(spark, [_b64('{"Puntos":%s}' % token)])
    assert r.result == "Ok" and check(json.loads(r.payload)["Puntos"])
    for text in ('"nan"', '"inf"', '"1e999"', '"-INFINITY"'):
        (r,) = _ingest(spark, [_b64('{"Puntos":%s}' % text)])
        assert r.result == "Ok" and not math.isfinite(json.loads(r.payload)["Puntos"])


NUMBER_FAILURES = ['{"Puntos":null}', '{"Puntos":""}', '{"Puntos":"n/a"}', '{"Puntos":true}',
                   '{"Puntos":[1]}', '{"Puntos":"1d"}', '{"Puntos":"0x1p3"}', '{"Puntos":{"a":1}}',
                   '{"Puntos":"1__0"}', '{"Puntos":"_1"}']
JSON_FAILURES = ['[{"Puntos":1}]', '"x"', "7", "null", "", '{"Puntos":1', "{'Puntos':1}",
                 '{"Puntos":1} x', chr(0xFEFF) + "{}", '{"a":01}', '{"a":1,}', '{"a":"tab\there"}', '{"a":+INF}']


@pytest.mark.parametrize("payload", NUMBER_FAILURES)
def test_number_failures(spark, payload):
    (r,) = _ingest(spark, [_b64(payload)])
    assert (r.result, r.error_type, r.payload, r.processing_date) == ("ProcessingFailed", "number", None, None)
    assert r.data == _b64(payload)


@pytest.mark.parametrize("payload", JSON_FAILURES)
def test_json_failures(spark, payload):
    (r,) = _ingest(spark, [_b64(payload)])
    assert (r.result, r.error_type) == ("ProcessingFailed", "json")


def test_encoding_and_envelope(spark):
    rows = [("1", "k", "/w==", DAY), ("2", "k", "e30", DAY), ("3", "k", "e3!0=", DAY),
            (None, "k", "e30=", DAY), ("5", "k", None, DAY), ("6", "k", "e30=junk", DAY), ("7", "k", "7aCA", DAY)]
    df = spark.createDataFrame(rows, R.MESSAGE_SCHEMA)
    out = [(r.record_id, r.result, r.error_type, r.data) for r in R.transform(df).select(*R.DELIVERY_COLUMNS).collect()]
    assert sorted(out, key=str) == sorted([
        ("1", "ProcessingFailed", "encoding", "/w=="),
        ("2", "ProcessingFailed", "encoding", "e30"),
        ("3", "Ok", None, None),
        ("unknown", "ProcessingFailed", "envelope", "e30="),
        ("5", "ProcessingFailed", "envelope", ""),
        ("6", "Ok", None, None),
        ("7", "ProcessingFailed", "encoding", "7aCA"),
    ], key=str)


def test_ingest_keeps_one_row_per_message_and_arrival_day_in_utc(spark):
    late = dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone(dt.timedelta(hours=-5)))
    df = spark.createDataFrame([("a", "k", _b64("{}"), late), ("a", "k", _b64("{}"), late)], R.MESSAGE_SCHEMA)
    out = R.transform(df).select(*R.DELIVERY_COLUMNS).collect()
    assert [r.processing_date for r in out] == ["2024-01-02", "2024-01-02"]


TEAM_ROWS = [
    ("1", "Norte", 21922.0), ("2", "Norte", 10000.0), ("3", "Norte", 9999.99),
    ("4", "Sur", 1000.0), ("5", "Sur", 999.99), ("6", "Sur", None),
    ("7", "Cádiz/B", 100.0), ("8", "Cádiz/B", 99.99), ("9", "Cádiz/B", 0.0),
    ("10", "Vacio", None), ("11", "007", 1.005), ("12", None, -5.0), ("13", None, 50.0), ("14", "", 125.0),
]


def _players(spark):
    return spark.createDataFrame(
        [(i, f"PLAYER, {i}", p, t, "2024-01-01") for i, t, p in TEAM_ROWS],
        "IdPersona string, ApellidosNombre string, Puntos double, EquipoVoleyPlaya string, processing_date string",
    )


def test_tiers_and_team_table(spark):
    tiers = {r.IdPersona: r.Categoria for r in P.with_tier(_players(spark)).collect()}
    assert tiers == {"1": "Platino", "2": "Platino", "3": "Oro", "4": "Oro", "5": "Plata", "6": "Bronce",
                     "7": "Plata", "8": "Bronce", "9": "Bronce", "10": "Bronce", "11": "Bronce",
                     "12": "Bronce", "13": "Bronce", "14": "Plata"}
    got = {r.EquipoVoleyPlaya: (r.total_puntos_equipo, r.media_puntos_equipo, r.numero_jugadores)
           for r in P.team_summary(_players(spark)).collect()}
    want = {"Norte": (41921.99, 13974.0, 3), "Sur": (1999.99, 1000.0, 3), "Cádiz/B": (199.99, 66.66, 3),
            "Vacio": (None, None, 1), "007": (1.005, 1.01, 1), None: (45.0, 22.5, 2), "": (125.0, 125.0, 1)}
    assert set(got) == set(want)
    for k, (t, m, n) in want.items():
        gt, gm, gn = got[k]
        assert gn == n
        assert (t is None and gt is None) or math.isclose(gt, t, rel_tol=1e-9)
        assert (m is None and gm is None) or abs(gm - m) <= 0.0100001


def test_nan_and_infinity_tiers(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (float("-inf"),), (None,)], "Puntos double")
    assert [r.Categoria for r in P.with_tier(df).collect()] == ["Platino", "Platino", "Bronce", "Bronce"]


def test_rank_ties_nan_first_nulls_last(spark):
    df = spark.createDataFrame(
        [("a", 5.0), ("b", float("nan")), ("c", 5.0), ("d", None), ("e", 7.0), ("f", float("inf"))],
        "IdPersona string, points double",
    )
    from sandlake.operators.ranking import rank_desc, top_k_rank

    full = {r.IdPersona: r.rank for r in rank_desc(df, "points", buckets=2).collect()}
    assert full == {"b": 1, "f": 2, "e": 3, "a": 4, "c": 4, "d": 6}
    top = {r.IdPersona: r.rank for r in top_k_rank(df, "points", 4).collect()}
    assert top == {"b": 1, "f": 2, "e": 3, "a": 4, "c": 4}
    assert df.where(F.col("points") > 100).count() == 2


def test_components_on_a_long_chain_and_a_cycle(spark):
    from sandlake.operators.graph import connected_components

    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)]
    cycle = [("x1", "x2"), ("x2", "x3"), ("x3", "x1"), ("x3", "x3")]
    edges = spark.createDataFrame(chain + cycle, "src string, dst string")
    got = {r.node: r.component for r in connected_components(spark, edges).collect()}
    assert got == {**{f"n{i:03d}": "n000" for i in range(61)}, "x1": "x1", "x2": "x1", "x3": "x1"}


def test_very_long_numbers_end_and_keep_their_meaning(spark):
    from pyspark.sql import functions as F

    from sandlake.functions import jsontext as J
    from sandlake.functions import numbers as N

    long = "7" * 100_000  # made-up record values, far longer than any real one
    texts = [long, "_".join(["7"] * 50_000), long + "x"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select(
        "i", N.parse_float_text(F.col("t")).alias("f"), N.parse_decimal_text(F.col("t")).alias("d"))
    got = {r["i"]: (r["f"], r["d"]) for r in rows.collect()}
    assert got == {0: (float("inf"), float("inf")), 1: (float("inf"), None), 2: (None, None)}
    record = spark.createDataFrame([('{"Puntos": ' + "7" * 1500 + "}",)], "t string")
    assert J.with_object(record, "t").where("_obj is not null").count() == 1


def test_sibling_table_with_a_longer_name_is_not_streamed(spark, tmp_path):
    from sandlake.sources.tables import stream_table

    spark.range(3).write.parquet(f"{tmp_path}/t.parquet")
    spark.range(5).write.parquet(f"{tmp_path}/t.parquet_old")
    query = stream_table(spark, str(tmp_path), "t", "id long").writeStream.format("memory").queryName("sibling").trigger(
        availableNow=True).start()
    query.awaitTermination()
    assert spark.table("sibling").count() == 3


def test_two_sources_can_feed_one_root(spark, tmp_path):
    from sandlake.streaming import ingest as ST

    schema = "record_id string, partition_key string, data string, arrival_ts timestamp"
    for name in ("a", "b"):
        spark.sql(f"select '{name}' record_id, 'k' partition_key, 'e30=' data, timestamp'2026-03-02' arrival_ts").write.parquet(
            f"{tmp_path}/{name}")
        source = spark.readStream.schema(schema).parquet(f"{tmp_path}/{name}")
        ST.run_to_end(ST.start_ingest(source, f"{tmp_path}/out", f"{tmp_path}/checkpoint_{name}"))
    assert {r["record_id"] for r in ST.read_deliveries(spark, f"{tmp_path}/out").collect()} == {"a", "b"}


def test_tied_rows_of_a_top_k_stay_in_several_tasks(spark):
    from sandlake.operators.ranking import top_k_rank

    rows = spark.range(0, 100_000, 1, 8).selectExpr("id", "id % 2 as team", "double('NaN') as points").unionByName(
        spark.createDataFrame([(-1, 0, 5.0), (-2, 2, None), (-3, 2, 1.0), (-4, None, 2.0)], "id long, team long, points double"))
    tied = top_k_rank(rows, "points", 3).where("rank = 1")
    assert tied.count() == 100_000 and tied.select(F.spark_partition_id()).distinct().count() > 1
    top = top_k_rank(rows, "points", 2, by=["team"])
    assert {(r.id, r.rank) for r in top.where("id < 0").collect()} == {(-3, 1), (-2, 2), (-4, 1)}
    assert top.where("id >= 0").count() == 100_000


def test_landing_folder_is_streamed_in_several_batches(spark, tmp_path):
    from sandlake.plans import cli
    from sandlake.streaming import ingest as ST

    sent = spark.createDataFrame(  # messages made up for the test
        [(str(i), "k", data, DAY) for i, data in enumerate(["e30=", None, "7aCA", "W10=", "e30=", "e30="])],
        "record_id string, partition_key string, data string, arrival_ts timestamp")
    sent.repartition(3).write.json(f"{tmp_path}/landing")
    for _ in range(2):
        cli.main(["stream", "--messages", f"{tmp_path}/landing", "--root", f"{tmp_path}/zones",
                  "--checkpoint", f"{tmp_path}/checkpoint", "--batch-bytes", "1", "--once"])
    landed = ST.read_deliveries(spark, f"{tmp_path}/zones")
    assert sorted(r.record_id for r in landed.collect()) == list("012345")
    assert landed.select("batch").distinct().count() > 1
    assert {p.name for p in (tmp_path / "zones" / "errors").iterdir()} == {"envelope", "encoding", "json", "number"}
    errors = ST.read_errors(spark, f"{tmp_path}/zones").collect()
    assert {(r.record_id, r.error_type) for r in errors} == {("1", "envelope"), ("2", "encoding"), ("3", "json")}
    assert ST.read_raw_zone(spark, f"{tmp_path}/zones").count() == 3
