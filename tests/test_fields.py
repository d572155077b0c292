"""Discovery of nested fields against a plain recursive walk, and the table made from it."""

from __future__ import annotations

import collections

import pytest

from sandlake.operators import fields
from sandlake.plans import queries as Q
from sandlake.sources.tables import new_work_dir
from tests import plain_ingest as P
from tests.test_snapshot_and_raw_queries import _object


def walk(value, path=""):
    for name, child in ([(f"{path}.{k}" if path else k, v) for k, v in value.items()] if isinstance(value, dict) else
                        [(f"{path}[]", v) for v in value]):
        yield name, P.json_kind(child)
        if isinstance(child, (dict, list)):
            yield from walk(child, name)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_history_equals_a_plain_walk(spark, data_root, folder):
    values, lines, days = collections.Counter(), collections.Counter(), collections.defaultdict(set)
    for r in spark.read.parquet(f"{data_root}/{folder}/raw_lines.parquet").collect():
        found = collections.Counter(walk(_object(r.line) or {}))
        values.update(found)
        lines.update(found.keys())
        for key in found:
            days[key].add(r.processing_date)
    got = {(r.path, r.kind): tuple(r)[2:] for r in Q.raw_schema_history(spark, f"{data_root}/{folder}").collect()}
    assert got == {k: (n, lines[k], min(days[k]), max(days[k])) for k, n in values.items()}


def test_odd_lines_and_nested_table(spark):
    # Lines made up for the test.
    rows = ['{"a":{"b":1,"B":"x"},"l":[{"c":1.5},{"c":2}]}', '{"a":{"b":2,"b":3},"l":[],"m":7}', '{"a":null,"m":{"z":[1]}}', "", "[1]", '{"a":1} x',
            '{"":{"":0}}', '{"n":' + "9" * 5000 + "}", "[" * 100_000, None]
    lines = spark.createDataFrame([(r, f"2026-03-{i + 10}") for i, r in enumerate(rows)], "line string, processing_date string")
    history = fields.field_history(lines)
    got = {(r.path, r.kind): tuple(r)[2:] for r in history.collect()}
    assert got["l[].c", "number"] == (1, 1, "2026-03-10", "2026-03-10") and got["a.b", "integer"] == (2, 2, "2026-03-10", "2026-03-11")
    assert got["n", "integer"][0] == 1 and ("", "object") in got and (".", "integer") in got and len(got) == 15
    spark.sql("CREATE DATABASE nested_test")
    fields.register_lines(spark, lines.limit(3), fields.field_history(lines.limit(3)), new_work_dir(spark, "nested") + "/t", "nested_test.t")
    found = spark.sql("SELECT payload.a.B, payload.a.b_2, get(payload.l, 0).c, payload.m FROM nested_test.t ORDER BY processing_date").collect()
    assert [tuple(r) for r in found] == [("x", 1, 1.5, None), (None, 3, None, "7"), (None, None, None, '{"z":[1]}')]
    assert fields.field_history(lines.where("false")).count() == 0
