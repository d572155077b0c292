"""Full schema of JSON lines, nested fields included, and a table made from it.

Each partition walks its lines once and adds them up by path and kind, so what is
shuffled is the size of the schema and not of the data.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FIELDS_SCHEMA = "path string, kind string, occurrences bigint, lines bigint, first_day string, last_day string"
#: Entries that a task adds up before it passes them on.
HELD = 100_000
#: Numbers are told apart by how they are written, whatever their length.
DECODER = json.JSONDecoder(parse_int=lambda text: 0, parse_float=lambda text: 0.0, parse_constant=lambda text: 0.0)
KINDS = {str: "string", int: "integer", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}


def object_fields(line: str | None) -> dict[tuple[str, str], int]:
    """How often each path and kind occurs in a line; nothing if the line is not exactly one JSON object."""
    try:
        whole = DECODER.decode(line or "")
    except (ValueError, RecursionError):
        return {}
    found: dict[tuple[str, str], int] = defaultdict(int)
    todo = [("", whole)] if isinstance(whole, dict) else []
    while todo:
        path, value = todo.pop()
        below = value.items() if isinstance(value, dict) else ((None, v) for v in value)
        for key, child in below:
            name = f"{path}[]" if key is None else f"{path}.{key}" if path or value is not whole else key
            found[name, KINDS[type(child)]] += 1
            if isinstance(child, (dict, list)):
                todo.append((name, child))
    return found


def field_history(lines: DataFrame, text: str = "line", day: str = "processing_date") -> DataFrame:
    """One row per path and kind in the lines that are one JSON object.

    A path joins keys by dots and has ``[]`` for the elements of a list.  ``kind``
    is string, integer (written without fraction or exponent), number, boolean,
    object, array or null; ``occurrences`` counts values, ``lines`` the lines that hold one,
    and the days are the first and last of those lines.  A key repeated within one
    object counts once, with its last value.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], list] = {}

        def passed_on():
            rows = [[*key, *sums] for key, sums in held.items()]
            held.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], type=pa.int64() if i in (2, 3) else pa.string()) for i in range(6)],
                ["path", "kind", "occurrences", "lines", "first_day", "last_day"])

        for batch in batches:
            for line, at in zip(*(c.to_pylist() for c in batch.columns)):
                for key, n in object_fields(line).items():
                    sums = held.setdefault(key, [0, 0, at, at])
                    sums[:] = sums[0] + n, sums[1] + 1, min(sums[2], at), max(sums[3], at)
                if len(held) > HELD:
                    yield passed_on()
        yield passed_on()

    return lines.select(text, day).mapInArrow(run, FIELDS_SCHEMA).groupBy("path", "kind").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("lines").alias("lines"), F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"))


def table_types(kinds: dict[str, set[str]], path: str = "") -> tuple[T.DataType, T.DataType]:
    """The type that reads the values at ``path`` and the same type with names that SQL can tell apart.

    ``kinds`` has the kinds seen at each path.  Values of several kinds are text,
    lists and objects among them as JSON.  Of names that differ only in case, all but the
    first get a number.
    """
    own = kinds.get(path, {"object"}) - {"null"}
    if own == {"array"}:
        read, named = table_types(kinds, f"{path}[]")
        return T.ArrayType(read), T.ArrayType(named)
    if own == {"object"}:
        start = f"{path}." if path else ""
        keys = sorted(p[len(start):] for p in kinds if p.startswith(start) and p != path and not set(".[") & set(p[len(start):]))
        fields, taken = [], set()
        for key in keys:
            name, n = key, 2
            while name.lower() in taken:
                name, n = f"{key}_{n}", n + 1
            taken.add(name.lower())
            fields.append((key, name, *table_types(kinds, start + key)))
        if fields:
            return T.StructType([T.StructField(k, r) for k, _, r, _ in fields]), T.StructType([T.StructField(n, t) for _, n, _, t in fields])
    scalar = {("boolean",): T.BooleanType(), ("integer",): T.DecimalType(38, 0), ("number",): T.DoubleType(),
              ("integer", "number"): T.DoubleType()}.get(tuple(sorted(own)), T.StringType())
    return scalar, scalar


def register_lines(spark: SparkSession, lines: DataFrame, history: DataFrame, path: str, name: str, day: str = "processing_date") -> None:
    """Write the object lines to ``path`` by day and register them as table ``name``.

    The column ``payload`` has the nested fields of ``history``, so that SQL names them, as in
    ``SELECT payload.Licencia.federacion``.
    """
    kinds: dict[str, set[str]] = defaultdict(set)
    for row in history.select("path", "kind").toLocalIterator():
        kinds[row.path].add(row.kind)
    read, named = table_types(kinds)
    if isinstance(read, T.StructType):
        payload = F.from_json("line", read).cast(named)
    else:
        payload = F.lit(None).cast("struct<none:string>")
    lines.select(payload.alias("payload"), day).where("payload is not null").write.partitionBy(day).parquet(path)
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    spark.catalog.recoverPartitions(name)
