"""Erasing players from the raw zone against a plain statement of whose lines go."""

from __future__ import annotations

import collections
import re

import pytest

from sandlake.plans import erasure, jobs
from sandlake.plans import queries as Q
from sandlake.sources.tables import new_work_dir
from tests.test_snapshot_and_raw_queries import _object, _text


def about(line: str, ids) -> bool:
    obj = _object(line)
    if obj is None:
        return any(run in ids for run in re.findall("[0-9]+", line))
    own = obj.get("IdPersona")
    return isinstance(own, (str, int, float)) and not isinstance(own, bool) and _text(own) in ids


def counts(lines) -> collections.Counter:
    return collections.Counter((r.processing_date, r.file_name, r.line) for r in lines.collect())


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_erased_lines_per_file(spark, data_root, folder):
    files = collections.defaultdict(list)
    for r in spark.read.parquet(f"{data_root}/{folder}/raw_lines.parquet").collect():
        files[r.processing_date, r.file_name].append(about(r.line, {"100001"}))
    got = {(r.processing_date, r.file_name): (r.lines, r.erased) for r in Q.forget_players(spark, f"{data_root}/{folder}").collect()}
    assert got == {k: (len(v), sum(v)) for k, v in files.items()} and any(e for _, e in got.values())


def test_only_files_with_the_player_are_rewritten(spark, monkeypatch):
    # Lines made up for the test, some of them cut off.
    rows = [("2026-03-02", "a", '{"IdPersona":"7","Puntos":1}'), ("2026-03-02", "a", '{"IdPersona":8}'), ("2026-03-02", "b", '{"IdPersona":"77"}'),
            ("2026-03-03", "c", '{"IdPersona":7,"x":"é"}'), ("2026-03-03", "d", '{"IdPersona":"7'), ("2026-03-03", "d", ""),
            ("2026-03-03", "e", '{"IdPersona":"77'), ("2026-03-03", "e", '{"a":"7"}')]
    lines = spark.createDataFrame(rows, "processing_date string, file_name string, line string")
    zone = new_work_dir(spark, "erasure") + "/raw"
    erasure.write_zone(lines, zone)
    every, kept = counts(lines), counts(lines.where("not (line like '%\"7\",%' or line like '%:7,%' or line like '%\"7')"))

    with monkeypatch.context() as patch:  # stops after the copies are written, before the manifest is
        patch.setattr(erasure, "manifest", lambda *args: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            erasure.forget_players(spark, zone, ["7"])
    assert counts(erasure.current_lines(spark, zone)) == every
    report = {r.file_name: r.erased for r in erasure.forget_players(spark, zone, ["7"]).collect()}
    assert report == {"a": 1, "b": 0, "c": 1, "d": 1, "e": 0}
    assert counts(erasure.current_lines(spark, zone)) == kept
    assert {r.part for r in erasure.replaced_files(spark, zone).collect()} == {"a", "c", "d"}
    assert all(r.erased == 0 for r in erasure.forget_players(spark, zone, ["7"]).collect())
    erasure.forget_players(spark, zone, ["8"])
    assert counts(erasure.current_lines(spark, zone)) == kept - counts(lines.where("line like '%:8}'"))


def test_tables_are_rebuilt_without_the_player(spark, data_root, monkeypatch):
    built, refresh = [], jobs.full_refresh
    monkeypatch.setattr(jobs, "full_refresh", lambda s, lines, root, name: built.append(name) or refresh(s, lines, root, name))
    report = Q.forget_players(spark, f"{data_root}/sf0.001").collect()
    tiers, teams = (spark.table(f"{built[0]}.{name}") for name in ("tiers", "teams"))
    assert tiers.where("IdPersona = '100001'").count() == 0 < tiers.count() <= sum(r.lines - r.erased for r in report)
    assert teams.selectExpr("sum(numero_jugadores)").first()[0] == tiers.count()
