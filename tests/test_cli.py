"""The command-line runner drives the tier and team jobs by table name."""

from __future__ import annotations

import uuid

from sandlake.plans import cli, jobs
from sandlake.sources.tables import new_work_dir


def test_cli_tier_and_team(spark, data_root):
    db = f"cli_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    spark.sql(f"CREATE TABLE {db}.raw USING parquet LOCATION '{data_root}/sf0.001/raw_players.parquet'")
    out = new_work_dir(spark, "cli")
    cli.main(["tier", "--database", db, "--table-name", "raw", "--output-path", f"{out}/tiers"])
    cli.main(["team", "--database", db, "--table-name", "raw", "--output-path", f"{out}/teams"])
    n = spark.table(f"{db}.raw").count()
    assert jobs.read_tier_table(spark, f"{out}/tiers").count() == n
    assert sum(r.numero_jugadores for r in jobs.read_team_table(spark, f"{out}/teams").collect()) == n
    cli.main(["tier", "--database", db, "--table-name", "raw", "--output-path", f"{out}/tiers"])
    assert jobs.read_tier_table(spark, f"{out}/tiers").count() == n


def test_tier_table_layout(spark, data_root):
    import os

    db = f"cli_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db}")
    spark.sql(f"CREATE TABLE {db}.raw USING parquet LOCATION '{data_root}/sf0.001/raw_players.parquet'")
    out = new_work_dir(spark, "cli_layout")
    jobs.tier_job(spark, db, "raw", f"{out}/tiers")
    local = out.replace("file:", "")
    folders = sorted(d for d in os.listdir(f"{local}/tiers") if not d.startswith(("_", ".")))
    assert folders and all(d.startswith("Categoria=") for d in folders)
    files = [f for d in folders for f in os.listdir(f"{local}/tiers/{d}") if f.endswith(".parquet")]
    assert files and all(".snappy." in f for f in files)


def test_replay_forget_and_refresh(spark):
    """Ingested messages made up for the test: one can be mended, one belongs to a player who is erased."""
    import base64
    import datetime as dt

    from sandlake.operators.records import MESSAGE_SCHEMA

    out, name = new_work_dir(spark, "cli_zones"), f"cli_{uuid.uuid4().hex[:8]}"
    texts = ['{"IdPersona":"7","Puntos":"5"}', '{"IdPersona":"8","Puntos":"n/a"}', '{"IdPersona":"9","Puntos":"1"}']
    rows = [(str(i), "k", base64.b64encode(t.encode()).decode(), dt.datetime(2026, 3, 2, 12)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(f"{out}/landing")
    cli.main(["stream", "--messages", f"{out}/landing", "--format", "parquet", "--root", f"{out}/zones", "--checkpoint", f"{out}/c1", "--once"])
    refreshed = lambda n: (cli.main(["refresh", "--raw", f"{out}/zones/raw", "--root", f"{out}/tables{n}", "--database", f"{name}_{n}"]),
                           sorted(r.IdPersona for r in spark.table(f"{name}_{n}.tiers").collect()))[1]
    assert refreshed(1) == ["7", "9"]
    cli.main(["replay", "--root", f"{out}/zones", "--checkpoint", f"{out}/c2"])
    assert refreshed(2) == ["7", "8", "9"]
    cli.main(["forget", "--raw", f"{out}/zones/raw", "7"])
    assert refreshed(3) == ["8", "9"]
