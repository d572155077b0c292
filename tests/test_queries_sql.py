"""Table-analytics queries against independent DuckDB SQL over the same tables."""

from __future__ import annotations

import pytest

from sandlake.plans import queries as Q
from sandlake.plans import queries_sql as S
from tests.conftest import assert_same_rows, duckdb_views

CASES = {
    "tier_counts_by_day": (Q.tier_counts_by_day, S.TIER_COUNTS_BY_DAY_SQL, ()),
    "team_tier_matrix": (Q.team_tier_matrix, S.TEAM_TIER_MATRIX_SQL, ()),
    "team_job": (Q.team_job, S.TEAM_TABLE_SQL, ("media_puntos_equipo",)),
    "daily_team_summary": (Q.daily_team_summary, S.DAILY_TEAM_SUMMARY_SQL, ("mean",)),
    "team_summary_rollup": (Q.team_summary_rollup, S.TEAM_SUMMARY_ROLLUP_SQL, ("mean",)),
    "distinct_players_per_team": (Q.distinct_players_per_team, S.DISTINCT_PLAYERS_PER_TEAM_SQL, ()),
    "federation_summary": (Q.federation_summary, S.FEDERATION_SUMMARY_SQL, ()),
    "tournament_participation": (Q.tournament_participation, S.TOURNAMENT_PARTICIPATION_SQL, ()),
    "tier_of_points": (Q.tier_of_points, S.TIER_OF_POINTS_SQL, ()),
    "team_ranking": (Q.team_ranking, S.TEAM_RANKING_SQL, ("media_puntos_equipo",)),
    "team_ranking_by_day": (Q.team_ranking_by_day, S.TEAM_RANKING_BY_DAY_SQL, ()),
    "player_ranking": (Q.player_ranking, S.PLAYER_RANKING_SQL, ()),
    "latest_points_per_player": (Q.latest_points_per_player, S.LATEST_POINTS_SQL, ()),
    "current_team_summary": (Q.current_team_summary, S.CURRENT_TEAM_SUMMARY_SQL, ("mean",)),
    "current_ranking_upsert": (Q.current_ranking_upsert, S.CURRENT_RANKING_SQL, ()),
    "points_history_changes": (Q.points_history_changes, S.POINTS_HISTORY_CHANGES_SQL, ()),
    "tier_transitions": (Q.tier_transitions, S.TIER_TRANSITIONS_SQL, ()),
    "player_name_conflicts": (Q.player_name_conflicts, S.PLAYER_NAME_CONFLICTS_SQL, ()),
    "player_percentile": (Q.player_percentile, S.PLAYER_PERCENTILE_SQL, ()),
    "top_players_per_team": (Q.top_players_per_team, S.TOP_PLAYERS_PER_TEAM_SQL, ()),
    "top_players_per_tier": (Q.top_players_per_tier, S.TOP_PLAYERS_PER_TIER_SQL, ()),
    "rank_movers": (Q.rank_movers, S.RANK_MOVERS_SQL, ()),
    "player_rank_history": (Q.player_rank_history, S.PLAYER_RANK_HISTORY_SQL, ()),
    "tier_job": (Q.tier_job, S.TIER_TABLE_SQL, ()),
    "raw_table_scan": (Q.raw_table_scan, S.RAW_TABLE_SCAN_SQL, ()),
    "tier_counts_sql": (Q.tier_counts_sql, S.TIER_COUNTS_SQL, ()),
    "players_in_tier": (Q.players_in_tier, S.PLAYERS_IN_TIER_SQL, ()),
    "duplicate_deliveries": (Q.duplicate_deliveries, S.DUPLICATE_DELIVERIES_SQL, ()),
    "hot_partition_keys": (Q.hot_partition_keys, S.HOT_PARTITION_KEYS_SQL, ()),
    "arrivals_per_minute": (Q.arrivals_per_minute, S.ARRIVALS_PER_MINUTE_SQL, ()),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_root, name, scale):
    fn, sql, means = CASES[name]
    root = f"{data_root}/{scale}"
    got = fn(spark, root)
    columns = got.columns
    rows = got.collect()
    con = duckdb_views(root)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    exp_rows = [dict(zip(names, r)) for r in cur.fetchall()]
    assert_same_rows([r.asDict() for r in rows], exp_rows, columns, means)
