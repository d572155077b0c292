"""DuckDB SQL stating what the table-analytics queries return.

Each constant is the result of the query of the same name in
``sandlake.plans.queries``, written independently as SQL over the input
tables registered as views under their table names.  The tests run both and
compare them.  Means are rounded half away from zero on the decimal value, so
that a tie such as 1.005 rounds the same way in both engines.
"""

ROUND_MEAN = "round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE"


def _mean(x: str) -> str:
    return (
        f"CASE WHEN isnan({x}) OR isinf({x}) THEN {x} ELSE " + ROUND_MEAN.format(x=x) + " END"
    )


TIER_CASE = """CASE WHEN Puntos >= 10000 THEN 'Platino' WHEN Puntos >= 1000 THEN 'Oro'
    WHEN Puntos >= 100 THEN 'Plata' ELSE 'Bronce' END"""

TIER_COUNTS_BY_DAY_SQL = f"""
SELECT processing_date, {TIER_CASE} AS Categoria, count(*) AS rows
FROM raw_players GROUP BY ALL
"""

TEAM_TIER_MATRIX_SQL = f"""
SELECT EquipoVoleyPlaya,
       count(*) FILTER (WHERE {TIER_CASE} = 'Platino') AS platino,
       count(*) FILTER (WHERE {TIER_CASE} = 'Oro') AS oro,
       count(*) FILTER (WHERE {TIER_CASE} = 'Plata') AS plata,
       count(*) FILTER (WHERE {TIER_CASE} = 'Bronce') AS bronce
FROM raw_players GROUP BY EquipoVoleyPlaya
"""

TEAM_TABLE_SQL = f"""
SELECT EquipoVoleyPlaya, sum(Puntos) AS total_puntos_equipo,
       {_mean('avg(Puntos)')} AS media_puntos_equipo, count(*) AS numero_jugadores
FROM raw_players GROUP BY EquipoVoleyPlaya
"""

DAILY_TEAM_SUMMARY_SQL = f"""
SELECT processing_date, EquipoVoleyPlaya, sum(Puntos) AS total, {_mean('avg(Puntos)')} AS mean, count(*) AS rows
FROM raw_players GROUP BY processing_date, EquipoVoleyPlaya
"""

TEAM_SUMMARY_ROLLUP_SQL = f"""
SELECT false AS is_total, EquipoVoleyPlaya AS team, sum(Puntos) AS total, {_mean('avg(Puntos)')} AS mean,
       count(*) AS players
FROM raw_players GROUP BY EquipoVoleyPlaya
UNION ALL
SELECT true, NULL, sum(Puntos), {_mean('avg(Puntos)')}, count(*) FROM raw_players
"""

DISTINCT_PLAYERS_PER_TEAM_SQL = """
SELECT EquipoVoleyPlaya, count(*) AS rows, count(DISTINCT IdPersona) AS players,
       CASE WHEN count(DISTINCT IdPersona) > 0 THEN count(*) / count(DISTINCT IdPersona) END AS rows_per_player
FROM raw_players GROUP BY EquipoVoleyPlaya
"""

FEDERATION_SUMMARY_SQL = """
SELECT Licencia.federacion AS federacion, count(*) AS rows, count(DISTINCT IdPersona) AS players,
       sum(Puntos) AS total
FROM raw_players GROUP BY 1
"""

TOURNAMENT_PARTICIPATION_SQL = """
WITH rows AS (SELECT row_number() OVER () AS rid, IdPersona, Torneos FROM raw_players),
     mentions AS (SELECT rid, IdPersona, unnest(Torneos) AS torneo FROM rows)
SELECT torneo, count(*) AS mentions, count(DISTINCT rid) AS rows, count(DISTINCT IdPersona) AS players
FROM mentions WHERE torneo IS NOT NULL GROUP BY torneo
"""

TIER_OF_POINTS_SQL = f"""
SELECT Puntos, {TIER_CASE} AS Categoria, count(*) AS rows FROM raw_players GROUP BY Puntos
"""

TEAM_RANKING_SQL = f"""
WITH t AS ({TEAM_TABLE_SQL})
SELECT CAST(rank() OVER (ORDER BY total_puntos_equipo DESC NULLS LAST) AS INTEGER) AS rank, * FROM t
"""

TEAM_RANKING_BY_DAY_SQL = """
WITH t AS (SELECT processing_date, EquipoVoleyPlaya, sum(Puntos) AS total, count(*) AS rows
           FROM raw_players GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY processing_date ORDER BY total DESC NULLS LAST) AS INTEGER) AS rank FROM t
"""

PLAYER_RANKING_SQL = """
WITH r AS (SELECT CAST(rank() OVER (ORDER BY Puntos DESC NULLS LAST) AS INTEGER) AS rank,
                  IdPersona, ApellidosNombre, EquipoVoleyPlaya, Puntos, processing_date FROM raw_players)
SELECT * FROM r WHERE rank <= 100
"""

LATEST_POINTS_SQL = """
WITH p AS (SELECT * FROM raw_players WHERE IdPersona IS NOT NULL),
     last_day AS (SELECT IdPersona, max(processing_date) AS latest_date, count(DISTINCT processing_date) AS days,
                         count(*) AS rows FROM p GROUP BY IdPersona),
     best AS (SELECT p.IdPersona, max(p.Puntos) AS points FROM p JOIN last_day l
              ON p.IdPersona = l.IdPersona AND p.processing_date = l.latest_date GROUP BY p.IdPersona),
     team AS (SELECT p.IdPersona, min(p.EquipoVoleyPlaya) AS team FROM p
              JOIN last_day l ON p.IdPersona = l.IdPersona AND p.processing_date = l.latest_date
              JOIN best b ON p.IdPersona = b.IdPersona
              WHERE p.Puntos IS NOT DISTINCT FROM b.points GROUP BY p.IdPersona)
SELECT l.IdPersona, l.latest_date, b.points, t.team, l.days, l.rows
FROM last_day l JOIN best b USING (IdPersona) LEFT JOIN team t USING (IdPersona)
"""

CURRENT_TEAM_SUMMARY_SQL = f"""
WITH c AS ({LATEST_POINTS_SQL})
SELECT team, count(*) AS players, sum(points) AS total, {_mean('avg(points)')} AS mean FROM c GROUP BY team
"""

CURRENT_RANKING_SQL = f"""
WITH c AS ({LATEST_POINTS_SQL}) SELECT IdPersona, latest_date, points, team FROM c
"""

DAY_POINTS = """SELECT IdPersona, processing_date, max(Puntos) AS points
    FROM raw_players WHERE IdPersona IS NOT NULL GROUP BY ALL"""

POINTS_HISTORY_CHANGES_SQL = f"""
WITH d AS ({DAY_POINTS}),
     w AS (SELECT *, lag(processing_date) OVER (PARTITION BY IdPersona ORDER BY processing_date) AS previous_date,
                     lag(points) OVER (PARTITION BY IdPersona ORDER BY processing_date) AS previous_points FROM d)
SELECT IdPersona, processing_date, points, previous_date, previous_points, points - previous_points AS change FROM w
"""

TIER_TRANSITIONS_SQL = f"""
WITH d AS ({DAY_POINTS}),
     f AS (SELECT IdPersona, arg_min(points, processing_date) AS first_p, arg_max(points, processing_date) AS last_p,
                  min(processing_date) AS d0, max(processing_date) AS d1 FROM d GROUP BY IdPersona),
     ff AS (SELECT d.IdPersona, d.points AS first_p FROM d JOIN f ON d.IdPersona = f.IdPersona AND d.processing_date = f.d0),
     ll AS (SELECT d.IdPersona, d.points AS last_p FROM d JOIN f ON d.IdPersona = f.IdPersona AND d.processing_date = f.d1)
SELECT CASE WHEN first_p >= 10000 THEN 'Platino' WHEN first_p >= 1000 THEN 'Oro' WHEN first_p >= 100 THEN 'Plata'
            ELSE 'Bronce' END AS from_tier,
       CASE WHEN last_p >= 10000 THEN 'Platino' WHEN last_p >= 1000 THEN 'Oro' WHEN last_p >= 100 THEN 'Plata'
            ELSE 'Bronce' END AS to_tier,
       count(*) AS players
FROM ff JOIN ll USING (IdPersona) GROUP BY ALL
"""

PLAYER_NAME_CONFLICTS_SQL = """
WITH n AS (SELECT DISTINCT IdPersona, ApellidosNombre FROM raw_players
           WHERE IdPersona IS NOT NULL AND ApellidosNombre IS NOT NULL)
SELECT IdPersona, list_sort(list(ApellidosNombre)) AS names, count(*) AS spellings
FROM n GROUP BY IdPersona HAVING count(*) >= 2
"""

PLAYER_PERCENTILE_SQL = f"""
WITH c AS ({LATEST_POINTS_SQL}), p AS (SELECT IdPersona, points FROM c WHERE points IS NOT NULL),
     r AS (SELECT IdPersona, points, CAST(rank() OVER (ORDER BY points DESC) AS INTEGER) AS rank,
                  count(*) OVER () AS n FROM p)
SELECT IdPersona, points, rank, CASE WHEN n = 1 THEN 0.0 ELSE (rank - 1) / (n - 1) END AS percentile FROM r
"""

TOP_PLAYERS_PER_TEAM_SQL = f"""
WITH c AS ({LATEST_POINTS_SQL}),
     r AS (SELECT team, IdPersona, points,
                  CAST(rank() OVER (PARTITION BY team ORDER BY points DESC NULLS LAST) AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 5
"""

TOP_PLAYERS_PER_TIER_SQL = f"""
WITH c AS ({LATEST_POINTS_SQL}),
     t AS (SELECT *, CASE WHEN points >= 10000 THEN 'Platino' WHEN points >= 1000 THEN 'Oro'
                          WHEN points >= 100 THEN 'Plata' ELSE 'Bronce' END AS Categoria FROM c),
     r AS (SELECT Categoria, IdPersona, points,
                  CAST(rank() OVER (PARTITION BY Categoria ORDER BY points DESC NULLS LAST) AS INTEGER) AS rank FROM t)
SELECT * FROM r WHERE rank <= 10
"""

RANK_MOVERS_SQL = f"""
WITH d AS ({DAY_POINTS}),
     days AS (SELECT DISTINCT processing_date FROM raw_players ORDER BY 1 DESC LIMIT 2),
     two AS (SELECT * FROM d WHERE processing_date IN (SELECT processing_date FROM days)),
     r AS (SELECT *, CAST(rank() OVER (PARTITION BY processing_date ORDER BY points DESC NULLS LAST) AS INTEGER) AS rk
           FROM two),
     b AS (SELECT IdPersona, rk AS rank_before FROM r WHERE processing_date = (SELECT min(processing_date) FROM days)),
     a AS (SELECT IdPersona, rk AS rank_after FROM r WHERE processing_date = (SELECT max(processing_date) FROM days))
SELECT IdPersona, rank_before, rank_after, CAST(rank_before - rank_after AS INTEGER) AS movement
FROM b JOIN a USING (IdPersona)
"""

TIER_TABLE_SQL = f"SELECT *, {TIER_CASE} AS Categoria FROM raw_players"

RAW_TABLE_SCAN_SQL = "SELECT * FROM raw_players"

TIER_COUNTS_SQL = f"""
SELECT {TIER_CASE} AS Categoria, count(*) AS rows, count(DISTINCT IdPersona) AS players FROM raw_players GROUP BY 1
"""

PLAYERS_IN_TIER_SQL = f"""
SELECT IdPersona, ApellidosNombre, EquipoVoleyPlaya, Puntos, processing_date FROM raw_players
WHERE {TIER_CASE} = 'Platino' AND processing_date = (SELECT max(processing_date) FROM raw_players)
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT record_id, partition_key, arrival_ts, count(*) AS copies
FROM ranking_messages GROUP BY record_id, partition_key, data, arrival_ts HAVING count(*) > 1
"""

HOT_PARTITION_KEYS_SQL = """
WITH c AS (SELECT partition_key, count(*) AS messages FROM ranking_messages GROUP BY 1),
     r AS (SELECT *, CAST(rank() OVER (ORDER BY messages DESC) AS INTEGER) AS rank FROM c)
SELECT partition_key, messages, rank, messages / (SELECT count(*) FROM ranking_messages) AS share
FROM r WHERE rank <= 10
"""

ARRIVALS_PER_MINUTE_SQL = """
SELECT date_trunc('minute', arrival_ts) AS window_start, count(*) AS messages,
       CAST(sum(coalesce(length(data), 0)) AS BIGINT) AS bytes
FROM ranking_messages GROUP BY 1
"""

PLAYER_RANK_HISTORY_SQL = f"""
WITH d AS ({DAY_POINTS})
SELECT IdPersona, processing_date, points,
       CAST(rank() OVER (PARTITION BY processing_date ORDER BY points DESC NULLS LAST) AS INTEGER) AS rank
FROM d
"""
