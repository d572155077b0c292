"""Analytics over the raw player table (one row per ingested record).

Column names follow the raw zone: ``IdPersona`` (player id), ``ApellidosNombre``
(name), ``Puntos`` (points, double), ``EquipoVoleyPlaya`` (team),
``processing_date`` (ingest day), ``Licencia`` (licence struct) and
``Torneos`` (tournament list).  Nothing is deduplicated unless a function
says so: repeated rows count every time, as in the batch jobs.

Group keys are compared exactly (case, white space, null and empty string
all distinct) unless a function normalises them explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sandlake.functions.numbers import _WS, round_half_away
from sandlake.functions.tiers import DEFAULT_LABEL, DEFAULT_TIERS, TIER_LABELS, classify
from sandlake.operators.ranking import rank_desc, top_k_rank
from sandlake.sources.tables import checkpoint_root

ID, NAME, POINTS, TEAM, DAY = "IdPersona", "ApellidosNombre", "Puntos", "EquipoVoleyPlaya", "processing_date"
TIER = "Categoria"


# --- classification and group summaries -------------------------------------------------------

def with_tier(df: DataFrame, points: str = POINTS, out: str = TIER,
              tiers: Sequence[tuple[float, str]] = DEFAULT_TIERS, default: str = DEFAULT_LABEL) -> DataFrame:
    """Add the points tier of every row."""
    return df.withColumn(out, classify(F.col(points), tiers, default))


def summarize(df: DataFrame, keys: Sequence[str], value: str = POINTS, total: str = "total",
              mean: str = "mean", rows: str = "rows", scale: int = 2) -> DataFrame:
    """Per group: sum of non-null values, their mean rounded half away from zero, row count."""
    return df.groupBy(*keys).agg(
        F.sum(value).alias(total),
        round_half_away(F.avg(value), scale).alias(mean),
        F.count(F.lit(1)).alias(rows),
    )


def team_summary(df: DataFrame) -> DataFrame:
    """The team table: total, rounded mean and row count per exact team value."""
    return summarize(df, [TEAM], total="total_puntos_equipo", mean="media_puntos_equipo", rows="numero_jugadores")


def team_summary_rollup(df: DataFrame) -> DataFrame:
    """Team summary plus one grand-total row (``is_total`` true, team null)."""
    g = df.rollup(TEAM).agg(
        F.sum(POINTS).alias("total"),
        round_half_away(F.avg(POINTS), 2).alias("mean"),
        F.count(F.lit(1)).alias("players"),
        F.grouping(TEAM).alias("_g"),
    )
    return g.select((F.col("_g") == 1).alias("is_total"), F.col(TEAM).alias("team"), "total", "mean", "players")


def tier_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per tier within each group of ``keys``."""
    return with_tier(df).groupBy(*keys, TIER).agg(F.count(F.lit(1)).alias("rows"))


def team_tier_matrix(df: DataFrame) -> DataFrame:
    """Rows of each tier per exact team value, one column per tier."""
    t = with_tier(df)
    return t.groupBy(TEAM).agg(
        *[F.count_if(F.col(TIER) == label).alias(label.lower()) for label in TIER_LABELS]
    )


def tier_of_points(df: DataFrame, tiers: Sequence[tuple[float, str]] = DEFAULT_TIERS,
                   default: str = DEFAULT_LABEL) -> DataFrame:
    """Tier of every distinct points value, with the rows holding it."""
    counts = df.groupBy(POINTS).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(POINTS, classify(F.col(POINTS), tiers, default).alias(TIER), "rows")


def distinct_players_per_team(df: DataFrame) -> DataFrame:
    """Rows against distinct non-null players per exact team value."""
    g = df.groupBy(TEAM).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(ID).alias("players"))
    return g.withColumn(
        "rows_per_player", F.when(F.col("players") > 0, F.col("rows") / F.col("players"))
    )


def federation_summary(df: DataFrame) -> DataFrame:
    """Rows, distinct players and points per licensing federation (null its own group)."""
    return df.groupBy(F.col("Licencia.federacion").alias("federacion")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(ID).alias("players"), F.sum(POINTS).alias("total")
    )


def tournament_participation(df: DataFrame) -> DataFrame:
    """Mentions, listing rows and players per tournament name in ``Torneos``."""
    listed = df.select(
        ID, F.col("Torneos").alias("_t"),
        F.explode(F.array_distinct(F.filter(F.col("Torneos"), lambda x: x.isNotNull()))).alias("torneo"),
    )
    per_row = listed.select(
        ID, "torneo", F.size(F.filter(F.col("_t"), lambda x: x == F.col("torneo"))).alias("_m")
    )
    return per_row.groupBy("torneo").agg(
        F.sum("_m").cast("long").alias("mentions"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(ID).alias("players"),
    )


def player_name_conflicts(df: DataFrame) -> DataFrame:
    """Player ids seen with two or more exact names, with the sorted names."""
    names = df.where(F.col(ID).isNotNull() & F.col(NAME).isNotNull()).select(ID, NAME).distinct()
    g = names.groupBy(ID).agg(F.count(F.lit(1)).alias("spellings"), F.sort_array(F.collect_list(NAME)).alias("names"))
    return g.where(F.col("spellings") >= 2).select(ID, "names", "spellings")


# --- team name normalisation and transfers ----------------------------------------------------

def team_key(team: Column) -> Column:
    """Team name trimmed, inner white space collapsed to one space, lower-cased."""
    collapsed = F.regexp_replace(team, f"{_WS}+", " ")
    trimmed = F.regexp_replace(collapsed, "^ | $", "")
    return F.lower(trimmed)


def recovered_ids(df: DataFrame) -> DataFrame:
    """The rows without a player id, with ``candidates`` and ``recovered_id``.

    ``candidates`` counts the ids that rows of the same name have, apart from case
    and white space; a single one is the recovered id.  A null or blank name has
    none.  Names are reduced to one row each before the join.
    """
    named = df.withColumn("_key", F.nullif(team_key(F.col(NAME)), F.lit("")))
    owners = named.where(F.col(ID).isNotNull() & F.col("_key").isNotNull()).select("_key", ID).distinct().groupBy("_key").agg(
        F.count(F.lit(1)).alias("_n"), F.min(ID).alias("_id"))
    return named.where(F.col(ID).isNull()).join(owners, "_key", "left").select(
        *df.columns, F.coalesce("_n", F.lit(0)).cast("long").alias("candidates"), F.when(F.col("_n") == 1, F.col("_id")).alias("recovered_id"))


def team_name_variants(df: DataFrame) -> DataFrame:
    """Exact spellings found for each normalised team name."""
    t = df.where(F.col(TEAM).isNotNull()).select(team_key(F.col(TEAM)).alias("team_key"), TEAM)
    spellings = t.groupBy("team_key", TEAM).agg(F.count(F.lit(1)).alias("_n"))
    return spellings.groupBy("team_key").agg(
        F.sort_array(F.collect_list(TEAM)).alias("variants"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_n").alias("rows"),
    )


def day_teams(df: DataFrame) -> DataFrame:
    """Per player and day, the least normalised team key among the day's rows (days without one skipped)."""
    t = df.where(F.col(ID).isNotNull()).select(ID, DAY, team_key(F.col(TEAM)).alias("_k"))
    t = t.where(F.col("_k").isNotNull() & (F.col("_k") != ""))
    return t.groupBy(ID, DAY).agg(F.min("_k").alias("day_team"))


def player_transfers(df: DataFrame) -> DataFrame:
    """Player days whose team differs from the team on the player's previous day with a team."""
    d = day_teams(df)
    w = Window.partitionBy(ID).orderBy(DAY)
    d = d.withColumn("from_team", F.lag("day_team").over(w))
    return d.where(F.col("from_team").isNotNull() & (F.col("from_team") != F.col("day_team"))).select(
        ID, DAY, "from_team", F.col("day_team").alias("to_team")
    )


# --- per-player points over time --------------------------------------------------------------

def day_points(df: DataFrame) -> DataFrame:
    """Per non-null player and day: the greatest points of the day's rows (NaN greatest)."""
    return df.where(F.col(ID).isNotNull()).groupBy(ID, DAY).agg(F.max(POINTS).alias("points"))


def latest_points(df: DataFrame) -> DataFrame:
    """Each player's current points: the greatest points on the latest day the player appears.

    The team is the least non-null team among that day's rows holding those
    points.  Rows are first collapsed per (player, day, points), so a player
    with many rows costs one row per distinct day and value.
    """
    g = df.where(F.col(ID).isNotNull()).groupBy(ID, DAY, POINTS).agg(
        F.min(TEAM).alias("_team"), F.count(F.lit(1)).alias("_n")
    )
    order = F.struct(F.col(DAY), F.col(POINTS).isNotNull(), F.col(POINTS))
    return g.groupBy(ID).agg(
        F.max(DAY).alias("latest_date"),
        F.max_by(POINTS, order).alias("points"),
        F.max_by("_team", order).alias("team"),
        F.count_distinct(DAY).alias("days"),
        F.sum("_n").alias("rows"),
    )


def latest_names(df: DataFrame) -> DataFrame:
    """Each player's name: the least among the rows of the latest day the player appears."""
    names = df.where(F.col(ID).isNotNull()).groupBy(ID, DAY).agg(F.min(NAME).alias("_name"))
    return names.groupBy(ID).agg(F.max_by("_name", DAY).alias(NAME))


def points_history_changes(df: DataFrame) -> DataFrame:
    """Each player's points per day and the change since the previous day the player appeared."""
    d = day_points(df)
    w = Window.partitionBy(ID).orderBy(DAY)
    d = d.withColumn("previous_date", F.lag(DAY).over(w)).withColumn("previous_points", F.lag("points").over(w))
    return d.withColumn("change", F.col("points") - F.col("previous_points")).select(
        ID, DAY, "points", "previous_date", "previous_points", "change"
    )


def tier_transitions(df: DataFrame) -> DataFrame:
    """Players counted by tier on their first day against tier on their last day."""
    d = day_points(df)
    per_player = d.groupBy(ID).agg(
        F.min_by("points", F.col(DAY)).alias("_first"), F.max_by("points", F.col(DAY)).alias("_last")
    )
    return per_player.groupBy(
        classify(F.col("_first")).alias("from_tier"), classify(F.col("_last")).alias("to_tier")
    ).agg(F.count(F.lit(1)).alias("players"))


def rank_movers(df: DataFrame, day_before: str | None = None, day_after: str | None = None) -> DataFrame:
    """Rank change of each player present on both days (positive means up)."""
    d = day_points(df)
    if day_before is None or day_after is None:
        last = df.select(F.max(DAY)).scalar()
        before = df.select(F.max(F.when(F.col(DAY) < last, F.col(DAY)))).scalar()
        before_c = F.lit(day_before) if day_before is not None else before
        after_c = F.lit(day_after) if day_after is not None else last
    else:
        before_c, after_c = F.lit(day_before), F.lit(day_after)
    two = d.where((F.col(DAY) == before_c) | (F.col(DAY) == after_c))
    ranked = rank_desc(two, "points", by=[DAY])
    b = ranked.where(F.col(DAY) == before_c).select(ID, F.col("rank").alias("rank_before"))
    a = ranked.where(F.col(DAY) == after_c).select(ID, F.col("rank").alias("rank_after"))
    return b.join(a, ID).withColumn("movement", (F.col("rank_before") - F.col("rank_after")).cast("int"))


def rank_history(df: DataFrame) -> DataFrame:
    """Each player's rank on every day they appear, by the day's greatest points (NaN first, null last)."""
    d = day_points(df)
    return rank_desc(d, "points", by=[DAY]).select(ID, DAY, "points", "rank")


# --- current standings ------------------------------------------------------------------------

def current_team_summary(df: DataFrame) -> DataFrame:
    """Team standings from each player's current points and team."""
    cur = latest_points(df)
    return cur.groupBy("team").agg(
        F.count(F.lit(1)).alias("players"),
        F.sum("points").alias("total"),
        round_half_away(F.avg("points"), 2).alias("mean"),
    )


def team_history(df: DataFrame) -> DataFrame:
    """Players and points of every team on every processing day, as held that day.

    A player keeps points and team from one day of theirs until the next.  Those
    days are spelled out inside the task and summed there before anything moves.
    """
    days = df.agg(F.array_sort(F.collect_set(DAY))).scalar()
    until = F.lead("latest_date").over(Window.partitionBy(ID).orderBy("latest_date"))
    held = current_from_days(df).withColumn("_until", until).withColumn("_days", days)
    shown = F.filter("_days", lambda d: (d >= F.col("latest_date")) & (F.col("_until").isNull() | (d < F.col("_until"))))
    return held.select("team", "points", F.explode(shown).alias(DAY)).groupBy(DAY, "team").agg(
        F.count(F.lit(1)).alias("players"), F.sum("points").alias("total"))


def top_players_per_team(df: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best players of each team by current points, ties at the cut kept."""
    cur = latest_points(df)
    return top_k_rank(cur, "points", k, by=["team"]).select("team", ID, "points", "rank")


def top_players_per_tier(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best players of each tier by current points, ties at the cut kept."""
    cur = with_tier(latest_points(df), points="points")
    return top_k_rank(cur, "points", k, by=[TIER]).select(TIER, ID, "points", "rank")


def player_percentile(df: DataFrame) -> DataFrame:
    """Percentile standing of each player with current points: 0 for the best, ties shared."""
    cur = latest_points(df).where(F.col("points").isNotNull()).select(ID, "points")
    ranked = rank_desc(cur, "points", group_size="_n")
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise((F.col("rank") - 1) / (F.col("_n") - 1))
    return ranked.select(ID, "points", "rank", pct.alias("percentile"))


def player_ranking(df: DataFrame, k: int | None = 100) -> DataFrame:
    """Raw rows ranked by points, highest first, ties sharing a rank; rows ranked at most ``k``."""
    cols = [ID, NAME, TEAM, POINTS, DAY]
    if k is None:
        ranked = rank_desc(df.select(*cols), POINTS)
    else:
        ranked = top_k_rank(df.select(*cols), POINTS, k)
    return ranked.select(F.col("rank").cast("int").alias("rank"), *cols)


def summed_once(sums: DataFrame) -> DataFrame:
    """A checkpoint of ``sums``: a sum of fractions computed again may differ in its last digit."""
    checkpoint_root(sums.sparkSession)
    return sums.checkpoint()


def team_ranking(df: DataFrame, k: int | None = None) -> DataFrame:
    """Teams ranked by total points (NaN first, null totals last), ranked at most ``k``."""
    teams = summed_once(team_summary(df))
    ranked = rank_desc(teams, "total_puntos_equipo") if k is None else top_k_rank(teams, "total_puntos_equipo", k)
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), TEAM, "total_puntos_equipo", "media_puntos_equipo", "numero_jugadores"
    )


def team_ranking_by_day(df: DataFrame) -> DataFrame:
    """Teams ranked by total points within each processing day."""
    g = df.groupBy(DAY, TEAM).agg(F.sum(POINTS).alias("total"), F.count(F.lit(1)).alias("rows"))
    return rank_desc(summed_once(g), "total", by=[DAY])


def current_from_days(updates: DataFrame) -> DataFrame:
    """Per-player day candidates (id, latest_date, points, team) from raw rows, one per player and day."""
    g = updates.where(F.col(ID).isNotNull()).groupBy(ID, DAY, POINTS).agg(F.min(TEAM).alias("_team"))
    order = F.struct(F.col(POINTS).isNotNull(), F.col(POINTS))
    return g.groupBy(ID, DAY).agg(
        F.max_by(POINTS, order).alias("points"), F.max_by("_team", order).alias("team")
    ).withColumnRenamed(DAY, "latest_date")


def merge_current(state: DataFrame | None, candidates: DataFrame) -> DataFrame:
    """Merge day candidates into a current-ranking state keyed by player.

    An incoming day replaces the stored row only when it is later; an equal or
    earlier day changes nothing, so merging the same day twice is a no-op.
    """
    cols = [ID, "latest_date", "points", "team"]
    inc = candidates.select(*cols).withColumn("_src", F.lit(1))
    if state is None:
        union = inc
    else:
        union = state.select(*cols).withColumn("_src", F.lit(0)).unionByName(inc)
    order = F.struct(F.col("latest_date"), -F.col("_src"))
    return union.groupBy(ID).agg(
        *[F.max_by(c, order).alias(c) for c in cols[1:]]
    )

