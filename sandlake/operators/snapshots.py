"""Operators over published ranking files (each body is one JSON array of players)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sandlake.functions import jsontext as J
from sandlake.functions.dates import utc_day
from sandlake.functions.numbers import normalize_points_text

BOM = chr(0xFEFF)
PLAYER_FIELDS = ["IdPersona", "ApellidosNombre", "Puntos", "EquipoVoleyPlaya"]


def with_array(df: DataFrame, text: str, out: str = "_arr") -> DataFrame:
    """Add ``out``: marked raw elements of column ``text`` when it is exactly one JSON array, else null."""
    d = df.withColumn("_am", J.marked(F.col(text)))
    d = d.withColumn(
        "_aw", F.from_json(F.concat(F.lit("["), F.col("_am"), F.lit("]")), "array<string>", J.JSON_OPTIONS)
    ).withColumn(
        "_ac", F.from_json(F.concat(F.lit('{"v":'), F.col("_am"), F.lit("}")), J.CHECK_SCHEMA, J.CHECK_OPTIONS)["_bad"]
    ).withColumn("_ai", F.try_element_at(F.col("_aw"), F.lit(1)))
    ok = (F.size(F.col("_aw")) == 1) & F.col("_ai").startswith("[") & F.col("_ac").isNull()
    d = d.withColumn(out, F.when(ok, F.from_json(F.col("_ai"), "array<string>", J.JSON_OPTIONS)))
    return d.drop("_am", "_aw", "_ac", "_ai")


def _without_bom(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumn("_body", F.regexp_replace(F.col("body"), "^" + BOM, ""))


def elements(snapshots: DataFrame, invalid: bool = False) -> DataFrame:
    """One row per element of every body that is one JSON array (leading byte-order mark skipped).

    Columns: ``snapshot_id``, ``exported_at``, ``position`` (0-based), ``_raw``
    (marked element text) and ``_obj`` (marked entries, null for non-objects).
    With ``invalid``, every other body gives one row without a position.
    """
    arr = with_array(_without_bom(snapshots).select("snapshot_id", "exported_at", "_body"), "_body")
    if invalid:
        arr = arr.withColumn("_broken", F.col("_arr").isNull()).withColumn(
            "_arr", F.coalesce("_arr", F.array(F.lit(None).cast("string"))))
    else:
        arr = arr.withColumn("_broken", F.lit(False))
    e = arr.select("snapshot_id", "exported_at", "_broken", F.posexplode("_arr").alias("position", "_raw"))
    e = e.withColumn("position", F.when(~F.col("_broken"), F.col("position").cast("int"))).drop("_broken")
    e = e.withColumn("_eo", F.when(F.col("_raw").startswith("{"), F.map_entries(
        F.from_json(F.col("_raw"), "map<string,string>", J.JSON_OPTIONS))))
    return e.withColumn("_obj", J.last_entries(F.col("_eo"))).drop("_eo")


def invalid_bodies(snapshots: DataFrame) -> DataFrame:
    """Snapshots whose body is not exactly one JSON array."""
    a = with_array(_without_bom(snapshots), "_body")
    return a.where(F.col("_arr").isNull()).select("snapshot_id", "file_name")


def json_array_scan(snapshots: DataFrame) -> DataFrame:
    """Every element with its player fields as text, keeping an absent key apart from a null."""
    e = elements(snapshots)
    obj = F.col("_obj")
    cols = [F.col("snapshot_id"), F.col("position"), obj.isNotNull().alias("is_object")]
    for name in PLAYER_FIELDS:
        cols.append(J.value_text(J.get_raw(obj, name)).alias(name))
        if name == "Puntos":
            cols.append(F.coalesce(J.has_key(obj, name), F.lit(False)).alias("has_puntos"))
    return e.select(*cols)


def publish_plan(snapshots: DataFrame) -> DataFrame:
    """Every element tagged published or rejected, plus one reject per body that is not an array.

    Published elements are objects whose ``IdPersona`` exists and is not null;
    their key is the id as text and their message the element as compact JSON.
    """
    e = elements(snapshots, invalid=True).withColumn("_pid", J.get_raw(F.col("_obj"), "IdPersona"))
    published = F.col("_obj").isNotNull() & F.col("_pid").isNotNull()
    return e.select(
        "snapshot_id", "exported_at", "position",
        F.when(published, F.lit("published")).otherwise(F.lit("rejected")).alias("status"),
        F.when(published, J.value_text(F.col("_pid"))).alias("partition_key"),
        F.when(published, J.unmark_nested(F.col("_raw"))).alias("message"),
    )


def snapshot_players(snapshots: DataFrame) -> DataFrame:
    """Per file, each player id (last element wins) with its points (commas deleted, as a float)."""
    e = elements(snapshots).where(F.col("_obj").isNotNull())
    e = J.with_field(e, "_obj", "IdPersona", "_i")
    e = J.with_field(e, "_obj", "Puntos", "_q")
    points = F.when(F.col("_q_kind").isin("string", "integer", "number"), normalize_points_text(F.col("_q_text")))
    p = e.where(F.col("_i_raw").isNotNull()).select(
        "snapshot_id", F.col("_i_text").alias("IdPersona"), "position", points.alias("points")
    )
    return p.groupBy("snapshot_id", "IdPersona").agg(F.max_by("points", F.col("position")).alias("points"))


def snapshot_order(snapshots: DataFrame) -> DataFrame:
    """Each file with the file exported just before it (ties broken by id).

    Files are ordered within their export day; the first of a day follows the
    last of the latest earlier day, looked up in a list of one entry per day.
    """
    files = snapshots.select("snapshot_id", "exported_at", utc_day(F.col("exported_at")).alias("_day"))
    lasts = files.groupBy("_day").agg(F.max_by("snapshot_id", F.struct("exported_at", "snapshot_id")).alias("_last"))
    lasts = lasts.agg(F.array_sort(F.collect_list(F.struct("_day", "_last")))).scalar()
    within = Window.partitionBy("_day").orderBy("exported_at", "snapshot_id")
    linked = files.withColumn("_before", F.lag("snapshot_id").over(within)).withColumn("_lasts", lasts)
    earlier = F.try_element_at(F.filter("_lasts", lambda d: d["_day"] < F.col("_day")), F.lit(-1))["_last"]
    return linked.select("snapshot_id", F.coalesce("_before", earlier).alias("previous_id")).where(
        F.col("previous_id").isNotNull())


def snapshot_diff(snapshots: DataFrame) -> DataFrame:
    """Players added, removed, changed and unchanged between each file and its predecessor.

    Every file is parsed once: its players count for the file itself and, as the
    state before, for the file that follows it.
    """
    pairs = snapshot_order(snapshots)
    following = pairs.select(F.col("previous_id").alias("snapshot_id"), F.col("snapshot_id").alias("_next"))
    players = snapshot_players(snapshots).join(following, "snapshot_id", "left")
    sides = players.select("IdPersona", F.struct("points").alias("_p"), F.explode(F.array(
        F.struct(F.col("snapshot_id").alias("file"), F.lit(True).alias("now")),
        F.struct(F.col("_next").alias("file"), F.lit(False).alias("now")))).alias("_s"))
    both = sides.where(F.col("_s.file").isNotNull()).groupBy(F.col("_s.file").alias("snapshot_id"), "IdPersona").agg(
        F.max(F.when(F.col("_s.now"), F.col("_p"))).alias("_now"), F.max(F.when(~F.col("_s.now"), F.col("_p"))).alias("_before"))
    now, before = F.col("_now"), F.col("_before")
    same = now["points"].eqNullSafe(before["points"])
    counts = both.groupBy("snapshot_id").agg(
        F.count_if(before.isNull()).alias("added"),
        F.count_if(now.isNull()).alias("removed"),
        F.count_if(now.isNotNull() & before.isNotNull() & ~same).alias("changed"),
        F.count_if(now.isNotNull() & before.isNotNull() & same).alias("unchanged"),
    )
    return pairs.join(counts, "snapshot_id", "left").select(
        "snapshot_id", "previous_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ["added", "removed", "changed", "unchanged"]],
    )


def file_audit(snapshots: DataFrame, raw: DataFrame) -> DataFrame:
    """Every listed player of every file against the raw rows of the file's export day.

    ``status`` is ``missing`` without such rows, ``equal`` if one of them has the
    file's points (null equals null, NaN equals NaN), else ``different``.  Raw
    rows are counted per player, day and points first, so repeats move once.
    """
    days = snapshots.select("snapshot_id", utc_day(F.col("exported_at")).alias("processing_date"))
    listed = snapshot_players(snapshots).join(days, "snapshot_id")
    landed = raw.where(F.col("IdPersona").isNotNull()).groupBy("IdPersona", "processing_date", "Puntos").agg(
        F.count(F.lit(1)).alias("_n"))
    found = listed.join(landed, ["IdPersona", "processing_date"], "left").groupBy("snapshot_id", "IdPersona", "points").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("landed_rows"),
        F.max(F.col("points").eqNullSafe(F.col("Puntos"))).alias("_equal"))
    status = F.when(F.col("landed_rows") == 0, "missing").when(F.col("_equal"), "equal").otherwise("different")
    return found.select("snapshot_id", "IdPersona", F.col("points").alias("file_points"), "landed_rows", status.alias("status"))


def snapshot_duplicate_ids(snapshots: DataFrame) -> DataFrame:
    """Player ids listed more than once within one file, with the number of copies."""
    e = J.with_field(elements(snapshots).where(F.col("_obj").isNotNull()), "_obj", "IdPersona", "_i")
    g = e.where(F.col("_i_raw").isNotNull()).groupBy("snapshot_id", F.col("_i_text").alias("IdPersona")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    return g.where(F.col("copies") > 1)
