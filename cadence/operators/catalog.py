"""Catalog maintenance: canonical labels, change-feed merges, version history and
point-in-time enrichment.

The change feed (song_updates) carries upserts and deletes with an update_id
in delivery order and an updated_at stamp. The latest stamp wins, ties go to
the higher update_id, and a redelivered change is an exact copy, so merges
deduplicate first and then take, per song, the maximum of
(updated_at, update_id) — an aggregation that Spark combines map-side, so a
song changed millions of times costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadence.functions.joins import DEFAULT_BROADCAST_ROWS, join_dimension
from cadence.functions.labels import canonical_label
from cadence.schemas import ENRICHED_COLUMNS, GENRES, MOODS, SONG_COLUMNS

VALID_OPS = ("upsert", "delete")
CATALOG_COLUMNS = SONG_COLUMNS + ["updated_at"]


def normalize_catalog(songs: DataFrame) -> DataFrame:
    """Canonical genre and mood spellings, exact copies removed, conflicting ids flagged.

    A label matches a canonical one after stripping surrounding spaces, folding
    case and ignoring spaces and hyphens; no match gives null. Applying the
    operator twice gives the same rows.
    """
    mapped = songs.select(
        "song_id", "title", "artist",
        canonical_label(F.col("genre"), GENRES).alias("genre"),
        canonical_label(F.col("mood"), MOODS).alias("mood"),
    ).distinct()
    versions = mapped.groupBy("song_id").agg((F.count("*") > 1).alias("conflict"))
    return mapped.join(versions, "song_id")


def _label_key_sql(col: str) -> str:
    return f"lower(replace(replace(trim({col}, ' '), ' ', ''), '-', ''))"


def _canonical_case_sql(col: str, labels) -> str:
    arms = " ".join(
        f"WHEN '{x.strip().replace(' ', '').replace('-', '').lower()}' THEN '{x}'" for x in labels
    )
    return f"CASE {_label_key_sql(col)} {arms} END"


CATALOG_NORMALIZE_SQL = f"""
WITH m AS (
  SELECT DISTINCT song_id, title, artist,
    {_canonical_case_sql('genre', GENRES)} AS genre,
    {_canonical_case_sql('mood', MOODS)} AS mood
  FROM songs)
SELECT *, count(*) OVER (PARTITION BY song_id) > 1 AS conflict FROM m
"""


def valid_changes(updates: DataFrame) -> DataFrame:
    """Distinct change rows whose op is upsert or delete."""
    return updates.where(F.col("op").isin(*VALID_OPS)).distinct()


def quarantined_changes(updates: DataFrame) -> DataFrame:
    """Change rows whose op is neither upsert nor delete, with a reason."""
    return updates.where(~F.col("op").isin(*VALID_OPS) | F.col("op").isNull()).withColumn(
        "reason", F.concat(F.lit("unknown op: "), F.coalesce(F.col("op"), F.lit("null")))
    )


def _decisive(changes: DataFrame) -> DataFrame:
    """Per song, the change with the greatest (updated_at, update_id)."""
    order = F.struct("updated_at", "update_id", "op", "title", "artist", "genre", "mood")
    return changes.groupBy("song_id").agg(F.max(order).alias("_c")).select(
        "song_id", *[F.col(f"_c.{c}").alias(c) for c in ["updated_at", "update_id", "op", "title", "artist", "genre", "mood"]]
    )


def catalog_state(songs: DataFrame) -> DataFrame:
    """Initial merge state of a catalog: its distinct rows, none decided by a change yet."""
    return songs.select(*SONG_COLUMNS).distinct().select(
        *SONG_COLUMNS,
        F.lit(None).cast("timestamp_ntz").alias("updated_at"),
        F.lit(None).cast("bigint").alias("update_id"),
        F.lit(False).alias("deleted"),
    )


def merge_changes(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply a batch of changes to a merge state.

    A song's rows are replaced when the batch's decisive change is later than
    the change that decided the song before (base rows lose to any change).
    Deletes stay as tombstones so that a late, older upsert cannot bring the
    song back. Merging the same changes again leaves the state unchanged.
    """
    batch = _decisive(valid_changes(updates)).withColumn("deleted", F.col("op") == "delete").drop("op")
    batch = batch.select(*SONG_COLUMNS, "updated_at", "update_id", "deleted")
    current = state.groupBy("song_id").agg(F.max(F.struct("updated_at", "update_id")).alias("_cur"))
    winners = (
        batch.join(current, "song_id", "left")
        .where(F.col("_cur.updated_at").isNull()
               | (F.struct("updated_at", "update_id") > F.col("_cur")))
        .drop("_cur")
    )
    kept = state.join(winners.select("song_id"), "song_id", "left_anti")
    return kept.unionByName(winners)


def catalog_view(state: DataFrame) -> DataFrame:
    """The catalog rows of a merge state: tombstones dropped."""
    return state.where(~F.col("deleted")).select(*CATALOG_COLUMNS)


def upsert_catalog(songs: DataFrame, updates: DataFrame) -> DataFrame:
    """Catalog after applying the whole change feed: song_id, title, artist, genre, mood, updated_at."""
    return catalog_view(merge_changes(catalog_state(songs), updates))


CATALOG_UPSERT_SQL = """
WITH c AS (SELECT DISTINCT * FROM song_updates WHERE op IN ('upsert', 'delete')),
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY updated_at DESC, update_id DESC) AS rn FROM c)
  WHERE rn = 1)
SELECT song_id, title, artist, genre, mood, CAST(NULL AS TIMESTAMP) AS updated_at
FROM (SELECT DISTINCT * FROM songs) b WHERE song_id NOT IN (SELECT song_id FROM last)
UNION ALL
SELECT song_id, title, artist, genre, mood, updated_at FROM last WHERE op = 'upsert'
"""


def with_next_change(changes: DataFrame) -> DataFrame:
    """Each change with ``valid_to``, the updated_at of the song's next change by (updated_at, update_id).

    The next change is found within the same (song, hour) first, and for an
    hour's last change in the song's next active hour, so no window holds
    more than one song-hour of changes, or one row per active hour of a song,
    however often one song changes.
    """
    in_hour = Window.partitionBy("song_id", "_hour").orderBy("updated_at", "update_id")
    hours = Window.partitionBy("song_id").orderBy("_hour")
    rows = changes.withColumn("_hour", F.date_trunc("hour", "updated_at")).withColumn(
        "_next_in_hour", F.lead("updated_at").over(in_hour)
    )
    next_hour = (
        rows.groupBy("song_id", "_hour")
        .agg(F.min("updated_at").alias("_first"))
        .withColumn("_next_hour_first", F.lead("_first").over(hours))
        .select("song_id", "_hour", "_next_hour_first")
    )
    return (
        rows.join(next_hour, ["song_id", "_hour"])
        .withColumn("valid_to", F.coalesce("_next_in_hour", "_next_hour_first"))
        .drop("_hour", "_next_in_hour", "_next_hour_first")
    )


def catalog_history(songs: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of every song with its validity interval [valid_from, valid_to).

    Base rows are valid since always until the song's first change; each
    upsert is valid from its stamp until the song's next change. Deletes end
    a version but are not versions themselves.
    """
    changes = valid_changes(updates)
    versions = (
        with_next_change(changes)
        .where(F.col("op") == "upsert")
        .select("song_id", "update_id", "title", "artist", "genre", "mood",
                F.col("updated_at").alias("valid_from"), "valid_to")
    )
    first_change = changes.groupBy("song_id").agg(F.min("updated_at").alias("valid_to"))
    base = (
        songs.select(*SONG_COLUMNS).distinct()
        .join(first_change, "song_id", "left")
        .select("song_id", F.lit(None).cast("bigint").alias("update_id"), "title", "artist", "genre", "mood",
                F.lit(None).cast("timestamp_ntz").alias("valid_from"), "valid_to")
    )
    return base.unionByName(versions).withColumn("is_current", F.col("valid_to").isNull())


CATALOG_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM song_updates WHERE op IN ('upsert', 'delete')),
v AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY song_id ORDER BY updated_at, update_id) AS valid_to FROM c),
f AS (SELECT song_id, min(updated_at) AS valid_to FROM c GROUP BY song_id),
h AS (
  SELECT b.song_id, CAST(NULL AS BIGINT) AS update_id, b.title, b.artist, b.genre, b.mood,
         CAST(NULL AS TIMESTAMP) AS valid_from, f.valid_to
  FROM (SELECT DISTINCT * FROM songs) b LEFT JOIN f ON b.song_id = f.song_id
  UNION ALL
  SELECT song_id, update_id, title, artist, genre, mood, updated_at, valid_to FROM v WHERE op = 'upsert')
SELECT *, valid_to IS NULL AS is_current FROM h
"""


def _week(time: Column) -> Column:
    """Whole weeks from Monday 1970-01-05 to ``time``."""
    return F.floor(F.date_diff(time, F.lit("1970-01-05").cast("date")) / 7).cast("int")


def enrich_as_of(plays: DataFrame, history: DataFrame, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each play joined to the version of its song valid at the play's time.

    A play with a null time matches the song's current versions. Versions are
    repeated for every week they are valid in, and plays meet only those of
    their own week, so a song that changes often doesn't bring its whole past
    to each play. Weeks before the first and after the last change of the
    whole history count as one each, which bounds the repeats by the time that
    changes span. The history is broadcast when provably small; otherwise the
    join shuffles on song and week, with the hot songs' plays joined in place
    by broadcast. ``history`` is read more than once: pass a table or a
    checkpointed frame.
    """
    span = history.select(F.explode(F.array(_week(F.col("valid_from")), _week(F.col("valid_to")))).alias("week"))
    first, last = span.agg(F.coalesce(F.min("week"), F.lit(0)), F.coalesce(F.max("week"), F.lit(0))).first()
    low, high = F.lit(first - 1), F.lit(last + 1)
    weeks = F.sequence(F.coalesce(_week(F.col("valid_from")), low), F.coalesce(_week(F.col("valid_to")), high))
    h = history.select(
        "song_id", F.col("title").alias("_title"), F.col("artist").alias("_artist"), F.col("genre").alias("_genre"),
        F.col("mood").alias("_mood"), "valid_from", "valid_to", F.explode(weeks).alias("_week"),
    )
    ts, vf, vt = F.col("timestamp"), F.col("valid_from"), F.col("valid_to")
    in_interval = (vf.isNull() | (vf <= ts)) & (vt.isNull() | (ts < vt))
    dated = plays.withColumn("_week", F.coalesce(F.greatest(low, F.least(high, _week(ts))), high))
    matched = join_dimension(dated, h, "song_id", broadcast_rows, also=("_week",)).where(
        (ts.isNotNull() & in_interval) | (ts.isNull() & vt.isNull())
    )
    return matched.select(
        "song_id", "user_id", "timestamp", "duration_sec",
        F.col("_title").alias("title"), F.col("_artist").alias("artist"),
        F.col("_genre").alias("genre"), F.col("_mood").alias("mood"),
    ).select(*ENRICHED_COLUMNS)


ENRICHED_LOGS_AS_OF_SQL = CATALOG_HISTORY_SQL.replace(
    "SELECT *, valid_to IS NULL AS is_current FROM h",
    """SELECT p.song_id, p.user_id, p.timestamp, p.duration_sec, h.title, h.artist, h.genre, h.mood
FROM plays p JOIN h ON p.song_id = h.song_id
AND ((p.timestamp IS NOT NULL AND (h.valid_from IS NULL OR h.valid_from <= p.timestamp)
      AND (h.valid_to IS NULL OR p.timestamp < h.valid_to))
     OR (p.timestamp IS NULL AND h.valid_to IS NULL))""",
)
