"""Catalog normalisation, change-feed merges, history and point-in-time joins."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cadence.operators.catalog import (
    catalog_history, catalog_state, catalog_view, enrich_as_of, merge_changes, normalize_catalog, upsert_catalog,
)
from cadence.schemas import PLAYS_SCHEMA, SONG_UPDATES_SCHEMA, SONGS_SCHEMA
from cadence.sources.tables import read_song_updates, read_songs
from tests.conftest import rows_of

T = dt.datetime


def test_normalize_maps_spellings_and_is_idempotent(spark):
    songs = spark.createDataFrame([
        (1, "a", "x", " pop ", "HAPPY"), (1, "a", "x", "Pop", "Happy"), (2, "b", "y", "Hip Hop", "sad "),
        (3, "c", "z", "Polka", None), (3, "c", "z", "Rock", "Chill"),
    ], SONGS_SCHEMA)
    once = normalize_catalog(songs)
    got = sorted(((r.song_id, r.genre, r.mood, r.conflict) for r in once.collect()),
                 key=lambda t: tuple((v is not None, str(v)) for v in t))
    assert got == [(1, "Pop", "Happy", False), (2, "Hip-Hop", "Sad", False), (3, None, None, True), (3, "Rock", "Chill", True)]
    twice = normalize_catalog(once.drop("conflict"))
    assert rows_of(twice) == rows_of(once)


def _updates(spark, rows):
    return spark.createDataFrame(rows, SONG_UPDATES_SCHEMA)


def test_upsert_latest_wins_deletes_remove_and_redelivery_applies_once(spark):
    songs = spark.createDataFrame([(1, "a", "x", "Pop", "Happy"), (2, "b", "y", "Rock", "Sad"),
                                   (3, "c", "z", "Jazz", "Chill")], SONGS_SCHEMA)
    changes = [
        (10, 1, "upsert", "a2", "x", "Pop", "Sad", T(2026, 3, 5)),
        (11, 1, "upsert", "a3", "x", "Pop", "Chill", T(2026, 3, 4)),  # late: older stamp loses
        (12, 2, "delete", None, None, None, None, T(2026, 3, 6)),
        (13, 4, "upsert", "new", None, "Folk", None, T(2026, 3, 7)),
        (14, 4, "upsert", "newer", None, "Folk", None, T(2026, 3, 7)),  # same stamp: higher id wins
        (13, 4, "upsert", "new", None, "Folk", None, T(2026, 3, 7)),  # redelivered copy
        (15, 3, "rename", "?", None, None, None, T(2026, 3, 8)),  # unknown op is ignored
    ]
    result = upsert_catalog(songs, _updates(spark, changes))
    got = sorted(((r.song_id, r.title, r.updated_at) for r in result.collect()), key=lambda t: t[0])
    assert got == [(1, "a2", T(2026, 3, 5)), (3, "c", None), (4, "newer", T(2026, 3, 7))]


def test_merging_in_batches_equals_merging_at_once_in_any_order(spark, data_root):
    folder = f"{data_root}/sf0.01"
    songs, updates = read_songs(spark, folder), read_song_updates(spark, folder)
    whole = upsert_catalog(songs, updates)
    # Apply the feed in two batches, newest half first, then again (redelivery).
    newest = updates.where(F.col("update_id") % 2 == 0)
    oldest = updates.where(F.col("update_id") % 2 == 1)
    state = catalog_state(songs)
    for batch in (newest, oldest, updates):
        state = merge_changes(state, batch).checkpoint(eager=True)
    assert rows_of(catalog_view(state)) == rows_of(whole)


def test_history_intervals_and_as_of_join(spark):
    songs = spark.createDataFrame([(1, "v0", "x", "Pop", "Happy")], SONGS_SCHEMA)
    changes = _updates(spark, [
        (10, 1, "upsert", "v1", "x", "Pop", "Sad", T(2026, 3, 10)),
        (11, 1, "delete", None, None, None, None, T(2026, 3, 20)),
        (12, 1, "upsert", "v2", "x", "Rock", "Sad", T(2026, 3, 25)),
    ])
    history = catalog_history(songs, changes)
    got = sorted(((r.title, r.valid_from, r.valid_to, r.is_current) for r in history.collect()),
                 key=lambda x: (x[1] is not None, x[1]))
    assert got == [("v0", None, T(2026, 3, 10), False), ("v1", T(2026, 3, 10), T(2026, 3, 20), False),
                   ("v2", T(2026, 3, 25), None, True)]
    plays = spark.createDataFrame([
        (7, 1, T(2026, 3, 1), 1), (7, 1, T(2026, 3, 10), 2), (7, 1, T(2026, 3, 22), 3),
        (7, 1, T(2026, 3, 30), 4), (7, 1, None, 5), (7, 2, T(2026, 3, 1), 6),
    ], PLAYS_SCHEMA)
    got = sorted((r.duration_sec, r.title) for r in enrich_as_of(plays, history).collect())
    assert got == [(1, "v0"), (2, "v1"), (4, "v2"), (5, "v2")]


def test_as_of_join_of_a_song_changed_ten_thousand_times(spark):
    start, step = T(2026, 3, 2), dt.timedelta(minutes=8)
    songs = spark.createDataFrame([(1, "before", "x", "Pop", "Happy"), (2, "still", "x", "Pop", "Happy")], SONGS_SCHEMA)
    changes = _updates(spark, [(i, 1, "upsert", f"v{i}", "x", "Pop", "Sad", start + i * step) for i in range(10_000)])
    history = catalog_history(songs, changes).checkpoint()
    ages = [0, 1, 1259, 1260, 1261, 5000, 9998, 9999, 20_000_000]
    plays = spark.createDataFrame(
        [(7, 1, start + i * step, i) for i in ages] + [(7, 1, T(1970, 1, 1), -1), (7, 2, T(1970, 1, 1), -2), (7, 2, None, -3)],
        PLAYS_SCHEMA,
    )
    wanted = sorted([(i, f"v{min(i, 9999)}") for i in ages] + [(-1, "before"), (-2, "still"), (-3, "still")])
    for broadcast_rows in (1_000_000, None):
        joined = enrich_as_of(plays, history, broadcast_rows)
        assert sorted((r.duration_sec, r.title) for r in joined.collect()) == wanted
    # Without a broadcast both sides are dealt out by song and week.
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "_week" in next(line for line in plan.splitlines() if "Join Inner" in line)
