"""Boundary behaviour on a small hand-built log and catalog."""

from __future__ import annotations

import datetime as dt

import pytest

from cadence.operators.enrich import enrich
from cadence.operators.listeners import (
    favorite_genres, genre_loyalty, loyal_users, mood_listeners, night_owls,
)
from cadence.operators.songs import avg_listen_time, top_songs_this_week
from cadence.schemas import PLAYS_SCHEMA, SONGS_SCHEMA

SONGS = [
    (1, "H1", "A", "Pop", "Happy"),
    (2, "H2", "A", "Pop", "Happy"),
    (3, "H3", "B", "Rock", "Happy"),
    (4, "H4", "B", "Jazz", "Happy"),
    (5, "H5", "C", "Jazz", "Happy"),
    (6, "S1", "C", "Rock", "Sad"),
    (7, "S2", "D", "Pop", "Sad"),
    (8, "C1", "D", None, "Chill"),
    (9, "X1", "D", "Folk", "sad"),
]


def ts(text):
    return dt.datetime.fromisoformat(text) if text else None


PLAYS = [
    (1, 6, ts("2024-01-28 23:59:59"), 100),
    (1, 7, ts("2024-01-29 00:00:00"), 200),
    (1, 1, ts("2024-01-29 04:59:59"), 60),
    (2, 1, ts("2024-01-29 05:00:00"), 120),
    (2, 3, ts("2024-01-30 12:00:00"), None),
    (3, 8, ts("2024-02-06 01:00:00"), 30),
    (3, 8, ts("2024-01-10 12:00:00"), 31),
    (3, 8, ts("2024-01-10 13:00:00"), 32),
    (3, 9, ts("2024-01-10 14:00:00"), 40),
    (3, 9, ts("2024-01-10 14:00:00"), 40),
    (4, 99, ts("2024-01-29 02:00:00"), 50),
    (None, 6, ts("2024-01-29 03:00:00"), 300),
    (5, 2, None, 90),
]

AS_OF = "2024-01-30"


@pytest.fixture(scope="module")
def tables(spark):
    songs = spark.createDataFrame(SONGS, SONGS_SCHEMA)
    plays = spark.createDataFrame(PLAYS, PLAYS_SCHEMA)
    return plays, songs


def collect(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_enrich_drops_unknown_song_and_keeps_repeats(tables):
    plays, songs = tables
    assert enrich(plays, songs).count() == 12


def test_favorite_genres_ties_null_user_and_null_genre(tables):
    plays, songs = tables
    got = collect(favorite_genres(enrich(plays, songs)), "user_id", "genre", "play_count")
    assert got == [(None, "Rock", 1), (1, "Pop", 2), (2, "Pop", 1), (2, "Rock", 1), (3, None, 3), (5, "Pop", 1)]


def test_avg_listen_time_null_mean_sorts_last(tables):
    plays, songs = tables
    got = collect(avg_listen_time(plays, songs), "song_id", "avg_duration_sec")
    assert got == [(6, 200.0), (7, 200.0), (1, 90.0), (2, 90.0), (9, 40.0), (8, 31.0), (3, None)]


def test_top_songs_week_starts_monday_midnight_without_upper_bound(tables):
    plays, songs = tables
    got = collect(top_songs_this_week(plays, songs, AS_OF), "song_id", "plays")
    assert got == [(1, 2), (3, 1), (6, 1), (7, 1), (8, 1)]


def test_sad_listeners_match_mood_exactly(tables):
    plays, songs = tables
    assert collect(mood_listeners(enrich(plays, songs)), "user_id") == [(1,)]


def test_loyalty_distribution_and_strict_threshold(tables):
    plays, songs = tables
    enriched = enrich(plays, songs)
    got = collect(genre_loyalty(enriched), "user_id", "loyalty_score")
    assert got == [(5, 1.0), (1, 2 / 3), (3, 0.6), (2, 0.5)]
    assert collect(loyal_users(enriched), "user_id", "loyalty_score") == [(5, 1.0), (1, 2 / 3)]


def test_night_owls_hour_bounds_and_raw_log(tables):
    plays, _ = tables
    got = collect(night_owls(plays), "user_id", "night_listens")
    assert got == [(1, 2), (None, 1), (3, 1), (4, 1)]


def test_exactly_threshold_share_is_not_in_cohort(spark):
    songs = spark.createDataFrame([(1, "s", "a", "Pop", "Sad"), (2, "h", "a", "Pop", "Chill")], SONGS_SCHEMA)
    rows = [(1, 1, ts("2024-01-01 10:00:00"), 1)] * 3 + [(1, 2, ts("2024-01-01 10:00:00"), 1)] * 7
    plays = spark.createDataFrame(rows, PLAYS_SCHEMA)
    assert mood_listeners(enrich(plays, songs)).count() == 0


def test_duplicated_catalog_row_doubles_plays_and_repeats_average(spark):
    songs = spark.createDataFrame([(1, "a", "x", "Pop", "Happy")] * 2, SONGS_SCHEMA)
    plays = spark.createDataFrame([(1, 1, ts("2024-01-29 10:00:00"), 10), (2, 1, ts("2024-01-29 11:00:00"), 20)],
                                  PLAYS_SCHEMA)
    assert enrich(plays, songs).count() == 4
    assert collect(avg_listen_time(plays, songs), "song_id", "avg_duration_sec") == [(1, 15.0), (1, 15.0)]
    assert collect(top_songs_this_week(plays, songs, AS_OF), "song_id", "plays") == [(1, 4)]


def _merge_brute_force(rows, gap):
    """Sessions of (user, start, end, plays, sec) intervals merged in start order, one listener at a time."""
    out = []
    for user in sorted({r[0] for r in rows}):
        current = None
        for _, start, end, plays, sec in sorted((r for r in rows if r[0] == user), key=lambda r: (r[1], r[2])):
            if current is None or start > current[2] + gap:
                if current:
                    out.append(tuple(current))
                current = [user, start, end, plays, sec]
            else:
                current[2] = max(current[2], end)
                current[3] += plays
                current[4] = None if current[4] is None and sec is None else (current[4] or 0) + (sec or 0)
        out.append(tuple(current))
    return sorted(out)
