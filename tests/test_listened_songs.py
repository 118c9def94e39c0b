"""Results per listener are the same whether plays or play counts meet the catalog, and large catalogs meet counts."""

from __future__ import annotations

import contextlib
import io

import pytest

from cadence.functions.time import week_start
from cadence.operators import genres
from cadence.operators.enrich import enrich, listened_songs
from cadence.sources.tables import read_plays, read_songs
from tests.conftest import rows_of


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = f"{data_root}/odd"
    return read_plays(spark, folder), read_songs(spark, folder)


@pytest.fixture(scope="module")
def counted(odd):
    """The odd tables joined as if their catalog were too large to broadcast."""
    return listened_songs(*odd, broadcast_rows=None).cache()


def test_weekly_favorites_from_counted_plays(odd):
    plays, songs = odd
    weekly = plays.withColumn("timestamp", week_start("timestamp").cast("timestamp_ntz"))
    found = genres.weekly_favorite_genre(listened_songs(weekly, songs, broadcast_rows=None, also=("timestamp",)))
    assert rows_of(found) == rows_of(genres.weekly_favorite_genre(enrich(plays, songs)))


def test_large_catalogs_meet_one_row_per_listener_and_song(odd):
    plays, songs = odd
    joined = listened_songs(plays, songs.dropDuplicates(["song_id"]), broadcast_rows=None)
    assert joined.groupBy("user_id", "song_id").count().where("count > 1").isEmpty()
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        joined.explain("formatted")
    # The log was counted before: only the catalog's file is left in the plan.
    assert "plays.parquet" not in plan.getvalue() and "songs.parquet" in plan.getvalue()
