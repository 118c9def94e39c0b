"""Approximate aggregates, synthetic data, co-listening components, learned models and plan shapes."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from cadence.operators import approx
from cadence.operators.enrich import enrich
from cadence.operators.listeners import loyal_users, mood_listeners, user_song_history
from cadence.operators.songs import recording_versions
from cadence.schemas import PLAYS_SCHEMA, SONGS_SCHEMA
from cadence.sources.synth import synth_logs, synth_songs
from cadence.sources.tables import read_plays, read_songs


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = f"{data_root}/odd"
    return read_plays(spark, folder), read_songs(spark, folder)


def _within(est, exact, rel):
    return abs(est - exact) <= rel * exact


def test_approx_distinct_counts_within_five_percent(odd):
    plays, _ = odd
    exact = {r.song_id: r.n for r in plays.where("song_id IS NOT NULL").groupBy("song_id")
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r.song_id: r.listeners_est for r in approx.approx_listeners_per_song(plays).collect()}
    assert est.keys() == exact.keys()
    assert all(_within(est[k], exact[k], 0.05) for k in exact)
    exact_u = {r.user_id: r.n for r in plays.where("user_id IS NOT NULL").groupBy("user_id")
               .agg(F.countDistinct("song_id").alias("n")).collect()}
    est_u = {r.user_id: r.songs_est for r in approx.approx_distinct_songs_per_user(plays).collect()}
    assert all(_within(est_u[k], exact_u[k], 0.05) for k in exact_u)


def test_approx_quantiles_are_values_within_rank_error(odd):
    plays, _ = odd
    values = {}
    for r in plays.where("song_id IS NOT NULL AND duration_sec IS NOT NULL").select("song_id", "duration_sec").collect():
        values.setdefault(r.song_id, []).append(r.duration_sec)
    for r in approx.approx_duration_quantiles(plays).collect():
        xs = sorted(values[r.song_id])
        n = len(xs)
        for p, v in ((0.5, r.median_sec), (0.9, r.p90_sec)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - p * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_heavy_hitters_have_at_least_one_percent(odd):
    plays, _ = odd
    known = plays.where("song_id IS NOT NULL")
    total = known.count()
    counts = {r.song_id: r["count"] for r in known.groupBy("song_id").count().collect()}
    got = {r.song_id: r.plays_est for r in approx.heavy_hitter_songs(plays).collect()}
    assert {s for s, c in counts.items() if c >= 0.01 * total} <= set(got)
    assert all(counts[s] >= 0.9 * 0.01 * total and _within(v, counts[s], 0.01) for s, v in got.items())


@pytest.mark.parametrize("shift", [0, 1000])
def test_synthetic_log_is_seeded_and_plants_listeners(spark, shift):
    songs = synth_songs(spark).withColumn("song_id", F.col("song_id") + shift)
    a = synth_logs(spark, songs, "2024-01-30 00:00:00", num_partitions=2)
    b = synth_logs(spark, songs, "2024-01-30 00:00:00", num_partitions=9)
    assert a.count() == 5000 and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    enriched = enrich(a, songs)
    assert {1, 2, 3, 4} <= {r.user_id for r in mood_listeners(enriched).collect()}
    assert {5, 6, 7, 8} <= {r.user_id for r in loyal_users(enriched).collect()}
    bounds = a.agg(F.min("timestamp"), F.max("timestamp"), F.min("duration_sec"), F.max("duration_sec"),
                   F.min("user_id"), F.max("user_id")).first()
    assert bounds[0] >= dt.datetime(2023, 12, 31) and bounds[1] <= dt.datetime(2024, 1, 30)
    assert (bounds[2], bounds[3], bounds[4], bounds[5]) == (30, 300, 1, 20)
    assert enriched.where("mood IS NOT NULL").count() == 5000
    # Users 1-4 pick a Sad song with probability 0.7, each alike, within three standard errors.
    sad = [r.song_id for r in songs.where("mood = 'Sad'").collect()]
    picks = [r.song_id for r in a.where("user_id <= 4").collect()]
    for some in (sad, sad[:len(sad) // 2]):
        share = len(some) * (0.7 / len(sad) + 0.3 / 100)
        assert abs(sum(p in some for p in picks) / len(picks) - share) < 3 * (share * (1 - share) / len(picks)) ** 0.5


def test_synthetic_log_without_planted_songs_draws_from_the_whole_catalog(spark):
    songs = spark.createDataFrame([(7, "A", "x", "Folk", "Calm"), (9, "B", "y", "Folk", "Calm"), (None, "C", "z", "Pop", "Sad")], SONGS_SCHEMA)
    log = synth_logs(spark, songs, "2024-01-30 00:00:00", n=500)
    assert {(r.user_id, r.song_id) for r in log.collect()} == {(u, s) for u in range(1, 21) for s in (7, 9)}


def test_small_distinct_counts_are_within_bounds(spark):
    plays = spark.range(20_000).selectExpr("id as user_id", "explode(sequence(1, 2 + id % 18)) as n").selectExpr("user_id", "user_id * 31 + n as song_id")
    off = approx.approx_distinct_songs_per_user(plays).where("abs(songs_est - (2 + user_id % 18)) > 0.05 * (2 + user_id % 18)")
    assert off.count() == 0


def test_hot_key_split_join_equals_plain_join(spark, odd):
    plays, songs = odd
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        split = enrich(plays, songs, broadcast_rows=60)
        plain = enrich(plays, songs)
        assert split.exceptAll(plain).count() == 0 and plain.exceptAll(split).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


def _unheard_brute_force(enriched, songs):
    """Cohort times Happy rows minus heard pairs, as a multiset of (user_id, song_id, title, artist)."""
    happy = [(r.song_id, r.title, r.artist) for r in songs.where("mood = 'Happy'").collect()]
    heard = {(r.user_id, r.song_id) for r in user_song_history(enriched).collect()}
    cohort = [r.user_id for r in mood_listeners(enriched).collect()]
    return sorted(((u, s, t, a) for u in cohort for (s, t, a) in happy if (u, s) not in heard), key=repr)


def _unheard_rows(df):
    return sorted(((r.user_id, r.song_id, r.title, r.artist) for r in df.collect()), key=repr)


def test_versions_of_a_work_are_counted_together(spark):
    titles = {1: "Blue Sky", 2: " blue sky - Live ", 3: "BLUE SKY  (feat. Ann B)  - Remastered 2011", 4: "Blue Sky- Live", 5: "- Live",
              6: "Blue Sky - Remastered 11", 7: "Blue Ský", 8: None}
    rows = [(i, t, " The Band" if i % 2 else "the band", None, None) for i, t in titles.items()]
    songs = spark.createDataFrame([*rows, rows[0], (1, "Other - Live", "X", None, None), (4, "other", "x", None, None)], SONGS_SCHEMA)
    plays = spark.createDataFrame([(1, s, None, None) for s in (1, 1, 3, 5, 8, None)], PLAYS_SCHEMA)
    found = {tuple(r.song_ids): r.plays for r in recording_versions(songs, plays).collect()}
    assert found == {(1, 2, 3): 3, (1, 4): 2}
    assert recording_versions(songs, plays.limit(0)).agg(F.sum("plays")).first()[0] == 0
