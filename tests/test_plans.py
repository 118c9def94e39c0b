"""Physical plans: filters reach the Parquet scan, scans read only needed columns,
and no operator gathers all rows into one partition."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

import pytest

from cadence.functions.time import week_start_timestamp
from cadence.plans import jobs
from cadence.plans.report_aggregates import aggregates_from_pairs, aggregates_from_plays, pair_statistics
from cadence.schemas import PLAYS_SCHEMA, SONGS_SCHEMA


def plan_of(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


def test_time_filters_reach_the_scan(spark, folder):
    plan = plan_of(jobs.rising_songs(spark, folder))
    assert "GreaterThanOrEqual(timestamp,2026-04-13T00:00)" in plan and "LessThan(timestamp,2026-04-27T00:00)" in plan
    plan = plan_of(jobs.top_songs_this_week(spark, folder))
    assert "GreaterThanOrEqual(timestamp," in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = plan_of(jobs.night_owl_users(spark, folder))
    assert "ReadSchema: struct<user_id:bigint,timestamp:timestamp_ntz>" in plan
    plan = plan_of(jobs.user_favorite_genres(spark, folder))
    assert "ReadSchema: struct<user_id:bigint,song_id:bigint>" in plan
    assert "ReadSchema: struct<song_id:bigint,genre:string>" in plan


def test_small_catalog_is_broadcast_and_aggregation_is_partial(spark, folder):
    plan = plan_of(jobs.user_favorite_genres(spark, folder))
    assert "BroadcastHashJoin" in plan and "partial_count" in plan


# Recommendations number candidates with a prefix sum over one row per
# partition, which is gathered in one task; everything else stays spread out.
@pytest.mark.parametrize("name", ["listening_sessions", "weekly_top_songs", "user_profile", "genre_weekly_trend",
                                  "similar_songs", "play_csv_ingest", "enriched_logs_as_of", "catalog_history"])
def test_no_single_partition_exchange_on_row_data(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert "SinglePartition" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_per_group_top_k_limits_before_the_shuffle(spark, folder):
    plan = plan_of(jobs.weekly_top_songs(spark, folder))
    assert plan.count("WindowGroupLimit") >= 2


@pytest.mark.parametrize("name", ["unheard_happy_songs", "happy_recommendations", "song_co_listen_pairs",
                                  "artist_listener_overlap", "first_play_cohort_retention"])
def test_pair_queries_join_on_keys(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_report_history_holds_only_songs_to_recommend(spark):
    at = dt.datetime(2026, 3, 2)
    songs = spark.createDataFrame([(1, "h", "a", "Pop", "Happy"), (2, "s", "a", "Pop", "Sad"), (1, "h2", "a", "Pop", "Happy")], SONGS_SCHEMA)
    plays = spark.createDataFrame([(7, 1, at, 30), (7, 1, at, 30), (7, 2, at, 30), (None, 1, at, 30), (8, 2, at, 30)], PLAYS_SCHEMA)
    aggregates = aggregates_from_pairs(pair_statistics(plays, week_start_timestamp("2026-03-02")), songs)
    assert [tuple(r) for r in aggregates["heard"].collect()] == [(7, 1)]


def test_batch_report_keeps_histories_only_of_listeners_it_recommends_to(spark):
    at = dt.datetime(2026, 3, 2)
    songs = spark.createDataFrame([(1, "h", "a", "Pop", "Happy"), (2, "s", "a", "Pop", "Sad")], SONGS_SCHEMA)
    plays = spark.createDataFrame([(7, 1, at, 30), (7, 1, at, 30), (7, 2, at, 30), (None, 1, at, 30), (None, 2, at, 30), (8, 1, at, 30)], PLAYS_SCHEMA)
    aggregates = aggregates_from_plays(plays, songs, week_start_timestamp("2026-03-02"))
    assert [tuple(r) for r in aggregates["heard"].collect()] == [(7, 1)]
    assert {tuple(r) for r in aggregates["user_genre"].collect()} == {(7, "Pop", 3), (None, "Pop", 2), (8, "Pop", 1)}


def test_profiles_send_only_songs_to_their_listeners(spark, folder):
    plan = plan_of(jobs.user_profile(spark, folder))
    assert "REPARTITION_BY_NUM" in plan and "hashpartitioning(user_id" in plan and "Scan ExistingRDD" not in plan


def test_taste_segments_read_the_log_once(spark, folder):
    assert "/plays.parquet" not in plan_of(jobs.listener_taste_clusters(spark, folder))
