"""Results over many listeners at once, against plain versions of what they compute."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadence.operators import accounts, changes, concurrency, reach, recap, sampling
from cadence.plans import jobs
from cadence.schemas import PLAYS_SCHEMA, SONGS_SCHEMA
from cadence.sources.tables import read_all_plays, read_plays
from tests.conftest import rows_of

START = dt.datetime(2026, 3, 2)


def plays_of(spark, rows):
    return spark.createDataFrame(rows, PLAYS_SCHEMA).repartition(3)


@pytest.mark.parametrize("operator", [
    concurrency.peak_concurrent_plays, changes.song_play_changes, accounts.coordinated_accounts, sampling.play_sample,
])
def test_no_plays_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], PLAYS_SCHEMA)).count() == 0
    assert operator(plays_of(spark, [(None, None, None, None)])).count() == 0


def test_peaks_carry_over_hours(spark):
    minute = dt.timedelta(minutes=1)
    rows = [
        (1, 1, START + 50 * minute, 3 * 3600),  # runs until 03:50
        (None, None, START + 55 * minute, 300),  # ends at 01:00, when the next one starts
        (2, 1, START + 60 * minute, 60), (2, 1, START + 60 * minute, 60),
        (3, 1, START + 230 * minute, 600),  # starts as the first one ends and ends at 04:00
        (4, 1, START, 0), (4, 1, START, -1), (4, 1, START, None), (4, 1, None, 30),
    ]
    found = sorted(map(tuple, concurrency.peak_concurrent_plays(plays_of(spark, rows)).collect()))
    hour = [START + 60 * i * minute for i in range(4)]
    assert found == [(hour[0], 2, START + 55 * minute), (hour[1], 3, hour[1]), (hour[2], 1, hour[2]), (hour[3], 1, hour[3])]


def test_recap_with_ties_and_missing_values(spark):
    day = dt.timedelta(days=1)
    rows = [(1, s, START + d * day, 1) for s, d in [(5, 0), (4, 1), (5, 2), (4, 4), (None, 5)]] + [(1, 9, None, 1), (2, None, None, 1), (3, 7, START, 1), (None, 7, START, 1)]
    songs = [(4, "t", "b", None, None), (4, "u", "b", None, None), (5, "t", "a", None, None), (5, "t", "B", None, None), (7, "t", None, None, None)]
    found = recap.listener_recap(plays_of(spark, rows), spark.createDataFrame(songs, SONGS_SCHEMA), k=2)
    assert sorted(map(tuple, found.collect())) == [
        (1, 6, 5, 3, [4, 5], ["B", "a"], 2 / 3), (2, 1, 0, 0, [], [], 0.0), (3, 1, 1, 1, [7], [], 0.0),
    ]


def test_a_planted_jump_is_found_on_its_day(spark):
    # Song 1 goes from 2 to 6 plays a day on day 30, song 2 stays, song 3 stops after day 20.
    daily = {1: lambda d: 6 if d >= 30 else 2, 2: lambda d: 3 + d % 2, 3: lambda d: 2 if d < 20 else 0}
    rows = [(u, s, START + dt.timedelta(days=d, hours=u), 30) for s, n in daily.items() for d in range(56) for u in range(n(d))]
    found = {r.song_id: (r.change_day, r.before, r.after) for r in changes.song_play_changes(plays_of(spark, rows)).collect()}
    assert found == {1: (dt.date(2026, 4, 1), 2.0, 6.0), 3: (dt.date(2026, 3, 22), 2.0, 0.0)}


def expected_groups(marks: dict[int, set]) -> list[tuple]:
    lowest = {u: u for u in marks}

    def root(u):
        while lowest[u] != u:
            u = lowest[u]
        return u

    linked = set()
    for a, b in combinations(sorted(marks), 2):
        common = len(marks[a] & marks[b])
        if common >= 10 and 2 * common >= len(marks[a] | marks[b]):
            linked |= {a, b}
            high, low = sorted((root(a), root(b)), reverse=True)
            lowest[high] = low
    return sorted((u, root(u), sum(root(v) == root(u) for v in linked), len(marks[u])) for u in linked)


def marks_of(plays) -> dict[int, set]:
    marks = defaultdict(set)
    for r in plays.where("user_id IS NOT NULL AND song_id IS NOT NULL AND timestamp IS NOT NULL").collect():
        marks[r.user_id].add((r.song_id, r.timestamp.replace(second=0)))
    return marks


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_groups_of_accounts_equal_a_comparison_of_all_pairs(spark, data_root, name):
    plays = read_all_plays(spark, f"{data_root}/{name}")
    found = sorted(map(tuple, accounts.coordinated_accounts(plays).collect()))
    assert found == expected_groups(marks_of(plays))


def test_scripted_accounts_are_found_among_others(spark):
    pick = random.Random(7)
    rows = []

    def account(user, marks):
        rows.extend((user, song, START + dt.timedelta(minutes=minute, seconds=pick.randrange(60)), 30) for song, minute in marks)

    def some(n, songs=40, minutes=500):
        return [(pick.randrange(songs), pick.randrange(minutes)) for _ in range(n)]

    for user in range(100, 160):
        account(user, some(pick.randrange(5, 60)))
    for group in range(12):  # made-up rings that share from well over half of their marks to just about half
        script = some(24)
        for member in range(4):
            account(1000 + 10 * group + member, script[: 24 - group] + some(group))
    script = some(30)
    for user in range(2000, 2030):  # the very same marks
        account(user, script)
    account(1, [(s, m) for s in range(40) for m in range(0, 500, 2)])  # busy at every minute
    plays = plays_of(spark, rows)
    found = sorted(map(tuple, accounts.coordinated_accounts(plays).collect()))
    assert found == expected_groups(marks_of(plays))
    assert {r[0] for r in found} >= set(range(2000, 2030)) and 1 not in {r[0] for r in found}


def test_ranges_are_answered_from_summaries(spark, data_root, scratch):
    plays = read_plays(spark, f"{data_root}/sf0.01").where("timestamp > '2000-01-01'").repartition(5)
    path = f"{scratch}/daily-listeners"
    reach.write_daily_listeners(plays, path)
    pick = random.Random(3)
    days = [START.date() + dt.timedelta(days=i) for i in range(56)]
    ranges = [tuple(sorted(pick.choices(days, k=2))) for _ in range(10)] + [(dt.date(1999, 1, 1), dt.date(1999, 1, 3)), (days[5], days[4])]
    found = {(r.from_date, r.to_date): r.listeners_est for r in reach.listeners_by_range(spark, path, ranges).collect()}
    assert found.keys() == set(ranges)
    for low, high in ranges:
        exact = plays.where(F.to_date("timestamp").between(low, high)).agg(F.countDistinct("user_id")).first()[0]
        assert abs(found[low, high] - exact) <= 0.05 * exact


def test_samples_depend_on_the_seed_alone(spark, data_root):
    plays = read_plays(spark, f"{data_root}/odd")
    first = sampling.play_sample(plays, k=500, seed=1)
    assert first.count() == 500 and first.where("seconds_est < duration_sec").count() == 0
    assert rows_of(first) == rows_of(sampling.play_sample(plays.orderBy("duration_sec").repartition(7), k=500, seed=1))
    assert rows_of(first) != rows_of(sampling.play_sample(plays, k=500, seed=2))


def test_sample_estimates_are_right_on_average(spark):
    # 400 plays, half of them repeats of one row; the group under test holds a third of all seconds.
    rows = [(1, 1, START, 100)] * 200 + [(2, i, START, 10 + i) for i in range(200)]
    plays = plays_of(spark, rows)
    totals = [sampling.play_sample(plays, k=40, seed=s).where("user_id = 2").agg(F.sum("seconds_est")).first()[0] for s in range(30)]
    true = sum(r[3] for r in rows if r[0] == 2)
    error = np.std(totals) / np.sqrt(len(totals))
    assert abs(np.mean(totals) - true) <= 3 * error
    everything = sampling.play_sample(plays, k=400)
    assert everything.count() == 400 and everything.where("seconds_est <> duration_sec").count() == 0


def test_a_cohort_nobody_joins_writes_only_a_header(spark, data_root):
    assert jobs.empty_recommendations(spark, f"{data_root}/sf0.001").collect()[0].row_count == 0


def test_catalog_types_are_inferred(spark, data_root):
    types = dict(jobs.csv_scan_songs(spark, f"{data_root}/sf0.001").dtypes)
    assert types == {"song_id": "int", "title": "string", "artist": "string", "genre": "string", "mood": "string"}


def test_views_count_rows_through_sql(spark, scratch):
    plays = plays_of(spark, [(1, 1, START, 30), (1, 2, START, 30), (2, 3, None, 30), (None, 1, START, 30), (5, None, START, 30)])
    songs = spark.createDataFrame([(1, "a", "x", "Pop", "Sad"), (1, "a", "x", "Pop", "Sad"), (2, "b", None, None, None)], SONGS_SCHEMA)
    plays.write.parquet(f"{scratch}/views/plays.parquet")
    songs.write.parquet(f"{scratch}/views/songs.parquet")
    assert sorted(r[1] for r in jobs.sql_views(spark, f"{scratch}/views").collect()) == [3, 5, 5]
