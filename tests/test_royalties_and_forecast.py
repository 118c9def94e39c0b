"""Royalties without scripted accounts, demand forecasts and the log of received plays."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cadence.operators.accounts import coordinated_accounts
from cadence.operators.forecast import genre_demand_forecast
from cadence.operators.royalties import ROYALTIES_WITHOUT_FRAUD_SQL, royalties_without_fraud, scripted_plays
from cadence.schemas import GENRES, PLAYS_SCHEMA, SONGS_SCHEMA
from cadence.sources.tables import read_all_plays, read_plays, read_songs
from tests.conftest import duck_over, normalized_rows, rows_of


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_royalties_equal_sql(spark, data_root, size):
    folder = f"{data_root}/{size}"
    plays, songs = read_all_plays(spark, folder), read_songs(spark, folder)
    accounts = coordinated_accounts(plays).checkpoint()
    removed = scripted_plays(plays, songs, accounts).checkpoint()
    found = royalties_without_fraud(plays, songs, removed)
    con = duck_over(folder)
    con.execute("CREATE VIEW all_plays AS SELECT * FROM plays UNION ALL SELECT * FROM partner_plays")
    con.register("accounts", accounts.toPandas())
    assert rows_of(found) == normalized_rows(con.sql(ROYALTIES_WITHOUT_FRAUD_SQL).df())
    for total in found.groupBy("month").agg(F.sum("share").alias("all"), F.sum("clean_share").alias("clean")).collect():
        assert total["all"] == pytest.approx(1) and (total["clean"] is None or total["clean"] == pytest.approx(1))


def test_scripted_plays_leave_the_clean_share(spark):
    # Made-up plays: accounts 1 and 2 are run by a script; in April nobody else plays.
    songs = spark.createDataFrame([(1, "a", "X", None, None), (1, "a", "X", None, None), (1, "a", "Y", None, None), (2, "b", "Y", None, None), (3, "c", None, None, None)], SONGS_SCHEMA)
    march, april = dt.datetime(2026, 3, 5), dt.datetime(2026, 4, 5)
    plays = spark.createDataFrame([(1, 1, march, 30), (2, 1, march, 30), (3, 1, march, 30), (3, 2, march, None), (1, 2, april, 30), (1, 3, april, 30), (None, 1, april, 30), (1, 1, None, 30)], PLAYS_SCHEMA)
    removed = scripted_plays(plays, songs, spark.createDataFrame([(1, 1), (2, 1)], "user_id bigint, group_id bigint"))
    assert sorted((r["user_id"], r["song_id"], r["group_id"]) for r in removed.collect()) == [(1, 1, 1), (1, 2, 1), (2, 1, 1)]
    found = {(r["month"].month, r["artist"]): tuple(r)[2:] for r in royalties_without_fraud(plays, songs, removed).collect()}
    assert found == {(3, "X"): (1.5, 1.0, 0.375, 0.25), (3, "Y"): (2.5, 1.0, 0.625, 0.75), (4, "Y"): (1.0, 1.0, 1.0, None)}


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_forecast_beats_repeating_last_week(spark, data_root, size):
    folder = f"{data_root}/{size}"
    plays, songs = read_plays(spark, folder), read_songs(spark, folder)
    forecast = {(r["genre"], r["play_date"]): r["plays_est"] for r in genre_demand_forecast(plays, songs).collect()}
    assert len(forecast) == 7 * len(GENRES) and min(forecast.values()) >= 0
    counts = dict(((g, d), n) for g, d, n in duck_over(folder).sql("SELECT genre, CAST(timestamp AS DATE), count(*) FROM plays JOIN songs USING (song_id) GROUP BY ALL").fetchall())
    off = sum(abs(n - counts.get(k, 0)) for k, n in forecast.items())
    week = dt.timedelta(days=7)
    assert off < 0.95 * sum(abs(counts.get((g, d - week), 0) - counts.get((g, d), 0)) for g, d in forecast)


def test_forecast_carries_growth_on_and_ignores_later_plays(spark):
    songs = spark.createDataFrame([(1, "a", "X", "Pop", None), (2, "b", "X", "Jazz", None), (3, "c", "X", "pop", None)], SONGS_SCHEMA)
    start = dt.datetime(2026, 3, 23)
    # Plays double every two weeks; Jazz has a quarter of them.
    rows = [(1, 2 if i % 4 == 0 else 1, start + dt.timedelta(days=d), 30) for d in range(28) for i in range(8 * 2 ** (d // 14))]
    later = [(1, 1, dt.datetime(2026, 4, 20), 30), (1, 3, start, 30), (1, None, start, 30), (1, 1, None, 30)]
    found = {(r["genre"], r["play_date"].day): r["plays_est"] for r in genre_demand_forecast(spark.createDataFrame(rows + later, PLAYS_SCHEMA), songs).collect()}
    assert found["Pop", 20] == pytest.approx(12 * 2**0.75) and found["Jazz", 26] == pytest.approx(4 * 2**0.75) and found["Soul", 21] == 0
    none = genre_demand_forecast(spark.createDataFrame([], PLAYS_SCHEMA), songs)
    assert [r["plays_est"] for r in none.collect()] == [0.0] * 7 * len(GENRES)
