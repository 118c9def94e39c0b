"""Runnable queries over a data folder holding the Parquet tables.

Each function takes a session and the folder with plays, songs, song_updates
and csv_lines, reads what it needs and returns the result DataFrame. Jobs that
write files put them under the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import accounts, activity, approx, artists, catalog, changes, colisten, concurrency, genres
from cadence.operators import forecast, influence, learning, listeners, quality, reach, recap, recommend, royalties
from cadence.operators import sampling, sessions
from cadence.operators import enrich as enrich_ops
from cadence.operators import songs as song_ops
from cadence.functions.time import week_start
from cadence.plans import catalog_table, report, report_aggregates, views
from cadence.plans.workspace import job_folder
from cadence.sources import archive, csv_files, csv_lines, synth
from cadence.schemas import PLAYS_SCHEMA, SONG_COLUMNS
from cadence.sources.tables import read_all_plays, read_csv_lines, read_plays, read_song_updates, read_songs, read_table


def _listened(spark: SparkSession, folder: str) -> DataFrame:
    return enrich_ops.listened_songs(read_plays(spark, folder), read_songs(spark, folder))


def enriched_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Every play joined to its song's catalog rows; plays of null or unknown songs dropped.

    Written as a Parquet table under the shared folder and read back from it.
    """
    path = job_folder(spark, "enriched_logs")
    enrich_ops.enrich(read_plays(spark, folder), read_songs(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def user_favorite_genres(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's most-played genres, ties kept."""
    return listeners.favorite_genres(_listened(spark, folder))


def avg_listen_time_per_song(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded mean seconds listened per played, catalogued song."""
    return song_ops.avg_listen_time(read_plays(spark, folder), read_songs(spark, folder))


def top_songs_this_week(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-played songs since Monday of the current week."""
    return song_ops.top_songs_this_week(read_plays(spark, folder), read_songs(spark, folder))


def sad_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners with more than 30% of their plays in Sad songs."""
    return listeners.mood_listeners(_listened(spark, folder))


def happy_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Up to three unheard Happy songs for each Sad-leaning listener.

    Written as CSV (a header-only file when nothing qualifies) and read back
    with its declared types.
    """
    recs = recommend.recommend_unheard(_listened(spark, folder), read_songs(spark, folder))
    path = job_folder(spark, "happy_recommendations")
    csv_files.write_csv(recs, path)
    return csv_files.read_csv(spark, path, recs.schema)


def loyalty_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Every listener's share of plays in their top genre."""
    return listeners.genre_loyalty(_listened(spark, folder))


def genre_loyalty_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners whose top-genre share is above 0.6."""
    return listeners.loyal_users(_listened(spark, folder))


def night_owl_users(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per listener between 00:00 and 04:59."""
    return listeners.night_owls(read_plays(spark, folder))


def recommendation_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of recommendations each recommended listener received."""
    recs = recommend.recommend_unheard(_listened(spark, folder), read_songs(spark, folder))
    return recommend.recommendation_counts(recs)


def user_total_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched plays per listener."""
    return listeners.user_total_plays(_listened(spark, folder))


def user_sad_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched plays of Sad songs per listener."""
    return listeners.user_mood_plays(_listened(spark, folder), "Sad")


def user_genre_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched plays per listener and genre."""
    return listeners.user_genre_plays(_listened(spark, folder))


def user_max_genre_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's largest per-genre play count."""
    return listeners.user_max_genre_plays(_listened(spark, folder))


def user_song_history(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (listener, song) pairs of enriched plays."""
    return listeners.user_song_history(_listened(spark, folder))


def happy_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog rows whose mood is exactly Happy."""
    return song_ops.mood_songs(read_songs(spark, folder), "Happy")


def unheard_happy_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Every Sad-leaning listener paired with every Happy catalog row they never played."""
    return recommend.unheard_mood_songs(_listened(spark, folder), read_songs(spark, folder))


def mood_share_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and share of plays per listener and mood."""
    return listeners.mood_share_by_user(_listened(spark, folder))


def user_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listener with volume, reach, night plays, favourite genre, loyalty and Sad share."""
    return report_aggregates.listener_profiles(read_plays(spark, folder), read_songs(spark, folder))


def weekly_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most-played songs of every Monday-to-Sunday week."""
    return song_ops.weekly_top_songs(read_plays(spark, folder), read_songs(spark, folder))


def song_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per-song plays, listeners, first and last play and seconds listened."""
    return song_ops.song_popularity(read_plays(spark, folder))


def listen_time_percentiles_by_song(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 90th percentile of seconds listened per song."""
    return song_ops.listen_time_percentiles(read_plays(spark, folder))


def rising_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs whose plays grew most into the last week of the log's span."""
    return song_ops.rising_songs(read_plays(spark, folder))


def song_discovery_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """New listeners per song and week of their first play."""
    return song_ops.song_discovery_by_week(read_plays(spark, folder))


def catalog_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the catalog's defects."""
    return quality.catalog_data_quality(read_songs(spark, folder))


def play_data_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the play log's defects."""
    return quality.play_data_quality(read_plays(spark, folder), read_songs(spark, folder))


def duplicate_play_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Play rows occurring more than once, with their number of copies."""
    return quality.duplicate_play_rows(read_plays(spark, folder))


def orphan_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Plays of song ids missing from the catalog, per song id."""
    return quality.orphan_plays(read_plays(spark, folder), read_songs(spark, folder))


def unplayed_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog songs no play names."""
    return quality.unplayed_songs(read_plays(spark, folder), read_songs(spark, folder))


def catalog_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog with canonical genre and mood spellings and conflicting ids flagged."""
    return catalog.normalize_catalog(read_songs(spark, folder))


def catalog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every song with its validity interval."""
    return catalog.catalog_history(read_songs(spark, folder), read_song_updates(spark, folder))


def enriched_logs_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each play joined to the version of its song valid when it was played."""
    history = catalog.catalog_history(read_songs(spark, folder), read_song_updates(spark, folder))
    return catalog.enrich_as_of(read_plays(spark, folder), history.checkpoint(eager=True))


def daily_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Daily plays, listeners, songs and seconds listened."""
    return activity.daily_plays(read_plays(spark, folder))


def hourly_listening_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Plays per listener and hour of day."""
    return activity.hourly_listening_profile(read_plays(spark, folder))


def rolling_active_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Daily and trailing seven-day distinct listeners."""
    return activity.rolling_active_listeners(read_plays(spark, folder))


def first_play_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly retention of listeners by the week of their first play."""
    return activity.first_play_cohort_retention(read_plays(spark, folder))


def plays_per_user_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Listeners per power-of-two bucket of their play count."""
    return activity.plays_per_user_histogram(read_plays(spark, folder))


def top_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred listeners with most plays."""
    return activity.top_listeners(read_plays(spark, folder))


def most_replayed_song(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's most-played song and their distinct songs."""
    return activity.most_replayed_song(read_plays(spark, folder))


def genre_hour_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Enriched plays per genre and hour of day, with the genre's share."""
    return genres.genre_hour_heatmap(read_plays(spark, folder), read_songs(spark, folder))


def genre_weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly plays per genre, share of the week and the week before."""
    return genres.genre_weekly_trend(read_plays(spark, folder), read_songs(spark, folder))


def weekly_favorite_genre(spark: SparkSession, folder: str) -> DataFrame:
    """Each listener's most-played genres in every week, ties kept."""
    weekly = read_plays(spark, folder).withColumn("timestamp", week_start("timestamp").cast("timestamp_ntz"))
    return genres.weekly_favorite_genre(enrich_ops.listened_songs(weekly, read_songs(spark, folder), also=("timestamp",)))


def artist_play_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per-artist plays, listeners and songs."""
    return artists.artist_play_stats(read_plays(spark, folder), read_songs(spark, folder))


def artist_royalty_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Each artist's monthly share of all plays and of every listener's own plays."""
    return artists.artist_royalty_shares(read_plays(spark, folder), read_songs(spark, folder))


def next_song_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    """The ten songs most often played right after each song."""
    return song_ops.next_song_suggestions(read_plays(spark, folder))


def recording_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Works with several versions in the catalog, and the plays of all of them."""
    return song_ops.recording_versions(read_songs(spark, folder), read_plays(spark, folder))


def artist_top_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Each artist's three most-played songs."""
    return artists.artist_top_songs(read_plays(spark, folder), read_songs(spark, folder))


def listening_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions split wherever more than 30 minutes pass between play starts."""
    return sessions.listening_sessions(read_plays(spark, folder))


def session_stats_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Per-listener session count, mean plays per session and longest session."""
    return sessions.session_stats_per_user(sessions.listening_sessions(read_plays(spark, folder)))


def approx_listeners_per_song(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listeners per song (HyperLogLog++)."""
    return approx.approx_listeners_per_song(read_plays(spark, folder))


def approx_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listeners per day (HyperLogLog++)."""
    return approx.approx_daily_listeners(read_plays(spark, folder))


def approx_distinct_songs_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct songs per listener (HyperLogLog++)."""
    return approx.approx_distinct_songs_per_user(read_plays(spark, folder))


def approx_duration_quantiles_by_song(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of seconds listened per song."""
    return approx.approx_duration_quantiles(read_plays(spark, folder))


def approx_heavy_hitter_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Songs holding at least 1% of all plays."""
    return approx.heavy_hitter_songs(read_plays(spark, folder))


def _store_classified(spark: SparkSession, classified: DataFrame, name: str, expected_rows: int | None) -> DataFrame:
    """Write judged lines partitioned by status, check they account for the input, return them."""
    path = job_folder(spark, name)
    classified.write.partitionBy("status").parquet(path)
    stored = spark.read.parquet(path)
    if expected_rows is not None:
        counted = stored.count()
        if counted != expected_rows:
            raise RuntimeError(f"{name}: {counted} judged lines for {expected_rows} input lines")
    return stored


def play_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed plays parsed from the play-file CSV lines.

    Every line is stored as valid, quarantined (with its reason) or skipped,
    partitioned by status; the three must add up to the input lines. Returns
    the valid plays.
    """
    lines = read_csv_lines(spark, folder)
    expected = lines.where(F.col("file").startswith(csv_lines.PLAY_PREFIX)).count()
    stored = _store_classified(spark, csv_lines.classify_play_lines(lines), "play_csv_ingest", expected)
    return csv_lines.valid_plays(stored)


def catalog_csv_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Typed catalog rows parsed from the catalog-file CSV lines, records spanning lines rebuilt.

    Every record is stored as valid or quarantined with its reason; returns
    the valid rows.
    """
    stored = _store_classified(spark, csv_lines.classify_song_records(read_csv_lines(spark, folder)),
                               "catalog_csv_ingest", None)
    return stored.where(F.col("status") == "valid").select("file", "line_no", *SONG_COLUMNS)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline counts of a report run."""
    return report.run_summary(read_plays(spark, folder), read_songs(spark, folder))


def sql_views(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the play log, catalog and enriched views, counted through SQL."""
    return views.view_row_counts(spark, read_plays(spark, folder), read_songs(spark, folder))


def listening_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the seven report folders under a fresh shared folder; return their read-back counts."""
    out_dir = job_folder(spark, "listening_report")
    plays, songs = read_plays(spark, folder), read_songs(spark, folder)
    return report.write_report(spark, plays, songs, out_dir)


def report_from_csv(spark: SparkSession, folder: str, out_dir: str | None = None, as_of: dt.date | str | None = None) -> DataFrame:
    """The whole report from exported CSV lines: plays from the files, songs from the catalog and the files.

    Bad play lines and catalog records are quarantined with their reasons, as
    both ingests do. ``out_dir`` defaults to a new shared folder; a rerun
    replaces its seven report folders. Returns their read-back counts.
    """
    plays = play_csv_ingest(spark, folder).select(*PLAYS_SCHEMA.names)
    songs = read_songs(spark, folder).unionByName(catalog_csv_ingest(spark, folder).select(*SONG_COLUMNS))
    return report.write_report(spark, plays, songs, out_dir or job_folder(spark, "report_from_csv"), as_of)


def catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Create a catalog table, merge the change feed into it and return its rows."""
    table = job_folder(spark, "catalog_table")
    updates = read_song_updates(spark, folder)
    catalog_table.create_catalog_table(spark, read_songs(spark, folder), table)
    catalog_table.merge_into_catalog_table(spark, table, updates, quarantine_path=table + "-quarantine")
    return catalog_table.read_catalog_table(spark, table)


def partitioned_play_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Plays archived as Parquet partitioned by play date; rows per date read back."""
    plays, path = read_plays(spark, folder), job_folder(spark, "play_archive")
    return archive.archive_plays(spark, plays, path)


def play_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Plays exported as CSV in the exchange layout and read back."""
    plays, path = read_plays(spark, folder), job_folder(spark, "play_export")
    return archive.export_plays_csv(spark, plays, path)


def synth_listening_logs(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded synthetic play log of default size over the catalog of ``folder``, ending with the log's span."""
    return synth.synth_logs(spark, read_songs(spark, folder), end="2026-04-27 00:00:00")


def song_co_listen_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of songs sharing at least ten listeners."""
    return colisten.co_listen_pairs(read_plays(spark, folder))


def similar_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Each song's ten most similar songs by Jaccard similarity of listeners."""
    return colisten.similar_songs(read_plays(spark, folder))


def artist_listener_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Each artist's five most overlapping artists by Jaccard similarity of listeners."""
    return colisten.artist_listener_overlap(_listened(spark, folder))


def song_co_listen_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of songs connected by shared listeners."""
    return colisten.song_co_listen_components(read_plays(spark, folder))


def als_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten unheard songs per listener from implicit-feedback ALS."""
    return learning.als_recommendations(read_plays(spark, folder), read_songs(spark, folder))


def listener_taste_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Listener taste segments from k-means over genre and mood shares."""
    return learning.listener_taste_clusters(spark, _listened(spark, folder))


def song_mood_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted moods of songs with a null or non-canonical mood, from own and partner apps' plays."""
    partners = read_table(spark, folder, "partner_plays")
    predictions, _ = learning.song_mood_classifier(read_plays(spark, folder), read_songs(spark, folder), partner_plays=partners)
    return predictions


def peak_concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The largest number of plays running at once in every hour, and when."""
    return concurrency.peak_concurrent_plays(read_plays(spark, folder))


def listener_recap(spark: SparkSession, folder: str) -> DataFrame:
    """Every listener's favourites, active days, longest streak and standing."""
    return recap.listener_recap(read_plays(spark, folder), read_songs(spark, folder))


def coordinated_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts that play the same songs at the same minutes as others, own and partner apps together."""
    return accounts.coordinated_accounts(read_all_plays(spark, folder))


def royalties_without_fraud(spark: SparkSession, folder: str) -> DataFrame:
    """Artists' monthly royalty shares with and without the plays of coordinated accounts, which a table keeps as evidence."""
    plays, songs = read_all_plays(spark, folder), read_songs(spark, folder)
    flagged = accounts.coordinated_accounts(plays).checkpoint(eager=True)
    path = job_folder(spark, "removed_plays")
    royalties.scripted_plays(plays, songs, flagged).write.parquet(path)
    return royalties.royalties_without_fraud(plays, songs, spark.read.parquet(path))


def genre_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected plays of every genre for each day of the log's last week, from the weeks before it."""
    return forecast.genre_demand_forecast(read_plays(spark, folder), read_songs(spark, folder))


def song_play_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Songs whose daily plays doubled or halved for good, own and partner apps together."""
    return changes.song_play_changes(read_all_plays(spark, folder))


def distinct_listeners_by_range(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listeners of every range of whole weeks in the log, from stored daily summaries."""
    path = job_folder(spark, "daily_listeners")
    reach.write_daily_listeners(read_plays(spark, folder), path)
    return reach.listeners_by_range(spark, path, reach.weekly_ranges(dt.date(2026, 3, 2), 8))


def play_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Ten thousand plays, longer ones likelier, with the seconds that each stands for."""
    return sampling.play_sample(read_plays(spark, folder))


def song_influence(spark: SparkSession, folder: str) -> DataFrame:
    """Every played song's share of a random walk over listeners' shared songs."""
    return influence.song_influence(read_plays(spark, folder))


def csv_scan_logs(spark: SparkSession, folder: str) -> DataFrame:
    """The play log written as CSV and scanned back with the declared schema."""
    path = job_folder(spark, "csv_scan_logs")
    csv_files.write_csv(read_plays(spark, folder), path)
    return csv_files.read_logs(spark, path)


def csv_scan_songs(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog written as CSV and scanned back with inferred types."""
    path = job_folder(spark, "csv_scan_songs")
    csv_files.write_csv(read_songs(spark, folder), path)
    return csv_files.read_songs(spark, path, infer=True)


def csv_sink_overwrite(spark: SparkSession, folder: str) -> DataFrame:
    """Favourite genres written over a folder that held other data, read back."""
    path = job_folder(spark, "csv_sink_overwrite")
    csv_files.write_csv(read_songs(spark, folder), path)
    result = listeners.favorite_genres(_listened(spark, folder))
    csv_files.write_csv(result, path)
    return csv_files.read_csv(spark, path, result.schema)


def empty_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations for a cohort no listener can join (share above 1), written and read back.

    Returns header, the header line of the written file, and row_count, its data rows.
    """
    path = job_folder(spark, "empty_recommendations")
    recs = recommend.recommend_unheard(_listened(spark, folder), read_songs(spark, folder), threshold=1.0)
    csv_files.write_csv(recs, path)
    text = spark.read.text(path)
    return text.agg(
        F.first(F.when(F.col("value").startswith("song_id"), F.col("value")), ignorenulls=True).alias("header"),
        F.count_if(~F.col("value").startswith("song_id")).alias("row_count"),
    )
