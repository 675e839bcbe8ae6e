"""Runnable jobs: each takes a session and a warehouse folder and returns a DataFrame.

The folder holds the landed tables as ``<name>.parquet``.  Each job reads
what it needs with declared schemas and builds the marts lazily where needed.
Query jobs return the lazy result.  Jobs that store tables (extract, stage,
refresh, upsert, validation quarantines, streams, predictions) run their
writes into the warehouse first and return the stored table read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope.operators import (
    activity, changes, dashboard, fetch_plan, history, ingest, marts, modeling, quality, reports, tags,
)
from channelscope.plans import extract, publish, refresh
from channelscope.plans.growing_raw import GrowingRaw
from channelscope.plans.history import MonthlyFigures, RunSnapshots, VideoHistory
from channelscope.plans.warehouse import default_warehouse
from channelscope.session import use_utc
from channelscope.sources import pages
from channelscope.sources.tables import load, raw_table, table_path
from channelscope.streaming import channel_runs, video_stats, view_surges

RUN_DATE = dt.date(2024, 12, 18)


def _marts(spark: SparkSession, folder: str, full_iso: bool = False) -> marts.Marts:
    use_utc(spark)
    return marts.build_marts(raw_table(spark, folder), full_iso=full_iso)


# ---- marts -----------------------------------------------------------------

def mart_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Channel dimension: distinct (id, name, subscribers, views, video count) rows of the raw
    table.
    """
    return _marts(spark, folder).channel


def mart_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Video dimension: distinct (id, title, tags, duration) rows with the reporting reading of
    durations.
    """
    return _marts(spark, folder).videos


def mart_videos_full_iso(spark: SparkSession, folder: str) -> DataFrame:
    """Video dimension with durations read in full: days, hours, minutes and seconds."""
    return _marts(spark, folder, full_iso=True).videos


def mart_date(spark: SparkSession, folder: str) -> DataFrame:
    """Date dimension: one row per distinct publish timestamp with UTC calendar attributes."""
    return _marts(spark, folder).date


def mart_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Metrics fact: one row per raw row with its keys and zero-filled counters."""
    return _marts(spark, folder).metrics


# ---- stored reports --------------------------------------------------------

def report_avg_engagement_rate(spark: SparkSession, folder: str,
                               since=reports.DEFAULT_SINCE, as_of=reports.DEFAULT_AS_OF) -> DataFrame:
    """Per channel, the mean per-video engagement rate (0 without views), 2019 to the last closed
    month.
    """
    return reports.avg_engagement_rate(_marts(spark, folder), since=since, as_of=as_of)


def report_avg_video_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, summed views, likes and comments, joined rows and mean duration in minutes."""
    return reports.avg_video_duration(_marts(spark, folder))


def report_monthly_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and publish month, summed likes plus comments over summed views."""
    return reports.monthly_engagement(_marts(spark, folder))


def report_monthly_views(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and publish month, summed lifetime views of the videos published then."""
    return reports.monthly_views(_marts(spark, folder))


# ---- dashboard -------------------------------------------------------------

def dash_monthly_engagement(spark: SparkSession, folder: str,
                            since=reports.DEFAULT_SINCE) -> DataFrame:
    """Monthly engagement by channel for videos published from 2019-01-01."""
    return dashboard.monthly_engagement_since(_marts(spark, folder), since=since)


def dash_monthly_views(spark: SparkSession, folder: str,
                       since=reports.DEFAULT_SINCE) -> DataFrame:
    """Monthly views by channel for videos published from 2019-01-01."""
    return dashboard.monthly_views_since(_marts(spark, folder), since=since)


def weekly_engagement_dashboard(spark: SparkSession, folder: str,
                                since=reports.DEFAULT_SINCE) -> DataFrame:
    """Engagement by channel and Sunday-based week for videos published from ``since`` on."""
    return reports.weekly_engagement(_marts(spark, folder), since=since)


def dash_duration_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and Short/Medium/Long bucket: videos, summed and mean views, likes, comments."""
    return dashboard.duration_bucket_stats(_marts(spark, folder))


def dash_avg_videos_per_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, mean uploads over the months with at least one upload."""
    return dashboard.avg_videos_per_month(_marts(spark, folder))


def dash_avg_monthly_revenue(spark: SparkSession, folder: str,
                             channel_ids=None, since=reports.DEFAULT_SINCE,
                             as_of=reports.DEFAULT_AS_OF, cpm: float = dashboard.DEFAULT_CPM,
                             fx: float = dashboard.DEFAULT_FX) -> DataFrame:
    """Per channel name, mean estimated revenue of closed months since 2019 with uploads."""
    return dashboard.avg_monthly_revenue(_marts(spark, folder), channel_ids, since, as_of, cpm, fx)


def dash_monthly_revenue(spark: SparkSession, folder: str,
                         channel_ids=None, since=reports.DEFAULT_SINCE,
                         as_of=reports.DEFAULT_AS_OF, cpm: float = dashboard.DEFAULT_CPM,
                         fx: float = dashboard.DEFAULT_FX) -> DataFrame:
    """Per channel id and closed month since 2019, summed views, CPM and estimated revenue."""
    return dashboard.monthly_revenue(_marts(spark, folder), channel_ids, since, as_of, cpm, fx)


def dash_yearly_revenue(spark: SparkSession, folder: str,
                        channel_ids=None, since=reports.DEFAULT_SINCE,
                        as_of=reports.DEFAULT_AS_OF, cpm: float = dashboard.DEFAULT_CPM,
                        fx: float = dashboard.DEFAULT_FX) -> DataFrame:
    """Per channel id and year, summed views of closed months since 2019 and estimated revenue."""
    return dashboard.yearly_revenue(_marts(spark, folder), channel_ids, since, as_of, cpm, fx)


def dash_highest_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, the highest per-video engagement rate (0 without views)."""
    return dashboard.highest_engagement(_marts(spark, folder))


def dash_top_engaging_videos(spark: SparkSession, folder: str, channel_names=None,
                             k: int = 3) -> DataFrame:
    """The three most engaging videos of each channel name (rate undefined without views)."""
    return dashboard.top_engaging(_marts(spark, folder), channel_names, k)


def dash_top_viewed_videos(spark: SparkSession, folder: str, channel_names=None,
                           k: int = 3) -> DataFrame:
    """The three most viewed videos longer than a minute of each channel name."""
    return dashboard.top_viewed(_marts(spark, folder), channel_names, k)


def dash_subscribers_vs_views(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel version's reported subscribers and videos beside summed counters."""
    return dashboard.subscribers_vs_views(_marts(spark, folder))


def dash_views_to_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, summed views over reported subscribers, rounded to one decimal."""
    return dashboard.views_to_subscribers(_marts(spark, folder))


# ---- checks ----------------------------------------------------------------

def dq_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys that occur in more than one row, with their row counts."""
    return quality.unique(_marts(spark, folder))


def dq_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Per dimension, the number of rows with a NULL key."""
    return quality.not_null(_marts(spark, folder))


def dq_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Fact keys with no dimension row, with the number of fact rows per key."""
    return quality.relationships(_marts(spark, folder))


def dq_suite(spark: SparkSession, folder: str) -> DataFrame:
    """The nine key checks of the marts, one row per check with its failures."""
    return quality.suite(_marts(spark, folder))


def validate_raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """Expectation results, stored with the run time and a run-failed flag, then read back."""
    use_utc(spark)
    store = default_warehouse(spark, folder)
    results = quality.raw_expectations(raw_table(spark, folder))
    # Seven result rows: one window over all of them flags the run.
    stamped = results.select(
        "*", F.current_timestamp().alias("checked_at"),
        (F.max("failures").over(Window.partitionBy(F.lit(1))) > 0).alias("run_failed"))
    store.replace(stamped.coalesce(1), "checks", "raw_expectations")
    return store.read("checks", "raw_expectations").select("expectation", "failures")


def duplicate_video_report(spark: SparkSession, folder: str) -> DataFrame:
    """Video ids in several raw rows: rows, distinct versions and the columns that differ."""
    return quality.duplicate_videos(raw_table(spark, folder))


def orphan_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Channels on raw rows whose channel figures are missing, with row and video counts."""
    return quality.orphan_channel_rows(raw_table(spark, folder))


def reconcile_report_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, how far the monthly report is from counting each video once, and why."""
    return quality.reconciled_totals(raw_table(spark, folder))


# ---- ingestion -------------------------------------------------------------

def ingest_channel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One row per channel item of the landed lookup pages; fails on a missing field."""
    return pages.channel_items(load(spark, folder, "channel_pages")).drop("fetch_id")


def ingest_playlist_video_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every video id listed in the known channels' uploads playlists, repeats kept."""
    channels = pages.channel_items(load(spark, folder, "channel_pages"), strict=False)
    return ingest.playlist_video_ids(load(spark, folder, "playlist_pages"), channels)


def ingest_id_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Each playlist's ids in listing order, in comma-joined lookup batches of 50."""
    channels = pages.channel_items(load(spark, folder, "channel_pages"), strict=False)
    return ingest.id_batches(load(spark, folder, "playlist_pages"), channels)


def ingest_video_details(spark: SparkSession, folder: str) -> DataFrame:
    """One row per video item of the distinct detail pages; missing parts become NULL."""
    use_utc(spark)
    return pages.video_items(load(spark, folder, "video_pages"))


def join_lookup_semi(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    """The run's detail items whose id is listed in the run's uploads playlists."""
    use_utc(spark)
    channels = pages.channel_items(load(spark, folder, "channel_pages"), strict=False)
    listed = ingest.playlist_video_ids(
        load(spark, folder, "playlist_pages").where(pages.on_run_date(run_date)), channels)
    details = pages.video_items(load(spark, folder, "video_pages").where(
        pages.on_run_date(run_date)))
    return ingest.listed_videos(details, listed)


def filter_exclude_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows whose id is not on the exclusion list; NULL ids are kept."""
    return ingest.exclude_videos(raw_table(spark, folder), load(spark, folder, "excluded_videos"))


def resolve_playlist_page_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Chain and position of every distinct playlist page, following page tokens."""
    return ingest.resolve_chains(load(spark, folder, "playlist_pages")).select(
        "fetch_id", "playlist_id", "chain_start", "position")


def playlist_detail_gaps(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    """Listed ids without a detail item and detail items whose id was not listed."""
    return ingest.detail_gaps(load(spark, folder, "playlist_pages"),
                              load(spark, folder, "video_pages"), run_date)


def validate_video_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Each failing detail item with the first rule it breaks.

    All items are stored with their outcome in one table, from which the failing
    ones are put into the quarantine layer; these are returned.
    """
    use_utc(spark)
    store = default_warehouse(spark, folder)
    store.replace(ingest.checked_items(load(spark, folder, "video_pages")), "staging", "checked_video_items")
    checked = store.read("staging", "checked_video_items")
    store.replace(checked.where(F.col("rule").isNotNull()), "quarantine", "video_items")
    return store.read("quarantine", "video_items").select("fetch_id", "item_pos", "video_id",
                                                          "rule")


def plan_incremental_fetch(spark: SparkSession, folder: str, run_date=RUN_DATE, max_age: str = "7 days") -> DataFrame:
    """Listed videos that the next run should ask for, with the reason; their request batches are stored too."""
    use_utc(spark)
    store = default_warehouse(spark, folder)
    store.replace(fetch_plan.videos_to_fetch(load(spark, folder, "playlist_pages"), load(spark, folder, "video_pages"), raw_table(spark, folder),
                                             load(spark, folder, "excluded_videos"), run_date, max_age), "plans", "videos_to_fetch")
    planned = store.read("plans", "videos_to_fetch")
    store.replace(fetch_plan.request_batches(planned), "plans", "request_batches")
    return planned


# ---- stored-table jobs -----------------------------------------------------

def extract_raw_table(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    """Build the run's 15-column raw table from landed pages and replace the stored one."""
    use_utc(spark)
    return extract.extract_raw(spark, folder, default_warehouse(spark, folder), run_date)


def resume_extract_after_stop(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    """The extract rerun after a stop: a new attempt commits one complete version."""
    return extract_raw_table(spark, folder, run_date)


def stage_raw_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the raw table as CSV, reload it typed and make it the stored raw table."""
    use_utc(spark)
    return extract.stage_roundtrip(default_warehouse(spark, folder), raw_table(spark, folder))


def refresh_marts_and_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Store the marts, run the nine checks, store the reports only if all pass."""
    use_utc(spark)
    return refresh.refresh(default_warehouse(spark, folder), raw_table(spark, folder))


def daily_refresh_end_to_end(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    """Extract the run's raw table, stage it as CSV, rebuild marts, check, then reports."""
    use_utc(spark)
    store = default_warehouse(spark, folder)
    raw = extract.extract_raw(spark, folder, store, run_date)
    return refresh.refresh(store, raw)


def publish_reports_after_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Set aside raw rows that break the marts' keys, then store marts, checks and reports of the rest.

    Returns videos, views and engagement per channel and publish month.
    """
    use_utc(spark)
    return publish.publish_clean(default_warehouse(spark, folder), raw_table(spark, folder))


def daily_incremental_publish(spark: SparkSession, folder: str, run_date=None) -> DataFrame:
    """Merge one fetch run (by default all that have landed) into the stored raw table and publish its clean part.

    Excluded videos and rows that break the marts' keys are set aside.  Returns
    videos, views and engagement per channel and publish month.
    """
    use_utc(spark)
    store = default_warehouse(spark, folder).within("daily")
    growing, channel_pages = GrowingRaw(store), load(spark, folder, "channel_pages")
    growing.start(raw_table(spark, folder), channel_pages)
    growing.apply(load(spark, folder, "video_pages").where(pages.on_run_date(run_date)), channel_pages.where(pages.on_run_date(run_date)))
    store.replace(growing.table(), "raw", "video_raw")
    return publish.publish_clean(store, store.read("raw", "video_raw"), load(spark, folder, "excluded_videos"), one_row_per_video=True)


def publish_dashboard(spark: SparkSession, folder: str, channel_ids=None, channel_names=None,
                      since=reports.DEFAULT_SINCE, as_of=reports.DEFAULT_AS_OF, cpm: float = dashboard.DEFAULT_CPM,
                      fx: float = dashboard.DEFAULT_FX, k: int = 3, rebuild: bool = True) -> DataFrame:
    """All dashboard cards as one table, from marts that are stored once.

    With ``rebuild=False`` the cards come from the marts of an earlier run.
    """
    use_utc(spark)
    store = default_warehouse(spark, folder)
    parameters = {"channel_ids": channel_ids, "channel_names": channel_names, "since": since, "as_of": as_of,
                  "cpm": cpm, "fx": fx, "k": k}
    if rebuild:
        return publish.publish_dashboard(store, raw_table(spark, folder), **parameters)
    return publish.serve_dashboard(store, **parameters)


# ---- histories -------------------------------------------------------------

def video_dimension_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every title and duration that a video has had, with the time each was valid."""
    use_utc(spark)
    stored = VideoHistory(default_warehouse(spark, folder))
    stored.start(history.loaded_observations(raw_table(spark, folder)))
    stored.add(history.fetched_observations(load(spark, folder, "video_pages")))
    return stored.table()


def backfill_run_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots of what was known after each run, and the views each channel gained from run to run."""
    use_utc(spark)
    snapshots = RunSnapshots(default_warehouse(spark, folder))
    return snapshots.gains(snapshots.backfill(history.observations(raw_table(spark, folder), load(spark, folder, "video_pages"))))


def refresh_changed_months(spark: SparkSession, folder: str, run_date=dt.date(2024, 12, 8)) -> DataFrame:
    """The channel months whose stored figures a fetch run changed, with the figures after it."""
    use_utc(spark)
    figures = MonthlyFigures(default_warehouse(spark, folder))
    figures.start(history.loaded_observations(raw_table(spark, folder)))
    return figures.apply(history.fetched_observations(load(spark, folder, "video_pages").where(pages.on_run_date(run_date))))


def monthly_report_as_of_run(spark: SparkSession, folder: str, as_of=dt.date(2024, 12, 13)) -> DataFrame:
    """The monthly report as it read after a run, with the views, titles and channel names of that time."""
    use_utc(spark)
    seen = history.observations(raw_table(spark, folder), load(spark, folder, "video_pages"))
    return history.monthly_report_as_of(seen, load(spark, folder, "channel_pages"), as_of)


# ---- activity and audience -------------------------------------------------

def weekly_views_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and Sunday-starting week: uploads, summed counters and engagement."""
    use_utc(spark)
    return activity.weekly_views(raw_table(spark, folder))


def views_by_day_of_week(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and publish weekday: uploads, mean views and engagement."""
    use_utc(spark)
    return activity.views_by_day_of_week(raw_table(spark, folder))


def views_by_publish_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and UTC publish hour: uploads, mean views and engagement."""
    use_utc(spark)
    return activity.views_by_publish_hour(raw_table(spark, folder))


def channel_upload_cadence(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: uploads, first and last publish time, mean and longest gap in days."""
    use_utc(spark)
    return activity.upload_cadence(raw_table(spark, folder))


def channel_upload_bursts(spark: SparkSession, folder: str, gap: str = "24 hours") -> DataFrame:
    """Each channel's uploads in bursts separated by pauses of more than ``gap``, with their views."""
    use_utc(spark)
    return activity.upload_bursts(raw_table(spark, folder), gap)


def monthly_views_change(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and month (gaps filled with 0): views and the change from the month before."""
    use_utc(spark)
    return activity.monthly_views_change(raw_table(spark, folder))


def cumulative_views_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and publish month: monthly views and the running total."""
    use_utc(spark)
    return activity.cumulative_views(raw_table(spark, folder))


def channel_share_of_monthly_views(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and channel: views, the month's total, the share and the rank."""
    use_utc(spark)
    return activity.channel_share_of_month(raw_table(spark, folder))


def duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and whole-minute duration bin (capped at 180): distinct videos."""
    return activity.duration_histogram(raw_table(spark, folder))


def engagement_rank_within_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Each video's engagement rate and percentile rank within its channel."""
    return activity.engagement_rank(raw_table(spark, folder))


def detect_view_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Videos whose log views lie more than three deviations from their channel's mean."""
    return activity.view_anomalies(raw_table(spark, folder))


def approx_view_quantiles_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel: videos and approximate median, 90th and 99th percentile views."""
    return activity.view_quantiles(raw_table(spark, folder))


def sample_videos_per_channel(spark: SparkSession, folder: str, fraction: float = 0.01,
                              seed: int = 7) -> DataFrame:
    """A repeatable sample of about ``fraction`` of each channel's raw rows."""
    return activity.stratified_sample(raw_table(spark, folder), fraction, seed)


# ---- tags ------------------------------------------------------------------

def tag_usage_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and normalised tag: distinct videos and their summed views."""
    return tags.tag_usage(load(spark, folder, "video_pages"))


def top_tags_by_views(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, the ten tags whose videos gathered the most views."""
    return tags.top_tags(load(spark, folder, "video_pages"))


def approx_distinct_tags_per_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, the number of distinct tags in use."""
    return tags.distinct_tags(load(spark, folder, "video_pages"))


def approx_top_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags carried by more than about 1% of the tagged videos, with their video counts."""
    return tags.widely_used_tags(load(spark, folder, "video_pages"))


def related_tags(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Per tag, the tags that most often accompany it on the same videos."""
    return tags.related_tags(load(spark, folder, "video_pages"), k)


# ---- changes -----------------------------------------------------------------

def capture_channel_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per lookup run, channels that appeared, vanished or changed since the previous run."""
    use_utc(spark)
    return changes.channel_changes(load(spark, folder, "channel_pages"))


def channel_subscriber_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and lookup run: figures and the change since its previous run."""
    use_utc(spark)
    return changes.subscriber_growth(load(spark, folder, "channel_pages"))


def capture_video_changes(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    """Videos added, removed, or changed in title or duration since the raw table."""
    use_utc(spark)
    return changes.video_changes(raw_table(spark, folder), load(spark, folder, "video_pages"),
                                 run_date)


def explain_view_changes(spark: SparkSession, folder: str, run_date=RUN_DATE) -> DataFrame:
    """Per channel, how known, added and removed videos moved its views between the raw table and a run."""
    use_utc(spark)
    return changes.explained_views(raw_table(spark, folder), load(spark, folder, "video_pages"), run_date)


def video_view_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Per video fetched more than once, views gained per day between first and last fetch."""
    use_utc(spark)
    return changes.view_velocity(load(spark, folder, "video_pages"))


def incremental_raw_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """All landed detail pages merged into the raw table, which stays as it was until the merge is complete."""
    use_utc(spark)
    store = default_warehouse(spark, folder)
    store.replace(changes.upsert_raw(raw_table(spark, folder), load(spark, folder, "video_pages"), load(spark, folder, "channel_pages")),
                  extract.RAW_LAYER, extract.RAW_TABLE)
    return store.read(extract.RAW_LAYER, extract.RAW_TABLE)


# ---- streaming -------------------------------------------------------------

def stream_latest_video_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed newest counters per video, unaffected by late pages."""
    use_utc(spark)
    sink = video_stats.run_latest_stats(spark, table_path(folder, "video_pages"), default_warehouse(spark, folder),
                                        "latest_video_stats")
    return sink.state().select("video_id", "channel_id", "view_count", "like_count",
                               "comment_count", "fetched_at")


def stream_monthly_views_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed views per channel and publish month, re-fetches replacing."""
    use_utc(spark)
    sink = video_stats.run_latest_stats(spark, table_path(folder, "video_pages"), default_warehouse(spark, folder),
                                        "monthly_views_by_channel")
    return sink.monthly().select("channel_id", "month", "total_views", "videos")


def stream_late_pages_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed on-time page, item and requested-id counts per fetch hour."""
    use_utc(spark)
    sink = video_stats.run_hourly_pages(spark, table_path(folder, "video_pages"), default_warehouse(spark, folder),
                                        "late_pages_hourly")
    return sink.table()


def stream_channel_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed new, gone and changed channels of every run since the run before it."""
    use_utc(spark)
    sink = channel_runs.run_channel_changes(spark, table_path(folder, "channel_pages"), default_warehouse(spark, folder),
                                            "channel_changes")
    return sink.table()


def stream_view_surges(spark: SparkSession, folder: str, factor: float = 2.0) -> DataFrame:
    """Streamed alerts for videos whose views grew at least ``factor`` times since the fetch before."""
    use_utc(spark)
    loaded = history.loaded_observations(raw_table(spark, folder)).where(F.col("view_count").isNotNull()).select(
        "video_id", F.col("seen_at").alias("fetched_at"), F.col("view_count").alias("views"))
    return view_surges.run_view_surges(spark, table_path(folder, "video_pages"), loaded, default_warehouse(spark, folder),
                                       f"view_surges_{factor}", factor).table()


# ---- models ----------------------------------------------------------------

def predict_video_views(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions for recent videos; model and baseline errors are stored beside them."""
    use_utc(spark)
    store = default_warehouse(spark, folder)
    predictions, errors = modeling.predict_views(raw_table(spark, folder))
    store.replace(predictions, "models", "predicted_log_views")
    store.replace(errors.coalesce(1), "models", "predicted_log_views_errors")
    return store.read("models", "predicted_log_views")


def forecast_monthly_views(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel, forecast views of videos published in each of the next three months."""
    use_utc(spark)
    return modeling.forecast_monthly_views(raw_table(spark, folder))


def cluster_channels_by_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Channels grouped by cadence, duration, engagement, audience and tag profile."""
    use_utc(spark)
    return modeling.channel_profiles(raw_table(spark, folder), load(spark, folder, "video_pages"))
