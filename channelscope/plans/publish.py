"""Publishing jobs: reports from the clean part of a raw table, and the whole dashboard as one table."""

from __future__ import annotations

import inspect
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from channelscope.functions.calendar import month_start
from channelscope.functions.measures import ratio_of_sums
from channelscope.operators import cleaning, dashboard, reports
from channelscope.operators.ingest import exclude_videos
from channelscope.operators.marts import Marts, with_channels
from channelscope.operators.quality import assert_passed
from channelscope.plans.refresh import monthly_marts, refresh, store_marts, stored_marts
from channelscope.schemas import RAW_NAMES
from channelscope.sources.store import TableStore

#: Every dashboard card with the job that computes it alone.
CARDS = {
    "report_avg_engagement_rate": reports.avg_engagement_rate,
    "report_avg_video_duration": reports.avg_video_duration,
    "dash_monthly_engagement": dashboard.monthly_engagement_since,
    "dash_monthly_views": dashboard.monthly_views_since,
    "dash_duration_buckets": dashboard.duration_bucket_stats,
    "dash_avg_videos_per_month": dashboard.avg_videos_per_month,
    "dash_avg_monthly_revenue": dashboard.avg_monthly_revenue,
    "dash_monthly_revenue": dashboard.monthly_revenue,
    "dash_yearly_revenue": dashboard.yearly_revenue,
    "dash_highest_engagement": dashboard.highest_engagement,
    "dash_top_engaging_videos": dashboard.top_engaging,
    "dash_top_viewed_videos": dashboard.top_viewed,
    "dash_subscribers_vs_views": dashboard.subscribers_vs_views,
    "dash_views_to_subscribers": dashboard.views_to_subscribers,
}
#: Columns that say what a card's numbers are about.
LABELS = ("month", "year", "duration_category", "rank")


def publish_clean(store: TableStore, raw: DataFrame, excluded: DataFrame | None = None, one_row_per_video: bool = False) -> DataFrame:
    """Set aside rows that break the marts' keys, then refresh marts, checks and reports from the others.

    Rows of ``excluded`` videos are set aside too.  ``one_row_per_video`` says that ``raw``, a
    stored table, has no video twice, so its rows need not be compared.  All tables of the clean part live
    in a store of their own, so marts of the whole raw table stay as they are.
    Returns the monthly figures of each channel.
    """
    store = store.within("clean")
    rows = raw if excluded is None else exclude_videos(raw, excluded)
    checked = cleaning.checked_rows(rows, one_row_per_video)
    if not one_row_per_video:  # comparing the rows costs more than storing the outcome
        store.replace(checked, "staging", "checked_rows")
        checked = store.read("staging", "checked_rows")
    aside = cleaning.set_aside(checked)
    if excluded is not None:
        aside = aside.unionByName(raw.join(excluded, "video_id", "left_semi").select(*RAW_NAMES, F.lit("excluded").alias("reason")))
    store.replace(aside, "quarantine", "raw_rows")
    store.replace(cleaning.clean_rows(checked), "raw", "video_raw")
    assert_passed(refresh(store, store.read("raw", "video_raw"), one_row_per_video=True).collect())
    return channel_months(monthly_marts(store))


def channel_months(marts: Marts) -> DataFrame:
    """Videos, views and engagement per channel and month, from facts summed by month."""
    totals = marts.metrics.groupBy("channel_id", month_start("date_id").alias("month")).agg(
        F.sum("videos").alias("videos"), F.sum("view_count").alias("total_monthly_views"),
        F.sum("like_count").alias("likes"), F.sum("comment_count").alias("comments"))
    return with_channels(totals, marts, "channel_name").select(
        "channel_id", "month", "channel_name", "videos", "total_monthly_views",
        F.coalesce(ratio_of_sums("likes", "comments", "total_monthly_views"), F.lit(0.0)).alias("engagement_rate_by_views"))


def card_rows(name: str, marts: Marts, **parameters) -> DataFrame:
    """A card as (card, channel, label, measure, value) rows; it takes those ``parameters`` that it has."""
    compute = CARDS[name]
    own = {key: value for key, value in parameters.items() if key in inspect.signature(compute).parameters}
    card = compute(marts, **own)
    measures = [f.name for f in card.schema if isinstance(f.dataType, NumericType) and f.name not in LABELS]
    label = next((F.col(c).cast("string") for c in LABELS if c in card.columns), F.lit(None).cast("string"))
    channel = "channel_name" if "channel_name" in card.columns else "channel_id"
    wide = card.select(F.lit(name).alias("card"), F.col(channel).alias("channel"), label.alias("label"),
                       *[F.col(c).cast("double").alias(c) for c in measures])
    return wide.unpivot(["card", "channel", "label"], measures, "measure", "value")


def serve_dashboard(store: TableStore, **parameters) -> DataFrame:
    """All cards from the stored marts, stored as the finished dashboard; the raw table is not read."""
    known = {key for compute in CARDS.values() for key in list(inspect.signature(compute).parameters)[1:]}
    if unknown := parameters.keys() - known:
        raise ValueError(f"no card has the parameters {sorted(unknown)}; there are {sorted(known)}")
    marts = stored_marts(store)
    cards = reduce(DataFrame.unionByName, [card_rows(name, marts, **parameters) for name in CARDS])
    store.replace(cards, "dashboard", "cards")
    return store.read("dashboard", "cards")


def publish_dashboard(store: TableStore, raw: DataFrame, **parameters) -> DataFrame:
    """Store the marts of ``raw``, replacing old ones, and serve the dashboard from them."""
    store_marts(store, raw)
    return serve_dashboard(store, **parameters)
