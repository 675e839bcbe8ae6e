"""Flattening landed API response pages into rows.

Each landed row is one response page with an ``items`` array.  Items are
exploded in place (a narrow, shuffle-free step); page copies are collapsed by
an aggregation that combines map-side, so a page landed many times costs one
row per map task before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _c(name: str) -> Column:
    return F.col(name)


def on_run_date(run_date: dt.date | str | None, ts: str = "fetched_at") -> Column:
    """Pages fetched on the UTC calendar day ``run_date`` (bare-column range, pushed to the scan)."""
    if run_date is None:
        return F.lit(True)
    day = dt.date.fromisoformat(run_date) if isinstance(run_date, str) else run_date
    start = F.lit(day).cast("timestamp_ntz")
    end = F.lit(day + dt.timedelta(days=1)).cast("timestamp_ntz")
    return (_c(ts) >= start) & (_c(ts) < end)


def whole_number(text: Column, field: str) -> Column:
    """Strict decimal text to bigint: fail the job on a missing or malformed value."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.cast("long")).otherwise(
        F.raise_error(F.concat(F.lit(f"channel item field {field} is missing or not a whole "
                                     "number: "), F.coalesce(text, F.lit("NULL")))))


def required(value: Column, field: str) -> Column:
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.lit(f"channel item lacks required field {field}")))


def channel_items(channel_pages: DataFrame, strict: bool = True) -> DataFrame:
    """One row per channel item.  With ``strict`` every field is required."""
    items = channel_pages.select("fetch_id", "fetched_at", F.explode("items").alias("it"))
    title = _c("it.snippet.title")
    subs = _c("it.statistics.subscriberCount")
    views = _c("it.statistics.viewCount")
    videos = _c("it.statistics.videoCount")
    uploads = _c("it.contentDetails.relatedPlaylists.uploads")
    cid = _c("it.id")
    if strict:
        cols = [required(title, "snippet.title").alias("channel_name"),
                whole_number(subs, "subscriberCount").alias("subscribers"),
                whole_number(views, "viewCount").alias("total_views"),
                whole_number(videos, "videoCount").alias("total_videos"),
                required(uploads, "uploads").alias("playlistId"),
                required(cid, "id").alias("channelId")]
    else:
        cols = [title.alias("channel_name"), subs.try_cast("long").alias("subscribers"),
                views.try_cast("long").alias("total_views"),
                videos.try_cast("long").alias("total_videos"),
                uploads.alias("playlistId"), cid.alias("channelId")]
    return items.select(*cols, "fetched_at", "fetch_id")


def parse_utc(text: Column) -> Column:
    """ISO-8601 text such as 2021-03-04T05:06:07Z as a UTC wall-clock timestamp; NULL if unreadable."""
    return F.try_to_timestamp(text).cast("timestamp_ntz")


def video_items(video_pages: DataFrame, with_position: bool = False,
                collapse_copies: bool = True) -> DataFrame:
    """One row per video item of the distinct pages; missing parts give NULLs.

    Page copies share their fetch id, so items are made unique on
    (fetch_id, position) after exploding and projecting: the shuffle that
    collapses copies carries only the fields a query reads, never whole pages.
    Callers whose next step ignores exact repeats (a max, a distinct, an
    anti-join) pass ``collapse_copies=False`` and skip that shuffle.
    """
    exploded = video_pages.select("fetch_id", "fetched_at", "landed_at",
                                  F.posexplode("items").alias("pos", "it"))
    cols = [
        _c("it.id").alias("video_id"),
        _c("it.snippet.title").alias("title"),
        _c("it.snippet.tags").alias("tags"),
        parse_utc(_c("it.snippet.publishedAt")).alias("publishedAt"),
        _c("it.snippet.channelId").alias("channelId"),
        _c("it.snippet.channelTitle").alias("channelTitle"),
        _c("it.statistics.viewCount").try_cast("long").alias("viewCount"),
        _c("it.statistics.likeCount").try_cast("long").alias("likeCount"),
        _c("it.statistics.commentCount").try_cast("long").alias("commentCount"),
        _c("it.contentDetails.duration").alias("duration"),
        "fetched_at", "fetch_id", "landed_at", (_c("pos") + 1).cast("int").alias("item_pos"),
    ]
    items = exploded.select(*cols)
    if collapse_copies:
        items = items.dropDuplicates(["fetch_id", "item_pos"])
    if not with_position:
        items = items.drop("fetch_id", "landed_at", "item_pos")
    return items


def distinct_playlist_pages(playlist_pages: DataFrame) -> DataFrame:
    """One page per (playlist_id, page_token), NULL tokens equal; the smallest fetch_id wins."""
    cols = [c for c in playlist_pages.columns if c not in ("playlist_id", "page_token")]
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col("fetch_id"))
    return (playlist_pages.groupBy("playlist_id", "page_token").agg(best.alias("p"))
            .select("playlist_id", "page_token", "p.*"))


def playlist_entries(playlist_pages: DataFrame, with_position: bool = False) -> DataFrame:
    """One row per playlist item: (playlist_id, video_id), optionally with page and index."""
    exploded = playlist_pages.select(
        "playlist_id", "fetch_id", F.posexplode("items").alias("idx", "it"))
    cols = ["playlist_id", _c("it.contentDetails.videoId").alias("video_id")]
    if with_position:
        cols += ["fetch_id", "idx"]
    return exploded.select(*cols)


def tags_text(tags: Column) -> Column:
    """A tag list rendered as JSON text; NULL when absent."""
    return F.when(tags.isNotNull(), F.to_json(tags))
