"""A raw table that takes one fetch run after another.

Per video, the newest fetched item counts, or its greatest loaded row if it was
never fetched; per channel, the newest lookup.  Only the greater of two states ever
replaces the other, so runs can be applied in any order, repeated, or stopped and
started again, and no run's pages are read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.operators.cleaning import CHANNEL_ORDER, PUBLISH_REPORTS_AFTER_QUARANTINE_SQL, VIDEO_ORDER
from channelscope.schemas import RAW_NAMES
from channelscope.sources.keyed import KeyedTable
from channelscope.sources.pages import channel_items, tags_text, video_items
from channelscope.sources.store import TableStore


class GrowingRaw:
    def __init__(self, store: TableStore):
        self.videos = KeyedTable(store, "raw", "video_states", ["video_id"])
        self.channels = KeyedTable(store, "raw", "channel_states", ["channelId"])

    @staticmethod
    def _videos(rows: DataFrame) -> DataFrame:
        rest = [c for c in RAW_NAMES if c not in (*VIDEO_ORDER, "video_id")]
        return rows.where(F.col("video_id").isNotNull()).groupBy("video_id").agg(
            F.max(F.struct("fetched_at", *VIDEO_ORDER, *rest)).alias("state"))

    @staticmethod
    def _channels(channel_pages: DataFrame) -> DataFrame:
        items = channel_items(channel_pages, strict=False)
        return items.where(F.col("channelId").isNotNull()).groupBy("channelId").agg(
            F.max(F.struct("fetched_at", *CHANNEL_ORDER, "playlistId")).alias("state"))

    def start(self, raw: DataFrame, channel_pages: DataFrame) -> None:
        """Begin with a loaded raw table, unless there is one already; ``channel_pages`` only gives the columns."""
        if not (self.videos.exists() and self.channels.exists()):
            self.videos.replace(self._videos(raw.withColumn("fetched_at", F.lit(None).cast("timestamp_ntz"))))
            self.channels.replace(self._channels(channel_pages.limit(0)))

    def apply(self, video_pages: DataFrame, channel_pages: DataFrame) -> None:
        """Merge the pages of one or more runs."""
        items = video_items(video_pages, collapse_copies=False).withColumn("tags", tags_text(F.col("tags")))
        columns = dict(self.videos.read().select("state.*").dtypes)
        missing = {c: F.lit(None).cast(columns[c]) for c in RAW_NAMES if c not in items.columns}
        self.videos.raise_to(self._videos(items.withColumns(missing)), "state")
        self.channels.raise_to(self._channels(channel_pages), "state")

    def table(self) -> DataFrame:
        """One raw row per video; fetched videos have the newest figures of their channel."""
        rows = self.videos.read().select("video_id", "state.*")
        channels = self.channels.read().select(F.col("channelId").alias("looked_up"), F.col("state").alias("channel"))
        fetched = F.col("fetched_at").isNotNull()
        figures = {c: F.when(fetched, F.col(f"channel.{c}")).otherwise(F.col(c)).alias(c) for c in (*CHANNEL_ORDER, "playlistId")}
        return rows.join(channels, fetched & (F.col("channelId") == F.col("looked_up")), "left").select(
            [figures.get(c, F.col(c)) for c in RAW_NAMES])


# Reference SQL (DuckDB) over the landed tables: all runs merged, then published as a clean raw table is.
DAILY_INCREMENTAL_PUBLISH_SQL = """
WITH items AS (SELECT fetched_at, unnest(items) AS it FROM video_pages),
fetched AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY fetched_at DESC, viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
    commentCount DESC NULLS LAST, publishedAt DESC NULLS LAST, channelId DESC NULLS LAST) AS k
  FROM (SELECT fetched_at, it.id AS video_id, it.snippet.title AS title, CAST(it.snippet.tags AS VARCHAR) AS tags,
      TRY_CAST(rtrim(it.snippet.publishedAt, 'Z') AS TIMESTAMP) AS publishedAt, it.snippet.channelId AS channelId,
      TRY_CAST(it.statistics.viewCount AS BIGINT) AS viewCount, TRY_CAST(it.statistics.likeCount AS BIGINT) AS likeCount,
      TRY_CAST(it.statistics.commentCount AS BIGINT) AS commentCount, it.contentDetails.duration AS duration
    FROM items WHERE it.id IS NOT NULL)) WHERE k = 1),
lookups AS (SELECT * FROM (SELECT it.id AS id, it.snippet.title AS channel_name, TRY_CAST(it.statistics.subscriberCount AS BIGINT) AS subscribers,
    TRY_CAST(it.statistics.viewCount AS BIGINT) AS total_views, TRY_CAST(it.statistics.videoCount AS BIGINT) AS total_videos,
    row_number() OVER (PARTITION BY it.id ORDER BY fetched_at DESC, TRY_CAST(it.statistics.viewCount AS BIGINT) DESC NULLS LAST,
      TRY_CAST(it.statistics.subscriberCount AS BIGINT) DESC NULLS LAST, TRY_CAST(it.statistics.videoCount AS BIGINT) DESC NULLS LAST) AS k
  FROM (SELECT fetched_at, unnest(items) AS it FROM channel_pages)) WHERE k = 1),
prior AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY viewCount DESC NULLS LAST, likeCount DESC NULLS LAST,
    commentCount DESC NULLS LAST, publishedAt DESC NULLS LAST, channelId DESC NULLS LAST, title DESC NULLS LAST, tags DESC NULLS LAST,
    duration DESC NULLS LAST) AS k
  FROM video_extract WHERE video_id NOT IN (SELECT video_id FROM fetched)) WHERE k = 1),
merged AS (
  SELECT video_id, title, tags, publishedAt, channelId, viewCount, likeCount, commentCount, duration,
    channel_name, subscribers, total_views, total_videos FROM fetched LEFT JOIN lookups ON id = channelId
  UNION ALL
  SELECT video_id, title, tags, publishedAt, channelId, viewCount, likeCount, commentCount, duration,
    channel_name, subscribers, total_views, total_videos FROM prior),
allowed AS (SELECT * FROM merged WHERE video_id NOT IN (SELECT video_id FROM excluded_videos)),
""" + PUBLISH_REPORTS_AFTER_QUARANTINE_SQL.replace("WITH complete", "complete").replace("video_extract", "allowed")
