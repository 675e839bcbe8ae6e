"""The star schema built from the raw table.

* ``channel``: distinct channel rows (id, name and the channel's own figures).
  Distinct over the whole row, not the key: a channel whose rows disagree
  yields one row per version, which the key checks then report.
* ``videos``: distinct (id, title, tags, duration) rows with the duration
  text read as minutes and seconds (the reporting reading, or the full ISO
  reading on request).
* ``date``: one row per distinct publish timestamp with calendar attributes.
* ``metrics``: one row per raw row, counters zero-filled, never deduplicated.

All four are pure projections/aggregations of the raw table; distinct runs as
a partial + final hash aggregate, so a hot channel is collapsed map-side
before any shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.functions import calendar as cal
from channelscope.functions.durations import (
    full_iso_duration_seconds, report_duration_minutes, report_duration_seconds,
)


def dim_channel(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("channelId").alias("channel_id"),
        F.col("channel_name"),
        F.col("subscribers").cast("long").alias("total_subscribers"),
        F.col("total_views").cast("long").alias("total_views"),
        F.col("total_videos").cast("long").alias("total_videos"),
    ).distinct()


def dim_videos(raw: DataFrame, full_iso: bool = False, one_row_per_video: bool = False) -> DataFrame:
    rows = raw.select("video_id", "title", "tags", "duration")
    if not one_row_per_video:
        rows = rows.distinct()
    if full_iso:
        seconds = full_iso_duration_seconds("duration")
        minutes = seconds / F.lit(60.0)
    else:
        seconds = report_duration_seconds("duration")
        minutes = report_duration_minutes("duration")
    return rows.select(
        "video_id",
        F.col("title").alias("video_title"),
        "tags",
        minutes.alias("duration_minutes"),
        seconds.cast("long").alias("duration_seconds"),
    )


def calendar_columns(ts: str = "date_id") -> list:
    """Calendar attributes derived from a publish timestamp column."""
    return [
        cal.publish_date(ts).alias("date"),
        F.year(ts).cast("long").alias("year"),
        F.month(ts).cast("long").alias("month"),
        F.dayofmonth(ts).cast("long").alias("day"),
        cal.day_of_week(ts).alias("day_of_week"),
        cal.day_name(ts).alias("day_name"),
        cal.month_name(ts).alias("month_name"),
        cal.week_number(ts).alias("week_number"),
    ]


def dim_date(raw: DataFrame) -> DataFrame:
    stamps = raw.select(F.col("publishedAt").alias("date_id")).distinct()
    return stamps.select("date_id", *calendar_columns("date_id"))


def fact_metrics(raw: DataFrame) -> DataFrame:
    return raw.select(
        "video_id",
        F.col("publishedAt").alias("date_id"),
        F.col("channelId").alias("channel_id"),
        F.coalesce(F.col("viewCount"), F.lit(0)).cast("long").alias("view_count"),
        F.coalesce(F.col("likeCount"), F.lit(0)).cast("long").alias("like_count"),
        F.coalesce(F.col("commentCount"), F.lit(0)).cast("long").alias("comment_count"),
    )


def facts_by_month(metrics: DataFrame) -> DataFrame:
    """The fact summed per channel and publish month; ``date_id`` is the month's first day, ``videos`` the number of rows."""
    counters = ("view_count", "like_count", "comment_count")
    return metrics.groupBy("channel_id", cal.month_start("date_id").cast("timestamp_ntz").alias("date_id")).agg(
        *[F.sum(c).alias(c) for c in counters], F.count(F.lit(1)).alias("videos"))


@dataclass(frozen=True)
class Marts:
    """The four marts, built lazily or read back from storage."""

    channel: DataFrame
    videos: DataFrame
    date: DataFrame
    metrics: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {"channel": self.channel, "videos": self.videos, "date": self.date,
                "metrics": self.metrics}

    def register_views(self, prefix: str = "") -> None:
        """Expose the marts to ``spark.sql`` as temporary views (``channel``, ``videos``, ...)."""
        for name, df in self.tables().items():
            df.createOrReplaceTempView(f"{prefix}{name}")


def build_marts(raw: DataFrame, full_iso: bool = False, one_row_per_video: bool = False) -> Marts:
    """The marts of ``raw``; ``one_row_per_video`` spares the search for equal videos where there are none."""
    return Marts(channel=dim_channel(raw), videos=dim_videos(raw, full_iso, one_row_per_video),
                 date=dim_date(raw), metrics=fact_metrics(raw))


def with_channels(totals: DataFrame, marts: Marts, *columns: str) -> DataFrame:
    """Totals per channel id, joined to the channel's ``columns``.

    A fact belongs to every channel row with its id.  Aggregating facts first
    keeps a channel with very many videos out of the join; ``versions`` says how
    many channel rows share the columns, so sums over the joined facts are the
    totals times ``versions``.
    """
    channels = marts.channel.groupBy("channel_id", *columns).agg(F.count(F.lit(1)).alias("versions"))
    return totals.join(channels, "channel_id")


# Reference SQL (DuckDB) for the four marts over the raw table.
MART_CHANNEL_SQL = """
SELECT DISTINCT channelId AS channel_id, channel_name, subscribers AS total_subscribers,
       total_views, total_videos
FROM video_extract
"""

MART_VIDEOS_SQL = r"""
WITH d AS (SELECT DISTINCT video_id, title, tags, duration FROM video_extract),
p AS (
  SELECT *,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(duration, 'PT(\d+)M', 1), '') AS BIGINT), 0) AS m,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(duration, '(\d+)S', 1), '') AS BIGINT), 0) AS s
  FROM d)
SELECT video_id, title AS video_title, tags,
       CAST(m AS DOUBLE) + CAST(s AS DOUBLE) / 60 AS duration_minutes,
       CAST(m * 60 + s AS BIGINT) AS duration_seconds
FROM p
"""

MART_VIDEOS_FULL_ISO_SQL = r"""
WITH d AS (SELECT DISTINCT video_id, title, tags, duration FROM video_extract),
p AS (
  SELECT *,
    regexp_extract(duration, '^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?$',
                   ['d', 'h', 'm', 's']) AS x
  FROM d),
n AS (
  SELECT video_id, title, tags,
    COALESCE(TRY_CAST(NULLIF(x.d, '') AS BIGINT), 0) * 86400
    + COALESCE(TRY_CAST(NULLIF(x.h, '') AS BIGINT), 0) * 3600
    + COALESCE(TRY_CAST(NULLIF(x.m, '') AS BIGINT), 0) * 60
    + COALESCE(TRY_CAST(NULLIF(x.s, '') AS BIGINT), 0) AS secs
  FROM p)
SELECT video_id, title AS video_title, tags, CAST(secs AS DOUBLE) / 60 AS duration_minutes,
       CAST(secs AS BIGINT) AS duration_seconds
FROM n
"""

MART_DATE_SQL = """
WITH d AS (SELECT DISTINCT publishedAt AS date_id FROM video_extract)
SELECT date_id, CAST(date_id AS DATE) AS date, CAST(year(date_id) AS BIGINT) AS year,
       CAST(month(date_id) AS BIGINT) AS month, CAST(day(date_id) AS BIGINT) AS day,
       CAST(dayofweek(date_id) + 1 AS BIGINT) AS day_of_week,
       strftime(date_id, '%A') AS day_name, strftime(date_id, '%B') AS month_name,
       CAST(strftime(date_id, '%U') AS BIGINT) AS week_number
FROM d
"""

MART_METRICS_SQL = """
SELECT video_id, publishedAt AS date_id, channelId AS channel_id,
       CAST(COALESCE(viewCount, 0) AS BIGINT) AS view_count,
       CAST(COALESCE(likeCount, 0) AS BIGINT) AS like_count,
       CAST(COALESCE(commentCount, 0) AS BIGINT) AS comment_count
FROM video_extract
"""
