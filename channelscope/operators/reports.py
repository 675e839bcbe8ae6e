"""The four stored reports over the marts.

* average engagement rate per channel (mean of per-video rates, 0 without views),
  for videos published from ``since`` up to the last closed month before ``as_of``;
* totals and mean duration per channel;
* monthly engagement per channel (ratio of summed counters);
* monthly views per channel (lifetime views of the videos published that month).

Monthly reports group by channel id and name but output only the name, so two
channels sharing a name keep separate rows.  Date filters compare the bare
publish timestamp with a literal so that they reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.functions.calendar import first_of_month, midnight, month_start, week_start
from channelscope.functions.measures import engagement_rate_or_zero, ratio_of_sums
from channelscope.operators.marts import Marts, with_channels

DEFAULT_SINCE = dt.date(2019, 1, 1)
DEFAULT_AS_OF = dt.date(2024, 12, 18)


def published_since(since: dt.date | str | None, ts: str = "date_id"):
    """Facts on or after the calendar day ``since`` (None keeps all)."""
    return F.lit(True) if since is None else F.col(ts) >= midnight(since)


def closed_months(as_of: dt.date | str | None, ts: str = "date_id"):
    """Facts before the first day of ``as_of``'s month: the current month is open.

    ``as_of="today"`` uses the session's current date (fixed once per query);
    None applies no upper bound.
    """
    if as_of is None:
        return F.lit(True)
    if as_of == "today":
        return F.col(ts) < F.trunc(F.current_date(), "month").cast("timestamp_ntz")
    return F.col(ts) < midnight(first_of_month(as_of))


def avg_engagement_rate(marts: Marts, since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF) -> DataFrame:
    facts = marts.metrics.where(published_since(since) & closed_months(as_of))
    rate = engagement_rate_or_zero("like_count", "comment_count", "view_count")
    means = facts.groupBy("channel_id").agg(F.avg(rate).alias("avg_engagement_rate"))
    return (with_channels(means, marts, "channel_name")
            .select("channel_id", "channel_name", "avg_engagement_rate")
            .orderBy(F.col("avg_engagement_rate").desc_nulls_last(), "channel_id", "channel_name"))


def avg_video_duration(marts: Marts) -> DataFrame:
    rows = (marts.metrics.where(F.col("channel_id").isNotNull())
            .join(marts.videos.select("video_id", "duration_seconds"), "video_id"))
    totals = rows.groupBy("channel_id").agg(
        F.sum("view_count").alias("total_views"),
        F.sum("like_count").alias("total_likes"),
        F.sum("comment_count").alias("total_comments"),
        F.count("video_id").alias("total_videos"),
        (F.avg("duration_seconds") / F.lit(60.0)).alias("avg_duration_minutes"))
    sums = ("total_views", "total_likes", "total_comments", "total_videos")
    return with_channels(totals, marts, "channel_name").select(
        "channel_id", "channel_name", *[(F.col(c) * F.col("versions")).alias(c) for c in sums], "avg_duration_minutes")


def _by_period(marts: Marts, since, period: Column, name: str, **sums: str) -> DataFrame:
    """Per channel and ``period`` (a column called ``name``), the named sums over the facts joined to channel rows."""
    facts = marts.metrics.where(F.col("date_id").isNotNull() & published_since(since))
    totals = facts.groupBy("channel_id", period.alias(name)).agg(
        *[F.sum(column).alias(total) for total, column in sums.items()])
    return with_channels(totals, marts, "channel_name").select(
        "channel_name", name, *[(F.col(total) * F.col("versions")).alias(total) for total in sums])


def _engagement(marts: Marts, since, period: Column, name: str) -> DataFrame:
    grouped = _by_period(marts, since, period, name,
                         likes="like_count", comments="comment_count", views="view_count")
    return (grouped.select(
        "channel_name", name,
        ratio_of_sums("likes", "comments", "views").alias("engagement_rate_by_views"))
        .orderBy(name, "channel_name"))


def monthly_engagement(marts: Marts, since=None) -> DataFrame:
    return _engagement(marts, since, month_start("date_id"), "month")


def weekly_engagement(marts: Marts, since=DEFAULT_SINCE) -> DataFrame:
    """Engagement by Sunday-based week; the first week holds only its days from ``since`` on."""
    return _engagement(marts, since, week_start("date_id"), "week")


def monthly_views(marts: Marts, since=None) -> DataFrame:
    return _by_period(marts, since, month_start("date_id"), "month",
                      total_monthly_views="view_count").orderBy("month", "channel_name")


STORED_REPORTS = {
    "average_engagement_rate": avg_engagement_rate,
    "average_video_duration": avg_video_duration,
    "monthly_engagement_by_channel": monthly_engagement,
    "monthly_views_by_channel": monthly_views,
}
#: Those that need no more than the facts summed by month.
MONTHLY_REPORTS = ("monthly_engagement_by_channel", "monthly_views_by_channel")


# Reference SQL (DuckDB) over the raw table.  MARTS_SQL builds the marts as CTEs.
MARTS_SQL = r"""
WITH channel AS (
  SELECT DISTINCT channelId AS channel_id, channel_name, subscribers AS total_subscribers,
         total_views, total_videos FROM video_extract),
vd AS (SELECT DISTINCT video_id, title, tags, duration FROM video_extract),
videos AS (
  SELECT video_id, title AS video_title, tags,
    COALESCE(TRY_CAST(NULLIF(regexp_extract(duration, 'PT(\d+)M', 1), '') AS BIGINT), 0) * 60
    + COALESCE(TRY_CAST(NULLIF(regexp_extract(duration, '(\d+)S', 1), '') AS BIGINT), 0)
      AS duration_seconds
  FROM vd),
metrics AS (
  SELECT video_id, publishedAt AS date_id, channelId AS channel_id,
         COALESCE(viewCount, 0) AS view_count, COALESCE(likeCount, 0) AS like_count,
         COALESCE(commentCount, 0) AS comment_count FROM video_extract),
dates AS (SELECT DISTINCT publishedAt AS date_id, CAST(publishedAt AS DATE) AS date
          FROM video_extract WHERE publishedAt IS NOT NULL)
"""

REPORT_AVG_ENGAGEMENT_RATE_SQL = MARTS_SQL + """
SELECT c.channel_id, c.channel_name,
  avg(CASE WHEN m.view_count > 0 THEN CAST(m.like_count + m.comment_count AS DOUBLE) / m.view_count
      ELSE 0.0 END) AS avg_engagement_rate
FROM metrics m JOIN channel c ON m.channel_id = c.channel_id
WHERE CAST(m.date_id AS DATE) >= DATE '2019-01-01' AND CAST(m.date_id AS DATE) < DATE '2024-12-01'
GROUP BY c.channel_id, c.channel_name
"""

REPORT_AVG_VIDEO_DURATION_SQL = MARTS_SQL + """
SELECT c.channel_id, c.channel_name, CAST(sum(m.view_count) AS BIGINT) AS total_views,
  CAST(sum(m.like_count) AS BIGINT) AS total_likes,
  CAST(sum(m.comment_count) AS BIGINT) AS total_comments,
  count(m.video_id) AS total_videos,
  CAST(sum(v.duration_seconds) AS DOUBLE) / count(v.duration_seconds) / 60 AS avg_duration_minutes
FROM metrics m JOIN channel c ON m.channel_id = c.channel_id JOIN videos v ON m.video_id = v.video_id
GROUP BY c.channel_id, c.channel_name
"""

_MONTHLY_SQL = MARTS_SQL + """
, g AS (
  SELECT c.channel_id, c.channel_name, CAST(date_trunc('month', d.date) AS DATE) AS month,
         sum(m.view_count) AS views, sum(m.like_count) AS likes, sum(m.comment_count) AS comments
  FROM metrics m JOIN channel c ON m.channel_id = c.channel_id
  JOIN dates d ON m.date_id = d.date_id
  WHERE {where}
  GROUP BY 1, 2, 3)
"""

REPORT_MONTHLY_ENGAGEMENT_SQL = _MONTHLY_SQL.format(where="TRUE") + """
SELECT channel_name, month,
  CASE WHEN views > 0 THEN CAST(likes + comments AS DOUBLE) / views ELSE 0.0 END
    AS engagement_rate_by_views
FROM g
"""

REPORT_MONTHLY_VIEWS_SQL = _MONTHLY_SQL.format(where="TRUE") + """
SELECT channel_name, month, CAST(views AS BIGINT) AS total_monthly_views FROM g
"""

DASH_MONTHLY_ENGAGEMENT_SQL = _MONTHLY_SQL.format(where="d.date >= DATE '2019-01-01'") + """
SELECT channel_name, month,
  CASE WHEN views > 0 THEN CAST(likes + comments AS DOUBLE) / views ELSE 0.0 END
    AS engagement_rate_by_views
FROM g
"""

DASH_MONTHLY_VIEWS_SQL = _MONTHLY_SQL.format(where="d.date >= DATE '2019-01-01'") + """
SELECT channel_name, month, CAST(views AS BIGINT) AS total_monthly_views FROM g
"""

WEEKLY_ENGAGEMENT_SQL = MARTS_SQL + """
SELECT channel_name, week, CASE WHEN views > 0 THEN CAST(interactions AS DOUBLE) / views ELSE 0.0 END
    AS engagement_rate_by_views
FROM (SELECT c.channel_id, c.channel_name, d.date - CAST(dayofweek(d.date) AS INTEGER) AS week,
             sum(m.view_count) AS views, sum(m.like_count + m.comment_count) AS interactions
      FROM metrics m JOIN channel c ON m.channel_id = c.channel_id JOIN dates d ON m.date_id = d.date_id
      WHERE d.date >= DATE '2019-01-01' GROUP BY 1, 2, 3)
"""
