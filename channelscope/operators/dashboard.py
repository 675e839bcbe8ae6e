"""Dashboard questions over the marts, as parameterised DataFrame functions.

The dashboard's fixed values become parameters: channels (default all), ``since``
(2019-01-01), ``as_of`` (2024-12-18), CPM (1.2), exchange rate (16500),
bucket edges (5 and 20 minutes) and ``k`` (3).  Top-k lists rank with
``row_number`` and keep ``k`` as a literal, so Spark plans a partial
WindowGroupLimit before the shuffle and a hot channel is cut to ``k`` rows
per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions.calendar import month_start
from channelscope.functions.durations import duration_category
from channelscope.functions.measures import (
    engagement_rate_or_null, engagement_rate_or_zero, estimated_revenue, rounded_ratio,
)
from channelscope.operators.marts import Marts, with_channels
from channelscope.operators.reports import (
    DEFAULT_AS_OF, MARTS_SQL, DEFAULT_SINCE, closed_months, monthly_engagement, monthly_views,
    published_since,
)

DEFAULT_CPM = 1.2
DEFAULT_FX = 16500.0


def _with_videos(marts: Marts) -> DataFrame:
    return marts.metrics.where(F.col("channel_id").isNotNull()).join(
        marts.videos.select("video_id", "video_title", "duration_seconds"), "video_id")


def _only(col: str, values: Sequence[str] | None):
    return F.lit(True) if values is None else F.col(col).isin(list(values))


def monthly_engagement_since(marts: Marts, since=DEFAULT_SINCE) -> DataFrame:
    return monthly_engagement(marts, since=since)


def monthly_views_since(marts: Marts, since=DEFAULT_SINCE) -> DataFrame:
    return monthly_views(marts, since=since)


def duration_bucket_stats(marts: Marts, short_below: float = 5.0,
                          long_above: float = 20.0) -> DataFrame:
    rows = _with_videos(marts).withColumn(
        "duration_category", duration_category("duration_seconds", short_below, long_above))
    sums = {"total_views": "view_count", "total_likes": "like_count", "total_comments": "comment_count"}
    means = {f"avg_{kind}_per_video": column for kind, column in
             (("views", "view_count"), ("likes", "like_count"), ("comments", "comment_count"))}
    totals = rows.groupBy("channel_id", "duration_category").agg(
        F.count("video_id").alias("total_videos"), *[F.sum(column).alias(name) for name, column in sums.items()],
        *[F.avg(column).alias(name) for name, column in means.items()])
    return (with_channels(totals, marts, "channel_name").select(
        "channel_id", "channel_name", "duration_category",
        *[(F.col(c) * F.col("versions")).alias(c) for c in ("total_videos", *sums)], *means)
        .orderBy("channel_name", "duration_category", "channel_id"))


def avg_videos_per_month(marts: Marts) -> DataFrame:
    facts = marts.metrics.where(F.col("date_id").isNotNull())
    per_month = facts.groupBy("channel_id", month_start("date_id").alias("month")).agg(
        F.count(F.lit(1)).alias("uploads"))
    means = per_month.groupBy("channel_id").agg(F.avg("uploads").alias("uploads"))
    return (with_channels(means, marts, "channel_name")
            .select("channel_id", "channel_name",
                    (F.col("uploads") * F.col("versions")).alias("avg_videos_per_month"))
            .orderBy(F.col("avg_videos_per_month").desc(), "channel_id", "channel_name"))


def _revenue_facts(marts: Marts, channel_ids, since, as_of) -> DataFrame:
    return marts.metrics.where(
        F.col("date_id").isNotNull() & published_since(since) & closed_months(as_of)
        & _only("channel_id", channel_ids))


def avg_monthly_revenue(marts: Marts, channel_ids: Sequence[str] | None = None,
                        since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF, cpm: float = DEFAULT_CPM,
                        fx: float = DEFAULT_FX) -> DataFrame:
    views = _monthly_channel_views(marts, channel_ids, since, as_of)
    monthly = with_channels(views, marts, "channel_name").select(
        "channel_name",
        estimated_revenue(F.col("total_monthly_views") * F.col("versions"), cpm, fx).alias("revenue"))
    return (monthly.groupBy("channel_name")
            .agg(F.avg("revenue").alias("avg_monthly_revenue"))
            .orderBy("channel_name"))


def _monthly_channel_views(marts: Marts, channel_ids, since, as_of) -> DataFrame:
    facts = _revenue_facts(marts, channel_ids, since, as_of)
    return facts.groupBy("channel_id", month_start("date_id").alias("month")).agg(
        F.sum("view_count").alias("total_monthly_views"))


def monthly_revenue(marts: Marts, channel_ids: Sequence[str] | None = None,
                    since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF, cpm: float = DEFAULT_CPM,
                    fx: float = DEFAULT_FX) -> DataFrame:
    monthly = _monthly_channel_views(marts, channel_ids, since, as_of)
    return (monthly.select(
        "channel_id", "month", "total_monthly_views", F.lit(float(cpm)).alias("CPM"),
        estimated_revenue("total_monthly_views", cpm, fx).alias("estimated_monthly_revenue"))
        .orderBy("month", "channel_id"))


def yearly_revenue(marts: Marts, channel_ids: Sequence[str] | None = None,
                   since=DEFAULT_SINCE, as_of=DEFAULT_AS_OF, cpm: float = DEFAULT_CPM,
                   fx: float = DEFAULT_FX) -> DataFrame:
    monthly = _monthly_channel_views(marts, channel_ids, since, as_of)
    yearly = monthly.groupBy("channel_id", F.year("month").cast("long").alias("year")).agg(
        F.sum("total_monthly_views").alias("total_yearly_views"))
    return (yearly.select(
        "channel_id", "year", "total_yearly_views", F.lit(float(cpm)).alias("CPM"),
        estimated_revenue("total_yearly_views", cpm, fx).alias("estimated_yearly_revenue"))
        .orderBy("year", "channel_id"))


def highest_engagement(marts: Marts) -> DataFrame:
    rate = engagement_rate_or_zero("like_count", "comment_count", "view_count")
    best = marts.metrics.groupBy("channel_id").agg(F.max(rate).alias("highest_engagement_rate"))
    return (with_channels(best, marts, "channel_name")
            .select("channel_id", "channel_name", "highest_engagement_rate")
            .orderBy(F.col("highest_engagement_rate").desc(), "channel_id", "channel_name"))


def _top_k(rows: DataFrame, marts: Marts, channel_names: Sequence[str] | None, metric: str, k: int) -> DataFrame:
    """The ``k`` first rows of each channel name: each channel id is cut to ``k`` rows before names are joined."""
    def first(of: str, rows: DataFrame) -> DataFrame:
        order = Window.partitionBy(of).orderBy(
            F.col(metric).desc_nulls_last(), F.col("video_id").asc_nulls_first(), F.col("video_title").asc_nulls_first())
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= F.lit(int(k)))

    channels = marts.channel.select("channel_id", "channel_name").where(_only("channel_name", channel_names))
    if channel_names is not None:
        rows = rows.join(channels, "channel_id", "left_semi")
    return first("channel_name", first("channel_id", rows).join(channels, "channel_id"))


def top_engaging(marts: Marts, channel_names: Sequence[str] | None = None,
                 k: int = 3) -> DataFrame:
    rows = _with_videos(marts).withColumn(
        "engagement_rate", engagement_rate_or_null("like_count", "comment_count", "view_count"))
    return (_top_k(rows, marts, channel_names, "engagement_rate", k)
            .select("channel_name", "rank", "video_id", "video_title", "engagement_rate",
                    "view_count", "like_count", "comment_count")
            .orderBy(F.col("channel_name").asc_nulls_first(), "rank"))


def top_viewed(marts: Marts, channel_names: Sequence[str] | None = None, k: int = 3,
               min_minutes: float = 1.0) -> DataFrame:
    rows = _with_videos(marts).where(F.col("duration_seconds") / F.lit(60.0) > F.lit(float(min_minutes)))
    return (_top_k(rows, marts, channel_names, "view_count", k)
            .select("channel_name", "rank", "video_id", "video_title", "view_count",
                    (F.col("duration_seconds") / F.lit(60.0)).alias("duration_minutes"))
            .orderBy(F.col("channel_name").asc_nulls_first(), "rank"))


def subscribers_vs_views(marts: Marts) -> DataFrame:
    sums = {"total_views": "view_count", "total_likes": "like_count", "total_comments": "comment_count"}
    totals = marts.metrics.groupBy("channel_id").agg(
        *[F.sum(column).alias(name) for name, column in sums.items()])
    columns = ("channel_name", "total_subscribers", "total_videos")
    return (with_channels(totals, marts, *columns)
            .select("channel_id", *columns, *[(F.col(c) * F.col("versions")).alias(c) for c in sums])
        .orderBy(F.col("total_views").desc(), "channel_id"))


def views_to_subscribers(marts: Marts, places: int = 1) -> DataFrame:
    views = marts.metrics.groupBy("channel_id").agg(F.sum("view_count").alias("total_views"))
    totals = with_channels(views, marts, "channel_name", "total_subscribers").withColumn(
        "total_views", F.col("total_views") * F.col("versions"))
    return (totals.select(
        "channel_id", "channel_name", "total_views", "total_subscribers",
        rounded_ratio("total_views", "total_subscribers", places).alias("views_to_subs_ratio"))
        .orderBy(F.col("views_to_subs_ratio").desc_nulls_last(), "channel_id"))


# Reference SQL (DuckDB) over the raw table, using the mart CTEs of MARTS_SQL.
DASH_DURATION_BUCKETS_SQL = MARTS_SQL + """
, j AS (
  SELECT c.channel_id, c.channel_name, m.view_count, m.like_count, m.comment_count, m.video_id,
    CASE WHEN v.duration_seconds / 60.0 < 5 THEN 'Short'
         WHEN v.duration_seconds / 60.0 BETWEEN 5 AND 20 THEN 'Medium' ELSE 'Long' END
      AS duration_category
  FROM metrics m JOIN channel c ON m.channel_id = c.channel_id
  JOIN videos v ON m.video_id = v.video_id)
SELECT channel_id, channel_name, duration_category, count(video_id) AS total_videos,
  CAST(sum(view_count) AS BIGINT) AS total_views, CAST(sum(like_count) AS BIGINT) AS total_likes,
  CAST(sum(comment_count) AS BIGINT) AS total_comments,
  CAST(sum(view_count) AS DOUBLE) / count(*) AS avg_views_per_video,
  CAST(sum(like_count) AS DOUBLE) / count(*) AS avg_likes_per_video,
  CAST(sum(comment_count) AS DOUBLE) / count(*) AS avg_comments_per_video
FROM j GROUP BY 1, 2, 3
"""

DASH_AVG_VIDEOS_PER_MONTH_SQL = MARTS_SQL + """
, g AS (
  SELECT c.channel_id, c.channel_name, year(d.date) AS y, month(d.date) AS mo, count(*) AS n
  FROM metrics m JOIN channel c ON m.channel_id = c.channel_id
  JOIN dates d ON m.date_id = d.date_id GROUP BY 1, 2, 3, 4)
SELECT channel_id, channel_name, CAST(sum(n) AS DOUBLE) / count(*) AS avg_videos_per_month
FROM g GROUP BY 1, 2
"""

_REVENUE_FILTER = (" m.date_id IS NOT NULL AND CAST(m.date_id AS DATE) >= DATE '2019-01-01'"
                   " AND CAST(m.date_id AS DATE) < DATE '2024-12-01'")

DASH_AVG_MONTHLY_REVENUE_SQL = MARTS_SQL + """
, g AS (
  SELECT c.channel_id, c.channel_name, CAST(date_trunc('month', m.date_id) AS DATE) AS month,
    ((CAST(sum(m.view_count) AS DOUBLE) * 1.2) / 1000.0) * 16500.0 AS revenue
  FROM metrics m JOIN channel c ON m.channel_id = c.channel_id
  WHERE""" + _REVENUE_FILTER + """
  GROUP BY 1, 2, 3)
SELECT channel_name, CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_monthly_revenue
FROM g GROUP BY 1
"""

_MONTHLY_VIEWS_BY_ID = MARTS_SQL + """
, g AS (
  SELECT m.channel_id, CAST(date_trunc('month', m.date_id) AS DATE) AS month,
         CAST(sum(m.view_count) AS BIGINT) AS total_monthly_views
  FROM metrics m WHERE""" + _REVENUE_FILTER + """
  GROUP BY 1, 2)
"""

DASH_MONTHLY_REVENUE_SQL = _MONTHLY_VIEWS_BY_ID + """
SELECT channel_id, month, total_monthly_views, CAST(1.2 AS DOUBLE) AS CPM,
  ((CAST(total_monthly_views AS DOUBLE) * 1.2) / 1000.0) * 16500.0 AS estimated_monthly_revenue
FROM g
"""

DASH_YEARLY_REVENUE_SQL = _MONTHLY_VIEWS_BY_ID + """
, y AS (SELECT channel_id, CAST(year(month) AS BIGINT) AS year,
               CAST(sum(total_monthly_views) AS BIGINT) AS total_yearly_views
        FROM g GROUP BY 1, 2)
SELECT channel_id, year, total_yearly_views, CAST(1.2 AS DOUBLE) AS CPM,
  ((CAST(total_yearly_views AS DOUBLE) * 1.2) / 1000.0) * 16500.0 AS estimated_yearly_revenue
FROM y
"""

DASH_HIGHEST_ENGAGEMENT_SQL = MARTS_SQL + """
SELECT c.channel_id, c.channel_name,
  max(CASE WHEN m.view_count > 0 THEN CAST(m.like_count + m.comment_count AS DOUBLE) / m.view_count
      ELSE 0.0 END) AS highest_engagement_rate
FROM metrics m JOIN channel c ON m.channel_id = c.channel_id
GROUP BY 1, 2
"""

DASH_TOP_ENGAGING_VIDEOS_SQL = MARTS_SQL + """
, j AS (
  SELECT c.channel_name, m.video_id, v.video_title, m.view_count, m.like_count, m.comment_count,
    CAST(m.like_count + m.comment_count AS DOUBLE) / NULLIF(m.view_count, 0) AS engagement_rate
  FROM metrics m JOIN channel c ON m.channel_id = c.channel_id
  JOIN videos v ON m.video_id = v.video_id),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY channel_name
    ORDER BY engagement_rate DESC NULLS LAST, video_id ASC NULLS FIRST,
             video_title ASC NULLS FIRST) AS INTEGER) AS rank
  FROM j)
SELECT channel_name, rank, video_id, video_title, engagement_rate, view_count, like_count,
       comment_count
FROM r WHERE rank <= 3
"""

DASH_TOP_VIEWED_VIDEOS_SQL = MARTS_SQL + """
, j AS (
  SELECT c.channel_name, m.video_id, v.video_title, m.view_count, v.duration_seconds
  FROM metrics m JOIN channel c ON m.channel_id = c.channel_id
  JOIN videos v ON m.video_id = v.video_id
  WHERE v.duration_seconds / 60.0 > 1),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY channel_name
    ORDER BY view_count DESC NULLS LAST, video_id ASC NULLS FIRST,
             video_title ASC NULLS FIRST) AS INTEGER) AS rank
  FROM j)
SELECT channel_name, rank, video_id, video_title, view_count,
       CAST(duration_seconds AS DOUBLE) / 60 AS duration_minutes
FROM r WHERE rank <= 3
"""

DASH_SUBSCRIBERS_VS_VIEWS_SQL = MARTS_SQL + """
SELECT c.channel_id, c.channel_name, c.total_subscribers, c.total_videos,
  CAST(sum(m.view_count) AS BIGINT) AS total_views, CAST(sum(m.like_count) AS BIGINT) AS total_likes,
  CAST(sum(m.comment_count) AS BIGINT) AS total_comments
FROM metrics m JOIN channel c ON m.channel_id = c.channel_id
GROUP BY 1, 2, 3, 4
"""

DASH_VIEWS_TO_SUBSCRIBERS_SQL = MARTS_SQL + """
, g AS (
  SELECT c.channel_id, c.channel_name, c.total_subscribers,
         CAST(sum(m.view_count) AS BIGINT) AS total_views
  FROM metrics m JOIN channel c ON m.channel_id = c.channel_id GROUP BY 1, 2, 3)
SELECT channel_id, channel_name, total_views, total_subscribers,
  round(CAST(total_views AS DOUBLE) / NULLIF(total_subscribers, 0), 1) AS views_to_subs_ratio
FROM g
"""
