"""What was known about each video, and when: title versions, run snapshots, reports as of a run.

An observation is one sighting of a video: a row of the loaded raw table, seen
when that table was loaded, or an item of a landed detail page, seen when the page
was fetched.  Everything here depends only on the set of observations, so neither
the order in which pages land nor repeated pages change a result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.functions.calendar import month_start
from channelscope.sources.pages import video_items

#: When the raw table of the first run was loaded.
LOADED_AT = "2024-12-01 02:00:00"
FIELDS = {"title": "title", "duration": "duration", "channelId": "channel_id", "publishedAt": "published_at",
          "viewCount": "view_count", "likeCount": "like_count", "commentCount": "comment_count"}


def loaded_observations(raw: DataFrame, loaded_at: str = LOADED_AT) -> DataFrame:
    """One observation per raw row with a video id."""
    return raw.where(F.col("video_id").isNotNull()).select(
        "video_id", F.lit(loaded_at).cast("timestamp_ntz").alias("seen_at"),
        *[F.col(source).alias(name) for source, name in FIELDS.items()])


def fetched_observations(video_pages: DataFrame) -> DataFrame:
    """One observation per item with a video id, page copies included."""
    items = video_items(video_pages, collapse_copies=False)
    return items.where(F.col("video_id").isNotNull()).select(
        "video_id", F.col("fetched_at").alias("seen_at"), *[F.col(source).alias(name) for source, name in FIELDS.items()])


def observations(raw: DataFrame, video_pages: DataFrame, loaded_at: str = LOADED_AT) -> DataFrame:
    return loaded_observations(raw, loaded_at).unionByName(fetched_observations(video_pages))


def title_versions(seen: DataFrame) -> DataFrame:
    """(video_id, version, title, duration, valid_from, valid_to) of every unbroken run of equal title and duration.

    Observations without a title are left out; of several at one time, the one
    with the greatest title, then duration, counts.
    """
    named = seen.where(F.col("title").isNotNull()).groupBy("video_id", "seen_at").agg(
        F.max(F.struct("title", "duration")).alias("named"))
    # A video has one row per fetch time, however often pages were copied.
    in_time = Window.partitionBy("video_id").orderBy("seen_at")
    starts = named.withColumn("before", F.lag("named").over(in_time)).where(
        ~F.col("before").eqNullSafe(F.col("named")))
    return starts.select(
        "video_id", F.row_number().over(in_time).alias("version"), "named.title", "named.duration",
        F.col("seen_at").alias("valid_from"), F.lead("seen_at").over(in_time).alias("valid_to"))


def latest_states(seen: DataFrame) -> DataFrame:
    """One row per video: its latest observation (ties: most views, then greatest channel id and publish time)."""
    rest = [name for name in FIELDS.values() if name not in ("view_count", "channel_id", "published_at")]
    state = F.max(F.struct("seen_at", "view_count", "channel_id", "published_at", *rest))
    return seen.groupBy("video_id").agg(state.alias("state")).select("video_id", "state.*")


def seen_by(day: dt.date | str, column: str = "seen_at"):
    """Seen up to the end of the UTC calendar day ``day``."""
    day = dt.date.fromisoformat(day) if isinstance(day, str) else day
    return F.col(column) < F.lit(str(day + dt.timedelta(days=1))).cast("timestamp_ntz")


def monthly_report_as_of(seen: DataFrame, channel_pages: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Videos, views and the most viewed video per channel and publish month, as known at the end of ``as_of``."""
    seen = seen.where(seen_by(as_of))
    states = latest_states(seen).where(F.col("channel_id").isNotNull() & F.col("published_at").isNotNull())
    views = F.coalesce("view_count", F.lit(0))
    months = states.groupBy("channel_id", month_start("published_at").alias("month")).agg(
        F.count(F.lit(1)).alias("videos"), F.sum(views).alias("total_monthly_views"),
        F.min(F.struct((-views).alias("order"), "video_id")).alias("top"))
    titles = title_versions(seen).where(F.col("valid_to").isNull()).select(
        F.col("video_id").alias("top_video_id"), F.col("title").alias("top_title"))
    items = channel_pages.where(seen_by(as_of, "fetched_at")).select("fetched_at", F.explode("items").alias("it"))
    names = (items.where("it.id is not null and it.snippet.title is not null").groupBy(F.col("it.id").alias("channel_id"))
             .agg(F.max(F.struct("fetched_at", "it.snippet.title")).alias("named"))
             .select("channel_id", F.col("named.title").alias("channel_name")))
    return (months.withColumn("top_video_id", F.col("top.video_id")).join(titles, "top_video_id", "left")
            .join(names, "channel_id", "left")
            .select("channel_id", "month", "channel_name", "videos", "total_monthly_views", "top_video_id", "top_title"))


# Reference SQL (DuckDB) over the landed tables.
_SEEN_SQL = """
WITH pages AS (SELECT fetch_id, any_value(fetched_at) AS fetched_at, any_value(items) AS items FROM video_pages GROUP BY fetch_id),
items AS (SELECT fetched_at, unnest(items) AS it FROM pages),
seen AS (
  SELECT video_id, TIMESTAMP '2024-12-01 02:00:00' AS seen_at, title, duration, channelId AS channel_id,
    publishedAt AS published_at, viewCount AS views, likeCount AS likes, commentCount AS comments
  FROM video_extract WHERE video_id IS NOT NULL
  UNION ALL
  SELECT it.id, fetched_at, it.snippet.title, it.contentDetails.duration, it.snippet.channelId,
    TRY_CAST(rtrim(it.snippet.publishedAt, 'Z') AS TIMESTAMP), TRY_CAST(it.statistics.viewCount AS BIGINT),
    TRY_CAST(it.statistics.likeCount AS BIGINT), TRY_CAST(it.statistics.commentCount AS BIGINT)
  FROM items WHERE it.id IS NOT NULL)
"""

_VERSIONS_SQL = """
, named AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id, seen_at
            ORDER BY title DESC, duration DESC NULLS LAST) AS k FROM seen WHERE title IS NOT NULL {by}) WHERE k = 1),
marked AS (SELECT *, lag(title) OVER w IS NOT DISTINCT FROM title AND lag(duration) OVER w IS NOT DISTINCT FROM duration AS same
           FROM named WINDOW w AS (PARTITION BY video_id ORDER BY seen_at)),
versions AS (SELECT video_id, CAST(row_number() OVER w AS INTEGER) AS version, title, duration, seen_at AS valid_from,
             lead(seen_at) OVER w AS valid_to
             FROM marked WHERE NOT same WINDOW w AS (PARTITION BY video_id ORDER BY seen_at))
"""

VIDEO_DIMENSION_HISTORY_SQL = _SEEN_SQL + _VERSIONS_SQL.format(by="") + "SELECT * FROM versions"

BACKFILL_RUN_SNAPSHOTS_SQL = _SEEN_SQL + """
, runs AS (SELECT day, lag(day) OVER (ORDER BY day) AS day_before FROM (SELECT DISTINCT CAST(seen_at AS DATE) AS day FROM seen)),
states AS (SELECT * FROM (
  SELECT day, day_before, channel_id, views, row_number() OVER (PARTITION BY day, video_id
    ORDER BY seen_at DESC, views DESC NULLS LAST, channel_id DESC NULLS LAST) AS k
  FROM runs JOIN seen ON CAST(seen_at AS DATE) <= day) WHERE k = 1 AND channel_id IS NOT NULL),
totals AS (SELECT day, day_before, channel_id, count(*) AS videos, CAST(sum(coalesce(views, 0)) AS BIGINT) AS total_views
           FROM states GROUP BY ALL)
SELECT t.day AS run_date, t.channel_id, t.videos, t.total_views, t.total_views - b.total_views AS views_gained
FROM totals t LEFT JOIN totals b ON b.day = t.day_before AND b.channel_id = t.channel_id
"""

REFRESH_CHANGED_MONTHS_SQL = _SEEN_SQL + """
, before AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY views DESC NULLS LAST,
    likes DESC NULLS LAST, comments DESC NULLS LAST, published_at DESC NULLS LAST, channel_id DESC NULLS LAST) AS k
  FROM seen WHERE seen_at = TIMESTAMP '2024-12-01 02:00:00') WHERE k = 1),
fetched AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY seen_at DESC, views DESC NULLS LAST,
    likes DESC NULLS LAST, comments DESC NULLS LAST, published_at DESC NULLS LAST, channel_id DESC NULLS LAST) AS k
  FROM seen WHERE CAST(seen_at AS DATE) = DATE '2024-12-08') WHERE k = 1),
after AS (SELECT * FROM fetched UNION ALL SELECT * FROM before WHERE video_id NOT IN (SELECT video_id FROM fetched)),
figures AS (SELECT which, channel_id, CAST(date_trunc('month', published_at) AS DATE) AS month, count(*) AS videos,
    sum(coalesce(views, 0)) AS v, sum(coalesce(likes, 0)) AS l, sum(coalesce(comments, 0)) AS c
  FROM (SELECT 'before' AS which, * FROM before UNION ALL SELECT 'after', * FROM after)
  WHERE channel_id IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL)
SELECT coalesce(a.channel_id, b.channel_id) AS channel_id, coalesce(a.month, b.month) AS month, coalesce(a.videos, 0) AS videos,
  CAST(coalesce(a.v, 0) AS BIGINT) AS total_views, CAST(coalesce(a.l, 0) AS BIGINT) AS total_likes,
  CAST(coalesce(a.c, 0) AS BIGINT) AS total_comments, CAST(coalesce(b.v, 0) AS BIGINT) AS previous_views
FROM (SELECT * FROM figures WHERE which = 'after') a
FULL JOIN (SELECT * FROM figures WHERE which = 'before') b ON a.channel_id = b.channel_id AND a.month = b.month
WHERE (a.videos, a.v, a.l, a.c) IS DISTINCT FROM (b.videos, b.v, b.l, b.c)
"""

MONTHLY_REPORT_AS_OF_RUN_SQL = _SEEN_SQL + _VERSIONS_SQL.format(by="AND seen_at < TIMESTAMP '2024-12-14'") + """
, states AS (SELECT *, CAST(date_trunc('month', published_at) AS DATE) AS month, coalesce(views, 0) AS n FROM (
  SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY seen_at DESC, views DESC NULLS LAST,
    channel_id DESC NULLS LAST, published_at DESC NULLS LAST) AS k
  FROM seen WHERE seen_at < TIMESTAMP '2024-12-14') WHERE k = 1 AND channel_id IS NOT NULL AND published_at IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY channel_id, month ORDER BY n DESC, video_id) AS place FROM states),
months AS (SELECT channel_id, month, count(*) AS videos, CAST(sum(n) AS BIGINT) AS total_monthly_views,
           max(video_id) FILTER (place = 1) AS top_video_id FROM ranked GROUP BY ALL),
names AS (SELECT * FROM (SELECT it.id AS channel_id, it.snippet.title AS channel_name, row_number() OVER (
    PARTITION BY it.id ORDER BY fetched_at DESC, it.snippet.title DESC) AS k
  FROM (SELECT fetched_at, unnest(items) AS it FROM channel_pages WHERE fetched_at < TIMESTAMP '2024-12-14')
  WHERE it.snippet.title IS NOT NULL) WHERE k = 1)
SELECT m.channel_id, m.month, n.channel_name, m.videos, m.total_monthly_views, m.top_video_id, v.title AS top_title
FROM months m LEFT JOIN names n ON n.channel_id = m.channel_id
LEFT JOIN versions v ON v.video_id = m.top_video_id AND v.valid_to IS NULL
"""
