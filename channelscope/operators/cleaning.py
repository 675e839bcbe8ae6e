"""Split a dirty raw table into rows that fit the marts' keys and rows that are set aside.

The marts need a video id, a publish time and a channel id on every row, one row per
video and one set of figures per channel.  Equal rows are counted first, so a row that
was loaded very many times costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelscope.schemas import RAW_NAMES
from channelscope.session import cut_lineage

KEYS = ("video_id", "publishedAt", "channelId")
#: Of several rows of a video, the greatest by these columns stays.
VIDEO_ORDER = ("viewCount", "likeCount", "commentCount", "publishedAt", "channelId", "title", "tags", "duration")
#: Of several sets of channel figures, the greatest by these columns counts.
CHANNEL_ORDER = ("total_views", "subscribers", "total_videos", "channel_name")


def checked_rows(raw: DataFrame, one_row_per_video: bool = False) -> DataFrame:
    """The distinct raw rows with ``reason`` (NULL: one row is kept) and ``set_aside``, the number of rows put aside.

    With ``one_row_per_video``, which the caller vouches for, no rows are compared or moved.
    """
    complete = F.lit(True)
    for key in KEYS:
        complete = complete & F.col(key).isNotNull()
    if one_row_per_video:
        return raw.select(*RAW_NAMES, complete.alias("kept"), F.when(complete, 0).otherwise(1).cast("long").alias("set_aside"),
                          F.when(complete, "repeated_id").otherwise("missing_key").alias("reason"))
    order = [*VIDEO_ORDER, *[c for c in RAW_NAMES if c not in (*VIDEO_ORDER, "video_id")]]
    rows = raw.groupBy(*RAW_NAMES).agg(F.count(F.lit(1)).alias("rows"))
    best = rows.where(complete).groupBy("video_id").agg(F.max(F.struct(*order)).alias("best"))
    kept = F.col("best").isNotNull() & F.struct(*order).eqNullSafe(F.col("best"))
    return rows.join(best, "video_id", "left").withColumn("complete", complete).select(
        *RAW_NAMES, (F.col("complete") & kept).alias("kept"),
        (F.col("rows") - F.when(F.col("complete") & kept, 1).otherwise(0)).alias("set_aside"),
        F.when(F.col("complete"), "repeated_id").otherwise("missing_key").alias("reason"))


def set_aside(checked: DataFrame) -> DataFrame:
    """Every raw row that was not kept, with its reason."""
    return checked.where("set_aside > 0").withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "set_aside"))).select(
        *RAW_NAMES, "reason")


def clean_rows(checked: DataFrame) -> DataFrame:
    """One raw row per video, with the same channel figures on all rows of a channel."""
    figures = (checked.where("kept or reason = 'repeated_id'").groupBy("channelId")
               .agg(F.max(F.struct(*CHANNEL_ORDER)).alias("figures")).select("channelId", "figures.*"))
    figures = cut_lineage(figures, "channel_figures")  # their size is known then, and few of them are joined without moving videos
    return checked.where("kept").drop(*CHANNEL_ORDER).join(figures, "channelId").select(*RAW_NAMES)


# Reference SQL (DuckDB) over the raw table: monthly figures of the clean part.
PUBLISH_REPORTS_AFTER_QUARANTINE_SQL = """
WITH complete AS (SELECT * FROM video_extract WHERE video_id IS NOT NULL AND publishedAt IS NOT NULL AND channelId IS NOT NULL),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY viewCount DESC NULLS LAST,
    likeCount DESC NULLS LAST, commentCount DESC NULLS LAST, publishedAt DESC, channelId DESC, title DESC NULLS LAST,
    tags DESC NULLS LAST, duration DESC NULLS LAST) AS k FROM complete) WHERE k = 1),
figures AS (SELECT * FROM (SELECT channelId, channel_name, row_number() OVER (PARTITION BY channelId ORDER BY total_views DESC NULLS LAST,
    subscribers DESC NULLS LAST, total_videos DESC NULLS LAST, channel_name DESC NULLS LAST) AS k FROM complete) WHERE k = 1)
SELECT k.channelId AS channel_id, CAST(date_trunc('month', publishedAt) AS DATE) AS month, f.channel_name, count(*) AS videos,
  CAST(sum(coalesce(viewCount, 0)) AS BIGINT) AS total_monthly_views,
  coalesce(CAST(sum(coalesce(likeCount, 0) + coalesce(commentCount, 0)) AS DOUBLE) / nullif(sum(coalesce(viewCount, 0)), 0), 0)
    AS engagement_rate_by_views
FROM kept k JOIN figures f ON f.channelId = k.channelId GROUP BY k.channelId, month, f.channel_name
"""
