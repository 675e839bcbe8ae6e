"""Which listed videos the next fetch run should ask for."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelscope.operators.history import observations
from channelscope.operators.ingest import BATCH_SIZE, exclude_videos
from channelscope.operators.ordering import in_ranges
from channelscope.sources.pages import on_run_date, playlist_entries


def videos_to_fetch(playlist_pages: DataFrame, video_pages: DataFrame, raw: DataFrame, excluded: DataFrame,
                    run_date: dt.date, max_age: str = "7 days") -> DataFrame:
    """(video_id, reason, last_seen) of videos listed on ``run_date`` that are unanswered, new or stale.

    Listings, sightings and requests of a video meet in one aggregation, so repeated
    listings and copied pages cost nothing after the first step.
    """
    start = F.lit(str(run_date)).cast("timestamp_ntz")
    none = F.lit(None).cast("timestamp_ntz")
    listed = exclude_videos(playlist_entries(playlist_pages.where(on_run_date(run_date))), excluded).where(F.col("video_id").isNotNull())
    seen = observations(raw, video_pages.where(F.col("fetched_at") < start)).where(F.col("seen_at") < start)
    asked = video_pages.where(F.col("fetched_at") < start).select(
        F.explode(F.split("request_ids", ",")).alias("video_id"), F.col("fetched_at").alias("asked_at"))
    known = (listed.select("video_id", F.lit(True).alias("listed"), none.alias("seen_at"), none.alias("asked_at"))
             .unionByName(seen.select("video_id", F.lit(False).alias("listed"), "seen_at", none.alias("asked_at")))
             .unionByName(asked.select("video_id", F.lit(False).alias("listed"), none.alias("seen_at"), "asked_at")))
    videos = known.groupBy("video_id").agg(F.bool_or("listed").alias("listed"), F.max("seen_at").alias("last_seen"),
                                           F.max("asked_at").alias("last_asked")).where("listed")
    reason = (F.when(F.col("last_asked").isNotNull() & (F.col("last_seen").isNull() | (F.col("last_asked") > F.col("last_seen"))), "unanswered")
              .when(F.col("last_seen").isNull(), "new")
              .when(F.col("last_seen") + F.expr(f"INTERVAL {max_age}") < start, "stale"))
    return videos.select("video_id", reason.alias("reason"), "last_seen").where(F.col("reason").isNotNull())


def request_batches(planned: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Comma-joined ids, at most ``size`` each, filled within ranges of ids."""
    number = F.row_number().over(Window.partitionBy("_range").orderBy("video_id")) - 1
    return (in_ranges(planned.select("video_id"), ["video_id"]).withColumn("batch", F.floor(number / size))
            .groupBy("_range", "batch").agg(F.array_join(F.sort_array(F.collect_list("video_id")), ",").alias("request_ids"))
            .select("request_ids"))


# Reference SQL (DuckDB) over the landed tables.
PLAN_INCREMENTAL_FETCH_SQL = """
WITH listed AS (SELECT DISTINCT it.contentDetails.videoId AS video_id FROM (
    SELECT unnest(items) AS it FROM playlist_pages WHERE CAST(fetched_at AS DATE) = DATE '2024-12-18')
  WHERE it.contentDetails.videoId IS NOT NULL AND it.contentDetails.videoId NOT IN (SELECT video_id FROM excluded_videos)),
earlier AS (SELECT * FROM video_pages WHERE fetched_at < TIMESTAMP '2024-12-18'),
seen AS (SELECT video_id, max(seen_at) AS last_seen FROM (
    SELECT video_id, TIMESTAMP '2024-12-01 02:00:00' AS seen_at FROM video_extract
    UNION ALL SELECT it.id, fetched_at FROM (SELECT fetched_at, unnest(items) AS it FROM earlier)) GROUP BY video_id),
asked AS (SELECT video_id, max(fetched_at) AS last_asked FROM (
    SELECT fetched_at, unnest(string_split(request_ids, ',')) AS video_id FROM earlier) GROUP BY video_id),
reasons AS (SELECT l.video_id, CASE WHEN last_asked > coalesce(last_seen, TIMESTAMP '1900-01-01') THEN 'unanswered'
    WHEN last_seen IS NULL THEN 'new' WHEN last_seen < TIMESTAMP '2024-12-11' THEN 'stale' END AS reason, last_seen
  FROM listed l LEFT JOIN seen s ON s.video_id = l.video_id LEFT JOIN asked a ON a.video_id = l.video_id)
SELECT * FROM reasons WHERE reason IS NOT NULL
"""
