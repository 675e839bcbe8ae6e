"""Streaming jobs equal the batch answer, whatever the landing order, and resume after a stop."""

from __future__ import annotations

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from channelscope import jobs
from channelscope.functions.calendar import month_start
from channelscope.sources.store import TableStore
from channelscope.sources.tables import load
from channelscope.streaming import video_stats


def _land(spark, pages, folder, n_files):
    """Write pages into ``n_files`` files, one per landing-time slice, oldest first."""
    ordered = pages.withColumn("slice", F.ntile(n_files).over(
        Window.orderBy("landed_at", "fetch_id")))
    for i in range(1, n_files + 1):
        ordered.where(F.col("slice") == i).drop("slice").coalesce(1).write.mode("append").parquet(folder)


def _batch_latest(pages):
    items = pages.dropDuplicates(["fetch_id"]).select("fetched_at", F.explode("items").alias("it"))
    best = F.max(F.struct("fetched_at",
                          F.col("it.statistics.viewCount").try_cast("long").isNotNull(),
                          F.col("it.statistics.viewCount").try_cast("long").alias("v"),
                          F.col("it.snippet.channelId").alias("c")))
    return (items.where(F.col("it.id").isNotNull()).groupBy(F.col("it.id").alias("video_id"))
            .agg(best.alias("b")).select("video_id", F.col("b.c").alias("channel_id"),
                                          F.col("b.v").alias("view_count"),
                                          F.col("b.fetched_at").alias("fetched_at")))


def test_latest_stats_resume_and_late_pages(spark, data_root):
    pages = load(spark, f"{data_root}/odd", "video_pages")
    scratch = tempfile.mkdtemp(prefix="channelscope-stream-")
    landing = f"{scratch}/landing"
    # Land the newest fetch run first so that older pages arrive late.
    newest = pages.where(F.to_date("fetched_at") == F.lit("2024-12-18").cast("date"))
    older = pages.where(F.to_date("fetched_at") != F.lit("2024-12-18").cast("date"))
    _land(spark, newest, landing, 2)
    store = TableStore(spark, f"{scratch}/warehouse")
    video_stats.run_latest_stats(spark, landing, store, "latest", max_files_per_trigger=1)
    _land(spark, older, landing, 2)
    # A restart resumes from the checkpoint and only reads the new files.
    sink = video_stats.run_latest_stats(spark, landing, store, "latest", max_files_per_trigger=1)
    got = sink.state().select("video_id", "channel_id", "view_count", "fetched_at")
    want = _batch_latest(pages)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    monthly = sink.monthly()
    direct = (sink.state().where("channel_id IS NOT NULL AND publishedAt IS NOT NULL")
              .groupBy("channel_id", month_start("publishedAt").alias("month"))
              .agg(F.sum(F.coalesce("view_count", F.lit(0))).alias("total_views"),
                   F.count(F.lit(1)).alias("videos")))
    assert monthly.exceptAll(direct).count() == 0 and direct.exceptAll(monthly).count() == 0
    # Running again with nothing new changes nothing.
    again = video_stats.run_latest_stats(spark, landing, store, "latest")
    assert again.state().exceptAll(sink.state()).count() == 0


def test_hourly_pages_and_quarantine(spark, data_root):
    pages = load(spark, f"{data_root}/odd", "video_pages")
    scratch = tempfile.mkdtemp(prefix="channelscope-stream-")
    landing = f"{scratch}/landing"
    _land(spark, pages, landing, 3)
    store = TableStore(spark, f"{scratch}/warehouse")
    sink = video_stats.run_hourly_pages(spark, landing, store, "hourly", max_files_per_trigger=1)
    distinct = pages.dropDuplicates(["fetch_id"])
    late = F.col("landed_at") > F.col("fetched_at") + F.expr("INTERVAL 24 HOURS")
    want = (distinct.where(~late)
            .groupBy(F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("window_start"))
            .agg(F.count(F.lit(1)).alias("pages"),
                 F.sum(F.size(F.coalesce("items", F.array()))).cast("long").alias("items"),
                 F.sum(video_stats.requested_ids(F.col("request_ids"))).cast("long").alias("requested")))
    got = sink.table()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    quarantined = store.read_batches("quarantine", "hourly_late", pages.select(
        "fetch_id", "request_ids", "fetched_at", "landed_at").schema)
    assert quarantined.select("fetch_id").distinct().count() == distinct.where(late).count()


def test_jobs_read_tables_of_one_and_of_many_files(spark, data_root):
    """The registered jobs give the batch answer for a folder of part files too, and pick up new files."""
    pages = load(spark, f"{data_root}/odd", "video_pages")
    scratch = tempfile.mkdtemp(prefix="channelscope-stream-")
    _land(spark, pages.where("fetch_id % 2 = 0"), f"{scratch}/video_pages.parquet", 2)
    jobs.stream_latest_video_stats(spark, scratch)
    _land(spark, pages.where("fetch_id % 2 != 0"), f"{scratch}/video_pages.parquet", 2)
    many, one = jobs.stream_latest_video_stats(spark, scratch), jobs.stream_latest_video_stats(spark, f"{data_root}/odd")
    want = _batch_latest(pages)
    for got in (many, one):
        got = got.select(*want.columns)
        assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0
    hourly = [jobs.stream_late_pages_hourly(spark, folder) for folder in (scratch, f"{data_root}/odd")]
    assert hourly[0].count() > 0 and hourly[0].exceptAll(hourly[1]).count() == 0
