"""Streaming jobs over the video-detail page landing folder.

* Latest counters per video: a streaming aggregation keeps, per video id,
  the maximum of (fetch time, has views, views, ...) in the state store.  Max
  is order-free and idempotent, so a page that lands late never replaces a
  newer one and a copied page changes nothing.  Each micro-batch appends the
  new state of the videos it changed (work proportional to the batch, not to
  the table); at the end of a run these rows are merged into a table with one
  row per video.
* Monthly views per channel: totals over that table, where every video
  counts once with its newest views, so a video fetched three times counts
  once.
* Hourly page counts: pages landing more than 24 hours after their fetch
  are set aside in a quarantine table; the others are deduplicated by fetch
  id within a 24-hour watermark and counted per fetch hour.

Every sink writes into versioned folders named by batch id; a batch
replayed after a restart from the checkpoint supersedes its earlier copy (or
is skipped when already committed), so the output is exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from channelscope.functions.calendar import month_start
from channelscope.schemas import VIDEO_PAGES
from channelscope.sources.pages import parse_utc
from channelscope.sources.store import TableStore

LATE_AFTER = "24 hours"

STATE_SCHEMA = T.StructType([
    T.StructField("video_id", T.StringType()), T.StructField("channel_id", T.StringType()),
    T.StructField("view_count", T.LongType()), T.StructField("like_count", T.LongType()),
    T.StructField("comment_count", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("publishedAt", T.TimestampNTZType()),
])
LOG_SCHEMA = T.StructType(STATE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])


FILES_PER_TRIGGER = 1000


def landing_stream(spark: SparkSession, landing: str, schema: T.StructType,
                   max_files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Landed pages as a stream (files are taken in landing order).

    ``landing`` is a table of one or many files; files added later are picked
    up by the next run.  Streams take a single file only through a pattern, so
    the path is given as one that matches nothing but itself.
    """
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", str(max_files_per_trigger))
            .parquet(f"{landing[:-1]}[{landing[-1]}]"))


def latest_per_video(pages: DataFrame) -> DataFrame:
    """Streaming aggregation: per video id, the item of the newest fetch (ties: most views)."""
    items = pages.select("fetched_at", F.explode("items").alias("it")).where(
        F.col("it.id").isNotNull())
    best = F.max(F.struct(
        F.col("fetched_at"),
        F.col("it.statistics.viewCount").try_cast("long").isNotNull().alias("has_views"),
        F.col("it.statistics.viewCount").try_cast("long").alias("view_count"),
        F.col("it.snippet.channelId").alias("channel_id"),
        F.col("it.statistics.likeCount").try_cast("long").alias("like_count"),
        F.col("it.statistics.commentCount").try_cast("long").alias("comment_count"),
        parse_utc(F.col("it.snippet.publishedAt")).alias("publishedAt")))
    return items.groupBy(F.col("it.id").alias("video_id")).agg(best.alias("s")).select(
        "video_id", "s.channel_id", "s.view_count", "s.like_count", "s.comment_count",
        "s.fetched_at", "s.publishedAt")


class LatestStatsSink:
    """foreachBatch sink: each micro-batch appends the new state of the videos it changed.

    The streaming aggregation emits, per changed video, its complete newest
    state, so the table is simply the row of the latest batch per video; no
    batch rewrites earlier rows.  A batch replayed after a restart writes a
    new copy of the same rows, and readers take one copy per batch id.
    """

    def __init__(self, store: TableStore, name: str):
        self.store, self.name, self.by_video = store, name, f"{name}_by_video"

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        rows = updated.select(*STATE_SCHEMA.names).withColumn("batch_id", F.lit(batch_id))
        self.store.append_batch(rows, "streams", self.name, batch_id)

    def state(self) -> DataFrame:
        """One row per video: its newest state (the row of the last batch that changed it)."""
        merged = self.store.current("streams", self.by_video)
        log = self.store.read_batches("streams", self.name, LOG_SCHEMA, after=self.store.batch_of(merged))
        if merged:
            log = log.unionByName(self.store.spark.read.schema(STATE_SCHEMA).parquet(merged)
                                  .withColumn("batch_id", F.lit(-1).cast("long")))
        rest = [c for c in STATE_SCHEMA.names if c != "video_id"]
        return (log.groupBy("video_id")
                .agg(F.max_by(F.struct(*rest), F.col("batch_id")).alias("s"))
                .select("video_id", "s.*"))

    def merge(self) -> None:
        """Store one row per video, so that later reads take this table and newer batches only."""
        batches = [self.store.batch_of(v) for v in self.store.versions("streams", self.name)]
        merged = self.store.batch_of(self.store.current("streams", self.by_video))
        if batches and (merged is None or max(batches) > merged):
            self.store.append_batch(self.state(), "streams", self.by_video, max(batches))

    def monthly(self) -> DataFrame:
        """Views and videos per channel and publish month over the current state.

        Each video counts once with its newest views, so a re-fetched video
        replaces its earlier contribution instead of adding to it.
        """
        state = self.state().where(F.col("channel_id").isNotNull()
                                   & F.col("publishedAt").isNotNull())
        return state.groupBy("channel_id", month_start("publishedAt").alias("month")).agg(
            F.sum(F.coalesce("view_count", F.lit(0))).cast("long").alias("total_views"),
            F.count(F.lit(1)).alias("videos"))


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Per-video state grows with the videos; keep it in RocksDB unless the session chose."""
    if not spark.conf.get(STATE_STORE, None):
        spark.conf.set(STATE_STORE, ROCKSDB)


def run_latest_stats(spark: SparkSession, landing: str, store: TableStore, name: str,
                     max_files_per_trigger: int = FILES_PER_TRIGGER) -> LatestStatsSink:
    """Process every page available now, resuming from the checkpoint of earlier runs."""
    use_rocksdb_state(spark)
    sink = LatestStatsSink(store, name)
    query = (latest_per_video(landing_stream(spark, landing, VIDEO_PAGES, max_files_per_trigger))
             .writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    sink.merge()
    return sink


def requested_ids(request_ids) -> F.Column:
    return F.when(F.length(request_ids) == 0, F.lit(0)).otherwise(
        F.size(F.split(request_ids, ",")))


def _is_late(pages: DataFrame) -> F.Column:
    return F.col("landed_at") > F.col("fetched_at") + F.expr(f"INTERVAL {LATE_AFTER}")


HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("pages", T.LongType()),
    T.StructField("items", T.LongType()), T.StructField("requested", T.LongType())])


class WindowTableSink:
    """foreachBatch sink replacing updated window rows in a versioned table."""

    def __init__(self, store: TableStore, name: str, key: str, schema: T.StructType):
        self.store, self.name, self.key, self.schema = store, name, key, schema

    def table(self) -> DataFrame:
        version = self.store.current("streams", self.name)
        if version is None:
            return self.store.spark.createDataFrame([], self.schema)
        return self.store.spark.read.parquet(version)

    def __call__(self, updated: DataFrame, batch_id: int) -> None:
        done = self.store.batch_of(self.store.current("streams", self.name))
        if done is not None and done >= batch_id:
            return
        updated = updated.select(*self.schema.names)
        merged = self.table().join(updated.select(self.key), self.key, "left_anti").unionByName(
            updated)
        target = self.store.new_version_dir("streams", self.name, batch_id)
        merged.write.parquet(target)
        self.store.commit(target)


def run_hourly_pages(spark: SparkSession, landing: str, store: TableStore, name: str,
                     max_files_per_trigger: int = FILES_PER_TRIGGER) -> WindowTableSink:
    """Count on-time pages per fetch hour; quarantine late pages."""
    use_rocksdb_state(spark)
    pages = landing_stream(spark, landing, VIDEO_PAGES, max_files_per_trigger)
    late = pages.where(_is_late(pages))
    quarantine = (late.select("fetch_id", "request_ids", "fetched_at", "landed_at")
                  .writeStream.foreachBatch(
                      lambda df, bid: store.append_batch(df, "quarantine", f"{name}_late", bid))
                  .option("checkpointLocation", f"{store.root}/checkpoints/{name}_late")
                  .trigger(availableNow=True).start())
    # Watermarks need a zoned timestamp; the session zone is UTC, so the
    # instant equals the stored wall-clock time.
    on_time = (pages.where(~_is_late(pages))
               .withColumn("event_time", F.col("fetched_at").cast("timestamp"))
               .withWatermark("event_time", LATE_AFTER)
               .dropDuplicatesWithinWatermark(["fetch_id"]))
    hourly = on_time.groupBy(F.window("event_time", "1 hour")).agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum(F.size(F.coalesce("items", F.array()))).cast("long").alias("items"),
        F.sum(requested_ids(F.col("request_ids"))).cast("long").alias("requested"))
    sink = WindowTableSink(store, name, "window_start", HOURLY_SCHEMA)
    counted = (hourly.select(F.col("window.start").cast("timestamp_ntz").alias("window_start"),
                             "pages", "items", "requested")
               .writeStream.outputMode("update").foreachBatch(sink)
               .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
               .trigger(availableNow=True).start())
    quarantine.awaitTermination()
    counted.awaitTermination()
    return sink
