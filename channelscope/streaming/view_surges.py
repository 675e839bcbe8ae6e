"""Alerts for videos whose views have at least doubled since they were last fetched, as a stream over detail pages.

The stream's state holds, per video, when it was fetched and the views found then.  A
micro-batch brings the whole list of each video that it changed, so alerts always
compare neighbours in time of fetching: a page that lands late adds, changes or
withdraws them.  All alerts of a video are replaced together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelscope.schemas import VIDEO_PAGES
from channelscope.sources.keyed import KeyedTable
from channelscope.sources.store import TableStore
from channelscope.streaming.video_stats import FILES_PER_TRIGGER, landing_stream, use_rocksdb_state

ALERTS = ("video_id string, alerts array<struct<fetched_at: timestamp_ntz, views: bigint, previous_fetched_at: timestamp_ntz, "
          "previous_views: bigint, growth: double>>")


def fetched_views(pages: DataFrame) -> DataFrame:
    """Per video, the distinct (fetched_at, views) of its items; as many as it was fetched."""
    items = pages.select("fetched_at", F.explode("items").alias("it")).select(
        F.col("it.id").alias("video_id"), "fetched_at", F.col("it.statistics.viewCount").try_cast("long").alias("views"))
    return items.where("video_id is not null and views is not null").groupBy("video_id").agg(
        F.collect_set(F.struct("fetched_at", "views")).alias("fetches"))


def surges(videos: DataFrame, loaded: DataFrame, factor: float) -> DataFrame:
    """``video_id`` and all its ``alerts``, for videos with their ``fetches``; ``loaded`` holds views from before."""
    own = videos.select("video_id", F.inline("fetches"))
    before = loaded.select("video_id", "fetched_at", "views").join(videos, "video_id", "left_semi")
    views = own.unionByName(before).groupBy("video_id", "fetched_at").agg(F.max("views").alias("views"))
    in_time = Window.partitionBy("video_id").orderBy("fetched_at")  # one row per fetch of a video
    compared = views.select("*", F.lag("fetched_at").over(in_time).alias("previous_fetched_at"),
                            F.lag("views").over(in_time).alias("previous_views"))
    alert = F.when((F.col("previous_views") > 0) & (F.col("views") >= F.col("previous_views") * F.lit(factor)), F.struct(
        "fetched_at", "views", "previous_fetched_at", "previous_views",
        F.try_divide(F.col("views").cast("double"), F.col("previous_views")).alias("growth")))
    return compared.groupBy("video_id").agg(F.collect_list(alert).alias("alerts"))


class SurgeSink:
    """foreachBatch sink: the alerts of every video that a micro-batch changed take the place of earlier ones."""

    def __init__(self, store: TableStore, name: str, loaded: DataFrame, factor: float):
        self.alerts = KeyedTable(store, "streams", name, ["video_id"])
        self.loaded, self.factor = loaded, factor
        if not self.alerts.exists():
            self.alerts.replace(store.spark.createDataFrame([], ALERTS))

    def __call__(self, videos: DataFrame, batch_id: int) -> None:
        self.alerts.change(surges(videos, self.loaded, self.factor))

    def table(self) -> DataFrame:
        return self.alerts.read().select("video_id", F.inline("alerts"))


def run_view_surges(spark: SparkSession, landing: str, loaded: DataFrame, store: TableStore, name: str, factor: float = 2.0,
                    max_files_per_trigger: int = FILES_PER_TRIGGER) -> SurgeSink:
    """Process every page available now, resuming from the checkpoint of earlier passes."""
    use_rocksdb_state(spark)
    sink = SurgeSink(store, name, loaded, factor)
    query = (fetched_views(landing_stream(spark, landing, VIDEO_PAGES, max_files_per_trigger))
             .writeStream.outputMode("update").foreachBatch(sink)
             .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return sink


# Reference SQL (DuckDB) over the landed tables.
STREAM_VIEW_SURGES_SQL = """
WITH seen AS (SELECT video_id, seen_at, max(n) AS views FROM (
    SELECT video_id, TIMESTAMP '2024-12-01 02:00:00' AS seen_at, viewCount AS n FROM video_extract
    UNION ALL SELECT it.id, fetched_at, TRY_CAST(it.statistics.viewCount AS BIGINT) FROM (SELECT fetched_at, unnest(items) AS it FROM video_pages))
  WHERE n IS NOT NULL AND video_id IS NOT NULL GROUP BY ALL)
SELECT video_id, seen_at AS fetched_at, views, previous_fetched_at, previous_views, CAST(views AS DOUBLE) / previous_views AS growth
FROM (SELECT *, lag(seen_at) OVER w AS previous_fetched_at, lag(views) OVER w AS previous_views FROM seen
      WINDOW w AS (PARTITION BY video_id ORDER BY seen_at))
WHERE previous_views > 0 AND views >= 2 * previous_views
"""
