"""Channel changes from run to run, as a stream over the channel-lookup landing folder.

A run is a day of lookups.  It is complete once pages of a later run have landed, or
when a pass over the landing folder ends; only then are its channels compared with
those of the run before, so a channel is not reported gone while its page is still to
come.  Each micro-batch stores the channel states it brings and works out again only
the runs it touches: a page that lands after its run was reported corrects that run
and the next one.

States and changes are written per batch and per run, each visible as a whole, so a
batch replayed after a stop neither loses nor repeats rows.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelscope.operators.changes import compare_states
from channelscope.schemas import CHANNEL_PAGES
from channelscope.sources.store import TableStore
from channelscope.streaming.video_stats import FILES_PER_TRIGGER, landing_stream

STATE = ("run_date date, channel_id string, fetched_at timestamp_ntz, views decimal(38,0), title string, "
         "subscribers_text string, views_text string, videos_text string")
CHANGES = ("run_date date, channel_id string, change string, subscriber_delta bigint, view_delta bigint, title_changed boolean")


def page_states(pages: DataFrame) -> DataFrame:
    """Per run and channel, the item of the latest-fetched page (ties: most views); a run without items has a NULL channel."""
    items = pages.select(F.to_date("fetched_at").alias("run_date"), "fetched_at", F.explode_outer("items").alias("it"))
    views = F.col("it.statistics.viewCount")
    return latest(items.select(
        "run_date", F.col("it.id").alias("channel_id"), "fetched_at", views.try_cast("decimal(38,0)").alias("views"),
        F.col("it.snippet.title").alias("title"), F.col("it.statistics.subscriberCount").alias("subscribers_text"),
        views.alias("views_text"), F.col("it.statistics.videoCount").alias("videos_text")))


def latest(states: DataFrame) -> DataFrame:
    rest = [c for c in states.columns if c not in ("run_date", "channel_id")]
    return states.groupBy("run_date", "channel_id").agg(F.max(F.struct(*rest)).alias("s")).select("run_date", "channel_id", "s.*")


class ChannelRunsSink:
    """foreachBatch sink that keeps channel states and, per complete run, the changes since the run before."""

    def __init__(self, store: TableStore, name: str):
        self.store, self.name, self.changes = store, name, f"streams-{name}"

    def _states(self) -> DataFrame:
        return self.store.read_batches("streams", self.name, STATE)

    def _runs(self) -> list[dt.date]:
        return sorted(row["run_date"] for row in self._states().select("run_date").distinct().collect())

    def __call__(self, pages: DataFrame, batch_id: int) -> None:
        self.store.append_batch(page_states(pages), "streams", self.name, batch_id)
        touched = {row["run_date"] for row in self.store.read_batches(
            "streams", self.name, STATE, after=batch_id - 1).select("run_date").distinct().collect()}
        runs = self._runs()
        self._compare(runs, [run for run in runs[:-1] if run in touched or not self.store.exists(self.changes, str(run))])

    def finish(self) -> None:
        """All pages that have landed are read: the last run is complete too."""
        runs = self._runs()
        self._compare(runs, runs[-1:])

    def _compare(self, runs: list[dt.date], wanted: list[dt.date]) -> None:
        """Replace the changes of the wanted runs and of the runs after them that were reported already."""
        after = {runs[i + 1] for i, run in enumerate(runs[:-1]) if run in wanted and self.store.exists(self.changes, str(runs[i + 1]))}
        for i, run in enumerate(runs):
            if i == 0 and run in wanted:
                self.store.replace(self.store.spark.createDataFrame([], CHANGES), self.changes, str(run))
            elif i and (run in wanted or run in after):
                states = latest(self._states().where(F.col("run_date").isin(run, runs[i - 1]) & F.col("channel_id").isNotNull()))
                before = states.where(F.col("run_date") == runs[i - 1]).withColumn("run_date", F.lit(run))
                self.store.replace(compare_states(states.where(F.col("run_date") == run), before), self.changes, str(run))

    def table(self) -> DataFrame:
        """The changes of all runs reported so far."""
        reported = [self.store.read(self.changes, run) for run in self.store.tables(self.changes) if self.store.exists(self.changes, run)]
        return reduce(DataFrame.unionByName, reported or [self.store.spark.createDataFrame([], CHANGES)])


def run_channel_changes(spark: SparkSession, landing: str, store: TableStore, name: str,
                        max_files_per_trigger: int = FILES_PER_TRIGGER) -> ChannelRunsSink:
    """Process every page available now, resuming from the checkpoint of earlier passes."""
    sink = ChannelRunsSink(store, name)
    query = (landing_stream(spark, landing, CHANNEL_PAGES, max_files_per_trigger)
             .writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    sink.finish()
    return sink
