"""Stored histories that grow by one fetch run at a time.

* ``VideoHistory``: every title and duration a video has had, with validity times.
* ``RunSnapshots``: one table per run date with the last known state of every video.
* ``MonthlyFigures``: monthly totals per channel, of which a run replaces only those
  that it changed.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelscope.functions.calendar import month_start
from channelscope.operators.history import latest_states, title_versions
from channelscope.session import cut_lineage
from channelscope.sources.keyed import KeyedTable
from channelscope.sources.pages import on_run_date
from channelscope.sources.store import TableStore


class VideoHistory:
    """Title versions, kept beside the sightings they come from.

    A page that lands late can split a version in two, so the versions of the
    videos it shows are worked out again from all their sightings.
    """

    def __init__(self, store: TableStore):
        self.sightings = KeyedTable(store, "history", "video_sightings", ["video_id", "seen_at"])
        self.versions = KeyedTable(store, "history", "video_versions", ["video_id"])

    def start(self, seen: DataFrame) -> None:
        self.sightings.replace(self._sightings(seen))
        self.versions.replace(self._versions(self.sightings.read()))

    def add(self, seen: DataFrame) -> None:
        """Add the observations of a further run; adding them again changes nothing."""
        new = self.sightings.raise_to(self._sightings(seen), "named")
        if not new.isEmpty():
            self.versions.change(self._versions(self.sightings.read().join(new, "video_id", "left_semi")))

    @staticmethod
    def _sightings(seen: DataFrame) -> DataFrame:
        """One per video and time, the greatest title and duration seen then."""
        return seen.where(F.col("title").isNotNull()).groupBy("video_id", "seen_at").agg(F.max(F.struct("title", "duration")).alias("named"))

    @staticmethod
    def _versions(sightings: DataFrame) -> DataFrame:
        return title_versions(sightings.select("video_id", "seen_at", "named.*"))

    def table(self) -> DataFrame:
        return self.versions.read().select("video_id", "version", "title", "duration", "valid_from", "valid_to")


class RunSnapshots:
    """What was known at the end of each run date; a date is built from the snapshot before it and its own pages."""

    LAYER = "snapshots"

    def __init__(self, store: TableStore):
        self.store = store

    def dates(self) -> list[dt.date]:
        """Dates with a complete snapshot, in order."""
        names = self.store.tables(self.LAYER)
        return sorted(dt.date.fromisoformat(name) for name in names if self.store.exists(self.LAYER, name))

    def build(self, run_date: dt.date, seen: DataFrame) -> None:
        """(Re)build the snapshot of one date; ``seen`` may hold observations of other dates too."""
        rows = seen.where(on_run_date(run_date, "seen_at"))
        before = [date for date in self.dates() if date < run_date]
        if before:
            rows = rows.unionByName(self.store.read(self.LAYER, str(before[-1])))
        self.store.replace(latest_states(rows), self.LAYER, str(run_date))

    def backfill(self, seen: DataFrame) -> list[dt.date]:
        """Build the snapshots of all dates with an observation, oldest first."""
        days = seen.select(F.to_date("seen_at").alias("day")).distinct().collect()  # one row per run
        for day in (dates := sorted(row["day"] for row in days)):
            self.build(day, seen)
        return dates

    def gains(self, dates: list[dt.date]) -> DataFrame:
        """Videos, views and views gained since the run before, per run date and channel."""
        runs = [self.store.read(self.LAYER, str(date)).where(F.col("channel_id").isNotNull())
                .groupBy("channel_id").agg(F.count(F.lit(1)).alias("videos"), F.sum(F.coalesce("view_count", F.lit(0))).alias("total_views"))
                .select(F.lit(date).alias("run_date"), F.lit(number).alias("run"), "*") for number, date in enumerate(dates)]
        none = self.store.spark.createDataFrame([], "run_date date, run int, channel_id string, videos long, total_views long")
        totals = cut_lineage(reduce(DataFrame.unionByName, runs, none), "run-totals")
        before = totals.select("channel_id", (F.col("run") + 1).alias("run"), F.col("total_views").alias("before"))
        return totals.join(before, ["channel_id", "run"], "left").select(
            "run_date", "channel_id", "videos", "total_views", (F.col("total_views") - F.col("before")).alias("views_gained"))


FIGURES = ("videos", "total_views", "total_likes", "total_comments")


def monthly_figures(states: DataFrame, sign: Column | None = None) -> DataFrame:
    """Videos and summed counters per channel and publish month; ``sign`` says how often each state counts."""
    times = F.lit(1) if sign is None else sign
    total = lambda column: F.sum(times * F.coalesce(column, F.lit(0))).cast("long")
    return (states.where(F.col("channel_id").isNotNull() & F.col("published_at").isNotNull())
            .groupBy("channel_id", month_start("published_at").alias("month"))
            .agg(F.sum(times).cast("long").alias("videos"), total("view_count").alias("total_views"),
                 total("like_count").alias("total_likes"), total("comment_count").alias("total_comments")))


class MonthlyFigures:
    """Monthly totals and the video states they count.

    A run first stores the states it changed, old beside new, and from those the
    channel months that differ.  A job that stopped in between makes up for the
    second step when the next run is applied.
    """

    STATE = ("channel_id", "published_at", "view_count", "like_count", "comment_count")

    def __init__(self, store: TableStore):
        self.states = KeyedTable(store, "figures", "video_states", ["video_id"])
        self.months = KeyedTable(store, "figures", "channel_months", ["channel_id", "month"])

    def start(self, loaded: DataFrame) -> None:
        """Begin with one state per video: its greatest observation by counters, publish time and channel."""
        order = ("view_count", "like_count", "comment_count", "published_at", "channel_id")
        states = loaded.groupBy("video_id").agg(F.max(F.struct(*order)).alias("s")).select(
            "video_id", F.struct(*[F.col(f"s.{c}") for c in self.STATE]).alias("state"))
        self.states.replace(states.withColumn("old", F.lit(None).cast(states.schema["state"].dataType)))
        self.months.replace(monthly_figures(self.states.read().select("state.*")))

    def apply(self, fetched: DataFrame) -> DataFrame:
        """Give every fetched video its latest state and replace the channel months that this changes.

        Returns those months with ``previous_views``; applying a run again returns and writes nothing.
        """
        if self.states.batches() > self.months.batches():
            self._replace_months()
        order = ("seen_at", "view_count", "like_count", "comment_count", "published_at", "channel_id")
        latest = fetched.groupBy("video_id").agg(F.max(F.struct(*order)).alias("s")).select(
            "video_id", F.struct(*[F.col(f"s.{c}") for c in self.STATE]).alias("state"))
        known = self.states.read().select("video_id", F.col("state").alias("old"))
        changed = cut_lineage(latest.join(known, "video_id", "left").where("not (state <=> old)"), "changed-states")
        if changed.isEmpty():
            return self._with_previous(self.months.read().limit(0), self.months.read().limit(0))
        self.states.change(changed)
        return self._replace_months()

    def _replace_months(self) -> DataFrame:
        both = self.states.last_change().select(F.explode(F.array(
            F.struct(F.lit(1).alias("sign"), "state"), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("state")))).alias("s"))
        added = monthly_figures(both.select("s.sign", "s.state.*"), F.col("sign")).where(" or ".join(f"{c} != 0" for c in FIGURES))
        before = self.months.read()
        sums = [(F.col(f"a.{c}") + F.coalesce(f"b.{c}", F.lit(0))).alias(c) for c in FIGURES]
        after = added.alias("a").join(before.alias("b"), ["channel_id", "month"], "left").select("channel_id", "month", *sums)
        self.months.change(after)
        return self._with_previous(self.months.last_change(), before)

    @staticmethod
    def _with_previous(after: DataFrame, before: DataFrame) -> DataFrame:
        before = before.select("channel_id", "month", F.col("total_views").alias("previous_views"))
        return after.join(before, ["channel_id", "month"], "left").fillna(0, ["previous_views"]).select(
            "channel_id", "month", *FIGURES, "previous_views")

    def table(self) -> DataFrame:
        """The figures of all channel months that have videos."""
        return self.months.read().where("videos > 0").select("channel_id", "month", *FIGURES)
