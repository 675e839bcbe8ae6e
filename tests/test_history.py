"""Histories, snapshots, monthly figures and published tables: reference SQL, hand-worked cases, late pages, repeated runs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from channelscope import jobs
from channelscope.operators import changes, cleaning, history, quality
from channelscope.plans import growing_raw, publish, refresh
from channelscope.plans.history import MonthlyFigures, RunSnapshots, VideoHistory
from channelscope.plans.refresh import stored_marts
from channelscope.plans.warehouse import default_warehouse
from channelscope.schemas import RAW_NAMES
from channelscope.sources.store import TableStore
from channelscope.sources.tables import load, raw_table
from channelscope.streaming.channel_runs import run_channel_changes
from channelscope.streaming.view_surges import STREAM_VIEW_SURGES_SQL, run_view_surges
from tests.compare import assert_same, duck, same_rows
SEEN = ("video_id string, seen_at string, title string, duration string, channel_id string, published_at string, "
        "view_count long, like_count long, comment_count long")


@pytest.fixture
def store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="channelscope-history-"))


def seen(spark, *rows):
    """Observations made up for the test: (video, day and time, title, duration, channel, views)."""
    full = [(v, f"2024-12-{at}", t, d, c, "2024-01-05 00:00:00", n, 0, None) for v, at, t, d, c, n in rows]
    return (spark.createDataFrame(full, SEEN).withColumn("seen_at", F.col("seen_at").cast("timestamp_ntz"))
            .withColumn("published_at", F.col("published_at").cast("timestamp_ntz")))


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_history_takes_late_and_repeated_pages(spark, store):
    first = [("a", "01 02:00:00", "old", None, "c", 1), ("b", "01 02:00:00", None, "x", "c", 1)]
    later = [("a", "09 02:00:00", "old", None, "c", 1), ("a", "12 02:00:00", "new", None, "c", 1), ("b", "12 02:00:00", "b", "x", "c", 1)]
    late = [("a", "05 02:00:00", "new", "y", "c", 1), ("a", "05 02:00:00", "new", None, "c", 1)]
    stored = VideoHistory(store)
    stored.start(seen(spark, *first))
    for run in (later, late, later):
        stored.add(seen(spark, *run))
    day = lambda n: dt.datetime(2024, 12, n, 2)
    assert rows(stored.table()) == [
        ("a", 1, "old", None, day(1), day(5)), ("a", 2, "new", "y", day(5), day(9)), ("a", 3, "old", None, day(9), day(12)),
        ("a", 4, "new", None, day(12), None), ("b", 1, "b", "x", day(12), None)]
    before = stored.versions.batches()
    stored.add(seen(spark, *late))
    assert stored.versions.batches() == before


def test_one_snapshot_can_be_rebuilt_alone(spark, store):
    every = seen(spark, ("a", "01 02:00:00", "t", None, "c", 5), ("b", "01 02:00:00", "t", None, "c", None),
                 ("a", "08 02:00:00", "t", None, "d", 9), ("a", "08 01:00:00", "t", None, "c", 99), ("e", "08 02:00:00", "t", None, "c", 2))
    snapshots = RunSnapshots(store)
    dates = snapshots.backfill(every)
    day = dt.date(2024, 12, 1), dt.date(2024, 12, 8)
    want = [(day[0], "c", 2, 5, None), (day[1], "c", 2, 2, -3), (day[1], "d", 1, 9, None)]
    assert rows(snapshots.gains(dates)) == sorted(want, key=repr)
    versions = store.versions("snapshots", str(day[0]))
    snapshots.build(day[1], every)
    assert rows(snapshots.gains(dates)) == sorted(want, key=repr) and store.versions("snapshots", str(day[0])) == versions


def test_changed_months_equal_a_full_rebuild(spark, data_root, store):
    loaded = history.loaded_observations(raw_table(spark, f"{data_root}/odd"))
    fetched = history.fetched_observations(load(spark, f"{data_root}/odd", "video_pages"))
    figures = MonthlyFigures(store)
    figures.start(loaded)
    for day in (8, 13, 18):
        run = fetched.where(F.to_date("seen_at") == dt.date(2024, 12, day))
        assert not figures.apply(run).isEmpty()
        batches = figures.months.batches()
        assert figures.apply(run).isEmpty() and figures.months.batches() == batches
    rebuilt = MonthlyFigures(store.within("rebuilt"))
    rebuilt.start(figures.states.read().select("video_id", "state.*"))
    assert rows(figures.table()) == rows(rebuilt.table())


def test_a_stopped_refresh_is_made_up_for(spark, store):
    figures = MonthlyFigures(store)
    figures.start(seen(spark, ("a", "01 02:00:00", "t", None, "c", 5)))
    replace, figures._replace_months = figures._replace_months, lambda: None  # stops between the two steps
    figures.apply(seen(spark, ("a", "08 02:00:00", "t", None, "d", 7)))
    figures._replace_months = replace
    figures.apply(seen(spark, ("b", "13 02:00:00", "t", None, "c", 1)))
    month = dt.date(2024, 1, 1)
    assert rows(figures.table()) == [("c", month, 1, 1, 0, 0), ("d", month, 1, 7, 0, 0)]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_clean_part_passes_all_checks_and_no_row_is_lost(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    jobs.publish_reports_after_quarantine(spark, folder)
    store = default_warehouse(spark, folder).within("clean")
    assert quality.suite(stored_marts(store)).where("failures != 0").isEmpty()
    assert len(store.tables("reports")) == 4
    aside, raw = store.read("quarantine", "raw_rows"), raw_table(spark, folder)
    assert {r["reason"] for r in aside.select("reason").distinct().collect()} == {"missing_key", "repeated_id"}
    own = [c for c in RAW_NAMES if c not in cleaning.CHANNEL_ORDER]
    together = store.read("raw", "video_raw").select(own).unionByName(aside.select(own))
    assert rows(together) == rows(raw.select(own))


def test_dashboard_cards_equal_their_own_queries(spark, data_root):
    folder = f"{data_root}/odd"
    cards = jobs.publish_dashboard(spark, folder).collect()
    for name in publish.CARDS:
        own = getattr(jobs, name)(spark, folder)
        measures = [c for c, kind in own.dtypes if kind not in ("string", "date") and c not in ("rank", "year")]
        label = next((c for c in publish.LABELS if c in own.columns), None)
        want = [(r["channel_name"] if "channel_name" in own.columns else r["channel_id"], None if label is None else str(r[label]), m,
                 None if r[m] is None else float(r[m])) for r in own.collect() for m in measures]
        assert same_rows([tuple(r)[1:] for r in cards if r["card"] == name], want) == (True, ""), name


def test_dashboard_is_served_with_other_parameters_from_stored_marts(spark, data_root, store):
    raw = raw_table(spark, f"{data_root}/odd")
    publish.publish_dashboard(store, raw)
    versions = store.versions("marts", "metrics")
    served = publish.serve_dashboard(store, k=1, fx=1.0)
    assert store.versions("marts", "metrics") == versions
    assert {r["label"] for r in served.where("card = 'dash_top_viewed_videos'").select("label").distinct().collect()} == {"1"}
    with pytest.raises(ValueError):
        publish.serve_dashboard(store, colour="red")


def test_streamed_channel_changes_do_not_depend_on_batches(spark, data_root, store):
    pages = load(spark, f"{data_root}/odd", "channel_pages")
    landing = f"{tempfile.mkdtemp(prefix='channelscope-stream-')}/channel_pages.parquet"
    want = rows(changes.channel_changes(pages))
    last = F.to_date("fetched_at") == dt.date(2024, 12, 18)
    for part in (~last & (F.col("fetch_id") % 3 != 0), last & (F.col("fetch_id") % 2 == 0), ~last & (F.col("fetch_id") % 3 == 0),
                 last & (F.col("fetch_id") % 2 != 0)):
        pages.where(part).repartition(3).write.mode("append").parquet(landing)
        sink = run_channel_changes(spark, landing, store, "runs", max_files_per_trigger=1)
    assert rows(sink.table()) == want
    assert rows(run_channel_changes(spark, landing, store, "runs").table()) == want


def test_runs_applied_in_any_order_give_one_raw_table(spark, data_root, store):
    folder = f"{data_root}/odd"
    videos, channels = load(spark, folder, "video_pages"), load(spark, folder, "channel_pages")
    at_once, one_by_one = growing_raw.GrowingRaw(store.within("a")), growing_raw.GrowingRaw(store.within("b"))
    for growing in (at_once, one_by_one):
        growing.start(raw_table(spark, folder), channels)
    at_once.apply(videos, channels)
    for day in (18, 1, 8, 13, 8):
        on_day = F.to_date("fetched_at") == dt.date(2024, 12, day)
        one_by_one.apply(videos.where(on_day), channels.where(on_day))
    assert rows(at_once.table()) == rows(one_by_one.table())
    batches = at_once.videos.batches()
    at_once.apply(videos, channels)
    assert at_once.videos.batches() == batches


def test_request_batches_hold_each_planned_id_once(spark, data_root):
    folder = f"{data_root}/sf0.01"
    planned = [r["video_id"] for r in jobs.plan_incremental_fetch(spark, folder).collect()]
    batches = [r["request_ids"].split(",") for r in default_warehouse(spark, folder).read("plans", "request_batches").collect()]
    assert max(map(len, batches)) == 50 and sorted(sum(batches, [])) == sorted(planned)


ITEMS = ("items array<struct<id: string, snippet: struct<title: string, tags: array<string>, publishedAt: string, channelId: string, "
         "channelTitle: string>, statistics: struct<viewCount: string, likeCount: string, commentCount: string>, "
         "contentDetails: struct<duration: string>>>")


def test_surges_follow_fetch_times_not_landing(spark, data_root, store):
    """Late pages add and withdraw alerts; the end result is the batch answer."""
    folder = f"{data_root}/odd"
    pages = load(spark, folder, "video_pages")
    landing = f"{tempfile.mkdtemp(prefix='channelscope-stream-')}/video_pages.parquet"
    loaded = history.loaded_observations(raw_table(spark, folder)).where("view_count is not null").select(
        "video_id", F.col("seen_at").alias("fetched_at"), F.col("view_count").alias("views"))
    for day in (18, 8, 13):
        pages.where(F.to_date("fetched_at") == dt.date(2024, 12, day)).repartition(2).write.mode("append").parquet(landing)
        sink = run_view_surges(spark, landing, loaded, store, "surges", max_files_per_trigger=1)
    assert_same(sink.table(), duck(folder), STREAM_VIEW_SURGES_SQL)
