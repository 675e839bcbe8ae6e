"""CSV staging round trip, failing loads, and the versioned store under stops and reruns."""

from __future__ import annotations

import os
import tempfile

import pytest

from channelscope import jobs
from channelscope.sources.store import NoCommittedVersion, TableStore
from channelscope.sources.tables import raw_table


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="channelscope-test-")


def test_stage_roundtrip_job_equals_input(spark, data_root):
    folder = f"{data_root}/odd"
    staged = jobs.stage_raw_csv_roundtrip(spark, folder)
    raw = raw_table(spark, folder)
    assert staged.exceptAll(raw).count() == 0 and raw.exceptAll(staged).count() == 0


def test_store_hides_uncommitted_versions(spark):
    store = TableStore(spark, _scratch())
    with pytest.raises(NoCommittedVersion):
        store.read("raw", "t")
    store.replace(spark.range(3), "raw", "t")
    # A stopped writer leaves files but no commit marker.
    spark.range(100).write.parquet(store.new_version_dir("raw", "t"))
    assert store.read("raw", "t").count() == 3
    store.replace(spark.range(5), "raw", "t")
    assert store.read("raw", "t").count() == 5


def test_channel_item_without_a_field_fails(spark):
    from channelscope.sources.pages import channel_items
    from channelscope.schemas import CHANNEL_PAGES
    # Made-up channel page whose only item lacks its subscriber count.
    item = {"id": "UCx", "snippet": {"title": "x"},
            "statistics": {"subscriberCount": None, "viewCount": "1", "videoCount": "2"},
            "contentDetails": {"relatedPlaylists": {"uploads": "UUx"}}}
    pages = spark.createDataFrame([(1, None, [item])], CHANNEL_PAGES)
    with pytest.raises(Exception):
        channel_items(pages).collect()


def test_json_pages_read_like_parquet_pages(spark, data_root):
    from channelscope.sources.tables import load, load_json_pages
    pages = load(spark, f"{data_root}/odd", "video_pages")
    folder = f"{_scratch()}/json"
    pages.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(folder)
    back = load_json_pages(spark, folder, "video_pages")
    assert back.exceptAll(pages).count() == 0 and pages.exceptAll(back).count() == 0


def test_marts_as_sql_views(spark):
    from channelscope.operators.marts import build_marts
    from tests.golden import raw_frame
    build_marts(raw_frame(spark)).register_views(prefix="g_")
    assert spark.sql("SELECT count(*) AS n FROM g_metrics JOIN g_channel USING (channel_id)"
                     ).first().n == 8


def test_many_folders_in_one_scan(spark, data_root):
    from channelscope.sources.tables import load, load_many
    both = load_many(spark, [f"{data_root}/sf0.001", f"{data_root}/odd"], "video_extract")
    assert both.count() == (load(spark, f"{data_root}/sf0.001", "video_extract").count()
                            + load(spark, f"{data_root}/odd", "video_extract").count())
