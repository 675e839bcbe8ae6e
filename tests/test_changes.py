"""Change capture, growth and velocity against reference SQL; upsert laws."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from channelscope import jobs
from channelscope.operators import changes
from channelscope.schemas import RAW_NAMES
from channelscope.sources.tables import load, raw_table
from tests.compare import assert_same, duck

CASES = {
    "capture_channel_changes": (jobs.capture_channel_changes, changes.CAPTURE_CHANNEL_CHANGES_SQL),
    "channel_subscriber_growth": (jobs.channel_subscriber_growth,
                                  changes.CHANNEL_SUBSCRIBER_GROWTH_SQL),
    "video_view_velocity": (jobs.video_view_velocity, changes.VIDEO_VIEW_VELOCITY_SQL),
    "capture_video_changes": (jobs.capture_video_changes, changes.CAPTURE_VIDEO_CHANGES_SQL),
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_changes_match_reference_sql(spark, data_root, dataset, name):
    job, sql = CASES[name]
    folder = f"{data_root}/{dataset}"
    assert_same(job(spark, folder), duck(folder), sql)


def test_upsert_keeps_one_row_per_video_and_is_idempotent(spark, data_root):
    folder = f"{data_root}/odd"
    prior = raw_table(spark, folder)
    pages = load(spark, folder, "video_pages")
    channel_pages = load(spark, folder, "channel_pages")
    merged = changes.upsert_raw(prior, pages, channel_pages)
    assert merged.count() == merged.select("video_id").distinct().count()
    ids = prior.select("video_id").union(
        pages.select(F.explode("items.id").alias("video_id"))).where("video_id IS NOT NULL")
    assert merged.count() == ids.distinct().count()
    again = changes.upsert_raw(merged.select(*RAW_NAMES), pages, channel_pages)
    # Compared as collected multisets: exceptAll over this plan hits an optimizer error.
    rows = lambda df: Counter(tuple(r) for r in df.drop("source").collect())
    assert rows(again) == rows(merged)
    assert merged.where("source = 'pages'").count() == again.where("source = 'pages'").count()
