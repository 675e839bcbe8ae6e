"""Tag usage against a plain pandas count; approximate answers within their stated error."""

from __future__ import annotations

import math
import unicodedata

import pandas as pd
import pytest
from pyspark.sql import functions as F

from channelscope import jobs
from channelscope.sources.tables import raw_table


def test_top_tags_rank_rule(spark, data_root):
    got = jobs.top_tags_by_views(spark, f"{data_root}/odd").toPandas()
    usage = jobs.tag_usage_by_channel(spark, f"{data_root}/odd").toPandas()
    for channel, group in usage.groupby("channel_id"):
        ranked = group.sort_values(["total_views", "videos", "tag"],
                                   ascending=[False, False, True]).head(10)
        mine = got[got.channel_id == channel].sort_values("rank")
        assert list(mine.tag) == list(ranked.tag)
        assert list(mine["rank"]) == list(range(1, len(ranked) + 1))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_view_quantiles_rank_error(spark, data_root, dataset):
    folder = f"{data_root}/{dataset}"
    raw = raw_table(spark, folder).where("video_id IS NOT NULL AND channelId IS NOT NULL "
                                         "AND viewCount IS NOT NULL")
    videos = raw.groupBy("video_id", "channelId").agg(F.max("viewCount").alias("v")).toPandas()
    got = jobs.approx_view_quantiles_per_channel(spark, folder).toPandas().set_index("channel_id")
    for channel, group in videos.groupby("channelId"):
        values = group["v"].to_numpy()
        n = len(values)
        row = got.loc[channel]
        assert row["videos"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            x = row[col]
            assert (values < x).sum() <= (q + 0.01) * n
            assert (values <= x).sum() >= (q - 0.01) * n


def test_stratified_sample_bounds_and_repeatability(spark, data_root):
    folder = f"{data_root}/sf0.01"
    raw = raw_table(spark, folder)
    sizes = raw.groupBy("channelId").count().toPandas()
    a = jobs.sample_videos_per_channel(spark, folder, fraction=0.01, seed=5)
    b = jobs.sample_videos_per_channel(spark, folder, fraction=0.01, seed=5)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    drawn = a.groupBy("channelId").count().toPandas()
    merged = sizes.merge(drawn, on="channelId", how="left", suffixes=("_n", "_k"))
    for _, r in merged.iterrows():
        n, k = r["count_n"], r["count_k"]
        assert k >= 1
        assert abs(k - 0.01 * n) <= 3 * math.sqrt(0.01 * n) + 1
    assert a.exceptAll(raw).count() == 0


def test_tags_are_normalised_once(spark, data_root):
    plan = jobs.tag_usage_by_channel(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
