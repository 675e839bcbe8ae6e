"""Physical plans: no cross products or row-at-a-time Python, filters at the scan, group limits."""

from __future__ import annotations

import contextlib
import io

import pytest

from channelscope import jobs

LAZY_JOBS = [
    "mart_channel", "mart_videos", "mart_videos_full_iso", "mart_date", "mart_metrics",
    "report_avg_engagement_rate", "report_avg_video_duration", "report_monthly_engagement",
    "report_monthly_views", "dash_monthly_engagement", "dash_monthly_views",
    "dash_duration_buckets", "dash_avg_videos_per_month", "dash_avg_monthly_revenue",
    "dash_monthly_revenue", "dash_yearly_revenue", "dash_highest_engagement",
    "dash_top_engaging_videos", "dash_top_viewed_videos", "dash_subscribers_vs_views",
    "dash_views_to_subscribers", "dq_unique", "dq_not_null", "dq_relationships", "dq_suite",
    "validate_raw_table", "duplicate_video_report", "orphan_videos", "ingest_channel_stats",
    "ingest_playlist_video_ids", "ingest_video_details", "join_lookup_semi",
    "filter_exclude_videos", "playlist_detail_gaps", "weekly_views_by_channel",
    "views_by_day_of_week", "views_by_publish_hour", "channel_upload_cadence",
    "monthly_views_change", "cumulative_views_by_channel", "channel_share_of_monthly_views",
    "duration_histogram", "engagement_rank_within_channel", "detect_view_anomalies",
    "approx_view_quantiles_per_channel", "sample_videos_per_channel", "tag_usage_by_channel",
    "top_tags_by_views", "approx_distinct_tags_per_channel", "approx_top_tags",
    "capture_channel_changes", "channel_subscriber_growth", "capture_video_changes",
    "video_view_velocity", "forecast_monthly_views",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_cross_product_or_row_udf(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan


@pytest.mark.parametrize("name", ["dash_top_engaging_videos", "dash_top_viewed_videos",
                                  "top_tags_by_views"])
def test_top_k_uses_group_limit(spark, folder, name):
    assert "WindowGroupLimit" in plan_of(getattr(jobs, name)(spark, folder))


def test_date_filters_reach_the_scan(spark, folder):
    plan = plan_of(jobs.report_avg_engagement_rate(spark, folder))
    assert "GreaterThanOrEqual(publishedAt" in plan and "LessThan(publishedAt" in plan
    plan = plan_of(jobs.join_lookup_semi(spark, folder))
    assert "GreaterThanOrEqual(fetched_at" in plan


def test_scans_read_only_needed_columns(spark, folder):
    plan = plan_of(jobs.report_monthly_views(spark, folder))
    assert "title" not in plan.split("ReadSchema")[1].split("\n")[0]
