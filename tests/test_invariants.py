"""Totals that must agree across jobs on the same raw table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from channelscope import jobs


def total(df, col):
    return df.agg(F.sum(col)).first()[0] or 0


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_same_join_same_totals(spark, folder):
    assert total(jobs.report_avg_video_duration(spark, folder), "total_views") == \
        total(jobs.dash_duration_buckets(spark, folder), "total_views")
    assert total(jobs.dash_subscribers_vs_views(spark, folder), "total_views") == \
        total(jobs.dash_views_to_subscribers(spark, folder), "total_views")
    assert total(jobs.report_monthly_views(spark, folder), "total_monthly_views") >= \
        total(jobs.dash_monthly_views(spark, folder), "total_monthly_views")


def test_yearly_revenue_rolls_up_monthly(spark, folder):
    monthly = (jobs.dash_monthly_revenue(spark, folder)
               .groupBy("channel_id", F.year("month").cast("long").alias("year"))
               .agg(F.sum("total_monthly_views").alias("v")))
    yearly = jobs.dash_yearly_revenue(spark, folder).select(
        "channel_id", "year", F.col("total_yearly_views").alias("v"))
    assert monthly.exceptAll(yearly).count() == 0 and yearly.exceptAll(monthly).count() == 0


def test_calendar_views_agree(spark, folder):
    weekly = total(jobs.weekly_views_by_channel(spark, folder), "total_views")
    monthly = total(jobs.cumulative_views_by_channel(spark, folder), "monthly_views")
    share = total(jobs.channel_share_of_monthly_views(spark, folder), "channel_views")
    change = total(jobs.monthly_views_change(spark, folder), "total_views")
    assert weekly == monthly == share == change
    by_day = total(jobs.views_by_day_of_week(spark, folder), "videos")
    by_hour = total(jobs.views_by_publish_hour(spark, folder), "videos")
    assert by_day == by_hour


def test_cumulative_ends_at_channel_total(spark, folder):
    cumulative = jobs.cumulative_views_by_channel(spark, folder)
    last = (cumulative.groupBy("channel_id")
            .agg(F.max_by("cumulative_views", "month").alias("last"),
                 F.sum("monthly_views").alias("sum")))
    assert last.where("last != sum").count() == 0
