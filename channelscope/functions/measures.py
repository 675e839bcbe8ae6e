"""Engagement ratios and revenue estimates.

Engagement has three meanings in the reports and they are kept apart: a
per-video rate that is 0 without views, a per-video rate that is undefined
(NULL) without views, and a ratio of summed counters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def engagement_rate_or_zero(likes: Column | str, comments: Column | str,
                            views: Column | str) -> Column:
    """(likes + comments) / views when views > 0, else 0."""
    v = _c(views)
    return F.when(v > 0, (_c(likes) + _c(comments)).cast("double") / v).otherwise(F.lit(0.0))


def engagement_rate_or_null(likes: Column | str, comments: Column | str,
                            views: Column | str) -> Column:
    """(likes + comments) / views, NULL when views is 0 or NULL."""
    return F.try_divide((_c(likes) + _c(comments)).cast("double"),
                        F.nullif(_c(views), F.lit(0)).cast("double"))


def ratio_of_sums(likes_sum: Column | str, comments_sum: Column | str,
                  views_sum: Column | str) -> Column:
    """Engagement of a group: summed likes plus comments over summed views, 0 without views."""
    return engagement_rate_or_zero(likes_sum, comments_sum, views_sum)


def estimated_revenue(views: Column | str, cpm: float = 1.2, fx: float = 16500.0) -> Column:
    """((views * cpm) / 1000) * fx in double arithmetic."""
    return ((_c(views).cast("double") * F.lit(float(cpm))) / F.lit(1000.0)) * F.lit(float(fx))


def rounded_ratio(numerator: Column | str, denominator: Column | str, places: int = 1) -> Column:
    """numerator / denominator rounded half away from zero; NULL at a zero or NULL divisor."""
    return F.round(F.try_divide(_c(numerator).cast("double"),
                                F.nullif(_c(denominator), F.lit(0)).cast("double")), places)
