"""Column expressions: durations, engagement and money, calendar, text."""

from channelscope.functions.calendar import (
    day_name, day_of_week, month_name, month_start, publish_date, week_number, week_start,
)
from channelscope.functions.durations import (
    duration_category, full_iso_duration_seconds, report_duration_minutes,
    report_duration_seconds,
)
from channelscope.functions.measures import (
    engagement_rate_or_null, engagement_rate_or_zero, estimated_revenue, ratio_of_sums,
    rounded_ratio,
)

__all__ = [
    "day_name", "day_of_week", "month_name", "month_start", "publish_date", "week_number",
    "week_start", "duration_category", "full_iso_duration_seconds",
    "report_duration_minutes", "report_duration_seconds", "engagement_rate_or_null",
    "engagement_rate_or_zero", "estimated_revenue", "ratio_of_sums", "rounded_ratio",
]
