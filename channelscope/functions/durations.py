"""ISO-8601 duration text to numbers, as JVM-side regular expressions.

Two readings exist.  The reporting reading takes the minutes only when they
follow ``PT`` directly and the seconds from the leftmost digit run before an
``S``; hours and days are ignored, so ``PT1H2M3S`` is 3 seconds.  Reports keep
this reading for comparability with the stored history.  The full reading
takes days, hours, minutes and seconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns of the reporting reading: minutes right after "PT", and the first
# digit run followed by "S".
REPORT_MINUTES = r"PT(\d+)M"
REPORT_SECONDS = r"(\d+)S"
# The whole ISO-8601 duration form P[nD][T[nH][nM][nS]].
FULL_ISO = r"^P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?\z"


def _number(text: Column, pattern: str, group: int) -> Column:
    # regexp_extract gives '' without a match; try_cast turns that into NULL.
    return F.coalesce(F.regexp_extract(text, pattern, group).try_cast("long"), F.lit(0))


def report_duration_seconds(duration: Column | str) -> Column:
    d = F.col(duration) if isinstance(duration, str) else duration
    return _number(d, REPORT_MINUTES, 1) * 60 + _number(d, REPORT_SECONDS, 1)


def report_duration_minutes(duration: Column | str) -> Column:
    d = F.col(duration) if isinstance(duration, str) else duration
    return _number(d, REPORT_MINUTES, 1).cast("double") + _number(d, REPORT_SECONDS, 1) / F.lit(60.0)


def full_iso_duration_seconds(duration: Column | str) -> Column:
    d = F.col(duration) if isinstance(duration, str) else duration
    return (_number(d, FULL_ISO, 1) * 86400 + _number(d, FULL_ISO, 2) * 3600
            + _number(d, FULL_ISO, 3) * 60 + _number(d, FULL_ISO, 4))


def duration_category(seconds: Column | str, short_below: float = 5.0,
                      long_above: float = 20.0) -> Column:
    """'Short' under 5 minutes, 'Medium' from 5 to 20 inclusive, else 'Long'."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    minutes = s / F.lit(60.0)
    return (F.when(minutes < F.lit(short_below), F.lit("Short"))
            .when(minutes.between(F.lit(short_below), F.lit(long_above)), F.lit("Medium"))
            .otherwise(F.lit("Long")))
