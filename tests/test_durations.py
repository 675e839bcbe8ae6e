"""Duration readings on generated text against plain Python implementations."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from channelscope.functions.durations import (
    duration_category, full_iso_duration_seconds, report_duration_minutes,
    report_duration_seconds,
)
from channelscope.operators.quality import duration_well_formed


def report_seconds(text):
    if text is None:
        return 0
    m = re.search(r"PT(\d+)M", text)
    s = re.search(r"(\d+)S", text)
    return (int(m.group(1)) if m else 0) * 60 + (int(s.group(1)) if s else 0)


def full_seconds(text):
    if text is None:
        return 0
    m = re.fullmatch(r"P(?:(\d+)D)?(?:T(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?)?", text)
    if not m:
        return 0
    d, h, mi, s = (int(g) if g else 0 for g in m.groups())
    return d * 86400 + h * 3600 + mi * 60 + s


def well_formed(text):
    return (re.fullmatch(r"P(\d+D)?(T(\d+H)?(\d+M)?(\d+S)?)?", text) is not None
            and text != "P" and not text.endswith("T"))


num = st.integers(min_value=0, max_value=999).map(str)
part = st.one_of(st.just(""), num.map(lambda n: n + "D"))
time_part = st.tuples(*(st.one_of(st.just(""), num.map(lambda n, u=u: n + u)) for u in "HMS"))
iso = st.builds(lambda d, t, use_t: "P" + d + ("T" + "".join(t) if use_t else ""),
                part, time_part, st.booleans())
junk = st.text(alphabet="PTDHMS0123456789 x-", max_size=12)
durations = st.lists(st.one_of(iso, junk, st.none()), min_size=1, max_size=40)


@settings(max_examples=15, deadline=None)
@given(durations)
def test_duration_readings(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "d string")
    rows = df.select("d", report_duration_seconds("d").alias("r"),
                     report_duration_minutes("d").alias("rm"),
                     full_iso_duration_seconds("d").alias("f"),
                     duration_category(report_duration_seconds("d")).alias("c"),
                     F.when(F.col("d").isNotNull(), duration_well_formed(F.col("d"))).alias("ok")
                     ).collect()
    for r in rows:
        assert r.r == report_seconds(r.d), r
        assert abs(r.rm - report_seconds(r.d) / 60.0) < 1e-9 or r.rm == report_seconds(r.d) / 60.0
        assert r.f == full_seconds(r.d), r
        minutes = r.r / 60.0
        assert r.c == ("Short" if minutes < 5 else "Medium" if minutes <= 20 else "Long")
        if r.d is not None:
            assert r.ok == well_formed(r.d), r
