"""Eight hand-made raw rows (made up for the tests) with hand-worked expected answers."""

from __future__ import annotations

import datetime as dt

from channelscope.schemas import RAW

CHANNELS = {"A": ("Alpha", 1000, 999999, 50), "B": ("Beta", 0, 7777, 9)}

VIDEOS = [
    ("v1", "A", "2018-12-31 23:59:59", 1000, 100, 10, "PT4M59S"),
    ("v2", "A", "2019-01-01 00:00:00", 2000, 100, 20, "PT5M"),
    ("v3", "A", "2019-01-06 12:00:00", 3000, None, 30, "PT20M"),
    ("v4", "A", "2022-01-01 08:00:00", 0, 5, 1, "PT20M1S"),
    ("v5", "A", "2024-12-01 00:00:00", 4250, 425, None, "PT1H2M3S"),
    ("v6", "B", "2019-01-01 00:00:00", 500, 50, 0, "PT1M"),
    ("v7", "B", "2024-11-30 23:59:59", 500, 25, 25, "PT1M1S"),
    ("v8", "B", "2024-11-30 23:59:59", None, None, None, "P0D"),
]


def raw_rows(videos=VIDEOS, channels=CHANNELS):
    rows = []
    for vid, ch, ts, views, likes, comments, duration in videos:
        name, subs, total_views, total_videos = channels.get(ch, (None, None, None, None))
        published = dt.datetime.fromisoformat(ts) if ts else None
        rows.append((vid, vid, None, published, ch, name, views, likes, comments, duration,
                     name, subs, total_views, total_videos, f"UU{ch}"))
    return rows


def raw_frame(spark, videos=VIDEOS, channels=CHANNELS):
    return spark.createDataFrame(raw_rows(videos, channels), RAW)
