"""Spark-native analytics for video-channel statistics.

Landed API pages (channels, uploads playlists, video details) are flattened
into a typed 15-column raw table, modelled as a star schema (channel, videos
and date dimensions around a metrics fact), checked for key integrity and
summarised into stored reports and dashboard answers.  Every step is a lazy
DataFrame transformation that Spark plans and runs.
"""

__version__ = "0.1.0"
