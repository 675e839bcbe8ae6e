"""Where stored tables live.

A warehouse is a folder of versioned tables (see ``sources.store``) with
layers ``raw``, ``staging``, ``marts``, ``checks``, ``reports`` and
``quarantine``.  By default it sits in the session's shared work folder,
one warehouse per source folder, so reruns over the same landed data replace
the same tables.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession

from channelscope.session import shared_dir
from channelscope.sources.store import TableStore


# Bumped whenever the layout of stored tables or stream sinks changes, so
# stream checkpoints and tables written in an older layout are never mixed in.
LAYOUT = "layout-3"


def default_warehouse(spark: SparkSession, source_folder: str) -> TableStore:
    tag = hashlib.sha1(source_folder.rstrip("/").encode()).hexdigest()[:12]
    return TableStore(spark, f"{shared_dir(spark)}/channelscope-warehouse/{LAYOUT}/{tag}")
