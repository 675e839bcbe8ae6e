"""Session helpers shared by the jobs.

The calendar columns (publish month, weekday, hour) are defined in UTC, so
every job pins the session time zone.  Work folders for stored tables and
streaming checkpoints come from ``spark.checkpoint.dir``, the shared folder a
cluster names for lineage cuts; a private folder is only created when the
session runs in local mode and names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "channelscope", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Publish-time calendars are UTC; make the session agree."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of this session.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh private folder, which
    is then registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for stored tables")
    folder = tempfile.mkdtemp(prefix="channelscope-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared work folder for one run."""
    return f"{shared_dir(spark)}/channelscope/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df, purpose: str):
    """Write ``df`` to a new folder under the shared work folder and read it back.

    A written table ends the lineage like a reliable checkpoint, with a single
    computation of ``df`` (an eager checkpoint computes it twice: once to
    count, once to save).
    """
    spark = df.sparkSession
    folder = run_folder(spark, purpose)
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)
