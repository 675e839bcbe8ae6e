"""How much text a Python worker gets at once."""

from pyspark.sql import SparkSession

BATCH = "2m"


def in_small_batches() -> None:
    """Send rows to Python workers a few megabytes at a time, however long their texts are."""
    SparkSession.active().conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH)
