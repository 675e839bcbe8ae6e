"""Reading the landed tables of a warehouse folder.

A folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Known tables are read with their declared schema, so no inference pass runs
and nested fields that a query never touches are pruned at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from channelscope.schemas import TABLE_SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table of ``folder``."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def load_many(spark: SparkSession, folders: list[str], name: str) -> DataFrame:
    """One table read from several landing folders in a single scan, repeats kept."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(*[table_path(f, name) for f in folders])


def load_json_pages(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Pages landed as JSON lines (one response per line), read with the declared schema.

    Counters stay text, exactly as the API sends them; they are cast later.
    Fetch timestamps in JSON are ISO text in UTC.
    """
    return (spark.read.schema(TABLE_SCHEMAS[name])
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
            .option("mode", "FAILFAST").json(path))


def raw_table(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded raw table (15 columns)."""
    return load(spark, folder, "video_extract")
