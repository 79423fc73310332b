"""Streaming readers over landed Parquet files.

A table landed as ``<base_dir>/<name>.parquet`` may be one file or a folder
of files; the file source is pointed at a one-path glob so both work, and
files that land later are picked up by the next micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def folder_stream(
    spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None, names: str | None = None
) -> DataFrame:
    """Stream every Parquet file under ``path`` (a folder or a glob), or those whose name matches the glob ``names``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if names:
        reader = reader.option("pathGlobFilter", names)
    return reader.parquet(path)


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed table ``<base_dir>/<name>.parquet``."""
    schema = spark.read.parquet(f"{base_dir}/{name}.parquet").schema
    return folder_stream(spark, f"{base_dir}/{name}.parque[t]", schema, max_files_per_trigger)
