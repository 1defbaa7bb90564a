"""File stream sources for landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files under `path` (a folder, a glob, or a single file).

    A single file is streamed through a one-character glob on its name, since a file
    stream's base path must be a folder.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet") and not any(ch in path for ch in "*?[{"):
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
