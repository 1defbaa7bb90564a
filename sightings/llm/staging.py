"""Intermediate tables in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sightings.session import new_output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` where every executor can read it and read it back.

    What follows starts from the written rows, so a lost executor costs no more than the stage
    it was in.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
