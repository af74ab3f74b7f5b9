"""Intermediate tables, written once to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from bundlelake.sources.tables import run_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read back.

    Like a checkpoint, but compressed, and Spark knows the size of what it reads: it
    broadcasts a small table and shuffles a large one."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
