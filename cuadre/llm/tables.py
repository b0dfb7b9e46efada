"""Intermediate tables in the shared folder that the cluster names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cuadre.settings import new_run_dir


def stored(df: DataFrame, job: str, **options) -> DataFrame:
    """``df`` written once as Parquet and read back.

    The work behind it is then not repeated when several steps use it, survives
    lost executors, and Spark knows the table's size when it plans later joins.
    ``options`` go to the Parquet writer.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
