"""Where jobs keep the tables they write.

Jobs that store results (check results, cell facts, the batch registry and
run-status events) write below a shared folder that every executor can reach.
That folder is the one the cluster names in ``spark.checkpoint.dir``; it is
read from the session and never replaced by a machine-local folder here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that store tables need a shared folder"
        )
    return value.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark)}/cuadre/{job}/{uuid.uuid4().hex}"
