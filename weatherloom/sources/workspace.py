"""Where jobs keep their outputs and progress when the caller names no folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run, under the session's ``spark.checkpoint.dir``.

    That setting names the shared folder a cluster provides for reliable state; it is read from
    the session, never invented here.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("spark.checkpoint.dir must name a shared folder for job state")
    return f"{base.rstrip('/')}/weatherloom-runs/{name}-{uuid.uuid4().hex}"
