"""Where jobs keep intermediate and published data.

Jobs write under the shared folder the cluster names in spark.checkpoint.dir
(read from the session). Only a local-mode session without that setting gets
a fresh scratch folder, which is then recorded as its checkpoint folder.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a scratch one only for local sessions."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster before running this job"
        )
    scratch = tempfile.mkdtemp(prefix="ticketlake-")
    spark.conf.set("spark.checkpoint.dir", scratch)
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job under the shared root."""
    return join(shared_root(spark), "ticketlake", job, new_version_id())


def new_version_id() -> str:
    """Sortable, unique id: UTC time to the microsecond plus a random suffix."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write df as a table in a folder of its own under the shared root; returns the stored rows."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text as one file to any storage that Spark can reach, replacing a file of that name."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    target = hadoop.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()


def read_if_written(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What read() gives, or None if nothing was written there yet. Any other error is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def join(base: str, *parts: str) -> str:
    """Join path parts; works for URIs (hdfs://, s3a://) and local paths alike."""
    if "://" in base:
        return "/".join([base.rstrip("/"), *[p.strip("/") for p in parts]])
    return os.path.join(base, *parts)
