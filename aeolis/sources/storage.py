"""Tables kept under the folder the cluster shares in ``spark.checkpoint.dir``.

Writing a table there and reading it back cuts its lineage: later stages read
files that every executor reaches, so a lost executor costs a re-read and not a
recomputation. Each table gets a new folder, and none is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def storage_root(spark: SparkSession) -> str:
    """The shared folder for stored tables: ``spark.checkpoint.dir`` of the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return root


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared storage root."""
    return f"{storage_root(spark).rstrip('/')}/aeolis/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder as Parquet and return it read back."""
    folder = scratch_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
