"""Stored tables: plain and partitioned Parquet, and the registry CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from aeolis.sources.feeds import REGISTRY_FIELDS


def write_table(df: DataFrame, path: str) -> None:
    """Replace the Parquet table at ``path``."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_cols=("projeto", "ano_mes")) -> None:
    """Replace the whole dataset at ``path``, written in one directory per partition.

    The overwrite is static: every earlier partition goes, so a rerun without
    some partition leaves no stale directory and no duplicate row. Rows are
    rebalanced on the partition columns first; adaptive execution splits a hot
    partition (a complex with a third of the rows) across several tasks and
    files instead of one.
    """
    cols = list(partition_cols)
    (df.hint("rebalance", *cols).write.mode("overwrite")
       .option("partitionOverwriteMode", "static").partitionBy(*cols).parquet(path))


def read_partitioned(spark: SparkSession, path: str, partition_cols=("projeto", "ano_mes"),
                     schema: StructType | None = None) -> DataFrame:
    """Read a partitioned dataset back with its partition columns kept as text.

    Without ``schema`` the data files' schema is read from the dataset, which needs at
    least one partition. Partition columns are
    declared as strings so that a value such as ``2025-10`` is never turned into
    a date or a number.
    """
    data_schema = schema or spark.read.parquet(path).schema
    fields = [f for f in data_schema.fields if f.name not in partition_cols]
    fields += [StructField(c, StringType(), True) for c in partition_cols]
    return spark.read.schema(StructType(fields)).parquet(path)


def partition_counts(df: DataFrame, partition_cols=("projeto", "ano_mes")) -> DataFrame:
    """Rows per partition."""
    return df.groupBy(*partition_cols).agg(F.count(F.lit(1)).alias("n_rows"))


def read_registry_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read the plant registry CSV with every column as text, leading zeros kept."""
    schema = StructType([StructField(n, StringType(), True) for n, _ in REGISTRY_FIELDS])
    return (spark.read.schema(schema).option("header", "true").option("enforceSchema", "false")
            .option("sep", sep).option("escape", '"').option("encoding", "UTF-8").option("mode", "FAILFAST").csv(path))
