"""Taking each landed file exactly once into a stored table.

A file stream over the landing folder acts as the record of files taken: the
query's checkpoint logs every file it has handed out, so a rerun picks up only
new files and a restart after a stop neither loses nor repeats one. Only the
file paths flow through the stream; each micro-batch reads its new files with
the header-aware CSV reader (columns matched by header name, never by
position) and stores them under a folder named for the batch. A replayed batch
rewrites the same folder, so the stored table never holds a file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from aeolis.sources.landing import CSV_GLOB, SEPARATOR, consolidate, landed_name

# Fixed schema of Spark's binaryFile source; only 'path' is ever read.
BINARY_FILE_SCHEMA = StructType([
    StructField("path", StringType(), False), StructField("modificationTime", TimestampType(), False),
    StructField("length", LongType(), False), StructField("content", BinaryType(), True)])

# A late file can be much older than the newest one taken; Spark would pass over it after a week.
ANY_AGE = "36500d"


def landed_file_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                       glob: str = CSV_GLOB) -> DataFrame:
    """A stream of (path, arquivo) for files as they land, however old; file contents are not read."""
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", glob).option("recursiveFileLookup", "true")
              .option("maxFileAge", ANY_AGE))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir).select("path", landed_name("path").alias("arquivo"))


def ingest_landed_files(spark: SparkSession, landing_dir: str, target_dir: str, checkpoint_dir: str,
                        fields, sep: str = SEPARATOR, max_files_per_trigger: int | None = None) -> None:
    """Store every file landed since the last run, then stop.

    Rows keep their landed file name in ``arquivo`` and their reading time as
    text. ``target_dir/rows`` holds the rows, ``target_dir/files`` the taken
    files, each in one folder per micro-batch.
    """
    def store_batch(batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r.path for r in batch.select("path").collect())
        if not paths:
            return
        rows = consolidate(spark, paths, fields, sep, keep_source=True, parse_times=False)
        rows.write.mode("overwrite").parquet(f"{target_dir}/rows/batch={batch_id}")
        batch.select("arquivo", "path").write.mode("overwrite").parquet(f"{target_dir}/files/batch={batch_id}")

    query = (landed_file_stream(spark, landing_dir, max_files_per_trigger)
             .writeStream.foreachBatch(store_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_ingested(spark: SparkSession, target_dir: str, fields) -> DataFrame:
    """The stored rows of every ingested file (empty with the declared columns if none)."""
    schema = StructType([StructField(n, t, True) for n, t in fields] + [StructField("arquivo", StringType())])
    try:
        stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{target_dir}/rows")
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise
    return stored.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
