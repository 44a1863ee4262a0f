"""Cleaning and aggregating readings while they stream in.

Each job is a Structured Streaming query with a checkpoint, run here with an
``availableNow`` trigger (take everything landed so far, then stop); the same
queries run unchanged with a processing-time trigger. Plant readings are compared
with the stored table they are added to, so a repeat arriving in a later file than its
first copy is dropped without holding every reading in memory. A replayed batch
finds its rows stored already and adds only those that a stop left out.

Totals are worked out anew and each micro-batch replaces their stored
table, so a replayed batch after a restart neither loses nor double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aeolis.functions import energy_mwh, extract_code, fold_name, time_key
from aeolis.functions.measures import SLOT_HOURS
from aeolis.operators.cleaning import fill_numeric_zero, keep_valid_flag, numeric_columns
from aeolis.operators.scoping import checked_registry
from aeolis.sources.feeds import COMPLEX_FIELDS, DETAIL_FIELDS, INSTANT, as_readings
from aeolis.streaming.ingest import ANY_AGE

#: Column of the stored cleaned readings: for each number, 1 where it was missing and became 0.
MISSING = "_missing"
_NEW = "_new"


def reading_stream(spark: SparkSession, source_dir: str, schema: StructType,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files under ``source_dir`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true").option("maxFileAge", ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _run(query) -> None:
    query.trigger(availableNow=True).start().awaitTermination()


def _replace_table(target_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target_dir)
    return write


def add_new_readings(readings: DataFrame, table: str) -> None:
    """Append to the Parquet table those distinct ``readings`` that it does not hold; nulls compare equal.

    Only stored readings of the same span of time are compared. Where the table holds some of them already, as after
    a stop, the rest is added.
    """
    spark = readings.sparkSession
    spark.createDataFrame([], readings.schema).write.mode("ignore").parquet(table)
    held = spark.read.schema(readings.schema).parquet(table)
    if not held.isEmpty():
        span = readings.agg(F.min(INSTANT).cast("string"), F.max(INSTANT).cast("string")).first()
        first, last = (F.lit(t).cast("timestamp_ntz") for t in span)
        held = held.where(F.col(INSTANT).between(first, last) | F.col(INSTANT).isNull())
    both = readings.withColumn(_NEW, F.lit(True)).unionByName(held.withColumn(_NEW, F.lit(False)))
    new = both.groupBy(*readings.columns).agg(F.bool_and(_NEW).alias(_NEW)).where(_NEW).drop(_NEW)
    new.write.mode("append").parquet(table)


def clean_detail_stream(spark: SparkSession, source_dir: str, schema: StructType, target_dir: str,
                        checkpoint_dir: str) -> None:
    """Append newly arrived, cleaned per-plant readings to the Parquet table ``target_dir``; ``read_cleaned`` reads it.

    Readings that differ only by a missing number against 0 both stay, as in batch cleaning, so the
    table also tells which numbers were missing.
    """
    readings = keep_valid_flag(as_readings(reading_stream(spark, source_dir, schema), DETAIL_FIELDS))
    missing = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in numeric_columns(readings)])
    cleaned = fill_numeric_zero(readings.withColumn(MISSING, missing))
    _run(cleaned.writeStream.foreachBatch(lambda batch, _: add_new_readings(batch, target_dir))
         .option("checkpointLocation", checkpoint_dir))


def read_cleaned(spark: SparkSession, target_dir: str) -> DataFrame:
    """The readings that ``clean_detail_stream`` has stored."""
    return spark.read.parquet(target_dir).drop(MISSING)


def monthly_generation_stream(spark: SparkSession, source_dir: str, schema: StructType,
                              registry: DataFrame, target_dir: str, checkpoint_dir: str) -> None:
    """Keep per-project monthly generation of the scoped, cleaned readings in ``target_dir``.

    The distinct scoped readings are stored beside the query's own checkpoint, under ``checkpoint_dir``.
    """
    lookup = checked_registry(registry)
    readings = keep_valid_flag(as_readings(reading_stream(spark, source_dir, schema), DETAIL_FIELDS))
    scoped = readings.withColumn("_code", extract_code("ceg")).join(lookup, "_code", "inner").drop("_code")
    held = f"{checkpoint_dir}/readings"

    def update(batch: DataFrame, batch_id: int) -> None:
        add_new_readings(batch, held)
        totals = fill_numeric_zero(batch.sparkSession.read.schema(batch.schema).parquet(held)).groupBy(
            "projeto", F.year(INSTANT).alias("ano"), F.month(INSTANT).alias("mes")).agg(
            F.sum("val_geracaoverificada").alias("geracao_total_mw"))
        _replace_table(target_dir)(totals, batch_id)

    _run(scoped.writeStream.foreachBatch(update).option("checkpointLocation", f"{checkpoint_dir}/query"))


def restriction_summary_stream(spark: SparkSession, source_dir: str, schema: StructType,
                               scoped_detail: DataFrame, target_dir: str, checkpoint_dir: str) -> None:
    """Keep curtailed hours and lost energy per reason in ``target_dir`` as complex readings arrive.

    Each arriving complex reading meets the static scoped plant feed on folded
    name and instant; distinct (instant, complex, values) rows with a reason are
    totalled, as the warehouse's curtailment fact does.
    """
    plants = scoped_detail.select(fold_name("nom_conjuntousina").alias("_key"),
                                  F.col(INSTANT).alias("_instant"), "nom_conjuntousina").distinct()
    readings = fill_numeric_zero(as_readings(reading_stream(spark, source_dir, schema), COMPLEX_FIELDS))
    keyed = readings.withColumn("_rkey", fold_name("nom_usina"))
    matched = keyed.join(plants, keyed["_rkey"].eqNullSafe(plants["_key"])
                         & (keyed[INSTANT] == plants["_instant"]), "inner")
    facts = matched.select(time_key(INSTANT).alias("fk_tempo"), "nom_conjuntousina", "val_geracaolimitada",
                           "val_geracaoreferencia", "cod_razaorestricao").dropDuplicates()
    totals = facts.where(F.col("cod_razaorestricao").isNotNull()).groupBy("cod_razaorestricao").agg(
        (F.count(F.lit(1)) * F.lit(SLOT_HOURS)).alias("horas_restricao"),
        F.coalesce(F.sum(energy_mwh("val_geracaolimitada")), F.lit(0.0)).alias("energia_mwh_perdida"))
    _run(totals.writeStream.outputMode("complete").foreachBatch(_replace_table(target_dir))
         .option("checkpointLocation", checkpoint_dir))
