"""Column layout of the two measurement feeds and the plant registry.

``detail`` is the per-plant feed (one row per plant per half hour) and
``complexes`` the per-complex feed (one row per complex per half hour), as they
land: reading times are text, measures are doubles that may be NaN. Files may
carry more columns than declared here; those pass through every stage as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from aeolis.functions import nan_to_null, parse_instant

INSTANT = "din_instante"
SOURCE_FILE = "arquivo"
WIND_FLAG = "flg_dadoventoinvalido"

DETAIL_FIELDS = (
    ("id_subsistema", StringType()),
    ("id_estado", StringType()),
    ("nom_conjuntousina", StringType()),
    ("ceg", StringType()),
    ("din_instante", StringType()),
    ("val_ventoverificado", DoubleType()),
    ("flg_dadoventoinvalido", DoubleType()),
    ("val_geracaoestimada", DoubleType()),
    ("val_geracaoverificada", DoubleType()),
)

COMPLEX_FIELDS = (
    ("nom_usina", StringType()),
    ("nom_estado", StringType()),
    ("din_instante", StringType()),
    ("val_geracaolimitada", DoubleType()),
    ("val_geracaoreferencia", DoubleType()),
    ("cod_razaorestricao", StringType()),
    ("dsc_restricao", StringType()),
)

REGISTRY_FIELDS = (("projeto", StringType()), ("spe", StringType()), ("ceg", StringType()))

#: Parquet keeps a reading in some ten bytes, memory in twenty times that. A task that reads as much as Spark
#: allows by default would hold over ten million readings, more than fit its memory when they are grouped.
SCAN_BYTES = 16 << 20
_SCAN_SETTING, _SPARKS_OWN = "spark.sql.files.maxPartitionBytes", "134217728b"

FEEDS = {"detail": DETAIL_FIELDS, "complexes": COMPLEX_FIELDS}


def struct_of(fields, extra=()) -> StructType:
    return StructType([StructField(n, t, True) for n, t in (*fields, *extra)])


def declared_type(feed: str, column: str):
    for name, dtype in FEEDS[feed]:
        if name == column:
            return dtype
    return StringType()


def conform(df: DataFrame, fields, keep_source: bool = False) -> DataFrame:
    """Cast declared columns to their declared types, adding absent ones as null.

    Declared columns come first in declared order; undeclared columns follow
    unchanged. ``arquivo`` (the landed file a row came from) is kept only when
    ``keep_source`` is set.
    """
    declared = [n for n, _ in fields]
    cols = [
        (F.col(n).cast(t) if n in df.columns else F.lit(None).cast(t)).alias(n)
        for n, t in fields
    ]
    extra = [c for c in df.columns if c not in declared and c != SOURCE_FILE]
    cols += [F.col(c) for c in extra]
    if keep_source:
        src = F.col(SOURCE_FILE) if SOURCE_FILE in df.columns else F.lit(None).cast("string")
        cols.append(src.alias(SOURCE_FILE))
    return df.select(*cols)


def as_readings(df: DataFrame, fields, keep_source: bool = False) -> DataFrame:
    """Landed rows to typed readings: reading time parsed, NaN measures as null."""
    typed = conform(df, fields, keep_source=keep_source)
    out = []
    for f in typed.schema.fields:
        if f.name == INSTANT:
            out.append(parse_instant(f.name).alias(INSTANT))
        elif isinstance(f.dataType, DoubleType):
            out.append(nan_to_null(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    return typed.select(*out)


def bound_scan_tasks(spark: SparkSession) -> None:
    """Let tasks of this session read at most ``SCAN_BYTES`` of files, unless it names a size of its own."""
    if spark.conf.get(_SCAN_SETTING) == _SPARKS_OWN:
        spark.conf.set(_SCAN_SETTING, f"{SCAN_BYTES}b")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored Parquet table (a file or a directory), a bounded part of it in each task."""
    bound_scan_tasks(spark)
    return spark.read.parquet(path)


def feed_table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def load_detail(spark: SparkSession, base_dir: str, keep_source: bool = False) -> DataFrame:
    """Per-plant feed as loaded, from its stored table ``plant_readings``."""
    raw = read_table(spark, feed_table_path(base_dir, "plant_readings"))
    return as_readings(raw, DETAIL_FIELDS, keep_source=keep_source)


def load_complexes(spark: SparkSession, base_dir: str, keep_source: bool = False) -> DataFrame:
    """Per-complex feed as loaded, from its stored table ``complex_readings``."""
    raw = read_table(spark, feed_table_path(base_dir, "complex_readings"))
    return as_readings(raw, COMPLEX_FIELDS, keep_source=keep_source)


def load_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """The owner's plant registry ``plant_registry`` (projeto, spe, ceg)."""
    return conform(read_table(spark, feed_table_path(base_dir, "plant_registry")), REGISTRY_FIELDS)


def load_raw(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return read_table(spark, feed_table_path(base_dir, table))
