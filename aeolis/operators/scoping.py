"""Narrowing the feeds to the registry's plants and their complexes.

The per-plant feed is matched to the registry by the core code embedded in the
raw plant code. The per-complex feed is matched to the scoped plants by the
folded complex name, because the two feeds spell complexes differently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolis.functions import extract_code, fold_name
from aeolis.operators.sizing import bounded_broadcast
from aeolis.sources.storage import stored

CODE = "ceg"
PROJECT = "projeto"
DETAIL_NAME = "nom_conjuntousina"
COMPLEX_NAME = "nom_usina"

# Largest registry (in rows) that is shipped whole to every task.
REGISTRY_BROADCAST_ROWS = 2_000_000


class RepeatedKeyError(ValueError):
    """A lookup key that must be unique occurs more than once."""


def repeated_registry_codes(registry: DataFrame, key: str = CODE) -> DataFrame:
    """Registry codes listed in two or more rows, with their row counts."""
    return (registry.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_rows") > 1))


def checked_registry(registry: DataFrame, key: str = CODE, value: str = PROJECT) -> DataFrame:
    """The (code, project) lookup, after failing on any repeated code.

    One small job over the registry finds repeated codes and its size; the
    lookup is broadcast only when that size is within ``REGISTRY_BROADCAST_ROWS``.
    """
    stats = (registry.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
             .agg(F.count(F.lit(1)).alias("codes"),
                  F.count_if(F.col("n") > 1).alias("repeated"))
             .first())
    if stats["repeated"]:
        examples = [r[key] for r in repeated_registry_codes(registry, key)
                    .orderBy(key).limit(10).collect()]
        raise RepeatedKeyError(
            f"registry code listed more than once ({stats['repeated']} codes; repeated_registry_codes lists them all), "
            "the first: " + ", ".join(str(e) for e in examples))
    lookup = registry.select(F.col(key).alias("_code"), F.col(value).alias(PROJECT))
    return bounded_broadcast(lookup, stats["codes"], REGISTRY_BROADCAST_ROWS)


def scope_detail(detail: DataFrame, registry: DataFrame) -> DataFrame:
    """Readings whose embedded code is a registry code, with that plant's project.

    Rows without a code go. Repeats in the input are kept; a repeated registry
    code fails the job before any join.
    """
    lookup = checked_registry(registry)
    coded = detail.withColumn("_code", extract_code(CODE))
    return coded.join(lookup, "_code", "inner").drop("_code")


def scoped_name_keys(scoped_detail: DataFrame) -> DataFrame:
    """Folded complex names of the scoped plant readings, one for each spelling.

    Without a second ``distinct``, which would make Spark drop the first and fold the name of every reading.
    """
    names = scoped_detail.select(DETAIL_NAME).distinct()
    return names.select(fold_name(DETAIL_NAME).alias("_key"))


def scope_complexes(complexes: DataFrame, scoped_detail: DataFrame) -> DataFrame:
    """Complex rows whose folded name matches a complex of the scoped plant readings.

    A null key matches a null key. Distinct names are matched first and the matching
    ones stored, so the planner knows their size and can spare the feed a shuffle by name.
    """
    keys = scoped_name_keys(scoped_detail)
    names = complexes.select(F.col(COMPLEX_NAME).alias("_name")).distinct().withColumn("_ckey", fold_name("_name"))
    matching = stored(names.join(keys, names["_ckey"].eqNullSafe(keys["_key"]), "left_semi").select("_name"), "scoped-names")
    return complexes.join(matching, complexes[COMPLEX_NAME].eqNullSafe(matching["_name"]), "left_semi")


def registry_without_readings(registry: DataFrame, detail_clean: DataFrame) -> DataFrame:
    """Registry rows whose code is the embedded code of no cleaned reading."""
    codes = detail_clean.select(extract_code(CODE).alias("_code")).where(F.col("_code").isNotNull()).distinct()
    return registry.join(codes, registry[CODE] == codes["_code"], "left_anti")


def plant_complex_conflicts(scoped_detail: DataFrame) -> DataFrame:
    """Raw plant codes whose readings name two or more complexes (null is a name)."""
    return (scoped_detail.select(CODE, DETAIL_NAME).distinct()
            .groupBy(CODE).agg(F.count(F.lit(1)).alias("n_names"))
            .where(F.col("n_names") >= 2))


def match_complex_names(detail: DataFrame, complexes: DataFrame) -> DataFrame:
    """Per folded name key, the raw spellings in each feed and whether both have one."""
    names = (detail.select(F.col(DETAIL_NAME).alias("name"), F.lit(True).alias("_detail"))
             .unionByName(complexes.select(F.col(COMPLEX_NAME).alias("name"),
                                           F.lit(False).alias("_detail")))
             .where(F.col("name").isNotNull()).distinct())
    per_key = names.groupBy(fold_name("name").alias("name_key")).agg(
        F.count_if("_detail").alias("n_detail_names"),
        F.count_if(~F.col("_detail")).alias("n_complex_names"))
    return per_key.withColumn(
        "matched", (F.col("n_detail_names") > 0) & (F.col("n_complex_names") > 0))
