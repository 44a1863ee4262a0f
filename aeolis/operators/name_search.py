"""The most similar names in another list, by edit distance, without comparing all pairs.

A name's rarest pair of neighbouring letters finds it some candidates, and the best of them bounds its least
distance. One edit changes at most two pairs of letters, so a name within d edits keeps one of any 2d + 1 of them: names
that lack all of the 2d + 1 rarest are never compared. Names too short for that are compared with those of a
length within d.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeolis.functions import fold_name
from aeolis.sources.storage import stored


def _pairs_of_letters(name: Column) -> Column:
    size = F.length(name)
    return F.when(size > 1, F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(size - 1, F.lit(1))), lambda i: F.substring(name, i, F.lit(2)))))


def nearest_names(names: DataFrame, others: DataFrame) -> DataFrame:
    """For each ``name`` of ``names`` every ``name`` of ``others`` at the least ``distance`` from it, as ``nearest``.

    The distance is the fewest insertions, deletions and replacements of single characters. Both inputs hold distinct names that
    are not null. Without others there are no rows.
    """
    letters = stored(others.select(F.col("name").alias("other"), F.explode(_pairs_of_letters(F.col("name"))).alias("pair")), "letters")
    common = letters.groupBy("pair").agg(F.count(F.lit(1)).alias("others"))
    rare = F.row_number().over(Window.partitionBy("name").orderBy(F.coalesce("others", F.lit(0)), "pair"))
    ranked = stored(names.select("name", F.explode(_pairs_of_letters(F.col("name"))).alias("pair"))
                    .join(common, "pair", "left").select("name", "pair", "others", rare.alias("place")), "ranked-letters")

    first = ranked.where(F.col("others").isNotNull()).groupBy("name").agg(F.min_by("pair", "place").alias("pair"))
    found = first.join(letters, "pair").groupBy("name").agg(F.min(F.levenshtein("name", "other")).alias("found"))
    shortest = others.select(F.min(F.length("name")).alias("shortest"))
    # Without a common pair of letters, the shortest other name is no farther than the longer of the two.
    bounded = stored(names.join(found, "name", "left").join(F.broadcast(shortest)).where("shortest is not null").select(
        "name", F.coalesce("found", F.greatest(F.length("name"), "shortest")).alias("most")), "bounds")

    sizes = ranked.groupBy("name").agg(F.count(F.lit(1)).alias("n_pairs"))
    known = bounded.join(sizes, "name", "left").withColumn("by_letters", F.coalesce(F.col("n_pairs") > 2 * F.col("most"), F.lit(False)))
    by_letters = (known.where("by_letters").join(ranked, "name").where(F.col("place") <= 2 * F.col("most") + 1)
                  .join(letters, "pair").select("name", "most", "other"))
    lengths = F.sequence(F.greatest(F.length("name") - F.col("most"), F.lit(0)), F.length("name") + F.col("most"))
    by_length = (known.where("not by_letters").select("name", "most", F.explode(lengths).alias("size"))
                 .join(others.select(F.col("name").alias("other"), F.length("name").alias("size")), "size")
                 .select("name", "most", "other"))
    compared = stored(by_letters.unionByName(by_length).distinct()
                      .where(F.abs(F.length("name") - F.length("other")) <= F.col("most"))
                      .select("name", F.col("other").alias("nearest"), F.levenshtein("name", "other").alias("distance")), "compared")
    return compared.join(compared.groupBy("name").agg(F.min("distance").alias("distance")), ["name", "distance"]).select(
        "name", "nearest", "distance")


def suggest_complex_matches(detail: DataFrame, complexes: DataFrame) -> DataFrame:
    """For name keys that only the per-plant feed has, the most similar ones that only the per-complex feed has.

    ``n_readings`` counts the plant readings whose complex has the key, repeats included: what a match would recover.
    """
    def keys(feed: DataFrame, column: str) -> DataFrame:
        per_name = feed.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
        return stored(per_name.groupBy(fold_name(column).alias("name")).agg(F.sum("n").alias("n_readings")), "name-keys")

    plants, others = keys(detail, "nom_conjuntousina"), keys(complexes, "nom_usina")
    alone = plants.join(others, "name", "left_anti")
    found = nearest_names(alone.select("name"), others.join(plants, "name", "left_anti").select("name"))
    return found.join(alone, "name").select(F.col("name").alias("name_key"), F.col("nearest").alias("suggested_key"),
                                            F.col("distance").cast("int").alias("distance"), "n_readings")
