"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies, the source's target
over its size. Within the source, ordered by size, these expectations are summed
up from one random offset, and a document is emitted once for each whole number that
its step of the sum crosses. Neighbours in that order are alike in size, so the
words taken differ from the target by one document at most. The offset is drawn at
random with a few others spaced evenly from it, of which the closest to the target is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolis.llm.order import ranked

#: Weights dealt to the sources in order of their names, again and again.
WEIGHTS = (5.0, 2.0, 1.0)
#: Evenly spaced offsets that a source may start from.
OFFSETS = 16


def source_targets(sizes: DataFrame, total: float, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``target`` to ``sizes`` (``source``, ``source_size``): the weighted share of ``total`` times all sizes.

    A target stops at ``most`` times the source's size; what is cut off goes to the
    other sources by weight, until none is above. If all are cut, the rest stays
    unfilled.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("number") % len(weights) + 1).cast("int"))
    named = sizes.withColumn("last", F.col("source").isNull())
    weighed = (ranked(named, "number", [], "last", "source")
               .select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most).alias("cap")))
    wanted = weighed.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = F.col("cap") <= F.col("weight") * level
        held, weight_left = weighed.agg(F.coalesce(F.sum(F.when(full, F.col("cap"))), F.lit(0.0)),
                                        F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0))).first()
        higher = (wanted * total - held) / weight_left if weight_left else level
        if higher <= level * (1 + 1e-12):
            break
        level = higher
    return weighed.select("source", "source_size", F.least("cap", F.col("weight") * level).alias("target"))


def mixed_sources(docs: DataFrame, size_col: str = "size", source_col: str = "source", id_col: str = "doc_id",
                  total: float = 1.5, weights: tuple[float, ...] = WEIGHTS, most: float = 2.0,
                  seed: int = 11) -> DataFrame:
    """``docs`` with the number of ``copies`` of each row in the mix, and its source's figures.

    ``total`` is the size of the mix as a share of all sizes, and ``most`` the largest
    number of copies of a document. A null source is a source of its own and comes
    last. Rows of size 0 or null take part but add nothing. The same rows and seed
    give the same mix, in whatever order the rows arrive; rows of equal source, size
    and id may trade places. Columns added: ``source_size``, ``target``, ``copies``;
    input columns of these names, or that begin with ``mix_``, are replaced.
    """
    kept = [c for c in docs.columns if c not in ("source_size", "target", "copies") and not c.startswith("mix_")]
    size = F.coalesce(F.col(size_col), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*kept).alias("mix_row"), F.col(source_col).alias("source"), size.alias("mix_size"),
                       F.col(id_col).alias("mix_id"))
    placed = ranked(rows, "mix_rank", ["source"], "mix_size", "mix_id")
    sizes = placed.groupBy("source").agg(F.sum("mix_size").alias("source_size"))
    targets = source_targets(sizes, total, weights, most).withColumnRenamed("source", "mix_source")

    step = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    stepped = placed.join(targets, F.col("source").eqNullSafe(F.col("mix_source"))).withColumn("mix_step", step)
    drawn = F.pmod(F.xxhash64(F.coalesce("source", F.lit("")), F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))

    def copies(offset: Column) -> Column:
        crossed = (F.floor((F.col("mix_rank") + 1) * F.col("mix_step") + offset)
                   - F.floor(F.col("mix_rank") * F.col("mix_step") + offset))
        return F.least(crossed, F.lit(int(most)))

    offsets = [(drawn + i / OFFSETS) % 1 for i in range(OFFSETS)]
    errors = stepped.groupBy(F.col("source").alias("mix_of")).agg(F.array_min(F.array(*[F.struct(
        F.abs(F.sum(F.col("mix_size") * copies(o)) - F.first("target")).alias("error"), F.lit(i).alias("turn"))
        for i, o in enumerate(offsets)])).alias("mix_best"))
    chosen = (drawn + F.col("mix_best.turn") / OFFSETS) % 1
    return (stepped.join(errors, F.col("source").eqNullSafe(F.col("mix_of")))
            .select("mix_row.*", "source_size", "target", copies(chosen).alias("copies")))


def emitted(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row as often as its ``copies`` say."""
    added = ("source_size", "target", "copies")
    return (mixed.where("copies > 0").withColumn("mix_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*[c for c in mixed.columns if c not in added]))
