"""SimHash near-duplicates, found by covering locality-sensitive hashing.

Fingerprints of 64 bits link when they differ in at most ``radius`` bits. Each bit
position gets a random non-zero code of ``radius + 1`` bits, and each non-zero code v gives
one table, which masks out the positions whose code has an odd product with v. Any
``radius`` codes leave some v orthogonal to all of them, so every pair within
the radius agrees on all that some table keeps: no link is lost.

Documents of equal fingerprints count as one until the end. In a table, a group of
up to ``DIRECT`` fingerprints is compared directly. In a larger one each
fingerprint is filed under those that one flipped bit gives and looks up those that
``radius - 1`` flipped bits give, so the work stays in proportion to the group.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolis.llm.components import connected_components
from aeolis.sources.storage import stored

BITS = 64
#: Largest group whose fingerprints are compared with one another.
DIRECT = 4096
#: Shingles whose bits are counted at a time.
CHUNK = 1 << 16


def simhash(text: str | None, words: int) -> int:
    """SimHash of the ``words``-word shingles of ``text`` as a signed 64-bit integer.

    A-Z count as a-z, words end at ASCII white space, and repeated shingles count
    each time. A text of fewer words is one shingle; one without words gives 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(found) - words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    counts = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, CHUNK):
        hashes = np.array([digest(joined[s:e], 42) for s, e in zip(starts[at:at + CHUNK], ends[at:at + CHUNK])], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def covering_masks(radius: int, seed: int = 7) -> list[int]:
    """The bits kept by each of the ``2 ** (radius + 1) - 1`` tables, as signed integers."""
    codes = np.random.default_rng(seed).integers(1, 1 << (radius + 1), BITS)
    masks = []
    for v in range(1, 1 << (radius + 1)):
        kept = np.array([(int(c) & v).bit_count() % 2 for c in codes], np.uint8)
        masks.append(int(np.packbits(kept, bitorder="little").view("<i8")[0]))
    return masks


def _find(parent: np.ndarray, i: int) -> int:
    while parent[i] != i:
        parent[i] = parent[parent[i]]
        i = parent[i]
    return i


def _forest(group: np.ndarray, prints: np.ndarray, radius: int) -> tuple[list[int], list[int]]:
    """Edges that connect what links within each group; equal groups stand together."""
    parent = np.arange(len(prints))
    a: list[int] = []
    b: list[int] = []
    for gap in range(1, len(prints)):
        near = group[gap:] == group[:-gap]
        if not near.any():
            break
        near &= np.bitwise_count(prints[gap:] ^ prints[:-gap]) <= radius
        near &= parent[gap:] != parent[:-gap]
        for i in np.flatnonzero(near).tolist():
            x, y = _find(parent, i), _find(parent, i + gap)
            if x != y:
                parent[max(x, y)] = min(x, y)
                a.append(i)
                b.append(i + gap)
        while near.any() and (parent[parent] != parent).any():
            parent = parent[parent]
    return a, b


def _link_groups(radius: int):
    """Links within the groups of a partition whose rows are sorted by group."""
    def link(batches: Iterator[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        def edges(rows: pd.DataFrame) -> pd.DataFrame:
            prints = rows["print"].to_numpy().view(np.uint64)
            group = np.cumsum((rows[["table", "kept"]] != rows[["table", "kept"]].shift()).any(axis=1).to_numpy())
            a, b = _forest(group, prints, radius)
            return pd.DataFrame({"a": rows["print"].to_numpy()[a], "b": rows["print"].to_numpy()[b]})

        held = None
        for batch in batches:
            held = batch if held is None else pd.concat([held, batch], ignore_index=True)
            last = (held["table"] == held["table"].iloc[-1]) & (held["kept"] == held["kept"].iloc[-1])
            if not last.all():
                yield edges(held[~last].reset_index(drop=True))
                held = held[last].reset_index(drop=True)
        if held is not None:
            yield edges(held)
    return link


def _flips(masks: list[int], most: int) -> list[tuple[int, int, int]]:
    """For each table, every choice of up to ``most`` of the bits it masks out: table, flip, bits."""
    signed = lambda x: x - (1 << BITS) if x >> (BITS - 1) else x
    rows = []
    for table, mask in enumerate(masks):
        free = [i for i in range(BITS) if not mask >> i & 1]
        rows += [(table, signed(sum(1 << i for i in choice)), n)
                 for n in range(most + 1) for choice in combinations(free, n)]
    return rows


def _link_by_flips(members: DataFrame, masks: list[int], radius: int) -> DataFrame:
    """Links within groups of any size, through the points a few flipped bits away.

    Two fingerprints within the radius share a point that is at most ``near`` bits
    from one and ``radius - near`` from the other. All that are near a point link
    with each other, so one of them, the hub, stands for the rest.
    """
    near = radius // 2
    flips = members.sparkSession.createDataFrame(_flips(masks, radius - near), "table int, flip long, flipped int")
    around = members.join(F.broadcast(flips), "table").select(
        "table", "print", F.col("print").bitwiseXOR(F.col("flip")).alias("point"), "flipped")
    hubs = around.where(F.col("flipped") <= near).groupBy("table", "point").agg(F.min("print").alias("hub"))
    return (around.join(hubs, ["table", "point"]).where("print <> hub")
            .select(F.col("print").alias("a"), F.col("hub").alias("b")).distinct())


def fingerprint_links(prints: DataFrame, radius: int, direct: int = DIRECT) -> DataFrame:
    """Edges ``a``, ``b`` that connect exactly the distinct fingerprints ``print`` that link."""
    masks = covering_masks(radius)
    tables = F.array(*[F.struct(F.lit(i).alias("table"), F.col("print").bitwiseAND(F.lit(m)).alias("kept"))
                       for i, m in enumerate(masks)])
    keyed = prints.select("print", F.explode(tables).alias("t")).select("print", "t.table", "t.kept")
    shared = keyed.groupBy("table", "kept").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    members = stored(keyed.join(shared, ["table", "kept"]), "simhash-groups")
    small = (members.where(F.col("size") <= direct).select("table", "kept", "print")
             .repartition("table", "kept").sortWithinPartitions("table", "kept", "print")
             .mapInPandas(_link_groups(radius), "a long, b long"))
    return small.unionByName(_link_by_flips(members.where(F.col("size") > direct), masks, radius))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3, id_col: str = "doc_id",
                    text_col: str = "text", direct: int = DIRECT) -> DataFrame:
    """One row per row of ``docs``: id, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that links of at most ``distance`` differing
    bits reach, the document itself included. A null or empty text has fingerprint
    zero, which links like any other. Null ids are passed over when the smallest is
    taken. Repeated rows come out as often as they went in, other columns are not
    read, and an empty table gives no rows.
    """
    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    prints = stored(docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col)).alias("print")), "simhash")
    classes = prints.groupBy("print").agg(F.min("id").alias("first"))
    roots = connected_components(fingerprint_links(classes.select("print"), distance, direct))
    labelled = (classes.join(roots, F.col("print") == F.col("node"), "left")
                .select("print", "first", F.coalesce("root", "print").alias("root")))
    components = labelled.groupBy("root").agg(F.min("first").alias("component_id"))
    by_print = labelled.join(components, "root").select("print", "component_id")
    return prints.join(by_print, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
