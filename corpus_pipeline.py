"""From raw documents to a mixed, tokenized training set.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, base_dir)``, where the
folder holds the ``documents`` and ``benchmark`` tables, and works on all that the
step before it kept. All but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolis.llm import decontamination, jobs, language_id, mixing, simhash
from aeolis.llm.text import word_count
from aeolis.sources.storage import stored


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique ``_row`` that stays the same whenever they are read.

    Rows of files are told apart by their file (a hash of its path) and place in it, so a stage can work on narrow rows
    and find the texts again without a copy of its own. Documents that do not come from files are stored first.
    """
    try:
        return docs.withColumn("_row", F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place")))
    except AnalysisException:
        return _numbered(stored(docs, "numbered-documents"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without letters; a short text that fits several languages equally well stays."""
    found = language_id.predict_language(docs, jobs.learn_languages(spark, base_dir))
    return found.where(F.col("lang_pred") != language_id.UNKNOWN).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Each row counts on its own, also one without an id or with another row's id; a row without an id
    stays only if its whole group has none.
    """
    rows = _numbered(docs)
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")
    groups = simhash.near_duplicates(rows.select(key.alias("_key"), "text"), id_col="_key")
    first = stored(groups.where("_key = component_id").select("_key._row"), "first-of-group")
    return rows.join(first, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, each row on its own, with an id or without."""
    rows = _numbered(docs)
    leaks = stored(decontamination.contaminated(rows, jobs.read_table(spark, base_dir, "benchmark"), id_col="_row")
                   .select("_row").distinct(), "leaks")
    return rows.join(leaks, "_row", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of the words.

    Only sizes are sorted and summed up; each text is moved once, when its number of copies is known.
    """
    rows = _numbered(docs)
    sizes = stored(rows.select("_row", "doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    copies = stored(mixing.mixed_sources(sizes).where("copies > 0").select("_row", "copies"), "copies")
    return mixing.emitted(rows.join(copies, "_row")).select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Write the documents as token files; one row for each with its place, length and checksum."""
    return jobs.tokenized(spark, docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token output", write_tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result written to the shared folder and read again."""
    docs = jobs.read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
