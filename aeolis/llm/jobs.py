"""Named jobs on a folder of text tables.

Every function takes ``(spark, base_dir)``, where the folder holds ``documents``
(``doc_id``, ``text``, ``lang``, ``source``) as Parquet and, where a job says so,
``labels``, ``benchmark`` or ``embeddings`` (``vec_id``, ``embedding``, ``label``).
Each applies one operator to the whole table.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeolis.llm import (decontamination, exact_dedup, language_id, line_dedup, mixing, passages, personal_data, quality,
                        scoring, simhash, token_files, vector_codes, whitening)
from aeolis.llm.text import word_count
from aeolis.sources.storage import scratch_folder, stored

#: The tokenizer file in the folder that TOKENIZER_DIR names, and the id that ends a document.
TOKENIZER, END_ID = "word_bpe_49k.json", 1
#: The file of subword ranks in the same folder that likelihoods are worked out with.
SUBWORD_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, from its text and its site: the source, and the language section within it."""
    docs = read_table(spark, base_dir, "documents")
    model = quality.fit_classifier(docs, read_table(spark, base_dir, "labels"))
    return quality.site_quality(docs, model, host_col="source", path_col="lang")


def equal_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one that stays of its group of equal texts."""
    return exact_dedup.exact_duplicates(read_table(spark, base_dir, "documents"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the passages that an earlier place has, and which sentences went."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return passages.without_repeated_passages(docs)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it."""
    return decontamination.contaminated(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines before and dropped of every document, and the SHA-256 of the text left."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    cleaned = line_dedup.LineIndex.empty(docs).add(docs).clean(docs)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes from every document, with its source's size and target."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mixed_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def similar_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of personal data in every document by kind, and where all of it stands."""
    found = personal_data.personal_data(read_table(spark, base_dir, "documents"))
    kinds = F.array(*map(F.lit, personal_data.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", kinds[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")

    base = F.filter("spans", lambda s: s["base"])
    count = lambda i: F.size(F.filter(base, lambda s: s["kind"] == i)).cast("long")
    return found.select("doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)],
                        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def held_out(id_col: str = "doc_id", fold: int = 0) -> Column:
    """Whether a document belongs to one of five folds, which a model does not learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == fold


def learn_languages(spark: SparkSession, base_dir: str) -> language_id.LanguageModel:
    """The language model of the labelled documents that are not held out."""
    return language_id.fit_languages(read_table(spark, base_dir, "documents").where(~held_out()))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of them are held out from learning."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = language_id.predict_language(docs, learn_languages(spark, base_dir))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def tokenized(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Write ``docs`` as token files in a new shared folder, read them back and sum up each document."""
    folder = scratch_folder(spark, "tokens")
    token_files.write_token_files(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), END_ID,
                                  words_apart=True)
    return token_files.read_documents(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def token_output(spark: SparkSession, base_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids in the token files."""
    return tokenized(spark, read_table(spark, base_dir, "documents").select("doc_id", "text"))


def text_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document's text is, by word counts and by a self-attention model; a fifth is held out from learning."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], SUBWORD_RANKS)
    scores = scoring.score_texts(docs, ~held_out(fold=1), ranks)
    return scores.select("doc_id", F.coalesce(held_out(fold=1), F.lit(True)).alias("held_out"), *scores.columns[1:])


def whitened_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight components of most variance of every embedding, uncorrelated and of variance one."""
    return whitening.component_table(read_table(spark, base_dir, "embeddings"))


def vector_compression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sixteen-byte code of every embedding, with its error, its label's error and a digest of the codebooks."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.entries.ravel().tolist() if books else [])).encode()).hexdigest()
    coded = stored(vector_codes.compressed(vectors, books), "vector-codes")
    by_label = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
