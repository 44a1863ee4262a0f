"""Quality of documents by hierarchical empirical Bayes.

A logistic classifier, trained on a bounded sample of labelled documents, judges each
text by itself. Its verdicts, summed up by host and by path within the host, say how
good a site's documents are. A host with few documents shrinks towards the global
rate, a path towards its host, each by a strength that the spread between the
groups gives. The posterior of the path, without the document's own part,
then takes the global rate's place as the prior of the document's own evidence.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeolis.sources.storage import stored

_LETTERS = bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(128, 256))
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
_COMMON = _LETTERS + _DIGITS + b" \t\r\n.,;:'\"-()?!"


def features(text: str | None) -> list[float]:
    """Figures of a text's form, each about 0 to 1, or a few at most."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    n, w = max(len(raw), 1), max(len(words), 1)
    share = lambda chars: (len(raw) - len(raw.translate(None, chars))) / n
    different = len(set(words)) / w
    letters = share(_LETTERS)
    return [letters, share(_UPPER) / max(letters, 1e-3), share(_DIGITS), 1 - share(_COMMON), share(b"!?"), share(b"."),
            np.log1p(len(words)) / 10, different, different * np.log1p(len(words)) / 5, n / w / 10, raw.count(b"\n") / w,
            float(not words)]


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression on standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray   # the first is the constant

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, penalty: float = 1.0, steps: int = 30) -> "TextClassifier":
        """Newton's method with a quadratic penalty; without rows, every text gets an even chance."""
        width = len(features(""))
        if not len(rows):
            return cls(np.zeros(width), np.ones(width), np.zeros(width + 1))
        mean, scale = rows.mean(axis=0), rows.std(axis=0) + 1e-6
        x = np.column_stack([np.ones(len(rows)), (rows - mean) / scale])
        weights, ridge = np.zeros(width + 1), penalty * np.diag([1e-3, *np.ones(width)])
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope = x.T @ (labels - p) - ridge @ weights
            change = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, slope)
            weights = weights + change
            if np.abs(change).max() < 1e-6:
                break
        return cls(mean, scale, weights)

    def odds(self, rows: np.ndarray) -> np.ndarray:
        """Log odds that a text is good."""
        return np.clip(self.weights[0] + (rows - self.mean) / self.scale @ self.weights[1:], -12, 12)


def fit_classifier(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "quality") -> TextClassifier:
    """Train on up to ``max_rows`` labelled documents, those whose ids hash lowest. Null labels are passed over."""
    sample = (labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("id"), "id", "label").limit(max_rows))

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return texts.map(features, na_action=None)

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .join(F.broadcast(sample), "id").select("id", "label", described("text").alias("x")).toPandas()
            .sort_values(["id", "label"]))
    return TextClassifier.fit(np.array(rows["x"].tolist()).reshape(len(rows), len(features(""))), rows["label"].to_numpy())


def _strength(groups: DataFrame, n: str, rate: str, parent: str) -> float:
    """Documents that the parent's rate is worth, by the method of moments: the less groups differ, the more."""
    expected = F.col(parent) * (1 - F.col(parent))
    row = groups.where(F.col(n) > 1).agg(
        F.sum(F.col(n) * F.pow(F.col(rate) - F.col(parent), F.lit(2))), F.sum(expected), F.sum(F.col(n) * expected)).first()
    spread, within, total = (float(x or 0) for x in row)
    between = max((spread - within) / total, 1e-4) if total else 1e-4
    return min(max(1 / between - 1, 1.0), 1e4)


def site_quality(docs: DataFrame, model: TextClassifier, id_col: str = "doc_id", text_col: str = "text",
                 host_col: str = "host", path_col: str = "path", keep: float = 0.5) -> DataFrame:
    """One row per row of ``docs``: the id, ``text_score``, ``host_score``, ``path_score``, ``quality`` and ``kept``.

    ``text_score`` is the classifier's probability that the text is good, the next two
    are the posteriors of the document's host and path, and ``quality`` combines all.
    Documents from a quality of ``keep`` are kept. Null hosts and paths are groups of their own, a
    null text counts as empty, repeated rows count each time, and other columns are
    not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def odds(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.odds(np.array([features(t) for t in texts]).reshape(len(texts), len(features("")))))

    chance = lambda x: 1 / (1 + F.exp(-x))
    scored = stored(docs.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"), F.col(path_col).alias("path"),
                                odds(F.col(text_col).cast("string")).alias("odds"))
                    .withColumn("p", chance(F.col("odds"))), "quality")
    paths = scored.groupBy("host", "path").agg(F.count(F.lit(1)).alias("path_n"), F.sum("p").alias("path_sum"))
    hosts = paths.groupBy(F.col("host").alias("of")).agg(F.sum("path_n").alias("host_n"), F.sum("path_sum").alias("host_sum"))
    n, total = hosts.agg(F.sum("host_n"), F.sum("host_sum")).first()
    overall = min(max((total or 0.5) / (n or 1), 1e-3), 1 - 1e-3)

    rate = lambda name: F.col(f"{name}_sum") / F.col(f"{name}_n")
    host_strength = _strength(hosts.select("host_n", rate("host").alias("rate"), F.lit(overall).alias("parent")),
                              "host_n", "rate", "parent")
    sites = stored(paths.join(hosts, F.col("host").eqNullSafe(F.col("of")))
                   .select("of", F.col("path").alias("at"), "path_n", "path_sum", "host_n", "host_sum"), "sites")
    path_strength = _strength(sites.select("path_n", rate("path").alias("rate"), (
        (F.col("host_sum") + host_strength * overall) / (F.col("host_n") + host_strength)).alias("parent")),
        "path_n", "rate", "parent")

    def posterior(name: str, strength: float, parent: Column) -> Column:
        """Of the group's other documents."""
        return (F.col(f"{name}_sum") - F.col("p") + strength * parent) / (F.col(f"{name}_n") - 1 + strength)

    logit = lambda p: F.log(p / (1 - p))
    within = lambda p: F.least(F.greatest(p, F.lit(1e-6)), F.lit(1 - 1e-6))
    return (scored.join(sites, F.col("host").eqNullSafe(F.col("of")) & F.col("path").eqNullSafe(F.col("at")))
            .withColumn("host_score", within(posterior("host", host_strength, F.lit(overall))))
            .withColumn("path_score", within(posterior("path", path_strength, F.col("host_score"))))
            .withColumn("quality", chance(F.col("odds") + logit(F.col("path_score")) - logit(F.lit(overall))))
            .select(F.col("id").alias(id_col), F.col("p").alias("text_score"), "host_score", "path_score", "quality",
                    (F.col("quality") >= keep).alias("kept")))
