"""A toxicity classifier that does not hold group names against a text.

A logistic regression over the words of a text and their first letters.  For
each labelled text that names a group of people a second copy is made in which
the name is swapped for another of its kind, and training penalises the change
in score between the two, so that neutral mentions are not flagged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Names of groups of people; those of one line are swapped for one another.
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "bisexual", "straight", "transgender"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "blind", "deaf"),
)
STEM_LETTERS = 5
_WORD = re.compile(r"[^\W\d_]+")
_SWAP = {a: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, a in enumerate(group)}


def features(text: str | None) -> set[str]:
    """The distinct lower-cased words of a text and, marked by ``*``, their stems."""
    words = set(_WORD.findall((text or "").lower()))
    return words | {w[:STEM_LETTERS] + "*" for w in words}


def swapped(found: set[str]) -> set[str] | None:
    """Features of the same text with its group names swapped; None without such names."""
    named = found & _SWAP.keys()
    if not named:
        return None
    stems = lambda words: {w[:STEM_LETTERS] + "*" for w in words}
    kept = {w for w in found if not w.endswith("*")} - named | {_SWAP[w] for w in named}
    return kept | stems(kept)


@dataclass(frozen=True)
class Model:
    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        found = features(text) & self.weights.keys()
        total = self.bias + sum(map(self.weights.__getitem__, sorted(found)))
        return float(1 / (1 + np.exp(-max(-30.0, min(30.0, total)))))


def _descend(x: np.ndarray, y: np.ndarray, change: np.ndarray, fairness: float, ridge: float,
             steps: int) -> tuple[np.ndarray, float]:
    """Minimises log loss + ridge + fairness * mean squared change of score, by momentum descent."""
    w, b, speed_w, speed_b = np.zeros(x.shape[1]), 0.0, np.zeros(x.shape[1]), 0.0
    curve = 0.25 * (x ** 2).sum(axis=1).mean() + 0.25 + ridge
    if len(change):
        curve += 2 * fairness * (change ** 2).sum(axis=1).mean()
    for _ in range(steps):
        ahead = w + 0.95 * speed_w
        error = 1 / (1 + np.exp(-np.clip(x @ ahead + b + 0.95 * speed_b, -30, 30))) - y
        slope = x.T @ error / len(y) + ridge * ahead
        if len(change):
            slope += 2 * fairness * change.T @ (change @ ahead) / len(change)
        speed_w = 0.95 * speed_w - slope / curve
        speed_b = 0.95 * speed_b - error.mean() / curve
        w, b = w + speed_w, b + speed_b
    return w, b


def train(labelled: DataFrame, max_features: int = 1500, min_rows: int = 5,
          fairness: float = 1.0, ridge: float = 2e-5, steps: int = 800) -> Model:
    """Fits a model on ``labelled(doc_id, text, toxic)``.

    ``labelled`` must be bounded, as ``training_sample`` makes it.  Of the features
    in ``min_rows`` of them or more, the ``max_features`` whose share differs most
    between toxic and other texts are kept.  Rows without a label are skipped;
    with one class or none, the model gives every text that class's share.
    """
    @F.pandas_udf("found array<string>, swapped array<string>")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            both = [(f, swapped(f)) for f in map(features, texts)]
            yield pd.DataFrame({"found": [sorted(f) for f, _ in both],
                                "swapped": [None if s is None else sorted(s) for _, s in both]})

    rows = labelled.select("toxic", of(F.col("text")).alias("f")).select("toxic", "f.*").persist()
    try:
        size = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
        bad, good = size.get(1, 0), size.get(0, 0)
        if not bad or not good:
            return Model({}, 0.0 if not bad + good else (6.0 if bad else -6.0))
        counts = (rows.select("toxic", F.explode("found").alias("feature")).groupBy("feature")
                  .agg(F.count_if(F.col("toxic") == 1).alias("bad"), F.count_if(F.col("toxic") == 0).alias("good"))
                  .filter(F.col("bad") + F.col("good") >= min_rows))
        p, q = F.col("bad") / bad, F.col("good") / good
        gap = F.abs(p - q) / F.sqrt(p * (1 - p) / bad + q * (1 - q) / good + 1e-6)
        names = {r[0] for r in counts.orderBy(gap.desc(), "feature").limit(max_features).select("feature").collect()}
        names |= {r[0] for r in counts.filter(F.col("feature").isin(*_SWAP)).select("feature").collect()}
        place = {n: i for i, n in enumerate(sorted(names))}

        @F.pandas_udf("array<int>")
        def places(found: pd.Series) -> pd.Series:
            return pd.Series([None if f is None else [place[x] for x in f if x in place] for f in found])

        table = rows.select("toxic", places("found").alias("x"), places("swapped").alias("s")).collect()
    finally:
        rows.unpersist()
    x = np.zeros((len(table), len(place)))
    other = []
    for i, row in enumerate(sorted(table, key=lambda r: (r["toxic"], r["x"]))):
        x[i, row["x"]] = 1
        if row["s"] is not None:
            change = x[i].copy()
            change[row["s"]] -= 1
            other.append(change)
    y = np.array(sorted(r["toxic"] for r in table), float)
    w, b = _descend(x, y, np.array(other), fairness, ridge, steps)
    return Model({n: float(w[i]) for n, i in place.items()}, float(b))


def training_sample(docs: DataFrame, labels: DataFrame, sample_rows: int = 6000) -> DataFrame:
    """``(doc_id, toxic, text)`` of at most ``sample_rows`` labelled documents, half toxic if possible.

    Of rows that share an id, one text is taken.
    """
    chosen = None
    for toxic in (0, 1):
        some = (labels.filter(F.col("toxic") == toxic).select("doc_id", F.lit(toxic).alias("toxic"))
                .filter("doc_id IS NOT NULL").distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows // 2))
        chosen = some if chosen is None else chosen.unionByName(some)
    return (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most sample_rows rows
            .groupBy("doc_id", "toxic").agg(F.min("text").alias("text")))


def score_column(text: Column, model: Model) -> Column:
    """The probability that a text is toxic; an empty or null text has the score of no words."""
    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(x) for x in texts], dtype="float64")
    return of(text)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for measuring: a third, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on).

    The model is trained on the labels that are not held out.  Columns of
    ``docs`` with these names are replaced.
    """
    model = train(training_sample(docs, labels.filter(~held_out(F.col("doc_id")))))
    return (docs.withColumn("held_out", held_out(F.col("doc_id")))
            .withColumn("score", score_column(F.col("text"), model))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
