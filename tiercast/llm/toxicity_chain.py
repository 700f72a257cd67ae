"""Toxicity from a chain of linear models, one per label category.

The categories are predicted in order.  Each model sees the words of the text
and the probabilities of the categories before it.  For training, those
earlier probabilities are out-of-fold predictions, so a later model never
learns from a score that already knew the answer.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.labelled_sample import labelled_sample
from tiercast.runtime import new_run_folder
from tiercast.sources.tables import read_table

PUNCTUATION = ".,;:!?\"'()[]*%$&#|<>"
STEMS = (4, 5, 6, 7, 8)
CACHED_WORDS = 200_000


def word_features(word: str) -> list[str]:
    """The bare lower-case word, and its stems where it goes on after them."""
    word = word.lower().strip(PUNCTUATION)
    return [word, *(word[:n] + "-" for n in STEMS if len(word) > n)] if word else []


def feature_counts(text: str) -> Counter:
    """How often each feature occurs in a text."""
    bag = Counter()
    for word, n in Counter(text.split()).items():
        for feature in word_features(word):
            bag[feature] += n
    return bag


class Vocabulary(dict):
    """Column numbers of each word's features; words without any map to an empty tuple."""

    def __init__(self, columns: dict[str, int]):
        super().__init__()
        self.columns = columns

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = self[word] = tuple(self.columns[f] for f in word_features(word) if f in self.columns)
        return found

    def counts(self, text: str) -> Counter:
        return Counter(chain.from_iterable(filter(None, map(self.__getitem__, text.split()))))

    def matrix(self, texts: list[str]) -> np.ndarray:
        """Rows of ``log(1 + count)`` per feature."""
        out = np.zeros((len(texts), len(self.columns)))
        for i, text in enumerate(texts):
            if found := self.counts(text):
                out[i, list(found)] = np.log1p(list(found.values()))
        return out


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -30, 30)))


@dataclass(frozen=True)
class LinearModel:
    """Logistic regression on some of the shared features and the chain's earlier probabilities."""

    columns: np.ndarray
    weights: np.ndarray
    chained: np.ndarray
    intercept: float

    def predict(self, features: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return sigmoid(features @ self.weights + earlier @ self.chained + self.intercept)


@dataclass(frozen=True)
class SampleFeatures:
    """Every feature found in at least five sample texts, as parallel row, column and value arrays."""

    names: list[str]
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> SampleFeatures:
        found = [(i, *pair) for i, text in enumerate(texts) for pair in feature_counts(text).items()]
        rows, features, counts = zip(*found) if found else ((), (), ())
        return cls.from_counts(np.array(rows, np.int32), pa.array(features, pa.string()), np.array(counts, np.int32))

    @classmethod
    def from_counts(cls, row: np.ndarray, features: pa.Array, count: np.ndarray) -> SampleFeatures:
        """From parallel arrays: a text's number, a feature it holds, and how often."""
        coded = features.dictionary_encode()
        column = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        common = np.bincount(column, minlength=len(coded.dictionary)) >= 5
        place = np.cumsum(common) - 1
        kept = common[column]
        names = coded.dictionary.filter(pa.array(common, pa.bool_())).to_pylist()
        return cls(names, row[kept], place[column[kept]], np.log1p(count[kept]))

    def telling(self, rows: np.ndarray, y: np.ndarray, size: int) -> np.ndarray:
        """The columns whose share of documents differs most between the classes, in standard errors."""
        n, n1 = rows.sum(), max(1, (rows & (y == 1)).sum())
        n0, width = max(1, n - n1), len(self.names)
        both = np.bincount(self.column[rows[self.row]], minlength=width)
        positive = np.bincount(self.column[(rows & (y == 1))[self.row]], minlength=width)
        share = both / max(1, n)
        strength = np.abs(positive / n1 - (both - positive) / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0) + 1e-9)
        order = np.argsort(-strength, kind="stable")[:size]
        return np.sort(order[strength[order] > 4])

    def dense(self, n: int, columns: np.ndarray) -> np.ndarray:
        place = np.full(len(self.names), -1)
        place[columns] = np.arange(len(columns))
        used = place[self.column] >= 0
        out = np.zeros((n, len(columns)))
        out[self.row[used], place[self.column[used]]] = self.value[used]
        return out


def fit_linear(sample: SampleFeatures, rows: np.ndarray, earlier: np.ndarray, y: np.ndarray, size: int, ridge: float = 0.03) -> tuple[LinearModel, np.ndarray]:
    """Newton's method on the marked ``rows``; also returns the model's probabilities for all rows."""
    columns = sample.telling(rows, y, size)
    features = sample.dense(len(y), columns)
    design, beta = np.hstack([features, earlier, np.ones((len(y), 1))]), np.zeros(len(columns) + earlier.shape[1] + 1)
    x, target = design[rows], y[rows]
    for _ in range(12):
        p = sigmoid(x @ beta)
        curvature = (x * np.maximum(p * (1 - p), 1e-5)[:, None]).T @ x + ridge * np.eye(len(beta))
        beta = beta - np.clip(np.linalg.solve(curvature, x.T @ (p - target) + ridge * beta), -3, 3)
    model = LinearModel(columns, beta[: len(columns)], beta[len(columns) : -1], float(beta[-1]))
    return model, model.predict(features, earlier)


@dataclass(frozen=True)
class ToxicityChain:
    vocabulary: Vocabulary
    models: list[LinearModel]

    def predict(self, texts: list[str]) -> np.ndarray:
        """Probabilities, one column per category in chain order."""
        features, out = self.vocabulary.matrix(texts), np.zeros((len(texts), 0))
        for model in self.models:
            out = np.column_stack([out, model.predict(features[:, model.columns], out)])
        return out


def fit_chain(sample: SampleFeatures, labels: np.ndarray, size: int = 400, folds: int = 3) -> ToxicityChain:
    """One model per column of ``labels``; each learns from out-of-fold predictions of those before it.

    ``labels`` has a row per sample text.  Without any every category has
    probability one half.
    """
    models, earlier = [], np.zeros((len(labels), 0))
    fold, every = np.arange(len(labels)) % folds, np.ones(len(labels), bool)
    for y in labels.astype(float).T:
        models.append(fit_linear(sample, every, earlier, y, size)[0])
        unseen = np.zeros(len(labels))
        for i in range(folds):
            unseen[fold == i] = fit_linear(sample, fold != i, earlier, y, size)[1][fold == i]
        earlier = np.column_stack([earlier, unseen])
    used = sorted({int(c) for m in models for c in m.columns})
    place = {c: i for i, c in enumerate(used)}
    moved = [LinearModel(np.array([place[int(c)] for c in m.columns], dtype=int), m.weights, m.chained, m.intercept) for m in models]
    return ToxicityChain(Vocabulary({sample.names[c]: place[c] for c in used}), moved)


def with_chain_scores(docs: DataFrame, model: ToxicityChain, categories: list[str], rows_at_once: int = 500) -> DataFrame:
    """``docs`` with a struct column ``chain`` of category probabilities; every row and column stays.

    Null texts count as empty.  An existing column named ``chain`` is replaced.
    """
    kept = docs.drop("chain")
    row = F.struct(*[F.col(f"`{c}`") for c in kept.columns]).alias("row")

    @F.pandas_udf(", ".join(f"{c} double" for c in categories))
    def score(texts):
        values = [t or "" for t in texts]
        parts = [model.predict(values[i : i + rows_at_once]) for i in range(0, len(values), rows_at_once)]
        return pd.DataFrame(np.vstack([np.zeros((0, len(categories))), *parts]), columns=categories)

    return kept.select(row, score(F.coalesce("text", F.lit(""))).alias("chain")).select("row.*", "chain")


def fitted_chain(spark: SparkSession, folder: str, sample_rows: int) -> ToxicityChain:
    """The chain learnt from at most ``sample_rows`` labelled documents.

    Spark tasks count the features of their whole texts; only features that
    five of these texts share reach Spark's driver.
    """
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    sample = labelled_sample(read_table(spark, folder, "documents"), labels, ["junk", "toxic"], sample_rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                bag = feature_counts(text)
                columns = [pa.array([doc_id] * len(bag), pa.int64()), pa.array(list(bag), pa.string()), pa.array(list(bag.values()), pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "feature", "count"])

    path = new_run_folder(spark, "toxicity_chain")
    sample.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, "doc_id bigint, feature string, count int").write.parquet(path)
    counts = spark.read.parquet(path)
    shared = counts.groupBy("feature").agg(F.count(F.lit(1)).alias("texts")).where("texts >= 5")
    found = counts.join(shared, "feature", "left_semi").orderBy("doc_id", "feature").toArrow()
    marks = {r.doc_id: (r.junk, r.toxic) for r in sample.drop("text").distinct().collect()}
    ids = np.array(sorted(marks), np.int64)
    row = np.searchsorted(ids, found["doc_id"].to_numpy()).astype(np.int32)
    features = SampleFeatures.from_counts(row, found["feature"].combine_chunks(), found["count"].to_numpy())
    return fit_chain(features, np.array([marks[i] for i in ids.tolist()]).reshape(len(ids), 2))


def document_toxicity(spark: SparkSession, folder: str, sample_rows: int = 3000) -> DataFrame:
    """Probabilities of junk and of toxicity for every document, and the verdict ``toxic``.

    The chain is fitted on at most ``sample_rows`` labelled documents.  Both
    fitting and scoring read whole texts.
    """
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = with_chain_scores(docs, fitted_chain(spark, folder, sample_rows), ["junk", "toxicity"])
    return scored.select("doc_id", "chain.junk", "chain.toxicity", (F.col("chain.toxicity") >= 0.5).alias("toxic"))


def without_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str, sample_rows: int = 3000) -> DataFrame:
    """The rows of ``docs`` that the chain does not hold to be toxic, with their columns unchanged.

    Null and empty texts hold nothing toxic and stay, as do repeated rows.
    """
    model = fitted_chain(spark, folder, sample_rows)
    scored = with_chain_scores(docs.select(F.struct("*").alias("doc"), "text"), model, ["junk", "toxicity"])
    return scored.where("chain.toxicity < 0.5").select("doc.*")
