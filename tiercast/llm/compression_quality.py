"""Text quality from how well a text compresses with good and with bad examples.

Two zstandard dictionaries hold labelled good and bad text.  A document that
compresses better with the good one resembles good text; the size difference
relative to the text's own size is calibrated to a probability by logistic
regression on labelled texts that went into neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.labelled_sample import labelled_sample, spread_pieces
from tiercast.sources.tables import read_table

LEVEL = 9


def dictionary(texts: list[str], size: int, piece: int = 400) -> bytes:
    """An equal share of each text, shortest texts whole, up to ``size`` bytes in all.

    The share of a longer text is made of pieces from its start to its end.
    """
    encoded = sorted((t.encode() for t in texts), key=len)
    parts, left = [], size
    for i, data in enumerate(encoded):
        share = left // (len(encoded) - i)
        if len(data) > share:
            count = max(1, share // piece)
            length = share // count
            starts = np.linspace(0, len(data) - length, count).astype(int).tolist()
            data = b"".join(data[start : start + length] for start in starts)
        parts.append(data)
        left -= len(data)
    return b"\n".join(parts)


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def differences(self, texts: list[str]) -> np.ndarray:
        """Bytes saved by the good dictionary over the bad one, per byte compressed; 0 for empty texts."""
        packers = []
        for content in (self.good, self.bad):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False))
        out = np.zeros(len(texts))
        for i, text in enumerate(texts):
            if data := text.encode():
                good, bad = (len(p.compress(data)) for p in packers)
                out[i] = (bad - good) / max(good, bad)
        return out

    def scores(self, texts: list[str]) -> np.ndarray:
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * self.differences(texts) + self.intercept, -30, 30)))


def calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a class-balanced logistic regression, by Newton's method."""
    weight = np.where(y == 1, 0.5 / max(1, (y == 1).sum()), 0.5 / max(1, (y == 0).sum()))
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (p - y)) + ridge * np.array([1e-3, 1]) * beta
        curvature = (design * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ design + ridge * np.diag([1e-3, 1])
        step = np.linalg.solve(curvature, gradient)
        beta = beta - step * min(1.0, 20 / (np.abs(step).max() + 1e-12))
    return float(beta[0]), float(beta[1])


def fit_compression_model(rows: list[tuple[str, int]], dictionary_bytes: int = 3_000_000) -> CompressionModel:
    """Two thirds of the labelled texts fill the dictionaries, the rest calibrate the score.

    With fewer than two usable classes every text scores 0.5.
    """
    known = [r for i, r in enumerate(rows) if i % 3]
    held = [r for i, r in enumerate(rows) if i % 3 == 0]
    good, bad = ([t for t, y in known if y == label and t] for label in (1, 0))
    if not good or not bad or len({y for _, y in held}) < 2:
        return CompressionModel(b"good", b"baad")
    model = CompressionModel(dictionary(good, dictionary_bytes), dictionary(bad, dictionary_bytes))
    slope, intercept = calibrate(model.differences([t for t, _ in held]), np.array([y for _, y in held], float))
    return CompressionModel(model.good, model.bad, slope, intercept)


def score_quality(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) for every row of ``docs``.

    Null texts count as empty; an empty text gets the score of no difference.
    Only ``doc_id`` and ``text`` are read, and repeated rows stay repeated.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.scores(texts), pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(score, "doc_id bigint, score double")


def document_quality_scores(spark: SparkSession, folder: str, sample_rows: int = 6000, sample_chars: int = 4000) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out third of ids.

    Fits on at most ``sample_rows`` labelled documents.  Of texts longer than
    ``sample_chars`` it takes that much in pieces from start to end; scoring
    reads whole texts.
    """
    docs = read_table(spark, folder, "documents")
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 3
    sample = labelled_sample(docs, read_table(spark, folder, "labels"), ["quality"], sample_rows, fold != 1)
    rows = sample.select("doc_id", spread_pieces(F.col("text"), sample_chars).alias("text"), "quality").collect()
    model = fit_compression_model([(r.text, r.quality) for r in sorted(set(rows), key=lambda r: (r.doc_id, r.text))])
    return score_quality(docs, model).select(
        "doc_id", (fold == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
