"""Draw documents by how much their words resemble a target collection.

A document's features are its words and pairs of neighbouring words, hashed
into buckets by CRC-32.  A bucket gains when it is more frequent in the target
than in the corpus; a document's weight is the mean gain of its features.
Adding Gumbel noise to the weights and keeping the highest scores draws
without replacement in proportion to the weights' exponentials.

Checksums are computed for many features at once: distinct features of equal
length form a matrix of bytes, whose columns advance all checksums together.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tiercast.runtime import new_run_folder
from tiercast.sources.tables import read_table

# A to Z in lower case; every other ASCII byte but digits and letters becomes a blank.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# Longer features are too rare to share a matrix; each takes one call.
MATRIX_LENGTH = 256
SLICE_BYTES = 2_000_000


def crc_steps() -> np.ndarray:
    """The CRC-32 remainder of every byte, by the reflected polynomial."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = np.where(steps & 1, steps >> 1 ^ np.uint32(0xEDB88320), steps >> 1)
    return steps


CRC_STEPS = crc_steps()


def crc32_of_all(features: list[bytes]) -> np.ndarray:
    """The CRC-32 of each feature, computed column by column per length."""
    lengths = np.fromiter(map(len, features), np.int64, len(features))
    order = np.argsort(lengths, kind="stable")
    sums = np.empty(len(features), np.uint32)
    for places in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if features else []:
        group = [features[i] for i in places.tolist()]
        if len(group[0]) > MATRIX_LENGTH:
            sums[places] = [zlib.crc32(feature) for feature in group]
            continue
        matrix = np.frombuffer(b"".join(group), np.uint8).reshape(len(group), -1)
        crc = np.full(len(group), 0xFFFFFFFF, np.uint32)
        for column in matrix.T:
            crc = CRC_STEPS[(crc ^ column) & 0xFF] ^ crc >> 8
        sums[places] = ~crc
    return sums


def feature_buckets(texts: list[bytes | None], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and text number of every feature of ``texts``, and the words of each text."""
    words, counts = [], []
    for text in texts:
        found = (text or b"").translate(WORD_BYTES).split()
        words += found
        counts.append(len(found))
    counts = np.array(counts, np.int64)
    text_of_word = np.repeat(np.arange(len(texts)), counts)
    number = {word: i for i, word in enumerate(dict.fromkeys(words))}
    distinct = list(number)
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))

    inside = text_of_word[:-1] == text_of_word[1:]
    pairs, pair_ids = np.unique((ids[:-1] * len(distinct) + ids[1:])[inside], return_inverse=True)
    lefts, rights = np.divmod(pairs, max(len(distinct), 1))
    joined = [distinct[a] + b" " + distinct[b] for a, b in zip(lefts.tolist(), rights.tolist())]

    of_word = (crc32_of_all(distinct) % buckets).astype(np.int64)
    of_pair = (crc32_of_all(joined) % buckets).astype(np.int64)
    return np.concatenate([of_word[ids], of_pair[pair_ids]]), np.concatenate([text_of_word, text_of_word[:-1][inside]]), counts


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices whose last column holds about ``SLICE_BYTES``, so that memory stays small."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(zero_copy_only=False)
        slices = sizes.astype(np.int64).cumsum() // SLICE_BYTES
        starts = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(start, end - start) for start, end in zip(starts, starts[1:]) if end > start)


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of the ``text`` column fall in each bucket, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in in_slices(batches):
            found, _, _ = feature_buckets(batch.column(0).to_pylist(), buckets)
            total += np.bincount(found, minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "features"])

    counted = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket bigint, features bigint")
    counts = np.zeros(buckets, np.int64)
    # At most one row per bucket reaches Spark's driver.
    for bucket, features in counted.groupBy("bucket").agg(F.sum("features")).collect():
        counts[bucket] = features
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of smoothed bucket shares, rounded down."""
    spread = len(corpus)
    in_corpus, in_target = float(corpus.sum() + spread), float(target.sum() + spread)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * in_corpus / ((s + 1) * in_target))) for s, t in zip(corpus.tolist(), target.tolist())],
        np.int64,
    )


def weighted_documents(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every row of ``docs``."""
    schema = pa.schema([(c, pa.int64()) for c in ("doc_id", "n_words", "n_features", "weight")])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found, text, words = feature_buckets(batch.column(1).to_pylist(), len(gains))
            features = np.bincount(text, minlength=len(words))
            # Sums of whole numbers stay exact in doubles up to 2**53.
            total = np.bincount(text, weights=gains[found], minlength=len(words)).astype(np.int64)
            columns = [batch.column(0), words, features, total // np.maximum(features, 1)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=schema)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def with_noise(weighted: DataFrame, seed: int) -> DataFrame:
    """Adds ``score``: the weight plus Gumbel noise drawn from the seed and ``doc_id``."""
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    uniform = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return weighted.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))


def with_ranks(scored: DataFrame, percent: int, min_words: int) -> DataFrame:
    """Adds ``rank``, from 1 by falling score, to the drawn share of documents; null elsewhere.

    Scores are whole thousandths within a fixed range and the noise spreads
    even equal weights over thousands of them.  So the rows above each score
    are summed from one small table, and rows are only ordered within a score.
    """
    allowed = F.col("n_words") >= min_words
    per_score = scored.where(allowed).groupBy("score").agg(F.count(F.lit(1)).alias("rows"))
    totals = per_score.select(
        "score",
        (F.sum("rows").over(Window.orderBy(F.desc("score"))) - F.col("rows")).alias("above"),
        F.floor(F.sum("rows").over(Window.partitionBy()) * percent / 100).alias("drawn"),
    )
    within = F.row_number().over(Window.partitionBy("score").orderBy(F.when(allowed, 0).otherwise(1), "doc_id"))
    place = F.col("above") + within
    return scored.join(F.broadcast(totals), "score", "left").withColumn("rank", F.when(allowed & (place <= F.col("drawn")), place)).drop("above", "drawn")


def resample_towards(
    docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000, seed: int = 7
) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank`` of every row of ``docs``.

    Of the documents with at least ``min_words`` words, ``percent`` in a
    hundred are drawn and ranked; the others have a null rank.  Both inputs
    need ``text`` and ``docs`` also ``doc_id``; other columns are ignored.
    Null and empty texts have no features and weigh 0.  Equal scores go to the
    smaller ``doc_id``, and repeated rows count and are drawn each on their
    own.  An empty target or corpus is allowed.
    """
    gains = bucket_gains(bucket_counts(docs, buckets), bucket_counts(target, buckets))
    path = new_run_folder(docs.sparkSession, "target_resampling")
    with_noise(weighted_documents(docs, gains), seed).write.parquet(path)
    return with_ranks(docs.sparkSession.read.parquet(path), percent, min_words)


def documents_resampled_towards_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of ``documents``, drawn to resemble the texts of ``benchmark``."""
    drawn = resample_towards(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", F.col("rank").cast("bigint").alias("rank"))
