"""A bounded, repeatable sample of labelled documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], rows: int, usable: Column | None = None) -> DataFrame:
    """``doc_id, text`` and the label ``columns`` of at most ``rows`` documents, the same ones on every run.

    Rows are picked by a hash of ``doc_id`` from the labels alone, so the
    texts of the other documents are never shuffled.  Texts are whole, and
    null ones empty.  Documents labelled twice in conflicting ways take the
    higher label; null ids are left out.
    """
    chosen = labels.where(usable) if usable is not None else labels
    picked = (
        chosen.dropna(subset=["doc_id", *columns])
        .groupBy("doc_id").agg(*[F.max(c).alias(c) for c in columns])
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # The picked labels number at most ``rows``, which bounds the broadcast.
    return texts.join(F.broadcast(picked), "doc_id").select("doc_id", "text", *columns)


def spread_pieces(text: Column, chars: int, piece: int = 500) -> Column:
    """The text itself, or, where it is longer than ``chars``, as much of it in pieces from its start to its end."""
    last = max(chars // piece, 2) - 1
    start = lambda i: (F.floor((F.length(text) - piece) * i / last) + 1).cast("int")
    pieces = F.transform(F.sequence(F.lit(0), F.lit(last)), lambda i: F.substring(text, start(i), F.lit(piece)))
    return F.when(F.length(text) <= chars, text).otherwise(F.array_join(pieces, ""))
