"""Document fingerprints from closed syncmers of words.

A run of ``k`` words is an anchor when the smallest hash among its inner runs
of ``s`` words lies at its first or last place.  Whether a run is an anchor
depends on its own words only, so two texts that share a passage share the
anchors inside it, wherever it stands and whatever surrounds it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = r"[ \t-\r]+"


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often or deep ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column, k: int = 6, s: int = 2) -> Column:
    """Array of ``struct<position, hash>``: the anchors of ``text`` in order.

    ``position`` is the word before which the anchor starts, from 0.  The
    text is led by ``k - 1`` blanks, so that short texts and beginnings have
    anchors too (at negative positions).  Null and blank texts have none.
    """
    inner = k - s + 1

    def select(hashes: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(hashes) - s + 1), lambda i: F.xxhash64(F.slice(hashes, i, s)))

        def edges(runs: Column) -> Column:
            def at_edge(i: Column) -> Column:
                smallest = F.array_min(F.slice(runs, i, inner))
                return (F.get(runs, i - 1) == smallest) | (F.get(runs, i + (inner - 2)) == smallest)

            return F.filter(F.sequence(F.lit(1), F.size(runs) - inner + 1), at_edge)

        return F.transform(bind(runs, edges), lambda i: F.struct((i - k).alias("position"), F.xxhash64(F.slice(hashes, i, k)).alias("hash")))

    def lead(words: Column) -> Column:
        hashes = F.concat(F.array_repeat(F.lit(0).cast("bigint"), k - 1), F.transform(words, lambda w: F.xxhash64(w)))
        return F.when(F.size(words) == 0, F.array().cast("array<struct<position:int,hash:bigint>>")).otherwise(bind(hashes, select))

    return bind(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), ""), lead)


def fingerprint(found: Column) -> Column:
    """The anchors' hashes as hexadecimal text, in order."""
    return F.array_join(F.transform(found, lambda a: F.lower(F.hex(a["hash"]))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared share of two hash sets, 0 to 1; two empty ones are alike."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / union)


def compare_with_versions(texts: DataFrame, versions: list[str]) -> DataFrame:
    """``doc_id``, the fingerprint of ``text``, and its likeness to each column of ``versions``.

    For a version column ``v`` the result has ``v_fingerprint`` and ``near_v``.
    Every row stays, repeated ones too; nulls count as empty texts.
    """
    columns = ["text", *versions]
    found = texts.select("doc_id", *[anchors(F.col(c)).alias(c) for c in columns])
    hashes = {c: F.col(f"{c}.hash") for c in columns}
    return found.select(
        "doc_id", fingerprint(F.col("text")).alias("fingerprint"),
        *[fingerprint(F.col(v)).alias(f"{v}_fingerprint") for v in versions],
        *[likeness(hashes["text"], hashes[v]).alias(f"near_{v}") for v in versions],
    )
