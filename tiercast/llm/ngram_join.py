"""Join documents whose sets of word n-grams overlap, exactly and without all pairs.

Think of the matrix with a row per document and a column per n-gram: its
product with its own transpose counts the n-grams each two documents share.
The product runs in blocks of columns.  The first holds, for each document,
only its rarest n-grams: as many as any partner above the limit must touch.
From the place of a shared n-gram and the set sizes follows how large the
overlap can still be, and pairs below the required size go, as do those whose
short parity sketches differ in too many slots.  For the pairs left, the
shared n-grams of all columns are counted block by block and added up.

Documents with equal sets are one row.  The first block starts with one
partner per n-gram, the list's smallest set, and then a few others, in turns
as long as these join many; documents thereby linked need no further
comparison, which keeps large groups of near copies linear.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tiercast.llm.components import connected_components
from tiercast.runtime import shared_dir
from tiercast.sources.tables import read_table

SLOT_BITS = 16
BROADCAST_PAIRS = 500_000
SHORT_SKETCH = 8
BLOCK_NGRAMS = 1 << 14
COPIES_PER_TASK = 1000
PARTNERS = 4
PAIRS_PER_ROW = 4
ROWS_PER_LINK = 100
MIX = np.uint64(0x9E3779B97F4A7C15)


def ngram_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``size``-word runs of ``text``.

    A-Z count as a-z.  Words are what stands between ASCII white space; fewer
    than ``size`` words are one run, and none give an empty set.
    """
    words = (text or "").encode().lower().split()
    if len(words) < size:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words), seed=len(words))] if words else [], dtype=np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - size + 1
    runs = hashes[:n].copy()
    for i in range(1, size):
        runs = (runs ^ (runs >> np.uint64(29))) * MIX + hashes[i : i + n]
    return np.unique((runs ^ (runs >> np.uint64(32))) * MIX)


@dataclass(frozen=True)
class Limit:
    """Sets are linked when ``100 * shared >= percent * union``."""

    ngram_words: int = 5
    percent: int = 80

    def leading(self, n: int) -> int:
        """How many of its ``n`` n-grams a set must show so that every partner shares one of them."""
        return n - (self.percent * n + 99) // 100 + 1

    def reached(self, shared: Column, a: Column, b: Column) -> Column:
        return (100 + self.percent) * shared >= self.percent * (a + b)


def ngram_frequencies(docs: DataFrame, size: int) -> np.ndarray:
    """Documents per n-gram over all of ``docs``, summed into a table of fixed size by hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                total += np.bincount(ngram_hashes(text, size) >> np.uint64(64 - SLOT_BITS), minlength=len(total)) if text else 0
        slots = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int32)), pa.array(total[slots])], ["slot", "n"])

    out = np.zeros(1 << SLOT_BITS, dtype=np.int64)
    for slot, n in docs.select("text").mapInArrow(count, "slot int, n bigint").groupBy("slot").agg(F.sum("n")).collect():
        out[slot] = n
    return out


def ngram_sets(docs: DataFrame, schema: str, fields: Callable[[np.ndarray], tuple], size: int) -> DataFrame:
    """``doc_id`` and what ``fields`` makes of each text's n-gram hashes."""
    types = [pa.int64() if part.split()[-1] == "bigint" else pa.binary() if part.split()[-1] == "binary" else pa.list_(pa.int64()) for part in schema.split(", ")]

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.column(0), batch.column(1)
            for at in range(0, len(ids), 1000):
                rows = [fields(ngram_hashes(text, size)) for text in texts[at : at + 1000].to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [ids[at : at + 1000], *[pa.array(column, kind) for column, kind in zip(zip(*rows), types)]],
                    ["doc_id", *[part.split()[0] for part in schema.split(", ")]],
                )

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(make, f"doc_id bigint, {schema}")


def parity_sketch(hashes: np.ndarray) -> np.ndarray:
    """Whether an odd number of ``hashes`` falls into each slot, 64 slots to a number.

    There are at least as many slots as hashes, a power of two.  The sketches
    of two sets differ in no more slots than the sets have elements of their
    own, which bounds their overlap from above.
    """
    slots = max(64, 1 << max(0, len(hashes) - 1).bit_length())
    odd = np.bincount((hashes & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def folded(sketch: Column, size: Column) -> Column:
    """``sketch`` with ``size`` numbers, as if it had been made with fewer slots."""

    def slots(i: Column) -> Column:
        return F.aggregate(F.sequence(i, F.size(sketch) - 1, size), F.lit(0).cast("bigint"), lambda odd, j: odd.bitwiseXOR(F.get(sketch, j)))

    return F.when(F.size(sketch) == size, sketch).otherwise(F.transform(F.sequence(F.lit(0), size - 1), slots))


def sketches_allow(a: Column, b: Column, limit: Limit) -> Column:
    """Whether sets ``a`` and ``b`` (``n``, ``sketch``) may reach the limit."""
    size = F.least(F.size(a["sketch"]), F.size(b["sketch"]))
    differing = F.zip_with(folded(a["sketch"], size), folded(b["sketch"], size), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differing, F.lit(0), lambda total, n: total + n)
    return limit.reached((a["n"] + b["n"] - apart) / 2, a["n"], b["n"])


def set_mark(hashes: np.ndarray) -> int:
    """Tells the sets of several texts under one ``doc_id`` apart."""
    return int(np.bitwise_xor.reduce(hashes).view(np.int64)) if len(hashes) else 0


def column_blocks(docs: DataFrame, wanted: DataFrame, size: int, small: bool) -> DataFrame:
    """The n-grams of the ``wanted`` sets (``doc``, ``mark``, ``blocks``, more columns), cut by hash into ``blocks`` rows.

    Repeated rows of ``docs`` give one set per task.
    """
    keys = wanted.columns
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc"), "text").join(F.broadcast(wanted) if small else wanted, "doc")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = set()
        for batch in batches:
            last, hashes = None, None
            for i in range(len(batch)):
                key = tuple(batch.column(name)[i].as_py() for name in keys)
                text = batch.column("text")[i].as_py()
                if key in done:
                    continue
                if last is None or text != last:
                    last, hashes = text, ngram_hashes(text, size)
                row = dict(zip(keys, key))
                if set_mark(hashes) != row["mark"]:
                    continue
                done.add(key)
                bounds = [(block << 64) // row["blocks"] for block in range(1, row["blocks"])]
                parts = np.split(hashes, np.searchsorted(hashes, np.array(bounds, dtype=np.uint64)))
                arrays = [pa.array([value] * len(parts), pa.int64()) for value in key]
                grams = pa.array([part.view(np.int64) for part in parts], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(range(len(parts)), pa.int64()), grams], [*keys, "block", "grams"])

    return texts.select(*keys, "text").mapInArrow(cut, ", ".join(f"{key} bigint" for key in keys) + ", block bigint, grams array<bigint>")


def verified(pairs: DataFrame, about: DataFrame, docs: DataFrame, limit: Limit) -> DataFrame:
    """The ``pairs`` (``a``, ``b``) whose whole n-gram sets reach the limit; ``about`` has each set's size, mark and sketch.

    Each set travels once per pair, to the blocks of its partner ``a``.  The
    partner's blocks are repeated for every thousand or so of its pairs, so
    that no task gets all of them.
    """
    near = pairs.join(about.toDF("a", "left"), "a").join(about.toDF("b", "right"), "b")
    near = near.where(sketches_allow(F.col("left"), F.col("right"), limit))
    n = F.col("left.n") + F.col("right.n")
    near = near.select(
        "a",
        "b",
        F.col("left.mark").alias("a_mark"),
        F.col("right.mark").alias("mark"),
        F.ceil(n / (2 * BLOCK_NGRAMS)).alias("blocks"),
        F.ceil(limit.percent * n / (100 + limit.percent)).alias("needed"),
    )
    near = near.distinct().checkpoint()
    small = near.count() <= BROADCAST_PAIRS  # a few numbers each; beyond that the texts are shuffled
    tasks = near.groupBy("a").agg(F.ceil(F.count("*") / COPIES_PER_TASK).alias("tasks"))
    near = near.join(tasks, "a").withColumn("task", F.pmod(F.xxhash64("b"), "tasks")).drop("tasks")

    place = ["a", "a_mark", "blocks", "task"]
    partners = near.select(*place).distinct().select(F.col("a").alias("doc"), F.col("a_mark").alias("mark"), "blocks", "task")
    left = column_blocks(docs, partners, limit.ngram_words, small).dropDuplicates(["doc", "mark", "blocks", "task", "block"])
    right = column_blocks(docs, near.withColumnRenamed("b", "doc"), limit.ngram_words, small)
    both = right.join(left.toDF(*place, "block", "others"), [*place, "block"])
    pair = ["a", "a_mark", "doc", "mark", "needed"]
    # Repeated rows count a block once.
    counted = both.groupBy(*pair, "block").agg(F.max(F.size(F.array_intersect("grams", "others"))).alias("shared"))
    total = counted.groupBy(*pair).agg(F.sum("shared").alias("shared"))
    return total.where("shared >= needed").select("a", F.col("doc").alias("b")).distinct().checkpoint()


def set_links(entries: DataFrame, about: DataFrame, docs: DataFrame, limit: Limit) -> DataFrame:
    """Links that connect all sets of ``entries`` (``gram``, ``at``, ``doc``, ``n``) that reach the limit.

    ``about`` holds each set's ``doc_id`` and ``about`` (``n``, ``mark``, ``sketch``).
    """

    def possible(a: str, b: str) -> Column:
        rest = F.least(F.col(f"{a}.n") - F.col(f"{a}.at"), F.col(f"{b}.n") - F.col(f"{b}.at"))
        return limit.reached(rest, F.col(f"{a}.n"), F.col(f"{b}.n"))

    in_list = W.partitionBy("gram").orderBy("n", "doc")
    first = [F.first(name).over(in_list).alias(f"first_{name}") for name in ("n", "doc", "at")]
    listed = entries.select("gram", "n", "doc", "at", *first, F.lead("doc").over(in_list).alias("next"))
    # Most rare n-grams stand in one document only and end here.
    listed = listed.where("doc <> first_doc or next is not null")
    smallest = F.struct(F.col("first_n").alias("n"), F.col("first_doc").alias("doc"), F.col("first_at").alias("at"))
    listed = listed.select("gram", F.struct("n", "doc", "at").alias("x"), smallest.alias("y")).checkpoint()

    stars = listed.where((F.col("x.doc") != F.col("y.doc")) & possible("x", "y"))
    links = verified(stars.select(F.col("y.doc").alias("a"), F.col("x.doc").alias("b")).distinct(), about, docs, limit)

    def grouped(links: DataFrame) -> DataFrame:
        known = connected_components(links)
        rows = listed.join(known, F.col("x.doc") == known["node"], "left")
        return rows.select("gram", F.struct("x.n", "x.doc", "x.at", F.coalesce("component", "x.doc").alias("group")).alias("x"))

    # Heavily edited copies may miss the first partner, so each tries a few others per n-gram before all are compared.
    # Where many pairs are still open, that is repeated until it joins few.
    apart = F.col("x.group") != F.col("y.group")
    left = grouped(links)
    for turn in itertools.count():
        in_turn = W.partitionBy("gram").orderBy(F.xxhash64("x.doc", "gram", F.lit(turn)), "x.doc")
        others = F.array(*[F.lag("x", i).over(in_turn) for i in range(1, PARTNERS + 1)])
        other = left.withColumn("others", others).select("x", F.explode("others").alias("y")).where(apart & possible("x", "y"))
        pairs = other.select(F.least("x.doc", "y.doc").alias("a"), F.greatest("x.doc", "y.doc").alias("b"))
        found = verified(pairs.distinct(), about, docs, limit)
        links = links.union(found)
        left = grouped(links).checkpoint()
        lists = left.groupBy("gram", "x.group").agg(F.count("*").cast("double").alias("n")).groupBy("gram")
        lists = lists.agg(F.sum("n").alias("rows"), ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"))
        rows, open_pairs = lists.agg(F.coalesce(F.sum("rows"), F.lit(0.0)), F.coalesce(F.sum("pairs"), F.lit(0.0))).first()
        if open_pairs <= PAIRS_PER_ROW * rows or found.count() * ROWS_PER_LINK < rows:
            break

    mixed = left.groupBy("gram").agg(F.min("x.group").alias("low"), F.max("x.group").alias("high")).where("low <> high").select("gram")
    # These rows travel with short sketches; the whole ones are compared once per pair.
    sketch = F.col("about.sketch")
    short = folded(sketch, F.least(F.size(sketch), F.lit(SHORT_SKETCH))).alias("sketch")
    brief = about.select("doc_id", F.struct("about.n", short).alias("about"))
    open_lists = left.join(mixed, "gram").join(brief, F.col("x.doc") == F.col("doc_id")).select("gram", "x", "about").checkpoint()
    x, y = open_lists.alias("l"), open_lists.toDF("gram", "y", "about").alias("r")
    near = apart & possible("x", "y") & sketches_allow(F.col("l.about"), F.col("r.about"), limit)
    rest = x.join(y, (F.col("l.gram") == F.col("r.gram")) & (F.col("x.doc") < F.col("y.doc")) & near)
    return links.union(verified(rest.select(F.col("x.doc").alias("a"), F.col("y.doc").alias("b")).distinct(), about, docs, limit))


def ngram_components(docs: DataFrame, limit: Limit = Limit()) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document itself included.  Null and blank texts have an empty set and no
    links.  Repeated rows stay; a null ``doc_id`` has a null component, and of
    several texts under one id the links of all count.
    """
    shared_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    frequency = ngram_frequencies(docs, limit.ngram_words)

    def describe(hashes: np.ndarray) -> tuple:
        n = len(hashes)
        order = np.argsort(frequency[hashes >> np.uint64(64 - SLOT_BITS)], kind="stable")[: limit.leading(n) if n else 0]
        signature = xxhash.xxh3_128_digest(hashes.tobytes()) if n else None
        return n, set_mark(hashes), signature, parity_sketch(hashes), hashes[order].view(np.int64)

    schema = "n bigint, mark bigint, signature binary, sketch array<bigint>, leading array<bigint>"
    rows = ngram_sets(docs, schema, describe, limit.ngram_words).checkpoint()
    classes = rows.where("n > 0 and doc_id is not null").groupBy("signature").agg(F.min("doc_id").alias("doc"))
    leading = rows.join(classes, (rows["doc_id"] == classes["doc"]) & (rows["signature"] == classes["signature"]), "left_semi")
    entries = leading.select(F.posexplode("leading").alias("at", "gram"), F.col("doc_id").alias("doc"), F.col("n").cast("int").alias("n"))
    about = leading.select("doc_id", F.struct("n", "mark", "sketch").alias("about")).distinct().checkpoint()
    links = set_links(entries, about, docs, limit)

    # Copies take their class's component; only ids with several texts add links of their own.
    node = F.when(F.col("doc_id").isNotNull(), F.coalesce("doc", "doc_id")).alias("node")
    named = rows.select("doc_id", "n", "signature").join(classes, "signature", "left").select("doc_id", "n", node).checkpoint()
    several = named.groupBy("doc_id").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low <> high")
    joined = named.join(several, "doc_id", "left_semi").select(F.col("node").alias("a"), F.col("doc_id").alias("b"))
    found = connected_components(links.union(joined))
    return named.join(found, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "node").alias("component_id")
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` linked by 85% of their four-word shingles."""
    return ngram_components(read_table(spark, folder, "documents"), Limit(ngram_words=4, percent=85))


def one_document_per_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group linked by 80% of five-word shingles, the document with the smallest ``doc_id``.

    Rows that repeat an id and its text leave one row; different texts under
    one id all stay with it.  Null and blank texts are linked with nothing and
    stay, as do rows without an id.
    """
    groups = ngram_components(docs)
    later = groups.where("doc_id <> component_id").select("doc_id").distinct()
    repeated = groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1")
    kept = docs.join(later, docs["doc_id"] == later["doc_id"], "left_anti")
    again = kept["doc_id"] == repeated["doc_id"]
    return kept.join(repeated, again, "left_anti").union(kept.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))
