"""Format conversations as training windows of a limited length.

Prefix sums of turn tokens place each turn in one window; a window starts
with the system turn, goes on with a limited history of the turns before it,
and then holds its own turns.  Only the assistant texts of its own turns are
targets, so every assistant text is learnt from exactly once.

A turn is written as ``<turn ROLE>``, a line break, the text and ``</turn>``
with a line break.  Inside texts, ``<turn`` and ``</turn`` get a backslash
after the ``<`` (one more if there are some), which reading takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

END = "</turn>\n"
TURNS_PER_BLOCK = 256


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", r"<$1")


def estimated_tokens(text: Column) -> Column:
    """Four bytes to a token, and eight tokens for the turn's marks."""
    return (F.octet_length(text) / 4).cast("bigint") + 8


def placed_turns(turns: DataFrame, own_tokens: int) -> DataFrame:
    """Turns with ``before``, the tokens of their conversation ahead of them.

    Sums run within blocks of turn numbers and then over the block totals, so
    one conversation may hold any share of the rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), estimated_tokens(text).alias("tokens"),
        F.floor(F.coalesce("turn", F.lit(-1)) / TURNS_PER_BLOCK).alias("block"),
    )
    totals = rows.groupBy("conv_id", "block").agg(F.sum("tokens").alias("sum"))
    ahead = F.sum("sum").over(W.partitionBy("conv_id").orderBy("block")) - F.col("sum")
    totals = totals.select(F.col("conv_id").alias("c"), F.col("block").alias("b"), ahead.alias("ahead"))
    within = F.sum("tokens").over(W.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(W.unboundedPreceding, 0))
    placed = rows.withColumn("within", within - F.col("tokens"))
    placed = placed.join(totals, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("block") == F.col("b")))
    before = F.col("ahead") + F.col("within")
    return placed.select(
        "conv_id", "turn", "role", "text", "tokens", before.alias("before"), F.floor(before / own_tokens).alias("window")
    )


def chat_windows(turns: DataFrame, own_tokens: int = 3072, history_tokens: int = 768) -> DataFrame:
    """One row per training window: ``conv_id``, ``window``, ``text``, ``own_turns`` and ``loss_spans``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored.  A window's own turns start within ``own_tokens`` of each
    other, so only its last turn can run over.  ``own_turns`` tells for each
    turn of the text whether it is the window's own, and ``loss_spans`` are
    the start (from 1) and length of each target in characters.

    Turns go by number, role and text; null numbers come first, null roles and
    texts are empty, a null ``conv_id`` is a conversation of its own, and
    repeated rows are repeated turns.
    """
    placed = placed_turns(turns, own_tokens)
    end = F.col("before") + F.col("tokens")
    following = F.greatest(F.floor(end / own_tokens), F.when(F.floor(end / own_tokens) == F.col("window"), F.floor((end + history_tokens) / own_tokens)))
    last = placed.groupBy(F.col("conv_id").alias("c")).agg(F.max("window").alias("last"))
    system = placed.where("role = 'system' and before = 0").join(last, F.col("conv_id").eqNullSafe(F.col("c"))).where("last > 0")
    repeats = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("last")))
    columns = ["conv_id", "turn", "role", "text"]
    copies = (
        placed.select(*columns, "window", F.lit(2).alias("part"))
        .union(placed.where((F.col("tokens") <= history_tokens) & (following > F.col("window")) & ~((F.col("role") == "system") & (F.col("before") == 0)))
               .select(*columns, following.alias("window"), F.lit(1).alias("part")))
        .union(system.select(*columns, repeats.alias("window"), F.lit(0).alias("part")))
    )
    gathered = copies.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list(F.struct("part", "turn", "role", "text"))).alias("turns"))
    gathered = gathered.where(F.element_at("turns", -1)["part"] == 2)  # a very long turn leaves windows without own turns

    def written(t: Column) -> Column:
        head = F.concat(F.lit("<turn "), F.url_encode(t["role"]), F.lit(">\n"))
        body = escaped(t["text"])
        target = (t["part"] == 2) & (t["role"] == "assistant")
        return F.struct(F.concat(head, body, F.lit(END)).alias("text"), F.length(head).alias("head"), F.length(body).alias("body"),
                        (t["part"] == 2).alias("own"), target.alias("target"))

    parts = gathered.select("conv_id", "window", F.transform("turns", written).alias("parts"))
    start = F.struct(F.lit(1).alias("next"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def advance(state: Column, p: Column) -> Column:
        span = F.struct((state["next"] + p["head"]).alias("start"), p["body"].alias("length"))
        return F.struct((state["next"] + F.length(p["text"])).alias("next"), F.when(p["target"], F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return parts.select(
        "conv_id", "window", F.array_join(F.col("parts.text"), "").alias("text"), F.col("parts.own").alias("own_turns"),
        F.aggregate("parts", start, advance, lambda s: s["spans"]).alias("loss_spans"),
    )


def read_back(windows: DataFrame) -> DataFrame:
    """Per window: its own turns as ``role`` and ``text``, and the unescaped target texts."""
    pieces = F.slice(F.split("text", END), F.lit(1), F.size("own_turns"))
    own = F.filter(F.arrays_zip(pieces.alias("piece"), F.col("own_turns").alias("own")), lambda p: p["own"])
    turns = F.transform(own, lambda p: F.struct(
        F.url_decode(F.regexp_extract(p["piece"], r"^<turn ([^>]*)>\n", 1)).alias("role"),
        unescaped(F.regexp_replace(p["piece"], r"^<turn [^>]*>\n", "")).alias("text"),
    ))
    targets = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("text"), s["start"], s["length"])))
    return windows.select("conv_id", "window", "text", turns.alias("turns"), targets.alias("targets"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, what reading its windows back gives: checksums of all turns and of all targets."""
    read = read_back(chat_windows(turns)).select(
        "conv_id", "window", F.size("turns").alias("n"), F.length("text").alias("chars"),
        F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
        F.array_join("targets", "").alias("targets"),
    )
    # A checksum needs the whole conversation in one place, in order.
    joined = read.groupBy("conv_id").agg(
        F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list(F.struct("window", "turns", "targets"))).alias("w")
    ).select("*", F.array_join("w.turns", "").alias("turns"), F.array_join("w.targets", "").alias("targets"))
    return joined.select(
        "conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), F.length("targets").cast("bigint").alias("loss_chars"),
        F.sha2("targets", 256).alias("loss_sha256"), "formatted_chars",
    )
