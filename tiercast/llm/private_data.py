"""Find and mask personal data by fixed patterns and by learnt contexts.

Fixed patterns find e-mail and IP addresses, payment cards and phone numbers.
Each whole find is a seed of a bootstrap: the one and the two words before it
are lexical patterns, in which an earlier find stands for its kind.  A pattern
is as good as the strings it leads, and a string as good as the patterns that
lead it.  Strings led by a good pattern are personal data too, whatever they
look like, and lend their score to the other patterns that lead them, from
which the next turn goes on.  All of it runs in Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.quality_rules import bind
from tiercast.runtime import new_run_folder
from tiercast.sources.tables import read_table

# Possessive quantifiers keep each search linear in the length of the text.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
EDGES = ".,;:!?\"'()[]{}<>*%$&#|="
SPACES = " \t\n\x0b\f\r"
# A find's first character moves to a private range of its kind, so that it is told apart at unchanged length.
PLAIN = "".join(map(chr, range(33, 127)))
MARKED = ["".join(chr(0xE000 + 128 * order + ord(c)) for c in PLAIN) for order in range(len(KINDS))]
INNER_SPACE = "\ue7ff"
WORD_START = r"(?<=\s)(?=\S)|(?=[\ue000-\ue1ff])"
SPANS = "array<struct<start:int,order:int,kind:string,end:int>>"


def located(text: Column, pattern: str) -> Column:
    """All matches of ``pattern``: array of ``struct<start, end, text>``, in code points."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), F.split(text, pattern, -1).alias("gap"))
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,text:string>>").alias("found"))

    def advance(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), end.alias("end"), pair["match"].alias("text"))
        return F.when(pair["match"].isNull(), state).otherwise(F.struct(end.alias("at"), F.array_append(state["found"], span).alias("found")))

    return F.aggregate(pairs, empty, advance, lambda state: state["found"])


def valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        part = lambda p: F.regexp_replace(p, "^0+", "")
        return F.forall(F.split(match, r"\."), lambda p: (F.length(part(p)) <= 3) & (F.coalesce(part(p).try_cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def base_spans(text: Column) -> Column:
    """Matches of the fixed patterns that pass their check, by start and kind."""
    needed = {"email": "@", "phone": "+"}
    found = []
    for order, kind in enumerate(KINDS):
        spans = F.transform(
            F.filter(located(text, PATTERNS[kind]), lambda m: valid(kind, m["text"])),
            lambda m: F.struct(m["start"], F.lit(order).alias("order"), F.lit(kind).alias("kind"), m["end"]),
        )
        found.append(F.when(F.contains(text, F.lit(needed[kind])), spans).otherwise(F.array().cast(SPANS)) if kind in needed else spans)
    return F.sort_array(F.concat(*found)).cast(SPANS)


def marked(text: Column, spans: Column) -> Column:
    """``text`` at unchanged length, with each span, or run of overlapping spans, as one marked word."""
    text = F.regexp_replace(text, "[\ue000-\ue7ff]", "\ufffd")
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def advance(state: Column, s: Column) -> Column:
        begin, end = F.greatest(state["at"], s["start"]), F.greatest(state["at"], s["end"])
        first = F.substring(text, begin + 1, F.lit(1))
        mark = F.coalesce(*[F.when(s["order"] == order, F.translate(first, PLAIN, marks)) for order, marks in enumerate(MARKED)])
        rest = F.translate(F.substring(text, begin + 2, end - begin - 1), " ", INNER_SPACE)
        whole = F.array(F.substring(text, state["at"] + 1, begin - state["at"]), mark, rest)
        more = F.array(F.translate(F.substring(text, begin + 1, end - begin), " ", INNER_SPACE))
        return F.struct(end.alias("at"), F.concat(state["parts"], F.when(s["start"] < state["at"], more).otherwise(whole)).alias("parts"))

    finish = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, advance, finish)).otherwise(text)


def led_words(found: DataFrame) -> DataFrame:
    """Each word of the ``marked`` texts once for each pattern before it: ``doc_id, text_key, place, value, seed, pattern``."""

    def word(x: Column) -> Column:
        seed = (x >= "\ue000") & (x < "\ue200")
        context = F.when(seed, F.xxhash64(F.floor((F.ascii(x) - 0xE000) / 128))).otherwise(F.xxhash64(x))
        return F.struct(F.when(x != "", F.xxhash64(x)).alias("value"), seed.alias("seed"), context.alias("context"))

    def led(words: Column) -> Column:
        before = lambda i, n: F.get(words, i - n)["context"]
        two = lambda i: F.when(i > 1, F.xxhash64(before(i, 2), before(i, 1)))
        return F.transform(words, lambda x, i: F.struct(
            i.alias("place"), x["value"].alias("value"), x["seed"].alias("seed"), F.array(before(i, 1), two(i)).alias("patterns"),
        ))

    words = F.transform(F.split(F.lower("marked"), WORD_START), lambda w: bind(F.btrim(w, F.lit(EDGES + SPACES)), word))
    rows = found.select("doc_id", "text_key", F.inline(bind(words, led))).where("value is not null")
    return rows.select("doc_id", "text_key", "place", "value", "seed", F.explode("patterns").alias("pattern")).where("pattern is not null")


def led_by_good_patterns(words: DataFrame, root: str, turns: int, confidence: float, share: float) -> DataFrame | None:
    """Places (``doc_id, text_key, place``) of strings that good patterns lead, or None without any.

    A pattern's confidence is the sum of its distinct strings' scores over
    their number and one more.  Seeds score 1, strings led by a good pattern
    its confidence, others 0.  Strings with less than ``share`` of their
    patterns good are ordinary words.
    """
    spark = words.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    known = stored(words.where("seed").groupBy("pattern", "value").agg(F.lit(1.0).alias("score")), "seeds")
    good, places = None, None
    for turn in range(turns):
        likely = known.groupBy("pattern").agg(F.sum("score").alias("score"), F.count("*").alias("n")).where(F.col("score") >= confidence * (F.col("n") + 1))
        if good is not None:
            likely = likely.join(good, "pattern", "left_anti")
        sizes = words.join(F.broadcast(likely), "pattern").groupBy("pattern").agg(F.max("score").alias("score"), F.max("n").alias("n"), F.approx_count_distinct("value").alias("values"))
        scored = sizes.select("pattern", (F.col("score") / (F.greatest("n", "values") + 1)).alias("confidence"))
        new = stored(scored.where(F.col("confidence") >= confidence), f"patterns_{turn}")
        if new.isEmpty():
            break
        good = new if good is None else good.unionByName(new)
        led = stored(words.where("not seed").join(F.broadcast(new), "pattern"), f"led_{turn}")
        values = led.groupBy("value").agg(F.max("confidence").alias("score"))
        edges = stored(words.join(F.broadcast(values), "value").groupBy("pattern", "value").agg(F.max("score").alias("score")), f"edges_{turn}")
        is_good = edges.join(good.select("pattern", F.lit(1).alias("good")), "pattern", "left")
        rare = is_good.groupBy("value").agg((F.count("good") / F.count("*")).alias("share")).where(F.col("share") >= share).select("value")
        found = led.join(rare, "value").select("doc_id", "text_key", "place")
        places = found if places is None else places.unionByName(found)
        known = known.unionByName(edges.join(rare, "value").select("pattern", "value", "score")).groupBy("pattern", "value").agg(F.max("score").alias("score"))
    return places


def private_spans(docs: DataFrame, turns: int = 3, confidence: float = 0.6, share: float = 0.1) -> DataFrame:
    """``doc_id``, ``text_key``, ``base`` and ``spans`` for every row of ``docs``.

    ``base`` are the fixed patterns' spans; ``spans`` adds those of kind
    ``context``.  Starts count code points from 0 and ends are exclusive.
    Null texts count as empty; repeated rows stay and have the same spans.
    ``text_key`` is a hash that tells texts under one ``doc_id`` apart.
    """
    root = new_run_folder(docs.sparkSession, "private_data")
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", F.xxhash64("text").alias("text_key"), text.alias("text"), base_spans(text).alias("base"))
    found.select("doc_id", "text_key", "base", marked(F.col("text"), F.col("base")).alias("marked")).write.parquet(f"{root}/texts")
    found = docs.sparkSession.read.parquet(f"{root}/texts")
    places = led_by_good_patterns(led_words(found), root, turns, confidence, share)
    if places is None:
        return found.select("doc_id", "text_key", "base", F.col("base").alias("spans"))
    places.groupBy(F.col("doc_id").alias("d"), F.col("text_key").alias("t")).agg(F.collect_set("place").alias("places")).write.parquet(f"{root}/places")
    more = docs.sparkSession.read.parquet(f"{root}/places")

    def spans(words: Column) -> Column:
        def span(place: Column) -> Column:
            word = F.get(words, place)
            left = F.ltrim(word, F.lit(EDGES + SPACES))
            start = F.length(F.array_join(F.slice(words, F.lit(1), place), "")) + F.length(word) - F.length(left)
            end = start + F.length(F.rtrim(left, F.lit(EDGES + SPACES)))
            return F.struct(start.alias("start"), F.lit(len(KINDS)).alias("order"), F.lit("context").alias("kind"), end.alias("end"))

        return F.sort_array(F.concat("base", F.transform("places", span).cast(SPANS)))

    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_key") == F.col("t"))
    both = F.when(F.col("places").isNull(), F.col("base")).otherwise(bind(F.split("marked", WORD_START), spans))
    return found.join(more, same, "left").select("doc_id", "text_key", "base", both.alias("spans"))


def written_spans(spans: str) -> Column:
    """``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = private_spans(read_table(spark, folder, "documents"))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written_spans("base"), 256).alias("base_sha256"), written_spans("spans").alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by its first kind in brackets."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def advance(state: Column, s: Column) -> Column:
        end = F.greatest(state["at"], s["end"])
        clean = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        parts = F.concat(state["parts"], F.array(clean, F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]"))))
        return F.struct(end.alias("at"), F.when(s["start"] < state["at"], state["parts"]).otherwise(parts).alias("parts"))

    def finish(state: Column) -> Column:
        return F.concat(F.array_join(state["parts"], ""), F.substring(text, state["at"] + 1, F.length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, advance, finish)).otherwise(text)


def without_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with personal data masked in ``text``; ``n_chars`` follows the new text where it is a column."""
    spans = private_spans(docs).where(F.size("spans") > 0).dropDuplicates(["doc_id", "text_key"])
    spans = spans.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("spans").alias("_spans"))
    same = docs["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(docs["text"]) == F.col("_key"))
    none = F.array().cast(SPANS)
    joined = docs.join(spans, same, "left").withColumn("text", masked(F.col("text"), F.coalesce("_spans", none)))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.length("text").cast("bigint"))
    return joined.select(docs.columns)
