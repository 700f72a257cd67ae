import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tiercast.llm.quality_rules import BIT, ablations, judged_documents, passing_documents, rule_ledger


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    inside = {i + j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def odd_texts():
    rng = random.Random(5)
    texts = [None, "", " \t\n", "one", "a\n\na\n a\r\na\x0b", "x " * 7, "x " * 8, "x " * 9, "é<|>😀   ü", "w " * 3000]
    texts += [" ".join(rng.choice("abc") for _ in range(rng.randint(1, 60))) for _ in range(60)]
    return texts + texts[-3:]


def test_measurements_match_a_plain_count(spark):
    rows = [(i, t, 1) for i, t in enumerate(odd_texts())]
    out = rule_ledger(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    assert len(out) == len(rows)
    for r in out:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(rows[r.doc_id][1]), rows[r.doc_id]
        assert bool(r.failures & BIT["few_words"]) == (r.n_words < 20)


def test_table_matches_a_plain_count(spark, odd):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}
    for r in judged_documents(spark, odd).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == by_hand(texts[r.doc_id])
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_good_documents_stay_and_junk_goes(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    judged = judged_documents(spark, sf001).join(labels, "doc_id").where("not base_failed")
    rows = judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
    share = {r.quality: r[1] for r in rows.collect()}
    assert share[1] > 0.98 and share[0] < 0.5, share


def test_ablation_counts(spark):
    ledger = spark.createDataFrame([(0,), (1,), (1,), (3,), (4,)], "failures long")
    out = {r.rule: (r.failing, r.kept_without_rule) for r in ablations(ledger, "base").collect()}
    assert out == {"few_words": (3, 2), "repeated_passages": (1, 0)}


def test_filter_keeps_whole_rows(spark):
    text = " ".join(f"word{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text, "s"), (2, "short", "s"), (None, text, None)], "doc_id long, text string, failures string")
    out = passing_documents(spark, docs, "")
    assert out.columns == docs.columns and sorted(out.collect(), key=str) == sorted([docs.collect()[0], docs.collect()[2]], key=str)


def test_repeated_lines_count_by_their_length(spark):
    short_twice = "\n".join([" ".join(f"a{i}" for i in range(40)), "read more", "read more"])
    mostly_repeated = "\n".join([" ".join(f"word{i}" for i in range(7))] * 2 + ["one two three four five six seven eight"])
    docs = spark.createDataFrame([(1, short_twice), (2, mostly_repeated)], "doc_id long, text string")
    assert [r.doc_id for r in passing_documents(spark, docs, "").collect()] == [1]
    out = {r.doc_id: r for r in rule_ledger(docs).collect()}
    assert (out[1].n_dup_line_chars, out[1].n_line_chars) == (9, len(short_twice) - 2)
    assert out[2].failures & BIT["repeated_line_text"]


def test_web_policy_keeps_every_good_document(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").where("quality = 1")
    good = judged_documents(spark, sf001).join(labels, "doc_id").where("not base_failed")
    assert good.count() > 0 and good.where("not kept").count() == 0
