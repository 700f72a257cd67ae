import random

from pyspark.sql import functions as F

from tiercast.llm.fingerprints import anchors, compare_with_versions


def test_anchors_depend_on_their_own_words_only(spark):
    rng = random.Random(1)
    passage = " ".join(f"p{rng.randint(0, 999)}" for _ in range(80))
    other = lambda: " ".join(f"o{rng.randint(0, 999)}" for _ in range(rng.randint(5, 40)))
    rows = [(passage,), (f"{other()} {passage}\n{other()}",)]
    a, b = [r[0] for r in spark.createDataFrame(rows, "text string").select(anchors(F.col("text"))).collect()]
    inside = {x.hash for x in a if x.position >= 0}
    assert 20 < len(inside) < 50 and inside <= {x.hash for x in b}


def test_likeness(spark):
    text = " ".join(f"w{i * i % 97}" for i in range(60))
    rows = [(1, text, text[:-100] + " other end"), (2, "one", "one"), (3, None, ""), (4, "one two", "one six"), (5, text, None), (5, text, None)]
    out = compare_with_versions(spark.createDataFrame(rows, "doc_id long, text string, edited string"), ["edited"]).collect()
    near = {r.doc_id: r.near_edited for r in out}
    assert len(out) == 6 and 0.3 < near[1] < 0.9 and near[2] == near[3] == 1 and 0 < near[4] < 1 and near[5] == 0
    assert len({r.fingerprint for r in out if r.doc_id in (1, 5)}) == 1 and out[2].fingerprint == ""
