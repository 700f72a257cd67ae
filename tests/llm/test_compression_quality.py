import numpy as np

from tiercast.llm.labelled_sample import spread_pieces
from tiercast.llm.compression_quality import dictionary, document_quality_scores, fit_compression_model, score_quality


def made_up_rows(n):
    return [(" ".join(f"{'calm' if i % 2 else 'LOUD!!'}{(i * j) % 13}" for j in range(30)), i % 2) for i in range(n)]


def test_model_separates_and_handles_odd_rows(spark):
    rows = made_up_rows(90)
    model = fit_compression_model([(t, y) for t, y in rows])
    assert ((model.scores([t for t, _ in rows]) >= 0.5) == [bool(y) for _, y in rows]).all()
    docs = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "calm1 calm2")], "doc_id long, text string")
    scores = [r.score for r in score_quality(docs, model).collect()]
    assert len(scores) == 4 and all(0 <= s <= 1 for s in scores) and len(set(scores[:3])) == 1
    assert fit_compression_model([]).scores(["any text"]).tolist() == [0.5]


def test_long_texts_give_pieces_from_start_to_end(spark):
    text = "start " + "x" * 50_000 + " middle " + "y" * 50_000 + " end"
    made = dictionary([text, "short"], 4_000)
    assert len(made) <= 4_001 and all(part in made for part in (b"short", b"start", b"xx", b"yy", b" end"))
    docs = spark.createDataFrame([(text,), ("short",), ("",)], "text string")
    long, short, empty = (r[0] for r in docs.select(spread_pieces(docs["text"], 4_000)).collect())
    assert len(long) == 4_000 and long.startswith("start") and long.endswith(" end") and (short, empty) == ("short", "")


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    out = document_quality_scores(spark, sf001)
    assert out.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
    held = out.join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in held]) > 0.8
