import numpy as np

from tiercast.llm.toxicity_chain import SampleFeatures, document_toxicity, fit_chain, with_chain_scores, without_toxic_documents, word_features


def made_up_texts(n):
    """Invented sentences; "nastyword" stands for an insult and "###" for junk."""
    texts, labels = [], []
    for i in range(n):
        junk, toxic = i % 3 == 0, i % 4 == 0
        words = [f"w{i % 7}", "plain", f"x{i % 11}", *(["###junk"] if junk else []), *(["Nastyword!"] if toxic else [])]
        texts.append(" ".join(words))
        labels.append((junk, toxic))
    return texts, np.array(labels)


def test_word_features():
    assert word_features("Nasty!") == ["nasty", "nast-"] and word_features("***") == []


def test_chain_learns_each_category():
    texts, labels = made_up_texts(240)
    model = fit_chain(SampleFeatures.of(texts), labels)
    assert ((model.predict(texts) >= 0.5) == labels).all()
    assert len(model.models[1].chained) == 1
    assert fit_chain(SampleFeatures.of([]), np.zeros((0, 2))).predict(["a"]).tolist() == [[0.5, 0.5]]


def test_scores_keep_rows_and_columns(spark):
    texts, labels = made_up_texts(120)
    model = fit_chain(SampleFeatures.of(texts), labels)
    docs = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "nastyword plain", "b"), (3, "", None)], "doc_id long, text string, row string")
    out = with_chain_scores(docs, model, ["junk", "toxicity"])
    assert out.columns == ["doc_id", "text", "row", "chain"] and out.count() == 4
    assert out.where("doc_id is null and chain.toxicity > 0.5").count() == 1


def test_held_labels_and_filter(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    found = document_toxicity(spark, sf001).join(labels.withColumnRenamed("toxic", "truth"), "doc_id").collect()
    assert sum(r.toxic for r in found if not r.truth) <= 2
    assert np.mean([r.toxic for r in found if r.truth]) > 0.6
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    kept = without_toxic_documents(spark, docs, sf001)
    assert kept.schema == docs.schema and 0.85 < kept.count() / docs.count() < 0.97


def test_learns_from_the_end_of_long_texts(spark, tmp_path):
    """Made-up texts of 60,000 characters whose only telling word is the last."""
    rows = [(i, "plain words " * 5000 + ("nastyword" if i % 2 else "friendly"), 1, i % 2) for i in range(60)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string, quality int, toxic int")
    table.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    table.select("doc_id", "quality", "toxic").write.parquet(f"{tmp_path}/labels.parquet")
    assert all(r.toxic == bool(r.doc_id % 2) for r in document_toxicity(spark, str(tmp_path)).collect())
