from corpus_pipeline import STAGES, run


def test_pipeline_packs_what_the_filters_keep(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    pieces = run(spark, sf0001)
    kept = {r.doc_id for r in pieces.select("doc_id").distinct().collect()}
    assert 0 < len(kept) < docs.count() and kept <= {r.doc_id for r in docs.collect()}
    assert len(STAGES) == 5 and "token_ids" in pieces.columns
