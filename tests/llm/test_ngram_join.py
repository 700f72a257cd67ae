import random
import re

from tiercast.llm import ngram_join
from tiercast.llm.ngram_join import Limit, linked_documents, ngram_components, one_document_per_group, verified


def by_hand(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[j : j + size]) for j in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {i: (len(sets[i]), top(i)) for i in ids}


def made_up_documents():
    """Random words: groups of edited copies of several strengths, exact copies, short and blank texts."""
    rng = random.Random(11)
    texts = [None, "", " \n", "one", "ONE", "one two", "one two ", "É a b c", "é a b c"]
    for _ in range(12):
        words = [f"w{rng.randint(0, 400)}" for _ in range(rng.choice([6, 30, 90]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(words)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = f"e{rng.randint(0, 30)}"
            texts.append(" ".join(copy + ["shared", "tail", "of", "every", "text"]))
    rng.shuffle(texts)
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


def test_components_match_all_pairs(spark):
    rows = made_up_documents()
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, n int")
    for limit in (Limit(), Limit(4, 85), Limit(2, 60)):
        out = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(docs, limit).collect()}
        assert out == by_hand(rows, limit.ngram_words, limit.percent), limit


def test_table_matches_all_pairs(spark, odd):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{odd}/documents.parquet").collect()]
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in linked_documents(spark, odd).collect()}
    assert out == by_hand(rows, 4, 85)


def test_one_row_stays_and_empty_tables_pass(spark):
    rows = [(5, "a b c d e f", "x"), (2, "A b c d e f", "y"), (None, "a b c d e f", "z"), (9, None, "v"), (2, "A b c d e f", "y"), (2, "another text", "w")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `count.doc` string")
    out = one_document_per_group(spark, docs, "")
    assert out.columns == docs.columns
    assert sorted(tuple(r) for r in out.collect() if r[0]) == [(2, "A b c d e f", "y"), (2, "another text", "w"), (9, None, "v")]
    assert out.where("doc_id is null").count() == 1
    assert ngram_components(docs.limit(0)).count() == 0


def test_few_pairs_of_a_large_group_of_edited_copies_are_left_for_the_last_join(spark, monkeypatch):
    """Made-up copies of one text, edited so much that only some of them reach the limit with each other."""
    rng, compared = random.Random(5), []
    words = [f"w{i}" for i in range(350)]
    rows = []
    for i in range(300):
        copy = list(words)
        for at in rng.sample(range(350), 4):
            copy[at] = f"e{rng.randint(0, 10**6)}"
        rows.append((i, " ".join(copy)))

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return verified(pairs, *rest)

    monkeypatch.setattr(ngram_join, "verified", counted)
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_components(spark.createDataFrame(rows, "doc_id long, text string"), Limit(4, 85)).collect()}
    assert out == by_hand(rows, 4, 85)
    assert compared[-1] <= len(rows), compared
