import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tiercast.llm.target_resampling import crc32_of_all, resample_towards


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def drawn(docs, target, percent, min_words, buckets, seed):
    """Every row's expected result, one document at a time."""
    count = lambda texts: Counter(zlib.crc32(f.encode()) % buckets for t in texts for f in features(t)[1])
    s, t = count(text for _, text in docs), count(target)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for doc_id, text in docs:
        words, found = features(text)
        weight = sum(gain(zlib.crc32(f.encode()) % buckets) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(words), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))])
    allowed = sorted((r for r in rows if r[1] >= min_words), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(allowed[: percent * len(allowed) // 100])}
    return sorted((*r, rank.get(r[0])) for r in rows)


def test_checksums_by_length():
    rng = random.Random(5)
    found = [rng.randbytes(rng.choice([0, 1, 2, 7, 7, 7, 40, 255, 256, 257, 3000])) for _ in range(500)]
    assert crc32_of_all(found).tolist() == [zlib.crc32(f) for f in found]
    assert crc32_of_all([]).tolist() == []


def test_equal_to_one_document_at_a_time(spark):
    rng = random.Random(6)
    words = ["Sun", "moon", "STAR", "ÉTÉ", "été", "a1", "x", "river", "語", "it's", "tea-cup", " ", "word" * 80]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 40))) for _ in range(300)] + [None, "", "...", "one", "same text " * 30, "same text " * 30]
    docs = list(enumerate(texts))
    target = ["moon river " * 9, "été 語", None, ""]
    table = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id int, text string, score string").repartition(5)
    aim = spark.createDataFrame([(t,) for t in target], "text string")
    for percent in (25, 100):
        got = resample_towards(table, aim, percent=percent, min_words=5, buckets=50, seed=1)
        rows = sorted(tuple(r[c] for c in ("doc_id", "n_words", "n_features", "weight", "score", "rank")) for r in got.collect())
        assert rows == drawn(docs, target, percent, 5, 50, 1)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "doc_id int, text string")
    twice = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "d")], "doc_id int, text string")
    assert resample_towards(none, twice).count() == 0
    got = resample_towards(twice, none, percent=100, min_words=1).collect()
    assert sorted(r["rank"] for r in got) == [1, 2, 3]
