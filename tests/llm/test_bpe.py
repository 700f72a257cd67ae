import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tiercast.llm.bpe import WORD, ByteDecoder, ByteEncoder, PairTable, decoded_text, merge_pairs, merge_rows, read_tokenizer, token_ids, token_ids_and_text

TEXTS = ["", " ", "a", " a b", "a b ", "it's  two", "x\ny z", "x \ny", "é ü 12 3,4!", "tab\t b", "日本 語", "don't we'll", "a b c",
         "a <|endoftext|> b", "<|endoftext|><|endoftext|>", "a  <|endoftext|>  b", "<|endoftext| >", "՘a ₏1", "zzz" * 300, " " * 999]


@pytest.fixture(scope="module")
def encode():
    return ByteEncoder(read_tokenizer())


@pytest.fixture(scope="module")
def decode():
    return ByteDecoder(read_tokenizer())


def test_ids_equal_the_tokenizers_library(encode, decode):
    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(1)
    texts = TEXTS + ["".join(rng.choices("ab e'st19 \n\t.é語🙂", k=rng.randint(1, 60))) for _ in range(500)]
    for text, coded in zip(texts, encode(texts)):
        ids = np.frombuffer(coded, "<u4").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, text
        assert decode(coded) == whole.decode(ids, skip_special_tokens=False) == text


def test_a_million_characters_without_a_blank(encode, decode):
    text = "ab" * 500_000
    assert decode(encode([text])[0]) == text
    assert text not in encode.known


def test_long_texts_are_split_at_the_same_words(encode):
    text = "one two  three\n\n" * 150_000
    stretches = list(encode.stretches(text))
    assert len(stretches) > 1 and sum(stretches, []) == WORD.findall(text)


def test_merges_take_the_lowest_rank_and_then_the_leftmost_pair():
    rng = random.Random(2)
    for _ in range(300):
        pairs = [(a, b) for a in range(6) for b in range(6)]
        rng.shuffle(pairs)
        ranks = {pair: rank for rank, pair in enumerate(pairs[: rng.randint(0, 20)])}
        merged = [rng.randrange(6) for _ in ranks]
        symbols = [rng.randrange(6) for _ in range(rng.randint(0, 30))]
        expected = list(symbols)
        while found := [(ranks[p], i) for i, p in enumerate(zip(expected, expected[1:])) if p in ranks]:
            rank, i = min(found)
            expected[i : i + 2] = [merged[rank]]
        assert merge_pairs(symbols, ranks, merged) == expected
        rows = np.full((3, 32), -1)
        rows[1, : len(symbols)] = symbols
        merge_rows(rows, PairTable(ranks, merged, 6))
        assert rows[1][rows[1] >= 0].tolist() == expected and (rows[[0, 2]] == -1).all()


def test_columns_with_nulls_and_repeated_rows(spark):
    tokenizer = read_tokenizer()
    rows = [(i, t, "x") for i, t in enumerate([*TEXTS, None, "twice", "twice"])]
    docs = spark.createDataFrame(rows, "doc_id int, text string, ids string").repartition(3)
    coded = docs.select("doc_id", "text", token_ids(docs["text"], tokenizer).alias("coded"))
    back = coded.select("text", "coded", decoded_text(coded["coded"], tokenizer).alias("again")).collect()
    assert len(back) == len(rows)
    assert all(r.again == r.text and (r.coded is None) == (r.text is None) for r in back)
    both = docs.select("doc_id", "text", token_ids_and_text(docs["text"], tokenizer).alias("both")).select("doc_id", "text", "both.ids", "both.text")
    assert set(map(tuple, both.collect())) == {(r.doc_id, r.text, r.coded, r.text) for r in coded.collect()}
    assert docs.limit(0).select(token_ids(docs["text"], tokenizer)).count() == 0
