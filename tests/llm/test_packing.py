import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tiercast.llm.packing import ByteTokens, assign_pieces, pack_documents, read_ranks

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks()


def test_token_ids_equal_the_tokenizer_file(ranks):
    whole = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encode = ByteTokens(ranks)
    for text in ["", " ", "a", " a b", "a b ", "it's  two", "x\ny z", "x \ny", "é ü 12 3,4!", "tab\t b", "日本 語", "a  b", "don't we'll"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_quoted_markers_are_one_token(ranks):
    whole = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encode = ByteTokens(ranks)
    assert np.frombuffer(encode("a <|endoftext|> b"), "<u4").tolist() == [64, 220, 50256, 275]
    for text in ["<|endoftext|>", "a  <|endoftext|>  b", "x<|endoftext|><|endoftext|>\n\ny", "<|endoftext| >", "é\t<|endoftext|>"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_very_long_runs_without_a_word(ranks):
    whole = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    encode = ByteTokens(ranks)
    for text in ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, " " * 1_000_000 + "<|endoftext|>"]:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids


def test_assignment_fills_sequences_without_overlap():
    rng = random.Random(3)
    for _ in range(50):
        lengths = [rng.choice([1, 2, 7, rng.randint(1, 64), 64]) for _ in range(rng.randint(1, 200))]
        placed = assign_pieces(lengths, 64)
        parts, sequences = {}, {}
        for piece, start, length, sequence, offset in placed:
            parts.setdefault(piece, []).append((start, length))
            sequences.setdefault(sequence, []).append((offset, length))
        assert len(sequences) == -(-sum(lengths) // 64)
        for spans, total in [(parts[i], n) for i, n in enumerate(lengths)] + [(s, None) for s in sequences.values()]:
            at = 0
            for start, length in sorted(spans):
                assert start == at and length > 0
                at += length
            assert at == total if total else at <= 64


def test_costs_are_balanced():
    placed = assign_pieces([60] * 4 + [10] * 24, 124, 1.0, 1.0)
    cost = {}
    for _, _, length, sequence, _ in placed:
        cost[sequence] = cost.get(sequence, 0) + length + length**2
    assert max(cost.values()) < 2 * min(cost.values())


def test_pieces_rebuild_every_document(spark, ranks):
    texts = ["a b c", "", None, "word " * 500, "word " * 500, "tail"]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, sequence_id string").repartition(2)
    out = pack_documents(docs, ranks, capacity=128).collect()
    encode = ByteTokens(ranks)
    for i, text in enumerate(texts):
        pieces = sorted((r for r in out if r.doc_id == i), key=lambda r: r.start)
        ids = b"".join(bytes(r.token_ids) for r in pieces)
        assert zlib.crc32(ids) == zlib.crc32(encode(text or "") + b"\1\0\0\0")
        assert {r.doc_tokens for r in pieces} == {len(ids) // 4}
    assert pack_documents(docs.limit(0), ranks).count() == 0
