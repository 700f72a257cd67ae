from collections import Counter

import numpy as np
import pytest

from tiercast.llm.piece_sampling import PieceLattice, TextSampler, decode_pieces, read_model, sample_segmentations, sample_together, words_of


@pytest.fixture(scope="module")
def lattice():
    return PieceLattice(read_model())


def test_every_sample_is_distinct_and_decodes(lattice):
    rng = np.random.default_rng(1)
    for text in ["a", "the cat", " two  spaces ", "new\nline\tend", "é 😀 ▁ x", "q" * 3000, "word " * 400, "日本語のテキスト"]:
        lattice.load({*words_of(text), *words_of("other words")})
        found = TextSampler(lattice, text, rng).sample(5)
        assert len({tuple(p) for p, _, _ in found}) == len(found) >= 1
        for pieces, log_prob, inclusion in found:
            assert lattice.processor.decode(pieces.tolist()) == text and log_prob <= 0 and inclusion <= 0


def test_samples_follow_the_model_without_replacement(lattice):
    """Frequencies of first and second draws against those computed from all segmentations."""
    rng, text, n = np.random.default_rng(2), "the", 4000
    lattice.load(set(words_of(text)))
    everything = {tuple(p): np.exp(l) for p, l, _ in TextSampler(lattice, text, rng).sample(1000)}
    assert abs(sum(everything.values()) - 1) < 1e-3 and len(everything) == 8
    first, second = Counter(), Counter()
    for _ in range(n):
        a, b = TextSampler(lattice, text, rng).sample(2)
        first[tuple(a[0])] += 1
        second[tuple(b[0])] += 1
    for path, p in everything.items():
        after = sum(q * p / (1 - q) for other, q in everything.items() if other != path)
        assert abs(first[path] / n - p) < 0.035 and abs(second[path] / n - after) < 0.035


def test_rows(spark):
    model = read_model()
    docs = spark.createDataFrame([(1, "some text", 0), (1, "some text", 0), (2, None, 0), (None, "", 0)], "doc_id long, text string, sample int")
    out = decode_pieces(sample_segmentations(docs, model, 3), model).collect()
    assert [r.text for r in out] == ["some text"] * 6 + ["", ""]
    assert [r.pieces for r in out[:3]] == [r.pieces for r in out[3:6]]


def test_texts_sampled_together_keep_their_own_draws(lattice):
    """Made-up texts: any that share a block get what each gets alone, whatever words stand beside theirs."""
    texts = ["the cat and the dog", "", "\x01" * 9 + " zthezthethe", "日本語 " * 30, " the", "q" * 3000]
    alone = []
    for i, text in enumerate(texts):
        lattice.load(set(words_of(text)))
        alone.append(TextSampler(lattice, text, np.random.default_rng(i)).sample(3))
    lattice.load({word for text in texts for word in words_of(text)})
    together = sample_together([TextSampler(lattice, text, np.random.default_rng(i)) for i, text in enumerate(texts)], 3)
    for a, b in zip(alone, together, strict=True):
        assert [p.tolist() for p, *_ in a] == [p.tolist() for p, *_ in b]
        assert np.allclose([x[1:] for x in a], [x[1:] for x in b])
