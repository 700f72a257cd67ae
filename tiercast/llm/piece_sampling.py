"""Sample distinct segmentations of a text into subword pieces, without replacement.

The pieces that fit at each character of a word form a lattice.  Backward sums
turn it into a chain: at every character, the probability of each next piece
given that the word must be finished.  A text's segmentations are then ranked
by log-probability plus Gumbel noise, and the best ``count`` are a sample
without replacement.  They are found by best-first search: a popped set of
segmentations yields its best member, and what is left of it falls into one
set per place where another segmentation can first turn off.  The noisy
maximum of each such set is drawn directly, so nothing is ever enumerated.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import math
import os
from collections import defaultdict
from collections.abc import Collection, Generator, Iterator, Mapping

import numpy as np
import pyarrow as pa
import sentencepiece
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.sources.tables import read_table

SPACE = "▁"
# A U+2581 of the text itself is a lone surrogate, which no valid text holds; words end with a space, which none holds.
LITERAL_SPACE_MARK, WORD_END = "\udc81", " "
CODE_BITS = 21
CHARS_AT_ONCE = 1_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
SCHEMA = "doc_id bigint, sample int, pieces array<int>, log_prob double, log_inclusion double"


def words_of(text: str) -> list[str]:
    """The text's words, each led by the mark of a space; one space before the text is implied."""
    return (SPACE + text.replace(SPACE, LITERAL_SPACE_MARK).replace(" ", " " + SPACE)).split(" ") if text else []


def number_words(text: str, numbers: Mapping[str, int]) -> np.ndarray:
    words = words_of(text)
    return np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))


class PieceLattice:
    """Chains of piece probabilities for words.

    A node is a character of a word, with ``left`` characters from it to the
    word's end.  The pieces that fit at a node are its edges, shortest first
    and from ``edge[node]`` on: ``width`` is an edge's number of characters,
    ``piece`` its id, ``chance`` its probability and ``cumulative`` that of all
    edges up to it.  A character without a piece is written as bytes; its id is
    minus its code point minus one until the end.
    """

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        normal = [i for i in range(size) if not (self.processor.is_control(i) or self.processor.is_unknown(i) or self.processor.is_byte(i))]
        # The model ranks pieces instead of weighing them; frequencies fall about as one over the rank.
        ranked = sorted(normal, key=lambda i: -self.processor.get_score(i))
        total = sum(1 / (r + 1) for r in range(len(ranked)))
        self.unknown_weight = (1 / (size * total)) ** 3
        self.first_byte = self.processor.piece_to_id("<0x00>")
        # A prefix tree: key (parent state, character) to state, and each state's piece and weight.
        states, pieces, weights = {}, [0], [0.0]
        self.longest = 1
        for rank, i in enumerate(ranked):
            text, state = self.processor.id_to_piece(i), 0
            self.longest = max(self.longest, len(text))
            for char in text:
                key = state << CODE_BITS | ord(char)
                state = states.get(key)
                if state is None:
                    state = states[key] = len(pieces)
                    pieces.append(0), weights.append(0.0)
            pieces[state], weights[state] = i, 1 / (rank + 1) / total
        self.hash_keys(np.fromiter(states, np.int64, len(states)), np.fromiter(states.values(), np.int64, len(states)))
        self.state_piece, self.state_weight = np.array(pieces, np.int32), np.array(weights)

    def hash_keys(self, keys: np.ndarray, children: np.ndarray) -> None:
        """Put each key and its child state into the first free slot from the key's hash on."""
        self.slot_bits = 3 + len(keys).bit_length()
        self.slot_key, self.slot_child = np.full(1 << self.slot_bits, -1), np.zeros(1 << self.slot_bits, np.int64)
        slot = self.slots(keys)
        while len(keys):
            free = self.slot_key[slot] < 0
            self.slot_key[slot[free]] = keys[free]
            placed = self.slot_key[slot] == keys
            self.slot_child[slot[placed]] = children[placed]
            keys, children, slot = keys[~placed], children[~placed], (slot[~placed] + 1) % len(self.slot_key)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * MIX >> np.uint64(64 - self.slot_bits)).view(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which ``keys`` exist, as their indices, and the child states of those."""
        slot = self.slots(keys)
        there = self.slot_key[slot]
        other = np.flatnonzero((there != keys) & (there >= 0))
        while len(other):
            slot[other] = (slot[other] + 1) % len(self.slot_key)
            there[other] = self.slot_key[slot[other]]
            other = other[(there[other] != keys[other]) & (there[other] >= 0)]
        known = np.flatnonzero(there == keys)
        return known, self.slot_child[slot[known]]

    def load(self, words: Collection[str]) -> None:
        """Make the chains of the distinct ``words`` and forget earlier ones."""
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        self.first = np.cumsum(lengths) - lengths
        self.number = dict(zip(words, range(len(words))))
        codes = np.frombuffer(WORD_END.join([*words, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        self.left = np.repeat(self.first + lengths - 1, lengths) - np.arange(len(codes))
        self.chain(*self.matches(codes))

    def matches(self, codes: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """Edges per node, and for each width the nodes, ranks among a node's edges, pieces and weights of its edges."""
        count, found = np.zeros(len(codes), np.int64), []
        at, state = np.flatnonzero(self.left), 0
        padded = np.concatenate([codes, np.full(self.longest, ord(WORD_END))])
        for j in range(self.longest):
            known, state_there = self.find(state << CODE_BITS | padded[at + j])
            weight = self.state_weight[state_there]
            whole = np.flatnonzero(weight)
            node, piece, weight = at[known[whole]], self.state_piece[state_there[whole]], weight[whole]
            if not j:
                bare = np.delete(at, known[whole])
                node = np.concatenate([node, bare])
                piece = np.concatenate([piece, -codes[bare] - 1])
                weight = np.concatenate([weight, np.full(len(bare), self.unknown_weight)])
            at, state = at[known], state_there
            found.append((node, count[node], piece, weight))
            count[node] += 1
            if not len(at):
                break
        return count, found

    def chain(self, count: np.ndarray, found: list[tuple[np.ndarray, ...]]) -> None:
        """Backward sums over all words at once, from their last characters; edges lie in that order, too."""
        left = self.left
        order = np.argsort(left.astype(np.uint16) if left.max(initial=0) < 1 << 16 else left, kind="stable")
        count = count[order]
        first = np.cumsum(count) - count
        self.edge = np.empty(len(left), np.int64)
        self.edge[order] = first
        size = int(count.sum())
        self.width, self.piece = np.empty(size, np.int64), np.empty(size, np.int32)
        ways, target = np.empty(size), np.empty(size, np.int64)
        for j, (node, rank, piece, weight) in enumerate(found):
            e = self.edge[node] + rank
            self.width[e], self.piece[e], ways[e], target[e] = j + 1, piece, weight, node + j + 1

        ahead = np.ones(len(left))
        bounds = np.cumsum(np.bincount(left, minlength=1))
        ends = np.append(first, size)[bounds]
        for low, high, begin, end in zip(bounds.tolist(), bounds[1:].tolist(), ends.tolist(), ends[1:].tolist()):
            nodes = order[low:high]
            ways[begin:end] *= ahead[target[begin:end]]
            total = np.add.reduceat(ways[begin:end], first[low:high] - begin)
            ahead[nodes] = total
            if total.min() < 1e-150:  # only ratios within a word matter from here on
                small = nodes[total < 1e-150]
                near = small[:, None] + np.minimum(np.arange(self.longest + 1), left[small][:, None])
                ahead[near] /= total[total < 1e-150][:, None]

        first, count = first[bounds[0] :], count[bounds[0] :]
        for rank in range(1, self.longest):
            e = first[count > rank] + rank
            ways[e] += ways[e - 1]
        self.cumulative = ways / np.repeat(ways[first + count - 1], count)
        self.chance = np.diff(self.cumulative, prepend=0.0)
        self.chance[first] = self.cumulative[first]

    def choose(self, node: np.ndarray, u: np.ndarray) -> np.ndarray:
        """The edge of each ``node`` that ``u``, between 0 and 1, falls on."""
        edge = self.edge[node]
        missed = np.flatnonzero(self.cumulative[edge] <= u)
        while len(missed):
            edge[missed] += 1
            missed = missed[self.cumulative[edge[missed]] <= u[missed]]
        return edge

    def expand(self, pieces: np.ndarray) -> np.ndarray:
        """Ids with the characters that have no piece written as bytes."""
        code = -pieces - 1
        ascii_ = (code >= 0) & (code < 128)
        pieces = np.where(ascii_, self.first_byte + code, pieces)
        if not (pieces < 0).any():
            return pieces
        out = []
        for p in pieces.tolist():
            char = chr(-p - 1) if p < 0 else ""
            out += [self.first_byte + b for b in (SPACE if char == LITERAL_SPACE_MARK else char).encode()] if p < 0 else [p]
        return np.array(out, np.int32)


@functools.lru_cache(maxsize=1)
def lattice_of(model: bytes) -> PieceLattice:
    """The model's lattice, built once for all tasks of a Python worker."""
    return PieceLattice(model)


class TextSampler:
    """Segmentations of one text whose words ``lattice`` has loaded.

    ``nodes`` are the lattice's nodes of the text's characters, and ``heads``
    the places where words begin.  A path is the places where its pieces begin
    and their edges.
    """

    def __init__(self, lattice: PieceLattice, text: str, rng: np.random.Generator, numbers: np.ndarray | None = None):
        """``numbers`` are the places of the text's words among those loaded, if known."""
        self.lattice, self.rng = lattice, rng
        first = lattice.first[number_words(text, lattice.number) if numbers is None else numbers]
        lengths = lattice.left[first]
        self.heads = np.cumsum(lengths) - lengths
        self.nodes = np.repeat(first - self.heads, lengths) + np.arange(lengths.sum())

    def sample(self, count: int) -> list[tuple[np.ndarray, float, float]]:
        """Up to ``count`` distinct ``(pieces, log probability, log inclusion probability)``, best first."""
        return sample_together([self], count)[0]

    def search(self, count: int) -> Generator[np.ndarray, tuple[np.ndarray, np.ndarray], list[tuple[np.ndarray, float, float]]]:
        """The steps of ``sample``: yields the places to draw pieces from, each to its word's end, and is sent those pieces."""
        lattice = self.lattice
        # A set: minus its noisy maximum, tie-break, fixed pieces, and the edges barred for the next piece.
        heap = [(-self.rng.gumbel(), 0, (np.zeros(0, np.int64),) * 2, ())]
        found, made = [], 1
        while heap and len(found) < count:
            top, _, path, barred = heapq.heappop(heap)
            at = len(path[0])
            place = path[0][-1] + lattice.width[path[1][-1]] if at else 0
            if barred:
                first = lattice.edge[self.nodes[place]]
                near = lattice.cumulative[first : first + lattice.longest]
                odds = lattice.chance[first : first + np.argmax(near == 1) + 1].copy()
                odds[np.array(barred) - first] = 0
                edge = first + int(self.rng.choice(len(odds), p=odds / odds.sum()))
                path = np.append(path[0], place), np.append(path[1], edge)
                place += lattice.width[edge]
            heads = self.heads[np.searchsorted(self.heads, place) :]
            inside = place < len(self.nodes) and (not len(heads) or heads[0] != place)
            drawn = yield np.concatenate([[place], heads]) if inside else heads
            path = tuple(map(np.concatenate, zip(path, drawn)))
            p = lattice.chance[path[1]]
            logs = np.log(np.maximum(p, 1e-30))
            before = np.concatenate([[0.0], np.cumsum(logs)])
            found.append((path[1], float(before[-1])))
            left = 1 - p[at:]
            if barred:
                left[0] -= lattice.chance[np.array(barred)].sum()
            branches = np.flatnonzero(left > 1e-12)
            noise = before[at:-1][branches] + np.log(left[branches]) + self.rng.gumbel(size=len(branches))
            for b in np.argsort(-noise)[: count + 1 - len(found)]:
                i = at + int(branches[b])
                bars = (*(barred if i == at else ()), int(path[1][i]))
                # The maximum of each remaining set is a Gumbel draw held below the one just found.
                heapq.heappush(heap, (float(np.logaddexp(top, -noise[b])), made, tuple(x[:i] for x in path), bars))
                made += 1
        limit = -heap[0][0] if heap else -math.inf
        out = []
        for edges, log_prob in found:
            gap = log_prob - limit
            inclusion = 0.0 if gap > 5 else gap if gap < -20 else math.log(-math.expm1(-math.exp(gap)))
            out.append((lattice.expand(lattice.piece[edges]), log_prob, inclusion))
        return out


def draw_together(samplers: list[TextSampler], places: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Random pieces of each sampler's text, from each of its ``places`` to the end of the word there."""
    lattice = samplers[0].lattice
    shift = np.cumsum([0, *(len(s.nodes) for s in samplers)]).tolist()
    nodes = np.concatenate([s.nodes for s in samplers])
    drawn = np.full(len(nodes), -1)
    at = np.concatenate([p + low for p, low in zip(places, shift)])
    bounds = np.cumsum([0, *map(len, places)])
    while len(at):
        u = np.empty(len(at))
        for sampler, low, high in zip(samplers, bounds.tolist(), bounds[1:].tolist()):
            if low < high:
                sampler.rng.random(out=u[low:high])
        node = nodes[at]
        edge = lattice.choose(node, u)
        drawn[at] = edge
        width = lattice.width[edge]
        more = width < lattice.left[node]
        at = (at + width)[more]
        bounds = np.concatenate([[0], np.cumsum(more)])[bounds]
    out = []
    for low, high in zip(shift, shift[1:]):
        begins = np.flatnonzero(drawn[low:high] >= 0)
        out.append((begins, drawn[low:high][begins]))
    return out


def sample_together(samplers: list[TextSampler], count: int) -> list[list[tuple[np.ndarray, float, float]]]:
    """What ``sample`` gives for each of ``samplers``, which share a lattice; their pieces are drawn at once."""
    searches = [s.search(count) for s in samplers]
    out, sent = [[] for _ in samplers], dict.fromkeys(range(len(samplers)))
    while sent:
        asked = {}
        for i, drawn in sent.items():
            try:
                asked[i] = searches[i].send(drawn)
            except StopIteration as done:
                out[i] = done.value
        sent = dict(zip(asked, draw_together([samplers[i] for i in asked], [*asked.values()]))) if asked else {}
    return out


def sample_segmentations(docs: DataFrame, model: bytes, count: int = 2, seed: int = 0) -> DataFrame:
    """Up to ``count`` rows per row of ``docs``: distinct piece sequences that all decode to its text.

    ``sample`` counts from 0, the largest noisy score first.  ``log_inclusion``
    is the log-probability that a sample of this size holds the segmentation.
    Draws depend on ``doc_id``, the text and ``seed`` alone, so a rerun repeats
    them.  Null and empty texts have one sample without pieces.  Pieces never
    span a space, and only ``doc_id`` and ``text`` are read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lattice = lattice_of(model)
        types = [pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.float64(), pa.float64()]
        names = ["doc_id", "sample", "pieces", "log_prob", "log_inclusion"]

        def sampled(texts: list[tuple[int | None, str]]) -> pa.RecordBatch:
            numbers = defaultdict(itertools.count().__next__)
            numbered = [number_words(text, numbers) for _, text in texts]
            lattice.load(numbers)
            rngs = (np.random.default_rng(xxhash.xxh3_64_intdigest(f"{doc_id} {text}", seed=seed)) for doc_id, text in texts)
            samplers = [TextSampler(lattice, text, rng, words) for (_, text), rng, words in zip(texts, rngs, numbered)]
            found = zip(texts, sample_together(samplers, count))
            rows = [(doc_id, i, *sample) for (doc_id, _), samples in found for i, sample in enumerate(samples)]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        for batch in batches:
            held, chars = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                held.append((doc_id, text or ""))
                chars += len(text or "")
                if chars >= CHARS_AT_ONCE:
                    yield sampled(held)
                    held, chars = [], 0
            if held:
                yield sampled(held)

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(encode, SCHEMA)


def decode_pieces(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``text``, the text its ``pieces`` spell; null pieces give null."""

    @F.pandas_udf("string")
    def decode(pieces):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return pieces.map(lambda ids: None if ids is None else processor.decode([int(i) for i in ids]))

    return encoded.withColumn("text", decode("pieces"))


def read_model(tokenizer_dir: str | None = None) -> bytes:
    """The subword model of ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def sampled_document_segmentations(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Two distinct segmentations of every document, each with a checksum of its pieces."""
    found = sample_segmentations(read_table(spark, folder, "documents"), read_model(tokenizer_dir))
    return found.select(
        "doc_id", "sample", F.size("pieces").alias("n_pieces"), F.xxhash64("pieces").alias("pieces_hash"), "log_prob", "log_inclusion"
    )
