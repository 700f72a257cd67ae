"""Byte-level BPE: token ids of whole texts, and texts from token ids.

A text is split into words as the tokenizer file prescribes, and each word
starts as its bytes.  A segment tree over the ranks of neighbouring symbols
holds the leftmost of the lowest-ranked pairs at its root; merging that pair
changes at most three leaves.  A word of ``n`` bytes thus takes ``n log n``
steps, so a text without a single blank costs little more than any other.
Words met before are looked up, and new short words of similar length are
merged side by side, each with its tree in one row of a matrix.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tiercast.sources.tables import read_table

# How byte-level vocabularies split a text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A blank after another character always begins a word, so a text may be cut there.
WORD_START = regex.compile(r"(?<=\S) ")
STRETCH = 1 << 20

KNOWN_WORDS = 200_000
SHORT_WORD = 64
WORDS_AT_ONCE = 100_000
NO_PAIR = 1 << 62
PLACE_BITS = 40


def byte_characters() -> list[str]:
    """The character that stands for each byte in the vocabulary's keys.

    Visible Latin-1 characters stand for themselves; the other bytes take the
    characters from 256 on, in order.
    """
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(byte if byte in visible else next(hidden)) for byte in range(256)]


def merge_pairs(symbols: list[int], ranks: dict[tuple[int, int], int], merged: list[int]) -> list[int]:
    """Merge the leftmost pair of the lowest rank until no pair has one.

    ``ranks`` gives the rank of a pair of symbols and ``merged`` the symbol
    that replaces the pair of each rank.
    """
    n = len(symbols)
    if n < 2:
        return symbols
    symbols = symbols + [-1]  # the end, which pairs with nothing
    leaves = 1 << (n - 1).bit_length()
    tree = [NO_PAIR] * (2 * leaves)
    for place in range(n - 1):
        rank = ranks.get((symbols[place], symbols[place + 1]))
        if rank is not None:
            tree[leaves + place] = rank << PLACE_BITS | place
    for node in range(leaves - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right
    following = list(range(1, n + 2))
    before = list(range(-1, n))
    while (root := tree[1]) != NO_PAIR:
        place = root & ((1 << PLACE_BITS) - 1)
        gone = following[place]
        after = following[gone]
        symbols[place] = merged[root >> PLACE_BITS]
        following[place] = after
        before[after] = place
        symbols[gone] = -1
        previous = before[place]
        rank = ranks.get((symbols[place], symbols[after]))
        changed = [(gone, NO_PAIR), (place, NO_PAIR if rank is None else rank << PLACE_BITS | place)]
        if previous >= 0:
            rank = ranks.get((symbols[previous], symbols[place]))
            changed.append((previous, NO_PAIR if rank is None else rank << PLACE_BITS | previous))
        for leaf, key in changed:
            node = leaves + leaf
            while node and tree[node] != key:
                tree[node] = key
                other = tree[node ^ 1]
                if other < key:
                    key = other
                node >>= 1
    return [symbol for symbol in symbols if symbol >= 0]


class PairTable:
    """The ranks of symbol pairs, for one pair or arrays of them; all symbols are below ``spread``."""

    def __init__(self, ranks: dict[tuple[int, int], int], merged: list[int], spread: int):
        self.ranks, self.merged, self.spread = ranks, merged, spread
        self.symbols = np.array(merged, np.int64)
        keys = np.array([(left * self.spread + right, rank) for (left, right), rank in ranks.items()], np.int64).reshape(-1, 2)
        self.keys, self.values = keys[np.argsort(keys[:, 0])].T

    def leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The tree leaf of each pair; one with an unused place (-1) or without a rank is ``NO_PAIR``."""
        keys = left * self.spread + right
        at = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        known = (self.keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(known, self.values[at] << PLACE_BITS | place, NO_PAIR)


def merge_rows(symbols: np.ndarray, table: PairTable) -> None:
    """``merge_pairs`` for many words at once, in place.

    Each row holds one word, its number of columns is a power of two and at
    least the last one is unused.  Unused places are -1.
    """
    n_rows, leaves = symbols.shape
    if not len(table.keys):
        return
    places = np.arange(leaves)
    tree = np.full((n_rows, 2 * leaves), NO_PAIR)
    tree[:, leaves:-1] = table.leaves(symbols[:, :-1], symbols[:, 1:], places[:-1])
    for first in 2 ** np.arange(leaves.bit_length() - 2, -1, -1):
        tree[:, first : 2 * first] = np.minimum(tree[:, 2 * first : 4 * first : 2], tree[:, 2 * first + 1 : 4 * first : 2])
    following = np.tile(np.minimum(places + 1, leaves - 1), (n_rows, 1))
    before = np.tile(places - 1, (n_rows, 1))  # place -1 is the unused last one
    rows = np.arange(n_rows)
    while len(rows := rows[tree[rows, 1] != NO_PAIR]):
        root = tree[rows, 1]
        place = root & ((1 << PLACE_BITS) - 1)
        gone = following[rows, place]
        after, previous = following[rows, gone], before[rows, place]
        symbol = table.symbols[root >> PLACE_BITS]
        symbols[rows, gone] = -1
        symbols[rows, place] = symbol
        following[rows, place] = after
        before[rows, after] = place
        tree[rows, leaves + gone] = NO_PAIR
        tree[rows, leaves + place] = table.leaves(symbol, symbols[rows, after], place)
        tree[rows, leaves + previous % leaves] = table.leaves(symbols[rows, previous], symbol, previous)
        for leaf in (gone, place, previous % leaves):
            node = leaves + leaf >> 1
            for _ in range(leaves.bit_length() - 1):
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
                node >>= 1


class ByteEncoder:
    """Token ids by the content of a byte-level BPE tokenizer file, as little-endian unsigned 32-bit bytes."""

    def __init__(self, tokenizer_file: str):
        whole = json.loads(tokenizer_file)
        vocabulary = whole["model"]["vocab"]
        self.byte_ids = np.array([vocabulary[c] for c in byte_characters()], np.int64)
        ranks, merged = {}, []
        for rank, (left, right) in enumerate(whole["model"]["merges"]):
            ranks.setdefault((vocabulary[left], vocabulary[right]), rank)
            merged.append(vocabulary[left + right])
        self.pairs = PairTable(ranks, merged, max(vocabulary.values()) + 1)
        added = {token["content"]: token["id"] for token in whole["added_tokens"]}
        self.added = {content: np.array([i], "<u4").tobytes() for content, i in added.items()}
        # In a group, so that splitting keeps the markers; the longest first.
        markers = "|".join(map(regex.escape, sorted(added, key=len, reverse=True)))
        self.marker = regex.compile(f"({markers})") if added else None
        self.known: dict[str, bytes] = {}
        self.assigned: set[str] = set()
        self.split_newer = Tokenizer.from_str(tokenizer_file).pre_tokenizer.pre_tokenize_str

    def stretches(self, text: str) -> Iterator[list[str]]:
        """The words and quoted markers of a text, a stretch at a time."""
        for i, part in enumerate(self.marker.split(text) if self.marker else [text]):
            if i % 2:
                yield [part]
                continue
            start = 0
            while start < len(part):
                cut = WORD_START.search(part, start + STRETCH)
                end = cut.start() if cut else len(part)
                yield self.words(part[start:end])
                start = end

    def words(self, stretch: str) -> list[str]:
        characters = set(stretch) - self.assigned
        # Characters newer than Python's tables may be letters to the tokenizer alone.
        if any(unicodedata.category(c) == "Cn" for c in characters):
            return [stretch[a:b] for _, (a, b) in self.split_newer(stretch)]
        self.assigned |= characters
        return WORD.findall(stretch)

    def learn(self, words: set[str]) -> None:
        """Find the ids of new words."""
        by_leaves = defaultdict(list)
        for word in words:
            spelt = word.encode()
            if len(spelt) <= SHORT_WORD:
                by_leaves[1 << len(spelt).bit_length()].append((word, spelt))
            else:
                ids = merge_pairs(self.byte_ids[list(spelt)].tolist(), self.pairs.ranks, self.pairs.merged)
                self.known[word] = np.array(ids, "<u4").tobytes()
        for leaves, group in by_leaves.items():
            names, spelt = zip(*group)
            symbols = np.full((len(group), leaves), -1)
            lengths = np.fromiter(map(len, spelt), np.int64, len(group))
            symbols[np.arange(leaves) < lengths[:, None]] = self.byte_ids[np.frombuffer(b"".join(spelt), np.uint8)]
            merge_rows(symbols, self.pairs)
            ends = (4 * (symbols >= 0).sum(1).cumsum()).tolist()
            ids = symbols[symbols >= 0].astype("<u4").tobytes()
            self.known.update((name, ids[start:end]) for name, start, end in zip(names, [0, *ends], ends))

    def ids_of(self, parts: list[list[str]]) -> list[bytes]:
        """The ids of each list of words.  Only short words are remembered."""
        if len(self.known) > KNOWN_WORDS or not self.known:
            self.known = dict(self.added)
        new = set().union(*parts).difference(self.known)
        self.learn(new)
        found = [b"".join(map(self.known.__getitem__, words)) for words in parts]
        for word in new:
            if len(word) > SHORT_WORD:
                del self.known[word]
        return found

    def __call__(self, texts: Iterable[str]) -> list[bytes]:
        """The ids of each text; a quoted marker is one token."""
        found, waiting, size = [], [], 0

        def finish() -> None:
            for (i, _), ids in zip(waiting, self.ids_of([words for _, words in waiting])):
                found[i].append(ids)
            waiting.clear()

        for i, text in enumerate(texts):
            found.append([])
            for words in self.stretches(text):
                waiting.append((i, words))
                size += len(words)
                if size > WORDS_AT_ONCE:
                    finish()
                    size = 0
        finish()
        return [b"".join(ids) for ids in found]


class ByteDecoder:
    """The text of token ids; ids outside the vocabulary are passed over."""

    def __init__(self, tokenizer_file: str):
        whole = json.loads(tokenizer_file)
        to_byte = {c: byte for byte, c in enumerate(byte_characters())}
        self.tokens = {i: bytes(map(to_byte.__getitem__, token)) for token, i in whole["model"]["vocab"].items()}
        self.tokens |= {token["id"]: token["content"].encode() for token in whole["added_tokens"]}

    def __call__(self, ids: bytes) -> str:
        found = np.frombuffer(ids, "<u4")
        parts = []
        for start in range(0, len(found), STRETCH):
            tokens = map(self.tokens.get, found[start : start + STRETCH].tolist())
            parts.append(b"".join(filter(None, tokens)))
        return b"".join(parts).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def encoder(tokenizer_file: str) -> ByteEncoder:
    """One encoder per Python worker, which outlives tasks and keeps the words it knows."""
    return ByteEncoder(tokenizer_file)


@lru_cache(maxsize=1)
def decoder(tokenizer_file: str) -> ByteDecoder:
    return ByteDecoder(tokenizer_file)


def token_ids(text: Column, tokenizer_file: str) -> Column:
    """Token ids of a text column, as little-endian unsigned 32-bit integers in a BINARY.

    ``tokenizer_file`` comes from ``read_tokenizer``.  An empty text has no
    ids and null stays null.
    """

    def encode(texts: pa.Array) -> pa.Array:
        ids = encoder(tokenizer_file)(text.as_py() or "" for text in texts)
        return pa.array(ids, pa.binary(), mask=texts.is_null().to_numpy(zero_copy_only=False))

    return F.arrow_udf(encode, "binary")(text)


def decoded_text(ids: Column, tokenizer_file: str) -> Column:
    """The text of a column made by ``token_ids``; null stays null."""

    def decode(coded: pa.Array) -> pa.Array:
        text_of = decoder(tokenizer_file)
        return pa.array((text_of(ids.as_py()) if ids.is_valid else None for ids in coded), pa.string())

    return F.arrow_udf(decode, "string")(ids)


def token_ids_and_text(text: Column, tokenizer_file: str) -> Column:
    """STRUCT<ids, text>: ``token_ids`` and the text decoded from them.

    Both happen in one Python worker, so the ids cross to it only once.
    """

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encoder(tokenizer_file)(text.as_py() or "" for text in texts)
        mask = texts.is_null()
        again = map(decoder(tokenizer_file), ids)
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(again, pa.string())], ["ids", "text"], mask=mask)

    return F.arrow_udf(encode_and_decode, "ids binary, text string")(text)


def read_tokenizer(tokenizer_dir: str | None = None) -> str:
    """The byte-level BPE file of ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def document_token_digests(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and checksum of every document's token ids, and the checksum of the text decoded from them.

    Null texts count as empty.  Repeated rows give repeated results.
    """
    text = F.coalesce("text", F.lit(""))
    coded = read_table(spark, folder, "documents").select("doc_id", token_ids_and_text(text, read_tokenizer(tokenizer_dir)).alias("coded"))
    return coded.select(
        "doc_id",
        (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("coded.text").cast("binary"), 256).alias("decoded_sha256"),
    )
