"""Pack tokenized documents into training sequences of balanced attention cost.

A sequence holds at most ``capacity`` tokens.  Attention runs within each
piece of a document, so a piece of ``n`` tokens costs ``linear * n +
quadratic * n**2``.  Pieces go, longest first, to the cheapest sequence that
still has room; a piece that fits nowhere whole is cut to fill the roomiest
ones, which leaves padding only in the last sequence of a group.

Every task packs its own documents in groups of about ``group_tokens``
tokens, so there is no shuffle and memory stays bounded at any input size.
"""

from __future__ import annotations

import base64
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiercast.llm.bpe import ByteEncoder
from tiercast.sources.tables import read_table

# The pre-tokenizer pattern of the byte-level BPE vocabulary.  Where no two
# white-space characters meet, its last two branches match single ones only,
# and the same splits come from a pattern without look-ahead, which is faster.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
SPLIT_PATTERN = WORD_PATTERN + r"|\s+(?!\S)|\s+"
SINGLE_SPACE_PATTERN = WORD_PATTERN + r"|\s"
SPACE_PAIRS = ("  ", " \n", "\n ", "\n\n")
OTHER_SPACE = re.compile(r"[^\S \n]")

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, cost double"
)
ARROW_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()), ("cost", pa.float64()),
])


class Vocabulary(NamedTuple):
    """The content of a ``.tiktoken`` rank file, the ids of markers that are one token wherever a text holds them,
    and the content of the tokenizer file with both."""

    ranks: bytes
    added: dict[str, int]
    tokenizer_file: str


class ByteTokens:
    """Byte-level BPE token ids of a text as little-endian unsigned 32-bit bytes."""

    def __init__(self, vocabulary: Vocabulary):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.ranks.splitlines())}
        make = lambda name, pattern: tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=table, special_tokens=vocabulary.added)
        self.any_spaces = make("any_spaces", SPLIT_PATTERN)
        self.single_spaces = make("single_spaces", SINGLE_SPACE_PATTERN)
        self.any_length = cache(lambda: ByteEncoder(vocabulary.tokenizer_file))

    def __call__(self, text: str) -> bytes:
        runs = any(pair in text for pair in SPACE_PAIRS) or OTHER_SPACE.search(text)
        encoding = self.any_spaces if runs else self.single_spaces
        try:
            return np.array(encoding.encode(text, allowed_special="all"), dtype="<u4").tobytes()
        except ValueError:  # a run of blanks too long for the pattern's backtracking
            return self.any_length()([text])[0]


def assign_pieces(
    lengths: list[int], capacity: int, linear: float = 1.0, quadratic: float = 1.0 / 1024
) -> list[tuple[int, int, int, int, int]]:
    """Place pieces of ``lengths`` (each at most ``capacity``) into the fewest sequences.

    Returns ``(piece, start in piece, length, sequence, offset in sequence)``.
    Ties go to the earlier piece and the lower sequence number.
    """
    n_sequences = -(-sum(lengths) // capacity)
    free = [capacity] * n_sequences
    by_cost = [(0.0, s) for s in range(n_sequences)]
    by_room: list[tuple[int, float, int]] = []  # sequences too full for the pieces so far
    longest = [(-length, piece, 0) for piece, length in enumerate(lengths)]
    heapq.heapify(longest)
    placed = []
    while longest:
        # Lengths only fall, so a sequence that has room once keeps it until it is next used.
        length, piece, start = heapq.heappop(longest)
        length = -length
        while by_room and -by_room[0][0] >= length:
            _, cost, sequence = heapq.heappop(by_room)
            heapq.heappush(by_cost, (cost, sequence))
        while by_cost and free[by_cost[0][1]] < length:
            cost, sequence = heapq.heappop(by_cost)
            heapq.heappush(by_room, (-free[sequence], cost, sequence))
        if by_cost:
            cost, sequence = heapq.heappop(by_cost)
        else:
            _, cost, sequence = heapq.heappop(by_room)
            heapq.heappush(longest, (free[sequence] - length, piece, start + free[sequence]))
            length = free[sequence]
        placed.append((piece, start, length, sequence, capacity - free[sequence]))
        free[sequence] -= length
        if free[sequence]:
            heapq.heappush(by_cost, (cost + linear * length + quadratic * length**2, sequence))
    return placed


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    end_id: int = 1,
    linear: float = 1.0,
    quadratic: float = 1.0 / 1024,
    group_tokens: int = 4_000_000,
) -> DataFrame:
    """One row per piece of a document, with its token ids and place.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and empty texts are documents of the end token alone, a null id stays
    null, and repeated rows are packed as often as they occur.  Each token
    lies in exactly one piece, and the pieces of a sequence have gapless
    offsets from 0.  ``token_ids`` are little-endian unsigned 32-bit
    integers; ``vocabulary`` comes from ``read_ranks``.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = ByteTokens(vocabulary)
        next_sequence = TaskContext.get().partitionId() << 33
        pieces, held = [], 0

        def flush() -> pa.RecordBatch:
            nonlocal next_sequence
            rows = []
            for piece, start, length, sequence, offset in assign_pieces([len(p[2]) // 4 for p in pieces], capacity, linear, quadratic):
                doc_id, before, ids, doc_tokens = pieces[piece]
                rows.append((doc_id, before + start, length, ids[4 * start : 4 * (start + length)], doc_tokens,
                             next_sequence + sequence, offset, linear * length + quadratic * length**2))
            next_sequence += -(-held // capacity)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), ARROW_SCHEMA.types)], schema=ARROW_SCHEMA)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encode(text or "") + end
                n = len(ids) // 4
                for start in range(0, n, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    pieces.append((doc_id, start, piece, n))
                    held += len(piece) // 4
                    if held >= group_tokens:
                        yield flush()
                        pieces, held = [], 0
        if pieces:
            yield flush()

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(pack, PIECE_SCHEMA)


def read_ranks(tokenizer_dir: str | None = None) -> Vocabulary:
    """The byte-level BPE vocabulary of ``tokenizer_dir``, by default the folder TOKENIZER_DIR names."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{path}.tiktoken", "rb") as ranks, open(f"{path}.json", encoding="utf-8") as whole:
        tokenizer_file = whole.read()
        return Vocabulary(ranks.read(), {token["content"]: token["id"] for token in json.loads(tokenizer_file)["added_tokens"]}, tokenizer_file)


def packed_document_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every token of ``documents`` lies, with a checksum of each piece's ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), read_ranks(tokenizer_dir))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "cost"
    )
