"""Byte-level BPE in numpy: encode whole texts to token ids and decode them back.

A text is split into pieces by the vocabulary's pattern; merging never crosses
a piece.  The distinct new pieces of a block of documents are encoded
together: pieces of similar length form a padded matrix of ids, one row each.
In every round each row merges its leftmost pair of lowest rank.  That removes
one column from each row, so the matrix is compacted to one column less, and
rows without a pair left are finished and leave it.  Ranks of pairs come from
an open-addressing hash table in numpy, looked up only where a merge made new
neighbours.  Pieces too long for a matrix take their merges from a queue.

Pieces met before are remembered in a table of bounded size.  Nothing is
shuffled: each task encodes and decodes its own documents.  NULL texts count
as empty and have no ids.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator, Sequence
from hashlib import sha256

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from halyard.llm.common import table
from halyard.llm.vocabulary import SPLIT, ranks_of_text

NONE = np.uint32(0xFFFFFFFF)  # no such pair; also the padding id
WIDEST = 512  # bytes of the longest piece that joins a matrix
BLOCK_CHARS = 2_000_000  # characters split before their new pieces are encoded
REMEMBERED = 300_000  # pieces
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def mergeable_pairs(ranks: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """(left id << 32 | right id, id of the joined token) for every way to join two tokens to a third."""
    keys, joined = [], []
    for token, rank in ranks.items():
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            if left is not None and right is not None:
                keys.append(left << 32 | right)
                joined.append(rank)
    return np.array(keys, np.uint64), np.array(joined, np.uint32)


class PairTable:
    """Pair of ids -> rank of the joined token, as a numpy hash table with linear probing."""

    def __init__(self, keys: np.ndarray, joined: np.ndarray):
        bits = max(4, int(4 * len(keys)).bit_length())
        self.shift, self.mask = np.uint64(64 - bits), (1 << bits) - 1
        self.keys = np.full(1 << bits, np.uint64(0xFFFFFFFFFFFFFFFF))
        self.joined = np.full(1 << bits, NONE)
        left = np.arange(len(keys))
        place = self._first(keys)
        while len(left):
            free = self.joined[place] == NONE
            self.keys[place[free]], self.joined[place[free]] = keys[left[free]], joined[left[free]]
            missed = self.keys[place] != keys[left]  # taken before, or by another key just now
            left, place = left[missed], (place[missed] + 1) & self.mask

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * SPREAD) >> self.shift).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair, NONE where the pair makes no token."""
        keys = left.astype(np.uint64) << np.uint64(32) | right
        place = self._first(keys)
        found = np.where(self.keys[place] == keys, self.joined[place], NONE)
        open_ = np.flatnonzero((found == NONE) & (self.joined[place] != NONE))
        while len(open_):
            place[open_] = (place[open_] + 1) & self.mask
            hit = self.keys[place[open_]] == keys[open_]
            found[open_[hit]] = self.joined[place[open_[hit]]]
            open_ = open_[~hit & (self.joined[place[open_]] != NONE)]
        return found


class Codec:
    def __init__(self, ranks: dict[bytes, int], pairs: tuple[np.ndarray, np.ndarray] | None = None):
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.of_byte = np.array([ranks[bytes([b])] for b in range(256)], np.uint32)
        self.pairs = PairTable(*(pairs or mergeable_pairs(ranks)))
        self.split = regex.compile(SPLIT).findall
        self.known: dict[str, bytes] = {}  # piece -> its ids as little-endian 32-bit numbers

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        split = [self.split(text) for text in texts]
        wanted = {piece for pieces in split for piece in pieces}
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = [piece for piece in wanted if piece not in self.known]
        self.known.update(zip(new, self._merge([piece.encode() for piece in new])))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), "<u4") for pieces in split]

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def _merge(self, pieces: list[bytes]) -> list[bytes]:
        done = [b""] * len(pieces)
        buckets: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            if len(piece) > WIDEST:
                done[k] = self._merge_long(piece)
            else:
                buckets.setdefault(-(-len(piece) // 4) * 4, []).append(k)
        for width, members in buckets.items():
            lengths = np.array([len(pieces[k]) for k in members])
            raw = np.frombuffer(b"".join(pieces[k].ljust(width, b"\0") for k in members), np.uint8).reshape(-1, width)
            ids = np.where(np.arange(width) < lengths[:, None], self.of_byte[raw], NONE)
            self._merge_rows(ids, np.array(members), done)
        return done

    def _merge_rows(self, ids: np.ndarray, members: np.ndarray, done: list[bytes]) -> None:
        """Encode the rows of a padded matrix; ``done[members[row]]`` gets the row's ids."""
        ranks = self.pairs.ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while len(ids):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(ids), int)
            row = np.arange(len(ids))
            lowest = ranks[row, at] if ranks.shape[1] else np.full(len(ids), NONE)
            over = lowest == NONE
            for k, line in zip(members[over].tolist(), ids[over]):
                done[k] = line[line != NONE].astype("<u4").tobytes()
            if over.any():
                ids, ranks, members, at, lowest = (x[~over] for x in (ids, ranks, members, at, lowest))
                row = np.arange(len(ids))
            if not len(ids):
                return
            width = ids.shape[1]
            ids[row, at] = lowest
            rest = np.ones(ids.shape, bool)
            rest[row, at + 1] = False
            ids = ids[rest].reshape(len(row), width - 1)
            rest = np.ones(ranks.shape, bool)
            rest[row, at] = False
            ranks = ranks[rest].reshape(len(row), width - 2)
            for left in (at - 1, at):  # the pairs that the new token is part of
                inside = np.flatnonzero((left >= 0) & (left < width - 2))
                place = left[inside]
                ranks[inside, place] = self.pairs.ranks(ids[inside, place], ids[inside, place + 1])

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece: neighbours are linked, pairs wait in a queue by rank and place."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        size = len(ids)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        ranks = self.pairs.ranks(np.array(ids[:-1], np.uint32), np.array(ids[1:], np.uint32)).tolist()
        queue = [(rank, k, ids[k], ids[k + 1]) for k, rank in enumerate(ranks) if rank != NONE]
        heapq.heapify(queue)
        while queue:
            rank, k, left, right = heapq.heappop(queue)
            n = after[k]
            if ids[k] != left or n >= size or ids[n] != right:
                continue  # one of the two has been merged since
            ids[k], ids[n] = rank, -1
            after[k] = after[n]
            if after[n] < size:
                before[after[n]] = k
            near = [(a, b) for a, b in ((before[k], k), (k, after[k])) if a >= 0 and b < size]
            if near:
                found = self.pairs.ranks(np.array([ids[a] for a, _ in near], np.uint32), np.array([ids[b] for _, b in near], np.uint32))
                for (a, b), r in zip(near, found.tolist()):
                    if r != NONE:
                        heapq.heappush(queue, (r, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()


def blocks(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in order, in lists of about :data:`BLOCK_CHARS` characters."""
    block, chars = [], 0
    for value in texts:
        block.append(value.as_py() or "")
        chars += len(block[-1])
        if chars >= BLOCK_CHARS:
            yield block
            block, chars = [], 0
    if block:
        yield block


def encode(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``ids`` (array of token ids) of every row of ``docs``."""
    return _coded(docs, vocabulary, key, text, {"ids": (T.ArrayType(T.LongType()), pa.list_(pa.int64()), lambda codec, ids: ids.tolist())})


def digests(docs: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Number and SHA-256 of each text's ids, and SHA-256 of the bytes they decode to."""
    digits: dict[int, str] = {}

    def ids_digest(codec: Codec, ids: np.ndarray) -> str:
        if not digits:
            digits.update((rank, str(rank)) for rank in codec.tokens)
        return sha256(",".join(map(digits.__getitem__, ids.tolist())).encode()).hexdigest()

    return _coded(docs, vocabulary, key, text, {
        "n_tokens": (T.LongType(), pa.int64(), lambda codec, ids: len(ids)),
        "ids_sha256": (T.StringType(), pa.string(), ids_digest),
        "decoded_sha256": (T.StringType(), pa.string(), lambda codec, ids: sha256(codec.decode(ids)).hexdigest()),
    })


def _coded(docs: DataFrame, vocabulary: str, key: str, text: str, columns: dict) -> DataFrame:
    ranks = ranks_of_text(vocabulary)
    # Bounded by the vocabulary.
    shared = docs.sparkSession.sparkContext.broadcast((ranks, mergeable_pairs(ranks)))
    source = docs.select(F.col(key), F.col(text).alias("text"))
    schema = T.StructType([source.schema[0], *(T.StructField(name, c[0]) for name, c in columns.items())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(*shared.value)
        for batch in batches:
            start = 0
            for block in blocks(batch.column(1)):
                coded = codec.encode(block)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, len(block)),
                     *(pa.array([make(codec, ids) for ids in coded], kind) for _, kind, make in columns.values())],
                    names=schema.names)
                start += len(block)

    return source.mapInArrow(run, schema)


def encoded_documents_job(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded bytes."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return digests(table(spark, folder, "documents"), vocabulary)
