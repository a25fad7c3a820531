"""Byte-level BPE encoding and decoding of whole texts.

Texts are split by a pattern and each piece is encoded on its own. An Aho-Corasick
automaton over the vocabulary (bytes written as Latin-1 characters) finds every token that
starts at a position; the search takes the longest and steps back where two neighbours
could not both come out of the merges. A prefix has one valid encoding, so a position that
leads nowhere is never tried again and the search is linear in the piece."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmesh.llm.common import bounded, texts_of

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pieces, and pairs of tokens, that a worker remembers before it starts afresh.
REMEMBERED = 400_000
#: The rank of a merge that the vocabulary lacks.
NEVER = 1 << 40


def read_ranks(path: str) -> bytes:
    """A vocabulary file of base64 tokens and their ranks, read where the driver runs."""
    with open(path, "rb") as f:
        return f.read()


class _Pieces(dict):
    """The packed ids of each piece, encoded when first asked for."""

    def __init__(self, encode) -> None:
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        packed = self[piece] = np.array(self.encode(piece.encode()), "<u4").tobytes()
        return packed


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN) -> None:
        lines = (line.split() for line in ranks.splitlines() if line)
        self.ranks = {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in lines}
        self.tokens = {rank: token.encode("latin-1") for token, rank in self.ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token in self.ranks:
            self.automaton.add_word(token, token)
        self.automaton.make_automaton()
        self.split = regex.compile(pattern).findall
        self.pieces = _Pieces(self.encode_piece)
        self.neighbours: dict[tuple[str, str], bool] = {}
        self.edges: dict[str, tuple[list, list]] = {}  # a vocabulary's tokens at most

    def _edges(self, token: str) -> tuple[list[tuple[str, int]], list[tuple[str, int]]]:
        """What stands at a token's left and right edge while merges build it, each with the
        rank of the merge that replaces it. The rank is negative if they never build it."""
        known = self.edges.get(token)
        if known is None:
            parts, left, right = list(token), [], []
            while len(parts) > 1:
                rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                if i == 0:
                    left.append((parts[0], rank))
                if i == len(parts) - 2:
                    right.append((parts[-1], rank))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            last = NEVER if len(parts) == 1 else -1
            known = self.edges[token] = [*left, (parts[0], last)], [*right, (parts[-1], last)]
        return known

    def _compatible(self, left: str, right: str) -> bool:
        """Whether the merges leave these two tokens side by side: at no time may a merge
        across their border come before the next one at either edge."""
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) >= REMEMBERED:
                self.neighbours.clear()
            before, after = self._edges(left)[1], self._edges(right)[0]
            i = j = 0
            known = before[-1][1] == after[-1][1] == NEVER
            while known:
                (a, next_a), (b, next_b) = before[i], after[j]
                across = self.ranks.get(a + b, NEVER)
                if across < next_a and across <= next_b and across < NEVER:
                    known = False
                elif next_a == next_b == NEVER:
                    break
                elif next_a <= next_b:
                    i += 1
                else:
                    j += 1
            self.neighbours[left, right] = known
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        text = piece.decode("latin-1")
        if text in self.ranks:
            return [self.ranks[text]]
        starting: list[list[str]] = [[] for _ in text]
        for end, token in self.automaton.iter(text):
            starting[end + 1 - len(token)].append(token)  # from short to long
        chosen: list[str] = []
        dead, at = set(), 0
        while at < len(text):
            options = starting[at]
            while options:
                token = options.pop()
                if at + len(token) not in dead and (not chosen or self._compatible(chosen[-1], token)):
                    chosen.append(token)
                    at += len(token)
                    break
            else:
                dead.add(at)
                at -= len(chosen.pop())
        return [self.ranks[token] for token in chosen]

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@cache
def codec(ranks: bytes) -> ByteBpe:
    """One codec for each vocabulary that a worker process meets."""
    return ByteBpe(ranks)


def encode_documents(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids) of every row; ``ids`` holds little-endian unsigned 32-bit ids.

    Null and empty texts have no ids; repeated rows are encoded alike; other columns are
    not read. ``ranks`` is the content of a vocabulary file (see ``read_ranks``)."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks)  # the vocabulary, whatever the corpus size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for batch in bounded(batches):
            ids = [bpe.encode(text) for text in texts_of(batch)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                ["id", "n_tokens", "ids"])

    given = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    return given.mapInArrow(run, f"id {kind}, n_tokens long, ids binary").withColumnRenamed("id", id_col)


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """The rows of ``encode_documents`` with ``decoded``, the bytes that their ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(shared.value)
        for batch in bounded(batches, "ids"):
            decoded = pa.array([bpe.decode(ids) for ids in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{fields}, decoded binary")
