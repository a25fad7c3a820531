"""Documents in blocks: rows that hold about a megabyte of text each, read as arrays.

Operators that compare every document with all others send one row for each distinct key
of a block, so a passage found in a third of all documents costs a row a block, not a row a
document. What the comparison finds goes back to the blocks that asked (``with_answers``)."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wattmesh.llm.common import bounded, staged

#: Bytes of text in a block; a longer document is a block of its own.
BLOCK_BYTES = 1 << 20
#: Id of a document without one: it comes after all others.
NO_ID = (1 << 63) - 1

#: Blocks are compressed once and stay so in tables and shuffles.
CODEC = "zstd"

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of the base and of its inverse modulo 2**64, up to n."""
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(n + 1, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps, dtype=np.uint64)
    return _powers[0], _powers[1]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


class SpanHashes:
    """64-bit hashes of any spans of a byte array, from one running sum."""

    def __init__(self, data: np.ndarray) -> None:
        powers, self.inverse = _power_tables(len(data))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * powers[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


class Block:
    """A block's documents: ids, and where each text starts and ends in ``data``."""

    def __init__(self, ids: np.ndarray, ends: np.ndarray, data: np.ndarray) -> None:
        self.ids, self.ends, self.data = ids, ends, data
        self.starts = np.concatenate([np.zeros(1, np.int64), ends])[:-1]

    def text(self, i: int) -> str:
        return self.data[self.starts[i]:self.ends[i]].tobytes().decode()

    def words(self, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(document, first byte, end, hash) of every word; with ``lower`` A-Z count as a-z."""
        data = self.data
        if lower:
            data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
        edge = np.zeros(len(data) + 1, bool)
        edge[self.starts] = edge[self.ends] = True
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edge[1:-1]
        last[:-1] &= ~inside[1:] | edge[1:-1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        document = np.searchsorted(self.ends, start, side="right")
        return document, start, end, SpanHashes(data).of(start, end)


def runs(document: np.ndarray, hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of every run of ``length`` words inside one document."""
    n = max(0, len(hashes) - length + 1)
    total = np.zeros(n, np.uint64)
    for k in range(length):
        total = total * np.uint64(_BASE) + hashes[k:k + n]
    at = np.flatnonzero(document[:n] == document[length - 1:length - 1 + n])
    return at, mixed(total[at])


def _text_arrays(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(ends, bytes) of a column of texts without nulls."""
    text = text.cast(pa.large_binary())
    at = np.frombuffer(text.buffers()[1], np.int64)[text.offset:text.offset + len(text) + 1]
    if at[-1] == at[0]:
        return at[1:] - at[0], np.zeros(0, np.uint8)
    return at[1:] - at[0], np.frombuffer(text.buffers()[2], np.uint8)[at[0]:at[-1]]


def read_blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, Block]]:
    """The batches of a frame with ``id`` and ``text`` in pieces, each with its block."""
    for batch in bounded(batches, size=size):
        yield batch, Block(batch.column("id").to_numpy(zero_copy_only=False), *_text_arrays(batch.column("text")))


def named(id_: Column, text: Column) -> list[Column]:
    """The ``id`` and ``text`` that blocks are made of."""
    return [F.coalesce(id_.cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce(text, F.lit("")).alias("text")]


def to_blocks(docs: DataFrame, id_col: str | None, text_col: str, size: int = BLOCK_BYTES) -> DataFrame:
    """(block, ids, ends, data, rest): the documents' ids and texts in blocks, as a written
    table. Null texts are empty; ids are whole numbers, and rows without one come last.

    Without ``id_col`` the rows are numbered in their order and ``rest`` keeps them whole but
    for the text, so that ``restored`` can return them."""
    numbered = id_col is None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 24
        for batch, block in read_blocks(batches, size):
            ids, rest = block.ids, None
            if numbered:
                ids = (number << 16) + np.arange(len(ids))
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema) as out:
                    out.write_batch(batch.set_column(1, batch.schema.field(1), pa.nulls(len(ids), batch.schema.field(1).type)))
                rest = sink.getvalue().to_pybytes()
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([number], pa.int64()), "ids": pa.array([ids.tobytes()], pa.binary()),
                "ends": pa.array([block.ends.tobytes()], pa.binary()),
                "data": pa.array([pa.compress(block.data.tobytes(), CODEC, asbytes=True)], pa.binary()), "rest": pa.array([rest], pa.binary())})
            number += 1

    given = docs.select(*named(F.lit(0) if numbered else F.col(id_col), F.col(text_col)),
                        *([F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row")] if numbered else []))
    return staged(given.mapInArrow(run, "block long, ids binary, ends binary, data binary, rest binary"), "blocks")


def restored(blocks: DataFrame, work: Callable[[Block, np.ndarray, np.ndarray], tuple[np.ndarray, list]],
             docs: DataFrame, text_col: str) -> DataFrame:
    """The rows of ``docs`` behind numbered blocks: ``work`` tells which stay and their texts."""
    others = [c for c in docs.columns if c != text_col]
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in others]).alias("row")).schema["row"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, block, keys, values in each_stored(batches):
            stays, texts = work(block, keys, values)
            with pa.ipc.open_stream(batch.column("rest")[i].as_buffer()) as stored:
                kept = stored.read_next_batch().column("row").filter(pa.array(stays))
            yield pa.RecordBatch.from_arrays([kept, pa.array(texts, pa.string())], ["row", "text"])

    made = blocks.mapInArrow(run, StructType([StructField("row", row), StructField("text", StringType())]))
    return made.select(*[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def each_stored(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(batch, row, block, keys, values) of every stored block, keys in ascending order."""
    for batch in batches:
        for i in range(batch.num_rows):
            numbers = [np.frombuffer(batch.column(c)[i].as_buffer(), np.int64) for c in ("ids", "ends")]
            size = int(numbers[1][-1]) if len(numbers[1]) else 0
            data = np.frombuffer(pa.decompress(batch.column("data")[i].as_buffer(), size, CODEC), np.uint8)
            keys = values = np.zeros(0, np.int64)
            if "answers" in batch.schema.names and batch.column("answers")[i].is_valid:
                own = batch.column("answers")[i].values
                keys, values = (own.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
                order = np.argsort(keys)
                keys, values = keys[order], values[order]
            yield batch, i, Block(*numbers, data), keys, values


def with_answers(blocks: DataFrame, answers: DataFrame) -> DataFrame:
    """The blocks, each with the answers (block, key, value) that are its own."""
    own = answers.groupBy("block").agg(F.collect_list(F.struct("key", "value")).alias("answers"))
    return blocks.join(own, "block", "left")


def over_blocks(blocks: DataFrame, work: Callable[[Block, np.ndarray, np.ndarray], dict], schema: str,
                keep_block: bool = True) -> DataFrame:
    """The rows that ``work(block, keys, values)`` makes of each block and its answers (keys
    in ascending order), as columns of arrays; with ``keep_block`` each row names its block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, block, keys, values in each_stored(batches):
            made = work(block, keys, values)
            if keep_block:
                n = len(next(iter(made.values())))
                made = {"block": pa.array(np.full(n, batch.column("block")[i].as_py()))} | made
            yield pa.RecordBatch.from_pydict(made)

    used = blocks.drop("rest")
    return used.mapInArrow(run, "block long, " * keep_block + schema)


def answered(keys: np.ndarray, values: np.ndarray, asked: np.ndarray, missing: int) -> np.ndarray:
    """The value of each asked key, or ``missing``."""
    if not len(keys):
        return np.full(len(asked), missing, np.int64)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return np.where(keys[at] == asked, values[at], missing)


def ranges(starts: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Which of n places lie in any of the ranges."""
    steps = np.bincount(starts, minlength=n + 1) - np.bincount(ends, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0
