"""Removes every copy of long repeated byte strings, by refining buckets of suffixes.

Sorting all suffixes would move every byte of the corpus many times. Here each 400-byte
string is filed in the bucket of one 201-byte gram inside it: the one with the smallest
hash, which equal strings choose alike. A bucket whose members also agree on all that lies
around the gram is settled at once. The others are split by the distance of the string's
start from the gram, then again, each time reusing what the round before settled, until
buckets hold single strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmesh.llm.blocks import Block, SpanHashes, answered, mixed, over_blocks, ranges, to_blocks, with_answers
from wattmesh.llm.common import staged

LENGTH = 400
GRAM = 201
#: How many neighbouring starts one bucket takes, round by round.
WIDTHS = (256, 16, 1)
#: What a bucket is: its members are all equal, or differ and must be split.
SETTLED, OPEN = 1, 0


def _filed(block: Block, spans: SpanHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first start, last start, gram) of neighbouring strings that choose one gram."""
    n = len(block.data)
    if n < LENGTH:
        return (np.zeros(0, np.int64),) * 3
    at = np.arange(n - GRAM + 1)
    low = (spans.of(at, at + GRAM) & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    reach, wanted = 1, LENGTH - GRAM + 1
    while reach < wanted:  # the smallest hash in ever longer stretches of starts
        step = min(reach, wanted - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    gram = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    long = block.ends - block.starts >= LENGTH
    inside = np.flatnonzero(ranges(block.starts[long], block.ends[long] - LENGTH + 1, len(gram)))
    gram = gram[inside]
    new = np.ones(len(inside), bool)
    new[1:] = (gram[1:] != gram[:-1]) | (np.diff(inside) > 1)
    first = np.flatnonzero(new)
    return inside[first], inside[np.append(first[1:], len(inside)) - 1], gram[first]


def _split(first: np.ndarray, last: np.ndarray, gram: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Cuts each stretch of starts where the distance to the gram passes a multiple of width."""
    near, far = (gram - last) // width, (gram - first) // width
    count = far - near + 1
    owner = np.repeat(np.arange(len(first)), count)
    part = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count) + near[owner]
    first, last, gram = first[owner], last[owner], gram[owner]
    return np.maximum(first, gram - part * width - width + 1), np.minimum(last, gram - part * width), gram, part


def _refined(block: Block, keys: np.ndarray, values: np.ndarray, rounds: int) -> tuple:
    """Follows the settled rounds; returns the repeated stretches of starts, and the keys and
    contents of the buckets to compare in the next round."""
    spans = SpanHashes(block.data)
    first, last, gram = _filed(block, spans)
    repeated = []
    for r, width in enumerate(WIDTHS[:rounds + 1]):
        first, last, gram, part = _split(first, last, gram, width)
        content = mixed(spans.of(first, last + LENGTH) + (gram - first).astype(np.uint64))
        key = content if width == 1 else mixed(spans.of(gram, gram + GRAM) + np.uint64(WIDTHS[r] << 20) + part.astype(np.uint64))
        key, content = (key ^ np.uint64(r)).view(np.int64), content.view(np.int64)
        if r < rounds:
            state = answered(keys, values, key, -1)
            repeated.append((first[state == SETTLED], last[state == SETTLED]))
            first, last, gram = (x[state == OPEN] for x in (first, last, gram))
    return repeated, key, content


def _bucket_rows(rounds: int):
    def rows(block: Block, keys: np.ndarray, values: np.ndarray) -> dict:
        """One row for each bucket: how many members, their smallest and largest content."""
        _, key, content = _refined(block, keys, values, rounds)
        order = np.lexsort((content, key))
        key, content = key[order], content[order]
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        first = np.flatnonzero(new)
        after = np.append(first[1:], len(key))[:len(first)]
        return {"key": key[first], "n": after - first, "low": content[first], "high": content[after - 1]}

    return rows


def _without(block: Block, keys: np.ndarray, values: np.ndarray) -> dict:
    """Each document without the bytes of its repeated strings."""
    n, size = len(block.ids), len(block.data)
    gone = np.zeros(size, bool)
    if len(keys):
        repeated, _, _ = _refined(block, keys, values, len(WIDTHS))
        first, last = (np.concatenate([x[k] for x in repeated]) for k in (0, 1))
        gone = ranges(first, last + LENGTH, size)
    texts, removed, spans = [], [], []
    for a, b in zip(block.starts.tolist(), block.ends.tolist()):
        mine = gone[a:b]
        removed.append(int(mine.sum()))
        spans.append(int(mine[:1].sum() + (mine[1:] & ~mine[:-1]).sum()))
        texts.append(block.data[a:b][~mine].tobytes() if removed[-1] else block.data[a:b].tobytes())
    return {"id": block.ids, "n_bytes": block.ends - block.starts, "n_removed": np.array(removed, np.int64),
            "n_spans": np.array(spans, np.int64), "kept": pa.array(texts, pa.binary())} if n else {}


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every document's UTF-8 text.

    A byte goes if a 400-byte string over it also starts anywhere else, in the same or in
    another document, so no copy stays; matches never cross documents. ``kept`` holds the
    other bytes. Strings are judged on the given texts. Ids are whole numbers; repeated rows
    are copies of each other; null texts are empty; other columns are not read."""
    blocks = to_blocks(docs, id_col, text_col)
    same = Window.partitionBy("key")
    answers = None
    for rounds in range(len(WIDTHS)):
        asked = with_answers(blocks, answers) if answers is not None else blocks
        buckets = over_blocks(asked, _bucket_rows(rounds), "key long, n long, low long, high long")
        told = (buckets.withColumns({"all": F.sum("n").over(same), "least": F.min("low").over(same), "most": F.max("high").over(same)})
                .where("all > 1").select("block", "key", F.when(F.expr("least = most"), SETTLED).otherwise(OPEN).cast("long").alias("value")))
        told = staged(told, "buckets")
        answers = told if answers is None else answers.unionByName(told)
    without = over_blocks(with_answers(blocks, answers), _without,
                          "id long, n_bytes long, n_removed long, n_spans long, kept binary", False)
    return without.withColumnRenamed("id", id_col)
