"""Removes passages that an earlier document already holds, by difference-cover anchors.

Runs of 7 words are hashed only at positions whose remainder modulo 7 is 0, 1 or 3. Every
difference modulo 7 lies between two of these, so two equal windows of 13 words share an
anchor at the same distance from their starts, wherever they begin. Windows next to a
shared anchor are then hashed in full, which tells how far the match extends."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmesh.llm.blocks import Block, answered, over_blocks, ranges, restored, runs, to_blocks, with_answers
from wattmesh.llm.common import staged

WINDOW = 13
PERIOD = 7
COVER = (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1


def _anchors(document: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, key) of the anchors: cover positions counted from each document's start."""
    at, keys = runs(document, hashes, ANCHOR)
    first = np.searchsorted(document, document[at])
    covered = np.isin((at - first) % PERIOD, COVER)
    return at[covered], keys[covered].view(np.int64)


def _extremes(keys: np.ndarray, ids: np.ndarray) -> dict:
    """Each distinct key with its smallest and largest document."""
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return {"key": keys[first], "low": ids[first], "high": ids[np.append(first[1:], len(keys)) - 1] if len(keys) else ids}


def _anchor_rows(block: Block, *_: np.ndarray) -> dict:
    document, _, _, hashes = block.words()
    at, keys = _anchors(document, hashes)
    return _extremes(keys, block.ids[document[at]])


def _windows(block: Block, keys: np.ndarray, values: np.ndarray, words: tuple) -> tuple[np.ndarray, np.ndarray]:
    """(position, key) of the windows that hold a shared anchor among their first 7 words."""
    document, _, _, hashes = words
    at, anchors = _anchors(document, hashes)
    shared = at[answered(keys, values, anchors, -1) >= 0]
    near = ranges(np.maximum(shared - PERIOD + 1, 0), shared + 1, len(hashes))
    at, found = runs(document, hashes, WINDOW)
    return at[near[at]], found[near[at]].view(np.int64)


def _window_rows(block: Block, keys: np.ndarray, values: np.ndarray) -> dict:
    words = block.words()
    at, found = _windows(block, keys, values, words)
    return _extremes(found, block.ids[words[0][at]])


def _kept(block: Block, keys: np.ndarray, values: np.ndarray) -> dict:
    """Each document's counts, and its text without the words of windows that start in an
    earlier document: the others joined by one space."""
    document, start, end, hashes = block.words()
    removed = np.zeros(len(hashes), bool)
    if len(keys):
        at, found = runs(document, hashes, WINDOW)
        first = answered(keys, values, found.view(np.int64), -1)
        late = at[(first >= 0) & (first < block.ids[document[at]])]
        removed = ranges(late, late + WINDOW, len(hashes))
    n = len(block.ids)
    bounds = np.searchsorted(document, np.arange(n + 1))
    data, texts = block.data.tobytes(), []
    for i in range(n):
        mine = slice(bounds[i], bounds[i + 1])
        if removed[mine].any():
            stay = np.flatnonzero(~removed[mine]) + bounds[i]
            texts.append(b" ".join([data[a:b] for a, b in zip(start[stay].tolist(), end[stay].tolist())]))
        else:
            texts.append(b" ".join(data[block.starts[i]:block.ends[i]].split()))
    counts = np.bincount(document[removed], minlength=n)
    return {"id": block.ids, "n_words": np.diff(bounds), "n_removed": counts, "kept": pa.array(texts, pa.binary()).cast(pa.string())}


def _shared(rows: DataFrame) -> DataFrame:
    """For each block its keys that two or more documents hold, with the first document."""
    same = Window.partitionBy("key")
    return (rows.withColumns({"value": F.min("low").over(same), "last": F.max("high").over(same)})
            .where("value < last").select("block", "key", "value"))


def _repeated(blocks: DataFrame) -> DataFrame:
    """For each block the windows that its documents share with others, and where they start first."""
    row = "key long, low long, high long"
    anchors = staged(_shared(over_blocks(blocks, _anchor_rows, row)), "anchors")
    return staged(_shared(over_blocks(with_answers(blocks, anchors), _window_rows, row)), "windows")


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_words, n_removed, kept) of every document.

    A word goes if a window of 13 consecutive words over it also starts in a document with
    a smaller id; ``kept`` joins the other words by one space. Windows are judged on the
    given texts, so results do not depend on what else is removed. Ids are whole numbers;
    rows with one id are one document to each other and each get a result; null texts have
    no words; other columns are not read."""
    blocks = to_blocks(docs, id_col, text_col)
    kept = over_blocks(with_answers(blocks, _repeated(blocks)), _kept, "id long, n_words long, n_removed long, kept string", False)
    return kept.withColumnRenamed("id", id_col)


def without_repeated_passages(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every column, their texts without the passages that earlier rows hold.

    Texts that lose nothing stay as they are; rows left without any word are dropped. Rows
    are compared in their order in ``docs``, so ids may repeat or be missing."""
    blocks = to_blocks(docs, None, text_col)

    def shortened(block: Block, keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, list]:
        made = _kept(block, keys, values)
        stays = (made["n_removed"] < made["n_words"]) | (made["n_words"] == 0)
        texts = [made["kept"][i].as_py() if made["n_removed"][i] else block.text(i) for i in np.flatnonzero(stays)]
        return stays, texts

    return restored(with_answers(blocks, _repeated(blocks)), shortened, docs, text_col)
