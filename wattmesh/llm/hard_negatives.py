"""Mines hard negatives: rows of another label that are nearly as like an anchor as its positives.

An anchor's positives each ask for the best rows whose score lies in a window below their own.
These windows overlap, but their upper limits split all scores into disjoint slots. Each task
keeps the best rows of each slot. Merged from the lowest slot up, they answer every window: the
best rows up to a limit are those of its slot and of all lower ones.

Anchors meet rows in blocks of bounded size, each pair of blocks in a task of its own."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmesh.llm.common import staged

#: Vector components in a block of rows and in a block of anchors: they bound a task's memory.
ROW_BLOCK, ANCHOR_BLOCK = 1 << 20, 1 << 22
#: Scores that a task holds at a time.
SCORES = 1 << 21
#: Whole steps in one unit of a vector component.
STEPS = 256


def _matrix(column: pa.ChunkedArray, steps: int) -> np.ndarray:
    """Vectors as rows of whole numbers, shorter ones filled up with zeros."""
    vectors = column.combine_chunks()
    lengths = np.asarray(vectors.value_lengths(), np.int64)
    values = np.floor(np.asarray(vectors.flatten(), np.float64) * steps)
    filled = np.zeros((len(lengths), max(1, lengths.max(initial=0))))
    filled[np.arange(filled.shape[1]) < lengths[:, None]] = values
    return filled


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """All inner products, exact in 64 bits."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    if np.abs(left).max(initial=0) * np.abs(right).max(initial=0) * width < 1 << 53:
        return (left @ right.T).astype(np.int64)
    return left.astype(np.int64) @ right.astype(np.int64).T


def _first(k: int, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Positions of the ``k`` best of each group: highest scores, then smallest ids."""
    order = np.lexsort((ids, -score, group))
    group = group[order]
    return order[np.arange(len(order)) - np.searchsorted(group, group) < k]


#: Finds pairs: (scores, anchors, rows, where the anchors start) to (anchor, row, slot).
Choice = Callable[[np.ndarray, pa.Table, pa.Table, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def _best_positives(k: int) -> Choice:
    def choose(scores: np.ndarray, anchors: pa.Table, rows: pa.Table, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = np.asarray(anchors["id"])[start:start + len(scores)]
        other = own[:, None] != np.asarray(rows["id"])
        ranked = np.where(other, scores, np.iinfo(np.int64).min)
        if ranked.shape[1] > k:
            other &= ranked >= np.partition(ranked, -k, axis=1)[:, -k, None]
        anchor, row = np.nonzero(other)
        return anchor, row, np.zeros(len(anchor), np.int64)
    return choose


def _negatives_in_slots(share: int) -> Choice:
    def choose(scores: np.ndarray, anchors: pa.Table, rows: pa.Table, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        part = anchors.slice(start, len(scores))
        limits = [np.array(x, np.int64) for x in part["limits"].to_pylist()]
        highest, lowest = (np.array([x[at] for x in limits])[:, None] for at in (0, -1))
        _, label = np.unique(np.concatenate([np.asarray(part["label"]), np.asarray(rows["label"])]), return_inverse=True)
        differs = label[:len(scores), None] != label[len(scores):]
        anchor, row = np.nonzero(differs & (scores <= highest) & (100 * scores >= share * np.minimum(lowest, highest)))
        filled = np.full((len(limits), max(map(len, limits))), np.iinfo(np.int64).min)
        for i, own in enumerate(limits):
            filled[i, :len(own)] = own
        score = scores[anchor, row]
        slot = (filled[anchor] >= score[:, None]).sum(1)
        near = 100 * score >= share * filled[anchor, slot - 1]
        return anchor[near], row[near], slot[near]
    return choose


def _best_pairs(anchors: DataFrame, rows: DataFrame, by: list[str], choose: Choice, k: int, steps: int) -> DataFrame:
    """(anchor, slot, id, score): the best ``k`` rows in each slot of each anchor. Anchors meet
    the rows that agree with them in ``by``; blocks of both spread evenly, however common a value."""
    blocks = []
    for frame, size in ((anchors, ANCHOR_BLOCK), (rows, ROW_BLOCK)):
        components = frame.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
        blocks.append(-(-components // size) or 1)

    def dealt(frame: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        part = F.pmod(F.xxhash64("id", F.lit(n)), F.lit(n)).cast("int").alias(own)
        own_columns = [F.col(c).alias(c) for c in frame.columns]  # anchors come from the rows: tell their columns apart
        return frame.select(*own_columns, part, F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        a, b, found = _matrix(left["vector"], steps), _matrix(right["vector"], steps), []
        names, ids = np.asarray(left["id"]), np.asarray(right["id"])
        size = max(1, SCORES // max(1, len(b)))
        for start in range(0, len(a) if len(b) else 0, size):
            scores = _products(a[start:start + size], b)
            anchor, row, slot = choose(scores, left, right, start)
            score = scores[anchor, row]
            best = _first(k, anchor * 1024 + slot, score, ids[row])
            found.append(np.stack([names[start + anchor[best]], slot[best], ids[row[best]], score[best]]))
        columns = np.concatenate([*found, np.zeros((4, 0), np.int64)], axis=1)
        return pa.table(dict(zip(("anchor", "slot", "id", "score"), map(pa.array, columns))))

    keys = [*by, "anchor_block", "row_block"]
    left = dealt(anchors, "anchor_block", blocks[0], "row_block", blocks[1]).groupBy(*keys)
    right = dealt(rows, "row_block", blocks[1], "anchor_block", blocks[0]).groupBy(*keys)
    pairs = left.cogroup(right).applyInArrow(compare, "anchor long, slot long, id long, score long")
    place = F.row_number().over(Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "id"))
    return pairs.withColumn("place", place).filter(F.col("place") <= k).drop("place")


def _sorted_rows() -> Column:
    """A group's rows, best first, as (cost, id) with the score negated."""
    return F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("cost"), "id")))


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, share: int = 80,
                        id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                        steps: int = STEPS) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row
    that ``is_anchor`` picks.

    Scores are inner products of the vectors rounded down to whole ``steps``, so they repeat
    exactly; a hundred times a score must fit in 64 bits. An anchor's ``positives`` are the other rows of its label with the highest scores;
    each gets up to ``negatives`` rows of other labels that score at least ``share`` percent of
    the positive and no more than it, highest first. Equal scores go by the smaller id.

    Rows take no part if their id, label, vector or a component is null or not finite. Anchors
    without positives and positives without negatives give no rows. Ids are whole numbers; rows
    that repeat one stay rows of their own, but an anchor's id counts once. Vectors of unequal
    length compare as if filled up with zeros. Other columns are not read."""
    finite = F.coalesce(F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))
    named = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                           F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    usable = named.filter(F.col("id").isNotNull() & F.col("label").isNotNull() & finite)
    rows = usable.drop("is_anchor")
    anchors = usable.filter("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")

    like = _best_pairs(anchors, rows, ["label"], _best_positives(positives), positives, steps)
    known = staged(like.groupBy("anchor").agg(_sorted_rows().alias("positives")), "positives")
    limits = known.select(F.col("anchor").alias("id"), F.transform("positives", lambda p: -p["cost"]).alias("limits"))
    unlike = _best_pairs(anchors.join(limits, "id"), rows, [], _negatives_in_slots(share), negatives, steps)

    slots = unlike.groupBy("anchor", "slot").agg(_sorted_rows().alias("rows"))
    by_slot = slots.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("slot", "rows"))).alias("slots"))
    none = F.array().cast("array<struct<cost:bigint,id:bigint>>")
    from_lowest = F.sequence(F.size("positives").cast("long"), F.lit(1).cast("long"), F.lit(-1).cast("long"))
    answers = F.aggregate(from_lowest, F.array(none), lambda done, slot: F.concat(
        F.array(F.slice(F.array_sort(F.concat(done[0], F.coalesce(F.try_element_at("slots", slot), none))), 1, negatives)), done))
    answered = known.join(by_slot, "anchor").select("anchor", F.explode(F.arrays_zip("positives", answers.alias("found"))).alias("one"))
    each = answered.select("anchor", F.col("one.positives.id").alias("positive"), (-F.col("one.positives.cost")).alias("limit"),
                           F.col("one.found").alias("found")).filter(F.col("positive").isNotNull())
    within = F.filter("found", lambda row: -100 * row["cost"] >= share * F.col("limit"))
    return each.select("anchor", "positive", "limit", F.posexplode(within).alias("at", "row")).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), (F.col("at") + 1).alias("rank"),
        F.col("row.id").alias("negative_id"), F.col("limit").alias("positive_score"), (-F.col("row.cost")).alias("negative_score"))
