"""Shards of near-equal bytes: a minimax contiguous partition of ordered atomic groups.

Texts are ordered by their hash and cut into many small atomic groups of neighbouring
hashes, so equal texts always share a group. The smallest feasible shard capacity is found
by binary search over the group sizes, and the shards are cut there. A group that fills a
shard by itself leaves the other shards to the groups on both sides of it."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattmesh.llm.common import staged

#: Atomic groups: a fixed number, so their sizes fit on the driver at any input size.
GROUPS = 1 << 16
#: Cells in which the rows of one shard are numbered independently.
CELLS = 1 << 10


def _without_empty_shards(cuts: list[int], sizes: list[int], n_shards: int) -> list[int]:
    """The cuts and further ones, each through the middle of the largest shard that can be cut,
    until all shards hold a group or every group has a shard."""
    sums = [0, *accumulate(sizes)]
    held = [i for i, size in enumerate(sizes) if size]  # groups that hold rows
    bounds = [0, *cuts, len(sizes)]
    while len(bounds) <= n_shards:
        ranges = [(a, b) for a, b in pairwise(bounds) if bisect_left(held, b) - bisect_left(held, a) > 1]
        if not ranges:
            break
        a, b = max(ranges, key=lambda r: sums[r[1]] - sums[r[0]])
        first, last = held[bisect_left(held, a)], held[bisect_left(held, b) - 1]
        middle = bisect_left(sums, (sums[a] + sums[b]) / 2)
        bounds = sorted([*bounds, min(max(middle, first + 1), last)])
    return bounds[1:-1]


def smallest_cuts(sizes: list[int], n_shards: int) -> list[int]:
    """First group of each shard but the first, for the smallest possible largest shard.

    If a single group sets that size, the others are spread evenly over the other shards. No
    shard stays empty as long as there are groups enough.

    >>> smallest_cuts([4, 1, 1, 4], 2)
    [2]
    >>> smallest_cuts([9, 1, 1, 1, 1], 3)
    [1, 3]
    >>> smallest_cuts([1, 1, 1, 1, 1], 4)
    [1, 2, 4]
    """
    def cuts(capacity: int) -> list[int]:
        found, filled = [], 0
        for i, size in enumerate(sizes):
            if filled + size > capacity:
                found.append(i)
                filled = 0
            filled += size
        return found

    low, high = max([*sizes, 0]), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        if len(cuts(middle)) < n_shards:
            high = middle
        else:
            low = middle + 1
    found = cuts(low)
    if low == 0 or low > max(sizes):
        return _without_empty_shards(found, sizes, n_shards)
    alone = sizes.index(low)
    before, after = sum(sizes[:alone]), sum(sizes[alone + 1:])
    left = min((k for k in range(n_shards) if (k or not before) and (k < n_shards - 1 or not after)),
               key=lambda k: max(before / max(k, 1), after / max(n_shards - 1 - k, 1)))
    spread = [*smallest_cuts(sizes[:alone], left), alone] if before else []
    if after:
        spread += [alone + 1, *(alone + 1 + cut for cut in smallest_cuts(sizes[alone + 1:], n_shards - 1 - left))]
    sums = [0, *accumulate(sizes)]
    bounds = [0, *spread, len(sizes)]
    fits = all(sums[b] - sums[a] <= low for a, b in pairwise(bounds))
    return _without_empty_shards(spread if fits else found, sizes, n_shards)


def text_size(text_col: str = "text") -> Column:
    """UTF-8 bytes of the text (null: none) and one for its separator."""
    return (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long")


def _group(text_col: str) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))), F.lit(GROUPS)).cast("int")


def shard_column(docs: DataFrame, n_shards: int, text_col: str = "text") -> Column:
    """Plans the shards of ``docs`` and returns the expression that gives a row's shard."""
    return _planned(docs.select(_group(text_col).alias("g"), text_size(text_col).alias("size")), n_shards, _group(text_col))


def _planned(sized: DataFrame, n_shards: int, group: Column) -> Column:
    sizes = [0] * GROUPS
    for g, size in sized.groupBy("g").agg(F.sum("size")).collect():  # GROUPS rows at most
        sizes[g] = size
    shard = F.lit(0)
    for cut in smallest_cuts(sizes, n_shards):
        shard = shard + (group >= cut).cast("int")
    return shard


def assign_shards(docs: DataFrame, n_shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) of every row.

    Equal texts share a shard, whatever their number. ``slot`` numbers a shard's rows from
    0 without gaps. Null texts count as empty; repeated rows each get a slot of their own;
    an empty table gives an empty result; other columns are not read."""
    digest = staged(docs.select(
        F.col(id_col).alias("id"), text_size(text_col).alias("size"), _group(text_col).alias("g"),
        F.crc32(F.coalesce(F.col(text_col), F.lit("")).cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(id_col, F.lit("cell")), F.lit(CELLS)).cast("int").alias("cell"),
    ), "shards")
    placed = digest.withColumn("shard", _planned(digest, n_shards, F.col("g")))
    before, rows = {}, {(s, c): n for s, c, n in placed.groupBy("shard", "cell").count().collect()}
    for shard in range(n_shards):  # n_shards x CELLS numbers
        counts = [rows.get((shard, cell), 0) for cell in range(CELLS)]
        before[shard] = [0, *accumulate(counts)][:CELLS]
    starts = docs.sparkSession.createDataFrame(
        [(s, c, n) for s, each in before.items() for c, n in enumerate(each)], "shard int, cell int, start long")
    in_cell = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("id", "text_crc32", "size"))
    return placed.withColumn("in_cell", in_cell).join(F.broadcast(starts), ["shard", "cell"]).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", (F.col("start") + F.col("in_cell") - 1).alias("slot"))


def write_shards(docs: DataFrame, path: str, n_shards: int, text_col: str = "text") -> None:
    """Writes ``docs`` with all columns as Parquet, one ``shard=N`` folder per shard."""
    docs.withColumn("shard", shard_column(docs, n_shards, text_col)).write.partitionBy("shard").parquet(path)
