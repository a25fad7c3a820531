"""Near-duplicate documents by a parity-sketch join.

A document is its set of 5-word shingles. The shingles are dealt to the cells of a sketch
and each cell holds the exclusive or of its shingles' hashes, so two sketches differ in at
most as many cells as the sets differ in shingles. Two sets of similarity 0.8 differ in at
most a ninth of their total size; a sketch of more cells than that must have an equal cell
in both (pigeonhole). Documents of one size band are therefore joined on single cells, and
each candidate pair is verified on the sets themselves.

Many copies of one text, each edited elsewhere, have most cells in common though few of them
are linked. In such a crowd documents are told apart by what sets them off from one of its
members: two linked documents must share enough of these differences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattmesh.llm.blocks import Block, mixed, over_blocks, restored, runs, to_blocks, with_answers
from wattmesh.llm.common import staged

SHINGLE = 5
#: Two documents are linked when 100 * |both| >= PERCENT * |either|.
PERCENT = 80
#: Upper size bound of each band; a partner is at most one band away.
BANDS = np.unique(np.floor(5 * 1.6 ** np.arange(45)).astype(np.int64))
#: Least bits of the sketch that weeds out candidate pairs before their sets are fetched; a
#: larger set has the power of two that gives each shingle four bits.
SKETCH_BITS = 2048
#: Most documents with an equal cell that are compared pair by pair.
PAIRED = 16
#: Dealings tried for a sketch that has too many empty cells to guarantee a common full one.
DEALS = 4


def _most_different(bound: int) -> int:
    """The largest symmetric difference of two linked sets that are both below a size."""
    return (100 - PERCENT) * 2 * (bound - 1) // (100 + PERCENT)


def _sets(block: Block, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(document, shingle) of every document's distinct shingles, sorted by both. Fewer than
    five words are one shingle."""
    document, _, _, hashes = block.words(lower=True)
    at, shingles = runs(document, hashes, SHINGLE)
    count = np.bincount(document, minlength=len(block.ids))
    parts = [(document[at], shingles)]
    for size in range(1, SHINGLE):
        at, short = runs(document, hashes, size)
        whole = count[document[at]] == size
        parts.append((document[at][whole], short[whole] ^ np.uint64(size)))
    document, shingles = (np.concatenate([p[k] for p in parts]) for k in (0, 1))
    if wanted is not None:
        document, shingles = document[wanted[document]], shingles[wanted[document]]
    order = np.lexsort((shingles, document))
    document, shingles = document[order], shingles[order]
    new = np.ones(len(document), bool)
    new[1:] = (document[1:] != document[:-1]) | (shingles[1:] != shingles[:-1])
    return document[new], shingles[new]


def _sketch(shingles: np.ndarray) -> bytes:
    """A sketch in which each shingle flips one bit."""
    bits = max(SKETCH_BITS, 1 << (4 * len(shingles)).bit_length())
    flips = np.bincount((mixed(shingles) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits((flips & 1).astype(np.uint8), bitorder="little").tobytes()


def _plausible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose sketches differ in few enough bits for their sets to be linked.
    The larger sketch is folded to the size of the smaller."""
    for batch in batches:
        good = []
        for a, b, total in zip(batch.column("sketch_a"), batch.column("sketch_b"), batch.column("total").to_pylist()):
            x, y = sorted((np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b)), key=len)
            while len(y) > len(x):
                y = y[:len(y) // 2] ^ y[len(y) // 2:]
            good.append((100 + PERCENT) * int(np.bitwise_count(x ^ y).sum()) <= (100 - PERCENT) * total)
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def _members(block: Block, *_: np.ndarray) -> dict:
    """Each document's set size, a hash of the whole set, and its sketch, which differs from
    another's in no more bits than the sets differ in shingles."""
    document, shingles = _sets(block)
    n = len(block.ids)
    bounds = np.searchsorted(document, np.arange(n + 1))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles))])
    sketches = [_sketch(shingles[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
    return {"id": block.ids, "n": np.diff(bounds), "content": mixed(sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64), "sketch": pa.array(sketches, pa.binary())}


def _cells(shingles: np.ndarray, band: int, deal: int) -> tuple[np.ndarray, int]:
    """Keys of a set's full cells in a band's sketch, and how many of them any linked set of
    the band has as well; below 1 the two could have only empty cells in common."""
    most = _most_different(int(BANDS[band]))
    cells = most + 2 + most // 8
    cell = (mixed(shingles + np.uint64(deal + 1)) >> np.uint64(16)) % np.uint64(cells)
    order = np.argsort(cell, kind="stable")
    dealt, first = np.unique(cell[order], return_index=True)
    content = np.bitwise_xor.reduceat(mixed(shingles[order]), first)
    n = len(shingles)
    sure = len(dealt) - min(most, (100 - PERCENT) * (n + 100 * n // PERCENT) // (100 + PERCENT))
    if sure < 1 and deal == DEALS - 1:  # then empty cells count as well
        empty = np.setdiff1d(np.arange(cells, dtype=np.uint64), dealt)
        dealt, content = np.append(dealt, empty), np.append(content, np.zeros(len(empty), np.uint64))
    return mixed(content + mixed(dealt + np.uint64((band * DEALS + deal) << 32))), sure


def _cell_rows(block: Block, keys: np.ndarray, _: np.ndarray) -> dict:
    """(key, id, sure) for every cell of the documents in ``keys``; ``sure`` is the least
    number of cells that the document has in common with any that it is linked with."""
    document, shingles = _sets(block, np.isin(block.ids, keys))
    found, owner, least = [], [], []
    names, first = np.unique(document, return_index=True)
    for i, own in zip(names.tolist(), np.split(shingles, first[1:])):
        n, common = len(own), []
        band = int(np.searchsorted(BANDS, n, side="right"))
        for b in (band, band + 1)[:1 + (100 * n >= PERCENT * BANDS[band])]:
            if _most_different(int(BANDS[b])):  # else linked sets are equal
                for deal in range(DEALS):
                    cells, sure = _cells(own, b, deal)
                    found.append(cells)
                    owner.append(np.full(len(cells), block.ids[i]))
                    if sure > 0:
                        break
                common.append(max(sure, 1) if deal == 0 else 1)
        least += [np.full(len(x), min(common)) for x in found[len(least):]]
    if not found:
        return {"key": keys[:0], "id": keys[:0], "sure": keys[:0].astype(np.int32)}
    return {"key": np.concatenate(found).view(np.int64), "id": np.concatenate(owner),
            "sure": np.concatenate(least).astype(np.int32)}


def _set_rows(block: Block, keys: np.ndarray, _: np.ndarray) -> dict:
    document, shingles = _sets(block, np.isin(block.ids, keys))
    names, first = np.unique(document, return_index=True)
    blobs = [own.tobytes() for own in np.split(shingles, first[1:])] if len(names) else []
    return {"id": block.ids[names], "shingles": pa.array(blobs, pa.binary())}


def _differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's shingles that are in its set or in the centre's, but not in both."""
    for batch in batches:
        x, y = ([np.frombuffer(v.as_buffer(), np.int64) for v in batch.column(c)] for c in ("of_id", "of_centre"))
        apart = [np.setxor1d(a, b, assume_unique=True) for a, b in zip(x, y)]
        kept = batch.select(["centre", "id", "n", "component", "outside"])
        yield pa.RecordBatch.from_arrays(
            [*kept.columns, pa.array([max(1, len(b) // 16) for b in y], pa.int64()), pa.array(apart, pa.list_(pa.int64()))],
            [*kept.schema.names, "width", "apart"])


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keeps the pairs whose sets are similar enough."""
    for batch in batches:
        good = []
        for a, b in zip(batch.column("of_a"), batch.column("of_b")):
            x, y = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            good.append(100 * both >= PERCENT * (len(x) + len(y) - both))
        yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def _sets_of(ids: DataFrame, blocks: DataFrame, homes: DataFrame) -> DataFrame:
    """(id, shingles) of the documents named in ``ids``."""
    asked = ids.distinct().join(homes, "id").select("block", F.col("id").alias("key"), F.lit(1).cast("long").alias("value"))
    return staged(over_blocks(with_answers(blocks, asked), _set_rows, "id long, shingles binary", False).dropDuplicates(["id"]), "sets")


def _crowded_pairs(crowds: DataFrame, blocks: DataFrame, homes: DataFrame) -> DataFrame:
    """Candidate pairs (a, b) among crowds of documents (centre, id, n, component): all with
    their centre, and those of different components that may be linked without it.

    If x and y shingles set two documents off from the centre and they may differ in t, they
    have at least (x + y - t) / 2 of those in common; where that is below 1, both are linked
    with the centre. In an order that holds for the whole crowd, the first one in common then
    comes early in both. How early depends on x and y, so documents meet by the class of
    their own and of the other's number of differences. Rare differences come first."""
    of_centre = Window.partitionBy("centre")
    crowds = crowds.withColumn("outside", F.col("component") != F.mode("component").over(of_centre))
    sets = _sets_of(crowds.select("id").union(crowds.select("centre")), blocks, homes)
    both = (crowds.join(sets.withColumnRenamed("shingles", "of_id"), "id")
            .join(sets.select(F.col("id").alias("centre"), F.col("shingles").alias("of_centre")), "centre"))
    apart = both.select("centre", "id", "n", "component", "outside", "of_id", "of_centre").mapInArrow(
        _differences, "centre long, id long, n long, component long, outside boolean, width long, apart array<long>")
    single = staged(apart, "differences").withColumn("x", F.size("apart").cast("long")).withColumn("apart", F.explode("apart"))
    common = single.withColumn("crowd", F.count("*").over(Window.partitionBy("centre", "apart"))).where("crowd > 1")
    own = Window.partitionBy("centre", "id")
    placed = common.withColumn(
        "place", F.col("x") - F.count("*").over(own) + F.row_number().over(own.orderBy("crowd", "apart")))
    most = f"n * {100 - PERCENT} div {PERCENT}"  # differences from any linked document
    early = (placed.withColumn("other", F.explode(F.expr(f"sequence(greatest(0, x - {most}) div width, (x + {most}) div width)")))
             .where(f"2 * (x + 1 - place) >= x + other * width - {most}").withColumn("class", F.expr("x div width")))
    a, b = (early.select("centre", "apart", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "n", "component", "outside", "x", "place")],
                         F.col("class" if s == "a" else "other").alias("class"), F.col("other" if s == "a" else "class").alias("other"))
            for s in "ab")
    least = f"x_a + x_b - (n_a + n_b) * {100 - PERCENT} div {100 + PERCENT}"
    with_centre = crowds.where("centre != id").select(F.least("centre", "id").alias("a"), F.greatest("centre", "id").alias("b"))
    return (a.where("outside_a").join(b, ["centre", "apart", "class", "other"]).where("component_a != component_b")
            .where("id_a < id_b or not outside_b")
            .where(f"2 * (x_a + 1 - place_a) >= {least} and 2 * (x_b + 1 - place_b) >= {least}")
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).union(with_centre))


def _verified(pairs: DataFrame, blocks: DataFrame, homes: DataFrame) -> DataFrame:
    """The linked ones of the candidate pairs (a, b): first by sketch, then by their sets."""
    a, b = (homes.select(F.col("id").alias(s), F.col("n").alias(f"n_{s}"), F.col("sketch").alias(f"sketch_{s}")) for s in "ab")
    both = pairs.join(a, "a").join(b, "b").select("a", "b", "sketch_a", "sketch_b", (F.col("n_a") + F.col("n_b")).alias("total"))
    pairs = staged(both.mapInArrow(_plausible, "a long, b long"), "candidates")
    sets = _sets_of(pairs.select(F.col("a").alias("id")).union(pairs.select("b")), blocks, homes)
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    return staged(both.select("a", "b", "of_a", "of_b").mapInArrow(_linked, "a long, b long"), "links")


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every linked document: the smallest id it can reach.

    Each round hands every document the smallest label around it and then that label's own
    label, so chains shorten by half; it ends when nothing changes."""
    edges = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = edges.groupBy(F.col("a").alias("id")).agg(F.least(F.col("id"), F.min("b")).alias("component"))
    labels = staged(labels, "labels")
    while True:
        around = edges.join(labels, edges.b == labels.id).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(around, labels.id == around.a).select("id", F.least("component", "near").alias("next"), "component")
        own = labels.select(F.col("id").alias("next"), F.col("component").alias("further"))
        moved = staged(lower.join(own, "next").select("id", F.least("next", "further").alias("to"), "component"), "labels")
        changed = not moved.where("to < component").isEmpty()
        labels = moved.select("id", F.col("to").alias("component"))
        if not changed:
            return labels


def _grouped(blocks: DataFrame) -> DataFrame:
    """(block, id, n, component) of every document.

    Equal sets are joined first and only one of each goes on. In each group of documents
    with an equal cell the others are compared with the first; only groups that then still
    hold several components are compared further: small ones pair by pair between components,
    large ones by their differences from one of them."""
    members = staged(over_blocks(blocks, _members, "id long, n long, content long, sketch binary"), "members")
    heads = staged(members.where("n > 0").groupBy("n", "content").agg(F.min("id").alias("head")), "heads")
    homes = staged(members.join(heads.select(F.col("head").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"]), "homes")
    asked = heads.join(homes, heads["head"] == homes.id).select("block", F.col("head").alias("key"), F.lit(1).cast("long").alias("value"))
    cells = over_blocks(with_answers(blocks, asked), _cell_rows, "key long, id long, sure int", False)
    same = Window.partitionBy("key")
    held = staged(cells.withColumns({"first": F.min("id").over(same), "last": F.max("id").over(same)})
                  .where("first < last").select("key", "id", "sure"), "held")
    # A document with fewer common cells than a link needs has none.
    shared = staged(held.withColumn("all", F.count("*").over(Window.partitionBy("id"))).where("all >= sure")
                    .withColumn("first", F.min("id").over(same)).select("key", "id", "sure", "first"), "shared")
    stars = shared.where("first < id").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    links = _verified(stars, blocks, homes)
    labels = components(links)

    # All cells that linked documents of two components have in common hold several components.
    # With cells in one order for all, the least crowded of these comes after as many others as
    # a link needs in both documents, so each document looks for partners only from there on.
    labelled = shared.join(labels, "id", "left").withColumn("component", F.coalesce("component", "id"))
    spread = {"least": F.min("component").over(same), "most": F.max("component").over(same)}
    own = Window.partitionBy("id").orderBy(F.desc("crowd"), "key")
    asking = (labelled.withColumns(spread | {"crowd": F.count("*").over(same)}).where("least < most")
              .withColumn("place", F.row_number().over(own)).where("place >= sure").select("key", "id", "component", "first"))
    # Every pair between two components has a member outside the group's main one.
    open_ = staged(asking.join(homes.select("id", "n"), "id").withColumns(spread | {"main": F.mode("component").over(same), "crowd": F.count("*").over(same)})
                   .where("least < most").select("key", "id", "n", "component", "first", "crowd", (F.col("component") != F.col("main")).alias("outside")), "open")
    a, b = (open_.where(F.col("crowd") <= PAIRED).select("key", *[F.col(c).alias(f"{c}_{s}") for c in ("id", "n", "component", "outside")]) for s in "ab")
    more = (a.where("outside_a").join(b, "key").where("component_a != component_b")
            .where(f"100 * least(n_a, n_b) >= {PERCENT} * greatest(n_a, n_b)").where("id_a < id_b or not outside_b")
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())
    crowds = open_.where(F.col("crowd") > PAIRED)
    if not crowds.isEmpty():
        # Cells of one crowd rarely have the same first document: they agree on the first around them.
        around = crowds.groupBy("id").agg(F.min("first").alias("centre"))
        crowds = staged(crowds.join(around, "id").withColumn("centre", F.min("centre").over(same))
                        .select("centre", "id", "n", "component").distinct(), "crowds")
        more = more.union(_crowded_pairs(crowds, blocks, homes)).distinct()
    further = _verified(more, blocks, homes)
    if not further.isEmpty():
        labels = components(links.union(further))
    named = heads.join(labels, heads["head"] == labels.id, "left").select("n", "content", F.coalesce("component", "head").alias("component"))
    return members.join(named, ["n", "content"], "left").select("block", "id", "n", F.coalesce("component", "id").alias("component"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) of every document.

    ``component_id`` is the smallest id that links lead to, the document's own included.
    Letter case of A-Z is ignored. Texts without words, null ones too, have an empty set and
    are linked with nothing. Ids are whole numbers; repeated rows with one id fall together;
    other columns are not read."""
    groups = _grouped(to_blocks(docs, id_col, text_col))
    return groups.select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


def without_near_duplicates(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every column, the first row of each near-duplicate group alone. Rows are
    told apart by their order in ``docs``, so ids may repeat or be missing."""
    blocks = to_blocks(docs, None, text_col)
    later = _grouped(blocks).where("component < id").select("block", F.col("id").alias("key"), F.lit(1).cast("long").alias("value"))

    def first_ones(block: Block, keys: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, list]:
        stays = ~np.isin(block.ids, keys)
        return stays, [block.text(i) for i in np.flatnonzero(stays)]

    return restored(with_answers(blocks, later), first_ones, docs, text_col)
